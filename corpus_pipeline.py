"""Clean raw documents and tokenize them into a training corpus.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>

Each stage reads the previous stage's output from Parquet in the shared folder, so losing an
executor recomputes at most part of one stage. All stages except the last preserve their input
columns, regardless of column names. Texts are never truncated. Rows with a null id can only be
dropped by the toxicity filter, and identical rows are either all kept or all dropped. Every stage
accepts an empty table.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.llm.bpe import BpeCodec
from pagetide.llm.decontamination import drop_contaminated
from pagetide.llm.documents import is_held_out, read_corpus_table, sanitize_text
from pagetide.llm.jaccard import drop_near_duplicates
from pagetide.llm.line_dedup import drop_repeated_lines
from pagetide.llm.toxicity import ToxicityModel
from pagetide.runtime import get_session, scratch_folder, stage_as_parquet, staging_area


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the `labels` table.

    Null and empty texts are kept. Nothing is dropped if no labelled document is toxic.
    """
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    return ToxicityModel.fit(docs, labels).drop_toxic(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first by id and position, and update `n_chars`.

    Documents emptied by deduplication are dropped. Null and empty input texts are kept.
    """
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Null and empty texts are never treated as duplicates and are kept.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with the `benchmark` table.

    Null and empty texts are kept. Null and empty benchmark items never match.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each `doc_id` with its token `ids`, `n_tokens`, and a round-trip decoding check.

    Null and empty texts produce no token ids.
    """
    codec = BpeCodec.compile(docs, tokenizer)
    encoded = docs.select(
        "doc_id", sanitize_text().alias("text"), codec.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        "ids",
        F.size("ids").cast("bigint").alias("n_tokens"),
        (codec.decode("ids") == F.col("text")).alias("round_trips"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the materialized final output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with staging_area(spark) as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stage_as_parquet(
            final_stage(spark, docs, sf_dir), output or scratch_folder(spark, "corpus")
        )


if __name__ == "__main__":
    tables, destination = sys.argv[1:]
    run(get_session("corpus-pipeline"), tables, destination)
