"""Queries that run each corpus operator on a full table and return one row per input row.

The data directory contains the Parquet tables `documents` (`doc_id`, `text`, `lang`), `pages`
(`page_id`, `url`, `html`), `labels` (`doc_id`, `toxic`) and `benchmark` (`item_id`, `text`).
Queries that produce files write them to `keep_in`, or the shared scratch directory by default, and
return the data read back. Large values are returned as digests so that results can be compared
across runs or implementations.
"""

import hashlib
import zlib
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.llm.arrays import flatten_list_array, split_rows
from pagetide.llm.bpe import BpeCodec
from pagetide.llm.decontamination import find_contamination
from pagetide.llm.documents import is_held_out, read_corpus_table
from pagetide.llm.exact_dedup import find_exact_copies
from pagetide.llm.jaccard import jaccard_join
from pagetide.llm.language_id import LanguageProfiles
from pagetide.llm.library_tokenizer import load_library_tokenizer
from pagetide.llm.line_dedup import dedup_lines
from pagetide.llm.sharding import assign_shards, shard_names, write_shards
from pagetide.llm.token_files import read_token_files, write_token_files
from pagetide.llm.toxicity import THRESHOLD, ToxicityModel
from pagetide.llm.warc import read_warc, write_warc
from pagetide.llm.workers import make_arrow_udf
from pagetide.runtime import scratch_folder

SQL_FOLDER = Path(__file__).parent / "sql"


def archived_pages(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Write pages to WARC and return their records. Duplicate payloads become revisit records."""
    location = keep_in or scratch_folder(spark, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), location)
    records = read_warc(spark, location, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token IDs and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    codec = BpeCodec.compile(docs, tokenizer)
    return docs.select("doc_id", codec.encode("text").alias("ids")).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        _hash_token_ids(
            spark, lambda ids: hashlib.sha256(ids).hexdigest(), "string"
        ).alias("ids_sha256"),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on the training split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    profiles = LanguageProfiles.fit(docs.filter(~is_held_out()))
    prediction = profiles.predict("text").alias("prediction")
    predictions = docs.select("doc_id", is_held_out().alias("held_out"), prediction)
    return predictions.select("doc_id", "held_out", "prediction.*")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model fitted on the training split's labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    score = ToxicityModel.fit(docs, train_labels).assess("text")["score"].alias("score")
    scored = docs.select("doc_id", is_held_out().alias("held_out"), score)
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate links and group (5-word shingles, Jaccard >= 0.8)."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by 10-grams from benchmark items."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def sharded_documents(
    spark: SparkSession, data_dir: str, shards: int = 32, keep_in: str | None = None
) -> DataFrame:
    """Write documents to shards and return each one's shard and stored text size in bytes."""
    docs = read_corpus_table(spark, data_dir, "documents")
    location = keep_in or scratch_folder(spark, "shards")
    sharded_docs = write_shards(assign_shards(docs, shard_names(shards)), location)
    text_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return sharded_docs.select(
        "doc_id", "slot", "shard", text_bytes.alias("text_bytes")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return find_exact_copies(read_corpus_table(spark, data_dir, "documents"))


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str | None = None,
    end_id: int = 2,
    keep_in: str | None = None,
) -> DataFrame:
    """Write the corpus to token files and return each document's offset, length and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    location = keep_in or scratch_folder(spark, "tokens")
    write_token_files(docs, location, load_library_tokenizer(spark, tokenizer), end_id)
    return read_token_files(spark, location).select(
        "doc_id",
        "start",
        F.size("ids").cast("bigint").alias("n_tokens"),
        _hash_token_ids(spark, zlib.crc32, "bigint").alias("ids_crc32"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen runs of three or more lines removed."""
    return dedup_lines(read_corpus_table(spark, data_dir, "documents")).drop("removed")


def _hash_token_ids(
    spark: SparkSession, digest: Callable[[np.ndarray], object], kind: str
) -> Column:
    """Hash the `ids` column, serialized as little-endian unsigned 32-bit integers."""

    def hash_batch(ids: pa.ListArray) -> pa.Array:
        values, offsets = flatten_list_array(ids)
        return pa.array(list(map(digest, split_rows(values.astype("<u4"), offsets))))

    return make_arrow_udf(spark, hash_batch, kind)("ids")
