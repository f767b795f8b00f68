"""Helpers for reading corpus tables and filtering documents by ID."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.operators.sharing import broadcast_if_small
from pagetide.runtime import materialize


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`, inferring the schema from its files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(text: Column | str = "text") -> Column:
    """Prepare text for workers: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))


def is_held_out() -> Column:
    """Return whether a row's ID is in the 20% holdout split. Null IDs are always held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def filter_documents_by_id(docs: DataFrame, materialized_ids: DataFrame) -> DataFrame:
    """Return the rows whose `doc_id` is in a materialized single-column table."""
    return _join_ids(docs, materialized_ids, "left_semi")


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the rows whose `doc_id` appears in `rejected`. Rows with a null ID are kept."""
    return _join_ids(
        docs, materialize(rejected.select("doc_id"), "rejected-ids"), "left_anti"
    )


def _join_ids(docs: DataFrame, materialized_ids: DataFrame, how: str) -> DataFrame:
    """Join on `doc_id`, broadcasting the IDs if there are few enough to avoid shuffling texts."""
    ids = broadcast_if_small(materialized_ids.toDF("id"), materialized_ids.count())
    return docs.join(ids, docs["doc_id"] == ids["id"], how)
