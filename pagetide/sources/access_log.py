"""Batch and streaming readers for access logs stored as Parquet."""

from pyspark.sql import DataFrame, SparkSession

from pagetide.sources.files import file_stream_reader
from pagetide.sources.tables import SCHEMAS


def read_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read all access log files under `folder` recursively."""
    return spark.read.schema(SCHEMAS["access_log"]).parquet(
        folder, recursiveFileLookup=True
    )


def stream_access_log(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream access log records from files arriving under `folder`, oldest file first."""
    return file_stream_reader(spark, SCHEMAS["access_log"], files_per_batch).parquet(
        folder
    )
