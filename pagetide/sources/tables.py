"""Schemas and readers for the input tables, each stored as `<name>.parquet` in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from pagetide.sources.files import scanned_bytes

_LOG_RECORDS = (
    "request_id bigint, requested_at timestamp_ntz, received_at timestamp_ntz, client string, "
    "http_method string, http_status int, bytes bigint, url string"
)
SCHEMAS = {
    "count_lines": "file_path string, delivered_at timestamp_ntz, line string",
    "access_log": _LOG_RECORDS,
    "trace_log": _LOG_RECORDS,
    "page_dump": (
        "page_id bigint, projectcode string, page_namespace int, page_title string, "
        "page_is_redirect boolean, page_touched string, page_len bigint"
    ),
    "page_redirects": "page_id bigint, target_title string",
    "project_codes": (
        "projectcode string, lang string, site_family string, script string, utc_offset_hours int"
    ),
}

# Spark's default minimum input split size.
_MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_on_all_cores(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with enough parallelism for CPU-intensive per-row work.

    A table with splits for at most half of the cores is repartitioned across all of them. Larger
    tables are not shuffled.
    """
    df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    num_splits = scanned_bytes(df) // _MIN_SPLIT_BYTES + 1
    return df.repartition(parallelism) if 2 * num_splits <= parallelism else df
