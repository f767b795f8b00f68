"""Queries over the proxy access log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.periods import Granularity
from pagetide.jobs.collector import collect_snapshots, publish_log_top_pages
from pagetide.operators import requests
from pagetide.operators.counts import LINE_FIELDS, validate_lines
from pagetide.operators.ranking import top_pages
from pagetide.operators.rollups import PAGE_KEY, date_of
from pagetide.operators.sharing import fence
from pagetide.plans.inputs import read_counts
from pagetide.runtime import scratch_folder
from pagetide.sources.count_files import read_count_files
from pagetide.sources.csv_files import read_top_list
from pagetide.sources.tables import read_table


def extract_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract page views from the access log, parsing the project and title from each URL."""
    return requests.page_requests(read_table(spark, data_dir, "access_log")).select(
        "request_id", "requested_at", "received_at", "client", *PAGE_KEY, "bytes"
    )


def collect_hourly_snapshots(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Aggregate the access log into hourly count files and return the lines written."""
    access_log = read_table(spark, data_dir, "access_log")
    paths = collect_snapshots(access_log, keep_in or scratch_folder(spark, "snapshots"))
    file_name = F.substring_index("file_path", "/", -1).alias("file_name")
    return validate_lines(read_count_files(spark, paths)).select(
        file_name, *LINE_FIELDS, "line"
    )


def access_log_to_top_pages(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Build hourly count files from the log, then write the daily top 200 to CSV and return it."""
    access_log = read_table(spark, data_dir, "access_log")
    output_path = publish_log_top_pages(
        access_log, keep_in or scratch_folder(spark, "log-top-pages")
    )
    return read_top_list(spark, Granularity.DAY, output_path).select(
        date_of("period_start"),
        *PAGE_KEY,
        "bytes",
        "pageviews",
        F.col("period_rank").alias("day_rank")
    )


def request_floods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clients that send 30 or more requests in a minute, along with their targets."""
    return requests.detect_floods(read_table(spark, data_dir, "access_log"))


def top_pages_without_floods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log's daily top 200 after deduplicating requests and excluding floods."""
    views = requests.views_excluding_floods(read_table(spark, data_dir, "access_log"))
    viewed_pages = fence(views.filter(F.col("pageviews") > 0))
    return top_pages(viewed_pages, period="view_date", name="day_rank")


def log_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the log's coverage of counted traffic, to assess it as a fallback for count files."""
    log_counts = requests.snapshot_counts(read_table(spark, data_dir, "access_log"))
    return requests.coverage(read_counts(spark, data_dir), log_counts)


def fill_hours_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals, using the access log to fill hours whose count file is missing."""
    log_counts = requests.snapshot_counts(read_table(spark, data_dir, "access_log"))
    return requests.fill_gaps_from_log(read_counts(spark, data_dir), log_counts)
