"""Approximate queries that use sketches instead of exact counts."""

from pyspark.sql import DataFrame, SparkSession

from pagetide.functions.periods import Granularity
from pagetide.operators import sketches
from pagetide.operators.requests import timestamped_requests
from pagetide.operators.rollups import with_year_and_month
from pagetide.plans.inputs import open_store, read_counts, read_totals
from pagetide.sources.store import Table
from pagetide.sources.tables import read_table

PAGE_SKETCHES = Table(
    "page_sketches", "view_date date, projectcode string, sketch binary"
)


def approx_distinct_pages(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Estimate each project's distinct pages per day, month and year from stored sketches."""
    store = open_store(spark, keep_in)
    with store.transaction() as transaction:
        daily_sketches = sketches.daily_page_sketches(read_counts(spark, data_dir))
        transaction.replace(PAGE_SKETCHES, daily_sketches)
    return sketches.distinct_page_estimates(store.read(PAGE_SKETCHES))


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of hourly page views by project and month."""
    hourly = read_totals(spark, data_dir, Granularity.HOUR)
    return with_year_and_month(sketches.view_quantiles(hourly))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages with at least 0.5% of a day's requests without counting every page."""
    return sketches.heavy_hitters(
        timestamped_requests(read_table(spark, data_dir, "access_log"))
    )


def approx_page_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct clients per page and day, to distinguish organic traffic from bots."""
    return sketches.estimate_page_audiences(
        timestamped_requests(read_table(spark, data_dir, "access_log"))
    )
