"""Page view totals and rankings by hour, day, month and year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.periods import Granularity
from pagetide.operators import series
from pagetide.operators.ranking import with_dense_rank, top_pages
from pagetide.operators.rollups import (
    PAGE_KEY,
    TOTALS_SCHEMA,
    all_granularities,
    with_year_and_month,
    with_calendar_fields,
)
from pagetide.operators.search import page_history
from pagetide.operators.sharing import fence
from pagetide.plans.inputs import most_hours, open_store, read_lines, read_totals
from pagetide.sources.store import Table

ALL_TOTALS = Table(
    "page_totals", f"granularity string, {TOTALS_SCHEMA}", ("granularity",)
)


def _views_by_period(
    spark: SparkSession, data_dir: str, granularity: Granularity
) -> DataFrame:
    return with_calendar_fields(read_totals(spark, data_dir, granularity), granularity)


def _top_pages_by_period(
    spark: SparkSession, data_dir: str, granularity: Granularity
) -> DataFrame:
    totals = fence(read_totals(spark, data_dir, granularity))
    max_periods = most_hours(spark, data_dir) if granularity is Granularity.HOUR else 0
    return with_calendar_fields(top_pages(totals, periods=max_periods), granularity)


def views_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly views per page, aggregated by normalized title."""
    return _views_by_period(spark, data_dir, Granularity.HOUR)


def views_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily views per page, aggregated by normalized title."""
    return _views_by_period(spark, data_dir, Granularity.DAY)


def views_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly views per page, aggregated by normalized title."""
    return _views_by_period(spark, data_dir, Granularity.MONTH)


def views_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly views per page, aggregated by normalized title."""
    return _views_by_period(spark, data_dir, Granularity.YEAR)


def views_all_granularities(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Write all four rollups to one table partitioned by granularity, and return its rows."""
    store = open_store(spark, keep_in)
    with store.transaction() as transaction:
        hourly = read_totals(spark, data_dir, Granularity.HOUR)
        transaction.replace(ALL_TOTALS, all_granularities(hourly))
    return store.read(ALL_TOTALS)


def top_pages_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages in the top 200 ranks per hour across all projects, including ties."""
    return _top_pages_by_period(spark, data_dir, Granularity.HOUR)


def top_pages_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages in the top 200 ranks per day across all projects, including ties."""
    return _top_pages_by_period(spark, data_dir, Granularity.DAY)


def top_pages_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages in the top 200 ranks per month across all projects, including ties."""
    return _top_pages_by_period(spark, data_dir, Granularity.MONTH)


def top_pages_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages in the top 200 ranks per year across all projects, including ties."""
    return _top_pages_by_period(spark, data_dir, Granularity.YEAR)


def rank_all_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every page within each hour, day, month and year, with no rank limit."""
    totals = all_granularities(read_totals(spark, data_dir, Granularity.HOUR)).drop(
        "bytes"
    )
    return with_dense_rank(totals, ["granularity", "period_start"], "period_rank")


def top_pages_per_project(
    spark: SparkSession, data_dir: str, limit: int = 25
) -> DataFrame:
    """Return monthly top pages per project, so large projects do not displace small ones."""
    monthly = read_totals(spark, data_dir, Granularity.MONTH)
    ranked = with_dense_rank(
        monthly, ["period_start", "projectcode"], "project_rank", limit
    )
    return with_year_and_month(ranked)


def page_lookup(
    spark: SparkSession,
    data_dir: str,
    projectcode: str = "qal",
    title: str = "First_Lanterns+of%20the_floating_harbor",
) -> DataFrame:
    """Return a page's hourly history with its first hour flagged. Accepts any title variant."""
    history = page_history(
        read_lines(spark, data_dir, for_parsing=False), projectcode, title
    )
    hour_start = F.col("period_start").alias("hour_start")
    return history.select(hour_start, *PAGE_KEY, "pageviews", "bytes", "is_first")


def page_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily series per page and month, distinguishing zero views from missing data."""
    return series.monthly_series(read_totals(spark, data_dir, Granularity.DAY))


def page_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's first and last request times, request regularity and peak time."""
    return series.lifetimes(read_totals(spark, data_dir, Granularity.HOUR))


def cross_project_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles viewed in multiple projects per month, with their views and top project."""
    return with_year_and_month(
        series.shared_titles(read_totals(spark, data_dir, Granularity.MONTH))
    )


def view_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200's share of monthly traffic and the size of the long tail."""
    return with_year_and_month(
        series.concentration(read_totals(spark, data_dir, Granularity.MONTH))
    )
