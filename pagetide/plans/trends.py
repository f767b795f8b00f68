"""Queries for trends, spikes and rank changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.periods import Granularity
from pagetide.operators import correlation, toplists, trends
from pagetide.operators.ranking import top_pages
from pagetide.operators.rollups import PAGE_KEY
from pagetide.operators.sharing import fence
from pagetide.operators.terms import daily_term_views
from pagetide.plans.inputs import read_daily_views, read_totals


def trending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 25 pages by gain in views over the previous week's baseline."""
    daily = read_daily_views(spark, data_dir)
    with_expected = trends.with_expected_views(
        daily, PAGE_KEY, trends.collected_hours_per_day(daily)
    )
    return trends.top_gainers(with_expected, PAGE_KEY).select(
        "view_date", *PAGE_KEY, "pageviews", "expected", "gain", "trend_rank"
    )


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 25 terms shared by multiple pages, by gain over the previous week."""
    daily = read_daily_views(spark, data_dir)
    hours_per_day = trends.collected_hours_per_day(daily)
    with_expected = trends.with_expected_views(
        daily_term_views(daily), ["term"], hours_per_day
    )
    return trends.top_gainers(
        with_expected.filter(F.col("pages") > 1), ["term"]
    ).select(
        "view_date", "term", "pageviews", "pages", "expected", "gain", "trend_rank"
    )


def hourly_view_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which a page reaches at least 1,000 views and ten times its baseline."""
    spikes = trends.hourly_spikes(read_totals(spark, data_dir, Granularity.HOUR))
    hour_start = F.col("period_start").alias("hour_start")
    return spikes.select(
        hour_start, *PAGE_KEY, "pageviews", "baseline", "baseline_hours"
    )


def top_pages_without_blips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly top 200, capping short spikes so that attacks cannot inflate a rank."""
    monthly = trends.monthly_views_without_short_spikes(
        read_totals(spark, data_dir, Granularity.HOUR)
    )
    return top_pages(fence(monthly), period="month_start", name="month_rank")


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day-over-day entries, exits and rank changes in the daily top 200."""
    return toplists.daily_rank_changes(
        top_pages(fence(read_totals(spark, data_dir, Granularity.DAY)))
    )


def top_list_streaks(spark: SparkSession, data_dir: str, limit: int = 25) -> DataFrame:
    """Find each page's streaks of consecutive days in the top `limit`, including single days."""
    return toplists.find_streaks(
        top_pages(fence(read_totals(spark, data_dir, Granularity.DAY)), limit)
    )


def rolling_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 pages over the rolling seven-day window ending on each day."""
    top = toplists.rolling_top(read_totals(spark, data_dir, Granularity.DAY))
    return top.select("view_date", *PAGE_KEY, "pageviews", "bytes", "week_rank")


def co_trending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five pages whose daily views are most correlated with each popular page's."""
    daily = read_daily_views(spark, data_dir)
    return correlation.top_correlated_pages(correlation.popular_series(daily))
