"""Per-page time series and the distribution of views across pages and projects."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.numbers import widen_count, argmax_label, sum_where
from pagetide.operators.ranking import TOP_RANKS
from pagetide.operators.rollups import PAGE_KEY
from pagetide.operators.sharing import fence, repartition_and_group


def monthly_series(daily: DataFrame) -> DataFrame:
    """Build a daily view array per page and month: 0 for no views, null for days with no data."""
    daily = fence(daily).withColumns(
        {
            "month_start": F.trunc(F.col("period_start").cast("date"), "month"),
            "day": F.dayofmonth("period_start"),
        }
    )
    # Small enough to broadcast: one row per calendar month.
    months = F.broadcast(
        daily.groupBy("month_start").agg(F.collect_set("day").alias("collected"))
    )

    def get_day_views(day: Column) -> Column:
        return F.coalesce(
            F.try_element_at("views", day),
            F.when(F.array_contains("collected", day), 0),
        )

    month_days = F.sequence(F.lit(1), F.dayofmonth(F.last_day("month_start")))
    return (
        repartition_and_group(daily, *PAGE_KEY, "month_start")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("day", "pageviews"))).alias(
                "views"
            ),
            F.sum("pageviews").alias("pageviews"),
        )
        .join(months, "month_start")
        .withColumn("daily_views", F.transform(month_days, get_day_views))
        .select(*PAGE_KEY, "month_start", "daily_views", "pageviews")
    )


def lifetimes(hourly: DataFrame) -> DataFrame:
    """Compute each page's first, last and peak hours, activity counts and total views."""
    # A page has at most one row per hour, so this window is safe from skew. It saves two shuffles.
    peak_views = F.max("pageviews").over(Window.partitionBy(*PAGE_KEY))
    return (
        hourly.withColumn("is_peak", F.col("pageviews") == peak_views)
        .groupBy(*PAGE_KEY)
        .agg(
            F.min("period_start").alias("first_hour"),
            F.max("period_start").alias("last_hour"),
            F.count("*").alias("active_hours"),
            F.count_distinct(F.col("period_start").cast("date")).alias("active_days"),
            F.sum("pageviews").alias("pageviews"),
            F.min(F.when(F.col("is_peak"), F.col("period_start"))).alias("peak_hour"),
            F.max("pageviews").alias("peak_pageviews"),
        )
    )


def shared_titles(totals: DataFrame) -> DataFrame:
    """Find non-empty titles shared by multiple projects in a period, with the top project."""
    return (
        fence(totals)
        .filter(F.col("pagename") != "")
        .groupBy("period_start", "pagename")
        .agg(
            F.count("*").alias("projects"),
            F.sum("pageviews").alias("pageviews"),
            argmax_label("projectcode", "pageviews").alias("top_projectcode"),
            F.max("pageviews").alias("top_pageviews"),
        )
        .filter(F.col("projects") > 1)
    )


def concentration(totals: DataFrame, top_ranks: int = TOP_RANKS) -> DataFrame:
    """Compute each period's top-rank share and the page counts covering 50% and 90% of views.

    Pages are first grouped by view count, so only the distinct counts need to be sorted.
    """
    period_window = Window.partitionBy("period_start")
    rank_window = period_window.orderBy(F.desc("level"))
    histogram = (
        totals.filter(F.col("pageviews") > 0)
        .groupBy("period_start", F.col("pageviews").alias("level"))
        .agg(F.count("*").alias("pages"), F.sum("pageviews").alias("views"))
        .select(
            "*",
            F.row_number().over(rank_window).alias("rank"),
            (F.sum("pages").over(rank_window) - F.col("pages")).alias("pages_above"),
            (F.sum("views").over(rank_window) - F.col("views")).alias("views_above"),
            F.sum("views").over(period_window).alias("all_views"),
        )
    )
    return histogram.groupBy("period_start").agg(
        F.sum("pages").alias("pages"),
        F.sum("views").alias("pageviews"),
        (sum_where(F.col("rank") <= top_ranks, "views") / F.sum("views")).alias(
            "top_share"
        ),
        _pages_to_reach(1, 2).alias("pages_for_half"),
        _pages_to_reach(9, 10).alias("pages_for_nine_tenths"),
        sum_where(F.col("level") == 1, "pages").alias("single_view_pages"),
    )


def _pages_to_reach(numerator: int, denominator: int) -> Column:
    """Aggregate the view histogram to the minimum page count covering a fraction of all views."""
    shortfall = (
        widen_count(F.col("all_views")) * numerator
        - widen_count(F.col("views_above")) * denominator
    )
    per_page = widen_count(F.col("level")) * denominator
    pages_needed = F.call_function("div", shortfall + per_page - 1, per_page)
    return F.min(
        F.when(
            (shortfall > 0) & (pages_needed <= F.col("pages")),
            F.col("pages_above") + pages_needed,
        )
    )
