"""Track changes in top lists (daily totals with a `period_rank`) over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetide.operators.ranking import TOP_RANKS, top_pages
from pagetide.operators.rollups import PAGE_KEY, date_of, sum_measures
from pagetide.operators.sharing import fence, repartition_by_size

# Input bytes per rolling aggregation task, counting each row once per day in the window.
_SPAN_TASK_BYTES = 32 << 20


def daily_rank_changes(top_lists: DataFrame) -> DataFrame:
    """Compute each page's rank change between the top lists of consecutive days."""
    day = F.col("period_start").cast("date")
    rank = F.col("period_rank")
    null_rank = F.lit(None)
    # Emit each entry twice: as its own day's rank and as the next day's previous rank.
    stacked_ranks = F.stack(
        F.lit(2), day, rank, null_rank, F.date_add(day, 1), null_rank, rank
    )
    rank_pairs = fence(
        top_lists.select(
            *PAGE_KEY, stacked_ranks.alias("view_date", "day_rank", "previous_rank")
        )
        .groupBy("view_date", *PAGE_KEY)
        .agg(
            F.max("day_rank").alias("day_rank"),
            F.max("previous_rank").alias("previous_rank"),
        )
    )
    has_both_lists = (F.count("day_rank") > 0) & (F.count("previous_rank") > 0)
    comparable_dates = (
        rank_pairs.groupBy("view_date").agg(has_both_lists.alias("both")).filter("both")
    )
    rank_gain = F.col("previous_rank") - F.col("day_rank")
    movement = (
        F.when(F.isnull("previous_rank"), "entered")
        .when(F.isnull("day_rank"), "left")
        .when(rank_gain > 0, "up")
        .when(rank_gain < 0, "down")
        .otherwise("same")
    )
    # Small enough to broadcast: one row per calendar day.
    return rank_pairs.join(
        F.broadcast(comparable_dates), "view_date", "left_semi"
    ).withColumns({"movement": movement, "places_gained": rank_gain})


def find_streaks(top_lists: DataFrame) -> DataFrame:
    """Find each page's runs of consecutive calendar days in the top list (gaps and islands)."""
    row_number = F.row_number().over(Window.partitionBy(*PAGE_KEY).orderBy("view_date"))
    return (
        top_lists.select("*", date_of("period_start"))
        .withColumn("streak", F.date_sub("view_date", row_number))
        .groupBy(*PAGE_KEY, "streak")
        .agg(
            F.min("view_date").alias("first_date"),
            F.max("view_date").alias("last_date"),
            F.count("*").cast("int").alias("streak_days"),
            F.min("period_rank").alias("best_rank"),
            F.sum("pageviews").alias("pageviews"),
        )
        .drop("streak")
    )


def rolling_top(
    daily: DataFrame, window_days: int = 7, limit: int = TOP_RANKS
) -> DataFrame:
    """Return the top pages over a rolling window of `window_days` ending on each day with data."""
    daily = fence(daily).select(
        date_of("period_start", "day"), *PAGE_KEY, "bytes", "pageviews"
    )
    # Small enough to broadcast: one row per calendar day.
    days = F.broadcast(daily.select(F.col("day").alias("view_date")).distinct())
    window_ends = F.explode(F.sequence("day", F.date_add("day", window_days - 1)))
    # Partition by page first so that the exploded rows are aggregated without another shuffle.
    rolling_totals = (
        repartition_by_size(daily, PAGE_KEY, _SPAN_TASK_BYTES // window_days)
        .withColumn("view_date", window_ends)
        .join(days, "view_date", "left_semi")
        .groupBy("view_date", *PAGE_KEY)
        .agg(*sum_measures())
    )
    return top_pages(fence(rolling_totals), limit, "view_date", "week_rank")


def diff_top_lists(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return entries inserted, deleted or updated (rank or views) between two top list versions."""

    def select_with_prefix(top_lists: DataFrame, prefix: str) -> DataFrame:
        return top_lists.select(
            date_of("period_start"),
            *PAGE_KEY,
            F.col("period_rank").alias(f"{prefix}_rank"),
            F.col("pageviews").alias(f"{prefix}_pageviews"),
        )

    is_updated = (F.col("old_rank") != F.col("new_rank")) | (
        F.col("old_pageviews") != F.col("new_pageviews")
    )
    change_type = (
        F.when(F.isnull("old_rank"), "inserted")
        .when(F.isnull("new_rank"), "deleted")
        .when(is_updated, "updated")
    )
    return (
        select_with_prefix(old, "old")
        .join(select_with_prefix(new, "new"), ["view_date", *PAGE_KEY], "full")
        .withColumn("change", change_type)
        .filter(F.isnotnull("change"))
        .select(
            "view_date",
            *PAGE_KEY,
            "change",
            "old_rank",
            "new_rank",
            "old_pageviews",
            "new_pageviews",
        )
    )
