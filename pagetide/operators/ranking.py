"""Ranking and top-N operators that avoid shuffling a whole period into one task.

A window over all rows would sort each period in a single task, and Spark's window group limit
cannot prune ties. Instead, only the distinct view counts are ranked, and the ranks are joined back
to the rows. There are few distinct counts: n of them require about n^2/2 total views.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.operators.sharing import fence

TOP_RANKS = 200
# Maximum number of view counts to broadcast per period and in total (64 MB).
_BROADCAST_RANKS = 500
_BROADCAST_COUNTS = 8_000_000


def _ranked_counts(
    rows: DataFrame, group_cols: Sequence[str], name: str, limit: int | None
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(F.desc("pageviews"))
    distinct_counts = rows.select(*group_cols, "pageviews").distinct()
    ranks = distinct_counts.withColumn(name, F.dense_rank().over(window))
    return ranks if limit is None else ranks.filter(F.col(name) <= limit)


def with_dense_rank(
    rows: DataFrame, group_cols: Sequence[str], name: str, limit: int | None = None
) -> DataFrame:
    """Add the dense rank by `pageviews` descending, keeping ranks up to `limit` with all ties.

    Supports any number of groups, but `group_cols` must not contain nulls. AQE broadcasts the
    ranks if they are small enough, and otherwise splits partitions skewed by large ties.
    """
    rows = fence(rows)
    ranks = _ranked_counts(rows, group_cols, name, limit)
    return rows.join(ranks, [*group_cols, "pageviews"]).select(*rows.columns, name)


def top_pages(
    totals: DataFrame,
    limit: int | None = TOP_RANKS,
    period: str = "period_start",
    name: str = "period_rank",
    periods: int = 0,
) -> DataFrame:
    """Return the most viewed rows per calendar `period` with their dense rank, including ties.

    For small limits, each period's top view counts are broadcast to avoid reshuffling `totals`.
    Decades of daily periods fit in that broadcast; for hourly data, pass the number of `periods`.
    `totals` is read twice, so it should be materialized or wrapped in `sharing.fence`.
    """
    if limit is None or limit > _BROADCAST_RANKS or limit * periods > _BROADCAST_COUNTS:
        return with_dense_rank(totals, [period], name, limit)
    sorted_counts = F.sort_array(F.collect_list("pageviews"), asc=False).alias(
        "leading"
    )
    top_counts = (
        _ranked_counts(totals, [period], name, limit).groupBy(period).agg(sorted_counts)
    )
    rank = F.array_position("leading", F.col("pageviews")).cast("int")
    return (
        totals.join(F.broadcast(top_counts), period)
        .filter(F.col("pageviews") >= F.element_at("leading", -1))
        .select(*totals.columns, rank.alias(name))
    )


def top_hourly_pages(totals: DataFrame, limit: int | None = TOP_RANKS) -> DataFrame:
    """Apply `top_pages` to materialized hourly totals, counting the distinct hours first."""
    return top_pages(
        totals, limit, periods=totals.select("period_start").distinct().count()
    )


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    name: str,
    limit: int,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1.

    Spark applies the limit in each task before the shuffle, so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return rows.withColumn(name, row_number).filter(F.col(name) <= limit)


def collect_top_n(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    column: str,
    name: str,
    limit: int,
) -> DataFrame:
    """Collect the first `limit` values of `column` in each group into an ordered array."""
    ordered_values = F.sort_array(F.collect_list(F.struct("place", column)))[column]
    top_rows = top_n_per_group(rows, group_cols, order_by, "place", limit)
    return top_rows.groupBy(*group_cols).agg(ordered_values.alias(name))
