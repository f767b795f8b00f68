"""Detect trends and spikes by comparing views against a trailing baseline.

Baselines are normalized by collected hours, so an outage is not mistaken for a traffic change.
Window partitions hold one row per day or hour of a page or term, so popular keys cause no skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pagetide.functions.numbers import widen_count
from pagetide.functions.periods import ONE_HOUR, hours_since_epoch
from pagetide.operators.ranking import top_n_per_group
from pagetide.operators.rollups import PAGE_KEY
from pagetide.operators.sharing import fence, join_lookup

SPIKE_MIN_VIEWS = 1_000
SPIKE_FACTOR = 10
_BASELINE_HOURS = 24
_MIN_BASELINE_HOURS = 12


def collected_hours_per_day(daily: DataFrame) -> DataFrame:
    """Count the `hours` with data for any page on each `view_date`."""
    return daily.groupBy("view_date").agg(
        F.bit_count(F.bit_or("hour_mask")).alias("hours")
    )


def lookback_window(lookback_days: int, *key_cols: str) -> WindowSpec:
    """Return a window over the calendar days before each `view_date`, partitioned by `key_cols`."""
    by_day = Window.partitionBy(*key_cols).orderBy(F.unix_date("view_date"))
    return by_day.rangeBetween(-lookback_days, -1)


def with_expected_views(
    views: DataFrame,
    key_cols: Sequence[str],
    hours_per_day: DataFrame,
    lookback_days: int = 7,
) -> DataFrame:
    """Add each key's expected daily views, based on its `pageviews` in the lookback window.

    `expected` is the lookback total scaled to the day's collected hours. `scaled_views` and
    `scaled_expected` are the actual and expected views multiplied by the lookback hours, which
    allows exact integer comparison. Days with no collected hours in the window are dropped.
    """
    lookback_hours = F.sum("hours").over(lookback_window(lookback_days))
    lookback_views = F.sum("pageviews").over(lookback_window(lookback_days, *key_cols))
    # With one row per calendar day, this is small enough to sort in one partition and broadcast.
    calendar = F.broadcast(
        hours_per_day.withColumn("earlier_hours", lookback_hours).dropna()
    )
    return (
        views.withColumn("earlier_views", F.zeroifnull(lookback_views))
        .join(calendar, "view_date")
        .withColumn(
            "scaled_views",
            widen_count(F.col("pageviews")) * F.col("earlier_hours").cast("int"),
        )
        .withColumn(
            "scaled_expected", widen_count(F.col("earlier_views")) * F.col("hours")
        )
        .withColumn(
            "expected", F.col("scaled_expected").cast("double") / F.col("earlier_hours")
        )
    )


def top_gainers(
    with_expected: DataFrame, key_cols: Sequence[str], limit: int = 25
) -> DataFrame:
    """Return each day's top keys by `gain`, among those with at least twice the expected views."""
    scaled_gain = F.col("scaled_views") - F.col("scaled_expected")
    gainers = with_expected.filter(
        (F.col("pageviews") > 0)
        & (F.col("scaled_views") >= F.col("scaled_expected") * 2)
    ).withColumn("gain", scaled_gain.cast("double") / F.col("earlier_hours"))
    return top_n_per_group(
        gainers, ["view_date"], [scaled_gain.desc(), *key_cols], "trend_rank", limit
    )


def page_hours_window(start: int, end: int) -> WindowSpec:
    """Return a per-page range window for `hourly_spikes`, from hour offset `start` to `end`."""
    return Window.partitionBy(*PAGE_KEY).orderBy("hour").rangeBetween(start, end)


def page_history_window() -> WindowSpec:
    """Return a window over all preceding rows of a page, for use with `hourly_spikes`."""
    return page_hours_window(Window.unboundedPreceding, -1)


def historical_geometric_mean(metric: Column) -> Column:
    """Return the geometric mean of `metric` over a page's preceding rows, for `hourly_spikes`.

    It ignores hours with no row, is robust to past spikes, and is null for a page's first row.
    """
    return F.expm1(
        F.avg(F.log1p(F.greatest(metric, F.lit(0)))).over(page_history_window())
    )


def hourly_spikes(
    hourly: DataFrame,
    min_views: int = SPIKE_MIN_VIEWS,
    factor: int = SPIKE_FACTOR,
    **window_cols: Column,
) -> DataFrame:
    """Return the hourly totals that reach `min_views` and `factor` times the page's `baseline`.

    The baseline is the page's mean over the collected hours in the previous 24, and requires at
    least 12 of them. A collected hour with no row for the page counts as zero views. `window_cols`
    adds extra window columns, which are computed before non-spike rows are filtered out.
    """
    hourly = fence(hourly).withColumn("hour", hours_since_epoch(F.col("period_start")))
    following_hours = F.explode(
        F.sequence(F.col("hour") + 1, F.col("hour") + _BASELINE_HOURS)
    )
    coverage = (
        hourly.select("hour")
        .distinct()
        .select(following_hours.alias("hour"))
        .groupBy("hour")
        .agg(F.count("*").cast("int").alias("baseline_hours"))
        .filter(F.col("baseline_hours") >= _MIN_BASELINE_HOURS)
    )
    baseline_window = page_hours_window(-_BASELINE_HOURS, -1)
    window_cols["earlier_views"] = F.zeroifnull(
        F.sum("pageviews").over(baseline_window)
    )
    candidates = hourly.withColumns(window_cols).filter(F.col("pageviews") >= min_views)
    views = widen_count(F.col("pageviews"))
    lookback_views = widen_count(F.col("earlier_views"))
    return (
        join_lookup(candidates, coverage, ["hour"])
        .filter(views * F.col("baseline_hours") >= lookback_views * factor)
        .withColumn("baseline", F.col("earlier_views") / F.col("baseline_hours"))
        .drop("hour", "earlier_views")
    )


def views_at_offset(hours: int) -> Column:
    """Return a page's views at the given hour offset (0 if missing), for `hourly_spikes`."""
    return F.zeroifnull(F.sum("pageviews").over(page_hours_window(hours, hours)))


def collected_hour_offsets(hourly: DataFrame, start: int, end: int) -> DataFrame:
    """List the `collected` hour offsets from `start` to `end`, relative to each `period_start`."""
    offset = F.explode(F.sequence(F.lit(start), F.lit(end))).alias("offset")
    offsets = hourly.select("period_start").distinct().select("period_start", offset)
    origin = (F.col("period_start") - F.lit(ONE_HOUR) * F.col("offset")).alias(
        "period_start"
    )
    return offsets.groupBy(origin).agg(
        F.sort_array(F.collect_list("offset")).alias("collected")
    )


def monthly_views_without_short_spikes(
    hourly: DataFrame, factor: int = SPIKE_FACTOR
) -> DataFrame:
    """Sum monthly `pageviews`, moving short-spike views above the baseline to `blip_pageviews`.

    A short spike is one hour or two adjacent hours totaling at least `SPIKE_MIN_VIEWS`, each with
    at least `factor` times both the baseline and the views on either side of the spike. The next
    hour must have been collected. Organic traffic does not drop off this abruptly. The baseline is
    the page's median over the collected hours in the previous 24, so past spikes do not inflate it.
    """
    hourly = fence(hourly.drop("bytes"))
    views = F.col("pageviews")
    hour = F.col("period_start")
    candidates = (
        hourly.withColumn("peak", F.max(views).over(Window.partitionBy(*PAGE_KEY)))
        .filter(F.col("peak") >= SPIKE_MIN_VIEWS / 2)
        .withColumn("hour", hours_since_epoch(hour))
        .withColumn(
            "nearby",
            F.array(*(widen_count(views_at_offset(offset)) for offset in range(-2, 3))),
        )
        .withColumn(
            "earlier",
            F.collect_list(views).over(page_hours_window(-_BASELINE_HOURS, -1)),
        )
    )
    baseline_hours = F.size(F.filter("collected", lambda offset: offset < 0))
    zero_padding = F.array_repeat(
        F.lit(0).cast("bigint"), baseline_hours - F.size("earlier")
    )
    median = F.get(
        F.sort_array(F.concat("earlier", zero_padding)),
        ((baseline_hours - 1) / 2).cast("int"),
    )

    def is_short_spike(first: int, last: int) -> Column:
        offsets = first - 1, first, last, last + 1
        before, start, end, after = (F.col("nearby")[offset + 2] for offset in offsets)
        return (
            F.array_contains("collected", last + 1)
            & ((start if first == last else start + end) >= SPIKE_MIN_VIEWS)
            & (F.least(start, end) > 0)
            & (F.least(start, end) >= F.greatest(before, after, "level") * factor)
        )

    short_spikes = (
        join_lookup(
            candidates,
            collected_hour_offsets(hourly, -_BASELINE_HOURS, 2),
            ["period_start"],
        )
        .filter(baseline_hours >= _MIN_BASELINE_HOURS)
        .withColumn("level", median)
        .transform(fence)
        .filter(is_short_spike(0, 0) | is_short_spike(-1, 0) | is_short_spike(0, 1))
        .select(hour, *PAGE_KEY, (views - F.col("level")).alias("excess"))
    )
    excess = F.zeroifnull(F.sum("excess"))
    return (
        hourly.unionByName(short_spikes, allowMissingColumns=True)
        .groupBy(F.trunc(hour.cast("date"), "month").alias("month_start"), *PAGE_KEY)
        .agg((F.sum(views) - excess).alias("pageviews"), excess.alias("blip_pageviews"))
    )
