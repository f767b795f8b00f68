"""Project-level traffic shares, weekly profiles, anomalies and outage estimates.

Most operators take the output of `rollups.project_hours`, which reduces even the largest project to
one row per hour before any shuffle. An hour is *collected* if any project has a row for it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.numbers import array_sum, ratio_or_zero
from pagetide.functions.periods import ONE_HOUR, hour_bit
from pagetide.operators.counts import with_clean_titles
from pagetide.operators.rollups import date_of
from pagetide.operators.sharing import fence, join_lookup

_HOURS_PER_WEEK = 7 * 24


def daily_shares(counts: DataFrame, projects: DataFrame) -> DataFrame:
    """Return each project's daily distinct pages, views, bytes sent and share of total views."""
    traffic = fence(
        with_clean_titles(counts)
        .groupBy(date_of("hour_start"), "projectcode")
        .agg(
            F.count_distinct("pagename").alias("pages"),
            F.sum("pageviews").alias("pageviews"),
            F.sum("bytes").alias("bytes_sent"),
        )
    )
    # Small enough to broadcast: one row per calendar day.
    daily_totals = F.broadcast(
        traffic.groupBy("view_date").agg(F.sum("pageviews").alias("day_views"))
    )
    return join_lookup(
        traffic.join(daily_totals, "view_date"), projects, ["projectcode"], "left"
    ).select(
        "view_date",
        "projectcode",
        "lang",
        "site_family",
        "pages",
        "pageviews",
        "bytes_sent",
        F.try_divide("pageviews", "day_views").alias("share"),
    )


def weekly_profiles(hourly: DataFrame, projects: DataFrame) -> DataFrame:
    """Return each project's mean views per collected hour, by local weekday and hour."""
    with_slot = hourly.withColumn(
        "slot", F.weekday("hour_start") * 24 + F.hour("hour_start")
    )
    week_slots = (
        with_slot.groupBy("slot")
        .agg(F.count_distinct("hour_start").alias("collected_hours"))
        .agg(F.collect_list(F.struct("slot", "collected_hours")))
    )
    views_by_slot = (
        with_slot.groupBy("projectcode", "slot")
        .agg(F.sum("pageviews").alias("views"))
        .groupBy("projectcode")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "views"))).alias("views")
        )
    )
    utc_offset = F.zeroifnull(F.col("utc_offset_hours") % _HOURS_PER_WEEK)
    local_slot = F.pmod(F.col("slot") + utc_offset, F.lit(_HOURS_PER_WEEK))
    views = F.zeroifnull(F.try_element_at("views", "slot"))
    return (
        join_lookup(views_by_slot, projects, ["projectcode"], "left")
        .withColumn("week", week_slots.scalar())
        .select("*", F.inline("week"))
        .select(
            "projectcode",
            (F.floor(local_slot / 24) + 1).cast("int").alias("local_weekday"),
            (local_slot % 24).alias("local_hour"),
            "collected_hours",
            views.alias("pageviews"),
            (views / F.col("collected_hours")).alias("mean_pageviews"),
        )
    )


def detect_anomalies(
    hourly: DataFrame, min_hours: int = 7, mad_threshold: int = 5
) -> DataFrame:
    """Return the hours in which a project's views are outliers for that hour of day.

    An outlier is more than `mad_threshold` median absolute deviations (MAD) from the median. A
    project with no row for a collected hour is treated as having zero views.
    """
    group_cols = ["projectcode", "hour_of_day"]
    with_hour = hourly.withColumn("hour_of_day", F.hour("hour_start"))
    # Small enough to broadcast: 24 rows, each with at most one entry per calendar day.
    calendar = F.broadcast(
        with_hour.groupBy("hour_of_day")
        .agg(F.collect_set("hour_start").alias("collected"))
        .filter(F.size("collected") >= min_hours)
    )

    def zero_fill(hour: Column) -> Column:
        return F.struct(
            hour.alias("hour_start"), F.lit(0).cast("bigint").alias("pageviews")
        )

    inactive_hours = F.transform(
        F.array_except("collected", "active.hour_start"), zero_fill
    )
    window = Window.partitionBy(*group_cols)
    deviation = F.col("pageviews") - F.col("typical")
    return (
        with_hour.groupBy(*group_cols)
        .agg(F.collect_list(F.struct("hour_start", "pageviews")).alias("active"))
        .join(calendar, "hour_of_day")
        # Mostly inactive groups have a median and MAD of 0, so drop them before zero-filling.
        .filter(2 * F.size("active") >= F.size("collected"))
        .select(*group_cols, F.inline(F.concat("active", inactive_hours)))
        .withColumn("typical", F.median("pageviews").over(window))
        .withColumn("spread", F.median(F.abs(deviation)).over(window))
        .filter(
            (F.col("spread") > 0) & (F.abs(deviation) > mad_threshold * F.col("spread"))
        )
        .withColumn("direction", F.when(deviation > 0, "surge").otherwise("drop"))
        .drop("hour_of_day")
    )


def estimate_outage_views(
    hourly: DataFrame, min_hours: int = 12, iterations: int = 10
) -> DataFrame:
    """Impute each project's views for missing hours on days with at least `min_hours` collected.

    Views are modelled as a daily level times an hour-of-day factor, fitted by alternating updates.
    Days with the same collected hours affect the factors only through their sum, so each project
    is fitted from a single row: 24 hourly sums and one sum per outage pattern.
    """
    with_day = hourly.select("*", date_of("hour_start", "day"))
    day_masks = (
        with_day.groupBy("day")
        .agg(F.bit_or(hour_bit(F.col("hour_start"))).alias("mask"))
        .filter(F.bit_count("mask") >= min_hours)
    )
    views = F.when(F.isnull("mask"), 0).otherwise(F.greatest("pageviews", F.lit(0)))
    # Small enough to broadcast: one row per calendar day.
    observations = with_day.join(F.broadcast(day_masks), "day", "left").withColumn(
        "views", views
    )

    def sum_views_by(key: Column, output_col: str) -> DataFrame:
        entry = F.when(F.isnotnull("key"), F.struct("key", "views"))
        return (
            observations.groupBy("projectcode", key.alias("key"))
            .agg(F.sum("views").alias("views"))
            .groupBy("projectcode")
            .agg(F.map_from_entries(F.collect_list(entry)).alias(output_col))
        )

    has_outage = F.bit_count("mask") < 24
    outage_days = day_masks.filter(has_outage).agg(
        F.collect_list(F.struct("day", "mask"))
    )
    previous_factors = F.aggregate(
        F.array_repeat(F.lit(0), iterations - 1),
        F.array_repeat(F.lit(1.0), 24),
        lambda factors, _: _refit_factors(factors),
    )
    fitted = fence(
        sum_views_by(F.hour("hour_start"), "by_hour")
        .join(sum_views_by(F.col("mask"), "by_mask"), "projectcode")
        .join(sum_views_by(F.when(has_outage, F.col("day")), "by_day"), "projectcode")
        .withColumn("earlier_factors", previous_factors)
        .withColumn("factors", _refit_factors(F.col("earlier_factors")))
    )
    day_views = F.zeroifnull(F.try_element_at("by_day", "day"))
    return (
        fitted.withColumn("outage_days", outage_days.scalar())
        .select("*", F.inline("outage_days"))
        .withColumn(
            "level", _daily_level(day_views, F.col("mask"), F.col("earlier_factors"))
        )
        .select("*", F.posexplode("factors").alias("hour", "factor"))
        .filter(F.getbit("mask", "hour") == 0)
        .select(
            "projectcode",
            (F.col("day").cast("timestamp_ntz") + F.col("hour") * ONE_HOUR).alias(
                "hour_start"
            ),
            (F.col("level") * F.col("factor")).alias("estimated_pageviews"),
        )
    )


def _daily_level(views: Column, mask: Column, factors: Column) -> Column:
    """Divide `views` by the sum of the factors for the collected hours."""
    collected_factors = F.filter(factors, lambda _, hour: F.getbit(mask, hour) == 1)
    return ratio_or_zero(views, array_sum(collected_factors))


def _refit_factors(factors: Column) -> Column:
    """Compute daily levels from `factors`, then divide each hour's views by its summed levels."""
    levels = F.transform_values(
        "by_mask", lambda mask, views: _daily_level(views, mask, factors)
    )

    def add_level(acc: Column, entry: Column) -> Column:
        mask, level = entry.key, entry.value
        return F.transform(
            acc, lambda total, hour: total + level * F.getbit(mask, hour)
        )

    exposure = F.aggregate(
        F.map_entries(levels), F.array_repeat(F.lit(0.0), 24), add_level
    )
    return F.transform(
        exposure,
        lambda total, hour: ratio_or_zero(F.try_element_at("by_hour", hour), total),
    )
