"""Approximate aggregations using mergeable sketches whose size is independent of traffic volume."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.periods import Granularity
from pagetide.operators.counts import with_clean_titles
from pagetide.operators.rollups import PAGE_KEY, date_of

# 2^14 registers give a standard error of about 0.8% and use at most 16 KB.
_HLL_PRECISION = 14
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# At this size, the frequent-items sketch's count error is below 0.03% of the total item count.
_TRACKED_PAGES = 10_000


def _distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values of `column` into a HyperLogLog sketch.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), _HLL_PRECISION
    )


def daily_page_sketches(counts: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of the cleaned titles for each project and day."""
    return (
        with_clean_titles(counts)
        .groupBy(date_of("hour_start"), "projectcode")
        .agg(_distinct_sketch("pagename").alias("sketch"))
    )


def distinct_page_estimates(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct pages per project by day, month and year."""
    periods = [
        F.struct(
            F.lit(granularity.value).alias("granularity"),
            granularity.start(F.col("view_date")).alias("period_start"),
        )
        for granularity in (Granularity.DAY, Granularity.MONTH, Granularity.YEAR)
    ]
    return (
        sketches.select(F.inline(F.array(*periods)), "projectcode", "sketch")
        .groupBy("granularity", "period_start", "projectcode")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_pages"))
    )


def view_quantiles(hourly: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate hourly pageview quantiles per month and project, with rank error <= 1/`accuracy`."""
    month = Granularity.MONTH.start(F.col("period_start")).alias("period_start")
    quantiles = F.percentile_approx("pageviews", list(_QUANTILES.values()), accuracy)
    return hourly.groupBy(month, "projectcode").agg(
        F.count("*").alias("page_hours"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        F.max("pageviews").alias("max_pageviews"),
    )


def heavy_hitters(requests: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find pages whose estimated share of a day's timestamped requests is at least `min_share`.

    The default includes every page with a share of at least 0.5% and none below 0.4%.
    """
    # Cleaned titles contain no slashes, so the first slash delimits the title and project code.
    page_key = F.concat_ws("/", "pagename", "projectcode")
    top_k = F.lit(min(math.ceil(2 / min_share), _TRACKED_PAGES))
    key_parts = F.split("item", "/", 2)
    return (
        with_clean_titles(requests)
        .groupBy(date_of("requested_at"))
        .agg(
            F.call_function(
                "approx_top_k", page_key, top_k, F.lit(_TRACKED_PAGES)
            ).alias("leaders"),
            F.count("*").alias("day_requests"),
        )
        .select("view_date", "day_requests", F.inline("leaders"))
        .filter(F.col("count") >= min_share * F.col("day_requests"))
        .select(
            "view_date",
            key_parts[1].alias("projectcode"),
            key_parts[0].alias("pagename"),
            F.col("count").alias("approx_requests"),
            "day_requests",
        )
    )


def estimate_page_audiences(requests: DataFrame) -> DataFrame:
    """Count timestamped requests and estimate distinct clients per page and day."""
    approx_clients = F.least(
        F.hll_sketch_estimate(_distinct_sketch("client")), F.count("client")
    )
    return (
        with_clean_titles(requests)
        .groupBy(date_of("requested_at"), *PAGE_KEY)
        .agg(F.count("*").alias("requests"), approx_clients.alias("approx_clients"))
    )
