"""Interval merging for matched spans within a document."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EMPTY_SPANS = "cast(array() AS array<struct<start: bigint, stop: bigint>>)"


def merge_spans(matches: DataFrame, *keys: str) -> DataFrame:
    """Merge overlapping or adjacent half-open spans `[start, stop)` within each document.

    Returns the document's `keys`, its sorted `spans` and `n_covered`, the number of positions
    covered. The size of each group is bounded by the length of its document.
    """
    start = F.col("start").cast("bigint")
    stop = F.col("stop").cast("bigint")
    span_window = Window.partitionBy(*keys).orderBy("start", "stop")
    prev_max_stop = F.max(stop).over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        matches.withColumn("after_gap", start > prev_max_stop)
        .withColumn("span", F.count_if("after_gap").over(span_window))
        .groupBy(*keys, "span")
        .agg(F.min(start).alias("start"), F.max(stop).alias("stop"))
    )
    return merged.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"),
        F.sum(stop - start).alias("n_covered"),
    )
