"""Data quality checks for the archive: count file contents, delivery delays and missing hours."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.numbers import sum_where
from pagetide.functions.periods import (
    ONE_HOUR,
    ONE_MICROSECOND,
    Granularity,
    file_hour,
    count_whole_units,
)
from pagetide.operators.counts import validate_lines
from pagetide.operators.rollups import date_of
from pagetide.operators.sharing import fence, repartition_by_size

# Target input size per duplicate-detection task: about 350,000 compressed lines.
_AUDIT_TASK_BYTES = 8 << 20


def parse_file_periods(lines: DataFrame) -> DataFrame:
    """Return each file's calendar fields and period start times, which are null if it is undated."""
    hour = F.col("hour_start")
    period_starts = [
        period.start(hour).alias(f"{period.value}_start") for period in Granularity
    ]
    return (
        lines.select("file_path")
        .distinct()
        .withColumn("hour_start", file_hour(F.col("file_path")))
        .select("file_path", *Granularity.HOUR.fields(hour), *period_starts)
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Count the accepted, rejected and duplicate lines in each file."""
    # Repartition first: duplicates are rare, so map-side aggregation would buffer a whole split.
    keys = ["file_path", "line"]
    occurrences = F.count("*").alias("copies")
    distinct_lines = (
        repartition_by_size(lines, keys, _AUDIT_TASK_BYTES)
        .groupBy(*keys)
        .agg(occurrences)
    )
    is_valid = F.isnull("reason")
    return (
        validate_lines(distinct_lines)
        .withColumn("views", F.when(is_valid, F.col("pageviews") * F.col("copies")))
        .groupBy("file_path")
        .agg(
            F.sum("copies").alias("line_count"),
            sum_where(is_valid, "copies").alias("accepted_lines"),
            sum_where(~is_valid, "copies").alias("rejected_lines"),
            F.sum(F.col("copies") - 1).alias("repeated_lines"),
            sum_where(is_valid, "views").alias("pageviews"),
            F.bool_and(is_valid).alias("passes_strict"),
        )
    )


def daily_delays(lines: DataFrame) -> DataFrame:
    """Return each day's file delivery delays and its latest delivery time.

    Delays are measured from the end of each file's hour. Lines are first deduplicated to one row
    per delivery, so the median is computed over only a few dozen values.
    """
    delay_minutes = (
        count_whole_units(F.col("delivered_at") - F.col("hour_start"), ONE_MICROSECOND)
        / 60e6
        - 60
    )
    distinct_file_count = F.size(F.collect_set(F.substring_index("file_path", "/", -1)))
    return (
        lines.select("file_path", "delivered_at")
        .distinct()
        .withColumn("hour_start", file_hour(F.col("file_path")))
        .transform(fence)
        .dropna()
        .groupBy(date_of("hour_start"))
        .agg(
            F.count("*").alias("deliveries"),
            (F.count("*") - distinct_file_count).alias("resent_deliveries"),
            F.median(delay_minutes).alias("median_delay_minutes"),
            F.max(delay_minutes).alias("max_delay_minutes"),
            F.max("delivered_at").alias("settled_at"),
        )
    )


def gaps(counts: DataFrame) -> DataFrame:
    """Return the ranges of missing hours between the first and last hour with counts.

    The unpartitioned window sorts only distinct hours, at most 8,784 per year of the archive.
    """
    hour = F.col("hour_start")
    next_hour = F.col("following")
    return (
        counts.select("hour_start")
        .distinct()
        .withColumn("following", F.lead(hour).over(Window.orderBy(hour)))
        .filter(next_hour > hour + ONE_HOUR)
        .select(
            (hour + ONE_HOUR).alias("first_missing"),
            (next_hour - ONE_HOUR).alias("last_missing"),
            (count_whole_units(next_hour - hour, ONE_HOUR) - 1).alias("hours_missing"),
        )
    )
