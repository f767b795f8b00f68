"""Aggregate page totals by hour, day, month and year.

Totals have one row per `period_start`, `projectcode` and cleaned `pagename`. `pageviews` is the
sum and `bytes` the maximum over the page's input lines. Both measures can be re-aggregated, so
totals can be rolled up to a coarser granularity or merged incrementally with new data.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from pagetide.functions.periods import Granularity, hour_bit
from pagetide.operators.counts import validate_lines, with_clean_titles
from pagetide.operators.sharing import fence

PAGE_KEY = ["projectcode", "pagename"]
TOTALS_SCHEMA = (
    "period_start timestamp_ntz, projectcode string, pagename string, bytes bigint, "
    "pageviews bigint"
)


def sum_measures() -> list[Column]:
    """Return the aggregate expressions for page totals: max `bytes` and total `pageviews`."""
    return [F.max("bytes").alias("bytes"), F.sum("pageviews").alias("pageviews")]


def combine(totals: DataFrame) -> DataFrame:
    """Aggregate totals to one row per period and page."""
    return totals.groupBy("period_start", *PAGE_KEY).agg(*sum_measures())


def _with_period(counts: DataFrame, granularity: Granularity) -> DataFrame:
    hour = F.col("hour_start")
    start = hour if granularity is Granularity.HOUR else granularity.start(hour)
    return counts.withColumn("period_start", start)


def spelling_totals(counts: DataFrame, granularity: Granularity) -> DataFrame:
    """Aggregate `counts` by period and page without cleaning the titles."""
    return combine(_with_period(counts, granularity))


def page_totals(counts: DataFrame, granularity: Granularity) -> DataFrame:
    """Aggregate `counts` by period and page, merging the spelling variants of each title.

    Title cleaning is the most expensive step. Spellings repeat so often within a month that
    pre-aggregating and cleaning each one once is worth a second, much smaller shuffle.
    """
    if granularity in (Granularity.MONTH, Granularity.YEAR):
        return combine(with_clean_titles(spelling_totals(counts, granularity)))
    return spelling_totals(with_clean_titles(counts), granularity)


def aggregate_lines_with_rejects(
    lines: DataFrame,
    granularity: Granularity,
    *extra_aggs: Column,
    group: Callable[..., GroupedData] = lambda df, *keys: df.groupBy(*keys),
) -> DataFrame:
    """Aggregate page totals and rejected lines into one DataFrame in a single input scan.

    Split the result with `select_totals` and `select_rejects`. `extra_aggs` are computed alongside
    the standard measures. Pass `group` to control how rows are partitioned for the aggregation.
    """
    is_rejected = F.isnotnull("reason")
    rejection = F.when(is_rejected, F.struct("file_path", "line", "reason")).alias(
        "rejection"
    )
    validated = (
        _with_period(with_clean_titles(validate_lines(lines)), granularity)
        .withColumn("pageviews", F.when(~is_rejected, F.col("pageviews")))
        .select("*", rejection)
    )
    return (
        group(validated, "period_start", *PAGE_KEY, "rejection")
        .agg(*sum_measures(), *extra_aggs, F.count("*").alias("copies"))
        .select("*", "rejection.*")
        .drop("rejection")
    )


def select_totals(aggregated: DataFrame) -> DataFrame:
    """Select the page totals from the output of `aggregate_lines_with_rejects`."""
    return aggregated.filter(F.isnull("reason")).drop(
        "file_path", "line", "reason", "copies"
    )


def select_rejects(aggregated: DataFrame) -> DataFrame:
    """Select the rejected lines, with each line's occurrence count in its file as `copies`."""
    return aggregated.filter(F.isnotnull("reason")).select(
        "file_path", "line", "reason", "copies"
    )


def roll_up(totals: DataFrame, granularity: Granularity) -> DataFrame:
    """Roll up totals to a coarser granularity."""
    return combine(
        totals.withColumn("period_start", granularity.start(F.col("period_start")))
    )


def all_granularities(hourly: DataFrame) -> DataFrame:
    """Union the hourly, daily, monthly and yearly totals, labelled by a `granularity` column.

    Each level is rolled up from the previous one, so only the first processes the input lines.
    Grouping sets would give the same result but aggregate every line four times.
    """
    totals = fence(hourly)
    unioned = totals.select(F.lit(Granularity.HOUR.value).alias("granularity"), "*")
    for granularity in (Granularity.DAY, Granularity.MONTH, Granularity.YEAR):
        totals = fence(roll_up(totals, granularity))
        unioned = unioned.union(totals.select(F.lit(granularity.value), "*"))
    return unioned


def daily_views(cleaned_counts: DataFrame) -> DataFrame:
    """Sum `pageviews` by `view_date` and page, setting a bit in `hour_mask` for each active hour.

    The bitmasks show which hours have data without a second scan of the input.
    """
    return fence(
        cleaned_counts.groupBy(date_of("hour_start"), *PAGE_KEY).agg(
            F.sum("pageviews").alias("pageviews"),
            F.bit_or(hour_bit(F.col("hour_start"))).alias("hour_mask"),
        )
    )


def hourly_row_count() -> Column:
    """Return an aggregate that counts the hourly totals represented by `daily_views` rows."""
    return F.sum(F.bit_count("hour_mask"))


def project_hours(counts: DataFrame) -> DataFrame:
    """Sum `pageviews` by `projectcode` and `hour_start`."""
    total_views = F.sum("pageviews").alias("pageviews")
    return fence(counts.groupBy("projectcode", "hour_start").agg(total_views))


def date_of(timestamp_col: str, alias: str = "view_date") -> Column:
    """Cast a timestamp column to a date column named `alias`."""
    return F.col(timestamp_col).cast("date").alias(alias)


def with_year_and_month(monthly: DataFrame) -> DataFrame:
    """Replace `period_start` with zero-padded `year` and `month` columns."""
    fields = Granularity.MONTH.fields(F.col("period_start"))
    return monthly.select(*fields, "*").drop("period_start")


def with_calendar_fields(totals: DataFrame, granularity: Granularity) -> DataFrame:
    """Convert totals to the output schema: title, project, zero-padded period, other columns."""
    other_cols = [
        name for name in totals.columns if name not in ("period_start", *PAGE_KEY)
    ]
    output = totals.select(
        "pagename",
        "projectcode",
        *granularity.fields(F.col("period_start")),
        *other_cols,
    )
    return output.withColumnRenamed("period_rank", granularity.rank_column)
