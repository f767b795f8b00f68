"""Queries that replay the archive's deliveries through the jobs that maintain stored tables."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetide.functions.periods import Granularity
from pagetide.jobs.incremental import ROLLUPS, merge_new_files
from pagetide.jobs.resends import apply_resent_files
from pagetide.jobs.restatement import backfill_daily_lists, is_late
from pagetide.jobs.retention import apply_retention, read_retained_totals
from pagetide.jobs.running_totals import DAILY_TOTALS
from pagetide.operators.rollups import PAGE_KEY, date_of, with_calendar_fields
from pagetide.plans.inputs import open_store, read_lines
from pagetide.runtime import materialize
from pagetide.sources.deliveries import TableArchive


def _read_lines_and_deliveries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    lines = read_lines(spark, data_dir, for_parsing=False)
    return lines, materialize(TableArchive(lines).deliveries())


def _archive_snapshots(
    spark: SparkSession, data_dir: str, runs: int
) -> Iterator[TableArchive]:
    """Yield archive snapshots as of `runs` evenly spaced quantiles of the delivery times."""
    lines, deliveries = _read_lines_and_deliveries(spark, data_dir)
    quantiles = [run / runs for run in range(1, runs + 1)]
    cutoffs_col = F.percentile_approx("delivered_at", quantiles).cast("array<string>")
    (cutoffs,) = deliveries.select("delivered_at").distinct().agg(cutoffs_col).first()
    for cutoff in cutoffs or []:
        yield TableArchive(lines, deliveries.filter(F.col("delivered_at") <= cutoff))


def incremental_rollup_merge(
    spark: SparkSession, data_dir: str, runs: int = 3, keep_in: str | None = None
) -> DataFrame:
    """Load the archive incrementally in delivery order and return the stored monthly totals."""
    store = open_store(spark, keep_in)
    for snapshot in _archive_snapshots(spark, data_dir, runs):
        merge_new_files(snapshot, store, hourly_layout=Granularity.DAY)
    return with_calendar_fields(
        store.read(ROLLUPS[Granularity.MONTH]), Granularity.MONTH
    )


def archive_retention_job(
    spark: SparkSession, data_dir: str, runs: int = 3, keep_in: str | None = None
) -> DataFrame:
    """Apply retention over several runs and return the remaining hour, day and month totals."""
    store = open_store(spark, keep_in)
    for snapshot in _archive_snapshots(spark, data_dir, runs):
        apply_retention(snapshot, store)
    return read_retained_totals(store).select(
        "granularity", "period_start", *PAGE_KEY, "pageviews", "bytes"
    )


def replace_resent_files(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Load each file's first delivery, apply all resends, and return the stored daily totals."""
    by_file_name = Window.partitionBy(F.substring_index("file_path", "/", -1))
    delivery_number = F.row_number().over(
        by_file_name.orderBy("delivered_at", "file_path")
    )
    lines, deliveries = _read_lines_and_deliveries(spark, data_dir)
    first_deliveries = deliveries.withColumn("copy", delivery_number).filter(
        F.col("copy") == 1
    )
    store = open_store(spark, keep_in)
    for batch in (first_deliveries, deliveries):
        apply_resent_files(TableArchive(lines, batch), store)
    daily = store.read(DAILY_TOTALS.table)
    return daily.select(date_of("period_start"), *PAGE_KEY, "pageviews", "bytes")


def backfill_top_pages(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Backfill late-arriving files and return the changes to the published daily top 200."""
    lines, deliveries = _read_lines_and_deliveries(spark, data_dir)
    store = open_store(spark, keep_in)
    backfill_daily_lists(TableArchive(lines, deliveries.filter(~is_late())), store)
    return backfill_daily_lists(TableArchive(lines, deliveries), store)
