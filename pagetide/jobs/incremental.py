"""Incrementally update stored totals from files that have not been loaded yet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.functions.periods import Granularity, file_hour
from pagetide.jobs.running_totals import REJECTS, RunningTotals
from pagetide.operators.placement import PeriodPartitioner
from pagetide.operators.rollups import (
    PAGE_KEY,
    TOTALS_SCHEMA,
    aggregate_lines_with_rejects,
    sum_measures,
)
from pagetide.runtime import Save, materialize_with_metrics, staging_area
from pagetide.sources.deliveries import DELIVERY, DELIVERY_SCHEMA, Archive
from pagetide.sources.store import Table, TableStore, Transaction

LOADED_FILES = Table("loaded_files", DELIVERY_SCHEMA)
ROLLUPS = {
    granularity: RunningTotals(
        Table(
            granularity.adjective, f"{TOTALS_SCHEMA}, last_delivered_at timestamp_ntz"
        ),
        granularity,
        sums=("pageviews",),
        maxima=("bytes", "last_delivered_at"),
    ).amendable
    for granularity in Granularity
}


def find_new_deliveries(
    archive: Archive, store: TableStore, save: Save
) -> tuple[DataFrame, int]:
    """Return the deliveries that the store has not loaded yet, and their count.

    The result is materialized, so a file that arrives mid-run is left for the next run.
    """
    new_deliveries = archive.deliveries().join(
        store.read(LOADED_FILES), DELIVERY, "left_anti"
    )
    new_deliveries, metrics = materialize_with_metrics(
        new_deliveries, save, deliveries=F.count("*")
    )
    return new_deliveries, metrics["deliveries"]


def record_loaded(transaction: Transaction, deliveries: DataFrame) -> None:
    """Mark deliveries as loaded, in the same transaction that writes their data."""
    transaction.append(LOADED_FILES, deliveries)


def merge_new_files(
    archive: Archive, store: TableStore, hourly_layout: Granularity = Granularity.HOUR
) -> int:
    """Load new deliveries into the `hourly`, `daily`, `monthly` and `yearly` tables.

    Late and resent files all count toward the period in their file name. Each run appends its own
    totals to each period, so a new hour does not rewrite its month or year. The totals and the
    record of loaded files are committed atomically, so an interrupted or repeated run neither loses
    nor double-counts a file. Low-volume archives may partition hourly data by day, but a store's
    `hourly_layout` must never change. Returns the number of deliveries loaded.

    Each level takes one shuffle and is rolled up from the rows just written for the level below.
    """
    with staging_area(store.spark) as save:
        new_deliveries, count = find_new_deliveries(archive, store, save)
        if not count and store.snapshot().folders:
            return 0
        hour = Granularity.HOUR.label(file_hour(F.col("file_path")))
        lines_per_hour = dict(
            archive.line_counts(new_deliveries).groupBy(hour).sum("lines").collect()
        )
        last_delivered = F.max("delivered_at").alias("last_delivered_at")
        group = PeriodPartitioner(hourly_layout, lines_per_hour).group
        aggregated = aggregate_lines_with_rejects(
            archive.lines(new_deliveries), Granularity.HOUR, last_delivered, group=group
        )
        time = F.col("period_start")
        sort_cols = [*PAGE_KEY, "period_start"]
        with store.transaction() as transaction:
            label = F.when(F.isnull("reason"), hourly_layout.label(time))
            hourly_table = ROLLUPS[Granularity.HOUR]
            appended = transaction.append_placed(
                hourly_table, aggregated, label, sort_cols, other=REJECTS
            )
            for level in (Granularity.DAY, Granularity.MONTH, Granularity.YEAR):
                totals = _roll_up(appended, PeriodPartitioner(level, lines_per_hour))
                appended = transaction.append_placed(
                    ROLLUPS[level], totals, level.label(time), sort_cols
                )
            record_loaded(transaction, new_deliveries)
    return count


def _roll_up(totals: DataFrame, partitioner: PeriodPartitioner) -> DataFrame:
    truncated = totals.withColumn(
        "period_start", partitioner.layout.start(F.col("period_start"))
    )
    last_delivered = F.max("last_delivered_at").alias("last_delivered_at")
    return partitioner.group(truncated, "period_start", *PAGE_KEY).agg(
        *sum_measures(), last_delivered
    )
