"""Maintain daily totals in which a resent file supersedes the earlier file of the same name."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.functions.periods import Granularity, file_hour
from pagetide.jobs.running_totals import DAILY_TOTALS
from pagetide.operators.counts import accepted_counts
from pagetide.operators.ranking import top_n_per_group
from pagetide.operators.rollups import page_totals
from pagetide.runtime import run_concurrently, staging_area
from pagetide.sources.deliveries import DELIVERY, DELIVERY_SCHEMA, Archive
from pagetide.sources.store import Table, TableStore, distinct_periods

ACTIVE_FILES = Table("files_in_force", DELIVERY_SCHEMA)


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery for each file name, breaking ties by the greatest path."""
    with_name = deliveries.withColumn("name", F.substring_index("file_path", "/", -1))
    newest_first = [F.desc("delivered_at"), F.desc("file_path")]
    return top_n_per_group(with_name, ["name"], newest_first, "age", 1).select(
        *DELIVERY
    )


def apply_resent_files(archive: Archive, store: TableStore) -> list[str]:
    """Update the `daily` table to reflect the latest delivery of each file name.

    A max aggregate cannot be retracted, so each day with a new or replaced file is recomputed from
    the active files. Its rows may be updated, inserted or deleted; other days are untouched.
    Returns the rewritten days, or an empty list if there was nothing new.
    """
    latest = get_latest_deliveries(archive.deliveries())
    with staging_area(store.spark) as save:
        active_files = save(
            latest.withColumn("hour_start", file_hour(F.col("file_path"))).dropna()
        )
        return _recompute_changed_days(archive, store, active_files)


def _recompute_changed_days(
    archive: Archive, store: TableStore, active_files: DataFrame
) -> list[str]:
    day = Granularity.DAY.label(F.col("hour_start"))
    changed_days = distinct_periods(
        active_files.join(store.read(ACTIVE_FILES), DELIVERY, "left_anti"), day
    )
    if not changed_days:
        return []

    lines = archive.lines(active_files.filter(day.isin(changed_days)))
    daily_totals = page_totals(accepted_counts(lines), Granularity.DAY)
    table = DAILY_TOTALS.table
    label = DAILY_TOTALS.label
    with store.transaction() as transaction:
        run_concurrently(
            store.spark,
            partial(
                transaction.replace_periods, table, daily_totals, label, changed_days
            ),
            partial(transaction.replace, ACTIVE_FILES, active_files),
        )
    return changed_days
