"""Backfill late-arriving files into published daily top lists."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.periods import Granularity, file_hour
from pagetide.jobs.incremental import find_new_deliveries, record_loaded
from pagetide.jobs.running_totals import (
    DAILY_TOP_PAGES,
    DAILY_TOTALS,
    ingest_lines,
    republish_top_pages,
)
from pagetide.operators.ranking import TOP_RANKS
from pagetide.operators.toplists import diff_top_lists
from pagetide.runtime import run_concurrently, staging_area
from pagetide.sources.deliveries import Archive
from pagetide.sources.store import Table, TableStore

PUBLICATION_DELAY = timedelta(hours=2)

LATEST_CHANGES = Table(
    "latest_changes",
    "view_date date, projectcode string, pagename string, change string, old_rank int, "
    "new_rank int, old_pageviews bigint, new_pageviews bigint",
)


def is_late(delay: timedelta = PUBLICATION_DELAY) -> Column:
    """Return whether a delivery arrived at least `delay` after its day ended; null if undated."""
    day_start = Granularity.DAY.start(file_hour(F.col("file_path")))
    return F.col("delivered_at") >= day_start + (timedelta(days=1) + delay)


def backfill_daily_lists(
    archive: Archive, store: TableStore, rank_limit: int = TOP_RANKS
) -> DataFrame:
    """Load new files into the daily top lists and return every entry that changed.

    Only the affected days are republished, in a single commit. The changes also remain in the
    `latest_changes` table until another run finds new files.
    """
    snapshot = store.snapshot()
    with staging_area(store.spark) as save:
        new_deliveries, count = find_new_deliveries(archive, store, save)
        if not count:
            return snapshot.read(LATEST_CHANGES, periods=[])
        with store.transaction() as transaction:

            def restate_lists() -> None:
                lines = archive.lines(new_deliveries)
                days = ingest_lines(transaction, lines, DAILY_TOTALS, Granularity.DAY)
                republish_top_pages(transaction, days, rank_limit)
                old, new = (
                    version.read(DAILY_TOP_PAGES, days)
                    for version in (snapshot, transaction)
                )
                transaction.replace(LATEST_CHANGES, diff_top_lists(old, new))

            run_concurrently(
                store.spark,
                restate_lists,
                lambda: record_loaded(transaction, new_deliveries),
            )
    return store.read(LATEST_CHANGES)
