"""Incrementally maintained aggregate tables, and the daily top lists derived from them."""

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.periods import Granularity
from pagetide.operators.ranking import top_pages
from pagetide.operators.rollups import (
    TOTALS_SCHEMA,
    aggregate_lines_with_rejects,
    select_rejects,
    select_totals,
)
from pagetide.runtime import cached, run_concurrently
from pagetide.sources.store import Table, Transaction, distinct_periods

# A task writes one file for each period in its data.
_FILES_PER_TASK = 3


@dataclass(frozen=True)
class RunningTotals:
    """An aggregate table of `sums` and `maxima`, keyed by its other columns.

    The table is partitioned by its first column, a time, at `layout` granularity. Only partitions
    that receive new rows are read and rewritten.
    """

    table: Table
    layout: Granularity
    sums: tuple[str, ...] = ()
    maxima: tuple[str, ...] = ()

    @property
    def label(self) -> Column:
        """The partition label of each row."""
        return self.layout.label(F.col(self.table.schema.names[0]))

    def combine(self, rows: DataFrame) -> DataFrame:
        """Aggregate rows by key."""
        columns = self.table.schema.names
        aggregates = [F.sum(name).alias(name) for name in self.sums]
        aggregates += [F.max(name).alias(name) for name in self.maxima]
        keys = [name for name in columns if name not in self.sums + self.maxima]
        return rows.groupBy(*keys).agg(*aggregates).select(*columns)

    @property
    def amendable(self) -> Table:
        """A merge-on-read variant of the table: appended totals are aggregated when read."""
        return replace(self.table, combine=self.combine)

    def merge(
        self, transaction: Transaction, rows: DataFrame, periods: Collection[str]
    ) -> None:
        """Merge rows into the stored totals. All rows must fall within `periods`."""
        existing = transaction.read(self.table, periods)
        merged = self.combine(existing.union(rows.select(*existing.columns)))
        needs_rebalance = len(periods) > _FILES_PER_TASK
        transaction.replace_periods(
            self.table, merged, self.label, periods, rebalance=needs_rebalance
        )

    def absorb(self, transaction: Transaction, rows: DataFrame) -> list[str]:
        """Merge rows into the stored totals and return the labels of the affected periods."""
        with cached(self.combine(rows)) as new_totals:
            periods = distinct_periods(new_totals, self.label)
            self.merge(transaction, new_totals, periods)
        return periods


# Rejected lines, as returned by `rollups.select_rejects`.
REJECTS = Table(
    "quarantine", "file_path string, line string, reason string, copies bigint"
)
DAILY_TOTALS = RunningTotals(
    Table("daily", TOTALS_SCHEMA),
    Granularity.DAY,
    sums=("pageviews",),
    maxima=("bytes",),
)
DAILY_TOP_PAGES = Table("daily_top_pages", f"{TOTALS_SCHEMA}, period_rank int")


def ingest_lines(
    transaction: Transaction,
    lines: DataFrame,
    totals: RunningTotals,
    granularity: Granularity,
) -> list[str]:
    """Merge valid lines into the totals, quarantine the rest, and return the affected periods."""
    with cached(aggregate_lines_with_rejects(lines, granularity)) as aggregated:
        new_totals = select_totals(aggregated)
        affected_periods = distinct_periods(
            new_totals, granularity.label(F.col("period_start"))
        )
        partitions = set(map(totals.layout.enclosing_label, affected_periods))
        run_concurrently(
            transaction.spark,
            lambda: totals.merge(transaction, new_totals, partitions),
            lambda: transaction.append(REJECTS, select_rejects(aggregated)),
        )
    return affected_periods


def republish_top_pages(
    transaction: Transaction, days: Collection[str], rank_limit: int
) -> None:
    """Recompute and overwrite the top lists for `days` from their full stored totals."""
    top_lists = top_pages(transaction.read(DAILY_TOTALS.table, days), rank_limit)
    transaction.replace_periods(DAILY_TOP_PAGES, top_lists, DAILY_TOTALS.label, days)
