"""Micro-batch update functions for a stream of count files. Pass one to `runner.start`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.functions.numbers import widen_count
from pagetide.functions.periods import ONE_HOUR, Granularity
from pagetide.jobs.running_totals import (
    DAILY_TOTALS,
    RunningTotals,
    ingest_lines,
    republish_top_pages,
)
from pagetide.operators.ranking import TOP_RANKS
from pagetide.operators.rollups import PAGE_KEY, TOTALS_SCHEMA
from pagetide.operators.sharing import join_lookup
from pagetide.operators.trends import SPIKE_FACTOR, SPIKE_MIN_VIEWS
from pagetide.sources.store import Table, Transaction

HOURLY = Table("hourly", TOTALS_SCHEMA)
ALERTS = Table(
    "spike_alerts",
    "hour_start timestamp_ntz, projectcode string, pagename string, pageviews bigint, "
    "previous_pageviews bigint",
)


def _ingest_hourly_lines(
    transaction: Transaction, lines: DataFrame, layout: Granularity
) -> list[str]:
    totals = RunningTotals(HOURLY, layout, sums=("pageviews",), maxima=("bytes",))
    return ingest_lines(transaction, lines, totals, Granularity.HOUR)


def update_hourly_views(
    transaction: Transaction, lines: DataFrame, layout: Granularity = Granularity.HOUR
) -> None:
    """Update the `hourly` table, partitioned at the `layout` granularity."""
    _ingest_hourly_lines(transaction, lines, layout)


def update_top_pages(
    transaction: Transaction, lines: DataFrame, rank_limit: int = TOP_RANKS
) -> None:
    """Update the `daily` and `daily_top_pages` tables."""
    days = ingest_lines(transaction, lines, DAILY_TOTALS, Granularity.DAY)
    republish_top_pages(transaction, days, rank_limit)


def update_spike_alerts(
    transaction: Transaction,
    lines: DataFrame,
    layout: Granularity = Granularity.HOUR,
    min_views: int = SPIKE_MIN_VIEWS,
    factor: int = SPIKE_FACTOR,
) -> None:
    """Update `spike_alerts` with the pages whose views spiked hour over hour.

    A file can insert, update or delete alerts for its own hour and the following hour.
    """
    hours = _ingest_hourly_lines(transaction, lines, layout)
    affected = {
        layout.enclosing_label(hour, shift) for hour in hours for shift in (0, 1)
    }
    preceding = {layout.enclosing_label(period, -1) for period in affected}

    candidates = transaction.read(HOURLY, affected).filter(
        F.col("pageviews") >= min_views
    )
    previous = transaction.read(HOURLY, affected | preceding).select(
        (F.col("period_start") + ONE_HOUR).alias("period_start"),
        *PAGE_KEY,
        F.col("pageviews").alias("previous_pageviews"),
    )
    alerts = (
        join_lookup(
            candidates,
            previous.select("period_start").distinct(),
            ["period_start"],
            "left_semi",
        )
        .join(previous, ["period_start", *PAGE_KEY], "left")
        .fillna(0, ["previous_pageviews"])
        .filter(F.col("pageviews") >= widen_count(F.col("previous_pageviews")) * factor)
        .withColumnRenamed("period_start", "hour_start")
    )
    transaction.replace_periods(
        ALERTS, alerts, layout.label(F.col("hour_start")), affected
    )
