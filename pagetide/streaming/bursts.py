"""Detect per-client request bursts incrementally from the access-log stream."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.periods import Granularity, floor_time
from pagetide.operators.sharing import broadcast_if_small
from pagetide.runtime import cached
from pagetide.sources.store import Table, Transaction
from pagetide.streaming.requests import is_live

_RUN_SCHEMA = "client string, first_at timestamp_ntz, last_at timestamp_ntz, requests bigint, bytes bigint"
RUNS = Table("request_runs", _RUN_SCHEMA)
BURSTS = Table("bursts", _RUN_SCHEMA)


def _aggregate_runs(partial_runs: DataFrame) -> DataFrame:
    """Aggregate partial runs into one row per client and `run` key."""
    aggregated = partial_runs.groupBy("client", "run").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("requests").alias("requests"),
        F.sum("bytes").alias("bytes"),
    )
    return aggregated.drop("run")


def preaggregate_runs(log: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate each client's records in tumbling windows of length `gap`.

    Records in one window are less than `gap` apart, so they belong to the same run. Aggregation
    happens before the shuffle and reduces even the busiest client to one row per window.
    """
    requested_at = F.col("requested_at")
    return _aggregate_runs(
        log.dropna(subset=["client", "requested_at"]).select(
            "client",
            floor_time(requested_at, gap).alias("run"),
            requested_at.alias("first_at"),
            requested_at.alias("last_at"),
            F.lit(1).alias("requests"),
            F.zeroifnull("bytes").alias("bytes"),
        )
    )


def merge_runs(runs: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each client's runs that overlap or are at most `gap` apart."""
    window = Window.partitionBy("client").orderBy("first_at", "last_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = runs.withColumn("after_break", F.col("first_at") > max_previous_end + gap)
    return _aggregate_runs(
        flagged.withColumn("run", F.count_if("after_break").over(window))
    )


def _latest(runs: DataFrame) -> DataFrame:
    """Drop superseded runs, which are contained in another run of the same client."""
    window = Window.partitionBy("client").orderBy("first_at", F.desc("requests"))
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = runs.withColumn("is_old", F.col("last_at") <= max_previous_end)
    return flagged.filter(~F.col("is_old").eqNullSafe(True)).drop("is_old")


def update_bursts(
    transaction: Transaction,
    log: DataFrame,
    gap: timedelta = timedelta(seconds=10),
    min_requests: int = 30,
) -> None:
    """Update `bursts` with runs of at least `min_requests` that have no pause longer than `gap`.

    Runs of every size are stored, partitioned by end hour, so an out-of-order record can still
    merge two of them. Each batch reopens only the runs that its clients' records could extend and
    appends the merged results. Only the few bursts in the affected hours are rewritten.
    """
    end_hour = Granularity.HOUR.label(F.col("last_at"))
    with cached(preaggregate_runs(log.filter(is_live()), gap)) as new_runs:
        cutoffs = new_runs.groupBy("client").agg(
            (F.min("first_at") - gap).alias("reach")
        )
        earliest = F.min(Granularity.HOUR.label(F.col("reach")))
        n_clients, first_hour = cutoffs.agg(F.count("*"), earliest).first()
        if not n_clients:
            return
        hours = [hour for hour in transaction.periods(RUNS) if hour >= first_hour]
        stored = transaction.read(RUNS, hours).join(
            broadcast_if_small(cutoffs, n_clients), "client"
        )
        reopened = _latest(
            stored.filter(F.col("last_at") >= F.col("reach")).drop("reach")
        )
        with cached(merge_runs(reopened.union(new_runs), gap)) as runs:
            transaction.append_periods(RUNS, runs, end_hour)
            new_bursts = runs.filter(F.col("requests") >= min_requests)
            bursts = _latest(transaction.read(BURSTS, hours).union(new_bursts))
            transaction.replace_periods(BURSTS, bursts, end_hour, hours)
