"""Tiered retention: keep recent pageviews hourly, and roll up older ones by day or month."""

from collections import defaultdict
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.periods import Granularity, parse_period_start
from pagetide.jobs.incremental import find_new_deliveries, record_loaded
from pagetide.jobs.running_totals import REJECTS, RunningTotals
from pagetide.operators.rollups import (
    TOTALS_SCHEMA,
    aggregate_lines_with_rejects,
    select_rejects,
    select_totals,
)
from pagetide.runtime import materialize_with_metrics, run_concurrently, staging_area
from pagetide.sources.deliveries import Archive
from pagetide.sources.store import Table, TableStore, Transaction

HOUR = Granularity.HOUR
DAY = Granularity.DAY
MONTH = Granularity.MONTH
TIERS = {
    granularity: RunningTotals(
        Table(f"kept_by_{granularity.value}", TOTALS_SCHEMA),
        granularity,
        sums=("pageviews",),
        maxima=("bytes",),
    )
    for granularity in (HOUR, DAY, MONTH)
}


@dataclass(frozen=True)
class _Policy:
    """Retention cutoffs: the first day retained hourly, and the first retained at least daily."""

    hours_from: date
    days_from: date

    @classmethod
    def as_of(cls, latest_day: date, hourly_days: int, daily_months: int) -> "_Policy":
        year, month = divmod(
            max(12 * latest_day.year + latest_day.month - daily_months, 12), 12
        )
        hours_from = date.fromordinal(max(latest_day.toordinal() - hourly_days + 1, 1))
        return cls(hours_from, date(year, month + 1, 1))

    def tier_of(self, label: str) -> Granularity:
        day = parse_period_start(label).date()
        return (
            HOUR if day >= self.hours_from else DAY if day >= self.days_from else MONTH
        )

    def tier(self, time: Column) -> Column:
        """Return the tier value for a timestamp column, using the same rules as `tier_of`."""
        day = time.cast("date")
        hourly_case = F.when(day >= self.hours_from.isoformat(), HOUR.value)
        return hourly_case.when(day >= self.days_from.isoformat(), DAY.value).otherwise(
            MONTH.value
        )


def apply_retention(
    archive: Archive, store: TableStore, hourly_days: int = 14, daily_months: int = 3
) -> None:
    """Load new files and roll up expired periods into coarser totals.

    Counting back from the latest day with data, `hourly_days` are retained in `kept_by_hour`, the
    rest of `daily_months` calendar months in `kept_by_day`, and anything older in `kept_by_month`.
    Every pageview is in exactly one tier, including those from late files. Only periods that expire
    or receive new lines are read or written, in a single commit, so an interrupted run is safe to
    retry. Expired partitions are then listed in the store's `superseded` and may be deleted.
    """
    if min(hourly_days, daily_months) < 1:
        raise ValueError("both retention spans must be at least 1")
    with staging_area(store.spark) as save, store.transaction() as transaction:
        new_deliveries, _ = find_new_deliveries(archive, store, save)
        accepted_hour = F.when(F.isnull("reason"), HOUR.label(F.col("period_start")))
        aggregated, metrics = materialize_with_metrics(
            aggregate_lines_with_rejects(archive.lines(new_deliveries), HOUR),
            save,
            hours=F.collect_set(accepted_hour),
        )
        latest_hour = max(
            [*transaction.periods(TIERS[HOUR].table), *metrics["hours"]], default="0001"
        )
        policy = _Policy.as_of(
            parse_period_start(latest_hour).date(), hourly_days, daily_months
        )
        run_concurrently(
            store.spark,
            partial(
                _write_to_tiers,
                transaction,
                select_totals(aggregated),
                metrics["hours"],
                policy,
            ),
            partial(transaction.append, REJECTS, select_rejects(aggregated)),
            partial(record_loaded, transaction, new_deliveries),
        )


def read_retained_totals(store: TableStore) -> DataFrame:
    """Return the union of all retention tiers, with a `granularity` column identifying the tier."""
    snapshot = store.snapshot()
    tiers = (
        snapshot.read(tier.table).select(
            F.lit(granularity.value).alias("granularity"), "*"
        )
        for granularity, tier in TIERS.items()
    )
    return reduce(DataFrame.union, tiers)


def _write_to_tiers(
    transaction: Transaction, moving: DataFrame, hours: list[str], policy: _Policy
) -> None:
    """Merge new hourly totals and all expired periods into the tiers assigned by the policy."""
    labels = list(hours)
    for granularity, coarser_tiers in ((HOUR, (DAY, MONTH)), (DAY, (MONTH,))):
        table = TIERS[granularity].table
        expired = [
            period
            for period in transaction.periods(table)
            if policy.tier_of(period) in coarser_tiers
        ]
        moving = moving.unionByName(transaction.read(table, expired))
        transaction.drop_periods(table, expired)
        labels += expired
    periods_by_tier = defaultdict(set)
    for label in labels:
        periods_by_tier[policy.tier_of(label)].add(
            policy.tier_of(label).enclosing_label(label)
        )

    def merge_tier(granularity: Granularity) -> None:
        time = F.col("period_start")
        rows = moving.filter(policy.tier(time) == granularity.value)
        rows = rows.withColumn("period_start", granularity.start(time))
        TIERS[granularity].merge(transaction, rows, periods_by_tier[granularity])

    run_concurrently(
        transaction.spark,
        *(partial(merge_tier, granularity) for granularity in periods_by_tier),
    )
