"""Micro-batch update functions for the access-log stream. Pass one to `runner.start`.

Lateness is computed from each record's event time and arrival time, so results do not depend on
micro-batch boundaries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.periods import (
    ONE_HOUR,
    ONE_MICROSECOND,
    Granularity,
    count_whole_units,
)
from pagetide.jobs.running_totals import RunningTotals
from pagetide.operators.matching import TITLE_KEY, deduplicate_pages, decoded_views
from pagetide.operators.requests import (
    PAGE_SITE,
    count_requests,
    timestamped_requests,
    deduplicate_requests,
    page_requests,
)
from pagetide.runtime import cached, materialize_bucketed, run_concurrently
from pagetide.sources.store import Table, Transaction, distinct_periods
from pagetide.sources.tables import SCHEMAS

# An hour's snapshot closes one hour after the hour has ended.
SNAPSHOT_DEADLINE = 2 * ONE_HOUR
# Records delayed by this much or more are too old for the live views.
LIVE_DELAY = ONE_HOUR
_REQUEST_BUCKETS = 4_096

REQUESTS = Table("requests", SCHEMAS["access_log"])
QUARANTINE = Table("set_aside", f"{SCHEMAS['access_log']}, reason string")
LATE_RECORDS = Table("late_records", SCHEMAS["access_log"])

_PROJECT_HOUR = "hour_start timestamp_ntz, projectcode string"
SNAPSHOTS = RunningTotals(
    Table(
        "snapshots", f"{_PROJECT_HOUR}, pagename string, pageviews bigint, bytes bigint"
    ),
    Granularity.HOUR,
    sums=("pageviews", "bytes"),
)
LATENESS = RunningTotals(
    Table(
        "lateness",
        f"{_PROJECT_HOUR}, on_time_records bigint, late_records bigint, max_delay_micros bigint",
    ),
    Granularity.DAY,
    sums=("on_time_records", "late_records"),
    maxima=("max_delay_micros",),
)
DUMP_MATCHES = RunningTotals(
    Table(
        "dump_matches",
        f"{_PROJECT_HOUR}, requests bigint, direct_requests bigint, redirect_requests bigint, "
        "unmatched_requests bigint",
    ),
    Granularity.DAY,
    sums=("requests", "direct_requests", "redirect_requests", "unmatched_requests"),
)


def is_on_time() -> Column:
    """Return whether a record arrived before its snapshot closed; null if it has no timestamp."""
    hour_start = Granularity.HOUR.start(F.col("requested_at"))
    return F.col("received_at") < hour_start + SNAPSHOT_DEADLINE


def is_live() -> Column:
    """Return whether a record is recent enough for the live views; null if it has no timestamp."""
    return F.col("received_at") < F.col("requested_at") + LIVE_DELAY


def update_snapshots(
    transaction: Transaction, log: DataFrame, site: str = PAGE_SITE
) -> None:
    """Count on-time page requests in `snapshots`; quarantine late or undated ones in `set_aside`."""
    reason = F.when(F.isnull("requested_at"), "undated").when(~is_on_time(), "late")
    quarantined = page_requests(
        log.withColumn("reason", reason).dropna(subset="reason"), site
    )
    counts = count_requests(timestamped_requests(log.filter(is_on_time()), site))
    run_concurrently(
        transaction.spark,
        lambda: SNAPSHOTS.absorb(transaction, counts),
        lambda: transaction.append(QUARANTINE, quarantined),
    )


def update_unique_requests(
    transaction: Transaction, log: DataFrame, bucket_ids: int = 1 << 13
) -> None:
    """Deduplicate by request id, appending only the first record for each id to `requests`.

    Ranges of `bucket_ids` consecutive ids are assigned to buckets round-robin, so that value must
    never change for a store. A batch reads only the ids in its own buckets, however late a
    duplicate arrives, and each bucket compacts its small files independently.
    """
    id_range = F.call_function("div", F.col("request_id"), F.lit(bucket_ids))
    bucket = F.format_string("%04d", F.pmod(id_range, F.lit(_REQUEST_BUCKETS)))
    with cached(deduplicate_requests(log)) as records:
        existing = transaction.read(REQUESTS, distinct_periods(records, bucket))
        transaction.append_periods(
            REQUESTS, records.join(existing, "request_id", "left_anti"), bucket
        )


def update_lateness(
    transaction: Transaction, log: DataFrame, site: str = PAGE_SITE
) -> None:
    """Count on-time and late page requests in `lateness`; append late ones to `late_records`."""
    requests = timestamped_requests(log, site)
    delay = count_whole_units(
        F.col("received_at") - F.col("requested_at"), ONE_MICROSECOND
    )
    metrics = requests.withColumns(
        {
            "on_time_records": is_on_time().cast("bigint"),
            "late_records": (~is_on_time()).cast("bigint"),
            "max_delay_micros": delay,
        }
    )
    run_concurrently(
        transaction.spark,
        lambda: LATENESS.absorb(transaction, metrics),
        lambda: transaction.append(LATE_RECORDS, requests.filter(~is_on_time())),
    )


def materialize_page_lookup(dump: DataFrame) -> DataFrame:
    """Materialize the current page per project and title, bucketed to avoid per-batch shuffles."""
    return materialize_bucketed(
        deduplicate_pages(dump).select(*TITLE_KEY, "page_is_redirect"), TITLE_KEY
    )


def update_dump_matches(
    transaction: Transaction, log: DataFrame, pages: DataFrame, site: str = PAGE_SITE
) -> None:
    """Update `dump_matches` with counts of direct, redirect and unmatched requests.

    `pages` must have one row per project and title, as returned by `materialize_page_lookup`.
    """
    titles = decoded_views(
        count_requests(timestamped_requests(log, site)), ["hour_start"]
    )
    is_redirect = F.col("page_is_redirect")
    conditions = {
        "requests": F.lit(True),
        "direct_requests": ~is_redirect,
        "redirect_requests": is_redirect,
        "unmatched_requests": is_redirect.isNull(),
    }
    joined = titles.join(pages, TITLE_KEY, "left").withColumns(
        {
            name: F.when(cond, F.col("pageviews")).otherwise(0)
            for name, cond in conditions.items()
        }
    )
    DUMP_MATCHES.absorb(transaction, joined)
