"""Detect hot pages by counting requests in sliding windows over the access-log stream."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.functions.periods import Granularity, from_utc_ntz, to_utc_ntz
from pagetide.jobs.running_totals import RunningTotals
from pagetide.operators.counts import with_clean_titles
from pagetide.operators.requests import PAGE_SITE, page_requests
from pagetide.operators.rollups import PAGE_KEY
from pagetide.sources.store import Table, Transaction
from pagetide.streaming.requests import LIVE_DELAY, is_live

# A window's count only increases, so the maximum is always the latest value.
HOT_PAGES = RunningTotals(
    Table(
        "hot_pages",
        "window_start timestamp_ntz, projectcode string, pagename string, requests bigint",
    ),
    Granularity.HOUR,
    maxima=("requests",),
)


def hot_windows(
    log: DataFrame,
    min_requests: int = 20,
    length: timedelta = timedelta(minutes=10),
    slide: timedelta = timedelta(minutes=5),
    site: str = PAGE_SITE,
) -> DataFrame:
    """Return the windows in which a page has at least `min_requests` live requests.

    Spark retains a window's state until no more live records can fall in it. Counts are exact
    when the log arrives in `received_at` order.
    """

    def with_watermark(
        records: DataFrame, time_column: str, *columns: str
    ) -> DataFrame:
        events = records.select(
            from_utc_ntz(F.col(time_column)).alias("time"), *columns
        )
        return events.withWatermark("time", _interval(LIVE_DELAY))

    live_requests = with_clean_titles(page_requests(log.filter(is_live()), site))
    # A proxy whose clock runs ahead must not close windows early. Spark uses the minimum of two
    # watermarks, so add a branch that emits no rows and is watermarked on the collector's clock.
    collector_watermark = with_watermark(log, "received_at").filter(F.isnull("time"))
    return (
        with_watermark(live_requests, "requested_at", *PAGE_KEY)
        .unionByName(collector_watermark, allowMissingColumns=True)
        .groupBy(F.window("time", _interval(length), _interval(slide)), *PAGE_KEY)
        .agg(F.count("*").alias("requests"))
        .filter(F.col("requests") >= min_requests)
        .select(
            to_utc_ntz(F.col("window.start")).alias("window_start"),
            *PAGE_KEY,
            "requests",
        )
    )


def update_hot_pages(transaction: Transaction, windows: DataFrame) -> None:
    """Merge a micro-batch of `hot_windows` output into the `hot_pages` table."""
    HOT_PAGES.absorb(transaction, windows)


def _interval(duration: timedelta) -> str:
    return f"{duration.total_seconds():.0f} seconds"
