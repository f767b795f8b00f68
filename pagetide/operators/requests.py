"""Extract page requests, build hourly snapshots and detect request floods from proxy access logs."""

import re
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.numbers import argmax_label, sum_where
from pagetide.functions.periods import Granularity, floor_time, hour_bit
from pagetide.operators.counts import with_clean_titles
from pagetide.operators.ranking import top_n_per_group
from pagetide.operators.rollups import PAGE_KEY, date_of, sum_measures
from pagetide.operators.sharing import fence, join_lookup

# The part of a page URL between the project code and the title.
PAGE_SITE = "encyclo.example/page"
FIRST_ERROR_STATUS = 400
# Minimum requests per client per minute to count as a flood.
FLOOD_MIN_REQUESTS = 30


def page_requests(log: DataFrame, site: str = PAGE_SITE) -> DataFrame:
    """Keep records whose `url` is `http://<projectcode>.<site>/<pagename>` and extract both fields.

    The title ends at the first `?` and is neither decoded nor cleaned.
    """
    url_pattern = rf"\Ahttp://[^.]++\.{re.escape(site)}/[^?]"
    project = F.substr(F.substring_index("url", ".", 1), F.lit(len("http://") + 1))
    title_and_query = F.substr("url", F.length(project) + len(f"http://.{site}/") + 1)
    return log.filter(F.col("url").rlike(url_pattern)).withColumns(
        {"projectcode": project, "pagename": F.substring_index(title_and_query, "?", 1)}
    )


def timestamped_requests(log: DataFrame, site: str = PAGE_SITE) -> DataFrame:
    """Return page requests with a non-null timestamp, adding their `hour_start`."""
    requests = page_requests(log.filter(F.isnotnull("requested_at")), site)
    return requests.withColumn(
        "hour_start", Granularity.HOUR.start(F.col("requested_at"))
    )


def count_requests(requests: DataFrame) -> DataFrame:
    """Aggregate timestamped requests into pageviews and bytes per hour, project and raw title."""
    return requests.groupBy("hour_start", *PAGE_KEY).agg(
        F.count("*").alias("pageviews"),
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"),
    )


def snapshot_counts(log: DataFrame, site: str = PAGE_SITE) -> DataFrame:
    """Build counts from the log, excluding pages whose whitespace would break the line format."""
    return count_requests(
        timestamped_requests(log, site).filter(~F.concat(*PAGE_KEY).rlike(r"[ \r\n]"))
    )


def deduplicate_requests(log: DataFrame) -> DataFrame:
    """Keep the earliest received record for each `request_id`."""
    return top_n_per_group(log, ["request_id"], ["received_at"], "copy", 1).drop("copy")


def _minute_start() -> Column:
    return floor_time(F.col("requested_at"), timedelta(minutes=1)).alias("minute_start")


def detect_floods(log: DataFrame, min_requests: int = FLOOD_MIN_REQUESTS) -> DataFrame:
    """Return each client and minute with at least `min_requests` requests, and its top URL."""
    return (
        deduplicate_requests(log)
        .dropna(subset=["client", "requested_at"])
        .groupBy("client", _minute_start(), "url")
        .agg(
            F.count("*").alias("hits"),
            F.count_if(F.col("http_status") >= FIRST_ERROR_STATUS).alias("failures"),
        )
        .groupBy("client", "minute_start")
        .agg(
            F.sum("hits").alias("requests"),
            F.count("url").alias("distinct_urls"),
            argmax_label("url", "hits").alias("top_url"),
            F.sum("failures").alias("failed_requests"),
        )
        .filter(F.col("requests") >= min_requests)
    )


def views_excluding_floods(
    log: DataFrame, min_requests: int = FLOOD_MIN_REQUESTS, site: str = PAGE_SITE
) -> DataFrame:
    """Return daily `pageviews` per page from the log, counting `flood_requests` separately."""
    flood_key = ["client", "minute_start"]
    requests = fence(
        deduplicate_requests(log).select(
            "requested_at", "client", "url", _minute_start()
        )
    )
    floods = requests.dropna(subset=flood_key).groupBy(*flood_key).count()
    floods = floods.filter(F.col("count") >= min_requests)
    hits = (
        with_clean_titles(timestamped_requests(requests, site))
        .groupBy(*flood_key, *PAGE_KEY)
        .agg(F.count("*").alias("hits"))
    )
    is_flood = F.isnotnull("count")
    return (
        join_lookup(hits, floods, flood_key, "left")
        .groupBy(date_of("minute_start"), *PAGE_KEY)
        .agg(
            sum_where(~is_flood, "hits").alias("pageviews"),
            sum_where(is_flood, "hits").alias("flood_requests"),
        )
    )


def coverage(counts: DataFrame, log_counts: DataFrame) -> DataFrame:
    """Return each project's ratio of logged to counted views for hours present in both sources."""
    from_log = F.col("from_log")
    columns = ["hour_start", "projectcode", "pageviews"]
    views_by_source = fence(
        counts.select(*columns, F.lit(False).alias("from_log"))
        .union(log_counts.select(*columns, F.lit(True)))
        .groupBy("hour_start", "projectcode")
        .agg(
            F.sum(F.when(~from_log, F.col("pageviews"))).alias("counted_views"),
            F.sum(F.when(from_log, F.col("pageviews"))).alias("logged_views"),
        )
    )
    in_both = (F.count("counted_views") > 0) & (F.count("logged_views") > 0)
    # Small enough to broadcast: one row per calendar hour.
    common_hours = F.broadcast(
        views_by_source.groupBy("hour_start").agg(in_both.alias("both")).filter("both")
    )
    return (
        views_by_source.join(common_hours, "hour_start", "left_semi")
        .fillna(0)
        .withColumn("coverage", F.try_divide("logged_views", "counted_views"))
    )


def fill_gaps_from_log(counts: DataFrame, log_counts: DataFrame) -> DataFrame:
    """Return daily totals, using `log_counts` to backfill hours entirely missing from `counts`."""
    hour_flag = hour_bit(F.col("hour_start"))
    daily = fence(
        with_clean_titles(counts)
        .groupBy(date_of("hour_start"), *PAGE_KEY)
        .agg(*sum_measures(), F.bit_or(hour_flag).alias("hour_mask"))
    )
    # Small enough to broadcast: one row per calendar day.
    day_masks = F.broadcast(
        daily.groupBy("view_date").agg(F.bit_or("hour_mask").alias("hour_mask"))
    )
    backfill_counts = (
        log_counts.select("*", date_of("hour_start"))
        .join(day_masks, "view_date", "left")
        .filter(F.zeroifnull("hour_mask").bitwiseAND(hour_flag) == 0)
    )
    columns = ["view_date", *PAGE_KEY, "pageviews", "bytes"]
    return (
        daily.select(*columns, F.lit(False).alias("from_log"))
        .union(with_clean_titles(backfill_counts).select(*columns, F.lit(True)))
        .groupBy("view_date", *PAGE_KEY)
        .agg(
            *sum_measures(),
            sum_where(F.col("from_log"), "pageviews").alias("log_pageviews"),
        )
        .select(*columns, "log_pageviews")
    )
