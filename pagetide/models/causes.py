"""Classify traffic spikes as organic reader traffic, bots or attacks.

The access log identifies the clients behind a spike, but covers only a few spikes. The counts cover
all of them, but provide only shape features: organic traffic persists, while scripted traffic
starts and stops abruptly, often gets small responses, and may request otherwise unvisited pages.
Spikes from both sources are therefore clustered by shape, and each cluster is labelled by a vote of
its members that appear in the log.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.numbers import argmax_label, sum_where
from pagetide.models.kmeans import with_clusters
from pagetide.operators.counts import with_clean_titles
from pagetide.operators.requests import (
    FIRST_ERROR_STATUS,
    timestamped_requests,
    deduplicate_requests,
)
from pagetide.operators.rollups import PAGE_KEY
from pagetide.operators.sharing import fence, join_lookup
from pagetide.operators.trends import (
    SPIKE_MIN_VIEWS,
    collected_hour_offsets,
    hourly_spikes,
    page_history_window,
    historical_geometric_mean,
    views_at_offset,
)
from pagetide.runtime import materialize

_PAGE_HOUR_KEY = ["period_start", *PAGE_KEY]
_NUM_SHAPE_CLUSTERS = 8
_LOOKAHEAD_HOURS = 3
# Minimum number of logged requests needed to classify a page-hour.
_MIN_REQUESTS = 10
# Requests per client, page and hour at which the client is assumed to be a script.
_SCRIPTED_REPEATS = 20
# The equivalent threshold for traces, which sample only a few dozen requests of a busy page.
_TRACED_REPEATS = 3
_NOT_FOUND = 404
# Minimum failure rate at which scripted traffic is classified as an attack.
_ATTACK_FAILURE_SHARE = 0.25
# Traffic that resumes after a gap is normal if it is below this multiple of the page's usual views.
_ORDINARY_RISE = 4
_PERSISTENCE_THRESHOLD = 0.25


def aggregate_log_by_hour(
    log: DataFrame, scripted_threshold: int = _SCRIPTED_REPEATS
) -> DataFrame:
    """Aggregate a log by page and hour, with the number of `clients` and an inferred `seen_cause`.

    Traffic that mostly gets 404s is attributed to bots. A client is scripted if it requests a page
    at least `scripted_threshold` times in an hour. Scripted traffic with a high failure rate is
    classified as an attack.
    """
    status = F.col("http_status")
    by_client = (
        with_clean_titles(timestamped_requests(deduplicate_requests(log)))
        .groupBy(F.col("hour_start").alias("period_start"), *PAGE_KEY, "client")
        .agg(
            F.count("*").alias("hits"),
            F.sum("bytes").alias("bytes"),
            F.count_if(status == _NOT_FOUND).alias("misses"),
            F.count_if((status >= FIRST_ERROR_STATUS) & (status != _NOT_FOUND)).alias(
                "failures"
            ),
        )
    )
    total_hits = F.sum("hits")
    scripted_hits = sum_where(
        F.isnotnull("client") & (F.col("hits") >= scripted_threshold), "hits"
    )
    cause = (
        F.when(2 * F.sum("misses") > total_hits, "robot")
        .when(2 * scripted_hits <= total_hits, "readers")
        .when(F.sum("failures") >= _ATTACK_FAILURE_SHARE * total_hits, "attack")
        .otherwise("robot")
    )
    return by_client.groupBy(*_PAGE_HOUR_KEY).agg(
        total_hits.alias("pageviews"),
        F.zeroifnull(F.sum("bytes")).alias("bytes"),
        F.count("client").alias("clients"),
        cause.alias("seen_cause"),
    )


def _clip_to_unit_interval(value: Column) -> Column:
    return F.when(value < 0, 0.0).when(value > 1, 1.0).otherwise(value)


def _extract_spike_features(
    hourly: DataFrame, source: str, min_views: int
) -> DataFrame:
    """Return spikes with a `shape` vector of three scale-invariant features in [0, 1].

    `persistence` is the fraction of the increase sustained through both of the next two collected
    hours, so traffic that resumes after a gap does not count. It is null if no hour in the
    lookahead window was collected.
    """
    hourly, views = fence(hourly), F.col("pageviews")
    response_size = F.try_divide("bytes", views)
    spikes = hourly_spikes(
        hourly,
        min_views,
        usual_views=historical_geometric_mean(views),
        usual_reply=historical_geometric_mean(response_size),
        later=F.array(
            *(views_at_offset(offset) for offset in range(1, _LOOKAHEAD_HOURS + 1))
        ),
        hours_seen=F.count("*").over(page_history_window()),
    )
    spikes = join_lookup(
        spikes,
        collected_hour_offsets(hourly, 1, _LOOKAHEAD_HOURS),
        ["period_start"],
        "left",
    )
    usual_views = F.zeroifnull("usual_views")
    next_views = F.transform(
        F.slice("collected", 1, 2), lambda offset: F.element_at("later", offset)
    )
    base_views = F.when(views >= _ORDINARY_RISE * usual_views, usual_views).otherwise(0)
    # Exclude earlier spikes so that repeated scripted bursts do not count as regular readership.
    earlier_spikes = (
        F.row_number().over(Window.partitionBy(*PAGE_KEY).orderBy("period_start")) - 1
    )
    non_spike_hours = F.col("hours_seen") - earlier_spikes
    features = {
        "persistence": _clip_to_unit_interval(
            F.try_divide(F.array_min(next_views) - base_views, views - base_views)
        ),
        "reply_size": _clip_to_unit_interval(
            F.coalesce(F.try_divide(response_size, "usual_reply"), F.lit(1.0))
        ),
        "familiarity": 1 - 1 / (non_spike_hours + 1),
    }
    return spikes.withColumns(features).select(
        F.lit(source).alias("source"),
        "*",
        (
            (views < _ORDINARY_RISE * usual_views) & (non_spike_hours > earlier_spikes)
        ).alias("ordinary"),
        # Round the features so that near-identical spikes are not split across clusters.
        F.array(*(F.round(name, 1) for name in features)).alias("shape"),
    )


def _label_clusters(spikes: DataFrame) -> DataFrame:
    """Return each cluster's `likely_cause` by a vote of its log-labelled spikes, and their count.

    A heuristic based on the cluster's mean features adds half a vote, so every cluster is labelled.
    """
    heuristic_cause = (
        F.when(F.avg("persistence") >= _PERSISTENCE_THRESHOLD, "readers")
        .when(F.avg("familiarity") >= 0.5, "attack")
        .otherwise("robot")
    )
    anomalies = spikes.filter(~F.col("ordinary"))
    votes = (
        anomalies.dropna(subset="seen_cause")
        .select("cluster_id", "seen_cause", F.lit(2).alias("halves"))
        .union(anomalies.groupBy("cluster_id").agg(heuristic_cause, F.lit(1)))
    )
    vote_totals = votes.groupBy("cluster_id", "seen_cause").agg(
        F.sum("halves").alias("halves")
    )
    return vote_totals.groupBy("cluster_id").agg(
        argmax_label("seen_cause", "halves").alias("likely_cause"),
        F.floor(F.sum("halves") / 2).alias("witnesses"),
    )


def explain_spikes(
    hourly: DataFrame,
    log: DataFrame,
    traces: DataFrame | None = None,
    min_views: int = SPIKE_MIN_VIEWS,
) -> DataFrame:
    """Label every spike in the counts or the log with a `cause`: `readers`, `robot` or `attack`.

    `basis` is `log` if the clients were observed, `history` if the page only returned to its usual
    level, `shape` if the spike's cluster has log-labelled members (`witnesses`), and `rule` if only
    the shape heuristic applies. Otherwise, such as in the latest hour or before an outage, `basis`
    is null and the cause is `undetermined`. `traces` has the same format as the log, but samples
    only a few dozen requests per hour of a busy page.
    """
    count_spikes = _extract_spike_features(hourly, "counts", min_views)
    if traces is not None:
        hourly_traces = aggregate_log_by_hour(traces, _TRACED_REPEATS).filter(
            F.col("pageviews") >= _MIN_REQUESTS
        )
        count_spikes = count_spikes.join(
            hourly_traces.drop("pageviews", "bytes"), _PAGE_HOUR_KEY, "left"
        )
    log_spikes = _extract_spike_features(
        aggregate_log_by_hour(log), "log", _MIN_REQUESTS
    )
    # Only some proxies send logs, so the log labels a spike in the counts only if it also spikes.
    page_hour_window = Window.partitionBy(*_PAGE_HOUR_KEY)
    spikes = count_spikes.unionByName(log_spikes, allowMissingColumns=True).withColumns(
        {name: F.max(name).over(page_hour_window) for name in ("clients", "seen_cause")}
    )
    spikes = materialize(spikes)
    has_shape = F.isnotnull("persistence")
    clustered = with_clusters(
        spikes.filter(has_shape),
        "shape",
        ["source", *_PAGE_HOUR_KEY],
        _NUM_SHAPE_CLUSTERS,
    )
    # Safe to broadcast: one row per cluster.
    labelled = clustered.join(
        F.broadcast(_label_clusters(clustered)), "cluster_id", "left"
    )
    is_ordinary = F.col("ordinary")
    basis = (
        F.when(F.isnotnull("seen_cause"), "log")
        .when(is_ordinary, "history")
        .when(F.col("witnesses") > 0, "shape")
        .when(has_shape, "rule")
    )
    cause = F.coalesce("seen_cause", F.when(is_ordinary, "readers"), "likely_cause")
    return labelled.unionByName(
        spikes.filter(~has_shape), allowMissingColumns=True
    ).select(
        "source",
        F.col("period_start").alias("hour_start"),
        *PAGE_KEY,
        "pageviews",
        "baseline",
        "usual_views",
        "persistence",
        "clients",
        F.coalesce(cause, F.lit("undetermined")).alias("cause"),
        basis.alias("basis"),
        F.when(basis == "shape", F.col("witnesses")).alias("witnesses"),
    )
