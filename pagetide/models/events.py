"""Detect events: groups of pages that spike within hours of each other and share title terms.

Each page's spikes are sessionised into *surges*. Surges that share a term and start close together
form a *wave* if their rate is well above the term's background rate, so common words that always
appear in some spiking title create no links. Events are the connected components of waves that
share a surge. Surges are linked through waves rather than pairwise, so the cost stays linear even
when a bot makes a third of all pages spike at once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.numbers import argmax_label
from pagetide.functions.periods import hours_since_epoch
from pagetide.operators.graph import connected_components
from pagetide.operators.ranking import collect_top_n
from pagetide.operators.rollups import PAGE_KEY
from pagetide.operators.sharing import fence, join_lookup
from pagetide.operators.terms import term_counts, with_tokens
from pagetide.operators.trends import hourly_spikes, historical_geometric_mean
from pagetide.runtime import materialize

_SURGE_KEY = [*PAGE_KEY, "onset"]
# Minimum log-likelihood ratio of a wave's own rate to its term's background rate (e^5, about 150x).
_SURPRISE_THRESHOLD = 5
_TERMS_SHOWN = 5
_RUNNING_SHARE = 0.1


def find_events(
    hourly: DataFrame, min_views: int = 100, factor: int = 5, gap_hours: int = 6
) -> DataFrame:
    """Return one row per event of two or more pages, with its timing, size, top page and `terms`.

    A spike is an hour with at least `min_views` and `factor` times both the page's baseline and its
    usual views. Spikes at most `gap_hours` apart are grouped, and only views in spike hours are
    counted. An event spans the first to the last hour with at least 10% of its peak views, so a
    small surge nearby does not shift its start.
    """
    hourly = fence(hourly.drop("bytes"))
    archive_hours = (
        hourly.agg(F.count_distinct("period_start")).scalar().alias("archive_hours")
    )
    spikes = hourly_spikes(
        hourly,
        min_views,
        factor,
        usual_views=historical_geometric_mean(F.col("pageviews")),
    )
    spikes = spikes.filter(F.col("pageviews") >= factor * F.zeroifnull("usual_views"))
    surges = materialize(
        with_tokens(_group_into_surges(spikes, gap_hours)).select("*", archive_hours)
    )
    wave_members = materialize(_find_wave_members(surges, gap_hours))

    waves = F.sort_array(F.collect_list("wave")).alias("waves")
    waves_by_surge = fence(wave_members.groupBy(*_SURGE_KEY).agg(waves))
    first_wave = F.col("waves")[0]
    edges = waves_by_surge.select(
        first_wave.alias("node"), F.explode("waves").alias("other")
    ).distinct()
    components = materialize(
        connected_components(edges).withColumnRenamed("node", "wave")
    )

    def with_event_id(rows: DataFrame) -> DataFrame:
        event_id = F.xxhash64(F.coalesce("component", "wave"))
        return join_lookup(rows, components, ["wave"], "left").withColumn(
            "event_id", event_id
        )

    event_surges = with_event_id(
        surges.join(waves_by_surge, _SURGE_KEY).withColumn("wave", first_wave)
    )
    return _summarise_events(
        materialize(event_surges.select("event_id", *PAGE_KEY, "hours")),
        with_event_id(wave_members),
    )


def _with_run_start(
    rows: DataFrame,
    partition_cols: Sequence[str],
    hour_col: str,
    gap_hours: int,
    output_col: str,
) -> DataFrame:
    """Sessionise rows into runs with gaps of at most `gap_hours`, and add each run's start hour."""
    window = Window.partitionBy(*partition_cols).orderBy(hour_col)
    continues_run = F.col(hour_col) - F.lag(hour_col).over(window) <= gap_hours
    run_starts = rows.withColumn(
        output_col, F.when(continues_run, None).otherwise(F.col(hour_col))
    )
    return run_starts.withColumn(output_col, F.max(output_col).over(window))


def _group_into_surges(spikes: DataFrame, gap_hours: int) -> DataFrame:
    with_hour = spikes.withColumn("hour", hours_since_epoch(F.col("period_start")))
    hours = F.collect_list(F.struct("period_start", "pageviews")).alias("hours")
    return (
        _with_run_start(with_hour, PAGE_KEY, "hour", gap_hours, "onset")
        .groupBy(*_SURGE_KEY)
        .agg(hours)
    )


def _find_wave_members(surges: DataFrame, gap_hours: int) -> DataFrame:
    """Return one row per surge and `term` that belongs to a multi-page `wave`."""
    surge_terms = term_counts(surges.select(*_SURGE_KEY, "tokens", "archive_hours"))
    page_hash = F.xxhash64(*PAGE_KEY)
    onsets = surge_terms.groupBy("term", "onset", "archive_hours").agg(
        F.count("*").alias("surges"),
        F.min(page_hash).alias("one_page"),
        F.max(page_hash).alias("other_page"),
    )
    term_window = Window.partitionBy("term")
    wave_window = Window.partitionBy("term", "wave_start")
    span_hours = F.max("onset").over(wave_window) - F.col("wave_start") + gap_hours
    observed = F.sum("surges").over(wave_window)
    expected = F.sum("surges").over(term_window) * span_hours / F.col("archive_hours")
    is_significant = (observed > expected) & (
        observed * (F.ln(observed / expected) - 1) + expected >= _SURPRISE_THRESHOLD
    )
    has_multiple_pages = F.min("one_page").over(wave_window) != F.max(
        "other_page"
    ).over(wave_window)
    waves = (
        _with_run_start(onsets, ["term"], "onset", gap_hours, "wave_start")
        .withColumn("stands_out", has_multiple_pages & is_significant)
        .filter("stands_out")
        .select("term", "onset", F.concat_ws("@", "term", "wave_start").alias("wave"))
    )
    return join_lookup(surge_terms, waves, ["term", "onset"])


def _summarise_events(surges: DataFrame, surge_terms: DataFrame) -> DataFrame:
    spikes = surges.select(
        "event_id", F.struct(*PAGE_KEY).alias("page"), F.inline("hours")
    )

    def sum_views_by(column: str) -> DataFrame:
        return spikes.groupBy("event_id", column).agg(F.sum("pageviews").alias("views"))

    peak_views = F.max("views").over(Window.partitionBy("event_id"))
    active_hour = F.when(
        F.col("views") >= _RUNNING_SHARE * peak_views, F.col("period_start")
    )
    hourly_views = sum_views_by("period_start").withColumn("running", active_hour)
    event_stats = hourly_views.groupBy("event_id").agg(
        F.min("running").alias("start_hour"),
        argmax_label("period_start", "views").alias("peak_hour"),
        F.max("running").alias("last_hour"),
        F.sum("views").alias("pageviews"),
        F.max("views").alias("peak_pageviews"),
    )
    page_stats = (
        sum_views_by("page")
        .groupBy("event_id")
        .agg(
            F.count("*").alias("pages"),
            *(
                argmax_label("page", "views")[name].alias(f"top_{name}")
                for name in PAGE_KEY
            ),
        )
    )
    term_frequencies = surge_terms.groupBy("event_id", "term").count()
    order = [F.desc("count"), "term"]
    top_terms = collect_top_n(
        term_frequencies, ["event_id"], order, "term", "terms", _TERMS_SHOWN
    )
    return event_stats.join(page_stats, "event_id").join(top_terms, "event_id")
