"""Test the ML models on held-out data and on synthetic traffic with known structure."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from pagetide.models import causes, events, forecast, languages, rhythms, topics
from pagetide.models.kmeans import with_clusters
from pagetide.operators.rollups import TOTALS_SCHEMA
from pagetide.operators.terms import build_corpus_from_daily, title_corpus, with_tokens
from pagetide.plans import learning
from pagetide.plans.inputs import read_daily_views
from pagetide.sources.tables import SCHEMAS, read_table
from tests.support import (
    assert_same_rows,
    data_dir,
    make_df,
    hour,
    make_access_log_record,
    rows,
)


def create_hourly_totals_df(spark, views: dict[tuple[str, int], int]):
    totals = [
        (hour(n), "qal", title, 100 * count, count)
        for (title, n), count in views.items()
    ]
    return make_df(spark, totals, TOTALS_SCHEMA)


def scatter(vectors: list[dict]) -> float:
    """Return the sum of squared distances from sparse vectors to their centroid."""
    vector_sum = Counter()
    for vector in vectors:
        vector_sum.update(vector)
    sum_of_squares = sum(value**2 for vector in vectors for value in vector.values())
    return sum_of_squares - sum(value**2 for value in vector_sum.values()) / len(
        vectors
    )


def explained_variance_ratio(assignments: list[tuple[int, dict]]) -> float:
    members = defaultdict(list)
    for cluster_id, vector in assignments:
        members[cluster_id].append(vector)
    return 1 - sum(map(scatter, members.values())) / scatter(
        [vector for _, vector in assignments]
    )


@pytest.mark.parametrize(
    "query",
    [
        learning.title_clusters,
        learning.title_language_classifier,
        learning.forecast_daily_views,
        learning.daily_rhythm_clusters,
        learning.spike_causes,
    ],
)
def test_models_handle_small_edge_case_dataset(spark, odd_tables, query):
    result_rows = rows(query(spark, odd_tables))
    assert result_rows
    assert all(
        math.isfinite(value)
        for row in result_rows
        for value in row
        if isinstance(value, float)
    )


def test_daily_profile_clusters_separate_morning_and_evening_peaks(spark):
    views = {
        (f"{name} {page}", n): 100 if n % 24 == peak_hour else 1 + page
        for name, peak_hour in (("morning", 7), ("evening", 20))
        for page in range(4)
        for n in range(72)
    }
    views |= {("too rare", n): 5 for n in range(71)} | {
        ("unread", n): 0 for n in range(72)
    }
    result_rows = rhythms.cluster_daily_profiles(
        create_hourly_totals_df(spark, views), clusters=2
    ).collect()
    assignments = {(row.pagename.split()[0], row.cluster_id) for row in result_rows}
    assert assignments in (
        {("morning", 0), ("evening", 1)},
        {("morning", 1), ("evening", 0)},
    )
    (morning_row,) = [row for row in result_rows if row.pagename == "morning 0"]
    assert morning_row.pageviews == 369
    assert morning_row.profile == pytest.approx(
        [(300 if h == 7 else 3) / 369 for h in range(24)]
    )


def test_topic_model_recovers_disjoint_vocabularies(spark, store):
    rng = random.Random(1)
    titles = {
        " ".join(f"{topic}{n}" for n in rng.sample(range(12), 5))
        for topic in ("sea", "sky") * 300
    }
    corpus_df = title_corpus(
        create_hourly_totals_df(spark, {(title, 0): 1 for title in titles | {"the"}})
    )
    result_rows = rows(
        topics.fit_topics(corpus_df, store, topics=2), "pagename", "top_terms"
    )
    assert [title for title, _ in result_rows] == sorted(titles)
    assert all(
        {term[:3] for term in terms} == {title[:3]} for title, terms in result_rows
    )


def test_topic_model_is_robust_to_burst_of_junk_titles(spark, store):
    rng = random.Random(1)
    views = {
        (" ".join(f"{topic}{n}" for n in rng.sample(range(8), 4)), n): 1
        for topic in ("sea", "sky") * 20
        for n in range(200)
    }
    views |= {(f"tool fetch x{n}", 7): 1 for n in range(1_000)}
    corpus_df = title_corpus(create_hourly_totals_df(spark, views))
    topics_df = topics.fit_topics(corpus_df, store, topics=2)
    top_term_prefixes = {terms[0][:3] for (terms,) in rows(topics_df, "top_terms")}
    assert top_term_prefixes == {"sea", "sky"}
    reassigned_df = topics.assign_topics(
        with_tokens(corpus_df.select("pagename")), store
    )
    assert rows(reassigned_df, "pagename", "topic_id") == rows(
        topics_df, "pagename", "topic_id"
    )


def test_kmeans_converges_to_nearest_centroid_assignments(spark):
    points_df = make_df(
        spark, [(n, [n**0.5]) for n in range(3_000)], "id int, profile array<double>"
    )
    members = defaultdict(list)
    for row in with_clusters(points_df, "profile", ["id"], 12).collect():
        members[row.cluster_id] += row.profile
    centroids = {
        cluster_id: sum(values) / len(values) for cluster_id, values in members.items()
    }
    for cluster_id, values in members.items():
        assert all(
            min(centroids, key=lambda c: abs(centroids[c] - value)) == cluster_id
            for value in values
        )


def test_language_classifier_accuracy_on_held_out_pages(spark, store):
    dump_df = read_table(spark, data_dir("sf0.01"), "page_dump")
    codes_df = read_table(spark, data_dir("sf0.01"), "project_codes")
    predictions_df = languages.train_and_evaluate(dump_df, codes_df, store)
    held_out = [row for row in predictions_df.collect() if row.lang]
    assert all(row.page_id % 5 == 0 for row in held_out)
    accuracy = sum(row.lang == row.predicted_lang for row in held_out) / len(held_out)
    assert accuracy > 0.85
    assert_same_rows(rows(store.read(languages.ACCURACY)), [(len(held_out), accuracy)])
    model = PipelineModel.load(store.snapshot().model_location(languages.MODEL))
    assert rows(
        languages.predict_languages(predictions_df.drop("predicted_lang"), model)
    ) == rows(predictions_df)


def test_forecast_beats_previous_day_baseline(spark, store):
    predictions = forecast.backtest(
        read_daily_views(spark, data_dir("sf0.01")), store
    ).collect()

    def compute_rmsle(column: str) -> float:
        residuals = [
            math.log1p(row[column]) - math.log1p(max(row.actual_pageviews, 0))
            for row in predictions
        ]
        return math.hypot(*residuals) / math.sqrt(len(residuals))

    errors = compute_rmsle("predicted_pageviews"), compute_rmsle("previous_pageviews")
    assert errors[0] < 0.9 * errors[1]
    assert_same_rows(rows(store.read(forecast.ERRORS)), [(len(predictions), *errors)])


def test_forecast_has_no_target_leakage(spark, odd_tables, store):
    daily_df = read_daily_views(spark, odd_tables)
    is_last_day = F.col("view_date") == hour(10 * 24).date()
    altered_df = daily_df.withColumn(
        "pageviews", F.when(is_last_day, 77).otherwise(F.col("pageviews"))
    )
    backtest_df, altered_backtest_df = (
        forecast.backtest(df, store) for df in (daily_df, altered_df)
    )
    assert rows(backtest_df, "actual_pageviews") != rows(
        altered_backtest_df, "actual_pageviews"
    )
    assert_same_rows(
        rows(backtest_df.drop("actual_pageviews")),
        rows(altered_backtest_df.drop("actual_pageviews")),
    )
    next_day_df = forecast.forecast_next_day(daily_df.filter(~is_last_day), store)
    assert_same_rows(
        rows(next_day_df),
        rows(backtest_df.filter(is_last_day).drop("actual_pageviews")),
    )


def test_concurrent_spikes_with_shared_term_form_one_event(spark):
    titles = "comet tail", "bright comets", "comet lore", "harbor"
    views = {(title, n): 10 for title in titles for n in range(400)}
    views |= {
        ("comet tail", 100): 900,
        ("comet tail", 101): 2_000,
        ("bright comets", 102): 500,
    }
    views |= {("harbor", 101): 5_000, ("comet lore", 300): 800}
    # This page only returns to its baseline, so it is not part of the event.
    views |= {("comet map", 0): 600, ("comet map", 101): 600}
    assert rows(
        events.find_events(create_hourly_totals_df(spark, views)).drop("event_id")
    ) == [
        (
            hour(100),
            hour(101),
            hour(102),
            3_400,
            2_000,
            2,
            "qal",
            "comet tail",
            ["comet"],
        )
    ]


def test_spike_cause_is_inferred_from_logged_spikes_of_similar_shape(spark):
    views = {(title, n): 20 for title in ("news", "target", "seen") for n in range(40)}
    views |= {("news", 30 + n): 4_000 - 500 * n for n in range(6)}
    views |= {("target", 25): 9_000, ("seen", 30): 9_000, ("junk", 30): 2_000}
    views |= {("regular", 0): 2_000, ("regular", 30): 2_000}
    baseline_records = [
        make_access_log_record(n, n * 3600, "Seen", f"c{n}") for n in range(40)
    ]

    def get_spike_causes(status: int) -> set[tuple]:
        bot_records = [
            make_access_log_record(100 + n, 30 * 3600 + n, "Seen", "bot", status=status)
            for n in range(90)
        ]
        log_df = make_df(spark, baseline_records + bot_records, SCHEMAS["access_log"])
        spikes_df = causes.explain_spikes(create_hourly_totals_df(spark, views), log_df)
        return set(
            rows(spikes_df.filter("source = 'counts'"), "pagename", "cause", "basis")
        )

    common_causes = {
        ("news", "readers", "rule"),
        ("junk", "robot", "rule"),
        ("regular", "readers", "history"),
    }
    assert get_spike_causes(503) == common_causes | {
        ("seen", "attack", "log"),
        ("target", "attack", "shape"),
    }
    assert get_spike_causes(200) == common_causes | {
        ("seen", "robot", "log"),
        ("target", "robot", "shape"),
    }


def test_isolated_spike_does_not_shift_event_start(spark):
    views = {("harbor", n): 10 for n in range(400)} | {("tool shed", 95): 300}
    views |= {(f"tool x{n}", 100): 1_000 for n in range(50)} | {("tool box", 105): 300}
    events_df = events.find_events(create_hourly_totals_df(spark, views))
    assert rows(events_df, "start_hour", "peak_hour", "last_hour") == [(hour(100),) * 3]


def test_spike_classification_ignores_missing_hours(spark):
    collected_hours = [*range(30), *range(33, 50), *range(51, 61)]
    views = {
        (title, n): 20 for title in ("newest", "outage", "gap") for n in collected_hours
    }
    views |= {("newest", 60): 9_000, ("outage", 29): 9_000, ("outage", 33): 900}
    views |= {("gap", 49): 9_000, ("gap", 51): 3_900, ("gap", 52): 3_000}
    views |= {("pulse", 40): 9_000, ("pulse", 43): 9_000}
    empty_log_df = make_df(spark, [], SCHEMAS["access_log"])
    spikes_df = causes.explain_spikes(
        create_hourly_totals_df(spark, views), empty_log_df
    )
    assert rows(spikes_df, "pagename", "cause", "basis") == [
        ("gap", "readers", "rule"),
        ("newest", "undetermined", None),
        ("outage", "undetermined", None),
        ("pulse", "robot", "rule"),
        ("pulse", "robot", "rule"),
    ]


def test_small_trace_sample_determines_spike_cause(spark):
    scenarios = {
        "crowd": (20, 200),
        "siege": (2, 503),
        "poller": (2, 200),
        "nothing": (20, 404),
    }
    views = {
        (title, n): 9_000 if n == 30 else 20 for title in scenarios for n in range(31)
    }
    traces = [
        make_access_log_record(
            100 * index + n, 30 * 3600 + n, title, f"c{n % num_clients}", status=status
        )
        for index, (title, (num_clients, status)) in enumerate(scenarios.items())
        for n in range(20)
    ]
    log_dfs = (
        make_df(spark, records, SCHEMAS["access_log"]) for records in ([], traces)
    )
    spikes_df = causes.explain_spikes(create_hourly_totals_df(spark, views), *log_dfs)
    assert dict(rows(spikes_df, "pagename", "cause")) == {
        "crowd": "readers",
        "siege": "attack",
        "poller": "robot",
        "nothing": "robot",
    }
