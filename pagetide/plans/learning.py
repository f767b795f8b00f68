"""Queries that train machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from pagetide.functions.periods import Granularity
from pagetide.models import (
    causes,
    events,
    forecast,
    languages,
    rhythms,
    subjects,
    topics,
)
from pagetide.operators.terms import build_corpus_from_daily
from pagetide.plans.inputs import open_store, read_daily_views, read_totals
from pagetide.runtime import materialize
from pagetide.sources.tables import read_on_all_cores, read_table


def title_clusters(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Group titles into up to 20 clusters by TF-IDF, for analyzing traffic by subject."""
    corpus = build_corpus_from_daily(read_daily_views(spark, data_dir))
    clustered = subjects.cluster_titles(corpus, open_store(spark, keep_in))
    return clustered.select("pagename", "cluster_id", "pageviews")


def title_topics(
    spark: SparkSession,
    data_dir: str,
    topic_count: int = 10,
    keep_in: str | None = None,
) -> DataFrame:
    """Fit a topic model on title tokens and return each topic's terms and daily views."""
    daily = materialize(read_daily_views(spark, data_dir))
    fitted_topics = topics.fit_topics(
        build_corpus_from_daily(daily), open_store(spark, keep_in), topic_count
    )
    return topics.daily_topic_views(daily, fitted_topics)


def title_language_classifier(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Predict the language of held-out pages and of pages whose project has no language label."""
    dump = read_on_all_cores(spark, data_dir, "page_dump")
    projects = read_table(spark, data_dir, "project_codes")
    return languages.train_and_evaluate(dump, projects, open_store(spark, keep_in))


def forecast_daily_views(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Backtest each page's next-day forecasts against actual views in the archive's last week."""
    daily = read_daily_views(spark, data_dir)
    return forecast.backtest(daily, open_store(spark, keep_in))


def daily_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group regularly viewed pages into up to four clusters by hour-of-day traffic profile."""
    return rhythms.cluster_daily_profiles(
        read_totals(spark, data_dir, Granularity.HOUR)
    )


def trend_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect events by grouping pages that spike together and share title terms."""
    return events.find_events(read_totals(spark, data_dir, Granularity.HOUR))


def spike_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each spike in the counts or the log as organic traffic, a bot or an attack."""
    hourly = read_totals(spark, data_dir, Granularity.HOUR)
    logs = (read_table(spark, data_dir, name) for name in ("access_log", "trace_log"))
    return causes.explain_spikes(hourly, *logs)
