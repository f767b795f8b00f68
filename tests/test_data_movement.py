"""Tests for the shuffle volume and task parallelism of the jobs."""

import math
import random
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from pagetide.functions.periods import DayRange, Granularity
from pagetide.jobs import date_range
from pagetide.jobs.date_range import CountSource, publish_range_top_pages
from pagetide.jobs.incremental import ROLLUPS, merge_new_files
from pagetide.jobs.ingest import COUNTS, QUARANTINE, ingest_count_files
from pagetide.jobs.running_totals import REJECTS
from pagetide.models import blocks, subjects, topics
from pagetide.operators import archive, terms, toplists
from pagetide.operators.placement import PeriodPartitioner
from pagetide.operators.terms import weighted_documents, with_tokens
from pagetide.runtime import materialize, session_with_defaults
from pagetide.sources import count_files
from pagetide.sources.deliveries import FolderArchive, TableArchive
from pagetide.sources.files import scanned_bytes
from tests.support import (
    assert_same_rows,
    count_file_path,
    make_df,
    hour,
    rows,
    write_files,
)


def collect_shuffle_metrics(df: DataFrame) -> list[tuple[int, int]]:
    """Execute a DataFrame and return (records written, partition count) for each shuffle."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    metrics = []
    for node in nodes:
        node_type, children = node.getClass().getSimpleName(), node.children()
        nodes += (children.apply(n) for n in range(children.size()))
        if node_type == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            nodes.append(node.plan())
        elif node_type == "ShuffleExchangeExec":
            records_written = node.metrics().apply("shuffleRecordsWritten").value()
            metrics.append((records_written, node.numPartitions()))
    return metrics


@contextmanager
def shuffled_rows() -> Iterator[list[int]]:
    """Record the number of rows shuffled for each Parquet write inside the context."""
    shuffle_counts = []
    original_write = DataFrameWriter.parquet

    def write_with_metrics(writer: DataFrameWriter, *args, **kwargs) -> None:
        shuffle_counts.append(
            sum(count for count, _ in collect_shuffle_metrics(writer._df))
        )
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_with_metrics)
        yield shuffle_counts


@pytest.fixture(scope="module")
def corpus(spark) -> DataFrame:
    """Return nearly 2,000 synthetic titles drawn from a 24-term vocabulary."""
    rng = random.Random(1)
    titles = {
        " ".join(f"{topic}{n}" for n in rng.choices(range(12), k=5)): rng.randint(1, 9)
        for topic in ("sea", "sky") * 1_000
    }
    totals = [(title, hours, hours) for title, hours in titles.items()]
    schema = "pagename string, documents bigint, pageviews bigint"
    return materialize(with_tokens(make_df(spark, totals, schema)))


def test_topic_iterations_do_not_shuffle_titles_or_depend_on_block_size(
    corpus, store, monkeypatch
):
    baseline = rows(topics.fit_topics(corpus, store, topics=2)), rows(
        store.read(topics.TOPIC_TERMS)
    )
    monkeypatch.setattr(blocks, "_MOST_TOKENS", 1_000)
    with shuffled_rows() as shuffle_counts:
        topics_df = topics.fit_topics(corpus, store, topics=2)
    assert 0 < max(shuffle_counts) < corpus.count() / 2
    assert (rows(topics_df), rows(store.read(topics.TOPIC_TERMS))) == baseline


def test_cluster_iterations_do_not_shuffle_titles_or_depend_on_block_size(
    corpus, store, monkeypatch
):
    baseline = rows(subjects.cluster_titles(corpus, store, 3)), rows(
        store.read(subjects.CENTROIDS)
    )
    monkeypatch.setattr(blocks, "_MOST_TOKENS", 3_000)
    with shuffled_rows() as shuffle_counts:
        clusters_df = subjects.cluster_titles(corpus, store, 3)
    *iteration_shuffle_counts, vector_shuffle_count = sorted(shuffle_counts)
    assert 0 < max(iteration_shuffle_counts) < corpus.count() / 2 < vector_shuffle_count
    assert (rows(clusters_df), rows(store.read(subjects.CENTROIDS))) == baseline


def test_tfidf_shuffles_hourly_rows_once_and_scales_partitions(
    cramped, corpus, monkeypatch
):
    documents = [
        (hour(n), "qal", title) for (title,) in rows(corpus, "pagename") for n in (0, 1)
    ]
    schema = "period_start timestamp_ntz, projectcode string, pagename string"
    hourly_df = materialize(make_df(cramped, documents, schema))
    num_tasks = 2 * cramped.sparkContext.defaultParallelism
    monkeypatch.setattr(
        terms, "_DOCUMENT_TASK_BYTES", scanned_bytes(hourly_df) // num_tasks
    )
    metrics = collect_shuffle_metrics(weighted_documents(hourly_df))
    (partitions,) = (
        partitions for count, partitions in metrics if count == len(documents)
    )
    assert partitions >= num_tasks
    # Other shuffles write at most one row per task for each of the 24 terms and the document count.
    assert all(
        count <= 25 * partitions for count, _ in metrics if count != len(documents)
    )


def test_tfidf_counts_duplicate_rows_and_rows_with_nulls(cramped):
    documents = [
        *[(hour(0), "qal", "sea sea sun")] * 2,
        (None, None, "sea"),
        *((hour(0), "qal", title) for title in (None, "", "the")),
    ]
    schema = "period_start timestamp_ntz, projectcode string, pagename string"
    sea_idf = math.log(7 / 4)
    sun_idf = math.log(7 / 3)
    expected = [
        *[(*documents[0], "sea", 2, 2 * sea_idf)] * 2,
        *[(*documents[0], "sun", 1, sun_idf)] * 2,
        (None, None, "sea", "sea", 1, sea_idf),
    ]
    assert_same_rows(
        rows(weighted_documents(make_df(cramped, documents, schema))), expected
    )
    assert rows(weighted_documents(make_df(cramped, documents[3:], schema))) == []


def test_rolling_top_partitions_scale_with_day_count(spark, monkeypatch):
    def make_daily_totals(day: str) -> DataFrame:
        return materialize(
            spark.range(500).select(
                F.lit(day).cast("timestamp_ntz").alias("period_start"),
                F.lit("qal").alias("projectcode"),
                F.col("id").cast("string").alias("pagename"),
                F.col("id").alias("bytes"),
                F.col("id").alias("pageviews"),
            )
        )

    first_day_df = make_daily_totals("2024-03-01")
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        toplists, "_SPAN_TASK_BYTES", 7 * scanned_bytes(first_day_df) // num_tasks
    )
    top_df = toplists.rolling_top(
        first_day_df.union(make_daily_totals("2024-03-07")), limit=1
    )
    assert (
        max(partitions for _, partitions in collect_shuffle_metrics(top_df))
        >= 2 * num_tasks
    )
    assert rows(top_df, "pagename", "pageviews") == [("499", 499), ("499", 998)]


def test_merge_and_range_jobs_shuffle_each_page_once_per_step(spark, store, tmp_path):
    lines = [f"qal P{n} 1 1" for n in range(500)]
    write_files(
        tmp_path / "files",
        {count_file_path(0): [*lines, "bad", "bad"], "undated": lines[:1]},
    )
    with shuffled_rows() as shuffle_counts:
        merge_new_files(FolderArchive(spark, f"{tmp_path}/files"), store)
    assert sum(shuffle_counts) // len(lines) == len(ROLLUPS)
    assert [store.read(table).count() for table in ROLLUPS.values()] == [500] * 4
    assert rows(store.read(REJECTS), "line", "copies") == [("bad", 2), (lines[0], 1)]
    assert store.superseded() == []

    with shuffled_rows() as shuffle_counts:
        publish_range_top_pages(spark, f"{tmp_path}/files", f"{tmp_path}/list")
    assert sum(shuffle_counts) == 2 * len(lines)


def test_range_of_equally_large_gzip_files_is_not_shuffled(
    spark, tmp_path, monkeypatch
):
    hours = range(2 * spark.sparkContext.defaultParallelism)
    write_files(tmp_path, {count_file_path(n): ["qal A 1 1"] for n in hours})
    monkeypatch.setattr(count_files, "_LARGE_GZIP_BYTES", 1)
    lines_df = count_files.read_count_files(
        spark, str(tmp_path), DayRange.parse("2024-03-01", None)
    )
    assert sum(
        count for count, _ in collect_shuffle_metrics(lines_df)
    ) == 0 and lines_df.count() == len(hours)


def test_large_gzip_file_is_repartitioned_before_aggregation(
    spark, tmp_path, monkeypatch
):
    # Synthetic lines; the last one is deliberately malformed.
    lines = [*(f"qal P{n} 1 {n}" for n in range(500)), "qal  1 1", "bad"]
    files = {
        count_file_path(0): lines * 2,
        count_file_path(1): ["qal P7 5 9"],
        "undated.gz": lines,
    }
    write_files(tmp_path, files)
    source = CountSource(spark, str(tmp_path))
    baseline = rows(source.range_totals())
    monkeypatch.setattr(date_range, "_LARGE_FILE_LINES", 10)
    totals_df = source.range_totals()
    (num_tasks,) = (
        partitions
        for count, partitions in collect_shuffle_metrics(totals_df)
        if count == 2 * 501
    )
    assert num_tasks > 10
    assert rows(totals_df) == baseline and ("qal", "p7", 9, 7) in baseline


def test_large_file_is_ingested_into_multiple_row_groups(spark, tmp_path):
    write_files(tmp_path / "files", {count_file_path(0): ["qal A 1 1"] * 300_001})
    ingest_count_files(spark, f"{tmp_path}/files", f"{tmp_path}/ingested")
    (metadata,) = map(pq.read_metadata, tmp_path.rglob("part-*.parquet"))
    assert (metadata.num_rows, metadata.num_row_groups) == (300_001, 2)


def test_partitioner_splits_large_periods_and_keeps_unknown_periods(spark):
    pages = [(hour(n), page) for n in (0, 24, 48) for page in range(500)]
    partitioner = PeriodPartitioner(
        Granularity.DAY, {"2024-03-01-00": 10, "2024-03-02-00": 10_000_000}
    )
    grouped = partitioner.group(
        make_df(spark, pages, "time timestamp_ntz, page int"), "time", "page"
    )
    assert rows(grouped.count(), "time", "page") == pages
    tasks_per_period = rows(
        grouped.count().groupBy("time").agg(F.count_distinct("task"))
    )
    small_period_tasks, large_period_tasks, unknown_period_tasks = (
        count for _, count in tasks_per_period
    )
    assert small_period_tasks == unknown_period_tasks == 1 and large_period_tasks >= 10


def test_merge_partitions_scale_with_archive_size(spark):
    pages_df = make_df(
        spark,
        [(hour(0), 1), (hour(0), 1), (None, None)],
        "time timestamp_ntz, page int",
    )
    for num_tasks in (n * spark.sparkContext.defaultParallelism for n in (2, 4)):
        partitioner = PeriodPartitioner(
            Granularity.DAY, {"2024-03-01-00": num_tasks * 300_000}
        )
        counts_df = partitioner.group(pages_df, "time", "page").count()
        assert (
            max(partitions for _, partitions in collect_shuffle_metrics(counts_df))
            >= num_tasks
        )
        assert rows(counts_df, "time", "page", "count") == [
            (hour(0), 1, 2),
            (None, None, 1),
        ]


def test_ingest_writes_partitions_without_sorting(spark, tmp_path, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        command = writer._jwrite.format("parquet").saveCommand(
            spark._jvm.scala.Some(path)
        )
        skip_mode = (
            spark._jvm.org.apache.spark.sql.execution.CommandExecutionMode.SKIP()
        )
        session_state = writer._df.sparkSession._jsparkSession.sessionState()
        plans.append(
            session_state.executePlan(command, skip_mode).executedPlan().toString()
        )
        original_write(writer, path)

    # Synthetic lines; the last two are deliberately malformed.
    lines = ["qal A 1 1", "qal A 1 1", "qal  2 1", "bad", ""]
    write_files(
        tmp_path / "files",
        {count_file_path(0): lines, count_file_path(31 * 24): lines[:1]},
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    store = ingest_count_files(spark, f"{tmp_path}/files", f"{tmp_path}/ingested")
    (plan,) = plans
    assert "WriteFiles" in plan and "Sort [" not in plan
    counts = rows(store.read(COUNTS), "month", "pagename", "pageviews")
    assert counts == [("03", "", 2), ("03", "a", 1), ("03", "a", 1), ("04", "a", 1)]
    assert rows(store.read(QUARANTINE), "line") == [("",), ("bad",)]
    assert store.spark is spark


def test_job_defaults_do_not_override_or_mutate_caller_config(cramped):
    configured_key = "spark.sql.autoBroadcastJoinThreshold"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    original_conf = cramped.conf.getAll
    session = session_with_defaults(cramped, {configured_key: "1", unset_key: "7"})
    assert session.conf.getAll == original_conf | {unset_key: "7"}
    assert cramped.conf.getAll == original_conf


def test_delivered_lines_are_repartitioned_only_if_cores_would_idle(spark):
    num_cores = spark.sparkContext.defaultParallelism

    def is_repartitioned(num_partitions: int) -> bool:
        lines_df = spark.range(0, 1_000, 1, num_partitions).select(
            F.lit(count_file_path(0)).alias("file_path"),
            F.lit("2024-03-02").cast("timestamp_ntz").alias("delivered_at"),
            F.format_string("qal P%d 1 1", "id").alias("line"),
        )
        table_archive = TableArchive(lines_df)
        delivered_df = table_archive.lines(materialize(table_archive.deliveries()))
        assert rows(delivered_df) == rows(lines_df)
        return any(count == 1_000 for count, _ in collect_shuffle_metrics(delivered_df))

    assert not is_repartitioned(num_cores)
    assert is_repartitioned(1) == (num_cores > 2)


def test_audit_partitions_scale_with_line_count(spark, monkeypatch):
    line_col = F.format_string("qal P%d 1 1", "id").alias("line")
    lines_df = materialize(
        spark.range(500).select(F.lit(count_file_path(0)).alias("file_path"), line_col)
    )
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        archive, "_AUDIT_TASK_BYTES", scanned_bytes(lines_df) // num_tasks
    )
    audit_df = archive.audit_files(lines_df.union(lines_df))
    assert (
        max(partitions for _, partitions in collect_shuffle_metrics(audit_df))
        >= 2 * num_tasks
    )
    assert rows(audit_df) == [(count_file_path(0), 1_000, 1_000, 0, 500, 1_000, True)]
