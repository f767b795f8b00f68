"""Check physical plans for a single scan of raw lines, no Python UDFs, and skew handling."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from pagetide.operators.matching import TITLE_KEY
from pagetide.operators.ranking import with_dense_rank, top_pages
from pagetide.operators.sharing import join_lookup
from pagetide.operators.similarity import nearest_titles
from pagetide.plans import archive, pages, projects, requests, text, trends, views
from pagetide.runtime import checkpoint_folder, materialize, materialize_together
from pagetide.sources.files import Folder
from pagetide.sources.tables import read_table
from pagetide.streaming.requests import materialize_page_lookup
from tests.support import make_df, rows


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final AQE plan, with the "Initial Plan" sections removed."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.sub(r"(?m)^([ :]*)\+- == Initial Plan ==\n(?:\1   .*\n?)*", "", plan)


def create_skewed_totals_df(spark) -> DataFrame:
    """Create totals for two periods, with half of the pages tied on pageviews in one period."""
    row_id = F.col("id")
    return spark.range(0, 60_000, 1, 8).select(
        F.md5(row_id.cast("string")).alias("pagename"),
        (row_id % 2).alias("period_start"),
        F.when(row_id % 2 == 0, 1).otherwise(row_id % 997).alias("pageviews"),
    )


@pytest.mark.parametrize(
    "query",
    [
        views.top_pages_by_hour,
        views.rank_all_pages,
        views.page_daily_series,
        text.title_search,
        text.term_document_frequency,
        text.tfidf_by_term,
        trends.trending_terms,
        trends.hourly_view_spikes,
        trends.rolling_top_pages,
        trends.rank_movers,
        trends.top_pages_without_blips,
        requests.log_coverage,
        projects.estimate_missing_hours,
        projects.project_traffic_share,
        pages.most_wanted_titles,
        requests.fill_hours_from_log,
    ],
)
def test_query_scans_lines_once_without_python_udfs_or_cross_joins(
    spark, odd_tables, query
):
    plan = get_final_plan(query(spark, odd_tables))
    assert len(re.findall(r"FileScan parquet \[file_path#\d+,line#\d+\]", plan)) == 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "query", [text.tfidf_by_term, text.tfidf_score_new_day, text.similar_titles]
)
def test_text_queries_leave_no_hourly_or_daily_checkpoints(spark, odd_tables, query):
    checkpoint_dir = Folder(spark, checkpoint_folder(spark))
    existing_tables = set(checkpoint_dir.find("table-*"))
    query(spark, odd_tables).collect()
    for name in set(checkpoint_dir.find("table-*")) - existing_tables:
        columns = set(spark.read.parquet(checkpoint_dir / name).columns)
        assert "period_rank" in columns or not columns & {"period_start", "view_date"}


def test_similar_titles_does_not_rescan_large_tables(spark, odd_tables, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_final_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(get_final_plan(text.similar_titles(spark, odd_tables)))
    scans = re.findall(r"FileScan parquet \[(.*?)\]", "".join(plans))
    scan_counts = Counter(re.findall(r"(\w+)#", ",".join(scans)))
    assert (scan_counts["line"], scan_counts["view_date"], scan_counts["is_query"]) == (
        1,
        0,
        1,
    )


def test_materialize_together_preserves_rows_and_scans_tables_separately(spark):
    first_rows = [("a", 1), ("a", 1), (None, None)]
    second_rows = [("",), ("a",), ("a",), (None,)]
    first_df = make_df(spark, first_rows, "pagename string, documents bigint")
    second_df = make_df(spark, second_rows, "pagename string")
    for df, expected in zip(
        materialize_together(first_df, second_df), (first_rows, second_rows)
    ):
        df.collect()
        scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numOutputRows").value() == len(expected)
        assert rows(df) == expected
    assert list(map(rows, materialize_together(first_df.limit(0), second_df))) == [
        [],
        second_rows,
    ]


def test_file_periods_prunes_line_column(spark, odd_tables):
    plan = get_final_plan(archive.file_periods(spark, odd_tables))
    assert "ReadSchema: struct<file_path:string>" in plan


def test_page_lookup_pushes_filters_down_to_scan(spark, odd_tables):
    plan = get_final_plan(views.page_lookup(spark, odd_tables))
    assert "StringStartsWith(line,qal )" in plan
    assert re.search(r"Contains\(lower\(line#\d+\), first\)", plan)


def test_top_pages_shuffles_only_view_counts(cramped):
    plan = get_final_plan(top_pages(create_skewed_totals_df(cramped)))
    assert "BroadcastHashJoin" in plan and "WindowGroupLimit" in plan
    assert "Exchange" not in plan.partition("BroadcastQueryStage")[0]


def test_dense_rank_uses_skew_join_for_large_tie(cramped):
    assert "skew=true" in get_final_plan(
        with_dense_rank(create_skewed_totals_df(cramped), ["period_start"], "rank")
    )


def test_join_lookup_uses_skew_join_for_hot_key(cramped):
    totals_df = create_skewed_totals_df(cramped)
    counts_df = totals_df.groupBy("pageviews").count()
    assert "skew=true" in get_final_plan(
        join_lookup(totals_df, counts_df, ["pageviews"], "left")
    )


def test_ranking_materialized_totals_prunes_title_column(cramped):
    plan = get_final_plan(top_pages(materialize(create_skewed_totals_df(cramped))))
    assert "ReadSchema: struct<period_start:bigint,pageviews:bigint>" in plan


def test_top_pages_avoids_broadcast_for_many_periods(cramped):
    assert "Broadcast" not in get_final_plan(
        top_pages(create_skewed_totals_df(cramped), periods=100_000)
    )


def test_bucketed_page_lookup_is_joined_without_shuffling_dump(cramped, sample_tables):
    dump_df = read_table(cramped, sample_tables, "page_dump")
    plan = get_final_plan(
        dump_df.select(*TITLE_KEY).join(
            materialize_page_lookup(dump_df), TITLE_KEY, "left"
        )
    )
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan


def test_nearest_titles_uses_skew_join_for_hot_term(cramped):
    row_id = F.col("id")
    rare_term = F.concat(F.lit("u"), row_id % 1_000)
    terms = F.stack(*map(F.lit, (2, "hot", 1, 1.0, rare_term, 2, 0.1 + row_id / 1e7)))
    weights_df = cramped.range(0, 8_000, 1, 8).select(
        row_id.cast("string").alias("pagename"),
        terms.alias("term", "doc_freq", "weight"),
    )
    plan = get_final_plan(
        nearest_titles(weights_df, weights_df.filter("pagename = '7'"))
    )
    assert re.search(r"skew=true\) \[term#\d+, cell#", plan)
