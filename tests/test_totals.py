"""Tests for pagecount line parsing, page total aggregation and ranking."""

import random

import pytest
from pyspark.errors import PySparkException

from pagetide.functions.periods import Granularity
from pagetide.operators import rollups
from pagetide.operators.counts import accepted_counts, rejected_lines
from pagetide.operators.ranking import top_pages
from pagetide.plans.inputs import read_counts
from tests.support import count_file_path, count_lines, make_df, hour, rows


def test_lines_are_accepted_or_rejected_with_first_validation_error(spark):
    valid_lines = ["qal A%27s +7 5000000000 extra", "  0 -1"]
    invalid_lines = ["", "qal\tA\t1\t1", "qal A x y", "qal A 1 "]
    lines_df = count_lines(
        spark, {count_file_path(0): valid_lines + invalid_lines, "notes.txt": [""]}
    )
    assert rows(accepted_counts(lines_df).drop("file_path")) == [
        (hour(0), "", "", 0, -1),
        (hour(0), "qal", "A%27s", 7, 5_000_000_000),
    ]
    assert rows(rejected_lines(lines_df), "reason", "line") == [
        ("bad_bytes", "qal A 1 "),
        ("bad_file_name", ""),
        ("bad_pageviews", "qal A x y"),
        ("too_few_fields", ""),
        ("too_few_fields", "qal\tA\t1\t1"),
    ]


def test_strict_parsing_error_includes_invalid_line(spark):
    lines_df = count_lines(spark, {count_file_path(0): ["qal A 1 1", "qal B one 1"]})
    with pytest.raises(PySparkException, match="bad_pageviews in .*: qal B one 1"):
        accepted_counts(lines_df, strict=True).count()


def test_page_totals_merge_name_variants_with_summed_views_and_max_bytes(spark):
    lines_by_file = {
        count_file_path(0): [
            "qal Old_Harbor 1 10",
            "qal old+harbor 2 30",
            "QAL Old_Harbor 4 1",
        ],
        count_file_path(23): ["qal Old%20Harbor 8 20"],
    }
    counts_df = accepted_counts(count_lines(spark, lines_by_file))
    assert rows(rollups.page_totals(counts_df, Granularity.DAY)) == [
        (hour(0), "QAL", "old harbor", 1, 4),
        (hour(0), "qal", "old harbor", 30, 11),
    ]


@pytest.mark.parametrize("granularity", list(Granularity)[1:])
def test_rollup_of_hourly_totals_matches_direct_aggregation(
    spark, odd_tables, granularity
):
    counts_df = read_counts(spark, odd_tables)
    rolled_up_df = rollups.roll_up(
        rollups.page_totals(counts_df, Granularity.HOUR), granularity
    )
    assert rows(rolled_up_df) == rows(rollups.page_totals(counts_df, granularity))


@pytest.mark.parametrize("limit", [1, 200, 600, None])
def test_top_pages_includes_all_ties(spark, limit):
    rng = random.Random(1)
    totals = [(hour(n % 2), f"page {n}", rng.randrange(-5, 900)) for n in range(4_000)]
    totals += [(hour(0), f"tied {n}", 899) for n in range(2_000)]
    expected = []
    for period in (hour(0), hour(1)):
        pages = [row for row in totals if row[0] == period]
        distinct_views = sorted({views for _, _, views in pages}, reverse=True)
        ranks = {views: rank for rank, views in enumerate(distinct_views[:limit], 1)}
        expected += [(*row, ranks[row[2]]) for row in pages if row[2] in ranks]
    totals_df = make_df(
        spark, totals, "period_start timestamp_ntz, pagename string, pageviews bigint"
    )
    assert rows(top_pages(totals_df, limit)) == sorted(expected)
