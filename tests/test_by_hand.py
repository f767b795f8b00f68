"""Boundary tests for named queries, using small synthetic inputs and hand-computed results.

Hour 0 is 00:00 on Friday, 1 March 2024.
"""

import math
from datetime import date

import pytest

from pagetide.plans.catalog import named_queries
from tests.support import (
    assert_same_rows,
    count_file_path,
    hour,
    make_access_log_record,
    rows,
    write_tables,
)

MARCH_START = date(2024, 3, 1)
PROJECTS = [
    ("qal", "al", "encyclopedia", "Latn", -1),
    ("qjo", "jo", "books", "Jpan", None),
]
PAGE_DUMP_ROWS = [
    (1, "qal", 0, "Café", False, None, 5),
    (2, "qal", 0, "Café", False, None, 6),
    (3, "qal", 0, "Cafe", True, None, 1),
    (4, "qal", 1, "Talk:Café", False, None, 2),
    (5, "qal", 0, "Loop", True, None, 1),
    (6, "qal", 0, "Unread", False, None, None),
    (7, "qjo", 0, "Café", False, None, 3),
]
PAGECOUNT_LINES_BY_HOUR = {
    0: [
        "qal Caf%C3%A9 1 1",
        "qal Café 2 1",
        "qal Cafe 4 1",
        "qal Talk:Café 0 1",
        "qal Loop 8 1",
    ],
    1: ["qal café 3 1", "qal Tea 1 1", "qal Unread x 1", "qal  9 1"],
    24: ["qal Tea 2 1", "qal Milk 1 1"],
}


def day(day_offset: int) -> date:
    return hour(24 * day_offset).date()


@pytest.fixture
def ask(spark, tmp_path):
    """Return a query runner over hourly pagecount lines, delivered ten minutes after each hour ends."""

    def run_query(
        query_name: str,
        lines_by_hour: dict[int, list[str]],
        *columns: str,
        **tables: list,
    ) -> list[tuple]:
        lines = [
            (count_file_path(n), hour(n + 70 / 60), line)
            for n in lines_by_hour
            for line in lines_by_hour[n]
        ]
        tables = {"project_codes": PROJECTS, "page_dump": PAGE_DUMP_ROWS, **tables}
        tables["count_lines"] = lines + tables.get("count_lines", [])
        return rows(
            named_queries()[query_name](spark, write_tables(tmp_path, tables)), *columns
        )

    return run_query


def test_page_trends_at_exactly_twice_baseline_views_per_collected_hour(ask):
    baseline_lines = ["qal Twice 10 1", "qal Almost 10 1"]
    lines_by_hour = {-24: ["qal New 99 1"], 0: baseline_lines, 1: baseline_lines}
    lines_by_hour[7 * 24] = [
        "qal Twice 20 1",
        "qal Almost 19 1",
        "qal New 10 1",
        "qal Nil 0 1",
    ]
    assert ask("trending_pages", lines_by_hour)[2:] == [
        (day(7), "qal", "new", 10, 0.0, 10.0, 1),
        (day(7), "qal", "twice", 20, 10.0, 10.0, 2),
    ]


def test_trending_term_requires_multiple_pages(ask):
    lines_by_hour = {
        0: ["qal Comet 3 1"],
        24: ["qal Comets_comet 2 1", "qjo Comet_tail 4 1"],
    }
    assert ask("trending_terms", lines_by_hour) == [
        (day(1), "comet", 6, 2, 3.0, 3.0, 1)
    ]


def test_spike_requires_min_history_views_and_baseline_ratio(ask):
    lines_by_hour = {2 * n: ["qal Exact 110 1", "qal Short 110 1"] for n in range(12)}
    lines_by_hour[22] += ["qal Early 5000 1"]
    lines_by_hour[24] = [
        "qal Exact 1100 1",
        "qal Short 1099 1",
        "qal New 1000 1",
        "qal Small 999 1",
    ]
    assert ask("hourly_view_spikes", lines_by_hour) == [
        (hour(24), "qal", "exact", 1100, 110.0, 12),
        (hour(24), "qal", "new", 1000, 0.0, 12),
    ]


def test_smooths_repeated_and_cross_hour_spikes_but_preserves_news_traffic(ask):
    views_by_page = {
        "Repeated": {n: 100_000 for n in range(20, 120, 4)},
        "Straddling": {50: 52_000, 51: 48_000},
        "News": {50 + n: 8_000 >> n for n in range(5)},
        "Newest": {124: 9_000},
    }
    lines_by_hour = {
        n: [f"qal {page} {views_by_page[page].get(n, 16)} 1" for page in views_by_page]
        for n in range(125)
    }
    assert ask(
        "top_pages_without_blips",
        lines_by_hour,
        "pagename",
        "pageviews",
        "blip_pageviews",
    ) == [
        ("newest", 124 * 16 + 9_000, 0),
        ("news", 120 * 16 + 15_500, 0),
        ("repeated", 2_000, 25 * (100_000 - 16)),
        ("straddling", 2_000, 100_000 - 32),
    ]


def test_rank_movers_require_previous_day_ranking(ask):
    lines_by_hour = {
        0: ["qal Down 9 1", "qal Same 8 1", "qal Up 7 1", "qal Left 7 1"],
        24: ["qal Up 9 1", "qal Same 5 1", "qal Entered 5 1", "qal Down 1 1"],
        72: ["qal Up 1 1"],
    }
    assert [row[2:] for row in ask("rank_movers", lines_by_hour)] == [
        ("down", 3, 1, "down", -2),
        ("entered", 2, None, "entered", None),
        ("left", None, 3, "left", None),
        ("same", 2, 2, "same", 0),
        ("up", 1, 3, "up", 2),
    ]


def test_streak_spans_month_boundary_but_ends_at_gap_or_rank_26(ask):
    def make_ranked_lines(num_higher_ranked: int) -> list[str]:
        return [
            "qal Harbor 1 1",
            *(f"qjo P{n} {n + 2} 1" for n in range(num_higher_ranked)),
        ]

    lines_by_hour = {
        -24: make_ranked_lines(24),
        0: make_ranked_lines(3),
        24: make_ranked_lines(25),
        48: make_ranked_lines(0),
        96: make_ranked_lines(0),
    }
    assert [
        row[2:] for row in ask("top_list_streaks", lines_by_hour) if row[0] == "qal"
    ] == [
        (day(-1), day(0), 2, 4, 2),
        (day(2), day(2), 1, 1, 1),
        (day(4), day(4), 1, 1, 1),
    ]


def test_rolling_window_covers_seven_calendar_days(ask):
    lines_by_hour = {
        0: ["qal A 5 9"],
        6 * 24: ["qal A 1 2", "qal B 6 1"],
        7 * 24: ["qal B 1 3"],
    }
    assert [(row[0], *row[2:]) for row in ask("rolling_top_pages", lines_by_hour)] == [
        (day(0), "a", 5, 9, 1),
        (day(6), "a", 6, 9, 1),
        (day(6), "b", 6, 1, 1),
        (day(7), "a", 1, 2, 2),
        (day(7), "b", 7, 3, 1),
    ]


def test_computes_daily_traffic_share_per_project(ask):
    lines_by_hour = {
        0: ["qal A 1 10", "qal a 1 20", "qal ! 1 5", "xx A 1 1"],
        24: ["qal A 0 1"],
    }
    assert ask("project_traffic_share", lines_by_hour) == [
        (day(0), "qal", "al", "encyclopedia", 2, 3, 35, 0.75),
        (day(0), "xx", None, None, 1, 1, 1, 0.25),
        (day(1), "qal", "al", "encyclopedia", 1, 0, 1, None),
    ]


def test_anomaly_requires_seven_samples_and_deviation_above_five_mads(ask):
    lines_by_hour = {
        24 * n: [f"qal A {views} 1"]
        for n, views in enumerate([94, 99, 100, 100, 101, 105, 106])
    }
    lines_by_hour |= {
        24 * n + 1: [f"qal A {views} 1"] for n, views in enumerate([1, 2, 3, 4, 5, 900])
    }
    assert ask("project_traffic_anomalies", lines_by_hour) == [
        ("qal", hour(0), 94, 100.0, 1.0, "drop"),
        ("qal", hour(144), 106, 100.0, 1.0, "surge"),
    ]


def test_weekly_profile_uses_local_time(ask):
    assert ask(
        "weekly_traffic_profile", {0: ["qal A 3 1", "qjo A 8 1"], 168: ["qal A 4 1"]}
    ) == [
        ("qal", 4, 23, 2, 7, 3.5),
        ("qjo", 5, 0, 2, 8, 4.0),
    ]


def test_top_pages_per_project_includes_ties_at_rank_limit(ask):
    lines = [
        *(f"qal P{n} {n} 1" for n in range(1, 27)),
        "qal Tied 2 1",
        "qjo Small 1 1",
    ]
    actual = ask("top_pages_per_project", {0: lines}, "project_rank", "pagename")
    assert actual[:2] + actual[-2:] == [
        (1, "p26"),
        (1, "small"),
        (25, "p2"),
        (25, "tied"),
    ]


def test_page_lookup_merges_variants_and_excludes_longer_titles_and_other_projects(ask):
    title = "first_lanterns_of_the_floating_harbor"
    lines_by_hour = {
        0: [f"qjo {title} 1 1", f"qal {title}s 1 1"],
        5: [f"qal {title} 7 1"],
    }
    lines_by_hour[2] = [f"qal {title} 1 9", f"qal %46{title[1:].upper()} 2 3"]
    actual = ask(
        "page_lookup", lines_by_hour, "hour_start", "pageviews", "bytes", "is_first"
    )
    assert actual == [(hour(2), 3, 9, True), (hour(5), 7, 1, False)]


def test_daily_series_distinguishes_zero_views_from_missing_data(ask):
    actual = ask("page_daily_series", {-1: ["qal A 2 1"], -49: ["qal B 1 1"]})
    assert actual[0] == ("qal", "a", date(2024, 2, 1), [None] * 26 + [0, None, 2], 2)


def test_page_lifetimes_break_peak_ties_by_earliest_hour(ask):
    lines_by_hour = {0: ["qal A 0 1"], 1: ["qal A 2 1", "qal a 3 1"], 30: ["qal A 5 1"]}
    assert ask("page_lifetimes", lines_by_hour) == [
        ("qal", "a", hour(0), hour(30), 3, 2, 10, hour(1), 5)
    ]


def test_cross_project_title_requires_two_projects_in_same_month(ask):
    lines_by_hour = {
        0: ["qjo A 3 1", "qal a 3 1", "qal B 1 1", "qal ! 1 1", "qjo ? 1 1"]
    }
    lines_by_hour[-1] = ["qjo B 1 1"]
    assert ask("cross_project_titles", lines_by_hour) == [
        ("2024", "03", "a", 2, 6, "qal", 3)
    ]


def test_view_concentration_counts_tied_pages_individually(ask):
    lines = ["qal Half 5 1", "qal Nil 0 1", *(f"qal P{n} 1 1" for n in range(5))]
    assert ask("view_concentration", {0: lines}) == [
        ("2024", "03", 6, 10, 1.0, 1, 5, 5)
    ]


def test_top_title_variant_breaks_ties_lexicographically(ask):
    lines = [
        "qal a_b 1 1",
        "qal a_b 1 1",
        "qal A+B 2 1",
        "qal Alone 9 1",
        "qjo a%20b 5 1",
    ]
    assert ask("title_variants", {0: lines}) == [("qal", "a b", 2, 4, "A+B", 2)]


def test_computes_blank_title_loss_per_project(ask):
    lines = ["qjo %E3%83%A1 1 1", "qjo  2 1", "qjo A 1 1", "xx A 0 1"]
    actual = ask("blank_title_loss", {0: lines})
    assert actual == [("qjo", "Jpan", 4, 3, 2, 0.75), ("xx", None, 0, 0, 0, None)]


def test_decoded_titles_preserve_case_and_script(ask):
    lines = ["qjo %E3%83%A1%20A 1 7", "qjo メ_A 2 1", "qjo メ_a 3 1", "qjo %ZZ 1 1"]
    actual = ask(
        "top_decoded_titles",
        {0: lines},
        "page_title",
        "bytes",
        "pageviews",
        "month_rank",
    )
    assert actual == [("%ZZ", 1, 1, 2), ("メ_A", 7, 3, 1), ("メ_a", 1, 3, 1)]


def test_title_search_scores_by_tfidf_and_breaks_ties_by_views(ask):
    lines = [
        "qal Lanterns_lantern 1 1",
        "qal Harbor 1 1",
        "qjo Old_harbors 2 1",
        "qal The 9 1",
    ]
    assert_same_rows(
        ask(
            "title_search",
            {0: lines},
            "result_rank",
            "pagename",
            "matched_terms",
            "score",
        ),
        [
            (1, "lanterns lantern", 1, 2 * math.log(5 / 2)),
            (2, "old harbors", 1, math.log(5 / 3)),
            (3, "harbor", 1, math.log(5 / 3)),
        ],
    )


def test_pageviews_are_counted_once_per_distinct_term(ask):
    lines = ["qal The_comet_comets 2 1", "qjo Comet_tail 1 1", "qal Moon 3 1"]
    actual = [row[1:] for row in ask("top_terms_by_day", {0: lines})]
    assert actual == [("comet", 3, 2, 1), ("moon", 3, 1, 1), ("tail", 1, 1, 2)]


def test_scoring_new_day_does_not_refit_idf_weights(ask):
    lines_by_hour = {0: ["qal Comet 1 1", "qal The 1 1"], 1: ["qal Comet 1 1"]}
    lines_by_hour[24] = ["qal Comet_moon_moons 1 1"]
    assert_same_rows(
        ask("tfidf_score_new_day", lines_by_hour, "term", "tf", "doc_freq", "weight"),
        [("comet", 1, 2, math.log(4 / 3)), ("moon", 2, 0, 2 * math.log(4))],
    )


def test_title_joins_to_latest_page_with_exact_match(ask):
    actual = ask(
        "match_titles_to_dump",
        PAGECOUNT_LINES_BY_HOUR,
        "page_title",
        "page_id",
        "pageviews",
        "spellings",
    )
    assert actual[1:3] + actual[-1:] == [
        ("Cafe", 3, 4, 1),
        ("Café", 2, 3, 2),
        ("café", None, 3, 1),
    ]


def test_aggregates_traffic_by_namespace(ask):
    actual = ask("namespace_traffic", PAGECOUNT_LINES_BY_HOUR)
    assert actual == [
        (MARCH_START, "qal", 0, 15, 3, 12),
        (MARCH_START, "qal", 1, 0, 1, 0),
    ]


def test_most_wanted_ranks_titles_missing_from_dump(ask):
    actual = [row[1:] for row in ask("most_wanted_titles", PAGECOUNT_LINES_BY_HOUR)]
    assert actual == [("Milk", 1, 1, 2), ("Tea", 3, 2, 1), ("café", 3, 1, 1)]


def test_zero_view_lines_count_as_requests_but_rejected_lines_do_not(ask):
    assert ask("unviewed_pages", PAGECOUNT_LINES_BY_HOUR, "page_id", "page_len") == [
        (6, None),
        (7, 3),
    ]


def test_attributes_redirect_views_to_target_and_ignores_cycles(ask):
    actual = ask(
        "top_pages_redirects_folded",
        PAGECOUNT_LINES_BY_HOUR,
        page_redirects=[(3, "Café"), (5, "Loop")],
    )
    assert actual == [(MARCH_START, 2, "qal", "Café", 7, 4, 1)]


def test_audit_reports_data_quality_metrics_per_file(ask):
    lines_by_hour = {0: ["qal A 2 1", "qal A 2 1", "", ""], 1: ["qal A 1 1"]}
    assert ask(
        "count_file_audit", lines_by_hour, count_lines=[("x.tmp", hour(0), "qal A 1 1")]
    ) == [
        (count_file_path(0), 4, 2, 2, 2, 4, False),
        (count_file_path(1), 1, 1, 0, 0, 1, True),
        ("x.tmp", 1, 0, 1, 0, 0, False),
    ]


def test_hour_with_only_malformed_lines_is_reported_missing(ask):
    lines_by_hour = {
        -2: ["qal A 1 1"],
        0: ["bad"],
        2: ["qal A 0 1"],
        3: ["qal A 1 1"],
        5: ["qal A 1 1"],
    }
    assert ask("missing_hours", lines_by_hour) == [
        (hour(-1), hour(1), 3),
        (hour(4), hour(4), 1),
    ]


def test_delivery_delays_include_redelivered_files(ask):
    redelivered_lines = [(count_file_path(0, "resent/"), hour(49), "qal A 1 1")]
    actual = ask(
        "delivery_delays",
        {0: ["qal A 1 1", "bad"], 1: ["qal A 1 1"]},
        count_lines=redelivered_lines,
    )
    assert_same_rows(actual, [(day(0), 3, 1, 10.0, 48 * 60.0, hour(49))])


BURST_REQUESTS = [
    *(
        make_access_log_record(n, n, "AB"[n % 2], "bot", status=[400, 399, None][n % 3])
        for n in range(30)
    ),
    *(make_access_log_record(100 + n, 31 + n, "A", "keen") for n in range(30)),
    make_access_log_record(100, 31, "A", "keen", received=9_000),
]


def test_flood_requires_thirty_distinct_requests_in_one_clock_minute(ask):
    actual = ask("request_floods", {}, access_log=BURST_REQUESTS)
    assert actual == [("bot", hour(0), 30, 2, "http://qal.encyclo.example/page/A", 10)]


def test_top_pages_exclude_flood_requests(ask):
    actual = ask("top_pages_without_floods", {}, access_log=BURST_REQUESTS)
    assert actual == [(day(0), "qal", "a", 30, 15, 1)]


def test_access_log_backfills_only_hours_without_pagecounts(ask):
    log_records = [
        make_access_log_record(1, 0),
        make_access_log_record(2, 3_600),
        make_access_log_record(3, 7_200),
        make_access_log_record(4, 7_201),
    ]
    lines_by_hour = {0: ["qal Harbor 8 150"], 1: ["qjo Other 1 1"]}
    assert ask("fill_hours_from_log", lines_by_hour, access_log=log_records) == [
        (day(0), "qal", "harbor", 10, 200, 2),
        (day(0), "qjo", "other", 1, 1, 0),
    ]
    assert ask("log_coverage", lines_by_hour, access_log=log_records) == [
        (hour(0), "qal", 8, 1, 0.125),
        (hour(1), "qal", 0, 1, None),
        (hour(1), "qjo", 1, 0, 0.0),
    ]
