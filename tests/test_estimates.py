"""Tests that compare estimates with exact reference values."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

from pagetide.operators import sketches
from pagetide.operators.requests import timestamped_requests
from pagetide.plans import estimates, projects
from pagetide.sources.tables import SCHEMAS
from tests.support import (
    assert_same_rows,
    data_dir,
    make_df,
    make_access_log_record,
    rows,
    get_expected_rows,
)


def assert_close_counts(estimated: dict, exact: dict[tuple, set]) -> None:
    assert estimated.keys() == exact.keys()
    for key, values in exact.items():
        assert abs(estimated[key] - len(values)) <= 0.03 * len(values), key


def test_approx_distinct_pages_is_within_tolerance(spark):
    folder = data_dir("sf0.01")
    exact = defaultdict(set)
    for title, project, *date_parts, _, _ in get_expected_rows("views_by_day", folder):
        year, month, day = map(int, date_parts)
        exact["day", datetime(year, month, day), project].add(title)
        exact["month", datetime(year, month, 1), project].add(title)
        exact["year", datetime(year, 1, 1), project].add(title)
    actual = rows(estimates.approx_distinct_pages(spark, folder))
    assert_close_counts({row[:3]: row[3] for row in actual}, exact)


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    request_counts = {
        "hot": 20_000,
        "over": 300,
        "under": 239,
        **{f"rare {n}": 1 for n in range(39_461)},
    }
    titles = list(Counter(request_counts).elements())
    random.Random(1).shuffle(titles)
    log_records = [
        make_access_log_record(n, n, title.replace(" ", "/"))
        for n, title in enumerate(titles)
    ]
    requests_df = timestamped_requests(
        make_df(spark, log_records, SCHEMAS["access_log"])
    )
    actual = rows(
        sketches.heavy_hitters(requests_df),
        "pagename",
        "approx_requests",
        "day_requests",
    )
    assert [title for title, _, _ in actual] == ["hot", "over"]
    for title, estimate, total in actual:
        assert total == 60_000 and abs(estimate - request_counts[title]) <= 60


def test_page_audiences_estimate_distinct_clients(spark):
    log_records = [
        make_access_log_record(n, n, "Crowd", f"c{n % 9_000}") for n in range(20_000)
    ]
    log_records += [make_access_log_record(n, n, "Robot", "") for n in range(50)] + [
        make_access_log_record(0, 0, "Unknown", None)
    ]
    requests_df = timestamped_requests(
        make_df(spark, log_records, SCHEMAS["access_log"])
    )
    crowd_row, *other_rows = rows(
        sketches.estimate_page_audiences(requests_df).drop("view_date", "projectcode")
    )
    assert crowd_row[:2] == ("crowd", 20_000) and abs(crowd_row[2] - 9_000) < 270
    assert other_rows == [("robot", 50, 1), ("unknown", 1, 0)]


def test_missing_hour_estimates_match_reference_fit(spark, odd_tables):
    views_by_project = defaultdict(Counter)
    observed_hours = defaultdict(set)
    columns = "projectcode", "hour_start", "pageviews"
    for project, hour_start, count in get_expected_rows(
        "parse_count_lines", odd_tables, *columns
    ):
        views_by_project[project][hour_start.replace(hour=0), hour_start.hour] += count
        observed_hours[hour_start.replace(hour=0)].add(hour_start.hour)
    eligible_days = {
        day: hours for day, hours in observed_hours.items() if len(hours) >= 12
    }

    def divide_sums(pairs: list[tuple]) -> float:
        numerator = sum(a for a, _ in pairs)
        denominator = sum(b for _, b in pairs)
        return numerator / denominator if denominator else 0.0

    expected = []
    for project, counts in views_by_project.items():
        observed, hour_factors = +counts, [1.0] * 24
        for _ in range(10):
            day_levels = {
                day: divide_sums(
                    [(observed[day, h], hour_factors[h]) for h in eligible_days[day]]
                )
                for day in eligible_days
            }
            hour_factors = [
                divide_sums(
                    [
                        (observed[day, h], day_levels[day])
                        for day in eligible_days
                        if h in eligible_days[day]
                    ]
                )
                for h in range(24)
            ]
        expected += [
            (project, day + timedelta(hours=h), day_levels[day] * hour_factors[h])
            for day in eligible_days
            for h in set(range(24)) - eligible_days[day]
        ]
    assert expected
    assert_same_rows(
        rows(projects.estimate_missing_hours(spark, odd_tables)), sorted(expected)
    )
