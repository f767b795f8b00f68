"""Test file name timestamps, calendar periods and strict integer parsing."""

import pytest
from pyspark.sql import functions as F

from pagetide.functions.numbers import parse_integer
from pagetide.functions.periods import (
    Granularity,
    count_file_name,
    file_hour,
    parse_compact_time,
    from_utc_ntz,
    to_utc_ntz,
)
from tests.support import parse_timestamp, evaluate_column_function

# Daylight saving time skips this hour in the test session's time zone.
DST_GAP_TIMESTAMP = "2024-03-10 02:30:15.000001"


def evaluate_at_dst_gap(spark, column_fn):
    return evaluate_column_function(
        spark, lambda text: column_fn(text.cast("timestamp_ntz")), [DST_GAP_TIMESTAMP]
    )[DST_GAP_TIMESTAMP]


def test_file_hour_parses_path_suffix(spark):
    expected = {
        "counts/pagecounts-20240310-020000.gz": parse_timestamp("2024-03-10 02:00"),
        "20200101-000000/é-20240229-239999": parse_timestamp("2024-02-29 23:00"),
        "15821010-000000": parse_timestamp("1582-10-10 00:00"),
        "900010101-000000.gz": parse_timestamp("0001-01-01 00:00"),
    }
    assert evaluate_column_function(spark, file_hour, expected) == expected


def test_file_hour_returns_null_for_invalid_paths(spark):
    timestamp = "20240301-000000"
    paths = [
        "",
        ".gz",
        timestamp[1:],
        "20230229-000000",
        "20240301-240000",
        "00000301-000000",
    ]
    paths += [
        timestamp + suffix for suffix in (".GZ", ".gz.tmp", ".gz.gz", "\n", "0", "/a")
    ]
    paths += [
        timestamp[:n] + char + timestamp[n + 1 :]
        for n in range(15)
        for char in " \t+.x١"
    ]
    assert evaluate_column_function(spark, file_hour, paths) == dict.fromkeys(paths)


@pytest.mark.parametrize(
    ("granularity", "start", "label"),
    [
        (Granularity.HOUR, "2024-03-10 02:00", "2024-03-10-02"),
        (Granularity.DAY, "2024-03-10", "2024-03-10"),
        (Granularity.MONTH, "2024-03-01", "2024-03"),
        (Granularity.YEAR, "2024-01-01", "2024"),
    ],
)
def test_periods_ignore_session_time_zone(spark, granularity, start, label):
    assert evaluate_at_dst_gap(spark, granularity.start) == parse_timestamp(start)
    assert evaluate_at_dst_gap(spark, granularity.label) == label
    assert granularity.enclosing_label("2024-03-10-02") == label


def test_labels_shift_across_year_boundaries():
    assert Granularity.DAY.enclosing_label("2025", shift_hours=-1) == "2024-12-31"
    assert (
        Granularity.HOUR.enclosing_label("2024-12-31-23", shift_hours=1)
        == "2025-01-01-00"
    )


def test_file_names_and_timestamp_conversions_use_utc(spark):
    assert (
        evaluate_at_dst_gap(spark, count_file_name) == "pagecounts-20240310-020000.gz"
    )
    assert (
        evaluate_at_dst_gap(spark, lambda ts: F.unix_seconds(from_utc_ntz(ts)))
        == 1710037815
    )
    assert evaluate_at_dst_gap(
        spark, lambda ts: to_utc_ntz(from_utc_ntz(ts))
    ) == parse_timestamp(DST_GAP_TIMESTAMP)


def test_parse_compact_time_returns_null_for_invalid_timestamps(spark):
    invalid_inputs = [
        "",
        None,
        "0" * 14,
        "20240101000060",
        "20240101006000",
        "2024010100000 ",
        "1" * 15,
    ]
    expected = {
        "20240310023015": parse_timestamp("2024-03-10 02:30:15"),
        **dict.fromkeys(invalid_inputs),
    }
    assert evaluate_column_function(spark, parse_compact_time, expected) == expected


def test_parse_integer_accepts_only_optional_sign_and_ascii_digits(spark):
    invalid_inputs = [
        "",
        "+",
        "--1",
        "3.0",
        "3.",
        "1e3",
        "\t1",
        "1\t",
        "\x7f1",
        "1\x00",
        "١",
        "1L",
        "0x1",
    ]
    expected = {"+7": 7, "007": 7, "-0": 0, "0" * 30 + "9": 9, str(-(2**63)): -(2**63)}
    expected |= dict.fromkeys([*invalid_inputs, str(2**63)])
    assert evaluate_column_function(spark, parse_integer, expected) == expected
