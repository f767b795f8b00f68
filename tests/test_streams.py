"""Test the streaming queries, restarting them for each input batch to exercise state recovery."""

import itertools
import random
import time
from functools import partial

import pyarrow.parquet as pq
import pytest

from pagetide.jobs.running_totals import DAILY_TOP_PAGES, REJECTS
from pagetide.sources.access_log import stream_access_log
from pagetide.sources.count_files import stream_count_files
from pagetide.sources.store import Snapshot
from pagetide.sources.tables import SCHEMAS
from pagetide.streaming import bursts, counts, hot_pages, requests, runner
from tests.support import (
    arrow_table,
    count_file_path,
    make_df,
    hour,
    make_access_log_record,
    rows,
    stopped_after_commit,
    stopped_before_commit,
    write_files,
)

parametrize_commit_failures = pytest.mark.parametrize(
    "stop", [stopped_before_commit, stopped_after_commit]
)


@pytest.fixture
def feed_files(spark, store, tmp_path):
    def feed(
        update: runner.Update, files: dict[str, list[str]], age_days: int = 0
    ) -> None:
        write_files(tmp_path / "inbox", files, modified=time.time() - age_days * 86_400)
        stream_df = stream_count_files(spark, str(tmp_path / "inbox"))
        runner.start(stream_df, update, store).awaitTermination()

    return feed


@pytest.fixture
def feed_log(spark, store, tmp_path):
    input_dir = tmp_path / "inbox"
    file_ids = itertools.count()
    input_dir.mkdir()

    def feed(update: runner.Update, records: list[tuple], transform=lambda df: df):
        pq.write_table(
            arrow_table(records, SCHEMAS["access_log"]), input_dir / f"{next(file_ids)}"
        )
        query = runner.start(
            transform(stream_access_log(spark, str(input_dir))), update, store
        )
        query.awaitTermination()
        return query

    return feed


@parametrize_commit_failures
def test_hourly_views_count_files_exactly_once_including_late_arrivals(
    store, feed_files, stop
):
    with stop():
        feed_files(
            counts.update_hourly_views, {count_file_path(0): ["qal A 1 5", "bad"]}
        )
    late_files = {
        count_file_path(0, "late/"): ["qal a 2 3"],
        count_file_path(-9000): ["qal A 4 1"],
    }
    feed_files(counts.update_hourly_views, late_files, age_days=400)
    hourly_rows = rows(store.read(counts.HOURLY), "period_start", "bytes", "pageviews")
    assert hourly_rows == [(hour(-9000), 1, 4), (hour(0), 5, 3)]
    assert rows(store.read(REJECTS), "line", "copies") == [("bad", 1)]


def test_new_top_page_includes_views_from_earlier_batches(store, feed_files):
    update = partial(counts.update_top_pages, rank_limit=1)
    feed_files(update, {count_file_path(0): ["qal A 5 1", "qal B 4 1"]})
    feed_files(update, {count_file_path(1): ["qal B 2 1"]})
    assert rows(store.read(DAILY_TOP_PAGES), "pagename", "pageviews") == [("b", 6)]


def test_late_files_create_update_and_retract_alerts(store, feed_files):
    def ingest_and_get_alerts(files: dict[str, list[str]]) -> list[tuple]:
        feed_files(counts.update_spike_alerts, files)
        return rows(store.read(counts.ALERTS), "pagename", "previous_pageviews")

    assert (
        ingest_and_get_alerts({count_file_path(24): ["qal A 1000 1", "qal B 2000 1"]})
        == []
    )
    assert ingest_and_get_alerts({count_file_path(23): ["qal A 100 1"]}) == [
        ("a", 100),
        ("b", 0),
    ]
    assert ingest_and_get_alerts(
        {count_file_path(23, "late/"): ["qal A 1 1", "qal B 7 1"]}
    ) == [("b", 7)]


def test_snapshots_are_finalized_one_hour_after_window_end(store, feed_log):
    future_record = make_access_log_record(2, 90_000, received=20)
    feed_log(
        requests.update_snapshots,
        [
            make_access_log_record(1, 10),
            future_record,
            make_access_log_record(3, None, received=30),
        ],
    )
    last_on_time_record = make_access_log_record(4, 0, received=7199, size=None)
    feed_log(
        requests.update_snapshots,
        [last_on_time_record, make_access_log_record(5, 3599, received=7200)],
    )
    snapshots = rows(
        store.read(requests.SNAPSHOTS.table), "hour_start", "pageviews", "bytes"
    )
    assert snapshots == [(hour(0), 2, 100), (hour(25), 1, 100)]
    quarantined_rows = rows(store.read(requests.QUARANTINE), "request_id", "reason")
    assert quarantined_rows == [(3, "undated"), (5, "late")]


def test_late_records_are_counted_and_stored(store, feed_log):
    feed_log(requests.update_lateness, [make_access_log_record(1, 10, received=9)])
    feed_log(requests.update_lateness, [make_access_log_record(2, 0, received=7200)])
    assert rows(store.read(requests.LATENESS.table)) == [
        (hour(0), "qal", 1, 1, 7_200_000_000)
    ]
    assert rows(store.read(requests.LATE_RECORDS)) == [
        make_access_log_record(2, 0, received=7200)
    ]


def test_requests_are_deduplicated_regardless_of_lateness(store, feed_log):
    initial_records = [
        make_access_log_record(1, 0),
        make_access_log_record(9, None, received=1),
    ]
    feed_log(
        requests.update_unique_requests,
        [
            make_access_log_record(1, 0, "Copy", received=1),
            *initial_records,
            *initial_records,
        ],
    )
    new_record = make_access_log_record(5, 0, received=10**7)
    feed_log(
        requests.update_unique_requests,
        [make_access_log_record(1, 0, received=10**7), new_record],
    )
    assert rows(store.read(requests.REQUESTS)) == [
        initial_records[0],
        new_record,
        initial_records[1],
    ]


@parametrize_commit_failures
def test_hot_windows_tolerate_clock_skew_and_evict_expired_state(store, feed_log, stop):
    aggregate_windows = partial(hot_pages.hot_windows, min_requests=2)
    feed = partial(feed_log, hot_pages.update_hot_pages, transform=aggregate_windows)
    with stop():
        feed(
            [
                make_access_log_record(1, 0),
                make_access_log_record(2, 299),
                make_access_log_record(3, 10**6, "Ahead", received=300),
            ]
        )
    feed([make_access_log_record(4, 400, "Other")])
    feed(
        [
            make_access_log_record(5, 300, received=3899),
            make_access_log_record(6, 300, received=3900),
        ]
    )
    last_query = feed([make_access_log_record(7, 10**7)])
    hot_page_rows = rows(
        store.read(hot_pages.HOT_PAGES.table), "window_start", "requests"
    )
    assert hot_page_rows == [(hour(-5 / 60), 2), (hour(0), 3)]
    assert last_query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_out_of_order_record_merges_two_bursts(store, feed_log):
    update = partial(bursts.update_bursts, min_requests=2)
    feed_log(
        update,
        [
            make_access_log_record(n, second)
            for n, second in enumerate([3580, 3590, 3610, 3620])
        ],
    )
    assert rows(store.read(bursts.BURSTS), "requests") == [(2,), (2,)]
    feed_log(
        update,
        [
            make_access_log_record(7, 3600, received=3700, size=None),
            make_access_log_record(8, 3630.001),
        ],
    )
    merged_burst = ("reader", hour(3580 / 3600), hour(3620 / 3600), 5, 400)
    assert rows(store.read(bursts.BURSTS)) == [merged_burst]


def test_requests_are_classified_as_page_redirect_or_unmatched(spark, store, feed_log):
    schema = "projectcode string, page_title string, page_is_redirect boolean"
    pages_df = make_df(spark, [("qal", "Café", False), ("qal", "Cafe", True)], schema)
    update = partial(requests.update_dump_matches, pages=pages_df)
    feed_log(
        update,
        [
            make_access_log_record(1, 0, "Caf%C3%A9"),
            make_access_log_record(2, 0, "Cafe"),
        ],
    )
    feed_log(
        update,
        [
            make_access_log_record(3, 0, "cafe", received=10**6),
            make_access_log_record(4, 0, "Café", received=10**6),
        ],
    )
    assert rows(store.read(requests.DUMP_MATCHES.table)) == [
        (hour(0), "qal", 4, 2, 1, 1)
    ]


def test_batch_with_late_duplicate_scans_only_matching_buckets(
    spark, store, monkeypatch
):
    def process_batch(request_ids: list[int]) -> None:
        with store.transaction() as transaction:
            log_df = make_df(
                spark,
                [make_access_log_record(n, n) for n in request_ids],
                SCHEMAS["access_log"],
            )
            requests.update_unique_requests(transaction, log_df, bucket_ids=10)

    for start in range(0, 300, 25):
        process_batch(list(range(start, start + 25)))
    previous_locations = store.snapshot().locations("requests")
    scanned_locations = []
    original_scan = Snapshot._scan
    monkeypatch.setattr(
        Snapshot,
        "_scan",
        lambda *args: scanned_locations.extend(args[2]) or original_scan(*args),
    )
    process_batch([3, 299, 300, 301])
    assert len(scanned_locations) == 2 and len(previous_locations) > 30
    assert store.snapshot().locations("requests")[:-1] == previous_locations
    assert rows(store.read(requests.REQUESTS), "request_id") == [
        (n,) for n in range(302)
    ]


def test_bursts_are_independent_of_batching_and_idle_clients_are_not_rewritten(
    spark, store
):
    def process_batch(records: list[tuple]) -> None:
        with store.transaction() as transaction:
            log_df = make_df(spark, records, SCHEMAS["access_log"])
            bursts.update_bursts(transaction, log_df, min_requests=3)

    rng = random.Random(1)
    log_records = [
        make_access_log_record(n, rng.randrange(3_400, 3_800), client=f"c{n % 5}")
        for n in range(200)
    ]
    for start in range(0, 200, 40):
        process_batch(log_records[start : start + 40])
    sessions = []
    for client, request_time in sorted(
        (record[3], record[1]) for record in log_records
    ):
        if (
            not sessions
            or sessions[-1][0] != client
            or (request_time - sessions[-1][-1]).seconds > 10
        ):
            sessions.append([client])
        sessions[-1].append(request_time)
    expected = [
        (c, t[0], t[-1], len(t), 100 * len(t)) for c, *t in sessions if len(t) >= 3
    ]
    assert rows(store.read(bursts.BURSTS)) == expected

    previous_count = store.read(bursts.RUNS).count()
    previous_locations = store.snapshot().locations(bursts.RUNS.name)
    process_batch([make_access_log_record(999, 3_700, client="c0")])
    assert store.read(bursts.RUNS).count() - previous_count <= sum(
        session[0] == "c0" for session in sessions
    )
    assert set(previous_locations) < set(store.snapshot().locations(bursts.RUNS.name))
