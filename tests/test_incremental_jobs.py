"""Tests for the jobs that incrementally update stored tables as new count files arrive."""

import pytest

from pagetide.functions.periods import Granularity
from pagetide.jobs.incremental import ROLLUPS, merge_new_files
from pagetide.jobs.resends import apply_resent_files
from pagetide.jobs.restatement import backfill_daily_lists
from pagetide.jobs.retention import apply_retention, read_retained_totals
from pagetide.jobs.running_totals import DAILY_TOP_PAGES, DAILY_TOTALS, REJECTS
from pagetide.runtime import checkpoint_folder
from pagetide.sources.deliveries import FolderArchive
from pagetide.sources.files import Folder
from tests.support import (
    count_file_path,
    hour,
    rows,
    stopped_before_commit,
    write_files,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that adds files, with a later mtime per call, and returns the archive."""
    mtimes = iter(range(1_700_000_000, 1_800_000_000, 60))

    def add_files(files: dict[str, list[str]]) -> FolderArchive:
        write_files(tmp_path / "archive", files, modified=next(mtimes))
        return FolderArchive(spark, str(tmp_path / "archive"))

    return add_files


def test_merge_counts_each_file_exactly_once_despite_interruption(store, deliver):
    archive = deliver(
        {count_file_path(-1): ["qal A 1 9"], count_file_path(0): ["qal A 2 5", "bad"]}
    )
    assert merge_new_files(archive, store) == 2
    february_locations = store.snapshot().locations("monthly", ["2024-02"])

    deliver({count_file_path(0, "late [1] 50%/"): ["qal a 4 7", "qal B 1 1"]})
    with stopped_before_commit():
        merge_new_files(archive, store)
    assert [merge_new_files(archive, store) for _ in range(2)] == [1, 0]

    columns = "pagename", "bytes", "pageviews"
    assert rows(store.read(ROLLUPS[Granularity.YEAR]), *columns) == [
        ("a", 9, 7),
        ("b", 1, 1),
    ]
    for granularity in (Granularity.HOUR, Granularity.DAY, Granularity.MONTH):
        totals = rows(store.read(ROLLUPS[granularity]), *columns)
        assert totals == [("a", 7, 6), ("a", 9, 1), ("b", 1, 1)]
    assert rows(store.read(REJECTS), "line", "copies") == [("bad", 1)]
    assert store.snapshot().locations("monthly", ["2024-02"]) == february_locations


def test_resent_file_fully_replaces_previous_version(store, deliver):
    original_files = {
        count_file_path(n): ["qal Kept 5 90", "qal Gone 1 1"] for n in (0, 24, 48)
    }
    apply_resent_files(
        deliver({**original_files, count_file_path(1): ["qal Kept 1 3"]}), store
    )
    resent_files = {
        count_file_path(0, "again/"): ["qal Kept 2 8", "qal New 1 1"],
        count_file_path(24): ["bad"],
    }
    archive = deliver(resent_files)
    assert apply_resent_files(archive, store) == ["2024-03-01", "2024-03-02"]
    assert apply_resent_files(archive, store) == []
    assert rows(store.read(DAILY_TOTALS.table).drop("projectcode")) == [
        (hour(0), "kept", 8, 3),
        (hour(0), "new", 1, 1),
        (hour(48), "gone", 1, 1),
        (hour(48), "kept", 90, 5),
    ]


def test_backfill_atomically_restates_only_affected_days(store, deliver):
    lines = ["qal A 9 1", "qal B 8 1", "qal C 7 1"]
    archive = deliver({count_file_path(0): lines, count_file_path(24): lines})
    backfill_daily_lists(archive, store, rank_limit=2)
    snapshot_before = store.snapshot()

    deliver({count_file_path(1): ["qal C 3 1"]})
    with stopped_before_commit():
        backfill_daily_lists(archive, store, rank_limit=2)
    assert rows(store.read(DAILY_TOP_PAGES)) == rows(
        snapshot_before.read(DAILY_TOP_PAGES)
    )

    changes_df = backfill_daily_lists(archive, store, rank_limit=2)
    assert rows(changes_df.drop("view_date", "projectcode")) == [
        ("a", "updated", 1, 2, 9, 9),
        ("b", "deleted", 2, None, 8, None),
        ("c", "inserted", None, 1, None, 10),
    ]
    unaffected_partition = DAILY_TOP_PAGES.name, ["2024-03-02"]
    assert store.snapshot().locations(
        *unaffected_partition
    ) == snapshot_before.locations(*unaffected_partition)
    assert rows(backfill_daily_lists(archive, store, rank_limit=2)) == []


def test_merging_new_hour_writes_only_new_rows_and_cleans_up_checkpoints(
    spark, store, deliver
):
    checkpoint_dir = Folder(spark, checkpoint_folder(spark))
    checkpoints_before = checkpoint_dir.find("*")
    merge_new_files(
        deliver({count_file_path(0): [f"qal P{n} 1 1" for n in range(500)]}), store
    )
    merge_new_files(deliver({count_file_path(1): ["qal P7 2 9"]}), store)
    for table in ("daily", "monthly", "yearly"):
        locations = store.snapshot().locations(table)
        assert [spark.read.parquet(location).count() for location in locations] == [
            500,
            1,
        ]
    yearly_df = store.read(ROLLUPS[Granularity.YEAR])
    assert rows(yearly_df.filter("pagename = 'p7'"), "bytes", "pageviews") == [(9, 3)]
    assert checkpoint_dir.find("*") == checkpoints_before and store.superseded() == []


def test_zero_byte_resent_file_replaces_previous_version(store, deliver):
    uncompressed_path = count_file_path(0).removesuffix(".gz")
    apply_resent_files(
        deliver(
            {uncompressed_path: ["qal Gone 1 1"], count_file_path(1): ["qal Kept 1 1"]}
        ),
        store,
    )
    assert apply_resent_files(deliver({f"again/{uncompressed_path}": []}), store) == [
        "2024-03-01"
    ]
    assert rows(store.read(DAILY_TOTALS.table), "pagename") == [("kept",)]


def test_retention_rolls_up_expired_periods_and_merges_late_data(store, deliver):
    def run_retention(views_by_hour: dict[int, int], folder: str = "") -> list[tuple]:
        files = {
            count_file_path(n, folder): [f"qal A {views} {views}"]
            for n, views in views_by_hour.items()
        }
        apply_retention(deliver(files), store, hourly_days=2, daily_months=2)
        return rows(
            read_retained_totals(store),
            "period_start",
            "granularity",
            "pageviews",
            "bytes",
        )

    february_start = hour(-29 * 24)
    april_hour_offset = 31 * 24
    assert run_retention({-25: 1, -2: 2, -1: 4, 0: 8}) == [
        (hour(-48), "day", 1, 1),
        (hour(-2), "hour", 2, 2),
        (hour(-1), "hour", 4, 4),
        (hour(0), "hour", 8, 8),
    ]
    hourly_locations = store.snapshot().locations("kept_by_hour")
    with stopped_before_commit():
        run_retention({april_hour_offset: 16, 1: 32})
    assert run_retention({}) == [
        (february_start, "month", 7, 4),
        (hour(0), "day", 40, 32),
        (hour(april_hour_offset), "hour", 16, 16),
    ]
    assert all(
        location.startswith(tuple(store.superseded())) for location in hourly_locations
    )

    snapshot_before = store.snapshot()
    assert run_retention({-2: 64}, "late/")[0] == (february_start, "month", 71, 64)
    for table in ("kept_by_hour", "kept_by_day"):
        assert store.snapshot().locations(table) == snapshot_before.locations(table)
