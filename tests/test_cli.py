"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from pagetide.cli import main
from pagetide.jobs.ingest import QUARANTINE, VIEWED_PAGES
from pagetide.jobs.running_totals import DAILY_TOP_PAGES
from pagetide.sources.tables import SCHEMAS
from pagetide.streaming.hot_pages import HOT_PAGES
from pagetide.streaming.requests import DUMP_MATCHES
from tests.support import (
    arrow_table,
    count_file_path,
    make_access_log_record,
    rows,
    get_expected_rows,
    write_files,
)


@pytest.fixture
def log(spark, tmp_path) -> str:
    (tmp_path / "log").mkdir()
    records = [make_access_log_record(n, n) for n in range(20)] + [
        make_access_log_record(20, 0, "Other")
    ]
    pq.write_table(
        arrow_table(records, SCHEMAS["access_log"]), tmp_path / "log" / "a.parquet"
    )
    return str(tmp_path / "log")


def test_help_lists_queries_with_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "missing_hours The gaps in the archive" in " ".join(
        capsys.readouterr().out.split()
    )


def test_query_accepts_parameters_as_options(spark, odd_tables, capsys):
    main(["query", "page_lookup", odd_tables, "--title", "FRONT+porch"])
    assert "front porch" in capsys.readouterr().out


def test_query_persists_tables_to_given_location(odd_tables, store):
    main(
        ["query", "rejected_count_lines", odd_tables, "--keep-in", store.root.location]
    )
    assert rows(store.read(QUARANTINE)) == get_expected_rows(
        "rejected_count_lines", odd_tables
    )
    with pytest.raises(SystemExit, match="no table rejects, only .'quarantine'."):
        main(["locate", store.root.location, "rejects"])


def test_query_writes_result_as_parquet(spark, odd_tables, tmp_path):
    main(["query", "missing_hours", odd_tables, str(tmp_path / "gaps")])
    written_df = spark.read.parquet(str(tmp_path / "gaps"))
    assert rows(written_df) == get_expected_rows("missing_hours", odd_tables)


@pytest.mark.parametrize("command", ["backfill", "stream-top-pages"])
def test_downstream_job_reads_upstream_output(
    spark, log, store, tmp_path, capsys, command
):
    main(["collect", log, str(tmp_path / "counts")])
    main([command, str(tmp_path / "counts"), store.root.location, "--rank-limit", "1"])
    main(["locate", store.root.location, DAILY_TOP_PAGES.name])
    published_df = spark.read.parquet(*capsys.readouterr().out.split())
    assert rows(published_df, "pagename", "pageviews") == [("harbor", 20)]


def test_hot_pages_stream_writes_request_counts(log, store):
    main(["stream-hot-pages", log, store.root.location, "--files-per-batch", "1"])
    assert rows(store.read(HOT_PAGES.table), "requests") == [(20,), (20,)]


def test_stream_joins_requests_to_loaded_dump(log, store, tmp_path):
    write_files(tmp_path, {"dump/pages.txt": ["1\tqal\t0\tHarbor\tfalse\t\t"]})
    main(["load-dump", str(tmp_path / "dump"), str(tmp_path / "pages")])
    main(
        [
            "stream-dump-matches",
            log,
            store.root.location,
            "--pages",
            str(tmp_path / "pages"),
        ]
    )
    assert rows(store.read(DUMP_MATCHES.table), "requests", "direct_requests") == [
        (21, 20)
    ]


def test_load_site_dumps_uses_given_project_code(store, tmp_path):
    write_files(tmp_path, {"site": ["1\t0\tHarbor\t\t0\t0\t1\t0.5\t\t7\t"]})
    write_files(tmp_path / "counts", {count_file_path(0): ["qal Harbor 3 1"]})
    dump_args = ["--dump", "qal", str(tmp_path / "site")]
    main(["load-site-dumps", str(tmp_path / "counts"), store.root.location, *dump_args])
    assert rows(store.read(VIEWED_PAGES), "projectcode", "pageviews") == [("qal", 3)]


def test_expired_hourly_data_is_listed_for_deletion(store, tmp_path, capsys):
    for hour_offset in (0, 24):
        write_files(
            tmp_path / "counts", {count_file_path(hour_offset): ["qal Harbor 3 1"]}
        )
        main(
            [
                "retain",
                str(tmp_path / "counts"),
                store.root.location,
                "--hourly-days",
                "1",
            ]
        )
    main(["superseded", store.root.location])
    (expired_dir,) = capsys.readouterr().out.split()
    assert expired_dir.startswith(store.root / "kept_by_hour/")


def test_command_rejects_unsupported_options(capsys):
    with pytest.raises(SystemExit):
        main(["report", "lists", "reports", "--strict"])
    assert "unrecognized arguments: --strict" in capsys.readouterr().err
