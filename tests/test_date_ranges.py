"""Tests for date range queries over count files, the ingested table and the stored totals."""

import shutil
from pathlib import Path

import pytest

from pagetide.cli import main
from pagetide.functions.periods import DayRange
from pagetide.jobs.date_range import publish_range_top_pages
from pagetide.jobs.incremental import merge_new_files
from pagetide.jobs.ingest import ingest_count_files
from pagetide.plans import archive, trends, views
from pagetide.plans.inputs import DataFolder
from pagetide.sources.deliveries import FolderArchive
from pagetide.sources.store import TableStore
from tests.support import rows, write_files

DAYS = [
    "20231129",
    "20231130",
    "20231215",
    "20240615",
    "20250104",
    "20250105",
    "20250301",
]
FILES = {
    f"pagecounts-{day}-{hour}0000.gz": [
        f"qal Harbor {2**n} {n}",
        f"qal Day_{day} 1 1",
        "bad",
    ]
    for n, day in enumerate(DAYS)
    for hour in ("00", "23")
}
parametrize_sources = pytest.mark.parametrize("source", ["files", "ingested", "totals"])
DATE_RANGE = "2023-11-30", "2025-01-04"
EXPECTED_ROWS = [
    *(("qal", f"day {day}", 2, 1, 2) for day in DAYS[1:5]),
    ("qal", "harbor", 2 * (2 + 4 + 8 + 16), 4, 1),
]


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory) -> Path:
    root = tmp_path_factory.mktemp("sources")
    write_files(root / "files", FILES)
    ingest_count_files(spark, f"{root}/files", f"{root}/ingested")
    merge_new_files(
        FolderArchive(spark, f"{root}/files"), TableStore(spark, f"{root}/totals")
    )
    return root


@parametrize_sources
def test_prunes_files_outside_date_range(spark, sources, source, tmp_path):
    source_copy = shutil.copytree(sources / source, tmp_path / source)
    out_of_range = [
        *DAYS[:1],
        *DAYS[5:],
        "month=03",
        "2023-11-29",
        "2025-03",
        "period=2025/",
    ]
    corrupted_paths = [
        path
        for path in source_copy.rglob("p*.*")
        if any(part in str(path) for part in out_of_range)
    ]
    for path in corrupted_paths:
        path.write_bytes(b"deliberately corrupted for the test")
    top_df = publish_range_top_pages(
        spark, str(source_copy), f"{tmp_path}/list", *DATE_RANGE
    )
    assert corrupted_paths and rows(top_df) == EXPECTED_ROWS
    assert (tmp_path / "list/top_pages.csv").read_text().splitlines()[:2] == [
        "projectcode,pagename,pageviews,bytes,range_rank",
        "qal,harbor,60,4,1",
    ]


@parametrize_sources
def test_open_ended_and_empty_ranges(spark, sources, source, tmp_path):
    def get_top_pageviews(*date_bounds: str | None) -> list[tuple]:
        top_df = publish_range_top_pages(
            spark, f"{sources}/{source}", str(tmp_path), *date_bounds, 1
        )
        return rows(top_df, "pageviews")

    assert get_top_pageviews("2025-01-05", None) == [(2 * (32 + 64),)]
    assert get_top_pageviews(None, "2020-01-01") == []


@pytest.mark.parametrize(
    "query", [views.top_pages_by_hour, views.views_by_month, trends.trending_pages]
)
def test_named_query_results_match_across_sources(spark, sources, query):
    folders = (f"{sources}/{source}" for source in ("files", "ingested", "totals"))
    results = [
        rows(query(spark, DataFolder(folder, DayRange.parse(*DATE_RANGE))))
        for folder in folders
    ]
    assert results[0] == results[1] == results[2]
    assert (
        rows(query(spark, f"{sources}/totals"))
        == rows(query(spark, f"{sources}/files"))
        != []
    )


def test_cli_accepts_date_range(spark, sources, tmp_path):
    range_args = ["--first-day", "2025-03-01", "--last-day", "2025-03-01"]
    main(
        ["query", "views_by_year", f"{sources}/totals", f"{tmp_path}/out", *range_args]
    )
    assert rows(spark.read.parquet(f"{tmp_path}/out"), "pageviews") == [(2,), (128,)]


def test_line_level_query_rejects_stored_totals(spark, sources):
    with pytest.raises(ValueError, match="needs count files"):
        archive.count_file_audit(spark, f"{sources}/totals")


def test_jobs_support_hadoop_only_filesystem(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.ranges.link./data", tmp_path.as_uri())
    root = "viewfs://ranges/data"
    write_files(tmp_path / "files", FILES)
    merge_new_files(
        FolderArchive(session, f"{root}/files"), TableStore(session, f"{root}/totals")
    )
    for source in ("files", "totals"):
        top_df = publish_range_top_pages(
            session, f"{root}/{source}", f"{root}/list", *DATE_RANGE
        )
        assert rows(top_df) == EXPECTED_ROWS
