"""End-to-end tests for the file-based batch jobs. The malformed lines are synthetic test data."""

import gzip
import math
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pagetide.functions.periods import Granularity
from pagetide.jobs import features, ingest, report, top_pages
from pagetide.jobs.collector import collect_snapshots
from pagetide.jobs.running_totals import REJECTS
from pagetide.runtime import checkpoint_folder
from pagetide.sources.count_files import read_count_files, write_count_files
from pagetide.sources.csv_files import read_top_list, write_single_csv
from pagetide.sources.dump_files import QUARANTINE_FOLDER, write_dump_files
from pagetide.sources.files import Folder
from pagetide.sources.tables import SCHEMAS, read_table
from tests.support import (
    parse_timestamp,
    count_file_path,
    make_df,
    hour,
    make_access_log_record,
    rows,
    write_files,
)

FILES = {
    count_file_path(0): [
        "qal Old_Harbor 5 50",
        "qal NaN 9 1",
        "qal Rare_harbors 1 1",
        "cut off",
    ],
    count_file_path(0, "resent/"): ["qal old+harbor 4 70", 'q,"x %E3%83%A1 20 3'],
    count_file_path(-1).removesuffix(".gz"): [" 0071 2 2"],
    "notes.tmp": ["qal Undated 1 1"],
}


def read_published_lists(output_dir: Path) -> dict[str, list[str]]:
    return {
        granularity.adjective: [
            path.read_text()
            for path in (output_dir / granularity.adjective).glob("[!._]*")
        ]
        for granularity in Granularity
    }


@pytest.fixture(scope="module")
def archive(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("archive")
    write_files(folder, FILES)
    return str(folder)


@pytest.fixture(scope="module")
def published(spark, archive, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("lists")
    return output_dir, top_pages.publish_top_pages(
        spark, archive, str(output_dir), rank_limit=2
    )


def test_writes_one_sorted_file_per_granularity_including_ties(published):
    top_lists = read_published_lists(published[0])
    assert [len(files) for files in top_lists.values()] == [1, 1, 1, 1]
    assert top_lists["hourly"][0].splitlines() == [
        "pagename,projectcode,year,month,day,hour,bytes,pageviews,hour_rank",
        '0071,"",2024,02,29,23,2,2,1',
        '"","q,""x",2024,03,01,00,3,20,1',
        "nan,qal,2024,03,01,00,1,9,2",
        "old harbor,qal,2024,03,01,00,70,9,2",
    ]
    assert top_lists["yearly"][0].splitlines() == [
        "pagename,projectcode,year,bytes,pageviews,year_rank",
        '"","q,""x",2024,3,20,1',
        "nan,qal,2024,1,9,2",
        "old harbor,qal,2024,70,9,2",
    ]


def test_invalid_lines_are_quarantined(published):
    assert rows(published[1].read(REJECTS), "line", "reason") == [
        ("cut off", "too_few_fields"),
        ("qal Undated 1 1", "bad_file_name"),
    ]


def test_features_are_fitted_before_applying_rank_limit(published):
    output_dir, store = published
    row = store.read(features.TOP_FEATURES).filter("pagename = 'old harbor'").first()
    assert row.tokens == ["old", "harbor"] and row.features.size == 100_000
    assert sorted(row.features.values) == pytest.approx(
        [math.log(6 / 3), math.log(6 / 2)]
    )
    features.write_flat_features(store)
    (csv_path,) = (output_dir / features.FLAT_FEATURES_FOLDER).glob("*.csv")
    assert csv_path.read_text().splitlines()[-1].endswith(",9,2,old harbor,old harbor")


def test_rerun_after_interruption_produces_same_output(
    spark, archive, published, tmp_path
):
    def interrupt(*_):
        raise InterruptedError

    checkpoint_dir = Folder(spark, checkpoint_folder(spark))
    checkpoints_before = checkpoint_dir.find("*")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(top_pages, "write_top_features", interrupt)
        top_pages.publish_top_pages(spark, archive, str(tmp_path), rank_limit=2)
    store = top_pages.publish_top_pages(spark, archive, str(tmp_path), rank_limit=2)
    assert checkpoint_dir.find("*") == checkpoints_before
    assert read_published_lists(tmp_path) == read_published_lists(published[0])
    assert rows(store.read(REJECTS)) == rows(published[1].read(REJECTS))


def test_reports_label_top_ranked_pages_per_period(spark, published, tmp_path):
    store = report.publish_reports(
        spark, str(published[0]), str(tmp_path), rank_bound=2
    )
    assert rows(store.read(report.REPORTS[Granularity.MONTH])) == [
        (parse_timestamp("2024-02-01"), "0071", "", "0071_", 2, 2, 1),
        (hour(0), "main page", 'q,"x', 'main page_q,"x', 20, 3, 1),
    ]


def test_read_top_list_handles_byte_order_mark(spark, tmp_path):
    header = '\N{BYTE ORDER MARK}"pagename","projectcode","year","bytes","pageviews","year_rank"'
    write_files(
        tmp_path, {"top.csv": [header, '"",qal,2024,1,2,1', "null,qal,2024,1,1,2"]}
    )
    top_df = read_top_list(spark, Granularity.YEAR, str(tmp_path))
    assert rows(top_df, "pagename", "period_rank") == [("", 1), ("null", 2)]


def test_ingest_is_idempotent_and_strict_failure_leaves_tables_unchanged(
    spark, archive, tmp_path
):
    for _ in range(2):
        store = ingest.ingest_count_files(spark, archive, str(tmp_path))
    with pytest.raises(Exception, match="too_few_fields|bad_file_name"):
        ingest.ingest_count_files(spark, archive, str(tmp_path), strict=True)
    counts_df = store.read(ingest.COUNTS)
    rejected_df = store.read(ingest.QUARANTINE)
    assert (counts_df.count(), rejected_df.count()) == (6, 2)
    february_df = counts_df.filter("year = '2024' AND month = '02'")
    assert rows(february_df) == [("", "0071", 2, 2, "2024", "02", "29", "23")]


def test_strict_ingest_loads_valid_files(spark, tmp_path):
    write_files(tmp_path / "good", {count_file_path(0): ["qal A 1 2"]})
    folders = str(tmp_path / "good"), str(tmp_path / "loaded")
    store = ingest.ingest_count_files(spark, *folders, strict=True)
    assert rows(store.read(ingest.COUNTS)) == [
        ("qal", "a", 1, 2, "2024", "03", "01", "00")
    ]
    assert rows(store.read(ingest.QUARANTINE)) == []


def test_large_gzip_file_is_parsed_by_multiple_tasks(spark, tmp_path):
    rng = random.Random(1)
    random_lines = [f"qal {rng.randbytes(500).hex()} 1 1" for _ in range(10_000)]
    write_files(
        tmp_path,
        {count_file_path(0): random_lines, count_file_path(1): ["qal Small 1 1"]},
    )
    partition_counts_df = (
        read_count_files(spark, str(tmp_path)).groupBy(F.spark_partition_id()).count()
    )
    partition_sizes = [size for (size,) in rows(partition_counts_df, "count")]
    assert sum(partition_sizes) == 10_001
    assert max(partition_sizes) <= 10_000 // spark.sparkContext.defaultParallelism + 1


def test_page_dump_round_trips_through_text_files(spark, odd_tables, tmp_path):
    dump_df = read_table(spark, odd_tables, "page_dump")
    folder = tmp_path / "dump"
    write_dump_files(dump_df, str(folder))
    write_files(folder, {"broken.txt": ["1\tqal", "x\tqal\t0\tA\tfalse\t\t"]})
    store = ingest.ingest_page_dump(spark, str(folder), str(tmp_path / "pages"))
    quarantined_df = spark.read.parquet(str(folder / QUARANTINE_FOLDER))
    assert rows(quarantined_df, "page_title") == [("tab\there",)]
    expected_df = dump_df.exceptAll(quarantined_df).drop("page_touched")
    assert rows(store.read(ingest.PAGES).drop("touched_at")) == rows(expected_df)
    reasons = rows(store.read(ingest.QUARANTINE), "reason")
    assert reasons == [("bad_page_id",), ("wrong_field_count",)]


def test_collector_writes_one_sorted_file_per_hour_and_overwrites_on_rerun(
    spark, tmp_path
):
    log_records = [
        make_access_log_record(1, 0, "b"),
        make_access_log_record(2, 1, "B"),
        make_access_log_record(3, 2, "b?x", size=None),
    ]
    log_records += [
        make_access_log_record(4, 3600, "a"),
        make_access_log_record(5, 7200, "two words"),
        make_access_log_record(6, None, received=0),
    ]
    for _ in range(2):
        collect_snapshots(
            make_df(spark, log_records, SCHEMAS["access_log"]), str(tmp_path)
        )
    assert {
        path.name: gzip.decompress(path.read_bytes()) for path in tmp_path.glob("[!.]*")
    } == {
        count_file_path(0): b"qal B 1 100\nqal b 2 100\n",
        count_file_path(1): b"qal a 1 100\n",
    }


@pytest.fixture
def joined_parts(monkeypatch) -> list[int]:
    """Record the number of part files concatenated into each subsequently written file."""
    part_counts = []
    original_create_file = Folder.create_file

    def create_file_spy(folder, name, content, followed_by=()):
        part_counts.append(len(followed_by))
        original_create_file(folder, name, content, followed_by)

    monkeypatch.setattr(Folder, "create_file", create_file_spy)
    return part_counts


def test_high_volume_hour_is_written_in_order_by_multiple_tasks(
    cramped, tmp_path, joined_parts
):
    counts = [
        (hour(0), f"p{n % 3}", f"T{n * 7919 % 20_000}", 1, 2) for n in range(20_000)
    ]
    key_schema = "hour_start timestamp_ntz, projectcode string, pagename string"
    write_count_files(
        make_df(cramped, counts, f"{key_schema}, pageviews int, bytes int"),
        str(tmp_path),
    )
    lines = (
        gzip.decompress((tmp_path / count_file_path(0)).read_bytes())
        .decode()
        .splitlines()
    )
    assert lines == [
        f"{project} {title} 1 2" for _, project, title, *_ in sorted(counts)
    ]
    assert (
        joined_parts[0] > 3
        and read_count_files(cramped, str(tmp_path)).count() == 20_000
    )


def test_large_csv_is_sorted_by_multiple_tasks_into_one_file(
    cramped, tmp_path, joined_parts
):
    numbers_df = cramped.range(20_000).select(
        (F.col("id") * 7919 % 20_000).alias("number")
    )
    write_single_csv(numbers_df, str(tmp_path), "list.csv", ["number"])
    assert (tmp_path / "list.csv").read_text().split() == [
        "number",
        *map(str, range(20_000)),
    ]
    assert joined_parts[0] > 3


def test_site_dumps_are_ingested_into_one_page_table_with_pageviews(spark, tmp_path):
    def make_line(
        page_id: object, title: str, is_redirect: object = 0, length: str = "12"
    ) -> str:
        return f"{page_id}\t0\t{title}\t\t0\t{is_redirect}\t1\t0.5\t20240301000000\t7\t{length}"

    write_files(
        tmp_path / "counts", {count_file_path(0): ["qal Caf%C3%A9 2 1", "qal Café 3 1"]}
    )
    dumps = {
        "qal": [
            make_line(1, "Café"),
            make_line(2, "Café", 1),
            make_line(3, "X", "?"),
            "4\t0\tShort",
        ]
    }
    write_files(
        tmp_path,
        dumps | {"qbe": [make_line(5, "Café", length=""), make_line(6, ' "\\')]},
    )
    for _ in range(2):
        project_by_path = {str(tmp_path / code): code for code in ("qal", "qbe")}
        store = ingest.ingest_site_dumps(
            spark, f"{tmp_path}/counts", f"{tmp_path}/out", project_by_path
        )
    assert rows(store.read(ingest.VIEWED_PAGES)) == [
        (1, "qal", 0, "Café", False, hour(0), 12, 0),
        (2, "qal", 0, "Café", True, hour(0), 12, 5),
        (5, "qbe", 0, "Café", False, hour(0), None, 0),
        (6, "qbe", 0, ' "\\', False, hour(0), 12, 0),
    ]
    reasons = rows(store.read(ingest.QUARANTINE), "reason")
    assert reasons == [("bad_page_is_redirect",), ("wrong_field_count",)]
