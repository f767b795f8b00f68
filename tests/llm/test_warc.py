"""Tests for WARC records, archive file layout and the commit protocol."""

import gzip
import hashlib
import re
import zlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pagetide.llm.key_ranges import KeyRanges
from pagetide.llm.shard_files import read_manifest
from pagetide.llm.warc import read_warc, write_warc
from pagetide.sources.files import Folder
from tests.llm.support import random_text, with_clashing_columns
from tests.support import make_df, rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
SITE_PAGES = [
    (n, f"http://site.example/{n}", f"<p>{random_text(n % 40, 80)}</p>")
    for n in range(60)
]


def read_archive_bytes(archive_dir: Path) -> dict[str, bytes]:
    return {
        file.name: file.read_bytes() for file in sorted(archive_dir.glob("*.warc.gz"))
    }


def members(content: bytes) -> list[bytes]:
    decompressed_members = []
    while content:
        decompressor = zlib.decompressobj(31)
        decompressed_members.append(decompressor.decompress(content))
        content = decompressor.unused_data
    return decompressed_members


def test_edge_case_pages_round_trip(spark, tmp_path):
    html_100_bytes = "é" * 50
    large_html = random_text(1, 600_000)
    # Synthetic payload and URL that attempt to inject WARC record boundaries and headers.
    injection_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    injection_url = "u\r\nWARC-Type: é"
    pages = [
        (1, None, None),
        (2, "u", ""),
        (3, injection_url, injection_html),
        (4, "u", large_html),
    ]
    pages += [(5, "u", "x" * 99), (6, "u", "x" * 99)]
    pages += [(page_id, "u", html_100_bytes) for page_id in (7, 7, 8, 8, None)]
    write_warc(
        with_clashing_columns(make_df(spark, pages, PAGES_SCHEMA)),
        str(tmp_path / "a b%20"),
    )

    def build_expected_record(page_id, url, html):
        payload = (html or "").encode()
        uri = {None: "about:blank", injection_url: "u%0D%0AWARC-Type:%20%C3%A9"}.get(
            url, url
        )
        size_and_digest = len(payload), hashlib.sha256(payload).hexdigest()
        if page_id == 8:
            return page_id, uri, "revisit", 7, *size_and_digest, None
        return page_id, uri, "response", None, *size_and_digest, payload

    assert rows(read_warc(spark, str(tmp_path / "a b%20"))) == [
        build_expected_record(*page) for page in pages
    ]


def test_files_are_deterministic_sorted_rolled_by_size_and_in_manifest(spark, tmp_path):
    input_dfs = {
        "a": make_df(spark, SITE_PAGES, PAGES_SCHEMA),
        "b": make_df(spark, SITE_PAGES[::-1], PAGES_SCHEMA).coalesce(1),
    }
    for name, pages_df in input_dfs.items():
        write_warc(pages_df, str(tmp_path / name), file_bytes=2_000, least_ranges=3)
    files = read_archive_bytes(tmp_path / "a")
    assert files == read_archive_bytes(tmp_path / "b")
    assert {name[:10] for name in files} == {"part-00000", "part-00001", "part-00002"}
    assert (
        sum(2_000 <= len(content) < 3_000 for content in files.values())
        >= len(files) - 3
    )
    assert rows(
        read_manifest(spark, str(tmp_path / "a")), "file", "sha256", "items"
    ) == [
        (name, hashlib.sha256(content).hexdigest(), len(members(content)))
        for name, content in files.items()
    ]
    records = [record for content in files.values() for record in members(content)]
    headers = [
        dict(re.findall(r"(WARC-[\w-]+): (.*)\r", record.decode()))
        for record in records
    ]
    assert [int(header["WARC-Page-ID"]) for header in headers] == list(range(60))
    assert headers[45]["WARC-Refers-To"] == headers[5]["WARC-Record-ID"]


def test_interrupted_write_commits_nothing_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    pages_df = make_df(spark, SITE_PAGES, PAGES_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move_in", raise_interrupted)
        write_warc(pages_df, str(tmp_path), least_ranges=2)
    assert not list(tmp_path.glob("_*"))
    write_warc(pages_df, str(tmp_path), least_ranges=2)
    assert read_warc(spark, str(tmp_path)).count() == len(SITE_PAGES)
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))


def test_read_detects_modified_file(spark, tmp_path):
    write_warc(make_df(spark, SITE_PAGES[:1], PAGES_SCHEMA), str(tmp_path))
    (file,) = tmp_path.glob("*.warc.gz")
    file.write_bytes(
        gzip.compress(gzip.decompress(file.read_bytes()).replace(b"<p>", b"<b>"))
    )
    with pytest.raises(Exception, match="is damaged|were published"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_warc(make_df(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).collect() == []


def test_range_partitions_are_balanced_by_weight_with_skewed_keys(spark):
    weight_col = F.when(F.col("id") < 2_000, 50).otherwise(1).alias("weight")
    skewed_df = spark.range(20_000).select(
        (F.col("id") ** 3).cast("bigint").alias("key"), weight_col
    )
    partitioned_df = KeyRanges.balance(
        skewed_df, "key", F.col("weight"), 15_000, least=2
    ).sort(skewed_df)
    partition_stats_df = partitioned_df.groupBy(F.spark_partition_id()).agg(
        F.min("key"), F.max("key"), F.sum("weight")
    )
    _, min_keys, max_keys, weights = zip(*rows(partition_stats_df))
    assert len(weights) == 8 and max(weights) < 2 * min(weights)
    assert all(
        max_key < next_min_key for max_key, next_min_key in zip(max_keys, min_keys[1:])
    )
