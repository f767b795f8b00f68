"""Read and write web pages as WARC 1.1 archives.

Records are range-partitioned and sorted by `page_id`, one gzip member each. Headers and digests
are derived from the page itself, so the same input gives byte-identical files regardless of its
partitioning. Duplicate payloads are stored once, and later copies become revisit records.
"""

import gzip
import hashlib
import string
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.llm.key_ranges import MIN_RANGES, KeyRanges
from pagetide.llm.shard_files import FILE_BYTES, Chunks, read_files, write_files
from pagetide.llm.workers import BATCH_BYTES
from pagetide.operators.sharing import join_lookup
from pagetide.runtime import staging_area

# Below this payload size, the extra headers of a revisit record cancel out any savings.
MIN_REVISIT_BYTES = 100
_HEADER_BYTES = 500
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_RECORDS_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
    "payload_digest string, payload binary"
)


def write_warc(
    pages: DataFrame,
    location: str,
    date: str = "1970-01-01T00:00:00Z",
    file_bytes: int = FILE_BYTES,
    range_bytes: int = 4 * FILE_BYTES,
    least_ranges: int = MIN_RANGES,
) -> None:
    """Write each row of `pages` (`page_id`, `url`, `html`) as a WARC record captured at `date`.

    Each task writes about `range_bytes` of payload and rolls over to a new file at `file_bytes`
    compressed. A null `html` becomes an empty payload, and a null `url` becomes `about:blank`.
    Among duplicate payloads, the lowest id gets the response record. Duplicate rows produce
    identical records. A row with a null id is written as a response and is never referenced.
    Payloads are never truncated or split across files. Empty input gives an empty manifest, and
    other columns are ignored regardless of their names.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    pages = pages.select(F.col("page_id").cast("bigint"), "url", payload)
    digest = F.sha2("payload", 256).alias("digest")
    size = F.length("payload").alias("size")
    with staging_area(pages.sparkSession) as save:
        digests = save(pages.select("page_id", "url", digest, size))
        weight = F.col("size") + _HEADER_BYTES
        ranges = KeyRanges.balance(
            digests, "page_id", weight, range_bytes, least_ranges
        )
        # Sort each revisit marker just before its page. A join would shuffle the payloads twice.
        rows = pages.unionByName(_find_revisits(digests), allowMissingColumns=True)
        sorted_rows = ranges.sort(rows, "payload", "url")
        write_files(
            sorted_rows,
            partial(_encode_records, date),
            location,
            ".warc.gz",
            file_bytes,
        )


def read_warc(spark: SparkSession, location: str, payloads: bool = True) -> DataFrame:
    """Read one row per record written by `write_warc`, failing on a digest or length mismatch.

    `payload_bytes` and `payload_digest` always describe the full payload. For a revisit record,
    `payload` is null and `refers_to` is the page id of the original response.
    """
    records = read_files(
        spark, location, partial(_read_archive, payloads), _RECORDS_SCHEMA
    )
    return records if payloads else records.drop("payload")


def _find_revisits(digests: DataFrame) -> DataFrame:
    candidates = digests.filter(F.col("size") >= MIN_REVISIT_BYTES).dropna(
        subset="page_id"
    )
    originals = (
        candidates.groupBy("digest")
        .agg(
            F.min(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )
    duplicates = join_lookup(
        candidates.select("page_id", "digest"), originals, ["digest"]
    )
    return duplicates.filter("page_id > original.page_id").select(
        "page_id", "digest", "original"
    )


def _encode_records(date: str, rows: Iterator[tuple]) -> Chunks:
    for page_id, page_rows in groupby(rows, itemgetter(0)):
        originals = {}
        for _, url, payload, digest, original in page_rows:
            if payload is None:
                originals[digest] = original
            else:
                record = _encode_record(page_id, url, payload, date, originals)
                yield gzip.compress(record, compresslevel=6, mtime=0), 1


def _encode_record(
    page_id: int | None, url: str | None, payload: bytes, date: str, originals: dict
):
    digest = hashlib.sha256(payload).hexdigest()
    original = originals.get(digest)
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _encode_header("HTTP/1.1 200 OK", http_fields) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": _labelled_digest(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["page_id"], original["url"], digest),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _encode_header("WARC/1.1", fields) + block + _BLANK_LINE


def _encode_header(start_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _escape_uri(url: str | None) -> str:
    """Percent-encode whitespace, control and non-ASCII characters for use in a header."""
    return quote(url or "about:blank", safe=string.punctuation)


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{_escape_uri(url)} {page_id} {digest}').urn}>"


def _labelled_digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def _read_archive(payloads: bool, stream: pa.NativeFile, _: int) -> Iterator[tuple]:
    with gzip.open(stream) as archive:
        while archive.peek(1):
            rows, batch_end = [], archive.tell() + BATCH_BYTES
            while archive.tell() < batch_end and archive.peek(1):
                *fields, payload = _read_record(archive)
                rows.append((*fields, payload if payloads else None))
            yield tuple(zip(*rows))


def _read_record(archive: BinaryIO) -> tuple:
    fields = _parse_header_fields(iter(lambda: archive.readline().rstrip(), b""))
    block = archive.read(int(fields["Content-Length"]))
    http_header, _, payload = block.partition(_BLANK_LINE)
    is_response = fields["WARC-Type"] == "response"
    if (
        archive.read(len(_BLANK_LINE)) != _BLANK_LINE
        or fields["WARC-Block-Digest"] != _labelled_digest(block)
        or (is_response and fields["WARC-Payload-Digest"] != _labelled_digest(payload))
    ):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
    )
    return (
        page_id,
        fields["WARC-Target-URI"],
        fields["WARC-Type"],
        refers_to,
        int(_parse_header_fields(iter(http_header.splitlines()))["Content-Length"]),
        fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        payload if is_response else None,
    )


def _parse_header_fields(lines: Iterator[bytes]) -> dict[str, str]:
    """Parse the fields of a WARC or HTTP header, skipping the start line."""
    next(lines)
    return dict(line.decode().split(": ", 1) for line in lines)
