"""Read and write token ids as compact binary files, sorted by `doc_id`.

Each id is stored as its frequency rank in the corpus, so the 256 most frequent ids take one byte.
Ranks are encoded with `varbyte`, and the manifest holds the rank-to-id mapping. A file is a
sequence of little-endian blocks:

    header     the magic bytes "PTOK", then the counts of documents, control bytes and data bytes
               and the CRC-32 of the block body, as 32-bit integers
    documents  per document: a 64-bit id, a validity byte (0 for a null id) and a 32-bit token count
    controls   control bytes of all documents, each padded with rank 0 to a multiple of four tokens
    data       data bytes of all documents, with the same padding
"""

import json
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.llm import varbyte
from pagetide.llm.arrays import (
    build_binary_array,
    flatten_binary_array,
    flatten_list_array,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from pagetide.llm.documents import select_id_and_text
from pagetide.llm.key_ranges import KeyRanges
from pagetide.llm.shard_files import (
    FILE_BYTES,
    MANIFEST,
    Chunks,
    read_files,
    write_files,
)
from pagetide.llm.workers import map_batches
from pagetide.runtime import staging_area
from pagetide.sources.files import Folder

Tokenize = Callable[[pa.Array], pa.ListArray]

_MAGIC = b"PTOK"
_HEADER = struct.Struct("<4s4I")
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("has_id", "?"), ("tokens", "<u4")])
_BLOCK_BYTES = 1 << 19
_RANKS_FILE = "ids_by_rank.json"


def write_token_files(
    docs: DataFrame,
    location: str,
    tokenize: Tokenize,
    end_id: int,
    file_bytes: int = FILE_BYTES,
    docs_per_range: int = 200_000,
) -> None:
    """Tokenize each text, append `end_id` and write the token ids to `location`.

    Tokenization is expensive, so the ids are staged once and reused for counting and encoding. An
    empty or null text yields only the end id. Rows with a null id sort first, and rows with
    duplicate ids are all kept, ordered by content. Frequency ties are broken by token id. A text is
    never split across blocks. Other columns are ignored, and empty input gives an empty manifest.
    """
    with staging_area(docs.sparkSession, compression="zstd") as save:
        pack = partial(_pack_ids, tokenize, end_id)
        tokenized = save(
            map_batches(select_id_and_text(docs), pack, "doc_id bigint, ids binary")
        )
        ids_by_rank = _rank_ids(tokenized)
        ranks = np.zeros(max(ids_by_rank, default=0) + 1, np.uint32)
        ranks[ids_by_rank] = np.arange(len(ids_by_rank))
        schema = "doc_id bigint, tokens bigint, controls binary, data binary"
        encoded = map_batches(tokenized, partial(_encode_documents, ranks), schema)
        key_ranges = KeyRanges.balance(tokenized, "doc_id", F.lit(1), docs_per_range)
        sorted_docs = key_ranges.sort(encoded, "tokens", "controls", "data")
        metadata = {_RANKS_FILE: json.dumps(ids_by_rank)}
        write_files(sorted_docs, _blocks, location, ".tokens", file_bytes, metadata)


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Read one row per document: its `doc_id`, global token offset `start` and token `ids`."""
    ranks_json = Folder(spark, location).read_text(f"{MANIFEST}/{_RANKS_FILE}")
    decode = partial(_read_blocks, np.array(json.loads(ranks_json), np.int32))
    return read_files(
        spark, location, decode, "doc_id bigint, start bigint, ids array<int>"
    )


def _pack_ids(
    tokenize: Tokenize, end_id: int, doc_ids: pa.Array, texts: pa.Array
) -> tuple:
    ids, offsets = flatten_list_array(tokenize(texts))
    terminated = np.insert(ids, offsets[1:], end_id).astype("<i4")
    return doc_ids, build_binary_array(
        terminated.view(np.uint8), 4 * (offsets + np.arange(len(offsets)))
    )


def _unpack_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_binary_array(packed)
    return data.view("<i4"), offsets // 4


def _rank_ids(tokenized: DataFrame) -> list[int]:
    """Collect the distinct token ids, most frequent first. Bounded by the vocabulary size."""
    counts = tokenized.select("ids").mapInArrow(_count_ids, "id bigint, uses bigint")
    totals = counts.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    return totals.sort_by([("uses", "descending"), ("id", "ascending")])[
        "id"
    ].to_pylist()


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(0, np.int64)
    for batch in batches:
        counts = np.bincount(_unpack_ids(batch["ids"])[0], minlength=len(totals))
        counts[: len(totals)] += totals
        totals = counts
    ids = np.flatnonzero(totals)
    yield pa.record_batch({"id": ids, "uses": totals[ids]})


def _encode_documents(ranks: np.ndarray, doc_ids: pa.Array, packed: pa.Array) -> tuple:
    ids, offsets = _unpack_ids(packed)
    lengths = np.diff(offsets)
    padding = -lengths % varbyte.GROUP_SIZE
    controls, data = varbyte.encode(
        np.insert(ranks.take(ids), np.repeat(offsets[1:], padding), 0)
    )
    group_offsets = lengths_to_offsets(lengths + padding) // varbyte.GROUP_SIZE
    data_rows = build_binary_array(data, varbyte.data_offsets(controls)[group_offsets])
    return doc_ids, lengths, build_binary_array(controls, group_offsets), data_rows


def _blocks(rows: Iterator[tuple]) -> Chunks:
    for first_row in rows:
        documents = []
        controls = bytearray()
        data = bytearray()
        for doc_id, num_tokens, doc_controls, doc_data in chain([first_row], rows):
            documents.append((doc_id or 0, doc_id is not None, num_tokens))
            controls += doc_controls
            data += doc_data
            if len(data) >= _BLOCK_BYTES:
                break
        entries = np.array(documents, _DOCUMENT_DTYPE)
        body = entries.tobytes() + controls + data
        header = _HEADER.pack(
            _MAGIC, len(entries), len(controls), len(data), zlib.crc32(body)
        )
        yield header + body, int(entries["tokens"].sum())


def _read_blocks(
    ids_by_rank: np.ndarray, stream: pa.NativeFile, start: int
) -> Iterator[tuple]:
    while header := stream.read(_HEADER.size):
        magic, num_docs, control_bytes, data_bytes, checksum = _HEADER.unpack(header)
        section_ends = np.cumsum(
            [num_docs * _DOCUMENT_DTYPE.itemsize, control_bytes, data_bytes]
        )
        body = stream.read(section_ends[-1])
        if magic != _MAGIC or zlib.crc32(body) != checksum:
            raise ValueError(f"the block that starts at token {start} is damaged")
        entries, controls, data = np.split(
            np.frombuffer(body, np.uint8), section_ends[:-1]
        )
        entries = entries.view(_DOCUMENT_DTYPE)
        lengths = entries["tokens"].astype(np.int64)
        padding = -lengths % varbyte.GROUP_SIZE
        padding_indices = concat_ranges(np.cumsum(lengths + padding) - padding, padding)
        ids = ids_by_rank.take(
            np.delete(varbyte.decode(controls, data), padding_indices)
        )
        offsets = lengths_to_offsets(lengths)
        doc_ids = pa.array(entries["id"].copy(), mask=~entries["has_id"])
        yield doc_ids, start + offsets[:-1], build_list_array(ids, offsets)
        start += len(ids)
