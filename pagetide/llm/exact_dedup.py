"""Exact deduplication using a tree merge of sorted runs of digests.

Each partition sorts its digests into runs. In each round, runs whose merge node IDs (`holder`)
differ only in the lowest base-`fan_in` digit are sent to one node, which merges them and keeps one
entry per text. A fan-in of two gives a binomial tree; the default combines three of its rounds into
one. This limits skew: however many duplicates a text has, it enters a merge at most once per run.

The digest space is split into shards (`lane`), each with its own tree, so no root holds more than
one shard.
"""

import hashlib
import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.llm.arrays import (
    build_binary_array,
    flatten_binary_array,
    find_run_starts,
)
from pagetide.llm.documents import select_id_and_text, exclude_documents
from pagetide.llm.workers import map_batches
from pagetide.operators.sharing import join_lookup
from pagetide.runtime import materialize

_WHITE_SPACE = b" \t\n\v\f\r"
_SIGN_BIT = np.uint64(1 << 63)
# A key is a text's SHA-256 plus a collision check: an independent 128-bit hash and the text length.
_DIGEST_BYTES, _KEY_BYTES = 32, 52
# A bytewise sort orders entries by key, then original text length descending, then ID ascending.
_ENTRY_DTYPE = np.dtype(
    [("key", f"S{_KEY_BYTES}"), ("shortness", ">u4"), ("id", ">u8"), ("copies", "<i8")]
)


def find_exact_copies(
    docs: DataFrame, fan_in: int = 8, lane_entries: int = 100_000
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row.

    Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as
    empty. Each group keeps the text with the most code points, breaking ties by smallest ID. To
    guard against digest collisions, every merge also compares a second hash and the length.

    Repeated rows each count towards the group size and get identical results. A row with a null ID
    is excluded from matching and kept as a singleton group. Texts are not truncated, other columns
    are ignored, and empty input produces an empty result.
    """
    if fan_in < 2:
        raise ValueError("a merge needs at least two runs")
    digests = map_batches(
        select_id_and_text(docs), _hash_texts, "doc_id bigint, key binary, length int"
    )
    digests = materialize(digests, "text-digests")
    n_shards = max(math.ceil(digests.count() / lane_entries), fan_in)
    leaves = digests.dropna(subset="doc_id").withColumn(
        "holder", F.spark_partition_id()
    )
    runs = map_batches(
        leaves,
        partial(_build_sorted_runs, n_shards),
        "lane bigint, holder int, run binary",
    )
    n_nodes = max(leaves.rdd.getNumPartitions(), 2)
    while n_nodes > 1:
        reassigned_runs = runs.withColumn(
            "holder", (F.col("holder") / fan_in).cast("int")
        )
        runs = reassigned_runs.groupBy("lane", "holder").applyInArrow(
            _merge_runs, runs.schema
        )
        n_nodes = math.ceil(n_nodes / fan_in)
    groups = map_batches(
        runs.select("run"),
        _unpack_duplicate_groups,
        "key binary, winner bigint, copies bigint",
    )
    has_duplicates = F.isnotnull("doc_id") & F.isnotnull("winner")
    return join_lookup(digests, groups, ["key"], "left").select(
        "doc_id",
        F.when(has_duplicates, F.col("winner"))
        .otherwise(F.col("doc_id"))
        .alias("keep_id"),
        F.when(has_duplicates, F.col("copies")).otherwise(1).alias("group_size"),
        (~has_duplicates | (F.col("winner") == F.col("doc_id"))).alias("kept"),
        F.lower(F.hex(F.substring("key", 1, _DIGEST_BYTES))).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents, returning the rows that `find_exact_copies` marks as `kept`."""
    return exclude_documents(docs, find_exact_copies(docs).filter(~F.col("kept")))


def _hash_texts(ids: pa.Array, texts: pa.Array) -> tuple:
    def build_key(text: bytes) -> bytes:
        text = text.translate(None, _WHITE_SPACE)
        collision_check = xxhash.xxh3_128_digest(text) + len(text).to_bytes(4, "big")
        return hashlib.sha256(text).digest() + collision_check

    return (
        ids,
        [build_key(text) for text in texts.cast(pa.binary()).to_pylist()],
        pc.utf8_length(texts),
    )


def _build_sorted_runs(
    lanes: int, ids: pa.Array, keys: pa.Array, lengths: pa.Array, holder: pa.Array
):
    entries = np.ones(len(ids), _ENTRY_DTYPE)
    entries["key"] = flatten_binary_array(keys)[0].view(_ENTRY_DTYPE["key"])
    entries["shortness"] = ~lengths.to_numpy().astype(np.uint32)
    entries["id"] = ids.to_numpy().view(np.uint64) ^ _SIGN_BIT
    entries = _merge_entries(entries)
    leading_bits = entries.view(">u4").reshape(len(entries), -1)[:, 0].astype(np.int64)
    shard_ids = leading_bits * lanes >> 32
    starts = find_run_starts(shard_ids)
    runs = build_binary_array(
        entries.view(np.uint8), np.append(starts, len(entries)) * _ENTRY_DTYPE.itemsize
    )
    return shard_ids[starts], holder[: len(starts)], runs


def _merge_runs(runs: pa.Table) -> pa.Table:
    merged = _merge_entries(_unpack_entries(runs["run"].combine_chunks()))
    return runs.select(["lane", "holder"])[:1].append_column(
        "run", [[merged.tobytes()]]
    )


def _merge_entries(entries: np.ndarray) -> np.ndarray:
    """Return a sorted run with the top-ranked entry and total duplicate count for each key.

    The stable bytewise sort merges runs that are already sorted.
    """
    entries = np.sort(entries.view(f"S{_ENTRY_DTYPE.itemsize}"), kind="stable").view(
        _ENTRY_DTYPE
    )
    starts = find_run_starts(entries["key"])
    deduplicated = entries[starts]
    deduplicated["copies"] = np.add.reduceat(entries["copies"], starts)
    return deduplicated


def _unpack_entries(runs: pa.Array) -> np.ndarray:
    return flatten_binary_array(runs)[0].view(_ENTRY_DTYPE)


def _unpack_duplicate_groups(runs: pa.Array) -> tuple:
    entries = _unpack_entries(runs)
    entries = entries[entries["copies"] > 1]
    keys = np.frombuffer(entries["key"].tobytes(), np.uint8)
    return (
        build_binary_array(keys, np.arange(len(entries) + 1) * _KEY_BYTES),
        (entries["id"] ^ _SIGN_BIT).view(np.int64),
        entries["copies"].copy(),
    )
