"""Blocking for the similarity join: group similar shingle sets into the same neighbourhood.

A large corpus has too many sets to compare in one index. These steps determine which sets must be
indexed together, and none of them can separate a pair that meets the similarity threshold:

1. Deduplicate identical sets, keeping the smallest ID as the representative (the leader).
2. Prune sets that have too many unique shingles to match any other set.
3. Apply prefix filtering: with shingles ordered rarest first, similar sets share a prefix shingle.
   Each set is linked to the smallest document ID containing each of its prefix shingles, and the
   connected components of that graph are the neighbourhoods.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetide.llm.arrays import (
    build_binary_array,
    flatten_binary_array,
    build_list_array,
    lengths_to_offsets,
    find_run_starts,
)
from pagetide.llm.components import find_connected_components
from pagetide.llm.documents import select_id_and_text, filter_documents_by_id
from pagetide.llm.words import build_shingle_sets
from pagetide.llm.workers import map_batches
from pagetide.operators.sharing import join_lookup
from pagetide.runtime import Save

FINGERPRINT_COLUMNS = ["set_hash", "set_check"]
_MEMBERS_SCHEMA = "doc_id bigint, n_shingles bigint, n_probed bigint, set_hash bigint, set_check bigint"
_SHUFFLE_BLOCKS_SCHEMA = "address bigint, numbers binary, holders binary"
_BUCKET_SHINGLES = 1_000_000
_BUCKETS_PER_TALLY = 4
# Bucket sentinels: the shingle hash for "known to be shared" and the set hash for "multiple sets".
_KNOWN_SHARED = _SEVERAL = 0


@dataclass(frozen=True)
class Neighbourhoods:
    """DataFrames produced by blocking. They are valid only while their staging area exists.

    `members`: the `doc_id`, `n_shingles` and fingerprint of every row.
    `leaders`: the smallest `doc_id` per fingerprint, excluding empty sets.
    `sets`: the `doc_id`, `size` and `shingles` of the leaders that remain after pruning.
    `places`: the `doc_id`, `size` and `neighbourhood` of those with at least one neighbour.
    """

    members: DataFrame
    leaders: DataFrame
    sets: DataFrame
    places: DataFrame

    @classmethod
    def find(
        cls, docs: DataFrame, width: int, percent: int, save: Save
    ) -> "Neighbourhoods":
        if width < 1 or not 0 < percent <= 100:
            raise ValueError(
                "need shingles of at least one word, and a percentage from 1 to 100"
            )
        texts = select_id_and_text(docs)
        # A sample of the shingles is enough to prune most sets, so probe only the low hash values.
        max_hash = np.uint64((2**64 - 1) * min(10 + 2 * (100 - percent), 100) // 100)
        members = save(
            map_batches(
                texts,
                partial(_summarise_shingle_sets, width, max_hash),
                _MEMBERS_SCHEMA,
            )
        )
        leaders = save(
            members.filter(F.col("n_shingles") > 0)
            .dropna(subset="doc_id")
            .groupBy(*FINGERPRINT_COLUMNS, "n_shingles", "n_probed")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        total_probed = leaders.agg(F.sum("n_probed")).first()[0] or 1
        shared_counts = _count_shared_shingles(
            texts, width, max_hash, math.ceil(total_probed / _BUCKET_SHINGLES)
        )
        n_unique = F.col("n_probed") - F.coalesce("n_shared", F.lit(0))
        candidates = leaders.join(shared_counts, "set_hash", "left").filter(
            100 * n_unique <= (100 - percent) * F.col("n_shingles")
        )
        candidate_texts = select_id_and_text(
            filter_documents_by_id(docs, save(candidates.select("doc_id")))
        )
        schema = "doc_id bigint, size bigint, shingles array<bigint>"
        sets = save(
            map_batches(candidate_texts, partial(_list_shingles, width), schema)
        )
        components = find_connected_components(
            _build_prefix_edges(sets, percent), save
        ).toDF("doc_id", "neighbourhood")
        assignments = save(
            sets.select("doc_id", "size").distinct().join(components, "doc_id")
        )
        return cls(members, leaders, sets, assignments)


def _compute_fingerprints(sets: list[np.ndarray]) -> np.ndarray:
    return (
        np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), "<i8")
        .reshape(-1, 2)
        .T.copy()
    )


def _summarise_shingle_sets(
    width: int, highest: np.uint64, ids: pa.Array, texts: pa.Array
) -> tuple:
    sets = build_shingle_sets(texts, width)
    probed_counts = [hashes.searchsorted(highest, "right") for hashes in sets]
    return ids, list(map(len, sets)), probed_counts, *_compute_fingerprints(sets)


def _list_shingles(width: int, ids: pa.Array, texts: pa.Array) -> tuple:
    sets = build_shingle_sets(texts, width)
    sizes = list(map(len, sets))
    return (
        ids,
        sizes,
        build_list_array(
            np.concatenate(sets).view(np.int64), lengths_to_offsets(sizes)
        ),
    )


def _count_shared_shingles(
    texts: DataFrame, width: int, highest: np.uint64, buckets: int
) -> DataFrame:
    """Return, per `set_hash`, an upper bound on the number of probed shingles found in other sets.

    Shingles are bucketed by shingle hash, then the partial counts are partitioned by set hash and
    summed. Both shuffles use packed arrays, which take a fraction of the space and time of rows.
    """
    partition_batch = partial(_partition_shingles, width, highest, buckets)
    n_count_partitions = math.ceil(buckets / _BUCKETS_PER_TALLY)
    return (
        map_batches(texts.select("text"), partition_batch, _SHUFFLE_BLOCKS_SCHEMA)
        .groupBy("address")
        .applyInArrow(
            lambda bucket: _find_shared_shingles(bucket, n_count_partitions),
            _SHUFFLE_BLOCKS_SCHEMA,
        )
        .groupBy("address")
        .applyInArrow(_sum_shared_counts, "set_hash bigint, n_shared bigint")
    )


def _pack_shuffle_blocks(
    keys: np.ndarray, n_partitions: int, values: np.ndarray, set_hashes: np.ndarray
) -> tuple:
    """Partition by `keys` and pack each partition's 32-bit values and set hashes into one block."""
    partition_ids = ((keys.view(np.uint64) >> 32) % n_partitions).astype(
        np.min_scalar_type(n_partitions)
    )
    order = np.argsort(partition_ids, kind="stable")
    starts = find_run_starts(partition_ids[order])
    offsets = np.append(starts, len(order))
    columns = values.astype("<u4")[order], set_hashes[order]
    packed = (
        build_binary_array(column.view(np.uint8), offsets * column.itemsize)
        for column in columns
    )
    return partition_ids[order[starts]].astype(np.int64), *packed


def _unpack_shuffle_blocks(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values, set_hashes = (
        flatten_binary_array(column.combine_chunks())[0]
        for column in blocks.columns[1:]
    )
    return values.view("<u4"), set_hashes.view("<i8")


def _partition_shingles(
    width: int, highest: np.uint64, buckets: int, texts: pa.Array
) -> tuple:
    """Bucket and pack the probed shingles of a batch's distinct sets, each with its set hash.

    A shingle shared within the batch is sent to its bucket only once. The sets containing it are
    bucketed by set hash instead, so passages common to many documents do not cause skew.
    """
    sets = build_shingle_sets(texts, width)
    sets_by_hash = dict(zip(_compute_fingerprints(sets)[0].tolist(), sets))
    probed = [
        hashes[: hashes.searchsorted(highest, "right")]
        for hashes in sets_by_hash.values()
    ]
    hashes, set_hashes = np.concatenate(probed), np.repeat(
        list(sets_by_hash), list(map(len, probed))
    )
    dict_encoded = pa.array(hashes).dictionary_encode()
    is_repeated = np.bincount(dict_encoded.indices.to_numpy()) > 1
    is_known_shared = is_repeated[dict_encoded.indices.to_numpy()]
    repeated = dict_encoded.dictionary.to_numpy()[is_repeated]

    partition_keys = np.append(
        np.where(is_known_shared, set_hashes.view(np.uint64), hashes), repeated
    )
    hashes = np.append(np.where(is_known_shared, _KNOWN_SHARED, hashes), repeated)
    return _pack_shuffle_blocks(
        partition_keys,
        buckets,
        hashes,
        np.append(set_hashes, np.full(len(repeated), _SEVERAL)),
    )


def _find_shared_shingles(bucket: pa.Table, n_partitions: int) -> pa.Table:
    """Count each set's shared shingles within one bucket.

    Shingle hashes are truncated to 32 bits. A collision can only overcount shared shingles, so it
    never causes a set to be pruned incorrectly.
    """
    hashes, set_hashes = _unpack_shuffle_blocks(bucket)
    sorted_keys = np.sort(
        hashes.astype(np.uint64) << 32 | np.arange(len(hashes), dtype=np.uint64)
    )
    hashes = sorted_keys >> 32
    set_hashes = set_hashes[sorted_keys.astype(np.uint32)]
    starts = find_run_starts(hashes)
    is_shared = np.minimum.reduceat(set_hashes, starts) != np.maximum.reduceat(
        set_hashes, starts
    )
    is_shared |= hashes[starts] == _KNOWN_SHARED
    matched_set_hashes = set_hashes[
        np.repeat(is_shared, np.diff(starts, append=len(hashes)))
    ]
    set_hashes, counts = np.unique(matched_set_hashes, return_counts=True)
    return pa.table(
        list(_pack_shuffle_blocks(set_hashes, n_partitions, counts, set_hashes)),
        bucket.column_names,
    )


def _sum_shared_counts(tally: pa.Table) -> pa.Table:
    counts, set_hashes = _unpack_shuffle_blocks(tally)
    set_hashes, group_indices = np.unique(set_hashes, return_inverse=True)
    totals = np.bincount(group_indices, counts).astype(np.int64)
    return pa.table({"set_hash": set_hashes, "n_shared": totals})


def _build_prefix_edges(sets: DataFrame, percent: int) -> DataFrame:
    """Link each `doc_id` to the `first` document containing each of its prefix shingles.

    The prefix is a set's rarest shingles, at least one of which any similar set must contain.
    Shingles are ordered by document frequency and then by first document ID, so those that tie on
    both can be counted as a group.
    """
    postings = sets.select("doc_id", "size", F.explode("shingles").alias("shingle"))
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("doc_id").alias("first"))
        .filter(F.col("holders") > 1)
    )
    group_counts = (
        join_lookup(postings, shared_shingles, ["shingle"])
        .groupBy("doc_id", "size", "holders", "first")
        .count()
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        F.desc("holders"), F.desc("first")
    )
    cumulative_counts = group_counts.withColumn(
        "from_here_on", F.sum("count").over(frequency_window)
    )
    in_prefix = 100 * F.col("from_here_on") >= percent * F.col("size")
    return cumulative_counts.filter(in_prefix).select("doc_id", "first")
