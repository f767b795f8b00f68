"""Shard assignment using Maglev consistent hashing (Eisenbud et al., NSDI 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table, and shards claim
their next free slot in round-robin order. Slot counts differ by at most one between shards, and
adding or removing a shard reassigns few of the other slots.
"""

import math
from collections.abc import Collection, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.operators.sharing import MAX_BROADCAST_ROWS

SLOTS = 65_537


def shard_names(count: int) -> list[str]:
    return [f"shard-{index:05d}" for index in range(count)]


def build_slot_table(shards: Collection[str], slots: int = SLOTS) -> list[str]:
    """Return the shard assigned to each slot. The order of `shards` does not affect the result."""
    if slots < 2 or any(
        slots % factor == 0 for factor in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(f"the number of slots must be prime, not {slots}")
    if not 0 < len(set(shards)) == len(shards) <= slots <= MAX_BROADCAST_ROWS:
        raise ValueError(
            f"need distinct shards, and from that many to {MAX_BROADCAST_ROWS} slots"
        )
    permutations = [
        (shard, _slot_permutation(shard, slots)) for shard in sorted(shards)
    ]
    slot_to_shard: dict[int, str] = {}
    for i in range(slots):
        shard, permutation = permutations[i % len(permutations)]
        slot_to_shard[
            next(slot for slot in permutation if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(slots)]


def _slot_permutation(shard: str, slots: int) -> Iterator[int]:
    """Generate a permutation of the slots, with a start and step derived from the shard's hash.

    The slot count is prime, so any step is coprime to it and visits every slot.
    """
    start, step = divmod(xxhash.xxh3_128_intdigest(shard.encode()), slots - 1)
    return ((start % slots + i * (step + 1)) % slots for i in range(slots))


def assign_shards(
    rows: DataFrame, shards: Collection[str], key: str = "doc_id", slots: int = SLOTS
) -> DataFrame:
    """Add `slot` and `shard` columns derived from `key`, replacing any with those names.

    The lookup table is broadcast to avoid a shuffle. Keys are hashed as strings, so assignment
    does not depend on their integer type. Equal keys share a slot, as do all null keys. All other
    columns pass through unchanged, including null, empty or long texts. Empty input returns an
    empty result.
    """
    slot_table = pa.table(
        {"slot": range(slots), "shard": build_slot_table(shards, slots)}
    )
    lookup = F.broadcast(rows.sparkSession.createDataFrame(slot_table))
    with_slot = rows.withColumn(
        "slot", F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(slots))
    )
    with_slot = with_slot.drop("shard")
    return with_slot.join(lookup, with_slot["slot"] == lookup["slot"]).drop(
        lookup["slot"]
    )


def write_shards(sharded_rows: DataFrame, location: str) -> DataFrame:
    """Write a new Parquet dataset partitioned by shard and return the rows read back.

    Rebalancing writes a small shard as one file and splits a large or skewed one across tasks.
    """
    sharded_rows.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        location, compression="zstd"
    )
    return sharded_rows.sparkSession.read.schema(sharded_rows.schema).parquet(location)
