"""Iterative map-reduce over titles that shuffles per-term sums instead of the titles themselves.

Titles are partitioned once into *blocks* of bounded size, and the vocabulary into as many *shards*.
In each pass, a block sends integer partial sums for each of its distinct terms to that term's
shard, which reduces them and returns the result. No task holds all titles or the whole vocabulary,
and even a very frequent term is shuffled only once per block.

Arrays of per-term values have one row per topic or cluster, and one column per term.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from pagetide.runtime import (
    Save,
    checkpoint_folder,
    materialize_with_metrics,
    materialize_bucketed,
    ship_package,
)
from pagetide.sources.files import Folder

# Tokens per block: the minimum that justifies a task, and the maximum on average.
_FEWEST_TOKENS, _MOST_TOKENS = 100_000, 1_500_000

_BLOCK_SCHEMA = (
    "block int, terms array<string>, shard_starts array<bigint>, titles binary"
)
_PARTIAL_SUMS_SCHEMA = (
    "block int, shard int, terms binary, sums binary, totals array<double>"
)
_REDUCED_SUMS_SCHEMA = (
    "block int, shard int, sums binary, totals array<double>, summary array<bigint>"
)


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_table(packed: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(packed.as_py()).read_all()


def _serialize_sums(sums: np.ndarray) -> bytes:
    # Most sums are small, so splitting them into byte planes improves compression.
    planes = np.ascontiguousarray(sums, "<i8").reshape(-1, 1).view(np.uint8).T
    return _serialize_table(pa.table({"planes": planes.ravel()}))


def _deserialize_sums(column: pa.ChunkedArray, width: int) -> list[np.ndarray]:
    parts = (
        _deserialize_table(packed)["planes"].to_numpy().reshape(8, -1)
        for packed in column
    )
    return [
        np.ascontiguousarray(planes.T).view("<i8").reshape(width, -1)
        for planes in parts
    ]


def _transform_tokens(
    titles: pa.Table, transform: Callable[[pa.Array], pa.Array]
) -> pa.Table:
    tokens = titles["tokens"].combine_chunks()
    transformed = pa.ListArray.from_arrays(tokens.offsets, transform(tokens.values))
    return titles.set_column(titles.column_names.index("tokens"), "tokens", transformed)


class Block:
    """A block of titles. `owners` holds each token's title index, and `places` its term index."""

    def __init__(self, block_row: pa.Table):
        self.terms = block_row["terms"][0].values
        self.titles = _deserialize_table(block_row["titles"][0])
        tokens = self.titles["tokens"].combine_chunks()
        self.owners = pc.list_parent_indices(tokens).to_numpy()
        self.places = tokens.flatten().to_numpy().astype(np.intp)

    def by_title(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values by title, in token order."""
        return np.bincount(self.owners, values, len(self.titles))

    def by_term(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token integers by term."""
        sums = np.zeros(len(self.terms), np.int64)
        np.add.at(sums, self.places, values)
        return sums


@dataclass(frozen=True)
class Sums:
    """The result of a pass: materialized per-term sums in `answers`, plus global aggregates."""

    answers: DataFrame
    width: int
    totals: np.ndarray
    summary: np.ndarray


class TitleBlocks:
    """Distinct rows with `tokens`, stored as one bucketed row per block.

    The columns in `omit` are included in the partition hash to reduce skew, but are not stored.
    """

    def __init__(
        self, titles: DataFrame, location: str | None = None, omit: Sequence[str] = ()
    ):
        spark = titles.sparkSession
        ship_package(spark)
        num_tokens = titles.agg(F.sum(F.size("tokens") + 1)).first()[0] or 1
        parallelism = min(
            math.ceil(num_tokens / _FEWEST_TOKENS),
            spark.sparkContext.defaultParallelism,
        )
        self.count = num_blocks = max(parallelism, math.ceil(num_tokens / _MOST_TOKENS))
        self._columns = titles.drop(*omit).schema.fields

        def pack_block(rows: pa.Table) -> pa.Table:
            terms = pc.unique(pc.list_flatten(rows["tokens"])).sort()
            shards = (
                pd.util.hash_array(terms.to_numpy(zero_copy_only=False)) % num_blocks
            )
            order = np.argsort(shards, kind="stable")
            terms = terms.take(order)
            encoded = _transform_tokens(
                rows.drop("block"), lambda words: pc.index_in(words, terms)
            )
            return pa.table(
                {
                    "block": rows["block"][:1],
                    "terms": pa.ListArray.from_arrays([0, len(terms)], terms),
                    "shard_starts": [
                        np.searchsorted(shards[order], np.arange(num_blocks + 1))
                    ],
                    "titles": [_serialize_table(encoded.combine_chunks())],
                }
            )

        block_id = F.pmod(F.xxhash64(*titles.columns), F.lit(num_blocks)).cast("int")
        keyed_titles = titles.withColumn("block", block_id).drop(*omit)
        packed = self._by(keyed_titles, "block").applyInArrow(pack_block, _BLOCK_SCHEMA)
        self._blocks = materialize_bucketed(packed, ["block"], num_blocks, location)

    def _by(self, rows: DataFrame, key: str):
        return rows.repartition(self.count, key).groupBy(key)

    def _beside(self, rows: DataFrame):
        return self._blocks.groupBy("block").cogroup(self._by(rows, "block"))

    def add_up(
        self,
        aggregate_block: Callable[
            [Block, np.ndarray | None], tuple[np.ndarray, np.ndarray]
        ],
        summarize_shard: Callable[[np.ndarray, np.ndarray], np.ndarray],
        width: int,
        save: Save,
        previous: Sums | None = None,
    ) -> Sums:
        """Run one map-reduce pass over the titles, producing `width` sums per term.

        `aggregate_block` takes a block and the `previous` pass's sums for its terms. It returns the
        block's partial sums by term and its contribution to `totals`. `summarize_shard` takes a
        shard's reduced sums and the totals, and returns that shard's contribution to `summary`.
        """

        def map_block(
            block_row: pa.Table, previous_sums: np.ndarray | None
        ) -> pa.Table:
            block = Block(block_row)
            starts = block_row["shard_starts"][0].as_py()
            sums, totals = aggregate_block(block, previous_sums)
            shards = [slice(*bounds) for bounds in zip(starts, starts[1:])]
            return pa.table(
                {
                    "block": pa.repeat(block_row["block"][0], len(shards)),
                    "shard": pa.array(range(len(shards)), pa.int32()),
                    "terms": [
                        _serialize_table(pa.table({"term": block.terms[shard]}))
                        for shard in shards
                    ],
                    "sums": [_serialize_sums(sums[:, shard]) for shard in shards],
                    "totals": [totals.astype(float)] * len(shards),
                }
            )

        def reduce_shard(partials: pa.Table) -> pa.Table:
            partials = partials.sort_by("block")
            parts = _deserialize_sums(partials["sums"], width)
            terms = pa.concat_tables(map(_deserialize_table, partials["terms"]))["term"]
            terms = terms.combine_chunks().dictionary_encode()
            ends = np.cumsum([part.shape[1] for part in parts])
            term_indices = np.split(terms.indices.to_numpy(), ends[:-1])
            sums = np.zeros((width, len(terms.dictionary)), np.int64)
            for indices, part in zip(term_indices, parts):
                sums[:, indices] += part
            totals = np.sum(partials["totals"].to_pylist(), axis=0)
            null_padding = [None] * (len(partials) - 1)
            return pa.table(
                {
                    "block": partials["block"],
                    "shard": partials["shard"],
                    "sums": [
                        _serialize_sums(sums[:, indices]) for indices in term_indices
                    ],
                    "totals": [totals, *null_padding],
                    "summary": [summarize_shard(sums, totals), *null_padding],
                }
            )

        if previous is None:
            blocks = self._blocks.groupBy("block")
            partials = blocks.applyInArrow(
                lambda block_row: map_block(block_row, None), _PARTIAL_SUMS_SCHEMA
            )
        else:
            partials = self._beside(previous.answers).applyInArrow(
                lambda block_row, reduced: map_block(
                    block_row, _concat_shard_sums(reduced, width)
                ),
                _PARTIAL_SUMS_SCHEMA,
            )
        reduced, metrics = materialize_with_metrics(
            self._by(partials, "shard").applyInArrow(
                reduce_shard, _REDUCED_SUMS_SCHEMA
            ),
            save,
            totals=F.max("totals"),
            summaries=F.collect_list("summary"),
        )
        totals = np.array(metrics["totals"])
        summary = np.sum(metrics["summaries"], axis=0)
        return Sums(reduced.select("block", "shard", "sums"), width, totals, summary)

    def by_term(self, sums: Sums) -> DataFrame:
        """Return the `sums` of a pass as a DataFrame with one row per `term`."""
        width = sums.width

        def unpack_sums(block_row: pa.Table, reduced: pa.Table) -> pa.Table:
            values = _concat_shard_sums(reduced, width).T.ravel()
            rows = pa.ListArray.from_arrays(
                np.arange(0, len(values) + 1, width), values
            )
            return pa.table({"term": block_row["terms"][0].values, "sums": rows})

        terms = self._beside(sums.answers).applyInArrow(
            unpack_sums, "term string, sums array<long>"
        )
        return terms.distinct()

    def labelled(
        self,
        model: DataFrame,
        width: int,
        predict: Callable[[Block, np.ndarray], np.ndarray],
        name: str,
    ) -> DataFrame:
        """Return the titles with a label column `name`, computed by `predict` from term values.

        `model` has a `term` and an array of `width` values. Unknown terms default to zeros.
        """

        def label_block(block_row: pa.Table, model_rows: pa.Table) -> pa.Table:
            block = Block(block_row)
            values = np.zeros((width, len(block.terms)))
            if len(model_rows):
                model_values = (
                    pc.list_flatten(model_rows["values"]).to_numpy().reshape(-1, width)
                )
                values[:, model_rows["place"].to_numpy()] = model_values.T
            labels = pa.array(predict(block, values), pa.int32())
            return _transform_tokens(block.titles, block.terms.take).append_column(
                name, labels
            )

        indexed_terms = F.posexplode("terms").alias("place", "term")
        block_terms = self._blocks.select(F.col("block").alias("block"), indexed_terms)
        model_rows = block_terms.join(model.toDF("term", "values"), "term").drop("term")
        schema = StructType(
            [*self._columns, StructField(name, IntegerType())]
        ).toNullable()
        return self._beside(model_rows).applyInArrow(label_block, schema)


def _concat_shard_sums(reduced: pa.Table, width: int) -> np.ndarray:
    return np.hstack(_deserialize_sums(reduced.sort_by("shard")["sums"], width))


@contextmanager
def staged_blocks(titles: DataFrame) -> Iterator[TitleBlocks]:
    """Yield temporary training blocks without `pagename`, and delete their files on exit."""
    spark = titles.sparkSession
    with Folder(spark, checkpoint_folder(spark)).workspace() as workspace:
        yield TitleBlocks(titles, workspace / "blocks", omit=["pagename"])
