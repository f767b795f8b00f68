"""Atomic commits across a job's Parquet tables, so interrupted runs can be safely retried.

A run writes plain Parquet to new `<table>/run=<id>/` folders, then commits by adding a small JSON
manifest to `_commits/` that lists the active folders. Uncommitted writes are invisible to readers.
Data is never overwritten or deleted; `TableStore.superseded` lists the folders that a retention
policy may expire. A store supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagetide.runtime import empty_dataframe, run_concurrently
from pagetide.sources.files import Folder

PERIOD = "period"
# Minimum number of appended folders, and maximum total bytes, for a single compaction.
FOLDERS_PER_FOLD = 8
MOST_FOLDED_BYTES = 4 << 30
_WHOLE_TABLE = ""


@dataclass(frozen=True)
class Table:
    """The name, schema and partition columns of a stored table.

    If appended rows update earlier ones, `combine` merges them on read and during compaction.
    """

    name: str
    columns: str | StructType
    partition_by: tuple[str, ...] = ()
    combine: Callable[[DataFrame], DataFrame] | None = None

    @cached_property
    def schema(self) -> StructType:
        return (
            StructType.fromDDL(self.columns)
            if isinstance(self.columns, str)
            else self.columns
        )


def distinct_periods(rows: DataFrame, label: Column) -> list[str]:
    """Collect the distinct period labels in `rows`. The result size is bounded by the calendar."""
    return sorted(row[0] for row in rows.select(label).distinct().collect())


def _new_run_path(name: str) -> str:
    return f"{name}/run={uuid.uuid4().hex[:16]}"


def _commit_name(version: int) -> str:
    return f"{version:012d}.json"


class Snapshot:
    """A view of a store's tables as of a single commit."""

    def __init__(
        self,
        spark: SparkSession,
        root: Folder,
        folders: dict[str, dict[str, list[str]]],
    ):
        self.spark = spark
        self._root = root
        self.folders = folders

    def periods(self, table: Table) -> list[str]:
        """Return the labels of a table's non-empty period partitions."""
        return sorted(self.folders.get(table.name, {}))

    def locations(self, name: str, periods: Collection[str] | None = None) -> list[str]:
        """Return the folders of a table or the given periods, for use with any Parquet reader."""
        stored = self.folders.get(name, {})
        selected = stored if periods is None else set(periods)
        return [
            self._root / path
            for period in sorted(selected)
            for path in stored.get(period, [])
        ]

    def read(self, table: Table, periods: Collection[str] | None = None) -> DataFrame:
        """Read a table or the given periods. A table that was never written reads as empty."""
        stored = self.folders.get(table.name, {})
        selected = stored.keys() if periods is None else stored.keys() & set(periods)
        updated = {
            period for period in selected if table.combine and len(stored[period]) > 1
        }
        rows = self._scan(table, self.locations(table.name, selected - updated))
        if updated:
            return rows.union(
                table.combine(self._scan(table, self.locations(table.name, updated)))
            )
        return rows

    def _scan(self, table: Table, paths: list[str]) -> DataFrame:
        schema = table.schema
        if not paths:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.names)

    def model_location(self, name: str) -> str:
        """Return the path of a saved model."""
        return self._root / self.folders[name][_WHOLE_TABLE][0]


class Transaction(Snapshot):
    """A set of writes committed atomically, with read-your-writes semantics."""

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Replace the table's entire contents with `rows`."""
        run = self._write(
            table.name, rows.select(*table.schema.names), table.partition_by
        )
        self.folders[table.name] = {_WHOLE_TABLE: [run]}

    def replace_either(
        self, rows: DataFrame, condition: Column, matched: Table, other: Table
    ) -> None:
        """Replace `matched` with the rows that satisfy `condition`, and `other` with the rest.

        Both are written in one pass, so each table's files include the other's columns as nulls.
        """
        name = F.when(condition, matched.name).otherwise(other.name)
        columns = []
        for column in dict.fromkeys(matched.schema.names + other.schema.names):
            table_names = [
                table.name for table in (matched, other) if column in table.schema.names
            ]
            columns.append(F.when(name.isin(table_names), F.col(column)).alias(column))
        partition_by = ("table", *matched.partition_by, *other.partition_by)
        run = self._write(
            matched.name, rows.select(name.alias("table"), *columns), partition_by
        )
        for table in (matched, other):
            self.folders[table.name] = {
                _WHOLE_TABLE: self._root.find(f"{run}/table={table.name}")
            }

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append `rows` to an unpartitioned table."""
        run = self._write(table.name, rows.select(*table.schema.names), ())
        self._extend(table, _WHOLE_TABLE, run)

    def append_periods(self, table: Table, rows: DataFrame, label: Column) -> None:
        """Append `rows` to the period partitions given by `label` without reading existing rows."""
        self._extend_periods(
            table, self._write_periods(table, rows, label, rebalance=True)
        )

    def append_placed(
        self,
        table: Table,
        rows: DataFrame,
        label: Column,
        order: Sequence[str],
        other: Table | None = None,
    ) -> DataFrame:
        """Append like `append_periods` but without a shuffle, for rows already clustered by period.

        Rows with a null label are appended to the unpartitioned table `other` in the same pass, in
        which case each table's files include the other's columns as nulls. Returns the rows
        appended to `table`, read back from the new files, each of which is sorted by `order`.
        """
        columns = table.schema.names
        if other:
            masked = [
                F.when(label.isNotNull(), F.col(name)).alias(name) for name in columns
            ]
            columns, label = [*masked, *other.schema.names], F.coalesce(
                label, F.lit(other.name)
            )
        labeled = rows.select(*columns, label.alias(PERIOD)).sortWithinPartitions(
            PERIOD, *order
        )
        written = self._period_folders(self._write(table.name, labeled, (PERIOD,)))
        if other and other.name in written:
            self._extend(other, _WHOLE_TABLE, written.pop(other.name))
        self._extend_periods(table, written)
        return self._scan(table, [self._root / path for path in written.values()])

    def _extend_periods(self, table: Table, written: dict[str, str]) -> None:
        self.folders.setdefault(table.name, {})
        run_concurrently(
            self.spark,
            *(partial(self._extend, table, *item) for item in written.items()),
        )

    def _extend(self, table: Table, period: str, folder: str) -> None:
        """Add a folder to a period and apply size-tiered compaction to its newest folders.

        Folders are compacted only if none exceeds half of their total size. A row is therefore
        rewritten only into a folder at least twice as large, and never past the size limit.
        """
        folders = self.folders.setdefault(table.name, {}).setdefault(period, [])
        folders.append(folder)
        if len(folders) < FOLDERS_PER_FOLD:
            return
        sizes, num_to_compact = [], 0
        for candidate in reversed(folders):
            sizes.append(self._root.size(candidate))
            if sum(sizes) > MOST_FOLDED_BYTES:
                break
            if len(sizes) >= FOLDERS_PER_FOLD and 2 * max(sizes) <= sum(sizes):
                num_to_compact = len(sizes)
        if num_to_compact:
            rows = self._scan(
                table, [self._root / path for path in folders[-num_to_compact:]]
            )
            rows = table.combine(rows) if table.combine else rows.hint("rebalance")
            folders[-num_to_compact:] = self._write_fold(table, period, rows)

    def _write_fold(self, table: Table, period: str, rows: DataFrame) -> list[str]:
        if period == _WHOLE_TABLE:
            return [self._write(table.name, rows, ())]
        return list(
            self._write_periods(table, rows, F.lit(period), rebalance=False).values()
        )

    def replace_periods(
        self,
        table: Table,
        rows: DataFrame,
        label: Column,
        periods: Collection[str],
        rebalance: bool = True,
    ) -> None:
        """Replace the period partitions given by `label`, leaving the others unchanged.

        Replaces every period present in `rows` or listed in `periods`; listed periods with no new
        rows end up empty. Rebalancing costs a shuffle, but writes a single file for a small
        partition while still splitting a large one across many tasks.
        """
        written = self._write_periods(table, rows, label, rebalance)
        self.drop_periods(table, periods)
        self.folders[table.name].update(
            {period: [path] for period, path in written.items()}
        )

    def drop_periods(self, table: Table, periods: Collection[str]) -> None:
        """Drop the given period partitions from a table."""
        stored = self.folders.setdefault(table.name, {})
        for period in periods:
            stored.pop(period, None)

    def save_model(self, name: str, model: MLWritable | None) -> None:
        """Save a Spark ML model in this transaction. Passing None unregisters the previous one."""
        self.folders.pop(name, None)
        if model is not None:
            run = _new_run_path(name)
            model.save(self._root / run)
            self.folders[name] = {_WHOLE_TABLE: [run]}

    def _write_periods(
        self, table: Table, rows: DataFrame, label: Column, rebalance: bool
    ) -> dict[str, str]:
        labeled = rows.select(*table.schema.names, label.alias(PERIOD))
        if rebalance:
            labeled = labeled.hint("rebalance", PERIOD)
        return self._period_folders(self._write(table.name, labeled, (PERIOD,)))

    def _period_folders(self, run: str) -> dict[str, str]:
        return {
            path.rpartition("=")[2]: path
            for path in self._root.find(f"{run}/{PERIOD}=*")
        }

    def _write(self, name: str, rows: DataFrame, partition_by: tuple[str, ...]) -> str:
        run = _new_run_path(name)
        rows.write.partitionBy(*partition_by).parquet(self._root / run)
        return run


class TableStore:
    """A transactional store for the tables under a job's output folder."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.root = Folder(spark, location)
        self._commits = Folder(spark, self.root / "_commits")

    def _latest(self) -> dict:
        """Find the latest commit by exponential search, which relies on consecutive versions."""
        version, step = 0, 1
        while step:
            if self._commits.exists(_commit_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if not version:
            return {"version": 0, "batch_id": -1, "folders": {}}
        return json.loads(self._commits.read_text(_commit_name(version)))

    def snapshot(self) -> Snapshot:
        """Return a consistent snapshot of all tables, isolated from later commits."""
        return Snapshot(self.spark, self.root, self._latest()["folders"])

    def read(self, table: Table, periods: Collection[str] | None = None) -> DataFrame:
        """Read a table's committed rows, optionally limited to the given periods."""
        return self.snapshot().read(table, periods)

    def has_batch(self, batch_id: int) -> bool:
        """Check whether a stream has already committed this micro-batch."""
        return batch_id <= self._latest()["batch_id"]

    @contextmanager
    def transaction(self, batch_id: int = -1) -> Iterator[Transaction]:
        """Yield a transaction and commit it if the block exits without an exception."""
        latest = self._latest()
        transaction = Transaction(self.spark, self.root, latest["folders"])
        yield transaction
        commit = {
            "version": latest["version"] + 1,
            "batch_id": max(batch_id, latest["batch_id"]),
            "folders": transaction.folders,
        }
        self._commits.create_text(
            _commit_name(commit["version"]), json.dumps(commit, indent=1)
        )

    def superseded(self) -> list[str]:
        """List folders not referenced by the latest commit. Call only while no job is writing."""
        tables = self._latest()["folders"].values()
        active = {
            path for table in tables for paths in table.values() for path in paths
        }
        active_runs = {"/".join(path.split("/")[:2]) for path in active}
        unused = [run for run in self.root.find("*/run=*") if run not in active_runs]
        for run in active_runs:
            unused += (
                path
                for path in self.root.find(f"{run}/{PERIOD}=*")
                if path not in active
            )
        return [self.root / path for path in sorted(unused)]
