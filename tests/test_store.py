"""Test atomic multi-table commits, compaction and the shared checkpoint directory."""

import random
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pagetide.runtime import checkpoint_folder, materialize, staging_area
from pagetide.sources import store as store_module
from pagetide.sources.files import Folder
from pagetide.sources.store import Table
from tests.support import make_df, rows

VIEWS_TABLE = Table("views", "day string, views int")
NOTES_TABLE = Table("notes", "day string, views int")


def test_interrupted_transaction_commits_nothing(spark, store):
    with store.transaction() as transaction:
        transaction.replace(
            VIEWS_TABLE, make_df(spark, [("a", 1)], VIEWS_TABLE.columns)
        )
    with pytest.raises(InterruptedError), store.transaction(batch_id=0) as transaction:
        for table in (VIEWS_TABLE, NOTES_TABLE):
            transaction.append(table, make_df(spark, [("b", 2)], VIEWS_TABLE.columns))
        assert rows(transaction.read(VIEWS_TABLE)) == [("a", 1), ("b", 2)]
        raise InterruptedError
    assert (rows(store.read(VIEWS_TABLE)), rows(store.read(NOTES_TABLE))) == (
        [("a", 1)],
        [],
    )
    assert not store.has_batch(0)
    assert len(store.superseded()) == 2


def test_replace_periods_preserves_other_partitions_and_existing_snapshots(
    spark, store
):
    def overwrite_periods(records: list[tuple], periods: list[str]) -> None:
        with store.transaction() as transaction:
            updates_df = make_df(spark, records, VIEWS_TABLE.columns)
            transaction.replace_periods(VIEWS_TABLE, updates_df, F.col("day"), periods)

    overwrite_periods([("a", 1), ("b", 2), ("c", 3)], [])
    previous_snapshot = store.snapshot()
    overwrite_periods([("b", 20), ("d", 4)], ["b", "c"])
    assert rows(store.read(VIEWS_TABLE)) == [("a", 1), ("b", 20), ("d", 4)]
    assert rows(store.read(VIEWS_TABLE, ["b", "c"])) == [("b", 20)]
    assert rows(previous_snapshot.read(VIEWS_TABLE)) == [("a", 1), ("b", 2), ("c", 3)]
    assert store.snapshot().locations("views", ["a"]) == previous_snapshot.locations(
        "views", ["a"]
    )


def test_second_concurrent_commit_fails(store):
    for _ in range(5):
        with store.transaction():
            pass
    with pytest.raises(FileExistsError), store.transaction(), store.transaction():
        pass


def test_compaction_merges_small_appends_without_rewriting_large_folder(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "FOLDERS_PER_FOLD", 3)
    location_history = []
    for index in range(6):
        with store.transaction() as transaction:
            day = "a" if index else random.Random(0).randbytes(50_000).hex()
            transaction.append(
                VIEWS_TABLE,
                make_df(spark, [(day, index)], VIEWS_TABLE.columns).coalesce(1),
            )
        location_history.append(store.snapshot().locations("views"))
    assert rows(store.read(VIEWS_TABLE), "views") == [(index,) for index in range(6)]
    assert list(map(len, location_history)) == [1, 2, 3, 2, 3, 2]
    assert {folders[0] for folders in location_history} == set(location_history[0])


def test_compaction_respects_size_limit(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "FOLDERS_PER_FOLD", 2)
    monkeypatch.setattr(store_module, "MOST_FOLDED_BYTES", 1_000)
    for _ in range(3):
        with store.transaction() as transaction:
            transaction.append(
                VIEWS_TABLE, make_df(spark, [("a", 1)], VIEWS_TABLE.columns)
            )
    assert len(store.snapshot().locations("views")) == 3


def test_appends_are_merged_and_partitions_compact_independently(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "FOLDERS_PER_FOLD", 3)
    max_views = F.max("views").alias("views")
    table = replace(VIEWS_TABLE, combine=lambda df: df.groupBy("day").agg(max_views))
    for records in ([("a", 1), ("b", 5)], [("a", 3), ("b", 4)], [("a", 2)]):
        previous_snapshot = store.snapshot()
        with store.transaction() as transaction:
            transaction.append_periods(
                table, make_df(spark, records, VIEWS_TABLE.columns), F.col("day")
            )
    assert rows(store.read(table)) == [("a", 3), ("b", 5)]
    assert len(store.snapshot().locations("views", ["a"])) == 1
    assert store.snapshot().locations("views", ["b"]) == previous_snapshot.locations(
        "views", ["b"]
    )
    assert set(previous_snapshot.locations("views", ["a"])) < set(store.superseded())


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Folder(spark, checkpoint_folder(spark))
    initial_entries = checkpoint_dir.find("*")
    with staging_area(spark) as stage:
        assert (
            stage(spark.range(3)).count() == 3
            and checkpoint_dir.find("*") != initial_entries
        )
    assert checkpoint_dir.find("*") == initial_entries
    assert (
        materialize(spark.range(3)).count() == 3
        and len(checkpoint_dir.find("*")) == len(initial_entries) + 1
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
