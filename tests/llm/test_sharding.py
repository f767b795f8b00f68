"""The shard table, and rows placed by it."""

from collections import Counter

import pytest

from pagetide.llm.sharding import (
    assign_shards,
    build_slot_table,
    shard_names,
    write_shards,
)
from tests.llm.support import documents, random_text
from tests.support import rows


def test_shards_get_equal_shares_in_any_order():
    shards = shard_names(37)
    table = build_slot_table(shards)
    shares = Counter(table).values()
    assert len(shares) == 37 and max(shares) - min(shares) <= 1
    assert build_slot_table(shards[::-1]) == table


def test_a_new_shard_moves_little_more_than_its_share():
    before = build_slot_table(shard_names(20))
    after = build_slot_table(shard_names(21))
    moved = sum(old != new for old, new in zip(before, after)) / len(before)
    assert 1 / 21 <= moved < 1.2 / 21


@pytest.mark.parametrize(
    ("shards", "slots"), [("ab", 9), ("", 7), ("aa", 7), ("abc", 2)]
)
def test_impossible_tables_are_refused(shards, slots):
    with pytest.raises(ValueError):
        build_slot_table(list(shards), slots)


def test_every_row_is_written_to_the_shard_of_its_slot(spark, tmp_path):
    values = [(n, "") for n in range(200)] + [
        (7, None),
        (None, random_text(0, 100_000)),
        (None, ""),
    ]
    docs = documents(spark, values)
    table = build_slot_table(["a", "b", "c"], 101)
    assigned = assign_shards(docs, ["a", "b", "c"], slots=101)
    assert sorted(assigned.columns) == sorted(docs.columns)
    written = write_shards(assigned, str(tmp_path / "shards"))
    assert rows(written, "doc_id", "text") == rows(docs, "doc_id", "text")
    places = set(rows(written, "doc_id", "slot", "shard"))
    assert len(places) == 201 and all(table[slot] == shard for _, slot, shard in places)
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3


def test_no_rows(spark, tmp_path):
    assigned = assign_shards(documents(spark, []), ["a"], slots=7)
    assert write_shards(assigned, str(tmp_path / "shards")).collect() == []
