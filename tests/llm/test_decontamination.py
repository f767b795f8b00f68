"""Tests for benchmark decontamination, using brute-force n-gram matching as the reference."""

import random
import re

import pytest

from pagetide.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import documents, random_text, with_clashing_columns
from tests.support import make_df, rows

ITEMS_SCHEMA = "item_id bigint, text string"
ITEM = "one two three four five six seven eight nine ten eleven twelve"


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_overlap(doc_id: int, text: str | None, items: list[tuple]) -> tuple:
    tokens = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        ngrams = {
            tuple(item[n : n + 10]) for n in range(max(len(item) - 9, bool(item)))
        }
        size = min(len(item), 10)
        for start in range(len(tokens)):
            if tuple(tokens[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        doc_id,
        len(tokens),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
    )


def test_contamination_matches_brute_force(spark):
    rng = random.Random(0)

    def make_text(n_words: int) -> str:
        return "".join(
            rng.choice("aAb") + rng.choice([" ", ", ", "\n"]) for _ in range(n_words)
        )

    items = [(n, make_text(rng.randint(7, 16))) for n in range(25)]
    items += [
        (100, ITEM),
        (9, ITEM),
        (9, ITEM),
        (None, "no name"),
        (30, None),
        (31, "?!"),
    ]
    items += [(32, "Café"), (33, "two words")]
    texts = [make_text(rng.randint(0, 60)) for _ in range(80)]
    texts += [
        None,
        "",
        ITEM[:44],
        ITEM[:48],
        ITEM[4:].upper(),
        "CAFé cafÉ café's",
        "two",
        "words",
    ]
    texts += [f"{random_text(1, 30_000)} {ITEM} x {ITEM}. No name, two-words"]
    values = [*enumerate(texts), (len(texts) - 1, texts[-1])]
    benchmark = with_clashing_columns(make_df(spark, items, ITEMS_SCHEMA))
    result = find_contamination(documents(spark, values), benchmark)
    expected = [brute_force_overlap(*row, items) for row in values]
    assert rows(result, "doc_id", "n_words", "n_hit", "item_ids") == expected


@pytest.mark.parametrize(
    ("percent", "spans"), [(63, []), (62, [{"start": 1, "stop": 13}])]
)
def test_lower_containment_threshold_matches_passage_with_changed_word(
    spark, percent, spans
):
    docs = documents(spark, [(1, f"so {ITEM.replace('six', 'sax')} there")])
    result = find_contamination(
        docs, make_df(spark, [(0, ITEM)], ITEMS_SCHEMA), percent=percent
    )
    assert rows(result, "spans") == [(spans,)]


def test_drops_only_contaminated_documents_with_non_null_id(spark):
    docs = documents(spark, [(1, ITEM), (2, "clean"), (3, None), (None, ITEM)])
    filtered = drop_contaminated(docs, make_df(spark, [(0, ITEM)], ITEMS_SCHEMA))
    assert filtered.columns == docs.columns and rows(filtered, "doc_id") == [
        (2,),
        (3,),
        (None,),
    ]


def test_empty_tables(spark):
    assert (
        rows(
            find_contamination(
                documents(spark, []), make_df(spark, [(0, ITEM)], ITEMS_SCHEMA)
            )
        )
        == []
    )
    result = find_contamination(
        documents(spark, [(1, ITEM)]), make_df(spark, [], ITEMS_SCHEMA)
    )
    assert rows(result) == [(1, 12, 0, [], [])]
