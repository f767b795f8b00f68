"""Tests for exact and line-level deduplication."""

import hashlib
import random

import pytest

from pagetide.llm.exact_dedup import drop_exact_duplicates, find_exact_copies
from pagetide.llm.line_dedup import dedup_lines, drop_repeated_lines
from tests.llm.support import CLASHING_COLUMNS, documents, random_text
from tests.support import rows


@pytest.mark.parametrize("fan_in", [2, 8])
def test_exact_dedup_keeps_longest_text_then_lowest_id(spark, fan_in):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aé \n\v\xa0", k=rng.randint(0, 5))) for _ in range(600)
    ]
    texts += [
        None,
        random_text(0, 200_000),
        random_text(0, 200_000) + " ",
        random_text(0, 200_000) + ".",
    ]
    texts = dict(enumerate(texts, start=-300))
    normalized = {
        n: b"".join((text or "").encode().split()) for n, text in texts.items()
    }

    def build_expected_row(doc_id):
        group = [other for other in texts if normalized[other] == normalized[doc_id]]
        canonical_id = min(group, key=lambda other: (-len(texts[other] or ""), other))
        digest = hashlib.sha256(normalized[doc_id]).hexdigest()
        return doc_id, canonical_id, len(group), canonical_id == doc_id, digest

    docs = documents(spark, texts.items()).repartition(7)
    assert rows(find_exact_copies(docs, fan_in, lane_entries=50)) == list(
        map(build_expected_row, texts)
    )


def test_counts_duplicate_rows_and_leaves_null_ids_ungrouped(spark):
    docs = documents(spark, [(1, "a"), (1, "a"), (2, "a"), (None, "a ")])
    result = rows(find_exact_copies(docs).drop("text_sha256"))
    assert result == [
        (1, 1, 3, True),
        (1, 1, 3, True),
        (2, 1, 3, False),
        (None, None, 1, True),
    ]
    deduped = drop_exact_duplicates(docs)
    assert deduped.columns == docs.columns and rows(deduped, "doc_id") == [
        (1,),
        (1,),
        (None,),
    ]


@pytest.mark.parametrize(
    "operator", [find_exact_copies, dedup_lines, drop_repeated_lines]
)
def test_empty_input(spark, operator):
    assert operator(documents(spark, [])).collect() == []


def lines(letters: str | None) -> str | None:
    """Build a text with one line per character, where a dot represents an empty line."""
    return letters and "\n".join(letters).replace(".", "")


def test_line_dedup_keeps_first_occurrence_of_each_window(spark):
    cases = [
        ("abcde", "abcde"),
        ("xabcdy", "xy"),
        ("ab", "ab"),
        ("abxbc", "abxbc"),
        ("cdezabc", "z"),
        ("pqrpqr", "pqr"),
        (".b. cd.k", "..k"),
        ("abcde", ""),
        ("....", "...."),
        ("....", "...."),
        ("ABC", "ABC"),
        ("", ""),
        (None, None),
    ]
    docs = documents(spark, [(n, lines(text)) for n, (text, _) in enumerate(cases)])
    result = rows(dedup_lines(docs))
    assert [row[1] for row in result] == [lines(text) for _, text in cases]
    assert result[4][2:] == (7, 6, [{"start": 0, "stop": 3}, {"start": 4, "stop": 7}])
    assert result[-1][2:] == (0, 0, [])


def test_line_dedup_preserves_other_columns_and_edge_case_rows(spark):
    texts = [
        (1, "abc"),
        (1, "abc"),
        (2, "abc."),
        (3, "abcd"),
        (4, ""),
        (5, None),
        (None, "abc"),
    ]
    docs = documents(spark, [(doc_id, lines(text)) for doc_id, text in texts])
    deduped = drop_repeated_lines(docs)
    expected = [(1, "abc"), (1, "abc"), (3, "d"), (4, ""), (5, None), (None, "abc")]
    extra_values = [f"own {name}" for name in CLASHING_COLUMNS]
    assert deduped.columns == docs.columns
    assert rows(deduped) == [
        (doc_id, lines(text), *extra_values) for doc_id, text in expected
    ]


def test_line_dedup_handles_documents_with_many_lines(spark):
    numbers = list(map(str, range(60_000)))
    changed = [line if n % 4 else f"new {n}" for n, line in enumerate(numbers)]
    docs = documents(spark, [(1, "\n".join(numbers)), (2, "\n".join(changed))])
    assert rows(dedup_lines(docs), "doc_id", "text")[1] == (2, "\n".join(changed[::4]))
