"""Tests for the Jaccard join and its helpers, using an all-pairs comparison as the reference."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagetide.llm import components, count_tree, jaccard, neighbourhoods
from pagetide.llm.arrays import mix64
from pagetide.llm.centres import find_central_sets
from pagetide.llm.jaccard import (
    drop_near_duplicates,
    jaccard_join,
    near_duplicate_groups,
    similar_pairs,
)
from pagetide.llm.words import build_shingle_sets
from pagetide.runtime import staging_area
from tests.llm.support import documents, replace_random_words, random_text
from tests.support import make_df, rows


def shingles(text: str | None) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
    )


def brute_force_pairs(sets: dict, percent: int) -> list[tuple]:
    pairs = combinations(sets, 2)
    overlaps = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b])) for a, b in pairs
    )
    return [pair for pair in overlaps if pair[3] and 100 * pair[2] >= percent * pair[3]]


def mixed_corpus() -> list[tuple]:
    """Build near-duplicates either side of the threshold, a chain, shared text and edge cases."""
    base = random_text(1, 200)
    passage = random_text(2, 120)
    words = random_text(3, 400).split()
    texts = [replace_random_words(base, seed, seed % 7) for seed in range(90)]
    texts += [" ".join(words[start : start + 104]) for start in range(0, 290, 10)]
    texts += [f"{passage} {random_text(100 + n, n)}" for n in range(0, 90, 2)]
    texts += [random_text(200 + n, 5 + n) for n in range(40)]
    texts += ["a b c d e f g h", "a b c d e f g h i", "z b c d e f g h i"]
    texts += [
        None,
        "",
        " \n",
        "Few words",
        "few\tWORDS ",
        "few words here",
        "É",
        "é",
        "x " * 50,
    ]
    texts += [
        random_text(4, 30_000),
        replace_random_words(random_text(4, 30_000), 0, 300),
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts, start=-20))


TEXTS = st.text("aB \n\0é,", max_size=40) | st.text("ab", max_size=30)


@settings(deadline=None, database=None)
@given(st.lists(TEXTS, min_size=2, max_size=4))
def test_hashing_preserves_shingle_overlap(texts):
    hashed = [set(hashes.tolist()) for hashes in build_shingle_sets(pa.array(texts), 5)]
    raw = list(map(shingles, texts))
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in raw for b in raw
    ]


@pytest.mark.parametrize("percent", [30, 80, 100])
def test_count_tree_finds_each_similar_pair_once(percent):
    rng = random.Random(percent)
    sets = {}
    for set_id in range(150):
        size = rng.choice([1, 5, 40, 45, 300])
        sets[set_id] = set(rng.sample(range(size + size // 8), size))
    tokens = [mix64(np.array(list(elements)) + 1) for elements in sets.values()]
    result = count_tree.find_similar_pairs(
        tokens, np.arange(len(sets)), percent
    ).T.tolist()
    expected = [pair[:3] for pair in brute_force_pairs(sets, percent)]
    assert (
        sorted((min(a, b), max(a, b), overlap) for a, b, overlap in result) == expected
    )


@pytest.mark.parametrize("join", [jaccard_join, near_duplicate_groups])
@pytest.mark.parametrize("page_sets", [1_024, 6])
def test_connected_components_match_brute_force(spark, monkeypatch, join, page_sets):
    monkeypatch.setattr(neighbourhoods, "_BUCKET_SHINGLES", 5_000)
    corpus = mixed_corpus()
    sets = {doc_id: shingles(text) for doc_id, text in corpus}
    component = {doc_id: doc_id for doc_id in sets}
    degrees = Counter()
    for a, b, *_ in brute_force_pairs(sets, 80):
        degrees.update([a, b])
        low, high = sorted([component[a], component[b]])
        component = {
            doc_id: low if label == high else label
            for doc_id, label in component.items()
        }
    groups = join(documents(spark, corpus), page_sets=page_sets).drop("leader_id")
    expected = [(n, len(sets[n]), component[n], degrees[n]) for n in sets]
    assert rows(groups) == [row[: len(groups.columns)] for row in expected]


@pytest.mark.parametrize("percent", [80, 50])
def test_finds_all_similar_pairs_of_distinct_sets(spark, percent):
    corpus = mixed_corpus()
    leader_ids = {shingles(text): doc_id for doc_id, text in corpus[::-1]}
    sets = dict(
        sorted((doc_id, shingle_set) for shingle_set, doc_id in leader_ids.items())
    )
    pairs = similar_pairs(documents(spark, corpus + corpus[:50]), percent, page_sets=16)
    assert rows(pairs) == brute_force_pairs(sets, percent)


def test_central_sets_are_within_half_the_max_distance(spark):
    centre = list(range(80))
    variants = [
        centre[8:],
        centre[:-9],
        [*centre, *range(100, 110)],
        [*centre, *range(200, 211)],
    ]
    values = [
        (n, len(elements), elements) for n, elements in enumerate([*variants, centre])
    ]
    sets = make_df(
        spark, values + values[:1], "doc_id bigint, size bigint, shingles array<bigint>"
    )
    assignments = sets.selectExpr("doc_id", "size", "0 AS neighbourhood").distinct()
    assert rows(find_central_sets(assignments, sets, 80), "doc_id") == [
        (0,),
        (2,),
        (4,),
    ]


def test_counts_links_in_large_cluster_without_all_pairs_comparison(spark, monkeypatch):
    base = random_text(1, 200)
    texts = [replace_random_words(base, seed, 1 + seed % 2) for seed in range(400)]
    texts += [
        replace_random_words(base, seed, 3 + seed % 3) for seed in range(400, 406)
    ]
    corpus = list(enumerate(texts + texts[::50] + texts[-2:]))
    tile_row_counts = []
    original_join_tiles = jaccard._join_tiles

    def spy_join_tiles(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_join_tiles(tiles, *args)

    monkeypatch.setattr(jaccard, "_join_tiles", spy_join_tiles)
    result = jaccard_join(documents(spark, corpus), page_sets=10)
    pairs = brute_force_pairs({doc_id: shingles(text) for doc_id, text in corpus}, 80)
    degrees = Counter(doc_id for pair in pairs for doc_id in pair[:2])
    assert rows(result, "doc_id", "n_links") == [(n, degrees[n]) for n, _ in corpus]
    # An all-pairs join of the cluster's 40 pages would replicate every set 40 times.
    assert sum(tile_row_counts) < 3 * len(corpus)


def test_duplicate_rows_and_null_ids(spark):
    text = random_text(1, 100)
    docs = documents(
        spark, [(2, text), (2, text), (1, text + " more"), (None, text), (3, None)]
    )
    assert rows(jaccard_join(docs)) == [
        (1, 97, 1, 1, 2),
        (2, 96, 1, 2, 2),
        (2, 96, 1, 2, 2),
        (3, 0, 3, 3, 0),
        (None, 96, None, None, 0),
    ]


def test_empty_input(spark):
    empty_docs = documents(spark, [])
    deduped = drop_near_duplicates(empty_docs)
    assert deduped.columns == empty_docs.columns and deduped.collect() == []
    assert jaccard_join(empty_docs).collect() == []


@pytest.mark.parametrize("edges_in_one_task", [0, 1_000])
def test_distributed_and_single_task_components_match(
    spark, monkeypatch, edges_in_one_task
):
    monkeypatch.setattr(components, "EDGES_IN_ONE_TASK", edges_in_one_task)
    chain = random.Random(0).sample(range(10, 25), 15)
    edges = make_df(
        spark, [*zip(chain, chain[1:]), (3, -2), (5, 5)], "one bigint, two bigint"
    )
    with staging_area(spark) as save:
        result = dict(rows(components.find_connected_components(edges, save)))
    assert result == dict.fromkeys(chain, 10) | {3: -2, -2: -2}
