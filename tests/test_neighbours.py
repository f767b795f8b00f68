"""Test the optimized similarity searches against brute-force, all-pairs implementations."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from pagetide.operators.correlation import top_correlated_pages
from pagetide.operators.similarity import nearest_titles
from pagetide.operators.typos import suggest_titles
from tests.support import assert_same_rows, make_df, rows


def get_top_five_neighbours(name: str, scores: dict[str, float]) -> list[tuple]:
    ranked = sorted(scores, key=lambda other: (-round(scores[other], 6), other))
    return [
        (name, other, scores[other], rank) for rank, other in enumerate(ranked[:5], 1)
    ]


def test_nearest_titles_match_brute_force(spark):
    rng = random.Random(1)
    vocabulary = [f"w{n}" for n in range(80)]
    sampling_weights = [1 / (n + 1) for n in range(80)]
    titles = {
        f"t{n}": rng.choices(vocabulary, sampling_weights, k=rng.randint(1, 5))
        for n in range(400)
    }
    titles |= {f"copy{n}": ["w0", "w1"] for n in range(100)}
    titles |= {f"flood{n}": ["w0", "tool", f"junk{n}"] for n in range(200)} | {
        "alone": ["rare"]
    }
    doc_freq = Counter(term for terms in titles.values() for term in set(terms))
    vectors = {
        name: {
            t: tf * math.log(len(titles) / doc_freq[t])
            for t, tf in Counter(terms).items()
        }
        for name, terms in titles.items()
    }

    def cosine_similarity(left: dict, right: dict) -> float:
        dot = sum(weight * right.get(term, 0) for term, weight in left.items())
        return dot / math.hypot(*left.values()) / math.hypot(*right.values())

    query_titles = [*rng.sample(sorted(titles.keys() - {"alone"}), 250), "alone"]
    expected = []
    for name in query_titles:
        scores = {
            other: cosine_similarity(vectors[name], vectors[other])
            for other in titles
            if other != name
        }
        expected += get_top_five_neighbours(
            name, {other: score for other, score in scores.items() if score > 0}
        )
    weights_df = make_df(
        spark,
        [
            (name, t, doc_freq[t], w)
            for name, vector in vectors.items()
            for t, w in vector.items()
        ],
        "pagename string, term string, doc_freq bigint, weight double",
    )
    queries_df = make_df(
        spark, [(name,) for name in query_titles * 2], "pagename string"
    )
    assert_same_rows(rows(nearest_titles(weights_df, queries_df)), sorted(expected))


@pytest.mark.parametrize("block_pages", [20, 2_000])
def test_top_correlated_pages_match_brute_force(spark, block_pages):
    rng = random.Random(1)
    series = {f"p{n}": [n % 7 + 10, *rng.choices(range(-1, 9), k=7)] for n in range(80)}
    series |= {f"twin{n}": series["p1"] for n in range(40)}
    series |= {
        f"scaled{n}": [views * (n + 2) for views in series["p1"]] for n in range(2)
    }
    expected = []
    for name, correlations in zip(series, np.corrcoef(list(series.values()))):
        scores = {
            other: float(r)
            for other, r in zip(series, correlations)
            if round(r, 6) >= 0.5
        }
        del scores[name]
        expected += get_top_five_neighbours(name, scores)
    series_df = make_df(
        spark,
        [("qal", name, views) for name, views in series.items()],
        "projectcode string, pagename string, series array<bigint>",
    )
    result_df = top_correlated_pages(series_df, block_pages=block_pages).drop(
        "projectcode", "other_projectcode"
    )
    assert_same_rows(rows(result_df), sorted(expected))


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer)))


@pytest.mark.parametrize("block_length", [1, 2, 3, 256])
def test_title_suggestions_match_brute_force(spark, monkeypatch, block_length):
    monkeypatch.setattr("pagetide.operators.typos._BLOCK_LENGTH", block_length)
    rng = random.Random(1)
    texts = [
        "".join(chars)
        for n in range(5)
        for chars in itertools.product("aAé🏮", repeat=n)
    ]
    long_title = "ab" * 600
    titles = [*rng.choices(texts, k=120), "", long_title]
    pages = [(rng.choice("xy"), title, n) for n, title in enumerate(titles)]
    query_titles = [
        *texts[1:],
        long_title[:-1],
        long_title + "c",
        long_title[:-2] + "ba",
    ]
    unmatched_keys = sorted(
        set(itertools.product("xy", query_titles)) - {page[:2] for page in pages}
    )
    expected = []
    for project, title in unmatched_keys:
        candidates = [
            (n, text)
            for p, text, n in pages
            if p == project and is_one_edit_apart(title, text)
        ]
        if candidates:
            expected.append((project, title, 3, len(candidates), *max(candidates)))
    schema = "projectcode string, page_title string"
    result_df = suggest_titles(
        make_df(
            spark, [(*key, 3) for key in unmatched_keys], f"{schema}, pageviews bigint"
        ),
        make_df(spark, pages, f"{schema}, page_id bigint"),
    )
    assert rows(result_df) == expected


def test_detects_typo_in_middle_of_very_long_title(spark):
    title = random.Random(1).randbytes(100_000).hex()
    schema = "projectcode string, page_title string"
    typo = title[:123_456] + title[123_457:]
    result_df = suggest_titles(
        make_df(
            spark,
            [("qal", typo, 1), ("qal", typo[1:], 2)],
            f"{schema}, pageviews bigint",
        ),
        make_df(spark, [("qal", title, 7)], f"{schema}, page_id bigint"),
    )
    assert rows(result_df, "pageviews", "candidates", "page_id") == [(1, 1, 7)]
