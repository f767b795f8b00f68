"""Tests for language profiles and toxicity models, using synthetic languages and insults."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagetide.llm import language_id
from pagetide.llm.language_id import LanguageProfiles
from pagetide.llm.toxicity import ToxicityModel
from tests.llm.support import documents, random_text, with_clashing_columns
from tests.support import make_df, rows

LANGUAGES = {
    "forward": "ab cd ef gh".split(),
    "backward": "ba dc fe hg".split(),
    "other": "да не ли 語".split(),
}
LABELS_SCHEMA = "doc_id bigint, toxic int"


def labelled(spark, values):
    return with_clashing_columns(
        make_df(spark, values, "doc_id bigint, text string, lang string")
    )


def apply_to_texts(spark, function, texts) -> list:
    docs = documents(spark, enumerate(texts))
    return [row[1] for row in sorted(docs.select("doc_id", function("text")).collect())]


@settings(deadline=None, database=None)
@given(st.lists(st.text("aBé語 1.\n", max_size=12), min_size=1, max_size=40))
def test_profile_equals_sum_of_trigram_vectors(texts):
    def compute_reference_profile(text: str) -> list:
        codepoints = list(map(ord, re.sub("[ 1.\n]+", " ", f" {text.lower()} ")))
        keys = [
            a << 42 | b << 21 | c
            for a, b, c in zip(codepoints, codepoints[1:], codepoints[2:])
        ]
        bits = np.unpackbits(
            language_id._encode_trigrams(np.array(keys, np.int64), 256), axis=1
        )
        return (1 - 2 * bits.astype(int)).sum(axis=0).tolist()

    profiles = language_id._sum_trigram_vectors(
        *language_id._extract_trigrams(pa.array(texts)), 256, np.float32
    )
    assert profiles.tolist() == list(map(compute_reference_profile, texts))


def test_distinguishes_same_alphabet_languages_by_letter_order(spark):
    training = [
        (n, random_text(n, 50, LANGUAGES[name]), name)
        for name in LANGUAGES
        for n in range(20)
    ]
    training += [(None, None, "other"), (1, "", "other"), (2, "unlabelled", None)]
    profiles = LanguageProfiles.fit(labelled(spark, training))
    unseen = [
        random_text(99, 12, syllables).upper() for syllables in LANGUAGES.values()
    ]
    mostly_backward = random_text(0, 2_000, LANGUAGES["forward"])
    mostly_backward += random_text(0, 90_000, LANGUAGES["backward"])
    result = apply_to_texts(
        spark, profiles.predict, [*unseen, mostly_backward, None, "", "12 ?\u0301"]
    )
    assert [row.lang_pred for row in result] == [
        *LANGUAGES,
        "backward",
        "und",
        "und",
        "und",
    ]
    assert all(0.5 < row.score <= 1 for row in result[:4]) and result[4].score == 0


def test_language_prediction_with_tied_or_empty_profiles(spark):
    tied_profiles = LanguageProfiles.fit(
        labelled(spark, [(1, "same", "zz"), (2, "same", "aa")])
    )
    assert apply_to_texts(spark, tied_profiles.predict, ["same"]) == [("aa", 1.0)]
    assert apply_to_texts(
        spark, LanguageProfiles.fit(labelled(spark, [])).predict, ["a"]
    ) == [("und", 0)]


@pytest.fixture(scope="module")
def model(spark):
    def make_text(n: int) -> str:
        insult = f"grumph{n % 11} " if n % 16 else "sour pickle "
        harmless = ["sour apple ", "one pickle ", ""][n % 3]
        return (
            f"{random_text(n, 20)} {harmless if n % 8 else insult}{random_text(-n, 20)}"
        )

    docs = documents(
        spark, [*((n, make_text(n)) for n in range(800)), (800, None), (None, "no id")]
    )
    labels = [
        *((n, int(n % 8 == 0)) for n in range(800)),
        (1, 0),
        (2, None),
        (None, 1),
        (800, 0),
    ]
    return ToxicityModel.fit(
        docs, with_clashing_columns(make_df(spark, labels, LABELS_SCHEMA))
    )


def test_next_token_probabilities_sum_to_one_in_both_models(model):
    models = model.models.value
    vocab_size = len(models.tokens) + 1
    for previous in [*np.unique(models.bigrams // vocab_size)[::25], vocab_size - 1]:
        log_probs = models.log_backoff[:, [previous]] + models.log_unigram
        bigram_mask = models.bigrams // vocab_size == previous
        log_probs[:, models.bigrams[bigram_mask] % vocab_size] = models.log_bigram[
            :, bigram_mask
        ]
        assert np.exp(log_probs).sum(axis=1) == pytest.approx([1, 1])


def test_flags_unseen_word_forms_and_toxic_phrases_but_not_their_individual_words(
    spark, model
):
    phrases = [
        "“GRUMPHING”",
        "sour pickle",
        "sour apple, one pickle",
        "never-seen words",
    ]
    texts = [
        f"{random_text(1_000, 15)} {phrase} {random_text(1_001, 15)}"
        for phrase in phrases
    ]
    result = apply_to_texts(spark, model.assess, texts)
    assert [row.score >= 0.5 for row in result] == [True, True, False, False]
    assert all(
        row.margin == row.toxic - row.ordinary and row.toxic < 0 for row in result
    )


def test_scores_full_text_and_keeps_empty_documents(spark, model):
    clean = random_text(2_000, 80_000)
    values = [(1, None), (2, ""), (2, ""), (3, clean), (4, clean + " grumph3" * 4_000)]
    docs = documents(spark, [*values, (None, "grumph1")])
    filtered = model.drop_toxic(docs)
    assert filtered.columns == docs.columns and rows(filtered, "doc_id") == [
        (1,),
        (2,),
        (2,),
        (3,),
    ]
    assert apply_to_texts(spark, model.assess, [None, "?!"]) == [(0, 0, 0, 0)] * 2


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_keeps_all_documents_without_toxic_training_examples(spark, labels):
    docs = documents(spark, [(1, "some words"), (2, "other words")])
    assert (
        ToxicityModel.fit(docs, make_df(spark, labels, LABELS_SCHEMA))
        .drop_toxic(docs)
        .count()
        == 2
    )
