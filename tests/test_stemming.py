"""Test stemming and tokenization against known examples and a reference Porter stemmer."""

import itertools
import random

from pagetide.functions.stemming import stem
from pagetide.functions.tokens import ENGLISH_STOP_WORDS
from pagetide.operators.terms import with_tokens
from tests.support import evaluate_column_function, make_df, rows


def parse_suffix_rules(text: str) -> dict[str, str]:
    return {
        suffix: replacement
        for suffix, _, replacement in (rule.partition(">") for rule in text.split())
    }


PLURALS = parse_suffix_rules("sses>ss ies>i ss>ss s")
DOUBLE_SUFFIXES = parse_suffix_rules(
    "ational>ate tional>tion enci>ence anci>ance izer>ize abli>able alli>al entli>ent eli>e "
    "ousli>ous ization>ize ation>ate ator>ate alism>al iveness>ive fulness>ful ousness>ous "
    "aliti>al iviti>ive biliti>ble"
)
DERIVATIONS = parse_suffix_rules("icate>ic ative alize>al iciti>ic ical>ic ful ness")
SUFFIXES = parse_suffix_rules(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize"
)


def get_consonant_vowel_pattern(word: str) -> str:
    pattern = ""
    for letter in word:
        pattern += (
            "v" if letter in "aeiou" or letter == "y" and pattern.endswith("c") else "c"
        )
    return pattern


def measure(word: str) -> int:
    return get_consonant_vowel_pattern(word).count("vc")


def is_short(word: str) -> bool:
    return (
        measure(word) == 1
        and get_consonant_vowel_pattern(word).endswith("cvc")
        and word[-1] not in "wxy"
    )


def apply_longest_suffix_rule(
    word: str, rules: dict[str, str], min_measure: int
) -> str:
    suffix = max(
        (candidate for candidate in rules if word.endswith(candidate)),
        key=len,
        default="",
    )
    base = word.removesuffix(suffix)
    is_allowed = suffix != "ion" or base.endswith(("s", "t"))
    return (
        base + rules[suffix]
        if suffix and is_allowed and measure(base) >= min_measure
        else word
    )


def reference_stem(word: str) -> str:
    if len(word) <= 2:
        return word
    word = apply_longest_suffix_rule(word, PLURALS, 0)
    base = apply_longest_suffix_rule(word, parse_suffix_rules("ed ing"), 0)
    if word.endswith("eed"):
        word = apply_longest_suffix_rule(word, {"eed": "ee"}, 1)
    elif base != word and "v" in get_consonant_vowel_pattern(base):
        word = base
        if base.endswith(("at", "bl", "iz")) or is_short(base):
            word = base + "e"
        elif (
            get_consonant_vowel_pattern(base).endswith("cc")
            and base[-1] == base[-2]
            and base[-1] not in "lsz"
        ):
            word = base[:-1]
    if (
        word.endswith("y")
        and len(word) > 2
        and get_consonant_vowel_pattern(word)[-2] == "c"
    ):
        word = word[:-1] + "i"
    for rules, min_measure in ((DOUBLE_SUFFIXES, 1), (DERIVATIONS, 1), (SUFFIXES, 2)):
        word = apply_longest_suffix_rule(word, rules, min_measure)
    if word.endswith("e") and measure(word[:-1]) and not is_short(word[:-1]):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and measure(word) > 1 else word


def test_stem_matches_known_examples(spark):
    examples = parse_suffix_rules(
        "caresses>caress ponies>poni cats>cat feed>feed agreed>agre motoring>motor sing>sing "
        "hopping>hop falling>fall filing>file happy>happi sky>ski days>day relational>relat "
        "generalizations>gener oscillators>oscil adoption>adopt controll>control roll>roll "
        "cease>ceas rate>rate was>wa is>is by>by 100>100"
    )
    assert evaluate_column_function(spark, stem, examples) == examples


def test_stem_matches_reference_for_random_suffix_combinations(spark):
    rng = random.Random(1)
    suffixes = [*PLURALS, *DOUBLE_SUFFIXES, *DERIVATIONS, *SUFFIXES]
    suffixes += ["ed", "eed", "ing", "y", "e", "ll", "at", "bl", "iz"] * 3
    words = {
        "".join(letters)
        for n in (2, 3, 4)
        for letters in itertools.product("eydsil", repeat=n)
    }
    for _ in range(20_000):
        base_letters = rng.choices("aeoyybstlwx1", k=rng.randrange(2, 6))
        words.add("".join(base_letters + rng.choices(suffixes, k=rng.randrange(3))))
    assert evaluate_column_function(spark, stem, words) == {
        word: reference_stem(word) for word in words
    }


def test_stop_words_are_removed_after_stemming(spark):
    titles = [("",), ("ada lantern s first 100  days",), ("was systems was",)]
    assert rows(with_tokens(make_df(spark, titles, "pagename string"))) == [
        ("", [], []),
        (
            "ada lantern s first 100  days",
            ["ada", "lantern", "first", "100", "day"],
            ["ada", "lantern", "100", "day"],
        ),
        ("was systems was", ["wa", "system", "wa"], ["wa", "wa"]),
    ]
    assert len(set(ENGLISH_STOP_WORDS)) == 318


def test_custom_stop_words_override_defaults(spark):
    titles_df = make_df(spark, [("the harbor",)], "pagename string")
    assert rows(with_tokens(titles_df, ["Harbor"]), "tokens") == [(["the"],)]
