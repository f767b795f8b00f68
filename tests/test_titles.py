"""Test title cleaning and URL decoding. The malformed percent-escapes are synthetic test data."""

import itertools
import random
import re
from urllib.parse import unquote_plus, unquote_to_bytes

from pagetide.functions.titles import clean_title, decode_title, is_decodable
from tests.support import evaluate_column_function

TITLE_FRAGMENTS = [
    *"aZ09_+ %-.\t\n\\$é１K🏮�",
    *"%20 %5F %5f %2B %25 %41 %7a %00 %7F %C3 %bc %C3%BC %E3%83%A1 %F0%9F%8F%AE".split(),
    *"%EF%BF%BD %ED%A0%80 %C0%80 %FF %4 %ZZ %-0 %+1 __".split(),
]


def generate_edge_case_titles() -> set[str]:
    rng = random.Random(1)
    short_titles = {
        "".join(fragments) for fragments in itertools.product(TITLE_FRAGMENTS, repeat=2)
    }
    return short_titles | {
        "".join(rng.choices(TITLE_FRAGMENTS, k=rng.randrange(12))) for _ in range(8_000)
    }


def reference_clean_title(raw: str) -> str:
    def halve_space_runs(text: str) -> str:
        return re.sub(" +", lambda match: match[0][::2], text)

    decoded = halve_space_runs(unquote_plus(raw, encoding="latin-1").replace("_", " "))
    return (
        halve_space_runs(
            "".join(c if c.isascii() and c.isalnum() else " " for c in decoded)
        )
        .lower()
        .strip()
    )


def decode_title_or_none(raw: str) -> str | None:
    try:
        return unquote_to_bytes(raw.replace("+", " ")).decode()
    except UnicodeDecodeError:
        return None


def test_clean_title_matches_known_examples(spark):
    examples = {
        "Ada_Lantern%27s_first_100_days": "ada lantern s first 100 days",
        "Vorh%C3%BCle": "vorh le",
        "Brama_g%C5%82%c3%b3wna": "brama g  wna",
        "%E3%83%A1_%E3%83%A1": "",
        "a%ZZb+c%2Bd": "a zzb c d",
        "%2541": "41",
        "a%%41": "a a",
        "été_x": "t x",
        "a____b": "a b",
        "a_____b": "a  b",
        "": "",
        None: None,
    }
    assert evaluate_column_function(spark, clean_title, examples) == examples


def test_clean_title_matches_reference(spark):
    titles = generate_edge_case_titles()
    expected = {title: reference_clean_title(title) for title in titles}
    assert evaluate_column_function(spark, clean_title, titles) == expected


def test_decode_title_matches_reference(spark):
    decoded = {
        title: decode_title_or_none(title) for title in generate_edge_case_titles()
    }
    assert evaluate_column_function(spark, is_decodable, decoded) == {
        raw: text is not None for raw, text in decoded.items()
    }
    assert evaluate_column_function(spark, decode_title, decoded) == {
        raw: raw if text is None else text for raw, text in decoded.items()
    }


def test_very_long_titles_are_not_truncated(spark):
    titles = [
        "%E3%83%A1_" * 20_000,
        "%E3%83%A1_" * 20_000 + "End",
        "a%20" * 50_000 + "%",
    ]
    assert evaluate_column_function(spark, clean_title, titles) == {
        t: reference_clean_title(t) for t in titles
    }
    assert evaluate_column_function(spark, decode_title, titles) == {
        t: decode_title_or_none(t) for t in titles
    }
