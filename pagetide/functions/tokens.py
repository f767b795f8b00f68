"""Tokenization, stemming and stop word removal for cleaned titles."""

from collections.abc import Sequence
from importlib import resources

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagetide.functions.stemming import stem_words


def _read_word_list(filename: str) -> tuple[str, ...]:
    lines = (
        resources.files(__package__)
        .joinpath(filename)
        .read_text(encoding="utf-8")
        .splitlines()
    )
    return tuple(
        word for line in lines if not line.startswith("#") for word in line.split()
    )


# Spark's built-in English stop word list is shorter: it lacks "first", for example.
ENGLISH_STOP_WORDS = _read_word_list("stop_words_en.txt")


def tokenize_title(title: Column) -> Column:
    """Split a cleaned title into words of two or more characters, keeping order and duplicates."""
    return F.filter(F.split(title, " "), lambda word: F.length(word) > 1)


def tokenize_and_stem(title: Column) -> Column:
    """Tokenize and stem a cleaned title without removing stop words."""
    return stem_words(tokenize_title(title))


def remove_stop_words(
    tokens: Column, stop_words: Sequence[str] = ENGLISH_STOP_WORDS
) -> Column:
    """Remove stop words from a token array. The stop words are lowercased but not stemmed."""
    return F.filter(
        tokens, lambda token: ~token.isin([word.lower() for word in stop_words])
    )
