"""Helpers that generate synthetic documents for the corpus operator tests."""

import os
import random
from collections.abc import Iterable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pagetide.llm.pieces import DEFAULT_TOKENIZER
from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    *(
        "id",
        "row",
        "key",
        "size",
        "start",
        "stop",
        "lines",
        "spans",
        "ids",
        "score",
        "toxic",
    ),
    *(
        "shard",
        "slot",
        "digest",
        "payload",
        "window",
        "component",
        "text_hash",
        "n_hit",
        "a.b",
    ),
)
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za".split()


def random_text(seed: int, words: int, syllables: list[str] = _SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced by new ones."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    extra_columns = (name for name in CLASHING_COLUMNS if name not in rows.columns)
    return rows.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in extra_columns)
    )


def documents(spark: SparkSession, values: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of ids and texts, with extra columns to expose name collisions."""
    return with_clashing_columns(make_df(spark, values, DOCUMENTS_SCHEMA))


@cache
def library() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )


def library_ids(text: str | None) -> list[int]:
    return library().encode(text or "", add_special_tokens=False).ids
