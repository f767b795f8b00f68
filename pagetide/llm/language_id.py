"""Language identification using hyperdimensional profiles of letter trigrams.

Each letter has a fixed random bipolar vector. A trigram is encoded by binding its letters: each
vector is rotated by its distance from the end, and the three are multiplied elementwise. A text's
profile is the sum (bundle) of its trigram vectors, and a language's prototype is the profile of all
its training texts. The predicted language is the one whose prototype has the highest cosine
similarity to the text's profile (Joshi, Halseth and Kanerva, 2016).
"""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.llm.arrays import (
    flatten_binary_array,
    build_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from pagetide.llm.documents import sanitize_text
from pagetide.llm.workers import make_arrow_udf, map_batches

UNDETERMINED = "und"
DIMENSIONS = 2048
MAX_LANGUAGES = 2_000
_SPACE = ord(" ")
_LETTER_BITS = 21
# Profiles are the product of a count matrix and trigram vectors, blocked to fit in the CPU cache.
_PROFILES_PER_BLOCK, _TRIGRAMS_PER_BLOCK = 32, 128


@dataclass(frozen=True)
class LanguageProfiles:
    """A fitted language classifier with sorted `languages` and one `prototypes` row for each."""

    spark: SparkSession
    languages: list[str]
    prototypes: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, dimensions: int = DIMENSIONS) -> "LanguageProfiles":
        """Fit on the full `text` of every row with a non-null `lang`, including duplicate rows.

        The sums are integers, so the prototypes do not depend on how the rows are partitioned.
        """
        if dimensions % 64 or dimensions < 192:
            raise ValueError(
                "the dimensions must be a multiple of 64, and at least 192"
            )
        labelled = docs.dropna(subset="lang").select("lang", sanitize_text())
        schema = "lang string, profile array<bigint>"
        batch_profiles = map_batches(
            labelled, partial(_build_language_profiles, dimensions), schema
        )
        sums = (
            batch_profiles.select("lang", F.posexplode("profile"))
            .groupBy("lang", "pos")
            .sum("col")
        )
        sums = (
            sums.orderBy("lang", "pos").limit(MAX_LANGUAGES * dimensions + 1).toArrow()
        )
        if len(sums) > MAX_LANGUAGES * dimensions:
            raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
        prototypes = sums[2].to_numpy().reshape(-1, dimensions)
        return cls(docs.sparkSession, sums["lang"].unique().to_pylist(), prototypes)

    def predict(self, text: Column | str) -> Column:
        """Return a struct of `lang_pred` and `score`, its cosine similarity clipped to [0, 1].

        Ties resolve to the first language in sort order. The result is `und` with a score of 0 if
        the text is null or has no letters, or if the model is empty. Texts are not truncated and no
        other column is read. Duplicate rows get identical results, and empty input produces no rows.
        """
        model = self.spark.sparkContext.broadcast(
            (self.languages, _normalize_rows(self.prototypes))
        )
        schema = "lang_pred string, score double"
        predict_udf = make_arrow_udf(
            self.spark,
            lambda texts: _predict_nearest_language(*model.value, texts),
            schema,
        )
        return predict_udf(sanitize_text(text))


def _build_language_profiles(
    dimensions: int, languages: pa.Array, texts: pa.Array
) -> tuple:
    encoded = languages.dictionary_encode()
    language_ids = encoded.indices.to_numpy()
    trigrams, offsets = _extract_trigrams(texts.take(np.argsort(language_ids)))
    profiles = _sum_trigram_vectors(
        trigrams,
        offsets[lengths_to_offsets(np.bincount(language_ids))],
        dimensions,
        np.float64,
    )
    profile_offsets = np.arange(len(profiles) + 1) * dimensions
    return encoded.dictionary, build_list_array(
        profiles.astype(np.int64).ravel(), profile_offsets
    )


def _predict_nearest_language(
    languages: list[str], prototypes: np.ndarray, texts: pa.Array
) -> pa.StructArray:
    language_ids = np.full(len(texts), len(languages))
    scores = np.zeros(len(texts))
    if languages:
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        profiles = _sum_trigram_vectors(
            *_extract_trigrams(texts), prototypes.shape[1], np.float32
        )[has_letters]
        similarities = (_normalize_rows(profiles) @ prototypes.T).round(12)
        language_ids[has_letters], scores[has_letters] = similarities.argmax(
            axis=1
        ), similarities.max(axis=1).clip(0, 1)
    predictions = pa.array([*languages, UNDETERMINED]).take(language_ids)
    return pa.StructArray.from_arrays(
        [predictions, pa.array(scores)], ["lang_pred", "score"]
    )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1)


@cache
def _build_letter_table() -> np.ndarray:
    """Build a code point lookup that lowercases letters and marks and maps the rest to a space."""
    letters = np.full(sys.maxunicode + 1, _SPACE, np.int32)
    for code_point in range(0x40000):
        if unicodedata.category(chr(code_point))[0] in "LM":
            letters[code_point] = ord(chr(code_point).lower()[0])
    return letters


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return integer-packed trigrams and per-text offsets.

    Texts are normalized to a single space before, between and after their words.
    """
    data, offsets = flatten_binary_array(texts)
    code_points = (
        np.insert(data, offsets, _SPACE).tobytes().decode().encode("utf-32-le")
    )
    letters = _build_letter_table().take(np.frombuffer(code_points, "<u4"))
    keep_mask = letters != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[0] = True
    keep_indices = np.flatnonzero(keep_mask)
    letters = letters.take(keep_indices).astype(np.int64)
    separator_positions = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
    trigrams = (letters[:-2] << _LETTER_BITS | letters[1:-1]) << _LETTER_BITS | letters[
        2:
    ]
    # Drop the last trigram that starts in each text, since it crosses into the next text.
    text_starts = np.searchsorted(keep_indices, separator_positions, side="right") - 1
    boundary_indices = (
        text_starts[(text_starts > 0) & (text_starts <= len(trigrams))] - 1
    )
    return np.delete(trigrams, boundary_indices), lengths_to_offsets(
        np.maximum(np.diff(text_starts) - 1, 0)
    )


def _encode_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode each trigram as a bit-packed vector. A set bit means -1, so multiplication is XOR."""
    word_seeds = np.arange(1, dimensions // 64 + 1) << _LETTER_BITS
    vectors = np.zeros((len(trigrams), len(word_seeds)), "<u8")
    for distance in range(3):
        code_points = trigrams >> distance * _LETTER_BITS & (1 << _LETTER_BITS) - 1
        letters, inverse = np.unique(code_points, return_inverse=True)
        vectors ^= np.roll(mix64(letters[:, None] | word_seeds), distance, axis=1)[
            inverse
        ]
    return vectors.view(np.uint8)


def _sum_trigram_vectors(
    trigrams: np.ndarray, offsets: np.ndarray, dimensions: int, dtype: type
) -> np.ndarray:
    """Sum the trigram vectors of each row."""
    bit_counts = np.zeros((len(offsets) - 1, dimensions), dtype)
    for first_row in range(0, len(bit_counts), _PROFILES_PER_BLOCK):
        block_offsets = offsets[first_row : first_row + _PROFILES_PER_BLOCK + 1]
        n_rows = len(block_offsets) - 1
        encoded = pa.array(
            trigrams[block_offsets[0] : block_offsets[-1]]
        ).dictionary_encode()
        vectors = _encode_trigrams(encoded.dictionary.to_numpy(), dimensions)
        flat_indices = encoded.indices.to_numpy() * n_rows + offsets_to_row_indices(
            block_offsets
        )
        counts = (
            np.bincount(flat_indices, minlength=len(vectors) * n_rows)
            .reshape(-1, n_rows)
            .astype(dtype)
        )
        for start in range(0, len(vectors), _TRIGRAMS_PER_BLOCK):
            block = slice(start, start + _TRIGRAMS_PER_BLOCK)
            bits = np.unpackbits(vectors[block], axis=1).astype(dtype)
            bit_counts[first_row : first_row + n_rows] += counts[block].T @ bits
    return np.diff(offsets)[:, None] - 2 * bit_counts
