"""Split batches of texts into words, and hash words and n-grams."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pagetide.llm.arrays import (
    build_binary_array,
    flatten_binary_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    read_integers,
)

_SPACE = ord(" ")
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def _build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    separator_set = set(separators)
    return bytes(
        _SPACE if byte in separator_set else byte for byte in range(256)
    ).lower()


WHITE_SPACE_TRANSLATION = _build_translation_table(b" \t\n\v\f\r")
ASCII_PUNCTUATION_TRANSLATION = _build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts as byte spans. Text i has words `offsets[i]:offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        data, text_offsets = flatten_binary_array(texts)
        normalized = (
            np.insert(data, text_offsets, _SPACE).tobytes().translate(translation_table)
        )
        data = np.frombuffer(normalized, np.uint8)
        in_word = data != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[::2].copy()
        offsets = np.searchsorted(starts, text_offsets + np.arange(len(text_offsets)))
        return cls(data, starts, boundaries[1::2] - starts, offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def strings(self, indices: np.ndarray) -> pa.StringArray:
        sizes = self.sizes[indices]
        data = self.data[concat_ranges(self.starts[indices], sizes)]
        return build_binary_array(data, lengths_to_offsets(sizes), pa.string())

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word by mixing and summing its eight-byte blocks."""
        sums = mix64(read_integers(self.data, self.starts, np.minimum(self.sizes, 8)))
        sums += self.sizes.astype(np.uint64) * _GOLDEN_RATIO
        long_words = np.flatnonzero(self.sizes > 8)
        if len(long_words):
            extra_blocks = (self.sizes[long_words] - 1) // 8
            word_indices = np.repeat(long_words, extra_blocks)
            byte_offsets = 8 * concat_ranges(1, extra_blocks)
            sizes = np.minimum(self.sizes[word_indices] - byte_offsets, 8)
            blocks = read_integers(
                self.data, self.starts[word_indices] + byte_offsets, sizes
            )
            sums[long_words] += np.add.reduceat(
                mix64(blocks ^ mix64(byte_offsets)),
                lengths_to_offsets(extra_blocks)[:-1],
            )
        return mix64(sums)


def hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each n-gram of `width` words, indexed by the position of its first word."""
    count = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:count].copy()
    for offset in range(1, width):
        hashes *= _GOLDEN_RATIO
        hashes ^= hashes >> 29
        hashes += word_hashes[offset : offset + count]
    return hashes


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct hashes of `width`-word shingles, split on whitespace.

    A text with fewer than `width` words forms a single shingle. A text with no words has none.
    """
    words = Words.split(texts, WHITE_SPACE_TRANSLATION)
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], width - 1), 0)
    hashes = hash_ngrams(padded, width)
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(texts))
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    return [
        _deduplicate_sorted(hashes[start : start + count])
        for start, count in zip(starts, counts)
    ]


def _deduplicate_sorted(hashes: np.ndarray) -> np.ndarray:
    hashes.sort()
    is_duplicate = hashes[1:] == hashes[:-1]
    return (
        np.delete(hashes, is_duplicate.nonzero()[0]) if is_duplicate.any() else hashes
    )
