"""Detect benchmark contamination in documents using a prefix-filtered set similarity join.

Each window of a benchmark item is represented as a set of positional three-word shingles. Sorted by
ascending corpus frequency, the first few shingles form the window's prefix: a passage that contains
none of them cannot reach the overlap threshold. Only prefix shingles are joined with the document
shingles. Each match determines the window's alignment, which allows filtering on document length
and shingle position. The aligned passage is then verified word by word against the window.

Both sides of the join can be arbitrarily large. A size-bounded Bloom filter drops almost all
non-matching shingles before the shuffles.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.llm.arrays import build_list_array, lengths_to_offsets, concat_ranges
from pagetide.llm.documents import select_id_and_text, sanitize_text, exclude_documents
from pagetide.llm.spans import EMPTY_SPANS, merge_spans
from pagetide.llm.words import ASCII_PUNCTUATION_TRANSLATION, Words, hash_ngrams
from pagetide.llm.workers import map_batches
from pagetide.operators.sharing import fence, join_lookup
from pagetide.runtime import materialize, staging_area

WINDOW_WORDS = 10
_SHINGLE_WORDS = 3
_BLOOM_BIT_SHIFTS = (40, 46, 52, 58)
_BLOOM_CELL_RANGE = range(1 << 16, 1 << 22)
_WINDOWS_SCHEMA = "item_id string, window string, width int, shingles array<bigint>"
_PROBES_SCHEMA = (
    "doc_id bigint, n_words bigint, "
    "probes array<struct<shingle: bigint, position: bigint, lead: bigint, around: string>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    percent: int = 100,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, matched word `spans` and sorted `item_ids` for each row.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is `window_words` consecutive words of a benchmark item (`item_id`, `text`), or the whole item
    if it is shorter. A passage matches a window if at least `percent` percent of the window's
    shingles appear at the same positions; at 100, the words must be identical.

    Null texts and texts without words never match. Duplicate items count once. Items with a null
    ID still match but are omitted from `item_ids`. Duplicate documents get identical results, and
    documents with a null ID have no matches. Texts are not truncated and other columns are ignored.
    Empty `docs` produces an empty result, and an empty `benchmark` produces no matches.
    """
    if window_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "need windows of at least one word, and a percentage from 1 to 100"
        )
    texts = select_id_and_text(docs)
    items = benchmark.select(F.col("item_id").cast("string"), sanitize_text())
    with staging_area(docs.sparkSession) as save:
        windows = save(
            map_batches(
                items, partial(_extract_item_windows, window_words), _WINDOWS_SCHEMA
            )
        )
        prefixes = save(_select_prefix_shingles(windows, texts, percent))
        extract_probes = partial(
            _extract_probes, _ShingleBloomFilter.broadcast(prefixes), window_words
        )
        doc_probes = save(map_batches(texts, extract_probes, _PROBES_SCHEMA))
        matches = save(_find_verified_matches(doc_probes, prefixes, percent))
        matched_items = (
            matches.select("doc_id", "window").distinct().join(windows, "window")
        )
        item_ids_by_doc = matched_items.groupBy("doc_id").agg(
            F.collect_set("item_id").alias("item_ids")
        )
        contaminated = merge_spans(matches, "doc_id").join(item_ids_by_doc, "doc_id")
        result = doc_probes.join(contaminated, "doc_id", "left").select(
            "doc_id",
            "n_words",
            F.coalesce("n_covered", F.lit(0)).alias("n_hit"),
            F.coalesce("spans", F.expr(EMPTY_SPANS)).alias("spans"),
            F.coalesce(F.sort_array("item_ids"), F.array()).alias("item_ids"),
        )
        return materialize(result, "contamination")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the documents in which `find_contamination` finds a match."""
    return exclude_documents(
        docs, find_contamination(docs, benchmark).filter(F.col("n_hit") > 0)
    )


@dataclass(frozen=True)
class _ShingleBloomFilter:
    """A blocked Bloom filter (four bits per shingle in one cell) and the shingle widths to probe."""

    cells: np.ndarray
    widths: list[int]

    @classmethod
    def broadcast(cls, shingles: DataFrame) -> Broadcast:
        count, widths = shingles.agg(F.count("*"), F.collect_set("width")).first()
        n_cells = (
            1
            << max(_BLOOM_CELL_RANGE[0], min(count, _BLOOM_CELL_RANGE[-1])).bit_length()
        )
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shingle >> {shift} & 63))"
            for shift in _BLOOM_BIT_SHIFTS
        )
        cell_index = F.col("shingle").bitwiseAND(n_cells - 1)
        cell_masks = (
            shingles.groupBy(cell_index).agg(F.bit_or(F.expr(mask_sql))).toArrow()
        )
        cells = np.zeros(n_cells, np.int64)
        cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
        return shingles.sparkSession.sparkContext.broadcast(cls(cells, widths))

    def sift(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and hashes of shingles that pass the filter, sorted by position."""
        word_hashes = words.hashes()
        candidates = [np.empty((2, 0), np.int64)]
        for width in self.widths:
            hashes = hash_ngrams(word_hashes, width).view(np.int64)
            cells = self.cells.take(hashes & len(self.cells) - 1)
            positions = np.flatnonzero(cells != 0)
            for shift in _BLOOM_BIT_SHIFTS:
                positions = positions[
                    cells[positions] >> (hashes[positions] >> shift & 63) & 1 == 1
                ]
            text_ends = words.offsets[
                np.searchsorted(words.offsets, positions, side="right")
            ]
            positions = positions[positions + width <= text_ends]
            candidates.append(np.stack([positions, hashes[positions]]))
        positions, hashes = np.concatenate(candidates, axis=1)
        order = np.argsort(positions, kind="stable")
        return positions[order], hashes[order]


def _extract_item_windows(window_words: int, ids: pa.Array, texts: pa.Array) -> tuple:
    words = Words.split(texts, ASCII_PUNCTUATION_TRANSLATION)
    n_windows = np.maximum(words.counts - window_words + 1, np.minimum(words.counts, 1))
    item_indices = np.repeat(np.arange(len(ids)), n_windows)
    starts = concat_ranges(words.offsets[:-1], n_windows)
    lengths = np.minimum(words.counts, window_words)[item_indices]
    window_tokens = build_list_array(
        words.strings(concat_ranges(starts, lengths)), lengths_to_offsets(lengths)
    )
    widths = np.minimum(lengths, _SHINGLE_WORDS)
    n_shingles = lengths - widths + 1
    positions = concat_ranges(starts, n_shingles)
    word_hashes = words.hashes()
    shingles = np.zeros(len(positions), np.uint64)
    for width in np.unique(widths):
        has_width = np.repeat(widths == width, n_shingles)
        shingles[has_width] = hash_ngrams(word_hashes, width)[positions[has_width]]
    shingle_sets = build_list_array(
        shingles.view(np.int64), lengths_to_offsets(n_shingles)
    )
    return (
        ids.take(item_indices),
        pc.binary_join(window_tokens, " "),
        widths,
        shingle_sets,
    )


def _select_prefix_shingles(
    windows: DataFrame, texts: DataFrame, percent: int
) -> DataFrame:
    """Select each distinct window's k + 1 rarest shingles, where k mismatches are allowed."""
    distinct_windows = (
        windows.drop("item_id").distinct().withColumn("size", F.size("shingles"))
    )
    exploded_shingles = F.posexplode("shingles").alias("place", "shingle")
    window_shingles = distinct_windows.select(
        "window", "width", "size", exploded_shingles
    )
    count_shingles = partial(
        _count_shingles, _ShingleBloomFilter.broadcast(window_shingles)
    )
    batch_counts = map_batches(
        texts.select("text"), count_shingles, "shingle bigint, uses bigint"
    )
    frequencies = batch_counts.groupBy("shingle").agg(F.sum("uses").alias("uses"))
    by_frequency = Window.partitionBy("window").orderBy("uses", "shingle", "place")
    ranked = join_lookup(window_shingles, frequencies, ["shingle"], "left")
    ranked = ranked.withColumn("rarer", F.row_number().over(by_frequency) - 1)
    is_in_prefix = 100 * F.col("rarer") <= (100 - percent) * F.col("size")
    return ranked.filter(is_in_prefix & F.isnotnull("uses")).drop("uses", "rarer")


def _count_shingles(listed: Broadcast, texts: pa.Array) -> tuple:
    _, hashes = listed.value.sift(Words.split(texts, ASCII_PUNCTUATION_TRANSLATION))
    return np.unique(hashes, return_counts=True)


def _extract_probes(
    listed: Broadcast, window_words: int, ids: pa.Array, texts: pa.Array
) -> tuple:
    """Extract each candidate prefix shingle, its context (`around`) and offset in it (`lead`)."""
    words = Words.split(texts, ASCII_PUNCTUATION_TRANSLATION)
    positions, hashes = listed.value.sift(words)
    text_indices = np.searchsorted(words.offsets, positions, side="right") - 1
    starts = np.maximum(positions - window_words + 1, words.offsets[text_indices])
    lengths = (
        np.minimum(positions + window_words, words.offsets[text_indices + 1]) - starts
    )
    contexts = build_list_array(
        words.strings(concat_ranges(starts, lengths)), lengths_to_offsets(lengths)
    )
    probes = pa.StructArray.from_arrays(
        [
            hashes,
            positions - words.offsets[text_indices],
            positions - starts,
            pc.binary_join(contexts, " "),
        ],
        ["shingle", "position", "lead", "around"],
    )
    return (
        ids,
        words.counts,
        build_list_array(probes, np.searchsorted(positions, words.offsets)),
    )


def _find_verified_matches(
    doc_probes: DataFrame, prefixes: DataFrame, percent: int
) -> DataFrame:
    """Return the `doc_id`, `window`, `start` and `stop` of every verified match."""
    probes = doc_probes.dropna(subset="doc_id").select(
        "doc_id", "n_words", F.inline("probes")
    )
    length = F.col("size") + F.col("width") - 1
    shingle_offset = F.col("place")
    start = F.col("position") - shingle_offset
    is_in_bounds = (start >= 0) & (start + length <= F.col("n_words"))
    passage = F.slice(
        F.split("around", " "), F.col("lead") - shingle_offset + 1, length
    )
    word_matches = F.zip_with(
        passage, F.split("window", " "), lambda actual, expected: actual == expected
    )
    candidates = (
        probes.join(prefixes, "shingle")
        .filter(is_in_bounds)
        .select(
            *("doc_id", "window", "size", "width"),
            start.alias("start"),
            (start + length).alias("stop"),
            word_matches.alias("same"),
        )
    )

    def shingle_matches_at(position: Column) -> Column:
        return F.array_min(F.slice("same", position, "width"))

    overlap = F.size(F.filter(F.sequence(F.lit(1), "size"), shingle_matches_at))
    verified = fence(candidates).filter(100 * overlap >= percent * F.col("size"))
    return verified.select("doc_id", "window", "start", "stop")
