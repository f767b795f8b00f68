"""Corpus-wide line deduplication using sliding windows.

A window is three consecutive non-blank lines. Blank lines between them are ignored when matching
but removed with the window. Among identical windows, the first by `doc_id` and position is the
original, and every line covered by a later occurrence is removed. Only hashes are shuffled, and
everything runs as native column expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm.spans import EMPTY_SPANS, merge_spans
from pagetide.operators.sharing import broadcast_if_small, fence, join_lookup
from pagetide.runtime import materialize, staging_area

WINDOW_LINES = 3
_DOCUMENT_KEY = ["doc_id", "text_hash"]
_WINDOW_KEY = ["hash_a", "hash_b"]


def dedup_lines(docs: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """Return `doc_id`, deduplicated `text`, `n_lines`, `n_removed` and `removed` spans per row.

    Lines are split on line feeds, compared exactly and indexed from 0. Null text stays null and
    has zero lines. Text with too few lines for a window is unchanged. Rows with a null ID are
    excluded from matching and left unchanged. Identical rows do not count as duplicates of each
    other. Long texts are scanned in full, other columns are ignored, and empty input returns an
    empty result.
    """
    return _remove_duplicate_spans(docs, window_lines).select(
        "doc_id",
        "text",
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce("n_covered", F.lit(0)).alias("n_removed"),
        F.coalesce("spans", F.expr(EMPTY_SPANS)).alias("removed"),
    )


def drop_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES, length_column: str = "n_chars"
) -> DataFrame:
    """Deduplicate `text` as in `dedup_lines` and drop documents that become blank as a result.

    If `length_column` exists, it is recomputed for modified documents. All other columns pass
    through unchanged, regardless of their names.
    """
    has_duplicates = F.isnotnull("spans")
    text = F.col("text")
    updated_row = F.col("row").withField("text", text)
    if length_column in docs.columns:
        length = F.length(text).cast(docs.schema[length_column].dataType)
        updated_row = updated_row.withField(length_column, length)
    deduped = _remove_duplicate_spans(docs, window_lines).filter(
        ~has_duplicates | _is_non_blank(text)
    )
    return deduped.withColumn(
        "row", F.when(has_duplicates, updated_row).otherwise(F.col("row"))
    ).select("row.*")


def _is_non_blank(text: Column) -> Column:
    return text.rlike(r"\S")


def _remove_duplicate_spans(docs: DataFrame, window_lines: int) -> DataFrame:
    rows = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    lines = F.split("row.text", "\n")
    with staging_area(docs.sparkSession) as save:
        doc_lines = rows.filter(F.isnotnull("doc_id")).select(
            *_DOCUMENT_KEY, lines.alias("lines")
        )
        duplicate_windows = _find_duplicate_windows(
            save(_hash_windows(fence(doc_lines), window_lines))
        )
        duplicate_spans = materialize(
            merge_spans(duplicate_windows, *_DOCUMENT_KEY), "repeated-lines"
        )
    duplicate_spans = broadcast_if_small(
        duplicate_spans, duplicate_spans.select(F.explode("spans")).count()
    )
    joined = fence(
        rows.join(duplicate_spans, _DOCUMENT_KEY, "left").withColumn("lines", lines)
    )
    remaining_text = _text_outside_spans(F.col("lines"), F.col("spans"))
    return joined.withColumn("text", F.coalesce(remaining_text, "row.text"))


def _hash_windows(rows: DataFrame, window_lines: int) -> DataFrame:
    """Return one row per window with its 128-bit hash and line span."""

    def hash_line(line: Column, line_number: Column) -> Column:
        hashes = (F.xxhash64(F.lit(name), line).alias(name) for name in _WINDOW_KEY)
        return F.when(
            _is_non_blank(line), F.struct(line_number.alias("number"), *hashes)
        )

    def build_window(_: Column, start_index: Column) -> Column:
        lines = [
            F.get("filled", start_index + offset) for offset in range(window_lines)
        ]
        return F.struct(
            *(
                F.xxhash64(*(line[name] for line in lines)).alias(name)
                for name in _WINDOW_KEY
            ),
            lines[0]["number"].alias("start"),
            (lines[-1]["number"] + 1).alias("stop"),
        )

    non_blank_lines = F.array_compact(F.transform("lines", hash_line)).alias("filled")
    line_hashes = fence(rows.select(*_DOCUMENT_KEY, non_blank_lines))
    return line_hashes.select(
        *_DOCUMENT_KEY, F.inline(F.transform("filled", build_window))
    ).dropna(subset="stop")


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    position = F.struct("doc_id", "start")
    repeated = (
        windows.groupBy(*_WINDOW_KEY)
        .agg(F.min(position).alias("original"), F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )
    return join_lookup(windows, repeated, _WINDOW_KEY).filter(
        position > F.col("original")
    )


def _text_outside_spans(lines: Column, spans: Column) -> Column:
    """Rebuild the text from the lines not covered by `spans`, which must be sorted."""
    starts = F.array_prepend(spans["stop"], 0)
    stops = F.concat(spans["start"], F.array(F.size(lines)))
    gaps = F.zip_with(
        starts, stops, lambda start, stop: F.slice(lines, start + 1, stop - start)
    )
    return F.array_join(F.flatten(gaps), "\n")
