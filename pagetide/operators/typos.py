"""Find pages at an edit distance of exactly 1 from a requested title.

Two titles are one edit apart if deleting a character from one gives the other, or if deleting the
character at the same position from both gives the same string. Both sides are therefore exploded
into deletion variants, which serve as the join key. Pages are aggregated per variant first, which
keeps the join small even when thousands of titles differ by a single character.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.operators.sharing import fence, join_lookup
from pagetide.runtime import materialize

_NO_DELETION = 0
_BLOCK_LENGTH = 256
# Two 64-bit hashes form a 128-bit digest, a fixed-size key for strings of any length.
_HASH_SEEDS = (1, 2)


def suggest_titles(unmatched: DataFrame, dump: DataFrame) -> DataFrame:
    """Count the `candidates` one edit from each unmatched title and suggest the newest, if any.

    `unmatched` has one row, with `pageviews`, per `projectcode` and `page_title` that has no page.
    """
    pages = dump.select("projectcode", "page_title", "page_id")
    unmatched = materialize(
        _filter_by_matching_half(unmatched, pages).withColumn(
            "miss", _digest("projectcode", "page_title")
        )
    )
    page_variants = (
        _deletion_variants(_filter_by_matching_half(pages, unmatched))
        .groupBy("remainder", F.col("position").alias("page_position"))
        .agg(
            F.count("*").alias("pages"),
            F.count_if("starts_run").alias("longer_pages"),
            F.max("page_id").alias("page_id"),
        )
    )
    position = F.col("position")
    page_position = F.col("page_position")
    candidate_count = (
        F.when(position == _NO_DELETION, F.col("longer_pages"))
        .when(position == page_position, F.col("pages"))
        .when((page_position == _NO_DELETION) & F.col("starts_run"), F.col("pages"))
    )
    # Hint a sort-merge join: Spark's size estimates ignore the explode, so it might broadcast.
    best_matches = (
        _deletion_variants(unmatched)
        .join(page_variants.hint("merge"), "remainder")
        .filter(candidate_count > 0)
        .groupBy("miss")
        .agg(
            F.sum(candidate_count).alias("candidates"),
            F.max("page_id").alias("page_id"),
        )
        .join(unmatched.withColumnRenamed("page_title", "requested_title"), "miss")
    )
    return join_lookup(best_matches, pages.drop("projectcode"), ["page_id"]).select(
        "projectcode",
        "requested_title",
        "pageviews",
        "candidates",
        "page_id",
        "page_title",
    )


def _digest(*cols: Column | str) -> Column:
    return F.struct(*(F.xxhash64(F.lit(seed), *cols) for seed in _HASH_SEEDS))


def _deletion_variants(titles: DataFrame) -> DataFrame:
    """Explode each block of a title into an unmodified row and one row per deleted `position`.

    `remainder` is a digest of the resulting title. The text around a block is hashed once per
    block, which keeps very long titles cheap. Deleting any character in a run of identical
    characters gives the same string, so `starts_run` flags one of those rows for deduplication.
    """
    title = F.col("page_title")
    block = F.col("block")
    position = F.col("position")
    block_offset = F.col("skipped")
    has_deletion = F.col("deletes")
    # A block with a deletion reads one extra character to align with a shorter title's block.
    width = has_deletion.cast("int") + _BLOCK_LENGTH
    prefix = F.left(title, block_offset)
    suffix = F.substr(title, block_offset + width + 1)
    positions = F.when(~has_deletion, F.array(F.lit(_NO_DELETION))).when(
        block != "",
        F.sequence(F.lit(1), F.least(F.length(block), F.lit(_BLOCK_LENGTH))),
    )
    block_variant = F.concat(F.left(block, position - 1), F.substr(block, position + 1))
    prev_char = F.substr(F.concat("lead_in", block), position, F.lit(1))
    is_run_start = (block_offset + position == 1) | (
        prev_char != F.substr(block, position, F.lit(1))
    )
    block_offsets = F.sequence(F.lit(0), F.length(title), F.lit(_BLOCK_LENGTH))
    return (
        titles.withColumn("skipped", F.explode(block_offsets))
        .withColumn("deletes", F.explode(F.lit([False, True])))
        .withColumn("block", F.substr(title, block_offset + 1, width))
        .withColumn(
            "lead_in", F.substr(title, F.greatest(block_offset, F.lit(1)), F.lit(1))
        )
        .withColumn("surroundings", _digest("projectcode", prefix, suffix))
        .withColumn("position", F.explode(positions))
        .withColumn("remainder", _digest("surroundings", block_variant))
        .withColumn("starts_run", has_deletion & is_run_start)
    )


def _filter_by_matching_half(titles: DataFrame, other_titles: DataFrame) -> DataFrame:
    """Keep titles that share a half with any of `other_titles`; one edit leaves a half intact."""
    title = F.col("page_title")

    def hash_halves(other_length: Column) -> list[Column]:
        prefix_length = F.shiftright(other_length, 1)
        halves = (
            F.left(title, prefix_length),
            F.right(title, other_length - prefix_length),
        )
        return [F.xxhash64("projectcode", other_length, half) for half in halves]

    lookup = other_titles.select(
        F.explode(F.array(*hash_halves(F.length(title)))).alias("half")
    ).distinct()
    blocking_keys = [
        key for delta in (-1, 0, 1) for key in hash_halves(F.length(title) + delta)
    ]
    probes = fence(titles).withColumn("half", F.explode(F.array(*blocking_keys)))
    return join_lookup(probes, lookup, ["half"], "left_semi").drop("half").distinct()
