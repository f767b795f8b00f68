"""Exact Jaccard similarity self-join on word shingles, using count-vector R-trees.

Each document is represented as its set of five-word shingles, split on whitespace with A-Z
lowercased. A shorter text has one shingle; a text without words has none and never matches.
Shingles are compared by 64-bit hash. Two documents are linked if their similarity meets a
percentage threshold.

`neighbourhoods` determines which sets must be compared. These are split into pages of bounded size,
and each task joins a tile (one page with itself or with another) using an R-tree (`count_tree`).
Comparisons within a group are skipped only if it exceeds one page and their outcome is proven.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm.arrays import flatten_list_array, split_rows
from pagetide.llm.centres import find_central_sets
from pagetide.llm.components import find_connected_components, find_component_roots
from pagetide.llm.count_tree import find_similar_pairs
from pagetide.llm.documents import exclude_documents
from pagetide.llm.neighbourhoods import FINGERPRINT_COLUMNS, Neighbourhoods
from pagetide.operators.sharing import join_lookup
from pagetide.runtime import Save, materialize, staging_area

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
SETS_PER_PAGE = 1_024
# Page capacity is budgeted at this many shingles per set, so larger sets mean fewer sets per page.
_SHINGLES_PER_SET = 512
_SUMMARY_SCHEMA = "doc_id bigint, other_id bigint, n_links bigint"
_PAIRS_SCHEMA = "doc_id bigint, other_id bigint, n_common bigint, n_either bigint"


def jaccard_join(
    docs: DataFrame,
    percent: int = SIMILARITY_PERCENT,
    width: int = SHINGLE_WORDS,
    page_sets: int = SETS_PER_PAGE,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `leader_id` and `n_links` for each row.

    `component_id` is the smallest ID in the connected component, `leader_id` is the smallest ID
    with the same shingle set, and `n_links` counts links to other rows. A document without links or
    words uses its own ID for both IDs. Repeated rows get identical results and link to each other.
    A row with a null ID is excluded from matching and gets null for both. Null text is treated as
    empty, texts are not truncated, other columns are ignored, and empty input produces no rows.

    Links among exact duplicates, and within large groups of close variants of one text (see
    `centres`), are counted without enumerating pairs. All other links are verified.
    """
    with staging_area(docs.sparkSession) as save:
        neighbourhoods = Neighbourhoods.find(docs, width, percent, save)
        duplicate_counts = (
            neighbourhoods.members.dropna(subset="doc_id")
            .groupBy(*FINGERPRINT_COLUMNS)
            .count()
        )
        leaders = save(
            neighbourhoods.leaders.join(duplicate_counts, FINGERPRINT_COLUMNS)
        )
        weights = leaders.select("doc_id", "count")
        cliques = _find_large_cliques(neighbourhoods, percent, page_sets, save)
        tiles = _assign_candidate_tiles(
            neighbourhoods.places.join(cliques, "doc_id", "left"),
            percent,
            page_sets,
            save,
        )
        links = _join_tiles(
            tiles.join(weights, "doc_id"),
            neighbourhoods.sets,
            percent,
            _summarise_links,
            _SUMMARY_SCHEMA,
        )
        links = save(
            links.unionByName(_summarise_cliques(cliques.join(weights, "doc_id")))
        )
        components = find_connected_components(links.drop("n_links"), save)
        link_counts = links.groupBy("doc_id").agg(F.sum("n_links").alias("others"))
        n_links = F.col("count") - 1 + F.zeroifnull("others")
        leaders_with_counts = leaders.join(link_counts, "doc_id", "left").withColumn(
            "n_links", n_links
        )
        doc_link_count = F.zeroifnull(
            F.when(F.isnotnull("doc_id"), F.col("n_links"))
        ).alias("n_links")
        return _expand_to_documents(
            neighbourhoods.members, leaders_with_counts, components, doc_link_count
        )


def near_duplicate_groups(
    docs: DataFrame,
    percent: int = SIMILARITY_PERCENT,
    width: int = SHINGLE_WORDS,
    page_sets: int = SETS_PER_PAGE,
) -> DataFrame:
    """Return the `jaccard_join` result without `n_links`, avoiding quadratic time on large groups.

    Each page of a large near-duplicate group is self-joined first, which connects most of the
    group. Pages are then joined only with sets they are not yet connected to.
    """
    with staging_area(docs.sparkSession) as save:
        neighbourhoods = Neighbourhoods.find(docs, width, percent, save)

        def find_component_links(tiles: DataFrame) -> DataFrame:
            tiles = tiles.withColumn("count", F.lit(1))
            return _join_tiles(
                tiles, neighbourhoods.sets, percent, _summarise_links, _SUMMARY_SCHEMA
            ).drop("n_links")

        assignments = save(
            _with_page_count(neighbourhoods.places, page_sets, "neighbourhood")
        )
        components = find_connected_components(
            find_component_links(_assign_overlapping_tiles(assignments)), save
        )
        oversized = assignments.filter(F.col("pages") > 1).drop("pages")
        if not oversized.isEmpty():
            oversized = oversized.join(components, "doc_id", "left")
            links = find_component_links(
                _assign_candidate_tiles(oversized, percent, page_sets, save)
            )
            components = find_connected_components(components.union(links), save)
        return _expand_to_documents(
            neighbourhoods.members, neighbourhoods.leaders, components
        )


def similar_pairs(
    docs: DataFrame,
    percent: int = SIMILARITY_PERCENT,
    width: int = SHINGLE_WORDS,
    page_sets: int = SETS_PER_PAGE,
) -> DataFrame:
    """Return every similar pair of distinct shingle sets, with `doc_id` < `other_id`.

    `n_common` and `n_either` are the intersection and union sizes. Each set is identified by its
    leader's ID, so exact duplicates are not expanded into pairs.
    """
    with staging_area(docs.sparkSession) as save:
        neighbourhoods = Neighbourhoods.find(docs, width, percent, save)
        singletons = neighbourhoods.places.withColumn("component", F.col("doc_id"))
        tiles = _assign_candidate_tiles(
            singletons, percent, page_sets, save
        ).withColumn("count", F.lit(1))
        return materialize(
            _join_tiles(tiles, neighbourhoods.sets, percent, _pairs, _PAIRS_SCHEMA),
            "similar-pairs",
        )


def drop_near_duplicates(
    docs: DataFrame, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Keep the rows with the smallest ID in each connected component, and rows with a null ID."""
    groups = near_duplicate_groups(docs, percent)
    return exclude_documents(
        docs, groups.filter(F.col("doc_id") != F.col("component_id"))
    )


def _expand_to_documents(
    members: DataFrame,
    leaders: DataFrame,
    components: DataFrame,
    *extra_columns: Column,
) -> DataFrame:
    leader_lookup = leaders.drop("n_shingles").join(components, "doc_id", "left")
    leader_lookup = leader_lookup.withColumnRenamed("doc_id", "leader")
    has_id = F.isnotnull("doc_id")
    result = join_lookup(members, leader_lookup, FINGERPRINT_COLUMNS, "left").select(
        "doc_id",
        "n_shingles",
        F.when(has_id, F.coalesce("component", "leader", "doc_id")).alias(
            "component_id"
        ),
        F.when(has_id, F.coalesce("leader", "doc_id")).alias("leader_id"),
        *extra_columns,
    )
    return materialize(result, "near-duplicates")


def _find_large_cliques(
    neighbourhoods: Neighbourhoods, percent: int, page_sets: int, save: Save
) -> DataFrame:
    """Return `doc_id` and `component` for members of proven cliques that exceed one page."""

    def select_oversized(assignments: DataFrame) -> DataFrame:
        paged = _with_page_count(assignments, page_sets, "neighbourhood")
        return paged.filter(F.col("pages") > 1).drop("pages")

    central_sets = select_oversized(
        save(
            find_central_sets(
                save(select_oversized(neighbourhoods.places)),
                neighbourhoods.sets,
                percent,
            )
        )
    )
    component_ids = central_sets.groupBy("neighbourhood").agg(
        F.min("doc_id").alias("component")
    )
    return save(
        join_lookup(central_sets, component_ids, ["neighbourhood"]).select(
            "doc_id", "component"
        )
    )


def _summarise_cliques(cliques: DataFrame) -> DataFrame:
    """Compute the `_summarise_links` output for each clique without enumerating its pairs."""
    totals = cliques.groupBy("component").agg(F.sum("count").alias("total"))
    return join_lookup(cliques, totals, ["component"]).select(
        "doc_id",
        F.col("component").alias("other_id"),
        (F.col("total") - F.col("count")).alias("n_links"),
    )


def _with_page_count(assignments: DataFrame, page_sets: int, key: str) -> DataFrame:
    """Add a `pages` column with the number of pages needed for the sets sharing each key."""
    required_capacity = F.sum(F.greatest("size", F.lit(_SHINGLES_PER_SET)))
    n_pages = F.ceil(required_capacity / (page_sets * _SHINGLES_PER_SET)).alias("pages")
    return join_lookup(assignments, assignments.groupBy(key).agg(n_pages), [key])


def _page(salt: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id", salt), "pages")


def _assign_overlapping_tiles(assignments: DataFrame) -> DataFrame:
    """Assign one tile per page. Multi-page neighbourhoods use two salts so their pages overlap."""
    salt = F.explode(F.sequence(F.lit(1), F.least("pages", F.lit(2)))).alias("deal")
    tile = F.xxhash64("neighbourhood", "deal", _page(F.col("deal"))).alias("tile")
    return assignments.select("*", salt).select(
        tile, "doc_id", F.col("doc_id").alias("team")
    )


def _assign_candidate_tiles(
    assignments: DataFrame, percent: int, page_sets: int, save: Save
) -> DataFrame:
    """Assign sets to tiles so that each candidate pair in a neighbourhood is compared once.

    Pairs are pruned if their sizes differ too much or they share a large `component`. To allow
    this, pages are grouped into cells, each holding one size band and either a single large
    component or only small ones.
    """
    assignments = assignments.withColumn("component", F.coalesce("component", "doc_id"))
    large_component = F.when(F.col("pages") > 1, F.col("component"))
    size_band = F.floor(F.log("size") / math.log(max(100 / percent, 1.1)))
    with_cells = _with_page_count(assignments, page_sets, "component").select(
        *("doc_id", "size", "neighbourhood", "component"),
        large_component.alias("large"),
        F.xxhash64("neighbourhood", size_band, large_component).alias("cell"),
    )
    paged = save(
        _with_page_count(save(with_cells), page_sets, "cell").withColumn(
            "page", _page(F.lit(0))
        )
    )
    members = paged.join(_build_page_pairs(paged, percent), ["cell", "page"])
    group_id = F.when(F.col("alone"), F.col("component")).otherwise(
        F.xxhash64("cell", "page")
    )
    return members.select("tile", "doc_id", group_id.alias("team"))


def _build_page_pairs(paged: DataFrame, percent: int) -> DataFrame:
    """Return the pages of each `tile`: two rows for a pair, or one (`alone`) for a self-join."""
    cells = paged.groupBy("neighbourhood", "cell", "large", "pages").agg(
        F.min("size").alias("smallest"), F.max("size").alias("largest")
    )
    is_candidate_pair = (
        (F.col("a.cell") <= F.col("b.cell"))
        & F.coalesce(F.col("a.large") != F.col("b.large"), F.lit(True))
        & (100 * F.col("a.largest") >= percent * F.col("b.smallest"))
        & (100 * F.col("b.largest") >= percent * F.col("a.smallest"))
    )
    pairs = (
        cells.alias("a")
        .join(cells.alias("b"), "neighbourhood")
        .filter(is_candidate_pair)
    )
    page_keys = []
    for side in "ab":
        page = F.explode(F.sequence(F.lit(0), F.col(f"{side}.pages") - 1))
        pairs = pairs.withColumn(f"{side}_page", page)
        page_keys.append(F.struct(f"{side}.cell", F.col(f"{side}_page").alias("page")))
    left, right = page_keys
    return pairs.filter(left <= right).select(
        F.xxhash64(left, right).alias("tile"),
        (left == right).alias("alone"),
        F.inline(F.array_distinct(F.array(left, right))),
    )


def _join_tiles(
    tiles: DataFrame, sets: DataFrame, percent: int, report: Callable, schema: str
) -> DataFrame:
    """Find links between different groups (`team`) in each tile and format them with `report`."""
    rows = tiles.join(sets, "doc_id").select(
        "tile", "doc_id", "team", "count", "shingles"
    )
    sorted_rows = rows.repartition("tile").sortWithinPartitions("tile", "doc_id")
    return sorted_rows.mapInArrow(partial(_join_partition, percent, report), schema)


def _join_partition(
    percent: int, report: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        *scalar_columns, shingles = batch.columns
        return zip(
            *map(np.asarray, scalar_columns), split_rows(*flatten_list_array(shingles))
        )

    for _, tile_rows in groupby(
        chain.from_iterable(map(iter_rows, batches)), itemgetter(0)
    ):
        _, *scalar_columns, sets = zip(
            *(next(duplicates) for _, duplicates in groupby(tile_rows, itemgetter(1)))
        )
        ids, group_ids, duplicate_counts = map(np.array, scalar_columns)
        links = find_similar_pairs(sets, group_ids, percent)
        if links.size:
            yield pa.record_batch(
                report(ids, duplicate_counts, np.array(list(map(len, sets))), links)
            )


def _summarise_links(
    ids: np.ndarray, copies: np.ndarray, sizes: np.ndarray, links: np.ndarray
) -> dict:
    """Return each set's smallest connected ID and its degree, weighted by duplicate counts."""
    endpoints = links[:2]
    weighted_degrees = np.bincount(
        endpoints.ravel(), copies[endpoints[::-1].ravel()], len(ids)
    )
    root_ids = ids[find_component_roots(*endpoints, len(ids))]
    return {
        "doc_id": ids,
        "other_id": root_ids,
        "n_links": weighted_degrees.astype(np.int64),
    }


def _pairs(
    ids: np.ndarray, copies: np.ndarray, sizes: np.ndarray, links: np.ndarray
) -> dict:
    endpoints = np.sort(links[:2], axis=0)
    intersection_sizes = links[2]
    (left_ids, right_ids), union_sizes = (
        ids[endpoints],
        sizes[endpoints].sum(axis=0) - intersection_sizes,
    )
    return {
        "doc_id": left_ids,
        "other_id": right_ids,
        "n_common": intersection_sizes,
        "n_either": union_sizes,
    }
