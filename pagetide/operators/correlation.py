"""Find pages with correlated daily pageviews."""

import math
from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.functions.numbers import SCORE_DECIMALS
from pagetide.operators.ranking import TOP_RANKS, top_n_per_group, top_pages
from pagetide.operators.rollups import PAGE_KEY
from pagetide.operators.sharing import join_lookup
from pagetide.operators.trends import collected_hours_per_day
from pagetide.runtime import materialize, materialize_with_metrics, ship_package

_PARTNER_KEY = ["other_projectcode", "other_pagename"]
_PAIR_SCHEMA = (
    "projectcode string, pagename string, other_projectcode string, other_pagename string, "
    "correlation double, score double"
)
_TASKS_PER_CORE = 4
_PIVOTS_PER_BLOCK, _MOST_PIVOTS = 4, 1_000


def popular_series(
    daily: DataFrame, min_days: int = 7, top_ranks: int = TOP_RANKS
) -> DataFrame:
    """Build a pageview `series` over all complete days for each page in any daily top list.

    Pages present on fewer than `min_days` of those days, or with a constant series, are excluded.
    """
    popular_pages = (
        top_pages(daily, top_ranks, "view_date").select(*PAGE_KEY).distinct()
    )
    complete_days = collected_hours_per_day(daily).where(F.col("hours") == 24)
    calendar = complete_days.agg(F.sort_array(F.collect_list("view_date"))).scalar()
    views_by_date = F.map_from_entries(
        F.collect_list(F.struct("view_date", "pageviews"))
    )
    return (
        join_lookup(daily, popular_pages, PAGE_KEY, "left_semi")
        .groupBy(*PAGE_KEY)
        .agg(views_by_date.alias("views"))
        .withColumn("days", calendar)
        .withColumn(
            "seen", F.transform("days", lambda day: F.try_element_at("views", day))
        )
        .where(F.size(F.array_compact("seen")) >= min_days)
        .select(*PAGE_KEY, F.transform("seen", F.zeroifnull).alias("series"))
        .where(F.array_min("series") < F.array_max("series"))
    )


def top_correlated_pages(
    series: DataFrame,
    top_k: int = 5,
    min_correlation: float = 0.5,
    block_pages: int = 2_000,
) -> DataFrame:
    """Return each page's `top_k` nearest neighbours by Pearson correlation.

    Among pages with identical series, only the first `top_k + 1` by name can be selected as
    neighbours. The rest reuse the neighbours of the last of those, so a large group of duplicates
    costs no more to search than a small one.
    """

    def rank_candidates(candidates: DataFrame) -> DataFrame:
        order_by = [F.desc("score"), *_PARTNER_KEY]
        return top_n_per_group(
            candidates, PAGE_KEY, order_by, "partner_rank", top_k
        ).drop("score")

    ship_package(series.sparkSession)
    series, metrics = materialize_with_metrics(series, pages=F.count("*"))
    if metrics["pages"] <= block_pages:
        members = series.withColumn("block", F.lit(0))
        queries = members.withColumns(
            {"home": F.lit(0), "floor": F.lit(min_correlation)}
        )
        return rank_candidates(_search_blocks(queries, members, top_k))

    representatives = materialize(
        top_n_per_group(series, ["series"], PAGE_KEY, "twin", top_k + 1)
    )
    ranked = rank_candidates(
        _find_candidates(representatives, block_pages, top_k, min_correlation)
    )
    neighbours_by_series = (
        ranked.join(representatives.where(F.col("twin") > top_k), PAGE_KEY)
        .groupBy("series")
        .agg(
            F.collect_list(F.struct(*ranked.drop(*PAGE_KEY).columns)).alias("partners")
        )
    )
    duplicates = join_lookup(
        series.join(representatives, PAGE_KEY, "left_anti"),
        neighbours_by_series,
        ["series"],
    )
    return ranked.union(duplicates.select(*PAGE_KEY, F.inline("partners")))


def _find_candidates(
    series: DataFrame, block_pages: int, top_k: int, min_score: float
) -> DataFrame:
    """Search each page's own block of similar series, then any block that could improve its top k.

    Pearson correlation is the cosine similarity of centred series. Each block lies within an
    angular radius of its pivot, so by the triangle inequality, a page's angle to the pivot minus
    that radius is a lower bound on its angle to any member. This bound is used to prune blocks.
    """
    page_count = series.count()
    pivot_count = min(
        math.ceil(_PIVOTS_PER_BLOCK * page_count / block_pages), _MOST_PIVOTS
    )
    sample = (
        series.orderBy(F.xxhash64(*PAGE_KEY))
        .limit(pivot_count)
        .select("series")
        .collect()
    )
    pivots = _normalise_rows([row.series for row in sample])

    @F.pandas_udf("cell int, angle double")
    def find_nearest_pivot(views: pd.Series) -> pd.DataFrame:
        angles = np.arccos((_normalise_rows(views) @ pivots.T).clip(-1, 1))
        return pd.DataFrame(
            {"cell": angles.argmin(axis=1), "angle": angles.min(axis=1)}
        )

    assigned = series.select(
        *PAGE_KEY, "series", find_nearest_pivot("series").alias("near")
    )
    assigned = materialize(assigned.select(*PAGE_KEY, "series", "near.*"))
    splits = np.zeros(len(pivots), int)
    radii = np.full(len(pivots), -np.inf)
    for cell, size, radius in (
        assigned.groupBy("cell").agg(F.count("*"), F.max("angle")).collect()
    ):
        splits[cell], radii[cell] = math.ceil(size / block_pages), radius
    block_to_cell = np.repeat(np.arange(len(pivots)), splits)
    first_block, block_count = (
        F.lit(x.tolist())[F.col("cell")] for x in (splits.cumsum() - splits, splits)
    )
    members = assigned.select(
        *PAGE_KEY,
        "series",
        (first_block + F.pmod(F.hash(*PAGE_KEY), block_count)).alias("block"),
    )

    queries = members.withColumnRenamed("block", "home").withColumn(
        "floor", F.lit(min_score)
    )
    local_pairs = _search_blocks(
        queries.withColumn("block", F.col("home")), members, top_k
    )
    local_pairs = materialize(local_pairs)
    local_stats = local_pairs.groupBy(*PAGE_KEY).agg(
        F.min("score").alias("least"), F.count("*").alias("found")
    )
    queries = queries.join(local_stats.where(F.col("found") == top_k), PAGE_KEY, "left")
    queries = queries.withColumn("floor", F.coalesce("least", "floor")).drop(
        "least", "found"
    )

    @F.pandas_udf("array<int>")
    def find_candidate_blocks(views: pd.Series, min_scores: pd.Series) -> pd.Series:
        lower_bounds = (
            np.arccos((_normalise_rows(views) @ pivots.T).clip(-1, 1)) - radii
        )
        max_angles = np.arccos(
            (min_scores.to_numpy() - 10.0**-SCORE_DECIMALS).clip(-1, 1)
        )
        return pd.Series(
            [
                np.flatnonzero(mask[block_to_cell])
                for mask in lower_bounds <= max_angles[:, None]
            ]
        )

    probes = queries.withColumn(
        "block", F.explode(find_candidate_blocks("series", "floor"))
    )
    return local_pairs.union(
        _search_blocks(probes.where("block != home"), members, top_k)
    )


def _normalise_rows(series: Iterable[Sequence[int]]) -> np.ndarray:
    views = np.array(list(series), float)
    centred = views - views.mean(axis=1, keepdims=True)
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)


def _search_blocks(queries: DataFrame, members: DataFrame, top_k: int) -> DataFrame:
    """Return each query page's `top_k` neighbours in its `block` that score at least its `floor`.

    Each (`home`, `block`) tile is scored with one matrix multiplication, so the full cross product
    is never materialized as rows.
    """
    tile_key = ["home", "block"]
    candidates = members.join(queries.select(*tile_key).distinct(), "block")
    num_partitions = (
        queries.sparkSession.sparkContext.defaultParallelism * _TASKS_PER_CORE
    )
    # An explicit partition count stops AQE from coalescing these small but expensive groups.
    tiles = queries.unionByName(candidates, allowMissingColumns=True).repartition(
        num_partitions, *tile_key
    )
    return tiles.groupBy(*tile_key).applyInPandas(
        lambda tile: _top_pairs_in_tile(tile, top_k), _PAIR_SCHEMA
    )


def _top_pairs_in_tile(pages: pd.DataFrame, top_k: int) -> pd.DataFrame:
    queries = pages.dropna(subset="floor")
    candidates = pages[pages["floor"].isna()].sort_values(PAGE_KEY)
    correlation = (
        _normalise_rows(queries["series"]) @ _normalise_rows(candidates["series"]).T
    )
    score = correlation.round(SCORE_DECIMALS)
    to_index = pd.MultiIndex.from_frame
    self_indices = to_index(candidates[PAGE_KEY]).get_indexer(
        to_index(queries[PAGE_KEY])
    )
    score[self_indices >= 0, self_indices[self_indices >= 0]] = -np.inf
    kth_index = max(len(candidates) - top_k, 0)
    cutoff = np.maximum(
        np.partition(score, kth_index, axis=1)[:, kth_index], queries["floor"]
    )
    above_cutoff = score > cutoff.to_numpy()[:, None]
    tied = score == cutoff.to_numpy()[:, None]
    remaining_slots = top_k - above_cutoff.sum(axis=1, keepdims=True)
    pair_indices = np.nonzero(
        above_cutoff | tied & (tied.cumsum(axis=1) <= remaining_slots)
    )
    pairs = queries[PAGE_KEY].iloc[pair_indices[0]].reset_index(drop=True)
    pairs[_PARTNER_KEY] = candidates[PAGE_KEY].iloc[pair_indices[1]].to_numpy()
    return pairs.assign(
        correlation=correlation[pair_indices], score=score[pair_indices]
    )
