"""Exact nearest-neighbour search by TF-IDF cosine similarity, without comparing all title pairs.

Each title's terms are sorted in the same global order, rarest first. A posting is a (title, term)
row holding the term's `weight`, the vector suffix starting at that term (`tail`), and the L2 norm
of that suffix excluding the term (`rest`). The similarity of two titles is the dot product of their
suffixes at the first shared term, with upper bound `query_weight * weight + query_rest * rest`.

Scoring the highest-weight postings of each term gives every query a minimum similarity threshold.
All postings are then bucketed into grid cells by `weight` and `rest`, and cells whose upper bound
is below a query's threshold are pruned. Very frequent terms sort last and have low weights, so
their long posting lists are almost always pruned.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.numbers import SCORE_DECIMALS, array_sum
from pagetide.operators.ranking import top_n_per_group
from pagetide.operators.sharing import fence, join_lookup, repartition_by_size
from pagetide.operators.terms import unit_vectors, l2_norm
from pagetide.runtime import materialize

_CELLS_PER_AXIS = 32
# Each task sorts its vectors' postings, which are about 20 times the size of the stored vectors.
_VECTOR_TASK_BYTES = 2 << 20


def nearest_titles(
    weights: DataFrame, queries: DataFrame, num_neighbours: int = 5
) -> DataFrame:
    """Find the other titles most similar to each `pagename` in `queries`, with `similar_rank`.

    `weights` must have `pagename`, `term`, `doc_freq` and `weight` for all titles. Ties are broken
    by name. Titles that share no positively weighted term are never neighbours.
    """
    query_titles = queries.select("pagename", F.lit(True).alias("is_query")).distinct()
    vectors = materialize(unit_vectors(weights).join(query_titles, "pagename", "left"))
    query_postings = _postings(vectors.filter("is_query")).select(
        "term",
        F.col("pagename").alias("query"),
        F.col("weight").alias("query_weight"),
        F.col("rest").alias("query_rest"),
        F.map_from_entries("tail").alias("query_tail"),
    )
    # Materialize so that the three downstream steps do not each rescan all vectors.
    query_postings = materialize(query_postings)
    # A query matches itself, so each top-N filter keeps one extra title.
    limit = num_neighbours + 1
    vectors = repartition_by_size(vectors, ["pagename"], _VECTOR_TASK_BYTES)
    postings = _postings(vectors, query_postings.select("term").distinct())
    # Titles with the same suffix tie on score, so only the first few by name can be neighbours.
    postings = materialize(
        top_n_per_group(postings, ["tail"], ["pagename"], "twin", limit).drop("twin")
    )

    top_postings = top_n_per_group(
        postings, ["term"], [F.desc("weight"), "pagename"], "place", limit
    )
    thresholds = (
        _best_matches(query_postings.join(top_postings, "term"), num_neighbours)
        .filter(F.col("similar_rank") == num_neighbours)
        .select("query", (F.col("similarity") - 2 * 10**-SCORE_DECIMALS).alias("floor"))
    )
    cells = postings.groupBy("term", "cell").agg(
        F.max("weight").alias("weight"), F.max("rest").alias("rest")
    )
    upper_bound = F.col("query_weight") * F.col("weight") + F.col("query_rest") * F.col(
        "rest"
    )
    may_reach_threshold = upper_bound >= F.coalesce("floor", F.lit(0.0))
    candidate_cells = fence(
        query_postings.join(thresholds, "query", "left")
        .join(cells, "term")
        .filter(may_reach_threshold)
        .drop("weight", "rest")
    )
    candidates = postings.join(candidate_cells, ["term", "cell"]).filter(
        may_reach_threshold
    )
    return _best_matches(candidates, num_neighbours).select(
        F.col("query").alias("pagename"),
        F.col("pagename").alias("similar_pagename"),
        "similarity",
        "similar_rank",
    )


def _postings(vectors: DataFrame, only_terms: DataFrame | None = None) -> DataFrame:
    exploded = vectors.select(
        "pagename", "terms", F.posexplode("terms.term").alias("skipped", "term")
    )
    if only_terms is not None:
        exploded = join_lookup(exploded, only_terms, ["term"], "left_semi")

    def get_suffix(position: Column) -> Column:
        return F.slice("terms", position + 1, F.size("terms"))

    cell_offset = F.floor(F.col("weight") * _CELLS_PER_AXIS) * (_CELLS_PER_AXIS + 1)
    return exploded.select(
        "pagename",
        "term",
        F.get("terms", F.col("skipped")).weight.alias("weight"),
        get_suffix(F.col("skipped")).alias("tail"),
        l2_norm(get_suffix(F.col("skipped") + 1)).alias("rest"),
    ).withColumn("cell", cell_offset + F.floor(F.col("rest") * _CELLS_PER_AXIS))


def _best_matches(pairs: DataFrame, num_neighbours: int) -> DataFrame:
    """Return the top candidates per query, scoring each pair by its largest suffix dot product."""

    def multiply_weights(entry: Column) -> Column:
        return entry.weight * F.zeroifnull(F.try_element_at("query_tail", entry.term))

    products = F.transform("tail", multiply_weights)
    scored = (
        pairs.filter(F.col("query") != F.col("pagename"))
        .groupBy("query", "pagename")
        .agg(F.least(F.max(array_sum(products)), F.lit(1.0)).alias("similarity"))
    )
    sort_order = [F.round("similarity", SCORE_DECIMALS).desc(), "pagename"]
    return top_n_per_group(
        scored, ["query"], sort_order, "similar_rank", num_neighbours
    )
