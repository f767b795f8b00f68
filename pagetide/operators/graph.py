"""Iterative graph algorithms, checkpointed so that losing an executor costs only one iteration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.operators.sharing import join_lookup
from pagetide.runtime import Save, materialize, materialize_with_metrics


def _checkpoint_iteration(
    rows: DataFrame, is_unfinished: Column, save: Save
) -> tuple[DataFrame, int]:
    """Checkpoint an iteration to shared storage, counting unfinished rows during the write."""
    checkpoint, metrics = materialize_with_metrics(
        rows, save, unfinished=F.count_if(is_unfinished)
    )
    return checkpoint, metrics["unfinished"]


def resolve_pointers(pointers: DataFrame) -> DataFrame:
    """Resolve each `node` to the end of its chain of nullable `target` links by pointer jumping.

    Returns each node with its final `target` (null for a broken chain), the number of `hops`, and
    `ended`, which is false if the path enters a cycle. The path length covered quadruples with
    each iteration. If no path terminates in an iteration, all remaining paths lead into cycles.
    """
    paths = pointers.select(
        "node",
        "target",
        F.lit(1).cast("bigint").alias("hops"),
        F.isnull("target").alias("ended"),
    )
    previous_count = None
    while True:
        known_paths, unfinished_count = _checkpoint_iteration(
            paths, ~F.col("ended"), materialize
        )
        if unfinished_count in (0, previous_count):
            return known_paths
        paths = known_paths
        previous_count = unfinished_count
        for _ in range(3):
            paths = _extend(paths, known_paths)


def _extend(paths: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Extend each unfinished path with the known path that starts at its target."""
    next_paths = known_paths.select(
        F.col("node").alias("via"), F.struct("*").alias("onward")
    )
    # Finished paths join on their own node to avoid skew when many end at the same target.
    join_key = F.when(F.col("ended"), F.col("node")).otherwise(F.col("target"))
    can_extend = ~F.col("ended") & F.isnotnull("onward")
    return join_lookup(
        paths.withColumn("via", join_key), next_paths, ["via"], "left"
    ).select(
        "node",
        F.when(can_extend, F.col("onward.target"))
        .otherwise(F.col("target"))
        .alias("target"),
        (F.col("hops") + F.when(can_extend, F.col("onward.hops")).otherwise(0)).alias(
            "hops"
        ),
        (~can_extend | F.col("onward.ended")).alias("ended"),
    )


def connected_components(edges: DataFrame, save: Save = materialize) -> DataFrame:
    """Assign the same `component` to all nodes connected by `edges` (`node`, `other`).

    Each iteration merges every node into the node with the lowest hash among itself and its
    neighbours, which roughly halves even a long chain. A component is labelled with one of its
    node IDs. Nodes that have only self-loops are omitted.
    """
    node, other = F.col("node"), F.col("other")
    both_directions = F.stack(F.lit(2), node, other, other, node).alias("node", "other")
    active_edges = edges.filter(node != other).select(both_directions)
    merge_maps = []
    while True:
        active_edges, edge_count = _checkpoint_iteration(
            active_edges, F.lit(True), save
        )
        if not edge_count:
            break
        merge_maps.append(_choose_merges(active_edges, len(merge_maps)))
        active_edges = _contract_edges(active_edges, merge_maps[-1])

    components = active_edges.select(node, other.alias("component")).limit(0)
    for merge_map in reversed(merge_maps):
        parent_components = components.withColumnRenamed("node", "into")
        components = join_lookup(merge_map, parent_components, ["into"], "left").select(
            "node", F.coalesce("component", "into").alias("component")
        )
    return components


def _choose_merges(edges: DataFrame, salt: int) -> DataFrame:
    node_key, neighbour_key = (
        F.struct(
            F.xxhash64(F.lit(salt), column).alias("order"), F.col(column).alias("into")
        )
        for column in ("node", "other")
    )
    merge_target = F.min(F.least(node_key, neighbour_key))["into"]
    return edges.groupBy("node").agg(merge_target.alias("into"))


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    """Relabel both endpoints of each edge, then drop self-loops and duplicate edges."""
    for _ in range(2):
        edges = join_lookup(edges, merge_map, ["node"]).select(
            F.col("other").alias("node"), F.col("into").alias("other")
        )
    return edges.filter(F.col("node") != F.col("other")).distinct()
