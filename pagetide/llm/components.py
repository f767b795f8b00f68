"""Label each connected component of a graph with its smallest node id."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.operators.graph import connected_components
from pagetide.operators.sharing import join_lookup
from pagetide.runtime import Save

# 16 MB of edges, less than a typical task's input. Larger graphs use the distributed algorithm.
EDGES_IN_ONE_TASK = 1_000_000


def find_connected_components(edges: DataFrame, save: Save) -> DataFrame:
    """Return the `component` of each `doc_id` in `edges`, which must have two id columns."""
    edges = save(edges.toDF("node", "other").filter("node != other").distinct())
    if edges.count() <= EDGES_IN_ONE_TASK:
        return save(
            edges.groupBy().applyInArrow(
                _label_components, "doc_id bigint, component bigint"
            )
        )
    components = save(connected_components(edges, save))
    min_nodes = components.groupBy("component").agg(F.min("node").alias("smallest"))
    relabelled = join_lookup(components, min_nodes, ["component"]).select(
        "node", "smallest"
    )
    return save(relabelled.toDF("doc_id", "component"))


def _label_components(edges: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique([edges["node"], edges["other"]], return_inverse=True)
    roots = find_component_roots(*endpoints.reshape(2, -1), len(nodes))
    return pa.table({"doc_id": nodes, "component": nodes[roots]})


def find_component_roots(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """For each node from 0 to `size - 1`, return the smallest node in its component."""
    roots = np.arange(size)
    while (needs_union := roots[left] != roots[right]).any():
        left = roots[left[needs_union]]
        right = roots[right[needs_union]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots
