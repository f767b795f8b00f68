"""Tests for pointer resolution and connected components against pure Python references."""

import random

import pytest

from pagetide.operators.graph import connected_components, resolve_pointers
from tests.support import make_df, rows


@pytest.fixture(params=["-1", "10m"], ids=["shuffled", "broadcast"])
def session(spark, request):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", request.param)
    return session


def test_resolve_pointers_handles_long_chains_and_cycles(session):
    rng = random.Random(1)
    targets = {n: rng.choice([None, *range(90)]) for n in range(80)}
    targets |= {n: n + 1 for n in range(100, 170)}
    targets |= {n: 200 + (n + 1) % 7 for n in range(200, 210)} | {300: 300}
    targets |= {n: 100 for n in range(400, 500)}

    def resolve_chain(node: int) -> tuple | None:
        for hops in range(1, len(targets) + 1):
            node = targets[node]
            if node not in targets:
                return node, hops
        return None

    paths = rows(
        resolve_pointers(
            make_df(session, targets.items(), "node bigint, target bigint")
        )
    )
    actual = {
        node: (target, hops) if is_resolved else None
        for node, target, hops, is_resolved in paths
    }
    assert actual == {node: resolve_chain(node) for node in targets}


def test_connected_components_handles_chains_stars_and_self_loops(session):
    rng = random.Random(1)
    edges = [tuple(rng.sample(range(150), 2)) for _ in range(70)]
    edges += [(n, n + 1) for n in range(200, 260)] + [(n, -1) for n in range(300, 400)]
    components: set[frozenset] = set()
    for edge in edges:
        overlapping = {component for component in components if component & set(edge)}
        components = components - overlapping | {frozenset(edge).union(*overlapping)}

    degenerate_edges = [(999, 999), (5, None), edges[0]]
    labels = rows(
        connected_components(
            make_df(session, edges + degenerate_edges, "node bigint, other bigint")
        )
    )
    assert len(labels) == sum(map(len, components))
    assert {
        frozenset(n for n, node_label in labels if node_label == label)
        for _, label in labels
    } == components


def test_long_chain_converges_to_single_component(spark):
    edges_df = spark.range(30_000).selectExpr("id AS node", "id + 1 AS other")
    assert rows(
        connected_components(edges_df).groupBy("component").count(), "count"
    ) == [(30_001,)]
