"""Test graph algorithms against dense linear algebra and brute-force references."""

import itertools
import random

import numpy as np
import pytest

from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    run_query,
    get_shared_data_dir,
)
from tripmetrics.operators import graphs
from tripmetrics.operators.graphs import connected_components, page_rank, shortest_paths
from tripmetrics.plans.networks import region_flow_rank


def compute_exact_pagerank(edges: list[tuple], damping: float) -> dict:
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        adjacency[nodes.index(target), nodes.index(source)] += weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    teleport_probs = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - damping * adjacency / adjacency.sum(axis=0),
                teleport_probs,
            ),
        )
    )


def test_flow_rank_matches_exact_pagerank(spark, awkward):
    for data_dir in (get_shared_data_dir("sf0.01"), awkward):
        edges = run_query(
            data_dir,
            "SELECT start_location_id, end_location_id, count(*) FROM trips GROUP BY ALL",
        )
        expected = compute_exact_pagerank(
            [edge for edge in edges if None not in edge], 0.85
        )
        assert dict(region_flow_rank(spark, data_dir).collect()) == pytest.approx(
            expected, rel=1e-9
        )


def test_flow_rank_without_trips(spark, empty):
    assert region_flow_rank(spark, empty).collect() == []


def test_pagerank_handles_skew_with_shuffle_joins_and_no_python_udfs(
    spark, monkeypatch, no_broadcasts
):
    rng = random.Random(4)
    pairs = {
        (rng.choice([0, rng.randrange(15)]), rng.randrange(20)) for _ in range(60)
    } | {(30, 31), (31, 30)}
    edges = [(*pair, rng.randint(1, 9)) for pair in pairs]
    edges_df = spark.createDataFrame(
        edges, "source bigint, target bigint, weight bigint"
    )
    plans = []
    original_materialize = graphs.materialize
    monkeypatch.setattr(
        graphs,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or original_materialize(df),
    )
    assert dict(page_rank(edges_df, damping=0.4).collect()) == pytest.approx(
        compute_exact_pagerank(edges, 0.4), rel=1e-9
    )
    assert not any(
        operator in plan
        for plan in plans
        for operator in ("EvalPython", "InArrow", "InPandas")
    )


def test_shortest_paths_match_floyd_warshall_on_long_chains(spark):
    edge_costs = {(node, node + 1): 1.0 + node % 3 for node in range(20)} | {
        (0, 20): 99.0,
        (9, 2): 0.5,
        (30, 31): 2.0,
    }
    distances = dict(edge_costs)
    for via, source, target in itertools.product(range(32), repeat=3):
        if (
            source != target
            and (source, via) in distances
            and (via, target) in distances
        ):
            distances[source, target] = min(
                distances.get((source, target), np.inf),
                distances[source, via] + distances[via, target],
            )
    edges_df = spark.createDataFrame(
        [(*edge, cost) for edge, cost in edge_costs.items()],
        "source int, target int, cost double",
    )
    assert_same_rows(
        shortest_paths(edges_df).collect(),
        [(*pair, cost, edge_costs.get(pair)) for pair, cost in distances.items()],
    )


def test_connected_components_on_chain_star_and_pair(spark):
    expected = [list(range(300)), list(range(1000, 1200)), [2000, 2001]]
    edges = [
        *itertools.pairwise(expected[0]),
        *[(node, 1000) for node in expected[1]],
        (2000, 2001),
        (2001, 2000),
    ]
    nodes_by_component = {}
    for row in connected_components(
        spark.createDataFrame(edges, "source int, target int")
    ).collect():
        nodes_by_component.setdefault(row.component, []).append(row.node)
    assert sorted(map(sorted, nodes_by_component.values())) == expected
