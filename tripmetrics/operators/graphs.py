"""Graph algorithms over edge tables with the columns ``source`` and ``target``.

Each algorithm iterates joins and aggregations until convergence, checkpointing every iteration.
"""

import itertools

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmetrics.operators.lookup import (
    fits_broadcast,
    find_hot_keys,
    lookup_join,
    salted_join,
)
from tripmetrics.session import materialize

# Number of random walk steps and label propagation steps between checkpoints.
_WALK_STEPS = 6
_LABEL_STEPS = 3


def _edge_struct(source: str, target: str, *extra_columns: Column) -> Column:
    return F.struct(
        F.col(source).alias("source"), F.col(target).alias("target"), *extra_columns
    )


def _make_source_joiner(edges: DataFrame):
    """Return a function that joins one row per ``source`` onto ``edges``. Size and hot keys are computed only once."""
    if fits_broadcast(edges):
        return lambda node_values: edges.join(F.broadcast(node_values), "source")
    hot_keys = find_hot_keys(edges, ["source"])
    return lambda node_values: salted_join(
        edges, node_values, ["source"], hot_keys, "inner"
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the PageRank ``score`` per ``node`` over edges with a ``weight``. Dangling nodes teleport uniformly.

    Scores are proportional to a node's *visits*: one for teleportation, plus the damped visits from incoming edges.
    The *residual* is the remaining error in that equation. Each step propagates it along the edges with a join and
    a sum. Each iteration runs several steps and applies the linear combination of their residuals that minimises
    the error, until the residual is within ``tolerance``.
    """
    edges = materialize(edges)
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    transitions = lookup_join(edges, out_weights, ["source"]).selectExpr(
        "source", "target", f"{damping}D * weight / outflow AS share"
    )
    nodes = edges.select(
        F.explode(F.array("source", "target")).alias("source")
    ).distinct()
    # Self-loops with a null share preserve each node's existing columns through a step.
    self_loops = nodes.withColumn("target", F.col("source"))
    join_transitions = _make_source_joiner(
        materialize(transitions.unionByName(self_loops, allowMissingColumns=True))
    )

    residual_cols = [f"wave_{step}" for step in range(_WALK_STEPS + 1)]
    state, max_residual = (
        nodes.withColumns({"visits": F.lit(0.0), residual_cols[0]: F.lit(1.0)}),
        1.0,
    )
    while max_residual > tolerance:
        for current_col, next_col in itertools.pairwise(residual_cols):
            passthrough_cols = [
                F.expr(f"sum(if(share IS NULL, {name}, 0)) AS {name}")
                for name in state.columns[1:]
            ]
            next_residual = F.expr(
                f"sum(coalesce(share, 0) * {current_col}) AS {next_col}"
            )
            state = (
                join_transitions(state)
                .groupBy(F.col("target").alias("source"))
                .agg(*passthrough_cols, next_residual)
            )
        state, max_residual = _extrapolate_visits(materialize(state), residual_cols)
    total = state.agg(F.sum("visits")).scalar()
    return state.select(
        F.col("source").alias("node"), (F.col("visits") / total).alias("score")
    )


def _extrapolate_visits(
    state: DataFrame, residual_cols: list[str]
) -> tuple[DataFrame, float]:
    """Add a linear combination of all residuals except the last to ``visits``.

    Applying a residual replaces it with the next one. Least squares finds the coefficients that best cancel the
    first residual. Unit coefficients are guaranteed to reduce it, and are used instead if they give a lower L1 norm.

    Returns the updated state, including the new residual, and that residual's maximum absolute value.
    """
    deltas = [
        f"({current_col} - {next_col})"
        for current_col, next_col in itertools.pairwise(residual_cols)
    ]
    dot_products = [
        f"coalesce(sum({delta} * {other}), 0)"
        for delta in deltas
        for other in [*deltas, residual_cols[0]]
    ]
    moments = np.reshape(state.selectExpr(*dot_products).first(), (len(deltas), -1))
    candidate_weights = [
        np.linalg.lstsq(moments[:, :-1], moments[:, -1])[0].tolist(),
        [1.0] * len(deltas),
    ]

    def weighted_sum(weights: list[float], terms: list[str]) -> Column:
        return F.expr(
            " + ".join(f"{weight!r}D * {term}" for weight, term in zip(weights, terms))
        )

    residuals = [
        F.col(residual_cols[0]) - weighted_sum(weights, deltas)
        for weights in candidate_weights
    ]
    norms = state.agg(
        *[
            F.struct(F.sum(F.abs(residual)), F.max(F.abs(residual)))
            for residual in residuals
        ]
    ).first()
    best = min(range(len(candidate_weights)), key=lambda i: norms[i][0] or 0.0)
    visits = F.col("visits") + weighted_sum(candidate_weights[best], residual_cols)
    return (
        state.select(
            "source", visits.alias("visits"), residuals[best].alias(residual_cols[0])
        ),
        norms[best][1] or 0.0,
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the minimum ``cost`` from each ``source`` to every other reachable ``target``. Costs must be positive.

    ``edges`` has one row per pair, whose cost is returned as ``direct_cost``. Each iteration extends the newly
    improved paths with the best known onward paths, which roughly doubles the number of hops covered.
    """
    paths = edges.select(
        "source",
        "target",
        "cost",
        F.col("cost").alias("direct_cost"),
        F.lit(True).alias("improved"),
    )
    while True:
        paths = materialize(paths)
        if paths.filter("improved").isEmpty():
            return paths.drop("improved")
        frontier = paths.filter("improved").select(
            "source", F.col("target").alias("via"), F.col("cost").alias("so_far")
        )
        onward_paths = paths.select(F.col("source").alias("via"), "target", "cost")
        extended_paths = lookup_join(frontier, onward_paths, ["via"], "inner").select(
            "source", "target", (F.col("so_far") + F.col("cost")).alias("new_cost")
        )
        current_cost = F.min("cost")
        new_cost = F.min("new_cost")
        paths = (
            paths.unionByName(extended_paths, allowMissingColumns=True)
            .groupBy("source", "target")
            .agg(
                F.least(current_cost, new_cost).alias("cost"),
                F.min("direct_cost").alias("direct_cost"),
                # Allow for floating-point error: the same path summed in a different order can look slightly cheaper.
                F.coalesce(
                    new_cost < current_cost * (1 - 1e-13), current_cost.isNull()
                ).alias("improved"),
            )
            .filter("source != target")
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with its ``component``, identified by a representative node.

    Each iteration labels every node with the lowest-hash node within a few hops, then contracts the graph
    to those labels. Long chains shrink by a constant factor per iteration, and stars collapse in one.
    """
    levels = []
    for seed in itertools.count():
        endpoint_pairs = [
            _edge_struct(a, b)
            for a in ("source", "target")
            for b in ("source", "target")
        ]
        adjacency = materialize(
            edges.select(F.inline(F.array(*endpoint_pairs))).distinct()
        )
        if levels and adjacency.isEmpty():
            break
        join_adjacency = _make_source_joiner(adjacency)
        candidate_labels = adjacency.withColumn("component", F.col("source"))
        min_hash_label = F.min_by(
            "component", F.struct(F.xxhash64(F.lit(seed), "component"), "component")
        )
        for _ in range(_LABEL_STEPS):
            labels = candidate_labels.groupBy(F.col("target").alias("source")).agg(
                min_hash_label.alias("component")
            )
            candidate_labels = join_adjacency(labels)
        labels = materialize(labels)
        levels.append(labels.withColumnRenamed("source", "node"))

        source_labelled_edges = (
            join_adjacency(labels)
            .filter("source < target")
            .select("target", F.col("component").alias("source"))
        )
        edges = (
            lookup_join(
                source_labelled_edges,
                labels.withColumnRenamed("source", "target"),
                ["target"],
            )
            .select("source", F.col("component").alias("target"))
            .filter("source != target")
        )

    components = levels.pop()
    for fine_labels in reversed(levels):
        coarse_labels = components.select(
            F.col("node").alias("component"), F.col("component").alias("merged")
        )
        components = materialize(
            lookup_join(fine_labels, coarse_labels, ["component"]).select(
                "node", F.coalesce("merged", "component").alias("component")
            )
        )
    return components
