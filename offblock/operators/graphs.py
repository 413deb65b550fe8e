"""Graph algorithms on edge DataFrames.

Each pass runs a few joins and aggregations and materializes the result to shared storage. This
truncates the lineage, so query plans stay small and a lost executor costs at most the current pass.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    element_at,
    explode,
    expr,
    greatest,
    least,
    lit,
    when,
)

from offblock.scratch import materialize_join_side, materialize, materialize_measuring

STEPS_PER_PASS = 10


def connected_components(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component``, separately for each graph.

    ``edges`` has ``source``, ``target`` and the ``keys`` columns that identify a graph. Edges are
    undirected. Uses the alternating star contraction of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which needs about log(n) passes even for a chain of n nodes.
    """
    ends = greatest("source", "target").alias("node"), least("source", "target").alias(
        "lower"
    )
    distinct_edges = materialize(edges.select(*keys, *ends).distinct(), "links")
    stars = distinct_edges.where(col("node") != col("lower"))
    changed = True
    while changed:
        stars, changed = materialize_measuring(
            _contract_edges(stars, keys), "stars", F.max("moved")
        )

    nodes = distinct_edges.select(*keys, explode(array("node", "lower")).alias("node"))
    return (
        nodes.withColumn("lower", col("node"))
        .unionByName(stars.drop("moved"))
        .groupBy(*keys, "node")
        .agg(F.min("lower").alias("component"))
    )


def _contract_edges(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Redirect edges towards the minimum node of their component, preserving connectivity."""

    def get_min_neighbours(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys, "node").agg(F.min("lower").alias("lowest"))

    # Large-star: replace each edge's lower endpoint with that endpoint's minimum neighbour.
    # Materializing this side of the join lets Spark split a high-degree node's edges across tasks.
    parents = materialize_join_side(
        get_min_neighbours(edges).withColumnRenamed("node", "lower"), "below"
    )
    redirected = edges.join(parents, [*keys, "lower"], "left").select(
        *keys,
        "node",
        coalesce("lowest", "lower").alias("lower"),
        col("lowest").isNotNull().alias("moved"),
    )
    # Small-star: connect each node and its other lower neighbours to its minimum neighbour.
    is_min_neighbour = col("lower") == col("lowest")
    return (
        redirected.join(get_min_neighbours(redirected), [*keys, "node"])
        .select(
            *keys,
            when(is_min_neighbour, col("node")).otherwise(col("lower")).alias("node"),
            col("lowest").alias("lower"),
            (col("moved") | ~is_min_neighbour).alias("moved"),
        )
        .groupBy(*keys, "node", "lower")
        .agg(F.max("moved").alias("moved"))
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each ``node``'s weighted PageRank ``score``, with total error under ``tolerance``.

    ``edges`` has ``source``, ``target`` and ``weight``; a zero-weight edge only adds its nodes to
    the graph. The random walk teleports to a uniformly chosen node with probability 1 - damping,
    and always from a dangling node.

    The scores are proportional to the solution of x = 1 + damping * inflow(x). Plain power
    iteration needs over a hundred steps to converge, so the result of each pass is extrapolated,
    as long as that matches or beats the guaranteed convergence rate of power iteration.
    """
    transitions = materialize(
        _transition_probabilities(materialize(edges, "links"), damping), "flows"
    )
    ranks = transitions.where("is_own").select("node", array(lit(1.0)).alias("x"))
    steps = range(STEPS_PER_PASS)
    deltas = [f"(x[{step + 1}] - x[{step}])" for step in steps]
    products = ", ".join(f"sum({a} * {b})" for a in deltas for b in deltas)
    metrics = expr(
        f"struct(sum(x[{STEPS_PER_PASS}]), sum(abs{deltas[-1]}), array({products}))"
    )

    extrapolate, residual_bound = True, float("inf")
    while True:
        ranks, (total, residual, gram) = materialize_measuring(
            _run_power_iterations(transitions, ranks), "walk", metrics
        )
        if total is None or 2 * residual / (1 - damping) <= tolerance * total:
            return ranks.select(
                "node", (col("x")[STEPS_PER_PASS] / total).alias("score")
            )

        extrapolate = extrapolate and residual <= residual_bound
        residual_bound = residual * damping**STEPS_PER_PASS
        weights = (
            _extrapolation_weights(gram) if extrapolate else np.eye(STEPS_PER_PASS)[-1]
        )
        next_rank = sum(col("x")[step + 1] * float(weights[step]) for step in steps)
        ranks = ranks.select("node", array(next_rank).alias("x"))


def _transition_probabilities(edges: DataFrame, damping: float) -> DataFrame:
    """Return damped transition probabilities (``share``) and an ``is_own`` self-loop per node."""
    weighted = edges.where(col("weight") > 0).withColumnRenamed("source", "node")
    out_weights = weighted.groupBy("node").agg(F.sum("weight").alias("outgoing"))
    transitions = weighted.join(out_weights, "node").select(
        "node",
        "target",
        (damping * col("weight") / col("outgoing")).alias("share"),
        lit(False).alias("is_own"),
    )
    nodes = edges.select(explode(array("source", "target")).alias("node")).distinct()
    return transitions.union(nodes.select("node", "node", lit(0.0), lit(True)))


def _run_power_iterations(transitions: DataFrame, ranks: DataFrame) -> DataFrame:
    """Append one pass of iterates to the array ``x``, propagated through each node's self-loop."""
    inflow = F.sum(col("share") * element_at("x", -1))
    history = array_append(F.max(when(col("is_own"), col("x"))), 1 + inflow).alias("x")
    for _ in range(STEPS_PER_PASS):
        ranks = (
            ranks.join(transitions, "node")
            .groupBy(col("target").alias("node"))
            .agg(history)
        )
    return ranks


def _extrapolation_weights(gram: Sequence[float]) -> np.ndarray:
    """Compute reduced rank extrapolation weights, which sum to 1 and minimize the residual."""
    gram_matrix = np.reshape(gram, (STEPS_PER_PASS, STEPS_PER_PASS))
    ridge = 1e-14 * np.trace(gram_matrix) * np.eye(STEPS_PER_PASS)
    weights = np.linalg.solve(gram_matrix + ridge, np.ones(STEPS_PER_PASS))
    return weights / weights.sum()
