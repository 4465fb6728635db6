"""Connected components and PageRank over undirected edges, given as columns ``a`` and ``b``."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from trialhouse.operators.balance import join_lookup
from trialhouse.scratch import materialize

DAMPING_FACTOR = 0.85

_TOLERANCE = 1e-13
_MAX_ITERATIONS = math.ceil(math.log(_TOLERANCE / 2, DAMPING_FACTOR))
_CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Root nodes are omitted.

    Implements the alternating algorithm from Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), whose iteration count is logarithmic rather than linear in the path length.
    """
    directed_edges = edges.where(col("a") != col("b")).select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    directed_edges = materialize(directed_edges, "links")
    while not _is_star_forest(directed_edges):
        directed_edges = materialize(_small_star(_large_star(directed_edges)), "links")
    return directed_edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_lookup(edges, min_neighbours, "root", "left")
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_lookup(edges, _min_neighbours(edges), "node")
    node = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    return joined.select(node.alias("node"), col("smallest").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, is_leaf)")
    node_flags = endpoints.groupBy("node").agg(
        (bool_or("is_leaf") & (count("*") > 1)).alias("is_knot")
    )
    return node_flags.where("is_knot").isEmpty()


def weighted_pagerank(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its degree (``partners``), weighted degree (``strength``) and ``score``.

    Each iteration shrinks the error by the damping factor, so PageRank converges by the iteration limit.
    """
    edges = materialize(edges.select("a", "b", "weight"), "edges")
    directed_edges = edges.selectExpr(
        "stack(2, a, b, b, a) AS (node, partner)", "weight"
    )
    nodes = directed_edges.groupBy("node").agg(
        count("*").alias("partners"), F.sum("weight").alias("strength")
    )
    return nodes.join(_compute_pagerank_scores(directed_edges, nodes), "node")


def _compute_pagerank_scores(directed_edges: DataFrame, nodes: DataFrame) -> DataFrame:
    probability = (col("weight") / col("strength")).alias("share")
    transitions = materialize(
        join_lookup(directed_edges, nodes, "node").select(
            "node", "partner", probability
        ),
        "arcs",
    )
    uniform_score = 1 / max(nodes.count(), 1)
    new_score = (1 - DAMPING_FACTOR) * uniform_score + DAMPING_FACTOR * F.sum(
        col("score") * col("share")
    )
    scores = nodes.select("node", lit(uniform_score).alias("score"))
    for _ in range(0, _MAX_ITERATIONS, _CHECKPOINT_INTERVAL):
        previous_scores = scores.withColumnRenamed("score", "before")
        for _ in range(_CHECKPOINT_INTERVAL):
            contributions = join_lookup(transitions, scores, "node")
            scores = contributions.groupBy(col("partner").alias("node")).agg(
                new_score.alias("score")
            )
        scores = materialize(scores, "scores")
        l1_delta = scores.join(previous_scores, "node").agg(
            F.sum(F.abs(col("score") - col("before")))
        )
        if (l1_delta.first()[0] or 0) < _TOLERANCE:
            break
    return scores
