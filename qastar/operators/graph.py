"""Iterative graph algorithms on edge DataFrames.

Both algorithms keep the graph as DataFrames and run one distributed step
per iteration. Each step's result is checkpointed to the shared folder,
which cuts the lineage (a lost executor recomputes one step, not the whole
history) and keeps every iteration's plan small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges without loops, once each, as (hi, lo) with hi > lo."""
    return edges.select(
        F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")
    ).where(F.col("hi") != F.col("lo")).distinct()


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node of u's closed neighbourhood."""
    links = _both_ways(edges)
    smallest = links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        links.where(F.col("v") > F.col("u")).join(smallest, "u")
        .select(F.col("v").alias("hi"), F.col("m").alias("lo"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy(F.col("hi").alias("u")).agg(F.min("lo").alias("m"))
    moved = edges.join(smallest.withColumnRenamed("u", "hi"), "hi").select(
        F.greatest("lo", "m").alias("hi"), F.least("lo", "m").alias("lo"))
    anchors = smallest.select(F.col("u").alias("hi"), F.col("m").alias("lo"))
    return moved.union(anchors).where(F.col("hi") != F.col("lo")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, max_iterations: int = 100) -> DataFrame:
    """(node, component): each node labelled with the smallest node of its component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst`` and is
    treated as undirected. Alternating large-star and small-star steps turn
    every component into a star around its smallest node in O(log^2 n)
    rounds, whatever the component's diameter. The edge set never grows
    beyond the input's, and every step is a grouped minimum and a join.
    """
    current = _canonical(edges).checkpoint(eager=True)
    for _ in range(max_iterations):
        current = _small_star(_large_star(current)).checkpoint(eager=True)
        # A set of stars: no node is both a leaf (hi) and a centre (lo), and each leaf has one centre.
        leaves = current.select(F.col("hi").alias("node")).distinct()
        centres_that_are_leaves = current.select(F.col("lo").alias("node")).join(leaves, "node", "left_semi")
        if centres_that_are_leaves.limit(1).count() == 0 and leaves.count() == current.count():
            break
    else:
        raise RuntimeError(f"components did not settle in {max_iterations} steps")
    labels = current.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return (
        nodes.select("node").distinct()
        .join(labels, "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    relative_tolerance: float = 1e-6,
    max_iterations: int = 500,
) -> DataFrame:
    """(node, rank): stationary PageRank of a weighted directed graph; ranks sum to 1.

    ``edges`` has ``src``, ``dst`` and a positive ``weight``. Nodes are the
    ends of the edges. The mass of nodes without out-edges is spread evenly
    over all nodes. Iteration stops when no rank changed
    by more than ``relative_tolerance * (1 - damping)`` of itself, which
    takes about as many steps for a large graph as for a small one.
    """
    weighted = edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    out = weighted.groupBy("src").agg(F.sum("weight").alias("__out"))
    links = (
        weighted.join(out, "src")
        .select("src", "dst", (F.col("weight") / F.col("__out")).alias("p"))
        .checkpoint(eager=True)
    )
    nodes = (
        links.select(F.col("src").alias("node")).union(links.select(F.col("dst").alias("node")))
        .distinct()
        .checkpoint(eager=True)
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))
    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank"), F.lit(None).cast("double").alias("prev"))
    for _ in range(max_iterations):
        received = (
            links.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("p") * F.col("rank")).alias("c"))
        )
        step = (
            ranks.join(received, "node", "left")
            .select("node", "rank", "prev", F.coalesce("c", F.lit(0.0)).alias("c"))
            .checkpoint(eager=True)
        )
        total, change = step.agg(F.sum("c"), F.max(F.abs(F.col("rank") - F.col("prev")) / F.col("rank"))).first()
        if change is not None and change < relative_tolerance * (1 - damping):
            return step.select("node", "rank")
        base = (1.0 - damping * total) / n
        ranks = step.select("node", (F.lit(damping) * F.col("c") + F.lit(base)).alias("rank"),
                            F.col("rank").alias("prev"))
    raise RuntimeError(f"PageRank did not converge in {max_iterations} steps")
