"""Iterative algorithms on undirected graphs, represented as edge lists `(a, b)`.

Each iteration is a join and an aggregation, with high-degree nodes salted. Intermediate results are checkpointed to
shared storage to truncate lineage, so losing an executor recomputes at most a few iterations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.skew import detect_hot_keys, salted_join
from orderloom.workspace import materialize, materialize_and_count

_STEPS_PER_CHECKPOINT = 5


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each edge into one `(node, neighbour)` row per direction, preserving its other columns."""
    directions = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
        for src, dst in ("ab", "ba")
    ]
    return edges.select(F.inline(F.array(*directions)), "*").drop("a", "b")


def _simplify_graph(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate edges."""
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _priority(node_col: str, step: int) -> Column:
    # The first iteration ranks by node ID, which contracts cliques and stars centred on their smallest node at once.
    hash_priority = F.xxhash64(node_col, F.lit(step)) if step else F.lit(0)
    return F.struct(hash_priority.alias("lot"), F.col(node_col).alias("node"))


def _find_component_roots(edges: DataFrame) -> DataFrame:
    """Return `(node, root)` for every node with an edge, where connected nodes share the same root.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020): every
    node merges into the member of its neighbourhood with the lowest priority value. The graph shrinks by a constant
    factor per iteration, so even a long chain takes a logarithmic number of iterations.
    """
    contractions = []
    edges, edge_count = materialize_and_count(_simplify_graph(edges), "edges")
    while edge_count:
        step = len(contractions)
        directed_edges = symmetrize_edges(edges)
        hot_nodes = detect_hot_keys(directed_edges, "node", 2 * edge_count)
        min_priority = F.least(
            F.min(_priority("neighbour", step)), _priority("node", step)
        )
        merges = materialize(
            directed_edges.groupBy("node").agg(min_priority["node"].alias("root")),
            "merges",
        )
        contractions.append((merges, hot_nodes))
        for endpoint in ("a", "b"):
            edges = (
                salted_join(
                    edges, merges.toDF(endpoint, "root"), endpoint, hot=hot_nodes
                )
                .drop(endpoint)
                .withColumnRenamed("root", endpoint)
            )
        edges, edge_count = materialize_and_count(_simplify_graph(edges), "edges")

    roots = contractions.pop()[0] if contractions else edges.toDF("node", "root")
    for merges, hot_nodes in reversed(contractions):
        joined = salted_join(
            merges, roots.toDF("root", "later_root"), "root", "left", hot_nodes
        )
        roots = joined.select("node", F.coalesce("later_root", "root").alias("root"))
    return materialize(roots, "roots")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each distinct `node` with its `component` (the smallest node ID in it) and the component's `size`."""
    roots = _find_component_roots(edges)
    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return (
        nodes.distinct()
        .join(salted_join(roots, components, "root"), "node", "left")
        .select(
            "node",
            F.coalesce("component", "node").alias("component"),
            F.coalesce("size", F.lit(1)).alias("size"),
        )
    )


def page_rank(edges: DataFrame, steps: int = 20, damping: float = 0.85) -> DataFrame:
    """Run `steps` iterations of weighted PageRank and return `(node, neighbours, score)`.

    `edges` must hold distinct edges as `(a, b, weight)`.
    """
    directed_edges, edge_count = materialize_and_count(symmetrize_edges(edges), "links")
    hot_nodes = detect_hot_keys(directed_edges, "node", edge_count)
    # The graph is undirected, so a node's incoming edges also give its degree and total weight.
    degree_aggs = [
        F.count("*").alias("neighbours"),
        F.sum("weight").alias("total_weight"),
    ]
    nodes, node_count = materialize_and_count(
        directed_edges.groupBy("node").agg(*degree_aggs), "nodes"
    )
    uniform_score = 1 / max(node_count, 1)

    scores = nodes.withColumn("score", F.lit(uniform_score))
    for step in range(1, steps + 1):
        contributions = scores.select(
            "node", F.col("score") / F.col("total_weight")
        ).toDF("neighbour", "flow")
        score = (1 - damping) * uniform_score + damping * F.sum(
            F.col("flow") * F.col("weight")
        )
        scores = (
            salted_join(directed_edges, contributions, "neighbour", hot=hot_nodes)
            .groupBy("node")
            .agg(*degree_aggs, score.alias("score"))
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            scores = materialize(scores, "scores")
    return scores.select("node", "neighbours", "score")
