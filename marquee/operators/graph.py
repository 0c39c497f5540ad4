"""Undirected graph algorithms implemented as iterative joins over an edge list.

Each edge is stored once as (`high`, `low`) with `high` > `low`. No step collects a node's
adjacency list, so a single node can safely account for a large share of the edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    when,
)

from marquee.operators.skew import (
    lookup_join,
    iterative_join,
    sparse_salted_join,
    with_group_totals,
)
from marquee.workspace import written

_ITERATIONS_PER_CHECKPOINT = 6


def build_undirected_edges(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return the distinct undirected edges in `pairs`, excluding self-loops."""
    endpoints = greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias(
        "low"
    )
    return pairs.filter(col(src_col) != col(dst_col)).select(*endpoints).distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star. The edge count never increases,
    and the number of iterations is logarithmic in the length of the longest path.
    """
    while True:
        edges = written(_small_star(_large_star(edges.select("high", "low"))))
        if edges.filter("moved").isEmpty():
            return edges.select(col("high").alias("node"), col("low").alias("root"))


def update_component_roots(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Incrementally update `roots`, the output of `component_roots`, with new `edges`.

    Iterates only over components connected by the new edges, each contracted to a single node.
    """
    for endpoint, opposite in (("high", "low"), ("low", "high")):
        joined = sparse_salted_join(
            edges,
            roots.withColumnRenamed("node", endpoint),
            [endpoint],
            [opposite],
            "left",
        )
        edges = written(
            joined.select(coalesce("root", endpoint).alias(endpoint), opposite)
        )
    merges = component_roots(build_undirected_edges(edges, "high", "low"))
    remapped = lookup_join(
        roots, merges.toDF("root", "lowest"), ["root"], ["node"], "left"
    )
    return written(
        remapped.select("node", coalesce("lowest", "root").alias("root")).union(merges)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    return sparse_salted_join(
        edges, min_neighbours, ["low"], spread_by=["high"], how="left"
    ).select(
        "high",
        coalesce("lowest", "low").alias("low"),
        col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest neighbour and reconnect the other smaller ones to it."""
    is_reconnected = col("low") != col("lowest")
    return (
        with_group_totals(
            edges, ["high"], [F.min("low").alias("lowest")], spread_by=["low"]
        )
        .select(
            when(is_reconnected, col("low")).otherwise(col("high")).alias("high"),
            col("lowest").alias("low"),
            (col("moved") | is_reconnected).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(bool_or("moved").alias("moved"))
    )


def page_rank(edges: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Compute each `node`'s `degree` and PageRank `score`, normalized to a mean of 1.

    Converges when every score's relative residual is within `tolerance`. The graph is undirected,
    so Chebyshev acceleration applies and needs under a third of the usual iterations.
    """
    directed_edges = edges.toDF("node", "target").union(edges.select("low", "high"))
    degrees = directed_edges.groupBy("node").agg(count("*").alias("degree"))
    # Self-loops carry each node's state forward, so an iteration reads the previous one only once.
    message_edges = written(directed_edges.union(degrees.select("node", "node")))
    state = degrees.withColumns(
        dict.fromkeys(["score", "previous", "weight"], lit(1.0))
    )
    while True:
        for _ in range(_ITERATIONS_PER_CHECKPOINT):
            state = _page_rank_step(message_edges, state, damping)
        state = written(state)
        if state.filter(col("misfit") > tolerance * col("score")).isEmpty():
            return state.select("node", "degree", "score")


def _page_rank_step(
    message_edges: DataFrame, state: DataFrame, damping: float
) -> DataFrame:
    """Run one PageRank iteration, extrapolating from `previous` by the Chebyshev `weight`."""
    node_state = (
        expr(f"max({name}) FILTER (WHERE node = target) AS {name}")
        for name in ("degree", "score", "previous", "weight")
    )
    aggregated = (
        iterative_join(message_edges, state, ["node"], spread_by=["target"])
        .groupBy("target")
        .agg(
            expr("sum(score / degree) FILTER (WHERE node != target) AS received"),
            *node_state,
        )
    )
    base_score = f"{1 - damping}D + {damping}D * received"
    return aggregated.selectExpr(
        "target AS node",
        "degree",
        f"previous + weight * ({base_score} - previous) AS score",
        "score AS previous",
        f"1 / (1 - {damping**2}D * if(weight = 1, 2, weight) / 4) AS weight",
        f"abs({base_score} - score) AS misfit",
    )
