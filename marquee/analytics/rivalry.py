"""Graph analytics on the links between own cinemas and their competitors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, explode, lit

from marquee.dataset import Dataset
from marquee.operators.graph import component_roots, page_rank, build_undirected_edges
from marquee.operators.roster import LINK_KEY
from marquee.operators.skew import lookup_join
from marquee.workspace import written

DAMPING_FACTOR = 0.85


def assign_markets(cinemas: DataFrame, links: DataFrame) -> DataFrame:
    """Assign each cinema to a market: its connected component, identified by the lowest code."""
    edges = written(build_undirected_edges(links, *LINK_KEY))
    linked_nodes = edges.select(explode(array("high", "low")).alias("node")).distinct()
    members = written(
        _with_is_own(linked_nodes, cinemas, "full")
        .join(component_roots(edges), "node", "left")
        .selectExpr("node AS code", "is_own", "coalesce(root, node) AS market_code")
    )
    market_sizes = members.groupBy("market_code").agg(
        count("*").alias("market_size"), count_if("is_own").alias("market_own")
    )
    return lookup_join(
        members, market_sizes, ["market_code"], spread_by=["code"]
    ).select(*members.columns, "market_size", "market_own")


def competition_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group own cinemas and competitors into local markets connected by shared competitors."""
    dataset = Dataset(spark, data_dir)
    return assign_markets(dataset.active_cinemas(), dataset.active_links())


def compute_pagerank(
    cinemas: DataFrame, links: DataFrame, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the PageRank of every cinema with at least one competitor."""
    scores = page_rank(
        written(build_undirected_edges(links, *LINK_KEY)), DAMPING_FACTOR, tolerance
    )
    return _with_is_own(scores, cinemas, "left").select(
        col("node").alias("code"), "is_own", "degree", "score"
    )


def competitor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each cinema's centrality in the competitor graph to show whose figures matter most."""
    dataset = Dataset(spark, data_dir)
    return compute_pagerank(dataset.active_cinemas(), dataset.active_links())


def _with_is_own(nodes: DataFrame, cinemas: DataFrame, how: str) -> DataFrame:
    own_nodes = cinemas.select(
        col("cinema_code").alias("node"), lit(True).alias("is_own")
    )
    return nodes.join(own_nodes, "node", how).fillna({"is_own": False})
