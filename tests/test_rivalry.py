"""Test market assignment against union-find, and PageRank against a direct linear solve."""

import random

import numpy as np

from marquee.analytics.rivalry import (
    competitor_influence,
    compute_pagerank,
    assign_markets,
)
from marquee.session import settings_of
from marquee.workspace import create_local_df
from tests.support import assert_same_rows, run_reference_sql, values


def build_edge_case_graph() -> tuple[set[str], list[tuple]]:
    """Build a long shuffled path, star, cycle, mutual and duplicate edges, self-loop and isolated node."""
    path_nodes = [f"c{i}" for i in random.Random(5).sample(range(100), 100)]
    links = [
        *zip(path_nodes, path_nodes[1:]),
        *((f"s{i}", "zhub") for i in range(150)),
        *(("r1", "r2"), ("r2", "r3"), ("r3", "r1")),
        *(("m1", "m2"), ("m2", "m1"), ("m1", "m2"), ("self", "self")),
    ]
    return {src for src, _ in links} | {"loner"}, links


def create_graph_dfs(spark, own_codes: set[str], links: list[tuple]) -> tuple:
    return (
        create_local_df(spark, [(code,) for code in own_codes], "cinema_code string"),
        create_local_df(spark, links, "cinema_code string, compete_cinema_code string"),
    )


def compute_reference_scores(own_codes: set[str], links: list[tuple]) -> list[dict]:
    edges = [link for link in links if link[0] != link[1]]
    codes = sorted({code for edge in edges for code in edge})
    adjacency = np.zeros((len(codes), len(codes)))
    for src, dst in (map(codes.index, edge) for edge in edges):
        adjacency[src, dst] = adjacency[dst, src] = 1
    degrees = adjacency.sum(0)
    scores = np.linalg.solve(
        np.eye(len(codes)) - 0.85 * adjacency / degrees, np.full(len(codes), 0.15)
    )
    return [
        {
            "code": code,
            "is_own": code in own_codes,
            "degree": int(degree),
            "score": float(score),
        }
        for code, degree, score in zip(codes, degrees, scores)
    ]


def test_markets_match_connected_components_with_long_paths(spark):
    own_codes, links = build_edge_case_graph()
    components = {
        code: {code} for code in own_codes | {competitor for _, competitor in links}
    }
    for src, dst in links:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    assert values(
        assign_markets(*create_graph_dfs(spark, own_codes, links)), "*"
    ) == sorted(
        (code, code in own_codes, min(members), len(members), len(members & own_codes))
        for code, members in components.items()
    )


def test_pagerank_matches_reference_with_auto_broadcast_disabled(spark):
    own_codes, links = build_edge_case_graph()
    with settings_of(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(
            compute_pagerank(*create_graph_dfs(spark, own_codes, links)),
            compute_reference_scores(own_codes, links),
        )


def test_competitor_influence_matches_reference_on_sample(spark, sample_dir):
    own_codes = {
        row["cinema_code"]
        for row in run_reference_sql("filter_active_cinemas", sample_dir)
    }
    links = [
        (row["cinema_code"], row["compete_cinema_code"])
        for row in run_reference_sql("semi_active_owner", sample_dir)
    ]
    assert_same_rows(
        competitor_influence(spark, sample_dir),
        compute_reference_scores(own_codes, links),
    )
