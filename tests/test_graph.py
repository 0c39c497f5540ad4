"""Tests for incremental updates to connected components."""

from unittest import mock

from marquee.operators import graph
from marquee.workspace import create_local_df
from tests.support import values


def test_new_edges_recompute_only_affected_components(spark):
    unaffected = [(node, 100) for node in range(101, 200)]
    roots_df = create_local_df(
        spark, [(3, 2), (9, 2), (5, 4), (7, 6), *unaffected], "node long, root long"
    )
    edges_df = create_local_df(
        spark, [(9, 5), (7, 5), (7, 1), (9, 3), (21, 20)], "high long, low long"
    )
    with mock.patch.object(
        graph, "component_roots", wraps=graph.component_roots
    ) as roots_spy:
        updated_df = graph.update_component_roots(roots_df, edges_df)
    merged_component = [(node, 1) for node in (2, 3, 4, 5, 6, 7, 9)]
    assert values(updated_df, "node", "root") == [
        *merged_component,
        (21, 20),
        *unaffected,
    ]
    assert values(roots_spy.call_args.args[0], "high", "low") == [
        (4, 2),
        (6, 1),
        (6, 4),
        (21, 20),
    ]
