"""Tests for the correctness and partition balance of skew-handling operators."""

import statistics
from itertools import accumulate

from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, spark_partition_id, when

from marquee.operators.keys import profile_keys
from marquee.operators.reporting import sort_for_report, with_line_numbers
from marquee.operators.roster import get_rejected_rows
from marquee.operators.skew import (
    lookup_join,
    compute_exact_medians,
    with_global_rank,
    salted_join,
    sparse_salted_join,
    top_per_group,
    total_before,
    with_group_totals,
)
from marquee.schemas import SNAPSHOT_SCHEMA
from marquee.session import settings_of
from marquee.workspace import checkpoint, create_local_df
from tests.builders import history_row
from tests.support import get_final_plan, values

# Simulate large inputs by disabling broadcast joins and lowering the skew split thresholds.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}
NO_AQE_CONF = {"spark.sql.adaptive.enabled": "false"}


def create_skewed_df(spark, count=90_000):
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 1000)
    return spark.range(count, numPartitions=8).select("id", key.alias("key"))


def max_partition_rows(df) -> int:
    return max(size for _, size in df.groupBy(spark_partition_id()).count().collect())


def test_salted_join_distributes_hot_key_across_partitions(spark):
    df = create_skewed_df(spark)
    counts_df = df.filter("key < 500").groupBy("key").count()
    with settings_of(spark, LARGE_INPUT_CONF | NO_AQE_CONF):
        joined_df = salted_join(df, counts_df, ["key"], ["id"], "left")
        assert max_partition_rows(checkpoint(joined_df)) < 30_000
    assert joined_df.exceptAll(df.join(counts_df, "key", "left")).isEmpty()
    assert joined_df.count() == 90_000


def count_generated_rows(df) -> int:
    """Execute `df` and count the rows output by its Generate nodes, before any filtering."""

    def count_in_subtree(node) -> int:
        children = node.children()
        node_rows = (
            node.longMetric("numOutputRows").value()
            if node.nodeName() == "Generate"
            else 0
        )
        return node_rows + sum(
            count_in_subtree(children.apply(index)) for index in range(children.size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())


def test_group_totals_are_replicated_only_to_non_empty_salt_buckets(spark):
    df = spark.range(500).withColumn("key", col("id"))
    with settings_of(spark, LARGE_INPUT_CONF | NO_AQE_CONF):
        totals_df = with_group_totals(df, ["key"], [F.count("*").alias("size")], ["id"])
        assert count_generated_rows(totals_df) == 500
        assert values(totals_df, "id", "size") == [(row_id, 1) for row_id in range(500)]


def test_lookup_join_broadcasts_only_within_threshold(spark):
    def get_join_plan() -> str:
        lookup_df = spark.range(99).toDF("key")
        return get_final_plan(
            lookup_join(create_skewed_df(spark, 9), lookup_df, ["key"], ["id"])
        )

    assert "BroadcastHashJoin" in get_join_plan() and "_salt" not in get_join_plan()
    with settings_of(spark, LARGE_INPUT_CONF):
        assert "Broadcast" not in get_join_plan() and "_salt" in get_join_plan()


def test_aqe_splits_partitions_still_skewed_after_salting(spark):
    df = create_skewed_df(spark)
    joined_df = salted_join(df, df.groupBy("key").count(), ["key"], spread_by=["key"])
    with settings_of(spark, LARGE_INPUT_CONF):
        assert "skew=true" in get_final_plan(
            joined_df.groupBy("key").agg(expr("sum(id * count)"))
        )


def test_top_per_group_limits_rows_before_shuffle(spark):
    top_df = top_per_group(create_skewed_df(spark), ["key"], [desc("id")], 2)
    assert values(top_df.filter("key = 0"), "place", "id") == [(1, 89_998), (2, 89_996)]
    assert "Partial" in get_final_plan(top_df).split("Exchange")[1]


@given(st.lists(st.tuples(st.sampled_from("abc"), st.integers(-3, 9)), min_size=1))
def test_medians_are_exact(spark, pairs):
    medians_df = compute_exact_medians(
        create_local_df(spark, pairs, "key string, n bigint"), ["key"], "n"
    )
    groups = {key: [n for row_key, n in pairs if row_key == key] for key, _ in pairs}
    assert values(medians_df, "*") == sorted(
        (key, statistics.median_low(group), statistics.median_high(group), len(group))
        for key, group in groups.items()
    )


@given(st.lists(st.integers(0, 9), min_size=20))
@example([])
def test_running_totals_span_partitions(spark, weights):
    df = create_local_df(
        spark, list(enumerate(weights))[::-1], "place int, weight bigint"
    )
    with settings_of(spark, LARGE_INPUT_CONF):
        actual = values(total_before(df, ["place"], "weight"), "place", "total_before")
    assert actual == list(enumerate(accumulate(weights, initial=0)))[:-1]


def test_duplicate_report_rows_share_line_number_across_partitions(spark):
    # By code point the emoji sorts after the full-width letter; in UTF-16 it would not.
    codes = ["1", *["2"] * 900, "Ａ", "🎬"]
    rows = [tuple(history_row(cinema_code=code).values()) for code in codes]
    history_df = create_local_df(spark, rows, SNAPSHOT_SCHEMA)
    with settings_of(spark, LARGE_INPUT_CONF):
        numbered_rows = values(with_line_numbers(history_df), "line_no", "cinema_code")
        assert max_partition_rows(checkpoint(sort_for_report(history_df))) < 300
    with settings_of(spark, LARGE_INPUT_CONF | NO_AQE_CONF):
        assert max_partition_rows(checkpoint(with_line_numbers(history_df))) < 300
    assert numbered_rows == [(codes.index(code) + 1, code) for code in codes]


def test_profile_keys_uses_null_and_nan_safe_equality(spark):
    nan = float("nan")
    pairs = [("a", None), ("a", None), ("b", nan), ("b", nan), ("c", None), ("c", 1.0)]
    profile_df = profile_keys(
        create_local_df(spark, pairs, "key string, n double"), ["key"]
    )
    assert values(profile_df, "key", "conflicting") == [
        ("a", False),
        ("b", False),
        ("c", True),
    ]


def test_salt_buckets_distribute_hot_key_evenly_without_aqe(spark):
    df = create_skewed_df(spark)
    counts_df = df.groupBy("key").count()
    with settings_of(spark, LARGE_INPUT_CONF | NO_AQE_CONF):
        joined_df = checkpoint(sparse_salted_join(df, counts_df, ["key"], ["id"]))
        totals_df = checkpoint(with_group_totals(df, ["key"], [F.count("*")], ["id"]))
    for result_df in joined_df, totals_df:
        assert max_partition_rows(result_df) < 18_000 and result_df.count() == 90_000
        assert result_df.exceptAll(df.join(counts_df, "key")).isEmpty()


def test_duplicate_rejected_rows_are_distributed_across_partitions(spark):
    master_df = create_skewed_df(spark).selectExpr(
        "string(key) AS cinema_code", "id = 0 AS op_status"
    )
    with settings_of(spark, LARGE_INPUT_CONF | NO_AQE_CONF):
        rejected_df = checkpoint(get_rejected_rows(master_df, ["cinema_code"]))
    assert rejected_df.count() == 45_000 and max_partition_rows(rejected_df) < 18_000


@given(st.lists(st.sampled_from([0, 1, 2, 2, 2, 2, 3, 4, 4]), min_size=40))
@example([])
def test_global_rank_preserves_ties_across_range_partitions(spark, keys):
    with settings_of(spark, LARGE_INPUT_CONF):
        actual = with_global_rank(
            create_local_df(spark, [(key,) for key in keys], "key int"), ["key"]
        ).collect()
    assert actual == [(key, sorted(keys).index(key) + 1) for key in sorted(keys)]
