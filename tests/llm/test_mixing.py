import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from marquee.llm.jobs import source_mix
from marquee.llm.mixing import (
    assign_cyclic_weights,
    fit_budget,
    mix_sources,
    explode_copies,
)
from marquee.session import settings_of
from marquee.workspace import checkpoint, create_local_df
from tests.llm.corpus import LARGE_DATA_SETTINGS, with_colliding_columns, split_words
from tests.support import read_input_rows, to_records, values

DOCS_SCHEMA = "doc_id long, text string, source string"


def create_weights_df(spark, **weights):
    return create_local_df(spark, list(weights.items()), "source string, weight double")


@settings(max_examples=200)
@given(
    st.dictionaries(st.integers(0, 40), st.integers(1, 5), min_size=1, max_size=4),
    st.data(),
)
def test_fit_budget_finds_closest_subset_sum(histogram, data):
    sizes, counts = np.array(list(histogram.items())).T
    budget = data.draw(st.integers(0, int(sizes @ counts)))
    selected_counts = fit_budget(
        sizes, counts, budget, 10_000, np.random.default_rng(0)
    )
    candidates = product(*(range(count + 1) for count in counts))
    assert abs(selected_counts @ sizes - budget) == min(
        abs(sizes @ candidate - budget) for candidate in candidates
    )
    assert np.all((0 <= selected_counts) & (selected_counts <= counts))


@pytest.mark.parametrize("seed", range(12))
def test_fit_budget_deselects_sampled_long_document_for_exact_fit(seed):
    sizes = np.array([50_000, 60_000])
    counts = np.array([2, 1])
    selected_counts = fit_budget(
        sizes, counts, 100_000, 1 << 15, np.random.default_rng(seed)
    )
    assert selected_counts.tolist() == [2, 0]


@settings(max_examples=300)
@given(
    st.dictionaries(st.integers(0, 25), st.integers(1, 150), min_size=1, max_size=3),
    st.data(),
)
def test_fit_budget_finds_closest_subset_sum_with_small_reserve(histogram, data):
    sizes, counts = np.array(list(histogram.items())).T
    budget, reserve = (
        data.draw(st.integers(0, upper_bound))
        for upper_bound in (int(sizes @ counts), 9)
    )
    selected_counts, subset_sums = fit_budget(
        sizes, counts, budget, reserve, np.random.default_rng(0)
    ), {0}
    for size, count in histogram.items():
        subset_sums = {
            total + size * num_docs
            for total in subset_sums
            for num_docs in range(count + 1)
        }
    assert abs(selected_counts @ sizes - budget) == min(
        abs(total - budget) for total in subset_sums
    )
    assert np.all((0 <= selected_counts) & (selected_counts <= counts))


def test_fit_budget_scales_to_large_budget_without_exact_fit():
    sizes = np.array([1, 1000])
    counts = np.array([1, 10**10])
    selected_counts = fit_budget(
        sizes, counts, 10**12 + 400, 1 << 15, np.random.default_rng(0)
    )
    assert selected_counts @ sizes == 10**12 + 1


def test_fit_budget_meets_large_budget_exactly_without_length_bias():
    sizes = np.arange(1, 5001)
    counts = 10**10 // sizes**2
    budget = int(0.37 * (sizes @ counts))
    selected_counts = fit_budget(
        sizes, counts, budget, 1 << 15, np.random.default_rng(0)
    )
    assert selected_counts @ sizes == budget
    assert selected_counts[2500:].sum() / counts[2500:].sum() == pytest.approx(
        0.37, abs=0.001
    )


def test_weights_cycle_by_code_point_with_null_last(spark):
    docs_df = create_local_df(
        spark, [(0, "", name) for name in (None, "🎬", "Ａ", "b", "", "b")], DOCS_SCHEMA
    )
    weights = dict(assign_cyclic_weights(docs_df, (3, 1, 2)).collect())
    assert weights == {"": 3, "b": 1, "Ａ": 2, "🎬": 3, None: 1}


def test_excess_budget_from_capped_sources_is_redistributed_iteratively(spark):
    sources = "a" * 10 + "b" * 30 + "c" * 60
    docs_df = create_local_df(
        spark, [(n, "w", source) for n, source in enumerate(sources)], DOCS_SCHEMA
    )
    mixed_df = mix_sources(
        docs_df, create_weights_df(spark, a=3, b=2, c=1), budget_share=1.5
    )
    totals_df = mixed_df.groupBy("source", "source_size", "target").agg(F.sum("copies"))
    assert values(totals_df, "*") == [
        ("a", 10, 20, 20),
        ("b", 30, 60, 60),
        ("c", 60, 70, 70),
    ]


def test_mix_sources_preserves_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, " \t", "a"),
        (None, "x y", "a"),
        (3, "x", "a"),
        (3, "x", "a"),
    ]
    rows += [
        (4, "w " * 300_000, None),
        (5, "no\xa0break", "unweighted"),
        (6, "", "wordless"),
    ]
    docs_df = with_colliding_columns(
        create_local_df(spark, rows, DOCS_SCHEMA),
        "SIZE copies row lane origin draw a.b",
    )
    weights_df = create_weights_df(spark, a=1, wordless=1).union(
        spark.sql("SELECT NULL, 1")
    )
    mixed_df = checkpoint(mix_sources(docs_df, weights_df))
    assert values(mixed_df, "doc_id", "size", "copies") == [
        *[(1, 0, 2), (2, 0, 2), (3, 1, 2), (3, 1, 2)],
        *[(4, 300_000, 1), (5, 1, 0), (6, 0, 0), (None, 2, 2)],
    ]
    exploded_df = explode_copies(mixed_df)
    assert exploded_df.columns == docs_df.drop("size", "copies").columns
    assert exploded_df.filter("row = 'clutter'").count() == 11


def test_empty_input_returns_no_rows(spark):
    docs_df = create_local_df(spark, [], DOCS_SCHEMA)
    assert mix_sources(docs_df, assign_cyclic_weights(docs_df, (1,))).isEmpty()


def test_skewed_length_is_split_across_partitions_and_sampling_depends_only_on_seed(
    spark,
):
    rng = random.Random(1)
    rows = [(n, "w " * (5 if n % 4 else rng.randint(1, 9)), "a") for n in range(3000)]

    def run_mix(rows, seed):
        docs_df = create_local_df(spark, rows, DOCS_SCHEMA)
        return checkpoint(
            mix_sources(
                docs_df, create_weights_df(spark, a=1), budget_share=0.5, seed=seed
            )
        )

    with settings_of(spark, LARGE_DATA_SETTINGS):
        baseline_df = run_mix(rows, 0)
    assert (
        max(n for _, n in baseline_df.groupBy(spark_partition_id()).count().collect())
        < 1300
    )
    assert values(baseline_df, "doc_id", "copies") == values(
        run_mix(rows[::-1], 0), "doc_id", "copies"
    )
    assert values(baseline_df, "doc_id", "copies") != values(
        run_mix(rows, 1), "doc_id", "copies"
    )


def test_source_mix_minimizes_deviation_from_each_target_on_sample(spark, sample_dir):
    docs = read_input_rows(sample_dir, "documents")
    sizes = {doc["doc_id"]: len(split_words(doc["text"])) for doc in docs}
    rows = to_records(source_mix(spark, sample_dir))
    selected_totals = Counter()
    reachable_totals = {}
    for row in rows:
        source_key, size = (row["source"], row["target"]), row["size"]
        assert row["taken"] in (0, size, 2 * size)
        selected_totals[source_key] += row["taken"]
        subset_sums = reachable_totals.get(
            source_key, {int(row["target"] - row["target"] % row["source_size"])}
        )
        reachable_totals[source_key] = subset_sums | {
            word_count + size for word_count in subset_sums
        }
    assert {row["doc_id"]: row["size"] for row in rows} == sizes
    assert sum(target for _, target in selected_totals) == pytest.approx(
        1.5 * sum(sizes.values())
    )
    for source_key, word_count in selected_totals.items():
        target = round(source_key[1])
        assert abs(word_count - target) == min(
            abs(total - target) for total in reachable_totals[source_key]
        )
