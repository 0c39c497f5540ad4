import random
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm import minhash
from marquee.llm.definitions import TEXT_NEAR_DUPLICATES_SQL
from marquee.llm.jobs import text_near_duplicates
from marquee.llm.minhash import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from marquee.llm.shingles import (
    intersection_size,
    compute_shingle_sets,
    compute_similarity_sketches,
)
from marquee.session import settings_of
from tests.llm.corpus import (
    LARGE_DATA_SETTINGS,
    documents,
    reference_component_roots,
    random_words,
    run_sql,
    with_colliding_columns,
    create_docs_df,
    split_words,
)
from tests.support import assert_same_rows, values


def reference_shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    return {tuple(words[start : start + shingle_size]) for start in starts}


def brute_force_clusters(texts: list[str], shingle_size: int) -> list[tuple]:
    shingle_sets = [reference_shingles(text, shingle_size) for text in texts]
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    roots = reference_component_roots(range(len(texts)), edges)
    return [
        (node, len(shingle_sets[node]), root, node == root)
        for node, root in roots.items()
    ]


@settings(max_examples=200)
@given(
    st.lists(st.text("aAbÉé \t\n\x0b\x1c\xa0\0", max_size=30), min_size=2, max_size=2)
)
def test_hashed_shingle_counts_and_overlap_match_reference(texts):
    hashed = compute_shingle_sets(pa.array(texts), 3)
    reference = [reference_shingles(text, 3) for text in texts]
    assert [*map(len, hashed)] == [*map(len, reference)]
    assert intersection_size(*hashed) == len(reference[0] & reference[1])


@pytest.mark.parametrize("size", [5, 50, 2000])
def test_sketches_fill_all_bins_and_estimate_jaccard_similarity(size):
    unions = (
        np.random.default_rng(0).integers(1 << 63, size=(300, size)).astype(np.uint64)
    )
    full_sketches, subset_sketches = (
        compute_similarity_sketches(list(unions[:, :n]), 160)
        for n in (size, size * 4 // 5)
    )
    estimates = (full_sketches == subset_sketches).mean(axis=1)
    assert subset_sketches.max() < np.iinfo(np.uint64).max
    assert estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert estimates.std() < 1.1 * (0.8 * 0.2 / 160) ** 0.5


def test_near_duplicates_match_reference_sql_on_sample(spark, tiny_dir):
    expected = run_sql(TEXT_NEAR_DUPLICATES_SQL, tiny_dir, "documents")
    assert_same_rows(text_near_duplicates(spark, tiny_dir), expected)


def test_finds_edges_between_non_pivot_documents(spark):
    # A small vocabulary and single-bin bands fill every bucket with false-positive candidates.
    rng = random.Random(3)
    vocabulary = [f"w{number}" for number in range(19)]
    texts = [" ".join(rng.sample(vocabulary, rng.randint(7, 10))) for _ in range(400)]
    with settings_of(spark, LARGE_DATA_SETTINGS):
        groups_df = find_near_duplicate_groups(
            documents(spark, texts), SimilarityConfig(1, bands=12, band_size=1)
        )
        assert values(groups_df, "*") == brute_force_clusters(texts, 1)


def test_large_groups_and_boilerplate_need_few_comparisons(spark):
    rng = random.Random(5)
    original = random_words(rng, 150)
    boilerplate = random_words(rng, 60)
    edited = [
        [word + "x" * (rng.random() < 0.02) for word in original] for _ in range(400)
    ]
    padded = [boilerplate + random_words(rng, rng.randint(6, 30)) for _ in range(400)]
    texts = [" ".join(words) for words in edited + padded + [boilerplate[:30]] * 100]
    with mock.patch.object(
        minhash, "_confirmed", wraps=minhash._confirmed
    ) as verification_spy:
        groups_df = find_near_duplicate_groups(
            documents(spark, texts), SimilarityConfig(4)
        )
    assert values(groups_df, "*") == brute_force_clusters(texts, 4)
    assert sum(
        call.args[0].count() for call in verification_spy.call_args_list
    ) < 10 * len(texts)


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_text = " ".join(map(str, range(200_000)))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "a b c d e"),
        (4, "A b\tc d e"),
        (5, "a b c d"),
    ]
    rows += [
        (6, "a b c"),
        (7, long_text),
        (8, f"{long_text} more"),
        (9, "p"),
        (9, "p"),
        (9, "q"),
        (10, "q"),
    ]
    docs_df = with_colliding_columns(
        create_docs_df(spark, rows), "node kept digest bucket row n component_id"
    )
    assert values(find_near_duplicate_groups(docs_df, SimilarityConfig(1)), "*") == [
        *[(1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True)],
        *[(4, 5, 4, True), (5, 4, 4, False), (6, 3, 6, True)],
        *[(7, 200_000, 7, True), (8, 200_001, 7, False)],
        *[(9, 1, 9, True)] * 3,
        *[(10, 1, 9, False), (None, 5, None, True)],
    ]
    deduplicated_df = drop_near_duplicates(docs_df, SimilarityConfig(1))
    assert deduplicated_df.columns == docs_df.columns
    assert [doc_id for (doc_id,) in values(deduplicated_df, "doc_id")] == [
        1,
        2,
        3,
        4,
        6,
        7,
        9,
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
