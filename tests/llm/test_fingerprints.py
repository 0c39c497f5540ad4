import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from marquee.llm.fingerprints import (
    DEFAULT_WIDTH,
    compare_fingerprints,
    compare_versions,
    compute_fingerprint,
    index_paragraphs_by_digest,
    split_paragraphs,
)
from marquee.workspace import create_local_df
from tests.llm.corpus import evaluate_column, random_words, with_colliding_columns


def numbered_paragraphs(numbers) -> str:
    return "\n".join(f"paragraph {number}" for number in numbers)


def collect_comparisons(spark, pairs: list[tuple]) -> list:
    pairs_df = with_colliding_columns(
        create_local_df(spark, pairs, "old string, new string"), "likeness width"
    )
    return [row[0] for row in pairs_df.select(compare_versions("old", "new")).collect()]


def test_compare_versions_returns_exact_paragraph_diff(spark):
    rng = random.Random(1)
    versions = [
        numbered_paragraphs(rng.choices(range(80), k=rng.randint(1, 90)))
        for _ in range(400)
    ]
    pairs = list(zip(versions[::2], versions[1::2]))
    for (old, new), diff in zip(pairs, collect_comparisons(spark, pairs), strict=True):
        old_counts = Counter(old.split("\n"))
        new_counts = Counter(new.split("\n"))
        assert (
            Counter(map(index_paragraphs_by_digest(old).get, diff.removed))
            == old_counts - new_counts
        )
        assert (
            Counter(map(index_paragraphs_by_digest(new).get, diff.added))
            == new_counts - old_counts
        )
        assert diff.likeness == pytest.approx(
            (old_counts & new_counts).total() / (old_counts | new_counts).total()
        )


def test_width_scales_with_diff_size_not_text_length(spark):
    long_text = numbered_paragraphs(range(50_000))
    small_diff, large_diff = collect_comparisons(
        spark,
        [(long_text, numbered_paragraphs(range(1, 50_001))), (long_text, "other")],
    )
    assert (small_diff.width, len(small_diff.removed), len(small_diff.added)) == (
        DEFAULT_WIDTH,
        1,
        1,
    )
    assert (large_diff.likeness, len(large_diff.removed)) == (
        0,
        50_000,
    ) and large_diff.width > 1000 * DEFAULT_WIDTH
    assert small_diff.old_fingerprint == large_diff.old_fingerprint


@pytest.mark.parametrize("sentence_end", [". ", "。"])
def test_edit_in_text_without_line_breaks_produces_local_diff(spark, sentence_end):
    rng = random.Random(2)
    sentences = [" ".join(random_words(rng, rng.randint(3, 25))) for _ in range(1000)]
    old = sentence_end.join(sentences)
    new = sentence_end.join(
        [*sentences[:100], "an inserted sentence", *sentences[100:]]
    )
    (diff,) = collect_comparisons(spark, [(old, new)])
    assert 0.9 < diff.likeness < 1
    assert any(
        "an inserted sentence" in index_paragraphs_by_digest(new)[digest]
        for digest in diff.added
    )


@given(
    st.lists(
        st.sampled_from(["a" * 200, "é", ".", "。", " ", "\t", "\r", "\n"]), min_size=50
    )
)
def test_split_paragraphs_preserves_non_whitespace_characters(fragments):
    text = "".join(fragments)
    assert "".join("".join(split_paragraphs(text)).split()) == "".join(text.split())


def test_handles_null_blank_and_duplicate_texts(spark):
    pairs = [(None, ""), (" \n\t\n", None), (None, "a"), ("a\r\n\r\nb ", "b\na")]
    pairs += [("a\na", "a")] * 2
    assert [diff.likeness for diff in collect_comparisons(spark, pairs)] == [
        1,
        1,
        0,
        1,
        0.5,
        0.5,
    ]
    assert collect_comparisons(spark, []) == []
    null, empty, original, duplicate = evaluate_column(
        spark, [None, "", "é", "é"], compute_fingerprint("text")
    )
    assert null == empty != original == duplicate


def test_compare_fingerprints_decodes_small_diff_and_returns_null_when_undecodable(
    spark,
):
    versions = [
        numbered_paragraphs(range(1, 100)),
        numbered_paragraphs(range(500, 600)),
    ]
    stored_fingerprint = compute_fingerprint(lit(numbered_paragraphs(range(100))))
    small_diff, large_diff = evaluate_column(
        spark,
        versions,
        compare_fingerprints(stored_fingerprint, compute_fingerprint("text")),
    )
    assert small_diff == (0.99, [*index_paragraphs_by_digest("paragraph 0")], [])
    assert large_diff is None
    invalid_fingerprints = [None, "é", "AAAA"]
    assert (
        evaluate_column(
            spark,
            invalid_fingerprints,
            compare_fingerprints(stored_fingerprint, "text"),
        )
        == [None] * 3
    )
