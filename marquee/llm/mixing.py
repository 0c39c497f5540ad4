"""Mix sources to target weights, solving each source's token budget as a subset-sum problem.

Each source contributes full epochs of all its documents, plus a subset that fills the rest of its
target. The subset is computed from the source's histogram of exact lengths, which has fewer than
sqrt(2 * tokens) + 1 rows, so no task has to load all documents of a source.
"""

from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from marquee.llm.texts import word_count
from marquee.operators.skew import total_before
from marquee.workspace import written

ADDED_COLUMNS = ["size", "source_size", "target", "copies"]
# Documents with the same source and length are ranked in 2 ** _LANE_BITS buckets of a seeded hash.
_LANE_BITS = 10


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by repeating `cycle` in code point order, nulls last."""
    sources = (
        docs.select("source")
        .distinct()
        .select("source", _source_key(), lit(1).alias("one"))
    )
    cycle_index = (col("total_before") % len(cycle)).cast("int")
    weight = get(lit([float(weight) for weight in cycle]), cycle_index)
    return total_before(sources, ["origin"], "one").select(
        "source", weight.alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 2,
    size: Column | None = None,
    reserve: int = 1 << 15,
    seed: int = 0,
) -> DataFrame:
    """Add each document's `size` and number of `copies`, and its `source_size` and source `target`.

    A budget of `budget_share` times the corpus size is split by `weights` (source, weight). Each
    target is capped at `max_epochs` times the source size, and the excess is redistributed by
    weight. `size` is a document's token count and defaults to its word count. All but the last
    `reserve` tokens of a partial epoch are sampled proportionally across lengths; a bounded
    knapsack fills the remainder exactly. If it cannot, the reserve grows until no subset of the
    source would be closer. `seed` and `doc_id` break ties between documents of equal length.

    A null source is treated as a separate source, and sources without a positive weight get no
    budget. Null and empty texts have size 0 and are included only in full epochs. Texts are never
    truncated. Duplicate rows and rows with a null id are treated as ordinary documents. Other
    columns are preserved unless they share a name with an added one. Empty input returns no rows.
    """
    size = word_count("text") if size is None else size
    input_cols = [
        docs[f"`{name.replace('`', '``')}`"]
        for name in docs.drop(*ADDED_COLUMNS).columns
    ]
    sample_hash = xxhash64(lit(seed), "doc_id")
    keyed_docs = docs.select(
        struct(*input_cols).alias("row"),
        _source_key(),
        greatest(size.cast("long"), lit(0)).alias("size"),
        sample_hash.alias("draw"),
        shiftright(sample_hash, 64 - _LANE_BITS).alias("lane"),
    )
    keys = ["origin", "size", "lane"]
    bucket_counts = written(keyed_docs.groupBy(*keys).agg(count("*").alias("in_lane")))
    targets = _compute_source_targets(bucket_counts, weights, budget_share, max_epochs)
    quotas = _compute_length_quotas(bucket_counts, targets, reserve, seed)

    running_count = F.sum("in_lane").over(
        Window.partitionBy("origin", "size").orderBy("lane")
    )
    bucket_quotas = bucket_counts.join(quotas, ["origin", "size"]).withColumn(
        "wanted", col("extra") - running_count + col("in_lane")
    )
    is_sampled = row_number().over(Window.partitionBy(*keys).orderBy("draw")) <= col(
        "wanted"
    )
    return (
        keyed_docs.join(bucket_quotas, keys)
        .withColumn("copies", col("epochs") + is_sampled.cast("int"))
        .select("row.*", *ADDED_COLUMNS)
    )


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each row from `mix_sources` `copies` times."""
    repeats = explode(array_repeat("copies", col("copies")))
    return mixed_docs.withColumn("copies", repeats).drop(*ADDED_COLUMNS)


def fit_budget(
    sizes: np.ndarray,
    counts: np.ndarray,
    budget: int,
    reserve: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return how many documents of each size, up to `counts`, bring the total closest to `budget`."""
    counts = np.where(sizes > 0, counts, 0)

    def fill_remainder(base: np.ndarray) -> np.ndarray:
        remainder = max(budget - int(base @ sizes), 0)
        return base + _solve_bounded_knapsack(sizes, counts - base, remainder, rng)

    base = _allocate_proportionally(sizes, counts, max(budget - reserve, 0), rng)
    selected = initial = fill_remainder(base)
    size_gcd = max(int(np.gcd.reduce(sizes[counts > 0])), 1)
    min_error = min(budget % size_gcd, -budget % size_gcd)
    # An optimal fit is reachable by swaps that keep the sum within one maximum document length of
    # it and never repeat a sum. This bounds how many documents may need to be deselected.
    min_counts = np.maximum(initial - 2 * sizes.max(initial=0) // size_gcd, 0)
    while abs(selected @ sizes - budget) > min_error and np.any(base > min_counts):
        reserve = max(4 * reserve, 1)
        base = _allocate_proportionally(
            sizes, counts, max(budget - reserve, 0), rng
        ).clip(min_counts, initial)
        selected = fill_remainder(base)
    return selected


def _source_key() -> Column:
    """Return a non-null join key for `source` that sorts the null source last."""
    return coalesce(concat(lit("0"), "source"), lit("1")).alias("origin")


def _compute_source_targets(
    bucket_counts: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate by water-filling: raise tokens per unit weight until uncapped sources use the budget."""
    sizes = bucket_counts.groupBy("origin").agg(
        expr("sum(size * in_lane) AS source_size")
    )
    max_weights = weights.groupBy(_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = written(sizes.join(max_weights, "origin", "left"))
    weight = greatest("weight", lit(0.0))
    cap = max_epochs * col("source_size")
    level = 0.0
    while True:
        is_capped = cap <= level * weight
        total, allocated, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            # Sum as decimal so the result does not depend on row order.
            F.sum(when(~is_capped, weight.cast("decimal(38,18)"))),
        ).first()
        next_level = (
            (budget_share * total - allocated) / float(uncapped_weight)
            if uncapped_weight
            else level
        )
        if next_level <= level:
            target = least(cap.cast("double"), level * weight)
            return sources.select("origin", "source_size", target.alias("target"))
        level = next_level


def _compute_length_quotas(
    bucket_counts: DataFrame, targets: DataFrame, reserve: int, seed: int
) -> DataFrame:
    """Compute full `epochs` and how many documents get an `extra` copy, per source and length."""

    def fit_source(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("size")
        target = pdf["target"].iat[0]
        source_size = int(pdf["source_size"].iat[0])
        epochs, remainder = divmod(round(target), max(source_size, 1))
        counts = pdf.pop("documents").to_numpy()
        rng = np.random.default_rng(seed)
        extra = fit_budget(pdf["size"].to_numpy(), counts, remainder, reserve, rng)
        return pdf.assign(epochs=epochs, extra=extra)

    histogram = bucket_counts.groupBy("origin", "size").agg(
        F.sum("in_lane").alias("documents")
    )
    schema = "origin string, size long, source_size long, target double, epochs int, extra long"
    return (
        histogram.join(targets, "origin")
        .groupBy("origin")
        .applyInPandas(fit_source, schema)
    )


def _allocate_proportionally(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample all lengths at one rate, rounding randomly to within one document below `budget`."""
    expected = counts * (budget / max(int(counts @ sizes), 1))
    selected = expected.astype(np.int64)
    rounded_down = np.flatnonzero(expected > selected)
    fraction = (expected - selected)[rounded_down]
    draw = rng.random(len(rounded_down))
    # Pareto order sampling: each count is rounded up with probability close to its fractional part.
    order = rounded_down[np.argsort(draw * (1 - fraction) / ((1 - draw) * fraction))]
    selected[order[np.cumsum(sizes[order]) <= budget - selected @ sizes]] += 1
    return selected


def _solve_bounded_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Solve a bounded knapsack using a bitset of reachable sums up to twice the budget."""
    num_bits = 2 * budget + 1
    reachable, bundles, bundle_sizes = 1, [], []
    for size_idx, num_docs in _split_binary_bundles(sizes, counts, num_bits, rng):
        bundles.append((size_idx, num_docs))
        bundle_sizes.append(num_docs * int(sizes[size_idx]))
        reachable = _sums(reachable, bundle_sizes[-1:], num_bits)
        if reachable >> budget & 1:
            break
    nearest = (reachable & (2 << budget) - 1).bit_length() - 1
    if upper_sums := reachable >> budget:
        excess = (upper_sums & -upper_sums).bit_length() - 1
        nearest = budget + excess if excess < budget - nearest else nearest
    selected = np.zeros_like(counts)
    for size_idx, num_docs in compress(
        bundles, _reconstruct_subset(nearest, 1, bundle_sizes)
    ):
        selected[size_idx] += num_docs
    return selected


def _sums(reachable: int, sizes: list[int], num_bits: int) -> int:
    """Return the bitset of sums below `num_bits` of a `reachable` sum and any subset of `sizes`."""
    mask = (1 << num_bits) - 1
    for size in sizes:
        reachable = (reachable | reachable << size) & mask
    return reachable


def _reconstruct_subset(total: int, reachable: int, sizes: list[int]) -> list[bool]:
    """Return a mask of the `sizes` that extend a `reachable` sum to `total`.

    Uses divide and conquer to avoid storing the full dynamic programming table.
    """
    if reachable >> total & 1:
        return [False] * len(sizes)
    if len(sizes) == 1:
        return [True]
    left = sizes[: len(sizes) // 2]
    right = sizes[len(sizes) // 2 :]
    right_mask = _reconstruct_subset(total, _sums(reachable, left, total + 1), right)
    return (
        _reconstruct_subset(total - sum(compress(right, right_mask)), reachable, left)
        + right_mask
    )


def _split_binary_bundles(
    sizes: np.ndarray, counts: np.ndarray, max_total: int, rng: np.random.Generator
) -> Iterator[tuple[int, int]]:
    """Split each length's documents into bundles of 1, 2, 4, ... that can sum to any count."""
    for size_idx in rng.permutation(np.flatnonzero(counts)):
        remaining = int(min(counts[size_idx], max_total // sizes[size_idx]))
        num_docs = 1
        while remaining > 0:
            yield size_idx, min(num_docs, remaining)
            remaining = remaining - num_docs
            num_docs = 2 * num_docs
