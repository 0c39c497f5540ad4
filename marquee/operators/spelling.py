"""Fuzzy name matching within edit distance 2, with exact results and no all-pairs comparison.

Two edits affect at most two of twelve blocks, so matching names are identical outside some pair of
blocks. That shared text is hashed into a `signature`; the two blocks are the `part` left to match.
Only names with the same signature are compared. If many reference names share one, their parts are
split into blocks again. Parts too short to split are matched on their deletion variants.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    greatest,
    length,
    levenshtein,
    lit,
    sequence,
    struct,
    xxhash64,
)

from marquee.operators.skew import lookup_join, sparse_salted_join, with_group_totals
from marquee.workspace import written

MAX_EDIT_DISTANCE = 2
MAX_SHORT_PART_LENGTH = 24

_NUM_BLOCKS = 12
_MAX_NAMES_PER_SIGNATURE = 8


def fuzzy_match_names(queries: DataFrame, reference: DataFrame) -> DataFrame:
    """Return the `code` and `distance` of the closest `reference` name for each query `name`.

    Ties are broken by lowest code. Names with no match within two edits are omitted.
    """
    return (
        generate_candidate_pairs(queries, reference)
        .withColumn("distance", levenshtein("wanted", "known", MAX_EDIT_DISTANCE))
        .filter(col("distance") >= 0)
        .groupBy(col("wanted").alias("name"))
        .agg(F.min(struct("distance", "code")).alias("best"))
        .select("name", "best.code", "best.distance")
    )


def generate_candidate_pairs(queries: DataFrame, reference: DataFrame) -> DataFrame:
    """Return a few (`wanted`, `code`, `known`) candidates per query, including any best match."""
    # Try every possible length difference (`growth`) between the query and reference parts.
    queries = queries.selectExpr("name AS wanted", "name AS part")
    queries = queries.withColumn(
        "growth", _explode_range(-MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE)
    )
    reference = reference.groupBy(col("name").alias("known")).agg(
        F.min("code").alias("code")
    )
    reference = reference.selectExpr("*", "known AS part", "0 AS growth")
    queries, reference = (
        df.selectExpr("*", "0L AS signature") for df in (queries, reference)
    )
    is_short = length("part") - col("growth") <= MAX_SHORT_PART_LENGTH
    pairs = []
    while True:
        pairs.append(
            _pairs_by_deletion(queries.filter(is_short), reference.filter(is_short))
        )
        if queries.filter(~is_short).isEmpty():
            return reduce(DataFrame.unionByName, pairs).distinct()
        block_pairs, queries, reference = _split_into_blocks(
            queries.filter(~is_short), reference.filter(~is_short)
        )
        pairs.append(block_pairs)


def _split_into_blocks(
    queries: DataFrame, reference: DataFrame
) -> tuple[DataFrame, ...]:
    """Return candidate pairs for rare signatures, and query and reference rows for frequent ones."""
    queries = written(_generate_block_signatures(queries, _explode_range(-1, 1)))
    query_signatures = written(queries.select("signature").distinct())
    reference = lookup_join(
        _generate_block_signatures(reference, lit(0)),
        query_signatures,
        ["signature"],
        ["known"],
    )
    is_frequent = (count("*") > _MAX_NAMES_PER_SIGNATURE).alias("crowded")
    reference = written(
        with_group_totals(reference, ["signature"], [is_frequent], ["known"])
    )
    rare = reference.filter("NOT crowded").select("signature", "code", "known")
    frequent = reference.filter("crowded").drop("crowded")
    pairs = sparse_salted_join(queries, rare, ["signature"], ["wanted"]).select(
        "wanted", "code", "known"
    )
    remaining = sparse_salted_join(
        queries, frequent.select("signature").distinct(), ["signature"], ["wanted"]
    )
    return pairs, written(remaining.distinct()), frequent


def _pairs_by_deletion(queries: DataFrame, reference: DataFrame) -> DataFrame:
    """Generate candidate pairs by symmetric deletion of up to two characters from each part.

    Parts within two edits always share a deletion variant. Reference names that yield the same
    variant from the same positions are equally close under that alignment, so only the lowest code
    is kept. This bounds the join fan-out per variant, however many names share it.
    """
    join_keys = ["signature", "rest"]
    variants = written(
        _generate_deletion_variants(queries.drop("growth").distinct())
        .select("wanted", *join_keys)
        .distinct()
    )
    candidates = (
        lookup_join(
            _generate_deletion_variants(reference),
            variants.select(*join_keys).distinct(),
            join_keys,
            ["known"],
        )
        .groupBy(*join_keys, "first", "second")
        .agg(F.min(struct("code", "known")).alias("lowest"))
    )
    return sparse_salted_join(variants, candidates, join_keys, ["wanted"]).select(
        "wanted", "lowest.*"
    )


def _generate_deletion_variants(names: DataFrame) -> DataFrame:
    """Add `rest`, the part with positions `first` < `second` deleted. Position 0 deletes nothing."""
    part = col("part")
    first = col("first")
    second = col("second")
    variant = concat(
        _substring_between(part, lit(0), first - 1),
        _substring_between(part, first, second - 1),
        _substring_between(part, second, length(part)),
    )
    return (
        names.withColumn("second", _explode_range(0, length(part)))
        .withColumn("first", _explode_range(0, greatest(second - 1, lit(0))))
        .withColumn("rest", variant)
    )


def _generate_block_signatures(names: DataFrame, shifts: Column) -> DataFrame:
    """Emit each pair of blocks as the new `part`, hashing the remaining text into `signature`.

    Block boundaries follow the reference part. The remaining text can only be offset: by `shift`
    between the two blocks, and by `growth` after them.
    """
    part = col("part")
    first = col("first")
    second = col("second")
    length_diff = col("growth")
    shift = col("shift")
    reference_length = length(part) - length_diff

    def block_start(block: Column) -> Column:
        return (reference_length * block / _NUM_BLOCKS).cast("int")

    split_points = [block_start(first), block_start(first + 1) + shift]
    split_points += [block_start(second) + shift, block_start(second + 1) + length_diff]
    bounds = [lit(0), *split_points, length(part)]
    segments = [
        _substring_between(part, start, end) for start, end in zip(bounds, bounds[1:])
    ]
    updated_cols = {
        "signature": xxhash64(
            "signature", reference_length, first, second, *segments[::2]
        ),
        "part": concat(*segments[1::2]),
    }
    return (
        names.withColumn("shift", shifts)
        .filter(F.abs(length_diff - shift) <= 1)
        .withColumn("second", _explode_range(1, _NUM_BLOCKS - 1))
        .withColumn("first", _explode_range(0, second - 1))
        .withColumns(updated_cols)
        .select(*names.columns)
    )


def _explode_range(low: int, high: int | Column) -> Column:
    return explode(sequence(lit(low), lit(high)))


def _substring_between(text: Column, start: Column, end: Column) -> Column:
    """Return the substring in the zero-based range [`start`, `end`), or '' if the range is empty."""
    return text.substr(start + 1, end - start)
