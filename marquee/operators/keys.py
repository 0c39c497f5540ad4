"""Key profiling and deduplication. Partial aggregation before each shuffle handles hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct

from marquee.functions.columns import row_hash
from marquee.operators.skew import lookup_join
from marquee.workspace import written


def profile_keys(df: DataFrame, keys: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Return each key's values, `conflicting` flag, row count (`copies`) and `extra_aggs`.

    Conflicts are detected by comparing null-safe 64-bit row hashes, so the values are shuffled
    only once. A conflicting key takes the values of the row that sorts first.
    """
    value_cols = [name for name in df.columns if name not in keys]
    profile = (
        df.withColumns({"_values": struct(*value_cols), "_hash": row_hash(*value_cols)})
        .groupBy(*keys)
        .agg(
            expr("min(_values) AS _least"),
            expr("min(_hash) < max(_hash) AS conflicting"),
            expr("count(*) AS copies"),
            *extra_aggs,
        )
    )
    return profile.selectExpr("* EXCEPT (_least)", "_least.*")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the first row per key by the `order` columns, plus any named per-key aggregates.

    Rows that tie on `order` must be identical.
    """
    sort_key = order[0] if len(order) == 1 else f"struct({', '.join(order)})"
    value_cols = [name for name in df.columns if name not in keys]
    first_values = [
        expr(f"min_by({name}, {sort_key}) AS {name}") for name in value_cols
    ]
    aggregates = [agg.alias(name) for name, agg in extra_aggs.items()]
    return (
        df.groupBy(*keys)
        .agg(*first_values, *aggregates)
        .selectExpr(*df.columns, *extra_aggs)
    )


def union_missing_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union `df` with the rows of `other` whose key is not already in `df`."""
    existing_keys = written(df.select(*keys).distinct())
    return df.unionByName(
        lookup_join(other, existing_keys, keys, other.columns, "left_anti")
    )
