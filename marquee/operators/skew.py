"""Joins, rankings and medians for skewed data, where one key may hold a third of all rows."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from marquee.functions.columns import ColumnOrName
from marquee.workspace import checkpoint, create_local_df

DEFAULT_NUM_SALTS = 8
# One bucket per bit of a long, so a single bitmask aggregate can track a key's non-empty buckets.
NUM_SALT_BUCKETS = 64
# Salts rows that may be identical in every column. They must come from a scan, so that a retried
# task reads them in the same order.
SALT_BY_POSITION = ("monotonically_increasing_id()",)
# Target and maximum Parquet bytes for one task to sort. Decoded rows are 30 times larger.
TASK_FILE_BYTES = 4 << 20
MAX_TASK_FILE_BYTES = 24 << 20
# Approximate size of one row in Parquet.
_ESTIMATED_BYTES_PER_ROW = 10
# Spark's default bypass-merge threshold: up to this many partitions, shuffle writes buffer no rows.
_STREAMED_PARTITIONS = 200


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's auto-broadcast threshold."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes <= conf.autoBroadcastJoinThreshold()


def get_input_bytes(rows: DataFrame) -> int:
    """Return the total size of the input files for `rows`, ignoring non-file sources."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    nodes = (leaves.apply(index) for index in range(leaves.size()))
    return sum(
        node.stats().sizeInBytes()
        for node in nodes
        if node.nodeName() == "LogicalRelation"
    )


def repartition_by_input_size(
    rows: DataFrame, *keys: str, unscanned_rows: int = 0
) -> DataFrame:
    """Repartition `rows` by `keys`, deriving the partition count from the input file size.

    Intended for high-cardinality keys, where partial aggregation saves little and makes each task
    sort everything it scans. Checkpoints and streaming micro-batches have no input files to
    measure, so their row count must be passed as `unscanned_rows`.
    """
    input_bytes = get_input_bytes(rows) + unscanned_rows * _ESTIMATED_BYTES_PER_ROW
    count = max(
        min(input_bytes // TASK_FILE_BYTES, _STREAMED_PARTITIONS),
        input_bytes // MAX_TASK_FILE_BYTES,
    )
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Without an explicit count, AQE coalesces partitions down to one per core.
    if count <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return rows.repartition(*keys)
    return rows.repartition(count, *keys)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to a much smaller `lookup`, broadcasting it if it fits and salting otherwise."""
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, spread_by, how)


def iterative_join(
    static_df: DataFrame,
    state_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Join `static_df` to a `state_df` of unknown size, such as one updated on each iteration.

    A small `static_df` is broadcast once for all iterations in a plan. A large one is salted.
    """
    if fits_broadcast(static_df):
        return state_df.join(broadcast(static_df), list(keys))
    return sparse_salted_join(static_df, state_df, keys, spread_by)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    salts: int = DEFAULT_NUM_SALTS,
) -> DataFrame:
    """Join with each key's `rows` split across `salts` buckets by a hash of `spread_by`.

    `lookup` is replicated once per salt, so use few salts if it is about as large as `rows`. Any
    salting also lets AQE split a hot key as far as needed, which it will not do when one side
    comes directly from an aggregation on the join key.
    """
    salted = rows.selectExpr(
        "*", f"int(pmod(xxhash64({', '.join(spread_by)}), {salts})) AS _salt"
    )
    replicated = lookup.selectExpr("*", f"explode(sequence(0, {salts - 1})) AS _salt")
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def sparse_salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join with each key's `rows` split across up to `NUM_SALT_BUCKETS` buckets by `spread_by`.

    Each `lookup` row is replicated only to the buckets where its key has rows, so a few hot keys
    do not inflate a large lookup. The trade-off is that the keys of `rows` are read twice.
    """
    salted = _with_salt_bucket(rows, spread_by)
    matched = salted.groupBy(*keys).agg(_salt_bucket_bitmask()).join(lookup, list(keys))
    return salted.join(_replicate_to_salt_buckets(matched), [*keys, "_lane"], how).drop(
        "_lane"
    )


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    spread_by: Sequence[str],
    having: str = "true",
) -> DataFrame:
    """Add group-level `aggregates` to each row, keeping only the groups that satisfy `having`.

    Unlike a window, this avoids shuffling a whole group to one task. Null-key rows are dropped.
    """
    salted = _with_salt_bucket(rows, spread_by)
    groups = (
        salted.groupBy(*keys).agg(*aggregates, _salt_bucket_bitmask()).filter(having)
    )
    return salted.join(_replicate_to_salt_buckets(groups), [*keys, "_lane"]).drop(
        "_lane"
    )


def _with_salt_bucket(rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    return rows.withColumn(
        "_lane", pmod(xxhash64(*spread_by), lit(NUM_SALT_BUCKETS)).cast("int")
    )


def _salt_bucket_bitmask() -> Column:
    return expr("bit_or(shiftleft(1L, _lane)) AS _lanes")


def _replicate_to_salt_buckets(groups: DataFrame) -> DataFrame:
    used_buckets = (
        f"filter(sequence(0, {NUM_SALT_BUCKETS - 1}), _bit -> getbit(_lanes, _bit) = 1)"
    )
    return groups.selectExpr("*", f"explode({used_buckets}) AS _lane").drop("_lanes")


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], count: int
) -> DataFrame:
    """Return the top `count` rows per group, with their row number in `place`.

    Spark also applies this limit before the shuffle (a partial WindowGroupLimit, for counts up to
    1,000), so each task shuffles at most `count` rows of a skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= count)


def compute_exact_medians(
    rows: DataFrame, keys: Sequence[str], value_col: str, unscanned_rows: int = 0
) -> DataFrame:
    """Compute each group's exact `lower_median`, `upper_median` and `value_count` over integers.

    Only a histogram is sorted, and its size depends on the value range rather than the row count.
    Groups are distributed across tasks by `repartition_by_input_size`.
    """
    counts = rows.groupBy(*keys, value_col).agg(F.count("*").alias("times"))
    histogram = repartition_by_input_size(counts, *keys, unscanned_rows=unscanned_rows)
    running_window = Window.partitionBy(*keys).orderBy(value_col)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("times").over(running_window),
            "size": F.sum("times").over(full_window),
        }
    )
    twice_running_count = 2 * col("reached")
    group_size = col("size")
    return cumulative.groupBy(*keys).agg(
        F.min(when(twice_running_count >= group_size, col(value_col))).alias(
            "lower_median"
        ),
        F.min(when(twice_running_count > group_size, col(value_col))).alias(
            "upper_median"
        ),
        F.max(group_size).alias("value_count"),
    )


def total_before(rows: DataFrame, order: Sequence[str], value_col: str) -> DataFrame:
    """Add `total_before`, the exclusive prefix sum of `value_col`. `order` must be unique.

    Each range partition is summed by its own task. Only one number per partition is collected
    and broadcast.
    """
    partitioned = checkpoint(
        rows.repartitionByRange(*order).withColumn("_part", spark_partition_id())
    )
    sums = sorted(partitioned.groupBy("_part").agg(F.sum(value_col)).collect())
    offset_rows = zip(
        (partition_id for partition_id, _ in sums),
        accumulate((subtotal for _, subtotal in sums), initial=0),
    )
    offsets = create_local_df(
        rows.sparkSession, list(offset_rows), "_part int, _offset bigint"
    )
    running_total = F.sum(value_col).over(Window.partitionBy("_part").orderBy(*order))
    return (
        partitioned.join(broadcast(offsets), "_part")
        .withColumn("total_before", col("_offset") + running_total - col(value_col))
        .drop("_part", "_offset")
    )


def with_global_rank(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort scanned `rows` by `order` and add `rank`: 1 plus the number of strictly earlier rows.

    Ties may span range partitions, so even a key with a third of all rows is split across tasks.
    Each partition is ranked locally; only its row count, max rank and key bounds are collected.
    """
    spark = rows.sparkSession
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitioned = checkpoint(
        rows.withColumn("_copy", monotonically_increasing_id())
        .repartitionByRange(count, *order, "_copy")
        .withColumn("_part", spark_partition_id())
        .repartitionById(count, "_part")
        .withColumn("_rank", F.rank().over(Window.partitionBy("_part").orderBy(*order)))
    )
    key_bounds = F.min(struct(*order)), F.max(struct(*order))
    partition_stats = partitioned.groupBy("_part").agg(
        F.count("*"), F.max("_rank"), *key_bounds
    )
    offset_rows = []
    offset = 0
    last_key = None
    last_rank = 0
    for partition_id, row_count, max_rank, min_key, max_key in sorted(
        partition_stats.collect()
    ):
        first_rank = last_rank if min_key == last_key else offset + 1
        offset_rows.append((partition_id, first_rank, offset))
        last_key = max_key
        last_rank = first_rank if max_rank == 1 else offset + max_rank
        offset += row_count
    offsets = create_local_df(
        spark, offset_rows, "_part int, _first_rank bigint, _before bigint"
    )
    rank = expr("if(_rank = 1, _first_rank, _before + _rank) AS rank")
    return partitioned.join(broadcast(offsets), "_part").select(*rows.columns, rank)
