"""Pack document chunks into training sequences using hierarchical best-fit bin packing.

Chunks are hash-partitioned into leaves of bounded size, and each leaf is packed independently.
Nearly full bins are final. The rest move up a tree in which each node packs its children's bins as
items. Only sizes pass through the tree; the chunks are shuffled once, to join with their placements.
"""

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from marquee.operators.skew import lookup_join
from marquee.workspace import written

_PLACEMENT_SCHEMA = "bin long, offset long, fill long, passed_on boolean"


def pack_chunks(
    chunks: DataFrame,
    capacity: int,
    *,
    fill_threshold: float = 0.99,
    leaf_items: int = 4096,
    fan_in: int = 16,
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` in that sequence, contiguous from 0.

    A sequence's total chunk `length` never exceeds `capacity`. A bin is final once its fill ratio
    reaches `fill_threshold`, or when its node has `leaf_items` emptier bins to promote. A leaf
    therefore packs about `leaf_items` items, and an inner node at most `fan_in` times as many.

    Every row is placed exactly once, including duplicates, and equal lengths are placed in input
    order. A null or negative length counts as 0; one above `capacity` raises a `ValueError`. Other
    columns are preserved unless they share a name with an added one. Empty input returns no rows.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    # Assign ids before materializing so that retried tasks see the same ids.
    items = written(
        chunks.drop("sequence_id", "offset").select(
            struct("*").alias("row"),
            monotonically_increasing_id().alias("item"),
            greatest(col("length").cast("long"), lit(0)).alias("size"),
        ),
        compression="zstd",
    )
    sizes = items.drop("row")
    num_items, max_size = sizes.agg(count("*"), F.max("size")).first()
    if num_items and max_size > capacity:
        raise ValueError(
            f"a piece of {max_size} tokens does not fit sequences of {capacity}"
        )

    def pack_level(level: DataFrame) -> DataFrame:
        return _pack_nodes(level, capacity, fill_threshold * capacity, leaf_items)

    num_nodes = max(-(-num_items // leaf_items), 1)
    levels = [
        pack_level(sizes.withColumn("node", pmod(xxhash64("item"), lit(num_nodes))))
    ]
    while num_nodes > 1:
        num_nodes = -(-num_nodes // fan_in)
        parent_item_exprs = "bin AS item", "fill AS size", f"node div {fan_in} AS node"
        levels.append(
            pack_level(levels[-1].filter("passed_on").selectExpr(*parent_item_exprs))
        )
    packed_items = levels.pop()
    while levels:
        packed_items = _propagate_placements(levels.pop(), packed_items)
    placements = packed_items.select("item", col("bin").alias("sequence_id"), "offset")
    # A left join never broadcasts the chunks, which are far larger in memory than on disk.
    return items.join(placements, "item", "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate chunk `ids` by offset per `sequence_id`, listing their `doc_ids` and `lengths`."""
    sorted_chunks = array_sort(
        collect_list(struct("offset", "length", "doc_id", "ids"))
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            expr(
                "aggregate(pieces.ids, X'', (so_far, next) -> concat(so_far, next)) AS ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def pack_best_fit(sizes: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Place each item, in order, into the fullest bin it fits; return bin ids and offsets.

    A bin's id is the index of its first item.
    """
    open_bins: list[tuple[int, int]] = []
    bins, offsets = [], []
    for item_idx, size in enumerate(sizes):
        best_idx = bisect_left(open_bins, (size, 0))
        free, bin_id = (
            open_bins.pop(best_idx)
            if best_idx < len(open_bins)
            else (capacity, item_idx)
        )
        bins.append(bin_id)
        offsets.append(capacity - free)
        insort(open_bins, (free - size, bin_id))
    return np.array(bins), np.array(offsets)


def _pack_nodes(
    items: DataFrame, capacity: int, min_fill: float, max_promoted: int
) -> DataFrame:
    """Pack each `node` by best-fit decreasing. `passed_on` marks a promoted bin's first item."""

    def pack_node(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "descending"), ("item", "ascending")])
        sizes = table["size"].to_numpy()
        bins, offsets = pack_best_fit(sizes.tolist(), capacity)
        fills = np.bincount(bins, sizes).astype(np.int64)[bins]
        underfull = np.unique(bins[fills < min_fill])
        promoted = underfull[np.argsort(fills[underfull], kind="stable")[:max_promoted]]
        placement_cols = {
            "bin": table["item"].take(bins),
            "offset": offsets,
            "fill": fills,
            "passed_on": np.isin(np.arange(len(sizes)), promoted),
        }
        return pa.table(dict(zip(table.column_names, table.columns)) | placement_cols)

    schema = StructType([*items.schema, *StructType.fromDDL(_PLACEMENT_SCHEMA)])
    return written(items.groupBy("node").applyInArrow(pack_node, schema))


def _propagate_placements(child_level: DataFrame, parent_level: DataFrame) -> DataFrame:
    """Update each item's bin and offset from its bin's placement in the parent level."""
    bin_placements = parent_level.selectExpr(
        "item AS bin", "bin AS final_bin", "offset AS shift"
    )
    return (
        lookup_join(
            child_level, bin_placements, ["bin"], spread_by=["item"], how="left"
        )
        .withColumn("bin", coalesce("final_bin", "bin"))
        .withColumn("offset", col("offset") + zeroifnull("shift"))
        .drop("final_bin", "shift")
    )
