"""Groups near-duplicate embeddings using p-stable LSH and exact cosine similarity.

Tasks compare a bucket's vectors as matrices and return only link counts and a spanning forest,
never pairs. Each link is counted in the first hash table where its endpoints collide. Three
optimizations keep large groups cheap:

- Identical vectors are deduplicated to the lowest id, weighted by the number of duplicates.
- Vectors within half the threshold angle of an anchor are all linked, by the triangle inequality.
  In oversized buckets, these cliques are counted without pairwise comparisons.
- The rest of an oversized bucket is split into tiles of bounded size and compared across tasks.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    min_by,
    mode,
    struct,
    xxhash64,
    zeroifnull,
)

from marquee.llm.arrays import to_int64_list_array
from marquee.llm.projections import (
    ProjectionTables,
    group_by_dimension,
    normalize_vectors,
)
from marquee.llm.tiles import TILE_KEYS, compare_tiles
from marquee.operators.graph import component_roots, build_undirected_edges
from marquee.operators.skew import lookup_join, sparse_salted_join, with_group_totals
from marquee.workspace import written

_VALID_EMBEDDING_SQL = """coalesce(
    vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity')), false)"""


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    *,
    cosine: float = 0.95,
    miss_chance: float = 1e-4,
    bucket_size: int = 256,
    tile_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` (the lowest connected id) and `kept` for each row.

    Pairs with a similarity below `cosine` are never linked. A pair exactly at the threshold is
    missed with probability at most `miss_chance`, regardless of input size: the hash tables get
    deeper to keep about `bucket_size` unrelated vectors per bucket, and more tables are added to
    preserve recall. Each tile compares at most `tile_size` by `tile_size` vectors, subject to
    variance in the hash distribution.

    Null, empty and zero vectors, vectors with a null or non-finite element, and rows with a null id
    are never linked and always kept. Vectors of different dimensions are never linked. Valid rows
    that share an id are treated as one vector, the maximum. Other columns are ignored, and empty
    input produces empty output.
    """
    rows = embeddings.select(col("vec_id").cast("long"), "embedding")
    vectors = (
        rows.filter(_VALID_EMBEDDING_SQL)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )
    aggregates = F.min("vec_id").alias("node"), count("*").alias("weight")
    digest_cols = {
        f"digest_{half}": xxhash64(lit(half), "embedding") for half in (0, 1)
    }
    vector_nodes = with_group_totals(
        vectors.withColumns(digest_cols), list(digest_cols), aggregates, ["vec_id"]
    )
    vector_nodes = written(vector_nodes.drop(*digest_cols))
    nodes = vector_nodes.filter("vec_id = node").select("node", "weight", "embedding")
    tables = ProjectionTables.sized_for(
        nodes.count(), cosine, miss_chance, bucket_size, seed
    )

    oversized_entries = written(_get_oversized_bucket_entries(nodes, tables, tile_size))
    anchors = written(_find_anchors(oversized_entries, nodes, cosine))
    entries = _assign_buckets(_with_clique(nodes, anchors), tables)
    tiles = _assign_tiles(
        entries, _plan_oversized_buckets(oversized_entries, anchors, tile_size)
    )
    partial_links = written(
        _compare(tiles, tables, cosine).unionByName(_count_clique_links(anchors))
    )

    link_counts = partial_links.groupBy("node").agg(F.sum("links").alias("links"))
    per_node = link_counts.join(
        component_roots(build_undirected_edges(partial_links, "node", "root")),
        "node",
        "left",
    )
    per_id = sparse_salted_join(
        vector_nodes.drop("embedding"), per_node, ["node"], ["vec_id"], "left"
    ).select(
        "vec_id",
        (zeroifnull("links") + col("weight") - 1).alias("n_links"),
        coalesce("root", "node").alias("component_id"),
    )
    return (
        rows.filter(_VALID_EMBEDDING_SQL)
        .select("vec_id")
        .join(per_id, "vec_id")
        .union(
            rows.filter(f"NOT {_VALID_EMBEDDING_SQL}").select(
                "vec_id", lit(0), "vec_id"
            )
        )
        .withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
    )


def _assign_buckets(nodes: DataFrame, tables: ProjectionTables) -> DataFrame:
    """Return one row per node and hash table, with the node's `bucket` in that table."""

    @arrow_udf("array<long>")
    def compute_buckets(vectors: pa.Array) -> pa.Array:
        keys = np.zeros((len(vectors), tables.count), np.int64)
        for indices in group_by_dimension(vectors):
            keys[indices] = tables.buckets(normalize_vectors(vectors.take(indices)))
        return to_int64_list_array(keys.ravel(), np.full(len(vectors), tables.count))

    return nodes.withColumn("bucket", explode_outer(compute_buckets("embedding")))


def _cosine_similarity(left_col: str, right_col: str) -> Column:
    @arrow_udf("double")
    def compute_cosine(left: pa.Array, right: pa.Array) -> pa.Array:
        cosines = np.zeros(len(left))
        for indices in group_by_dimension(left):
            cosines[indices] = np.vecdot(
                *(normalize_vectors(side.take(indices)) for side in (left, right))
            )
        return pa.array(cosines)

    return compute_cosine(left_col, right_col)


def _get_oversized_bucket_entries(
    nodes: DataFrame, tables: ProjectionTables, tile_size: int
) -> DataFrame:
    """Return the entries of buckets larger than one tile, with a pseudorandom `pivot` per bucket."""
    entries = _assign_buckets(nodes, tables).select("node", "bucket")
    aggregates = count("*").alias("size"), min_by("node", xxhash64("node")).alias(
        "pivot"
    )
    return with_group_totals(
        entries, ["bucket"], aggregates, ["node"], f"size > {tile_size}"
    )


def _find_anchors(
    oversized_entries: DataFrame, nodes: DataFrame, cosine: float
) -> DataFrame:
    """Return the nodes within half the threshold angle of their most frequent pivot (`clique`)."""
    candidates = oversized_entries.groupBy("node").agg(
        mode("pivot", deterministic=True).alias("clique")
    )
    centres = nodes.select(
        col("node").alias("clique"), col("embedding").alias("centre")
    )
    half_angle_cosine = math.sqrt((1 + cosine) / 2) + 1e-9
    return (
        sparse_salted_join(candidates, centres, ["clique"], ["node"])
        .join(nodes, "node")
        .filter(_cosine_similarity("embedding", "centre") >= half_angle_cosine)
        .select("node", "weight", "clique")
    )


def _with_clique(df: DataFrame, anchors: DataFrame) -> DataFrame:
    return df.join(anchors.select("node", "clique"), "node", "left")


def _count_clique_links(anchors: DataFrame) -> DataFrame:
    cliques = with_group_totals(
        anchors, ["clique"], [F.sum("weight").alias("all")], ["node"]
    )
    return cliques.selectExpr("node", "all - weight AS links", "clique AS root")


def _plan_oversized_buckets(
    oversized_entries: DataFrame, anchors: DataFrame, tile_size: int
) -> DataFrame:
    """Return each oversized bucket's largest clique (`core`) and its core and outer block counts."""
    clique_sizes = _with_clique(oversized_entries, anchors).groupBy(
        "bucket", "size", "clique"
    )
    clique_sizes = clique_sizes.agg(count("clique").alias("members"))
    return (
        clique_sizes.groupBy("bucket", "size")
        .agg(F.max(struct("members", "clique")).alias("largest"))
        .select(
            "bucket",
            col("largest.clique").alias("core"),
            ceil(col("largest.members") / tile_size).alias("core_blocks"),
            ceil((col("size") - col("largest.members")) / tile_size).alias(
                "outer_blocks"
            ),
        )
    )


def _assign_tiles(entries: DataFrame, bucket_plans: DataFrame) -> DataFrame:
    """Replicate each entry to the tiles (`left`, `right`) of its `block`, skipping core-core pairs."""
    block_sql = """if(clique = core,
        outer_blocks + pmod(xxhash64(node, bucket), core_blocks),
        pmod(xxhash64(node, bucket), outer_blocks))"""
    num_partners_sql = (
        "int(if(block < outer_blocks, outer_blocks + core_blocks, outer_blocks))"
    )
    return (
        lookup_join(entries, written(bucket_plans), ["bucket"], ["node"], "left")
        .fillna({"core_blocks": 0, "outer_blocks": 1})
        .withColumn("block", expr(block_sql))
        .selectExpr(
            "*", f"posexplode(array_repeat(true, {num_partners_sql})) AS (partner, _)"
        )
        .select(
            *entries.columns,
            "block",
            least("block", "partner").alias("left"),
            greatest("block", "partner").alias("right"),
        )
    )


def _compare(tiles: DataFrame, tables: ProjectionTables, cosine: float) -> DataFrame:
    """Return one row per tile and linked `node`, with its `links` count and `root` in that tile."""
    compare = partial(compare_tiles, tables=tables, cosine=cosine)
    sorted_tiles = tiles.repartition(*TILE_KEYS).sortWithinPartitions(*TILE_KEYS)
    return sorted_tiles.mapInArrow(compare, "node long, links long, root long")
