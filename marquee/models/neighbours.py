"""Approximate nearest-neighbour search for cinemas with similar hourly admissions profiles.

Profiles are indexed into cells around sampled pivots, and each query probes only its nearest cells.
The probe count is calibrated by running an exact search on a sample and choosing enough probes to
reach the target recall on that sample.
"""

import math
from functools import partial

import numpy as np
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    percentile,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from marquee.dataset import Dataset
from marquee.functions.metrics import total
from marquee.models import distances
from marquee.operators.skew import sparse_salted_join, top_per_group
from marquee.workspace import checkpoint

# Pickle the module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(distances)

# Pivots are broadcast, which takes 4 MB at this limit.
MAX_PIVOTS = 20_000
CALIBRATION_QUERIES = 400
# Approximate limit on both the queries and the members compared in one task.
TILE_ROWS = 20_000


def build_hourly_profiles(screenings: DataFrame) -> DataFrame:
    """Build an L2-normalised `profile` of admissions by starting hour for each cinema `name`."""
    by_hour = (total(when(col("hour") == hour, col("people"))) for hour in range(24))
    return (
        screenings.filter(col("people") > 0)
        .withColumn("hour", F.hour("show_time"))
        .groupBy(col("vista_cinema_name").alias("name"))
        .agg(array(*by_hour).cast("array<double>").alias("people"))
        .withColumn("length", sqrt(_dot("people", "people")))
        .select(
            "name", transform("people", lambda x: x / col("length")).alias("profile")
        )
    )


def find_nearest_profiles(
    profiles: DataFrame,
    count: int,
    recall: float = 0.98,
    max_pivots: int = MAX_PIVOTS,
    calibration_queries: int = CALIBRATION_QUERIES,
) -> DataFrame:
    """Return `count` neighbours per `name`, with rank (`place`) and exact cosine `similarity`.

    Each profile is assigned to one of at most `max_pivots` sampled pivots. The probe count is tuned
    to reach `recall` against an exact search on a sample of `calibration_queries` profiles.
    """
    # Profiles equal to five decimals share a `shape` hash. Each hash is queried once and indexes
    # only as many cinemas as a result can need, which bounds the cost of duplicate profiles.
    vector = transform("profile", lambda x: F.round(x, 5))
    profiles = checkpoint(
        profiles.withColumns({"vector": vector, "shape": xxhash64(vector)})
    )
    members = checkpoint(
        top_per_group(profiles.drop("profile"), ["shape"], ["name"], count + 1)
    )

    neighbour_profiles = profiles.select(
        col("name").alias("neighbour"), col("profile").alias("other")
    )
    candidates = (
        _search_neighbours(members, count + 1, recall, max_pivots, calibration_queries)
        .join(neighbour_profiles, "neighbour")
        .groupBy("shape")
        .agg(collect_list(struct("neighbour", "other")).alias("offers"))
    )
    scored = (
        sparse_salted_join(profiles, candidates, ["shape"], spread_by=["name"])
        .select("name", "profile", inline("offers"))
        .filter(col("name") != col("neighbour"))
        .select("name", "neighbour", _dot("profile", "other").alias("similarity"))
    )
    ranked = top_per_group(scored, ["name"], [desc("similarity"), "neighbour"], count)
    return ranked.select("name", "place", "neighbour", "similarity")


def similar_cinemas(
    spark: SparkSession,
    data_dir: str,
    *,
    neighbours: int = 5,
    recall: float = 0.98,
    max_pivots: int = MAX_PIVOTS,
    calibration_queries: int = CALIBRATION_QUERIES,
) -> DataFrame:
    """Find cinemas with similar hourly admissions profiles to use as benchmarks for each cinema."""
    profiles = build_hourly_profiles(Dataset(spark, data_dir).played())
    nearest = find_nearest_profiles(
        profiles, neighbours, recall, max_pivots, calibration_queries
    )
    return nearest.withColumnRenamed("name", "vista_cinema_name")


def _search_neighbours(
    members: DataFrame,
    count: int,
    recall: float,
    max_pivots: int,
    calibration_queries: int,
) -> DataFrame:
    """Return the `count` approximate nearest members for each `shape` hash."""
    is_query = col("place") == 1
    distinct_profiles = members.filter(is_query)
    pivot_count = min(math.ceil(4 * math.sqrt(distinct_profiles.count())), max_pivots)
    if pivot_count == 0:
        return members.select("shape", col("name").alias("neighbour"))
    # `shape` is a hash, so sorting it in each direction gives two deterministic random samples.
    pivots = members.sparkSession.sparkContext.broadcast(
        _collect_vectors(distinct_profiles.orderBy("shape").limit(pivot_count))
    )
    sample = _collect_vectors(
        distinct_profiles.orderBy(desc("shape")).limit(calibration_queries)
    )
    # Every cell contains its own pivot, so `count` probes always find `count` members.
    probes = max(count, _estimate_probe_count(members, sample, pivots, count, recall))

    with_cells = checkpoint(
        members.mapInArrow(
            partial(distances.visit_cells, pivots=pivots, probes=probes),
            f"{members.schema.toDDL()}, cells array<int>",
        )
    )
    queries = with_cells.filter(is_query).select(
        "shape", "vector", explode("cells").alias("cell")
    )
    cell_members = with_cells.select("name", "vector", col("cells")[0].alias("cell"))
    candidates = _search_cells(queries, cell_members, count)
    return top_per_group(candidates, ["shape"], ["distance", "neighbour"], count)


def _search_cells(queries: DataFrame, members: DataFrame, count: int) -> DataFrame:
    """Return each query's nearest members in every cell it probes.

    Large cells are split into tiles of query buckets (`lane`) by member buckets (`block`), so that
    each tile can run in a separate task.
    """

    def count_buckets(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(ceil(F.count("*") / TILE_ROWS).alias(output_col))

    # Small enough to broadcast: at most one row per pivot.
    tiling = broadcast(
        count_buckets(queries, "lanes").join(count_buckets(members, "blocks"), "cell")
    )
    tiled_queries = queries.join(tiling, "cell").selectExpr(
        "cell",
        "pmod(shape, lanes) AS lane",
        "explode(sequence(0, blocks - 1)) AS block",
        "shape",
        "vector AS query",
    )
    tiled_members = members.join(tiling, "cell").selectExpr(
        "cell",
        "explode(sequence(0, lanes - 1)) AS lane",
        "pmod(xxhash64(name), blocks) AS block",
        "name",
        "vector AS point",
    )
    tile_keys = ["cell", "lane", "block"]
    search_cell = distances.search_cell
    return (
        tiled_queries.groupBy(*tile_keys)
        .cogroup(tiled_members.groupBy(*tile_keys))
        .applyInArrow(
            lambda left, right: search_cell(left, right, count),
            "shape bigint, neighbour string, distance double",
        )
    )


def _estimate_probe_count(
    members: DataFrame, sample: np.ndarray, pivots: Broadcast, count: int, recall: float
) -> int:
    candidates = members.select("vector").mapInArrow(
        partial(distances.probes_to_find, sample=sample, pivots=pivots, count=count),
        "query bigint, distance double, probes bigint",
    )
    true_neighbours = top_per_group(
        candidates, ["query"], ["distance", "probes"], count
    )
    return math.ceil(true_neighbours.agg(percentile("probes", recall)).first()[0])


def _collect_vectors(sample: DataFrame) -> np.ndarray:
    return np.array([row.vector for row in sample.select("vector").collect()])


def _dot(left: str, right: str) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )
