"""Approximate distinct counts of the screenings and cinemas where each film was on sale.

A screening appears in several exports, so daily counts are not additive. HyperLogLog sketches can
be merged over any date range without rereading the exports.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trunc,
)

from marquee.dataset import Dataset
from marquee.operators.screenings import (
    get_valid_screenings,
    counted,
    filter_titled_screenings,
)
from marquee.sinks.table import Warehouse

# A sketch has 2**14 registers: 8 KiB at most, and a standard error below 1%.
SKETCH_BITS = 14
SKETCH_COLUMNS = {"screenings": "screening_id", "cinemas": "vista_cinema_name"}


def build_daily_summaries(screenings: DataFrame) -> DataFrame:
    """Build a row count and bounded-size HyperLogLog sketches per film and run date."""
    sketches = (
        hll_sketch_agg(column, SKETCH_BITS).alias(name)
        for name, column in SKETCH_COLUMNS.items()
    )
    grouped = filter_titled_screenings(counted(screenings)).groupBy(
        "film_name", "fetch_date"
    )
    return grouped.agg(count("*").alias("row_count"), *sketches)


def estimate_reach_by_period(summaries: DataFrame) -> DataFrame:
    """Estimate each film's reach per week (labelled by its Monday) and overall ('all')."""
    periods = array(trunc("fetch_date", "week").cast("string"), lit("all"))
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in SKETCH_COLUMNS
    )
    return (
        summaries.withColumn("period", explode(periods))
        .groupBy("film_name", "period")
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )


def approx_film_reach(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Summarise new and changed exports, and estimate each film's reach per week and overall."""
    table = Warehouse(spark, warehouse).table("film_reach_summaries")
    changes = Dataset(spark, data_dir).export_changes(table)
    summaries = build_daily_summaries(get_valid_screenings(changes.rows))
    table.replace(summaries, changes.days, notes=changes.notes)
    return estimate_reach_by_period(table.read())
