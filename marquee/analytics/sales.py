"""Final sales of played screenings by film, cinema, day, hour and format."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode_outer,
    grouping_id,
    hour,
    lit,
    unix_date,
)

from marquee.dataset import Dataset
from marquee.functions.dates import is_weekend
from marquee.functions.metrics import safe_divide
from marquee.functions.titles import clean_title, title_tags
from marquee.operators.screenings import (
    get_valid_screenings,
    aggregate_film_sales,
    played,
    sales_aggregates,
    sales_rollup_aggregates,
)
from marquee.operators.skew import lookup_join, top_per_group
from marquee.schemas import MONEY_SUM_TYPE
from marquee.workspace import checkpoint

# Indexed by Spark's grouping id for (film_name, film_date).
GRAINS = ["film_day", "film", "day", "all"]


def roll_up_sales(screenings: DataFrame) -> DataFrame:
    """Aggregate sales at four grains, pre-aggregating by cinema to limit cube row expansion."""
    cinema_sales = screenings.groupBy(
        "film_name", "film_date", "vista_cinema_name"
    ).agg(*sales_aggregates())
    sales_cube = cinema_sales.cube("film_name", "film_date").agg(
        lit(GRAINS)[grouping_id().cast("int")].alias("grain"),
        count_distinct("vista_cinema_name").alias("cinemas"),
        *sales_rollup_aggregates(),
    )
    return sales_cube.select(
        "grain",
        "film_name",
        "film_date",
        "session",
        "cinemas",
        "bo",
        "people",
        "seats",
        safe_divide("bo", "people").alias("avg_price"),
        safe_divide("people", "seats").alias("seat_fill"),
    )


def chain_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum final sales by film and business day, with subtotals per film, per day and overall."""
    return roll_up_sales(Dataset(spark, data_dir).played())


def rank_top_films(screenings: DataFrame, top_n: int) -> DataFrame:
    """Return the top films per cinema and day, with their box office share among titled films."""
    group_keys = ["vista_cinema_name", "film_date"]
    film_sales = checkpoint(
        aggregate_film_sales(screenings).drop("fetch_date", "seats")
    )
    top_films = top_per_group(
        film_sales, group_keys, [desc("bo"), desc("people"), "film_name"], top_n
    )
    daily_totals = film_sales.groupBy(*group_keys).agg(F.sum("bo").alias("day_bo"))
    bo_share = safe_divide("bo", "day_bo").alias("bo_share")
    return top_films.join(daily_totals, group_keys).select(
        *group_keys, "place", "film_name", "session", "bo", "people", bo_share
    )


def top_films_per_cinema(
    spark: SparkSession, data_dir: str, *, places: int = 3
) -> DataFrame:
    """List each cinema's best-selling films for each business day."""
    return rank_top_films(Dataset(spark, data_dir).played(), places)


def compute_hourly_demand(screenings: DataFrame) -> DataFrame:
    """Compute occupancy by cinema, day type and hour. Window partitions have at most 48 rows."""
    hourly_totals = (
        screenings.filter(col("people").isNotNull() & (col("seats") > 0))
        .groupBy(
            "vista_cinema_name",
            is_weekend("film_date").alias("weekend"),
            hour("show_time").alias("start_hour"),
        )
        .agg(
            count("*").alias("session"),
            count_if(col("people") >= col("seats")).alias("sold_out"),
            F.sum("people").alias("people"),
            F.sum("seats").alias("seats"),
        )
    )
    window = Window.partitionBy("vista_cinema_name")
    occupancy = safe_divide("people", "seats")
    avg_occupancy = safe_divide(
        F.sum("people").over(window), F.sum("seats").over(window)
    )
    return hourly_totals.withColumns(
        {"seat_fill": occupancy, "demand_index": safe_divide(occupancy, avg_occupancy)}
    )


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cinema's hourly occupancy on weekdays and weekends with its overall average."""
    return compute_hourly_demand(Dataset(spark, data_dir).played())


def aggregate_sales_by_tag(screenings: DataFrame) -> DataFrame:
    """Aggregate sales by the film and tags parsed from `raw_title`. Untagged rows get the tag ''.

    Rows are pre-aggregated by raw title, so each distinct title is parsed only once.
    """
    title_sales = checkpoint(
        screenings.groupBy("raw_title")
        .agg(*sales_aggregates())
        .withColumns(
            {"film_name": clean_title("raw_title"), "tags": title_tags("raw_title")}
        )
    ).filter(col("film_name").isNotNull())
    film_totals = title_sales.groupBy("film_name").agg(
        F.sum("session").alias("film_session")
    )
    tag_sales = (
        title_sales.withColumn("tag", explode_outer("tags"))
        .fillna({"tag": ""})
        .groupBy("film_name", "tag")
        .agg(*sales_rollup_aggregates())
    )
    return lookup_join(tag_sales, film_totals, ["film_name"], spread_by=["tag"]).select(
        "film_name",
        "tag",
        "session",
        "bo",
        "people",
        safe_divide("bo", "people").alias("avg_price"),
        safe_divide("session", "film_session").alias("film_share"),
    )


def format_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each film's final sales by the format and language tags in its raw titles."""
    exports = Dataset(spark, data_dir).table("screening_exports")
    return aggregate_sales_by_tag(
        played(get_valid_screenings(exports, col("film_name").alias("raw_title")))
    )


def compute_rolling_sales(screenings: DataFrame) -> DataFrame:
    """Compute daily, rolling seven-day and cumulative box office.

    Each window partition has one row per day of a film's run at a cinema.
    """
    window = Window.partitionBy("vista_cinema_name", "film_name").orderBy(
        unix_date("film_date")
    )

    def sum_bo_between(start_offset: int, end_offset: int) -> Column:
        return (
            F.sum("bo")
            .over(window.rangeBetween(start_offset, end_offset))
            .cast(MONEY_SUM_TYPE)
        )

    return aggregate_film_sales(screenings).select(
        "vista_cinema_name",
        "film_name",
        "film_date",
        "bo",
        sum_bo_between(-6, 0).alias("week_bo"),
        count("*").over(window.rangeBetween(-6, 0)).alias("week_days"),
        sum_bo_between(Window.unboundedPreceding, 0).alias("total_bo"),
        safe_divide("bo", sum_bo_between(-7, -7)).alias("hold"),
    )


def rolling_week_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rolling box office and week-over-week retention per film and cinema."""
    return compute_rolling_sales(Dataset(spark, data_dir).played())
