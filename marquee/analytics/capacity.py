"""Daily screening capacity of own cinemas."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    lit,
    pmod,
    weekday,
    when,
)

from marquee import campaign
from marquee.dataset import Dataset
from marquee.functions.metrics import null_to_zero
from marquee.operators.comparison import join_own_measures
from marquee.operators.screenings import aggregate_cinema_totals, counted

_MINUTES_PER_DAY = 24 * 60


def get_max_open_minutes(opening_hours: DataFrame) -> DataFrame:
    """Return the maximum `open_minutes` per cinema and weekday, ignoring malformed times."""
    # A closing time at or before the opening time falls on the next day.
    minutes = (
        pmod(
            _parse_minute_of_day("closes") - _parse_minute_of_day("opens") - 1,
            _MINUTES_PER_DAY,
        )
        + 1
    )
    return opening_hours.groupBy("cinema_code", "weekday").agg(
        F.max(minutes).alias("open_minutes")
    )


def compute_daily_capacity(
    cinema_days: DataFrame,
    halls: DataFrame,
    opening_hours: DataFrame,
    screening_minutes: int,
) -> DataFrame:
    """Compute daily capacity from halls and opening hours, falling back to the baseline."""
    hall_stats = halls.filter(col("seats") > 0).groupBy("cinema_code")
    hall_stats = hall_stats.agg(
        count("*").alias("halls"), avg("seats").alias("hall_seats")
    )
    hall_capacity = expr(f"halls * (open_minutes div {screening_minutes})")
    capacity = coalesce(hall_capacity, greatest(floor("avg_session"), lit(0)))
    return (
        cinema_days.withColumn("weekday", weekday("film_date") + 1)
        .join(hall_stats, "cinema_code", "left")
        .join(get_max_open_minutes(opening_hours), ["cinema_code", "weekday"], "left")
        .select(
            "film_date",
            "cinema_code",
            null_to_zero("halls").alias("halls"),
            "hall_seats",
            "open_minutes",
            when(hall_capacity.isNull(), "baseline").otherwise("halls").alias("basis"),
            capacity.alias("capacity"),
            null_to_zero("cinema_session").alias("cinema_session"),
            (capacity - null_to_zero("cinema_session")).alias("free_slots"),
        )
    )


def cinema_capacity(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = campaign.RUN_DATE,
    screening_minutes: int = 150,
) -> DataFrame:
    """Compute each own cinema's daily screening capacity and remaining free slots."""
    dataset = Dataset(spark, data_dir)
    calendar = dataset.calendar([run_date])
    cinema_totals = aggregate_cinema_totals(
        calendar.keep(counted(dataset.screenings([run_date])))
    )
    cinema_days = join_own_measures(
        calendar.repeat(dataset.roster().cinemas), cinema_totals
    )
    halls = dataset.table("cinema_halls")
    opening_hours = dataset.table("opening_hours")
    return compute_daily_capacity(cinema_days, halls, opening_hours, screening_minutes)


def _parse_minute_of_day(col_name: str) -> Column:
    minutes = expr(f"60 * int(left({col_name}, 2)) + int(right({col_name}, 2))")
    return when(col(col_name).rlike(r"\A([01][0-9]|2[0-3]):[0-5][0-9]\z"), minutes)
