"""Steps that convert or derive column values. Each returns its input alongside its result."""

from pyspark.sql import DataFrame, SparkSession

from marquee import campaign
from marquee.dataset import Dataset
from marquee.functions.dates import DAY_START_HOUR, at_hour, sheet_date, show_timestamp
from marquee.functions.metrics import safe_divide, report_percent, report_price, rounded
from marquee.functions.numbers import (
    dash_to_zero,
    sheet_count,
    sheet_percent,
    sheet_price,
    sheet_yuan,
)
from marquee.functions.titles import clean_title
from marquee.operators.comparison import fill_missing_measures
from marquee.operators.feeds import FILM_SHEET
from marquee.operators.screenings import counted, aggregate_daily_stats
from marquee.steps.joins import union_own_competitor
from marquee.steps.summaries import agg_cinema_film


def parse_show_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every exported start time; null marks a row that is quarantined on load."""
    df = _read_exports(spark, data_dir, "show_time")
    return df.withColumn("parsed_time", show_timestamp("show_time"))


def business_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each screening's business day, with that day's start and exclusive end."""
    screenings = Dataset(spark, data_dir).screenings()
    return screenings.select(
        "fetch_date",
        "screening_id",
        "show_time",
        "film_date",
        at_hour("film_date", DAY_START_HOUR).alias("day_start"),
        at_hour("film_date", DAY_START_HOUR + 24).alias("day_end"),
    )


def normalize_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip tags and whitespace from every exported title."""
    df = _read_exports(spark, data_dir, "film_name")
    return df.withColumn("clean_title", clean_title("film_name"))


def normalize_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse both date columns of the film feed from any supported format."""
    return _read_film_feed(spark, data_dir, "film_date", "fetch_date").withColumns(
        {
            "parsed_film_date": sheet_date("film_date"),
            "parsed_fetch_date": sheet_date("fetch_date"),
        }
    )


def replace_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the dash sentinel (no sales) with 0 in the film feed's price and occupancy."""
    return _read_film_feed(spark, data_dir, "avg_price", "occupancy").withColumns(
        {
            "price_text": dash_to_zero("avg_price"),
            "occupancy_text": dash_to_zero("occupancy"),
        }
    )


def scale_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the film feed's box office to yuan and its occupancy to percent."""
    return _read_film_feed(spark, data_dir, "bo", "occupancy").withColumns(
        {"bo_yuan": sheet_yuan("bo"), "occupancy_percent": sheet_percent("occupancy")}
    )


def cast_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the film feed's counts to integers and its price to a float."""
    return _read_film_feed(
        spark, data_dir, "session", "people", "avg_price"
    ).withColumns(
        {
            "session_count": sheet_count("session"),
            "people_count": sheet_count("people"),
            "price": sheet_price("avg_price"),
        }
    )


def fill_defaults(
    spark: SparkSession, data_dir: str, *, film: str = campaign.FILM
) -> DataFrame:
    """Fill missing measures with 0 for own cinemas and competitors."""
    return fill_missing_measures(union_own_competitor(spark, data_dir, film=film))


def metric_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute occupancy, as a ratio of sums, per export, business day, cinema and film."""
    sales = agg_cinema_film(spark, data_dir).drop("session", "bo")
    return sales.withColumn("occupancy", report_percent("people", "seats"))


def metric_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average ticket price per export, business day, cinema and film."""
    sales = agg_cinema_film(spark, data_dir).drop("session", "seats")
    return sales.withColumn("avg_price", report_price("bo", "people"))


def metric_session_share(
    spark: SparkSession, data_dir: str, *, film: str = campaign.FILM
) -> DataFrame:
    """Compute the film's share of screenings per export, business day and cinema."""
    stats = aggregate_daily_stats(counted(Dataset(spark, data_dir).screenings()), film)
    share = report_percent("session", "cinema_session")
    return stats.drop("bo", "people", "seats").withColumn("session_percent", share)


def round_half_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round every exported row's ticket price using the report's half-even rounding."""
    df = _read_exports(spark, data_dir, "bo", "people").withColumn(
        "price", safe_divide("bo", "people")
    )
    return df.withColumn("rounded_price", rounded("price", 2))


def _read_exports(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    exports = Dataset(spark, data_dir).table("screening_exports")
    return exports.select("file_name", "screening_id", *columns)


def _read_film_feed(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return (
        Dataset(spark, data_dir).table(FILM_SHEET.feed_table).select("row_id", *columns)
    )
