"""Steps that filter rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from marquee import campaign
from marquee.dataset import Dataset
from marquee.operators.calendar import SLOT_KEY
from marquee.operators.comparison import select_film_measures
from marquee.operators.feeds import FILM_SHEET, filter_tracked_competitors
from marquee.operators.screenings import counted, is_film, is_latest, is_open


def filter_business_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the screenings whose business day is reported on their export's run date."""
    dataset = Dataset(spark, data_dir)
    return dataset.calendar().keep(dataset.screenings())


def filter_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the screenings that are open for sale."""
    return Dataset(spark, data_dir).screenings().filter(is_open())


def filter_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the rows that the ticketing system flags as a screening's current version."""
    return Dataset(spark, data_dir).screenings().filter(is_latest())


def filter_film(
    spark: SparkSession, data_dir: str, *, film: str = campaign.FILM
) -> DataFrame:
    """Keep the screenings of one film, in any format."""
    return Dataset(spark, data_dir).screenings().filter(is_film(film))


def filter_active_cinemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only active own cinemas."""
    return Dataset(spark, data_dir).active_cinemas()


def report_dates(
    spark: SparkSession, data_dir: str, *, run_date: date = campaign.RUN_DATE
) -> DataFrame:
    """List the business days reported on a run date, each with its count of screenings on sale."""
    dataset = Dataset(spark, data_dir)
    screening_counts = counted(dataset.screenings([run_date])).groupBy(*SLOT_KEY)
    screening_counts = screening_counts.agg(count("*").alias("screenings"))
    return (
        dataset.calendar([run_date])
        .slots.join(screening_counts, SLOT_KEY, "left")
        .fillna(0)
    )


def filter_snapshot(
    spark: SparkSession, data_dir: str, *, run_date: date = campaign.RUN_DATE
) -> DataFrame:
    """Select competitor film measures for the report dates from the run date's snapshot only."""
    dataset = Dataset(spark, data_dir)
    return select_film_measures(
        dataset.calendar([run_date]).keep(dataset.competitor_films([run_date]))
    )


def semi_tracked_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the raw film feed rows whose competitor appears in the links table."""
    dataset = Dataset(spark, data_dir)
    return filter_tracked_competitors(
        dataset.table(FILM_SHEET.feed_table), dataset.table("competitor_links")
    )


def semi_active_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the links whose owner is an active own cinema."""
    return Dataset(spark, data_dir).active_links()
