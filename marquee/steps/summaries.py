"""Steps that aggregate rows or prepare the history for the report."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from marquee import campaign
from marquee.dataset import Dataset
from marquee.functions.columns import collect_comma_separated
from marquee.operators.comparison import conform_to_snapshot_schema
from marquee.operators.reporting import (
    sort_for_report,
    apply_report_labels,
    union_new_snapshots,
)
from marquee.operators.screenings import (
    aggregate_cinema_totals,
    counted,
    aggregate_film_sales,
    is_film,
)


def agg_cinema_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sales of counted screenings per export, business day, cinema and film."""
    return aggregate_film_sales(counted(Dataset(spark, data_dir).screenings()))


def agg_cinema_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the screenings of all films per export, business day and cinema."""
    return aggregate_cinema_totals(counted(Dataset(spark, data_dir).screenings()))


def agg_string_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the business days on sale into a comma-separated string per export and cinema."""
    business_days = collect_comma_separated(col("film_date").cast("string")).alias(
        "business_days"
    )
    return (
        agg_cinema_total(spark, data_dir)
        .groupBy("fetch_date", "vista_cinema_name")
        .agg(business_days)
    )


def agg_snapshot_exists(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = campaign.RUN_DATE,
    film: str = campaign.FILM,
) -> DataFrame:
    """Count history rows in total, for the run date, and for the film's snapshot on that date."""
    is_run_date = col("fetch_date") == run_date
    snapshot_row_count = count_if(is_run_date & is_film(film))
    history = Dataset(spark, data_dir).table("report_history")
    return history.agg(
        count("*").alias("stored_rows"),
        count_if(is_run_date).alias("run_date_rows"),
        snapshot_row_count.alias("snapshot_rows"),
        (snapshot_row_count > 0).alias("snapshot_exists"),
    )


def union_history(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = campaign.RUN_DATE,
    film: str = campaign.FILM,
) -> DataFrame:
    """Preview the cumulative report without storing anything."""
    dataset = Dataset(spark, data_dir)
    snapshot = conform_to_snapshot_schema(dataset.comparison(film, [run_date]))
    return union_new_snapshots(dataset.table("report_history"), snapshot)


def order_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the history so that each own cinema is followed by its competitors."""
    return sort_for_report(Dataset(spark, data_dir).table("report_history"))


def project_report_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the report's column order and labels to the history."""
    return apply_report_labels(
        conform_to_snapshot_schema(Dataset(spark, data_dir).table("report_history"))
    )
