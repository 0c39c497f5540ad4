"""Steps that join the roster, calendar and measures. Missing measures are null."""

from pyspark.sql import DataFrame, SparkSession

from marquee import campaign
from marquee.dataset import Dataset
from marquee.operators import comparison
from marquee.operators.roster import union_peers
from marquee.operators.screenings import (
    aggregate_cinema_totals,
    counted,
    aggregate_film_sales,
    is_film,
)


def cross_report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross join own cinemas and links with the business days of each run date."""
    dataset = Dataset(spark, data_dir)
    return dataset.calendar().repeat(dataset.roster().rows())


def project_run_columns(
    spark: SparkSession, data_dir: str, *, film: str = campaign.FILM
) -> DataFrame:
    """Add run date, business day and film to every roster row, before measures are joined."""
    return comparison.with_film_name(cross_report_dates(spark, data_dir), film)


def join_own_film_stats(
    spark: SparkSession, data_dir: str, *, film: str = campaign.FILM
) -> DataFrame:
    """Join active cinemas to the film's sales per slot, matching on their ticketing name."""
    dataset = Dataset(spark, data_dir)
    sales = aggregate_film_sales(counted(dataset.screenings())).filter(is_film(film))
    return comparison.join_own_measures(
        dataset.calendar().repeat(dataset.active_cinemas()), sales
    )


def join_own_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join active cinemas to their screening counts across all films per slot."""
    dataset = Dataset(spark, data_dir)
    totals = aggregate_cinema_totals(counted(dataset.screenings()))
    return comparison.join_own_measures(
        dataset.calendar().repeat(dataset.active_cinemas()), totals
    )


def join_own_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join active cinemas to their screening baselines."""
    return Dataset(spark, data_dir).roster().cinemas


def join_competitor_film_stats(
    spark: SparkSession, data_dir: str, *, film: str = campaign.FILM
) -> DataFrame:
    """Join each link to its competitor's measures for the film per slot."""
    dataset = Dataset(spark, data_dir)
    measures = comparison.select_film_measures(dataset.competitor_films(film=film))
    return comparison.join_competitor_measures(
        dataset.calendar().repeat(dataset.active_links()), measures
    )


def join_competitor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each link to its competitor's screening count across all films per slot."""
    dataset = Dataset(spark, data_dir)
    measures = comparison.select_total_measures(dataset.competitor_totals())
    return comparison.join_competitor_measures(
        dataset.calendar().repeat(dataset.active_links()), measures
    )


def join_competitor_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each link to its competitor's baseline, not its owner's."""
    return Dataset(spark, data_dir).roster().competitors


def project_conform(
    spark: SparkSession, data_dir: str, *, film: str = campaign.FILM
) -> DataFrame:
    """Conform own cinemas' measures to the competitor schema, with occupancy instead of seats."""
    dataset = Dataset(spark, data_dir)
    return comparison.build_own_rows(
        dataset.roster(), dataset.calendar(), dataset.screenings(), film
    )


def union_own_competitor(
    spark: SparkSession, data_dir: str, *, film: str = campaign.FILM
) -> DataFrame:
    """Union own and competitor rows, leaving missing measures null rather than zero."""
    dataset = Dataset(spark, data_dir)
    roster = dataset.roster()
    calendar = dataset.calendar()
    facts = dataset.facts(film=film)
    return union_peers(
        comparison.build_own_rows(roster, calendar, facts.screenings, film),
        comparison.build_competitor_rows(
            roster, calendar, facts.films, facts.totals, film
        ),
    )
