"""Jobs that build the comparison of own cinemas and competitors."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marquee import campaign
from marquee.dataset import Dataset
from marquee.operators.calendar import collect_distinct_dates
from marquee.operators.comparison import (
    conform_to_snapshot_schema,
    combine_comparison_rows,
    compare_all_films,
    build_competitor_rows,
    select_film_measures,
    build_own_rows_from_stats,
)
from marquee.operators.screenings import counted, aggregate_daily_stats, is_film
from marquee.sinks.table import Warehouse
from marquee.workspace import run_concurrently


def own_daily_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = campaign.RUN_DATE,
    film: str = campaign.FILM,
) -> DataFrame:
    """Return the film's metrics and the all-film screening count per cinema and report date."""
    data = Dataset(spark, data_dir)
    return aggregate_daily_stats(
        data.calendar([run_date]).keep(counted(data.screenings([run_date]))), film
    )


def presale_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = campaign.RUN_DATE,
    film: str = campaign.FILM,
) -> DataFrame:
    """Compare the film's pre-sales at each active own cinema with those of its competitors."""
    return conform_to_snapshot_schema(
        Dataset(spark, data_dir).comparison(film, [run_date])
    )


def all_films_comparison(
    spark: SparkSession, data_dir: str, *, run_date: date = campaign.RUN_DATE
) -> DataFrame:
    """Build the comparison for every film, in the peer groups where any cinema shows it."""
    data = Dataset(spark, data_dir)
    return conform_to_snapshot_schema(
        compare_all_films(
            data.roster(), data.calendar([run_date]), data.facts([run_date])
        )
    )


def backfill_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    film: str = campaign.FILM,
    dates_per_write: int = 31,
    warehouse: str | None = None,
) -> DataFrame:
    """Backfill the film's comparison for every run date that has an export.

    Each raw table is read once to stage its metrics by run date. The comparison is then built and
    written in batches of `dates_per_write` run dates, and a restart skips dates already written.
    Multiple films can share the table.
    """
    data = Dataset(spark, data_dir)
    table = Warehouse(spark, warehouse).table("backfilled_comparisons")
    completed_dates = (
        collect_distinct_dates(table.read().filter(is_film(film)))
        if table.exists
        else []
    )
    remaining_dates = (
        sorted(set(data.calendar().run_dates()) - set(completed_dates))
        if completed_dates
        else None
    )
    stats, films, totals = map(Warehouse(spark).table, ("stats", "films", "totals"))
    roster, *_ = run_concurrently(
        spark,
        data.roster,
        lambda: stats.append(
            aggregate_daily_stats(data.screenings(remaining_dates), film)
        ),
        lambda: films.append(
            select_film_measures(data.competitor_films(remaining_dates, film))
        ),
        lambda: totals.append(
            data.competitor_totals(remaining_dates).drop("compete_cinema_name")
        ),
    )
    staged_dates = stats.days()
    for start in range(0, max(len(staged_dates), 1), dates_per_write):
        batch_dates = staged_dates[start : start + dates_per_write]
        calendar = data.calendar(batch_dates)
        own_rows = build_own_rows_from_stats(roster, calendar, stats.read(batch_dates))
        competitor_rows = build_competitor_rows(
            roster, calendar, films.read(batch_dates), totals.read(batch_dates), film
        )
        table.append(
            conform_to_snapshot_schema(
                combine_comparison_rows(own_rows, competitor_rows, film)
            )
        )
    return table.read().filter(is_film(film))
