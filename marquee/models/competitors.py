"""Estimate pre-sales for competitors whose feed has not arrived."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, greatest, lag, lit, log1p, struct

from marquee import campaign
from marquee.dataset import Dataset
from marquee.models.regression import MAX_GROWTH, fit_growth_model
from marquee.operators.calendar import Calendar
from marquee.operators.feeds import COMPETITOR_DAY_KEY, FILM_SHEET
from marquee.operators.screenings import is_film
from marquee.workspace import checkpoint


def estimate_presales(
    films: DataFrame,
    calendar: Calendar,
    run_date: date,
    film: str,
    max_growth: float = MAX_GROWTH,
) -> DataFrame:
    """Extrapolate each competitor's last known admissions along a booking curve.

    The curve is fitted to successive snapshots of all films before the run date, with a correction
    for this film: an anticipated release sells earlier, and then more slowly, than other films.
    """
    presales = checkpoint(
        films.filter(col("people") >= 0).select(*FILM_SHEET.key, "people")
    )
    history = presales.filter(col("fetch_date") < run_date)
    snapshot = struct(
        col("fetch_date").alias("last_fetch_date"), col("people").alias("last_people")
    )

    series_window = Window.partitionBy("compete_cinema_code", "film_name", "film_date")
    snapshot_pairs = (
        history.withColumn(
            "last", lag(snapshot).over(series_window.orderBy("fetch_date"))
        )
        .filter(col("last").isNotNull())
        .select(*presales.columns, "last.*")
    )
    estimate = fit_growth_model(
        snapshot_pairs, _curve_features(film), "last_people", "people", max_growth
    )

    latest_snapshots = (
        history.filter(is_film(film))
        .groupBy("compete_cinema_code", "film_name", "film_date")
        .agg(F.max(snapshot).alias("last"))
        .select("*", "last.*", lit(run_date).alias("fetch_date"))
    )
    actuals = presales.filter(is_film(film)).selectExpr(
        *COMPETITOR_DAY_KEY, "people AS actual_people"
    )
    return (
        calendar.keep(latest_snapshots)
        .join(actuals, COMPETITOR_DAY_KEY, "left")
        .select(
            "compete_cinema_code",
            "film_date",
            "last_fetch_date",
            "last_people",
            "actual_people",
            estimate.alias("estimated_people"),
        )
    )


def estimate_competitor_presales(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = campaign.RUN_DATE,
    film: str = campaign.FILM,
    max_growth: float = MAX_GROWTH,
) -> DataFrame:
    """Estimate competitors' admissions on the run date using only earlier snapshots."""
    data = Dataset(spark, data_dir)
    calendar = data.calendar([run_date])
    return estimate_presales(
        data.competitor_films(), calendar, run_date, film, max_growth
    )


def _curve_features(film: str) -> list[Column]:
    """Return the linear and log drop in lead time between snapshots, plus film interactions."""
    previous_lead, current_lead = (
        greatest(datediff("film_date", date_col), lit(0))
        for date_col in ("last_fetch_date", "fetch_date")
    )
    lead_deltas = [
        previous_lead - current_lead,
        log1p(previous_lead) - log1p(current_lead),
    ]
    return [
        *lead_deltas,
        *(is_film(film).cast("int") * feature for feature in lead_deltas),
    ]
