"""Multiplicative model: admissions = seats * cinema effect * film effect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from marquee.dataset import Dataset
from marquee.functions.columns import all_positive
from marquee.functions.metrics import sum_columns
from marquee.operators.screenings import sales_aggregates, filter_titled_screenings
from marquee.operators.skew import iterative_join
from marquee.workspace import written

CINEMA, FILM = "vista_cinema_name", "film_name"
_ITERATIONS_PER_CHECKPOINT = 5


def fit_effects(screenings: DataFrame, sweeps: int) -> DataFrame:
    """Fit cinema and film effects by alternating updates, with film effects initialised to 1.

    The model needs only sums per cinema and film, so the screenings are read once.
    """
    if sweeps < 1:
        raise ValueError("at least one sweep is needed")
    valid_screenings = filter_titled_screenings(
        screenings.filter(all_positive("people", "seats"))
    )
    sales = written(
        valid_screenings.groupBy(CINEMA, FILM).agg(*sales_aggregates()).drop("bo")
    )
    cinema_effects = _refit_effects(sales.withColumn("effect", lit(1.0)), CINEMA)
    for iteration in range(2, sweeps + 1):
        film_effects = _refit_effects(_with_effect(sales, cinema_effects, CINEMA), FILM)
        cinema_effects = _refit_effects(_with_effect(sales, film_effects, FILM), CINEMA)
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == sweeps:
            cinema_effects = written(cinema_effects)
    film_effects = _refit_effects(_with_effect(sales, cinema_effects, CINEMA), FILM)
    return _label_effects(cinema_effects, "cinema", CINEMA).unionByName(
        _label_effects(film_effects, "film", FILM)
    )


def film_and_cinema_effects(
    spark: SparkSession, data_dir: str, *, sweeps: int = 10
) -> DataFrame:
    """Estimate film and cinema effects on occupancy, each controlling for the other."""
    return fit_effects(Dataset(spark, data_dir).played(), sweeps)


def _with_effect(sales: DataFrame, effects: DataFrame, key: str) -> DataFrame:
    return iterative_join(
        sales, effects.select(key, "effect"), [key], spread_by=[CINEMA, FILM]
    )


def _refit_effects(sales: DataFrame, key: str) -> DataFrame:
    """Re-estimate the effect per `key`, holding the other factor's `effect` fixed."""
    return sales.groupBy(key).agg(
        *sum_columns("session", "people"),
        expr("sum(people) / sum(seats * effect) AS effect")
    )


def _label_effects(effects: DataFrame, kind: str, key: str) -> DataFrame:
    return effects.select(lit(kind).alias("kind"), "*").withColumnRenamed(key, "name")
