"""Predict final admissions and closure risk for screenings on sale for the next day.

A case is an open screening state one day ahead. Its label arrives in the export two days later, so
to avoid leakage, models train only on cases from at least two days before the first prediction.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    expr,
    least,
    lit,
    log,
    log1p,
    when,
)

from marquee import campaign
from marquee.dataset import Dataset
from marquee.functions.dates import is_evening, is_weekend
from marquee.models.regression import MAX_GROWTH, fit_growth_model, fit_linear_predictor
from marquee.operators.screenings import is_open
from marquee.operators.states import STATE_KEY
from marquee.schemas import STATUS_CLOSED
from marquee.workspace import checkpoint

OUTCOME_LAG_DAYS = 2

_EXCLUDED_CASE_COLUMNS = ["vista_cinema_name", "film_name", "bo"]


def build_labelled_cases(states: DataFrame) -> DataFrame:
    """Return cases labelled with `final_people` and `closed`. Unknown labels are null."""
    # States are already sorted by date. A range frame on the date (SQL only) avoids another sort.
    outcome_window = f"""
        PARTITION BY screening_id ORDER BY fetch_date
        RANGE BETWEEN {OUTCOME_LAG_DAYS} FOLLOWING AND {OUTCOME_LAG_DAYS} FOLLOWING"""
    outcomes = {
        "final_people": expr(f"max(people) OVER ({outcome_window})"),
        "closed": expr(f"max(status <=> '{STATUS_CLOSED}') OVER ({outcome_window})"),
    }
    on_sale = is_open() & (col("people") >= 0) & (col("seats") > 0)
    return (
        states.withColumns(outcomes)
        .filter(on_sale & (col("days_ahead") == 1))
        .select(*STATE_KEY, "film_date", "show_time", "people", "seats", *outcomes)
    )


def forecast_admissions(
    cases: DataFrame, predict_from: date, max_growth: float = MAX_GROWTH
) -> DataFrame:
    """Extrapolate pre-sales using growth fitted on past screenings, capped at hall capacity."""
    train_df, predict_df = _split_train_predict(cases, predict_from)
    labelled_df = train_df.filter(col("final_people") >= 0)
    estimate = fit_growth_model(
        labelled_df, _feature_columns(), "people", "final_people", max_growth
    )
    # Skip the cap if sales already exceed the seat count, as the recorded capacity must be wrong.
    capacity = when(col("people") <= col("seats"), col("seats"))
    return predict_df.select(
        "fetch_date",
        "screening_id",
        "people",
        "seats",
        "final_people",
        least(estimate, capacity).alias("predicted_people"),
    )


def forecast_final_admissions(
    spark: SparkSession,
    data_dir: str,
    *,
    predict_from: date = campaign.FIRST_FORECAST_DATE,
    max_growth: float = MAX_GROWTH,
) -> DataFrame:
    """Predict each screening's final admissions from its pre-sales the day before."""
    cases = build_labelled_cases(
        Dataset(spark, data_dir).states(without=_EXCLUDED_CASE_COLUMNS)
    )
    return forecast_admissions(cases, predict_from, max_growth)


def predict_closure_risk(cases: DataFrame, predict_from: date) -> DataFrame:
    """Predict closure probability with logistic regression.

    Falls back to Laplace's rule of succession unless the training data contains both classes.
    """
    train_df, predict_df = _split_train_predict(cases, predict_from)
    labelled_df = train_df.filter(col("closed").isNotNull())
    log_odds = fit_linear_predictor(
        labelled_df, _feature_columns(), col("closed"), family="binomial"
    )
    if log_odds is None:
        probability = lit(
            labelled_df.agg((count_if("closed") + 1) / (count("*") + 2)).first()[0]
        )
    else:
        probability = 1 / (1 + exp(-log_odds))
    return predict_df.select(
        "fetch_date", "screening_id", "closed", probability.alias("probability")
    )


def predict_closed_screenings(
    spark: SparkSession,
    data_dir: str,
    *,
    predict_from: date = campaign.FIRST_FORECAST_DATE,
) -> DataFrame:
    """Estimate the probability that a screening on sale for tomorrow will be closed."""
    cases = build_labelled_cases(
        Dataset(spark, data_dir).states(without=_EXCLUDED_CASE_COLUMNS)
    )
    return predict_closure_risk(cases, predict_from)


def _split_train_predict(
    cases: DataFrame, predict_from: date
) -> tuple[DataFrame, DataFrame]:
    cases = checkpoint(cases)
    is_training = col("fetch_date") <= predict_from - timedelta(days=OUTCOME_LAG_DAYS)
    return cases.filter(is_training), cases.filter(col("fetch_date") >= predict_from)


def _feature_columns() -> list[Column]:
    """Return features derived only from the case's own export."""
    return [
        log1p("people"),
        col("people") == 0,
        log("seats"),
        col("seats") == 1,
        is_weekend("film_date"),
        is_evening("show_time"),
    ]
