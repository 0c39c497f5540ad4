"""Backtest admissions projections for past campaigns using the campaigns that preceded them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, datediff, expr, max_by, struct

from marquee.dataset import Dataset
from marquee.functions.metrics import null_to_zero, safe_divide, sum_columns
from marquee.operators.roster import is_own
from marquee.operators.skew import lookup_join
from marquee.workspace import written

FILM_SLOT_KEY = ["film_name", "fetch_date", "film_date"]
_TOTAL_COLUMNS = ["cinemas", "sold", "final_people"]


def build_backtest_cases(history: DataFrame, statements: DataFrame) -> DataFrame:
    """Join each own cinema's snapshot pre-sales (`sold`) to its latest reported `final_people`."""
    join_keys = ["film_name", "film_date", "cinema_code"]
    finals = statements.groupBy(*join_keys).agg(
        max_by("people", "statement_id").alias("final_people")
    )
    return (
        history.filter(is_own() & (col("session") > 0) & col("people").isNotNull())
        .groupBy(*FILM_SLOT_KEY, "cinema_code")
        .agg(F.max("people").alias("sold"))
        .join(finals.dropna(subset="final_people"), join_keys)
    )


def with_historical_growth(slots: DataFrame) -> DataFrame:
    """Add the count (`precedents`) and `growth` of other films' past cases at equal lead time."""
    with_totals = _with_historical_totals(slots, ["days_ahead"], "every").join(
        _with_historical_totals(slots, ["days_ahead", "film_name"], "own").select(
            *FILM_SLOT_KEY, "own"
        ),
        FILM_SLOT_KEY,
    )
    case_count, sold, final = (
        col(f"every.{name}") - col(f"own.{name}") for name in _TOTAL_COLUMNS
    )
    growth = safe_divide(final, sold).alias("growth")
    return with_totals.select(*slots.columns, case_count.alias("precedents"), growth)


def campaign_backtest(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Backtest past campaigns and report the error of projections based on earlier films."""
    data = Dataset(spark, data_dir, warehouse)
    cases = written(build_backtest_cases(data.history(), data.table("campaign_finals")))
    slots = cases.groupBy(
        *FILM_SLOT_KEY, datediff("film_date", "fetch_date").alias("days_ahead")
    )
    slots = written(
        slots.agg(count("*").alias("cinemas"), *sum_columns("sold", "final_people"))
    )
    slots = written(with_historical_growth(slots))
    projected = lookup_join(
        cases, slots.select(*FILM_SLOT_KEY, "growth"), FILM_SLOT_KEY, ["cinema_code"]
    )
    errors = projected.groupBy(*FILM_SLOT_KEY).agg(
        expr("avg(abs(sold * growth - final_people)) AS projected_error"),
        expr("avg(abs(double(sold) - final_people)) AS naive_error"),
    )
    return slots.join(errors, FILM_SLOT_KEY)


def _with_historical_totals(
    slots: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    """Add a struct of running totals per `keys` over the slots that played before the run date."""
    outcomes = slots.select(
        *keys, date_add("film_date", 1).alias("fetch_date"), *_TOTAL_COLUMNS
    )
    timeline = outcomes.unionByName(
        slots.select(*keys, "fetch_date"), allowMissingColumns=True
    )
    window = Window.partitionBy(*keys).orderBy("fetch_date")
    totals = struct(
        *(null_to_zero(F.sum(name).over(window)).alias(name) for name in _TOTAL_COLUMNS)
    )
    totals_by_date = timeline.groupBy(*keys, "fetch_date").agg(
        *sum_columns(*_TOTAL_COLUMNS)
    )
    totals_by_date = totals_by_date.select(
        *keys, "fetch_date", totals.alias(output_col)
    )
    return lookup_join(
        slots, totals_by_date, [*keys, "fetch_date"], spread_by=["film_name"]
    )
