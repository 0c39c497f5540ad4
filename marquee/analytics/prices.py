"""Ticket price distribution, outliers and elasticity for played screenings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    covar_pop,
    log,
    percentile_approx,
    var_pop,
    when,
)

from marquee.dataset import Dataset
from marquee.functions.columns import all_positive
from marquee.functions.metrics import safe_divide
from marquee.operators.screenings import filter_titled_screenings
from marquee.operators.skew import lookup_join, compute_exact_medians
from marquee.operators.states import get_played_states
from marquee.workspace import checkpoint, written

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
# For a film with n prices, an estimate's rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# Below this sum of squares, a film's prices are treated as constant within cinemas.
MIN_PRICE_VARIATION = 1e-6


def find_price_outliers(states: DataFrame, factor: int) -> DataFrame:
    """Find played states priced over `factor` times above or below their cinema's exact median."""
    price_fen = call_function("div", col("bo") * 100, col("people")).alias("price_fen")
    columns = [
        "fetch_date",
        "screening_id",
        "vista_cinema_name",
        "film_name",
        "show_time",
        "people",
    ]
    with_sales = get_played_states(states).filter(all_positive("bo", "people"))
    prices = checkpoint(with_sales.select(*columns, price_fen))
    medians = written(
        compute_exact_medians(
            prices, ["vista_cinema_name"], "price_fen", prices.count()
        )
    )
    price = col("price_fen")
    median = col("lower_median")
    return (
        lookup_join(prices, medians, ["vista_cinema_name"], spread_by=["screening_id"])
        .filter((price > median * factor) | (price * factor < median))
        .select(*prices.columns, median.alias("median_fen"))
    )


def ticket_price_outliers(
    spark: SparkSession, data_dir: str, *, factor: int = 3
) -> DataFrame:
    """Find screenings priced far from their cinema's median, suggesting pricing or entry errors."""
    return find_price_outliers(Dataset(spark, data_dir).states(), factor)


def compute_price_quantiles(screenings: DataFrame) -> DataFrame:
    """Estimate each film's price quantiles, using mergeable sketches to avoid a sort."""
    price = safe_divide("bo", "people")
    quantiles = percentile_approx(price, list(QUANTILES.values()), QUANTILE_ACCURACY)
    with_sales = filter_titled_screenings(
        screenings.filter(all_positive("bo", "people"))
    )
    return with_sales.groupBy("film_name").agg(
        count("*").alias("session"),
        F.min(price).alias("min_price"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        F.max(price).alias("max_price"),
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ticket price quantiles per film over all played screenings."""
    return compute_price_quantiles(Dataset(spark, data_dir).played())


def estimate_price_elasticities(
    screenings: DataFrame, min_screenings: int
) -> DataFrame:
    """Fit each film's OLS slope of log occupancy on log price, with cinema fixed effects.

    Centred sums are computed as variance or covariance times the count, so one pass is enough.
    """
    log_price = log(safe_divide("bo", "people"))
    log_occupancy = log(safe_divide("people", "seats"))
    cinema_stats = (
        filter_titled_screenings(
            screenings.filter(all_positive("bo", "people", "seats"))
        )
        .groupBy("film_name", "vista_cinema_name")
        .agg(
            count("*").alias("session"),
            (var_pop(log_price) * count("*")).alias("squares"),
            (covar_pop(log_price, log_occupancy) * count("*")).alias("products"),
        )
    )
    slope = safe_divide(F.sum("products"), F.sum("squares"))
    elasticities = cinema_stats.groupBy("film_name").agg(
        F.sum("session").alias("session"),
        count("*").alias("cinemas"),
        when(F.sum("squares") >= MIN_PRICE_VARIATION, slope).alias("elasticity"),
    )
    return elasticities.filter(col("session") >= min_screenings)


def price_response(
    spark: SparkSession, data_dir: str, *, min_screenings: int = 30
) -> DataFrame:
    """Estimate each film's price elasticity of occupancy from within-cinema price variation."""
    return estimate_price_elasticities(
        Dataset(spark, data_dir).played(), min_screenings
    )
