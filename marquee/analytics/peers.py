"""Peer group analytics on the comparison for a single run date.

A peer group is an own cinema and its competitors on one business day. Groups are aggregated rather
than collected, so a cinema can have any number of competitors.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, floor, greatest, struct, when

from marquee import campaign
from marquee.dataset import Dataset
from marquee.functions.columns import all_positive
from marquee.functions.metrics import (
    ceil_div,
    null_to_zero,
    safe_divide,
    report_percent,
    report_price,
    sum_columns,
    total_yuan,
)
from marquee.operators.comparison import fill_missing_measures, build_own_rows
from marquee.operators.roster import LINK_KEY, is_own
from marquee.operators.screenings import is_film
from marquee.operators.skew import compute_exact_medians, sparse_salted_join
from marquee.workspace import checkpoint

PEER_GROUP_KEYS = ["film_date", "cinema_code"]
WEEKEND_DAYS = ("fri", "sat", "sun")


def rank_own_cinemas(comparison: DataFrame) -> DataFrame:
    """Compute each own cinema's rank, box office share and price index within its peer group."""
    sales = checkpoint(
        comparison.select(*PEER_GROUP_KEYS, "compete_cinema_code", "bo", "people")
    )
    own_sales = sales.filter(is_own()).select(
        *PEER_GROUP_KEYS, col("bo").alias("own_bo")
    )
    sort_key = struct(-col("bo"), "compete_cinema_code")
    group_stats = (
        sparse_salted_join(
            sales, own_sales, PEER_GROUP_KEYS, spread_by=["compete_cinema_code"]
        )
        .groupBy(*PEER_GROUP_KEYS, "own_bo")
        .agg(
            count_if(~is_own()).alias("competitors"),
            total_yuan("bo").alias("group_bo"),
            count_if(col("bo") > col("own_bo")).alias("ahead"),
            F.min(when(~is_own(), sort_key)).alias("best"),
            _own_cinema_value("people").alias("own_people"),
            F.sum(when(~is_own(), col("bo"))).alias("peer_bo"),
            F.sum(when(~is_own(), col("people"))).alias("peer_people"),
        )
    )
    both_have_sales = all_positive("own_bo", "own_people", "peer_bo", "peer_people")
    price_index = safe_divide(
        safe_divide("own_bo", "own_people"), safe_divide("peer_bo", "peer_people")
    )
    return group_stats.select(
        *PEER_GROUP_KEYS,
        "competitors",
        "own_bo",
        "group_bo",
        safe_divide("own_bo", "group_bo").alias("bo_share"),
        (col("ahead") + 1).cast("int").alias("bo_rank"),
        col("best.compete_cinema_code").alias("top_competitor"),
        when(both_have_sales, price_index).alias("price_index"),
    )


def peer_group_standing(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = campaign.RUN_DATE,
    film: str = campaign.FILM,
) -> DataFrame:
    """Rank each own cinema among its competitors by the film's box office."""
    return rank_own_cinemas(Dataset(spark, data_dir).comparison(film, [run_date]))


def aggregate_peer_screenings(comparison: DataFrame) -> DataFrame:
    """Return each group's own measures and summed screenings of competitors reporting a total."""
    is_reporting_peer = ~is_own() & (col("cinema_session") > 0)
    own_measures = ["people", "session", "cinema_session", "occupancy", "avg_session"]
    return comparison.groupBy(*PEER_GROUP_KEYS).agg(
        *(_own_cinema_value(name).alias(name) for name in own_measures),
        F.sum(when(is_reporting_peer, col("session"))).alias("peer_session"),
        F.sum(when(is_reporting_peer, col("cinema_session"))).alias("peer_total"),
    )


def headroom() -> Column:
    """Return the number of screenings a cinema can add without exceeding its baseline."""
    return greatest(floor("avg_session"), col("cinema_session")) - col("cinema_session")


def find_screening_shortfalls(comparison: DataFrame) -> DataFrame:
    """Find groups where the film's screening share is lower at the own cinema than at its peers."""
    numerator = col("cinema_session").cast("decimal(19,0)") * col("peer_session")
    shortfall = ceil_div(numerator, col("peer_total")) - col("session")
    measures = ["session", "cinema_session", "occupancy", "peer_session", "peer_total"]
    return (
        aggregate_peer_screenings(comparison)
        .select(
            *PEER_GROUP_KEYS,
            *measures,
            shortfall.alias("shortfall"),
            headroom().alias("headroom"),
        )
        .filter(col("shortfall") > 0)
    )


def underscheduled_cinemas(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = campaign.RUN_DATE,
    film: str = campaign.FILM,
) -> DataFrame:
    """List own cinemas that give the film a smaller share of screenings than their competitors."""
    return find_screening_shortfalls(
        Dataset(spark, data_dir).comparison(film, [run_date])
    )


def pivot_weekend_comparison(comparison: DataFrame, friday: date) -> DataFrame:
    """Pivot Friday to Sunday into columns per roster row. Weekend ratios use sums, not means."""
    days = {
        name: friday + timedelta(days=offset)
        for offset, name in enumerate(WEEKEND_DAYS)
    }

    def pivot_by_day(measure: str, suffix: str) -> list[Column]:
        return [
            F.max(when(col("film_date") == day, col(measure))).alias(f"{name}_{suffix}")
            for name, day in days.items()
        ]

    weekend = comparison.filter(col("film_date").isin(*days.values()))
    return weekend.groupBy(*LINK_KEY).agg(
        *pivot_by_day("people", "people"),
        *pivot_by_day("session_percent", "percent"),
        *sum_columns("bo", "people", "session"),
        report_price(F.sum("bo"), F.sum("people")).alias("avg_price"),
        report_percent(F.sum("session"), F.sum("cinema_session")).alias(
            "session_percent"
        ),
    )


def opening_weekend_sheet(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = campaign.RUN_DATE,
    film: str = campaign.FILM,
    friday: date = campaign.OPENING_FRIDAY,
) -> DataFrame:
    """Pivot the opening weekend by day for each cinema and competitor, with totals."""
    return pivot_weekend_comparison(
        Dataset(spark, data_dir).comparison(film, [run_date]), friday
    )


def get_past_campaigns(history: DataFrame, run_date: date, film: str) -> DataFrame:
    """Return other films' admissions before the run date, by own cinema and `days_ahead`."""
    is_comparable = is_own() & ~is_film(film) & (col("fetch_date") < run_date)
    return (
        history.filter(is_comparable & (col("session") > 0) & col("people").isNotNull())
        .groupBy("cinema_code", "film_name", "fetch_date", "film_date")
        .agg(F.max("people").alias("past_people"))
        .select("cinema_code", _days_ahead(), "past_people")
    )


def compute_historical_medians(past_campaigns: DataFrame) -> DataFrame:
    medians = compute_exact_medians(
        past_campaigns, ["cinema_code", "days_ahead"], "past_people"
    )
    return medians.select(
        "cinema_code",
        "days_ahead",
        col("value_count").alias("past_rows"),
        (col("lower_median") / 2 + col("upper_median") / 2).alias("past_median"),
    )


def compare_with_past_campaigns(
    own_rows: DataFrame, past_campaigns: DataFrame
) -> DataFrame:
    """Compare one run date's `own_rows` with `past_campaigns` by cinema and lead time."""
    join_keys = ["cinema_code", "days_ahead"]
    current_sales = checkpoint(
        own_rows.select(*PEER_GROUP_KEYS, _days_ahead(), "people")
    )
    outperformed_counts = (
        sparse_salted_join(
            past_campaigns, current_sales, join_keys, spread_by=["past_people"]
        )
        .groupBy(*join_keys)
        .agg(count_if(col("past_people") < col("people")).alias("beaten"))
    )
    return (
        current_sales.join(
            compute_historical_medians(past_campaigns), join_keys, "left"
        )
        .join(outperformed_counts, join_keys, "left")
        .select(
            *current_sales.columns,
            null_to_zero("past_rows").alias("past_rows"),
            null_to_zero("beaten").alias("beaten"),
            "past_median",
            safe_divide("people", "past_median").alias("pace"),
        )
    )


def campaign_benchmark(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = campaign.RUN_DATE,
    film: str = campaign.FILM,
    warehouse: str | None = None,
) -> DataFrame:
    """Compare each own cinema's pre-sales with those of earlier films at the same lead time."""
    dataset = Dataset(spark, data_dir, warehouse)
    own_rows = build_own_rows(
        dataset.roster(),
        dataset.calendar([run_date]),
        dataset.screenings([run_date]),
        film,
    )
    past_campaigns = get_past_campaigns(dataset.history(), run_date, film)
    return compare_with_past_campaigns(fill_missing_measures(own_rows), past_campaigns)


def _own_cinema_value(col_name: str) -> Column:
    return F.max(when(is_own(), col(col_name)))


def _days_ahead() -> Column:
    return datediff("film_date", "fetch_date").alias("days_ahead")
