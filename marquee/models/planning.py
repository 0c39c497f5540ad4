"""Recommend how many screenings of the film each own cinema should schedule.

Expected demand determines how many screenings the film can fill. If competitors schedule more, the
target is the midpoint of the two. The plan never removes a screening that is on sale, and additions
are capped by the headroom under the cinema's baseline.
"""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    floor,
    greatest,
    least,
    lit,
    unix_date,
    when,
)

from marquee import campaign
from marquee.analytics.peers import (
    PEER_GROUP_KEYS,
    headroom,
    get_past_campaigns,
    compute_historical_medians,
    aggregate_peer_screenings,
)
from marquee.dataset import Dataset
from marquee.functions.metrics import null_to_zero, safe_divide, total
from marquee.models.regression import MAX_GROWTH, clamp
from marquee.operators.calendar import collect_distinct_dates
from marquee.operators.screenings import counted, aggregate_film_sales, is_film
from marquee.operators.skew import lookup_join, sparse_salted_join
from marquee.workspace import checkpoint, create_local_df, run_concurrently

# Weight of a cinema's history with earlier films, as an equivalent number of screenings on sale.
PRIOR_WEIGHT = 1
# Fallback hall size for a cinema that has not appeared in any export yet.
DEFAULT_HALL_SIZE = 130


def estimate_remaining_growth(
    sales: DataFrame,
    film: str,
    lead_times: Sequence[int],
    max_growth: float = MAX_GROWTH,
) -> DataFrame:
    """Estimate the remaining admissions `growth` for each lead time (`days_ahead`).

    Day-over-day growth is measured on `aggregate_film_sales` output, for this film at each lead
    time. Lead times not yet observed fall back to the film's overall rate. Other films are the last
    resort, because an anticipated release sells earlier and more slowly. Growth is clamped between
    1 and `max_growth`.
    """
    series_window = Window.partitionBy("vista_cinema_name", "film_name", "film_date")
    per_screening = safe_divide("people", "session").cast("decimal(28,4)")
    next_day_window = series_window.orderBy(unix_date("fetch_date")).rangeBetween(1, 1)
    next_per_screening = F.max(per_screening).over(next_day_window)
    snapshot_pairs = sales.select(
        "*", per_screening.alias("before"), next_per_screening.alias("after")
    ).filter("after IS NOT NULL AND film_date >= fetch_date")

    def growth_rate(condition: Column) -> Column:
        return safe_divide(
            *(F.sum(when(condition, col(name))) for name in ("after", "before"))
        )

    max_lead = max(lead_times, default=0)
    by_lead = snapshot_pairs.rollup(
        least(datediff("film_date", "fetch_date"), lit(max_lead + 1))
    )
    rates = by_lead.agg(growth_rate(is_film(film)), growth_rate(lit(True))).collect()
    film_rates, global_rates = (
        {row[0]: row[index] for row in rates} for index in (1, 2)
    )
    daily_rates = [
        max(
            film_rates.get(lead)
            or film_rates.get(None)
            or global_rates.get(lead)
            or global_rates.get(None)
            or 1.0,
            1.0,
        )
        for lead in range(max_lead + 1)
    ]
    factors = (math.prod(daily_rates[: max(lead + 1, 0)]) for lead in lead_times)
    rows = [
        (lead, float(min(factor, max_growth)))
        for lead, factor in zip(lead_times, factors)
    ]
    return create_local_df(sales.sparkSession, rows, "days_ahead int, growth double")


def estimate_hall_sizes(sales: DataFrame, cinemas: DataFrame) -> DataFrame:
    sizes = sales.groupBy("vista_cinema_name").agg(
        safe_divide(F.sum("seats"), F.sum("session")).alias("hall_size")
    )
    joined = sparse_salted_join(
        cinemas, sizes, ["vista_cinema_name"], spread_by=["cinema_code"]
    )
    return joined.filter(col("hall_size") > 1).select("cinema_code", "hall_size")


def with_expected_admissions(
    groups: DataFrame, medians: DataFrame, growth_factors: DataFrame
) -> DataFrame:
    """Add expected final admissions to the `aggregate_peer_screenings` output for one run date.

    Pre-sales from few screenings are noisy, so they are blended with the cinema's historical
    median, scaled by the chain-wide ratio of current to historical admissions for that day.
    """
    clamped = groups.withColumn("people", greatest("people", lit(0)))
    with_medians = checkpoint(
        clamped.join(medians, ["cinema_code", "days_ahead"], "left")
    )
    people_with_history = when(col("past_median").isNotNull(), col("people"))
    chain_pace = with_medians.groupBy("days_ahead").agg(
        safe_divide(total(people_with_history), F.sum("past_median")).alias(
            "chain_pace"
        )
    )

    people = col("people")
    session = col("session")
    prior = coalesce(col("past_median") * col("chain_pace"), people)
    blended = (people * session + prior * PRIOR_WEIGHT) / (session + PRIOR_WEIGHT)
    per_lead = chain_pace.join(growth_factors, "days_ahead")
    return lookup_join(
        with_medians, per_lead, ["days_ahead"], spread_by=["cinema_code"]
    ).withColumn("expected_people", greatest(blended * col("growth"), lit(0.0)))


def plan_screenings(
    groups: DataFrame, hall_sizes: DataFrame, target_fill: float
) -> DataFrame:
    """Derive a recommended screening count and reason from `with_expected_admissions` output."""
    seats = coalesce("hall_size", lit(DEFAULT_HALL_SIZE))
    daily_capacity = col("cinema_session") + headroom()
    estimates = groups.join(hall_sizes, "cinema_code", "left").select(
        *PEER_GROUP_KEYS,
        "people",
        "session",
        "cinema_session",
        "expected_people",
        F.round(col("expected_people") / (seats * target_fill))
        .cast("bigint")
        .alias("by_demand"),
        F.round(daily_capacity * safe_divide("peer_session", "peer_total"))
        .cast("bigint")
        .alias("by_peers"),
        headroom().alias("headroom"),
    )
    session = col("session")
    by_demand = col("by_demand")
    target = greatest(by_demand, floor((by_demand + null_to_zero("by_peers")) / 2))
    recommended = clamp(target, session, session + col("headroom"))
    reason = (
        when(target <= session, "enough")
        .when(target > recommended, "limited_by_baseline")
        .when(target > by_demand, "match_competitors")
        .otherwise("meet_demand")
    )
    return estimates.withColumns({"recommended_session": recommended, "reason": reason})


def recommend_screening_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = campaign.RUN_DATE,
    film: str = campaign.FILM,
    target_fill: float = 0.4,
    max_growth: float = MAX_GROWTH,
) -> DataFrame:
    """Recommend each own cinema's daily screenings of the film, using data as of the run date."""
    data = Dataset(spark, data_dir)
    screenings = counted(data.screenings()).filter(col("fetch_date") <= run_date)
    sales, groups = run_concurrently(
        spark,
        lambda: checkpoint(aggregate_film_sales(screenings).drop("bo")),
        lambda: checkpoint(
            aggregate_peer_screenings(data.comparison(film, [run_date]))
        ),
    )
    lead_times = [
        (day - run_date).days for day in collect_distinct_dates(groups, "film_date")
    ]
    expected = with_expected_admissions(
        groups.withColumn("days_ahead", datediff("film_date", lit(run_date))),
        compute_historical_medians(
            get_past_campaigns(data.table("report_history"), run_date, film)
        ),
        estimate_remaining_growth(sales, film, lead_times, max_growth),
    )
    return plan_screenings(
        expected, estimate_hall_sizes(sales, data.active_cinemas()), target_fill
    )
