"""Trends in the competitor comparison across run dates.

Each run date restates its business days, so sales are compared across run dates, never summed.
Every window partition here is a single time series with at most one row per run date.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lag,
    last,
    struct,
    when,
)

from marquee import campaign
from marquee.dataset import Dataset
from marquee.functions.metrics import null_to_zero, safe_divide, sum_columns
from marquee.operators.calendar import (
    SLOT_KEY,
    Calendar,
    collect_distinct_dates,
    build_run_sequence,
)
from marquee.operators.comparison import compare_film
from marquee.operators.feeds import COMPETITOR_DAY_KEY
from marquee.operators.roster import LINK_KEY, Roster, is_own
from marquee.operators.skew import sparse_salted_join
from marquee.schemas import MONEY_SUM_TYPE
from marquee.workspace import checkpoint


def aggregate_by_side(comparison: DataFrame) -> DataFrame:
    """Sum measures per slot and side (own or competitor). Competitors must be deduplicated."""
    side = when(is_own(), "own").otherwise("competitor").alias("side")
    side_totals = comparison.groupBy(*SLOT_KEY, side).agg(
        count("*").alias("cinemas"),
        count_if(col("session") > 0).alias("showing"),
        *sum_columns("bo", "people", "session", "cinema_session"),
    )
    return side_totals.withColumns(
        {
            "avg_price": safe_divide("bo", "people"),
            "session_share": safe_divide("session", "cinema_session"),
        }
    )


def chain_versus_competitors(
    spark: SparkSession, data_dir: str, *, film: str = campaign.FILM
) -> DataFrame:
    """Compare the whole chain with all its competitors, counting a shared competitor once."""
    dataset = Dataset(spark, data_dir)
    roster = dataset.roster()
    # A competitor's measures are the same for every linked own cinema, so keep any one link.
    deduped_links = roster.competitors.dropDuplicates(["compete_cinema_code"])
    deduped_roster = Roster(roster.cinemas, deduped_links)
    calendar = dataset.calendar(dataset.export_dates())
    return aggregate_by_side(
        compare_film(deduped_roster, calendar, dataset.facts(film=film), film)
    )


def compute_snapshot_deltas(comparisons: DataFrame) -> DataFrame:
    """Compute deltas from each business day's previous snapshot. Refunds stay negative."""
    window = Window.partitionBy(*LINK_KEY, "film_date").orderBy("fetch_date")

    def compute_delta(col_name: str) -> Column:
        return col(col_name) - null_to_zero(lag(col_name).over(window))

    return comparisons.select(
        *SLOT_KEY,
        *LINK_KEY,
        lag("fetch_date").over(window).alias("previous_fetch_date"),
        "people",
        compute_delta("bo").cast(MONEY_SUM_TYPE).alias("bo_gain"),
        compute_delta("people").alias("people_gain"),
        compute_delta("session").alias("session_gain"),
    )


def presale_pickup(
    spark: SparkSession, data_dir: str, *, film: str = campaign.FILM
) -> DataFrame:
    """Report changes in sales and screenings between snapshots for each cinema and competitor."""
    dataset = Dataset(spark, data_dir)
    return compute_snapshot_deltas(dataset.comparison(film, dataset.export_dates()))


def find_competitor_lead_streaks(comparisons: DataFrame, min_runs: int) -> DataFrame:
    """Find maximal streaks of consecutive run dates on which a competitor leads in admissions."""
    admissions = checkpoint(
        comparisons.groupBy("fetch_date", *LINK_KEY).agg(
            F.sum("people").alias("people")
        )
    )
    run_dates = collect_distinct_dates(admissions)
    join_keys = ["cinema_code", "fetch_date"]
    own_admissions = admissions.filter(is_own()).select(
        *join_keys, col("people").alias("own_people")
    )
    trailing_runs = (
        sparse_salted_join(
            admissions.filter(~is_own()),
            own_admissions,
            join_keys,
            spread_by=["compete_cinema_code"],
        )
        .withColumn("deficit", col("people") - col("own_people"))
        .filter(col("deficit") > 0)
        .join(build_run_sequence(comparisons.sparkSession, run_dates), "fetch_date")
    )
    # Gaps and islands: the run number minus the row number is constant within a streak.
    row_number = F.row_number().over(Window.partitionBy(*LINK_KEY).orderBy("run_no"))
    return (
        trailing_runs.withColumn("streak", col("run_no") - row_number)
        .groupBy(*LINK_KEY, "streak")
        .agg(
            F.min("fetch_date").alias("first_date"),
            F.max("fetch_date").alias("last_date"),
            count("*").alias("runs"),
            F.max("deficit").alias("worst_deficit"),
            (F.max("run_no") == len(run_dates)).alias("ongoing"),
        )
        .filter(col("runs") >= min_runs)
        .drop("streak")
    )


def trailing_streaks(
    spark: SparkSession, data_dir: str, *, film: str = campaign.FILM, min_runs: int = 3
) -> DataFrame:
    """Find competitors that outsell an own cinema on several consecutive run dates."""
    dataset = Dataset(spark, data_dir)
    return find_competitor_lead_streaks(
        dataset.comparison(film, dataset.export_dates()), min_runs
    )


def forward_fill_competitors(
    competitors: DataFrame, calendar: Calendar, film_sales: DataFrame
) -> DataFrame:
    """Return one film's latest record per competitor and slot, as of the slot's run date.

    The as-of join unions slots and snapshots into one ordered series, which avoids joining each
    row to all earlier snapshots.
    """
    source = struct(
        col("fetch_date").alias("source_fetch_date"), "bo", "people", "session"
    )
    snapshots = film_sales.select(*COMPETITOR_DAY_KEY, source.alias("source"))
    date_spine = calendar.repeat(competitors.select("compete_cinema_code").distinct())
    as_of_window = Window.partitionBy("compete_cinema_code", "film_date").orderBy(
        "fetch_date"
    )
    return (
        date_spine.unionByName(snapshots, allowMissingColumns=True)
        .withColumn("newest", last("source", ignorenulls=True).over(as_of_window))
        .filter(col("source").isNull())
        .select(
            *SLOT_KEY,
            "compete_cinema_code",
            "newest.source_fetch_date",
            datediff("fetch_date", "newest.source_fetch_date").alias("age_days"),
            "newest.bo",
            "newest.people",
            "newest.session",
        )
    )


def competitor_last_known(
    spark: SparkSession, data_dir: str, *, film: str = campaign.FILM
) -> DataFrame:
    """Return each competitor's last known measures and their age, instead of zero-filling gaps."""
    dataset = Dataset(spark, data_dir)
    return forward_fill_competitors(
        dataset.active_links(), dataset.calendar(), dataset.competitor_films(film=film)
    )
