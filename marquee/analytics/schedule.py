"""Analytics on scheduled screenings: revenue efficiency, pre-sale pace and schedule changes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    lead,
    struct,
    when,
)

from marquee.dataset import Dataset
from marquee.functions.metrics import safe_divide
from marquee.operators.calendar import (
    SLOT_KEY,
    Calendar,
    collect_distinct_dates,
    build_run_sequence,
)
from marquee.operators.screenings import (
    CINEMA_DAY_KEY,
    counted,
    is_open,
    sales_aggregates,
    sales_rollup_aggregates,
)
from marquee.operators.skew import lookup_join
from marquee.operators.states import STATE_KEY
from marquee.workspace import checkpoint, written


def compute_film_shares(
    screenings: DataFrame, calendar: Calendar, cinemas: DataFrame
) -> DataFrame:
    """Compute each film's share of screenings, seats and box office across `cinemas`, per slot."""
    on_sale = calendar.keep(counted(screenings))
    cinema_sales = on_sale.groupBy(*CINEMA_DAY_KEY, "film_name").agg(
        *sales_aggregates()
    )
    film_sales = checkpoint(
        lookup_join(
            cinema_sales,
            cinemas,
            ["vista_cinema_name"],
            [*SLOT_KEY, "film_name"],
            "left_semi",
        )
        .groupBy(*SLOT_KEY, "film_name")
        .agg(*sales_rollup_aggregates())
    )
    slot_totals = film_sales.groupBy(*SLOT_KEY).agg(
        struct(*sales_rollup_aggregates()).alias("whole")
    )
    session_share = safe_divide("session", "whole.session")
    bo_share = safe_divide("bo", "whole.bo")
    return lookup_join(
        film_sales.dropna(subset="film_name"), slot_totals, SLOT_KEY, ["film_name"]
    ).select(
        *SLOT_KEY,
        "film_name",
        "session",
        "bo",
        session_share.alias("session_share"),
        safe_divide("seats", "whole.seats").alias("seat_share"),
        bo_share.alias("bo_share"),
        safe_divide(bo_share, session_share).alias("yield_index"),
    )


def schedule_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each film's share of pre-sale revenue with its share of screenings."""
    dataset = Dataset(spark, data_dir)
    return compute_film_shares(
        dataset.screenings(), dataset.calendar(), dataset.active_cinemas()
    )


def with_final_people(states: DataFrame) -> DataFrame:
    """Return open pre-show states with the `final_people` of the same screening and film."""
    days_ahead = col("days_ahead")
    valid_states = states.filter(is_open() & (days_ahead >= -1)).dropna(
        subset=["film_name", "people"]
    )
    window = Window.partitionBy("screening_id", "film_name", "film_date")
    final_people = F.max(when(days_ahead == -1, col("people"))).over(window)
    enriched_states = valid_states.withColumn("final_people", final_people)
    return enriched_states.filter((days_ahead >= 0) & col("final_people").isNotNull())


def compute_pace_curve(states: DataFrame) -> DataFrame:
    """Sum pre-sold and final admissions over the same screenings, per film and lead time."""
    totals = (
        with_final_people(states)
        .groupBy("film_name", "days_ahead")
        .agg(
            count("*").alias("screenings"),
            count_if(col("people") == 0).alias("unsold"),
            F.sum("people").alias("sold"),
            F.sum("final_people").alias("final_people"),
        )
    )
    return totals.withColumn("sold_share", safe_divide("sold", "final_people"))


def presale_pace_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each film's final admissions already sold at each lead time."""
    unused_columns = ["vista_cinema_name", "show_time", "bo", "seats"]
    return compute_pace_curve(Dataset(spark, data_dir).states(without=unused_columns))


def diff_consecutive_exports(states: DataFrame) -> DataFrame:
    """Detect changes to upcoming screenings between consecutive exports.

    A cinema missing from either export is excluded, rather than reported as having removed or
    added its entire schedule.
    """
    states = written(_with_adjacent_run_dates(states), compression="zstd")
    run_sequence = build_run_sequence(
        states.sparkSession, collect_distinct_dates(states)
    )
    date_pairs = run_sequence.selectExpr(
        "fetch_date AS earlier", "next_fetch_date AS later"
    )
    state = struct("vista_cinema_name", "film_name", "show_time", "people", "is_open")

    def build_diff_side(alias: str, date_col: str, unchanged_expr: str) -> DataFrame:
        upcoming = states.join(
            date_pairs, expr(f"fetch_date = {date_col} AND film_date >= later")
        )
        return upcoming.withColumn("fetch_date", col("later")).select(
            *STATE_KEY,
            "vista_cinema_name",
            state.alias(alias),
            expr(unchanged_expr).alias("unchanged"),
        )

    join_keys = ["fetch_date", "vista_cinema_name"]
    diff_sides = (
        build_diff_side("old", "earlier", "same_next <=> later"),
        build_diff_side("new", "later", "same_before <=> earlier"),
    )
    unmatched = written(_find_unmatched_cinema_dates(*diff_sides))
    # Most screenings are unchanged and can be filtered out before the full outer join.
    old_states, new_states = (
        lookup_join(
            df.filter("NOT unchanged"),
            unmatched,
            join_keys,
            ["screening_id"],
            "left_anti",
        ).drop("vista_cinema_name", "unchanged")
        for df in diff_sides
    )
    change_kind = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(col("old.is_open") & ~col("new.is_open"), "closed")
        .when(~col("old.is_open") & col("new.is_open"), "opened")
        .when(~col("old.film_name").eqNullSafe(col("new.film_name")), "film_changed")
        .when(col("old.show_time") != col("new.show_time"), "moved")
    )
    changes = old_states.join(new_states, STATE_KEY, "full").select(
        "fetch_date",
        "screening_id",
        change_kind.alias("change_kind"),
        coalesce("new.vista_cinema_name", "old.vista_cinema_name").alias(
            "vista_cinema_name"
        ),
        *(
            col(f"{side}.{name}").alias(f"{side}_{name}")
            for name in ("film_name", "show_time")
            for side in ("old", "new")
        ),
        col("old.people").alias("old_people"),
    )
    return changes.filter(col("change_kind").isNotNull())


def schedule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List screenings added, removed, opened, closed, moved or switched to another film."""
    return diff_consecutive_exports(Dataset(spark, data_dir).states())


def _with_adjacent_run_dates(states: DataFrame) -> DataFrame:
    """Add the run dates of a screening's previous and next states if its listing is unchanged."""
    window = Window.partitionBy("screening_id").orderBy("fetch_date")
    listing_columns = [
        "vista_cinema_name",
        "film_name",
        "film_date",
        "show_time",
        "is_open",
    ]
    listing = struct(*listing_columns)
    adjacent_dates = (
        when(
            offset_fn(listing).over(window) == listing,
            offset_fn("fetch_date").over(window),
        ).alias(name)
        for name, offset_fn in (("same_before", lag), ("same_next", lead))
    )
    return states.withColumn("is_open", is_open()).select(
        *STATE_KEY, *listing_columns, "people", *adjacent_dates
    )


def _find_unmatched_cinema_dates(
    old_states: DataFrame, new_states: DataFrame
) -> DataFrame:
    """Return the (run date, cinema) pairs present in only one of the two inputs.

    Every task sees nearly all pairs, so each cinema's dates are packed into 64-day bitmaps to
    keep the partial aggregates small.
    """
    epoch_day = "unix_date(fetch_date)"
    day_mask = "shiftleft(1L, pmod(unix_date(fetch_date), 64))"
    bucket_exprs = (
        "vista_cinema_name",
        f"date_sub(fetch_date, pmod({epoch_day}, 64)) AS first_day",
    )
    return (
        old_states.selectExpr(
            *bucket_exprs, f"{day_mask} AS old_days", "0L AS new_days"
        )
        .union(new_states.selectExpr(*bucket_exprs, "0L", day_mask))
        .groupBy("vista_cinema_name", "first_day")
        .agg(expr("bit_or(old_days) ^ bit_or(new_days) AS days"))
        .selectExpr("*", "explode(sequence(0, 63)) AS place")
        .filter("getbit(days, place) = 1")
        .selectExpr("date_add(first_day, place) AS fetch_date", "vista_cinema_name")
    )
