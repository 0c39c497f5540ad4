"""Compare a film's pre-sales in each own cinema with those of its competitors.

Facts are aggregated to one row per cinema and day before joining the roster, and all run dates
and business days share one query plan. Box office stays an exact decimal until
`conform_to_snapshot_schema`.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from marquee.functions.metrics import report_percent, report_price
from marquee.functions.titles import clean_title, normalize_film_title
from marquee.operators.calendar import SLOT_KEY, Calendar, cross_join_slots
from marquee.operators.feeds import COMPETITOR_DAY_KEY
from marquee.operators.roster import LINK_KEY, Roster, is_own, union_peers
from marquee.operators.screenings import (
    CINEMA_DAY_KEY,
    counted,
    aggregate_daily_stats,
    is_film,
    sales_aggregates,
)
from marquee.operators.skew import iterative_join, salted_join
from marquee.schemas import MONEY_SUM_TYPE, SNAPSHOT_TYPES
from marquee.workspace import checkpoint, run_concurrently, written

MEASURES = ["bo", "people", "session", "occupancy", "cinema_session"]


@dataclass(frozen=True)
class FactTables:
    """Cleaned own `screenings` and the stored competitor `films` and `totals` tables."""

    screenings: DataFrame
    films: DataFrame
    totals: DataFrame


def compare_film(
    roster: Roster, calendar: Calendar, facts: FactTables, film: str
) -> DataFrame:
    """Return one row per roster row and slot, with zeros for cinemas that have no data."""
    own = build_own_rows(roster, calendar, facts.screenings, film)
    return combine_comparison_rows(
        own,
        build_competitor_rows(roster, calendar, facts.films, facts.totals, film),
        film,
    )


def combine_comparison_rows(
    own: DataFrame, competitors: DataFrame, film: str
) -> DataFrame:
    return with_metrics(
        fill_missing_measures(with_film_name(union_peers(own, competitors), film))
    )


def build_own_rows(
    roster: Roster, calendar: Calendar, screenings: DataFrame, film: str
) -> DataFrame:
    """Return one row per own cinema and slot, with nulls for missing measures."""
    return build_own_rows_from_stats(
        roster,
        calendar,
        aggregate_daily_stats(calendar.keep(counted(screenings)), film),
    )


def build_own_rows_from_stats(
    roster: Roster, calendar: Calendar, stats: DataFrame
) -> DataFrame:
    """Build the same rows as `build_own_rows` from precomputed `aggregate_daily_stats` output."""
    return with_occupancy(
        join_own_measures(calendar.repeat(roster.cinemas), stats.drop("film_name"))
    )


def build_competitor_rows(
    roster: Roster, calendar: Calendar, films: DataFrame, totals: DataFrame, film: str
) -> DataFrame:
    """Return one row per competitor link and slot, with nulls for unreported measures."""
    films = select_film_measures(calendar.keep(films.filter(is_film(film)))).drop(
        "film_name"
    )
    measures = films.join(
        select_total_measures(calendar.keep(totals)), COMPETITOR_DAY_KEY, "full"
    )
    return join_competitor_measures(calendar.repeat(roster.competitors), measures)


def compare_snapshots(
    roster: Roster, calendar: Calendar, facts: FactTables, snapshots: DataFrame
) -> DataFrame:
    """Build `compare_film` rows per snapshot (fetch_date, film_name), preserving its film name."""
    with_titles = snapshots.withColumn("title", clean_title("film_name"))
    slots = with_titles.join(calendar.slots, "fetch_date")
    screenings = calendar.keep(counted(facts.screenings)).withColumnRenamed(
        "film_name", "title"
    )
    sales = checkpoint(
        screenings.groupBy(*CINEMA_DAY_KEY, "title").agg(*sales_aggregates())
    )
    films = select_film_measures(calendar.keep(facts.films)).withColumnRenamed(
        "film_name", "title"
    )
    own = _join_measures(
        cross_join_slots(roster.cinemas, slots), sales, [*CINEMA_DAY_KEY, "title"]
    )
    competitors = _join_measures(
        cross_join_slots(roster.competitors, slots),
        films,
        [*COMPETITOR_DAY_KEY, "title"],
    )
    return _with_totals(own, competitors, sales, calendar.keep(facts.totals))


def compare_all_films(
    roster: Roster, calendar: Calendar, facts: FactTables
) -> DataFrame:
    """Build `compare_film` rows for every film, in peer groups where a member screens it that day.

    Groups are derived from the facts, so the cost scales with the films actually scheduled rather
    than with the cross join of all titles and all cinemas.
    """
    screenings = calendar.keep(counted(facts.screenings))
    members, sales, films = run_concurrently(
        screenings.sparkSession,
        lambda: written(roster.rows()),
        lambda: checkpoint(
            screenings.groupBy(*CINEMA_DAY_KEY, "film_name").agg(*sales_aggregates())
        ),
        lambda: checkpoint(select_film_measures(calendar.keep(facts.films))),
    )
    cinemas = members.filter(is_own())
    links = members.filter(~is_own())

    film_day_key = [*SLOT_KEY, "film_name"]
    own_shows = sales.dropna(subset="film_name").select(
        *film_day_key, "vista_cinema_name"
    )
    competitor_shows = films.filter("session > 0").select(
        *film_day_key, "compete_cinema_code"
    )
    own_groups = _join_roster_members(own_shows, cinemas, "vista_cinema_name").select(
        *film_day_key, "cinema_code"
    )
    competitor_groups = _join_roster_members(
        competitor_shows, links, "compete_cinema_code"
    ).select(own_groups.columns)
    groups = own_groups.union(competitor_groups).distinct()

    own = _join_roster_members(groups, cinemas, "cinema_code").join(
        sales, own_shows.columns, "left"
    )
    competitors = _join_roster_members(groups, links, "cinema_code").join(
        films, competitor_shows.columns, "left"
    )
    return _with_totals(own, competitors, sales, calendar.keep(facts.totals))


def select_film_measures(films: DataFrame) -> DataFrame:
    """Select the report's columns from the film sheet, excluding its price and cinema name."""
    return films.selectExpr(
        *COMPETITOR_DAY_KEY, "film_name", "bo", "people", "session", "occupancy"
    )


def select_total_measures(totals: DataFrame) -> DataFrame:
    return totals.selectExpr(*COMPETITOR_DAY_KEY, "session AS cinema_session")


def join_own_measures(df: DataFrame, measures: DataFrame) -> DataFrame:
    """Left join measures on slot and exact ticketing name, dropping names not in the master."""
    return _join_measures(df, measures, CINEMA_DAY_KEY)


def join_competitor_measures(df: DataFrame, measures: DataFrame) -> DataFrame:
    """Left join measures on slot and competitor. A widely tracked competitor can be a hot key."""
    return _join_measures(df, measures, COMPETITOR_DAY_KEY)


def with_occupancy(own: DataFrame) -> DataFrame:
    """Add own occupancy as a ratio of sums. Competitors report theirs directly, without seats."""
    occupancy = report_percent("people", "seats")
    return own.withColumn("occupancy", occupancy).drop("seats", "vista_cinema_name")


def with_film_name(df: DataFrame, film: str) -> DataFrame:
    """Set `film_name` on every row, including rows with no matching measures."""
    return df.withColumn("film_name", lit(normalize_film_title(film)))


def fill_missing_measures(df: DataFrame) -> DataFrame:
    """Fill null measures with 0, as the report shows them as no sales. Missing names stay null."""
    filled = df.withColumns({name: expr(f"coalesce({name}, 0)") for name in MEASURES})
    return filled.withColumn("bo", col("bo").cast(MONEY_SUM_TYPE))


def with_metrics(df: DataFrame) -> DataFrame:
    metrics = {
        "avg_price": report_price("bo", "people"),
        "session_percent": report_percent("session", "cinema_session"),
    }
    return df.withColumns(metrics).selectExpr(*SNAPSHOT_TYPES)


def conform_to_snapshot_schema(df: DataFrame) -> DataFrame:
    """Order and cast columns to match the history schema, adding missing ones as null."""
    source_exprs = {
        name: name if name in df.columns else "NULL" for name in SNAPSHOT_TYPES
    }
    return df.selectExpr(
        *(
            f"cast({source_exprs[name]} AS {dtype}) AS {name}"
            for name, dtype in SNAPSHOT_TYPES.items()
        )
    )


def _with_totals(
    own: DataFrame, competitors: DataFrame, sales: DataFrame, totals: DataFrame
) -> DataFrame:
    """Join all-film totals from `sales` and `totals`, then union the rows and compute metrics."""
    own_totals = sales.groupBy(*CINEMA_DAY_KEY).agg(
        F.sum("session").alias("cinema_session")
    )
    own = with_occupancy(join_own_measures(own, own_totals))
    combined = union_peers(
        own, join_competitor_measures(competitors, select_total_measures(totals))
    )
    return with_metrics(fill_missing_measures(combined))


def _join_measures(df: DataFrame, measures: DataFrame, keys: list[str]) -> DataFrame:
    """Left join measures using a salted join.

    Two salts are enough: the join key includes the slot, so one key covers at most part of the
    roster.
    """
    spread_by = [name for name in ("cinema_code", "film_name") if name in df.columns]
    return salted_join(df, measures, keys, spread_by, how="left", salts=2)


def _join_roster_members(df: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Join `df` to the roster members on `key`, which may be heavily skewed."""
    return iterative_join(members, df, [key], spread_by=LINK_KEY)
