"""Track screening state and version history across exports.

A state is the record of one screening in one export. A screening has at most one state per run
date, so the size of each screening's window partition is bounded by the number of run dates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from marquee.functions.columns import row_hash
from marquee.operators.keys import profile_keys
from marquee.operators.screenings import is_latest, is_open
from marquee.operators.skew import (
    SALT_BY_POSITION,
    repartition_by_input_size,
    lookup_join,
)
from marquee.workspace import written

STATE_KEY = ["screening_id", "fetch_date"]
STATE_COLUMNS = [
    "vista_cinema_name",
    "film_name",
    "film_date",
    "show_time",
    "status",
    "bo",
    "people",
    "seats",
]
# A change in any of these columns starts a new screening version; a change in sales does not.
VERSION_COLUMNS = ["vista_cinema_name", "film_name", "show_time", "status", "seats"]


def filter_current_versions(screenings: DataFrame) -> DataFrame:
    """Return rows flagged as latest that have a screening ID, regardless of status."""
    current_rows = screenings.filter(col("screening_id").isNotNull() & is_latest())
    return current_rows.select(*STATE_KEY, *STATE_COLUMNS)


def profile_states(
    screenings: DataFrame, drop_columns: Sequence[str] = ()
) -> DataFrame:
    """Profile each state key for duplicates and conflicts.

    The result is partitioned by screening, so per-screening windows need no further shuffle.
    `drop_columns` are still checked for conflicts, but are shuffled and sorted as a single hash.
    """
    current_rows = filter_current_versions(screenings)
    if drop_columns:
        current_rows = current_rows.withColumn("_others", row_hash(*drop_columns)).drop(
            *drop_columns
        )
    return profile_keys(
        repartition_by_input_size(current_rows, "screening_id"), STATE_KEY
    ).drop("_others")


def get_consistent_states(profile: DataFrame) -> DataFrame:
    """Return states that have no conflicting rows within their export."""
    return profile.filter(~col("conflicting")).select(
        "fetch_date",
        "screening_id",
        "film_date",
        datediff("film_date", "fetch_date").alias("days_ahead"),
        *(
            name
            for name in STATE_COLUMNS
            if name != "film_date" and name in profile.columns
        ),
        "copies",
    )


def screening_states(
    screenings: DataFrame, drop_columns: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate to one state per export and screening, excluding conflicting keys."""
    return get_consistent_states(profile_states(screenings, drop_columns))


def contradictory_versions(screenings: DataFrame, profile: DataFrame) -> DataFrame:
    """Return the conflicting rows that `get_consistent_states` excludes."""
    conflicts = written(profile.filter("conflicting").select(*STATE_KEY))
    # Filtering on the ID alone runs before parsing, so very few rows need to be parsed.
    ids = conflicts.select("screening_id")
    candidates = lookup_join(
        screenings, ids, ids.columns, SALT_BY_POSITION, "left_semi"
    )
    current_rows = written(filter_current_versions(candidates))
    rows = lookup_join(
        current_rows, conflicts, STATE_KEY, SALT_BY_POSITION, "left_semi"
    )
    return rows.withColumn("reason", lit("contradictory_versions"))


def get_played_states(states: DataFrame) -> DataFrame:
    """Return the final states of screenings that took place."""
    return states.filter((col("days_ahead") == -1) & is_open())


def to_observations(states: DataFrame) -> DataFrame:
    """Convert states to the input and output schema of `get_latest_observations`."""
    fetch_date = col("fetch_date")
    return states.select(
        "screening_id",
        *STATE_COLUMNS,
        fetch_date.alias("first_seen"),
        fetch_date.alias("last_seen"),
    )


def get_latest_observations(observations: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return the full latest state of each screening, plus any named aggregates.

    The latest state is unaffected by input order or duplicate rows.
    """
    merged = observations.groupBy("screening_id").agg(
        F.max(struct("last_seen", *STATE_COLUMNS)).alias("newest"),
        F.min("first_seen").alias("first_seen"),
        *(agg_expr.alias(name) for name, agg_expr in extra_aggs.items()),
    )
    return merged.select("*", "newest.*").select(*observations.columns, *extra_aggs)


def with_withdrawn_flag(current: DataFrame, run_sequence: DataFrame) -> DataFrame:
    """Flag screenings missing from a later export that should have included them.

    `run_sequence` is the output of `build_run_sequence` for all merged exports.
    """
    next_runs = run_sequence.select(
        col("fetch_date").alias("last_seen"), "next_fetch_date"
    )
    withdrawn = coalesce(col("next_fetch_date") <= col("film_date"), lit(False))
    return current.join(next_runs, "last_seen", "left").select(
        *current.columns, withdrawn.alias("withdrawn")
    )


def build_version_history(states: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each screening's cinema, film, time, status and capacity."""
    window = Window.partitionBy("screening_id").orderBy("fetch_date")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    values = struct(*VERSION_COLUMNS)
    numbered = states.withColumns(
        {
            "opens": ~values.eqNullSafe(lag(values).over(window)),
            "state_no": row_number().over(window),
            "state_count": count("*").over(unbounded_window),
        }
    )
    next_version_start = coalesce(lead("state_no").over(window), col("state_count") + 1)
    return numbered.filter("opens").select(
        "screening_id",
        row_number().over(window).alias("version_no"),
        col("fetch_date").alias("valid_from"),
        lead("fetch_date").over(window).alias("valid_to"),
        *VERSION_COLUMNS,
        (next_version_start - col("state_no")).alias("exports"),
    )
