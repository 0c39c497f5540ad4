"""Sort, number and label the report, and build its audit logs and mail metadata."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from marquee.functions.columns import collect_comma_separated, all_non_empty
from marquee.functions.metrics import null_to_zero, sum_columns, total
from marquee.functions.titles import normalize_film_title
from marquee.operators.roster import is_own
from marquee.operators.screenings import is_film
from marquee.operators.skew import lookup_join, with_global_rank, total_before
from marquee.schemas import PRESALE_WORD, REPORT_LABELS, SNAPSHOT_KEY
from marquee.workspace import checkpoint

SNAPSHOT_ID_COLUMNS = ["fetch_date", "film_name"]
ROW_KEY = ["film_date", "cinema_code", "compete_cinema_code"]


def sort_for_report(history: DataFrame) -> DataFrame:
    """Sort by snapshot and day, with each own cinema followed by its competitors."""
    # A tiebreaker lets the sort split a heavily duplicated key across tasks.
    with_tiebreaker = history.withColumn("_copy", monotonically_increasing_id())
    return with_tiebreaker.orderBy(*SNAPSHOT_KEY, "_copy").drop("_copy")


def apply_report_labels(history: DataFrame) -> DataFrame:
    return history.select(
        *(col(name).alias(label) for name, label in REPORT_LABELS.items())
    )


def with_line_numbers(history: DataFrame) -> DataFrame:
    """Prepend `line_no`, following `sort_for_report` order. Rows with equal keys share a number."""
    return with_global_rank(history, SNAPSHOT_KEY).select(
        col("rank").alias("line_no"), *history.columns
    )


def summarize_write_attempt(
    incoming: DataFrame, before: DataFrame, after: DataFrame, history: DataFrame
) -> DataFrame:
    """Summarize a write of `incoming` from the snapshot `before` and `after` and the new `history`."""
    counters = [
        incoming.selectExpr("1 AS offered_rows"),
        before.selectExpr("1 AS found_rows", "-1 AS written_rows"),
        after.selectExpr("1 AS written_rows"),
        history.selectExpr("1 AS store_rows", "people AS store_people"),
    ]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), counters
    )
    return combined.agg(*sum_columns(*combined.columns))


def build_change_log(old: DataFrame, new: DataFrame) -> DataFrame:
    """Classify each key of a restated snapshot as added, replaced or removed."""
    before = old.groupBy(*ROW_KEY).agg(
        count("*").alias("old_rows"), F.sum("people").alias("old_people")
    )
    new_values = {f"new_{name}": col(name) for name in ("bo", "people", "session")}
    after = new.withColumns(new_values).select(
        *ROW_KEY, *new_values, lit(True).alias("is_new")
    )
    change_kind = (
        when(col("old_rows").isNull(), "added")
        .when(col("is_new"), "replaced")
        .otherwise("removed")
    )
    return before.join(after, ROW_KEY, "full").select(
        *ROW_KEY,
        change_kind.alias("change_kind"),
        null_to_zero("old_rows").alias("old_rows"),
        "old_people",
        *new_values,
    )


def build_address_list(recipients: DataFrame) -> DataFrame:
    """Aggregate non-empty addresses into one mail header value and a count, keeping duplicates."""
    return recipients.filter(all_non_empty("mail_addr")).agg(
        collect_comma_separated("mail_addr").alias("recipients"),
        count("*").alias("recipient_count"),
    )


def union_new_snapshots(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union `history` with the `incoming` snapshots it lacks, leaving existing ones unchanged."""
    new_snapshots = incoming.join(
        history.select(*SNAPSHOT_ID_COLUMNS).distinct(),
        SNAPSHOT_ID_COLUMNS,
        "left_anti",
    )
    return history.unionByName(new_snapshots)


def build_mail_metadata(history: DataFrame, recipients: DataFrame) -> DataFrame:
    """Return the subject, row count and recipients of each snapshot's cumulative report."""
    snapshots = checkpoint(
        history.groupBy(*SNAPSHOT_ID_COLUMNS).agg(count("*").alias("row_count"))
    )
    daily_counts = snapshots.groupBy("fetch_date").agg(
        F.sum("row_count").alias("day_rows")
    )
    running_totals = total_before(daily_counts, ["fetch_date"], "day_rows")
    return (
        lookup_join(snapshots, running_totals, ["fetch_date"], spread_by=["film_name"])
        .withColumn("addressed", _recipient_addresses(recipients))
        .select(
            "fetch_date",
            "film_name",
            _subject().alias("subject"),
            (col("total_before") + col("day_rows")).alias("report_rows"),
            "addressed.*",
        )
    )


def build_report_message(
    report: DataFrame, recipients: DataFrame, run_date: date, film: str, attachment: str
) -> DataFrame:
    """Build a single-row mail message with summary metrics computed from `report` itself."""
    in_snapshot = (col("fetch_date") == run_date) & is_film(film)
    metrics = report.agg(
        count("*").alias("report_rows"),
        count_if(in_snapshot).alias("snapshot_rows"),
        total(when(in_snapshot & is_own(), col("people"))).alias("own_people"),
    )
    id_cols = {
        "fetch_date": lit(run_date),
        "film_name": lit(normalize_film_title(film)),
    }
    return metrics.withColumns(
        id_cols | {"addressed": _recipient_addresses(recipients)}
    ).select(
        *id_cols,
        _subject().alias("subject"),
        _subject().alias("body"),
        lit(attachment).alias("attachment"),
        "addressed.*",
        *metrics.columns,
    )


def _subject() -> Column:
    return concat("film_name", lit(PRESALE_WORD), col("fetch_date").cast("string"))


def _recipient_addresses(recipients: DataFrame) -> Column:
    return build_address_list(recipients).select(struct("*")).scalar()
