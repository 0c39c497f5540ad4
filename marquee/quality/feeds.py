"""Data quality checks for competitor feeds."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_prepend,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lag,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from marquee import campaign
from marquee.dataset import Dataset
from marquee.functions.columns import matching_labels
from marquee.functions.dates import at_hour
from marquee.functions.metrics import null_to_zero
from marquee.operators import feeds
from marquee.operators.calendar import SLOT_KEY, Calendar, build_run_sequence
from marquee.operators.comparison import select_total_measures
from marquee.operators.feeds import (
    COMPETITOR_DAY_KEY,
    FILM_SHEET,
    SHEETS,
    TOTAL_SHEET,
    SheetSpec,
)
from marquee.operators.roster import LINK_KEY
from marquee.operators.skew import lookup_join, sparse_salted_join
from marquee.sinks.table import Warehouse
from marquee.sources import workbooks
from marquee.workspace import checkpoint, run_concurrently

# In yuan. A higher price means revenue was reported in yuan instead of units of 10,000 yuan.
MAX_TICKET_PRICE = 1000


def check_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each workbook can be loaded and whether it duplicates an earlier one."""
    files = Dataset(spark, data_dir).table("competitor_workbooks")
    validation_results = workbooks.verdicts(workbooks.unpack_workbooks(files))
    return validation_results.join(workbooks.copies(files), "workbook_id", "left")


def unstored_rows(feed: DataFrame, links: DataFrame, sheet: SheetSpec) -> DataFrame:
    """Return the rows rejected when loading `feed`, with their raw cells and rejection reason."""
    rows = feeds.with_lineage(feed)
    parsed = checkpoint(
        feeds.parse_feed(feeds.filter_tracked_competitors(rows, links), sheet).drop(
            "cells"
        )
    )
    deduplicated = feeds.resolve_duplicate_keys(
        feeds.filter_valid_rows(parsed), None, sheet
    )
    rejected = feeds.get_rejected_deliveries(rows, parsed, deduplicated, sheet)
    untracked_rows = feeds.untracked(rows, links).withColumn("reason", lit("untracked"))
    return (
        rejected.unionByName(untracked_rows, allowMissingColumns=True)
        .withColumns({"sheet": lit(sheet.kind), "kept_row_id": col("kept.row_id")})
        .drop("workbook_id", "kept")
    )


def feed_quarantine(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Quarantine and return rejected feed rows with their reasons so senders can correct them."""
    data = Dataset(spark, data_dir)
    links = data.table("competitor_links")
    films, totals = run_concurrently(
        spark,
        *(partial(unstored_rows, data.table(s.feed_table), links, s) for s in SHEETS),
    )
    quarantine = Warehouse(spark, warehouse).quarantine("competitor_feeds")
    quarantine.replace(films.unionByName(totals, allowMissingColumns=True))
    return quarantine.read().select(
        "sheet", "row_id", "compete_cinema_code", "reason", "kept_row_id"
    )


def compute_feed_coverage(
    links: DataFrame, calendar: Calendar, films: DataFrame, totals: DataFrame
) -> DataFrame:
    """Count delivered calendar slots and missed run dates for each tracked competitor."""
    run_dates = calendar.run_dates()
    deliveries = films.select(*COMPETITOR_DAY_KEY, lit(True).alias("is_film")).union(
        totals.select(*COMPETITOR_DAY_KEY, lit(False))
    )
    delivery_stats = (
        calendar.keep(deliveries)
        .distinct()
        .join(build_run_sequence(links.sparkSession, run_dates), "fetch_date")
        .groupBy("compete_cinema_code")
        .agg(
            count_if(~col("is_film")).alias("with_totals"),
            count_if("is_film").alias("with_films"),
            sort_array(collect_set("run_no")).alias("runs"),
            F.max("fetch_date").alias("last_heard"),
        )
    )
    # Measure the gaps between runs with a delivery. The array has at most one entry per run date.
    runs = coalesce("runs", array())
    gap_lengths = zip_with(
        array_prepend(runs, 0),
        array_append(runs, len(run_dates) + 1),
        lambda prev_run, next_run: next_run - prev_run - 1,
    )
    tracked_competitors = links.groupBy("compete_cinema_code").agg(
        count("*").alias("owners")
    )
    return tracked_competitors.join(
        delivery_stats, "compete_cinema_code", "left"
    ).select(
        "compete_cinema_code",
        "owners",
        lit(calendar.size()).cast("bigint").alias("expected"),
        null_to_zero("with_totals").alias("with_totals"),
        null_to_zero("with_films").alias("with_films"),
        (len(run_dates) - size(runs)).cast("bigint").alias("silent_runs"),
        array_max(gap_lengths).cast("bigint").alias("longest_silence"),
        "last_heard",
    )


def competitor_feed_coverage(
    spark: SparkSession, data_dir: str, *, run_date: date = campaign.LAST_LOADED_DATE
) -> DataFrame:
    """Check competitor coverage up to `run_date`; the report shows missing data as zero sales."""
    data = Dataset(spark, data_dir)
    calendar = Calendar(data.table("date_rules").filter(col("fetch_date") <= run_date))
    return compute_feed_coverage(
        data.active_links(),
        calendar,
        data.deliveries(FILM_SHEET),
        data.deliveries(TOTAL_SHEET),
    )


def find_implausible_rows(films: DataFrame, totals: DataFrame) -> DataFrame:
    """Return one row per stored film row and failed plausibility check."""
    window = Window.partitionBy("compete_cinema_code", "film_name", "film_date")
    previous_people = lag("people").over(window.orderBy("fetch_date"))
    bo = col("bo")
    session = col("session")
    people = col("people")
    failed_checks = matching_labels(
        negative=(bo < 0) | (session < 0) | (people < 0),
        occupancy_over_100=col("occupancy") > 100,
        wrong_unit=(people > 0) & (bo > MAX_TICKET_PRICE * people),
        above_total=session > col("cinema_session"),
        admissions_fell=people < col("earlier_people"),
    )
    rows = checkpoint(films.withColumn("earlier_people", previous_people))
    joined = sparse_salted_join(
        rows, select_total_measures(totals), COMPETITOR_DAY_KEY, ["film_name"], "left"
    )
    return joined.select(
        *FILM_SHEET.key, explode(failed_checks).alias("problem"), "row_id"
    )


def feed_plausibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag well-formed values that are out of range or contradict totals or the prior snapshot."""
    data = Dataset(spark, data_dir)
    return find_implausible_rows(data.competitor_films(), data.competitor_totals())


def find_late_updates(
    films: DataFrame, totals: DataFrame, report_hour: int
) -> DataFrame:
    """Return competitor days whose metrics as of `report_hour` differ from their final values.

    `films` and `totals` must contain valid deliveries, with `films` filtered to a single film.
    """
    on_time = col("received_at") <= at_hour("fetch_date", report_hour)
    order_by_version = {"early": when(on_time, col("row_id")), "full": col("row_id")}

    def aggregate_versions(deliveries: DataFrame, measures: list[str]) -> DataFrame:
        return deliveries.groupBy(*COMPETITOR_DAY_KEY).agg(
            *(
                min_by(name, order).alias(f"{version}_{name}")
                for name in measures
                for version, order in order_by_version.items()
            )
        )

    film_measures = ["bo", "people", "session"]
    cinema_totals = totals.withColumnRenamed("session", "cinema_session")
    early_values, final_values = (
        struct(
            *(
                col(f"{version}_{name}").alias(name)
                for name in [*film_measures, "cinema_session"]
            )
        )
        for version in order_by_version
    )
    return (
        aggregate_versions(films, film_measures)
        .join(
            aggregate_versions(cinema_totals, ["cinema_session"]),
            COMPETITOR_DAY_KEY,
            "full",
        )
        .fillna(0)
        .filter(early_values != final_values)
    )


def late_feed_impact(
    spark: SparkSession,
    data_dir: str,
    *,
    film: str = campaign.FILM,
    report_hour: int = campaign.REPORT_HOUR,
) -> DataFrame:
    """Return report rows left stale by competitor data that arrived after the morning run."""
    data = Dataset(spark, data_dir)
    late_updates = find_late_updates(
        data.deliveries(FILM_SHEET, film=film),
        data.deliveries(TOTAL_SHEET),
        report_hour,
    )
    measures = [name for name in late_updates.columns if name not in COMPETITOR_DAY_KEY]
    report_updates = data.calendar(data.export_dates()).keep(late_updates)
    per_owner = lookup_join(
        data.active_links(), report_updates, ["compete_cinema_code"], LINK_KEY
    )
    return per_owner.select(*SLOT_KEY, *LINK_KEY, *measures)
