"""Data quality checks for the chain's own exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from marquee import campaign
from marquee.dataset import Dataset
from marquee.functions.columns import blank_to_null
from marquee.functions.dates import business_day
from marquee.functions.metrics import sum_columns
from marquee.functions.titles import clean_title, normalize_film_title
from marquee.operators.calendar import SLOT_KEY, Calendar
from marquee.operators.roster import CINEMA_KEY, get_accepted_rows
from marquee.operators.screenings import (
    CINEMA_DAY_KEY,
    counted,
    is_latest,
    is_open,
    validate_exports,
)
from marquee.operators.skew import lookup_join
from marquee.operators.spelling import fuzzy_match_names
from marquee.workspace import checkpoint


def check_export_readiness(
    screenings: DataFrame, rules: DataFrame, history: DataFrame
) -> DataFrame:
    """Summarize date rules, export coverage, stored rows and report readiness per run date."""
    cinema_days = screenings.groupBy(*CINEMA_DAY_KEY).agg(
        count("*").alias("row_count"), bool_or("counted").alias("counted")
    )
    covered_date = when(col("on_calendar") & col("counted"), col("film_date"))
    export_stats = (
        Calendar(rules)
        .mark(cinema_days)
        .groupBy("fetch_date")
        .agg(
            F.sum("row_count").alias("export_rows"),
            count_distinct("vista_cinema_name").alias("cinemas"),
            count_distinct(covered_date).alias("covered_dates"),
        )
    )
    rule_stats = (
        rules.dropna(subset="fetch_date")
        .groupBy("fetch_date")
        .agg(count_distinct("film_date").alias("report_dates"))
    )
    history_stats = history.groupBy("fetch_date").agg(
        count("*").alias("stored_rows"),
        count_distinct("film_name").alias("stored_films"),
    )
    state = (
        when(col("report_dates") == 0, "no_rule")
        .when(col("export_rows") == 0, "no_export")
        .when(col("covered_dates") < col("report_dates"), "incomplete")
        .otherwise("ready")
    )
    joined = rule_stats.join(export_stats, "fetch_date", "full").join(
        history_stats, "fetch_date", "full"
    )
    return joined.fillna(0).withColumn("state", state)


def check_export_calendar(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Report whether each run date has an export, date rules and stored snapshots."""
    data = Dataset(spark, data_dir, warehouse)
    return check_export_readiness(
        data.screenings(), data.table("date_rules"), data.history()
    )


def reconcile_exports(
    exports: DataFrame, calendar: Calendar, cinemas: DataFrame, film: str
) -> DataFrame:
    """Sum rows and sales by file and outcome (the first filter to drop a row, or 'reported')."""
    drop_reason = coalesce(
        "reason", when(~is_open(), "not_open").when(~is_latest(), "not_latest")
    ).alias("dropped")
    grouped = validate_exports(exports).groupBy(
        "file_name",
        "fetch_date",
        business_day("start").alias("film_date"),
        "vista_cinema_name",
        drop_reason,
        (clean_title("film_name") == normalize_film_title(film)).alias("shows_film"),
    )
    subtotals = calendar.mark(
        grouped.agg(count("*").alias("row_count"), *sum_columns("bo", "people"))
    )
    active_names = cinemas.select(
        "vista_cinema_name", lit(True).alias("active")
    ).distinct()
    outcome = (
        when(col("dropped").isNotNull(), col("dropped"))
        .when(~col("on_calendar"), "other_day")
        .when(col("active").isNull(), "no_active_cinema")
        .when(col("shows_film"), "reported")
        .otherwise("other_film")
    )
    return (
        lookup_join(
            subtotals,
            active_names,
            ["vista_cinema_name"],
            ["file_name", *SLOT_KEY],
            "left",
        )
        .groupBy("file_name", outcome.alias("outcome"))
        .agg(*sum_columns("row_count", "bo", "people"))
    )


def screening_reconciliation(
    spark: SparkSession, data_dir: str, *, film: str = campaign.FILM
) -> DataFrame:
    """Reconcile exported rows and revenue with the report, showing where rows are dropped."""
    data = Dataset(spark, data_dir)
    return reconcile_exports(
        data.table("screening_exports"), data.calendar(), data.active_cinemas(), film
    )


def catalogue_titles(exports: DataFrame, feed: DataFrame) -> DataFrame:
    """List each raw title with its normalized title, row counts and number of spelling variants."""
    occurrences = exports.select("film_name", lit(True).alias("exported")).union(
        feed.select("film_name", lit(False))
    )
    titles = checkpoint(
        occurrences.dropna()
        .groupBy(col("film_name").alias("raw_title"))
        .agg(
            count_if("exported").alias("export_rows"),
            count_if(~col("exported")).alias("feed_rows"),
        )
        .withColumn("merged_as", coalesce(clean_title("raw_title"), lit("")))
    )
    variant_counts = titles.groupBy("merged_as").agg(count("*").alias("spellings"))
    return lookup_join(
        titles, variant_counts, ["merged_as"], spread_by=["raw_title"]
    ).select(
        "raw_title",
        blank_to_null("merged_as").alias("film_name"),
        "export_rows",
        "feed_rows",
        "spellings",
        col("merged_as").rlike("[()（）]").alias("leftover_bracket"),
    )


def title_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all title variants and flag those with leftover brackets after normalization."""
    data = Dataset(spark, data_dir)
    return catalogue_titles(
        data.table("screening_exports"), data.table("competitor_film_feed")
    )


def suggest_cinema_matches(screenings: DataFrame, master: DataFrame) -> DataFrame:
    """Suggest fuzzy matches for ticketing names that have counted rows but no master record."""
    name = col("vista_cinema_name").alias("name")
    master_names = get_accepted_rows(master, CINEMA_KEY).select(
        name, col("cinema_code").alias("code")
    )
    export_names = (
        counted(screenings)
        .groupBy(name)
        .agg(
            count("*").alias("row_count"),
            F.min("fetch_date").alias("first_seen"),
            F.max("fetch_date").alias("last_seen"),
        )
    )
    unmatched = checkpoint(export_names.join(master_names, "name", "left_anti"))
    return unmatched.join(
        fuzzy_match_names(unmatched, master_names), "name", "left"
    ).withColumnsRenamed({"name": "vista_cinema_name", "code": "suggested_code"})


def unmatched_cinema_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticketing names whose sales silently drop out of the report, and suggest a match."""
    data = Dataset(spark, data_dir)
    return suggest_cinema_matches(data.screenings(), data.table("own_cinemas"))
