"""Validate and clean ticketing exports, and aggregate them by cinema, film and business day."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, datediff, expr, lit, struct, when

from marquee.functions.columns import (
    blank_to_null,
    evaluate_once,
    all_non_empty,
    row_hash,
)
from marquee.functions.dates import (
    business_day,
    export_date,
    format_export_filename,
    show_timestamp,
)
from marquee.functions.metrics import sum_columns
from marquee.functions.titles import clean_title, normalize_film_title
from marquee.operators.calendar import collect_distinct_dates
from marquee.schemas import LATEST_VERSION, STATUS_OPEN

CINEMA_DAY_KEY = ["fetch_date", "film_date", "vista_cinema_name"]


def is_open() -> Column:
    return expr(f"status <=> '{STATUS_OPEN}'")


def is_latest() -> Column:
    return expr(f"is_latest <=> '{LATEST_VERSION}'")


def is_film(film: str) -> Column:
    return col("film_name") == normalize_film_title(film)


def is_export_of(run_dates: Iterable[date]) -> Column:
    """Match raw rows by file name, which unlike the parsed date allows predicate pushdown."""
    return col("file_name").isin([format_export_filename(day) for day in run_dates])


def collect_export_run_dates(exports: DataFrame) -> list[date]:
    """Collect the run dates from export file names, parsing each distinct name only once."""
    files = exports.select("file_name").distinct()
    return collect_distinct_dates(
        files.select(evaluate_once(fetch_date=export_date("file_name")))
    )


def count_rows_per_run_date(exports: DataFrame) -> dict[date, int]:
    """Count the raw rows for each run date returned by `collect_export_run_dates`."""
    file_counts = exports.groupBy("file_name").count()
    date_counts = file_counts.select(
        evaluate_once(fetch_date=export_date("file_name")), "count"
    )
    return dict(date_counts.dropna().collect())


def validate_exports(exports: DataFrame) -> DataFrame:
    """Add the parsed `fetch_date` and `start` to each raw row, and a `reason` if it is invalid."""
    reason = expr("""
        CASE WHEN fetch_date IS NULL THEN 'stray_file'
             WHEN start IS NULL THEN 'bad_time'
             WHEN coalesce(vista_cinema_name, '') = '' THEN 'no_cinema'
        END""")
    return exports.select("*", _parsed_times()).withColumn("reason", reason)


def clean_exports_with_rejects(exports: DataFrame) -> DataFrame:
    """Clean all rows, keeping the raw values and reason of invalid ones in a `rejected` struct."""
    rejected_record = when(
        col("reason").isNotNull(), struct(*exports.columns, "reason")
    )
    validated = validate_exports(exports).withColumn("rejected", rejected_record)
    return clean_screenings(
        validated.withColumn("show_time", col("start")), col("rejected")
    )


def get_valid_screenings(exports: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return the valid export rows as cleaned screenings, keeping duplicates."""
    valid = validate_exports(exports).filter("reason IS NULL")
    return clean_screenings(valid.withColumn("show_time", col("start")), *extra_cols)


def collect_valid_run_dates(exports: DataFrame) -> list[date]:
    """Collect the run dates that have a valid row, parsing each start time only once per file."""
    times = exports.filter(all_non_empty("vista_cinema_name")).select(
        "file_name", "show_time"
    )
    return collect_distinct_dates(times.distinct().select(_parsed_times()).dropna())


def compute_export_checksums(exports: DataFrame) -> dict[str, str]:
    """Map each ISO run date to a checksum of its raw rows, prefixed with the row count."""
    # Summing the upper half of each hash detects duplicates that cancel out in the XOR.
    checksum = expr(
        "concat_ws(':', count(*), sum(hash >> 32), bit_xor(hash)) AS checksum"
    )
    hashed = exports.withColumn("hash", row_hash(*exports.columns))
    by_file = hashed.groupBy("file_name").agg(checksum)
    by_date = by_file.select(
        evaluate_once(day=export_date("file_name").cast("string")), "checksum"
    )
    return dict(by_date.dropna().collect())


def parse_landed_screenings(landed: DataFrame) -> DataFrame:
    """Convert landed records to cleaned screenings, dropping those with a null cinema name."""
    return clean_screenings(landed.dropna(subset="vista_cinema_name"))


def clean_screenings(parsed: DataFrame, *extra_cols: Column) -> DataFrame:
    """Derive the business day, cleaned title and `counted` flag for parsed rows.

    `extra_cols` are additional output columns, evaluated against the row before cleaning.
    """
    return parsed.select(
        "fetch_date",
        business_day("show_time").alias("film_date"),
        "screening_id",
        "vista_cinema_name",
        clean_title("film_name").alias("film_name"),
        "show_time",
        blank_to_null("status").alias("status"),
        blank_to_null("is_latest").alias("is_latest"),
        (is_open() & is_latest()).alias("counted"),
        "bo",
        "people",
        "seats",
        *extra_cols,
    )


def counted(screenings: DataFrame) -> DataFrame:
    """Keep screenings that are open and marked as the latest version."""
    return screenings.filter("counted")


def played(screenings: DataFrame) -> DataFrame:
    """Keep counted screenings from the next morning's export, which has their final figures."""
    return counted(screenings).filter(datediff("fetch_date", "film_date") == 1)


def filter_titled_screenings(screenings: DataFrame) -> DataFrame:
    """Drop screenings whose cleaned title is null. As in `evaluate_once`, cleaning runs once."""
    df = screenings.selectExpr(
        "* EXCEPT (film_name)", "explode(array(film_name)) AS film_name"
    )
    return df.filter("film_name IS NOT NULL")


def sales_aggregates() -> list[Column]:
    """Return aggregates for the screening count and total box office, admissions and seats."""
    return [expr("count(*) AS session"), *sum_columns("bo", "people", "seats")]


def sales_rollup_aggregates() -> list[Column]:
    """Return aggregates that roll up `sales_aggregates` results across groups."""
    return sum_columns("session", "bo", "people", "seats")


def aggregate_film_sales(screenings: DataFrame) -> DataFrame:
    """Aggregate sales by export, business day, cinema and film."""
    return (
        filter_titled_screenings(screenings)
        .groupBy(*CINEMA_DAY_KEY, "film_name")
        .agg(*sales_aggregates())
    )


def aggregate_cinema_totals(screenings: DataFrame) -> DataFrame:
    """Count all screenings, including untitled ones, by export, business day and cinema."""
    return screenings.groupBy(*CINEMA_DAY_KEY).agg(count("*").alias("cinema_session"))


def aggregate_daily_stats(screenings: DataFrame, film: str) -> DataFrame:
    """Compute one film's sales and the cinema totals in a single pass and shuffle.

    Only counted rows contribute to the metrics, but every cinema and day in the input gets a row:
    a cinema that shows only other films has zeros for this one.
    """
    film_sums = (
        expr(f"coalesce(sum({name}) FILTER (WHERE shows_film), 0) AS {name}")
        for name in ("bo", "people", "seats")
    )
    return (
        screenings.withColumn("shows_film", col("counted") & is_film(film))
        .groupBy(*CINEMA_DAY_KEY)
        .agg(
            lit(normalize_film_title(film)).alias("film_name"),
            *film_sums,
            expr("count_if(shows_film) AS session"),
            expr("count_if(counted) AS cinema_session"),
        )
    )


def _parsed_times() -> Column:
    return evaluate_once(
        fetch_date=export_date("file_name"), start=show_timestamp("show_time")
    )
