"""Parse, validate and deduplicate the competitor film and total feeds."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, min_by, struct

from marquee import schemas
from marquee.functions.columns import evaluate_once, all_non_empty
from marquee.functions.dates import is_in_dates, may_match_dates, sheet_date
from marquee.functions.numbers import (
    sheet_count,
    sheet_percent,
    sheet_price,
    sheet_yuan,
)
from marquee.functions.titles import clean_title, normalize_film_title
from marquee.operators.keys import first_per_key
from marquee.operators.skew import lookup_join
from marquee.workspace import written

COMPETITOR_DAY_KEY = ["compete_cinema_code", "film_date", "fetch_date"]

# Identify a row's source and define delivery order. Feed table rows have no workbook_id; for
# workbook rows, row_id is the row number within the sheet.
LINEAGE_COLUMNS = ["workbook_id", "row_id"]


@dataclass(frozen=True)
class SheetSpec:
    """Headers, key columns and measure parsers for one type of competitor sheet."""

    kind: str
    name: str
    headers: dict[str, str]
    key: list[str]
    measures: dict[str, Callable[[str], Column]]

    @property
    def feed_table(self) -> str:
        return f"competitor_{self.kind}_feed"

    @property
    def stored_table(self) -> str:
        return f"competitor_{self.kind}s"


FILM_SHEET = SheetSpec(
    kind="film",
    name=schemas.FILM_SHEET_NAME,
    headers=schemas.FILM_SHEET_HEADERS,
    key=["compete_cinema_code", "film_name", "film_date", "fetch_date"],
    measures={
        "bo": sheet_yuan,
        "session": sheet_count,
        "people": sheet_count,
        "avg_price": sheet_price,
        "occupancy": sheet_percent,
    },
)
TOTAL_SHEET = SheetSpec(
    kind="total",
    name=schemas.TOTAL_SHEET_NAME,
    headers=schemas.TOTAL_SHEET_HEADERS,
    key=COMPETITOR_DAY_KEY,
    measures={"session": sheet_count},
)
SHEETS = (FILM_SHEET, TOTAL_SHEET)


def filter_tracked_competitors(feed: DataFrame, links: DataFrame) -> DataFrame:
    """Keep rows for competitors linked to any cinema. Duplicate links do not duplicate rows."""
    return _join_tracked_codes(feed, links, "left_semi")


def untracked(feed: DataFrame, links: DataFrame) -> DataFrame:
    return _join_tracked_codes(feed, links, "left_anti")


def filter_raw_feed(
    feed: DataFrame, run_dates: Sequence[date] | None = None, film: str | None = None
) -> DataFrame:
    """Filter raw rows by run date and film before the remaining columns are parsed.

    Run dates must match exactly; there is no fallback to an older snapshot.
    """
    if run_dates is not None:
        is_run_date = is_in_dates(sheet_date("fetch_date"), run_dates)
        feed = feed.filter(may_match_dates("fetch_date", run_dates) & is_run_date)
    if film is not None:
        feed = feed.filter(clean_title("film_name") == normalize_film_title(film))
    return feed


def parse_feed(feed: DataFrame, sheet: SheetSpec) -> DataFrame:
    """Parse all rows, keeping raw text in the `cells` struct and giving invalid rows a `reason`."""
    parsers = {"film_date": sheet_date, "fetch_date": sheet_date, **sheet.measures}
    reject_rules = {"bad_date": "film_date IS NULL OR fetch_date IS NULL"}
    if "film_name" in sheet.headers:
        parsers["film_name"] = clean_title
        reject_rules["no_title"] = "film_name IS NULL"
    reject_rules["bad_number"] = " OR ".join(
        f"cells.{name} != '' AND {name} IS NULL" for name in sheet.measures
    )
    when_clauses = " ".join(
        f"WHEN {rule} THEN '{reason}'" for reason, rule in reject_rules.items()
    )

    parsed = evaluate_once(
        **{name: parse(f"cells.{name}") for name, parse in parsers.items()}
    )
    return (
        feed.selectExpr("*", f"struct({', '.join(sheet.headers)}) AS cells")
        .drop(*parsers)
        .select("*", parsed)
        .selectExpr(*feed.columns, "cells", f"CASE {when_clauses} END AS reason")
    )


def filter_valid_rows(parsed: DataFrame) -> DataFrame:
    """Keep parsed rows that passed validation, including duplicate keys."""
    return parsed.filter("reason IS NULL").drop("cells", "reason")


def get_valid_deliveries(
    feed: DataFrame, links: DataFrame, sheet: SheetSpec
) -> DataFrame:
    return filter_valid_rows(parse_feed(filter_tracked_competitors(feed, links), sheet))


def get_first_deliveries(deliveries: DataFrame, sheet: SheetSpec) -> DataFrame:
    """Return the first row per key. Formatting variants of a title are deduplicated, not summed."""
    lineage = [name for name in LINEAGE_COLUMNS if name in deliveries.columns]
    return first_per_key(
        deliveries.selectExpr(*sheet.headers, *lineage), sheet.key, lineage
    )


def get_latest_deliveries(deliveries: DataFrame, sheet: SheetSpec) -> DataFrame:
    """Return each key's latest row, `deliveries` count and whether it `corrected` the first row."""
    latest_values = [max_by(name, "row_id").alias(name) for name in sheet.measures]
    first_values = struct(
        *(min_by(name, "row_id").alias(name) for name in sheet.measures)
    )
    return deliveries.groupBy(*sheet.key).agg(
        F.max("row_id").alias("row_id"),
        *latest_values,
        count("*").alias("deliveries"),
        (~first_values.eqNullSafe(struct(*latest_values))).alias("corrected"),
    )


def with_lineage(feed: DataFrame) -> DataFrame:
    """Align feed table rows with the schema of rows read from workbooks."""
    return feed.drop("received_at").withColumn("workbook_id", lit(None).cast("bigint"))


def resolve_duplicate_keys(
    deliveries: DataFrame, stored: DataFrame | None, sheet: SheetSpec
) -> DataFrame:
    """Keep each key's `stored` row if there is one, otherwise its first delivery, flagged `is_new`.

    A key is flagged `contested` if it appears in more than one source row.
    """
    df = deliveries.select(*sheet.headers, *LINEAGE_COLUMNS, lit(True).alias("is_new"))
    if stored is not None:
        df = df.unionByName(stored.withColumn("is_new", lit(False)))
    conditions = (
        f"min(ifnull({name}, -1)) < max(ifnull({name}, -1))" for name in LINEAGE_COLUMNS
    )
    has_duplicates = expr(" OR ".join(conditions))
    return first_per_key(
        df, sheet.key, ["is_new", *LINEAGE_COLUMNS], contested=has_duplicates
    )


def get_rejected_deliveries(
    feed: DataFrame, parsed: DataFrame, resolved: DataFrame, sheet: SheetSpec
) -> DataFrame:
    """Return invalid and duplicate rows with their raw cells, `reason` and the `kept` row's lineage.

    Only duplicated keys are joined, and raw cells are fetched from `feed` only for rejected rows.
    """
    lineage = struct(*LINEAGE_COLUMNS)
    duplicate_keys = written(
        resolved.filter("contested").select(*sheet.key, lineage.alias("kept"))
    )
    duplicates = (
        lookup_join(
            filter_valid_rows(parsed), duplicate_keys, sheet.key, LINEAGE_COLUMNS
        )
        .filter(lineage != col("kept"))
        .select(lineage.alias("origin"), lit("repeated_key").alias("reason"), "kept")
    )
    invalid = parsed.dropna(subset="reason").select(lineage.alias("origin"), "reason")
    rejections = written(duplicates.unionByName(invalid, allowMissingColumns=True))
    raw_cells = feed.select(*LINEAGE_COLUMNS, *sheet.headers, lineage.alias("origin"))
    return raw_cells.join(rejections, "origin").drop("origin")


def _join_tracked_codes(feed: DataFrame, links: DataFrame, how: str) -> DataFrame:
    codes = links.select("compete_cinema_code").filter(
        all_non_empty("compete_cinema_code")
    )
    return lookup_join(feed, codes, ["compete_cinema_code"], ["row_id"], how)
