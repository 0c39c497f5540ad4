"""Date and time helpers. Values are local wall-clock time, independent of the session time zone."""

import json
from collections.abc import Iterable
from datetime import date, timedelta
from itertools import product
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, expr, from_json, lit, weekday

from marquee.functions.columns import ColumnOrName, as_column

# A business day runs from this hour up to, but excluding, the same hour the next morning.
DAY_START_HOUR = 6
EVENING_START_HOUR = 18
# Spreadsheets store a date as the number of days since this epoch.
SPREADSHEET_EPOCH = date(1899, 12, 30)
# Ticketing export filenames have the form <prefix><run date as yyyyMMdd><suffix>.
EXPORT_PREFIX = "SessionRevenue_"
EXPORT_SUFFIX = ".csv"

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_DATE_FIELD_PATTERN = "[0-9]{1,2}"


def format_export_filename(run_date: date) -> str:
    return f"{EXPORT_PREFIX}{run_date.isoformat().replace('-', '')}{EXPORT_SUFFIX}"


def export_date(name: str) -> Column:
    """Parse the run date from an export filename; null if the name or date is invalid."""
    pattern = rf"\A{EXPORT_PREFIX}{_YEAR_PATTERN}[0-9]{{4}}\Q{EXPORT_SUFFIX}\E\z"
    date_sql = _parse_compact_date_sql(name, len(EXPORT_PREFIX) + 1)
    return expr(f"CASE WHEN {name} RLIKE r'{pattern}' THEN {date_sql} END")


def show_timestamp(text: str) -> Column:
    """Parse a `yyyy-M-d H:m:s` timestamp with optional zero padding; null if invalid."""
    pattern = rf"\A{_YEAR_PATTERN}-{_DATE_FIELD_PATTERN}-{_DATE_FIELD_PATTERN} {_DATE_FIELD_PATTERN}:{_DATE_FIELD_PATTERN}:{_DATE_FIELD_PATTERN}\z"
    return expr(
        f"CASE WHEN {text} RLIKE r'{pattern}' THEN try_cast({text} AS timestamp_ntz) END"
    )


def business_day(show_time: ColumnOrName, start_hour: int = DAY_START_HOUR) -> Column:
    """Return a screening's business day. For example, Saturday 01:00 counts as Friday."""
    return (as_column(show_time) - lit(timedelta(hours=start_hour))).cast("date")


def is_in_dates(day: ColumnOrName, dates: Iterable[date]) -> Column:
    """Like `isin`, but send the dates as JSON because PySpark cannot pass years before 1000."""
    date_strings = from_json(
        lit(json.dumps([d.isoformat() for d in dates])), "array<string>"
    )
    return array_contains(date_strings.cast("array<date>"), as_column(day))


def is_weekend(day: ColumnOrName) -> Column:
    return weekday(day) >= 5


def is_evening(show_time: ColumnOrName) -> Column:
    """Return true for times from `EVENING_START_HOUR` to the end of the business day."""
    return (F.hour(show_time) >= EVENING_START_HOUR) | (
        F.hour(show_time) < DAY_START_HOUR
    )


def at_hour(day: ColumnOrName, hour: int) -> Column:
    return as_column(day).cast("timestamp_ntz") + lit(timedelta(hours=hour))


def sheet_date(cell: str) -> Column:
    """Parse a date from a spreadsheet cell, dropping any time component; null if invalid.

    Accepts `2025-07-05`, `2025/7/5`, `20250705` or a serial date such as `45843.75`.
    """
    return expr(rf"""
        CASE WHEN {cell} RLIKE r'\A{_YEAR_PATTERN}([-/]){_DATE_FIELD_PATTERN}\1{_DATE_FIELD_PATTERN}( |\z)'
             THEN try_cast(replace(substring_index({cell}, ' ', 1), '/', '-') AS date)
             WHEN {cell} RLIKE r'\A{_YEAR_PATTERN}[0-9]{{4}}\z'
             THEN {_parse_compact_date_sql(cell, 1)}
             WHEN {cell} RLIKE r'\A[0-9]{{5}}(\.[0-9]+)?\z'
             THEN date_add(DATE '{SPREADSHEET_EPOCH}', try_cast(substr({cell}, 1, 5) AS int))
        END""")


def may_match_dates(cell: str, dates: Iterable[date]) -> Column:
    """Build a Parquet pushdown prefilter for cells whose `sheet_date` may be in `dates`."""
    prefixes = {
        commonprefix(same_format)
        for same_format in zip(*map(_date_representations, dates))
    }
    predicates = [f"startswith({cell}, '{prefix}')" for prefix in sorted(prefixes)]
    return expr(" OR ".join(predicates) or "false")


def wall_clock_seconds(time: ColumnOrName) -> Column:
    """Return exact wall-clock seconds since 1970-01-01, ignoring daylight saving time."""
    elapsed = as_column(time) - lit("1970-01-01").cast("timestamp_ntz")
    return elapsed.cast("decimal(18,6)")


def _date_representations(day: date) -> list[str]:
    delimited = [
        f"{day.year:04}{sep}{day.month:0{month_digits}}{sep}{day.day:0{day_digits}}"
        for sep, month_digits, day_digits in product("-/", (1, 2), (1, 2))
    ]
    return [
        *delimited,
        day.isoformat().replace("-", ""),
        f"{(day - SPREADSHEET_EPOCH).days:05}",
    ]


def _parse_compact_date_sql(text: str, start: int) -> str:
    fields = ((start, 4), (start + 4, 2), (start + 6, 2))
    parts = ", ".join(
        f"substr({text}, {position}, {width})" for position, width in fields
    )
    return f"try_cast(concat_ws('-', {parts}) AS date)"
