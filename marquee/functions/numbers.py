"""Parsers for numeric strings. Each returns null for invalid input."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from marquee.schemas import MONEY_TYPE

# Competitors report box office in units of 10,000 yuan and use a dash for no sales.
YUAN_PER_UNIT = 10_000
NO_SALES_MARKER = "-"

_SHEET_NUMBER_PATTERN = r"-?[0-9]{1,9}(\.[0-9]{1,6})?"
_SHEET_COUNT_PATTERN = r"-?[0-9]{1,9}(\.0{1,6})?"
_EXPORT_COUNT_PATTERN = r"-?[0-9]++(\.0++)?"
_EXPORT_YUAN_PATTERN = r"-?[0-9]++(\.[0-9]{1,2}0*+)?"


def dash_to_zero(cell: str) -> Column:
    return expr(_dash_to_zero_sql(cell))


def sheet_count(cell: str) -> Column:
    """Parse an integer, accepting spreadsheet formatting such as `3.0`."""
    return _when_matches(cell, _SHEET_COUNT_PATTERN, _integer_part_sql(cell))


def sheet_yuan(cell: str) -> Column:
    """Parse a competitor's box office and convert it to an exact amount in yuan."""
    yuan_sql = (
        f"cast(try_cast({cell} AS decimal(15,6)) * {YUAN_PER_UNIT} AS {MONEY_TYPE})"
    )
    return _when_matches(cell, _SHEET_NUMBER_PATTERN, yuan_sql)


def sheet_price(cell: str) -> Column:
    number_sql = _dash_to_zero_sql(cell)
    return _when_matches(
        number_sql, _SHEET_NUMBER_PATTERN, f"try_cast({number_sql} AS double)"
    )


def sheet_percent(cell: str) -> Column:
    """Parse a decimal fraction and convert it to a percentage."""
    return sheet_price(cell) * 100


def export_count(cell: str) -> Column:
    """Parse a plain decimal string that is exactly representable as a bigint."""
    return _when_matches(cell, _EXPORT_COUNT_PATTERN, _integer_part_sql(cell))


def export_yuan(cell: str) -> Column:
    """Parse a plain decimal amount that is an exact multiple of 0.01 yuan (one fen)."""
    return _when_matches(
        cell, _EXPORT_YUAN_PATTERN, f"try_cast({cell} AS {MONEY_TYPE})"
    )


def _when_matches(text_sql: str, pattern: str, value_sql: str) -> Column:
    return expr(rf"CASE WHEN {text_sql} RLIKE r'\A{pattern}\z' THEN {value_sql} END")


def _dash_to_zero_sql(cell: str) -> str:
    return f"if({cell} = '{NO_SALES_MARKER}', '0', {cell})"


def _integer_part_sql(text_sql: str) -> str:
    return f"try_cast(substring_index({text_sql}, '.', 1) AS bigint)"
