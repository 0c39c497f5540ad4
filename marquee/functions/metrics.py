"""Sums and ratios. Money is summed as decimal so results do not depend on partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    expr,
    lit,
    pmod,
    rint,
    try_divide,
)

from marquee.functions.columns import ColumnOrName, as_column
from marquee.schemas import MONEY_SUM_TYPE


def null_to_zero(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def total(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return null_to_zero(F.sum(value))


def total_yuan(value: ColumnOrName) -> Column:
    return total(value).cast(MONEY_SUM_TYPE)


def sum_columns(*names: str) -> list[Column]:
    """Return each column's `total` under its name. Box office keeps its type on re-aggregation."""
    dtypes = (MONEY_SUM_TYPE if name == "bo" else "bigint" for name in names)
    return [
        expr(f"cast(coalesce(sum({name}), 0) AS {dtype}) AS {name}")
        for name, dtype in zip(names, dtypes)
    ]


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide without rounding; null if the denominator is zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def ceil_div(dividend: Column, divisor: Column) -> Column:
    """Perform exact integer ceiling division. The divisor must be positive."""
    return call_function("div", dividend + pmod(-dividend, divisor), divisor)


def rounded(value: ColumnOrName, digits: int) -> Column:
    """Round the scaled binary float half to even: 40.125 gives 40.12 and 1.015 gives 1.01.

    This matches the rounding in the stored history. Spark's `round` differs on the first example
    and `bround` on the second.
    """
    scale = float(10**digits)
    return rint(as_column(value) * scale) / scale


def report_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the reported occupancy or screening percentage, uncapped; 0 for a zero denominator."""
    return null_to_zero(rounded(safe_divide(numerator, denominator), 4) * 100)


def report_price(box_office: ColumnOrName, admissions: ColumnOrName) -> Column:
    """Return the average ticket price, rounded for the report; 0 if there are no admissions."""
    return null_to_zero(rounded(safe_divide(box_office, admissions), 2))
