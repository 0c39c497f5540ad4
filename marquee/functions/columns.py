"""Shared helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    collect_list,
    expr,
    inline,
    lit,
    nullif,
    sort_array,
    struct,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def blank_to_null(text: ColumnOrName) -> Column:
    return nullif(text, lit(""))


def all_non_empty(*names: str) -> Column:
    """Return true if none of the string columns is null or empty. The result is never null."""
    return expr(" AND ".join(f"{name} IS NOT NULL AND {name} != ''" for name in names))


def is_finite(name: str) -> Column:
    """Return false for null, NaN and +/-infinity. Relies on Spark ordering NaN above infinity."""
    return expr(f"{name} IS NOT NULL AND abs({name}) < double('infinity')")


def all_positive(*names: str) -> Column:
    return expr(" AND ".join(f"{name} > 0" for name in names))


def collect_comma_separated(text: ColumnOrName) -> Column:
    """Join a small group's sorted values with commas, keeping duplicates; '' if there are none."""
    return array_join(sort_array(collect_list(text)), ",")


def row_hash(*names: str) -> Column:
    """Hash the columns along with their null flags, since Spark's built-in hash skips nulls."""
    return expr(f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in names)})")


def row_digest(*names: str) -> Column:
    """Return `row_hash` as a decimal so it can be summed without overflow."""
    return row_hash(*names).cast("decimal(19,0)")


def evaluate_once(**columns: Column) -> Column:
    """Wrap named columns for a `select` so that each is evaluated once per row.

    Catalyst inlines a projected expression into every filter that references it, so a parsed value
    that is filtered on and then used would be parsed repeatedly. A single-row generator prevents
    this while still allowing predicate pushdown on the other columns.
    """
    return inline(
        array(struct(*(value.alias(name) for name, value in columns.items())))
    )


def matching_labels(**conditions: Column) -> Column:
    """Return an array of the names of all true conditions. Null is treated as false."""
    return array_compact(
        array(*(when(cond, name) for name, cond in conditions.items()))
    )
