"""The reporting calendar: which business days are reported on which run date."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit

from marquee.functions.dates import is_in_dates
from marquee.operators.skew import NUM_SALT_BUCKETS, salted_join
from marquee.workspace import create_local_df

SLOT_KEY = ["fetch_date", "film_date"]
SLOT_SCHEMA = "fetch_date date, film_date date"


def collect_distinct_dates(df: DataFrame, column: str = "fetch_date") -> list[date]:
    """Return a column's distinct non-null dates, sorted. Only one row per day is collected."""
    return sorted(day for (day,) in df.select(column).dropna().distinct().collect())


def build_run_sequence(spark: SparkSession, run_dates: Iterable[date]) -> DataFrame:
    """Return each run date with its 1-based `run_no` and `next_fetch_date`.

    The result has only one row per day, so it carries a broadcast hint.
    """
    days = sorted(run_dates)
    rows = list(zip(days, range(1, len(days) + 1), [*days[1:], None]))
    schema = "fetch_date date, run_no int, next_fetch_date date"
    return broadcast(create_local_df(spark, rows, schema))


def cross_join_slots(df: DataFrame, slots: DataFrame) -> DataFrame:
    """Cross join `df` with a small set of `slots`, replicating the slots to every salt bucket."""
    joined = salted_join(df, slots, [], spread_by=df.columns, salts=NUM_SALT_BUCKETS)
    return joined.select(*slots.columns, *df.columns)


class Calendar:
    """The distinct slots, or (run date, business day) pairs, defined by a set of date rules."""

    def __init__(self, rules: DataFrame, run_dates: Iterable[date] | None = None):
        if run_dates is not None:
            rules = rules.filter(is_in_dates("fetch_date", run_dates))
        self.slots = rules.select(*SLOT_KEY).dropna().distinct()

    def size(self) -> int:
        return self.slots.count()

    def run_dates(self) -> list[date]:
        return collect_distinct_dates(self.slots)

    def keep(self, df: DataFrame) -> DataFrame:
        """Filter to the rows that match a calendar slot."""
        return df.join(self.slots, SLOT_KEY, "left_semi")

    def mark(self, df: DataFrame) -> DataFrame:
        """Add an `on_calendar` flag indicating whether each row matches a slot."""
        flagged = df.join(
            self.slots.withColumn("on_calendar", lit(True)), SLOT_KEY, "left"
        )
        return flagged.fillna({"on_calendar": False})

    def repeat(self, df: DataFrame) -> DataFrame:
        """Cross join `df` with the slots. An empty calendar returns no rows."""
        return cross_join_slots(df, self.slots)
