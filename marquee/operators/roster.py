"""Build the comparison roster from the cinema master, competitor links and screening baselines.

A duplicate key in any of these tables would fan out report rows. Exact duplicates are collapsed;
if a key's rows conflict, all of them are rejected, since there is no way to tell which is correct.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from marquee.functions.columns import all_non_empty, is_finite
from marquee.operators.keys import profile_keys
from marquee.operators.skew import SALT_BY_POSITION, lookup_join

# The op_status of a cinema that is operating.
STATUS_OPERATING = 1

CINEMA_KEY = ["cinema_code"]
LINK_KEY = ["cinema_code", "compete_cinema_code"]
TABLE_KEYS = {
    "own_cinemas": CINEMA_KEY,
    "competitor_links": LINK_KEY,
    "session_baselines": CINEMA_KEY,
}


def is_own() -> Column:
    """Match own-cinema rows in a roster or comparison by their empty competitor code."""
    return expr("compete_cinema_code = ''")


def get_accepted_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, excluding empty keys and keys with conflicting rows."""
    profile = profile_keys(df.filter(all_non_empty(*keys)), keys)
    return profile.filter("NOT conflicting").selectExpr(*df.columns)


def get_rejected_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rejected rows with a `reason` of 'missing_key' or 'conflict'."""
    keyed = df.filter(all_non_empty(*keys))
    conflict_keys = profile_keys(keyed, keys).filter("conflicting").select(*keys)
    conflict_rows = lookup_join(
        keyed, conflict_keys, keys, spread_by=SALT_BY_POSITION, how="left_semi"
    )
    missing_key_rows = df.filter(~all_non_empty(*keys)).withColumn(
        "reason", lit("missing_key")
    )
    return missing_key_rows.unionByName(
        conflict_rows.withColumn("reason", lit("conflict"))
    )


def active_cinemas(master: DataFrame) -> DataFrame:
    operating = get_accepted_rows(master, CINEMA_KEY).filter(
        f"op_status = {STATUS_OPERATING}"
    )
    return operating.drop("op_status")


def get_cinema_links(cinemas: DataFrame, links: DataFrame) -> DataFrame:
    """Return the accepted competitor links for `cinemas`."""
    cinema_codes = cinemas.select(*CINEMA_KEY)
    accepted = get_accepted_rows(links, LINK_KEY)
    return lookup_join(
        accepted, cinema_codes, CINEMA_KEY, ["compete_cinema_code"], "left_semi"
    )


def with_baseline(df: DataFrame, baselines: DataFrame, code_col: str) -> DataFrame:
    """Add `avg_session` for the cinema in `code_col`, or 0 if it has no valid baseline."""
    valid_baselines = get_accepted_rows(baselines, CINEMA_KEY).filter(
        is_finite("avg_session")
    )
    lookup = valid_baselines.withColumnRenamed("cinema_code", code_col)
    joined = lookup_join(df, lookup, [code_col], spread_by=CINEMA_KEY, how="left")
    return joined.selectExpr(*df.columns, "coalesce(avg_session, 0) AS avg_session")


def union_peers(own: DataFrame, competitors: DataFrame) -> DataFrame:
    """Union own and competitor rows, setting the competitor code and name to '' on own rows."""
    placeholders = {"compete_cinema_code": lit(""), "compete_cinema_name": lit("")}
    return own.withColumns(placeholders).unionByName(
        competitors, allowMissingColumns=True
    )


@dataclass(frozen=True)
class Roster:
    """Active own `cinemas` and their links to `competitors`, each with its baseline.

    A competitor tracked by two cinemas appears under both, using the names from each link.
    """

    cinemas: DataFrame
    competitors: DataFrame

    @classmethod
    def build(
        cls, master: DataFrame, links: DataFrame, baselines: DataFrame
    ) -> "Roster":
        cinemas = active_cinemas(master)
        return cls(
            with_baseline(cinemas, baselines, "cinema_code"),
            with_baseline(
                get_cinema_links(cinemas, links), baselines, "compete_cinema_code"
            ),
        )

    def rows(self) -> DataFrame:
        return union_peers(self.cinemas, self.competitors).select(
            "cinema_code",
            "cinema_name",
            "vista_cinema_name",
            "compete_cinema_code",
            "compete_cinema_name",
            "avg_session",
        )
