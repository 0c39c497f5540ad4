"""Key integrity checks for the cinema master, competitor links and session baselines."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from marquee.dataset import Dataset
from marquee.functions.columns import all_non_empty
from marquee.operators.keys import profile_keys
from marquee.operators.roster import CINEMA_KEY, STATUS_OPERATING, TABLE_KEYS
from marquee.operators.skew import lookup_join


def find_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Return one row per table, key and violation. `tables` holds the three raw tables by name."""
    profiles = {
        name: profile_keys(tables[name].fillna("", subset=keys), keys).withColumn(
            "has_key", all_non_empty(*keys)
        )
        for name, keys in TABLE_KEYS.items()
    }
    key_violation = (
        when(~col("has_key"), "missing_key")
        .when(col("conflicting"), "conflict")
        .when(col("copies") > 1, "repeat")
    )

    is_accepted = col("has_key") & ~col("conflicting")
    master = profiles["own_cinemas"].filter(is_accepted)
    links = profiles["competitor_links"].filter(is_accepted)
    orphaned_links = lookup_join(
        links,
        master.select(*CINEMA_KEY),
        CINEMA_KEY,
        ["compete_cinema_code"],
        "left_anti",
    )

    active = master.filter(col("op_status") == STATUS_OPERATING)
    duplicate_names = (
        active.groupBy("vista_cinema_name").count().filter(col("count") > 1)
    )
    name_collisions = lookup_join(
        active, duplicate_names, ["vista_cinema_name"], CINEMA_KEY, "left_semi"
    )

    violations = [
        *(
            _to_violation_rows(profile, name, key_violation)
            for name, profile in profiles.items()
        ),
        _to_violation_rows(orphaned_links, "competitor_links", lit("unknown_owner")),
        _to_violation_rows(
            name_collisions, "own_cinemas", lit("shared_ticketing_name")
        ),
    ]
    return reduce(DataFrame.unionByName, violations)


def check_reference_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List key violations in the reference tables that drop or duplicate report rows."""
    data = Dataset(spark, data_dir)
    return find_key_violations({name: data.table(name) for name in TABLE_KEYS})


def _to_violation_rows(
    profile: DataFrame, table_name: str, violation: Column
) -> DataFrame:
    is_link = "compete_cinema_code" in TABLE_KEYS[table_name]
    return profile.select(
        lit(table_name).alias("table_name"),
        "cinema_code",
        "compete_cinema_code" if is_link else lit("").alias("compete_cinema_code"),
        violation.alias("problem"),
        col("copies").alias("row_count"),
    ).filter(col("problem").isNotNull())
