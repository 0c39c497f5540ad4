"""Detect drift between stored snapshots and snapshots recomputed from current inputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, col, count, expr, lit, struct, when

from marquee.dataset import Dataset
from marquee.functions.columns import matching_labels
from marquee.functions.dates import is_in_dates
from marquee.functions.metrics import null_to_zero
from marquee.operators.calendar import collect_distinct_dates
from marquee.operators.comparison import conform_to_snapshot_schema, compare_snapshots
from marquee.operators.reporting import SNAPSHOT_ID_COLUMNS
from marquee.operators.skew import lookup_join
from marquee.schemas import SNAPSHOT_KEY, SNAPSHOT_TYPES
from marquee.workspace import written

# Differences within this absolute tolerance are treated as floating-point error.
TOLERANCE = 1e-6

_VALUE_COLUMNS = [name for name in SNAPSHOT_TYPES if name not in SNAPSHOT_KEY]


def classify_drift(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Classify drift for each key in either input; `drift_kind` is null if there is none."""
    # If any stored value differs, the min or max does. Wrapping in a struct includes nulls.
    bounds = (
        array(F.min(struct(name))[name], F.max(struct(name))[name]).alias(
            f"{name}_bounds"
        )
        for name in _VALUE_COLUMNS
    )
    stored_by_key = stored.groupBy(*SNAPSHOT_KEY).agg(
        count("*").alias("stored_rows"), F.max("people").alias("stored_people"), *bounds
    )
    changed_columns = array_join(
        matching_labels(**{name: _differs(name) for name in _VALUE_COLUMNS}), ","
    )
    drift_kind = (
        when(col("stored_rows").isNull(), "missing")
        .when(col("people").isNull(), "surplus")
        .when(col("changed") != "", "changed")
        .when(col("stored_rows") > 1, "repeated")
    )
    return (
        stored_by_key.join(recomputed, SNAPSHOT_KEY, "full")
        .withColumn("changed", changed_columns)
        .select(
            *SNAPSHOT_KEY,
            drift_kind.alias("drift_kind"),
            when(drift_kind == "changed", col("changed"))
            .otherwise("")
            .alias("changed_columns"),
            null_to_zero("stored_rows").alias("stored_rows"),
            "stored_people",
            col("people").alias("fresh_people"),
        )
    )


def snapshot_drift(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """List stored snapshot keys that no longer match their inputs and need to be restated."""
    data = Dataset(spark, data_dir, warehouse)
    history = data.history()
    snapshots = written(
        history.groupBy(*SNAPSHOT_ID_COLUMNS).agg(count("*").alias("stored_rows"))
    )
    run_dates = collect_distinct_dates(
        data.screenings(data.calendar(collect_distinct_dates(snapshots)).run_dates())
    )
    has_inputs = is_in_dates("fetch_date", run_dates)

    snapshot_ids = snapshots.filter(has_inputs).select(*SNAPSHOT_ID_COLUMNS)
    recomputed = compare_snapshots(
        data.roster(), data.calendar(run_dates), data.facts(run_dates), snapshot_ids
    )
    drift_by_key = written(
        classify_drift(
            history.filter(has_inputs), conform_to_snapshot_schema(recomputed)
        )
    )
    share_expr = expr("count(drift_kind) / count(*) AS drift_share")
    drift_shares = written(drift_by_key.groupBy(*SNAPSHOT_ID_COLUMNS).agg(share_expr))
    drifted = lookup_join(
        drift_by_key.dropna(subset="drift_kind"),
        drift_shares,
        SNAPSHOT_ID_COLUMNS,
        SNAPSHOT_KEY,
    )
    unchecked = snapshots.filter(~has_inputs).withColumn("drift_kind", lit("no_inputs"))
    return drifted.unionByName(unchecked, allowMissingColumns=True)


def _differs(name: str) -> Column:
    if SNAPSHOT_TYPES[name] == "double":
        # Spark orders NaN above all numbers, so a non-finite value is never within tolerance.
        match_expr = f"ifnull(abs(bound - {name}) <= {TOLERANCE}, bound <=> {name})"
    else:
        match_expr = f"bound <=> {name}"
    return expr(f"NOT forall({name}_bounds, bound -> {match_expr})")
