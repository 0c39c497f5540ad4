"""Data quality checks for stored snapshots."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, when

from marquee.dataset import Dataset
from marquee.functions.columns import is_finite
from marquee.functions.metrics import null_to_zero, safe_divide, sum_columns, total
from marquee.operators.keys import profile_keys
from marquee.operators.roster import is_own
from marquee.schemas import SNAPSHOT_KEY

# Stored ratios have two decimal places, so the maximum rounding error is just below this.
RATIO_TOLERANCE = 0.006


def audit_snapshots(history: DataFrame) -> DataFrame:
    """Count invalid rows and keys, aggregating by key, then peer group, then snapshot."""
    key_profile = profile_keys(
        history,
        SNAPSHOT_KEY,
        count_if(_is_ratio_mismatch("avg_price", "bo", "people", 1)).alias(
            "bad_price_rows"
        ),
        count_if(
            _is_ratio_mismatch("session_percent", "session", "cinema_session", 100)
        ).alias("bad_share_rows"),
    )
    peer_groups = key_profile.groupBy(
        "fetch_date", "film_name", "film_date", "cinema_code"
    ).agg(
        F.sum("copies").alias("row_count"),
        F.sum(col("copies") - 1).alias("surplus_rows"),
        count_if("conflicting").alias("conflicting_keys"),
        bool_or(is_own()).alias("has_owner"),
        *sum_columns("bad_price_rows", "bad_share_rows"),
    )
    return peer_groups.groupBy("fetch_date", "film_name").agg(
        *sum_columns("row_count", "surplus_rows", "conflicting_keys"),
        total(when(~col("has_owner"), col("row_count"))).alias("orphan_rows"),
        *sum_columns("bad_price_rows", "bad_share_rows"),
    )


def history_audit(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Check each snapshot for duplicate keys, orphaned competitor rows and inconsistent ratios."""
    return audit_snapshots(Dataset(spark, data_dir, warehouse).history())


def _is_ratio_mismatch(
    stored_ratio: str, numerator: str, denominator: str, scale: int
) -> Column:
    expected = null_to_zero(safe_divide(col(numerator) * float(scale), denominator))
    all_finite = is_finite(stored_ratio) & is_finite(numerator) & is_finite(denominator)
    return ~all_finite | (F.abs(col(stored_ratio) - expected) > RATIO_TOLERANCE)
