"""Stratified sampling of screenings for box office audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, least, lit, when, xxhash64

from marquee.dataset import Dataset
from marquee.functions.metrics import safe_divide
from marquee.operators.skew import lookup_join, top_per_group
from marquee.operators.states import STATE_KEY, get_played_states
from marquee.workspace import checkpoint, written

SAMPLE_COLUMNS = [
    "fetch_date",
    "screening_id",
    "vista_cinema_name",
    "film_date",
    "film_name",
    "bo",
    "people",
]

# Upper bounds for the lowest 1/2, 1/8, 1/32, ... of the signed 64-bit hash range.
_HASH_THRESHOLDS = [2**bits - 2**63 for bits in range(63, 43, -2)]


def sample_per_cinema(states: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample up to `size` played states per cinema and add a sampling `weight`.

    Selecting the lowest key hashes gives a uniform sample that is deterministic across row orders
    and retries. For each cinema, only states below the lowest hash threshold that retains at least
    `size` rows are sorted, since no others can be selected. If none qualifies, all are sorted.
    """
    population = checkpoint(get_played_states(states).select(*SAMPLE_COLUMNS))
    cinema_key = ["vista_cinema_name"]
    key_hash = xxhash64(lit(seed), *STATE_KEY)
    min_threshold = least(
        *(
            when(count_if(key_hash < threshold) >= size, threshold)
            for threshold in _HASH_THRESHOLDS
        )
    )
    cinema_stats = written(
        population.groupBy(*cinema_key).agg(
            count("*").alias("population"), min_threshold.alias("cut")
        )
    )
    is_candidate = col("cut").isNull() | (key_hash < col("cut"))
    candidates = lookup_join(population, cinema_stats, cinema_key, STATE_KEY).filter(
        is_candidate
    )
    sampled = top_per_group(candidates, cinema_key, [key_hash, *STATE_KEY], size)
    weight = safe_divide("population", least("population", lit(size)))
    return sampled.select(*SAMPLE_COLUMNS, "population", weight.alias("weight"))


def screening_audit_sample(
    spark: SparkSession, data_dir: str, *, size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of played screenings from every cinema."""
    return sample_per_cinema(Dataset(spark, data_dir).states(), size, seed)
