"""Cinema segmentation using k-means clustering."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, stddev_pop, struct, when

from marquee.dataset import Dataset
from marquee.functions.columns import all_positive
from marquee.functions.dates import is_evening
from marquee.functions.metrics import safe_divide, total
from marquee.workspace import cached, checkpoint, run_concurrently

FEATURES = ["avg_price", "seat_fill", "hall_size", "evening_share"]

# k-means can converge to a poor local optimum, so keep the best of several restarts.
_NUM_RESTARTS = 4
_CINEMAS_PER_TASK = 250_000
_MIN_TASKS = 2


def build_cinema_features(screenings: DataFrame) -> DataFrame:
    people = F.sum("people")
    evening_people = total(when(is_evening("show_time"), col("people")))
    return (
        screenings.filter(all_positive("bo", "people", "seats"))
        .groupBy("vista_cinema_name")
        .agg(
            safe_divide(F.sum("bo"), people).alias("avg_price"),
            safe_divide(people, F.sum("seats")).alias("seat_fill"),
            safe_divide(F.sum("seats"), F.count("*")).alias("hall_size"),
            safe_divide(evening_people, people).alias("evening_share"),
        )
    )


def with_segments(cinemas: DataFrame, segments: int) -> DataFrame:
    """Cluster on standardised `FEATURES` and add a `segment` ID, ordered by ascending price."""
    cinemas = checkpoint(cinemas)
    count, *feature_stats = cinemas.agg(
        F.count("*"), *map(_feature_stats, FEATURES)
    ).first()
    z_scores = array(*map(_standard_score, FEATURES, feature_stats))
    segments = cinemas.select(z_scores).distinct().limit(segments).count()
    if segments < 2:
        return cinemas.withColumn("segment", lit(0))
    features_df = cinemas.withColumn("features", array_to_vector(z_scores))

    # Initial centroids are sampled per partition, so partitioning and order must be deterministic.
    num_partitions = max(_MIN_TASKS, count // _CINEMAS_PER_TASK)
    train_df = features_df.repartition(
        num_partitions, "vista_cinema_name"
    ).sortWithinPartitions("vista_cinema_name")
    with cached(train_df):
        estimators = (
            KMeans(k=segments, seed=seed, maxIter=100, tol=0.005)
            for seed in range(_NUM_RESTARTS)
        )
        fit_tasks = (partial(estimator.fit, train_df) for estimator in estimators)
        models = run_concurrently(cinemas.sparkSession, *fit_tasks)
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / count, 6)
    )

    centroids = [tuple(centroid.round(6)) for centroid in best_model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = segment_ids[col("prediction")].alias("segment")
    return best_model.transform(features_df).select(*cinemas.columns, segment)


def cinema_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 4
) -> DataFrame:
    """Segment cinemas by price, occupancy, hall size and evening share of admissions."""
    return with_segments(
        build_cinema_features(Dataset(spark, data_dir).played()), segments
    )


def _feature_stats(feature: str) -> Column:
    return struct(
        avg(feature).alias("mean"),
        stddev_pop(feature).alias("deviation"),
        (F.min(feature) < F.max(feature)).alias("varies"),
    )


def _standard_score(feature: str, spread: Row) -> Column:
    """Return the z-score, rounded because a floating-point mean varies slightly with row order."""
    if not spread.varies:
        return lit(0.0)
    return F.round((col(feature) - spread.mean) / spread.deviation, 6)
