"""Input tables, stored as `NAME.parquet` in one folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import row_digest
from marquee.schemas import INPUT_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def fingerprint_table_files(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Checksum the tables' file paths, sizes and modification times without opening any file."""
    paths = [f"{data_dir}/{name}.parquet" for name in names]
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return str(
        files.agg(F.sum(row_digest("path", "length", "modificationTime"))).first()[0]
    )


def ensure_min_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` only if `df` has fewer partitions than the cluster has cores.

    Intended for rows that are much more expensive to parse than to shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key) if df.rdd.getNumPartitions() < num_cores else df
    )
