"""Corpus tables, stored as `NAME.parquet` in a single directory."""

from pyspark.sql import DataFrame, SparkSession

TABLE_COLUMNS = {
    "documents": ["doc_id", "text", "lang", "source", "n_chars"],
    "labels": ["doc_id", "toxic"],
    "embeddings": ["vec_id", "embedding"],
    "pages": ["page_id", "url", "html"],
    "conversations": ["conv_id", "turn", "role", "text"],
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, selecting only the columns listed in `TABLE_COLUMNS`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*TABLE_COLUMNS[name])
