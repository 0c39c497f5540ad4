"""Builders for small synthetic corpora, and reference implementations of shared operator logic."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from marquee.workspace import create_local_df

# Force large-data query plans on small inputs: no broadcast joins, and several tasks per stage.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()


def random_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_docs_df(spark, list(enumerate(texts)))


def create_docs_df(spark, rows: list[tuple]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string")


def with_colliding_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add dummy columns whose names collide with an operator's internal columns."""
    return df.withColumns(dict.fromkeys(column_names.split(), lit("clutter")))


def evaluate_column(spark, texts: list[str | None], column) -> list:
    """Evaluate a column expression over `text` and return the values in input order."""
    rows = documents(spark, texts).select("doc_id", column.alias("value")).collect()
    return [row.value for row in sorted(rows, key=lambda row: row.doc_id)]


def reference_component_roots(
    nodes: Iterable[int], links: list[tuple[int, int]]
) -> dict[int, int]:
    roots = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in links if roots[src] != roots[dst]
    ]:
        for src, dst in unmerged_edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots


def run_sql(statement: str, data_dir: str, table_name: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        return connection.sql(statement).to_arrow_table()
