"""Building inputs, comparing results, and stopping jobs halfway."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marquee.definitions import build_definition_sql
from marquee.schemas import INPUT_SCHEMAS
from marquee.sinks.files import Folder

Rows = DataFrame | pa.Table | list[dict]


def to_records(rows: DataFrame | list[dict]) -> list[dict]:
    return rows.toArrow().to_pylist() if isinstance(rows, DataFrame) else rows


def values(rows: DataFrame, *columns: str) -> list[tuple]:
    """Some columns of all rows, sorted, nulls last."""
    return sorted(
        (tuple(row) for row in rows.select(*columns).collect()), key=_nulls_last
    )


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Equal as multisets: floats nearly, everything else exactly."""
    actual, expected = _as_table(actual), _as_table(expected)
    assert len(actual) == len(expected)
    if len(actual) == 0:
        return
    assert sorted(actual.column_names) == sorted(expected.column_names)
    floats = [field.name for field in actual.schema if pa.types.is_floating(field.type)]
    exact = [name for name in actual.column_names if name not in floats]
    order = [(name, "ascending") for name in exact + floats]
    actual = actual.sort_by(order)
    alike = {
        field.name: expected[field.name].cast(field.type) for field in actual.schema
    }
    expected = pa.table(alike).sort_by(order)
    for name in exact:
        assert actual[name].equals(expected[name]), name
    for name in floats:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-7, atol=1e-9, err_msg=name
        )


def read_input_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def write_inputs(folder: Path, like: str | None = None, **tables: list) -> str:
    """Write all input tables: the given rows, or else those in folder `like`, or else none."""
    folder.mkdir(exist_ok=True)
    for name, ddl in INPUT_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = (
            tables[name]
            if name in tables
            else read_input_rows(like, name) if like else []
        )
        named = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        pq.write_table(pa.Table.from_pylist(named, schema), folder / f"{name}.parquet")
    return str(folder)


def run_reference_sql(name: str, folder: str) -> list[dict]:
    return run_sql(build_definition_sql(name), folder).to_pylist()


def run_sql(statement: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()


def get_final_plan(rows: DataFrame) -> str:
    """The physical plan as it ended up after running."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class Stopped(Exception):
    """The job was cut off."""


@contextmanager
def stopping(
    should_stop: Callable[[str], bool], published: bool = False
) -> Iterator[None]:
    """Cut a job off at the writes whose path `should_stop`.

    That is once all data is written and just before it becomes visible, or with `published` just
    after.
    """
    release = Folder.release

    def interrupted(folder: Folder, draft: str, name: str) -> None:
        stops_here = "_draft-" not in folder.path and should_stop(
            f"{folder.path}/{name}"
        )
        if published or not stops_here:
            release(folder, draft, name)
        if stops_here:
            raise Stopped(name)

    with mock.patch.object(Folder, "release", interrupted):
        yield


def run_with_interruptions(
    job: Callable[[], DataFrame], at: str = "", published: bool = False
) -> tuple[DataFrame, set[str]]:
    """Run `job` until it ends, stopping it once at every write whose path holds `at`."""
    stops = set()

    def first_time(path: str) -> bool:
        is_due = at in path and path not in stops
        if is_due:
            stops.add(path)
        return is_due

    with stopping(first_time, published):
        while True:
            try:
                return job(), stops
            except Exception as error:
                # A stream wraps the exception of its batch function in one of its own.
                if not isinstance(error, Stopped) and Stopped.__name__ not in str(
                    error
                ):
                    raise


def _nulls_last(row) -> list:
    return [(value is None, value) for value in row]


def _as_table(rows: Rows) -> pa.Table:
    if isinstance(rows, DataFrame):
        return rows.toArrow()
    return pa.Table.from_pylist(rows) if isinstance(rows, list) else rows
