"""Tests for read isolation and write semantics of warehouse tables."""

from pathlib import Path

import pytest
from pyspark import TaskContext

from marquee.workspace import create_local_df
from tests.builders import july
from tests.support import Stopped, stopping, values


def rows(spark, *pairs):
    records = [(july(day), name) for day, name in pairs]
    return create_local_df(spark, records, "fetch_date date, name string")


def read_stored_rows(warehouse) -> list[tuple]:
    return [
        (fetch_date.day, name)
        for fetch_date, name in values(warehouse.table("t").read(), "*")
    ]


def test_uncommitted_append_is_invisible_and_retryable(spark, warehouse):
    warehouse.table("t").append(rows(spark, (1, "a")))
    with stopping(lambda path: True), pytest.raises(Stopped):
        warehouse.table("t").append(rows(spark, (1, "b"), (2, "c")))
    assert list(Path(warehouse.path).glob("t/*/fetch_date=2025-07-02/*.parquet"))
    assert read_stored_rows(warehouse) == [(1, "a")]
    warehouse.table("t").append(rows(spark, (1, "b"), (2, "c")))
    assert read_stored_rows(warehouse) == [(1, "a"), (1, "b"), (2, "c")]


def test_partition_overwrite_preserves_other_partitions_and_earlier_snapshots(
    spark, warehouse
):
    table = warehouse.table("t")
    table.append(rows(spark, (1, "a"), (2, "b"), (3, "c")))
    snapshot_df = table.read()
    untouched_files = table.read([july(1)]).inputFiles()
    table.replace(rows(spark, (2, "x")), [july(2), july(3)])
    assert read_stored_rows(warehouse) == [(1, "a"), (2, "x")]
    assert table.days() == [july(1), july(2)]
    assert (
        table.read([july(1)]).inputFiles() == untouched_files
        and len(untouched_files) == 1
    )
    assert values(snapshot_df, "name") == [("a",), ("b",), ("c",)]


@pytest.mark.parametrize("partition", ["fetch_date", None])
def test_append_new_skips_existing_keys(spark, warehouse, partition):
    table = warehouse.table("t", partition)
    table.append_new(rows(spark, (1, "a"), (1, None)), ["name"])
    table.append_new(rows(spark, (2, "a"), (2, None)), ["name"])
    assert table.version == 1
    table.append_new(rows(spark, (2, "a"), (2, "b")), ["name"])
    assert read_stored_rows(warehouse) == [(1, "a"), (1, None), (2, "b")]


def test_empty_table_preserves_and_enforces_schema(spark, warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.table("t").read()
    warehouse.table("t").append(rows(spark))
    assert warehouse.table("t").read().dtypes == [
        ("fetch_date", "date"),
        ("name", "string"),
    ]
    with pytest.raises(ValueError):
        warehouse.table("t").append(rows(spark).drop("name"))


def test_stale_writer_fails_on_commit_conflict(spark, warehouse):
    first_writer = warehouse.table("t")
    stale_writer = warehouse.table("t")
    first_writer.append(rows(spark, (1, "first")))
    with pytest.raises(FileExistsError):
        stale_writer.append(rows(spark, (1, "second")))
    assert read_stored_rows(warehouse) == [(1, "first")]


def test_only_latest_micro_batch_can_be_replayed(spark, warehouse):
    warehouse.table("t").replace(rows(spark), batch_id=4)
    table = warehouse.table("t")
    assert table.has_batch(4) and not table.has_batch(5)
    with pytest.raises(ValueError, match="progress was lost"):
        table.has_batch(0)


def test_task_retries_do_not_write_duplicates(spark, warehouse):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made up for the test")

    pairs = [(1, "a"), (1, "b"), (2, "c")]
    flaky_df = rows(spark, *pairs).mapInArrow(
        fail_on_first_attempt, "fetch_date date, name string"
    )
    flagged_df = flaky_df.selectExpr(
        "*", "if(name = 'b', struct(name), NULL) AS rejected"
    )
    warehouse.table("t").append_screened(flagged_df, warehouse.quarantine("t"))
    assert read_stored_rows(warehouse) == [(1, "a"), (2, "c")]
    assert values(warehouse.quarantine("t").read(), "name") == [("b",)]


def test_table_loads_latest_version_and_keeps_notes_until_data_changes(
    spark, warehouse
):
    warehouse.table("t").append(rows(spark, (1, "a")))
    for version in range(2, 20):
        warehouse.table("t").annotate({"at": version})
        assert (
            warehouse.table("t").version == warehouse.table("t").notes["at"] == version
        )
    warehouse.table("t").append_missing(rows(spark, (1, "a")))
    assert warehouse.table("t").notes == {"at": 19}
    warehouse.table("t").append_missing(rows(spark, (1, "a"), (1, "a")))
    assert (warehouse.table("t").notes, read_stored_rows(warehouse)) == (
        {},
        [(1, "a"), (1, "a")],
    )
