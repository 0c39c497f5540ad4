"""Staging directories (inboxes) for streaming input, and replay of stored tables through them.

The streaming jobs take any streaming DataFrame with the input table's schema and return an
unstarted writer, so a deployment picks its own source and trigger. Replay backfills a result table
with historical data, then incrementally loads rows added to the stored tables since.
"""

import json
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from marquee.dataset import Dataset
from marquee.functions.columns import row_digest
from marquee.functions.dates import format_export_filename
from marquee.operators.screenings import collect_export_run_dates
from marquee.operators.skew import SALT_BY_POSITION, lookup_join
from marquee.schemas import INPUT_SCHEMAS
from marquee.sinks.files import Folder
from marquee.sinks.table import Warehouse
from marquee.workspace import written

REPLAY_BATCHES = 3
# Small files let all cores read a batch in parallel, however few tasks wrote it.
ROWS_PER_FILE = 250_000


class Inbox:
    """A staging directory for one input table of one job. Each delivery is published atomically."""

    def __init__(self, warehouse: Warehouse, job: str, table_name: str):
        self._spark = warehouse.spark
        self._schema = INPUT_SCHEMAS[table_name]
        self._folder = Folder(
            warehouse.spark, f"{warehouse.path}/inboxes/{job}/{table_name}"
        )
        self._deliveries = f"{self._folder.path}/delivery-*"

    def has(self, delivery_id: int) -> bool:
        return self._folder.has(_delivery_name(delivery_id))

    def deliver(self, delivery_id: int, df: DataFrame) -> None:
        """Publish `df` under `delivery_id`. Do nothing if that delivery already exists."""
        if not self.has(delivery_id):
            self._folder.publish(_delivery_name(delivery_id), df.write.parquet)

    def stream(self) -> DataFrame:
        return self._spark.readStream.schema(self._schema).parquet(self._deliveries)

    def delivered(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self._deliveries)

    def undelivered(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` not yet delivered, preserving duplicates as EXCEPT ALL does.

        Rows are only compared within the files or arrival dates whose checksums differ.
        Raises ValueError if a delivered row is missing from `df`.
        """
        group_hash = xxhash64(
            "file_name" if "file_name" in df.columns else to_date("received_at")
        )
        signed_df = df.withColumn("sign", lit(1)).union(
            self.delivered().select("*", lit(-1))
        )
        signed_df = signed_df.withColumn("lot", group_hash)
        checksum_diff = F.sum(col("sign") * row_digest(*df.columns)).alias("balance")
        changed_groups_df = written(
            signed_df.groupBy("lot").agg(checksum_diff).filter("balance != 0")
        )
        diff_df = written(
            lookup_join(
                signed_df, changed_groups_df, ["lot"], SALT_BY_POSITION, "left_semi"
            )
            .groupBy(*df.columns)
            .agg(F.sum("sign").alias("surplus"))
            .filter("surplus != 0")
        )
        if not diff_df.filter("surplus < 0").isEmpty():
            raise ValueError(
                f"rows delivered to {self._folder.path} have since changed or gone;"
                " replay into a new warehouse"
            )
        return diff_df.selectExpr("*", "explode(sequence(1, surplus))").select(
            df.columns
        )


def create_checkpointed_writer(
    stream_df: DataFrame, warehouse: Warehouse, job: str
) -> DataStreamWriter:
    """Return a writer that checkpoints alongside the job's tables and resumes from there."""
    return stream_df.writeStream.option(
        "checkpointLocation", _checkpoint_path(warehouse, job)
    )


def get_or_init_setting(
    warehouse: Warehouse, job: str, name: str, initial_value: int
) -> int:
    """Return a setting the job's state depends on, persisting `initial_value` on first use."""
    checkpoint_dir = Folder(warehouse.spark, _checkpoint_path(warehouse, job))
    if not checkpoint_dir.has(name):
        checkpoint_dir.write_text(name, str(initial_value))
    return int(checkpoint_dir.read_text(name))


def process_available(writer: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    dataset: Dataset,
    tables: Sequence[str],
    order_col: str,
    warehouse: Warehouse,
    job: str,
    writer_factory: Callable[..., DataStreamWriter],
    batches: int = REPLAY_BATCHES,
    watermark_delay: timedelta | None = None,
) -> None:
    """Stream the undelivered rows of input `tables` to a job, batched by ranges of `order_col`.

    `writer_factory` receives one stream per table. The query is stopped after each batch and
    resumed for the next. All batches are staged atomically before the first is delivered, so an
    interrupted replay finishes with the same snapshot even if the tables have changed since.

    Raises ValueError if delivered rows have been modified or deleted, or if `watermark_delay` is
    set and the watermark would drop a new row as late.
    """
    inboxes = {name: Inbox(warehouse, job, name) for name in tables}
    job_dir = Folder(dataset.spark, f"{warehouse.path}/inboxes/{job}")
    input_fingerprint = dataset.stamp(*tables)

    def deliver_and_process(delivery_ids: range) -> None:
        pending_ids = [
            n
            for n in delivery_ids
            if not all(inbox.has(n) for inbox in inboxes.values())
        ]
        for delivery_id in pending_ids or delivery_ids[-1:]:
            for name, inbox in inboxes.items():
                if job_dir.has(
                    staged_path := f"{_layout_path(delivery_ids)}/{name}/number={delivery_id}"
                ):
                    job_dir.release(
                        staged_path, f"{name}/{_delivery_name(delivery_id)}"
                    )
                inbox.deliver(delivery_id, dataset.table(name).filter("false"))
            process_available(
                writer_factory(*(inbox.stream() for inbox in inboxes.values()))
            )

    pending_dfs, delivery_ids = {name: dataset.table(name) for name in tables}, range(
        batches
    )
    if previous_layouts := job_dir.names_in("_layouts"):
        last_summary = json.loads(
            job_dir.read_text(f"_layouts/{previous_layouts[-1]}/_summary")
        )
        deliver_and_process(range(last_summary["start"], last_summary["stop"]))
        if last_summary["input"] == input_fingerprint:
            return
        pending_dfs = {
            name: inboxes[name].undelivered(df) for name, df in pending_dfs.items()
        }
        delivery_ids = range(last_summary["stop"], last_summary["stop"] + batches)
        if watermark_delay is not None:
            _check_no_late_rows(pending_dfs, inboxes, order_col, watermark_delay)
    elif any(inbox.has(0) for inbox in inboxes.values()):
        raise ValueError(f"{job_dir.path} holds deliveries that no replay has laid out")

    def stage_batches(path: str) -> None:
        delivery_id_expr = delivery_ids.start + _range_bucket(
            pending_dfs[tables[0]], order_col, batches
        )
        # One write per batch: a partitioned write would sort each task's entire input.
        for (name, df), delivery_id in product(pending_dfs.items(), delivery_ids):
            batch_writer = df.filter(delivery_id_expr == delivery_id).write.option(
                "maxRecordsPerFile", ROWS_PER_FILE
            )
            batch_writer.parquet(f"{path}/{name}/number={delivery_id}")
        summary = {
            "start": delivery_ids.start,
            "stop": delivery_ids.stop,
            "input": input_fingerprint,
        }
        Folder(dataset.spark, path).write_text("_summary", json.dumps(summary))

    job_dir.publish(_layout_path(delivery_ids), stage_batches)
    deliver_and_process(delivery_ids)


def _check_no_late_rows(
    pending_dfs: dict[str, DataFrame],
    inboxes: dict[str, Inbox],
    order_col: str,
    watermark_delay: timedelta,
) -> None:
    """Raise if a pending row is at or before the watermark, which tracks the slowest input."""
    max_event_times = [
        inbox.delivered().agg(F.max(order_col)).first()[0] for inbox in inboxes.values()
    ]
    slowest_input_time = min(filter(None, max_event_times), default=None)
    event_times_df = reduce(
        DataFrame.union, (df.select(order_col) for df in pending_dfs.values())
    )
    (min_pending_time,) = event_times_df.agg(F.min(order_col)).first()
    if (
        slowest_input_time
        and min_pending_time
        and min_pending_time <= slowest_input_time - watermark_delay
    ):
        raise ValueError(
            f"a new row of {min_pending_time} is too late for a stream that has reached {slowest_input_time};"
            " replay into a new warehouse"
        )


def _range_bucket(df: DataFrame, order_col: str, count: int) -> Column:
    """Assign each row to one of `count` equal-width buckets. The first and last are open-ended."""
    split_indices = range(1, count)
    if order_col == "file_name":
        run_dates = collect_export_run_dates(df)
        bounds = [
            format_export_filename(run_dates[len(run_dates) * i // count])
            for i in split_indices
            if run_dates
        ]
    else:
        low, high = df.agg(F.min(order_col), F.max(order_col)).first()
        bounds = [
            str(low + (high - low) * i // count)
            for i in split_indices
            if low is not None
        ]
    data_type = df.schema[order_col].dataType
    return sum(
        (
            (col(order_col) >= lit(bound).cast(data_type)).cast("int")
            for bound in bounds
        ),
        lit(0),
    )


def _checkpoint_path(warehouse: Warehouse, job: str) -> str:
    return f"{warehouse.path}/progress/{job}"


def _layout_path(delivery_ids: range) -> str:
    return f"_layouts/{delivery_ids.start:06}"


def _delivery_name(delivery_id: int) -> str:
    return f"delivery-{delivery_id:06}"
