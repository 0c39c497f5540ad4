"""Date-partitioned Parquet tables with atomic commits.

Spark writes each load to its own folder, `load=ID/fetch_date=DAY`. A small manifest, written last,
lists the folders that make up the table. A load is not committed until that manifest exists, so an
interrupted write is invisible to readers and does not block a retry. Data files are immutable,
which also keeps a DataFrame valid after later writes to its source table.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from marquee.operators.skew import (
    MAX_TASK_FILE_BYTES,
    DEFAULT_NUM_SALTS,
    get_input_bytes,
)
from marquee.sinks.files import Folder
from marquee.workspace import create_local_df, new_scratch_path

log = logging.getLogger(__name__)

# The partition value Spark uses when the partition column is null.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Table:
    """A snapshot of a table at the time it was opened, plus this instance's own writes.

    Uses optimistic concurrency control: if another job has committed since, the next write fails.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition: str | None = "fetch_date"
    ):
        self.spark = spark
        self.partition = partition
        self._folder = Folder(spark, path)
        self._manifest = dict(
            version=0, schema=None, folders=[], last_batch=-1, notes={}
        )
        if version := _find_latest_version(self._folder):
            self._manifest |= json.loads(
                self._folder.read_text(_manifest_name(version))
            )

    @property
    def version(self) -> int:
        """The number of writes that have changed the table."""
        return self._manifest["version"]

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def notes(self) -> dict:
        """Metadata recorded by the last writer. A data change without new notes clears it."""
        return self._manifest["notes"]

    def days(self) -> list[date]:
        """Return the sorted dates of all non-empty partitions."""
        return sorted(
            {_parse_partition_date(folder) for folder in self._manifest["folders"]}
        )

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions for `days` without listing the others."""
        if not self.exists:
            raise FileNotFoundError(f"there is no table at {self._folder.path}")
        return self._scan(self._folders_of(days), self._manifest["schema"])

    def beside_stored(self, df: DataFrame, days: Iterable[date]) -> DataFrame:
        """Union `df` with the stored rows for `days`, for merging before a `replace`."""
        return self.read(days).unionByName(df) if self.exists else df

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table if it does not exist."""
        self.replace(df, days=[])

    def append_missing(self, df: DataFrame) -> None:
        """Idempotently append the rows missing from the table, preserving duplicate counts."""
        self.append(df.exceptAll(self.read().select(df.columns)) if self.exists else df)

    def append_screened(
        self,
        df: DataFrame,
        quarantine: "Table",
        overwrite_days: Iterable[date] = (),
        notes: dict | None = None,
    ) -> None:
        """Append valid rows and quarantine invalid ones in a single pass over `df`.

        Existing partitions for `overwrite_days` are dropped. Invalid rows carry their quarantine
        record in the `rejected` struct. They are staged in the load's null partition, then appended
        to `quarantine` unless already present.
        """
        schema = self._checked_schema(df.drop("rejected"))
        partition_value = when(col("rejected").isNull(), col(self.partition))
        # The write sorts each task's rows by date, so rebalance into evenly sized tasks first.
        # Without a salt, rebalancing cannot split one map task's output for a single date.
        num_salts = min(
            get_input_bytes(df) // MAX_TASK_FILE_BYTES + 1, DEFAULT_NUM_SALTS
        )
        salt = pmod(xxhash64(*schema), lit(num_salts))
        salted_df = df.withColumns({self.partition: partition_value, "_lane": salt})
        load_dir = self._write(
            salted_df.hint("rebalance", self.partition, "_lane").drop("_lane")
        )
        rejected_dirs = (
            [self._undated(load_dir)]
            if self._folder.has(self._undated(load_dir))
            else []
        )
        quarantine.append_missing(
            self._scan(rejected_dirs, dict(df.dtypes)).select("rejected.*")
        )
        self._commit(schema, overwrite_days, load_dir, notes=notes)

    def append_new(
        self, df: DataFrame, keys: Sequence[str], days: Iterable[date] | None = None
    ) -> None:
        """Append rows whose key is not yet stored (null-safe). Existing rows are never updated.

        Pass the `days` that `df` covers to limit the key lookup to those partitions.
        """
        self.append(
            _exclude_existing_keys(self.read(days), df, keys) if self.exists else df
        )

    def replace(
        self,
        df: DataFrame,
        days: Iterable[date] | None = None,
        batch_id: int | None = None,
        notes: dict | None = None,
        sort_by: Sequence[str] = (),
    ) -> None:
        """Atomically drop the partitions for `days` (all if None) and append `df`.

        Shuffles leave rows unordered. Passing a key as `sort_by` improves file compression.
        """
        schema = self._checked_schema(df)
        # Shuffle by date to avoid small files. Unlike repartition, rebalance splits skewed dates.
        output_df = df.hint("rebalance", self.partition) if self.partition else df
        if sort_by:
            output_df = output_df.sortWithinPartitions(
                *filter(None, [self.partition, *sort_by])
            )
        load_dir = self._write(output_df)
        if self._folder.has(self._undated(load_dir)):
            raise ValueError(
                f"every row of {self._folder.path} needs a {self.partition}"
            )
        self._commit(schema, days, load_dir, batch_id, notes)

    def annotate(self, notes: dict) -> None:
        self._publish(self._manifest | {"notes": notes})

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch is already committed, as a restart can replay it."""
        last_batch = self._manifest["last_batch"]
        if batch_id < last_batch:
            raise ValueError(
                f"{self._folder.path} is ahead of the stream, whose progress was lost"
            )
        return batch_id == last_batch

    def _folders_of(self, days: Iterable[date] | None) -> list[str]:
        if days is None:
            return self._manifest["folders"]
        suffixes = tuple(f"/{self.partition}={day}" for day in days)
        return [
            folder for folder in self._manifest["folders"] if folder.endswith(suffixes)
        ]

    def _scan(self, folders: list[str], schema: dict[str, str]) -> DataFrame:
        ddl = ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
        if not folders:
            return create_local_df(self.spark, [], ddl)
        reader = self.spark.read.schema(ddl).option("basePath", self._folder.path)
        return reader.parquet(
            *(f"{self._folder.path}/{name}" for name in folders)
        ).select(*schema)

    def _write(self, df: DataFrame) -> str:
        """Write an uncommitted load and return its folder."""
        load_dir = f"load=v{self.version + 1}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self._folder.path}/{load_dir}", partitionBy=self.partition)
        return load_dir

    def _undated(self, load_dir: str) -> str:
        return f"{load_dir}/{self.partition}={_NULL_PARTITION}"

    def _checked_schema(self, df: DataFrame) -> dict[str, str]:
        schema = self._manifest["schema"] or dict(df.dtypes)
        if dict(df.dtypes) != schema:
            raise ValueError(
                f"{self._folder.path} holds {schema}, not {dict(df.dtypes)}"
            )
        return schema

    def _commit(
        self,
        schema: dict[str, str],
        days: Iterable[date] | None,
        load_dir: str,
        batch_id: int | None = None,
        notes: dict | None = None,
    ) -> None:
        """Replace the manifest's folders for `days` (all if None) with those in `load_dir`."""
        removed = set(self._folders_of(days))
        retained = [
            folder for folder in self._manifest["folders"] if folder not in removed
        ]
        if self.partition:
            names = self._folder.names_in(load_dir)
            added = [
                f"{load_dir}/{name}"
                for name in names
                if "=" in name and _NULL_PARTITION not in name
            ]
        else:
            added = [] if self._scan([load_dir], schema).isEmpty() else [load_dir]
        manifest = self._manifest | {"schema": schema, "folders": retained + added}
        if batch_id is not None:
            manifest["last_batch"] = batch_id
        if notes or added or removed:
            manifest["notes"] = notes or {}
        self._publish(manifest)

    def _publish(self, manifest: dict) -> None:
        if manifest != self._manifest:
            manifest["version"] = version = self.version + 1
            self._folder.write_text(_manifest_name(version), json.dumps(manifest))
            self._manifest = manifest
            log.info("wrote version %d of %s", version, self._folder.path)


class Warehouse:
    """The root folder for tables and reports. Defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = (
            str(path).rstrip("/") if path else new_scratch_path(spark, "warehouse")
        )

    def table(self, name: str, partition: str | None = "fetch_date") -> Table:
        return Table(self.spark, f"{self.path}/{name}", partition)

    def quarantine(self, name: str) -> Table:
        """Return the table of rejected rows and their rejection reasons for input `name`."""
        return self.table(f"quarantine/{name}", partition=None)


def _manifest_name(version: int) -> str:
    return f"_manifests/{version:010}.json"


def _find_latest_version(folder: Folder) -> int:
    """Find the latest version by exponential search, which relies on versions having no gaps."""

    def is_unused(version: int) -> bool:
        return not folder.has(_manifest_name(version))

    upper_bound = 1
    while not is_unused(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_unused) - 1
    )


def _parse_partition_date(folder: str) -> date:
    return date.fromisoformat(folder.rpartition("=")[2])


def _exclude_existing_keys(
    stored_df: DataFrame, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    existing_keys = stored_df.select(
        *(col(key).alias(f"stored_{key}") for key in keys)
    ).distinct()
    join_condition = [col(key).eqNullSafe(col(f"stored_{key}")) for key in keys]
    return df.join(existing_keys, join_condition, "left_anti")
