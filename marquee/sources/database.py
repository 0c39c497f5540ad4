"""JDBC access to a relational database."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marquee.schemas import INPUT_SCHEMAS
from marquee.workspace import is_local


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. `properties` holds credentials and is excluded from the repr."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def in_process(cls, spark: SparkSession) -> "Database":
        """Create an empty in-memory Derby database in the driver JVM.

        It needs no server but is not visible to other processes. On a cluster, use an external
        database `url` instead.
        """
        if not is_local(spark):
            raise RuntimeError(
                "executors cannot see an in-process database; give a JDBC URL"
            )
        # Prevent Derby from writing a log file to the working directory.
        system = getattr(spark._jvm, "java.lang.System")
        system.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(
            f"jdbc:derby:memory:history{uuid.uuid4().hex};create=true", connections=4
        )

    def read(
        self,
        spark: SparkSession,
        table: str,
        partition_column: str | None = None,
        bounds: tuple = (),
    ) -> DataFrame:
        """Read a table with predicate pushdown and column pruning.

        Pass a numeric or date `partition_column` and its approximate `bounds` to read over parallel
        connections. Rows outside the bounds are still read.
        """
        reader = spark.read.format("jdbc").options(
            **self._options(table), fetchsize=10_000
        )
        if partition_column:
            lower, upper = bounds
            reader = reader.options(
                partitionColumn=partition_column, lowerBound=lower, upperBound=upper
            )
        return reader.load()

    def read_input(self, spark: SparkSession, name: str) -> DataFrame:
        """Read an input table and cast it to its declared schema.

        Predicate pushdown is disabled so that filters use Spark's exact string comparison.
        """
        df = spark.read.load(
            format="jdbc", pushDownPredicate=False, **self._options(name)
        )
        schema = StructType.fromDDL(INPUT_SCHEMAS[name])
        return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema])

    def append(
        self, df: DataFrame, table: str, column_types: str | None = None
    ) -> None:
        """Append rows, creating the table if it does not exist. Each task commits independently."""
        writer = df.write.format("jdbc").options(
            **self._options(table), batchsize=10_000
        )
        if column_types:
            writer = writer.option("createTableColumnTypes", column_types)
        writer.mode("append").save()

    def _options(self, table: str) -> dict:
        return {
            **self.properties,
            "url": self.url,
            "dbtable": table,
            "numPartitions": self.connections,
        }
