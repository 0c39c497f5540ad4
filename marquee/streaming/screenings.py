"""Streaming jobs over screening exports.

Rows can arrive arbitrarily late, so no watermark could bound a state store. The result table holds
the state instead: each micro-batch is aggregated and merged into the affected partitions. Writes
record the batch id to stay idempotent when Spark replays a batch after a restart.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, datediff, desc, expr, lit
from pyspark.sql.streaming import DataStreamWriter

from marquee import campaign
from marquee.dataset import Dataset
from marquee.functions.dates import DAY_START_HOUR, at_hour
from marquee.functions.metrics import report_percent, sum_columns
from marquee.operators.calendar import collect_distinct_dates
from marquee.operators.screenings import (
    CINEMA_DAY_KEY,
    get_valid_screenings,
    counted,
    aggregate_daily_stats,
    count_rows_per_run_date,
    sales_rollup_aggregates,
    filter_titled_screenings,
)
from marquee.operators.skew import repartition_by_input_size, top_per_group
from marquee.sinks.table import Warehouse
from marquee.streaming.inbox import REPLAY_BATCHES, replay, create_checkpointed_writer
from marquee.workspace import cached

DAY_STATS_TABLE = "business_day_stats"
BOARD_TABLE = "presale_board"
ALERTS_TABLE = "high_demand_alerts"

_BOARD_KEY = ["cinema_code", "film_date"]
_BOARD_MEASURES = ["bo", "people", "session", "cinema_session"]
_ALERT_COLUMNS = [
    "screening_id",
    "fetch_date",
    "vista_cinema_name",
    "film_name",
    "show_time",
    "people",
    "seats",
]


def day_stats_writer(exports: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain sales per export, business day, cinema and film. Rows may arrive out of order."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = warehouse.table(DAY_STATS_TABLE)
        if table.has_batch(batch_id):
            return
        row_counts = count_rows_per_run_date(batch_df)
        group_keys = [*CINEMA_DAY_KEY, "film_name"]
        affected_dates = list(row_counts)
        sales_df = filter_titled_screenings(
            counted(get_valid_screenings(batch_df))
        ).select(*group_keys, lit(1).alias("session"), "bo", "people", "seats")
        repartitioned_df = repartition_by_input_size(
            table.beside_stored(sales_df, affected_dates),
            *group_keys,
            unscanned_rows=sum(row_counts.values()),
        )
        table.replace(
            repartitioned_df.groupBy(*group_keys).agg(*sales_rollup_aggregates()),
            affected_dates,
            batch_id,
        )

    return create_checkpointed_writer(exports, warehouse, DAY_STATS_TABLE).foreachBatch(
        merge_batch
    )


def read_day_stats(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.table(DAY_STATS_TABLE)
        .read()
        .select(
            "fetch_date",
            "film_date",
            at_hour("film_date", DAY_START_HOUR).alias("day_start"),
            "vista_cinema_name",
            "film_name",
            "session",
            "bo",
            "people",
            "seats",
        )
    )


def stream_business_day_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = REPLAY_BATCHES,
    warehouse: str | None = None,
) -> DataFrame:
    """Stream the exports into a table of metrics per export, business day, cinema and film."""
    target_warehouse = Warehouse(spark, warehouse)
    writer_factory = partial(day_stats_writer, warehouse=target_warehouse)
    _replay_exports(
        Dataset(spark, data_dir),
        target_warehouse,
        DAY_STATS_TABLE,
        writer_factory,
        batches,
    )
    return read_day_stats(target_warehouse)


def board_writer(
    exports: DataFrame, cinemas: DataFrame, film: str, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain each cinema's daily metrics from its latest export. Rows may arrive out of order."""

    def aggregate_latest_export(df: DataFrame) -> DataFrame:
        latest_fetch_date = F.max("fetch_date").over(Window.partitionBy(*_BOARD_KEY))
        return (
            df.withColumn("newest", latest_fetch_date)
            .filter(col("fetch_date") == col("newest"))
            .groupBy(*_BOARD_KEY, "fetch_date")
            .agg(*sum_columns(*_BOARD_MEASURES))
        )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = warehouse.table(BOARD_TABLE, partition="film_date")
        if table.has_batch(batch_id):
            return
        stats_df = aggregate_daily_stats(batch_df, film).join(
            cinemas, "vista_cinema_name"
        )
        with cached(
            stats_df.select(*_BOARD_KEY, "fetch_date", *_BOARD_MEASURES)
        ) as updates_df:
            affected_dates = collect_distinct_dates(updates_df, "film_date")
            table.replace(
                aggregate_latest_export(
                    table.beside_stored(updates_df, affected_dates)
                ),
                affected_dates,
                batch_id,
            )

    # Exports after the final one hold individual corrections, which must not overwrite a full day.
    full_days_df = get_valid_screenings(exports).filter(
        datediff("fetch_date", "film_date") <= 1
    )
    return create_checkpointed_writer(
        full_days_df, warehouse, BOARD_TABLE
    ).foreachBatch(merge_batch)


def read_board(warehouse: Warehouse) -> DataFrame:
    board_df = warehouse.table(BOARD_TABLE, partition="film_date").read()
    return board_df.withColumn(
        "session_percent", report_percent("session", "cinema_session")
    )


def stream_presale_board(
    spark: SparkSession,
    data_dir: str,
    *,
    film: str = campaign.FILM,
    batches: int = REPLAY_BATCHES,
    warehouse: str | None = None,
) -> DataFrame:
    """Stream the exports into a live board of the film's latest metrics per own cinema and day."""
    dataset = Dataset(spark, data_dir)
    target_warehouse = Warehouse(spark, warehouse)
    writer_factory = partial(
        board_writer,
        cinemas=dataset.active_cinemas(),
        film=film,
        warehouse=target_warehouse,
    )
    _replay_exports(dataset, target_warehouse, BOARD_TABLE, writer_factory, batches)
    return read_board(target_warehouse)


def alert_writer(exports: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Alert once per upcoming screening that is at least half sold. Rows may arrive out of order.

    The alert table also serves as deduplication state, so alerts are never repeated or retracted.
    Late rows from the same or an earlier export only update an alert's values.
    """
    is_half_sold = expr("seats > 0 AND 2 * cast(people AS decimal(19, 0)) >= seats")
    is_upcoming = col("screening_id").isNotNull() & (
        col("film_date") >= col("fetch_date")
    )
    candidates_df = counted(get_valid_screenings(exports)).filter(
        is_half_sold & is_upcoming
    )
    priority_order = [
        "fetch_date",
        desc("people"),
        "seats",
        "show_time",
        "vista_cinema_name",
        asc_nulls_last("film_name"),
    ]

    def deduplicate_by_screening(df: DataFrame, batch_row_count: int) -> DataFrame:
        repartitioned_df = repartition_by_input_size(
            df, "screening_id", unscanned_rows=batch_row_count
        )
        return top_per_group(
            repartitioned_df, ["screening_id"], priority_order, 1
        ).drop("place")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = warehouse.table(ALERTS_TABLE)
        if table.has_batch(batch_id):
            return
        with cached(batch_df.select(*_ALERT_COLUMNS)) as updates_df:
            min_fetch_date, row_count = updates_df.agg(
                F.min("fetch_date"), count("*")
            ).first()
            affected_dates = [
                day for day in table.days() if day >= (min_fetch_date or date.max)
            ]
            alerts_df = deduplicate_by_screening(updates_df, row_count)
            if table.exists:
                earlier_alerts_df = table.read(set(table.days()) - set(affected_dates))
                alerts_df = table.beside_stored(
                    alerts_df.join(earlier_alerts_df, "screening_id", "left_anti"),
                    affected_dates,
                )
            table.replace(
                deduplicate_by_screening(alerts_df, row_count), affected_dates, batch_id
            )

    return create_checkpointed_writer(
        candidates_df, warehouse, ALERTS_TABLE
    ).foreachBatch(merge_batch)


def stream_high_demand_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = REPLAY_BATCHES,
    warehouse: str | None = None,
) -> DataFrame:
    """Stream the exports and alert on fast-selling screenings, so that more can be scheduled."""
    target_warehouse = Warehouse(spark, warehouse)
    writer_factory = partial(alert_writer, warehouse=target_warehouse)
    _replay_exports(
        Dataset(spark, data_dir),
        target_warehouse,
        ALERTS_TABLE,
        writer_factory,
        batches,
    )
    return target_warehouse.table(ALERTS_TABLE).read()


def _replay_exports(
    dataset: Dataset,
    warehouse: Warehouse,
    job: str,
    writer_factory: partial,
    batches: int,
) -> None:
    replay(
        dataset,
        ["screening_exports"],
        "file_name",
        warehouse,
        job,
        writer_factory,
        batches,
    )
