"""Streaming jobs for the competitor feeds."""

import math
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    lit,
    max_by,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from marquee import campaign
from marquee.dataset import Dataset
from marquee.functions.columns import evaluate_once, all_non_empty
from marquee.functions.dates import at_hour, sheet_date, wall_clock_seconds
from marquee.functions.metrics import null_to_zero, report_percent, sum_columns
from marquee.operators import feeds
from marquee.operators.feeds import COMPETITOR_DAY_KEY, FILM_SHEET, SHEETS, TOTAL_SHEET
from marquee.operators.skew import salted_join
from marquee.plans.competitors import store_sheet
from marquee.session import settings_of
from marquee.sinks.table import Warehouse
from marquee.streaming.inbox import (
    REPLAY_BATCHES,
    get_or_init_setting,
    replay,
    create_checkpointed_writer,
)
from marquee.workspace import cached, written

SHARES_TABLE = "competitor_shares"
PENDING_SHARES_TABLE = "competitor_share_halves"
DELIVERIES_TABLE = "feed_deliveries"

# Maximum difference in arrival time for a film row to match a totals row.
JOIN_WINDOW = timedelta(hours=24)
# How far out of order rows may arrive in the stream-stream join.
WATERMARK_DELAY = timedelta(hours=1)
# Session gap: a longer interval between a cinema's rows ends a delivery.
DELIVERY_GAP = timedelta(minutes=30)

_ROWS_PER_PARTITION = 1_000_000
_JOIN_SIDE_COLUMNS = ["row_id", "received_at", "session"]


def ingest_writer(
    feed: DataFrame, links: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Build a writer that ingests the film feed with the same logic as the batch job.

    Rows must arrive in `row_id` order. They are deduplicated against the stored table, so
    duplicates are detected however late they arrive.
    """

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        store_sheet(batch_df, links, FILM_SHEET, warehouse)

    return create_checkpointed_writer(
        feeds.with_lineage(feed), warehouse, FILM_SHEET.stored_table
    ).foreachBatch(write_batch)


def get_latest_measures(films: DataFrame) -> DataFrame:
    """Return the latest measures by run date for each competitor, film and business day."""
    value_columns = ["row_id", "bo", "session", "people", "occupancy"]
    return films.groupBy("compete_cinema_code", "film_name", "film_date").agg(
        F.max("fetch_date").alias("fetch_date"),
        count("*").alias("snapshots"),
        *(max_by(name, "fetch_date").alias(name) for name in value_columns),
    )


def stream_competitor_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = REPLAY_BATCHES,
    warehouse: str | None = None,
) -> DataFrame:
    """Ingest the film feed as a stream and return each competitor's latest measures."""
    dataset = Dataset(spark, data_dir)
    store = Warehouse(spark, warehouse)
    writer = partial(
        ingest_writer, links=dataset.table("competitor_links"), warehouse=store
    )
    replay(
        dataset,
        [FILM_SHEET.feed_table],
        "row_id",
        store,
        FILM_SHEET.stored_table,
        writer,
        batches,
    )
    return get_latest_measures(store.table(FILM_SHEET.stored_table).read())


def share_writer(
    film_feed: DataFrame,
    total_feed: DataFrame,
    links: DataFrame,
    warehouse: Warehouse,
    disorder: timedelta = WATERMARK_DELAY,
    salts: int | None = None,
) -> DataStreamWriter:
    """Build a writer that joins the film and totals streams and appends each match exactly once.

    Rows must arrive in `received_at` order, within the watermark delay `disorder`. Each micro-batch
    is joined with itself and with a table of earlier rows that can still match. A state store would
    hold the whole batch in memory. Each key's film rows are spread across `salts` tasks. Totals are
    replicated per salt, so the default is roughly the square root of the cluster's core count when
    the stream first starts.
    """
    salts = salts or math.isqrt(warehouse.spark.sparkContext.defaultParallelism) + 1
    salts = get_or_init_setting(warehouse, SHARES_TABLE, "salts", salts)

    def prepare_feed(feed: DataFrame, sheet: feeds.SheetSpec) -> DataFrame:
        valid_df = feeds.get_valid_deliveries(feed, links, sheet).withColumn(
            "session", null_to_zero("session")
        )
        return valid_df.select(
            lit(sheet.kind).alias("kind"), *sheet.key, *_JOIN_SIDE_COLUMNS
        )

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        shares, pending = (
            warehouse.table(name, partition=None)
            for name in (SHARES_TABLE, PENDING_SHARES_TABLE)
        )
        if pending.has_batch(batch_id):
            return
        candidates = written(batch_df).withColumn("is_new", lit(True))
        if pending.exists:
            candidates = candidates.unionByName(
                pending.read().withColumn("is_new", lit(False))
            )
        # Commit matches first, so that a batch replayed after a restart sees the same pending rows.
        if not shares.has_batch(batch_id):
            shares.replace(_join_new_pairs(candidates, salts), [], batch_id)
        pending.replace(
            _filter_pending_rows(candidates.drop("is_new"), disorder), batch_id=batch_id
        )

    films = prepare_feed(film_feed, FILM_SHEET)
    totals = prepare_feed(total_feed, TOTAL_SHEET)
    combined_df = films.unionByName(totals, allowMissingColumns=True)
    return create_checkpointed_writer(
        combined_df, warehouse, SHARES_TABLE
    ).foreachBatch(join_batch)


def _join_new_pairs(candidates: DataFrame, salts: int) -> DataFrame:
    """Join film rows to totals rows, keeping matches where at least one side has `is_new` set."""

    def select_join_side(sheet: feeds.SheetSpec) -> DataFrame:
        prefixed_columns = (
            col(name).alias(f"{sheet.kind}_{name}")
            for name in (*_JOIN_SIDE_COLUMNS, "is_new")
        )
        return candidates.filter(col("kind") == sheet.kind).select(
            *sheet.key, *prefixed_columns
        )

    # Force a sort-merge join. Spark would otherwise broadcast the totals based on their file size,
    # which does not account for salt replication.
    films = select_join_side(FILM_SHEET)
    totals = select_join_side(TOTAL_SHEET).hint("merge")
    gap_seconds = F.abs(
        wall_clock_seconds("film_received_at") - wall_clock_seconds("total_received_at")
    )
    return (
        salted_join(
            films, totals, COMPETITOR_DAY_KEY, spread_by=["film_row_id"], salts=salts
        )
        .filter(
            expr("film_is_new OR total_is_new")
            & (gap_seconds <= int(JOIN_WINDOW.total_seconds()))
        )
        .select(
            "film_row_id",
            "total_row_id",
            *FILM_SHEET.key,
            greatest("film_received_at", "total_received_at").alias("ready_at"),
            col("film_session").alias("session"),
            col("total_session").alias("cinema_session"),
            report_percent("film_session", "total_session").alias("session_percent"),
        )
    )


def _filter_pending_rows(candidates: DataFrame, disorder: timedelta) -> DataFrame:
    """Keep the rows that can still match, based on the watermark of the slowest feed."""
    event_time = wall_clock_seconds("received_at")
    max_times = candidates.agg(
        *(F.max(when(col("kind") == sheet.kind, event_time)) for sheet in SHEETS)
    ).first()
    if any(max_time is None for max_time in max_times):
        return candidates
    return candidates.filter(
        event_time
        >= min(max_times) - math.ceil((disorder + JOIN_WINDOW).total_seconds())
    )


def read_shares(warehouse: Warehouse) -> DataFrame:
    return warehouse.table(SHARES_TABLE, partition=None).read()


def stream_competitor_share(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = REPLAY_BATCHES,
    warehouse: str | None = None,
) -> DataFrame:
    """Stream both feeds and emit a film's share of screenings once both join sides have arrived."""
    dataset = Dataset(spark, data_dir)
    store = Warehouse(spark, warehouse)
    writer = partial(
        share_writer, links=dataset.table("competitor_links"), warehouse=store
    )
    tables = [sheet.feed_table for sheet in SHEETS]
    # Scale shuffle partitions with the feed size to keep the rows sorted per join task stable.
    required_partitions = (
        dataset.table(FILM_SHEET.feed_table).count() // _ROWS_PER_PARTITION
    )
    num_partitions = max(required_partitions, spark.sparkContext.defaultParallelism)
    with settings_of(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
        replay(
            dataset,
            tables,
            "received_at",
            store,
            SHARES_TABLE,
            writer,
            batches,
            WATERMARK_DELAY,
        )
    return read_shares(store)


def aggregate_delivery_windows(feed: DataFrame, report_hour: int) -> DataFrame:
    """Pre-aggregate each cinema's rows into tumbling windows of length `DELIVERY_GAP`.

    Rows in one window always belong to the same delivery. Even the busiest cinema produces only a
    small number of windows per day.
    """
    window_id = floor(
        wall_clock_seconds("received_at") / int(DELIVERY_GAP.total_seconds())
    )
    return (
        feed.filter(all_non_empty("compete_cinema_code"))
        .select("*", evaluate_once(due=at_hour(sheet_date("fetch_date"), report_hour)))
        .groupBy("compete_cinema_code", window_id.alias("stretch"))
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            count("*").alias("row_count"),
            count_if(col("due").isNull()).alias("undated_rows"),
            count_if(col("received_at") > col("due")).alias("late_rows"),
        )
        .drop("stretch")
    )


def merge_delivery_windows(windows: DataFrame) -> DataFrame:
    """Sessionize windows or existing deliveries that overlap or lie within `DELIVERY_GAP`."""
    window_spec = Window.partitionBy("compete_cinema_code").orderBy("first_at")
    previous_end = F.max("last_at").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        windows.withColumn(
            "after_pause", col("first_at") > previous_end + lit(DELIVERY_GAP)
        )
        .withColumn("delivery", count_if("after_pause").over(window_spec))
        .groupBy("compete_cinema_code", "delivery")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *sum_columns("row_count", "undated_rows", "late_rows"),
        )
        .drop("delivery")
    )


def delivery_writer(
    feed: DataFrame, report_hour: int, warehouse: Warehouse
) -> DataStreamWriter:
    """Build a writer that maintains the deliveries table. Rows may arrive in any order.

    A streaming session window would not emit a delivery until later rows close it. Merging into the
    table also exposes open deliveries, and rewrites only partitions where one may be extended.
    """
    partition_columns = {"last_day": col("last_at").cast("date")}

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = warehouse.table(DELIVERIES_TABLE, partition="last_day")
        if table.has_batch(batch_id):
            return
        with cached(
            aggregate_delivery_windows(batch_df, report_hour).withColumns(
                partition_columns
            )
        ) as windows:
            (min_day,) = windows.agg(
                (F.min("first_at") - lit(DELIVERY_GAP)).cast("date")
            ).first()
            affected_days = [day for day in table.days() if min_day and day >= min_day]
            merged_df = merge_delivery_windows(
                table.beside_stored(windows, affected_days)
            )
            table.replace(
                merged_df.withColumns(partition_columns), affected_days, batch_id
            )

    projected_df = feed.select("compete_cinema_code", "received_at", "fetch_date")
    return create_checkpointed_writer(
        projected_df, warehouse, DELIVERIES_TABLE
    ).foreachBatch(merge_batch)


def read_deliveries(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.table(DELIVERIES_TABLE, partition="last_day").read().drop("last_day")
    )


def stream_feed_deliveries(
    spark: SparkSession,
    data_dir: str,
    *,
    report_hour: int = campaign.REPORT_HOUR,
    batches: int = REPLAY_BATCHES,
    warehouse: str | None = None,
) -> DataFrame:
    """Sessionize the film feed into deliveries per cinema, with counts of late and undated rows."""
    dataset = Dataset(spark, data_dir)
    store = Warehouse(spark, warehouse)
    writer = partial(delivery_writer, report_hour=report_hour, warehouse=store)
    replay(
        dataset,
        [FILM_SHEET.feed_table],
        "received_at",
        store,
        DELIVERIES_TABLE,
        writer,
        batches,
    )
    return read_deliveries(store)
