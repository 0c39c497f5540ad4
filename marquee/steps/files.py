"""Steps that read files or write tables and reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length

from marquee import campaign
from marquee.dataset import Dataset
from marquee.operators.feeds import FILM_SHEET, LINEAGE_COLUMNS, TOTAL_SHEET
from marquee.operators.skew import lookup_join
from marquee.plans.reporting import open_history, publish_report
from marquee.sinks.history import History
from marquee.sinks.report import read_report
from marquee.sinks.table import Warehouse
from marquee.sources.exports import dated_files, select_mapped
from marquee.sources.workbooks import sheet_table, unpack_workbooks, with_bad_header
from marquee.workspace import written


def scan_dated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the exports in the landing area, matched by file name, with their run date and size."""
    files = dated_files(Dataset(spark, data_dir).table("landing_files"))
    size = octet_length("content").cast("bigint").alias("bytes")
    return files.filter(col("fetch_date").isNotNull()).select(
        "file_path", "fetch_date", size
    )


def scan_workbook_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the totals sheet of every workbook as strings, keeping the source headers."""
    files = Dataset(spark, data_dir).table("competitor_workbooks")
    return sheet_table(unpack_workbooks(files, [TOTAL_SHEET]), TOTAL_SHEET)


def project_mapped(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Read film sheets as strings with mapped column names; quarantine those missing a header."""
    files = Dataset(spark, data_dir).table("competitor_workbooks")
    unpacked_df = written(unpack_workbooks(files, [FILM_SHEET]))
    invalid_df = written(
        with_bad_header(unpacked_df, FILM_SHEET).withColumn("reason", lit("bad_header"))
    )
    Warehouse(spark, warehouse).quarantine("film_sheets").append_missing(invalid_df)
    valid_df = lookup_join(
        unpacked_df, invalid_df, ["workbook_id"], ["row_no"], "left_anti"
    )
    return select_mapped(
        sheet_table(valid_df, FILM_SHEET), FILM_SHEET.headers, *LINEAGE_COLUMNS
    )


def sink_append(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Append the input history to the history table, creating it if needed, and read it back."""
    history = History(Warehouse(spark, warehouse))
    history.table.append(Dataset(spark, data_dir).table("report_history"))
    return history.rows()


def sink_snapshot_once(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = campaign.RUN_DATE,
    film: str = campaign.FILM,
    warehouse: str | None = None,
) -> DataFrame:
    """Write the run date's snapshot unless it already exists, and return the full history."""
    dataset = Dataset(spark, data_dir)
    history = open_history(dataset, Warehouse(spark, warehouse))
    history.store_once(dataset.comparison(film, [run_date]), run_date, film)
    return history.rows()


def sink_report(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = campaign.RUN_DATE,
    film: str = campaign.FILM,
    warehouse: str | None = None,
) -> DataFrame:
    """Export the current history as a labelled report, and read the files back."""
    store = Warehouse(spark, warehouse)
    history = open_history(Dataset(spark, data_dir), store)
    return read_report(spark, publish_report(history, store, run_date, film))
