"""Tests for report history, report export, and the daily run over landed files."""

import csv
from pathlib import Path

import pytest

from marquee.campaign import FILM, LANDING_DATE, RUN_DATE
from marquee.functions.dates import format_export_filename
from marquee.operators.feeds import SHEETS
from marquee.plans.comparison import presale_comparison
from marquee.quality.drift import snapshot_drift
from marquee.quality.exports import check_export_calendar
from marquee.quality.history import history_audit
from marquee.schemas import REPORT_LABELS, SNAPSHOT_SCHEMA
from marquee.sinks.report import export_report, read_report
from marquee.steps.files import sink_append
from marquee.workspace import create_local_df
from tests.brute_force import read_landed_records, read_sheet_records
from tests.builders import history_row, july
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    values,
    write_inputs,
)

# Synthetic values that are often corrupted in a round trip through files or databases.
EDGE_CASE_ROWS = [
    history_row(
        cinema_code="1", cinema_name=' "引号",\n\\ ', bo=float("nan"), occupancy=None
    ),
    history_row(
        cinema_code="2", cinema_name=None, bo=float("inf"), avg_price=float("-inf")
    ),
    history_row(
        cinema_code="3", cinema_name="长🎬" * 20_000, session_percent=0.1 + 0.2
    ),
    *[history_row(cinema_code="4", cinema_name="", people=2**62)] * 2,
]


def create_snapshot_df(spark, *rows: dict):
    return create_local_df(
        spark, [tuple(row.values()) for row in rows], SNAPSHOT_SCHEMA
    )


def read_report_lines(report_dir: Path) -> list[dict]:
    records = []
    for part_file in sorted(report_dir.glob("part-*.csv")):
        with part_file.open(encoding="utf-8", newline="") as file:
            header, *rows = csv.reader(file)
        assert header == list(REPORT_LABELS.values())
        records += [dict(zip(REPORT_LABELS, row)) for row in rows]
    return records


def test_report_round_trips_edge_case_values(spark, tmp_path):
    path = export_report(
        create_snapshot_df(spark, *EDGE_CASE_ROWS), 1, str(tmp_path), july(1), "../a:b*"
    )
    assert Path(path).parent == tmp_path
    assert_same_rows(read_report(spark, path).toDF(*REPORT_LABELS), EDGE_CASE_ROWS)


def test_new_report_version_does_not_overwrite_previous(spark, tmp_path):
    def export_version(version: int) -> Path:
        df = create_snapshot_df(spark, history_row(people=version))
        return Path(export_report(df, version, str(tmp_path), july(1), "片"))

    first = export_version(1)
    second = export_version(2)
    assert (first.name, second.name) == ("片预售2025-07-01", "片预售2025-07-01-2")
    assert export_version(2) == second
    assert [
        read_report_lines(report_dir)[0]["people"] for report_dir in (first, second)
    ] == ["1", "2"]


@pytest.fixture(scope="module")
def unpacked_dir(spark, sample_dir, tmp_path_factory) -> str:
    """Parse the sample's landed files with the reference readers and write them as input tables."""
    exports = [
        row
        | {
            "file_name": format_export_filename(row["fetch_date"]),
            "show_time": str(row["show_time"]),
        }
        for row in read_landed_records(sample_dir)
    ]
    feeds = {
        sheet.feed_table: [
            row | {"row_id": row_id}
            for row_id, row in enumerate(
                read_sheet_records(sample_dir, sheet, sound_only=True)
            )
        ]
        for sheet in SHEETS
    }
    input_dir = tmp_path_factory.mktemp("unpacked")
    return write_inputs(input_dir, like=sample_dir, screening_exports=exports, **feeds)


@pytest.fixture(scope="module")
def expected(unpacked_dir) -> list[dict]:
    """Return the expected snapshot for the sample's landed files."""
    return [
        row | {"bo": float(row["bo"])}
        for row in run_reference_sql("exact_comparisons", unpacked_dir)
        if row["fetch_date"] == LANDING_DATE
    ]


def test_sink_append_preserves_existing_history(spark, tmp_path, warehouse):
    batches = [history_row()] * 10, [history_row(people=7)] * 20
    for batch in batches:
        input_dir = write_inputs(tmp_path / "inputs", report_history=batch)
        history_df = sink_append(spark, input_dir, warehouse=warehouse.path)
    assert_same_rows(history_df, batches[0] + batches[1])
