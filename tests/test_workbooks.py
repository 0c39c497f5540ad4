"""Reading competitor workbooks. The damaged files here are made up for the tests."""

import os
import random

import pyarrow as pa

from marquee.operators.feeds import FILM_SHEET, SHEETS, TOTAL_SHEET
from marquee.quality.feeds import check_workbooks
from marquee.steps.files import project_mapped, scan_workbook_sheet
from tests.brute_force import read_sheet_records, parse_workbook, classify_workbook
from tests.builders import workbook
from tests.support import assert_same_rows, read_input_rows, values, write_inputs

FILM_HEADER, TOTAL_HEADER = (list(sheet.headers.values()) for sheet in SHEETS)


def delivery(films=(), totals=(), total_header=TOTAL_HEADER) -> bytes:
    return workbook(
        {
            "说明": [["x"]],
            TOTAL_SHEET.name: [total_header, *totals],
            FILM_SHEET.name: [FILM_HEADER, *films],
        }
    )


def write_workbook_inputs(tmp_path, *contents) -> str:
    files = [
        {"workbook_id": workbook_id, "content": content}
        for workbook_id, content in enumerate(contents)
    ]
    links = [("101", "Alpha", "901", "Rival")]
    return write_inputs(
        tmp_path / "inputs", competitor_workbooks=files, competitor_links=links
    )


def test_sheets_match_reference_implementation(spark, sample_dir):
    valid_ids = set()
    for file in read_input_rows(sample_dir, "competitor_workbooks"):
        header = [
            *(parse_workbook(file["content"]) or {})
            .get(FILM_SHEET.name, {})
            .get(1, {})
            .values()
        ]
        if all(header.count(text) == 1 for text in FILM_SHEET.headers.values()):
            valid_ids.add(file["workbook_id"])
    expected_films = [
        r
        for r in read_sheet_records(sample_dir, FILM_SHEET, False)
        if r["workbook_id"] in valid_ids
    ]
    assert_same_rows(project_mapped(spark, sample_dir), expected_films)
    column_mapping = {header: name for name, header in TOTAL_SHEET.headers.items()}
    totals_df = scan_workbook_sheet(spark, sample_dir).withColumnsRenamed(
        column_mapping
    )
    assert_same_rows(totals_df, read_sheet_records(sample_dir, TOTAL_SHEET, False))


def test_sheet_with_missing_header_is_quarantined(spark, tmp_path, warehouse):
    full_header = list(FILM_SHEET.headers.values())
    partial_header = [text for text in full_header if text != "票房(万)"]
    input_dir = write_workbook_inputs(
        tmp_path,
        *(
            workbook({FILM_SHEET.name: [header, ["901"]]})
            for header in (full_header, partial_header)
        )
    )
    assert values(
        project_mapped(spark, input_dir, warehouse=warehouse.path), "workbook_id"
    ) == [(0,)]
    assert values(warehouse.quarantine("film_sheets").read(), "*") == [
        (1, "bad_header")
    ]


def test_validation_results_match_reference_implementation(spark, sample_dir):
    files = read_input_rows(sample_dir, "competitor_workbooks")
    expected, first_id_by_content = [], {}
    for file in sorted(files, key=lambda file: file["workbook_id"]):
        sheets = parse_workbook(file["content"])
        row_counts = [
            len(sheets[s.name]) - 1 if s.name in (sheets or {}) else None
            for s in SHEETS
        ]
        duplicate_of = (
            first_id_by_content.get(file["content"]) if file["content"] else None
        )
        first_id_by_content.setdefault(file["content"], file["workbook_id"])
        expected.append(
            (file["workbook_id"], classify_workbook(sheets), *row_counts, duplicate_of)
        )
    assert values(check_workbooks(spark, sample_dir), "*") == expected


def test_check_workbooks_classifies_each_error_type(spark, tmp_path):
    valid_workbook = delivery(totals=[[901], [], [None, ""], [None, "x"]])
    unreadable = "unreadable", None, None, None
    cases = [
        (valid_workbook, ("ok", 0, 2, None)),
        (valid_workbook, ("ok", 0, 2, 0)),
        (valid_workbook[:-40], unreadable),
        (valid_workbook[:-40], ("unreadable", None, None, 2)),
        (None, unreadable),
        (b"", unreadable),
        (b"", unreadable),
        (
            workbook({FILM_SHEET.name: [["a"], [1]], TOTAL_SHEET.name: "<row>"}),
            unreadable,
        ),
        (workbook({FILM_SHEET.name: [[], [1]]}), ("missing_sheet", 1, None, None)),
        (workbook({"其他": []}), ("missing_sheet", None, None, None)),
        (delivery(total_header=TOTAL_HEADER[1:]), ("bad_header", 0, 0, None)),
        (delivery(total_header=TOTAL_HEADER * 2), ("bad_header", 0, 0, None)),
    ]
    result_df = check_workbooks(
        spark, write_workbook_inputs(tmp_path, *(content for content, _ in cases))
    )
    assert [row[1:] for row in values(result_df, "*")] == [
        expected for _, expected in cases
    ]
