"""Row and file builders with sensible defaults, so tests specify only the relevant fields.

All names and figures are synthetic.
"""

import io
import zipfile
from datetime import date, datetime
from decimal import Decimal
from xml.sax.saxutils import escape, quoteattr

from marquee.campaign import FILM, RUN_DATE
from marquee.functions.dates import format_export_filename


def july(day: int) -> date:
    return date(2025, 7, day)


def export_row(on: date = RUN_DATE, **fields) -> dict:
    row = {
        "screening_id": 1,
        "file_name": format_export_filename(on),
        "vista_cinema_name": "V-A",
        "film_name": FILM,
        "show_time": "2025-07-25 12:00:00",
        "status": "开启",
        "is_latest": "是",
        "bo": 100,
        "people": 2,
        "seats": 100,
    } | fields
    return row | {"bo": None if row["bo"] is None else Decimal(row["bo"])}


def total_row(row_id: int, **fields) -> dict:
    return {
        "row_id": row_id,
        "received_at": datetime(2025, 7, 22, 8),
        "compete_cinema_code": "901",
        "compete_cinema_name": "R1",
        "session": "32",
        "film_date": "2025-07-25",
        "fetch_date": "2025-07-22",
    } | fields


def film_row(row_id: int, **fields) -> dict:
    row = total_row(row_id, film_name=FILM, bo="0.25", session="5", people="50")
    return row | {"avg_price": "49.9", "occupancy": "0.125"} | fields


def history_row(**fields) -> dict:
    return {
        "fetch_date": july(1),
        "film_date": july(4),
        "cinema_code": "101",
        "cinema_name": "Alpha",
        "compete_cinema_code": "",
        "compete_cinema_name": "",
        "film_name": "旧片",
        "bo": 100.0,
        "people": 2,
        "session": 1,
        "occupancy": 2.0,
        "avg_price": 50.0,
        "cinema_session": 4,
        "session_percent": 25.0,
        "avg_session": 40.0,
    } | fields


def workbook(sheets: dict[str, list[list] | str], shared_strings: str = "") -> bytes:
    """Build an .xlsx file. Each sheet is a list of rows (None omits a cell) or raw row XML."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    sheets_xml = ""
    rels_xml = f'<Relationship Id="s" Type="{rels_ns}/sharedStrings" Target="s.xml"/>'
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for index, (name, rows) in enumerate(sheets.items()):
            sheets_xml += f'<sheet name={quoteattr(name)} r:id="r{index}"/>'
            part = f"xl/worksheets/{len(sheets) - index}.xml"
            rels_xml += f'<Relationship Id="r{index}" Type="{rels_ns}/worksheet" Target="/{part}"/>'
            body = rows if isinstance(rows, str) else _rows_xml(rows)
            archive.writestr(
                part,
                f"<worksheet {main_xmlns}><sheetData>{body}</sheetData></worksheet>",
            )
        workbook_xml = f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><sheets>{sheets_xml}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        archive.writestr("xl/s.xml", f"<sst {main_xmlns}>{shared_strings}</sst>")
    return buffer.getvalue()


def _rows_xml(rows: list[list]) -> str:
    def render_cell(cell_ref: str, value) -> str:
        if isinstance(value, str):
            return (
                f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            )
        return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'

    return "".join(
        f'<row r="{row_number}">'
        + "".join(
            render_cell(f"{chr(65 + index)}{row_number}", value)
            for index, value in enumerate(row)
        )
        + "</row>"
        for row_number, row in enumerate(rows, start=1)
    )
