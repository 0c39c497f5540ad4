"""Naive reference readers for the landing files, implemented independently of the library's."""

import csv
import io
import re
import zipfile
from datetime import datetime
from decimal import Decimal
from xml.dom import minidom

from marquee.operators.feeds import SHEETS
from marquee.schemas import EXPORT_HEADERS
from tests.support import read_input_rows


def read_landed_records(data_dir: str) -> list[dict]:
    records = []
    for file in read_input_rows(data_dir, "landing_files"):
        name_match = re.fullmatch(
            r"SessionRevenue_(\d{8})\.csv", file["file_path"].split("/")[-1]
        )
        buffer = io.StringIO(
            file["content"].removeprefix("\N{BYTE ORDER MARK}"), newline=""
        )
        header, *lines = [line for line in csv.reader(buffer) if line] or [[]]
        if not name_match or any(
            header.count(label) != 1 for label in EXPORT_HEADERS.values()
        ):
            continue
        for line in lines:
            try:
                cells = dict(zip(header, line, strict=True))
                row = {
                    column: cells[label] or None
                    for column, label in EXPORT_HEADERS.items()
                }
                row["fetch_date"] = datetime.strptime(name_match[1], "%Y%m%d").date()
                row["show_time"] = datetime.strptime(
                    row["show_time"] or "", "%Y-%m-%d %H:%M:%S"
                )
                for column, scale in (
                    ("screening_id", 0),
                    ("bo", 2),
                    ("people", 0),
                    ("seats", 0),
                ):
                    row[column] = row[column] and _parse_exact_number(
                        row[column], scale
                    )
            except ValueError:
                continue
            records.append(row | {"file_path": file["file_path"]})
    return records


def _parse_exact_number(text: str, scale: int) -> Decimal | int:
    if (
        not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text)
        or Decimal(text).scaleb(scale) % 1
    ):
        raise ValueError(text)
    if abs(Decimal(text)) >= (10**16 if scale else 2**63):
        raise ValueError(text)
    return Decimal(text) if scale else int(Decimal(text))


def parse_workbook(
    content: bytes | None,
) -> dict[str, dict[int, dict[int, str]]] | None:
    """Return non-empty cells by sheet name, row and column, or None if not a workbook."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
    except zipfile.BadZipFile:
        return None

    def find_elements(part: str, tag: str) -> list:
        if f"xl/{part}" not in archive.namelist():
            return []
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)

    def get_text(node) -> str:
        return (
            node.data
            if node.nodeType == node.TEXT_NODE
            else "".join(map(get_text, node.childNodes))
        )

    shared_strings = [
        get_text(item) for item in find_elements("sharedStrings.xml", "si")
    ]
    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    parts_by_id = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    sheets = {}
    for sheet in find_elements("workbook.xml", "sheet"):
        rows = sheets[sheet.getAttribute("name")] = {1: {}}
        for cell in find_elements(parts_by_id[sheet.getAttribute("r:id")], "c"):
            cell_ref = cell.getAttribute("r")
            if value := (
                shared_strings[int(get_text(cell))]
                if cell.getAttribute("t") == "s"
                else get_text(cell)
            ):
                rows.setdefault(int(cell_ref[1:]), {})[ord(cell_ref[0]) - 64] = value
    return sheets


def classify_workbook(sheets: dict | None) -> str:
    if sheets is None:
        return "unreadable"
    if any(sheet.name not in sheets for sheet in SHEETS):
        return "missing_sheet"
    header_counts = {
        list(sheets[sheet.name][1].values()).count(header)
        for sheet in SHEETS
        for header in sheet.headers.values()
    }
    return "ok" if header_counts == {1} else "bad_header"


def read_sheet_records(data_dir: str, sheet, sound_only: bool) -> list[dict]:
    """Return one sheet's data rows across all workbooks, in delivery order."""
    records = []
    for file in read_input_rows(data_dir, "competitor_workbooks"):
        sheets = parse_workbook(file["content"])
        if sheet.name not in (sheets or {}) or (
            sound_only and classify_workbook(sheets) != "ok"
        ):
            continue
        header = sheets[sheet.name].pop(1)
        column_indices = {label: index for index, label in reversed(header.items())}
        for row_number, cells in sheets[sheet.name].items():
            row = {
                name: cells.get(column_indices.get(label))
                for name, label in sheet.headers.items()
            }
            records.append(
                row | {"workbook_id": file["workbook_id"], "row_id": row_number}
            )
    return sorted(records, key=lambda row: (row["workbook_id"], row["row_id"]))


def edit_distance(source: str, target: str) -> int:
    previous = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        current = [i]
        for j, target_char in enumerate(target):
            substitution_cost = previous[j] + (source_char != target_char)
            current.append(min(substitution_cost, previous[j + 1] + 1, current[-1] + 1))
        previous = current
    return previous[-1]
