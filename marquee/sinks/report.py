"""Write and read the report as labelled CSV files. Reading in filename order keeps row order."""

import logging
import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marquee.functions.titles import normalize_film_title
from marquee.operators.reporting import apply_report_labels
from marquee.schemas import PRESALE_WORD, REPORT_LABELS, SNAPSHOT_TYPES
from marquee.sinks.files import Folder

log = logging.getLogger(__name__)

_CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Characters that could allow path traversal, hide the folder, or be parsed as a glob or URI scheme.
_UNSAFE_IN_PATH = re.compile(r"^[._]|[/\\:*?\[\]{}%\x00-\x1f]")


def report_name(title: str, run_date: date) -> str:
    escaped_title = _UNSAFE_IN_PATH.sub(lambda match: f"%{ord(match[0]):02X}", title)
    return f"{escaped_title}{PRESALE_WORD}{run_date.isoformat()}"


def export_report(
    rows: DataFrame, version: int, output_dir: str, run_date: date, film: str
) -> str:
    """Write sorted `rows` under `output_dir`, named by film and run date, and return the path.

    `version` identifies the state of the history, and each version is exported only once. An
    existing report may already have been sent, so later versions are written alongside it with a
    version suffix.
    """
    spark = rows.sparkSession
    reports = Folder(spark, output_dir)
    name = report_name(normalize_film_title(film), run_date)
    marker = f"_EDITION_{version}"
    if reports.has(name) and not reports.has(f"{name}/{marker}"):
        name = f"{name}-{version}"

    def write(path: str) -> None:
        apply_report_labels(rows).write.csv(path, **_CSV_FORMAT)
        Folder(spark, path).write_text(marker, "")

    if not reports.has(name):
        reports.publish(name, write)
        log.info("exported %s/%s", reports.path, name)
    if name not in reports.names_in("."):
        log.warning(
            "the file system has garbled the name %s; start Spark in a UTF-8 locale",
            name,
        )
    return f"{reports.path}/{name}"


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported report with its column labels, distinguishing empty strings from nulls."""
    schema = ", ".join(
        f"`{REPORT_LABELS[name]}` {dtype}" for name, dtype in SNAPSHOT_TYPES.items()
    )
    return spark.read.csv(
        path,
        schema,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        # By default, the CSV reader treats both quoted and unquoted empty fields as null.
        nullValue="\0",
        positiveInf="Infinity",
        negativeInf="-Infinity",
        **_CSV_FORMAT,
    )
