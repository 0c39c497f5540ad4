"""Read and write Zstandard-compressed WARC archives with one frame per record."""

import base64
import io
import uuid
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    sha1,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marquee.llm.texts import SLICE_BYTES, Batches, map_slices
from marquee.llm.warc_format import (
    EMPTY_FRAME,
    build_dictionary_and_compressor,
    read_records,
    serialize_record,
)
from marquee.operators.skew import with_group_totals
from marquee.sinks.files import Folder

WARC_SUFFIX = ".warc.zst"
RECORD_SCHEMA = (
    "path string, offset long, record_type string, headers map<string,string>, payload binary, "
    "error string"
)
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"


def read_warc(spark: SparkSession, folder: str, *, stream: bool = False) -> DataFrame:
    """Read the `.warc.zst` files under `folder` into one `RECORD_SCHEMA` row per record.

    `offset` is the byte offset of the record's frame. `payload` is the block without HTTP headers.
    Required headers, lengths, digests and frame checksums are validated. An invalid record yields a
    row with only `path`, `offset` and `error`, as does the point where an archive is truncated or
    unreadable. Empty files and folders yield no rows.

    By default, Spark loads each archive in full (up to its 2 GB limit) from any filesystem it
    supports. With `stream`, tasks read archives of any size frame by frame from any filesystem
    PyArrow supports.
    """
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter=f"*{WARC_SUFFIX}", recursiveFileLookup=True
    )
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def decode(batches: Batches) -> Batches:
        for batch in batches:
            for index, path in enumerate(batch["path"].to_pylist()):
                with (
                    _open_input_stream(path)
                    if stream
                    else io.BytesIO(batch["content"][index].as_py())
                ) as file:
                    records = ({"path": path} | record for record in read_records(file))
                    while chunk := _take_until_size(
                        records, SLICE_BYTES, _estimate_record_size
                    ):
                        yield pa.RecordBatch.from_pylist(chunk, schema)

    columns = ["path"] if stream else ["path", "content"]
    return files.select(*columns).mapInArrow(decode, RECORD_SCHEMA)


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = 1 << 25,
    level: int = 3,
) -> None:
    """Write one record per page (`page_id`, `url`, `html`) to archives in a new `folder`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest
    id becomes a response record, and the others become revisit records that refer to it. The
    extension fields `Page-ID`, `Refers-To-Page-ID` and `Payload-Length` store ids and sizes.
    Archives roll over at `archive_bytes`. Spark's writer commits the files, so failed tasks leave
    no partial output.

    Null html becomes an empty payload, and a null or empty URL becomes `about:blank`. Null ids sort
    last. Rows tied for the smallest id are all responses, and duplicate rows produce duplicate
    records. Other columns are ignored. Empty input produces a folder with no records.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def encode(batches: Batches) -> Batches:
        records = (
            _build_page_record(page, date)
            for batch in batches
            for page in batch.to_pylist()
        )
        for archive in _iter_archives(records, archive_bytes, level):
            yield pa.record_batch({"content": pa.array([archive], pa.binary())})

    pages_with_revisits = _with_revisits(pages, min_revisit_bytes)
    archives = map_slices(pages_with_revisits, encode, "content binary", text="payload")
    # The text writer outputs string bytes unchanged but always appends a line separator, so use
    # an empty skippable frame as the separator.
    writer = archives.select(col("content").cast("string")).write
    writer.option("maxRecordsPerFile", 1).text(
        folder, "none", lineSep=EMPTY_FRAME.decode()
    )
    files = Folder(pages.sparkSession, folder)
    for name in files.names_in(""):
        if name.endswith(".txt"):
            files.release(name, name.removesuffix(".txt") + WARC_SUFFIX)


def _with_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        unhex(sha1(payload)).alias("digest"),
    )
    first_id = F.min("page_id").alias("first_id")
    size = length("payload")
    is_revisit = (size >= min_revisit_bytes) & ~col("page_id").eqNullSafe(
        col("first_id")
    )
    return with_group_totals(
        hashed_pages, ["digest"], [first_id], spread_by=["page_id", "url"]
    ).select(
        "page_id",
        "url",
        "digest",
        size.alias("size"),
        when(is_revisit, col("first_id")).alias("refers_to"),
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
    )


def _build_page_record(page: dict, date: str) -> bytes:
    digest = base64.b32encode(page["digest"]).decode()
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _derive_record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
        "Payload-Length": page["size"],
    }
    if page["refers_to"] is not None:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _derive_record_id(page["refers_to"], digest),
            "Refers-To-Page-ID": page["refers_to"],
        }
    return serialize_record(
        fields, _HTTP_HEADER_TEMPLATE.format(page["size"]).encode() + page["payload"]
    )


def _derive_record_id(page_id: int | None, digest: str) -> str:
    """Return a deterministic id, so a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:sha1:{digest}#{page_id}').urn}>"


def _iter_archives(
    records: Iterator[bytes], archive_bytes: int, level: int
) -> Iterator[bytes]:
    samples = _take_until_size(records, SLICE_BYTES, len)
    dictionary_frame, compressor = build_dictionary_and_compressor(samples, level)
    frames = map(compressor.compress, chain(samples, records))
    while archive_frames := _take_until_size(frames, archive_bytes, len):
        yield b"".join([dictionary_frame, *archive_frames])


def _take_until_size(items: Iterator, limit: int, size_of: Callable[..., int]) -> list:
    """Consume items until their total size reaches `limit`."""
    chunk = []
    for item in items:
        chunk.append(item)
        limit -= size_of(item)
        if limit <= 0:
            break
    return chunk


def _estimate_record_size(record: dict) -> int:
    """Return the payload size plus a conservative estimate for the headers."""
    return len(record.get("payload", b"")) + 1024


def _open_input_stream(path: str) -> BinaryIO:
    filesystem, fs_path = FileSystem.from_uri(quote(path, "/:@"))
    return filesystem.open_input_stream(
        fs_path, compression=None, buffer_size=SLICE_BYTES
    )
