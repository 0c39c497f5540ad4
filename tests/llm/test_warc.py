"""WARC read and write tests. All pages are synthetic, and malformed archives are intentional."""

import base64
import hashlib
import io
import random
import struct

import pytest
import zstandard

from marquee.llm.warc import read_warc, write_warc
from marquee.llm.warc_format import read_records, serialize_record
from marquee.workspace import create_local_df
from tests.llm.corpus import random_words, with_colliding_columns
from tests.support import to_records, values

PAGES_SCHEMA = "page_id long, url string, html string"
HEADER_FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test:1>",
    "WARC-Date": "2025-07-01T00:00:00Z",
    "WARC-Target-URI": "http://example.com/",
}
VALID_RECORD = serialize_record(HEADER_FIELDS, b"hello")


def compress_records(*records: bytes, **options) -> bytes:
    compressor = zstandard.ZstdCompressor(write_checksum=True, **options)
    return b"".join(map(compressor.compress, records))


def read_payloads_or_errors(archive: bytes) -> list:
    return [
        record.get("payload", record.get("error"))
        for record in read_records(io.BytesIO(archive))
    ]


def round_trip(spark, output_dir, rows, **options) -> list[tuple]:
    pages_df = with_colliding_columns(
        create_local_df(spark, rows, PAGES_SCHEMA), "payload digest size first_id"
    )
    write_warc(pages_df, str(output_dir), **options)
    id_exprs = (
        f"bigint(headers['{name}'])" for name in ("page-id", "refers-to-page-id")
    )
    records_df = read_warc(spark, str(output_dir)).selectExpr(
        *id_exprs, "record_type", "string(payload)"
    )
    return values(records_df, "*")


@pytest.mark.parametrize("compressed", [False, True])
def test_reads_zstd_dictionary_from_leading_frame(compressed):
    payloads = [f"page {number} of many".encode() for number in range(300)]
    records = [serialize_record(HEADER_FIELDS, payload) for payload in payloads]
    dictionary = zstandard.train_dictionary(2048, records)
    dictionary_bytes = (
        compress_records(dictionary.as_bytes()) if compressed else dictionary.as_bytes()
    )
    frames = compress_records(*records, dict_data=dictionary)
    assert (
        read_payloads_or_errors(
            struct.pack("<II", 0x184D2A5D, len(dictionary_bytes))
            + dictionary_bytes
            + frames
        )
        == payloads
    )
    assert all(
        "Dictionary mismatch" in error for error in read_payloads_or_errors(frames)
    )


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        (b"WARC/1.1", b"WARC/9.9", "no WARC"),
        (b"Length: 5", b"Length: 4", "does not end"),
        (b"Length: 5", b"Length: 6", "does not end"),
        (b"hello\r\n\r\n", b"hello\r\n\r\n" + VALID_RECORD, "does not end"),
        (b"Length: 5", b"Length: -5", "content-length"),
        (b"Length: 5", b"Length: 5\r\nContent-Length: 5", "content-length"),
        (b"2025-07-01T", b"yesterday ", "warc-date"),
        (b"WARC-Target-URI", b"Elsewhere", "warc-target-uri"),
        (b"WARC-Type:", b"WARC-Type", "no field name"),
        (b"hello", b"hallo", "warc-block-digest"),
    ],
)
def test_reports_malformed_record_and_continues_reading(old, new, complaint):
    first, error, last = read_payloads_or_errors(
        compress_records(VALID_RECORD, VALID_RECORD.replace(old, new), VALID_RECORD)
    )
    assert first == last == b"hello" and complaint in error


def test_reports_truncated_and_corrupted_frames_without_raising():
    frame = compress_records(VALID_RECORD)
    for offset in range(1, len(frame)):
        first, error = read_payloads_or_errors(frame + frame[:offset])
        assert first == b"hello" and isinstance(error, str)
        corrupted_frame = (
            frame[:offset] + bytes([frame[offset] ^ 0xFF]) + frame[offset + 1 :]
        )
        assert isinstance(read_payloads_or_errors(corrupted_frame)[0], str)


def test_revisit_records_and_edge_case_pages_round_trip(spark, tmp_path):
    adversarial_html = "é\r\n\r\nWARC/1.1\r\n\0"
    long_html = "x" * 3_000_000
    rows = [
        (2, "http://a.example/\r\nWARC-Type: forged", adversarial_html),
        (1, None, adversarial_html),
    ]
    rows += [
        (None, "", adversarial_html),
        (3, "u", None),
        (4, "u", ""),
        (5, "u", long_html),
        (5, "u", long_html),
    ]
    assert round_trip(spark, tmp_path / "all", rows) == [
        *[(1, None, "response", adversarial_html), (2, 1, "revisit", "")],
        *[(3, None, "response", ""), (4, 3, "revisit", "")],
        *[(5, None, "response", long_html)] * 2,
        (None, 1, "revisit", ""),
    ]
    below_threshold_records = round_trip(
        spark, tmp_path / "large only", rows[3:5], min_revisit_bytes=1
    )
    assert below_threshold_records == [
        (3, None, "response", ""),
        (4, None, "response", ""),
    ]
    assert round_trip(spark, tmp_path / "none", []) == []


def test_archive_size_is_bounded_and_streaming_read_matches_in_memory_read(
    spark, tmp_path
):
    rng = random.Random(1)
    output_dir = tmp_path / "crawl 100% done"
    rows = [
        (n, f"http://example.com/{n}", " ".join(random_words(rng, 200)))
        for n in range(300)
    ]
    write_warc(
        create_local_df(spark, rows, PAGES_SCHEMA),
        str(output_dir),
        archive_bytes=50_000,
    )
    archives = [path.read_bytes() for path in output_dir.glob("*.warc.zst")]
    assert len(archives) > 2
    assert all(
        archive.startswith(b"\x5d\x2a\x4d\x18") and len(archive) < 90_000
        for archive in archives
    )
    loaded, streamed = (
        to_records(read_warc(spark, str(output_dir), stream=stream))
        for stream in (False, True)
    )
    assert loaded == streamed
    assert {dict(row["headers"])["warc-payload-digest"] for row in loaded} == {
        "sha1:" + base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        for *_, html in rows
    }
