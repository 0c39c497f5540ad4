"""Serialize and parse WARC records (ISO 28500) and their Zstandard archives (`.warc.zst`).

An archive may start with a skippable frame containing a raw or compressed dictionary.
Each record is one Zstandard frame. Other skippable frames are ignored.
"""

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterator
from typing import BinaryIO

import zstandard

# Magic numbers from RFC 8878, plus the one the WARC format uses for its dictionary frame.
FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
SKIPPABLE_MAGICS = [struct.pack("<I", 0x184D2A50 + variant) for variant in range(16)]
DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)
EMPTY_FRAME = SKIPPABLE_MAGICS[0] + bytes(4)

_HEADER_TERMINATOR = b"\r\n\r\n"
# Required header fields and the patterns their values must match.
_REQUIRED_FIELDS = {
    "warc-type": re.compile(r"\S+"),
    "warc-record-id": re.compile(r"<\S+:\S+>"),
    "warc-date": re.compile(
        r"\d{4}(-\d\d){0,2}(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?", re.ASCII
    ),
    "content-length": re.compile(r"[0-9]{1,19}"),
}
_TYPES_WITH_TARGET = {
    "request",
    "response",
    "resource",
    "revisit",
    "conversion",
    "continuation",
}
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}


class WarcFormatError(ValueError):
    """Raised when a frame or record is malformed."""


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialize_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting None `fields` and adding the block's digest and length."""
    integrity_fields = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}"
        for name, value in (fields | integrity_fields).items()
        if value is not None
    ]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode()
        + _HEADER_TERMINATOR
        + block
        + _HEADER_TERMINATOR
    )


def build_dictionary_and_compressor(
    samples: list[bytes], level: int
) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Train a dictionary on `samples` and return its frame and a compressor that uses it."""
    try:
        dictionary = zstandard.train_dictionary(
            1 << 15, samples, k=512, d=8, level=level
        )
    except zstandard.ZstdError:
        # Too few records to train on; such a small input does not need a dictionary.
        return b"", zstandard.ZstdCompressor(level, write_checksum=True)
    compressed = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary.as_bytes()
    )
    frame = DICTIONARY_MAGIC + struct.pack("<I", len(compressed)) + compressed
    return frame, zstandard.ZstdCompressor(level, dictionary, write_checksum=True)


def read_records(archive: BinaryIO) -> Iterator[dict]:
    """Yield each record, or an `error` if it is invalid, along with its frame's `offset`.

    Reading continues after a corrupt record and stops when the next frame cannot be located.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while frame := _read_frame(archive):
            if frame.startswith(FRAME_MAGIC):
                yield {"offset": offset} | _try_decode_record(frame, decompressor)
            elif frame.startswith(DICTIONARY_MAGIC):
                decompressor = _create_decompressor(frame[8:])
            offset += len(frame)
    except (WarcFormatError, zstandard.ZstdError) as error:
        yield {"offset": offset, "error": str(error)}


def parse_record(record: bytes) -> dict:
    """Parse and validate a record's `headers` and `payload`. Header names are lowercased."""
    header_bytes, _, rest = record.partition(_HEADER_TERMINATOR)
    headers = _parse_headers(header_bytes.decode(errors="replace"))
    length = int(headers["content-length"])
    if rest[length:] != _HEADER_TERMINATOR:
        raise WarcFormatError("the record does not end where its content-length says")
    block = rest[:length]
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    payload = re.split(rb"\r?\n\r?\n|\Z", block, maxsplit=1)[1] if is_http else block
    _check_digest(headers, "warc-block-digest", block)
    partial = headers.keys() & {"warc-truncated", "warc-segment-number"}
    if headers["warc-type"] != "revisit" and not partial:
        _check_digest(headers, "warc-payload-digest", payload)
    return {"record_type": headers["warc-type"], "headers": headers, "payload": payload}


def _read_frame(archive: BinaryIO) -> bytes:
    """Read one frame using its block sizes, without decompressing it. Return empty bytes at EOF."""
    magic = archive.read(4)
    if not magic:
        return b""
    if magic in SKIPPABLE_MAGICS:
        size = _read_exact(archive, 4)
        return magic + size + _read_exact(archive, int.from_bytes(size, "little"))
    if magic != FRAME_MAGIC:
        raise WarcFormatError("no Zstandard frame starts here")
    header = magic + _read_exact(archive, 1)
    header += _read_exact(archive, zstandard.frame_header_size(header) - len(header))
    parts, is_last_block = [header], False
    while not is_last_block:
        parts.append(_read_exact(archive, 3))
        block_header = int.from_bytes(parts[-1], "little")
        is_last_block = block_header & 1
        is_rle_block = block_header >> 1 & 3 == 1
        parts.append(_read_exact(archive, 1 if is_rle_block else block_header >> 3))
    parts.append(
        _read_exact(archive, 4 * zstandard.get_frame_parameters(header).has_checksum)
    )
    return b"".join(parts)


def _read_exact(archive: BinaryIO, size: int) -> bytes:
    """Read exactly `size` bytes in chunks, since a corrupt frame may declare a size exceeding memory."""
    data = io.BytesIO()
    while remaining := size - data.tell():
        if not data.write(archive.read(min(remaining, 1 << 20))):
            raise WarcFormatError("the archive ends inside a frame")
    return data.getvalue()


def _create_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(FRAME_MAGIC):
        dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _try_decode_record(frame: bytes, decompressor: zstandard.ZstdDecompressor) -> dict:
    try:
        return parse_record(decompressor.decompressobj().decompress(frame))
    except (WarcFormatError, zstandard.ZstdError) as error:
        return {"error": str(error)}


def _parse_headers(header_text: str) -> dict[str, str]:
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header_text).split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise WarcFormatError("the frame holds no WARC 1.0 or 1.1 record")
    headers: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not (name and colon):
            raise WarcFormatError("a header line has no field name")
        name, value = name.lower(), value.strip()
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    for name, pattern in _REQUIRED_FIELDS.items():
        if not pattern.fullmatch(headers.get(name, "")):
            raise WarcFormatError(f"{name} is missing, repeated or malformed")
    if headers["warc-type"] in _TYPES_WITH_TARGET and not headers.get(
        "warc-target-uri"
    ):
        raise WarcFormatError("warc-target-uri is missing")
    return headers


def _check_digest(headers: dict[str, str], name: str, data: bytes) -> None:
    algorithm, _, expected = headers.get(name, "").lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, data).digest()
        encodings = digest.hex(), base64.b32encode(digest).decode().lower().rstrip("=")
        if expected.rstrip("=") not in encodings:
            raise WarcFormatError(f"{name} does not match")
