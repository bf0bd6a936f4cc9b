"""Binary format of a Zstandard WARC archive: a dictionary in a leading skippable frame, then one frame per record."""

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers from the Zstandard format (RFC 8878) and its WARC extension.
FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)

VERSIONS = (b"WARC/1.0", b"WARC/1.1")
BLANK_LINE = b"\r\n\r\n"

# Header fields required in every record, and the patterns their values must match.
REQUIRED_FIELDS = {
    "warc-type": re.compile(r"[\w.-]+"),
    "warc-record-id": re.compile(r"<\S+:\S+>"),
    "warc-date": re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?"),
    "content-length": re.compile(r"[0-9]{1,18}"),
}

_READ_CHUNK_BYTES = 4096


class Record(NamedTuple):
    """The record parsed from the frame at ``offset``, or its parse ``error``. Header names are lowercase."""

    offset: int
    headers: dict[str, str] | None = None
    payload: bytes | None = None
    error: str | None = None


class MalformedRecord(ValueError):
    """Raised when a frame does not contain exactly one valid WARC record."""


def base32_digest(content: bytes, algorithm: str = "sha1") -> str:
    """Return the Base32 digest used in WARC headers, without the algorithm prefix."""
    return base64.b32encode(hashlib.new(algorithm, content).digest()).decode()


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers set to ``None`` and adding the block's digest and length."""
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha1:{base32_digest(block)}",
        "Content-Length": len(block),
    }
    lines = (
        f"{name}: {value}".encode()
        for name, value in fields.items()
        if value is not None
    )
    return b"\r\n".join([VERSIONS[-1], *lines]) + BLANK_LINE + block + BLANK_LINE


def build_skippable_frame(content: bytes, magic: int = SKIPPABLE_MAGICS[0]) -> bytes:
    """Wrap ``content`` in a frame that standard Zstandard decoders skip."""
    return struct.pack("<II", magic, len(content)) + content


def read_records(file: BinaryIO, max_record_bytes: int) -> Iterator[Record]:
    """Decode and validate an archive record by record. After a corrupt frame, reading resumes at the next one."""
    decompressor = zstandard.ZstdDecompressor()
    file_size = file.seek(0, io.SEEK_END)
    offset = file.seek(0)
    while offset < file_size:
        try:
            magic, length = struct.unpack("<II", file.read(8).ljust(8, b"\xff"))
            if magic not in SKIPPABLE_MAGICS:
                file.seek(offset)
                yield _parse_record(
                    offset, _decode_frame(file, decompressor, max_record_bytes)
                )
            elif offset + 8 + length > file_size:
                raise MalformedRecord("truncated skippable frame")
            elif magic != DICTIONARY_MAGIC:
                file.seek(length, io.SEEK_CUR)
            elif offset or length > max_record_bytes:
                raise MalformedRecord("misplaced or oversized dictionary")
            else:
                decompressor = _build_dictionary_decompressor(
                    file.read(length), max_record_bytes
                )
        except (MalformedRecord, zstandard.ZstdError) as exc:
            yield Record(offset, error=str(exc))
            _seek_frame(file, offset + 1)
        offset = file.tell()


def _build_dictionary_decompressor(
    content: bytes, max_bytes: int
) -> zstandard.ZstdDecompressor:
    if content.startswith(FRAME_MAGIC):
        content = _decode_frame(
            io.BytesIO(content), zstandard.ZstdDecompressor(), max_bytes
        )
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))


def _decode_frame(
    file: BinaryIO, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    decoder = decompressor.decompressobj()
    content = bytearray()
    while not decoder.eof:
        if not (compressed := file.read(_READ_CHUNK_BYTES)):
            raise MalformedRecord("truncated frame")
        content += decoder.decompress(compressed)
        if len(content) > max_bytes:
            raise MalformedRecord(f"frame holds over {max_bytes} bytes")
    file.seek(-len(decoder.unused_data), io.SEEK_CUR)
    return bytes(content)


def _seek_frame(file: BinaryIO, start: int) -> None:
    """Seek to the first frame at or after ``start``, or to the end of the file if there is none."""
    while True:
        file.seek(start)
        window = file.read(_READ_CHUNK_BYTES + len(FRAME_MAGIC))
        if (magic_index := window.find(FRAME_MAGIC)) >= 0:
            file.seek(start + magic_index)
        if magic_index >= 0 or len(window) <= _READ_CHUNK_BYTES:
            return
        start += _READ_CHUNK_BYTES


def _parse_record(offset: int, content: bytes) -> Record:
    headers = None
    try:
        header_bytes, _, body = content.partition(BLANK_LINE)
        headers = _parse_headers(header_bytes)
        return Record(offset, headers, _extract_payload(headers, body))
    except MalformedRecord as exc:
        return Record(offset, headers, error=str(exc))


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    version, *lines = re.sub(rb"\r\n[ \t]+", b" ", header_bytes).split(b"\r\n")
    if version not in VERSIONS:
        raise MalformedRecord("no WARC version line")
    headers = {}
    for line in lines:
        name, colon, value = line.decode(errors="replace").partition(":")
        name, value = name.lower(), value.strip()
        if not (name and colon) or (name in headers and name in REQUIRED_FIELDS):
            raise MalformedRecord(f"malformed or repeated field {name[:40]!r}")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _extract_payload(headers: dict[str, str], body: bytes) -> bytes:
    """Validate required fields, length and digests, then return the block, or its HTTP body for an HTTP message."""
    for name, pattern in REQUIRED_FIELDS.items():
        if not pattern.fullmatch(headers.get(name, "")):
            raise MalformedRecord(f"missing or malformed {name}")
    length = int(headers["content-length"])
    if body[length:] != BLANK_LINE:
        raise MalformedRecord("content-length does not match the frame")
    block = body[:length]
    _check_digest(headers, "warc-block-digest", block)
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(BLANK_LINE)[2] if is_http else block
    if headers["warc-type"] != "revisit" and not headers.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }:
        _check_digest(headers, "warc-payload-digest", payload)
    return payload


def _check_digest(headers: dict[str, str], header_name: str, content: bytes) -> None:
    algorithm, _, expected = headers.get(header_name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise MalformedRecord(f"{header_name} does not match")
