"""Serialize and parse single WARC records (ISO 28500), stored plain or as one gzip member each."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from pyarrow.fs import FileSystem

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

# Extension header field that holds the id of the record's source page.
PAGE_FIELD = "WARC-Page-ID"

_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_HEADER_FIELD_PATTERN = re.compile(rb"([!#-'*+.^_`|~\w-]+):(.*)\r\n", re.DOTALL)
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_INFLATE_CHUNK_BYTES = 2**13


class Record(NamedTuple):
    """A parsed record: header ``fields`` by lowercase name, content ``block`` and ``end`` offset."""

    fields: dict[str, str]
    block: bytes
    end: int

    @property
    def payload(self) -> bytes:
        """The content block, with the HTTP headers stripped if it is an HTTP message."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, without an algorithm prefix."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete WARC record, omitting fields whose value is ``None``."""
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    header = f"{''.join(lines)}Content-Length: {len(block)}".encode()
    return b"".join([_VERSION_LINES[-1], header, BLANK_LINE, block, BLANK_LINE])


def read_plain(
    file: BinaryIO, offset: int, size: int, with_block: bool = True
) -> Record | None:
    """Parse the record at ``offset`` in a file of ``size`` bytes. Return ``None`` if malformed."""
    file.seek(offset)
    if file.read(len(_VERSION_LINES[0])) not in _VERSION_LINES:
        return None
    fields, name = {}, None
    while (line := file.readline()) != b"\r\n":
        if match := _HEADER_FIELD_PATTERN.fullmatch(line):
            name = match[1].decode().lower()
            fields[name] = match[2].strip().decode(errors="replace")
        elif name and line[:1] in (b" ", b"\t"):
            fields[name] = (
                f"{fields[name]} {line.strip().decode(errors='replace')}".strip()
            )
        else:
            return None
    if not re.fullmatch(r"[0-9]{1,19}", fields.get("content-length", "")):
        return None
    length = int(fields["content-length"])
    end = file.tell() + length + len(BLANK_LINE)
    if end > size:
        return None
    block = file.read(length) if with_block else b""
    file.seek(end - len(BLANK_LINE))
    return (
        Record(fields, block, end) if file.read(len(BLANK_LINE)) == BLANK_LINE else None
    )


def read_gzipped(
    file: BinaryIO, offset: int, size: int, with_block: bool = True
) -> Record | None:
    """Parse the gzip member at ``offset``. Return ``None`` unless it is exactly one valid record."""
    file.seek(offset)
    inflater = zlib.decompressobj(_GZIP_WBITS)
    buffer = io.BytesIO()
    try:
        while not inflater.eof and (
            chunk := file.read(min(_INFLATE_CHUNK_BYTES, size - file.tell()))
        ):
            buffer.write(inflater.decompress(chunk))
    except zlib.error:
        return None
    inflated_size = buffer.tell()
    record = read_plain(buffer, 0, inflated_size, with_block)
    if not (inflater.eof and record and record.end == inflated_size):
        return None
    return record._replace(end=file.tell() - len(inflater.unused_data))


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow filesystem and a path within it."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))
