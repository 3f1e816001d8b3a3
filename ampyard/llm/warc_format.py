"""Serialization and parsing of WARC records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

_END_OF_RECORD = b"\r\n\r\n"
_MAX_HEADER_BYTES = 1 << 20
_READ_BYTES = 1 << 24


@dataclass(frozen=True)
class Record:
    """A WARC record: its raw header, header fields keyed by lowercase name, and content block."""

    head: bytes
    fields: dict[str, str]
    block: bytes

    def __bytes__(self) -> bytes:
        return self.head + self.block + _END_OF_RECORD

    @property
    def payload(self) -> bytes:
        """The content block, with the headers stripped if it is an HTTP message."""
        if self.fields.get("content-type", "").startswith("application/http"):
            return self.block.partition(b"\r\n\r\n")[2]
        return self.block


def format_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields whose value is None."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + _END_OF_RECORD
    )


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream, raising ValueError at the first malformed record."""
    while header := stream.readline(_MAX_HEADER_BYTES):
        if header.isspace():
            continue
        if not header.startswith(b"WARC/"):
            raise ValueError(f"Expected a record, found {header[:20]!r}.")
        fields, name = {}, ""
        while (line := stream.readline()).strip():
            header += line
            text = line.decode(errors="replace")
            if text[0] in " \t" and name:
                fields[name] += " " + text.strip()
            else:
                name = text.partition(":")[0].strip().lower()
                fields[name] = text.partition(":")[2].strip()
        if not line or not fields.get("content-length", "").isdigit():
            raise ValueError(
                "A record's head is cut off or has no valid Content-Length."
            )
        yield Record(
            header + line, fields, _read_exactly(stream, int(fields["content-length"]))
        )


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32, following the WARC convention."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    """Read exactly ``size`` bytes in chunks, so a corrupt length cannot cause an oversized allocation."""
    chunks = []
    while size:
        chunks.append(stream.read(min(size, _READ_BYTES)))
        if not chunks[-1]:
            raise ValueError("A record's block is cut off.")
        size -= len(chunks[-1])
    return b"".join(chunks)
