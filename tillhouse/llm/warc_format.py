"""Encode and decode WARC 1.1 records (ISO 28500), one gzip member each to allow random access."""

import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

from tillhouse.errors import VerificationFailed

_BLANK_LINE = b"\r\n\r\n"
_GZIP = 16 + zlib.MAX_WBITS
_READ_BYTES = 16 * 1024


class Record(NamedTuple):
    """A WARC record and its byte range in the compressed file. Header names are lowercase."""

    offset: int
    length: int
    headers: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        """Return the content block, stripping the HTTP header if it is an HTTP message."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def build_http_header(payload_bytes: int) -> bytes:
    """Build the HTTP response header for an HTML payload of the given size."""
    header = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    return f"{header}Content-Length: {payload_bytes}".encode() + _BLANK_LINE


def encode_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as one gzip member, omitting headers whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    raw_header = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}"]
    ).encode()
    return zlib.compress(
        b"".join([raw_header, _BLANK_LINE, block, _BLANK_LINE]), level, _GZIP
    )


def decode_records(stream: BinaryIO, offset: int = 0) -> Iterator[Record]:
    """Yield records from a stream positioned at ``offset``, holding one in memory at a time.

    Raises ``VerificationFailed`` if a record is truncated or corrupt.
    """
    buffer = b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP)
        parts = []
        length = 0
        while not decompressor.eof:
            if not (chunk := buffer or stream.read(_READ_BYTES)):
                raise VerificationFailed(f"the record at byte {offset} is cut short")
            try:
                parts.append(decompressor.decompress(chunk))
            except zlib.error as error:
                raise VerificationFailed(
                    f"the record at byte {offset} is damaged"
                ) from error
            buffer = decompressor.unused_data
            length += len(chunk) - len(buffer)
        yield _parse(offset, length, b"".join(parts))
        offset += length


def _parse(offset: int, length: int, content: bytes) -> Record:
    raw_header, _, body = content.partition(_BLANK_LINE)
    version, *lines = raw_header.decode(errors="replace").split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    block = body.removesuffix(_BLANK_LINE)
    if not version.startswith("WARC/") or headers.get("content-length") != str(
        len(block)
    ):
        raise VerificationFailed(
            f"the gzip member at byte {offset} is not one WARC record"
        )
    return Record(offset, length, headers, block)
