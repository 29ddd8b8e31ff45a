"""Record-level I/O for the ARC (versions 1 and 2) and WARC 1.1 web archive formats."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from datetime import datetime
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# ARC record header line for each version. Old crawlers left spaces in URLs and MIME types.
_ARC_HEADER_PREFIX = rb"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{8,17}) (?P<mime>.*?)"
_ARC_HEADER_PATTERNS = {
    b"1": re.compile(_ARC_HEADER_PREFIX + rb" (?P<length>\d{1,10})\r?\n"),
    b"2": re.compile(
        _ARC_HEADER_PREFIX + rb" (?P<result>\S+) (?P<checksum>\S+) (?P<location>\S+)"
        rb" (?P<offset>\d+) (?P<filename>\S+) (?P<length>\d{1,10})\r?\n"
    ),
}
_FILEDESC_PREFIX = b"filedesc:"
_HTTP_HEAD_PATTERN = re.compile(rb"HTTP/\d[^\n]*\n(?:[^\r\n][^\n]*\n)*\r?\n")
_URL_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_DECOMPRESSION_ERRORS = (EOFError, gzip.BadGzipFile, zlib.error)
_READ_CHUNK_BYTES = 2**24


class Capture(NamedTuple):
    """An ARC record. ``head`` holds the HTTP status line and headers, if present."""

    offset: int
    url: str
    ip: str
    date: str
    mime: str
    head: bytes
    payload: bytes
    truncated: bool


class ArcFile:
    """Record reader for a plain or gzipped ARC file. The first record describes the file.

    Malformed data is skipped up to the next header line and counted in ``skipped_bytes``. If the
    file cannot be read to the end, ``error`` holds the reason. Given a seekable stream, only one
    record is held in memory at a time.
    """

    def __init__(self, content: bytes | BinaryIO):
        self._content = content
        self.skipped_bytes, self.error = 0, None

    def __iter__(self) -> Iterator[Capture]:
        try:
            stream = _open_decompressed(self._content)
            has_filedesc = (
                stream.read(len(_FILEDESC_PREFIX)) == _FILEDESC_PREFIX
                and stream.readline()
            )
            header_pattern = has_filedesc and _ARC_HEADER_PATTERNS.get(
                stream.readline().partition(b" ")[0]
            )
            if not header_pattern:
                self.error = "no ARC file of version 1 or 2"
            else:
                yield from self._captures(
                    _open_decompressed(self._content), header_pattern
                )
        except _DECOMPRESSION_ERRORS as exc:
            self.error = str(exc)

    def _captures(
        self, stream: BinaryIO, header_pattern: re.Pattern
    ) -> Iterator[Capture]:
        offset = 0
        while line := stream.readline():
            fields = header_pattern.fullmatch(line)
            if fields and (date := _arc_date_to_iso(fields["date"])):
                block = _read_chunked(stream, int(fields["length"]))
                url = quote(fields["url"], _URL_SAFE_CHARACTERS)
                ip, mime = (
                    quote(fields[name], _URL_SAFE_CHARACTERS + ' "')
                    for name in ("ip", "mime")
                )
                truncated = len(block) < int(fields["length"])
                yield Capture(
                    offset, url, ip, date, mime, *split_http_response(block), truncated
                )
                offset += len(block)
            elif not line.isspace():
                self.skipped_bytes += len(line)
            offset += len(line)


def encode_warc_record(
    fields: Mapping[str, str | None], block: bytes, gzip_level: int
) -> bytes:
    """Encode a WARC record as its own gzip member, adding the block digest and content length."""
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    headers = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    record = b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (headers.encode(), block)
    return zlib.compress(record, gzip_level, wbits=16 + zlib.MAX_WBITS)


def iter_warc_records(
    content: bytes | BinaryIO,
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields, keyed by lowercase name, and block. Raise on corrupt input."""
    stream = _open_decompressed(content)
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"A WARC record cannot start with {line[:40]!r}.")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        yield fields, _read_chunked(stream, int(fields["content-length"]))


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def split_http_response(block: bytes) -> tuple[bytes, bytes]:
    """Split a block into its HTTP response head (empty if absent) and payload."""
    match = _HTTP_HEAD_PATTERN.match(block)
    return (match[0], block[match.end() :]) if match else (b"", block)


def _open_decompressed(content: bytes | BinaryIO) -> BinaryIO:
    """Return a stream positioned at the start of the content, decompressing it if gzipped."""
    stream = io.BytesIO(content) if isinstance(content, bytes) else content
    stream.seek(0)
    is_gzipped = stream.read(2) == b"\x1f\x8b"
    stream.seek(0)
    return gzip.GzipFile(fileobj=stream, mode="rb") if is_gzipped else stream


def _read_chunked(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks to avoid over-allocating if the length is corrupt."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _arc_date_to_iso(digits: bytes) -> str | None:
    """Convert an ARC date to ISO 8601, or return None if it is invalid.

    ARC dates are in GMT and may omit trailing fields or include fractional seconds.
    """
    text = digits.decode().ljust(14, "0")
    try:
        return datetime.fromisoformat(f"{text[:8]}T{text[8:14]}").isoformat() + "Z"
    except ValueError:
        return None
