"""Task-local serialization and parsing of WARC 1.1 records, either uncompressed or as one gzip member each."""

import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa

_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + _BLANK_LINE
)
_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_VERSION_LINE = re.compile(rb"WARC/1\.\d\r\n")
_FIELD_LINES = re.compile(rb"(?:(?:[!-9;-~]++:|[ \t])[^\r\n]*+\r\n)*+")
_READ_AHEAD_BYTES = 1 << 13


def record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def build_page_record(
    page_id: int | None, url: str | None, digest: str, date: str, content: bytes | str
) -> bytes:
    """Build a response record if ``content`` is payload bytes, or a revisit record if it is a response's record ID."""
    is_revisit = isinstance(content, str)
    block = _HTTP_HEADER if is_revisit else _HTTP_HEADER + content
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7F]", lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": content if is_revisit else None,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(("\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE))


def gzip_member(record: bytes) -> bytes:
    return zlib.compress(record, level=3, wbits=_GZIP_WBITS)


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Return a record's header fields, keyed by lowercase name, and its payload (the block minus any HTTP headers)."""
    record = (
        zlib.decompress(data, _GZIP_WBITS) if data.startswith(_GZIP_MAGIC) else data
    )
    header, _, rest = record.partition(_BLANK_LINE)
    fields = _fields(header)
    block, trailer = (
        rest[: (length := _parse_content_length(fields) or 0)],
        rest[length:],
    )
    if trailer != _BLANK_LINE:
        raise ValueError("a gzip member must hold exactly one WARC record")
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    return fields, block.partition(_BLANK_LINE)[2] if is_http else block


class RangeScanner:
    """Scans a byte range of a file for candidate records without knowing the preceding record boundaries."""

    def __init__(self, source: pa.NativeFile, start: int, length: int):
        self._source = source
        self._size = source.size()
        self._start = start
        self._length = length
        self._is_compressed = source.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC
        self._buffer = source.read_at(
            min(length + _READ_AHEAD_BYTES, self._size - start), start
        )

    def candidates(self) -> Iterator[tuple[int, int, dict[str, str]]]:
        """Yield the start offset, exclusive end offset and fields of each well-formed record starting in the range."""
        magic, parse_at = (
            (_GZIP_MAGIC, self._member_at)
            if self._is_compressed
            else (_PLAIN_MAGIC, self._record_at)
        )
        for match in re.finditer(re.escape(magic), self._buffer):
            offset = self._start + match.start()
            if match.start() < self._length and (record := parse_at(offset)):
                yield offset, *record

    def _read(self, offset: int, length: int) -> bytes:
        length = max(0, min(length, self._size - offset))
        buffer_offset = offset - self._start
        if not length or buffer_offset + length <= len(self._buffer):
            return self._buffer[buffer_offset : buffer_offset + length]
        return self._source.read_at(length, offset)

    def _header(self, offset: int) -> bytes | None:
        """Read the version line, header fields and terminating blank line, or return None if they are malformed."""
        read_size = _READ_AHEAD_BYTES
        while version := _VERSION_LINE.match(data := self._read(offset, read_size)):
            end = _FIELD_LINES.match(data, version.end()).end()
            if data.startswith(b"\r\n", end):
                return data[: end + 2]
            if len(data) < read_size or b"\n" in data[end:]:
                break
            read_size *= 4
        return None

    def _record_at(self, offset: int) -> tuple[int, dict[str, str]] | None:
        if (
            not (header := self._header(offset))
            or (length := _parse_content_length(fields := _fields(header))) is None
        ):
            return None
        end = offset + len(header) + length + len(_BLANK_LINE)
        return (
            (end, fields)
            if self._read(end - len(_BLANK_LINE), len(_BLANK_LINE)) == _BLANK_LINE
            else None
        )

    def _member_at(self, offset: int) -> tuple[int, dict[str, str]] | None:
        """Decompress a gzip member, which is the only way to find its end offset, and keep just the WARC header."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        prefix = b""
        while not decompressor.eof:
            data = self._read(offset, _READ_AHEAD_BYTES)
            try:
                decompressed = decompressor.decompress(data)
            except zlib.error:
                return None
            prefix += b"" if _BLANK_LINE in prefix else decompressed
            if not data or not _PLAIN_MAGIC.startswith(prefix[: len(_PLAIN_MAGIC)]):
                return None
            offset += len(data) - len(decompressor.unused_data)
        header, blank_line, _ = prefix.partition(_BLANK_LINE)
        return (offset, _fields(header)) if blank_line else None


def _fields(header: bytes) -> dict[str, str]:
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines if line)
    }


def _parse_content_length(fields: dict[str, str]) -> int | None:
    return (
        int(length)
        if re.fullmatch(r"[0-9]{1,18}", length := fields.get("content-length", ""))
        else None
    )
