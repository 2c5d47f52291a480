"""The frame of an Avro container file, read from a stream: its header and its blocks."""

import json
import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

from orderstow.sources.avro_values import read_long

# Exceptions that corrupt data or a malformed schema can raise during decoding.
DECODING_ERRORS = (
    ValueError,
    LookupError,
    TypeError,
    RecursionError,
    EOFError,
    struct.error,
    zlib.error,
)

_MAGIC = b"Obj\x01"
_SYNC_BYTES = 16

# No Avro library writes a larger block, compressed or uncompressed.
_LARGEST_BLOCK = 2**31 - 1


class AvroError(ValueError):
    """Raised for an unusable Avro file. The message is suitable for a quarantine table."""


class Header(NamedTuple):
    schema: bytes
    codec: str
    sync: bytes


def read_header(source: BinaryIO) -> Header:
    if source.read(len(_MAGIC)) != _MAGIC:
        raise AvroError("not an Avro container file")
    try:
        metadata = {}
        while count := _read_stream_long(source):
            if count < 0:
                _read_stream_long(source)
            metadata.update(
                (_read_length_prefixed(source).decode(), _read_length_prefixed(source))
                for _ in range(abs(count))
            )
        return Header(
            metadata["avro.schema"],
            metadata.get("avro.codec", b"null").decode(),
            _read_exact(source, _SYNC_BYTES),
        )
    except DECODING_ERRORS as error:
        raise AvroError("unreadable header") from error


def validate_record_schema(schema: bytes) -> dict:
    """Parse and return a header's schema. Raise ``AvroError`` unless it is a record with named fields."""
    try:
        record_schema = json.loads(schema)
        # Raises if a field name is not a string or not valid Unicode.
        "".join(field["name"] for field in record_schema["fields"]).encode()
        is_record = record_schema["type"] == "record"
    except DECODING_ERRORS:
        is_record = False
    if not is_record:
        raise AvroError("header holds no record schema")
    return record_schema


def check_codec(header: Header) -> None:
    if header.codec not in ("null", "deflate"):
        raise AvroError(f"unsupported codec {header.codec}")


def iter_raw_blocks(
    source: BinaryIO, header: Header, end: int
) -> Iterator[tuple[int, bytes]]:
    """Yield the record count and raw bytes of each remaining block that starts before offset ``end``."""
    check_codec(header)
    while source.tell() < end:
        try:
            count, data, sync = (
                _read_stream_long(source),
                _read_length_prefixed(source),
                _read_exact(source, _SYNC_BYTES),
            )
        except EOFError as error:
            raise AvroError("file ends inside a block") from error
        except ValueError as error:
            raise AvroError("undecodable block") from error
        if sync != header.sync or count < 0:
            raise AvroError("damaged block marker")
        if count > _LARGEST_BLOCK:
            raise AvroError("undecodable block")
        yield count, data


def decompress_block(data: bytes, codec: str) -> bytes:
    if codec == "null":
        return data
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    data = decompressor.decompress(data, _LARGEST_BLOCK)
    if not decompressor.eof:
        raise EOFError
    return data


def _read_stream_long(source: BinaryIO) -> int:
    encoded = _read_exact(source, 1)
    while encoded[-1] > 0x7F and len(encoded) < 10:
        encoded += _read_exact(source, 1)
    return read_long(encoded, 0)[0]


def _read_length_prefixed(source: BinaryIO) -> bytes:
    return _read_exact(source, _read_stream_long(source))


def _read_exact(source: BinaryIO, size: int) -> bytes:
    if not 0 <= size <= _LARGEST_BLOCK or len(data := source.read(size)) < size:
        raise EOFError
    return data
