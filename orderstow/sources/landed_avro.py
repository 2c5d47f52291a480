"""Decode landed Avro files into typed records, using each file's writer schema.

Avro files on disk are read with Spark's Avro source. That source cannot read a file stored in a binary column, and
it accepts files truncated mid-block. Landed files are therefore split on block boundaries into chunks (``pieces``),
which Spark distributes across tasks for decoding. If a chunk is corrupt, a join filters out the file's other chunks.
"""

import io
import sys
from collections.abc import Iterator, Sequence
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstow.functions.row_mapping import flat_map
from orderstow.schema import (
    BYTES_PER_MB,
    OPTIONAL_COLUMNS,
    ORDER_COLUMNS,
    ORDER_TYPES,
    REQUIRED_COLUMNS,
)
from orderstow.sources import avro_container, avro_values
from orderstow.sources.avro_container import DECODING_ERRORS, AvroError
from orderstow.sources.landed import BLANK, REJECTED, SOUND, passthrough_columns

# Pickle these modules by value so the library does not need to be installed on the executors.
for _module in (avro_container, avro_values, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(_module)

# A chunk contains the blocks that end within the same byte range of this size.
PIECE_BYTES = BYTES_PER_MB

_ARROW_TYPES = {"string": pa.string(), "int": pa.int32(), "double": pa.float64()}
_HEADER = pa.schema(
    {"size_bytes": pa.int64(), "fields": pa.list_(pa.string()), "codec": pa.string()}
)
_BLOCK = pa.struct(
    {"first_record_no": pa.int64(), "count": pa.int64(), "data": pa.binary()}
)
_CONTENT = {
    "schema": pa.binary(),
    "codec": pa.string(),
    "blocks": pa.list_(_BLOCK),
    "fault": pa.string(),
}
_PIECE = pa.schema({"piece_no": pa.int64(), "last_piece_no": pa.int64(), **_CONTENT})


def decode_avro(
    landed_files: DataFrame, columns: Sequence[str] = ORDER_COLUMNS
) -> DataFrame:
    """Decode each file into records as described in ``sources.landed``, keeping only the given order ``columns``.

    Fields are matched by name; unknown fields are dropped and missing optional fields are null. The entire file
    is rejected if it lacks a required field, has an order field of the wrong type or cannot be fully decoded.
    """
    passthrough = passthrough_columns(landed_files)
    chunks = _drop_corrupt_files(
        flat_map(landed_files, _split_into_chunks, ["body"], _PIECE, passthrough)
    )
    output_schema = record_fields(columns)
    return with_outcome(
        flat_map(
            chunks,
            partial(_decode_chunk, {}),
            list(_CONTENT),
            output_schema,
            passthrough,
            rows_per_batch=4096,
        )
    )


def record_fields(columns: Sequence[str] = ORDER_COLUMNS) -> pa.Schema:
    """Return the Arrow schema of decoded records. A null ``record_no`` marks an empty or rejected file."""
    column_types = {name: _ARROW_TYPES[ORDER_TYPES[name]] for name in columns}
    return pa.schema({"record_no": pa.int64(), **column_types, "reason": pa.string()})


def with_outcome(records: DataFrame) -> DataFrame:
    outcome = (
        F.when(F.isnotnull("reason"), REJECTED)
        .when(F.isnull("record_no"), BLANK)
        .otherwise(SOUND)
    )
    return records.withColumns(
        {"outcome": outcome, "raw_text": F.lit(None).cast("string")}
    )


def read_container_headers(landed_files: DataFrame) -> DataFrame:
    """Return each file's ``size_bytes`` and its header's ``fields`` and ``codec`` (both null if unreadable)."""
    return flat_map(landed_files, _describe_container, ["body"], _HEADER)


def _drop_corrupt_files(pieces: DataFrame) -> DataFrame:
    """Repartition the chunks. For a corrupt file, keep only the first corrupt chunk, which reports the rejection."""
    file_keys = ["file_id", "last_piece_no"]
    pieces = pieces.repartition(*file_keys, "piece_no")
    chunks_to_drop = (
        flat_map(
            pieces,
            _find_chunk_errors,
            ["last_piece_no", *_CONTENT],
            pa.schema({"reason": pa.string()}),
            [*file_keys, "piece_no"],
        )
        .groupBy(*file_keys)
        .agg(F.min("piece_no").alias("damaged_no"))
        .withColumn("number", F.explode(F.sequence(F.lit(0), "last_piece_no")))
        .filter("number <> damaged_no")
    )
    # Spark would replace a repartition directly below the join with its own shuffle, preventing exchange reuse.
    renamed_chunks = pieces.withColumnRenamed("piece_no", "number")
    return renamed_chunks.join(
        chunks_to_drop.hint("shuffle_hash"), [*file_keys, "number"], "left"
    ).filter(F.isnull("damaged_no"))


def _describe_container(body: bytes) -> list[dict]:
    try:
        header = avro_container.read_header(io.BytesIO(body))
        field_names = [
            field["name"]
            for field in avro_container.validate_record_schema(header.schema)["fields"]
        ]
    except AvroError:
        return [{"size_bytes": len(body)}]
    return [{"size_bytes": len(body), "fields": field_names, "codec": header.codec}]


def _split_into_chunks(body: bytes) -> Iterator[dict]:
    """Yield at least one chunk. If there are several, each has records; any framing error is reported on the last."""
    stream, file_size = io.BytesIO(body), len(body)
    chunk = {"piece_no": 0, "last_piece_no": file_size // PIECE_BYTES, "blocks": []}
    record_no = 1
    with stream:
        try:
            header = avro_container.read_header(stream)
            chunk |= {"schema": header.schema, "codec": header.codec}
            for count, data in avro_container.iter_raw_blocks(
                stream, header, file_size
            ):
                if (
                    count
                    and record_no > 1
                    and stream.tell() // PIECE_BYTES > chunk["piece_no"]
                ):
                    yield chunk
                    chunk = chunk | {
                        "piece_no": stream.tell() // PIECE_BYTES,
                        "blocks": [],
                    }
                chunk["blocks"].append(
                    {"first_record_no": record_no, "count": count, "data": data}
                )
                record_no += count
        except AvroError as error:
            chunk |= {"blocks": [], "fault": str(error)}
    yield chunk


def _find_chunk_errors(last_piece_no: int, **content) -> list[dict]:
    """Return a chunk's decoding errors. Single-chunk files need no check, as they already decode all-or-nothing."""
    return (
        [row for row in _decode_chunk({}, **content) if "reason" in row]
        if last_piece_no
        else []
    )


def _decode_chunk(
    readers: dict,
    schema: bytes | None,
    codec: str,
    blocks: list[dict],
    fault: str | None,
) -> list[dict]:
    """Decode a chunk into records, caching field readers by schema in ``readers``.

    An empty chunk returns a single placeholder row; an invalid chunk returns a single row with a ``reason``.
    """
    try:
        if schema is not None and schema not in readers:
            readers[schema] = build_field_readers(schema)
        if fault:
            raise AvroError(fault)
        return [
            row
            for block in blocks
            for row in decode_block(readers[schema], codec, **block)
        ] or [{}]
    except AvroError as error:
        return [{"reason": str(error)}]
    except DECODING_ERRORS:
        return [{"reason": "undecodable block"}]


def decode_block(
    readers: Sequence[tuple[str | None, avro_values.Reader]],
    codec: str,
    first_record_no: int,
    count: int,
    data: bytes,
) -> Iterator[dict]:
    data = avro_container.decompress_block(data, codec)
    offset = 0
    for record_no in range(first_record_no, first_record_no + count):
        record = {"record_no": record_no}
        for name, read in readers:
            record[name], offset = read(data, offset)
        yield record
    if offset != len(data):
        raise AvroError(
            "block size differs from that of its records"
            if offset < len(data)
            else "undecodable block"
        )


def build_field_readers(schema: bytes) -> list[tuple[str | None, avro_values.Reader]]:
    """Validate ``schema`` against the order schema and return each field's column (None if unknown) and reader."""
    record_schema = avro_container.validate_record_schema(schema)
    try:
        _, resolved_types = avro_values.resolve_schema(record_schema, {})
    except DECODING_ERRORS as error:
        raise AvroError("invalid schema") from error
    field_types = {
        field["name"]: _get_branch_types(field["type"])
        for field in record_schema["fields"]
    }
    if len(field_types) < len(resolved_types):
        raise AvroError("schema repeats a field")
    for name, column_type in ORDER_TYPES.items():
        if name in REQUIRED_COLUMNS and name not in field_types:
            raise AvroError(f"schema lacks {name}")
        expected = ["null", column_type] if name in OPTIONAL_COLUMNS else [column_type]
        if name in field_types and sorted(field_types[name]) != sorted(expected):
            raise AvroError(f"schema gives {name} another type")
    return [
        (
            (name, avro_values.build_reader(branch_types))
            if name in ORDER_TYPES
            else (None, partial(avro_values.skip, resolved_type))
        )
        for (name, branch_types), resolved_type in zip(
            field_types.items(), resolved_types
        )
    ]


def _get_branch_types(schema: Any) -> list[str]:
    """Return the type names of a union's branches, or the name of a non-union type, ignoring annotations."""
    if isinstance(schema, dict):
        return _get_branch_types(schema["type"])
    if isinstance(schema, list):
        # A single-branch union is encoded differently from the bare type.
        return (
            ["|".join(_get_branch_types(branch)) for branch in schema]
            if len(schema) > 1
            else ["union"]
        )
    return [schema]
