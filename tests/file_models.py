"""Pure Python reference readers and writers for the three input formats, used to test the Spark decoders."""

import csv
import io
import json
import re
import struct
import zlib

from orderstow.schema import (
    ORDER_COLUMNS,
    ORDER_TYPES,
    REQUIRED_COLUMNS,
    avro_order_schema,
)

AVRO_SYNC_MARKER = bytes(range(16))


def encode_csv_file(orders, line_end="\n", **dialect):
    lines = []
    for fields in [
        ORDER_COLUMNS,
        *([row[name] for name in ORDER_COLUMNS] for row in orders),
    ]:
        buffer = io.StringIO()
        csv.writer(buffer, **dialect).writerow(fields)
        lines.append(buffer.getvalue().removesuffix("\r\n") + line_end)
    return "".join(lines)


def tokenize_csv(body):
    """Split CSV text into a list of fields per record. On malformed input, append None and stop parsing."""
    text = body.removeprefix("\ufeff")
    records, fields, field, state, pos = [], [], "", "start", 0
    while pos <= len(text):
        char = text[pos : pos + 1]
        line_end = next(
            (end for end in ("\r\n", "\n") if text.startswith(end, pos)),
            None if char else " ",
        )
        if state == "quoted":
            if not char:
                return [*records, None]
            state, field = ("closed", field) if char == '"' else (state, field + char)
        elif line_end:
            if fields or state != "start":
                records.append([*fields, field])
            fields, field, state, pos = [], "", "start", pos + len(line_end) - 1
        elif char == ",":
            fields = [*fields, field]
            field = ""
            state = "start"
        elif char == '"' and state != "plain":
            field = field + ('"' if state == "closed" else "")
            state = "quoted"
        elif char == '"' or state == "closed":
            return [*records, None]
        else:
            field, state = field + char, "plain"
        pos += 1
    return records


def parse_csv_records(body):
    """Parse each CSV data record into an order, or None if it is invalid."""
    records = tokenize_csv(body)
    return [
        _parse_csv_order(fields)
        for fields in (records if records == [None] else records[1:])
    ]


def _parse_csv_order(fields):
    if fields is None or len(fields) != len(ORDER_COLUMNS):
        return None
    values = {name: text or None for name, text in zip(ORDER_COLUMNS, fields)}
    for name, text in values.items():
        is_number = re.fullmatch(
            r"-?(0|[1-9]\d*)(\.\d+)?([eE][-+]?\d+)?", text or "", re.ASCII
        )
        if ORDER_TYPES[name] != "string" and is_number:
            values[name] = float(text)
    return _validate_order(values)


def parse_json_object(line):
    """Parse a line as a strict JSON object, returning None for anything else."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def parse_json_records(line):
    """Return ``[order]`` for a valid line, ``[None]`` for an invalid line and ``[]`` for a blank line."""
    if not line.strip(" \t\r\n"):
        return []
    parsed = parse_json_object(line)
    return [
        (
            None
            if parsed is None
            else _validate_order({name: parsed.get(name) for name in ORDER_COLUMNS})
        )
    ]


def _validate_order(values):
    typed_values = {}
    for name, dtype in ORDER_TYPES.items():
        value = typed_values[name] = values[name]
        if value is None:
            if name in REQUIRED_COLUMNS:
                return None
        elif type(value) not in ((str,) if dtype == "string" else (int, float)):
            return None
        elif dtype == "int":
            if not (-(2**31) <= value < 2**31 and value == int(value)):
                return None
            typed_values[name] = int(value)
        elif dtype == "double":
            typed_values[name] = float(value)
    return typed_values


def avro_file(orders, schema=None, codec="null", per_block=3):
    schema = schema or avro_order_schema()
    return encode_avro_header(schema, codec) + b"".join(
        encode_avro_block(
            len(block), b"".join(encode_avro_value(schema, row) for row in block), codec
        )
        for block in (
            orders[start : start + per_block]
            for start in range(0, len(orders), per_block)
        )
    )


def encode_avro_header(schema, codec="null"):
    metadata = {"avro.schema": json.dumps(schema)} | (
        {"avro.codec": codec} if codec else {}
    )
    return (
        b"Obj\x01"
        + encode_avro_value({"type": "map", "values": "string"}, metadata)
        + AVRO_SYNC_MARKER
    )


def encode_avro_block(record_count, data, codec="null"):
    payload = zlib.compress(data, wbits=-15) if codec == "deflate" else data
    return (
        encode_avro_value("long", record_count)
        + encode_avro_value("bytes", payload)
        + AVRO_SYNC_MARKER
    )


def encode_avro_value(schema, value):
    """Serialize a value using Avro binary encoding. A ``bytearray`` is treated as already encoded."""
    if isinstance(value, bytearray):
        return bytes(value)
    if isinstance(schema, list):
        branch = next(
            index
            for index, dtype in enumerate(schema)
            if (dtype == "null") == (value is None)
        )
        return encode_avro_value("long", branch) + encode_avro_value(
            schema[branch], value
        )
    match schema if isinstance(schema, str) else schema["type"]:
        case "null":
            return b""
        case "int" | "long" | "enum":
            zigzag = value * 2 if value >= 0 else -value * 2 - 1
            encoded = b""
            while zigzag > 127:
                zigzag, encoded = zigzag // 128, encoded + bytes([zigzag % 128 + 128])
            return encoded + bytes([zigzag])
        case "double":
            return struct.pack("<d", value)
        case "bytes":
            return encode_avro_value("long", len(value)) + value
        case "string":
            return encode_avro_value("bytes", value.encode())
        case "record":
            return b"".join(
                encode_avro_value(field["type"], value.get(field["name"]))
                for field in schema["fields"]
            )
        case "array":
            items = [encode_avro_value(schema["items"], item) for item in value]
        case "map":
            items = [
                encode_avro_value("string", key)
                + encode_avro_value(schema["values"], item)
                for key, item in value.items()
            ]
    return (
        encode_avro_value("long", len(items)) + b"".join(items) if items else b""
    ) + b"\x00"


def make_evolved_schema(drop=(), extra=(), **type_overrides):
    """Return the order schema with ``drop`` fields removed, ``extra`` inserted mid-schema and types overridden."""
    fields = [
        {
            "name": field["name"],
            "type": type_overrides.get(field["name"], field["type"]),
        }
        for field in avro_order_schema()["fields"]
        if field["name"] not in drop
    ]
    fields[5:5] = [{"name": name, "type": dtype} for name, dtype in extra]
    return {"type": "record", "name": "Order", "fields": fields}
