"""Avro binary decoding. Each reader takes a buffer and an offset, and returns the value and the next offset."""

import struct
from collections.abc import Callable, Sequence
from typing import Any

Reader = Callable[[bytes, int], tuple[Any, int]]

# The type representation used by ``skip``: a kind paired with its size, symbol count or nested types.
ResolvedType = tuple[str, Any]

_PRIMITIVES: dict[str, ResolvedType] = {
    **{
        name: ("fixed", size)
        for name, size in {"null": 0, "boolean": 1, "float": 4, "double": 8}.items()
    },
    **{name: (name, None) for name in ("int", "long", "bytes", "string")},
}


def read_long(data: bytes, at: int) -> tuple[int, int]:
    zigzag = shift = 0
    while (byte := data[at]) > 0x7F and shift < 63:
        zigzag = zigzag | (byte & 0x7F) << shift
        shift = shift + 7
        at = at + 1
    zigzag |= byte << shift
    if zigzag >> 64:
        raise ValueError("number longer than 64 bits")
    return (zigzag >> 1) ^ -(zigzag & 1), at + 1


def read_int(data: bytes, at: int) -> tuple[int, int]:
    value, at = read_long(data, at)
    if not -(2**31) <= value < 2**31:
        raise ValueError("number longer than 32 bits")
    return value, at


def read_double(data: bytes, at: int) -> tuple[float, int]:
    return struct.unpack_from("<d", data, at)[0], at + 8


def read_bytes(data: bytes, at: int) -> tuple[bytes, int]:
    size, at = _read_index(data, at, len(data))
    return data[at : at + size], at + size


def read_string(data: bytes, at: int) -> tuple[str, int]:
    # Nearly all strings are under 64 bytes and take the fast path: their length prefix is a single even byte.
    if data[at] & 0x81:
        content, end = read_bytes(data, at)
        return content.decode(), end
    end = at + 1 + (data[at] >> 1)
    return data[at + 1 : end].decode(), end


_READERS: dict[str, Reader] = {
    "null": lambda data, at: (None, at),
    "int": read_int,
    "long": read_long,
    "double": read_double,
    "bytes": read_bytes,
    "string": read_string,
}


def build_reader(branches: Sequence[str]) -> Reader:
    """Build a reader for a primitive type or a union of primitive types."""
    readers = [_READERS[name] for name in branches]

    def read_union(data: bytes, at: int) -> tuple[Any, int]:
        branch_index, at = _read_index(data, at, len(readers))
        return readers[branch_index](data, at)

    return read_union if len(readers) > 1 else readers[0]


def resolve_schema(
    schema: Any, named_types: dict[str, ResolvedType], namespace: str = ""
) -> ResolvedType:
    """Resolve a schema, populating ``named_types`` by full name. Unqualified names use the enclosing namespace."""
    match schema:
        case str():
            return (
                _PRIMITIVES.get(schema)
                or named_types.get(_full_name(schema, namespace))
                or named_types[schema]
            )
        case list():
            return "union", [
                resolve_schema(branch, named_types, namespace) for branch in schema
            ]
        case {"type": "array"}:
            return "array", resolve_schema(schema["items"], named_types, namespace)
        case {"type": "map"}:
            return "array", (
                "record",
                [
                    _PRIMITIVES["string"],
                    resolve_schema(schema["values"], named_types, namespace),
                ],
            )
        case {"type": "enum"}:
            resolved = "enum", len(schema["symbols"])
        case {"type": "fixed", "size": int(size)} if size >= 0:
            resolved = "fixed", size
        case {"type": "record"}:
            resolved = "record", []
        case _:
            return resolve_schema(schema["type"], named_types, namespace)
    name = _full_name(str(schema.get("name")), schema.get("namespace", namespace) or "")
    named_types[name] = resolved
    if resolved[0] == "record":
        resolved[1].extend(
            resolve_schema(field["type"], named_types, name.rpartition(".")[0])
            for field in schema["fields"]
        )
    return resolved


def skip(shape: ResolvedType, data: bytes, at: int) -> tuple[None, int]:
    """Skip a value of any type. Uses an explicit stack, so nesting depth is not bound by the recursion limit."""
    stack, open_records = [shape], set()
    while stack and at <= len(data):
        match shape := stack.pop():
            case "fixed", size:
                at += size
            case "enum", symbol_count:
                _, at = _read_index(data, at, symbol_count)
            case "union", branches:
                branch_index, at = _read_index(data, at, len(branches))
                stack.append(branches[branch_index])
            case "record", fields:
                if (id(fields), at) in open_records:
                    raise ValueError("a record begins with itself and so never ends")
                open_records.add((id(fields), at))
                stack += [("record end", (id(fields), at)), *reversed(fields)]
            case "record end", record_key:
                open_records.remove(record_key)
            case "array", item_type:
                count, at = read_long(data, at)
                # A negative count is followed by the block's size in bytes; a count of 0 ends the array.
                at = read_long(data, at)[1] if count < 0 else at
                stack += (
                    [shape, ("items", (item_type, abs(count), -1))] if count else []
                )
            case "items", (item_type, count, previous_offset):
                # If one item is zero bytes long, they all are, so stop early.
                stack += (
                    [("items", (item_type, count - 1, at)), item_type]
                    if count and at > previous_offset
                    else []
                )
            case type_name, _:
                _, at = _READERS[type_name](data, at)
    return None, at


def _read_index(data: bytes, at: int, limit: int) -> tuple[int, int]:
    index, at = read_long(data, at)
    if not 0 <= index < limit:
        raise ValueError("number out of range")
    return index, at


def _full_name(name: str, namespace: str) -> str:
    return (
        f"{namespace}.{name}"
        if namespace and "." not in name
        else name.removeprefix(".")
    )
