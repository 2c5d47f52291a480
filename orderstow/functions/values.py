"""Library-wide conventions for missing values, sums and value sizes."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderstow.functions.columns import (
    ColumnOrName,
    as_column,
    regexp_fullmatch,
    quoted,
)

JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"

FLOATING_TYPES = ("double", "float")

_ISO_TIMESTAMP_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"

# Width of each type in bytes; None for variable-length types.
_TYPE_WIDTHS = {
    "string": None,
    "binary": None,
    "boolean": 1,
    "tinyint": 1,
    "smallint": 2,
    "int": 4,
    "float": 4,
    "date": 4,
    "bigint": 8,
    "double": 8,
    "timestamp": 8,
    "timestamp_ntz": 8,
}


def known(value: ColumnOrName) -> Column:
    """Convert NaN to null, since both represent a missing floating-point value."""
    return F.nanvl(value, F.lit(None))


def is_missing_sql(name: str, dtype: str) -> str:
    """Build a SQL predicate that checks whether a column of any type is null or NaN."""
    return f"{quoted(name)} IS NULL" + (
        f" OR isnan({quoted(name)})" if dtype in FLOATING_TYPES else ""
    )


def is_finite(value: ColumnOrName) -> Column:
    return F.abs(value) < math.inf


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def get_type_width(dtype: str) -> int | None:
    """Return the width of a type in bytes, or None for string and binary."""
    if dtype not in _TYPE_WIDTHS:
        raise ValueError(f"values of type {dtype} have no plain size")
    return _TYPE_WIDTHS[dtype]


def row_size_bytes(columns: Iterable[tuple[str, str]]) -> Column:
    """Compute the unencoded size of a row with the given ``(name, type)`` columns.

    Fixed-width values count as their type's width, nulls as 0 and strings as their UTF-8 length. Other types without
    a fixed width, such as decimals and arrays, are measured by their string representation.
    """
    return F.expr(
        " + ".join(
            ["0L", *(_value_bytes_sql(quoted(name), dtype) for name, dtype in columns)]
        )
    )


def _value_bytes_sql(column: str, dtype: str) -> str:
    value_sql = column if dtype in _TYPE_WIDTHS else f"CAST({column} AS STRING)"
    return (
        f"nvl2({column}, {_TYPE_WIDTHS.get(dtype) or f'octet_length({value_sql})'}, 0)"
    )


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse an order date, returning null unless it is a valid ``yyyy-MM-ddTHH:mm:ss`` timestamp."""
    return F.when(
        regexp_fullmatch(text, _ISO_TIMESTAMP_PATTERN),
        as_column(text).try_cast("timestamp_ntz"),
    )


def format_offset_timestamp(start: Column, seconds: Column) -> Column:
    """Add ``seconds`` to ``start`` and format the result as an order date.

    ``date_format`` would convert through the session time zone and skip an hour when daylight saving time starts.
    """
    return F.replace(
        F.timestamp_add("SECOND", seconds, start).cast("string"), F.lit(" "), F.lit("T")
    )
