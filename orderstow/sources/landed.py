"""Shared helpers for the decoders of landed CSV, JSON Lines and Avro files.

A decoder takes a DataFrame with a ``file_id`` and a ``body`` containing a file or a line. It returns *records* with
the input's other columns, the order columns, and:

* ``record_no``: increases within a file;
* ``outcome``: ``sound`` for a valid record; ``bad`` for a record that violates the order schema; ``rejected`` for an
  entirely unusable file; or ``blank`` for a header, a blank line or a file with no records, so that every file
  produces at least one row;
* ``reason`` and ``raw_text``: the error details, or null if there is no error.

The order columns are only meaningful when the outcome is ``sound``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstow.functions.columns import evaluate_once, first_matching_error
from orderstow.schema import ORDER_TYPES

SOUND = "sound"
BAD = "bad"
REJECTED = "rejected"
BLANK = "blank"

# Casts from string to each type. Integers are cast via double because 4.0 and 4e0 are also valid integers.
_CAST_TEMPLATES = {
    "string": "{}",
    "double": "try_cast({} AS DOUBLE)",
    "int": "try_cast(try_cast({} AS DOUBLE) AS INT)",
}


def has_outcome(*outcomes: str) -> Column:
    return F.col("outcome").isin(*outcomes)


def filter_valid(records: DataFrame) -> DataFrame:
    return records.filter(has_outcome(SOUND))


def filter_invalid(records: DataFrame) -> DataFrame:
    return records.filter(has_outcome(BAD, REJECTED))


def passthrough_columns(landed_df: DataFrame) -> list[str]:
    return [name for name in landed_df.columns if name != "body"]


def validate_and_cast_records(
    parsed_df: DataFrame, passthrough: Sequence[str], format_error: Column
) -> DataFrame:
    """Validate parsed text records and cast them to the order schema.

    ``parsed_df`` has the ``passthrough`` columns, ``record_no``, ``raw_text``, ``is_blank`` and the order columns as
    strings. A record is bad if it has a ``format_error`` or an int column holds a number that is not a 32-bit integer.
    Numbers are rounded to the nearest double first, so ``1e-400`` counts as the integer 0.
    """
    cast_exprs = {
        name: _CAST_TEMPLATES[dtype].format(name) for name, dtype in ORDER_TYPES.items()
    }
    integer_checks = {
        f"{name} is not a 32-bit integer": f"NOT {cast_exprs[name]} <=> try_cast({name} AS DOUBLE)"
        for name, dtype in ORDER_TYPES.items()
        if dtype == "int"
    }
    reason = F.when(
        ~F.col("is_blank"),
        F.coalesce(format_error, first_matching_error(integer_checks)),
    )
    return parsed_df.withColumn("reason", evaluate_once(reason)).selectExpr(
        *passthrough,
        "record_no",
        *(f"{expr} AS {name}" for name, expr in cast_exprs.items()),
        f"CASE WHEN is_blank THEN '{BLANK}' WHEN reason IS NULL THEN '{SOUND}' ELSE '{BAD}' END AS outcome",
        "reason",
        "nvl2(reason, raw_text, NULL) AS raw_text",
    )
