"""Decode landed CSV files into typed records using Spark's built-in string functions.

Spark's CSV reader silently repairs malformed quoting, which can produce spurious orders. This parser is strict: comma
delimiters, LF or CRLF line endings, and optionally double-quoted fields that may contain doubled quotes, commas and
line breaks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstow.functions.columns import (
    evaluate_once,
    array_literal,
    first_matching_error,
    regexp_fullmatch,
)
from orderstow.functions.values import JSON_NUMBER
from orderstow.schema import (
    NUMERIC_COLUMNS,
    OPTIONAL_COLUMNS,
    ORDER_COLUMNS,
    REQUIRED_COLUMNS,
)
from orderstow.sources.landed import passthrough_columns, validate_and_cast_records

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# All quantifiers are possessive, so matching takes linear time and constant stack space for any field length.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?:[^",\r\n]++|\r(?!\n))*+)'
_VALID_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_LINE_END_PATTERN = r"\r?\n|\z"

# Tries a line without quotes, then a correctly quoted record, then the rest of the file. Empty lines do not match.
_RECORD_PATTERN = rf'(?!{_LINE_END_PATTERN})(?:(?:[^"\r\n]++|{_VALID_RECORD_PATTERN})(?={_LINE_END_PATTERN})|(?s:.++))'

# Matches one field of a well-formed record and its trailing comma. The capture group excludes the enclosing quotes.
_FIELD_CONTENT_PATTERN = rf'"?((?<="){_QUOTED_CONTENT_PATTERN}|[^,]*+)"?,'

_LAYOUT_ERROR_CONDITIONS = {
    "misplaced or unclosed quote": "fields IS NULL",
    "too few fields": f"size(fields) < {len(ORDER_COLUMNS)}",
    "too many fields": f"size(fields) > {len(ORDER_COLUMNS)}",
}
_NUMERIC_ERROR_CONDITIONS = {
    f"{name} is not a number": rf"{name} NOT RLIKE r'\A{JSON_NUMBER}\z'"
    for name in NUMERIC_COLUMNS
}


def decode_csv(landed_files: DataFrame, mentioning: str = "") -> DataFrame:
    """Decode each CSV file into records with the schema described in ``sources.landed``.

    Fields map to the order columns by position. Empty fields become null, and all other text is preserved as is.
    Callers that will filter on a string can pass it as ``mentioning`` to skip decoding records that do not contain it.
    """
    return _cast_records(
        split_csv(landed_files, mentioning), passthrough_columns(landed_files)
    )


def decode_csv_splits(splits: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    """Like ``decode_csv``, for file splits with a ``body`` of complete records, a ``start`` and ``has_header``."""
    records = splits.select(
        *passthrough_cols, "start", "has_header", _explode_records(F.col("body"))
    )
    parsed = _with_fields(records, F.col("has_header") & (F.col("record_no") == 0))
    # A split never has more records than bytes, so adding its offset keeps record numbers increasing across the file.
    return _cast_records(
        parsed.withColumn("record_no", F.col("start") + F.col("record_no")),
        passthrough_cols,
    )


def split_csv(landed_files: DataFrame, mentioning: str = "") -> DataFrame:
    """Return one row per record with ``record_no``, ``raw_text`` and ``fields``. The header is flagged ``is_blank``.

    Enclosing quotes are stripped from fields; embedded quotes remain doubled. After a misplaced or unclosed quote,
    record boundaries are ambiguous, so the rest of the file becomes a single record with null ``fields``.

    Only record splitting runs in a single task per file. Records are then repartitioned evenly so that a large file
    does not cause skew.
    """
    records = landed_files.select(
        *passthrough_columns(landed_files), _explode_records(_strip_bom())
    )
    if mentioning:
        records = records.filter(
            F.col("raw_text").contains(mentioning.replace('"', '""'))
        )
    records = records.withColumn(
        "record_no", F.col("record_no").cast("bigint")
    ).repartition("file_id", "record_no")
    return _with_fields(records, F.col("record_no") == 0)


def _strip_bom() -> Column:
    body = F.col("body")
    return F.when(
        body.startswith(_BYTE_ORDER_MARK), F.substr(body, F.lit(2))
    ).otherwise(body)


def _explode_records(body: Column) -> Column:
    return F.posexplode_outer(
        F.regexp_extract_all(body, F.lit(_RECORD_PATTERN), 0)
    ).alias("record_no", "raw_text")


def _with_fields(records: DataFrame, is_first_record: Column) -> DataFrame:
    is_blank = F.isnull("raw_text") | (is_first_record & F.isnotnull("fields"))
    return records.withColumn(
        "fields", evaluate_once(_fields(F.col("raw_text")))
    ).withColumn("is_blank", is_blank)


def _cast_records(parsed: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    field_exprs = (
        f"""replace(get(fields, {index}), '""', '"') AS {name}"""
        for index, name in enumerate(ORDER_COLUMNS)
    )
    # Required columns come first, so checking the first empty field is enough to detect a missing one.
    first_empty_index = F.array_position("fields", "").cast("int") - 1
    missing_field_error = F.get(
        array_literal((f"{name} is missing" for name in REQUIRED_COLUMNS), "string"),
        first_empty_index,
    )
    error = F.coalesce(
        first_matching_error(_LAYOUT_ERROR_CONDITIONS),
        missing_field_error,
        first_matching_error(_NUMERIC_ERROR_CONDITIONS),
    )
    return validate_and_cast_records(
        parsed.selectExpr("*", *field_exprs).replace("", None, OPTIONAL_COLUMNS),
        passthrough_cols,
        error,
    )


def _fields(record: Column) -> Column:
    field_values = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_CONTENT_PATTERN), 1
    )
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        regexp_fullmatch(record, _VALID_RECORD_PATTERN), field_values
    )
