"""Infer the schemas of landing files and report drift from the order schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstow.functions.columns import array_literal, regexp_fullmatch
from orderstow.schema import ORDER_COLUMNS, ORDER_TYPES, REQUIRED_COLUMNS
from orderstow.sources.landed_avro import read_container_headers
from orderstow.sources.landed_csv import split_csv
from orderstow.sources.landed_json import extract_top_level_fields

# Ordered from narrowest to widest; a column is inferred as the widest type among its fields.
_TYPE_WIDENING_ORDER = ("empty", "integer", "double", "string")
_INTEGER_PATTERN = r"-?[0-9]++"
_DOUBLE_PATTERN = rf"{_INTEGER_PATTERN}(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"


def infer_csv_column_types(csv_files: DataFrame) -> DataFrame:
    """Infer column types for each CSV file and count the files per column and inferred type.

    This shows the risk of schema inference: postal codes may be read as numbers and lose their leading zeros in one
    file but remain strings in another. All records with valid quoting and 23 fields are included.
    """
    type_index = (
        F.when(F.col("field") == "", _TYPE_WIDENING_ORDER.index("empty"))
        .when(
            ~regexp_fullmatch("field", _DOUBLE_PATTERN),
            _TYPE_WIDENING_ORDER.index("string"),
        )
        .when(
            regexp_fullmatch("field", _INTEGER_PATTERN),
            _TYPE_WIDENING_ORDER.index("integer"),
        )
        .otherwise(_TYPE_WIDENING_ORDER.index("double"))
    )
    types_per_file = (
        split_csv(csv_files)
        .filter(~F.col("is_blank") & (F.size("fields") == len(ORDER_COLUMNS)))
        .select("file_id", F.posexplode("fields").alias("column_no", "field"))
        .groupBy("file_id", "column_no")
        .agg(
            F.max(type_index).alias("type_no"),
            F.count_if(F.col("field") != "").alias("value_count"),
        )
    )
    return (
        types_per_file.groupBy("column_no", "type_no")
        .agg(
            F.count("*").alias("file_count"), F.sum("value_count").alias("value_count")
        )
        .select(
            F.get(array_literal(ORDER_COLUMNS, "string"), "column_no").alias(
                "column_name"
            ),
            F.get(array_literal(_TYPE_WIDENING_ORDER, "string"), "type_no").alias(
                "inferred_type"
            ),
            F.get(array_literal(ORDER_TYPES.values(), "string"), "column_no").alias(
                "declared_type"
            ),
            "file_count",
            "value_count",
        )
    )


def infer_json_field_types(json_lines: DataFrame) -> DataFrame:
    """Count lines and files per top-level JSON key and value type."""
    return (
        extract_top_level_fields(json_lines)
        .groupBy("field_name", "json_type")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("file_id").alias("file_count"),
        )
        .withColumn(
            "in_schema",
            F.array_contains(
                array_literal(ORDER_COLUMNS, "string"), F.col("field_name")
            ),
        )
    )


def summarize_avro_schemas(avro_files: DataFrame) -> DataFrame:
    """Group Avro files by the field list and codec in their headers, and report missing and extra fields.

    Files without a readable header are grouped into one row with the codec ``unreadable``.
    """
    order_columns = array_literal(ORDER_COLUMNS, "string")
    required_columns = array_literal(REQUIRED_COLUMNS, "string")
    extra_fields = F.filter(
        "fields", lambda name: ~F.array_contains(order_columns, name)
    )
    return (
        read_container_headers(avro_files)
        .fillna("unreadable", "codec")
        .groupBy(F.concat_ws(",", "fields").alias("field_names"), "codec")
        .agg(
            F.count("*").alias("file_count"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("fields").alias("fields"),
        )
        .withColumns(
            {
                "missing_fields": F.array_join(
                    F.array_except(order_columns, "fields"), ","
                ),
                "extra_fields": F.array_join(extra_fields, ","),
                "has_required": F.size(
                    F.array_except(required_columns, "fields")
                ).eqNullSafe(0),
            }
        )
        .drop("fields")
    )
