"""Exact data profiling: size, completeness, checksums and column cardinality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstow.functions.columns import (
    explode_rows,
    array_literal,
    apply_sql_to_columns,
    quoted,
)
from orderstow.functions.values import (
    FLOATING_TYPES,
    is_missing_sql,
    row_size_bytes,
    sum_or_zero,
    get_type_width,
)
from orderstow.schema import BYTES_PER_MB

# Types that can be cast to double without loss of precision.
_DOUBLE_SAFE_TYPES = (*FLOATING_TYPES, "tinyint", "smallint", "int")


def compute_table_size(df: DataFrame) -> DataFrame:
    """Return one row with the row count, column count and logical data size, independent of storage format."""
    totals = df.agg(
        F.count("*").alias("row_count"),
        sum_or_zero(row_size_bytes(df.dtypes)).alias("data_bytes"),
    )
    return totals.select(
        "row_count",
        F.lit(len(df.columns)).alias("column_count"),
        "data_bytes",
        (F.col("data_bytes") / BYTES_PER_MB).alias("data_mb"),
        F.try_divide("data_bytes", "row_count").alias("bytes_per_row"),
    )


def profile_completeness(df: DataFrame) -> DataFrame:
    """Return each column's data type and non-null and null counts in a single scan. NaN counts as null."""
    null_counts = F.array(
        [
            F.expr(f"count_if({is_missing_sql(name, dtype)})")
            for name, dtype in df.dtypes
        ]
    )
    name_and_type = F.get(array_literal(df.dtypes, "array<string>"), "column_no")
    return (
        df.agg(F.count("*").alias("row_count"), null_counts.alias("missing"))
        .select("row_count", F.posexplode("missing").alias("column_no", "null_count"))
        .select(
            name_and_type[0].alias("column_name"),
            "column_no",
            name_and_type[1].alias("data_type"),
            (F.col("row_count") - F.col("null_count")).alias("non_null_count"),
            "null_count",
        )
    )


def compute_column_checksums(df: DataFrame, key_col: str) -> DataFrame:
    """Compute each column's non-null count and a checksum that is independent of row order and partitioning.

    Each value is hashed with its row's ``key_col``, so swapping values between rows also changes the checksum.
    """
    checksums = df.agg(
        array_literal(df.columns, "string").alias("column_name"),
        apply_sql_to_columns("count({0})", df.columns).alias("value_count"),
        apply_sql_to_columns(
            f"bit_xor(xxhash64({quoted(key_col)}, {{0}}))", df.columns
        ).alias("checksum"),
    )
    return checksums.select(F.inline(F.arrays_zip(*checksums.columns)))


def profile_column_storage(df: DataFrame) -> DataFrame:
    """Compute each column's size in bytes, both for all values and for distinct values only.

    The difference is the potential saving from dictionary encoding. All columns are profiled in a single scan,
    and duplicate values are aggregated before the shuffle.
    """
    type_widths = array_literal(
        (get_type_width(dtype) for _, dtype in df.dtypes), "bigint"
    )
    value_bytes = F.coalesce(F.get(type_widths, "column_no"), F.octet_length("text"))
    aggregations = {
        "distinct_values": F.count("*"),
        "plain_bytes": F.sum(value_bytes * F.col("repeats")),
        "distinct_bytes": F.sum(value_bytes),
        "max_value_bytes": F.max(value_bytes),
    }
    stats_struct = F.struct([expr.alias(name) for name, expr in aggregations.items()])
    per_column = (
        _count_column_values(df).groupBy("column_no").agg(stats_struct.alias("figures"))
    )
    # Aggregate the stats into one row to compute byte shares and report zeros for columns with no values.
    table_stats = per_column.agg(
        F.map_from_entries(F.collect_list(F.struct("column_no", "figures"))).alias(
            "figures"
        ),
        F.sum("figures.plain_bytes").alias("all_bytes"),
    )
    column_stats = F.try_element_at("figures", "column_no")
    return (
        table_stats.select(
            "*",
            F.posexplode(array_literal(df.columns, "string")).alias(
                "column_no", "column_name"
            ),
        )
        .withColumns(
            {name: F.coalesce(column_stats[name], F.lit(0)) for name in aggregations}
        )
        .select(
            "column_name",
            *aggregations,
            F.try_divide("plain_bytes", "all_bytes").alias("byte_share"),
        )
    )


def _count_column_values(df: DataFrame) -> DataFrame:
    """Count occurrences (``repeats``) of each non-null value per ``column_no``, stored as ``number`` or ``text``."""
    column_values = [
        (
            {
                "column_no": column_no,
                "number": F.col(quoted(name)).cast("double"),
                "text": None,
            }
            if dtype in _DOUBLE_SAFE_TYPES
            else {
                "column_no": column_no,
                "number": None,
                "text": F.col(quoted(name)).cast("string"),
            }
        )
        for column_no, (name, dtype) in enumerate(df.dtypes)
    ]
    return (
        df.select(explode_rows(column_values))
        .filter(F.isnotnull("number") | F.isnotnull("text"))
        .groupBy("column_no", "number", "text")
        .agg(F.count("*").alias("repeats"))
    )


def compute_value_distribution(
    orders: DataFrame, value_lists: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count orders per value in each of ``columns``, including values from ``value_lists`` that never occur."""
    observed = orders.unpivot(
        [], list(columns), "column_name", "column_value"
    ).withColumn("is_listed", F.lit(False))
    allowed = value_lists.filter(F.col("list_name").isin(*columns)).select(
        F.col("list_name").alias("column_name"),
        F.col("list_value").alias("column_value"),
        F.lit(True).alias("is_listed"),
    )
    return (
        observed.unionByName(allowed)
        .groupBy("column_name", "column_value")
        .agg(
            F.bool_or("is_listed").alias("is_listed"),
            F.count_if(~F.col("is_listed")).alias("order_count"),
        )
        .withColumn(
            "order_share",
            F.try_divide("order_count", orders.agg(F.count("*")).scalar()),
        )
    )
