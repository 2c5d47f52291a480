"""Column projection and row filtering. Both are pushed down to the file scan for every format."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstow.functions.columns import quoted
from orderstow.functions.predicates import Filter, scan_condition
from orderstow.functions.values import FLOATING_TYPES, known


def project(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in the given order. Names must match exactly."""
    unknown_columns = sorted(set(columns) - set(df.columns))
    if unknown_columns:
        raise ValueError(f"unknown columns: {', '.join(unknown_columns)}")
    return df.select(*map(quoted, columns))


def filter_rows(df: DataFrame, filters: Filter) -> DataFrame:
    """Apply ``filters``, given in disjunctive normal form (an OR of ANDs); see ``predicates.filter_condition``."""
    return df.filter(scan_condition(filters, dict(df.dtypes)))


def filter_equal(df: DataFrame, column: str, value: Any) -> DataFrame:
    """Return the rows where ``column`` equals ``value``. Nulls never match."""
    return filter_rows(df, [(column, "=", value)])


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    return df.withColumns(
        {
            name: known(quoted(name))
            for name, dtype in df.dtypes
            if dtype in FLOATING_TYPES
        }
    )


def preview(orders: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the ``num_rows`` orders with the smallest IDs.

    An ID-only scan finds the upper bound first, which lets Parquet skip nearly all data in the other columns.
    """
    max_id = (
        orders.select("order_id")
        .dropna()
        .orderBy("order_id")
        .limit(num_rows)
        .agg(F.max("order_id"))
        .scalar()
    )
    return (
        orders.filter(F.col("order_id") <= max_id).orderBy("order_id").limit(num_rows)
    )
