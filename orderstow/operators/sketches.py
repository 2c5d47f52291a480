"""Single-pass approximate profiling. Only fixed-size sketches are shuffled, regardless of table size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstow.functions.columns import array_literal, apply_sql_to_columns
from orderstow.functions.values import known

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

# A frequent-items sketch with M counters has a count error of at most 3.5 / M of the total row count.
_FREQUENT_ITEMS_ERROR = 3.5


def estimate_column_cardinality(df: DataFrame) -> DataFrame:
    """Return the exact non-null count and the approximate distinct count of each column."""
    # Hash the values first, because the sketch does not support doubles and ignores empty strings.
    estimate_sql = f"hll_sketch_estimate(hll_sketch_agg(nvl2({{0}}, xxhash64({{0}}), NULL), {_REGISTER_BITS}))"
    stats = df.agg(
        array_literal(df.columns, "string").alias("column_name"),
        apply_sql_to_columns("count({0})", df.columns).alias("non_null_count"),
        apply_sql_to_columns(estimate_sql, df.columns).alias("approx_distinct"),
    )
    per_column = stats.select(F.inline(F.arrays_zip(*stats.columns)))
    return per_column.withColumn(
        "approx_distinct", F.least("approx_distinct", "non_null_count")
    )


def estimate_price_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Return approximate ``total_price`` percentiles per category. Values are actual prices, never interpolated."""
    prices = F.percentile_approx(
        "total_price",
        [percentile / 100 for percentile in percentiles],
        _QUANTILE_ACCURACY,
    )
    return (
        orders.filter(F.isnotnull(known("total_price")))
        .groupBy("product_category")
        .agg(F.count("*").alias("value_count"), prices.alias("prices"))
        .select("*", F.posexplode("prices").alias("position", "approx_total_price"))
        .withColumn("pct", F.get(array_literal(percentiles, "int"), "position"))
        .select("product_category", "pct", "value_count", "approx_total_price")
    )


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], min_fraction: float = 0.01
) -> DataFrame:
    """Return every value that occurs in at least ``min_fraction`` of the rows, and none below half that frequency.

    The frequency error is under a tenth of ``min_fraction``, so the threshold is set to ``0.75 * min_fraction``.
    """
    top_k = math.ceil(2 / min_fraction)
    num_counters = math.ceil(10 * _FREQUENT_ITEMS_ERROR / min_fraction)
    stats = df.agg(
        F.count("*").alias("row_count"),
        array_literal(columns, "string").alias("column_name"),
        apply_sql_to_columns(
            f"approx_top_k(string({{0}}), {top_k}, {num_counters})", columns
        ).alias("top"),
    )
    return (
        stats.select("row_count", F.inline(F.arrays_zip("column_name", "top")))
        .select(
            "row_count",
            "column_name",
            F.inline("top").alias("column_value", "approx_orders"),
        )
        .filter(F.col("approx_orders") >= 0.75 * min_fraction * F.col("row_count"))
        .drop("row_count")
    )
