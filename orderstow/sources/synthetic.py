"""Generate any number of synthetic orders, deterministically across clusters and without a shuffle."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstow.functions.draws import SeededSampler
from orderstow.functions.values import format_offset_timestamp
from orderstow.schema import (
    DATE_COLUMNS,
    DATE_RANGE,
    ID_FORMATS,
    ORDER_COLUMNS,
    ORDER_TYPES,
    VALUE_RANGES,
)
from orderstow.session import core_count
from orderstow.sources.vocabulary import PARENT_COLUMNS, STANDARD_VOCABULARY, Vocabulary

DEFAULT_SEED = 42

# Customer and product cardinalities, and the null fraction of each optional column.
NUM_CUSTOMERS = 1_000_000
NUM_PRODUCTS = 50_000
NULL_FRACTIONS = {
    "shipping_date": 0.2,
    "delivery_date": 0.3,
    "customer_rating": 0.3,
    "customer_review": 0.7,
}

# Cap each task at about 110 MB of Parquet output, and avoid launching tasks for very few rows.
_MAX_ROWS_PER_TASK = 1_000_000
_MIN_ROWS_PER_TASK = 10_000


def generate_orders(
    spark: SparkSession,
    row_count: int,
    seed: int = DEFAULT_SEED,
    vocabulary: Vocabulary = STANDARD_VOCABULARY,
    partitions: int | None = None,
) -> DataFrame:
    """Generate ``row_count`` orders numbered from 0, sampling each value uniformly from its list or range.

    Product names match their category, cities match their country, and the total is quantity times unit price. All
    other columns are independent, including the three dates. Increasing ``row_count`` leaves earlier orders unchanged.
    """
    return as_orders(
        generate_row_ids(spark, row_count, partitions).withColumns(
            generate_order_columns(seed, vocabulary)
        )
    )


def generate_order_columns(seed: int, vocabulary: Vocabulary) -> dict[str, Column]:
    """Return expressions for all order columns except ``total_price``, derived from the row number ``id``."""
    sampler = SeededSampler(seed)
    columns = {
        **generate_identity_columns(sampler),
        **_generate_categorical_columns(sampler, vocabulary),
        **_generate_range_columns(sampler),
    }
    return columns | {
        name: sampler.sometimes_null(name, fraction, columns[name])
        for name, fraction in NULL_FRACTIONS.items()
    }


def generate_row_ids(
    spark: SparkSession, row_count: int, partitions: int | None = None
) -> DataFrame:
    """Generate an ``id`` column from 0 to ``row_count`` - 1, partitioned to produce reasonably sized files."""
    if isinstance(row_count, bool) or not isinstance(row_count, int) or row_count < 0:
        raise ValueError(
            f"the number of orders must be a whole number from 0, not {row_count!r}"
        )
    if partitions is None:
        cores = core_count(spark)
        # Use full waves of tasks so that cores do not sit idle during a partial final wave.
        waves = math.ceil(row_count / (cores * _MAX_ROWS_PER_TASK))
        partitions = max(1, min(waves * cores, row_count // _MIN_ROWS_PER_TASK))
    return spark.range(0, row_count, numPartitions=partitions)


def generate_identity_columns(sampler: SeededSampler) -> dict[str, Column]:
    """Return expressions for the ID and personal data columns. The values do not resemble real PII."""
    return {
        "order_id": _format_id("order_id", F.col(sampler.row_key)),
        "customer_id": _format_id(
            "customer_id",
            sampler.integer("customer_id", 1, NUM_CUSTOMERS),
            NUM_CUSTOMERS,
        ),
        "product_id": _format_id(
            "product_id", sampler.integer("product_id", 1, NUM_PRODUCTS), NUM_PRODUCTS
        ),
        "customer_name": F.concat_ws(
            " ", sampler.text("first_name", 8), sampler.text("last_name", 10)
        ),
        "customer_email": F.concat(
            F.lower(sampler.text("mailbox", 10)), F.lit("@email.example")
        ),
        "postal_code": sampler.text("postal_code", 6),
        "customer_review": sampler.text("customer_review", 50),
    }


def as_orders(df: DataFrame) -> DataFrame:
    """Compute ``total_price`` and select the order columns."""
    total_price = F.rint(F.col("quantity") * F.col("unit_price") * 100) / 100
    return df.withColumn("total_price", total_price).select(*ORDER_COLUMNS)


def _format_id(name: str, number: Column, max_value: float = math.inf) -> Column:
    """Format a prefixed, zero-padded ID. ``lpad`` alone would truncate longer numbers and create duplicate IDs."""
    prefix, digits = ID_FORMATS[name]
    number_str = number.cast("string")
    padded = F.lpad(number_str, digits, "0")
    if max_value >= 10**digits:
        padded = F.when(number < 10**digits, padded).otherwise(number_str)
    return F.concat(F.lit(prefix), padded)


def _generate_categorical_columns(
    sampler: SeededSampler, vocabulary: Vocabulary
) -> dict[str, Column]:
    choices = dict(vocabulary.values)
    columns = {}
    for child, parent in PARENT_COLUMNS.items():
        children_by_parent = vocabulary.children[child]
        choices[parent] = [
            value for value in choices[parent] if children_by_parent.get(value)
        ]
        # Sample with the parent column's name so that the child list matches the parent value sampled below.
        child_choices = sampler.choice(
            parent,
            [children_by_parent[value] for value in choices[parent]],
            "array<string>",
        )
        columns[child] = sampler.element(child, child_choices)
    for name, allowed_values in choices.items():
        if not allowed_values:
            raise ValueError(f"the value lists offer no {name} to draw")
        columns[name] = sampler.choice(name, allowed_values)
    return columns


def _generate_range_columns(sampler: SeededSampler) -> dict[str, Column]:
    columns = {
        name: (
            sampler.integer(name, *bounds)
            if ORDER_TYPES[name] == "int"
            else sampler.amount(name, *bounds)
        )
        for name, bounds in VALUE_RANGES.items()
    }
    start, end = DATE_RANGE
    range_seconds = int(
        (datetime.fromisoformat(end) - datetime.fromisoformat(start)).total_seconds()
    )
    for name in DATE_COLUMNS:
        columns[name] = format_offset_timestamp(
            F.lit(start).cast("timestamp_ntz"), sampler.below(name, range_seconds + 1)
        )
    return columns
