"""Synthetic datasets at the scale of the stored orders, sampled from the configured value lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstow.operators.list_checks import validate_value_lists
from orderstow.operators.rules import count_rule_failures
from orderstow.plans.comparison import FILTERED_CATEGORY
from orderstow.plans.export import export_orders
from orderstow.plans.lookalike import generate_from_profile, learn_profile
from orderstow.plans.sizing import generate_to_size
from orderstow.schema import BYTES_PER_MB
from orderstow.sources.files import new_work_dir
from orderstow.sources.synthetic import generate_orders
from orderstow.sources.tables import read_table
from orderstow.sources.vocabulary import CATEGORICAL_COLUMNS, Vocabulary

# Approximate size of an order in a row-oriented format. Below the minimum target size, file header overhead dominates.
_TYPICAL_BYTES_PER_ORDER = 256
_LEAST_TARGET_BYTES = 4 * BYTES_PER_MB


def load_scale_and_vocabulary(
    spark: SparkSession, data_dir: str
) -> tuple[int, Vocabulary]:
    """Return the number of stored orders and the configured value lists."""
    row_count = read_table(spark, data_dir, "shop_orders").count()
    return row_count, Vocabulary.from_table(read_table(spark, data_dir, "value_lists"))


def synthetic_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate reproducible synthetic orders with the same row count as the stored dataset."""
    row_count, vocabulary = load_scale_and_vocabulary(spark, data_dir)
    return generate_orders(spark, row_count, vocabulary=vocabulary)


def synthetic_orders_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate new value lists before running a long benchmark on synthetic orders.

    Rows with ``subject`` value_lists count validation failures in the lists themselves. Rows with ``subject``
    shop_orders count stored orders with an unlisted categorical value, which the generator could never produce.
    """
    value_lists = read_table(spark, data_dir, "value_lists")
    rule_failures = count_rule_failures(
        read_table(spark, data_dir, "shop_orders"), Vocabulary.from_table(value_lists)
    )
    unlisted = rule_failures.filter(
        F.col("rule_name").isin(*CATEGORICAL_COLUMNS)
    ).select(F.lit("shop_orders"), "*")
    list_failures = validate_value_lists(
        value_lists, needed_categories=[FILTERED_CATEGORY]
    )
    return list_failures.select(F.lit("value_lists").alias("subject"), "*").union(
        unlisted
    )


def synthetic_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one synthetic dataset and export it in all four formats, without benchmarking."""
    export_results = export_orders(
        synthetic_orders(spark, data_dir), new_work_dir(spark, "synthetic-export")
    )
    return export_results.drop(
        "requested_name", "status", "path", "dropped_columns", "error_message"
    )


def target_size_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a dataset per format whose size on disk approximates the stored orders in a row-oriented format."""
    row_count, vocabulary = load_scale_and_vocabulary(spark, data_dir)
    target_bytes = max(_TYPICAL_BYTES_PER_ORDER * row_count, _LEAST_TARGET_BYTES)
    return generate_to_size(
        spark, new_work_dir(spark, "target-size"), target_bytes, vocabulary=vocabulary
    )


def lookalike_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate orders that match the stored orders' value distributions without copying their personal data."""
    orders = read_table(spark, data_dir, "shop_orders")
    profile_path = new_work_dir(spark, "order-profile")
    learn_profile(orders, profile_path)
    return generate_from_profile(spark, profile_path, orders.count())
