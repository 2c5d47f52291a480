"""Data profiling and quality checks for the stored orders and the order feed."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstow.operators import profiles, sketches
from orderstow.operators.rules import count_rule_failures
from orderstow.queries.sql_parts import (
    FEED_WITHOUT_NAN_SQL,
    REQUIRED_ARE_FILLED_SQL,
    known_sql,
)
from orderstow.schema import ORDER_COLUMNS, ORDER_TYPES
from orderstow.sources.tables import read_table
from orderstow.sources.vocabulary import CATEGORICAL_COLUMNS, Vocabulary

# The most likely bucketing or partition keys.
KEY_COLUMNS = ("customer_id", "product_id", "city", "postal_code")

_VALUE_BYTES_SQL = {
    name: f"if({name} IS NULL, 0, {dict(string=f'strlen({name})', int=4, double=8)[dtype]})"
    for name, dtype in ORDER_TYPES.items()
}


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order dataset's row count, column count and size in bytes, independent of file format."""
    return profiles.compute_table_size(read_table(spark, data_dir, "shop_orders"))


TABLE_PROFILE_SQL = f"""
SELECT count(*) AS row_count, 23 AS column_count,
    CAST(coalesce(sum({" + ".join(_VALUE_BYTES_SQL.values())}), 0) AS BIGINT) AS data_bytes,
    data_bytes / 1048576 AS data_mb, data_bytes / nullif(row_count, 0) AS bytes_per_row
FROM shop_orders
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type and completeness of each order column in the stored dataset and the feed."""

    def profile_columns(table: str) -> DataFrame:
        orders = read_table(spark, data_dir, table).select(*ORDER_COLUMNS)
        return profiles.profile_completeness(orders).select(
            F.lit(table).alias("table_name"), "*"
        )

    return reduce(
        DataFrame.unionByName, map(profile_columns, ("shop_orders", "order_feed"))
    )


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, {index} AS column_no,
        CASE typeof(min({name})) WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE 'double' END AS data_type,
        count({name if dtype == "string" else known_sql(name)}) AS non_null_count,
        count(*) - non_null_count AS null_count
    FROM {table}"""
    for table in ("shop_orders", "order_feed")
    for index, (name, dtype) in enumerate(ORDER_TYPES.items())
)


def column_storage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's size and cardinality to explain storage differences between formats."""
    return profiles.profile_column_storage(read_table(spark, data_dir, "shop_orders"))


_COLUMN_BYTES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count({name}) AS distinct_values,
        CAST(coalesce(sum({size_sql} * repeats), 0) AS BIGINT) AS plain_bytes,
        CAST(coalesce(sum({size_sql}), 0) AS BIGINT) AS distinct_bytes,
        CAST(coalesce(max({size_sql}), 0) AS BIGINT) AS max_value_bytes
    FROM (SELECT {name}, count(*) AS repeats FROM shop_orders GROUP BY {name})"""
    for name, size_sql in _VALUE_BYTES_SQL.items()
)
COLUMN_STORAGE_PROFILE_SQL = f"""
SELECT *, plain_bytes / nullif(sum(plain_bytes) OVER (), 0) AS byte_share FROM ({_COLUMN_BYTES_SQL})
"""


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare categorical value frequencies with the value lists to show skew and unused or unlisted values."""
    orders, value_lists = (
        read_table(spark, data_dir, name) for name in ("shop_orders", "value_lists")
    )
    return profiles.compute_value_distribution(orders, value_lists, CATEGORICAL_COLUMNS)


VALUE_DISTRIBUTION_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, coalesce({name}, list_value) AS column_value,
        list_value IS NOT NULL AS is_listed, coalesce(holders, 0) AS order_count,
        coalesce(holders, 0) / nullif((SELECT count(*) FROM shop_orders), 0) AS order_share
    FROM (SELECT {name}, count(*) AS holders FROM shop_orders GROUP BY {name})
    FULL JOIN (SELECT DISTINCT list_value FROM value_lists WHERE list_name = '{name}') ON {name} = list_value"""
    for name in CATEGORICAL_COLUMNS
)


def order_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed messages that fail each data quality rule. Duplicate messages are counted once."""
    vocabulary = Vocabulary.from_table(read_table(spark, data_dir, "value_lists"))
    failures = count_rule_failures(
        read_table(spark, data_dir, "order_feed"), vocabulary, copies_share="message_id"
    )
    return failures.toDF("rule_name", "message_count", "failed_messages")


ORDER_RULE_CHECKS_SQL = f"""
WITH entries AS (
    SELECT coalesce(list([list_name, list_value]), []) AS listed,
        coalesce(list([list_name, parent_value, list_value]) FILTER (WHERE parent_value IS NOT NULL), []) AS paired
    FROM value_lists
), messages AS (
    SELECT *, (SELECT listed FROM entries) AS listed, (SELECT paired FROM entries) AS paired
    FROM (SELECT DISTINCT * FROM ({FEED_WITHOUT_NAN_SQL}))
), broken AS (
    SELECT NOT ({REQUIRED_ARE_FILLED_SQL}) AS required,
        NOT (regexp_full_match(order_id, 'ORD-[0-9]{{10}}') AND regexp_full_match(customer_id, 'CUST-[0-9]{{8}}')
            AND regexp_full_match(product_id, 'PROD-[0-9]{{6}}')) AS ids,
        len([d FOR d IN [order_date, shipping_date, delivery_date]
            IF d != coalesce(strftime(TRY_CAST(d AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S'), '-')
                OR d NOT BETWEEN '2020-01-01T00:00:00' AND '2025-01-01T00:00:00']) > 0 AS dates,
        quantity NOT BETWEEN 1 AND 10 AS quantity,
        unit_price NOT BETWEEN 5 AND 500 AS unit_price,
        discount_percent NOT BETWEEN 0 AND 30 AS discount_percent,
        tax_percent NOT BETWEEN 0 AND 20 AS tax_percent,
        shipping_cost NOT BETWEEN 0 AND 50 AS shipping_cost,
        customer_rating NOT IN (1, 2, 3, 4, 5) AS customer_rating,
        abs(total_price - quantity * unit_price) > 0.005 AS total_price,
        product_category IS NOT NULL AND ['product_category', product_category] NOT IN listed AS product_category,
        country IS NOT NULL AND ['country', country] NOT IN listed AS country,
        payment_method IS NOT NULL AND ['payment_method', payment_method] NOT IN listed AS payment_method,
        order_status IS NOT NULL AND ['order_status', order_status] NOT IN listed AS order_status,
        product_category || product_name IS NOT NULL
            AND ['product_name', product_category, product_name] NOT IN paired AS product_name,
        country || city IS NOT NULL AND ['city', country, city] NOT IN paired AS city
    FROM messages
), counts AS (
    SELECT count(*) AS message_count, count(nullif(COLUMNS(*), FALSE)) FROM broken
)
SELECT rule_name, message_count, failed_messages
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (message_count)) INTO NAME rule_name VALUE failed_messages)
"""


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality as a cheap guide to choosing encodings and partition keys."""
    return sketches.estimate_column_cardinality(
        read_table(spark, data_dir, "shop_orders")
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value quantiles per category to help choose filter bounds and detect outliers."""
    return sketches.estimate_price_quantiles(read_table(spark, data_dir, "shop_orders"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers, products and locations with at least 1% of orders, which would skew buckets or partitions."""
    return sketches.find_hot_keys(
        read_table(spark, data_dir, "shop_orders"), KEY_COLUMNS
    )
