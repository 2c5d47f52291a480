"""Full scans, column projections and filtered reads of the Parquet tables."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from orderstow.functions.predicates import Filter
from orderstow.functions.values import JSON_NUMBER
from orderstow.operators import scans
from orderstow.operators.saved_filters import filter_totals, folder_reads, read_filters
from orderstow.queries.sql_parts import FEED_WITHOUT_NAN_SQL, PRICE_SUM_SQL, known_sql
from orderstow.schema import ORDER_TYPES, TEXT_COLUMNS
from orderstow.sources.tables import read_table
from orderstow.sources.vocabulary import CATEGORICAL_COLUMNS

AGGREGATION_COLUMNS = ("product_category", "total_price", "quantity", "order_id")

# Orders to review: bulk electronics, low-value orders without a high rating, and expensive items sold near list price.
REVIEW_FILTER = (
    (
        ("product_category", "=", "Electronics"),
        ("quantity", ">=", 3),
        ("order_status", "!=", "Cancelled"),
    ),
    (
        ("product_category", "in", ("Books", "Toys")),
        ("total_price", "<", 20),
        ("customer_rating", "not in", (4, 5)),
    ),
    (("unit_price", ">", 300), ("discount_percent", "<=", 5)),
)
REVIEW_COLUMNS = (
    "message_id",
    "order_id",
    "product_category",
    "quantity",
    "unit_price",
    "total_price",
    "discount_percent",
    "order_status",
    "customer_rating",
)


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows and columns of the stored orders using the order schema."""
    return read_table(spark, data_dir, "shop_orders")


SCAN_PARQUET_SQL = "SELECT * FROM shop_orders"


def project_columns(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = AGGREGATION_COLUMNS
) -> DataFrame:
    """Select the given columns from the stored orders, pruning the rest from the scan."""
    return scans.project(read_table(spark, data_dir, "shop_orders"), columns)


PROJECT_COLUMNS_SQL = (
    "SELECT product_category, total_price, quantity, order_id FROM shop_orders"
)


def preview_orders(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first ``count`` orders, sorted by order ID."""
    return scans.preview(read_table(spark, data_dir, "shop_orders"), count)


PREVIEW_ORDERS_SQL = "SELECT * FROM shop_orders ORDER BY order_id LIMIT 5"


def filter_eq_parquet(
    spark: SparkSession,
    data_dir: str,
    column: str = "product_category",
    value: Any = "Electronics",
) -> DataFrame:
    """Return stored orders where ``column`` equals ``value``."""
    return scans.filter_equal(read_table(spark, data_dir, "shop_orders"), column, value)


FILTER_EQ_PARQUET_SQL = (
    "SELECT * FROM shop_orders WHERE product_category = 'Electronics'"
)


def filter_eq_nulls(
    spark: SparkSession,
    data_dir: str,
    column: str = "product_category",
    value: Any = "Electronics",
) -> DataFrame:
    """Return feed rows where the nullable ``column`` equals ``value``. Nulls never match."""
    return scans.replace_nan_with_null(
        scans.filter_equal(read_table(spark, data_dir, "order_feed"), column, value)
    )


FILTER_EQ_NULLS_SQL = f"{FEED_WITHOUT_NAN_SQL} WHERE product_category = 'Electronics'"


def filter_dnf(
    spark: SparkSession,
    data_dir: str,
    branches: Filter = REVIEW_FILTER,
    columns: Sequence[str] = REVIEW_COLUMNS,
) -> DataFrame:
    """Return feed rows matching a filter in disjunctive normal form (OR of ANDs), with NaN replaced by null."""
    filtered_df = scans.filter_rows(read_table(spark, data_dir, "order_feed"), branches)
    return scans.replace_nan_with_null(scans.project(filtered_df, columns))


FILTER_DNF_SQL = f"""
SELECT {", ".join(REVIEW_COLUMNS)} FROM ({FEED_WITHOUT_NAN_SQL})
WHERE (product_category = 'Electronics' AND quantity >= 3 AND order_status != 'Cancelled')
    OR (product_category IN ('Books', 'Toys') AND total_price < 20 AND coalesce(customer_rating, 0) NOT IN (4, 5))
    OR (unit_price > 300 AND discount_percent <= 5)
"""


def saved_filter_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute match count, selectivity and revenue per saved filter, flagging invalid ones without failing the rest."""
    filters = read_filters(read_table(spark, data_dir, "scan_filters"))
    return filter_totals(read_table(spark, data_dir, "shop_orders"), filters)


_ORDER_CELLS_SQL = " UNION ALL ".join(
    f"SELECT order_id, total_price, '{name}' AS field_name, "
    + (
        f"{name} AS text, NULL AS number"
        if dtype == "string"
        else f"NULL, {known_sql(name)}"
    )
    + " FROM shop_orders"
    for name, dtype in ORDER_TYPES.items()
)
_CONDITIONS_SQL = f"""
SELECT *, [TRY_CAST(o AS DOUBLE) FOR o IN operands] AS numbers,
    field_name IN {tuple(ORDER_TYPES)}
    AND (comparison IN ('in', 'not in') OR comparison IN ('=', '==', '!=', '<', '<=', '>', '>=') AND len(operands) = 1)
    AND len([o FOR o IN operands IF o IS NULL]) = 0
    AND (field_name IN {TEXT_COLUMNS}
        OR len([o FOR o IN operands IF NOT regexp_full_match(o, '{JSON_NUMBER}')]) = 0) AS is_valid
FROM scan_filters
"""
_COMPARED_SQL = """
    coalesce(list_contains(operands, text), list_contains(numbers, number), FALSE) AS is_listed,
    coalesce(text < operands[1], number < numbers[1], FALSE) AS is_less,
    coalesce(text > operands[1], number > numbers[1], FALSE) AS is_greater
"""
_HOLDS_SQL = """CASE comparison
    WHEN 'not in' THEN NOT is_listed WHEN '!=' THEN is_less OR is_greater
    WHEN '<' THEN is_less WHEN '<=' THEN is_less OR is_listed
    WHEN '>' THEN is_greater WHEN '>=' THEN is_greater OR is_listed ELSE is_listed END"""
SAVED_FILTER_ROLLUP_SQL = f"""
WITH conditions AS ({_CONDITIONS_SQL}), tested AS (
    SELECT *, {_COMPARED_SQL} FROM conditions JOIN ({_ORDER_CELLS_SQL}) USING (field_name)
), matched AS (
    SELECT DISTINCT filter_id, order_id, total_price FROM tested GROUP BY filter_id, branch_no, order_id, total_price
    HAVING bool_and({_HOLDS_SQL})
), totals AS (
    SELECT filter_id, is_valid, count(order_id) AS matches, {PRICE_SUM_SQL}
    FROM (SELECT filter_id, bool_and(is_valid) AS is_valid FROM conditions GROUP BY filter_id)
    LEFT JOIN matched USING (filter_id) GROUP BY filter_id, is_valid
)
SELECT filter_id, is_valid, if(is_valid, matches, NULL) AS matched_orders,
    if(is_valid, matches / nullif((SELECT count(*) FROM shop_orders), 0), NULL) AS selectivity,
    if(is_valid, total_price, NULL) AS total_price
FROM totals
"""


def folder_key_savings(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Simulate partition pruning for each saved filter to compare candidate partition keys without writing data."""
    filters = read_filters(read_table(spark, data_dir, "scan_filters"))
    return folder_reads(read_table(spark, data_dir, "shop_orders"), filters, keys)


_FOLDERS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS folder_key, {name} AS text, NULL AS number, count(*) AS held FROM shop_orders GROUP BY {name}"
    for name in CATEGORICAL_COLUMNS
)
FOLDER_KEY_SAVINGS_SQL = f"""
WITH conditions AS (
    SELECT * FROM ({_CONDITIONS_SQL}) QUALIFY bool_and(is_valid) OVER (PARTITION BY filter_id)
), branches AS (
    SELECT folder_key, text, held, filter_id, bool_and(field_name != folder_key OR {_HOLDS_SQL}) AS may_hold
    FROM (SELECT *, {_COMPARED_SQL} FROM (SELECT *, unnest((SELECT list(c) FROM conditions c), max_depth := 2)
        FROM ({_FOLDERS_SQL})))
    GROUP BY folder_key, text, held, filter_id, branch_no
), folders AS (
    SELECT folder_key, filter_id, held, if(bool_or(may_hold), held, 0) AS scanned
    FROM branches GROUP BY folder_key, text, held, filter_id
)
SELECT folder_key, filter_id, count(*) AS folder_count, count(nullif(scanned, 0)) AS folders_read,
    CAST(sum(scanned) AS BIGINT) AS orders_read, sum(scanned) / sum(held) AS read_share
FROM folders GROUP BY folder_key, filter_id
"""
