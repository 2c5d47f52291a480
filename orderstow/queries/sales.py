"""Sales aggregations over the stored orders and the order feed."""

from pyspark.sql import DataFrame, SparkSession

from orderstow.operators import rollups
from orderstow.operators.scans import filter_equal
from orderstow.queries.sql_parts import CATEGORY_TOTALS_SQL, SALES_SQL
from orderstow.sources.tables import read_table


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, units and order count per product category, sorted by category."""
    orders = read_table(spark, data_dir, "shop_orders")
    return rollups.category_totals(orders, ids_are_filled=True).orderBy(
        "product_category"
    )


CATEGORY_ROLLUP_SQL = (
    f"SELECT {CATEGORY_TOTALS_SQL} FROM shop_orders GROUP BY product_category"
)


def category_rollup_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category totals for the unvalidated feed, where categories, amounts and IDs may be missing."""
    return rollups.category_totals(read_table(spark, data_dir, "order_feed"))


CATEGORY_ROLLUP_NULLS_SQL = f"""
SELECT {CATEGORY_TOTALS_SQL} FROM order_feed WHERE product_category IS NOT NULL GROUP BY product_category
"""


def electronics_city_rollup(
    spark: SparkSession, data_dir: str, category: str = "Electronics"
) -> DataFrame:
    """Filter to one category and aggregate its monthly sales by country and city in a single scan."""
    orders = read_table(spark, data_dir, "shop_orders")
    return rollups.monthly_city_sales(
        filter_equal(orders, "product_category", category)
    )


ELECTRONICS_CITY_ROLLUP_SQL = f"""
SELECT country, city, left(order_date, 7) AS order_month, {SALES_SQL}
FROM shop_orders WHERE product_category = 'Electronics' GROUP BY country, city, order_month
"""


def customer_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and the top category for each customer, including the high-volume guest account."""
    return rollups.customer_totals(read_table(spark, data_dir, "shop_orders"))


CUSTOMER_ROLLUP_SQL = f"""
WITH favourites AS (
    SELECT customer_id, product_category AS top_category FROM shop_orders GROUP BY customer_id, product_category
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, product_category) = 1
), totals AS (
    SELECT customer_id, {SALES_SQL}, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
        avg(customer_rating) AS mean_rating
    FROM shop_orders GROUP BY customer_id
)
SELECT * FROM totals JOIN favourites USING (customer_id)
"""


def top_products_per_category(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top products per category by units sold, with their share of the category's units."""
    return rollups.best_selling_products(
        read_table(spark, data_dir, "shop_orders"), places
    )


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
SELECT product_category,
    CAST(row_number() OVER (PARTITION BY product_category ORDER BY quantity DESC, product_id) AS INT) AS place,
    product_id, order_count, quantity, total_price,
    quantity / nullif(sum(quantity) OVER (PARTITION BY product_category), 0) AS quantity_share
FROM (SELECT product_category, product_id, {SALES_SQL} FROM shop_orders GROUP BY product_category, product_id)
QUALIFY place <= 10
"""
