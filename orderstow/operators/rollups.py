"""Sales aggregations by category, customer, product and location.

Every total is a sum, count, minimum or maximum, so Spark applies partial aggregation before the shuffle and a
skewed key, even one with a third of the rows, costs no more than any other.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstow.functions.columns import ColumnOrName
from orderstow.functions.values import known, sum_or_zero


def order_count() -> Column:
    return F.count("*").alias("order_count")


def quantity_sum() -> Column:
    return sum_or_zero("quantity").alias("quantity")


def price_sum() -> Column:
    return sum_or_zero(known("total_price")).alias("total_price")


def aggregate_sales(orders: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Aggregate order count, units and revenue by ``keys``."""
    return orders.groupBy(*keys).agg(order_count(), quantity_sum(), price_sum())


def category_totals(orders: DataFrame, ids_are_filled: bool = False) -> DataFrame:
    """Aggregate revenue, units and the order ID count (aliased as ``order_id``) per product category.

    Rows with a null category are excluded. Missing amounts are ignored, and empty sums are 0. Set ``ids_are_filled``
    if IDs are never null to count rows instead and avoid reading ``order_id``, the largest of the four columns.
    """
    return (
        orders.filter(F.isnotnull("product_category"))
        .groupBy("product_category")
        .agg(
            price_sum(),
            quantity_sum(),
            F.count("*" if ids_are_filled else "order_id").alias("order_id"),
        )
    )


def monthly_city_sales(orders: DataFrame) -> DataFrame:
    """Aggregate sales by country, city and month (the first seven characters of the order date)."""
    return aggregate_sales(
        orders, "country", "city", F.substring("order_date", 1, 7).alias("order_month")
    )


def customer_totals(orders: DataFrame) -> DataFrame:
    """Return each customer's sales totals, first and last order dates, mean rating and most ordered category."""
    per_category = orders.groupBy("customer_id", "product_category").agg(
        order_count(),
        quantity_sum(),
        price_sum(),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.sum("customer_rating").alias("rating_sum"),
        F.count("customer_rating").alias("rating_count"),
    )
    return per_category.groupBy("customer_id").agg(
        F.sum("order_count").alias("order_count"),
        F.sum("quantity").alias("quantity"),
        F.sum("total_price").alias("total_price"),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
        F.try_divide(F.sum("rating_sum"), F.sum("rating_count")).alias("mean_rating"),
        F.min_by(
            "product_category", F.struct(F.negative("order_count"), "product_category")
        ).alias("top_category"),
    )


def best_selling_products(orders: DataFrame, places: int = 10) -> DataFrame:
    """Return the top ``places`` products by units sold in each category, with their share of the category's units.

    Spark limits each task to its top ``places`` products per category before the window shuffle. Category totals
    are aggregated separately, because a sum over the window would prevent that optimization.
    """
    rank_window = Window.partitionBy("product_category").orderBy(
        F.desc("quantity"), "product_id"
    )
    top_products = (
        aggregate_sales(orders, "product_category", "product_id")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
    )
    category_units = orders.groupBy("product_category").agg(
        F.sum("quantity").alias("category_units")
    )
    return top_products.join(category_units, "product_category").select(
        "product_category",
        "place",
        "product_id",
        "order_count",
        "quantity",
        "total_price",
        F.try_divide("quantity", "category_units").alias("quantity_share"),
    )
