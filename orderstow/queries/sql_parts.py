"""Shared DuckDB SQL fragments used to validate query results."""

from orderstow.schema import ORDER_TYPES, REQUIRED_COLUMNS


def known_sql(number: str) -> str:
    """Build a SQL expression that converts NaN to null.

    Avoids ``isnan`` because DuckDB can optimize that check away based on Parquet statistics, which exclude NaN.
    """
    return f"if(CAST({number} AS VARCHAR) LIKE '%nan', NULL, {number})"


QUANTITY_SUM_SQL = "CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity"
PRICE_SUM_SQL = f"coalesce(sum({known_sql('total_price')}), 0) AS total_price"
SALES_SQL = f"count(*) AS order_count, {QUANTITY_SUM_SQL}, {PRICE_SUM_SQL}"
CATEGORY_TOTALS_SQL = f"product_category, {PRICE_SUM_SQL}, {QUANTITY_SUM_SQL}, count(order_id) AS order_id"

_FEED_DOUBLES = [
    *(name for name, dtype in ORDER_TYPES.items() if dtype == "double"),
    "customer_rating",
]
FEED_WITHOUT_NAN_SQL = f"""
SELECT * REPLACE ({", ".join(f"{known_sql(name)} AS {name}" for name in _FEED_DOUBLES)}) FROM order_feed
"""
REQUIRED_ARE_FILLED_SQL = " AND ".join(
    f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS
)
