"""The order schema, shared by every reader, writer and check."""

from collections.abc import Iterable

# Column names and data types, in storage order. These three type names are the same in Spark and Avro.
ORDER_TYPES = {
    "order_id": "string",
    "customer_id": "string",
    "customer_name": "string",
    "customer_email": "string",
    "order_date": "string",
    "product_id": "string",
    "product_name": "string",
    "product_category": "string",
    "quantity": "int",
    "unit_price": "double",
    "total_price": "double",
    "discount_percent": "double",
    "tax_percent": "double",
    "shipping_cost": "double",
    "country": "string",
    "city": "string",
    "postal_code": "string",
    "payment_method": "string",
    "order_status": "string",
    "shipping_date": "string",
    "delivery_date": "string",
    "customer_rating": "int",
    "customer_review": "string",
}
ORDER_COLUMNS = tuple(ORDER_TYPES)
OPTIONAL_COLUMNS = (
    "shipping_date",
    "delivery_date",
    "customer_rating",
    "customer_review",
)
REQUIRED_COLUMNS = tuple(name for name in ORDER_COLUMNS if name not in OPTIONAL_COLUMNS)
NUMERIC_COLUMNS = tuple(
    name for name, dtype in ORDER_TYPES.items() if dtype != "string"
)
TEXT_COLUMNS = tuple(name for name in ORDER_COLUMNS if name not in NUMERIC_COLUMNS)
ORDER_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in ORDER_TYPES.items())

# Constraints on a valid order, shared by the synthetic data generator and the data quality rules.
ID_FORMATS = {
    "order_id": ("ORD-", 10),
    "customer_id": ("CUST-", 8),
    "product_id": ("PROD-", 6),
}
VALUE_RANGES = {
    "quantity": (1, 10),
    "unit_price": (5, 500),
    "discount_percent": (0, 30),
    "tax_percent": (0, 20),
    "shipping_cost": (0, 50),
    "customer_rating": (1, 5),
}
DATE_COLUMNS = ("order_date", "shipping_date", "delivery_date")
DATE_RANGE = ("2020-01-01T00:00:00", "2025-01-01T00:00:00")

# Metrics recorded for each format in a benchmark run. Lower is better for all five.
READ_METRICS = ("read_full_time_sec", "read_sample_time_sec", "aggregation_time_sec")
TIME_METRICS = ("write_time_sec", *READ_METRICS)
METRICS = ("storage_mb", *TIME_METRICS)

# Row count for each benchmark preset. The full preset is 10 GiB at a nominal 1 KiB per order.
PRESET_ROWS = {"quick": 1_000_000, "medium": 5_000_000, "full": 10_485_760}

BYTES_PER_MB = 1024 * 1024


def avro_order_schema(columns: Iterable[str] = ORDER_COLUMNS) -> dict:
    """Build the Avro ``Order`` schema, with primitive types for required columns and nullable unions for the rest."""
    fields = [
        (
            {"name": name, "type": ["null", ORDER_TYPES[name]], "default": None}
            if name in OPTIONAL_COLUMNS
            else {"name": name, "type": ORDER_TYPES[name]}
        )
        for name in columns
    ]
    return {"type": "record", "name": "Order", "fields": fields}
