"""Incrementally update tables from new and changed orders using upserts, daily batches and streaming.

Each streaming query processes all available data in its source table, then returns the state of its output tables.
"""

from pyspark.sql import DataFrame, SparkSession

from orderstow.plans.daily_totals import apply_daily_batches
from orderstow.plans.upsert import merge_feed
from orderstow.queries.landed import INGEST_CSV_FILES_SQL, INGEST_JSON_LINES_SQL
from orderstow.queries.sql_parts import (
    FEED_WITHOUT_NAN_SQL,
    PRICE_SUM_SQL,
    QUANTITY_SUM_SQL,
    REQUIRED_ARE_FILLED_SQL,
    SALES_SQL,
)
from orderstow.schema import ORDER_COLUMNS
from orderstow.sources.files import new_work_dir
from orderstow.sources.landed_csv import decode_csv
from orderstow.sources.landed_json import decode_json
from orderstow.sources.tables import read_table, stream_table
from orderstow.streaming.avro_loader import AvroLoader
from orderstow.streaming.category_totals import LiveCategoryTotals
from orderstow.streaming.daily_changes import DailyChanges
from orderstow.streaming.fanout import FormatFanout
from orderstow.streaming.latest_orders import LatestOrders
from orderstow.streaming.text_loader import TextLoader

_ORDER_SQL = ", ".join(ORDER_COLUMNS)
_NEWEST_FIRST_SQL = "ORDER BY changed_at DESC NULLS LAST, message_id DESC"
_IS_LATEST_SQL = f"row_number() OVER (PARTITION BY order_id {_NEWEST_FIRST_SQL}) = 1"
_USABLE_MESSAGES_SQL = f"""
SELECT * REPLACE (TRY_CAST(trunc(customer_rating) AS INT) AS customer_rating) FROM ({FEED_WITHOUT_NAN_SQL})
WHERE {REQUIRED_ARE_FILLED_SQL}
"""


def orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the stored orders and mark each as kept, updated or inserted."""
    base_df, feed = (
        read_table(spark, data_dir, name) for name in ("shop_orders", "order_feed")
    )
    return merge_feed(base_df, feed, new_work_dir(spark, "merge")).select(
        *ORDER_COLUMNS, "origin"
    )


ORDERS_UPSERT_SQL = f"""
WITH winners AS (SELECT * FROM ({_USABLE_MESSAGES_SQL}) QUALIFY {_IS_LATEST_SQL})
SELECT {_ORDER_SQL}, if(order_id IN (SELECT order_id FROM shop_orders), 'updated', 'inserted') AS origin FROM winners
UNION ALL
SELECT {_ORDER_SQL}, 'kept' FROM shop_orders ANTI JOIN winners USING (order_id)
"""


def incremental_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day category totals for each day on which feed messages were received."""
    base_df, feed = (
        read_table(spark, data_dir, name) for name in ("shop_orders", "order_feed")
    )
    return apply_daily_batches(base_df, feed, new_work_dir(spark, "daily-totals"))


INCREMENTAL_CATEGORY_ROLLUP_SQL = f"""
WITH versions AS (
    SELECT order_id, product_category, quantity, total_price, changed_at, message_id, CAST(received_at AS DATE) AS day
    FROM ({_USABLE_MESSAGES_SQL})
    UNION ALL
    SELECT order_id, product_category, quantity, total_price, NULL, NULL, DATE '0001-01-01' FROM shop_orders
), orders_by_day AS (
    SELECT * FROM (SELECT DISTINCT CAST(received_at AS DATE) AS batch_day FROM order_feed)
    JOIN versions ON day <= batch_day
    QUALIFY row_number() OVER (PARTITION BY batch_day, order_id {_NEWEST_FIRST_SQL}) = 1
)
SELECT batch_day, product_category, count(*) AS order_count, {QUANTITY_SUM_SQL},
    sum(coalesce(TRY_CAST(CAST(total_price AS VARCHAR) AS DECIMAL(18, 2)), 0)) AS total_price
FROM orders_by_day GROUP BY batch_day, product_category
"""


def stream_latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each order in the feed, handling late and duplicate messages."""
    job = LatestOrders(spark, new_work_dir(spark, "latest-orders"))
    return job.run(stream_table(spark, data_dir, "order_feed"))


STREAM_LATEST_ORDERS_SQL = f"""
SELECT {_ORDER_SQL}, message_id, changed_at FROM ({_USABLE_MESSAGES_SQL}) QUALIFY {_IS_LATEST_SQL}
"""


def stream_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running revenue, units and order counts per category, using only the latest version of each order."""
    job = LiveCategoryTotals(spark, new_work_dir(spark, "live-totals"))
    return job.run(stream_table(spark, data_dir, "order_feed"))


STREAM_CATEGORY_ROLLUP_SQL = f"""
SELECT product_category, {SALES_SQL}
FROM (SELECT * FROM order_feed WHERE order_id IS NOT NULL QUALIFY {_IS_LATEST_SQL})
WHERE product_category IS NOT NULL GROUP BY product_category
"""


def stream_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order changes by event-time day and status, deduplicating redelivered messages."""
    job = DailyChanges(spark, new_work_dir(spark, "daily-changes"))
    return job.run(stream_table(spark, data_dir, "order_feed"))


STREAM_DAILY_ROLLUP_SQL = f"""
SELECT CAST(changed_at AS DATE) AS change_day, order_status, count(*) AS message_count,
    count(*) FILTER (WHERE received_at > changed_at + INTERVAL 24 HOUR) AS late_messages,
    {QUANTITY_SUM_SQL}, {PRICE_SUM_SQL}
FROM (SELECT DISTINCT * FROM order_feed) WHERE order_status IS NOT NULL GROUP BY change_day, order_status
"""


def stream_format_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write incoming orders exactly once to each of the four formats and aggregate each output by category."""
    job = FormatFanout(spark, new_work_dir(spark, "fanout"))
    return job.run(stream_table(spark, data_dir, "shop_orders"))


STREAM_FORMAT_FANOUT_SQL = f"""
SELECT unnest(['Parquet', 'Avro', 'CSV', 'JSON']) AS format_name, product_category, count(*) AS order_count,
    count(DISTINCT order_id) AS distinct_orders, {QUANTITY_SUM_SQL}, {PRICE_SUM_SQL}
FROM shop_orders WHERE product_category != '' GROUP BY product_category
"""


def stream_avro_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert Avro files to Parquet as they land, and return each file's load status and row count."""
    job = AvroLoader(spark, new_work_dir(spark, "avro-to-parquet"))
    return job.run(stream_table(spark, data_dir, "avro_files")).drop(
        "file_path", "reason"
    )


def stream_csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV files into Parquet as they land, quarantining records that fail schema validation."""
    job = TextLoader(spark, new_work_dir(spark, "csv-to-parquet"), decode_csv)
    return job.run(stream_table(spark, data_dir, "csv_files"))


STREAM_CSV_TO_PARQUET_SQL = INGEST_CSV_FILES_SQL


def stream_json_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load JSON Lines into Parquet as they land, quarantining lines that fail schema validation."""
    job = TextLoader(spark, new_work_dir(spark, "json-to-parquet"), decode_json)
    return job.run(stream_table(spark, data_dir, "json_lines"))


STREAM_JSON_TO_PARQUET_SQL = (
    f"SELECT * EXCLUDE (line_id) FROM ({INGEST_JSON_LINES_SQL})"
)
