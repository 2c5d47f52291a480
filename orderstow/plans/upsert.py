"""Upsert a feed of new and changed orders into the stored dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstow.operators.versions import (
    VERSION_ORDER,
    latest_per_key,
    get_invalid_messages,
    get_valid_messages,
)
from orderstow.schema import ORDER_COLUMNS, ORDER_SCHEMA
from orderstow.sources.batches import BatchTable
from orderstow.sources.order_table import ORDERS_PER_FILE, OrderTable
from orderstow.sources.tables import TABLE_SCHEMAS

VERSIONED_ORDER_SCHEMA = f"{ORDER_SCHEMA}, message_id bigint, changed_at timestamp_ntz"
VERSIONED_ORDER_COLUMNS = (*ORDER_COLUMNS, "message_id", "changed_at")
QUARANTINE_SCHEMA = f"{TABLE_SCHEMAS['order_feed']}, offending_column string"

_MERGED_SCHEMA = f"{VERSIONED_ORDER_SCHEMA}, origin string"


def merge_feed(
    base_df: DataFrame,
    feed: DataFrame,
    output_dir: str,
    rows_per_file: int = ORDERS_PER_FILE,
) -> DataFrame:
    """Upsert ``feed`` into the ``orders`` table, initialized from ``base_df``, and return the new version.

    Each order's latest valid message replaces the entire row or is inserted; ``origin`` records which, relative to
    the initial data. The table tracks each order's message version, so replayed or late messages never restore an
    older version. Invalid messages are written to the ``quarantine`` table and changed rows to ``changes``.

    Only the first merge copies ``base_df``. Later merges read only files that may contain the feed's orders and
    rewrite only those with changes. An interrupted merge leaves the previous version intact and completes on restart.
    """
    spark = base_df.sparkSession
    target = OrderTable(spark, f"{output_dir}/orders", _MERGED_SCHEMA, rows_per_file)
    changes_table = BatchTable(spark, f"{output_dir}/changes", _MERGED_SCHEMA)
    batch_id = target.versions.next_batch()
    current_df = (
        target.read_around(get_valid_messages(feed), before=batch_id)
        if batch_id
        else _as_initial_version(base_df)
    )
    BatchTable(spark, f"{output_dir}/quarantine", QUARANTINE_SCHEMA).write(
        batch_id, get_invalid_messages(feed)
    )
    changes_table.write(
        batch_id, _filter_newer_versions(current_df, get_latest_valid_messages(feed))
    )
    upserts_df = changes_table.read([batch_id])
    if not batch_id:
        upserts_df = current_df.join(
            upserts_df.select("order_id"), "order_id", "left_anti"
        ).unionByName(upserts_df)
    target.write(batch_id, upserts_df)
    return target.read()


def read_merged_orders(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest table version that ``merge_feed`` wrote to ``output_dir``."""
    return OrderTable(spark, f"{output_dir}/orders", _MERGED_SCHEMA).read()


def get_latest_valid_messages(feed: DataFrame) -> DataFrame:
    """Return the latest valid version of each order in the feed."""
    return latest_per_key(
        get_valid_messages(feed).select(*VERSIONED_ORDER_COLUMNS),
        ["order_id"],
        VERSION_ORDER,
    )


def _as_initial_version(base_df: DataFrame) -> DataFrame:
    """Give the initial orders a null version so that any feed message supersedes them."""
    return base_df.select(
        *ORDER_COLUMNS,
        F.lit(None).cast("bigint").alias("message_id"),
        F.lit(None).cast("timestamp_ntz").alias("changed_at"),
        F.lit("kept").alias("origin"),
    )


def _filter_newer_versions(current_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return new orders and newer versions. Both sides have one row per order, so the join has no key skew."""
    current_versions = current_df.select(
        "order_id", "origin", F.struct(*VERSION_ORDER).alias("held_version")
    )
    origin = F.when(F.col("origin").isin("kept", "updated"), "updated").otherwise(
        "inserted"
    )
    return (
        incoming_df.join(current_versions, "order_id", "left")
        .filter(
            F.isnull("held_version")
            | (F.struct(*VERSION_ORDER) > F.col("held_version"))
        )
        .select(*VERSIONED_ORDER_COLUMNS, origin.alias("origin"))
    )
