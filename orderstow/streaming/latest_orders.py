"""Streaming job that maintains the latest version of every order in the feed."""

from pyspark.sql import DataFrame, SparkSession

from orderstow.operators.versions import get_invalid_messages
from orderstow.plans.upsert import (
    QUARANTINE_SCHEMA,
    VERSIONED_ORDER_SCHEMA,
    get_latest_valid_messages,
)
from orderstow.streaming.job import StreamJob
from orderstow.streaming.order_log import OrderLog


class LatestOrders(StreamJob):
    """Upserts orders from a message stream and quarantines invalid messages.

    Conflicts are resolved by version rather than arrival time, so late and duplicate messages need no watermark.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.orders = OrderLog(spark, f"{output_dir}/orders", VERSIONED_ORDER_SCHEMA)
        self.quarantine = self.table("quarantine", QUARANTINE_SCHEMA)

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        self.quarantine.write(batch_no, get_invalid_messages(batch_df))
        self.orders.add(batch_no, get_latest_valid_messages(batch_df))

    def result(self) -> DataFrame:
        """Return the latest version of each order, including its ``message_id`` and ``changed_at``."""
        return self.orders.latest()
