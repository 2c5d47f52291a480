"""Order changes aggregated by event date and status."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderstow.functions.values import known, sum_or_zero
from orderstow.session import changed_settings
from orderstow.streaming.job import StreamJob

_METRIC_TYPES = {
    "message_count": "bigint",
    "late_messages": "bigint",
    "quantity": "bigint",
    "total_price": "double",
}
_SCHEMA = "change_day date, order_status string, " + ", ".join(
    f"{name} {dtype}" for name, dtype in _METRIC_TYPES.items()
)

LATENESS_THRESHOLD = timedelta(hours=24)

# The default state store uses the executor heap. These settings keep state on disk and checkpoint it incrementally.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class DailyChanges(StreamJob):
    """Maintains the ``days`` table, writing a full snapshot after each micro-batch.

    There is no watermark, because arbitrarily late messages must still update their day and duplicates must never
    be counted twice. The on-disk state store therefore keeps one small entry per message.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.days = self.table("days", _SCHEMA)

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with RocksDB defaults for any state store options not set on the session.

        A query copies the session config at startup, so a temporary override is enough.
        """
        settings = {
            name: self.spark.conf.get(name, default)
            for name, default in _ROCKSDB_STATE_CONFIG.items()
        }
        with changed_settings(self.spark, settings):
            return super().start(stream_df, interval)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        messages_df = stream_df.filter(F.isnotnull("order_status")).select(
            "message_id",
            F.col("changed_at").cast("date").alias("change_day"),
            "order_status",
            (F.col("received_at") > F.col("changed_at") + LATENESS_THRESHOLD)
            .cast("int")
            .alias("late_messages"),
            "quantity",
            known("total_price").alias("total_price"),
        )
        return deduplicate_messages(messages_df)

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        deltas_df = batch_df.drop("message_id").withColumn("message_count", F.lit(1))
        grouped = (
            self.days.read_last(before=batch_no)
            .unionByName(deltas_df)
            .groupBy("change_day", "order_status")
        )
        self.days.write(
            batch_no,
            grouped.agg(*(sum_or_zero(name).alias(name) for name in _METRIC_TYPES)),
        )

    def result(self) -> DataFrame:
        """Return the message count, late message count, quantity and revenue per event date and order status."""
        return self.days.read_last()


def deduplicate_messages(stream_df: DataFrame) -> DataFrame:
    """Emit each ``message_id`` once, in the first micro-batch that contains it. Requires update output mode.

    Streaming ``dropDuplicates`` shuffles every duplicate, so a burst of redeliveries skews a single task. An
    aggregation combines duplicates before the shuffle. ``current_timestamp`` is the micro-batch timestamp, which
    Spark checkpoints, so a batch replayed after a restart produces the same rows.
    """
    timestamped_df = stream_df.withColumn("batch_time", F.current_timestamp())
    content = F.max(F.struct(*stream_df.drop("message_id").columns)).alias("content")
    deduped_df = timestamped_df.groupBy("message_id").agg(
        content, (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    return deduped_df.filter("is_new").select("message_id", "content.*")
