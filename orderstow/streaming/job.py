"""Base class for the library's Structured Streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderstow.sources.batches import BatchTable
from orderstow.sources.formats import PARQUET, StorageFormat


class StreamJob(ABC):
    """Updates tables in ``output_dir``, one numbered micro-batch at a time.

    After a restart, Spark replays the unfinished batch with the same batch number and rows, so writes keyed by
    batch number give exactly-once results. The checkpoint is stored in the output directory because neither is
    usable without the other.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark, self.output_dir = spark, output_dir

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        """Write one micro-batch. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the output tables."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query.

        With a trigger ``interval`` such as "1 minute", run until stopped. Otherwise, process available data and stop.
        """
        writer = (
            self.prepare(stream_df)
            .writeStream.foreachBatch(self.apply)
            .outputMode("update")
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.start(checkpointLocation=f"{self.output_dir}/checkpoint")

    def run(self, stream_df: DataFrame, interval: str | None = None) -> DataFrame:
        """Start or resume the job, wait for it to terminate and return its result."""
        self.start(stream_df, interval).awaitTermination()
        return self.result()

    def table(
        self, name: str, schema: str, storage_format: StorageFormat = PARQUET
    ) -> BatchTable:
        return BatchTable(
            self.spark, f"{self.output_dir}/{name}", schema, storage_format
        )
