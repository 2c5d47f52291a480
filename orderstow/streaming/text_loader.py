"""Streaming ingestion of CSV and JSON Lines files into Parquet."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderstow.schema import ORDER_COLUMNS, ORDER_SCHEMA
from orderstow.session import cached
from orderstow.sources.landed import filter_invalid, filter_valid
from orderstow.streaming.job import StreamJob

_QUARANTINE_SCHEMA = (
    "file_id bigint, file_path string, record_no bigint, reason string, raw_text string"
)


class TextLoader(StreamJob):
    """Appends valid records to ``orders`` and invalid records to ``quarantine``, each exactly once.

    ``decode`` parses the stream's input format. Unlike Avro, text formats are validated per record.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        decode: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, output_dir)
        self._decode = decode
        self.orders = self.table("orders", f"file_id bigint, {ORDER_SCHEMA}")
        self.quarantine = self.table("quarantine", _QUARANTINE_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.drop("landed_at")

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        with cached(self._decode(batch_df)) as records_df:
            invalid_df = filter_invalid(records_df).select(
                "file_id", "file_path", "record_no", "reason", "raw_text"
            )
            self.quarantine.write(batch_no, invalid_df)
            self.orders.write(
                batch_no, filter_valid(records_df).select("file_id", *ORDER_COLUMNS)
            )

    def result(self) -> DataFrame:
        """Return all orders loaded so far with their source ``file_id``. Duplicates are kept."""
        return self.orders.read()
