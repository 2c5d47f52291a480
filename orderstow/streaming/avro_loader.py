"""Streaming job that converts Avro files to Parquet as they land."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstow.operators.rollups import quantity_sum
from orderstow.schema import ORDER_COLUMNS, ORDER_SCHEMA
from orderstow.session import cached
from orderstow.sources.landed import REJECTED, has_outcome, filter_valid
from orderstow.sources.landed_avro import decode_avro
from orderstow.streaming.job import StreamJob


class AvroLoader(StreamJob):
    """Loads each valid file into the ``orders`` table exactly once, and logs every file in the ``ledger`` table.

    A rejected file adds no records. The ledger stores the rejection reason, and the stream continues.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.orders = self.table("orders", f"{ORDER_SCHEMA}, file_id bigint")
        self.ledger = self.table(
            "ledger", "file_id bigint, file_path string, status string, reason string"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("file_id", "file_path", "body")

    def apply(self, batch: DataFrame, batch_no: int) -> None:
        with cached(decode_avro(batch)) as records:
            self.orders.write(
                batch_no, filter_valid(records).select(*ORDER_COLUMNS, "file_id")
            )
            first_row_per_file = records.filter(
                F.isnull("record_no") | (F.col("record_no") == 1)
            )
            status = F.when(has_outcome(REJECTED), "rejected").otherwise("loaded")
            self.ledger.write(
                batch_no,
                first_row_per_file.select(
                    "file_id", "file_path", status.alias("status"), "reason"
                ),
            )

    def result(self) -> DataFrame:
        """Return the ledger with each file's row count, rated row count and total quantity from the Parquet table."""
        count_exprs = F.count("*").alias("rows_loaded"), F.count(
            "customer_rating"
        ).alias("rated_rows")
        file_metrics = (
            self.orders.read().groupBy("file_id").agg(*count_exprs, quantity_sum())
        )
        return (
            self.ledger.read()
            .join(file_metrics, "file_id", "left")
            .fillna(0, ["rows_loaded", "rated_rows", "quantity"])
        )
