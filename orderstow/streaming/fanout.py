"""Streaming fan-out of incoming orders to all four storage formats."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstow.operators.rollups import order_count, price_sum, quantity_sum
from orderstow.schema import ORDER_COLUMNS, ORDER_SCHEMA
from orderstow.session import run_concurrently
from orderstow.sources.formats import FORMATS
from orderstow.streaming.job import StreamJob


class FormatFanout(StreamJob):
    """Appends each order exactly once to one directory per format.

    If the job stops partway through a micro-batch, the replay writes only the formats still missing that batch.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.copies = [
            self.table(storage_format.folder, ORDER_SCHEMA, storage_format)
            for storage_format in FORMATS
        ]

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*ORDER_COLUMNS)

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        pending_tables = [table for table in self.copies if not table.has(batch_no)]
        run_concurrently(
            batch_df.sparkSession,
            lambda table: table.write(batch_no, batch_df),
            pending_tables,
        )

    def result(self) -> DataFrame:
        """Return the row count, distinct orders, quantity and revenue per format and category, read from the files.

        Results must match across formats. CSV reads empty strings as null, so null order IDs are treated as empty
        strings and empty categories are excluded for every format.
        """
        format_dfs = (
            table.read().withColumn("format_name", F.lit(table.storage.name))
            for table in self.copies
        )
        return (
            reduce(DataFrame.unionByName, format_dfs)
            .fillna("", "order_id")
            .filter(F.col("product_category") != "")
            .groupBy("format_name", "product_category")
            .agg(
                order_count(),
                F.count_distinct("order_id").alias("distinct_orders"),
                quantity_sum(),
                price_sum(),
            )
        )
