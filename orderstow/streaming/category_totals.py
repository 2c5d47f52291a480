"""Streaming totals per category, counting only the latest version of each order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstow.functions.exact_sums import (
    get_binary_scale,
    to_scaled_units,
    from_scaled_units,
)
from orderstow.functions.values import sum_or_zero
from orderstow.operators.versions import (
    VERSION_ORDER,
    get_version_changes,
    to_signed_deltas,
)
from orderstow.sources.order_table import OrderTable
from orderstow.streaming.job import StreamJob

_VALUE_COLUMNS = ("product_category", "quantity", "total_price")
_STATE_COLUMNS = ("order_id", *VERSION_ORDER, *_VALUE_COLUMNS)

_VERSION_SCHEMA = "changed_at timestamp_ntz, message_id bigint, product_category string, quantity int, total_price double"
_STATE_SCHEMA = f"order_id string, {_VERSION_SCHEMA}"
_TOTALS_SCHEMA = (
    "product_category string, order_count bigint, quantity bigint, total_price double, "
    "parts array<struct<scale: double, order_count: bigint, quantity: bigint, units: decimal(38,0)>>"
)


class LiveCategoryTotals(StreamJob):
    """Maintains the ``totals`` table, writing a full snapshot after each micro-batch.

    A streaming aggregation cannot retract rows, but an updated order must be subtracted from its old category. A
    narrow state table therefore stores each order's current contribution. Each micro-batch reads only the state
    files covering its orders and applies the deltas. Revenue is stored as exact partial sums in ``parts`` to
    prevent floating-point drift.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, orders_per_file: int = 500_000
    ):
        super().__init__(spark, output_dir)
        self.counted = OrderTable(
            spark, f"{output_dir}/counted", _STATE_SCHEMA, orders_per_file
        )
        self.changes = self.table(
            "changes", f"{_STATE_SCHEMA}, replaced struct<{_VERSION_SCHEMA}>"
        )
        self.totals = self.table("totals", _TOTALS_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*_STATE_COLUMNS)

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        incoming_df = (
            batch_df.filter(F.isnotnull("order_id"))
            .select(*_STATE_COLUMNS)
            .withColumn("batch_no", F.lit(batch_no))
        )
        existing_df = self.counted.read_around(incoming_df, before=batch_no)
        self.changes.write(
            batch_no,
            get_version_changes(existing_df, incoming_df, "batch_no").drop("batch_no"),
        )
        changes_df = self.changes.read([batch_no])
        self.counted.write(batch_no, changes_df.drop("replaced"))
        previous_parts_df = self.totals.read_last(before=batch_no).select(
            "product_category", F.inline("parts")
        )
        self.totals.write(
            batch_no,
            _aggregate_totals(
                previous_parts_df.unionByName(_compute_category_deltas(changes_df))
            ),
        )

    def result(self) -> DataFrame:
        """Return the order count, quantity and revenue for each category with at least one order."""
        return self.totals.read_last().drop("parts")


def _compute_category_deltas(changes_df: DataFrame) -> DataFrame:
    sign, price = F.col("sign"), F.col("total_price")
    return (
        to_signed_deltas(changes_df, _VALUE_COLUMNS)
        .filter(F.isnotnull("product_category"))
        .withColumn("scale", get_binary_scale(price))
        .select(
            "product_category",
            "scale",
            sign.alias("order_count"),
            (sign * F.col("quantity")).alias("quantity"),
            (sign * to_scaled_units(price, F.col("scale"))).alias("units"),
        )
    )


def _aggregate_totals(deltas_df: DataFrame) -> DataFrame:
    """Sum the deltas per category. ``parts`` has at most one entry per scale, so the array stays small."""
    count_aggs = [sum_or_zero(name).alias(name) for name in ("order_count", "quantity")]
    return (
        deltas_df.groupBy("product_category", "scale")
        .agg(*count_aggs, F.sum("units").alias("units"))
        .filter(F.col("order_count") > 0)
        .groupBy("product_category")
        .agg(
            *count_aggs,
            F.sum(from_scaled_units(F.col("units"), F.col("scale"))).alias(
                "total_price"
            ),
            F.collect_list(F.struct("scale", "order_count", "quantity", "units")).alias(
                "parts"
            ),
        )
    )
