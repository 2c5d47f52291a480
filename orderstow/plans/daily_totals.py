"""Incrementally maintain end-of-day category totals from the feed without re-aggregating all orders."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstow.functions.columns import array_literal
from orderstow.operators.versions import (
    VERSION_ORDER,
    get_version_changes,
    to_signed_deltas,
    get_valid_messages,
)
from orderstow.session import collect_at_most
from orderstow.sources.batches import BatchTable

# A run's days are embedded in the query plan as a literal. This limit covers more than two centuries.
MAX_DAYS = 100_000

_VALUE_COLUMNS = ("product_category", "quantity", "total_price")
_TOTAL_COLUMNS = ("order_count", "quantity", "total_price")

_SNAPSHOT_SCHEMA = "batch_day date, product_category string, order_count bigint, quantity bigint, total_price decimal(38,2)"
_VERSION_SCHEMA = "changed_at timestamp_ntz, message_id bigint, product_category string, quantity int, total_price decimal(18,2)"
_PENDING_SCHEMA = f"order_id string, batch_day date, {_VERSION_SCHEMA}"
_CHANGE_SCHEMA = f"{_PENDING_SCHEMA}, replaced struct<{_VERSION_SCHEMA}>"


def apply_daily_batches(
    orders: DataFrame, feed: DataFrame, output_dir: str
) -> DataFrame:
    """Append a snapshot for each arrival day after the latest one in the ``snapshots`` table, and return the table.

    ``feed`` may be the full history or an increment. Snapshots are immutable: a late-arriving message for a closed
    day takes effect on the next new day, and replaying an already applied message has no effect.
    If the feed contains no new day, late messages are buffered in the ``pending`` table until one arrives.

    Only the first run aggregates ``orders``. Later runs start from the latest snapshot and look up the affected
    orders in ``orders`` and in the narrow ``changes`` table. A run is committed once its snapshots are written.
    """
    snapshots = BatchTable(
        orders.sparkSession, f"{output_dir}/snapshots", _SNAPSHOT_SCHEMA
    )
    changes = BatchTable(orders.sparkSession, f"{output_dir}/changes", _CHANGE_SCHEMA)
    run_no = snapshots.next_batch()
    last_snapshot_day = (
        snapshots.read_last().agg(F.max("batch_day")).first()[0] if run_no else None
    )
    messages = feed.withColumn("batch_day", F.col("received_at").cast("date"))
    days = _collect_days_after(messages, last_snapshot_day)
    initial = _with_decimal_price(orders).select("order_id", *_VALUE_COLUMNS)
    existing = (
        changes.read(range(run_no))
        .drop("batch_day", "replaced")
        .unionByName(initial, allowMissingColumns=True)
    )
    incoming = _with_decimal_price(get_valid_messages(messages)).select(
        "order_id", "batch_day", *VERSION_ORDER, *_VALUE_COLUMNS
    )
    pending = BatchTable(
        orders.sparkSession, f"{output_dir}/pending/run={run_no}", _PENDING_SCHEMA
    )
    if not days:
        late_changes = get_version_changes(
            existing.unionByName(pending.read().drop("batch_day")),
            incoming,
            "batch_day",
        )
        if not late_changes.isEmpty():
            pending.write(pending.next_batch(), late_changes.drop("replaced"))
        return snapshots.read()

    incoming = incoming.unionByName(pending.read()).withColumn(
        "batch_day", F.greatest("batch_day", F.lit(days[0]))
    )
    changes.write(run_no, get_version_changes(existing, incoming, "batch_day"))

    if last_snapshot_day:
        base_totals = snapshots.read_last().filter(
            F.col("batch_day") == last_snapshot_day
        )
    else:
        base_totals = initial.select(*_VALUE_COLUMNS, F.lit(1).alias("order_count"))
    deltas = _compute_deltas(changes.read([run_no])).unionByName(
        base_totals.withColumn("batch_day", F.lit(days[0]))
    )
    snapshots.write(run_no, _build_snapshots(deltas, days))
    return snapshots.read()


def _with_decimal_price(orders: DataFrame) -> DataFrame:
    """Cast ``total_price`` to decimal so retractions are exact. Null, NaN and overflowing values become 0."""
    return orders.withColumn(
        "total_price",
        F.coalesce(F.col("total_price").try_cast("decimal(18,2)"), F.lit(0)),
    )


def _collect_days_after(
    messages: DataFrame, last_snapshot_day: date | None
) -> list[date]:
    days = messages.select("batch_day")
    if last_snapshot_day:
        days = days.filter(F.col("batch_day") > last_snapshot_day)
    return sorted(
        row.batch_day
        for row in collect_at_most(days.distinct(), MAX_DAYS, "new days in the feed")
    )


def _compute_deltas(changes: DataFrame) -> DataFrame:
    """Return signed deltas that add each new version to the category totals and retract the version it replaces."""
    sign, price = F.col("sign"), F.col("total_price")
    return to_signed_deltas(changes, _VALUE_COLUMNS, "batch_day").select(
        "batch_day",
        "product_category",
        sign.alias("order_count"),
        (sign * F.col("quantity")).alias("quantity"),
        F.when(sign > 0, price).otherwise(-price).alias("total_price"),
    )


def _build_snapshots(deltas: DataFrame, days: Sequence[date]) -> DataFrame:
    """Compute running totals per category over daily aggregates, forward-filling days without changes."""
    window = Window.partitionBy("product_category").orderBy("since")
    running_totals = (
        deltas.groupBy("product_category", F.col("batch_day").alias("since"))
        .agg(*(F.sum(name).alias(name) for name in _TOTAL_COLUMNS))
        .withColumns(
            {
                "until": F.lead("since").over(window),
                **{name: F.sum(name).over(window) for name in _TOTAL_COLUMNS},
            }
        )
    )
    calendar = array_literal((day.isoformat() for day in days), "date")
    effective_days = F.filter(
        calendar,
        lambda day: (day >= F.col("since"))
        & (F.isnull("until") | (day < F.col("until"))),
    )
    return running_totals.filter(F.col("order_count") > 0).select(
        F.explode(effective_days).alias("batch_day"),
        "product_category",
        "order_count",
        "quantity",
        F.col("total_price").cast("decimal(38,2)"),
    )
