"""Validate and deduplicate feed messages, and resolve the latest version of each order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstow.functions.columns import ColumnOrName, first_matching_error, quoted
from orderstow.functions.values import is_missing_sql
from orderstow.schema import ORDER_TYPES, REQUIRED_COLUMNS

# The latest version of an order is the one that sorts highest by these columns, regardless of arrival order.
VERSION_ORDER = ("changed_at", "message_id")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], *aggs: Column
) -> DataFrame:
    """Return the latest row per key by ``order_by`` (nulls lowest), plus any ``aggs`` over all rows of that key.

    Key columns come first. This uses an aggregation rather than a window: partial aggregation keeps one row per
    key in each task before the shuffle, so a key with many versions does not cause skew.
    """
    payload = F.struct([quoted(name) for name in df.columns if name not in keys])
    aggregated = df.groupBy(*keys).agg(
        F.max_by(payload, F.struct(*order_by)).alias("latest"), *aggs
    )
    return aggregated.select(*keys, "latest.*", *aggregated.columns[len(keys) + 1 :])


def deduplicate_messages(feed: DataFrame) -> DataFrame:
    """Deduplicate by ``message_id``. On rows this wide, ``dropDuplicates`` takes 50% longer."""
    return latest_per_key(feed, ["message_id"], ["received_at"])


def first_missing_column() -> Column:
    """Return the name of the first required order column that is null or NaN, or null if none is missing."""
    return first_matching_error(
        {name: is_missing_sql(name, ORDER_TYPES[name]) for name in REQUIRED_COLUMNS}
    )


def rating_as_int() -> Column:
    """Truncate the rating toward zero to an int, returning null for NaN or 32-bit overflow."""
    return F.col("customer_rating").try_cast("int")


def with_int_rating(messages: DataFrame) -> DataFrame:
    return messages.withColumn("customer_rating", rating_as_int())


def get_valid_messages(feed: DataFrame) -> DataFrame:
    """Return messages with no null or NaN in required columns, cast to the stored order types. Duplicates are kept."""
    return with_int_rating(feed.dropna(subset=REQUIRED_COLUMNS))


def get_invalid_messages(feed: DataFrame) -> DataFrame:
    """Return deduplicated messages that lack a required value, with their original values and ``offending_column``."""
    flagged = feed.withColumn("offending_column", first_missing_column())
    return deduplicate_messages(flagged.filter(F.isnotnull("offending_column")))


def get_version_changes(
    existing: DataFrame, incoming: DataFrame, batch_column: str
) -> DataFrame:
    """Return the incoming versions that take effect, each with the version it supersedes as ``replaced``.

    Both inputs have ``order_id``, the ``VERSION_ORDER`` columns and the same value columns; ``incoming`` also has
    ``batch_column``, such as the day. Only an order's latest version in each batch is considered, and it takes
    effect if it is newer than all versions in earlier batches and in ``existing``. ``replaced`` is null for a new
    order. Each order's window therefore holds one row per batch, regardless of its message count.
    """
    value_columns = [
        name for name in existing.columns if name not in ("order_id", *VERSION_ORDER)
    ]
    candidates = latest_per_key(incoming, ["order_id", batch_column], VERSION_ORDER)
    matched_existing = existing.join(
        incoming.select("order_id").distinct(), "order_id", "left_semi"
    )
    preceding_window = (
        Window.partitionBy("order_id")
        .orderBy(batch_column)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_newer = F.struct(*VERSION_ORDER) > F.struct(
        [f"replaced.{name}" for name in VERSION_ORDER]
    )
    return (
        candidates.unionByName(matched_existing, allowMissingColumns=True)
        .withColumn(
            "replaced",
            F.max(F.struct(*VERSION_ORDER, *value_columns)).over(preceding_window),
        )
        .filter(F.isnotnull(batch_column) & is_newer)
    )


def to_signed_deltas(
    changes: DataFrame, value_columns: Sequence[str], *passthrough_columns: str
) -> DataFrame:
    """Explode ``get_version_changes`` output into addition (``sign`` 1) and retraction (``sign`` -1) rows."""
    addition = F.struct(F.lit(1).cast("bigint").alias("sign"), *value_columns)
    retraction = F.struct(
        F.lit(-1).cast("bigint").alias("sign"),
        *(f"replaced.{name}" for name in value_columns),
    )
    deltas = F.when(F.isnull("replaced"), F.array(addition)).otherwise(
        F.array(addition, retraction)
    )
    return changes.select(*passthrough_columns, F.inline(deltas))
