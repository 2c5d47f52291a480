"""Export orders to multiple formats concurrently, as validated Avro or sorted by date, and verify the output."""

import logging
import uuid
from collections.abc import Sequence
from functools import reduce
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstow.functions.columns import quoted
from orderstow.functions.values import known, sum_or_zero
from orderstow.operators.profiles import compute_column_checksums
from orderstow.operators.rollups import order_count, quantity_sum
from orderstow.operators.versions import (
    deduplicate_messages,
    first_missing_column,
    rating_as_int,
    with_int_rating,
)
from orderstow.schema import BYTES_PER_MB, ORDER_COLUMNS
from orderstow.session import run_concurrently, create_local_dataframe
from orderstow.sources import files
from orderstow.sources.formats import (
    AVRO,
    FORMAT_NAMES,
    PARQUET,
    StorageFormat,
    UnsupportedColumnTypeError,
    check_columns,
    find_format,
    find_exported_formats,
    write_and_read,
)
from orderstow.sources.layouts import IN_DATE_ORDER, file_ranges

log = logging.getLogger(__name__)

_SUMMARY_SCHEMA = (
    "requested_name string, format_name string, status string, path string, rows_saved bigint, "
    "distinct_orders bigint, last_order_id string, quantity bigint, storage_mb double, "
    "dropped_columns string, error_message string"
)
_EMPTY_STATS = {"rows_saved": 0, "distinct_orders": 0, "quantity": 0, "storage_mb": 0.0}
_SKIPPED_SUMMARY = {"status": "skipped", **_EMPTY_STATS}


def export_orders(
    orders: DataFrame,
    output_dir: str,
    names: Sequence[str] | None = None,
    export_id: str | None = None,
) -> DataFrame:
    """Write the orders in each named format (all four by default), overwriting existing output.

    Names are case-insensitive, and unknown ones are skipped with a warning. Rerunning with the same ``export_id``
    keeps completed formats and writes only the remaining ones. Returns one summary row per name, with statistics
    from reading the files back. An output directory that would overwrite the input is rejected before anything
    is written.

    Columns outside the order schema keep their positions. Only Avro drops them, with a warning, and lists them in
    ``dropped_columns``. A format that does not support a column's type gets status ``error``; the others continue.
    """
    requested = {name: find_format(name) for name in names or FORMAT_NAMES}
    for name in (name for name, storage in requested.items() if storage is None):
        log.warning(
            "skipping unknown format %r; known are %s", name, ", ".join(FORMAT_NAMES)
        )
    formats = list(dict.fromkeys(filter(None, requested.values())))
    files.check_input_not_overwritten(
        orders, (f"{output_dir}/{storage.folder}" for storage in formats)
    )
    check_columns(orders, formats)
    export_id = export_id or uuid.uuid4().hex

    def export_format(storage: StorageFormat) -> dict:
        try:
            return _build_summary(
                orders, storage, save_once(orders, storage, output_dir, export_id)
            )
        except UnsupportedColumnTypeError as error:
            log.error("%s was not saved: %s", storage.name, error)
            return {
                "format_name": storage.name,
                "status": "error",
                "error_message": str(error),
                **_EMPTY_STATS,
            }

    summaries = dict(
        zip(formats, run_concurrently(orders.sparkSession, export_format, formats))
    )
    rows = (
        {"requested_name": name, **summaries.get(storage, _SKIPPED_SUMMARY)}
        for name, storage in requested.items()
    )
    return create_local_dataframe(orders.sparkSession, rows, _SUMMARY_SCHEMA)


def save_once(
    orders: DataFrame, storage: StorageFormat, output_dir: str, export_id: str
) -> str:
    """Write one format unless it is already complete for this ``export_id``, and return its directory.

    The completion marker is stored inside that directory, so overwriting the data also removes the marker.
    """
    path = f"{output_dir}/{storage.folder}"
    marker_path = f"{path}/_EXPORT_{quote(export_id, safe='')}"
    if files.exists(orders.sparkSession, marker_path):
        log.info("%s was finished before the restart", storage.name)
    else:
        storage.write(storage.held(orders), path)
        files.write_text(orders.sparkSession, marker_path, "")
    return path


def _read_copy(orders: DataFrame, storage: StorageFormat, path: str) -> DataFrame:
    return storage.read(orders.sparkSession, path, storage.held(orders).schema)


def _build_summary(orders: DataFrame, storage: StorageFormat, path: str) -> dict:
    per_order = (
        _read_copy(orders, storage, path)
        .groupBy("order_id")
        .agg(order_count(), quantity_sum())
    )
    stats = per_order.agg(
        sum_or_zero("order_count").alias("rows_saved"),
        F.count("*").alias("distinct_orders"),
        F.max("order_id").alias("last_order_id"),
        quantity_sum(),
    )
    storage_mb = files.stored_bytes(orders.sparkSession, path) / BYTES_PER_MB
    log.info("saved %s to %s (%.2f MB)", storage.name, path, storage_mb)
    return {
        "format_name": storage.name,
        "status": "saved",
        "path": path,
        "storage_mb": storage_mb,
        "dropped_columns": ",".join(storage.left_out(orders)),
        **stats.first().asDict(),
    }


def read_export(orders: DataFrame, output_dir: str) -> DataFrame:
    """Read back an export of ``orders``, returning one row per ``format_name`` and order.

    ``dropped_columns`` is a comma-separated list of the columns the format omits. They are null in that format's rows.
    """
    copies = (
        _read_copy(orders, storage, path).select(
            F.lit(storage.name).alias("format_name"),
            F.lit(",".join(storage.left_out(orders))).alias("dropped_columns"),
            *_columns_or_nulls(orders, storage.left_out(orders)),
        )
        for storage, path in find_exported_formats(
            orders.sparkSession, output_dir
        ).items()
    )
    return reduce(DataFrame.union, copies)


def _columns_or_nulls(
    orders: DataFrame, dropped_columns: Sequence[str]
) -> list[Column]:
    return [
        (
            F.lit(None).cast(field.dataType).alias(field.name)
            if field.name in dropped_columns
            else F.col(quoted(field.name))
        )
        for field in orders.schema
    ]


def verify_export(orders: DataFrame, output_dir: str) -> DataFrame:
    """Check whether the exported values exactly match ``orders``, for each format and order column.

    A row-level comparison would shuffle every copy. Checksums need one scan per copy and shuffle no order rows.
    """
    source_checksums = compute_column_checksums(
        orders.select(*ORDER_COLUMNS), "order_id"
    )
    copy_checksums = (
        compute_column_checksums(
            _read_copy(orders, storage, path).select(*ORDER_COLUMNS), "order_id"
        ).select(F.lit(storage.name).alias("format_name"), "*")
        for storage, path in find_exported_formats(
            orders.sparkSession, output_dir
        ).items()
    )
    joined = (
        reduce(DataFrame.unionByName, copy_checksums)
        .alias("copy")
        .join(source_checksums.alias("source"), "column_name")
    )
    is_identical = F.struct("copy.value_count", "copy.checksum") == F.struct(
        "source.value_count", "source.checksum"
    )
    return joined.select(
        "format_name",
        "column_name",
        F.col("source.value_count").alias("source_values"),
        F.col("copy.value_count").alias("stored_values"),
        is_identical.alias("is_identical"),
    )


def export_validated_avro(feed: DataFrame, output_dir: str) -> DataFrame:
    """Validate and deduplicate a loosely typed feed, write it with the strict Avro order schema, and read it back.

    A single null in a required field would fail the whole write, so messages with a missing required field or a
    rating that overflows 32 bits go to the ``quarantine`` table instead, with their first ``offending_column``.
    """
    rating_overflows = F.isnotnull(known("customer_rating")) & F.isnull(rating_as_int())
    offending_column = F.coalesce(
        first_missing_column(), F.when(rating_overflows, "customer_rating")
    )
    flagged = feed.withColumn("offending_column", offending_column)
    valid_messages = deduplicate_messages(flagged.filter(F.isnull("offending_column")))
    invalid_messages = deduplicate_messages(
        flagged.filter(F.isnotnull("offending_column"))
    )
    AVRO.write(
        with_int_rating(valid_messages).select(*ORDER_COLUMNS),
        f"{output_dir}/{AVRO.folder}",
    )
    PARQUET.write(invalid_messages, f"{output_dir}/quarantine")
    return AVRO.read(feed.sparkSession, f"{output_dir}/{AVRO.folder}")


def export_in_date_order(
    orders: DataFrame, output_dir: str, file_count: int | None = None
) -> DataFrame:
    """Write the ``orders`` table sorted by date alongside a ``files`` manifest table, and return the manifest.

    The manifest lists each file's row count and min and max date. Date ranges overlap at most at an endpoint.
    """
    IN_DATE_ORDER.write(orders, f"{output_dir}/orders", file_count)
    exported = PARQUET.read(orders.sparkSession, f"{output_dir}/orders")
    return write_and_read(file_ranges(exported, "order_date"), f"{output_dir}/files")
