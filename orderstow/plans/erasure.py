"""Erase the orders of selected customers from the stored copies of a dataset.

A single scan of customer IDs finds the affected files. Only those are rewritten, preserving the file name and the
order of the remaining rows; a file with no remaining rows is kept as an empty file. Each copy therefore stays valid
at all times, and a restart needs no checkpoint: the same scan finds the files that still need rewriting.
"""

import logging
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F

from orderstow.functions.columns import quoted
from orderstow.functions.row_mapping import flat_map
from orderstow.functions.values import sum_or_zero
from orderstow.operators.rollups import quantity_sum
from orderstow.plans.measuring import timed
from orderstow.session import changed_settings, create_local_dataframe
from orderstow.sources import files
from orderstow.sources.file_updates import (
    finish_updates,
    first_unseen_file,
    update_from_folder,
)
from orderstow.sources.formats import (
    CSV,
    FORMATS,
    JSON,
    StorageFormat,
    find_exported_formats,
    write_and_read,
)

log = logging.getLogger(__name__)

# Maximum files rewritten per batch. This bounds scratch space and the work lost if the job is interrupted.
FILES_PER_BATCH = 10_000

# Maximum hits, i.e. (file, customer) pairs to erase, per batch. Limited because each batch's hits are broadcast.
HITS_PER_BATCH = 500_000

# Prevent scans from splitting or combining files, and prevent partitioned writes from sorting rows first.
_ONE_TASK_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": "64t",
    "spark.sql.files.openCostInBytes": "64t",
    "spark.sql.maxConcurrentOutputFileWriters": str(FILES_PER_BATCH + 1),
}

# Match the compression extension in a file name and map it to a codec name.
_CODEC_MARK = re.compile(
    r"\.(gz|gzip|snappy|zstd|zst|zstandard|deflate|bz2|bzip2|lz4|xz)(?:\.\w+)?$"
)
_CODEC_NAMES = {"gz": "gzip"}

_FILE_KEY = "rewritten_file_key"
_TOUCHED_SCHEMA = f"{_FILE_KEY} bigint, uri string, kept bigint"
_COST_SCHEMA = (
    "format_name string, erased_customers bigint, erased_orders bigint, rows_left bigint, quantity bigint, "
    "review_bytes bigint, rewritten_bytes bigint, erase_time_sec double"
)


def find_inactive_customers(orders: DataFrame, cutoff_date: str) -> DataFrame:
    """Return the IDs of customers whose latest order date is before ``cutoff_date``, compared as strings."""
    activity = orders.groupBy("customer_id").agg(
        F.bool_and(F.col("order_date") < cutoff_date).alias("is_inactive")
    )
    return activity.filter("is_inactive").select("customer_id")


def erase_customers(customers: DataFrame, export_dir: str) -> DataFrame:
    """Permanently delete all orders for the ``customer_id`` values in ``customers`` from each format of an export.

    IDs are matched exactly and may repeat. Null IDs are ignored, and an empty CSV field is treated as an empty string.
    Columns outside the order schema are preserved. Hidden files, such as those left by an interrupted write, could
    retain these orders, so they raise an error before anything is modified. Concurrent writes are not allowed.

    Returns one row per format: customers and orders erased by this run, bytes rewritten, elapsed seconds, and the
    remaining rows, quantity and review bytes. Formats are processed sequentially so their timings are comparable.
    """
    spark, summaries = customers.sparkSession, []
    _check_no_hidden_data(spark, export_dir)
    copies = [
        _FormatCopy(spark, storage, path)
        for storage, path in find_exported_formats(spark, export_dir).items()
    ]
    with files.scratch_folder(spark) as scratch_dir:
        # Materialize the IDs first so every format uses the same set, even if they are read from one of the copies.
        ids = write_and_read(
            customers.select("customer_id").dropna().distinct(),
            f"{scratch_dir}/customers",
        )
        for copy in copies:
            stats, seconds = timed(partial(copy.erase, ids))
            log.info("erased %d orders from %s", stats["erased_orders"], copy.path)
            summaries.append(
                {
                    "format_name": copy.storage.name,
                    **stats,
                    **copy.figures(),
                    "erase_time_sec": seconds,
                }
            )
    return create_local_dataframe(spark, summaries, _COST_SCHEMA)


def _check_no_hidden_data(spark: SparkSession, export_dir: str) -> None:
    for format_dir in (f"{export_dir}/{storage.folder}" for storage in FORMATS):
        if files.exists(spark, format_dir) and (
            path := first_unseen_file(files.qualify_path(spark, format_dir))
        ):
            raise FileExistsError(
                f"{path} is hidden and may hold orders; finish the write that left it, or remove it"
            )


class _FormatCopy:
    """The files of one exported format, all with the same columns. CSV fields and JSON lines pass through as text."""

    def __init__(self, spark: SparkSession, storage: StorageFormat, path: str):
        self.spark = spark
        self.storage = storage
        self.path = files.qualify_path(spark, path)
        raw_format = (
            replace(JSON, source="text", read_options={"lineSep": "\n"})
            if storage is JSON
            else storage
        )
        self._verbatim = raw_format.uncut()

    def erase(self, ids: DataFrame) -> dict:
        finish_updates(self.path)
        orders = self._reader().load(files.escape_glob(self.path))
        with files.scratch_folder(self.spark) as scratch_dir:
            order_counts = write_and_read(
                _count_orders_per_file(self._with_keys(orders), ids),
                f"{scratch_dir}/tallies",
            )
            hits, bytes_written = order_counts.filter(F.isnotnull("customer_id")), 0
            for batch in _batch_files(
                _find_affected_files(order_counts).toLocalIterator()
            ):
                for codec in {self._codec_of(file.uri) for file in batch}:
                    affected_files = [
                        file for file in batch if self._codec_of(file.uri) == codec
                    ]
                    paths = [
                        files.escape_glob(unquote(file.uri)) for file in affected_files
                    ]
                    bytes_written += self._rewrite(
                        self._reader().load(paths, schema=orders.schema),
                        hits,
                        affected_files,
                        codec,
                    )
            counts = F.count_distinct("customer_id").alias(
                "erased_customers"
            ), sum_or_zero("orders").alias("erased_orders")
            return {
                **hits.agg(*counts).first().asDict(),
                "rewritten_bytes": bytes_written,
            }

    def figures(self) -> dict:
        orders = self._reader().load(files.escape_glob(self.path))
        if self.storage is JSON:
            orders = orders.select(
                F.inline(
                    F.array(_parse_json_line("quantity string, customer_review string"))
                )
            )
        typed = orders.select(
            F.col("quantity").cast("double").cast("bigint").alias("quantity"),
            "customer_review",
        )
        review_bytes = sum_or_zero(F.octet_length("customer_review")).alias(
            "review_bytes"
        )
        stats = typed.agg(F.count("*").alias("rows_left"), quantity_sum(), review_bytes)
        return stats.first().asDict()

    def _reader(self) -> DataFrameReader:
        # Fail on mismatched CSV headers, and merge Parquet schemas so no file loses a column.
        strict_options = {
            "recursiveFileLookup": "true",
            "enforceSchema": "false",
            "mergeSchema": "true",
        }
        return self.spark.read.format(self._verbatim.source).options(
            **self._verbatim.read_options, **strict_options
        )

    def _with_keys(self, orders: DataFrame) -> DataFrame:
        """Wrap each order in a ``stored`` struct and add its customer ID, file key, URI and position (``place``)."""
        customer_id = (
            _parse_json_line("customer_id string")["customer_id"]
            if self.storage is JSON
            else F.col("customer_id")
        )
        # Normalize local URIs, which have one or three slashes depending on how Spark resolved the path.
        uri = F.replace("_metadata.file_path", F.lit(":///"), F.lit(":/"))
        return orders.select(
            F.struct(*map(quoted, orders.columns)).alias("stored"),
            (
                F.coalesce(customer_id, F.lit(""))
                if self.storage is CSV
                else customer_id
            ).alias("customer_id"),
            F.xxhash64(uri).alias(_FILE_KEY),
            uri.alias("uri"),
            F.struct(
                "_metadata.file_block_start", F.monotonically_increasing_id()
            ).alias("place"),
        )

    def _codec_of(self, uri: str) -> str:
        match = _CODEC_MARK.search(uri)
        return _CODEC_NAMES.get(match[1], match[1]) if match else self.storage.codecs[0]

    def _rewrite(
        self,
        orders: DataFrame,
        hits: DataFrame,
        affected_files: Sequence[Row],
        codec: str,
    ) -> int:
        """Stage the retained orders of ``affected_files`` and verify the row count before replacing the files."""
        files_df = create_local_dataframe(
            self.spark, (file.asDict() for file in affected_files), _TOUCHED_SCHEMA
        )
        batch_hits = hits.join(F.broadcast(files_df), _FILE_KEY, "left_semi")
        with files.scratch_folder(self.spark) as scratch_dir:
            with changed_settings(self.spark, _ONE_TASK_PER_FILE):
                retained = _remove_matched_orders(
                    self._with_keys(orders), batch_hits, affected_files
                )
                self._verbatim.write(
                    retained.select("stored.*", _FILE_KEY),
                    f"{scratch_dir}/kept",
                    codec,
                    [_FILE_KEY],
                )
            if not all(file.kept for file in affected_files):
                self._verbatim.write(orders.limit(0), f"{scratch_dir}/empty", codec)
            staged_count = (
                self._reader().load(f"{scratch_dir}/kept", schema=orders.schema).count()
            )
            if staged_count != sum(file.kept for file in affected_files):
                raise OSError(
                    f"the orders in {self.path} changed during the erasure; start it again"
                )
            staged_dir = F.concat(F.lit(f"{scratch_dir}/kept/{_FILE_KEY}="), _FILE_KEY)
            updates = files_df.select(
                "uri",
                F.when(F.col("kept") > 0, staged_dir)
                .otherwise(f"{scratch_dir}/empty")
                .alias("folder"),
            )
            sizes = flat_map(
                updates,
                update_from_folder,
                updates.columns,
                pa.schema({"size": pa.int64()}),
            )
            return sizes.agg(sum_or_zero("size")).first()[0]


def _parse_json_line(fields: str) -> Column:
    return F.from_json("value", fields, JSON.read_options)


def _count_orders_per_file(orders: DataFrame, ids: DataFrame) -> DataFrame:
    """Count orders per file and customer to erase, grouping all other customers under a null ID."""
    per_customer = (
        orders.groupBy(_FILE_KEY, "uri", "customer_id")
        .count()
        .withColumnRenamed("customer_id", "owner")
    )
    joined = per_customer.join(ids, F.col("owner") == F.col("customer_id"), "left")
    return joined.groupBy(_FILE_KEY, "uri", "customer_id").agg(
        F.sum("count").alias("orders")
    )


def _find_affected_files(order_counts: DataFrame) -> DataFrame:
    retained_count = sum_or_zero(
        F.when(F.isnull("customer_id"), F.col("orders"))
    ).alias("kept")
    per_file = order_counts.groupBy(_FILE_KEY, "uri").agg(
        retained_count, F.count("customer_id").alias("customers")
    )
    return per_file.filter("customers > 0")


def _batch_files(affected_files: Iterable[Row]) -> Iterator[list[Row]]:
    """Yield batches within ``FILES_PER_BATCH`` and ``HITS_PER_BATCH``. A file over the hit limit gets its own batch."""
    batch, hit_count = [], 0
    for file in affected_files:
        if batch and (
            len(batch) == FILES_PER_BATCH or hit_count + file.customers > HITS_PER_BATCH
        ):
            yield batch
            batch, hit_count = [], 0
        batch.append(file)
        hit_count += file.customers
    if batch:
        yield batch


def _remove_matched_orders(
    orders: DataFrame, hits: DataFrame, affected_files: Sequence[Row]
) -> DataFrame:
    """Anti-join ``orders`` with ``hits``, keeping each file's rows in one partition and in their original order.

    A broadcast join keeps rows in the task that reads their file. A shuffle is needed only if a file has too many
    hits to broadcast, or if the session configuration is pinned, in which case a scan may split the file.
    """
    join_keys = [_FILE_KEY, "customer_id"]
    one_task_per_file = all(
        orders.sparkSession.conf.get(name) == value
        for name, value in _ONE_TASK_PER_FILE.items()
    )
    if (
        one_task_per_file
        and sum(file.customers for file in affected_files) <= HITS_PER_BATCH
    ):
        return orders.join(F.broadcast(hits), join_keys, "left_anti")
    partitioned = orders.join(hits, join_keys, "left_anti").repartition(
        len(affected_files), _FILE_KEY
    )
    return partitioned.sortWithinPartitions(_FILE_KEY, "place")
