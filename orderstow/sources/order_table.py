"""A copy-on-write table with one row per order, where an upsert rewrites only the affected files."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from orderstow.functions.columns import array_literal
from orderstow.session import collect_at_most, create_local_dataframe
from orderstow.sources.batches import BatchTable
from orderstow.sources.formats import PARQUET

# The file list is embedded in the query plan as a literal. At the default file size, this limit allows over 100 TB.
MAX_FILES = 2_000_000

ORDERS_PER_FILE = 1_000_000


class OrderTable:
    """Parquet files range-partitioned by order ID under ``files``, with one manifest per version under ``versions``.

    Each file covers the range from its first ID up to the next file's first ID. Versions share unchanged files. A
    version is committed when its manifest is written, so an interrupted write leaves the previous version intact.
    Range partitioning suits orders better than hash bucketing because IDs increase over time and most updates affect
    recent orders.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        rows_per_file: int = ORDERS_PER_FILE,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.rows_per_file = rows_per_file
        self.versions = BatchTable(
            spark, f"{path}/versions", "first_id string, file string, row_count bigint"
        )

    def read(self) -> DataFrame:
        """Read the latest version."""
        return self._scan(self._files(None))

    def read_around(self, orders: DataFrame, before: int) -> DataFrame:
        """Read the latest version earlier than ``before``, pruned to the files that could contain ``orders``."""
        files = self._files(before)
        return self._scan(
            [files[file_no] for file_no in _count_orders_per_file(orders, files)]
            if files
            else []
        )

    def write(self, version: int, changed: DataFrame) -> None:
        """Upsert ``changed`` (one row per order) as a new version. Do nothing if the version is already committed."""
        if self.versions.has(version):
            return
        files = self._files(version)
        upsert_counts = _count_orders_per_file(changed, files)
        affected_files = {
            file_no: file
            for file_no, file in enumerate(files)
            if file_no in upsert_counts
        }
        unchanged_files = (
            file.asDict()
            for file_no, file in enumerate(files)
            if file_no not in upsert_counts
        )
        manifest = create_local_dataframe(
            self.spark, unchanged_files, self.versions.schema
        )
        if upsert_counts:
            unchanged_rows = self._scan(list(affected_files.values())).join(
                changed.select("order_id"), "order_id", "left_anti"
            )
            merged_rows = unchanged_rows.unionByName(changed).withColumn(
                "file_no", _find_file_index(files)
            )
            estimated_row_counts = {
                file_no: count
                + (affected_files[file_no].row_count if affected_files else 0)
                for file_no, count in upsert_counts.items()
            }
            manifest = manifest.unionByName(
                self._store(self._in_files(merged_rows, estimated_row_counts), version)
            )
        self.versions.write(version, manifest)

    def _files(self, before: int | None) -> list[Row]:
        return sorted(
            collect_at_most(
                self.versions.read_last(before), MAX_FILES, "files in a table of orders"
            )
        )

    def _scan(self, files: Sequence[Row]) -> DataFrame:
        if not files:
            return create_local_dataframe(self.spark, [], self.schema)
        return PARQUET.reader(self.spark, self.schema).load(
            [f"{self.path}/{file.file}" for file in files]
        )

    def _in_files(
        self, df: DataFrame, estimated_row_counts: dict[int, int]
    ) -> DataFrame:
        """Repartition to one file per ID range, splitting ranges estimated to exceed twice ``rows_per_file``."""
        oversized_files = [
            file_no
            for file_no, row_count in estimated_row_counts.items()
            if row_count > 2 * self.rows_per_file
        ]
        is_oversized = F.col("file_no").isin(oversized_files)
        repartitioned_dfs = [df.filter(~is_oversized).repartition("file_no")]
        if oversized_files:
            num_partitions = math.ceil(
                sum(estimated_row_counts[file_no] for file_no in oversized_files)
                / self.rows_per_file
            )
            repartitioned_dfs.append(
                df.filter(is_oversized).repartitionByRange(num_partitions, "order_id")
            )
        return reduce(DataFrame.union, repartitioned_dfs)

    def _store(self, df: DataFrame, version: int) -> DataFrame:
        folder = f"{self.path}/files/version={version}"
        PARQUET.write(df, folder, folders=["file_no"])
        relative_path = F.substring_index("_metadata.file_path", "/", -4).alias("file")
        rows_by_file = (
            PARQUET.reader(self.spark, self.schema).load(folder).groupBy(relative_path)
        )
        return rows_by_file.agg(
            F.min("order_id").alias("first_id"), F.count("*").alias("row_count")
        )


def _count_orders_per_file(orders: DataFrame, files: Sequence[Row]) -> dict[int, int]:
    return dict(
        collect_at_most(
            orders.groupBy(_find_file_index(files)).count(),
            MAX_FILES,
            "files in a table of orders",
        )
    )


def _find_file_index(files: Sequence[Row]) -> Column:
    """Binary search for the index of the last file with ``first_id <= order_id``, defaulting to 0."""
    first_ids = array_literal((file.first_id for file in files), "string")
    steps = array_literal(
        (1 << bit for bit in reversed(range(len(files).bit_length()))), "int"
    )

    def advance(file_no: Column, step: Column) -> Column:
        return F.when(
            F.get(first_ids, file_no + step) <= F.col("order_id"), file_no + step
        ).otherwise(file_no)

    return F.aggregate(steps, F.lit(0), advance).alias("file_no")
