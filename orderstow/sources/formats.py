"""The four storage formats, each with the read and write options needed for a lossless round trip."""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from orderstow.schema import (
    BYTES_PER_MB,
    ORDER_COLUMNS,
    ORDER_SCHEMA,
    ORDER_TYPES,
    avro_order_schema,
)
from orderstow.sources import files

log = logging.getLogger(__name__)

# Large enough to amortize the cost of opening a file, and small enough for a single task.
TARGET_FILE_BYTES = 128 * BYTES_PER_MB

# Limit non-splittable files (CSV, or anything gzipped) to about 128 MB of orders.
_ROWS_PER_TEXT_FILE = "500000"

# Always overwrite all partitions and write a _SUCCESS marker, regardless of the cluster defaults.
_COMMIT_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}

# The text formats truncate timestamps to milliseconds by default.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class UnsupportedColumnTypeError(ValueError):
    """Raised when a format cannot store a column's data type, such as an array in CSV."""


@dataclass(frozen=True, eq=False)
class StorageFormat:
    """A storage format with its display name, Spark data source and codecs. The first codec is the default."""

    name: str
    source: str = field(repr=False)
    codecs: tuple[str, ...] = field(repr=False)
    write_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    read_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    lossy_types: tuple[str, ...] = field(default=(), repr=False)

    @property
    def folder(self) -> str:
        return self.name.lower()

    def uncut(self) -> Self:
        """Return a copy with no row limit per file, so each task writes one file per partition directory."""
        return replace(
            self, write_options={**self.write_options, "maxRecordsPerFile": "0"}
        )

    def held(self, orders: DataFrame) -> DataFrame:
        """Select the columns this format stores. By default, keep all columns, including extras, in their order."""
        return orders

    def left_out(self, orders: DataFrame) -> list[str]:
        stored_columns = self.held(orders).columns
        return [name for name in orders.columns if name not in stored_columns]

    def write(
        self,
        rows: DataFrame,
        path: str,
        codec: str | None = None,
        folders: Sequence[str] = (),
    ) -> None:
        """Write ``rows`` partitioned by the ``folders`` columns, overwriting any previous output.

        Raises if the path contains anything other than previous output, or contains an input file of ``rows``.
        """
        codec = codec or self.codecs[0]
        if codec not in self.codecs:
            raise ValueError(
                f"{self.name} has no codec {codec!r}; choose from {', '.join(self.codecs)}"
            )
        for name, dtype in rows.dtypes:
            if dtype in self.lossy_types:
                raise UnsupportedColumnTypeError(
                    f"{self.name} cannot hold the column {name} of type {dtype}"
                )
        if not files.is_replaceable(rows.sparkSession, path):
            raise FileExistsError(f"{path} holds files that are no earlier output")
        files.check_input_not_overwritten(rows, [path])
        options = self._options(
            [name for name in rows.columns if name not in folders], codec
        )
        try:
            rows.write.save(
                path,
                self.source,
                "overwrite",
                list(folders) or None,
                **options,
                **_COMMIT_OPTIONS,
            )
        except AnalysisException as error:
            if error.getCondition() == "UNSUPPORTED_DATA_TYPE_FOR_DATASOURCE":
                raise UnsupportedColumnTypeError(str(error).splitlines()[0]) from error
            raise

    def read(
        self, spark: SparkSession, path: str, schema: str | StructType = ORDER_SCHEMA
    ) -> DataFrame:
        """Read a dataset with an explicit schema. Raise ``FileNotFoundError`` if it has no data files."""
        if not files.has_data(spark, path):
            raise FileNotFoundError(f"no {self.name} files in {path}")
        return self.reader(spark, schema).load(path)

    def reader(
        self, spark: SparkSession, schema: str | StructType = ORDER_SCHEMA
    ) -> DataFrameReader:
        return (
            spark.read.format(self.source).schema(schema).options(**self.read_options)
        )

    def _options(self, columns: Sequence[str], codec: str) -> dict[str, str]:
        return {
            **self.write_options,
            "compression": "uncompressed" if codec == "none" else codec,
        }


class _AvroFormat(StorageFormat):
    """Writes orders with the strict order schema, so a null in a required column fails the write."""

    def held(self, orders: DataFrame) -> DataFrame:
        return orders.select(*ORDER_COLUMNS)

    def _options(self, columns: Sequence[str], codec: str) -> dict[str, str]:
        options = super()._options(columns, codec)
        if all(name in ORDER_TYPES for name in columns):
            options["avroSchema"] = json.dumps(avro_order_schema(columns))
        return options


PARQUET = StorageFormat("Parquet", "parquet", ("snappy", "none", "gzip", "zstd"))

# Spark 4 ships this class with Spark SQL. Only its short name "avro" needs the separate connector package.
AVRO = _AvroFormat(
    "Avro", "org.apache.spark.sql.avro.AvroFileFormat", ("none", "deflate")
)

# Standard CSV escapes quotes by doubling them. An explicit lineSep stops the reader rewriting CR in quoted fields.
_CSV_DIALECT = {"header": "true", "escape": '"', "lineSep": "\n"}
CSV = StorageFormat(
    "CSV",
    "csv",
    ("none", "gzip"),
    write_options={
        **_CSV_DIALECT,
        **_TIMESTAMP_OPTIONS,
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "maxRecordsPerFile": _ROWS_PER_TEXT_FILE,
    },
    # Without charToEscapeQuoteEscaping the reader drops NUL characters from quoted fields.
    read_options={
        **_CSV_DIALECT,
        "multiLine": "true",
        "charToEscapeQuoteEscaping": '"',
        "mode": "FAILFAST",
    },
    # Spark would write binary values as display strings, which do not round-trip.
    lossy_types=("binary",),
)

JSON = StorageFormat(
    "JSON",
    "json",
    ("none", "gzip"),
    write_options={
        **_TIMESTAMP_OPTIONS,
        "ignoreNullFields": "false",
        "maxRecordsPerFile": _ROWS_PER_TEXT_FILE,
    },
    read_options={"mode": "FAILFAST"},
)

# Jobs process the formats in this order, which also breaks ties between equal measurements.
FORMATS = (PARQUET, AVRO, CSV, JSON)
FORMAT_NAMES = tuple(storage.name for storage in FORMATS)


def find_format(name: str) -> StorageFormat | None:
    """Look up a format by case-insensitive name, returning None if it is unknown."""
    return next(
        (storage for storage in FORMATS if storage.folder == name.lower()), None
    )


def find_exported_formats(
    spark: SparkSession, export_dir: str
) -> dict[StorageFormat, str]:
    """Map each format with data in ``export_dir`` to its path. Raise ``FileNotFoundError`` if there are none."""
    format_paths = {storage: f"{export_dir}/{storage.folder}" for storage in FORMATS}
    exported_paths = {
        storage: path
        for storage, path in format_paths.items()
        if files.has_data(spark, path)
    }
    if not exported_paths:
        raise FileNotFoundError(f"no export in {export_dir}")
    return exported_paths


def check_columns(
    orders: DataFrame, formats: Sequence[StorageFormat] = FORMATS
) -> None:
    """Raise ``ValueError`` if an order column is missing, and warn about each extra column that a format drops."""
    if missing := [name for name in ORDER_COLUMNS if name not in orders.columns]:
        raise ValueError(f"the orders lack the columns {', '.join(missing)}")
    for storage in formats:
        for name in storage.left_out(orders):
            log.warning(
                "%s holds the order schema only and leaves out the column %s",
                storage.name,
                name,
            )


def write_and_read(
    rows: DataFrame, path: str, storage: StorageFormat = PARQUET
) -> DataFrame:
    """Write ``rows`` and read them back, which truncates the lineage and gives the planner size statistics."""
    storage.write(rows, path)
    return storage.reader(rows.sparkSession, rows.schema).load(path)
