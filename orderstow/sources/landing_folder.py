"""Read delivered files of any size, by folder or by path, when they have not been loaded into a landing table.

``file_id`` is a hash of the file path, and ``landed_at`` is the file's modification time.
"""

from collections.abc import Sequence
from functools import reduce
from pathlib import PurePosixPath
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from orderstow.session import create_local_dataframe
from orderstow.sources import files
from orderstow.sources.formats import AVRO, CSV, JSON, StorageFormat
from orderstow.sources.landed_json import decode_json
from orderstow.sources.split_avro import decode_avro_files
from orderstow.sources.split_csv import decode_csv_files

_EXTENSIONS = {CSV: (".csv",), JSON: (".json", ".jsonl"), AVRO: (".avro",)}
_RANGE_DECODERS = {CSV: decode_csv_files, AVRO: decode_avro_files}

LANDING_FORMATS = tuple(_EXTENSIONS)

# Number of low-order bits that monotonically_increasing_id uses for the row number within a partition.
_ROW_BITS = 33


def decode_folder(
    spark: SparkSession, folder: str, storage_format: StorageFormat
) -> DataFrame:
    """Recursively decode the files of one format under ``folder`` into records, as described in ``sources.landed``."""
    if storage_format is JSON:
        return decode_json(read_lines(spark, folder, storage_format))
    return _RANGE_DECODERS[storage_format](
        _build_recursive_reader(spark, storage_format)
        .load(folder, "binaryFile")
        .select(*_source_metadata_columns(), "length")
    )


def decode_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Decode the given files, inferring each format from the file extension. Duplicate paths are read once."""
    if not paths:
        raise ValueError("name at least one file")
    statuses_by_format: dict[StorageFormat, dict[str, dict]] = {}
    for path in paths:
        status = files.file_status(spark, path)
        statuses_by_format.setdefault(_infer_format(path), {})[status["uri"]] = status
    decoded_dfs = (
        _decode_listed(spark, list(statuses.values()), storage_format)
        for storage_format, statuses in statuses_by_format.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), decoded_dfs
    )


def read_lines(
    spark: SparkSession, folder: str, storage_format: StorageFormat
) -> DataFrame:
    """Read files in parallel splits, returning one row per line with the ``json_lines`` schema."""
    return _with_line_ids(
        _build_recursive_reader(spark, storage_format).text(folder, lineSep="\n")
    )


def _infer_format(path: str) -> StorageFormat:
    name = PurePosixPath(path).name
    if name.startswith(("_", ".")):
        raise ValueError(f"{path} is a hidden file, which Spark does not read")
    for storage_format, extensions in _EXTENSIONS.items():
        if name.lower().endswith(extensions):
            return storage_format
    raise ValueError(
        f"the ending of {path} is not that of a CSV, JSON Lines or Avro file"
    )


def _decode_listed(
    spark: SparkSession, statuses: Sequence[dict], storage_format: StorageFormat
) -> DataFrame:
    if storage_format is JSON:
        paths = [files.escape_glob(unquote(status["uri"])) for status in statuses]
        return decode_json(_with_line_ids(spark.read.text(paths, lineSep="\n")))
    file_listing = create_local_dataframe(
        spark, statuses, "uri string, length bigint, changed_ms bigint"
    )
    return _RANGE_DECODERS[storage_format](
        file_listing.select(
            *_file_metadata_columns(F.col("uri"), F.timestamp_millis("changed_ms")),
            "length",
        )
    )


def _with_line_ids(lines: DataFrame) -> DataFrame:
    # A split never has more lines than bytes, so adding its offset keeps line IDs increasing across the file.
    line_id = (
        F.col("_metadata.file_block_start")
        + F.monotonically_increasing_id() % 2**_ROW_BITS
    )
    return lines.select(
        line_id.alias("line_id"),
        *_source_metadata_columns(),
        F.col("value").alias("body"),
    )


def _build_recursive_reader(
    spark: SparkSession, storage_format: StorageFormat
) -> DataFrameReader:
    return spark.read.options(
        recursiveFileLookup="true",
        pathGlobFilter="*{" + ",".join(_EXTENSIONS[storage_format]) + "}",
    )


def _source_metadata_columns() -> list[Column]:
    return _file_metadata_columns(
        F.col("_metadata.file_path"), F.col("_metadata.file_modification_time")
    )


def _file_metadata_columns(uri: Column, modified_at: Column) -> list[Column]:
    return [
        F.xxhash64(uri).alias("file_id"),
        uri.alias("file_path"),
        modified_at.cast("timestamp_ntz").alias("landed_at"),
    ]
