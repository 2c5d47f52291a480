"""Ingest landed records into Parquet and quarantine invalid ones.

Both tables are produced by a single write, as the ``table=orders`` and ``table=quarantine`` partitions of one
output. The input files are therefore decoded once, and a rerun overwrites both tables together.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstow.operators.deliveries import union_landing_records, deduplicate_records
from orderstow.schema import ORDER_COLUMNS
from orderstow.sources import files
from orderstow.sources.formats import PARQUET
from orderstow.sources.landed import BLANK, SOUND, has_outcome
from orderstow.sources.landing_folder import decode_files

_LOADED = "loaded"


class LoadResult(NamedTuple):
    """The two output tables. Each quarantine row includes its source file, ``reason`` and ``raw_text``."""

    orders: DataFrame
    quarantine: DataFrame


def load_records(records: DataFrame, output_dir: str) -> LoadResult:
    """Write the records from any landing file decoder, without deduplicating orders."""
    table = F.when(has_outcome(SOUND), "orders").otherwise("quarantine")
    routed_df = records.filter(~has_outcome(BLANK)).withColumn("table", table)
    path = f"{output_dir}/{_LOADED}"
    PARQUET.write(routed_df, path, folders=["table"])
    stored_df = PARQUET.reader(records.sparkSession, routed_df.schema).load(path)
    return LoadResult(
        stored_df.filter(F.col("table") == "orders").drop(
            "table", "outcome", "reason", "raw_text"
        ),
        stored_df.filter(F.col("table") == "quarantine").drop("table"),
    )


def load_files(
    spark: SparkSession, paths: Sequence[str], output_dir: str
) -> LoadResult:
    """Ingest CSV, JSON Lines and Avro files of any size, splitting each file across parallel tasks.

    Input files are never modified; an output path that would overwrite one is rejected.
    """
    records = decode_files(spark, paths)
    uris = (files.file_status(spark, path)["uri"] for path in paths)
    files.check_files_not_overwritten(spark, uris, [f"{output_dir}/{_LOADED}"])
    return load_records(records, output_dir)


def get_record_statuses(result: LoadResult) -> DataFrame:
    """Return ``file_name``, ``status`` and the order (if valid) per valid record, invalid record and rejected file."""
    # Escape plus signs: they are literal in a URI path, but form decoding turns them into spaces.
    name = F.url_decode(
        F.replace(F.substring_index("file_path", "/", -1), F.lit("+"), F.lit("%2B"))
    ).alias("file_name")
    valid_df = result.orders.select(name, F.lit(SOUND).alias("status"), *ORDER_COLUMNS)
    invalid_df = result.quarantine.select(name, F.col("outcome").alias("status"))
    return valid_df.unionByName(invalid_df, allowMissingColumns=True)


def consolidate(
    csv_files: DataFrame, json_lines: DataFrame, avro_files: DataFrame, output_dir: str
) -> LoadResult:
    """Deduplicate orders across all three formats and write the most recently landed record of each."""
    return load_records(
        deduplicate_records(union_landing_records(csv_files, json_lines, avro_files)),
        output_dir,
    )
