"""Compact small Avro files with mixed schema versions into fewer, larger files that use the order schema."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from orderstow.functions.values import row_size_bytes
from orderstow.schema import ORDER_COLUMNS, ORDER_SCHEMA, ORDER_TYPES
from orderstow.session import collect_at_most, create_local_dataframe
from orderstow.sources.files import scratch_folder
from orderstow.sources.formats import AVRO, PARQUET, TARGET_FILE_BYTES, write_and_read
from orderstow.sources.landed import (
    REJECTED,
    SOUND,
    filter_invalid,
    has_outcome,
    filter_valid,
)
from orderstow.sources.landed_avro import decode_avro

# The compaction plan has one row per day and is broadcast. This limit covers more than two centuries.
MAX_DAYS = 100_000

# Avro encoding overhead per order: a length prefix for each string and a union index for each nullable field.
_FRAMING_BYTES_PER_RECORD = 14

_PLAN_SCHEMA = "landed_day date, source_files bigint, files int, first_file int"


def compact_avro(
    avro_files: DataFrame, output_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Write the records of all valid files to ``avro/landed_day=<day>`` in files of about ``target_bytes``.

    Invalid files are listed in the ``rejected`` table. A rerun overwrites both outputs, and source files are never
    modified. Returns one row per day that has records, with statistics from reading the new files back.

    Compressed file size does not reveal record size, so records are decoded once, staged in the shared scratch
    directory and measured there. Each day's size determines its file count, and each file is written by its own task.
    """
    spark = avro_files.sparkSession
    path = f"{output_dir}/{AVRO.folder}"
    sources = avro_files.select(
        "file_id",
        "file_path",
        F.col("landed_at").cast("date").alias("landed_day"),
        "body",
    )
    with scratch_folder(spark) as scratch_dir:
        records = write_and_read(decode_avro(sources), f"{scratch_dir}/records")
        PARQUET.write(
            filter_invalid(records).select("file_id", "file_path", "reason"),
            f"{output_dir}/rejected",
        )
        daily_sizes = collect_at_most(
            _aggregate_daily_sizes(_aggregate_file_sizes(records)),
            MAX_DAYS,
            "days to compact",
        )
        plan_rows = _plan_files(daily_sizes, target_bytes)
        plan = F.broadcast(create_local_dataframe(spark, plan_rows, _PLAN_SCHEMA))
        partition_id = F.col("first_file") + F.pmod(
            F.hash("file_id", "record_no"), F.col("files")
        )
        file_count = max(1, sum(row["files"] for row in plan_rows))
        partitioned = (
            filter_valid(records)
            .join(plan, "landed_day")
            .repartitionById(file_count, partition_id)
        )
        AVRO.write(
            partitioned.select(*ORDER_COLUMNS, "landed_day"),
            path,
            folders=["landed_day"],
        )
    output_stats = _aggregate_output_stats(
        AVRO.reader(spark, f"{ORDER_SCHEMA}, landed_day date").load(path)
    )
    return plan.select("landed_day", "source_files").join(output_stats, "landed_day")


def _aggregate_file_sizes(records: DataFrame) -> DataFrame:
    record_bytes = F.when(
        has_outcome(SOUND),
        row_size_bytes(ORDER_TYPES.items()) + _FRAMING_BYTES_PER_RECORD,
    )
    per_file = records.groupBy("file_id", "landed_day", "outcome")
    return per_file.agg(F.sum(record_bytes).alias("record_bytes"))


def _aggregate_daily_sizes(file_sizes: DataFrame) -> DataFrame:
    return (
        file_sizes.filter(~has_outcome(REJECTED))
        .groupBy("landed_day")
        .agg(
            F.count("*").alias("source_files"), F.sum("record_bytes").alias("day_bytes")
        )
        .filter(F.isnotnull("day_bytes"))
    )


def _plan_files(daily_sizes: Sequence[Row], target_bytes: int) -> list[dict]:
    file_counts = [max(1, round(row.day_bytes / target_bytes)) for row in daily_sizes]
    return [
        {
            "landed_day": row.landed_day,
            "source_files": row.source_files,
            "files": count,
            "first_file": end - count,
        }
        for row, count, end in zip(daily_sizes, file_counts, accumulate(file_counts))
    ]


def _aggregate_output_stats(compacted: DataFrame) -> DataFrame:
    per_file = compacted.groupBy(
        "landed_day", "_metadata.file_path", "_metadata.file_size"
    ).agg(
        F.count("*").alias("record_count"),
        F.count("customer_rating").alias("rated_records"),
        F.sum("quantity").alias("quantity"),
    )
    return per_file.groupBy("landed_day").agg(
        *(
            F.sum(name).alias(name)
            for name in ("record_count", "rated_records", "quantity")
        ),
        F.count("*").alias("output_files"),
        F.sum("file_size").alias("output_bytes"),
    )
