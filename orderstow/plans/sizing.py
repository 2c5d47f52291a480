"""Estimate on-disk export sizes before writing, and generate datasets of a target size."""

import logging
import math
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from orderstow.functions.columns import array_literal
from orderstow.functions.draws import SeededSampler
from orderstow.functions.values import row_size_bytes
from orderstow.schema import BYTES_PER_MB, ORDER_COLUMNS, ORDER_TYPES
from orderstow.session import run_concurrently, core_count, create_local_dataframe
from orderstow.sources import files
from orderstow.sources.formats import (
    FORMATS,
    TARGET_FILE_BYTES,
    StorageFormat,
    write_and_read,
)
from orderstow.sources.synthetic import (
    DEFAULT_SEED,
    as_orders,
    generate_order_columns,
    generate_row_ids,
)
from orderstow.sources.vocabulary import STANDARD_VOCABULARY, Vocabulary

log = logging.getLogger(__name__)

DEFAULT_TARGET_BYTES = 10 * 1024 * BYTES_PER_MB
NOMINAL_BYTES_PER_ORDER = 1024

_MIN_BYTES_PER_TASK = 4 * BYTES_PER_MB
_MAX_ATTEMPTS = 12

# A row's size class is the base-2 logarithm of its size, and no row exceeds 2^31 bytes.
_NUM_SIZE_CLASSES = 32
_MIN_SAMPLE_ROWS_PER_CLASS = 200


def estimate_export_sizes(
    orders: DataFrame, sample_size: int = 10_000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate the size in bytes of ``orders`` in each format by writing a sample of about ``sample_size`` rows.

    A few very long reviews can outweigh thousands of typical orders, and a simple random sample would miss or
    overweight them, so the sample is stratified by row size. One scan computes each size class's exact raw bytes;
    the sample only estimates the encoded-to-raw size ratio per format and class. File headers are excluded.
    """
    spark = orders.sparkSession
    sized_df = orders.select(
        *ORDER_COLUMNS, row_size_bytes(ORDER_TYPES.items()).alias("plain_bytes")
    )
    sized_df = sized_df.withColumn(
        "size_class", F.log2(F.col("plain_bytes") + 1).cast("int")
    )
    class_totals = _collect_class_totals(sized_df)
    fraction = F.get(
        array_literal(_compute_sampling_fractions(class_totals, sample_size), "double"),
        "size_class",
    )
    is_sampled = SeededSampler(seed, "order_id").fraction("trial") < fraction
    # Write one sorted file per size class so that the compressed size is reproducible.
    sorted_df = (
        sized_df.filter(is_sampled)
        .repartition("size_class")
        .sortWithinPartitions("size_class", "order_id")
    )
    with files.scratch_folder(spark) as scratch:
        sample_df = write_and_read(sorted_df, f"{scratch}/trial")
        sample_totals = _collect_class_totals(sample_df)
        weights = {
            size_class: class_totals[size_class].plain_bytes / row.plain_bytes
            for size_class, row in sample_totals.items()
        }
        estimates = run_concurrently(
            spark,
            partial(_estimate_bytes_from_sample, sample_df, weights, scratch),
            FORMATS,
        )
    counts = {
        "row_count": sum(row.row_count for row in class_totals.values()),
        "trial_rows": sum(row.row_count for row in sample_totals.values()),
    }
    return create_local_dataframe(
        spark,
        (
            {"format_name": storage.name, **counts, "estimated_bytes": size}
            for storage, size in zip(FORMATS, estimates)
        ),
        "format_name string, row_count bigint, trial_rows bigint, estimated_bytes bigint",
    )


def _collect_class_totals(df: DataFrame) -> dict[int, Row]:
    totals = df.groupBy("size_class").agg(
        F.count("*").alias("row_count"), F.sum("plain_bytes").alias("plain_bytes")
    )
    return {row.size_class: row for row in totals.collect()}


def _compute_sampling_fractions(
    class_totals: Mapping[int, Row], sample_size: int
) -> list[float]:
    """Return each size class's sampling fraction, allocating the sample in proportion to its share of total bytes."""
    total_bytes = sum(row.plain_bytes for row in class_totals.values())
    fractions = [0.0] * _NUM_SIZE_CLASSES
    for size_class, row in class_totals.items():
        fractions[size_class] = (
            max(_MIN_SAMPLE_ROWS_PER_CLASS, sample_size * row.plain_bytes / total_bytes)
            / row.row_count
        )
    return fractions


def _estimate_bytes_from_sample(
    trial: DataFrame, weights: Mapping[int, float], scratch: str, storage: StorageFormat
) -> int:
    spark = trial.sparkSession
    path = f"{scratch}/{storage.folder}"
    storage.write(trial.select(*ORDER_COLUMNS).limit(0), f"{path}-header")
    header_bytes = files.stored_bytes(spark, f"{path}-header")
    storage.write(trial.drop("plain_bytes"), path, folders=["size_class"])
    estimate = 0.0
    for size_class, weight in weights.items():
        partition_dir = f"{path}/size_class={size_class}"
        total_header_bytes = header_bytes * len(
            files.glob(spark, f"{partition_dir}/part-*")
        )
        estimate += weight * (
            files.stored_bytes(spark, partition_dir) - total_header_bytes
        )
    return round(estimate)


def generate_to_size(
    spark: SparkSession,
    output_dir: str,
    target_bytes: int = DEFAULT_TARGET_BYTES,
    seed: int = DEFAULT_SEED,
    vocabulary: Vocabulary = STANDARD_VOCABULARY,
    formats: Sequence[StorageFormat] = FORMATS,
    tolerance: float = 0.02,
) -> DataFrame:
    """For each format, write enough synthetic orders to reach ``target_bytes`` on disk, within ``tolerance``.

    The initial row count assumes 1 KB per order, which is two to nine times the actual size. Each later attempt
    applies the secant method to the last two sizes and overwrites the previous dataset. No padding is added.
    """
    if target_bytes <= 0:
        raise ValueError("the target size must be positive")
    # Keep the file count fixed across attempts so that the size grows smoothly with the row count.
    parallelism = min(core_count(spark), target_bytes // _MIN_BYTES_PER_TASK)
    num_partitions = max(parallelism, math.ceil(target_bytes / TARGET_FILE_BYTES))
    column_exprs = generate_order_columns(seed, vocabulary)

    def write_to_target_size(storage: StorageFormat) -> dict:
        path = f"{output_dir}/{storage.folder}"
        attempts = []
        row_count = max(1, target_bytes // NOMINAL_BYTES_PER_ORDER)
        while True:
            storage.write(
                as_orders(
                    generate_row_ids(spark, row_count, num_partitions).withColumns(
                        column_exprs
                    )
                ),
                path,
            )
            size = files.stored_bytes(spark, path)
            log.info(
                "%s: %d orders take %d of %d bytes",
                storage.name,
                row_count,
                size,
                target_bytes,
            )
            attempts.append((row_count, size))
            converged = abs(size - target_bytes) <= tolerance * target_bytes
            next_row_count = _estimate_next_row_count(attempts, target_bytes)
            if (
                converged
                or next_row_count in dict(attempts)
                or len(attempts) == _MAX_ATTEMPTS
            ):
                result = {
                    "record_count": row_count,
                    "size_bytes": size,
                    "rounds": len(attempts),
                    "within_target": converged,
                }
                return {
                    "format_name": storage.name,
                    "target_bytes": target_bytes,
                    **result,
                }
            row_count = next_row_count

    return create_local_dataframe(
        spark,
        run_concurrently(spark, write_to_target_size, formats),
        "format_name string, target_bytes bigint, record_count bigint, size_bytes bigint, rounds int, "
        "within_target boolean",
    )


def _estimate_next_row_count(
    attempts: Sequence[tuple[int, int]], target_bytes: int
) -> int:
    (prev_row_count, prev_size), (row_count, size) = [(0, 0), *attempts][-2:]
    bytes_per_row = (size - prev_size) / (row_count - prev_row_count)
    if bytes_per_row <= 0:
        bytes_per_row = size / row_count
    return max(1, round(row_count + (target_bytes - size) / bytes_per_row))
