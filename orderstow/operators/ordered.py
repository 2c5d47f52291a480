"""Exact running totals, quantiles and lagged values for groups too large for a single task.

A window function processes each group in one task. To avoid that, rows are first split into range partitions of
roughly equal size, identified by ``slice_no``. Windows then run within each partition, and only a few rows per
partition are exchanged across boundaries. Group keys must not be null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderstow.functions.columns import explode_rows
from orderstow.sources.files import scratch_folder, new_work_dir
from orderstow.sources.formats import write_and_read


def range_partition(
    df: DataFrame, sort_cols: Sequence[str], work_dir: str | None = None
) -> DataFrame:
    """Range-partition and sort by ``sort_cols``, adding a partition ID (``slice_no``) and a row ID (``row_no``).

    ``slice_no`` is non-decreasing in sort order, and ``row_no`` is consecutive within a partition. ``sort_cols``
    should uniquely identify each row, because ties go to the same partition.

    Spark samples the data to pick range boundaries, so they can change on recomputation. The result is therefore
    materialized to shared storage, where it also survives executor loss. Pass ``work_dir`` to manage cleanup yourself.
    """
    partitioned = (
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {
                "slice_no": F.spark_partition_id(),
                "row_no": F.monotonically_increasing_id(),
            }
        )
    )
    return write_and_read(
        partitioned,
        f"{work_dir}/slices" if work_dir else new_work_dir(df.sparkSession, "slices"),
    )


def with_positions(
    df: DataFrame,
    keys: Sequence[str],
    sort_cols: Sequence[str],
    weight: str,
    work_dir: str | None = None,
) -> DataFrame:
    """Add ``position``, the sum of ``weight`` over the group's preceding rows, and ``group_size``, the group total."""
    partitioned = range_partition(df, [*keys, *sort_cols], work_dir)
    offsets = _with_partition_offsets(
        partitioned.groupBy(*keys, "slice_no").agg(F.sum(weight).alias("slice_size")),
        keys,
    )
    running_window = (
        Window.partitionBy(*keys, "slice_no")
        .orderBy("row_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    position = F.col("slice_start") + F.sum(weight).over(running_window) - F.col(weight)
    return partitioned.join(offsets, [*keys, "slice_no"]).select(
        *df.columns, position.alias("position"), "group_size"
    )


def exact_summary(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    id_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute ``value_count``, ``least``, ``mean`` and linearly interpolated quantiles of ``value_col`` per group.

    Spark's built-in exact percentile collects all of a group's values in one task. This instead uses partition sizes
    to locate the two rows around each quantile and looks up only those. ``id_col`` breaks ties between equal values.
    """
    with scratch_folder(df.sparkSession) as scratch_dir:
        partitioned = range_partition(
            df.select(*keys, value_col, id_col), [*keys, value_col, id_col], scratch_dir
        )
        summary = _summarize_partitions(
            partitioned, keys, value_col, quantiles, scratch_dir
        )
        return write_and_read(summary, new_work_dir(df.sparkSession, "summary"))


def _summarize_partitions(
    partitioned: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    scratch_dir: str,
) -> DataFrame:
    partition_stats = partitioned.groupBy(*keys, "slice_no").agg(
        F.count("*").alias("slice_size"), F.min("row_no").alias("first_row")
    )
    ranks = {
        name: quantile * (F.col("group_size") - 1)
        for name, quantile in quantiles.items()
    }
    row_offset = F.col("position") - F.col("slice_start")
    quantile_rows = (
        _with_partition_offsets(partition_stats, keys)
        .select(
            "*",
            explode_rows(
                {"position": round_fn(rank)}
                for rank in ranks.values()
                for round_fn in (F.floor, F.ceil)
            ),
        )
        .filter((row_offset >= 0) & (row_offset < F.col("slice_size")))
        .select(
            (F.col("first_row") + row_offset).alias("row_no"), "position", "group_size"
        )
        .distinct()
    )
    # Materialize so Spark knows this table is small enough to broadcast and avoids shuffling the large side.
    quantile_rows = write_and_read(quantile_rows, f"{scratch_dir}/quantile-rows")

    def interpolate_quantile(rank: Column) -> Column:
        low, high = (
            F.max(F.when(F.col("position") == round_fn(rank), F.col(value_col)))
            for round_fn in (F.floor, F.ceil)
        )
        return F.when(low == high, low).otherwise(
            low + F.max(rank - F.floor(rank)) * (high - low)
        )

    return (
        partitioned.join(quantile_rows, "row_no", "left")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("value_count"),
            F.min(value_col).alias("least"),
            F.avg(value_col).alias("mean"),
            *(interpolate_quantile(rank).alias(name) for name, rank in ranks.items()),
        )
    )


def with_preceding_values(
    partitioned: DataFrame,
    keys: Sequence[str],
    value_col: str,
    lookback: int,
    wanted: Column | bool = True,
) -> DataFrame:
    """Add ``preceding``, an array of up to ``lookback`` previous values in each row's group, most recent first.

    The result is filtered by the ``wanted`` predicate, which may reference ``preceding``. The input must have the
    ``slice_no`` and ``row_no`` columns from ``range_partition``, and ``value_col`` must not contain nulls.

    Only a partition's first rows need values from earlier partitions, and only from their last rows. A second
    window combines these boundary rows, so it holds at most ``2 * lookback`` rows per partition for each group.
    """
    partition_window = Window.partitionBy(*keys, "slice_no").orderBy("row_no")
    is_head, is_tail = (
        F.isnull(shift_fn(value_col, lookback).over(partition_window))
        for shift_fn in (F.lag, F.lead)
    )
    boundary_window = Window.partitionBy(
        *keys, F.when(~F.col("is_border"), F.col("slice_no"))
    ).orderBy("row_no")

    def collect_lags(window: WindowSpec) -> Column:
        return F.array(
            [F.lag(value_col, offset).over(window) for offset in range(1, lookback + 1)]
        )

    merged_lags = F.when(
        F.col("is_head"), F.array_compact(collect_lags(boundary_window))
    ).otherwise(F.col("preceding"))
    return (
        partitioned.withColumns(
            {
                "preceding": collect_lags(partition_window),
                "is_head": is_head,
                "is_border": is_head | is_tail,
            }
        )
        .filter(F.col("is_border") | wanted)
        .withColumn("preceding", merged_lags)
        .filter(F.lit(wanted))
        .drop("is_head", "is_border")
    )


def _with_partition_offsets(
    partition_stats: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``slice_start`` and ``group_size`` based on ``slice_size``. The window holds one row per range partition."""
    group_window = Window.partitionBy(*keys)
    offset = F.sum("slice_size").over(group_window.orderBy("slice_no")) - F.col(
        "slice_size"
    )
    return partition_stats.withColumns(
        {"slice_start": offset, "group_size": F.sum("slice_size").over(group_window)}
    )
