"""Compare formats within each benchmark run: rankings, winners, ratios to the best value and baseline comparisons.

``results`` contains ``run_id``, ``format_name`` and the five metrics. Rows are deduplicated on the first two
columns before any window function, so each window holds one row per format. NaN is treated as null. Ties are
broken by format registry order, then by code point for unregistered names.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderstow.functions.columns import explode_rows, array_literal
from orderstow.functions.values import known
from orderstow.schema import METRICS
from orderstow.sources.formats import FORMAT_NAMES, PARQUET

BASELINE = PARQUET.name

RATIO_COLUMNS = dict(
    zip(
        METRICS,
        ("storage_ratio", "write_ratio", "read_ratio", "filter_ratio", "agg_ratio"),
    )
)
WINNER_COLUMNS = dict(
    zip(
        METRICS,
        (
            "best_storage",
            "fastest_write",
            "fastest_read",
            "fastest_filter",
            "fastest_aggregation",
        ),
    )
)
LEAD_COLUMNS = {"storage_mb": "storage_factor", "read_full_time_sec": "read_factor"}


def deduplicate_results(results: DataFrame) -> DataFrame:
    return results.dropDuplicates(["run_id", "format_name"])


def unpivot_metrics(results: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Unpivot the metric columns into ``metric`` and ``metric_value``, with one row per input row and metric."""
    id_columns = [name for name in results.columns if name not in METRICS]
    return results.select(
        *id_columns,
        explode_rows({"metric": name, "metric_value": known(name)} for name in metrics)
    )


def rank_formats(results: DataFrame) -> DataFrame:
    """Rank formats per run and metric, with nulls last. ``place`` starts at 1 and has no gaps."""
    return _repartition_and_unpivot(results).select(
        "run_id",
        "metric",
        "format_name",
        F.row_number().over(_ranking_window()).alias("place"),
        "metric_value",
        F.round("metric_value", 2).alias("shown_value"),
    )


def get_best_formats(results: DataFrame) -> DataFrame:
    """Return the best format and the runner-up for each run and metric, ignoring null values."""
    rank_window = _ranking_window()
    non_null_metrics = _repartition_and_unpivot(results).filter(
        F.isnotnull("metric_value")
    )
    ranked = non_null_metrics.select(
        "run_id",
        "metric",
        "format_name",
        F.col("metric_value").alias("best_value"),
        F.lead("format_name").over(rank_window).alias("runner_up"),
        F.lead("metric_value").over(rank_window).alias("runner_up_value"),
        F.row_number().over(rank_window).alias("place"),
    )
    return ranked.filter(F.col("place") == 1).drop("place")


def compute_ratios_to_best(results: DataFrame) -> DataFrame:
    """Return each format's five metrics as ratios to the run's minimum, or null where the minimum is 0."""
    run_window = Window.partitionBy("run_id")
    ratios = (
        _ratio_to_min(known(metric), F.min(known(metric)).over(run_window)).alias(name)
        for metric, name in RATIO_COLUMNS.items()
    )
    return deduplicate_results(results).select("run_id", "format_name", *ratios)


def compare_to_baseline(results: DataFrame, baseline: str = BASELINE) -> DataFrame:
    """Return the worst format and its ratio to ``baseline`` per run and metric, skipping runs without the baseline."""
    comparisons = [
        F.struct(
            F.lit(metric).alias("metric"),
            _value_for_format(baseline, known(metric)).alias("baseline_value"),
            _argmin_format(-known(metric)).alias("worst_format"),
            F.max(known(metric)).alias("worst_value"),
        )
        for metric in METRICS
    ]
    return (
        results.groupBy("run_id")
        .agg(
            F.bool_or(F.col("format_name") == baseline).alias("has_baseline"),
            F.array(comparisons).alias("extremes"),
        )
        .filter("has_baseline")
        .select("run_id", F.inline("extremes"))
        .withColumn("factor", F.try_divide("worst_value", "baseline_value"))
    )


def summarize_runs(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Return one row per run with each metric's winner and the worst-to-baseline ratios for size and full scan time."""
    winners = (
        _argmin_format(known(metric)).alias(name)
        for metric, name in WINNER_COLUMNS.items()
    )
    factors = (
        F.try_divide(
            F.max(known(metric)), _value_for_format(BASELINE, known(metric))
        ).alias(name)
        for metric, name in LEAD_COLUMNS.items()
    )
    summary = (
        deduplicate_results(results)
        .groupBy("run_id")
        .agg(F.count("*").alias("format_count"), *winners, *factors)
    )
    return (
        runs.select("run_id", "test_type", "record_count")
        .join(summary, "run_id", "left")
        .fillna(0, "format_count")
    )


def build_scorecard(results: DataFrame) -> DataFrame:
    """Return the ranking with ``ratio`` (value / best) and ``lead_over_worst`` (worst / value) added."""
    metric_window = Window.partitionBy("run_id", "metric")
    value = F.col("metric_value")
    return rank_formats(results).withColumns(
        {
            "ratio": _ratio_to_min(value, F.min(value).over(metric_window)),
            "lead_over_worst": F.try_divide(F.max(value).over(metric_window), value),
        }
    )


def _repartition_and_unpivot(results: DataFrame) -> DataFrame:
    """Deduplicate, repartition by run and unpivot. Repartitioning before the unpivot shuffles a fifth as many rows."""
    return unpivot_metrics(deduplicate_results(results).repartition("run_id"))


def _ranking_window() -> WindowSpec:
    return Window.partitionBy("run_id", "metric").orderBy(
        F.asc_nulls_last("metric_value"), *_tiebreak_columns()
    )


def _tiebreak_columns() -> list[Column]:
    name = F.col("format_name")
    # Negate the position in the reversed registry so that unregistered names (position 0) sort last.
    return [
        -F.array_position(array_literal(reversed(FORMAT_NAMES), "string"), name),
        name,
    ]


def _ratio_to_min(value: Column, min_value: Column) -> Column:
    """Return ``value / min_value``, or null if the minimum is 0. Equal values give exactly 1, even if infinite."""
    return (
        F.when(min_value == 0, None)
        .when(value == min_value, 1.0)
        .otherwise(F.try_divide(value, min_value))
    )


def _argmin_format(value: Column) -> Column:
    return F.min(F.when(F.isnotnull(value), F.struct(value, *_tiebreak_columns())))[
        "format_name"
    ]


def _value_for_format(format_name: str, value: Column) -> Column:
    return F.max(F.when(F.col("format_name") == format_name, value))
