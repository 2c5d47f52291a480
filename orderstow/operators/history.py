"""Benchmark history analysis: unit costs, scaling trends, a leaderboard, break-even points and regressions.

``runs`` has one row per run and ``results`` holds its per-format measurements; results of unknown runs are ignored.
The history may be skewed toward one machine or test type, so these groups are never sorted in a single task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstow.functions.columns import explode_rows, array_literal
from orderstow.functions.values import finite, is_finite
from orderstow.operators.ordered import (
    exact_summary,
    range_partition,
    with_preceding_values,
)
from orderstow.operators.scorecard import BASELINE, unpivot_metrics, deduplicate_results
from orderstow.schema import METRICS, PRESET_ROWS, READ_METRICS
from orderstow.sources.formats import FORMAT_NAMES

_MILLION = 1_000_000


def get_finite_measurements(
    runs: DataFrame, results: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Return one row per run, format and metric with a finite ``metric_value``, including the run's columns."""
    return unpivot_metrics(
        deduplicate_results(results).join(runs, "run_id"), metrics
    ).filter(is_finite("metric_value"))


def pivot_by_format(
    runs: DataFrame,
    results: DataFrame,
    metrics: Sequence[str],
    clean_metric: Callable[[str], Column],
) -> DataFrame:
    """Pivot results to one row per run and ``metric``, with two arrays indexed by registered format.

    ``measured`` holds each format's value after applying ``clean_metric``, and ``reported`` flags whether the
    format has a result row. Both are null for a run without results.
    """
    format_conditions = [F.col("format_name") == name for name in FORMAT_NAMES]

    def pivot_values(value: Column) -> Column:
        return F.array(
            [F.max(F.when(condition, value)) for condition in format_conditions]
        )

    per_run = results.groupBy("run_id").agg(
        F.array(*map(F.bool_or, format_conditions)).alias("reported"),
        *(pivot_values(clean_metric(metric)).alias(metric) for metric in metrics),
    )
    return runs.join(per_run, "run_id", "left").select(
        *runs.columns,
        "reported",
        explode_rows(
            {"metric": metric, "measured": F.col(metric)} for metric in metrics
        ),
    )


def compute_unit_costs(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Compute the min, mean, median and p95 of megabytes and seconds per million orders by test type and format."""
    measurements = get_finite_measurements(
        runs.filter(F.col("record_count") > 0), results
    )
    costs = measurements.withColumn(
        "cost", F.col("metric_value") * _MILLION / F.col("record_count")
    )
    keys = ["test_type", "format_name", "metric"]
    summary = exact_summary(
        costs, keys, "cost", "run_id", {"median_cost": 0.5, "p95_cost": 0.95}
    )
    return summary.withColumnsRenamed(
        {"value_count": "run_count", "least": "least_cost", "mean": "mean_cost"}
    )


def fit_scaling_trends(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Fit a least-squares line of each metric against order count and predict its value at the full preset size.

    A line is fitted for each machine, format and metric measured at two or more dataset sizes.
    """
    millions = F.col("record_count") / _MILLION
    has_multiple_sizes = F.min("record_count") < F.max("record_count")
    return (
        get_finite_measurements(runs, results)
        .groupBy("machine", "format_name", "metric")
        .agg(
            F.count("*").alias("run_count"),
            F.when(
                has_multiple_sizes, F.regr_intercept("metric_value", millions)
            ).alias("base_cost"),
            F.when(has_multiple_sizes, F.regr_slope("metric_value", millions)).alias(
                "cost_per_million"
            ),
        )
        .withColumn(
            "full_preset_cost",
            F.col("base_cost")
            + F.col("cost_per_million") * PRESET_ROWS["full"] / _MILLION,
        )
    )


def build_leaderboard(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Count runs, failures and wins per test type, format and metric, with the geometric mean ratio to the best."""
    comparisons = (
        pivot_by_format(runs, results, METRICS, finite)
        .withColumn("best", F.array_min("measured"))
        .withColumns(
            {
                "winner_no": F.array_position("measured", F.col("best")) - 1,
                "log_best": F.ln("best"),
            }
        )
    )
    # The logarithm of a non-positive value is null, which excludes that run from the mean.
    log_ratio = F.ln(F.get("measured", "format_no")) - F.col("log_best")
    return (
        comparisons.select(
            "*",
            F.posexplode(array_literal(FORMAT_NAMES, "string")).alias(
                "format_no", "format_name"
            ),
        )
        .groupBy("test_type", "format_name", "metric")
        .agg(
            F.count("*").alias("run_count"),
            (F.count("*") - F.count_if(F.get("reported", "format_no"))).alias(
                "failed_runs"
            ),
            F.count_if(F.col("winner_no") == F.col("format_no")).alias("wins"),
            F.exp(F.avg(log_ratio)).alias("typical_ratio"),
        )
    )


def compute_break_even_points(
    runs: DataFrame, results: DataFrame, target_format: str = BASELINE
) -> DataFrame:
    """Compute how many reads offset the cost of converting to ``target_format``, per machine, format and read metric.

    The conversion cost is a full scan of the source format plus a write of the target. Only runs that measured both
    formats are included, so failed runs do not bias the result. ``break_even_reads`` is null if no time is saved.
    """
    is_target = F.col("format_name") == target_format
    target_times = (
        results.filter(is_target)
        .groupBy("run_id")
        .agg(F.first(F.struct(*METRICS)).alias("target"))
    )
    conversion_time = F.col("read_full_time_sec") + F.col("target.write_time_sec")
    savings = explode_rows(
        {"metric": name, "saved": F.col(name) - F.col(f"target.{name}")}
        for name in READ_METRICS
    )
    millions = F.sum("record_count") / _MILLION
    return (
        deduplicate_results(results.filter(~is_target))
        .join(target_times, "run_id")
        .join(runs.filter(F.col("record_count") > 0), "run_id")
        .select(
            "machine",
            "format_name",
            "record_count",
            conversion_time.alias("conversion"),
            savings,
        )
        .filter(is_finite("conversion") & is_finite("saved"))
        .groupBy("machine", "format_name", "metric")
        .agg(
            F.count("*").alias("run_count"),
            (F.sum("conversion") / millions).alias("conversion_sec_per_million"),
            (F.sum("saved") / millions).alias("saved_sec_per_million"),
            F.when(F.sum("saved") > 0, F.sum("conversion") / F.sum("saved")).alias(
                "break_even_reads"
            ),
        )
    )


def detect_regressions(
    runs: DataFrame, results: DataFrame, lookback: int = 5, threshold: float = 2.0
) -> DataFrame:
    """Return measurements above ``threshold`` times the rolling median of the previous ``lookback`` values.

    Only positive values with the same machine, order count, format and metric are compared. Only the narrow runs
    table is sorted globally; the measurements inherit its range partition IDs through the join.
    """
    sort_cols = ["machine", "record_count", "finished_at", "run_id"]
    measurements = get_finite_measurements(
        range_partition(runs.select(*sort_cols), sort_cols), results
    ).filter(F.col("metric_value") > 0)
    low, high = (
        F.get(F.sort_array("preceding"), index)
        for index in ((lookback - 1) // 2, lookback // 2)
    )
    baseline = low if lookback % 2 else low + (high - low) / 2
    is_regression = (F.size("preceding") == lookback) & (
        F.col("metric_value") > threshold * baseline
    )
    series_keys = ["machine", "record_count", "format_name", "metric"]
    return (
        with_preceding_values(
            measurements, series_keys, "metric_value", lookback, wanted=is_regression
        )
        .withColumns(
            {"baseline_value": baseline, "factor": F.col("metric_value") / baseline}
        )
        .select(
            "run_id",
            "format_name",
            "metric",
            "machine",
            "metric_value",
            "baseline_value",
            "factor",
        )
    )
