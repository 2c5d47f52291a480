"""Forecast the workload durations of a planned benchmark run.

The model is ``seconds = rate * (orders + startup_orders)``. The startup cost, expressed in orders, is fitted per
format and metric; the rate is also fitted per machine. Rates are medians, so they are robust to outliers from
stalled measurements. The seconds-per-order baseline is the special case with no startup cost or per-machine rates.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstow.functions.columns import array_literal
from orderstow.operators.history import get_finite_measurements
from orderstow.schema import TIME_METRICS
from orderstow.sources.files import scratch_folder
from orderstow.sources.formats import FORMAT_NAMES, PARQUET, write_and_read

log = logging.getLogger(__name__)

# A null machine, format or metric marks a fallback row, used when no more specific row exists.
_WORKLOAD_SCHEMA = "metric string, format_name string, startup_orders double, log_rate double, log_plain_rate double"
_MODEL_SCHEMA = f"machine string, {_WORKLOAD_SCHEMA}, measurements bigint"
_WORKLOAD_KEYS = ["metric", "format_name"]

_STARTUP_CANDIDATES = (0.0, *(2.0**power for power in range(4, 25)))
_MIN_MEASUREMENTS_PER_MACHINE = 3

# Clamping log values to this magnitude keeps forecasts positive and finite.
_LOG_LIMIT = 700


def train(runs: DataFrame, results: DataFrame, model_path: str) -> DataFrame:
    """Fit the model to the positive, finite timings of ``runs``, save it and return the saved model."""
    timings = _get_measured_times(runs.filter(F.col("record_count") > 0), results)
    with scratch_folder(runs.sparkSession) as scratch:
        # Materialize so that Spark knows this table is small and avoids shuffling all timings by workload.
        startup_costs = write_and_read(
            _fit_startup_costs(timings), f"{scratch}/startup-costs"
        )
        PARQUET.write(
            _compute_median_rates(timings.join(startup_costs, _WORKLOAD_KEYS)),
            model_path,
        )
    return load_model(runs.sparkSession, model_path)


def load_model(spark: SparkSession, model_path: str) -> DataFrame:
    return PARQUET.read(spark, model_path, _MODEL_SCHEMA)


def predict(model: DataFrame, planned_runs: DataFrame) -> DataFrame:
    """Return ``predicted_sec`` for each planned run (``machine``, ``record_count``), format and metric.

    Unseen machines fall back to the rate pooled across all machines. ``baseline_sec`` is the prediction of the
    seconds-per-order baseline. Both are null only if the model is empty.
    """
    workloads = array_literal(_get_fallback_rates(model), f"struct<{_WORKLOAD_SCHEMA}>")
    machine_rates = model.select(
        "machine", *_WORKLOAD_KEYS, F.col("log_rate").alias("own_log_rate")
    )
    order_count = F.greatest("record_count", F.lit(1))
    log_rate = F.coalesce("own_log_rate", "log_rate")
    return (
        planned_runs.select("*", F.inline(workloads))
        .join(machine_rates, ["machine", *_WORKLOAD_KEYS], "left")
        .select(
            *planned_runs.columns,
            "format_name",
            "metric",
            _log_to_seconds(
                log_rate + F.ln(order_count + F.col("startup_orders"))
            ).alias("predicted_sec"),
            _log_to_seconds(F.col("log_plain_rate") + F.ln(order_count)).alias(
                "baseline_sec"
            ),
        )
    )


def backtest(
    runs: DataFrame, results: DataFrame, training_cutoff: str, output_dir: str
) -> DataFrame:
    """Train on runs finished before the cutoff and compare forecasts for the rest with their ``actual_sec``.

    Writes the ``model``, ``forecasts`` and ``errors`` tables and returns ``forecasts``.
    """
    is_training = F.col("finished_at") < F.lit(training_cutoff).cast("timestamp_ntz")
    model = train(runs.filter(is_training), results, f"{output_dir}/model")
    holdout_runs = runs.filter(~is_training).select("run_id", "machine", "record_count")
    actuals = _get_measured_times(holdout_runs, results).select(
        "run_id", *_WORKLOAD_KEYS, "actual_sec"
    )
    comparison = predict(model, holdout_runs).join(
        actuals, ["run_id", *_WORKLOAD_KEYS], "left"
    )
    forecasts = write_and_read(comparison, f"{output_dir}/forecasts")
    for row in write_and_read(
        compute_forecast_errors(forecasts), f"{output_dir}/errors"
    ).collect():
        log.info(
            "%s: median absolute log error %s over %d measurements",
            row.method,
            row.error,
            row.measurements,
        )
    return forecasts


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return the median absolute log error of the model and the baseline, one row each."""
    methods = {"model": "predicted_sec", "baseline": "baseline_sec"}
    errors = (
        (
            F.median(_round_to_thousandths(F.abs(F.ln(column) - F.ln("actual_sec"))))
            / 1000
        ).alias(method)
        for method, column in methods.items()
    )
    return (
        forecasts.filter(F.col("record_count") > 0)
        .dropna(subset=["actual_sec", "predicted_sec"])
        .agg(F.count("*").alias("measurements"), *errors)
        .unpivot("measurements", list(methods), "method", "error")
    )


def _get_measured_times(runs: DataFrame, results: DataFrame) -> DataFrame:
    measurements = get_finite_measurements(runs, results, TIME_METRICS)
    return measurements.filter(F.col("metric_value") > 0).withColumnRenamed(
        "metric_value", "actual_sec"
    )


def _fit_startup_costs(timings: DataFrame) -> DataFrame:
    """Select each workload's startup cost to minimize within-machine log rate variance across dataset sizes."""
    timings_by_size = timings.groupBy(*_WORKLOAD_KEYS, "machine", "record_count").agg(
        F.count("*").alias("runs"), F.exp(F.avg(F.ln("actual_sec"))).alias("actual_sec")
    )
    run_count = F.col("runs")
    log_rate = _log_rate(F.col("startup_orders"))
    sum_of_squares = F.sum(run_count * log_rate * log_rate) - F.pow(
        F.sum(run_count * log_rate), 2
    ) / F.sum(run_count)
    # With a single dataset size, all candidates have equal variance. Round so that the lowest cost breaks the tie.
    variance = F.round(F.sum("squares") / F.sum(run_count), 9)
    return (
        timings_by_size.withColumn(
            "startup_orders", F.explode(array_literal(_STARTUP_CANDIDATES, "double"))
        )
        .groupBy(*_WORKLOAD_KEYS, "startup_orders", "machine")
        .agg(sum_of_squares.alias("squares"), F.sum(run_count).alias("runs"))
        .groupBy(*_WORKLOAD_KEYS, "startup_orders")
        .agg(variance.alias("scatter"))
        .groupBy(*_WORKLOAD_KEYS)
        .agg(
            F.min_by("startup_orders", F.struct("scatter", "startup_orders")).alias(
                "startup_orders"
            )
        )
    )


def _compute_median_rates(timings: DataFrame) -> DataFrame:
    """Compute the model rows. Equal rates are pre-aggregated so the medians at all four rollup levels read few rows."""
    rates = {
        "log_rate": _log_rate(F.col("startup_orders")),
        "log_plain_rate": _log_rate(0.0),
    }
    rate_counts = (
        timings.withColumns(
            {name: _round_to_thousandths(rate) for name, rate in rates.items()}
        )
        .groupingSets(
            [[*_WORKLOAD_KEYS, "machine", name] for name in rates],
            *_WORKLOAD_KEYS,
            "machine",
            *rates,
        )
        .agg(
            F.max("startup_orders").alias("startup_orders"),
            F.count("*").alias("repeats"),
        )
    )
    return (
        rate_counts.rollup(*_WORKLOAD_KEYS, "machine")
        .agg(
            F.avg("startup_orders").alias("startup_orders"),
            *(
                (F.percentile(name, 0.5, F.col("repeats")) / 1000).alias(name)
                for name in rates
            ),
            F.sum(F.when(F.isnotnull("log_rate"), F.col("repeats"))).alias(
                "measurements"
            ),
        )
        .filter(
            F.isnull("machine")
            | (F.col("measurements") >= _MIN_MEASUREMENTS_PER_MACHINE)
        )
    )


def _get_fallback_rates(model: DataFrame) -> list[dict]:
    """Return machine-independent parameters for each of the 16 workloads, from the most specific model row."""
    is_registered = F.isnull("format_name") | F.col("format_name").isin(*FORMAT_NAMES)
    pooled_rates = model.filter(F.isnull("machine") & is_registered)
    rows = {
        (row.metric, row.format_name): row.asDict() for row in pooled_rates.collect()
    }

    def resolve_params(metric: str, format_name: str) -> dict:
        params = (
            rows.get((metric, format_name))
            or rows.get((metric, None))
            or rows.get((None, None), {})
        )
        return params | {"metric": metric, "format_name": format_name}

    return [
        resolve_params(metric, format_name)
        for format_name in FORMAT_NAMES
        for metric in TIME_METRICS
    ]


def _log_rate(startup_orders: Column | float) -> Column:
    return F.ln("actual_sec") - F.ln(F.col("record_count") + startup_orders)


def _round_to_thousandths(log_value: Column) -> Column:
    """Convert to whole thousandths to bound the state of Spark's median, which keeps a count per distinct value."""
    return F.rint(log_value * 1000)


def _log_to_seconds(log_value: Column) -> Column:
    return F.exp(
        F.when(F.abs(log_value) > _LOG_LIMIT, F.sign(log_value) * _LOG_LIMIT).otherwise(
            log_value
        )
    )
