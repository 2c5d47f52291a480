"""Scorecard and historical analysis queries for benchmark runs."""

from pyspark.sql import DataFrame, SparkSession

from orderstow.operators import history, scorecard
from orderstow.operators.strength import compute_format_ratings
from orderstow.plans.forecast import backtest
from orderstow.plans.reports import publish_latest_reports
from orderstow.queries.sql_parts import known_sql
from orderstow.schema import METRICS
from orderstow.sources.files import new_work_dir
from orderstow.sources.tables import read_benchmark_history, read_table

_MEASUREMENTS_SQL = f"""
measurements AS (
    SELECT run_id, format_name, unnest({list(METRICS)}) AS metric,
        unnest([{", ".join(map(known_sql, METRICS))}]) AS metric_value,
        coalesce(list_position(['Parquet', 'Avro', 'CSV', 'JSON'], format_name), 5) AS format_no
    FROM (SELECT DISTINCT * FROM bench_results)
), placed AS (
    SELECT *, min(metric_value) OVER contest AS best, max(metric_value) OVER contest AS worst,
        row_number() OVER (contest ORDER BY metric_value NULLS LAST, format_no, format_name) AS place,
        first(format_name) OVER (contest ORDER BY metric_value DESC NULLS LAST, format_no, format_name) AS loser
    FROM measurements WINDOW contest AS (PARTITION BY run_id, metric)
), finite_values AS (
    SELECT * FROM measurements JOIN bench_runs USING (run_id) WHERE isfinite(metric_value)
)"""


def metric_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank formats from best to worst for each benchmark run and metric."""
    return scorecard.rank_formats(read_table(spark, data_dir, "bench_results"))


METRIC_RANKING_SQL = f"""
WITH {_MEASUREMENTS_SQL}
SELECT run_id, metric, format_name, CAST(place AS INT) AS place, metric_value,
    coalesce(CAST(TRY_CAST(CAST(metric_value AS VARCHAR) AS DECIMAL(18, 2)) AS DOUBLE), metric_value) AS shown_value
FROM placed
"""


def metric_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best format and the runner-up for each benchmark run and metric."""
    return scorecard.get_best_formats(read_table(spark, data_dir, "bench_results"))


METRIC_WINNERS_SQL = f"""
WITH {_MEASUREMENTS_SQL}
SELECT run_id, metric, arg_min(format_name, place) AS format_name, min(metric_value) AS best_value,
    max(format_name) FILTER (WHERE place = 2) AS runner_up,
    max(metric_value) FILTER (WHERE place = 2) AS runner_up_value
FROM placed WHERE metric_value IS NOT NULL GROUP BY run_id, metric
"""


def metric_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each format's storage size and timings to the best value in its run."""
    return scorecard.compute_ratios_to_best(
        read_table(spark, data_dir, "bench_results")
    )


METRIC_NORMALIZED_SQL = f"""
WITH {_MEASUREMENTS_SQL}, ratios AS (
    SELECT *, if(metric_value = nullif(best, 0), 1, metric_value / nullif(best, 0)) AS ratio FROM placed
)
SELECT run_id, format_name,
    max(ratio) FILTER (WHERE metric = 'storage_mb') AS storage_ratio,
    max(ratio) FILTER (WHERE metric = 'write_time_sec') AS write_ratio,
    max(ratio) FILTER (WHERE metric = 'read_full_time_sec') AS read_ratio,
    max(ratio) FILTER (WHERE metric = 'read_sample_time_sec') AS filter_ratio,
    max(ratio) FILTER (WHERE metric = 'aggregation_time_sec') AS agg_ratio
FROM ratios GROUP BY run_id, format_name
"""


def baseline_speedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Parquet's speedup or size reduction factor over the worst format for each run and metric."""
    return scorecard.compare_to_baseline(read_table(spark, data_dir, "bench_results"))


BASELINE_SPEEDUP_SQL = f"""
WITH {_MEASUREMENTS_SQL}
SELECT run_id, metric, metric_value AS baseline_value, if(worst IS NULL, NULL, loser) AS worst_format,
    worst AS worst_value, worst / nullif(metric_value, 0) AS factor
FROM placed WHERE format_name = 'Parquet'
"""


def benchmark_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run, and publish the latest report per test type and the latest results file."""
    runs, results = read_benchmark_history(spark, data_dir)
    publish_latest_reports(runs, results, new_work_dir(spark, "reports"))
    return scorecard.summarize_runs(runs, results)


BENCHMARK_REPORT_SQL = f"""
WITH {_MEASUREMENTS_SQL}, judged AS (
    SELECT *, if(place = 1 AND metric_value IS NOT NULL, format_name, NULL) AS winner,
        if(format_name = 'Parquet', worst / nullif(metric_value, 0), NULL) AS factor
    FROM placed
)
SELECT run_id, test_type, record_count, count(DISTINCT format_name) AS format_count,
    max(winner) FILTER (WHERE metric = 'storage_mb') AS best_storage,
    max(winner) FILTER (WHERE metric = 'write_time_sec') AS fastest_write,
    max(winner) FILTER (WHERE metric = 'read_full_time_sec') AS fastest_read,
    max(winner) FILTER (WHERE metric = 'read_sample_time_sec') AS fastest_filter,
    max(winner) FILTER (WHERE metric = 'aggregation_time_sec') AS fastest_aggregation,
    max(factor) FILTER (WHERE metric = 'storage_mb') AS storage_factor,
    max(factor) FILTER (WHERE metric = 'read_full_time_sec') AS read_factor
FROM bench_runs LEFT JOIN judged USING (run_id) GROUP BY run_id, test_type, record_count
"""


def format_unit_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute megabytes and seconds per million orders by test type and format, with exact quantiles."""
    return history.compute_unit_costs(*read_benchmark_history(spark, data_dir))


FORMAT_UNIT_COSTS_SQL = f"""
WITH {_MEASUREMENTS_SQL}
SELECT test_type, format_name, metric, count(*) AS run_count, min(cost) AS least_cost, avg(cost) AS mean_cost,
    quantile_cont(cost, 0.5) AS median_cost, quantile_cont(cost, 0.95) AS p95_cost
FROM (SELECT *, metric_value * 1000000 / record_count AS cost FROM finite_values WHERE record_count > 0)
GROUP BY test_type, format_name, metric
"""


def format_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each format's win count, failure count and geometric mean ratio to the best across runs."""
    return history.build_leaderboard(*read_benchmark_history(spark, data_dir))


FORMAT_LEADERBOARD_SQL = f"""
WITH {_MEASUREMENTS_SQL}, contests AS (
    SELECT run_id, format_name, metric, metric_value, min(metric_value) OVER contest AS best,
        row_number() OVER (contest ORDER BY metric_value, format_no) AS place
    FROM finite_values WHERE format_no <= 4 WINDOW contest AS (PARTITION BY run_id, metric)
), entries AS (
    SELECT *, unnest({list(METRICS)}) AS metric
    FROM (SELECT run_id, test_type, unnest(['Parquet', 'Avro', 'CSV', 'JSON']) AS format_name FROM bench_runs)
)
SELECT test_type, format_name, metric, count(*) AS run_count, count(*) - count(format_no) AS failed_runs,
    count(*) FILTER (WHERE place = 1) AS wins, geomean(if(best > 0, c.metric_value / best, NULL)) AS typical_ratio
FROM entries LEFT JOIN measurements USING (run_id, format_name, metric)
LEFT JOIN contests c USING (run_id, format_name, metric)
GROUP BY test_type, format_name, metric
"""


def benchmark_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect measurements that exceed twice the median of the previous five comparable runs."""
    return history.detect_regressions(*read_benchmark_history(spark, data_dir))


BENCHMARK_REGRESSIONS_SQL = f"""
WITH {_MEASUREMENTS_SQL}
SELECT run_id, format_name, metric, machine, metric_value, median(metric_value) OVER recent AS baseline_value,
    metric_value / baseline_value AS factor
FROM finite_values WHERE metric_value > 0
WINDOW recent AS (
    PARTITION BY machine, record_count, format_name, metric ORDER BY finished_at, run_id
    ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 5 AND metric_value > 2 * baseline_value
"""


def cost_scaling_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit linear models of size and time against order count per machine, and extrapolate to the full preset."""
    return history.fit_scaling_trends(*read_benchmark_history(spark, data_dir))


COST_SCALING_MODEL_SQL = f"""
WITH {_MEASUREMENTS_SQL}
SELECT machine, format_name, metric, count(*) AS run_count,
    if(count(DISTINCT record_count) > 1, regr_intercept(metric_value, record_count / 1e6), NULL) AS base_cost,
    if(count(DISTINCT record_count) > 1, regr_slope(metric_value, record_count / 1e6), NULL) AS cost_per_million,
    base_cost + cost_per_million * 10.48576 AS full_preset_cost
FROM finite_values GROUP BY machine, format_name, metric
"""


def conversion_break_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of reads needed to recoup a conversion to Parquet, by machine and source format."""
    return history.compute_break_even_points(*read_benchmark_history(spark, data_dir))


CONVERSION_BREAK_EVEN_SQL = f"""
WITH {_MEASUREMENTS_SQL}, paired AS (
    SELECT own.*, scanned.metric_value + written.metric_value AS conversion,
        own.metric_value - target.metric_value AS saved
    FROM finite_values own
    JOIN finite_values scanned ON (scanned.run_id, scanned.format_name) = (own.run_id, own.format_name)
    JOIN finite_values target ON (target.run_id, target.metric) = (own.run_id, own.metric)
    JOIN finite_values written ON (written.run_id, written.format_name) = (target.run_id, target.format_name)
    WHERE own.format_name != 'Parquet' AND own.metric NOT IN ('storage_mb', 'write_time_sec')
        AND target.format_name = 'Parquet' AND scanned.metric = 'read_full_time_sec'
        AND written.metric = 'write_time_sec'
)
SELECT machine, format_name, metric, count(*) AS run_count,
    sum(conversion) / sum(record_count) * 1e6 AS conversion_sec_per_million,
    sum(saved) / sum(record_count) * 1e6 AS saved_sec_per_million,
    if(sum(saved) > 0, sum(conversion) / sum(saved), NULL) AS break_even_reads
FROM paired WHERE record_count > 0 GROUP BY machine, format_name, metric
"""


def format_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate formats per machine using pairwise comparisons, so missing results do not penalize a format."""
    return compute_format_ratings(*read_benchmark_history(spark, data_dir))


def run_time_forecast(
    spark: SparkSession, data_dir: str, trained_before: str = "2024-10-01"
) -> DataFrame:
    """Train on runs before ``trained_before`` and return predicted and actual workload times for later runs."""
    forecasts = backtest(
        *read_benchmark_history(spark, data_dir),
        trained_before,
        new_work_dir(spark, "forecast"),
    )
    return forecasts.select(
        "run_id", "format_name", "metric", "predicted_sec", "actual_sec"
    )
