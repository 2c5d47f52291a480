"""Test benchmark scorecards against manually calculated results."""

import pytest

from orderstow.operators import history, scorecard
from tests.support import NAN, create_df, result, run


@pytest.fixture
def results(spark):
    tied = [
        result(1, "JSON", 2.0),
        result(1, "Avro", 2.0),
        result(1, "Arrow", 2.0),
        result(1, "Parquet", NAN),
    ]
    with_zero = [
        result(2, "Parquet", 0.0),
        result(2, "CSV", 3.0),
        result(2, "CSV", 3.0),
    ]
    without_parquet = [result(3, "CSV", 4.0)]
    return create_df(spark, "bench_results", tied + with_zero + without_parquet)


def collect_storage_metrics(df, *columns):
    return sorted(
        df.filter("metric = 'storage_mb'").select("run_id", *columns).collect()
    )


def test_ranking_breaks_ties_by_format_order_and_sorts_missing_values_last(results):
    ranked_rows = collect_storage_metrics(
        scorecard.rank_formats(results).filter("run_id = 1"), "place", "format_name"
    )
    assert [row.format_name for row in ranked_rows] == [
        "Avro",
        "JSON",
        "Arrow",
        "Parquet",
    ]


def test_zero_can_rank_first_and_single_format_has_no_runner_up(results):
    best_rows = collect_storage_metrics(
        scorecard.get_best_formats(results), "format_name", "best_value", "runner_up"
    )
    assert best_rows == [
        (1, "Avro", 2.0, "JSON"),
        (2, "Parquet", 0.0, "CSV"),
        (3, "CSV", 4.0, None),
    ]


def test_ratio_is_null_when_best_value_is_zero(results):
    ratios_df = (
        scorecard.compute_ratios_to_best(results)
        .filter("run_id > 1")
        .select("run_id", "format_name", "storage_ratio")
    )
    assert sorted(ratios_df.collect()) == [
        (2, "CSV", None),
        (2, "Parquet", None),
        (3, "CSV", 1.0),
    ]


def test_baseline_comparison_excludes_runs_without_baseline(results):
    comparisons = collect_storage_metrics(
        scorecard.compare_to_baseline(results),
        "baseline_value",
        "worst_format",
        "factor",
    )
    assert comparisons == [(1, None, "Avro", None), (2, 0.0, "CSV", None)]


def test_summary_includes_runs_without_results(spark, results):
    [summary] = scorecard.summarize_runs(
        create_df(spark, "bench_runs", [run(9)]), results
    ).collect()
    assert (summary.format_count, summary.best_storage, summary.storage_factor) == (
        0,
        None,
        None,
    )


def test_conversion_breaks_even_when_time_saved_covers_scan_and_write(spark):
    measurements = [
        result(1, "Parquet", 1.0, 8.0, 1.0, 12.0, 7.0),
        result(1, "CSV", 2.0, 9.0, 10.0, 10.0, 10.0),
    ]
    failed_in_parquet = [result(2, "CSV", 99.0)]
    runs_df = create_df(spark, "bench_runs", [run(1), run(2)])
    break_even_df = history.compute_break_even_points(
        runs_df, create_df(spark, "bench_results", measurements + failed_in_parquet)
    )
    reads_by_metric = {
        row.metric: row.break_even_reads for row in break_even_df.collect()
    }
    assert reads_by_metric == {
        "read_full_time_sec": 2.0,
        "read_sample_time_sec": None,
        "aggregation_time_sec": 6.0,
    }
