import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime
from itertools import permutations

import numpy as np
import pytest

from orderstow.operators.ordered import (
    exact_summary,
    range_partition,
    with_positions,
    with_preceding_values,
)
from orderstow.operators.strength import fit_bradley_terry
from orderstow.plans import forecast
from orderstow.queries import history
from orderstow.schema import TIME_METRICS
from orderstow.session import changed_settings, create_local_dataframe
from orderstow.sources.formats import FORMAT_NAMES
from orderstow.sources.tables import read_benchmark_history
from tests.support import (
    assert_same_rows,
    collect_dicts,
    create_df,
    read_rows,
    result,
    run,
)

CUTOFF = datetime(2024, 10, 1)


@pytest.fixture
def groups(spark, many_partitions):
    """Return a skewed DataFrame and its values by key.

    One hot key holds most of the rows, with many tied values. The smallest group has a single row.
    """
    rng = random.Random(5)
    sizes = {"hot": 150, "a": 1, "b": 2, "c": 6, "z": 20}
    values_by_key = {
        key: [rng.choice([1.0, rng.random()]) for _ in range(size)]
        for key, size in sizes.items()
    }
    rows = [
        {"key": key, "no": i, "value": value}
        for key, values in values_by_key.items()
        for i, value in enumerate(values)
    ]
    return (
        create_local_dataframe(spark, rows, "key string, no bigint, value double"),
        values_by_key,
    )


def test_range_partition_splits_hot_key_with_tied_values(groups):
    partition_sizes = (
        range_partition(groups[0], ["key", "value", "no"])
        .groupBy("slice_no")
        .count()
        .collect()
    )
    assert (
        len(partition_sizes) == 8 and max(row["count"] for row in partition_sizes) < 30
    )


@pytest.mark.parametrize("slices", ["1", "8", "90"])
def test_order_statistics_are_independent_of_partition_count(spark, groups, slices):
    df, values_by_key = groups
    with changed_settings(spark, {"spark.sql.shuffle.partitions": slices}):
        summary = exact_summary(
            df, ["key"], "value", "no", {"p30": 0.3, "p95": 0.95}
        ).collect()
        positions = with_positions(df, ["key"], ["no"], weight="no").collect()
        lagged_rows = with_preceding_values(
            range_partition(df, ["key", "no"]), ["key"], "value", 5
        ).collect()
    for key, *stats in summary:
        values = values_by_key[key]
        assert stats == pytest.approx(
            [
                len(values),
                min(values),
                np.mean(values),
                *np.quantile(values, [0.3, 0.95]),
            ]
        )
    assert all(row.position == sum(range(row.no)) for row in positions)
    assert all(
        row.group_size == sum(range(len(values_by_key[row.key]))) for row in positions
    )
    assert len(lagged_rows) == len(positions) == df.count()
    assert all(
        row.preceding == values_by_key[row.key][: row.no][::-1][:5]
        for row in lagged_rows
    )


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_format_strength_matches_fixed_point_iteration(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    results = {
        (row["run_id"], row["format_name"]): row
        for row in read_rows(input_dir, "bench_results")
    }
    wins_by_group = defaultdict(Counter)
    for run_row in read_rows(input_dir, "bench_runs"):
        for metric in TIME_METRICS:
            pairwise_wins = wins_by_group[run_row["machine"], metric]
            timings = {
                name: results.get((run_row["run_id"], name), {}).get(metric)
                for name in FORMAT_NAMES
            }
            measured_formats = [
                name
                for name, value in timings.items()
                if value is not None and value == value
            ]
            for a, b in permutations(measured_formats, 2):
                pairwise_wins[a, b] += (timings[a] < timings[b]) + (
                    timings[a] == timings[b]
                ) / 2
    expected = []
    for (machine, metric), pairwise_wins in wins_by_group.items():
        win_matrix = np.array(
            [[pairwise_wins[a, b] for b in FORMAT_NAMES] for a in FORMAT_NAMES], float
        )
        game_counts = win_matrix + win_matrix.T
        strengths = np.ones(4)
        for _ in range(20_000):
            strengths = (win_matrix.sum(1) + 1.5) / (
                (game_counts + 1 - np.eye(4)) / np.add.outer(strengths, strengths)
            ).sum(1)
        for name, games, wins, strength in zip(
            FORMAT_NAMES,
            game_counts.sum(1),
            win_matrix.sum(1),
            strengths / strengths.sum(),
        ):
            stats = {
                "games": int(games),
                "wins": float(wins),
                "strength": float(strength),
            }
            expected.append(
                {"machine": machine, "metric": metric, "format_name": name, **stats}
            )
    assert_same_rows(
        history.format_strength(spark, input_dir), expected, tolerance=1e-7
    )


def test_bradley_terry_converges_with_billions_of_one_sided_comparisons():
    win_matrix = np.triu(np.full((4, 4), 5e9), 1)
    [strengths] = fit_bradley_terry(win_matrix[None])
    loss_matrix = (win_matrix + 0.5 * (1 - np.eye(4))).T
    expected_losses = (
        (loss_matrix + loss_matrix.T) * strengths / np.add.outer(strengths, strengths)
    ).sum(1)
    assert expected_losses == pytest.approx(loss_matrix.sum(1), abs=1e-3)
    assert strengths.sum() == pytest.approx(1) and strengths.min() > 0


def test_forecast_outperforms_baseline_on_holdout_runs_and_reports_both_errors(
    spark, data_dir, out
):
    runs = {row["run_id"]: row for row in read_rows(data_dir, "bench_runs")}
    timings = {
        (row["run_id"], row["format_name"], metric): row[metric]
        for row in read_rows(data_dir, "bench_results")
        for metric in TIME_METRICS
        if row["run_id"] in runs and 0 < (row[metric] or 0) < math.inf
    }
    rates_by_workload = defaultdict(list)
    for (run_id, name, metric), seconds in timings.items():
        if runs[run_id]["finished_at"] < CUTOFF:
            rates_by_workload[name, metric].append(
                seconds / runs[run_id]["record_count"]
            )
    baseline_rates = {
        workload: statistics.median(rates)
        for workload, rates in rates_by_workload.items()
    }

    rows = forecast.backtest(
        *read_benchmark_history(spark, data_dir), "2024-10-01", out
    ).collect()
    holdout_run_ids = [
        run_id for run_id, row in runs.items() if row["finished_at"] >= CUTOFF
    ]
    keys = [
        (run_id, name, metric)
        for run_id in holdout_run_ids
        for name in FORMAT_NAMES
        for metric in TIME_METRICS
    ]
    assert len(rows) == len(keys)
    actual = {(row.run_id, row.format_name, row.metric): row.actual_sec for row in rows}
    assert actual == {key: timings.get(key) for key in keys}

    def median_abs_log_error(predict):
        return statistics.median(
            abs(math.log(predict(row) / row.actual_sec))
            for row in rows
            if row.actual_sec
        )

    errors = {
        "model": median_abs_log_error(lambda row: row.predicted_sec),
        "baseline": median_abs_log_error(
            lambda row: row.record_count * baseline_rates[row.format_name, row.metric]
        ),
    }
    assert errors["model"] < errors["baseline"] / 2
    reported_errors = {
        row.method: row.error for row in spark.read.parquet(f"{out}/errors").collect()
    }
    assert reported_errors == pytest.approx(errors, abs=0.002)


def test_forecast_ignores_holdout_results_and_is_positive_for_edge_case_runs(
    spark, awkward_dir, tmp_path
):
    runs_df, results_df = read_benchmark_history(spark, awkward_dir)
    train_df = results_df.join(
        runs_df.filter("finished_at < TIMESTAMP_NTZ '2024-10-01'"),
        "run_id",
        "left_semi",
    )
    with_holdout, without_holdout = (
        collect_dicts(
            forecast.backtest(runs_df, df, "2024-10-01", f"{tmp_path}/{i}").drop(
                "actual_sec"
            )
        )
        for i, df in enumerate([results_df, train_df])
    )
    assert with_holdout and all(
        0 < row["predicted_sec"] < math.inf for row in with_holdout
    )
    assert_same_rows(with_holdout, without_holdout, tolerance=1e-12)


def test_saved_model_recovers_startup_cost_and_machine_speed(spark, out):
    runs = [
        run(n, machine="fast" if n % 2 else "slow", record_count=1000 * 4 ** (n % 7))
        for n in range(70)
    ]
    sec_per_record = {"fast": 1e-6, "slow": 4e-6}
    results = [
        result(
            row["run_id"],
            "CSV",
            sec_per_record[row["machine"]] * (row["record_count"] + 65_536),
        )
        for row in runs
    ]
    forecast.train(
        create_df(spark, "bench_runs", runs),
        create_df(spark, "bench_results", results),
        out,
    )
    planned_runs_df = create_df(
        spark,
        "bench_runs",
        [
            run(0, machine=name, record_count=34_464)
            for name in [*sec_per_record, "new"]
        ],
    )
    rows = forecast.predict(forecast.load_model(spark, out), planned_runs_df).collect()
    seconds = {
        row.machine: row.predicted_sec for row in rows if row.format_name == "CSV"
    }
    assert [seconds["fast"], seconds["slow"]] == pytest.approx(
        [0.1, 0.4], rel=0.001
    ) and 0.1 <= seconds["new"] <= 0.4
    assert len(rows) == 3 * 16 and all(row.predicted_sec > 0 for row in rows)


def test_forecast_is_null_without_training_data(spark, out):
    runs_df = create_df(spark, "bench_runs", [run(1)])
    results_df = create_df(spark, "bench_results", [result(1, "CSV", 2.0)])
    rows = forecast.backtest(runs_df, results_df, "2020-01-01", out).collect()
    assert Counter((row.predicted_sec, row.actual_sec) for row in rows) == {
        (None, 2.0): 4,
        (None, None): 12,
    }
