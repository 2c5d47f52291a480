from pathlib import Path

import pytest

from orderstow.cli import main


@pytest.fixture
def command(spark, capsys):
    def run(*arguments, exit_code=0):
        assert main(list(map(str, arguments))) == exit_code
        return "".join(capsys.readouterr())

    return run


def list_folders(path):
    return {
        entry.name for entry in Path(path).iterdir() if not entry.name.startswith(".")
    }


def test_generate_then_compare_and_ingest(command, tmp_path, small_dir):
    dataset_dir = tmp_path / "made"
    value_lists_path = f"{small_dir}/value_lists.parquet"
    output = command(
        "generate",
        120,
        "CSV",
        "Json",
        "bogus",
        "--value-lists",
        value_lists_path,
        "--output",
        dataset_dir,
    )
    assert (
        list_folders(dataset_dir) == {"csv", "json"}
        and "ORD-0000000119" in output
        and "skipped" in output
    )
    command(
        "compare",
        dataset_dir / "csv",
        "--stored-as",
        "CSV",
        "--test-type",
        "mine",
        "--output",
        tmp_path / "compared",
    )
    report_files = {"performance_results.csv", "performance_report_mine.md"}
    assert list_folders(tmp_path / "compared") == {
        "parquet",
        "avro",
        "csv",
        "json",
        *report_files,
    }
    assert (
        command(
            "--show",
            200,
            "ingest",
            "json",
            dataset_dir,
            "--output",
            tmp_path / "ingested",
        ).count("ORD-")
        == 120
    )


def test_benchmarks_write_queryable_history(command, tmp_path, out):
    history_dir = tmp_path / "tables"
    for num_rows in (20, 40):
        command(
            "benchmark",
            "--rows",
            num_rows,
            "--history",
            history_dir,
            "--machine",
            "test-rig",
            "--output",
            out,
        )
    assert (
        command("query", "cost_scaling_model", history_dir).count("test-rig") == 4 * 5
    )


def test_export_then_verify(command, small_dir, out):
    orders_path = f"{small_dir}/shop_orders.parquet"
    command("export", orders_path, "avro", "--output", out)
    assert command("--show", 99, "verify", orders_path, out).count("true") == 23


def test_train_then_forecast(command, small_dir, out):
    command("train-forecast", small_dir, "--output", out)
    assert (
        command("forecast", f"{out}/model", "new-machine", 5_000_000).count(
            "new-machine"
        )
        == 16
    )


@pytest.mark.parametrize(
    "arguments, written",
    [
        ("benchmark --rows 50 --seed 1", "performance_report_full.md"),
        ("target-size --bytes 200000", "avro"),
        ("lookalike {tables}/shop_orders.parquet 10 parquet", "profile"),
        (
            "partition {tables}/shop_orders.parquet --category Books",
            "product_category=Books",
        ),
        ("sort {tables}/shop_orders.parquet --files 2", "files"),
        ("export-feed {tables}", "quarantine"),
        ("consolidate {tables}", "loaded"),
        ("compact {tables}", "rejected"),
        ("merge {tables}", "orders"),
        ("daily-totals {tables}", "snapshots"),
        ("stream category-totals {tables}", "totals"),
        ("report {tables}", "performance_report_quick.md"),
        ("query category_rollup {tables}", "result"),
    ],
)
def test_commands_write_to_their_output_folder(
    command, small_dir, out, arguments, written
):
    command(
        *(arg.format(tables=small_dir) for arg in arguments.split()), "--output", out
    )
    assert written in list_folders(out)


@pytest.mark.parametrize(
    "arguments",
    ["generate 1.5", "generate many", "generate -3", "preset huge", "query nothing ."],
)
def test_invalid_arguments_are_rejected_before_any_write(out, arguments):
    with pytest.raises(SystemExit) as exc_info:
        main([*arguments.split(), "--output", out])
    assert exc_info.value.code == 2 and not Path(out).exists()


def test_missing_dataset_prints_one_line_error(command, tmp_path, out):
    output = command("compare", tmp_path / "absent", "--output", out, exit_code=2)
    assert output.startswith("orderstow: no Parquet files")
