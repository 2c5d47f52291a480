import csv
import math
from pathlib import Path

import pytest
from orderstow.plans.export import export_in_date_order, export_orders
from orderstow.plans.reports import publish_latest_reports
from orderstow.sources.formats import write_and_read
from orderstow.sources.tables import read_table
from tests.support import NAN, get_data_file_mtimes, create_df, order, result, run

SECTIONS = [
    "Configuration",
    "Results",
    "Rankings",
    "Winners",
    "Ratios to the best",
    "Conclusions",
]


def read_results_csv(folder):
    with open(f"{folder}/performance_results.csv", newline="") as csv_file:
        return list(csv.DictReader(csv_file))


def read_report(folder, test_type):
    report = Path(folder, f"performance_report_{test_type}.md").read_text()
    assert [
        line[3:] for line in report.splitlines() if line.startswith("## ")
    ] == SECTIONS
    return report


@pytest.mark.parametrize(
    "job, folder",
    [(export_orders, "csv"), (export_in_date_order, "orders")],
)
def test_overwriting_the_input_is_rejected_before_any_write(
    spark, tmp_path, job, folder
):
    source_dir = tmp_path / "made 100%"
    orders_df = write_and_read(
        create_df(spark, "shop_orders", [order(1), order(2)]), f"{source_dir}/{folder}"
    )
    (tmp_path / "link").symlink_to(source_dir)
    source_mtimes = get_data_file_mtimes(source_dir)
    for output_dir in (
        source_dir,
        f"file:{source_dir}/../made 100%/",
        tmp_path / "link",
    ):
        with pytest.raises(ValueError, match="holds the input"):
            job(orders_df.filter("quantity > 0"), str(output_dir))
    assert get_data_file_mtimes(source_dir) == source_mtimes


def test_reports_show_the_latest_run_of_each_test_type(spark, out):
    noon = run(12)["finished_at"]
    runs = [
        run(1, finished_at=noon),
        run(2, finished_at=noon),
        run(3),
        run(4, test_type="../up", memory_mb=None),
    ]
    results = [
        result(1, "CSV", 77.0),
        result(2, "JSON", 2943.224, 45.0, 95.4, 1.0, None),
        result(2, "Parquet", 544.726, 45.0, 0.806, NAN, 0.0),
        result(2, "Parquet", 544.726, 45.0, 0.806, NAN, 0.0),
        result(3, "CSV", 77.0),
    ]
    publish_latest_reports(
        create_df(spark, "bench_runs", runs),
        create_df(spark, "bench_results", results),
        out,
    )
    report = read_report(out, "quick")
    assert (
        "CSV" not in report
        and "| 1 | Parquet | 544.73 |\n| 2 | JSON | 2943.22 |" in report
    )
    assert (
        "| Write (s) | Parquet |" in report and "| Filtered scan (s) | JSON |" in report
    )
    assert "| JSON | 5.40 | 1.00 | 118.36 | 1.00 | n/a |" in report
    assert "**Parquet**" in report and " 5.4x " in report and " 118.4x " in report
    assert [list(row.values()) for row in read_results_csv(out)] == [
        ["Parquet", "544.726", "45.0", "0.806", "", "0.0"],
        ["JSON", "2943.224", "45.0", "95.4", "1.0", ""],
    ]
    assert "No size was measured" in read_report(out, "..%2Fup")
