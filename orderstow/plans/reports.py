"""Publish benchmark results as a Markdown report per test type and a CSV of the latest run."""

import csv
import io
import logging
from collections.abc import Iterable, Mapping, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from orderstow.operators.profiles import profile_completeness
from orderstow.operators.scans import preview
from orderstow.operators.scorecard import BASELINE, build_scorecard
from orderstow.operators.versions import latest_per_key
from orderstow.schema import METRICS
from orderstow.session import collect_at_most
from orderstow.sources.files import write_text
from orderstow.sources.formats import FORMAT_NAMES

log = logging.getLogger(__name__)

RESULTS_FILE = "performance_results.csv"

# Reports are read by people, so few are expected. Exceeding these limits indicates a mislabelled run history.
MAX_TEST_TYPES = 10_000
MAX_REPORTED_VALUES = 1_000_000

_METRIC_TITLES = dict(
    zip(
        METRICS,
        (
            "Storage (MB)",
            "Write (s)",
            "Full scan (s)",
            "Filtered scan (s)",
            "Aggregation (s)",
        ),
    )
)


def publish_latest_reports(
    runs: DataFrame, results: DataFrame, output_dir: str
) -> None:
    """Overwrite each test type's report with its latest run, and the results file with the latest run overall."""
    latest_df = latest_per_key(runs, ["test_type"], ["finished_at", "run_id"])
    latest_runs = [
        run.asDict() for run in collect_at_most(latest_df, MAX_TEST_TYPES, "test types")
    ]
    latest_runs.sort(key=lambda run: (run["finished_at"], run["run_id"]))
    publish_reports(
        latest_runs,
        results.filter(F.col("run_id").isin([run["run_id"] for run in latest_runs])),
        output_dir,
    )


def publish_reports(
    runs: Sequence[Mapping], results: DataFrame, output_dir: str
) -> None:
    """Write a report for each of ``runs`` and the results file for the last one. Other reports are left unchanged."""
    spark = results.sparkSession
    scorecards = {run["run_id"]: [] for run in runs}
    for entry in collect_at_most(
        build_scorecard(results), MAX_REPORTED_VALUES, "values to report"
    ):
        scorecards[entry.run_id].append(entry)
    for run in runs:
        _publish(
            spark,
            report_path(output_dir, run["test_type"]),
            render_report(run, scorecards[run["run_id"]]),
        )
    _publish(
        spark,
        f"{output_dir}/{RESULTS_FILE}",
        render_results(scorecards[runs[-1]["run_id"]] if runs else []),
    )


def publish_profile(orders: DataFrame, size: Row, path: str) -> None:
    """Write a dataset profile: its ``size`` from ``compute_table_size``, a row preview and column completeness."""
    overview = [
        [
            f"{size.row_count:,}",
            size.column_count,
            f"{size.data_bytes:,}",
            _format_decimal(size.data_mb),
        ]
    ]
    column_stats = profile_completeness(orders).select(
        "column_name", "data_type", "non_null_count", "null_count"
    )
    sections = [
        "# Dataset profile",
        _render_table(["Orders", "Columns", "Bytes", "MB"], overview),
        "## First orders",
        _render_table(orders.columns, preview(orders).collect()),
        "## Columns",
        _render_table(["Column", "Type", "Filled", "Missing"], column_stats.collect()),
    ]
    _publish(orders.sparkSession, path, "\n\n".join(sections) + "\n")


def report_path(
    output_dir: str, test_type: str, prefix: str = "performance_report"
) -> str:
    """Build a report path. The test type comes from data, so it is URL-encoded to prevent path traversal."""
    return f"{output_dir}/{prefix}_{quote(test_type, safe='')}.md"


def render_results(scorecard: Sequence[Row]) -> str:
    """Render a run's scorecard as CSV, with one row of five unrounded metrics per format."""
    buffer = io.StringIO()
    rows = [
        [name, *(entry.metric_value for entry in entries)]
        for name, entries in _group_by_format(scorecard).items()
    ]
    csv.writer(buffer, lineterminator="\n").writerows([["format", *METRICS], *rows])
    return buffer.getvalue()


def render_report(run: Mapping, scorecard: Sequence[Row]) -> str:
    """Render a run's scorecard as Markdown. A run without results has the same sections with empty tables."""
    by_format = _group_by_format(scorecard)
    ranked = {
        metric: sorted(
            (e for e in scorecard if e.metric == metric), key=lambda e: e.place
        )
        for metric in METRICS
    }
    best = {
        e.metric: e.format_name
        for e in scorecard
        if e.place == 1 and e.metric_value is not None
    }
    configuration = [
        ["Test type", run["test_type"]],
        ["Finished", f"{run['finished_at']:%Y-%m-%d %H:%M:%S}"],
        ["Orders", f"{run['record_count']:,}"],
        ["Columns", run["column_count"]],
        ["Data size (MB)", _format_decimal(run["memory_mb"])],
    ]
    header = ["Format", *_METRIC_TITLES.values()]
    sections = [
        f"# Storage format benchmark: {_format_cell(run['test_type'])}",
        "## Configuration",
        _render_table(["Setting", "Value"], configuration),
        "## Results",
        _render_table(
            header,
            (
                [name, *(_format_decimal(e.metric_value, 6) for e in entries)]
                for name, entries in by_format.items()
            ),
        ),
        "## Rankings",
    ]
    for metric, title in _METRIC_TITLES.items():
        ranking_rows = (
            [e.place, e.format_name, _format_decimal(e.metric_value)]
            for e in ranked[metric]
        )
        sections += [
            f"### {title}",
            _render_table(["Place", "Format", "Value"], ranking_rows),
        ]
    sections += [
        "## Winners",
        _render_table(
            ["Metric", "Format"],
            ([title, best.get(metric)] for metric, title in _METRIC_TITLES.items()),
        ),
        "## Ratios to the best",
        _render_table(
            header,
            (
                [name, *(_format_decimal(e.ratio) for e in entries)]
                for name, entries in by_format.items()
            ),
        ),
        "## Conclusions",
        "\n".join(
            f"- {line}"
            for line in _render_conclusions(
                best.get("storage_mb"), by_format.get(BASELINE, [])
            )
        ),
    ]
    return "\n\n".join(sections) + "\n"


def _render_conclusions(
    smallest_format: str | None, baseline_entries: Sequence[Row]
) -> list[str]:
    lines = [
        (
            f"Best format overall, by storage: **{_format_cell(smallest_format)}**."
            if smallest_format
            else "No size was measured."
        )
    ]
    ratios = {entry.metric: entry.lead_over_worst for entry in baseline_entries}
    if ratios.get("storage_mb") is not None:
        lines.append(
            f"The largest format takes {ratios['storage_mb']:.1f}x the space of {BASELINE}."
        )
    if ratios.get("read_full_time_sec") is not None:
        lines.append(
            f"The slowest full scan takes {ratios['read_full_time_sec']:.1f}x the time of {BASELINE}."
        )
    return lines


def _group_by_format(scorecard: Sequence[Row]) -> dict[str, list[Row]]:
    entries = {(entry.format_name, entry.metric): entry for entry in scorecard}
    present_formats = {entry.format_name for entry in scorecard}
    names = [name for name in FORMAT_NAMES if name in present_formats] + sorted(
        present_formats - set(FORMAT_NAMES)
    )
    return {name: [entries[name, metric] for metric in METRICS] for name in names}


def _format_decimal(value: float | None, decimals: int = 2) -> str | None:
    return None if value is None else f"{value:.{decimals}f}"


def _format_cell(value: object) -> str:
    return (
        "n/a"
        if value is None
        else " ".join(str(value).replace("|", r"\|").splitlines())
    )


def _render_table(header: Sequence[str], rows: Iterable[Sequence]) -> str:
    return "\n".join(
        "| " + " | ".join(map(_format_cell, row)) + " |"
        for row in [header, ["---"] * len(header), *rows]
    )


def _publish(spark: SparkSession, path: str, text: str) -> None:
    write_text(spark, path, text)
    log.info("wrote %s", path)
