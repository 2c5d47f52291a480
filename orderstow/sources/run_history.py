"""Append benchmark runs to the two history tables used by scorecards, trends and forecasts."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from orderstow.schema import METRICS
from orderstow.session import create_local_dataframe
from orderstow.sources.tables import TABLE_SCHEMAS, table_path


@dataclass(frozen=True)
class RunHistory:
    """Writer for the ``bench_runs`` and ``bench_results`` tables in ``data_dir``. Runs are tagged with ``machine``."""

    data_dir: str
    machine: str

    def add(self, run: Mapping, results: DataFrame) -> None:
        """Append a run and its results.

        The run is written last so that an interrupted write cannot leave a run that appears to have failed in every
        format.
        """
        metrics_df = results.select("run_id", "format_name", *METRICS)
        metrics_df.write.parquet(
            table_path(self.data_dir, "bench_results"), mode="append"
        )
        run_df = create_local_dataframe(
            results.sparkSession,
            [{**run, "machine": self.machine}],
            TABLE_SCHEMAS["bench_runs"],
        )
        run_df.coalesce(1).write.parquet(
            table_path(self.data_dir, "bench_runs"), mode="append"
        )
