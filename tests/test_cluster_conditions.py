"""Test cluster conditions: mid-task failures, executors without the library, and the need for a shared directory."""

import subprocess
import sys
from functools import partial

import pyarrow as pa
import pytest
from pyspark import TaskContext, cloudpickle

from orderstow.operators import strength
from orderstow.operators.ordered import exact_summary
from orderstow.plans.export import export_orders, verify_export
from orderstow.sources import files, landed_avro, split_avro, split_csv
from orderstow.sources.synthetic import generate_orders
from tests.file_models import avro_file
from tests.support import order

NUM_ROWS = 30_000


@pytest.fixture
def orders(spark):
    return generate_orders(spark, NUM_ROWS, partitions=2)


@pytest.fixture
def shaky(orders):
    """Return the same orders from tasks whose first attempt fails after emitting some rows."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("a loss made up for the test")

    return orders.mapInArrow(fail_first_attempt, orders.schema)


def test_export_writes_each_order_exactly_once_despite_task_retries(orders, shaky, out):
    export_stats = export_orders(shaky, out).collect()
    assert [(row.rows_saved, row.distinct_orders) for row in export_stats] == [
        (NUM_ROWS, NUM_ROWS)
    ] * 4
    assert verify_export(orders, out).filter("NOT is_identical").collect() == []


def test_order_statistics_are_unaffected_by_task_retries(
    orders, shaky, many_partitions
):
    def compute_medians(df):
        return sorted(
            exact_summary(df, ["country"], "unit_price", "order_id", {"p50": 0.5})
            .drop("mean")
            .collect()
        )

    assert compute_medians(shaky) == compute_medians(orders)


def test_executor_code_runs_without_the_library_installed(tmp_path):
    body = avro_file([order(1), order(2)])
    (tmp_path / "orders.avro").write_bytes(body)
    (chunk,) = landed_avro._split_into_chunks(body)
    scores = pa.record_batch(
        {"machine": ["rig"], "metric": ["any"], "games": [[2] * 6], "wins": [[1.0] * 6]}
    )
    tasks = [
        partial(
            landed_avro._decode_chunk,
            {},
            chunk["schema"],
            chunk["codec"],
            chunk["blocks"],
            None,
        ),
        partial(landed_avro._split_into_chunks, body),
        partial(landed_avro._describe_container, body),
        partial(strength._rate_batches, [scores]),
        partial(split_avro._build_splits, 100, f"{tmp_path}/orders.avro", []),
        partial(split_csv._scan_range, 100, f"{tmp_path}/orders.avro", 0),
    ]
    executor_script = """
import pickle, sys
sys.modules["orderstow"] = None
print(*(sum(getattr(result, "num_rows", 1) for result in job()) for job in pickle.load(sys.stdin.buffer)))
"""
    process = subprocess.run(
        [sys.executable, "-c", executor_script],
        input=cloudpickle.dumps(tasks),
        capture_output=True,
    )
    assert process.stdout.split() == [
        b"2",
        b"1",
        b"1",
        b"4",
        b"1",
        b"1",
    ], process.stderr


def test_cluster_without_shared_checkpoint_dir_is_rejected(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda conf, key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.new_work_dir(spark, "anything")
