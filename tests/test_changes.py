"""Merges, daily batches and streams must match the reference SQL regardless of ordering, batching and failures."""

import os
import random
import struct
from contextlib import contextmanager
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from orderstow.functions.exact_sums import (
    get_binary_scale,
    to_scaled_units,
    from_scaled_units,
)
from orderstow.plans.daily_totals import apply_daily_batches
from orderstow.plans.upsert import merge_feed, read_merged_orders
from orderstow.queries import changes
from orderstow.schema import ORDER_COLUMNS, REQUIRED_COLUMNS
from orderstow.session import changed_settings, create_local_dataframe
from orderstow.sources import files
from orderstow.sources.batches import BatchTable
from orderstow.sources.landed import filter_invalid
from orderstow.sources.landed_json import decode_json
from orderstow.sources.tables import read_table, stream_table
from orderstow.streaming import order_log
from orderstow.streaming.avro_loader import AvroLoader
from orderstow.streaming.category_totals import LiveCategoryTotals
from orderstow.streaming.daily_changes import DailyChanges
from orderstow.streaming.fanout import FormatFanout
from orderstow.streaming.latest_orders import LatestOrders
from orderstow.streaming.text_loader import TextLoader
from tests.support import (
    INF,
    START,
    assert_same_rows,
    get_data_file_mtimes,
    collect_dicts,
    create_df,
    make_message,
    order,
    read_rows,
    run_sql,
    write_rows,
)


class SimulatedFailure(Exception):
    pass


@contextmanager
def stop_in(table, batch_no, after_write=False):
    """Simulate a crash during a batch write, leaving a partial file, or just after it if ``after_write`` is set."""
    original_write = BatchTable.write

    def write_or_fail(self, current_batch_no, df):
        if not (self.path.endswith(table) and current_batch_no == batch_no):
            return original_write(self, current_batch_no, df)
        if after_write:
            original_write(self, current_batch_no, df)
        else:
            Path(self.folder(current_batch_no)).mkdir(parents=True, exist_ok=True)
            Path(self.folder(current_batch_no), "part-00000").write_text("half a file")
        raise SimulatedFailure

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        (SimulatedFailure, StreamingQueryException), match="^$|Stopped"
    ):
        patch.setattr(BatchTable, "write", write_or_fail)
        yield


def get_invalid_message_ids(feed):
    return {
        row["message_id"]
        for row in feed
        if any(row[c] is None or row[c] != row[c] for c in REQUIRED_COLUMNS)
    }


def test_incremental_merge_with_failure_and_replay_matches_single_merge(
    spark, awkward_dir, out
):
    stored_df = read_table(spark, awkward_dir, "shop_orders")
    feed = read_rows(awkward_dir, "order_feed")
    merge_feed(stored_df, create_df(spark, "order_feed", feed[:300]), out)
    first_version_mtimes = get_data_file_mtimes(f"{out}/orders/files/version=0")
    with stop_in("versions", 1):
        merge_feed(stored_df, create_df(spark, "order_feed", feed[300:]), out)
    assert BatchTable(spark, f"{out}/orders/versions", "").finished() == [0]
    assert get_data_file_mtimes(f"{out}/orders/files/version=0") == first_version_mtimes
    for batch in (feed[300:], feed):
        merged_df = merge_feed(stored_df, create_df(spark, "order_feed", batch), out)
        assert_same_rows(
            merged_df.select(*ORDER_COLUMNS, "origin"),
            run_sql(awkward_dir, changes.ORDERS_UPSERT_SQL),
        )
    quarantined = spark.read.parquet(f"{out}/quarantine/batch=2").collect()
    assert sorted(row.message_id for row in quarantined) == sorted(
        get_invalid_message_ids(feed)
    )


def test_merge_rewrites_only_affected_files(spark, out):
    expected = {order_no: order(order_no) for order_no in range(10, 210, 2)}
    stored_df = create_df(spark, "shop_orders", list(expected.values()))

    def merge(*order_nos):
        expected.update(
            {order_no: order(order_no, quantity=9) for order_no in order_nos}
        )
        feed_df = create_df(
            spark, "order_feed", [make_message(n, n, quantity=9) for n in order_nos]
        )
        active_files = set(
            merge_feed(stored_df, feed_df, out, rows_per_file=10).inputFiles()
        )
        assert_same_rows(
            read_merged_orders(spark, out).select(*ORDER_COLUMNS),
            list(expected.values()),
        )
        return active_files

    first_files = merge(20)
    mtimes = get_data_file_mtimes(f"{out}/orders/files")
    assert (
        len(first_files) == 10
        and merge(20) == first_files
        and get_data_file_mtimes(f"{out}/orders/files") == mtimes
    )
    second_files = merge(101)
    assert len(second_files - first_files) == len(first_files - second_files) == 1
    third_files = merge(1, 150, *range(300, 340))
    assert len(second_files - third_files) == 3 and len(third_files) > 12
    assert len(merge(0, 149, 320, 400) - third_files) == 3


def test_single_order_micro_batch_reads_only_the_matching_file(spark, out):
    job = LiveCategoryTotals(spark, out, orders_per_file=10)
    job.apply(
        create_df(
            spark,
            "order_feed",
            [make_message(order_no, order_no) for order_no in range(100)],
        ),
        0,
    )
    update_df = create_df(
        spark, "order_feed", [make_message(200, 42, product_category="Toys")]
    )
    (matching_file,) = job.counted.read_around(update_df, before=1).inputFiles()
    other_files = [
        path
        for path in get_data_file_mtimes(f"{out}/counted/files")
        if not matching_file.endswith(path.name)
    ]
    for path in other_files:
        path.write_bytes(b"made unreadable for the test")
    job.apply(update_df, 1)
    assert len(other_files) == 9
    assert {
        row.product_category: row.order_count for row in job.result().collect()
    } == {"Electronics": 99, "Toys": 1}


def test_last_batch_lookup_avoids_listing_and_tolerates_invalid_marker(
    spark, out, monkeypatch
):
    table = BatchTable(spark, out, "id bigint")
    for batch_no in range(3):
        table.write(batch_no, spark.range(1))
    files.write_text(spark, f"{out}/_last_batch", "")
    assert table.last() == [2]
    monkeypatch.delattr(files, "glob")
    files.write_text(spark, f"{out}/_last_batch", "1")
    assert (
        table.last(),
        table.last(before=2),
        table.last(before=0),
        table.next_batch(),
    ) == ([2], [1], [], 3)


@pytest.mark.parametrize("whole_history", [True, False])
def test_daily_batches_append_days_without_rewriting_earlier_snapshots(
    spark, awkward_dir, out, whole_history
):
    stored_df = read_table(spark, awkward_dir, "shop_orders")
    feed = read_rows(awkward_dir, "order_feed")

    def apply_days(start_day, end_day):
        since = START + timedelta(0 if whole_history else start_day)
        until = START + timedelta(end_day)
        batch = [row for row in feed if since <= row["received_at"] < until]
        return apply_daily_batches(
            stored_df, create_df(spark, "order_feed", batch), out
        )

    apply_days(0, 3)
    mtimes_before = get_data_file_mtimes(f"{out}/snapshots")
    with stop_in("snapshots", 1):
        apply_days(3, 9)
    apply_days(3, 4)
    apply_days(4, 99)
    mtimes_after = get_data_file_mtimes(out)
    assert_same_rows(
        apply_days(3, 99), run_sql(awkward_dir, changes.INCREMENTAL_CATEGORY_ROLLUP_SQL)
    )
    assert (
        get_data_file_mtimes(out) == mtimes_after
        and mtimes_before.items() <= mtimes_after.items()
    )


def test_late_message_for_closed_day_is_counted_in_next_snapshot(spark, out):
    empty_df = create_df(spark, "shop_orders", [])
    apply_daily_batches(
        empty_df, create_df(spark, "order_feed", [make_message(1, 1)]), out
    )
    late_and_new_df = create_df(
        spark, "order_feed", [make_message(2, 2), make_message(3, 3, changed=24)]
    )
    snapshots_df = apply_daily_batches(empty_df, late_and_new_df, out)
    assert [row.order_count for row in snapshots_df.orderBy("batch_day").collect()] == [
        1,
        3,
    ]


def test_late_message_is_deferred_until_a_new_day_arrives(spark, out):
    empty_df = create_df(spark, "shop_orders", [])
    counts = []
    for order_no, hour in enumerate([9, 18, 30]):
        feed_df = create_df(
            spark, "order_feed", [make_message(order_no, order_no, changed=hour)]
        )
        mtimes_before = get_data_file_mtimes(out)
        apply_daily_batches(empty_df, feed_df, out)
        mtimes_after = get_data_file_mtimes(out)
        counts.append(
            [
                row.order_count
                for row in sorted(apply_daily_batches(empty_df, feed_df, out).collect())
            ]
        )
        assert (
            get_data_file_mtimes(out) == mtimes_after
            and mtimes_before.items() <= mtimes_after.items()
        )
    assert counts == [[1], [1], [1, 3]]


def write_input_batches(folder, table, rows, batch_nos, pieces=5):
    for batch_no in batch_nos:
        write_rows(
            f"{folder}/{table}.parquet/{batch_no}.parquet",
            table,
            rows[batch_no::pieces],
        )


def run_stream_job(spark, job_factory, folder, table):
    job = job_factory(spark, f"{folder}/out")
    job.start(stream_table(spark, folder, table, files_per_batch=1)).awaitTermination()
    return job


def run_with_restarts(spark, job_factory, folder, table, rows, failing_table):
    """Process five micro-batches over four runs, failing once mid-write and once before the batch is committed."""
    write_input_batches(folder, table, rows, range(3))
    with stop_in(failing_table, 1):
        run_stream_job(spark, job_factory, folder, table)
    with stop_in(failing_table, 2, after_write=True):
        run_stream_job(spark, job_factory, folder, table)
    run_stream_job(spark, job_factory, folder, table)
    write_input_batches(folder, table, rows, range(3, 5))
    return run_stream_job(spark, job_factory, folder, table)


@pytest.fixture
def early_folds(monkeypatch):
    monkeypatch.setattr(order_log, "FOLD_AFTER_BATCHES", (3, 4))


def test_latest_orders_stream(spark, awkward_dir, tmp_path, early_folds):
    feed = read_rows(awkward_dir, "order_feed")
    job = run_with_restarts(
        spark, LatestOrders, tmp_path, "order_feed", feed, "changes"
    )
    assert_same_rows(
        job.result(), run_sql(awkward_dir, changes.STREAM_LATEST_ORDERS_SQL)
    )
    assert {
        row.message_id for row in job.quarantine.read().collect()
    } == get_invalid_message_ids(feed)
    assert job.orders.snapshots.finished() == [2]


def test_category_totals_stream(spark, awkward_dir, tmp_path):
    feed = read_rows(awkward_dir, "order_feed")
    job_factory = partial(LiveCategoryTotals, orders_per_file=5)
    job = run_with_restarts(spark, job_factory, tmp_path, "order_feed", feed, "totals")
    assert_same_rows(
        job.result(),
        run_sql(awkward_dir, changes.STREAM_CATEGORY_ROLLUP_SQL),
        tolerance=1e-9,
    )


def test_daily_changes_stream(spark, awkward_dir, tmp_path):
    job = run_with_restarts(
        spark,
        DailyChanges,
        tmp_path,
        "order_feed",
        read_rows(awkward_dir, "order_feed"),
        "days",
    )
    assert_same_rows(
        job.result(),
        run_sql(awkward_dir, changes.STREAM_DAILY_ROLLUP_SQL),
        tolerance=1e-9,
    )
    assert "RocksDB" in Path(tmp_path, "out/checkpoint/offsets/0").read_text()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_state_store_partition_count_matches_shuffle_partitions(spark, tmp_path):
    num_partitions = spark.sparkContext.defaultParallelism + 3
    write_input_batches(tmp_path, "order_feed", [make_message(1)], [0])
    with changed_settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
        run_stream_job(spark, DailyChanges, tmp_path, "order_feed")
    assert (
        len(list(Path(tmp_path, "out/checkpoint/state/0").glob("[0-9]*")))
        == num_partitions
    )


def test_fanout_stream_recovers_from_failures_between_formats(
    spark, awkward_dir, tmp_path
):
    job = run_with_restarts(
        spark,
        FormatFanout,
        tmp_path,
        "shop_orders",
        read_rows(awkward_dir, "shop_orders"),
        "csv",
    )
    assert_same_rows(
        job.result(),
        run_sql(awkward_dir, changes.STREAM_FORMAT_FANOUT_SQL),
        tolerance=1e-9,
    )


def test_avro_stream(spark, awkward_dir, tmp_path):
    job = run_with_restarts(
        spark,
        AvroLoader,
        tmp_path,
        "avro_files",
        read_rows(awkward_dir, "avro_files"),
        "ledger",
    )
    baseline_df = changes.stream_avro_to_parquet(spark, awkward_dir)
    assert_same_rows(
        job.result().drop("file_path", "reason"), collect_dicts(baseline_df)
    )
    assert all(
        (row.status == "rejected") == bool(row.reason) for row in job.result().collect()
    )


def test_text_stream(spark, awkward_dir, tmp_path):
    lines = read_rows(awkward_dir, "json_lines")
    job_factory = partial(TextLoader, decode=decode_json)
    job = run_with_restarts(spark, job_factory, tmp_path, "json_lines", lines, "orders")
    assert_same_rows(
        job.result(), run_sql(awkward_dir, changes.STREAM_JSON_TO_PARQUET_SQL)
    )
    invalid_df = filter_invalid(
        decode_json(read_table(spark, awkward_dir, "json_lines"))
    )
    assert_same_rows(
        job.quarantine.read(),
        collect_dicts(invalid_df.select(job.quarantine.read().columns)),
    )


def test_stream_processes_new_file_with_old_modification_time(spark, tmp_path):
    feed = [make_message(1, 1), make_message(2, 2)]
    write_input_batches(tmp_path, "order_feed", feed, [0], pieces=2)
    run_stream_job(spark, LatestOrders, tmp_path, "order_feed")
    write_input_batches(tmp_path, "order_feed", feed, [1], pieces=2)
    os.utime(
        tmp_path / "order_feed.parquet/1.parquet",
        (START.timestamp(), START.timestamp()),
    )
    assert (
        run_stream_job(spark, LatestOrders, tmp_path, "order_feed").result().count()
        == 2
    )


def test_huge_and_infinite_amounts_are_fully_retracted_on_update(spark, out):
    first = [
        make_message(1, 1, total_price=0.1),
        make_message(2, 2, total_price=1e300),
        make_message(3, 3, total_price=INF),
    ]
    second = [
        make_message(4, 2, total_price=0.2),
        make_message(5, 3, total_price=-INF, product_category="Toys"),
    ]
    third = [make_message(6, 3, product_category=None)]
    job, totals = LiveCategoryTotals(spark, out), []
    for batch_no, batch in enumerate([first, second, third]):
        job.apply(create_df(spark, "order_feed", batch), batch_no)
        totals.append(
            {row.product_category: row.total_price for row in job.result().collect()}
        )
    assert totals == [
        {"Electronics": INF},
        {"Electronics": 0.1 + 0.2, "Toys": -INF},
        {"Electronics": 0.1 + 0.2},
    ]


def test_doubles_round_trip_through_scaled_units(spark):
    rng = random.Random(6)
    values = [
        value
        for value in struct.unpack("20000d", rng.randbytes(160_000))
        if value == value
    ]
    values += [
        factor * 2.0**power
        for power in range(-1074, 1024)
        for factor in (1, 1 - 2**-53, -1 - 2**-52)
    ]
    values += [0.0, INF, -INF]
    x, scale = F.col("x"), F.col("scale")
    scaled_df = create_local_dataframe(
        spark, ({"x": value} for value in values), "x double"
    ).withColumn("scale", get_binary_scale(x))
    assert (
        scaled_df.filter(
            ~from_scaled_units(to_scaled_units(x, scale), scale).eqNullSafe(x)
        ).collect()
        == []
    )
