"""Test the jobs that process landed CSV, JSON and Avro files against plain Python reference implementations."""

import json
from collections import Counter, defaultdict
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from orderstow.operators.deliveries import union_landing_records, reconcile
from orderstow.plans.compaction import compact_avro
from orderstow.plans.ingest import consolidate, load_records
from orderstow.queries import changes
from orderstow.queries import landed as queries
from orderstow.schema import ORDER_COLUMNS
from orderstow.session import changed_settings
from orderstow.sources.formats import AVRO, CSV, JSON
from orderstow.sources.landed_avro import decode_avro
from orderstow.sources.landed_csv import decode_csv
from orderstow.sources.landed_json import decode_json
from orderstow.sources.landing_folder import decode_folder, read_lines
from orderstow.sources.tables import read_landing_tables, read_table
from tests.file_models import (
    avro_file,
    encode_csv_file,
    parse_csv_records,
    parse_json_records,
)
from tests.support import (
    NAN,
    assert_same_rows,
    get_data_file_mtimes,
    create_df,
    make_landed_file,
    order,
    read_rows,
)


@pytest.fixture(scope="module", params=["data_dir", "awkward_dir"])
def delivery(request, spark):
    """Return a folder of tables and its landed files as ``(format, file_id): [(landed_at, order or None), ...]``.

    A rejected Avro file maps to None. The Avro decoder is tested separately, so it is used as the reference here.
    """
    folder = request.getfixturevalue(request.param)
    files = defaultdict(list)
    for row in read_rows(folder, "csv_files"):
        files["CSV", row["file_id"]] += [
            (row["landed_at"], record) for record in parse_csv_records(row["body"])
        ]
    for row in sorted(
        read_rows(folder, "json_lines"), key=lambda line: line["line_id"]
    ):
        files["JSON", row["file_id"]] += [
            (row["landed_at"], record) for record in parse_json_records(row["body"])
        ]
    for row in (
        decode_avro(read_table(spark, folder, "avro_files"))
        .orderBy("record_no")
        .collect()
    ):
        if row.outcome == "sound":
            files["Avro", row.file_id].append(
                (row.landed_at, {name: row[name] for name in ORDER_COLUMNS})
            )
        else:
            files["Avro", row.file_id] = None if row.outcome == "rejected" else []
    return folder, files


def iter_valid_records(files):
    for (source, file_id), records in files.items():
        for position, (landed_at, record) in enumerate(records or []):
            if record:
                yield source, file_id, position, landed_at, record


def test_audit(spark, delivery):
    folder, files = delivery
    expected = []
    for (source, file_id), records in files.items():
        ids = [record["order_id"] for _, record in records or [] if record]
        invalid_count = None if records is None else len(records) - len(ids)
        verdict = (
            ("damaged" if invalid_count else "ok")
            if ids
            else ("empty" if invalid_count == 0 else "rejected")
        )
        counts = {
            "sound_records": len(ids),
            "bad_records": invalid_count,
            "repeated_orders": len(ids) - len(set(ids)),
        }
        expected.append(
            {"source_format": source, "file_id": file_id, **counts, "verdict": verdict}
        )
    assert_same_rows(queries.landed_file_audit(spark, folder), expected)


def test_fault_summary_counts_all_invalid_records_and_rejected_files(spark, delivery):
    folder, files = delivery
    expected, actual = Counter(), Counter()
    for (source, _), records in files.items():
        expected[source] += (
            1 if records is None else sum(record is None for _, record in records)
        )
    for row in queries.landed_fault_summary(spark, folder).collect():
        assert (
            row.reason
            and 1 <= row.file_count <= row.fault_count
            and row.first_landed_at <= row.last_landed_at
        )
        actual[row.source_format] += row.fault_count
    assert actual == expected


def test_consolidation_keeps_the_latest_landed_record_per_order(
    spark, delivery, many_partitions
):
    folder, files = delivery
    records_by_order = defaultdict(list)
    for source, file_id, position, landed_at, record in iter_valid_records(files):
        precedence = (
            landed_at,
            -["Avro", "CSV", "JSON"].index(source),
            file_id,
            position,
        )
        records_by_order[record["order_id"]].append(
            (precedence, record | {"source_format": source, "file_id": file_id})
        )
    expected = [
        max(candidates)[1] | {"copies": len(candidates)}
        for candidates in records_by_order.values()
    ]
    assert_same_rows(queries.consolidate_landed_orders(spark, folder), expected)


def test_consolidation_quarantines_each_error_exactly_once_after_rerun(
    spark, delivery, out
):
    folder, files = delivery
    consolidate(*read_landing_tables(spark, folder), out)
    quarantined = consolidate(
        *read_landing_tables(spark, folder), out
    ).quarantine.collect()
    error_keys = [key for key, records in files.items() if records is None]
    error_keys += [
        key
        for key, records in files.items()
        for _, record in records or []
        if not record
    ]
    assert Counter((row.source_format, row.file_id) for row in quarantined) == Counter(
        error_keys
    )
    assert all(row.file_path and row.reason for row in quarantined)


def test_reconciliation(spark, delivery, many_partitions):
    folder, files = delivery
    stored_by_id = {row["order_id"]: row for row in read_rows(folder, "shop_orders")}
    records_by_key = defaultdict(list)
    for source, _, _, _, record in iter_valid_records(files):
        records_by_key[source, record["order_id"]].append(record)

    def differs(source, landed_value, stored_value):
        stored_value = None if source == "CSV" and stored_value == "" else stored_value
        return landed_value != stored_value and not (
            landed_value != landed_value and stored_value != stored_value
        )

    expected = []
    for (source, order_id), records in records_by_key.items():
        stored = stored_by_id.get(order_id)
        diff_columns = stored and ",".join(
            c
            for c in ORDER_COLUMNS
            if any(differs(source, r[c], stored[c]) for r in records)
        )
        outcome = {
            "outcome": {None: "unknown", "": "same"}.get(diff_columns, "changed"),
            "differing_columns": diff_columns,
        }
        expected.append(
            {
                "source_format": source,
                "order_id": order_id,
                "copies": len(records),
                **outcome,
            }
        )
    assert_same_rows(queries.reconcile_landed_orders(spark, folder), expected)


def test_reconciliation_handles_nulls_nan_and_empty_strings(spark):
    stored_orders = [
        order(1, customer_review=""),
        order(2, total_price=NAN, discount_percent=0.0),
        order(3),
    ]
    avro_orders = [
        order(2, total_price=NAN, discount_percent=-0.0),
        order(3),
        order(3, customer_rating=None),
    ]
    records_df = union_landing_records(
        create_df(
            spark,
            "csv_files",
            [make_landed_file(1, encode_csv_file(stored_orders[:1]))],
        ),
        create_df(
            spark, "json_lines", [make_landed_file(1, json.dumps(order(1)), line_id=1)]
        ),
        create_df(spark, "avro_files", [make_landed_file(1, avro_file(avro_orders))]),
    )
    outcomes = reconcile(
        records_df, create_df(spark, "shop_orders", stored_orders)
    ).collect()
    assert {
        (row.source_format, row.order_id[-1]): row.differing_columns for row in outcomes
    } == {
        ("CSV", "1"): "",
        ("JSON", "1"): "customer_review",
        ("Avro", "2"): "",
        ("Avro", "3"): "customer_rating",
    }


def test_avro_queries(spark, delivery):
    folder, files = delivery
    records = [
        {"file_id": file_id} | record
        for source, file_id, *_, record in iter_valid_records(files)
        if source == "Avro"
    ]
    assert_same_rows(queries.ingest_avro_files(spark, folder), records)
    electronics = [
        record for record in records if record["product_category"] == "Electronics"
    ]
    assert_same_rows(queries.filter_eq_avro(spark, folder), electronics)
    totals = defaultdict(lambda: Counter(total_price=0.0))
    for r in records:
        price = r["total_price"] if r["total_price"] == r["total_price"] else 0
        totals[r["product_category"]].update(
            total_price=price, quantity=r["quantity"], order_id=1
        )
    expected = [
        {"product_category": category, **aggregates}
        for category, aggregates in totals.items()
    ]
    assert_same_rows(
        queries.category_rollup_avro(spark, folder), expected, tolerance=1e-9
    )


def figures(records):
    rated_count = sum(record["customer_rating"] is not None for _, record in records)
    return len(records), rated_count, sum(record["quantity"] for _, record in records)


def test_avro_stream_ledger(spark, delivery):
    folder, files = delivery
    expected = {
        (file_id, "rejected" if records is None else "loaded", *figures(records or []))
        for (source, file_id), records in files.items()
        if source == "Avro"
    }
    assert sorted(
        map(tuple, changes.stream_avro_to_parquet(spark, folder).collect())
    ) == sorted(expected)


def test_compaction_preserves_records_per_day(spark, delivery):
    folder, files = delivery
    files_by_day = defaultdict(list)
    for row in read_rows(folder, "avro_files"):
        if files["Avro", row["file_id"]] is not None:
            files_by_day[row["landed_at"].date()].append(files["Avro", row["file_id"]])
    expected = [
        (day, len(day_files), *figures(sum(day_files, [])), 1)
        for day, day_files in files_by_day.items()
        if any(day_files)
    ]
    assert sorted(
        row[:-1] for row in queries.compact_avro_files(spark, folder).collect()
    ) == sorted(expected)


def test_compaction_splits_large_partition_into_target_size_files(spark, out):
    target_bytes = 200_000
    large_day_orders = [order(order_no) for order_no in range(6_000)]
    input_files = [
        make_landed_file(
            1, avro_file(large_day_orders, codec="deflate", per_block=500)
        ),
        make_landed_file(2, avro_file([order(1)]), 24),
    ]
    input_files += [
        make_landed_file(3, b"junk", 24),
        make_landed_file(4, avro_file([]), 48),
    ]
    compact_avro(create_df(spark, "avro_files", input_files), out, target_bytes)
    large_stats, small_stats = sorted(
        compact_avro(
            create_df(spark, "avro_files", input_files), out, target_bytes
        ).collect()
    )
    sizes = [
        path.stat().st_size
        for path in get_data_file_mtimes(
            f"{out}/avro/landed_day={large_stats.landed_day}"
        )
    ]
    assert (
        large_stats.output_files,
        large_stats.output_bytes,
        small_stats.output_files,
    ) == (len(sizes), sum(sizes), 1)
    assert all(0.75 * target_bytes < size < 1.25 * target_bytes for size in sizes)
    assert_same_rows(
        AVRO.read(spark, f"{out}/avro").drop("landed_day"),
        [*large_day_orders, order(1)],
    )
    assert spark.read.parquet(f"{out}/rejected").collect() == [
        (3, "in/3", "not an Avro container file")
    ]


def test_ingest_rerun_overwrites_orders_and_quarantine(spark, out):
    first = load_records(
        decode_json(
            create_df(spark, "json_lines", [make_landed_file(4, "{cut", line_id=9)])
        ),
        out,
    )
    assert first.orders.count() == 0
    assert tuple(first.quarantine.select("line_id", "raw_text", "reason").first()) == (
        9,
        "{cut",
        "not one JSON object",
    )
    second = load_records(
        decode_json(
            create_df(
                spark,
                "json_lines",
                [make_landed_file(4, json.dumps(order()), line_id=9)],
            )
        ),
        out,
    )
    assert (second.orders.count(), second.quarantine.count()) == (1, 0)


@pytest.mark.parametrize("storage", [CSV, JSON, AVRO])
def test_exported_folder_is_ingested_without_data_loss(spark, tmp_path, out, storage):
    orders = [
        order(order_no, customer_review='two\r\n"lines"') for order_no in range(30)
    ]
    storage.write(create_df(spark, "shop_orders", orders), f"{tmp_path}/in/store-1")
    loaded = load_records(decode_folder(spark, f"{tmp_path}/in", storage), out)
    assert_same_rows(loaded.orders.select(*ORDER_COLUMNS), orders)
    assert loaded.quarantine.count() == 0


def test_avro_files_exceeding_binary_file_max_length_are_streamed(spark, tmp_path, out):
    orders = [order(order_no) for order_no in range(300)]
    bodies = {
        "large 100%": avro_file(orders[1:]),
        "cut": avro_file(orders)[:-1],
        "small": avro_file(orders[:1]),
    }
    for name, body in bodies.items():
        (tmp_path / f"{name}.avro").write_bytes(body)
    with changed_settings(spark, {"spark.sql.sources.binaryFile.maxLength": "5000"}):
        loaded = load_records(decode_folder(spark, str(tmp_path), AVRO), out)
    assert_same_rows(loaded.orders.select(*ORDER_COLUMNS), orders)
    assert [row.reason for row in loaded.quarantine.collect()] == [
        "file ends inside a block"
    ]


def test_building_a_decoder_triggers_no_spark_job(spark, data_dir):
    tables = read_landing_tables(spark, data_dir)
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "building")
    try:
        for decode, table in zip((decode_csv, decode_json, decode_avro), tables):
            decode(reduce(DataFrame.union, [table] * 30))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert tracker.getJobIdsForGroup("building") == []


def test_line_ids_preserve_order_when_json_file_is_split_across_partitions(
    spark, tmp_path
):
    lines = [
        json.dumps(order(order_no)) if order_no % 3 else "" for order_no in range(200)
    ]
    for name in ("first.jsonl", "second.jsonl"):
        (tmp_path / name).write_text("\n".join(lines))
    with changed_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "5000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        lines_df = read_lines(spark, str(tmp_path), JSON)
        assert lines_df.rdd.getNumPartitions() > 20
        rows = lines_df.orderBy("file_path", "line_id").collect()
    assert [row.body for row in rows] == lines * 2 and len(
        {(row.file_id, row.line_id) for row in rows}
    ) == len(rows)
