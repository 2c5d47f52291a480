"""Tests for reading individual input files in parallel splits. The corrupt files are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from orderstow.cli import main
from orderstow.plans.ingest import load_files, get_record_statuses
from orderstow.schema import ORDER_COLUMNS, avro_order_schema
from orderstow.session import changed_settings
from orderstow.sources.formats import AVRO
from orderstow.sources.landed_avro import decode_avro
from orderstow.sources.split_avro import decode_avro_files
from orderstow.sources.split_csv import decode_csv_files
from tests.file_models import (
    AVRO_SYNC_MARKER,
    encode_avro_block,
    avro_file,
    encode_avro_header,
    make_evolved_schema,
    encode_csv_file,
)
from tests.support import (
    assert_same_rows,
    get_data_file_mtimes,
    create_df,
    make_landed_file,
    write_and_list_files,
    order,
)

ORDERS = [order(number) for number in range(40)]


def group_by_file(records_df):
    records_by_file = defaultdict(list)
    for row in records_df.select(
        "file_id", "record_no", "outcome", *ORDER_COLUMNS
    ).collect():
        records_by_file[row.file_id].append(repr(row))
    return {file_id: sorted(rows) for file_id, rows in records_by_file.items()}


def make_avro_samples():
    rng, body = random.Random(5), avro_file(ORDERS)
    bodies = [
        b"",
        b"no container",
        body,
        body[:-1],
        body + b"\0",
        body + encode_avro_block(0, b"") * 60,
    ]
    bodies += [
        avro_file([]),
        avro_file(ORDERS, codec="deflate"),
        avro_file(ORDERS, per_block=40),
    ]
    bodies += [
        encode_avro_header(avro_order_schema(), "snappy"),
        avro_file(ORDERS, make_evolved_schema(drop=["city"])),
    ]
    for offset in (rng.randrange(len(body)) for _ in range(40)):
        bodies += [
            body[:offset],
            body[:offset] + body[offset + 1 :],
            body[:offset] + b"\x07" + body[offset + 1 :],
        ]
    return bodies


@pytest.mark.parametrize("range_bytes", [97, 1000, 10**6])
def test_split_decoding_matches_whole_file_decoding(spark, tmp_path, range_bytes):
    bodies = make_avro_samples()
    expected_df = decode_avro(
        create_df(
            spark,
            "avro_files",
            [make_landed_file(file_id, body) for file_id, body in enumerate(bodies)],
        )
    )
    assert group_by_file(
        decode_avro_files(write_and_list_files(spark, tmp_path, bodies), range_bytes)
    ) == group_by_file(expected_df)


@pytest.mark.parametrize("range_bytes", [1, 300])
def test_sync_marker_inside_value_is_not_a_block_boundary(spark, tmp_path, range_bytes):
    orders = [
        order(
            number,
            customer_review=(AVRO_SYNC_MARKER + encode_avro_block(0, b"")).decode() * 2,
        )
        for number in range(12)
    ]
    records_df = decode_avro_files(
        write_and_list_files(spark, tmp_path, [avro_file(orders)]), range_bytes
    )
    assert_same_rows(records_df.select(*ORDER_COLUMNS), orders)


def test_single_avro_file_is_balanced_across_partitions(spark, tmp_path):
    records_df = decode_avro_files(
        write_and_list_files(spark, tmp_path, [avro_file(ORDERS * 20)]),
        range_bytes=2000,
    )
    partition_sizes = [
        row["count"]
        for row in records_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 800 and max(partition_sizes) < 150


@pytest.mark.parametrize(
    "decode, encode",
    [
        (decode_avro_files, avro_file),
        (decode_csv_files, lambda orders: encode_csv_file(orders).encode()),
    ],
    ids=["Avro", "CSV"],
)
def test_partition_size_stays_bounded_as_file_grows(spark, tmp_path, decode, encode):
    for orders in (ORDERS * 10, ORDERS * 40):
        with changed_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            records_df = decode(
                write_and_list_files(spark, tmp_path, [encode(orders)]),
                range_bytes=1000,
            )
            counts_by_partition = (
                records_df.filter("outcome = 'sound'")
                .groupBy(F.spark_partition_id())
                .count()
                .collect()
            )
        partition_sizes = [count for _, count in counts_by_partition]
        assert sum(partition_sizes) == len(orders) and max(partition_sizes) < 250


def test_loads_files_by_path_and_rerun_overwrites_both_tables(spark, tmp_path, out):
    bodies = {
        "a+b [1] 100%.csv": encode_csv_file(
            [order(1, customer_review=" two\nlines "), order(2, city="")]
        ).encode(),
        "{c} 5%41.AVRO": avro_file(ORDERS[:1]),
        "cut.avro": avro_file(ORDERS)[:-1],
        "empty.avro": b"",
    }
    for name, body in bodies.items():
        (tmp_path / name).write_bytes(body)
    paths = [str(tmp_path / name) for name in bodies]
    load_result = load_files(spark, paths * 2, out)
    assert sorted(
        get_record_statuses(load_result)
        .select("file_name", "status", "order_id", "customer_review")
        .collect()
    ) == [
        ("a+b [1] 100%.csv", "bad", None, None),
        ("a+b [1] 100%.csv", "sound", "ORD-0000000001", " two\nlines "),
        ("cut.avro", "rejected", None, None),
        ("empty.avro", "rejected", None, None),
        ("{c} 5%41.AVRO", "sound", "ORD-0000000000", None),
    ]
    reasons = [
        row.reason for row in load_result.quarantine.orderBy("file_path").collect()
    ]
    assert reasons == [
        "city is missing",
        "file ends inside a block",
        "not an Avro container file",
    ]
    rerun_result = load_files(spark, paths[1:2], out)
    assert (rerun_result.orders.count(), rerun_result.quarantine.count()) == (1, 0)
    assert {name: (tmp_path / name).read_bytes() for name in bodies} == bodies


@pytest.mark.parametrize(
    "name, words",
    [("absent.csv", "no file"), ("orders.txt", "ending"), ("_own.csv", "hidden")],
)
def test_load_rejects_missing_unsupported_or_hidden_files(
    spark, tmp_path, out, capsys, name, words
):
    for file_name in ("orders.txt", "_own.csv"):
        (tmp_path / file_name).write_text(encode_csv_file(ORDERS))
    assert main(["load", str(tmp_path / name), "--output", out]) == 2
    assert words in capsys.readouterr().err


def test_load_rejects_output_path_that_would_overwrite_input(spark, out):
    AVRO.write(create_df(spark, "shop_orders", ORDERS), f"{out}/loaded")
    input_mtimes = get_data_file_mtimes(out)
    with pytest.raises(ValueError, match="holds the input"):
        load_files(spark, list(map(str, input_mtimes)), out)
    assert get_data_file_mtimes(out) == input_mtimes
