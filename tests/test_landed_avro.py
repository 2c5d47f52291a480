"""Tests for decoding landed Avro files. The corrupt files are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from orderstow.operators.inference import summarize_avro_schemas
from orderstow.schema import OPTIONAL_COLUMNS, ORDER_COLUMNS, avro_order_schema
from orderstow.sources import landed_avro
from orderstow.sources.formats import AVRO
from orderstow.sources.landed import filter_valid
from orderstow.sources.landed_avro import decode_avro
from orderstow.sources.tables import read_table
from tests.awkward import EDGE_CASE_TEXTS
from tests.file_models import (
    AVRO_SYNC_MARKER,
    encode_avro_block,
    avro_file,
    encode_avro_header,
    encode_avro_value,
    make_evolved_schema,
)
from tests.support import (
    NAN,
    assert_same_rows,
    get_data_file_mtimes,
    collect_dicts,
    create_df,
    make_landed_file,
    order,
    get_query_plan,
    read_rows,
    write_tables,
)

ORDERS = [
    order(n, customer_review=text, quantity=-n * 70_000)
    for n, text in enumerate([*EDGE_CASE_TEXTS, None, "é" * 40_000])
]
SCHEMA = avro_order_schema()
ENCODED_RECORD = encode_avro_value(SCHEMA, order())


def create_avro_files_df(spark, bodies):
    return create_df(
        spark,
        "avro_files",
        [make_landed_file(file_id, body) for file_id, body in enumerate(bodies)],
    )


def decode_valid_orders(spark, *bodies):
    return filter_valid(decode_avro(create_avro_files_df(spark, bodies))).select(
        *ORDER_COLUMNS
    )


@pytest.mark.parametrize("codec", AVRO.codecs)
def test_decodes_files_written_by_java_library(spark, out, codec):
    orders = [*ORDERS, order(99, total_price=NAN, customer_rating=2**31 - 1)]
    AVRO.write(create_df(spark, "shop_orders", orders), out, codec)
    assert_same_rows(
        decode_valid_orders(
            spark, *(path.read_bytes() for path in get_data_file_mtimes(out))
        ),
        orders,
    )


def test_matches_java_library_on_landed_files(spark, data_dir, tmp_path):
    records_df = decode_avro(read_table(spark, data_dir, "avro_files"))
    rejected_ids = {
        row.file_id for row in records_df.filter("outcome = 'rejected'").collect()
    }
    files = read_rows(data_dir, "avro_files")
    assert 0 < len(rejected_ids) < len(files) / 10
    for file in (file for file in files if file["file_id"] not in rejected_ids):
        (tmp_path / f"{file['file_id']}.avro").write_bytes(file["body"])
    assert_same_rows(
        filter_valid(records_df).select(*ORDER_COLUMNS),
        collect_dicts(AVRO.read(spark, str(tmp_path))),
    )


def test_fields_match_by_name_across_schema_versions(spark):
    reversed_schema = SCHEMA | {"fields": SCHEMA["fields"][::-1]}
    annotated_schema = make_evolved_schema(
        city={"type": "string", "avro.java.string": "String"},
        customer_rating=["int", "null"],
    )
    legacy_schema = make_evolved_schema(drop=OPTIONAL_COLUMNS)
    versions = [
        (reversed_schema, None),
        (annotated_schema, "deflate"),
        (legacy_schema, "null"),
    ]
    bodies = [avro_file(ORDERS, schema, codec) for schema, codec in versions]
    legacy_orders = [row | dict.fromkeys(OPTIONAL_COLUMNS) for row in ORDERS]
    assert_same_rows(decode_valid_orders(spark, *bodies), ORDERS * 2 + legacy_orders)


def test_skips_unknown_fields_of_every_type(spark):
    recursive_schema = {
        "type": "record",
        "name": "shop.Link",
        "fields": [{"name": "next", "type": ["null", "shop.Link"]}],
    }
    extra_fields = {
        "flag": ("boolean", bytearray(b"\x01")),
        "weight": ("float", bytearray(4)),
        "stamp": ({"type": "long", "logicalType": "timestamp-micros"}, -(2**62)),
        "blob": ("bytes", b"\xff\xfe"),
        "kind": ({"type": "enum", "name": "Kind", "symbols": ["A", "B"]}, 1),
        "digest": ({"type": "fixed", "name": "Digest", "size": 3}, bytearray(3)),
        "second_digest": ("Digest", bytearray(3)),
        "tags": (
            {"type": "map", "values": {"type": "array", "items": "string"}},
            {"a": ["x", "y"], "b": []},
        ),
        "sized_block": (
            {"type": "array", "items": "int"},
            bytearray(b"\x03\x04\x02\x02\x00"),
        ),
        "many_nulls": (
            {"type": "array", "items": "null"},
            bytearray(encode_avro_value("long", 2**60) + b"\x00"),
        ),
        "chain": (recursive_schema, bytearray(b"\x02\x02\x00")),
    }
    schema = make_evolved_schema(
        extra=[(name, avro_type) for name, (avro_type, _) in extra_fields.items()]
    )
    values = {name: value for name, (_, value) in extra_fields.items()}
    assert_same_rows(
        decode_valid_orders(spark, avro_file([row | values for row in ORDERS], schema)),
        ORDERS,
    )


def test_matches_java_library_on_namespaced_and_deeply_nested_types(spark, tmp_path):
    nested_fields = [
        {"name": "own", "type": {"type": "fixed", "name": "H", "size": 4}},
        {"name": "again", "type": "H"},
    ]
    recursive_schema = {
        "type": "record",
        "name": "Link",
        "fields": [{"name": "next", "type": ["null", "Link"]}],
    }
    extra_fields = {
        "short": ({"type": "fixed", "name": "a.H", "size": 2}, bytearray(2)),
        "long": (
            {"type": "record", "name": "R", "namespace": "b", "fields": nested_fields},
            bytearray(8),
        ),
        "short_again": ("a.H", bytearray(2)),
        "long_again": ("b.H", bytearray(4)),
        "chain": (recursive_schema, bytearray(b"\x02" * 120 + b"\x00")),
    }
    schema = make_evolved_schema(
        extra=[(name, avro_type) for name, (avro_type, _) in extra_fields.items()]
    )
    values = {name: value for name, (_, value) in extra_fields.items()}
    body = avro_file([row | values for row in ORDERS], schema)
    (tmp_path / "orders.avro").write_bytes(body)
    assert_same_rows(
        decode_valid_orders(spark, body), collect_dicts(AVRO.read(spark, str(tmp_path)))
    )
    deeply_nested_order = order(**values) | {
        "chain": bytearray(b"\x02" * 50_000 + b"\x00")
    }
    assert_same_rows(
        decode_valid_orders(spark, avro_file([deeply_nested_order], schema)), [order()]
    )


def test_invalid_files_are_rejected_entirely_with_a_reason(spark):
    valid_body = avro_file(ORDERS[:7])
    header = encode_avro_header(SCHEMA)
    infinitely_recursive_schema = {
        "type": "record",
        "name": "Loop",
        "fields": [{"name": "again", "type": "Loop"}],
    }
    cases = [
        (
            avro_file(
                [order(x=bytearray())],
                make_evolved_schema(extra=[("x", infinitely_recursive_schema)]),
            ),
            "undecodable block",
        ),
        (b"", "not an Avro container file"),
        (b"upload interrupted", "not an Avro container file"),
        (header[:-1], "unreadable header"),
        (encode_avro_header("string"), "header holds no record schema"),
        (
            encode_avro_header(make_evolved_schema(extra=[(chr(0xD800), "int")])),
            "header holds no record schema",
        ),
        (encode_avro_header(SCHEMA, "snappy"), "unsupported codec snappy"),
        (encode_avro_header(make_evolved_schema(drop=["city"])), "schema lacks city"),
        (
            encode_avro_header(make_evolved_schema(quantity="long")),
            "schema gives quantity another type",
        ),
        (
            encode_avro_header(make_evolved_schema(city=["null", "string"])),
            "schema gives city another type",
        ),
        (
            encode_avro_header(make_evolved_schema(extra=[("city", "string")])),
            "schema repeats a field",
        ),
        (
            encode_avro_header(make_evolved_schema(extra=[("x", "Undefined")])),
            "invalid schema",
        ),
        (valid_body[:-30], "file ends inside a block"),
        (valid_body + b"\x00", "file ends inside a block"),
        (valid_body[:-16] + AVRO_SYNC_MARKER[::-1], "damaged block marker"),
        (
            valid_body + encode_avro_block(1, ENCODED_RECORD * 2),
            "block size differs from that of its records",
        ),
        (valid_body + encode_avro_block(2**40, ENCODED_RECORD), "undecodable block"),
        (
            valid_body
            + encode_avro_block(1, ENCODED_RECORD.replace(b"Lyon", b"Ly\xffn")),
            "undecodable block",
        ),
        (
            valid_body
            + encode_avro_block(1, encode_avro_value(SCHEMA, order(quantity=2**31))),
            "undecodable block",
        ),
        (
            encode_avro_header(SCHEMA, "deflate")
            + encode_avro_block(1, ENCODED_RECORD),
            "undecodable block",
        ),
    ]
    records = (
        decode_avro(
            create_avro_files_df(
                spark, [body for body, _ in cases] + [header, valid_body]
            )
        )
        .orderBy("file_id")
        .collect()
    )
    expected = (
        [("rejected", reason) for _, reason in cases]
        + [("blank", None)]
        + [("sound", None)] * 7
    )
    assert [(row.outcome, row.reason) for row in records] == expected


def test_truncated_large_file_is_rejected_without_affecting_other_files(spark):
    large_body = (
        encode_avro_header(SCHEMA)
        + encode_avro_block(5_000, ENCODED_RECORD * 5_000) * 5
    )
    bodies = [
        avro_file(ORDERS),
        large_body[:-1],
        large_body,
        avro_file(ORDERS)[:-1],
    ] * 8
    counts = (
        decode_avro(create_avro_files_df(spark, bodies))
        .groupBy("file_id", "outcome")
        .count()
        .orderBy("file_id")
        .collect()
    )
    expected = [
        ("sound", len(ORDERS)),
        ("rejected", 1),
        ("sound", 25_000),
        ("rejected", 1),
    ]
    assert [row[1:] for row in counts] == expected * 8


def test_chunked_decoding_matches_whole_file_decoding(
    spark, tmp_path, monkeypatch, many_partitions
):
    rng = random.Random(9)
    orders = [
        order(number, customer_review=rng.randbytes(400).hex())
        for number in range(9_000)
    ]
    large_body = avro_file(orders, per_block=50)
    empty_block = encode_avro_block(0, b"")
    offset = large_body.index(b"Lyon", len(large_body) // 2)
    bodies = [
        large_body + empty_block,
        large_body[:offset] + b"\xff" + large_body[offset + 1 :],
        large_body[:-1],
        avro_file(ORDERS),
        b"junk",
    ]
    bodies += [encode_avro_header(SCHEMA) + empty_block]
    data_dir = write_tables(
        tmp_path,
        {
            "avro_files": [
                make_landed_file(file_id, body) for file_id, body in enumerate(bodies)
            ]
        },
    )

    def decode_in_chunks(chunk_bytes):
        monkeypatch.setattr(landed_avro, "PIECE_BYTES", chunk_bytes)
        return decode_avro(read_table(spark, data_dir, "avro_files"))

    chunked_df = decode_in_chunks(100_000)
    assert_same_rows(chunked_df, collect_dicts(decode_in_chunks(10**9)))
    assert "ReusedExchange" in get_query_plan(chunked_df)
    outcomes = (
        chunked_df.groupBy("file_id", "outcome").count().orderBy("file_id").collect()
    )
    rejected = ("rejected", 1)
    expected = [
        ("sound", 9_000),
        rejected,
        rejected,
        ("sound", len(ORDERS)),
        rejected,
        ("blank", 1),
    ]
    assert [row[1:] for row in outcomes] == expected
    num_partitions = (
        chunked_df.filter("file_id = 0")
        .select(F.spark_partition_id())
        .distinct()
        .count()
    )
    assert num_partitions == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_random_corruption_does_not_fail_the_job(spark):
    rng, bodies = random.Random(4), []
    for _ in range(3000):
        body = bytearray(avro_file(ORDERS[:4], codec=rng.choice(["null", "deflate"])))
        body[rng.randrange(len(body))] = rng.choice([rng.randrange(256), *b'"[{1'])
        bodies.append(bytes(body))
    counts = (
        decode_avro(create_avro_files_df(spark, bodies))
        .groupBy("file_id", "outcome")
        .count()
        .collect()
    )
    assert len(counts) == len(bodies) and {row[1:] for row in counts} == {
        ("sound", 4),
        ("rejected", 1),
    }
    assert sum(
        row.file_count
        for row in summarize_avro_schemas(create_avro_files_df(spark, bodies)).collect()
    ) == len(bodies)


def test_schema_summary_groups_files_by_header_only(spark):
    drifted_schema = make_evolved_schema(
        drop=["customer_review", "city"], extra=[("zone", "int"), ("City", "string")]
    )
    current_schema_bodies = [
        avro_file(ORDERS),
        avro_file(ORDERS)[:-9],
        encode_avro_header(SCHEMA, None),
    ]
    bodies = [
        *current_schema_bodies,
        encode_avro_header(drifted_schema, "snappy"),
        b"",
        encode_avro_header(SCHEMA)[:-1],
    ]
    columns = (
        "field_names",
        "codec",
        "file_count",
        "total_bytes",
        "missing_fields",
        "extra_fields",
        "has_required",
    )
    drifted_names = ",".join(field["name"] for field in drifted_schema["fields"])
    expected = [
        (
            ",".join(ORDER_COLUMNS),
            "null",
            3,
            sum(map(len, current_schema_bodies)),
            "",
            "",
            True,
        ),
        (
            drifted_names,
            "snappy",
            1,
            len(bodies[3]),
            "city,customer_review",
            "zone,City",
            False,
        ),
        ("", "unreadable", 2, len(bodies[5]), None, None, False),
    ]
    assert_same_rows(
        summarize_avro_schemas(create_avro_files_df(spark, bodies)),
        [dict(zip(columns, row)) for row in expected],
    )
