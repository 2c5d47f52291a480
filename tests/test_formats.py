import csv
import json
from itertools import product
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException

from orderstow.operators.rollups import category_totals
from orderstow.operators.scans import filter_equal
from orderstow.schema import ORDER_COLUMNS, ORDER_TYPES
from orderstow.session import changed_settings
from orderstow.sources import avro_container, files
from orderstow.sources.foreign import read_orders
from orderstow.sources.formats import (
    AVRO,
    CSV,
    FORMAT_NAMES,
    FORMATS,
    JSON,
    PARQUET,
    find_format,
)
from tests.awkward import EDGE_CASE_TEXTS
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    get_data_file_mtimes,
    create_df,
    order,
    get_query_plan,
)

parametrize_formats = pytest.mark.parametrize("storage", FORMATS, ids=FORMAT_NAMES)

# Synthetic strings: every 1-3 character combination of characters that are problematic in text formats.
SPECIAL_CHAR_COMBINATIONS = [
    "".join(chars)
    for length in (1, 2, 3)
    for chars in product('a",\n\r\\ #\0', repeat=length)
]
EDGE_CASE_NUMBERS = [
    0.1 + 0.2,
    1e-320,
    1.7976931348623157e308,
    2e23,
    -0.0,
    NAN,
    INF,
    -INF,
]


def make_edge_case_orders():
    return [
        order(
            n,
            order_id=f"{text}{n}",
            customer_name=text,
            customer_review=text,
            total_price=EDGE_CASE_NUMBERS[n % 8],
        )
        for n, text in enumerate(
            [*EDGE_CASE_TEXTS, *SPECIAL_CHAR_COMBINATIONS, "x\r\n" * 400_000]
        )
    ]


@parametrize_formats
def test_round_trip_preserves_all_values(spark, out, storage):
    orders = [
        *make_edge_case_orders(),
        order(9999, quantity=-(2**31), customer_rating=None),
    ]
    storage.write(create_df(spark, "shop_orders", orders), out)
    if storage is CSV:
        orders = [
            {name: None if value == "" else value for name, value in row.items()}
            for row in orders
        ]
    assert_same_rows(storage.read(spark, out), orders)


@pytest.mark.parametrize(
    "storage, codec",
    [(storage, codec) for storage in FORMATS for codec in storage.codecs[1:]],
)
def test_round_trip_with_non_default_codecs(spark, out, storage, codec):
    orders = [order(number, customer_review="a\r\nb") for number in range(20)]
    storage.write(create_df(spark, "shop_orders", orders), out, codec)
    assert_same_rows(storage.read(spark, out), orders)


@parametrize_formats
def test_write_overwrites_existing_dataset(spark, out, storage):
    storage.write(create_df(spark, "shop_orders", [order(1), order(2)]), out)
    storage.write(create_df(spark, "shop_orders", [order(3)]), out)
    assert_same_rows(storage.read(spark, out), [order(3)])


def test_write_removes_stale_partitions_in_dynamic_overwrite_mode(spark, out):
    with changed_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        for country in ("UK", "Japan"):
            PARQUET.write(
                create_df(spark, "shop_orders", [order(country=country)]),
                out,
                folders=["country"],
            )
    assert PARQUET.read(spark, out).select("country").collect() == [("Japan",)]


@parametrize_formats
def test_scan_uses_predicate_pushdown_and_column_pruning(spark, out, storage):
    storage.write(create_df(spark, "shop_orders", [order(1)]), out)
    plan = get_query_plan(
        category_totals(
            filter_equal(storage.read(spark, out), "product_category", "Books")
        )
    )
    assert "EqualTo(product_category,Books)" in plan
    assert (
        "ReadSchema: struct<order_id:string,product_category:string,quantity:int,total_price:double>"
        in plan
    )


def test_csv_is_readable_by_stdlib_reader(spark, out):
    orders = make_edge_case_orders()[:-1]
    CSV.write(create_df(spark, "shop_orders", orders), out)
    actual = {}
    for path in get_data_file_mtimes(out):
        with path.open(newline="", encoding="utf-8") as csv_file:
            reader = csv.DictReader(csv_file, strict=True)
            assert tuple(reader.fieldnames) == ORDER_COLUMNS
            actual |= {
                row["order_id"]: (row["customer_review"], row["delivery_date"])
                for row in reader
            }
    assert actual == {row["order_id"]: (row["customer_review"], "") for row in orders}


@pytest.mark.parametrize(
    "storage, write, options",
    [
        (PARQUET, pd.DataFrame.to_parquet, {}),
        (JSON, pd.DataFrame.to_json, {"orient": "records", "lines": True}),
        (CSV, pd.DataFrame.to_csv, {"index": False}),
        (CSV, pd.DataFrame.to_csv, {"index": False, "lineterminator": "\r\n"}),
    ],
)
def test_reads_pandas_output_with_order_schema(spark, out, storage, write, options):
    orders = [order(1, customer_review='two\n"lines"'), order(2, customer_rating=None)]
    write(pd.DataFrame(orders), out, **options)
    actual_df = read_orders(spark, out, storage)
    assert actual_df.dtypes == list(ORDER_TYPES.items())
    assert_same_rows(actual_df, orders)


def test_fractional_rating_in_external_data_raises_instead_of_truncating(spark, out):
    pd.DataFrame([order(customer_rating=4.5)]).to_csv(out, index=False)
    with pytest.raises(
        SparkRuntimeException, match="customer_rating is not a 32-bit integer: 4.5"
    ):
        read_orders(spark, out, CSV, one_line_each=True).collect()


def test_json_lines_preserve_key_order_and_null_fields(spark, out):
    JSON.write(create_df(spark, "shop_orders", [order(1)]), out)
    [line] = [
        line
        for path in get_data_file_mtimes(out)
        for line in path.read_text().splitlines()
    ]
    assert list(json.loads(line).items()) == list(order(1).items())


def test_parquet_defaults_to_snappy_compression(spark, out):
    PARQUET.write(create_df(spark, "shop_orders", [order(1)]), out)
    assert {
        pq.read_metadata(path).row_group(0).column(0).compression
        for path in get_data_file_mtimes(out)
    } == {"SNAPPY"}


def test_avro_files_embed_the_order_schema(spark, out):
    AVRO.write(create_df(spark, "shop_orders", [order(1)]), out)
    with next(iter(get_data_file_mtimes(out))).open("rb") as source:
        header = avro_container.read_header(source)
    schema = json.loads(header.schema)
    assert (header.codec, schema["name"]) == ("null", "Order")
    assert tuple(field["name"] for field in schema["fields"]) == ORDER_COLUMNS
    assert all(
        field["type"] in ("string", "int", "double") for field in schema["fields"][:19]
    )
    assert all(
        field["type"][0] == "null" and field["default"] is None
        for field in schema["fields"][19:]
    )


def test_null_in_required_field_fails_avro_write_and_leaves_no_dataset(spark, out):
    with pytest.raises(Py4JJavaError, match="city"):
        AVRO.write(
            create_df(
                spark, "shop_orders", [*map(order, range(50)), order(50, city=None)]
            ),
            out,
        )
    with pytest.raises(FileNotFoundError):
        AVRO.read(spark, out)


def test_avro_read_raises_on_non_avro_directory(spark, out):
    CSV.write(create_df(spark, "shop_orders", [order(1)]), out)
    with pytest.raises(Py4JJavaError):
        AVRO.read(spark, out).collect()


@pytest.mark.parametrize("name", ["own/notes.txt", "own/.hidden", "own [1]/notes.txt"])
def test_write_refuses_to_overwrite_unrelated_files(spark, tmp_path, name):
    unrelated_file = tmp_path / name
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep me")
    for path in (unrelated_file.parent, unrelated_file):
        with pytest.raises(FileExistsError):
            PARQUET.write(create_df(spark, "shop_orders", [order(1)]), str(path))
    assert unrelated_file.read_text() == "keep me"


def test_write_rejects_unsupported_codec(spark, out):
    with pytest.raises(ValueError, match="zstd"):
        CSV.write(create_df(spark, "shop_orders", []), out, "zstd")


def test_find_format_is_case_insensitive():
    assert list(map(find_format, ["PARQUET", "csv", "Json", "aVro", "bogus"])) == [
        PARQUET,
        CSV,
        JSON,
        AVRO,
        None,
    ]


def test_stored_bytes_counts_data_files_only(spark, out):
    assert files.stored_bytes(spark, out) == 0
    CSV.write(
        create_df(spark, "shop_orders", [order(1), order(2, country="UK")]),
        out,
        folders=["country"],
    )
    files.write_text(spark, f"{out}/_NOTE", "no data")
    assert files.stored_bytes(spark, out) == sum(
        path.stat().st_size for path in get_data_file_mtimes(out)
    )


def test_scratch_folder_is_under_shared_root_and_removed_on_failure(spark):
    with pytest.raises(KeyError), files.scratch_folder(spark) as scratch_dir:
        files.write_text(spark, f"{scratch_dir}/a", "a")
        raise KeyError
    assert (
        scratch_dir.startswith(files.shared_root(spark))
        and not Path(scratch_dir.removeprefix("file:")).exists()
    )
