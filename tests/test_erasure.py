"""Test customer erasure across the formats of an export. Failures and leftover files are simulated."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderstow.cli import main
from orderstow.plans import erasure
from orderstow.plans.erasure import erase_customers, find_inactive_customers
from orderstow.plans.export import export_orders
from orderstow.session import changed_settings, create_local_dataframe
from orderstow.sources.formats import (
    CSV,
    FORMAT_NAMES,
    FORMATS,
    JSON,
    PARQUET,
    StorageFormat,
)
from tests.awkward import EDGE_CASE_TEXTS
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    get_data_file_mtimes,
    create_df,
    order,
)


def customers(spark, *ids):
    return create_local_dataframe(
        spark,
        [{"customer_id": customer_id} for customer_id in ids],
        "customer_id string",
    )


def write_order_files(spark, out, storage, *customer_ids_per_file, codec=None):
    """Write one file per string in ``customer_ids_per_file``, using each character as the customer ID of one order."""
    file_customer_pairs = [
        (file_no, customer_id)
        for file_no, ids in enumerate(customer_ids_per_file)
        for customer_id in ids
    ]
    orders = [
        order(i, customer_id=customer_id, quantity=file_no)
        for i, (file_no, customer_id) in enumerate(file_customer_pairs)
    ]
    orders_df = (
        create_df(spark, "shop_orders", orders)
        .coalesce(1)
        .withColumn("file_no", F.col("quantity"))
    )
    storage.write(orders_df, f"{out}/{storage.folder}", codec, ["file_no"])
    return orders


def read_remaining_orders(spark, out, storage):
    return storage.read(spark, f"{out}/{storage.folder}").drop("file_no")


def read_file_contents(folder):
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


@pytest.mark.parametrize("storage", FORMATS, ids=FORMAT_NAMES)
def test_erasure_rewrites_only_affected_files_and_is_idempotent(
    spark, tmp_path, many_partitions, storage
):
    out = f"{tmp_path}/copies 100%"
    orders = write_order_files(
        spark, out, storage, "abab", "cc", "aad", codec=storage.codecs[-1]
    )
    mtimes_before, paths = get_data_file_mtimes(out), set(read_file_contents(out))
    (stats,) = erase_customers(
        customers(spark, "a", "a", "d", "C", "unknown", None), out
    ).collect()
    rewritten = [
        path
        for path, mtime in get_data_file_mtimes(out).items()
        if mtime != mtimes_before[path]
    ]
    assert [path.parent.name for path in rewritten] == [
        "file_no=0",
        "file_no=2",
    ] and set(read_file_contents(out)) == paths
    assert stats[:7] == (
        storage.name,
        2,
        5,
        4,
        2,
        0,
        sum(path.stat().st_size for path in rewritten),
    )
    assert_same_rows(
        read_remaining_orders(spark, out, storage),
        [row for row in orders if row["customer_id"] in "bc"],
    )

    mtimes_before = get_data_file_mtimes(out)
    assert erase_customers(customers(spark, "a", "d"), out).first()[:7] == (
        storage.name,
        0,
        0,
        4,
        2,
        0,
        0,
    )
    assert get_data_file_mtimes(out) == mtimes_before


@pytest.mark.parametrize("storage", FORMATS, ids=FORMAT_NAMES)
def test_remaining_orders_keep_values_row_order_and_extra_columns(
    spark, tmp_path, out, storage
):
    prices = [0.1 + 0.2, NAN, INF, -0.0]
    orders = [
        order(
            order_no,
            customer_id=text,
            customer_review=text,
            total_price=prices[order_no % 4],
        )
        for order_no, text in enumerate(EDGE_CASE_TEXTS * 3)
    ]
    select_exprs = [
        "TIMESTAMP_NTZ '2024-03-10 02:30:00.000001' AS place",
        "*",
        "'x' AS `a.b`",
        "7 AS uri",
    ]
    orders_df = storage.held(
        create_df(spark, "shop_orders", orders).coalesce(1).selectExpr(*select_exprs)
    )
    erased_ids = ["", "café", '"']
    storage.write(orders_df, f"{out}/{storage.folder}")
    storage.write(
        orders_df.filter(~F.col("customer_id").isin(erased_ids)), f"{tmp_path}/expected"
    )
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        assert erase_customers(customers(spark, *erased_ids), out).first()[1:4] == (
            3,
            9,
            len(orders) - 9,
        )
    actual_dir = f"{out}/{storage.folder}"
    expected_dir = f"{tmp_path}/expected"
    assert (
        len(
            {
                repr(storage.read(spark, path, orders_df.schema).collect())
                for path in (actual_dir, expected_dir)
            }
        )
        == 1
    )
    if storage in (CSV, JSON):
        assert (
            len(
                {
                    path.read_bytes()
                    for folder in (actual_dir, expected_dir)
                    for path in get_data_file_mtimes(folder)
                }
            )
            == 1
        )


@pytest.mark.parametrize("storage", FORMATS, ids=FORMAT_NAMES)
def test_remaining_orders_are_not_shuffled_or_sorted(
    spark, out, many_partitions, monkeypatch, capsys, storage
):
    orders = write_order_files(spark, out, storage, "abab", "cad")
    original_write = StorageFormat.write

    def explain_and_write(self, df, path, *args):
        if path.endswith("/kept"):
            df.explain()
        original_write(self, df, path, *args)

    monkeypatch.setattr(StorageFormat, "write", explain_and_write)
    erase_customers(customers(spark, "a"), out)
    plan = capsys.readouterr().out
    assert "LeftAnti" in plan and "hashpartitioning" not in plan and "Sort" not in plan
    assert_same_rows(
        read_remaining_orders(spark, out, storage),
        [row for row in orders if row["customer_id"] != "a"],
    )


def test_erases_all_customers_when_batch_size_is_exceeded(
    spark, out, many_partitions, monkeypatch
):
    orders = write_order_files(spark, out, JSON, "zabycx", "ax", "by", "abz")
    monkeypatch.setattr(erasure, "HITS_PER_BATCH", 2)
    assert erase_customers(customers(spark, *"abc"), out).first()[1:4] == (3, 7, 6)
    assert_same_rows(
        read_remaining_orders(spark, out, JSON),
        [row for row in orders if row["customer_id"] in "xyz"],
    )
    assert [
        row.customer_id for row in JSON.read(spark, f"{out}/json/file_no=0").collect()
    ] == ["z", "y", "x"]


@pytest.mark.parametrize(
    "hidden",
    ["json/_temporary/0/part-0", "csv/_temporary/0/part-0", "json/file_no=0/.old"],
)
def test_hidden_data_files_are_rejected_before_any_write(spark, out, hidden):
    for storage in (PARQUET, JSON):
        write_order_files(spark, out, storage, "ab")
    Path(out, hidden).parent.mkdir(parents=True, exist_ok=True)
    Path(out, hidden).write_text("some orders")
    contents_before = read_file_contents(out)
    with pytest.raises(FileExistsError, match=f"{hidden} is hidden"):
        erase_customers(customers(spark, "a"), out)
    assert read_file_contents(out) == contents_before


def test_ids_read_from_one_format_are_erased_from_all_formats(spark, out):
    for storage in (PARQUET, JSON):
        write_order_files(spark, out, storage, "ab")
    stats = erase_customers(
        read_remaining_orders(spark, out, PARQUET).filter("customer_id = 'a'"), out
    ).collect()
    assert [row[:4] for row in stats] == [("Parquet", 1, 1, 1), ("JSON", 1, 1, 1)]


def test_customer_is_inactive_if_latest_order_is_before_cutoff(spark):
    dates = [("a", "2021"), ("a", "2022"), ("b", "2021-12"), ("b", ""), ("c", "soon")]
    orders_df = create_df(
        spark,
        "shop_orders",
        [
            order(customer_id=customer_id, order_date=date)
            for customer_id, date in dates
        ],
    )
    assert find_inactive_customers(orders_df, "2022").collect() == [("b",)]


def test_erase_command_accepts_export_folder_and_id_table(spark, tmp_path, out):
    orders = [order(1, customer_id="a"), order(2, customer_id="b")]
    export_orders(create_df(spark, "shop_orders", orders), out, ["parquet"])
    customers(spark, "b").write.parquet(f"{tmp_path}/ids")
    assert main(["erase", out, f"{tmp_path}/ids"]) == 0
    assert_same_rows(read_remaining_orders(spark, out, PARQUET), orders[:1])
