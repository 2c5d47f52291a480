"""Tests for exporting and comparing orders with extra columns beyond the order schema."""

import logging

import pytest
from orderstow.plans.export import export_orders, read_export
from orderstow.sources.formats import CSV
from tests.support import create_df, order


def create_single_order_df(spark, *columns):
    return create_df(spark, "shop_orders", [order(1)]).selectExpr(*columns)


def test_timestamps_dates_and_decimals_round_trip_exactly(spark, out):
    extra_columns = {
        "skipped_hour": "TIMESTAMP_NTZ '2024-03-10 02:30:00.000001'",
        "last_moment": "TIMESTAMP_NTZ '9999-12-31 23:59:59.999999'",
        "repeated_hour": "TIMESTAMP '2024-11-03 09:30:00.123456Z'",
        "day": "DATE '2024-02-29'",
        "fee": "12345678901234567890.0123456789BD",
    }
    orders_df = create_single_order_df(
        spark, "*", *(f"{value} AS {name}" for name, value in extra_columns.items())
    )
    assert [row.dropped_columns for row in export_orders(orders_df, out).collect()] == [
        "",
        ",".join(extra_columns),
        "",
        "",
    ]
    string_casts = [f"CAST({name} AS STRING)" for name in extra_columns]
    expected_values = orders_df.selectExpr(*string_casts).first()
    assert read_export(orders_df, out).selectExpr(
        "format_name", *string_casts
    ).collect() == [
        ("Parquet", *expected_values),
        ("Avro", *[None] * len(extra_columns)),
        ("CSV", *expected_values),
        ("JSON", *expected_values),
    ]
