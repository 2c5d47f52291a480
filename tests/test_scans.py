import operator
import random
from datetime import datetime

import pytest

from orderstow.functions.columns import array_literal
from orderstow.operators.scans import filter_rows, preview, project
from orderstow.queries import scans
from orderstow.sources.tables import read_table
from tests.awkward import EDGE_CASE_TEXTS
from tests.support import (
    INF,
    NAN,
    create_df,
    make_message,
    order,
    get_query_plan,
    read_rows,
    write_tables,
)

COMPARISON_OPERATORS = {"=": operator.eq, "!=": operator.ne}
COMPARISON_OPERATORS |= {
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}


def matches_predicate(row, column, comparison, operand):
    value = row[column]
    if value is None or value != value:
        return comparison == "not in"
    if comparison in ("in", "not in"):
        return (value in operand) == (comparison == "in")
    return COMPARISON_OPERATORS[comparison](value, operand)


def ids(df):
    return sorted(row.order_id for row in df.select("order_id").collect())


def test_random_filters_match_python_reference(spark, awkward_dir):
    rng = random.Random(1)
    rows = read_rows(awkward_dir, "shop_orders")
    operands = {
        "total_price": [10.25, 0, 20],
        "customer_rating": [1, 4, 4.5],
        "customer_review": EDGE_CASE_TEXTS,
    }

    def generate_predicate():
        column = rng.choice(list(operands))
        comparison = rng.choice([*COMPARISON_OPERATORS, "in", "not in"])
        in_values = rng.sample(operands[column], rng.randrange(3))
        return (
            column,
            comparison,
            (
                rng.choice(operands[column])
                if comparison in COMPARISON_OPERATORS
                else in_values
            ),
        )

    for _ in range(40):
        clauses = [
            [generate_predicate() for _ in range(rng.randint(1, 2))]
            for _ in range(rng.randint(1, 3))
        ]
        expected = [
            row["order_id"]
            for row in rows
            if any(
                all(matches_predicate(row, *p) for p in clause) for clause in clauses
            )
        ]
        assert (
            ids(filter_rows(read_table(spark, awkward_dir, "shop_orders"), clauses))
            == expected
        ), clauses


def test_not_in_keeps_nan_omitted_from_file_statistics(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        {"shop_orders": [order(1, total_price=4.0), order(2, total_price=NAN)]},
    )
    filtered_df = filter_rows(
        read_table(spark, data_dir, "shop_orders"), [("total_price", "not in", [4])]
    )
    assert ids(filtered_df) == ["ORD-0000000002"]


def test_filter_rows_handles_empty_filters_and_timestamp_predicates(spark):
    feed_df = create_df(
        spark,
        "order_feed",
        [make_message(1, 1, changed=0), make_message(2, 2, changed=48)],
    )
    assert filter_rows(feed_df, None).count() == filter_rows(feed_df, []).count() == 2
    assert ids(filter_rows(feed_df, [("changed_at", ">", datetime(2024, 11, 2))])) == [
        "ORD-0000000002"
    ]


def test_dnf_filter_is_pushed_down_to_parquet_scan(spark, small_dir):
    pushed = next(
        line
        for line in get_query_plan(scans.filter_dnf(spark, small_dir)).splitlines()
        if "PushedFilters" in line
    )
    assert all(
        part in pushed
        for part in (
            "Or(",
            "EqualTo(product_category,Electronics)",
            "GreaterThan(unit_price",
        )
    )


def test_projection_prunes_columns_and_rejects_unknown_names(spark, small_dir):
    plan = get_query_plan(scans.project_columns(spark, small_dir, ["city", "quantity"]))
    assert "ReadSchema: struct<quantity:int,city:string>" in plan
    with pytest.raises(ValueError, match="CITY"):
        project(create_df(spark, "shop_orders", []), ["city", "CITY"])


def test_preview_avoids_global_sort(spark, small_dir):
    plan = get_query_plan(preview(read_table(spark, small_dir, "shop_orders")))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_array_literal_preserves_values(spark):
    arrays = {
        "string": [*EDGE_CASE_TEXTS, "'; DROP", None],
        "bigint": [-(2**63)],
        "double": [1e-320, -INF],
        "boolean": [True],
    }
    row = (
        spark.range(1)
        .select(
            *(array_literal(values, data_type) for data_type, values in arrays.items())
        )
        .first()
    )
    assert list(row) == list(arrays.values())
