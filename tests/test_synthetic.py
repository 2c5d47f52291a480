import math
import re
from collections import Counter
from datetime import datetime
from itertools import combinations

import numpy as np
import pytest

from orderstow.functions.draws import SeededSampler
from orderstow.operators.rules import count_rule_failures
from orderstow.plans.lookalike import generate_from_profile, learn_profile
from orderstow.queries import synthetic
from orderstow.schema import (
    DATE_COLUMNS,
    OPTIONAL_COLUMNS,
    ORDER_TYPES,
    REQUIRED_COLUMNS,
)
from orderstow.sources.formats import write_and_read
from orderstow.sources.synthetic import generate_orders, generate_identity_columns
from orderstow.sources.tables import read_table
from orderstow.sources.vocabulary import STANDARD_VOCABULARY, Vocabulary
from tests.support import (
    assert_same_rows,
    collect_dicts,
    create_df,
    order,
    get_query_plan,
    read_rows,
    write_tables,
)

NUM_ROWS = 40_000


@pytest.fixture(scope="module")
def orders(spark):
    return collect_dicts(generate_orders(spark, NUM_ROWS))


def is_within_tolerance(count, expected):
    return abs(count - expected) <= 5 * math.sqrt(expected) + 5


def test_schema_ids_and_string_formats(spark, orders):
    assert generate_orders(spark, 1).dtypes == list(ORDER_TYPES.items())
    assert [row["order_id"] for row in orders] == [
        f"ORD-{index:010d}" for index in range(NUM_ROWS)
    ]
    patterns = {
        "customer_id": r"CUST-(?!0{8})(00\d{6}|01000000)",
        "product_id": r"PROD-(?!0{6})(0[0-4]\d{4}|050000)",
        "customer_name": r"[A-Z0-9]{8} [A-Z0-9]{10}",
        "customer_email": r"[a-z0-9]{10}@email\.example",
        "postal_code": r"[A-Z0-9]{6}",
        "customer_review": r"[A-Z0-9]{50}",
    }
    for name, pattern in patterns.items():
        assert all(
            re.fullmatch(pattern, row[name]) for row in orders if row[name] is not None
        ), name


def test_characters_are_uniformly_distributed_per_position(orders):
    for position in (0, 7, 9, 18):
        counts = Counter(row["customer_name"][position] for row in orders)
        assert len(counts) == 36 and all(
            is_within_tolerance(count, NUM_ROWS / 36) for count in counts.values()
        )


def test_numeric_columns_cover_expected_ranges(orders):
    ranges = {
        "unit_price": (5, 500),
        "discount_percent": (0, 30),
        "tax_percent": (0, 20),
        "shipping_cost": (0, 50),
    }
    for name, (lower, upper) in ranges.items():
        values = [row[name] for row in orders]
        assert all(
            lower <= value <= upper and value == round(value, 2) for value in values
        )
        assert all(
            is_within_tolerance(count, NUM_ROWS / 10)
            for count in np.histogram(values, 10, (lower, upper))[0]
        )
    assert {row["quantity"] for row in orders} == set(range(1, 11))
    assert {row["customer_rating"] for row in orders} == {None, 1, 2, 3, 4, 5}
    assert all(
        row["total_price"] == round(row["quantity"] * row["unit_price"], 2)
        for row in orders
    )


def test_dates_are_valid_iso_timestamps_within_five_year_range(orders):
    for name in DATE_COLUMNS:
        dates = [row[name] for row in orders if row[name]]
        assert all(
            datetime.fromisoformat(date_str).isoformat() == date_str
            for date_str in dates
        )
        assert (
            "2020-01-01T00:00:00" <= min(dates) < "2020-01-03"
            and "2024-12-30" < max(dates) <= "2025-01-01T00:00:00"
        )


def test_null_rates(orders):
    rates = dict(zip(OPTIONAL_COLUMNS, (0.2, 0.3, 0.3, 0.7)))
    assert all(
        is_within_tolerance(sum(row[name] is None for row in orders), NUM_ROWS * rate)
        for name, rate in rates.items()
    )
    assert all(row[name] is not None for row in orders for name in REQUIRED_COLUMNS)


def test_categorical_values_are_uniform_and_depend_only_on_parent(orders):
    for child, parent in [("product_name", "product_category"), ("city", "country")]:
        pairs = {
            (key, value)
            for key, values in STANDARD_VOCABULARY.children[child].items()
            for value in values
        }
        counts = Counter((row[parent], row[child]) for row in orders)
        assert set(counts) == pairs and all(
            is_within_tolerance(count, NUM_ROWS / len(pairs))
            for count in counts.values()
        )
    for col_a, col_b in combinations([*STANDARD_VOCABULARY.values, "quantity"], 2):
        counts = Counter((row[col_a], row[col_b]) for row in orders)
        num_cells = len({row[col_a] for row in orders}) * len(
            {row[col_b] for row in orders}
        )
        assert len(counts) == num_cells and all(
            is_within_tolerance(count, NUM_ROWS / num_cells)
            for count in counts.values()
        )


def test_rows_depend_on_seed_but_not_partitions_or_row_count(spark, orders):
    for num_partitions in (1, 3, 7):
        assert (
            collect_dicts(generate_orders(spark, 500, partitions=num_partitions))
            == orders[:500]
        )
    reseeded_orders = collect_dicts(generate_orders(spark, 500, seed=43))
    assert not {row["customer_name"] for row in reseeded_orders} & {
        row["customer_name"] for row in orders
    }


def test_generation_runs_in_single_codegen_stage(spark):
    plan = get_query_plan(generate_orders(spark, 10**12))
    assert "* Project" in plan and "Exchange" not in plan and "from_json" not in plan


def test_ids_remain_unique_beyond_ten_digits(spark):
    ids = (
        spark.range(10**10 - 1, 10**10 + 2)
        .select(generate_identity_columns(SeededSampler(1))["order_id"])
        .collect()
    )
    assert [row[0] for row in ids] == [
        "ORD-9999999999",
        "ORD-10000000000",
        "ORD-10000000001",
    ]


@pytest.mark.parametrize("row_count", [-1, 2.5, "10", True])
def test_row_count_must_be_non_negative_integer(spark, row_count):
    with pytest.raises(ValueError):
        generate_orders(spark, row_count)


def test_generation_with_edge_case_value_lists(spark, awkward_dir):
    value_lists = read_table(spark, awkward_dir, "value_lists")
    vocabulary = Vocabulary.from_table(value_lists)
    assert vocabulary == Vocabulary.from_table(
        value_lists.orderBy(-value_lists.entry_id)
    )
    generated = collect_dicts(generate_orders(spark, 20_000, vocabulary=vocabulary))
    countries = Counter(row["country"] for row in generated)
    assert set(countries) == set(
        STANDARD_VOCABULARY.values["country"]
    ) and is_within_tolerance(countries["France"], 20_000 / 8)
    assert not {"Orphan", "Nowhere"} & {row["city"] for row in generated}
    assert 'it\'s "odd", \\ ${x} é' in {row["payment_method"] for row in generated}
    with pytest.raises(ValueError, match="country"):
        generate_orders(
            spark,
            1,
            vocabulary=Vocabulary.from_table(value_lists.filter("list_name != 'city'")),
        )


def test_generated_orders_pass_all_validation_rules(spark, data_dir, out):
    row_count, vocabulary = synthetic.load_scale_and_vocabulary(spark, data_dir)
    checks = count_rule_failures(
        write_and_read(synthetic.synthetic_orders(spark, data_dir), out), vocabulary
    ).collect()
    assert [row[1:] for row in checks] == [(row_count, 0)] * 16


def test_configured_value_lists_pass_validation(spark, data_dir):
    checks = (
        synthetic.synthetic_orders_checks(spark, data_dir)
        .filter("subject = 'value_lists'")
        .collect()
    )
    assert len(checks) == 6 and all(row.checked > 0 == row.failed for row in checks)


def test_reports_all_violations_for_invalid_value_lists(spark, tmp_path):
    entries = [
        ("product_category", None, "Books"),
        ("product_name", "Books", "Novel"),
        ("country", None, "France"),
        ("country", None, "Childless"),
        ("city", "France", "Lyon"),
        ("city", "Nowhere", "Orphan"),
        ("city", None, "Foundling"),
        ("order_status", None, ""),
        ("colour", None, "Red"),
    ]
    value_lists = [
        dict(zip(("list_name", "parent_value", "list_value"), entry))
        for entry in entries
    ]
    data_dir = write_tables(
        tmp_path, {"value_lists": value_lists, "shop_orders": [order()]}
    )
    checks = synthetic.synthetic_orders_checks(spark, data_dir).collect()
    assert {row.rule_name: row.failed for row in checks if row.failed} == {
        "list is known": 1,
        "list has values": 1,
        "value is not blank": 1,
        "parent is listed": 2,
        "parent has children": 1,
        "needed category is listed": 1,
        **dict.fromkeys(
            ("product_category", "product_name", "payment_method", "order_status"), 1
        ),
    }


def assert_similar_distribution(generated, source):
    assert sorted(row["order_id"] for row in generated) == [
        f"ORD-{index:010d}" for index in range(len(source))
    ]
    assert all(row[name] is not None for row in generated for name in REQUIRED_COLUMNS)
    pairs = [("product_category", "product_name"), ("country", "city")]
    for columns in [
        *pairs,
        ("payment_method",),
        ("order_status",),
        ("customer_rating",),
    ]:
        actual, expected = (
            Counter(tuple(row[name] for name in columns) for row in rows)
            for rows in (generated, source)
        )
        assert set(actual) <= set(expected) and all(
            is_within_tolerance(actual[value], count)
            for value, count in expected.items()
        ), columns
    for name in OPTIONAL_COLUMNS:
        assert is_within_tolerance(
            *(sum(row[name] is None for row in rows) for rows in (generated, source))
        )
    for name in (
        "quantity",
        "unit_price",
        "discount_percent",
        "tax_percent",
        "shipping_cost",
        "order_date",
    ):
        actual, expected = (
            np.sort([row[name] for row in rows]) for rows in (generated, source)
        )
        points = np.concatenate([actual, expected])
        max_rank_diff = np.abs(
            np.searchsorted(actual, points, "right")
            - np.searchsorted(expected, points, "right")
        ).max()
        assert max_rank_diff / len(source) <= 0.02 + 3 / math.sqrt(len(source)), name
    for name in ("customer_name", "customer_email", "customer_review"):
        assert {row[name] for row in generated} & {row[name] for row in source} <= {
            None
        }
    priced_rows = [row for row in generated if not math.isnan(row["unit_price"])]
    assert all(
        row["total_price"] == round(row["quantity"] * row["unit_price"], 2)
        for row in priced_rows
    )


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_lookalike_orders_match_source_distribution(
    spark, request, many_partitions, tables
):
    data_dir = request.getfixturevalue(tables)
    assert_similar_distribution(
        collect_dicts(synthetic.lookalike_orders(spark, data_dir)),
        read_rows(data_dir, "shop_orders"),
    )


def test_generate_from_profile_with_high_cardinality_city_column(
    spark, out, many_partitions
):
    city_expr = "if(quantity < 4, 'Lyon', postal_code) AS city"
    source_df = generate_orders(spark, 20_000).selectExpr("* EXCEPT (city)", city_expr)
    learn_profile(source_df, out)
    assert_similar_distribution(
        collect_dicts(generate_from_profile(spark, out, 20_000)),
        collect_dicts(source_df),
    )


def test_saved_profile_excludes_pii_and_generates_deterministic_orders(
    spark, small_dir, tmp_path, request
):
    source_df = read_table(spark, small_dir, "shop_orders")
    learn_profile(source_df, f"{tmp_path}/first")
    expected = collect_dicts(generate_from_profile(spark, f"{tmp_path}/first", 3_000))
    request.getfixturevalue("many_partitions")
    learn_profile(source_df.repartition(5), f"{tmp_path}/second")
    assert_same_rows(
        generate_from_profile(spark, f"{tmp_path}/second", 3_000), expected
    )
    pii_columns = {
        "customer_name",
        "customer_email",
        "customer_review",
        "customer_id",
        "postal_code",
        "order_id",
    }
    assert not pii_columns & set(spark.read.parquet(f"{tmp_path}/first").columns)


def test_generate_from_single_order_profile(spark, out):
    learn_profile(create_df(spark, "shop_orders", [order(unit_price=1.005)]), out)
    generated = (
        generate_from_profile(spark, out, 50)
        .select("unit_price", "order_date", "city", "delivery_date")
        .collect()
    )
    assert (
        list(map(tuple, generated))
        == [(1.005, order()["order_date"], "Lyon", None)] * 50
    )
