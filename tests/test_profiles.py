import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from orderstow.operators.rules import count_rule_failures
from orderstow.queries import profiles, sales
from orderstow.schema import ORDER_COLUMNS
from orderstow.sources.formats import PARQUET
from orderstow.sources.synthetic import generate_orders
from orderstow.sources.vocabulary import STANDARD_VOCABULARY
from tests.support import NAN, create_df, make_message, get_query_plan, read_rows


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write orders whose cardinality exceeds sketch capacity, with customers just above 1% and below 0.5% of rows."""
    output_dir = tmp_path_factory.mktemp("crowded")
    bucket = "pmod(hash(order_id), 1000)"
    customer_id_expr = f"""CASE WHEN {bucket} < 333 THEN '' WHEN {bucket} < 344 THEN 'above' WHEN {bucket} < 348 THEN 'below'
        ELSE customer_id END"""
    orders_df = generate_orders(spark, 150_000).selectExpr(
        "* EXCEPT (customer_id)", f"{customer_id_expr} AS customer_id"
    )
    PARQUET.write(orders_df, f"{output_dir}/shop_orders.parquet")
    return str(output_dir)


@pytest.fixture(scope="module", params=["data_dir", "awkward_dir", "crowded_dir"])
def stored(request):
    input_dir = request.getfixturevalue(request.param)
    return input_dir, read_rows(input_dir, "shop_orders")


def test_distinct_counts_are_within_five_percent(spark, stored):
    input_dir, orders = stored
    estimates = profiles.approx_column_cardinality(spark, input_dir).collect()
    assert tuple(row.column_name for row in estimates) == ORDER_COLUMNS
    for name, non_null_count, estimate in estimates:
        values = [row[name] for row in orders if row[name] is not None]
        distinct_count = len({value if value == value else "NaN" for value in values})
        assert non_null_count == len(values) and abs(estimate - distinct_count) <= max(
            2, 0.05 * distinct_count
        ), name


def test_quantiles_are_observed_prices_within_half_percent_rank_error(spark, stored):
    input_dir, orders = stored
    prices = defaultdict(list)
    priced_orders = (row for row in orders if not math.isnan(row["total_price"]))
    for row in sorted(priced_orders, key=lambda row: row["total_price"]):
        prices[row["product_category"]].append(row["total_price"])
    quantiles = profiles.approx_price_quantiles(spark, input_dir).collect()
    expected_keys = [(name, pct) for name in prices for pct in (1, 25, 50, 75, 90, 99)]
    assert sorted(row[:2] for row in quantiles) == sorted(expected_keys)
    for category, pct, count, price in quantiles:
        lower_rank = bisect_left(prices[category], price)
        upper_rank = bisect_right(prices[category], price)
        assert count == len(prices[category]) and lower_rank < upper_rank
        assert (
            lower_rank <= (pct / 100 + 0.005) * count
            and upper_rank >= (pct / 100 - 0.005) * count
        )


def test_hot_keys_include_all_above_one_percent_and_none_below_half_percent(
    spark, stored
):
    input_dir, orders = stored
    counts = Counter(
        (name, row[name]) for row in orders for name in profiles.KEY_COLUMNS
    )
    hot_keys = {
        (name, value): count
        for name, value, count in profiles.approx_hot_keys(spark, input_dir).collect()
    }
    assert {key for key, count in counts.items() if count >= 0.01 * len(orders)} <= set(
        hot_keys
    )
    tolerance = 0.005 * len(orders)
    assert all(
        counts[key] >= tolerance and abs(counts[key] - count) <= tolerance
        for key, count in hot_keys.items()
    )


@pytest.mark.parametrize(
    "changes, broken",
    [
        ({}, set()),
        (
            {
                "order_date": "2025-01-01T00:00:00",
                "quantity": 10,
                "unit_price": 500.0,
                "total_price": 5000.004,
            },
            set(),
        ),
        (
            {
                "order_id": None,
                "country": None,
                "unit_price": NAN,
                "customer_rating": NAN,
            },
            {"required"},
        ),
        ({"order_id": None, "product_id": "PROD-000001\n"}, {"required", "ids"}),
        ({"customer_id": "CUST-0000000٧"}, {"ids"}),
        ({"shipping_date": "2023-02-29T00:00:00"}, {"dates"}),
        ({"delivery_date": "2024-01-01T23:59:60"}, {"dates"}),
        ({"order_date": "2025-01-01T00:00:01"}, {"dates"}),
        (
            {"quantity": 11, "customer_rating": 4.5},
            {"quantity", "total_price", "customer_rating"},
        ),
        ({"product_category": "Electronics "}, {"product_category", "product_name"}),
        ({"country": "Japan"}, {"city"}),
        ({"country": "Franc", "city": "eLyon"}, {"country", "city"}),
    ],
)
def test_count_rule_failures_reports_violated_rules(spark, changes, broken):
    feed_df = create_df(spark, "order_feed", [make_message(1, **changes)] * 2)
    failures = count_rule_failures(
        feed_df, STANDARD_VOCABULARY, copies_share="message_id"
    ).collect()
    assert {
        row.rule_name: row.failed for row in failures if row.failed
    } == dict.fromkeys(broken, 1)


@pytest.mark.parametrize(
    "query",
    [profiles.table_profile, profiles.column_storage_profile, profiles.approx_hot_keys],
)
def test_all_columns_are_profiled_in_one_scan(spark, small_dir, query):
    assert get_query_plan(query(spark, small_dir)).count("ReadSchema") == 1


def test_top_products_applies_partial_group_limit_before_shuffle(spark, small_dir):
    assert ", 10, Partial" in get_query_plan(
        sales.top_products_per_category(spark, small_dir)
    )
