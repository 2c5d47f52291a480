"""Test order rollups against manually calculated totals."""

from orderstow.operators.rollups import (
    best_selling_products,
    category_totals,
    customer_totals,
)
from orderstow.queries.sales import category_rollup
from tests.support import NAN, create_df, order, get_query_plan


def test_category_totals_handle_missing_categories_amounts_and_ids(spark):
    orders = [
        order(1, product_category="Books", total_price=1.5, quantity=1),
        order(2, product_category="Books", total_price=NAN, quantity=2, order_id=None),
        order(3, product_category="Toys", total_price=None, quantity=None),
        order(4, product_category="", total_price=-4.0, quantity=3),
        order(5, product_category=None),
    ]
    totals_df = category_totals(create_df(spark, "shop_orders", orders))
    assert sorted(totals_df.collect()) == [
        ("", -4.0, 3, 1),
        ("Books", 1.5, 3, 1),
        ("Toys", 0.0, 0, 1),
    ]


def test_category_rollup_prunes_order_id_and_uses_partial_aggregation(spark, small_dir):
    plan = get_query_plan(category_rollup(spark, small_dir))
    assert (
        "ReadSchema: struct<product_category:string,quantity:int,total_price:double>"
        in plan
    )
    assert "partial_sum" in plan


def test_customer_top_category_breaks_ties_alphabetically(spark):
    categories = ["Toys", "Toys", "Books", "Books", "Beauty"]
    orders = [
        order(
            index,
            product_category=category,
            order_date=f"202{index}",
            customer_rating=index or None,
        )
        for index, category in enumerate(categories)
    ]
    totals_df = customer_totals(create_df(spark, "shop_orders", orders))
    assert totals_df.collect() == [
        ("CUST-00000007", 5, 10, 102.5, "2020", "2024", 2.5, "Books")
    ]


def test_best_seller_quantity_share_is_relative_to_category_total(spark):
    sales = [("c", 3), ("b", 1), ("b", 2), ("a", 2)]
    orders = [
        order(index, product_id=product, quantity=quantity)
        for index, (product, quantity) in enumerate(sales)
    ]
    top_products_df = best_selling_products(
        create_df(spark, "shop_orders", orders), places=2
    )
    assert sorted(
        top_products_df.select("place", "product_id", "quantity_share").collect()
    ) == [
        (1, "b", 0.375),
        (2, "c", 0.375),
    ]
