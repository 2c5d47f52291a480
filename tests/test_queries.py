"""Test every built-in query on regular, edge-case and empty tables, against its reference SQL where available."""

import re

import pytest

from orderstow.queries.catalogue import get_all_queries, get_reference_sql
from orderstow.session import changed_settings
from tests.support import assert_same_rows, get_query_plan, run_sql

QUERIES = get_all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
WIDEST_QUERIES = [
    "synthetic_orders_checks",
    "lookalike_orders",
    "filter_eq_csv",
    "filter_eq_json",
    "reconcile_landed_orders",
]
NON_SCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def check_against_sql(spark, data_dir, name):
    query = QUERIES[name]
    expected = run_sql(data_dir, get_reference_sql(query))
    result = query(spark, data_dir)
    assert_same_rows(result, expected, tolerance=1e-9)
    plan = get_query_plan(result)
    assert not [operator for operator in NON_SCALABLE_OPERATORS if operator in plan]
    return expected


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_reference_sql(spark, data_dir, name):
    assert check_against_sql(spark, data_dir, name)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_reference_sql_on_edge_case_tables(
    spark, awkward_dir, many_partitions, name
):
    assert check_against_sql(spark, awkward_dir, name)


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, empty_dir, name):
    if name in WITH_SQL:
        check_against_sql(spark, empty_dir, name)
    else:
        rows = QUERIES[name](spark, empty_dir).collect()
        assert all(row.asDict().get("status") != "error" for row in rows)


@pytest.mark.parametrize("name", WIDEST_QUERIES)
def test_codegen_method_size_is_within_jit_limit(spark, small_dir, name):
    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        sizes = re.findall(
            r"maxMethodCodeSize:(\d+)",
            get_query_plan(QUERIES[name](spark, small_dir), "codegen"),
        )
    assert max(map(int, sizes)) <= 8000


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
