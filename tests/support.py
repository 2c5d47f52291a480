"""Test data builders and result comparison helpers. All people and orders are synthetic."""

import math
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderstow.schema import METRICS
from orderstow.session import create_local_dataframe
from orderstow.sources.tables import TABLE_SCHEMAS

NAN, INF = float("nan"), float("inf")
START = datetime(2024, 11, 1)

_SCHEMAS = {
    **TABLE_SCHEMAS,
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}


def order(number=0, **changes):
    """Build an order that passes every validation rule under the default allowed values."""
    return {
        "order_id": f"ORD-{number:010d}",
        "customer_id": "CUST-00000007",
        "customer_name": "Test Person",
        "customer_email": "test.person@mail.example",
        "order_date": "2024-02-29T12:00:00",
        "product_id": "PROD-000042",
        "product_name": "Tablet",
        "product_category": "Electronics",
        "quantity": 2,
        "unit_price": 10.25,
        "total_price": 20.5,
        "discount_percent": 0.0,
        "tax_percent": 19.0,
        "shipping_cost": 4.99,
        "country": "France",
        "city": "Lyon",
        "postal_code": "004512",
        "payment_method": "Debit Card",
        "order_status": "Shipped",
        "shipping_date": "2024-03-10T02:30:00",
        "delivery_date": None,
        "customer_rating": 4,
        "customer_review": None,
    } | changes


def make_message(message_id, number=0, changed=0, received=None, **changes):
    """Build a feed message for order ``number``. ``changed`` and ``received`` are hours after ``START``."""
    timestamps = {
        "changed_at": START + timedelta(hours=changed),
        "received_at": START
        + timedelta(hours=changed if received is None else received),
    }
    return {"message_id": message_id, **timestamps, **order(number, **changes)}


def make_landed_file(file_id, body, hour=0, **changes):
    landed_at = START + timedelta(hours=hour)
    return {
        "file_id": file_id,
        "file_path": f"in/{file_id}",
        "landed_at": landed_at,
        "body": body,
    } | changes


def run(run_id, **changes):
    return {
        "run_id": run_id,
        "test_type": "quick",
        "machine": "rig",
        "finished_at": datetime(2024, 1, 1) + timedelta(hours=run_id),
        "record_count": 1_000_000,
        "column_count": 23,
        "memory_mb": 231.5,
    } | changes


def result(run_id, format_name, *values):
    """Build a result row. If only one value is given, use it for all five metrics."""
    metrics = dict(zip(METRICS, values * 5 if len(values) == 1 else values))
    return {"run_id": run_id, "format_name": format_name, **metrics}


def create_df(spark, table, rows):
    return create_local_dataframe(spark, rows, _SCHEMAS[table])


def write_rows(path, table, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(_SCHEMAS[table]))
        ),
        path,
    )


def write_tables(output_dir, tables):
    for name, rows in tables.items():
        write_rows(f"{output_dir}/{name}.parquet", name, rows)
    return str(output_dir)


def write_and_list_files(spark, output_dir, bodies):
    """Write each body to a file and return a DataFrame listing the files, with IDs starting at 0."""
    rows = [
        {
            "file_id": file_id,
            "file_path": f"{output_dir}/{file_id}",
            "length": len(body),
        }
        for file_id, body in enumerate(bodies)
    ]
    for row, body in zip(rows, bodies):
        Path(row["file_path"]).write_bytes(body)
    return create_local_dataframe(
        spark, rows, "file_id bigint, file_path string, length bigint"
    )


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_dicts(df):
    return [row.asDict() for row in df.collect()]


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
            )
        relation = connection.sql(sql)
        return [dict(zip(relation.columns, row)) for row in relation.fetchall()]


def assert_same_rows(actual, expected, tolerance=0.0):
    """Assert that rows match, ignoring order. Numbers must be equal unless ``tolerance`` is set, e.g. for float sums."""
    actual = actual if isinstance(actual, list) else collect_dicts(actual)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name], tolerance)
        }
        assert not mismatches, f"{mismatches} in {expected_row}"


def _sort_key(row):
    values = [row[name] for name in sorted(row)]
    numbers = [
        f"{value + 0:.9g}" if isinstance(value, (int, float)) else ""
        for value in values
    ]
    return [
        repr(value)
        for value in values
        if value is not None and not isinstance(value, float)
    ], numbers


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def get_query_plan(df, mode="formatted"):
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(mode)
    )


def get_data_file_mtimes(directory):
    """Map each data file under ``directory`` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in sorted(Path(directory).rglob("part-*"))
    }
