"""Direct queries and ingestion jobs for CSV, JSON Lines and Avro landing files."""

from pyspark.sql import DataFrame, SparkSession

from orderstow.functions.values import JSON_NUMBER
from orderstow.operators import deliveries, inference
from orderstow.operators.rollups import category_totals
from orderstow.operators.scans import filter_equal
from orderstow.plans.compaction import compact_avro
from orderstow.plans.ingest import consolidate, load_records
from orderstow.queries.sql_parts import CATEGORY_TOTALS_SQL
from orderstow.schema import ORDER_COLUMNS, ORDER_TYPES, REQUIRED_COLUMNS, TEXT_COLUMNS
from orderstow.sources.files import new_work_dir
from orderstow.sources.landed import filter_valid
from orderstow.sources.landed_avro import decode_avro
from orderstow.sources.landed_csv import decode_csv
from orderstow.sources.landed_json import decode_json
from orderstow.sources.tables import read_landing_tables, read_table

# CSV and JSON records are both parsed into a list f of 23 string fields before casting.
_TYPED_FIELDS_SQL = ", ".join(
    (
        f"f[{index}] AS {name}"
        if dtype == "string"
        else f"TRY_CAST(TRY_CAST(f[{index}] AS DOUBLE) AS {dtype}) AS {name}"
    )
    for index, (name, dtype) in enumerate(ORDER_TYPES.items(), 1)
)
_FIELDS_ARE_SOUND_SQL = f"""
    list_count(f[1:{len(REQUIRED_COLUMNS)}]) = {len(REQUIRED_COLUMNS)}
    AND len([x FOR x IN f[9:14] || [f[22]] IF NOT regexp_full_match(x, '{JSON_NUMBER}')]) = 0
    AND len([x FOR x IN [f[9], f[22]]
        IF TRY_CAST(x AS DOUBLE) IS DISTINCT FROM TRY_CAST(TRY_CAST(x AS DOUBLE) AS INT)]) = 0
"""

_CSV_FIELD = r'(?:"(?:[^"]|"")*"|[^",\n]*?)'
_CSV_LINE = rf"({_CSV_FIELD}(?:,{_CSV_FIELD})*)\r?\n"
_CSV_FIELDS_SQL = f"""
WITH intact AS (
    SELECT file_id, regexp_extract(ltrim(body, chr(65279)) || chr(10), '^(?:{_CSV_LINE})*') AS text FROM csv_files
), records AS (
    SELECT file_id, unnest([r FOR r IN regexp_extract_all(text, '{_CSV_LINE}', 1) IF r != ''][2:]) AS record FROM intact
)
SELECT file_id, [nullif(if(x[1] = '"', replace(x[2:-2], '""', '"'), x), '')
    FOR x IN regexp_extract_all(record || ',', '({_CSV_FIELD}),', 1)] AS f
FROM records WHERE len(f) = 23
"""

# DuckDB's JSON parser accepts NaN and trailing commas, so exclude lines with either outside string literals.
_JSON_ENTRIES_SQL = r"""
SELECT line_id, file_id, entry.key, entry.type, entry.value
FROM (
    SELECT *, if(json_valid(body), body, 'null') AS document FROM json_lines
    WHERE NOT regexp_matches(regexp_replace(body, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[}\]]')
), json_each(document) AS entry
WHERE json_type(document) = 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY line_id, entry.key ORDER BY entry.id DESC) = 1
"""


def ingest_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV landing files as typed orders and quarantine records that fail schema validation."""
    records = decode_csv(read_table(spark, data_dir, "csv_files"))
    return load_records(records, new_work_dir(spark, "ingest-csv")).orders.select(
        "file_id", *ORDER_COLUMNS
    )


INGEST_CSV_FILES_SQL = f"SELECT file_id, {_TYPED_FIELDS_SQL} FROM ({_CSV_FIELDS_SQL}) WHERE {_FIELDS_ARE_SOUND_SQL}"


def ingest_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load JSON Lines landing files as typed orders and quarantine lines that fail schema validation."""
    records = decode_json(read_table(spark, data_dir, "json_lines"))
    return load_records(records, new_work_dir(spark, "ingest-json")).orders.select(
        "line_id", "file_id", *ORDER_COLUMNS
    )


INGEST_JSON_LINES_SQL = f"""
WITH lines AS (
    SELECT line_id, file_id, [{", ".join(f"max(value ->> '$') FILTER (WHERE key = '{n}')" for n in ORDER_COLUMNS)}] AS f
    FROM ({_JSON_ENTRIES_SQL}) WHERE key IN {ORDER_COLUMNS} AND type != 'NULL' GROUP BY line_id, file_id
    HAVING bool_and((type = 'VARCHAR') = (key IN {TEXT_COLUMNS}))
)
SELECT line_id, file_id, {_TYPED_FIELDS_SQL} FROM lines WHERE {_FIELDS_ARE_SOUND_SQL}
"""


def ingest_avro_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Avro landing files of any schema version as typed orders and quarantine invalid files."""
    records = decode_avro(read_table(spark, data_dir, "avro_files"))
    return load_records(records, new_work_dir(spark, "ingest-avro")).orders.select(
        "file_id", *ORDER_COLUMNS
    )


def filter_eq_csv(
    spark: SparkSession, data_dir: str, category: str = "Electronics"
) -> DataFrame:
    """Read valid orders for one product category directly from CSV landing files."""
    orders = filter_valid(
        decode_csv(read_table(spark, data_dir, "csv_files"), mentioning=category)
    )
    return filter_equal(orders, "product_category", category).select(
        "file_id", *ORDER_COLUMNS
    )


FILTER_EQ_CSV_SQL = (
    f"SELECT * FROM ({INGEST_CSV_FILES_SQL}) WHERE product_category = 'Electronics'"
)


def filter_eq_json(
    spark: SparkSession, data_dir: str, category: str = "Electronics"
) -> DataFrame:
    """Read valid orders for one product category directly from JSON Lines landing files."""
    orders = filter_valid(
        decode_json(read_table(spark, data_dir, "json_lines"), mentioning=category)
    )
    return filter_equal(orders, "product_category", category).select(
        "line_id", *ORDER_COLUMNS
    )


FILTER_EQ_JSON_SQL = f"SELECT * EXCLUDE (file_id) FROM ({INGEST_JSON_LINES_SQL}) WHERE product_category = 'Electronics'"


def filter_eq_avro(
    spark: SparkSession, data_dir: str, category: str = "Electronics"
) -> DataFrame:
    """Read orders for one product category directly from valid Avro landing files."""
    orders = filter_valid(
        decode_avro(read_table(spark, data_dir, "avro_files").select("file_id", "body"))
    )
    return filter_equal(orders, "product_category", category).select(
        "file_id", *ORDER_COLUMNS
    )


def category_rollup_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, units and record count by product category from valid CSV landing records."""
    return category_totals(
        filter_valid(decode_csv(read_table(spark, data_dir, "csv_files"))),
        ids_are_filled=True,
    )


CATEGORY_ROLLUP_CSV_SQL = f"SELECT {CATEGORY_TOTALS_SQL} FROM ({INGEST_CSV_FILES_SQL}) GROUP BY product_category"


def category_rollup_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, units and record count by product category from valid JSON Lines landing records."""
    return category_totals(
        filter_valid(decode_json(read_table(spark, data_dir, "json_lines"))),
        ids_are_filled=True,
    )


CATEGORY_ROLLUP_JSON_SQL = f"SELECT {CATEGORY_TOTALS_SQL} FROM ({INGEST_JSON_LINES_SQL}) GROUP BY product_category"


def category_rollup_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, units and record count by product category from valid Avro landing files."""
    avro_files = read_table(spark, data_dir, "avro_files").select("file_id", "body")
    records = decode_avro(avro_files, ["product_category", "total_price", "quantity"])
    return category_totals(filter_valid(records), ids_are_filled=True)


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer CSV column types and return them alongside the declared types."""
    return inference.infer_csv_column_types(read_table(spark, data_dir, "csv_files"))


INFER_CSV_TYPES_SQL = rf"""
WITH cells AS (
    SELECT file_id, unnest(f) AS field, unnest({list(ORDER_TYPES)}) AS column_name,
        unnest({list(ORDER_TYPES.values())}) AS declared_type
    FROM ({_CSV_FIELDS_SQL})
), per_file AS (
    SELECT column_name, declared_type, count(field) AS filled, CASE WHEN count(field) = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(field, '-?[0-9]+')) THEN 'integer'
        WHEN bool_and(regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) THEN 'double'
        ELSE 'string' END AS inferred_type
    FROM cells GROUP BY file_id, column_name, declared_type
)
SELECT column_name, inferred_type, declared_type, count(*) AS file_count, CAST(sum(filled) AS BIGINT) AS value_count
FROM per_file GROUP BY column_name, inferred_type, declared_type
"""


def infer_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer field names and types from JSON Lines, including fields not in the order schema."""
    return inference.infer_json_field_types(read_table(spark, data_dir, "json_lines"))


INFER_JSON_FIELDS_SQL = f"""
SELECT key AS field_name,
    CASE WHEN type = 'VARCHAR' THEN 'string' WHEN regexp_full_match(value, '-?[0-9]+') THEN 'integer'
        ELSE lower(type) END AS json_type,
    count(*) AS line_count, count(DISTINCT file_id) AS file_count, key IN {ORDER_COLUMNS} AS in_schema
FROM ({_JSON_ENTRIES_SQL}) GROUP BY key, json_type
"""


def avro_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the schema versions and codecs of Avro landing files and their drift from the order schema."""
    return inference.summarize_avro_schemas(read_table(spark, data_dir, "avro_files"))


def landed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid records per landing file to identify files that need to be resent."""
    return deliveries.audit_files(
        deliveries.union_landing_records(
            *read_landing_tables(spark, data_dir), ["order_id"]
        )
    )


def landed_fault_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejected records and files by format and reason so upstream producers can fix the cause."""
    return deliveries.summarize_rejections(
        deliveries.union_landing_records(*read_landing_tables(spark, data_dir), [])
    )


def consolidate_landed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate CSV, JSON Lines and Avro landing files into a Parquet table, deduplicated to one row per order."""
    load_result = consolidate(
        *read_landing_tables(spark, data_dir), new_work_dir(spark, "consolidate")
    )
    return load_result.orders.select(
        *ORDER_COLUMNS, "source_format", "file_id", "copies"
    )


def reconcile_landed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile landing records against the stored orders, column by column."""
    records = deliveries.union_landing_records(*read_landing_tables(spark, data_dir))
    return deliveries.reconcile(records, read_table(spark, data_dir, "shop_orders"))


def compact_avro_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact small Avro landing files into a few large files per day, using the current order schema."""
    return compact_avro(
        read_table(spark, data_dir, "avro_files"), new_work_dir(spark, "compact-avro")
    )
