"""Input table schemas and readers. Each table is a file or directory named ``<name>.parquet`` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from orderstow.schema import METRICS, ORDER_SCHEMA

_LANDED_FILE_SCHEMA = "file_id bigint, file_path string, landed_at timestamp_ntz"

TABLE_SCHEMAS = {
    "shop_orders": ORDER_SCHEMA,
    "order_feed": "message_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz, "
    + ORDER_SCHEMA.replace("customer_rating int", "customer_rating double"),
    "csv_files": f"{_LANDED_FILE_SCHEMA}, body string",
    "json_lines": f"line_id bigint, {_LANDED_FILE_SCHEMA}, body string",
    "avro_files": f"{_LANDED_FILE_SCHEMA}, body binary",
    "bench_runs": "run_id bigint, test_type string, machine string, finished_at timestamp_ntz, "
    "record_count bigint, column_count int, memory_mb double",
    "bench_results": "run_id bigint, format_name string, "
    + ", ".join(f"{name} double" for name in METRICS),
    "export_files": "export_id bigint, folder string, file_name string, size_bytes bigint, "
    "listed_at timestamp_ntz",
    "value_lists": "entry_id bigint, list_name string, parent_value string, list_value string",
    "scan_filters": "filter_id bigint, branch_no int, field_name string, comparison string, "
    "operands array<string>",
}

# Process a backlog in micro-batches of at most this many files to limit the work lost on an interruption.
FILES_PER_BATCH = 10_000

# By default, the file source ignores files over a week older than the newest one, which can skip files moved in later.
_UNLIMITED_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the table as a file stream, including files added later."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    reader = reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_UNLIMITED_FILE_AGE
    )
    # The file source accepts a single file only if the path is a glob pattern.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_landing_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the CSV, JSON Lines and Avro landing tables, in that order."""
    return [
        read_table(spark, data_dir, name)
        for name in ("csv_files", "json_lines", "avro_files")
    ]


def read_benchmark_history(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read past benchmark runs and their results."""
    return [
        read_table(spark, data_dir, name) for name in ("bench_runs", "bench_results")
    ]
