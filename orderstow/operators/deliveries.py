"""Audit, deduplicate and reconcile landing records across the CSV, JSON and Avro formats."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstow.functions.columns import (
    evaluate_once,
    array_literal,
    first_matching_label,
)
from orderstow.operators.versions import latest_per_key
from orderstow.schema import OPTIONAL_COLUMNS, ORDER_COLUMNS, TEXT_COLUMNS
from orderstow.sources.formats import AVRO, CSV, JSON
from orderstow.sources.landed import (
    BAD,
    BLANK,
    REJECTED,
    SOUND,
    filter_invalid,
    has_outcome,
    filter_valid,
)
from orderstow.sources.landed_avro import decode_avro
from orderstow.sources.landed_csv import decode_csv
from orderstow.sources.landed_json import decode_json

# Tie-breaker for duplicates with the same landing time, from lowest to highest precedence.
_FORMAT_PRECEDENCE_ASC = (JSON.name, CSV.name, AVRO.name)

_COMPARED_COLUMNS = tuple(name for name in ORDER_COLUMNS if name != "order_id")


def union_landing_records(
    csv_files: DataFrame,
    json_lines: DataFrame,
    avro_files: DataFrame,
    columns: Sequence[str] = ORDER_COLUMNS,
) -> DataFrame:
    """Decode and union the three landing tables, keeping the given order ``columns`` and adding ``source_format``."""
    columns_to_drop = [name for name in ORDER_COLUMNS if name not in columns]
    decoded_by_format = {
        CSV.name: decode_csv(csv_files).drop(*columns_to_drop),
        JSON.name: decode_json(json_lines).drop("line_id", *columns_to_drop),
        AVRO.name: decode_avro(avro_files, columns),
    }
    tagged_dfs = (
        df.withColumn("source_format", F.lit(name))
        for name, df in decoded_by_format.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def summarize_rejections(records: DataFrame) -> DataFrame:
    """Count record and file rejections per format and reason, with the affected file count and landing time range."""
    return (
        filter_invalid(records)
        .groupBy("source_format", "reason")
        .agg(
            F.count("*").alias("fault_count"),
            F.count_distinct("file_id").alias("file_count"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
            F.max_by("file_path", F.struct("landed_at", "file_path")).alias(
                "latest_file_path"
            ),
        )
    )


def audit_files(records: DataFrame) -> DataFrame:
    """Count valid, invalid and duplicate records per file, with a ``verdict`` on whether it needs redelivery."""
    counts = records.groupBy("source_format", "file_id").agg(
        F.count_if(has_outcome(SOUND)).alias("sound_records"),
        F.count_if(has_outcome(BAD)).alias("bad_records"),
        F.bool_or(has_outcome(REJECTED)).alias("is_unreadable"),
        F.count_distinct(F.when(has_outcome(SOUND), F.col("order_id"))).alias("orders"),
    )
    has_valid = F.col("sound_records") > 0
    has_invalid = F.col("bad_records") > 0
    is_unreadable = F.col("is_unreadable")
    verdicts = {
        "damaged": has_valid & has_invalid,
        "ok": has_valid,
        "rejected": has_invalid | is_unreadable,
    }
    return counts.select(
        "source_format",
        "file_id",
        "sound_records",
        F.when(~is_unreadable, F.col("bad_records")).alias("bad_records"),
        (F.col("sound_records") - F.col("orders")).alias("repeated_orders"),
        first_matching_label(verdicts, otherwise="empty").alias("verdict"),
    )


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Keep the latest valid record per order, with its number of ``copies``, and pass invalid records through.

    Records are ranked by latest landing time, then format (Avro, CSV, JSON), then highest file ID and record number.
    Each invalid record gets a unique key, so it is retained without decoding the files a second time.
    """
    record_key = F.concat_ws("/", "source_format", "file_id", "record_no")
    dedup_key = F.when(has_outcome(SOUND), F.col("order_id")).otherwise(record_key)
    format_rank = F.array_position(
        array_literal(_FORMAT_PRECEDENCE_ASC, "string"), F.col("source_format")
    )
    precedence = ["landed_at", format_rank, "file_id", "record_no"]
    keyed = records.filter(~has_outcome(BLANK)).withColumn("own_group", dedup_key)
    return latest_per_key(
        keyed, ["own_group", "outcome"], precedence, F.count("*").alias("copies")
    ).drop("own_group")


def reconcile(records: DataFrame, stored_orders: DataFrame) -> DataFrame:
    """Check per format and order that all valid records match the stored order, and list mismatched columns.

    Duplicates match on a column only if its minimum equals its maximum. This lets them be aggregated before the
    join, so even a heavily duplicated order joins to its stored row only once per format.
    """
    aggregated = (
        filter_valid(records)
        .groupBy("order_id", "source_format")
        .agg(
            F.count("*").alias("copies"),
            F.struct(
                [F.expr(f"max({name}) AS {name}") for name in _COMPARED_COLUMNS]
            ).alias("landed"),
            F.array(
                [F.expr(_duplicates_match_sql(name)) for name in _COMPARED_COLUMNS]
            ).alias("copies_agree"),
        )
    )
    mismatched_columns = F.concat_ws(
        ",", *(F.expr(_mismatched_column_sql(name)) for name in _COMPARED_COLUMNS)
    )
    outcomes = {
        "unknown": F.isnull("differing_columns"),
        "same": F.col("differing_columns") == "",
    }
    return (
        aggregated.join(
            stored_orders.withColumn("is_stored", F.lit(True)), "order_id", "left"
        )
        .withColumn(
            "differing_columns",
            evaluate_once(F.when(F.col("is_stored"), mismatched_columns)),
        )
        .withColumn("outcome", first_matching_label(outcomes, otherwise="changed"))
        .select("source_format", "order_id", "copies", "outcome", "differing_columns")
    )


def _duplicates_match_sql(name: str) -> str:
    is_constant = f"min({name}) <=> max({name})"
    return (
        f"{is_constant} AND count({name}) IN (0, count(*))"
        if name in OPTIONAL_COLUMNS
        else is_constant
    )


def _mismatched_column_sql(name: str) -> str:
    """Build a SQL expression that returns the column name on a mismatch and null otherwise.

    CSV cannot represent empty strings, so a CSV null matches a stored empty string in optional text columns.
    """
    is_match = f"landed.{name} <=> {name}"
    if name in OPTIONAL_COLUMNS and name in TEXT_COLUMNS:
        is_match += f" OR (source_format = '{CSV.name}' AND landed.{name} IS NULL AND {name} = '')"
    return f"if(get(copies_agree, {_COMPARED_COLUMNS.index(name)}) AND ({is_match}), NULL, '{name}')"
