"""Removes boilerplate lines duplicated across many documents, using only native Spark expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstow.llm.documents import prepare_documents, unpack_passthrough_columns
from orderstow.llm.expressions import WHITESPACE, bind, index_range, lower_ascii
from orderstow.llm.shuffles import prevent_broadcast, salted_join, materialize
from orderstow.sources.files import scratch_folder, new_work_dir


def drop_common_lines(
    docs: DataFrame, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """Remove common lines from each document, adding ``n_lines`` (the original line count) and ``n_dropped``.

    Text is split on line feeds. The deduplication key is the line with whitespace trimmed and ASCII letters lowercased.
    If a key has at least ``min_chars`` code points and occurs in at least ``min_documents`` distinct documents, its
    lines are dropped from all of those documents except the one with the largest ``doc_id``.

    Null or empty text counts as one empty line, and long text is processed in full. Null and duplicate ids are handled
    by ``documents.prepare_documents``. Other columns are passed through unless an output column has the same name, and
    empty input produces empty output.
    """
    spark = docs.sparkSession
    documents = prepare_documents(docs)
    with scratch_folder(spark) as scratch_dir:
        line_index = materialize(_build_line_index(documents, min_chars), scratch_dir)
        to_drop = materialize(
            _find_positions_to_drop(line_index, min_documents),
            new_work_dir(spark, "common-lines"),
        )
    drop_positions = F.coalesce("positions", F.array().cast("array<int>"))
    lines = F.split("text", "\n")
    return unpack_passthrough_columns(
        documents.join(prevent_broadcast(to_drop), "doc_id", "left").select(
            "doc_id",
            bind(lines, lambda x: _join_remaining_lines(x, drop_positions)).alias(
                "text"
            ),
            F.size(lines).cast("bigint").alias("n_lines"),
            F.size(drop_positions).cast("bigint").alias("n_dropped"),
            "others",
        )
    )


def _build_line_index(documents: DataFrame, min_chars: int) -> DataFrame:
    """Group line positions by document and SHA-256 of the normalized line, skipping lines under ``min_chars``."""
    lines = documents.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    stripped = lines.withColumn("line", F.btrim("line", F.lit(WHITESPACE))).filter(
        F.length("line") >= min_chars
    )
    line_hash = F.unhex(F.sha2(lower_ascii(F.col("line")), 256)).alias("line_hash")
    return stripped.groupBy("doc_id", line_hash).agg(
        F.collect_list("position").alias("positions")
    )


def _find_positions_to_drop(line_index: DataFrame, min_documents: int) -> DataFrame:
    common_lines = (
        line_index.groupBy("line_hash")
        .agg(F.count("*").alias("n_documents"), F.max("doc_id").alias("keeper_id"))
        .filter(F.col("n_documents") >= min_documents)
    )
    return (
        salted_join(line_index, common_lines, ["line_hash"], spread_by="doc_id")
        .filter(F.col("doc_id") != F.col("keeper_id"))
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_list("positions")).alias("positions"))
    )


def _join_remaining_lines(lines: Column, drop_positions: Column) -> Column:
    keep_positions = F.array_except(index_range(F.size(lines)), drop_positions)
    return F.array_join(
        F.transform(keep_positions, lambda position: lines[position]), "\n"
    )
