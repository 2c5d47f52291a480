"""Input normalization shared by the operators that compare documents with each other."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstow.functions.columns import quoted
from orderstow.llm.expressions import string_or_empty


def prepare_documents(docs: DataFrame) -> DataFrame:
    """Return one ``(doc_id, text, others)`` row per document, with the passthrough columns packed into ``others``.

    Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``, keeping the lexicographically
    greatest text. Null text is treated as empty. Text is only shuffled if a check of the ids finds duplicates.
    """
    normalized = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        string_or_empty("text").alias("text"),
        pack_passthrough_columns(docs),
    )
    if normalized.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return normalized
    chosen = F.max_by(
        F.struct("text", "others"), F.struct("text", F.col("others").cast("string"))
    )
    return (
        normalized.groupBy("doc_id")
        .agg(chosen.alias("chosen"))
        .select("doc_id", "chosen.*")
    )


def pack_passthrough_columns(docs: DataFrame) -> Column:
    """Pack all columns except ``text`` into a struct to avoid name collisions with intermediate columns."""
    return F.struct(
        *(quoted(name) for name in docs.columns if name.lower() != "text")
    ).alias("others")


def unpack_passthrough_columns(df: DataFrame) -> DataFrame:
    """Expand ``others`` after the output columns, which replace passthrough columns of the same name."""
    output_cols = [name for name in df.columns if name != "others"]
    passthrough_cols = [
        name
        for name in df.schema["others"].dataType.names
        if name.lower() not in output_cols
    ]
    return df.select(
        *output_cols, *(F.col("others")[name].alias(name) for name in passthrough_cols)
    )
