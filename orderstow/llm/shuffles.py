"""Helpers for materializing intermediate tables that survive executor loss and for joining on skewed keys."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstow.session import changed_settings

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize(df: DataFrame, folder: str) -> DataFrame:
    """Write the DataFrame to a new Parquet table under a shared folder and read it back.

    This truncates the lineage, so losing an executor does not recompute earlier stages, and immediately frees the
    query's shuffle files.
    """
    spark = df.sparkSession
    path = f"{folder}/{uuid.uuid4().hex}"
    with changed_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so a side that grows with the corpus is never broadcast, however well it compresses."""
    return df.hint("merge")


def salted_join(
    skewed: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join that tolerates arbitrary key skew in ``skewed``. ``lookup`` must have one row per key.

    Rows are salted with a hash of ``spread_by``. Each ``lookup`` row is replicated only for the salts present for its
    key, so rare keys cost nothing extra. ``skewed`` is scanned twice and should be cheap to read, e.g. materialized.
    """
    salted = skewed.withColumn(
        "_salt",
        F.pmod(
            F.xxhash64(spread_by), F.lit(get_shuffle_partitions(skewed.sparkSession))
        ),
    )
    replicated = (
        salted.select(*keys, "_salt")
        .distinct()
        .join(prevent_broadcast(lookup), list(keys))
    )
    return salted.join(prevent_broadcast(replicated), [*keys, "_salt"], how).drop(
        "_salt"
    )
