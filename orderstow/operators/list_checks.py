"""Validate the configured value lists to catch errors that the data generator would silently ignore."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstow.session import create_local_dataframe
from orderstow.sources.vocabulary import CATEGORICAL_COLUMNS, PARENT_COLUMNS


def validate_value_lists(
    value_lists: DataFrame, needed_categories: Sequence[str] = ()
) -> DataFrame:
    """Return the number of ``checked`` and ``failed`` entries, lists or required categories for each rule."""
    spark = value_lists.sparkSession
    name = F.col("list_name")
    value = F.col("list_value")
    parent_list = F.create_map(
        *(F.lit(column) for pair in PARENT_COLUMNS.items() for column in pair)
    )[name]
    entries = value_lists.select(name, value)
    parent_refs = value_lists.filter(name.isin(*PARENT_COLUMNS)).select(
        parent_list, "parent_value"
    )
    parent_refs = parent_refs.toDF(*entries.columns)
    expected_lists = create_local_dataframe(
        spark,
        ({"list_name": column} for column in CATEGORICAL_COLUMNS),
        "list_name string",
    )
    required_entries = (
        {"list_name": "product_category", "list_value": category}
        for category in needed_categories
    )
    rule_counts = {
        "list is known": _count_failures(entries, name.isin(*CATEGORICAL_COLUMNS)),
        "list has values": _check_referential_integrity(expected_lists, entries),
        "value is not blank": _count_failures(entries, value.rlike(r"\S")),
        "parent is listed": _check_referential_integrity(parent_refs, entries),
        "parent has children": _check_referential_integrity(
            entries.filter(name.isin(*PARENT_COLUMNS.values())), parent_refs
        ),
        "needed category is listed": _check_referential_integrity(
            create_local_dataframe(spark, required_entries, entries.schema.toDDL()),
            entries,
        ),
    }
    return reduce(
        DataFrame.union,
        (
            df.select(F.lit(rule).alias("rule_name"), "*")
            for rule, df in rule_counts.items()
        ),
    )


def _count_failures(df: DataFrame, is_valid: Column) -> DataFrame:
    return df.agg(
        F.count("*").alias("checked"),
        (F.count("*") - F.count_if(is_valid)).alias("failed"),
    )


def _check_referential_integrity(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    reference_keys = (
        reference_df.select(*df.columns).distinct().withColumn("is_found", F.lit(True))
    )
    return _count_failures(
        df.join(reference_keys, df.columns, "left"), F.col("is_found")
    )
