"""Data quality rules for orders: required fields, formats, ranges, totals and allowed values."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstow.functions.columns import all_of, array_literal, regexp_fullmatch
from orderstow.functions.values import parse_timestamp
from orderstow.operators.scans import replace_nan_with_null
from orderstow.operators.versions import first_missing_column
from orderstow.schema import DATE_COLUMNS, DATE_RANGE, ID_FORMATS, VALUE_RANGES
from orderstow.sources.vocabulary import PARENT_COLUMNS, Vocabulary

# Allow half a cent of rounding error between the total and quantity times unit price.
_TOTAL_TOLERANCE = 0.005


def build_order_rules(vocabulary: Vocabulary) -> dict[str, Column]:
    """Build validation predicates keyed by rule name. A rule fails only on false; null results are ignored."""
    rules = {
        "required": F.isnull(first_missing_column()),
        "ids": all_of(
            regexp_fullmatch(name, f"{prefix}[0-9]{{{digits}}}")
            for name, (prefix, digits) in ID_FORMATS.items()
        ),
        "dates": all_of(map(_is_time_in_range, DATE_COLUMNS)),
        **{name: F.col(name).between(*bounds) for name, bounds in VALUE_RANGES.items()},
        "total_price": F.abs(
            F.col("total_price") - F.col("quantity") * F.col("unit_price")
        )
        <= _TOTAL_TOLERANCE,
    }
    rules["customer_rating"] &= F.col("customer_rating") == F.rint("customer_rating")
    for name, values in vocabulary.values.items():
        rules[name] = _is_allowed_value(F.col(name), values)
    for name, parent in PARENT_COLUMNS.items():
        # Length-prefix the parent so the composite key is unambiguous and one set lookup validates the pair.
        pairs = (
            f"{len(key)}:{key}{value}"
            for key, values in vocabulary.children[name].items()
            for value in values
        )
        rules[name] = _is_allowed_value(
            F.concat(F.length(parent), F.lit(":"), parent, name), pairs
        )
    return rules


def count_rule_failures(
    orders: DataFrame, vocabulary: Vocabulary, copies_share: str | None = None
) -> DataFrame:
    """Return the number of ``checked`` and ``failed`` orders for each rule. NaN counts as null.

    ``copies_share`` names an optional deduplication key: rows with the same key and rule results count once.
    Deduplication runs after validation, so only the key and one bit per rule are shuffled.
    """
    rules = build_order_rules(vocabulary)
    failure_mask = sum(
        F.when(~condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(rules.values())
    )
    validated = replace_nan_with_null(orders).withColumn("broken", failure_mask)
    if copies_share:
        validated = validated.select(copies_share, "broken").distinct()
    failure_counts = F.array(
        [F.sum(F.getbit("broken", F.lit(bit))) for bit in range(len(rules))]
    )
    return (
        validated.agg(F.count("*").alias("checked"), failure_counts.alias("failures"))
        .select(
            "*", F.posexplode(array_literal(rules, "string")).alias("bit", "rule_name")
        )
        .select(
            "rule_name",
            "checked",
            F.coalesce(F.get("failures", "bit"), F.lit(0)).alias("failed"),
        )
    )


def _is_time_in_range(name: str) -> Column:
    return F.isnull(name) | (
        F.col(name).between(*DATE_RANGE) & F.isnotnull(parse_timestamp(name))
    )


def _is_allowed_value(value: Column, allowed_values: Iterable[str]) -> Column:
    return F.isnull(value) | value.isin(list(allowed_values))
