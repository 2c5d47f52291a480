"""Generate synthetic benchmark data that follows the distribution of real orders without their personal data.

Uniformly sampled orders compress and filter differently from real ones. A *profile* records real value frequencies,
so any number of orders can be sampled from it, even where access to the source data is restricted.

A profile assigns each value of a feature (``trait``) an index range ``[first_ticket, end_ticket)`` whose length is
its order count. Sampling an index uniformly and looking up its range selects each value with its exact frequency.
"""

import zlib
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstow.functions.columns import evaluate_once, first_matching_label
from orderstow.functions.draws import SeededSampler
from orderstow.functions.values import parse_timestamp, format_offset_timestamp
from orderstow.operators.ordered import with_positions
from orderstow.schema import DATE_COLUMNS, DATE_RANGE, ORDER_TYPES
from orderstow.sources.files import scratch_folder
from orderstow.sources.formats import PARQUET
from orderstow.sources.synthetic import (
    DEFAULT_SEED,
    as_orders,
    generate_identity_columns,
    generate_row_ids,
)

_PRESENCE_FLAGS = {
    f"has_{name}": name
    for name in ("shipping_date", "delivery_date", "customer_review")
}

# Columns sampled jointly, so that only observed combinations are generated.
_JOINT_FEATURES = {
    "product": ("product_category", "product_name"),
    "place": ("country", "city"),
    "handling": ("payment_method", "order_status", "customer_rating", *_PRESENCE_FLAGS),
}

# Columns summarized by evenly spaced quantiles: their index ranges are scaled to _NUM_QUANTILES.
_AMOUNT_COLUMNS = ("unit_price", "discount_percent", "tax_percent", "shipping_cost")
_QUANTILE_FEATURES = ("quantity", *_AMOUNT_COLUMNS, "order_date")
_NUM_QUANTILES = 1000
_BIN_TYPE = "struct<low: double, width: double>"

_FEATURES = {**_JOINT_FEATURES, **{name: (name,) for name in _QUANTILE_FEATURES}}
_FEATURE_COLUMNS = [name for columns in _FEATURES.values() for name in columns]
_PROFILE_SCHEMA = "trait string, first_ticket bigint, end_ticket bigint, " + ", ".join(
    f"{name} {ORDER_TYPES.get(name, 'boolean')}" for name in _FEATURE_COLUMNS
)

# Spread each lookup over at least this many join keys, even for low-cardinality features.
_MIN_LOOKUP_KEYS = 4096


def learn_profile(orders: DataFrame, profile_path: str) -> None:
    """Profile ``orders`` in one scan and save the result, excluding names, emails, reviews, IDs and postal codes."""
    feature = first_matching_label(
        {name: F.grouping(columns[0]) == 0 for name, columns in _FEATURES.items()}
    )
    counts = (
        orders.withColumns(
            {flag: F.isnotnull(name) for flag, name in _PRESENCE_FLAGS.items()}
        )
        .groupingSets(
            [list(columns) for columns in _FEATURES.values()], *_FEATURE_COLUMNS
        )
        .agg(feature.alias("trait"), F.count("*").alias("holders"))
    )

    def to_index(position: Column) -> Column:
        scaled = F.ceil(position * _NUM_QUANTILES / F.col("group_size"))
        return F.when(F.col("trait").isin(*_QUANTILE_FEATURES), scaled).otherwise(
            position
        )

    with scratch_folder(orders.sparkSession) as scratch:
        profile = with_positions(
            counts, ["trait"], _FEATURE_COLUMNS, "holders", scratch
        ).select(
            "trait",
            to_index(F.col("position")).alias("first_ticket"),
            to_index(F.col("position") + F.col("holders")).alias("end_ticket"),
            *_FEATURE_COLUMNS,
        )
        PARQUET.write(
            profile.filter(F.col("first_ticket") < F.col("end_ticket")),
            profile_path,
            folders=["trait"],
        )


def generate_from_profile(
    spark: SparkSession, profile_path: str, row_count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Deterministically generate ``row_count`` orders using only a saved profile."""
    profile = PARQUET.reader(spark, _PROFILE_SCHEMA).load(profile_path)
    stats_df = profile.groupBy("trait").agg(
        F.count("*").alias("owners"), F.max("end_ticket").alias("tickets")
    )
    feature_stats = {row.trait: (row.owners, row.tickets) for row in stats_df.collect()}
    if row_count and not feature_stats:
        raise ValueError(f"the profile in {profile_path} was learned from no orders")
    quantiles = _collect_quantiles(profile)
    # The source may have been generated with this same seed. Salt it with the profile to avoid repeating its text.
    sampler = SeededSampler(f"{seed}/{zlib.crc32(repr(quantiles).encode())}")

    df = generate_row_ids(spark, row_count)
    for feature, columns in _JOINT_FEATURES.items():
        ranges = profile.filter(F.col("trait") == feature).select(
            "first_ticket", "end_ticket", *columns
        )
        df = _join_weighted_sample(
            df, ranges, sampler, feature, *feature_stats.get(feature, (1, 1))
        )

    bins = [
        *(
            sampler.choice(
                name, _build_quantile_bins(quantiles[name]), _BIN_TYPE
            ).alias(name)
            for name in _AMOUNT_COLUMNS
        ),
        *(
            sampler.choice(
                name, _build_quantile_bins(quantiles["second"]), _BIN_TYPE
            ).alias(name)
            for name in DATE_COLUMNS
        ),
    ]
    df = df.withColumns(generate_identity_columns(sampler)).withColumn(
        "spans", evaluate_once(F.struct(bins))
    )
    column_exprs = {
        "quantity": sampler.choice("quantity", quantiles["quantity"], "int"),
        "customer_review": F.col("customer_review"),
        **{name: _sample_amount_in_bin(sampler, name) for name in _AMOUNT_COLUMNS},
        **{
            name: _sample_date_in_bin(sampler, name, quantiles["order_date"])
            for name in DATE_COLUMNS
        },
    }
    for flag, name in _PRESENCE_FLAGS.items():
        column_exprs[name] = F.when(F.col(flag), column_exprs[name])
    return as_orders(df.withColumns(column_exprs))


def _collect_quantiles(profile: DataFrame) -> dict[str, list]:
    """Collect each quantile feature's values by index, plus order dates as offsets in seconds under ``second``.

    Each of these features has at most ``_NUM_QUANTILES`` rows.
    """
    offset_sec = F.timestamp_diff(
        "SECOND", _base_timestamp(), parse_timestamp("order_date")
    )
    quantiles = {
        name: [None] * _NUM_QUANTILES for name in (*_QUANTILE_FEATURES, "second")
    }
    for row in (
        profile.filter(F.col("trait").isin(*_QUANTILE_FEATURES))
        .withColumn("second", offset_sec)
        .collect()
    ):
        for name in (
            ("order_date", "second") if row.trait == "order_date" else (row.trait,)
        ):
            quantiles[name][row.first_ticket : row.end_ticket] = [row[name]] * (
                row.end_ticket - row.first_ticket
            )
    return quantiles


def _join_weighted_sample(
    df: DataFrame,
    ranges: DataFrame,
    sampler: SeededSampler,
    feature: str,
    cardinality: int,
    total_weight: int,
) -> DataFrame:
    """Sample an index per row and join the feature value whose range contains it.

    Indices are split into equal-width buckets, about one per value, and each range is exploded into the buckets it
    overlaps. This turns the range lookup into an equi-join without key skew, however frequent a value is.
    Spark knows the size of the saved profile and broadcasts it only if it is small.
    """
    bucket_size = F.lit(-(-total_weight // max(cardinality, _MIN_LOOKUP_KEYS)))
    sample_index = F.col("ticket")
    first = F.col("first_ticket")
    last = F.col("end_ticket") - 1

    def to_bucket(index: Column) -> Column:
        return F.call_function("div", index, bucket_size)

    bucketed_ranges = ranges.withColumn(
        "block_no", F.explode(F.sequence(to_bucket(first), to_bucket(last)))
    )
    return (
        df.withColumn("ticket", sampler.below(feature, total_weight))
        .join(
            bucketed_ranges,
            (to_bucket(sample_index) == F.col("block_no"))
            & sample_index.between(first, last),
        )
        .drop("ticket", "block_no", "first_ticket", "end_ticket")
    )


def _build_quantile_bins(quantiles: Sequence[float | None]) -> list[dict]:
    """Build bins between consecutive quantiles. Sampling within them gives a column realistic cardinality.

    A bin has zero width unless both bounds are numbers below 1e12 in magnitude with at most two decimal places.
    """

    def can_interpolate(value: float | None) -> bool:
        return value is not None and abs(value) < 1e12 and value == round(value, 2)

    return [
        {
            "low": low,
            "width": (
                high - low if can_interpolate(low) and can_interpolate(high) else 0
            ),
        }
        for low, high in pairwise([*quantiles, None])
    ]


def _sample_value_in_bin(sampler: SeededSampler, name: str) -> Column:
    return F.col(f"spans.{name}.low") + sampler.fraction(f"{name}/part") * F.col(
        f"spans.{name}.width"
    )


def _sample_amount_in_bin(sampler: SeededSampler, name: str) -> Column:
    rounded_amount = F.rint(_sample_value_in_bin(sampler, name) * 100) / 100
    return F.when(F.col(f"spans.{name}.width") > 0, rounded_amount).otherwise(
        F.col(f"spans.{name}.low")
    )


def _sample_date_in_bin(
    sampler: SeededSampler, name: str, raw_dates: Sequence[str]
) -> Column:
    """Sample a timestamp within the bin, falling back to the raw string if the quantile is unparseable."""
    offset_sec = _sample_value_in_bin(sampler, name).cast("bigint")
    return F.coalesce(
        format_offset_timestamp(_base_timestamp(), offset_sec),
        sampler.choice(name, raw_dates),
    )


def _base_timestamp() -> Column:
    return F.lit(DATE_RANGE[0]).cast("timestamp_ntz")
