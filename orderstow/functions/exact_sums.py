"""Represent doubles as integer multiples of a power of two, so running totals support exact retraction.

Adding a double to a total and later subtracting it leaves a rounding error, and a huge or infinite value
corrupts the total permanently. Integers summed per scale cancel exactly, and there are only
about 2,100 scales.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderstow.functions.values import is_finite, known

# Two bits more than a double's 52 fraction bits, because log2 may round up just below a power of two.
_UNIT_BITS = 54
_MIN_EXPONENT = -1074


def get_binary_scale(value: Column) -> Column:
    """Return a power of two that divides the value. Infinities are returned as is; 0, null and NaN have scale 1."""
    exponent = F.greatest(
        F.floor(F.log2(F.abs(value))) - _UNIT_BITS, F.lit(_MIN_EXPONENT)
    )
    return (
        F.when(_zero_if_missing(value) == 0, 1.0)
        .when(is_finite(value), F.pow(2.0, exponent))
        .otherwise(value)
    )


def to_scaled_units(value: Column, scale: Column) -> Column:
    """Return the value as an integer number of ``scale`` units, or 0 if it is null or NaN."""
    return (
        F.when(value == scale, 1.0)
        .otherwise(_zero_if_missing(value) / scale)
        .cast("bigint")
    )


def from_scaled_units(units: Column, scale: Column) -> Column:
    return units.cast("double") * scale


def _zero_if_missing(value: Column) -> Column:
    return F.coalesce(known(value), F.lit(0.0))
