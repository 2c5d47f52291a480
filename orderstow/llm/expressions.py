"""String and array column expressions shared by several operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"

# Listed individually because Java regex matches enumerated characters in one lookup but tests ranges sequentially.
WHITESPACE_CLASS = r"\x20\t\n\x0B\f\r"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    An expression referenced directly in a higher-order function's lambda is re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def string_or_empty(col_name: str) -> Column:
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def tokenize_words(text: Column, separators: str = WHITESPACE_CLASS) -> Column:
    """Split ``text`` on the regex character class ``separators`` and drop empty tokens."""
    return F.array_remove(F.split(text, f"[{separators}]"), "")


def index_range(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def array_sum(values: Column, result_type: str = "bigint") -> Column:
    return F.aggregate(values, F.lit(0).cast(result_type), lambda acc, x: acc + x)
