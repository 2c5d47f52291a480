"""Helpers for building Column expressions.

Every Column operation makes several JVM calls, so expressions repeated across all order columns are built as SQL
strings, which need only one call. Data values are never interpolated into SQL.
"""

import json
import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name so Spark treats it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    conditions = list(conditions)
    return reduce(operator.and_, conditions) if conditions else F.lit(True)


def any_of(conditions: Iterable[Column]) -> Column:
    conditions = list(conditions)
    return reduce(operator.or_, conditions) if conditions else F.lit(False)


def regexp_fullmatch(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``. Unlike ``$``, this does not allow a trailing newline."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def first_matching_label(
    conditions: Mapping[Any, Column], otherwise: Any = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none matches."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in conditions.items()),
        F.lit(otherwise),
    )


def first_matching_error(conditions: Mapping[str, str]) -> Column:
    """Like ``first_matching_label``, for many SQL conditions keyed by message (not escaped); null if none matches."""
    cases = " ".join(
        f"WHEN {condition} THEN '{message}'"
        for message, condition in conditions.items()
    )
    return F.expr(f"CASE {cases} END")


def apply_sql_to_columns(sql_template: str, column_names: Iterable[str]) -> Column:
    """Return an array of ``sql_template`` evaluated for each column, with ``{0}`` as the column placeholder."""
    return F.expr(
        f"array({', '.join(sql_template.format(quoted(name)) for name in column_names)})"
    )


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build a single array literal of any length or nesting. ``lit`` would send each element to the JVM separately."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def explode_rows(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Expand each input row into one row per mapping of column name to Column or literal.

    Unlike ``unpivot``, this preserves the input partitioning, so a downstream window needs no extra shuffle.
    """
    rows = list(rows)
    cells = (F.lit(row[name]) for row in rows for name in rows[0])
    return F.stack(F.lit(len(rows)), *cells).alias(*rows[0])


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression in its own plan node.

    This stops the optimizer from inlining it into every downstream filter that uses part of its result. The node also
    gets its own method in the generated code; the JVM does not JIT-compile methods larger than 8,000 bytes.
    """
    return F.explode(F.array(expr))
