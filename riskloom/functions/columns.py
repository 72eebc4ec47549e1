"""Helpers for quoting, casting and checking columns."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, nanvl, when, zeroifnull

ColumnOrName = Column | str

INFINITY = float("inf")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier.

    Wide projections are built as SQL strings because every ``Column`` operation costs several
    Py4J calls to the JVM.
    """
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Encode a string as a SQL literal, independent of the session's quote and escape settings."""
    return f"string(X'{text.encode().hex()}')"


def unused_prefix(names: Iterable[str]) -> str:
    """Return an underscore prefix for temporary columns that avoids collisions with ``names``."""
    return "_" * (
        1 + max((len(name) - len(name.lstrip("_")) for name in names), default=0)
    )


def as_column(value: ColumnOrName) -> Column:
    """Convert a name to a ``Column``, treating dots literally. Columns pass through unchanged."""
    return expr(quoted(value)) if isinstance(value, str) else value


def as_double(value: ColumnOrName) -> Column:
    """Cast the value to double to avoid arithmetic overflow."""
    return (
        expr(f"double({quoted(value)})")
        if isinstance(value, str)
        else value.cast("double")
    )


def double_array(names: Iterable[str]) -> Column:
    """Combine the named columns into an array of doubles."""
    return expr(f"array({', '.join(f'double({quoted(name)})' for name in names)})")


def nan_as_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, since Spark treats NaN as larger than any other number."""
    if isinstance(value, str):
        return expr(f"nanvl({quoted(value)}, NULL)")
    return nanvl(value, lit(None))


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(as_column(value)) < INFINITY


def all_not_null(columns: Iterable[ColumnOrName]) -> Column:
    """Return true where no column is null. Unlike ``dropna``, this supports predicate pushdown."""
    return reduce(operator.and_, (as_column(c).isNotNull() for c in columns), lit(True))


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if there are none."""
    return zeroifnull(F.sum(when(condition, as_column(value))))
