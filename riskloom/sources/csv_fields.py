"""Null handling, numeric parsing and type inference for CSV fields."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

# Default tokens that represent a missing value, whether quoted or not.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "null")

# Column types from narrowest to widest.
INFERRED_TYPES = ("bigint", "double", "string")

INTEGER_TEXT = r"\A[+-]?[0-9]++\z"
DOUBLE_TEXT = r"\A(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|-?inf|-?Infinity)\z"


def missing_to_null(field: Column, missing: Collection[str] = MISSING_TOKENS) -> Column:
    """Replace values that exactly match one of the ``missing`` tokens with null."""
    return when(~field.isin(list(missing)), field)


def parse_number(text: Column, type_name: str) -> Column:
    """Strictly parse ``text`` as an ``int``, ``bigint`` or ``double``; return null if invalid."""
    pattern = DOUBLE_TEXT if type_name == "double" else INTEGER_TEXT
    return when(text.rlike(pattern), text.try_cast(type_name))


def inferred_type(text: Column) -> Column:
    """Aggregate to the narrowest type that fits all non-null values, or ``double`` if none exist."""
    type_index = (
        when(parse_number(text, "bigint").isNotNull(), 0)
        .when(text.rlike(DOUBLE_TEXT), 1)
        .when(text.isNotNull(), 2)
    )
    return lit(list(INFERRED_TYPES))[coalesce(F.max(type_index), lit(1))]
