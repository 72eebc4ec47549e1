"""Row-wise statistics across columns. All functions ignore missing values."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    get,
    greatest,
    least,
    lit,
    shiftright,
    sort_array,
    try_divide,
)

from riskloom.functions.columns import ColumnOrName, as_double, nan_as_null


def row_min(columns: Sequence[ColumnOrName]) -> Column:
    """Return the row-wise minimum, or null if all values are missing."""
    return reduce(least, _to_doubles(columns))


def row_max(columns: Sequence[ColumnOrName]) -> Column:
    """Return the row-wise maximum, or null if all values are missing."""
    return reduce(greatest, _to_doubles(columns))


def row_sum(columns: Sequence[ColumnOrName]) -> Column:
    """Return the row-wise sum, or 0 if all values are missing."""
    return _sum_non_null(_to_doubles(columns))


def row_mean(columns: Sequence[ColumnOrName]) -> Column:
    """Return the row-wise mean, or null if all values are missing."""
    values = _to_doubles(columns)
    return try_divide(_sum_non_null(values), _count_non_null(values))


def row_median(columns: Sequence[ColumnOrName]) -> Column:
    """Return the row-wise median (interpolated for even counts), or null if all are missing."""
    values = _to_doubles(columns)
    count = _count_non_null(values)
    nulls_last = sort_array(array(*values), asc=False)
    upper = get(nulls_last, shiftright(count - 1, 1))
    lower = get(nulls_last, shiftright(count, 1))
    return nan_as_null((lower + upper) / 2)


def _to_doubles(columns: Sequence[ColumnOrName]) -> list[Column]:
    return [nan_as_null(as_double(column)) for column in columns]


def _sum_non_null(values: Sequence[Column]) -> Column:
    return nan_as_null(reduce(operator.add, (coalesce(v, lit(0.0)) for v in values)))


def _count_non_null(values: Sequence[Column]) -> Column:
    return reduce(operator.add, (v.isNotNull().cast("int") for v in values))
