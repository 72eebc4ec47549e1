"""Cell-level diff between two versions of a wide table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    get,
    isnull,
    lit,
    sequence,
    when,
)

from riskloom.functions.columns import double_array, is_finite, nan_as_null
from riskloom.operators.tables import POSITION, column_name_at_position, require_columns

# In order of precedence: each value gets the first change type that matches.
CHANGE_TYPES = (
    "added",
    "removed",
    "became_null",
    "became_present",
    "unchanged",
    "changed",
)


def count_changes(
    before: DataFrame,
    after: DataFrame,
    key: str,
    columns: Sequence[str],
    tolerance: float = 1e-6,
) -> DataFrame:
    """Count the rows in each of the ``CHANGE_TYPES`` per numeric column (``column_name``).

    Rows are joined on ``key``, which must be unique in both tables. Two missing values, equal
    infinities, and finite values within ``tolerance * (1 + |before|)`` count as unchanged.
    ``max_abs_change`` is the largest absolute difference among changed finite values. All columns
    are compared in a single join.
    """
    for table in (before, after):
        require_columns(table, [key, *columns])
    joined = before.select(key, double_array(columns).alias("old")).join(
        after.select(key, double_array(columns).alias("new")), key, "full"
    )
    cells = joined.withColumn(
        POSITION, explode(sequence(lit(0), lit(len(columns) - 1)))
    )
    old, new = (nan_as_null(get(side, POSITION)) for side in ("old", "new"))
    abs_diff = when(is_finite(old) & is_finite(new), F.abs(new - old))
    conditions = (
        isnull("old"),
        isnull("new"),
        new.isNull() & old.isNotNull(),
        old.isNull() & new.isNotNull(),
        old.eqNullSafe(new) | (abs_diff <= tolerance * (1 + F.abs(old))),
        lit(True),
    )
    change_type = coalesce(
        *(when(condition, i) for i, condition in enumerate(conditions))
    )
    classified = cells.select(
        POSITION, change_type.alias("fate"), abs_diff.alias("gap")
    )
    # Add one unclassified row per column, so every column is reported even for empty tables.
    padding = before.sparkSession.range(len(columns)).select(
        col("id").cast("int").alias(POSITION)
    )
    type_filters = {name: col("fate") == i for i, name in enumerate(CHANGE_TYPES)}
    return (
        classified.unionByName(padding, allowMissingColumns=True)
        .groupBy(POSITION)
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in type_filters.items()
            ),
            F.max(when(type_filters["changed"], col("gap"))).alias("max_abs_change"),
        )
        .select(
            column_name_at_position(columns).alias("column_name"),
            *CHANGE_TYPES,
            "max_abs_change",
        )
    )
