"""Utilities for cleaning, unioning and reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    count,
    get,
    lit,
    max_by,
    nullif,
    posexplode_outer,
    struct,
)

from riskloom.functions.columns import as_column, double_array, nan_as_null

POSITION = "position"


def require_columns(
    df: DataFrame, columns: Iterable[str], source: str = "the table"
) -> None:
    """Raise a ``ValueError`` listing any ``columns`` missing from ``df``."""
    present = set(df.columns)
    missing = [name for name in dict.fromkeys(columns) if name not in present]
    if missing:
        raise ValueError(f"{source} has no column {', '.join(missing)}")


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns, raising on unknown names so a typo cannot leak the label into the features."""
    require_columns(df, columns)
    return df.drop(*columns)


def nan_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace NaN with null in the floating-point columns among ``columns`` (default: all)."""
    selected = set(df.columns if columns is None else columns)
    float_columns = [
        name
        for name, dtype in df.dtypes
        if name in selected and dtype in ("double", "float")
    ]
    return (
        df.withColumns({name: nan_as_null(name) for name in float_columns})
        if float_columns
        else df
    )


def sentinel_to_null(df: DataFrame, sentinels: Mapping[str, object]) -> DataFrame:
    """Replace each given column's sentinel value with null."""
    return df.withColumns(
        {name: nullif(as_column(name), lit(value)) for name, value in sentinels.items()}
    )


def fill_missing(df: DataFrame, value: float) -> DataFrame:
    """Fill missing values with ``value``, cast to string or boolean for columns of those types."""
    return df.fillna(value).fillna(str(value)).fillna(bool(value))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def distinct_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct combinations of ``keys``."""
    return df.select(*keys).distinct()


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with the table's ``row_count`` and ``column_count``."""
    return df.agg(
        count("*").alias("row_count"), lit(len(df.columns)).alias("column_count")
    )


def to_long(
    df: DataFrame, id_columns: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Unpivot numeric ``value_columns`` into rows of ``id_columns``, ``POSITION`` and ``value``."""
    packed = df.select(*id_columns, double_array(value_columns).alias("_cells"))
    # Plain posexplode would make Spark evaluate each array again to check whether it is empty.
    return packed.select(
        *id_columns, posexplode_outer("_cells").alias(POSITION, "value")
    )


def column_name_at_position(columns: Sequence[str]) -> Column:
    """Map ``POSITION`` to its column name. Apply last, as integers group faster than strings."""
    return get(lit(list(columns)), POSITION)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``. Map-side aggregation keeps hot keys cheap."""
    value_columns = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        max_by(struct(*value_columns), struct(*order_by)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*df.columns)
