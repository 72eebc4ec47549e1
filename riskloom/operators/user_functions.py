"""Extension points for running user-defined Python functions (UDFs) on Arrow batches."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, collect_list, count, expr, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from riskloom.functions.columns import ColumnOrName, all_not_null, as_column

DUPLICATE_COUNT = "copies"

# A group's rows as one array per column; convert to a DataFrame with ``pandas.DataFrame(group)``.
Group = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class GroupSplit:
    """Configuration for running a group UDF on subgroups defined by the ``by`` columns.

    ``merge`` holds the SQL aggregates that combine subgroup results into the group's features.
    """

    by: Sequence[str]
    merge: Sequence[str]


def map_values(
    column: ColumnOrName, func: Callable[[Any], Any], return_type: DataType | str
) -> Column:
    """Apply ``func`` to each value in ``column``, passing nulls as ``None``.

    ``func`` must be a pure function, as it runs once per distinct value in a batch.
    """
    result_type = _parse_data_type(return_type)
    arrow_type = to_arrow_type(result_type)

    def apply(values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode(null_encoding="encode")
        results = [func(value) for value in encoded.dictionary.to_pylist()]
        return pa.array(results, arrow_type, from_pandas=True).take(encoded.indices)

    return arrow_udf(apply, result_type)(as_column(column))


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[..., Mapping[str, Any]],
    schema: StructType | str,
    parameters: Mapping[str, Any] | None = None,
    split: GroupSplit | None = None,
) -> DataFrame:
    """Return one row per group with its keys and the features from ``func(group, **parameters)``.

    ``group`` holds the group's deduplicated rows in arbitrary order, with their occurrence counts
    in the ``DUPLICATE_COUNT`` column. Column types are preserved; a column with nulls in this group
    is passed as a masked array. Rows with a null key are excluded.

    Spark pre-aggregates duplicates, so every row is counted while a group's input size is bounded
    by the columns' combined cardinality. Pass only the columns that ``func`` reads. If one has
    unbounded cardinality, such as an ID or an amount, ``split`` the groups by it.
    """
    feature_schema = _parse_data_type(schema)
    arrow_type = to_arrow_type(feature_schema)
    func_kwargs = dict(parameters or {})

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                func(group, **func_kwargs)
                for group in _iter_groups(batch.column("_rows"))
            ]
            features = pa.array(results, arrow_type, from_pandas=True)
            yield batch.drop_columns("_rows").append_column("_features", features)

    row_counts = (
        df.where(all_not_null(keys))
        .groupBy(*df.columns)
        .agg(count("*").alias(DUPLICATE_COUNT))
    )
    rows = collect_list(
        struct(*(name for name in row_counts.columns if name not in keys))
    )
    grouped = row_counts.groupBy(*keys, *(split.by if split else ())).agg(
        rows.alias("_rows")
    )
    output_schema = StructType([row_counts.schema[key] for key in keys]).add(
        "_features", feature_schema
    )
    results = (
        grouped.select(*keys, "_rows")
        .mapInArrow(apply, output_schema)
        .select(*keys, "_features.*")
    )
    return results.groupBy(*keys).agg(*map(expr, split.merge)) if split else results


def _iter_groups(row_lists: pa.ListArray) -> Iterator[Group]:
    """Yield each group as column arrays whose dtypes and masks are independent of other groups."""
    rows = pa.RecordBatch.from_struct_array(row_lists.values)
    columns = {name: _values(rows[name]) for name in rows.column_names}
    null_masks = {
        name: _values(rows[name].is_null()) for name in columns if rows[name].null_count
    }
    for start, stop in pairwise(row_lists.offsets.to_pylist()):
        group = {name: values[start:stop] for name, values in columns.items()}
        for name, mask in null_masks.items():
            if mask[start:stop].any():
                group[name] = np.ma.masked_array(group[name], mask[start:stop])
        yield group


def _values(column: pa.Array) -> np.ndarray:
    """Convert to NumPy, zero-filling integer and boolean nulls to avoid upcasts (e.g. to float)."""
    if pa.types.is_integer(column.type) or pa.types.is_boolean(column.type):
        column = column.fill_null(pa.scalar(0).cast(column.type))
    return column.to_numpy(zero_copy_only=False)


def _parse_data_type(data_type: DataType | str) -> DataType:
    return DataType.fromDDL(data_type) if isinstance(data_type, str) else data_type
