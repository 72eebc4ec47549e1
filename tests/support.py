"""Test helpers for comparing query results with DuckDB and with each other."""

import io
import subprocess
import sys
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom.sources.schemas import SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                # Read with Arrow because DuckDB relies on Parquet statistics, which exclude NaN.
                connection.register(table_name, pq.read_table(path))
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order.

    Floating-point values are compared within a tolerance and must not be NaN.
    """
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {name}"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.drop_null(),
                expected_col.drop_null(),
                1e-9,
                tolerance,
                equal_nan=False,
                err_msg=name,
            )
        else:
            assert (
                actual_col.to_pylist() == expected_col.to_pylist()
            ), f"values differ in {name}"


def assert_matches_sql(
    df: DataFrame, data_dir: str, sql: str, tolerance: float = 1e-9
) -> None:
    """Assert that the DataFrame matches the result of the DuckDB query."""
    assert_same_rows(df.toArrow(), run_sql(data_dir, sql), tolerance)


def write_table(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Write an input table to Parquet, filling missing fields with null."""
    table = pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))
    pq.write_table(table, Path(data_dir, f"{table_name}.parquet"))


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dictionaries."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def collect_by_key(df: DataFrame, key_col: str) -> dict:
    """Collect rows as dictionaries, keyed by ``key_col``."""
    return {row[key_col]: row.asDict() for row in df.collect()}


def create_input_df(
    spark: SparkSession, table_name: str, rows: list[dict]
) -> DataFrame:
    """Create a DataFrame with an input table's schema, filling missing fields with null."""
    schema = SCHEMAS[table_name]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and count the rows its scans output after pruning and data skipping."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        executed_df = df.select("*")
        executed_df.collect()
    leaves = executed_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def assert_loads_without_the_package(broadcast: Broadcast) -> None:
    """Assert that the broadcast value unpickles in a process that cannot import riskloom."""
    script = "import pickle, sys; sys.modules['riskloom'] = None; pickle.load(sys.stdin.buffer)"
    pickled = Path(broadcast._path).read_bytes()
    subprocess.run([sys.executable, "-c", script], input=pickled, check=True)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Temporarily override Spark session settings within a ``with`` block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
