"""Helpers for building reports with a fixed set of rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.operators.tables import POSITION
from riskloom.sources.inputs import local_table


def fill_missing_report_rows(report: DataFrame, expected_rows: DataFrame) -> DataFrame:
    """Left-join ``report`` onto ``expected_rows`` and fill null ``*_count`` columns with 0."""
    join_keys = [name for name in expected_rows.columns if name in report.columns]
    count_cols = [name for name in report.columns if name.endswith("_count")]
    return expected_rows.join(report, join_keys, "left").fillna(0, subset=count_cols)


def report_by_column(
    report: DataFrame, columns: Sequence[str], name_col: str
) -> DataFrame:
    """Return one row for each of ``columns``, replacing ``POSITION`` with its name in ``name_col``."""
    expected_rows = local_table(
        report.sparkSession, enumerate(columns), f"{POSITION} int, {name_col} string"
    )
    return fill_missing_report_rows(report, expected_rows).drop(POSITION)
