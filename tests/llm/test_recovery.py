"""Tests that block-based operators return the same rows after partial loss of shuffle output."""

import pytest

from riskloom.llm import queries
from tests.lost_executors import assert_survives_executor_loss


@pytest.mark.parametrize(
    "report",
    [
        queries.fluency_report,
        queries.alignment_report,
        queries.repeated_window_report,
        queries.repeated_bytes_report,
    ],
)
def test_block_operators_recover_from_executor_loss(spark, at_scale, small_dir, report):
    assert_survives_executor_loss(
        spark, lambda: report(spark, small_dir).repartition("doc_id")
    )


def test_infilling_is_deterministic_after_executor_loss(spark, at_scale, small_dir):
    report = queries.infilling_report(spark, small_dir)
    assert_survives_executor_loss(spark, lambda: report.repartition("output_sha256"))
