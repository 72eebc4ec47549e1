"""Tests for the file and partition layout of the tables written by the history jobs."""

from itertools import groupby

import pyarrow.parquet as pq

from riskloom.plans.borrowers import lookback_backfill
from riskloom.plans.borrowers_sql import LOOKBACK_BACKFILL
from riskloom.plans.history import history_recency_index, prepared_history_table
from riskloom.plans.history_sql import PREPARED_HISTORY_TABLE
from tests.awkward import HOT_APPLICANT
from tests.support import assert_matches_sql, write_table


def test_files_are_clustered_by_applicant_and_sorted_by_recency(
    spark, at_scale, awkward_dir, tmp_path
):
    history_recency_index(spark, awkward_dir, str(tmp_path))
    hot_applicant_file_count = 0
    for path in tmp_path.glob("*/*.parquet"):
        seen = set()
        for applicant, rows in groupby(
            pq.read_table(path).to_pylist(), lambda r: r["sk_id_curr"]
        ):
            recency_indices = [row["recency_index"] for row in rows]
            assert recency_indices == sorted(recency_indices)
            assert applicant not in seen
            seen.add(applicant)
        hot_applicant_file_count += HOT_APPLICANT in seen
    assert hot_applicant_file_count > 1


def test_rerun_overwrites_prepared_history(spark, awkward_dir, small_dir, tmp_path):
    prepared_history_table(spark, small_dir, str(tmp_path))
    output_df = prepared_history_table(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(output_df, awkward_dir, PREPARED_HISTORY_TABLE)


def test_backfill_overwrites_only_requested_partition(spark, awkward_dir, tmp_path):
    lookback_backfill(spark, awkward_dir, str(tmp_path))
    files_before = set(tmp_path.rglob("*.parquet"))
    output_df = lookback_backfill(
        spark, awkward_dir, str(tmp_path), first_month=-3, last_month=-3
    )
    changed_files = files_before ^ set(tmp_path.rglob("*.parquet"))
    assert {path.parent.name for path in changed_files} == {"as_of_month=-3"}
    assert_matches_sql(output_df, awkward_dir, LOOKBACK_BACKFILL)


def test_backfill_clears_stale_partitions(spark, tmp_path):
    write_table(tmp_path, "bureau", [{"sk_id_bureau": 1, "sk_id_curr": 1}])
    for month in (-3, -1):
        write_table(
            tmp_path, "bureau_balance", [{"sk_id_bureau": 1, "months_balance": month}]
        )
        output_df = lookback_backfill(spark, str(tmp_path), str(tmp_path))
    assert sorted(row.as_of_month for row in output_df.collect()) == [-1, 0]
