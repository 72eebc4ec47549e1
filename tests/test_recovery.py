"""Test that salted joins, slices and file splits return the same rows after shuffle data loss."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, udf

from riskloom.operators.joins import join_history_to_accounts
from riskloom.operators.ordering import recency_index
from riskloom.plans.history_features import history_features
from riskloom.sources.csv_files import scan_csv
from tests.lost_executors import assert_survives_executor_loss
from tests.support import session_settings
from tests.test_csv_splits import SMALL_SPLITS_CONF, write_notes_file
from tests.test_joins import create_skewed_df


def test_recovery_check_detects_nondeterministic_salt(spark, at_scale):
    salt = udf(lambda: random.SystemRandom().randrange(100), "int").asNondeterministic()
    salted_df = (
        spark.range(0, 2000, 1, 4).withColumn("salt", salt()).repartition("salt")
    )
    with pytest.raises(AssertionError, match="other rows"):
        assert_survives_executor_loss(spark, lambda: salted_df.groupBy("id").count())


def test_salted_join_survives_executor_loss(spark, at_scale):
    history, accounts = (
        create_skewed_df(spark, 900, 3, name).repartition(name)
        for name in ("report", "owner")
    )

    def aggregate_reports_by_owner():
        joined_df = join_history_to_accounts(history, accounts, "key")
        return joined_df.groupBy("owner").agg(count("report"), F.sum("report"))

    assert_survives_executor_loss(spark, aggregate_reports_by_owner)


def test_recency_index_across_slices_survives_executor_loss(spark, at_scale):
    history = create_skewed_df(spark, 3000, 2, "month")
    assert_survives_executor_loss(
        spark, lambda: recency_index(history, "key", "month", [])
    )


def test_csv_records_spanning_splits_survive_executor_loss(spark, at_scale, tmp_path):
    path = write_notes_file(tmp_path)
    with session_settings(spark, SMALL_SPLITS_CONF):
        assert_survives_executor_loss(
            spark, lambda: scan_csv(spark, path).repartition("id")
        )


def test_history_features_with_hot_keys_survive_executor_loss(
    spark, at_scale, awkward_dir
):
    assert_survives_executor_loss(spark, lambda: history_features(spark, awkward_dir))
