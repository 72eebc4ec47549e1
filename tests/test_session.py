"""Test how checkpoint and default output folders are resolved."""

from unittest.mock import Mock

import pytest

from riskloom.models.scaling import Scaler
from riskloom.session import broadcast_object, resolve_output_folder, get_shared_folder
from tests.support import assert_loads_without_the_package


def session_stub(master, checkpoint_dir=None):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_folder():
    spark = session_stub("yarn", "hdfs:///shared/")
    assert get_shared_folder(spark) == "hdfs:///shared"
    assert resolve_output_folder(spark).startswith("hdfs:///shared/")
    assert resolve_output_folder(spark) != resolve_output_folder(spark)
    assert resolve_output_folder(spark, "/chosen") == "/chosen"


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session_stub("yarn"))


def test_local_session_falls_back_to_temporary_folder():
    spark = session_stub("local[2]")
    folder = get_shared_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with(folder)


def test_broadcast_object_deserialises_without_package(spark):
    broadcast = broadcast_object(spark, Scaler(["a"], [1.0], [2.0]))
    assert broadcast.value.deviations == [2.0]
    assert_loads_without_the_package(broadcast)
