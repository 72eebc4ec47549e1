"""Session defaults and the shared folder that holds checkpoints and default job outputs."""

import math
import pickle
import re
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Prefer a shuffled hash join to a sort-merge join when one side's runtime partitions are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site per expression dominates the planning time of wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Balance reports compress so well that default size-based partitioning would leave local cores idle.
LOCAL_DEFAULTS = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}

ROWS_PER_TASK_SETTING = "spark.riskloom.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000

# Compressed shuffle size of a narrow row, about a twentieth of its in-memory size.
_COMPRESSED_ROW_BYTES = 8
_TASK_COUNT_SETTING = "spark.riskloom.sizedTasks"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the jobs. Their results do not depend on these settings."""
    builder = SparkSession.builder.appName("riskloom").config(map=SESSION_DEFAULTS)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=LOCAL_DEFAULTS)
    return builder.config(map=dict(settings or {})).getOrCreate()


def sized_session(spark: SparkSession, row_count: int) -> SparkSession:
    """Return a session that limits the rows per task for a table of ``row_count`` narrow rows.

    Spark sizes tasks by compressed bytes, so by default one task may sort or hash tens of millions
    of such rows. If the rows per core exceed the limit, return a copy of ``spark`` with more, smaller
    partitions. Tables read through the copy keep its settings; ``spark`` itself is not modified.
    """
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    cores = spark.sparkContext.defaultParallelism
    if row_count <= rows_per_task * cores:
        return spark
    new_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        new_session.conf.set(name, value)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    task_count = math.ceil(row_count / rows_per_task / cores) * cores
    new_session.conf.set(_TASK_COUNT_SETTING, task_count)
    new_session.conf.set(
        "spark.sql.shuffle.partitions", max(task_count, shuffle_partitions)
    )
    partition_bytes = rows_per_task * _COMPRESSED_ROW_BYTES
    limits = {
        "spark.sql.files.maxPartitionBytes": partition_bytes,
        "spark.sql.files.openCostInBytes": partition_bytes // 8,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_bytes,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": partition_bytes // 8,
    }
    for name, limit in limits.items():
        new_session.conf.set(name, min(limit, _parse_byte_size(spark.conf.get(name))))
    return new_session


def get_sized_task_count(df: DataFrame) -> int | None:
    """Return the task count that ``sized_session`` set on the session of ``df``, if any."""
    task_count = df.sparkSession.conf.get(_TASK_COUNT_SETTING, None)
    return int(task_count) if task_count else None


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="riskloom-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared folder."""
    return output_dir or f"{get_shared_folder(spark)}/riskloom-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_if_sized(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` if ``sized_session`` created its session, so it runs in smaller tasks.

    If left lazy and joined to a caller's DataFrame, it would run with the caller's settings.
    """
    return checkpoint(df) if get_sized_task_count(df) else df


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and have Spark clean up its shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        # A DataFrame captures this setting when it is created.
        df_with_cleanup = df.select("*")
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
    return checkpoint(df_with_cleanup)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in threads so their Spark jobs overlap, and return the results."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an instance of a riskloom class to executors that may not have the package."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


@dataclass(frozen=True)
class _PickleByValue:
    """Wrapper that unpickles as ``value``. A plain broadcast pickles its class by reference only."""

    value: object

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)
