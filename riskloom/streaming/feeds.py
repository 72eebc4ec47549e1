"""Helpers for running streaming jobs on file sources."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.tables import nan_to_null
from riskloom.sources.folders import is_folder
from riskloom.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a streaming job.

    With an ``interval``, such as ``"1 minute"``, the job polls until it is stopped. Without one, it
    processes the available files and returns.
    """

    files_per_batch: int | None = None
    interval: str | None = None

    def read(self, spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
        """Read an input table as a file stream, oldest file first, converting NaN to null."""
        reader = spark.readStream.schema(SCHEMAS[table_name])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        path = f"{data_dir}/{table_name}.parquet"
        if not is_folder(spark, path):
            # The file stream source accepts a single file only as a glob pattern.
            path = f"{data_dir}/{{{table_name}}}.parquet"
        return nan_to_null(reader.parquet(path))

    def run(
        self,
        stream: DataFrame,
        job_dir: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> None:
        """Call ``process_batch`` per micro-batch, resuming from the checkpoint in ``job_dir``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
        query = writer.option("checkpointLocation", f"{job_dir}/progress").start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


AVAILABLE_NOW = Pace()
