"""Distributed summation of NumPy vectors computed from Arrow batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_over_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray], length: int
) -> np.ndarray:
    """Sum the vectors of size ``length`` that ``batch_fn`` returns for each Arrow batch of ``df``.

    Each task sums its own batches and Spark sums the partial results element-wise, so only one
    vector is collected to the driver regardless of the number of rows and tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subtotal = sum(map(batch_fn, batches), np.zeros(length))
        indices = np.flatnonzero(subtotal)
        yield pa.record_batch({"slot": indices, "value": subtotal[indices]})

    subtotals = df.mapInArrow(sum_partition, "slot bigint, value double")
    sums = subtotals.groupBy("slot").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(length)
    total[sums["slot"].to_numpy()] = sums["value"].to_numpy()
    return total
