"""Standardisation of feature columns for use as model inputs."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    greatest,
    least,
    lit,
    posexplode_outer,
    try_divide,
    when,
)

from riskloom.functions.columns import INFINITY, as_double, double_array, is_finite
from riskloom.functions.series import Series

VALUES = "values"


def feature_array(columns: Sequence[str]) -> Column:
    """Assemble ``columns`` into the ``VALUES`` array column that the models read."""
    return double_array(columns).alias(VALUES)


@dataclass(frozen=True)
class Scaler:
    """Standardises features using the mean and sample standard deviation of their finite values.

    Missing values, infinite values and zero-variance features become 0. Results are clipped to
    ``limit`` standard deviations from the mean.
    """

    names: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]
    limit: float = INFINITY

    @classmethod
    def fit(
        cls, df: DataFrame, names: Sequence[str], limit: float = INFINITY
    ) -> "Scaler":
        """Compute each feature's mean and standard deviation in one aggregation over ``VALUES``."""
        value = Series("value")
        moments = (
            df.select(posexplode_outer(VALUES).alias("position", "value"))
            .filter(is_finite("value"))
            .groupBy("position")
            .agg(value.mean(), when(value.is_constant(), 0.0).otherwise(value.std()))
        )
        means, stddevs = np.zeros((2, len(names))).tolist()
        for position, mean, stddev in moments.collect():
            means[position], stddevs[position] = mean, stddev
        return cls(list(names), means, stddevs, limit)

    def standardised(self) -> Column:
        """Return an array column of standardised features, read from the columns in ``names``."""
        features = []
        for name, mean, stddev in zip(
            self.names, self.means, self.deviations, strict=True
        ):
            scaled = try_divide(as_double(name) - mean, lit(stddev))
            clipped = least(greatest(scaled, lit(-self.limit)), lit(self.limit))
            features.append(when(is_finite(scaled), clipped).otherwise(0.0))
        return array(*features)

    def transform(self, values: pa.ListArray) -> np.ndarray:
        """Convert a batch of ``VALUES`` to a standardised matrix."""
        raw = values.flatten().to_numpy(zero_copy_only=False)
        return self.scale(raw.reshape(-1, len(self.names)))

    def scale(self, raw: np.ndarray) -> np.ndarray:
        """Standardise a matrix with one column per feature."""
        stddevs = np.asarray(self.deviations)
        is_valid = np.isfinite(raw) & (stddevs > 0)
        scaled = np.divide(
            raw - self.means, stddevs, out=np.zeros_like(raw), where=is_valid
        )
        return scaled.clip(-self.limit, self.limit)
