"""Cohorts learned by k-means on standardised columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, avg, col, lit, max_by, sqrt, struct

from riskloom.models.scaling import Scaler, feature_array
from riskloom.sources.inputs import local_table
from riskloom.sources.stored import overwrite_table

Point = Sequence[float]

_MODEL_SCHEMA = (
    "names array<string>, means array<double>, deviations array<double>,"
    " anchors array<array<double>>, centres array<array<double>>"
)


@dataclass(frozen=True)
class Clustering:
    """A fitted k-means model that assigns each row to the cohort of its nearest anchor.

    ``anchors`` are the centroids used for assignment and ``centres`` are the means of the assigned
    rows. They differ only to the extent that k-means has not fully converged.
    """

    scaler: Scaler
    anchors: Sequence[Point]
    centres: Sequence[Point]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str], cohorts: int) -> "Clustering":
        """Fit ``cohorts`` clusters, or one per distinct point if there are fewer points."""
        scaler = Scaler.fit(df.select(feature_array(columns)), columns)
        points = df.select(scaler.standardised().alias("point"))
        if points.isEmpty():
            origin = [0.0] * len(columns)
            return cls(scaler, [origin], [origin])
        kmeans = KMeans(k=cohorts, maxIter=30, tol=0.01, seed=1)
        model = kmeans.fit(points.select(array_to_vector("point").alias("features")))
        anchors = [centre.tolist() for centre in model.clusterCenters()]

        mean_point = array(*(avg(col("point")[axis]) for axis in range(len(columns))))
        while True:
            cohort_stats = (
                points.withColumn("nearest", _nearest_anchor(anchors))
                .groupBy("nearest.cohort_id")
                .agg(
                    mean_point.alias("centre"),
                    F.max("nearest.distance").alias("radius"),
                    max_by("point", "nearest.distance").alias("outermost"),
                )
                .collect()
            )
            cohort_stats.sort()
            anchors = [anchors[cohort.cohort_id] for cohort in cohort_stats]
            widest_cohort = max(cohort_stats, key=lambda cohort: cohort.radius)
            if len(anchors) == cohorts or widest_cohort.radius == 0:
                return cls(scaler, anchors, [cohort.centre for cohort in cohort_stats])
            # K-means can leave a cluster empty; reseed it with the point farthest from its anchor.
            anchors.append(widest_cohort.outermost)

    def assign(self, df: DataFrame) -> DataFrame:
        """Append each row's ``cohort_id`` and its ``centre_distance``."""
        centre = lit([list(centre) for centre in self.centres])[col("cohort_id")]
        axes = range(len(self.scaler.names))
        return (
            df.select("*", self.scaler.standardised().alias("point"))
            .withColumn("cohort_id", _nearest_anchor(self.anchors)["cohort_id"])
            .withColumn(
                "centre_distance", _euclidean_distance([centre[axis] for axis in axes])
            )
            .drop("point")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and its scaler as a single-row Parquet table."""
        scaler = self.scaler
        row = (
            scaler.names,
            scaler.means,
            scaler.deviations,
            self.anchors,
            self.centres,
        )
        overwrite_table(local_table(spark, [row], _MODEL_SCHEMA), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Clustering":
        """Load a model written by ``save``."""
        *scaler_params, anchors, centres = (
            spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        )
        return cls(Scaler(*scaler_params), anchors, centres)


def _euclidean_distance(target: Sequence[float | Column]) -> Column:
    diffs = [col("point")[axis] - coordinate for axis, coordinate in enumerate(target)]
    return sqrt(sum(diff * diff for diff in diffs))


def _nearest_anchor(anchors: Sequence[Point]) -> Column:
    candidates = (
        struct(
            _euclidean_distance(anchor).alias("distance"),
            lit(cohort_id).alias("cohort_id"),
        )
        for cohort_id, anchor in enumerate(anchors)
    )
    return array_min(array(*candidates))
