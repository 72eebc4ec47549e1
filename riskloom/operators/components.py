"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from riskloom.operators.joins import salted_join
from riskloom.session import checkpoint_and_release


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row.

    ``edges`` has two columns of the same orderable type. Even a long chain converges in a
    polylogarithmic number of steps. Adjacency lists are never collected, so a single high-degree
    node can safely account for most of the edges.
    """
    endpoints = edges.columns
    edges = edges.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    edges = checkpoint_and_release(edges.filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint_and_release(_run_star_contraction(edges))
    return edges.toDF("node", "root")


def _run_star_contraction(edges: DataFrame) -> DataFrame:
    """Run one large-star step followed by one small-star step.

    Large-star replaces each edge's lower endpoint with its smallest lower neighbour, if any.
    Small-star links each node and its lower neighbours to the smallest of them.
    """
    large_star = salted_join(edges, _min_neighbours(edges, "low"), ["low"], "left")
    large_star = large_star.select("high", coalesce("least", "low").alias("low"))
    joined = salted_join(
        large_star, _min_neighbours(large_star, "high"), ["high"], key_rows=edges
    )
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    """Return each node, as ``node_col``, with its smallest lower neighbour."""
    return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "least")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or linked to exactly one root."""
    roles = edges.selectExpr("stack(2, high, 1, 0, low, 0, 1) AS (node, ties, is_root)")
    role_counts = roles.groupBy("node").agg(
        (F.sum("ties") + F.max("is_root")).alias("roles")
    )
    return role_counts.filter("roles > 1").count() == 0
