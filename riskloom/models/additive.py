"""Ridge regression on categorical keys: one additive effect per key value."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, inline, lit, struct

from riskloom.functions.columns import all_not_null
from riskloom.operators.joins import Lookup
from riskloom.session import checkpoint


def additive_effects(
    df: DataFrame,
    keys: Sequence[str],
    target_column: str,
    penalty: float,
    tolerance: float = 1e-10,
) -> DataFrame:
    """Fit one additive effect per key value to the mean-centred ``target_column``.

    Minimises the sum of squared errors plus ``penalty`` times the sum of squared effects. One scan
    aggregates the rows into the normal equations, which stay in Spark and are solved by conjugate
    gradients until every effect is within ``tolerance`` of the exact solution.
    """
    if len(keys) < 2 or penalty <= 0 or tolerance <= 0:
        raise ValueError(
            "effects need two or more keys, and a positive penalty and tolerance"
        )
    group_totals = checkpoint(
        df.filter(all_not_null([*keys, target_column]))
        .groupBy(*keys)
        .agg(count("*").alias("members"), F.sum(target_column).alias("total"))
    )
    global_mean = group_totals.agg(F.sum("total") / F.sum("members")).scalar()
    levels = Lookup.of(
        group_totals.withColumn("excess", col("total") - col("members") * global_mean)
        .withColumn("level", explode(array(*map(_level_struct, keys))))
        .groupBy("level")
        .agg(F.sum("members").alias("members"), F.sum("excess").alias("excess"))
    )
    level_pairs = [
        struct(
            _level_struct(first).alias("level"), _level_struct(second).alias("other")
        )
        for first, second in permutations(keys, 2)
    ]
    cooccurrences = checkpoint(
        group_totals.select("members", inline(array(*level_pairs)))
        .groupBy("level", "other")
        .agg(F.sum("members").alias("shared"))
    )
    return _solve_conjugate_gradient(levels, cooccurrences, penalty, tolerance).select(
        "level.*", "members", "effect"
    )


def _level_struct(key: str) -> Column:
    return struct(
        lit(key).alias("key_name"), col(key).cast("string").alias("key_value")
    )


def _solve_conjugate_gradient(
    levels: Lookup, cooccurrences: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    """Solve the normal equations by Jacobi-preconditioned conjugate gradients.

    Uses the Chronopoulos and Gear (1989) variant, with one join and one sum per iteration. All
    eigenvalues are at least ``penalty``, so the residual norm divided by it bounds the error.
    """
    residual = col("excess")
    preconditioned = residual / (col("members") + penalty)
    preconditioned_matvec = residual + col("pull")
    dot_products = [
        F.sum(residual * residual),
        F.sum(preconditioned * residual),
        F.sum(preconditioned * preconditioned_matvec),
    ]

    state = levels.table.withColumns(
        dict.fromkeys(["effect", "direction", "image"], lit(0.0))
    )
    previous_gamma = alpha = float("inf")
    while True:
        preconditioned_df = state.select(
            col("level").alias("other"), preconditioned.alias("x")
        )
        off_diagonal_terms = (
            replace(levels, table=preconditioned_df)
            .attach(cooccurrences, ["other"], "inner")
            .groupBy("level")
        )
        state = checkpoint(
            state.join(off_diagonal_terms.agg(expr("sum(shared * x) AS pull")), "level")
        )
        squared_norm, gamma, delta = state.agg(*dot_products).first()
        if not (squared_norm or 0.0) > (tolerance * penalty) ** 2:
            return state
        beta = gamma / previous_gamma
        previous_gamma = gamma
        alpha = gamma / (delta - beta * gamma / alpha)
        direction = preconditioned + beta * col("direction")
        direction_matvec = preconditioned_matvec + beta * col("image")
        state = state.select(
            "level",
            "members",
            (residual - alpha * direction_matvec).alias("excess"),
            (col("effect") + alpha * direction).alias("effect"),
            direction.alias("direction"),
            direction_matvec.alias("image"),
        )
