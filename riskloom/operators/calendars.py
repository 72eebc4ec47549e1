"""Month-to-month analysis of a ranked state, such as a loan's status.

An entity's monthly rank is the maximum over its rows in that month. Months are encoded as bitmaps,
one per rank and block of months. The bitmaps merge map-side to a fixed size, so a single shuffle
replaces grouping by month and then sorting each entity's months.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    col,
    count,
    explode,
    expr,
    floor,
    getbit,
    lit,
    max_by,
    posexplode_outer,
    row_number,
    sequence,
    shiftrightunsigned,
    when,
)

from riskloom.functions.columns import ColumnOrName, as_column

# The 64th bit of a block repeats the first month of the next one, so that any two consecutive
# months share a bitmap.
_BLOCK_MONTHS = 63


def transition_counts(
    df: DataFrame, key: str, month: str, rank: ColumnOrName, num_ranks: int
) -> DataFrame:
    """Count month-to-month ``transitions`` from rank ``origin`` to rank ``destination``.

    Ranks run from 0 to ``num_ranks - 1``. Transitions across a missing month are not counted.
    """
    exact_rank_exprs = (f"_from_{r} ^ _from_{r + 1}" for r in range(num_ranks - 1))
    months = expr(f"array({', '.join(exact_rank_exprs)}, _from_{num_ranks - 1})").alias(
        "months"
    )
    transition_count = bit_count(
        col("before").bitwiseAND(shiftrightunsigned("after", 1))
    )
    return (
        _build_month_bitmaps(df, key, month, rank, num_ranks)
        .select(months)
        .select("months", posexplode_outer("months").alias("origin", "before"))
        .filter("before != 0")
        .select(
            "origin", "before", posexplode_outer("months").alias("destination", "after")
        )
        .filter(transition_count > 0)
        .groupBy("origin", "destination")
        .agg(F.sum(transition_count).alias("transitions"))
    )


def find_spells(
    df: DataFrame, key: str, month: str, rank: ColumnOrName, num_ranks: int
) -> DataFrame:
    """Find each entity's spells: runs of consecutive months with a rank above 0.

    The outcome is ``ended`` if the next month has rows, ``gap`` if only later months do, and
    ``ongoing`` otherwise.
    """
    month_window = Window.partitionBy(key).orderBy("month")
    nonzero_months = (
        _build_month_bitmaps(df, key, month, rank, num_ranks)
        .withColumn("_last", F.max("_last").over(Window.partitionBy(key)))
        .filter("_from_1 != 0")
        .withColumn("bit", explode(sequence(lit(0), lit(_BLOCK_MONTHS - 1))))
        .filter(getbit("_from_1", "bit") == 1)
        .withColumn("month", (col("_block") * _BLOCK_MONTHS + col("bit")).cast("int"))
    )
    outcome = (
        when(getbit("_from_0", col("bit") + 1) == 1, "ended")
        .when(col("month") < col("_last"), "gap")
        .otherwise("ongoing")
    )
    month_rank = sum((getbit(f"_from_{r}", "bit") for r in range(1, num_ranks)), lit(0))
    # Gaps and islands: month minus row number is constant within a spell, so it serves as an ID.
    spell_id = col("month") - row_number().over(month_window).cast("long")
    return (
        nonzero_months.select(
            key,
            "month",
            spell_id.alias("spell"),
            month_rank.alias("rank"),
            outcome.alias("outcome"),
        )
        .groupBy(key, "spell")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            count("*").cast("int").alias("spell_months"),
            F.max("rank").alias("peak_rank"),
            max_by("outcome", "month").alias("outcome"),
        )
        .drop("spell")
    )


def _build_month_bitmaps(
    df: DataFrame, key: str, month: str, rank: ColumnOrName, num_ranks: int
) -> DataFrame:
    """Return the ``_last`` month and ``_from_{r}`` bitmaps (rank >= r) per entity and block."""
    offset = col(month).cast("long")
    blocks = sequence(
        floor((offset - 1) / _BLOCK_MONTHS), floor(offset / _BLOCK_MONTHS)
    )
    position = (offset - col("_block") * _BLOCK_MONTHS).cast("int")
    bitmaps = (
        expr(f"bit_or(if(_rank >= {r}, _bit, 0)) AS _from_{r}")
        for r in range(num_ranks)
    )
    return (
        df.select(
            key, month, as_column(rank).alias("_rank"), explode(blocks).alias("_block")
        )
        .withColumn("_bit", call_function("shiftleft", lit(1).cast("long"), position))
        .groupBy(key, "_block")
        .agg(F.max(month).alias("_last"), *bitmaps)
    )
