"""Pair each document with the next one, without sorting the corpus in a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    from_json,
    get,
    inline,
    isnull,
    lead,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

_SLICES_PER_PARTITION = 16


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``next_text``, the next document's text by ascending id.

    The last row wraps around to the first. Null texts become empty strings, null ids sort last, and
    a hash of the text breaks ties. Rows are range-partitioned into slices that each start at a
    known boundary row. That row is also replicated to the previous slice, so the texts are shuffled
    once and each window partition holds only one slice.

    Boundaries are sampled from the ids. Texts are read to compute them only if the sample shows an
    id so skewed that its rows must also be split across slices.
    """
    df = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fraction = min(_SLICES_PER_PARTITION * num_partitions / max(docs.count(), 1), 1.0)
    sample_df = df.sample(fraction=fraction, seed=1)
    has_ties = not sample_df.groupBy("doc_id").count().filter("count > 1").isEmpty()
    tiebreaker = xxhash64("text") if has_ties else lit(0)
    key = struct(
        isnull("doc_id").alias("last"), "doc_id", tiebreaker.alias("tie")
    ).alias("key")

    bounds_df = sample_df.select(key).union(df.agg(F.min(key)))
    bounds = sort_array(collect_set("key"))
    num_slices, bounds_json = bounds_df.agg(size(bounds), to_json(bounds)).first()
    bounds = from_json(lit(bounds_json), f"array<{bounds_df.dtypes[0][1]}>")

    primary = struct(col("own").alias("slice"), lit(False).alias("guest"))
    previous_slice = pmod(col("own") - 1, max(num_slices, 1))
    replica = struct(previous_slice.alias("slice"), lit(True).alias("guest"))
    is_boundary = get(bounds, col("own")) == col("key")
    assigned_df = df.select("*", key).withColumn(
        "own", _bisect_last_at_most(bounds, num_slices, col("key"))
    )
    target_slices = when(is_boundary, array(primary, replica)).otherwise(array(primary))
    exploded_df = assigned_df.select("*", inline(target_slices))
    slice_window = Window.partitionBy("slice").orderBy("guest", "key", xxhash64("text"))
    paired_df = exploded_df.withColumn(
        "next_text", lead("text").over(slice_window)
    ).filter("NOT guest")
    return paired_df.select("doc_id", "text", "next_text")


def _bisect_last_at_most(values: Column, count: int, key: Column) -> Column:
    """Binary search ``count`` sorted values for the index of the last value <= ``key``."""
    steps = lit([1 << bit for bit in reversed(range(count.bit_length() + 1))])

    def advance(index: Column, step: Column) -> Column:
        return when(get(values, index + step) <= key, index + step).otherwise(index)

    return aggregate(steps, lit(0), advance)
