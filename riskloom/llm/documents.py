"""Helpers for reading corpus tables and preserving passthrough columns across an operator."""

from collections.abc import Callable, Mapping
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, lit, struct, xxhash64

from riskloom.functions.columns import as_column
from riskloom.sources import folders

SPANS = "array<struct<start: long, end: long>>"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``{name}.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_or_materialize(
    spark: SparkSession, path: str, version: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Read the committed table for ``version``, materializing it with ``build_df`` if missing.

    Each attempt writes a new Parquet folder inside ``path``, so nothing is ever overwritten.
    """
    for attempt in count(1):
        folder = f"{path}/{version}-{attempt}"
        if not folders.exists(spark, folder):
            build_df().write.parquet(folder)
            folders.mark_committed(spark, folder)
        if folders.is_committed(spark, folder):
            return spark.read.parquet(folder)


def pack_passthrough_columns(df: DataFrame, **input_types: str) -> DataFrame:
    """Cast the columns in ``input_types`` and pack all others into the ``stowed`` struct.

    This prevents name collisions between an operator's intermediate columns and the caller's.
    """
    aliases = {i: f"c{i}" for i, _ in _get_passthrough_columns(df, input_types)}
    return df.toDF(*(aliases.get(i, name) for i, name in enumerate(df.columns))).select(
        *(col(name).cast(dtype).alias(name) for name, dtype in input_types.items()),
        struct(*aliases.values() or [lit(True).alias("nothing")]).alias("stowed"),
    )


def restore_passthrough_columns(
    df: DataFrame, original_df: DataFrame, results: Mapping[str, Column | str]
) -> DataFrame:
    """Restore the columns of ``original_df`` and append ``results``, replacing same-named columns.

    ``results`` must include every input column named in the ``pack_passthrough_columns`` call.
    """
    restored = {
        i: col(f"stowed.c{i}").alias(name)
        for i, name in _get_passthrough_columns(original_df, results)
    }
    result_columns = {
        name: as_column(value).alias(name) for name, value in results.items()
    }
    columns = [
        restored[i] if i in restored else result_columns.pop(name.lower())
        for i, name in enumerate(original_df.columns)
    ]
    return df.select(*columns, *result_columns.values())


def row_key() -> Column:
    """Build a key from ``doc_id`` and a hash of id and text, to handle null or duplicate ids."""
    return struct("doc_id", xxhash64("doc_id", "text").alias("row_hash")).alias("row")


def total_span_length(spans: Column | str) -> Column:
    """Sum the span lengths in a ``SPANS`` array."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )


def _get_passthrough_columns(df: DataFrame, excluded: Mapping) -> list[tuple[int, str]]:
    return [
        (i, name) for i, name in enumerate(df.columns) if name.lower() not in excluded
    ]
