"""Parallel reader for CSV files with multiline quoted fields, using multiple tasks per file.

Spark splits a file at any line, and a task cannot tell whether its split starts inside quotes. A
first pass therefore summarises how each split would end in either case, and chaining the summaries
in file order resolves the quote state of every split. Where a record spans a split boundary, the
surrounding lines (a ``seam``) are shuffled to one partition; no other text is shuffled. The seams
and the remainder of each split all start and end on record boundaries, so one pass over both
reassembles the records.

Each line has two flags: whether it ends inside quotes when it starts outside (``opens``) and when
it starts inside (``stays_open``). If the flags are equal, the line *resets* the quote state to that
value regardless of earlier lines. Otherwise it *toggles* the state or, like any line without a
quote, leaves it unchanged. A line that resets or toggles is a *transition* (the ``turn`` column).
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    explode_outer,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    transform,
    when,
)

from riskloom.sources.inputs import local_table

# A quote opens a quoted field only at the start of the field. Others are literal, as in 5" disk.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf'(?:{_QUOTED_PATTERN}|(?!"))[^,]*+'
_COMPLETE_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

_BOUNDARIES_SCHEMA = (
    "file_name string, split long, old_seam long, seam_end long, new_seam long"
)


class SplitBoundaries(NamedTuple):
    """The line ranges of a split that belong to seams. A seam's ID is its first line number.

    Lines up to ``seam_end`` continue ``old_seam``, which started in an earlier split. Lines from
    ``new_seam`` onwards start a seam that continues in a later split.
    """

    file_name: str
    split: int
    old_seam: int | None
    seam_end: int | None
    new_seam: int | None


@dataclass(frozen=True)
class SplitFiles:
    """The numbered lines of a file or directory, with header positions and split boundaries."""

    lines: DataFrame
    headers: Sequence[int]
    marks: Sequence[SplitBoundaries]
    has_line_breaks: bool

    @classmethod
    def scan(cls, spark: SparkSession, path: str) -> "SplitFiles":
        """Resolve boundaries from one summary row per split. Raise on an unclosed quote."""
        lines = _read_numbered_lines(spark, path)
        summaries = sorted(
            _summarise_splits(lines).collect(), key=lambda summary: summary[:2]
        )
        by_file = groupby(summaries, lambda summary: summary.file_name)
        boundaries = [
            boundary
            for name, group in by_file
            for boundary in _resolve_split_boundaries(name, group)
        ]
        headers = [
            summary.header for summary in summaries if summary.header is not None
        ]
        return cls(
            lines, headers, boundaries, any(summary.opens for summary in summaries)
        )

    @property
    def seams(self) -> int:
        """The number of records that span a split boundary."""
        return sum(boundary.new_seam is not None for boundary in self.marks)

    def records(self) -> DataFrame:
        """Return one ``record_text`` per record, with the file name in ``header_of`` for headers.

        Empty lines between records are skipped.
        """
        is_header = expr(f"n IN ({', '.join(map(str, self.headers)) or 'NULL'})")
        lines = self.lines.withColumn("header_of", when(is_header, col("file_name")))
        if self.marks:
            # Safe to broadcast: at most one small row per split, like Spark's own list of splits.
            boundaries = broadcast(
                local_table(lines.sparkSession, self.marks, _BOUNDARIES_SCHEMA)
            )
            seam_id = expr(
                "if(n >= new_seam, new_seam, if(n <= seam_end, old_seam, NULL))"
            )
            lines = lines.join(boundaries, ["file_name", "split"], "left").withColumn(
                "seam", seam_id
            )
            boundary_lines = lines.filter("seam IS NOT NULL").repartition("seam")
            sorted_lines = boundary_lines.sortWithinPartitions("seam", "split", "n")
            lines = lines.filter("seam IS NULL").union(sorted_lines)
        flagged = _with_quote_flags(lines.select("line", "header_of"))
        return flagged.mapInArrow(
            _reassemble_records, "record_text string, header_of string"
        )


def parse_record_fields(text: Column) -> Column:
    """Parse a CSV record into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        is_quoted = field.startswith('"') & field.rlike(rf"\A{_QUOTED_PATTERN}\z")
        return when(is_quoted, unescaped).otherwise(field)

    raw_fields = regexp_extract_all(
        concat(lit(","), text), lit(f",({_FIELD_PATTERN})"), 1
    )
    return when(text.contains('"'), transform(raw_fields, unquote)).otherwise(
        F.split(text, ",")
    )


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its terminator, split and a unique ``n`` that increases in the split."""
    text_df = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split",
        "concat(value, chr(10)) AS line",
    )
    # Spark sizes splits by the cores available when a scan is planned. Planning the scan only once
    # gives all passes the same splits and line numbers, even if executors are added or removed.
    planned_jdf = spark._jsparkSession.createDataFrame(
        text_df._jdf.rdd(), text_df._jdf.schema()
    )
    line = col("line")
    split_lines = regexp_extract_all(line, lit(r"[^\r\n]*+(?:\r\n?|\n)"), 0)
    lines = explode_outer(when(line.contains("\r"), split_lines).otherwise(array(line)))
    line_number = monotonically_increasing_id()
    return (
        DataFrame(planned_jdf, spark)
        .withColumn("line", lines)
        .withColumn("n", line_number)
    )


def _with_quote_flags(lines: DataFrame) -> DataFrame:
    line = col("line")
    has_quote = line.contains('"')
    flags = {
        "opens": has_quote & ~line.rlike(_COMPLETE_RECORD_PATTERN),
        "stays_open": ~(
            has_quote & concat(lit('"'), line).rlike(_COMPLETE_RECORD_PATTERN)
        ),
    }
    return lines.withColumns(flags)


def _summarise_splits(lines: DataFrame) -> DataFrame:
    """Aggregate the quote state transitions and their positions into one row per split.

    ``settled`` is the state after the last reset, and ``swaps`` counts the toggles since.
    ``first_close`` is the first line that ends outside quotes if it starts inside, and
    ``last_stop`` is the last line that ends outside quotes regardless of how it starts.
    """
    # The ID increments only on rows where it is evaluated, so it numbers the transitions.
    transition_id = when(expr("opens OR NOT stays_open"), monotonically_increasing_id())
    reset_id = "if(opens = stays_open, turn, NULL)"
    agg_exprs = (
        f"max_by(opens, {reset_id}) AS settled",
        f"zeroifnull(max(turn) - coalesce(max({reset_id}), min(turn) - 1)) AS swaps",
        "any(opens) AS opens",
        "min(if(split = 0 AND ascii(line) NOT IN (10, 13), n, NULL)) AS header",
        "min_by(n, turn) AS first_turn",
        "min(if(stays_open, NULL, n)) AS first_close",
        "max(if(opens OR stays_open, NULL, n)) AS last_stop",
        "max_by(n, turn) AS last_turn",
        "max(n) AS last_line",
    )
    by_split = (
        _with_quote_flags(lines)
        .withColumn("turn", transition_id)
        .groupBy("file_name", "split")
    )
    return by_split.agg(*map(expr, agg_exprs))


def _resolve_split_boundaries(
    file_name: str, summaries: Iterable[Row]
) -> Iterator[SplitBoundaries]:
    """Yield the boundaries of each split in a file that starts or ends inside quotes."""
    open_seam = start_offset = None
    for summary in summaries:
        starts_in_quotes = open_seam is not None
        closes_quote = summary.first_close is not None
        if starts_in_quotes and not closes_quote:
            yield SplitBoundaries(
                file_name, summary.split, open_seam, summary.last_line, None
            )
            continue
        base_state = starts_in_quotes if summary.settled is None else summary.settled
        seam_end = summary.first_close if starts_in_quotes else None
        new_seam = (
            _last_record_start(summary, seam_end)
            if base_state != bool(summary.swaps % 2)
            else None
        )
        if starts_in_quotes or new_seam is not None:
            yield SplitBoundaries(
                file_name, summary.split, open_seam, seam_end, new_seam
            )
        open_seam, start_offset = new_seam, summary.split
    if open_seam is not None:
        raise ValueError(
            f"{file_name} never closes a quote that opens at or after byte {start_offset}"
        )


def _last_record_start(summary: Row, seam_end: int | None) -> int:
    """Return the last line known to start a record, in a split that ends inside quotes.

    If the last transition is a toggle, it starts the incomplete record. A reset may fall in the
    middle of that record, so the seam then includes every line after the last known record end.
    """
    if summary.swaps:
        return summary.last_turn
    record_ends = [line for line in (seam_end, summary.last_stop) if line is not None]
    return max(record_ends) + 1 if record_ends else summary.first_turn


def _reassemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate lines into records. The partition must start and end on record boundaries."""
    in_quotes, partial_record = False, ()
    for batch in filter(len, batches):
        lines, headers = batch["line"], batch["header_of"]
        if in_quotes:
            lines, headers = map(
                pa.concat_arrays, zip(partial_record, (lines, headers), strict=True)
            )
        ends_in_quotes = _ends_inside_quotes(batch, in_quotes)
        empty_string = pa.scalar("", lines.type)
        record_starts = np.append(0, np.flatnonzero(~ends_in_quotes) + 1 + in_quotes)
        record_lines = pa.ListArray.from_arrays(
            np.append(record_starts, len(lines)), lines
        )
        texts = pc.binary_join(record_lines, empty_string)
        headers = headers.take(np.minimum(record_starts, len(lines) - 1))
        in_quotes = ends_in_quotes[-1]
        partial_record = (texts[-1:], headers[-1:])
        complete_texts = pc.ascii_rtrim(texts[:-1], "\r\n")
        records = pa.record_batch(
            {"record_text": complete_texts, "header_of": headers[:-1]}
        )
        yield records.filter(pc.not_equal(complete_texts, empty_string))


def _ends_inside_quotes(lines: pa.RecordBatch, starts_in_quotes: bool) -> np.ndarray:
    """Return whether each line ends inside quotes, treating the initial state as a reset."""
    opens = np.append(starts_in_quotes, lines["opens"])
    is_reset = opens == np.append(starts_in_quotes, lines["stays_open"])
    open_count = np.cumsum(opens)
    count_before_reset = np.maximum.accumulate(
        np.where(is_reset, open_count - opens, 0)
    )
    return (open_count - count_before_reset)[1:] % 2 == 1
