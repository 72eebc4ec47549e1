"""Deduplicate logged conversation snapshots and render them as training texts.

A chat service logs the full history with every request, so most logged conversations are a prefix
of a longer one. A rolling hash over the turns gives every prefix a key. An anti-join on those keys
keeps the maximal conversations, and only those are rendered.

The input has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
ignored. Rows with a null ``conv_id`` are dropped. ``turn`` is only a sort key: nulls sort last, and
ties are broken in an arbitrary but deterministic order. Duplicate rows count once. A null role
becomes ``unknown`` and a null text becomes an empty string. Texts are never truncated, and empty
input produces empty output.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    floor,
    isnotnull,
    isnull,
    length,
    lit,
    replace,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from riskloom.llm.documents import SPANS
from riskloom.operators.joins import Lookup
from riskloom.operators.ordering import (
    running_totals,
    unbounded_frame,
    cumulative_frame,
)
from riskloom.session import checkpoint_and_release

# Each lane of the rolling hash is a running sum of 32-bit hashes of a turn and its position.
_LANES = [f"lane{i}" for i in range(4)]

TURNS_PER_PART = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``start``, role, newline, text, ``end``, newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def header(self, role: Column) -> Column:
        """Render the start marker and role line that precede a turn's text."""
        return concat(lit(self.start), self._defuse(role), lit("\n"))

    def body(self, text: Column) -> Column:
        """Render a turn's text and end marker, which form the training target."""
        return concat(self._defuse(text), lit(self.end))

    def _defuse(self, text: Column) -> Column:
        """Escape markers in the content by inserting a space, to prevent turn injection."""
        for marker in (self.start, self.end):
            text = replace(text, lit(marker), lit(f"{marker[:1]} {marker[1:]}"))
        return text


def get_maximal_conversations(chat_log: DataFrame) -> DataFrame:
    """Return the conversations that are not a prefix of a longer one.

    Among duplicates, the smallest id is kept. Returns ``conv_id``, ``n_turns`` and ``n_copies``.
    """
    return _Outline.of(_prepare_turns(chat_log, ChatTemplate()), TURNS_PER_PART).maximal


def format_chats(
    chat_log: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the conversations from ``get_maximal_conversations`` as ``text`` and ``trained_spans``.

    The spans define the loss mask: half-open character ranges in ``text`` that cover the trained
    roles' texts and end markers.

    To bound row size, a conversation with more than ``turns_per_part`` turns is split into
    ``n_parts`` rows, indexed from 0 by ``part``. Concatenating them in order gives the full text.
    Spans are relative to their part, which starts at ``char_offset`` in the full text. Later parts
    lack the preceding context, so concatenate or window the parts before training on them.
    """
    turns = _prepare_turns(chat_log, template)
    outline = _Outline.of(turns, turns_per_part)
    single_part_cols = {"part": lit(0).cast("long"), "char_offset": lit(0).cast("long")}
    assigned = outline.short(turns).withColumns(single_part_cols)
    if outline.long_turns is not None:
        part = floor((col("position") - 1) / turns_per_part).alias("part")
        part_lookup = Lookup.of(
            outline.long_turns.select("conv_id", "key", part, "char_offset")
        )
        long_turns = outline.long_ids.attach(turns, ["conv_id"], "left_semi")
        assigned = assigned.unionByName(
            part_lookup.attach(long_turns, ["conv_id", "key"], "inner")
        )

    # Rows are deduplicated map-side before this shuffle, the only one most texts go through.
    part_key = struct("conv_id", "part").alias("row")
    parts = assigned.groupBy(part_key).agg(
        F.min("char_offset").alias("char_offset"),
        sort_array(collect_set(struct("key", "header", "body", "trained"))).alias(
            "pieces"
        ),
    )
    maximal = outline.maximal.withColumn(
        "n_parts", ceil(col("n_turns") / turns_per_part)
    )
    maximal = maximal.withColumn("part", expr("explode(sequence(0, n_parts - 1))"))
    rendered = transform(
        "pieces", lambda turn: concat(turn.header, turn.body, lit("\n"))
    )
    return parts.join(maximal.select("*", part_key).hint("shuffle_hash"), "row").select(
        *outline.maximal.columns,
        "part",
        "n_parts",
        "char_offset",
        array_join(rendered, "").alias("text"),
        _build_trained_spans("pieces").alias("trained_spans"),
    )


def _prepare_turns(chat_log: DataFrame, template: ChatTemplate) -> DataFrame:
    """Render each turn and add a ``key`` that identifies and orders it within its conversation."""
    role = coalesce(col("role").cast("string"), lit("unknown"))
    text = coalesce(col("text").cast("string"), lit(""))
    digest = unhex(substring(sha2(concat(sha2(role, 256), text), 256), 1, 32))
    return chat_log.filter(isnotnull("conv_id")).select(
        "conv_id",
        struct(
            isnull("turn").alias("unnumbered"), "turn", digest.alias("digest")
        ).alias("key"),
        template.header(role).alias("header"),
        template.body(text).alias("body"),
        role.isin(list(template.trained_roles)).alias("trained"),
    )


@dataclass(frozen=True)
class _Outline:
    """Metadata computed without shuffling any text: the ``maximal`` conversations, plus the ids
    and turn positions of any conversations that are too long for one task."""

    maximal: DataFrame
    long_ids: Lookup
    long_turns: DataFrame | None

    @classmethod
    def of(cls, turns: DataFrame, max_turns: int) -> "_Outline":
        n_chars = (length("header") + length("body") + 1).alias("chars")
        deduped = checkpoint_and_release(
            turns.select("conv_id", "key", n_chars).distinct()
        )
        turn_counts = deduped.groupBy("conv_id").count()
        long_ids = Lookup.of(
            turn_counts.filter(col("count") > max_turns).select("conv_id")
        )
        if long_ids.table.isEmpty():
            long_turns = None
            prefixes = _with_prefix_hashes(deduped, _small_group_running_totals)
        else:
            long_turns = _with_prefix_hashes(
                long_ids.attach(deduped, ["conv_id"], "left_semi"), running_totals
            )
            short_turns = long_ids.attach(deduped, ["conv_id"], "left_anti")
            prefixes = _with_prefix_hashes(
                short_turns, _small_group_running_totals
            ).union(long_turns)
        return cls(
            checkpoint_and_release(_select_maximal(prefixes)), long_ids, long_turns
        )

    def short(self, turns: DataFrame) -> DataFrame:
        """Return the turns of conversations that are not in ``long_ids``."""
        if self.long_turns is None:
            return turns
        return self.long_ids.attach(turns, ["conv_id"], "left_anti")


def _with_prefix_hashes(
    turns: DataFrame, accumulate: Callable[..., DataFrame]
) -> DataFrame:
    """Add each turn's 1-based ``position`` and ``prefix``, the rolling hash through that turn."""
    totals = accumulate(
        turns.withColumn("n", lit(1)), ["conv_id"], ["key"], ["n", "chars"]
    )
    numbered = totals.selectExpr(
        "conv_id",
        "key",
        "n_so_far AS position",
        "n_total AS n_turns",
        "chars_so_far - chars AS char_offset",
        *(
            f"shiftright(xxhash64('{lane}', n_so_far, key.digest), 32) AS {lane}"
            for lane in _LANES
        ),
    )
    prefix = struct("position", *(f"{lane}_so_far" for lane in _LANES)).alias("prefix")
    hashed = accumulate(numbered, ["conv_id"], ["key"], _LANES)
    return hashed.select("conv_id", "key", "position", "n_turns", "char_offset", prefix)


def _small_group_running_totals(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], sums: Sequence[str]
) -> DataFrame:
    """Compute ``running_totals`` with plain window functions, for groups known to be small."""
    window = Window.partitionBy(*keys).orderBy(*order)
    frames = {"so_far": cumulative_frame(window), "total": unbounded_frame(window)}
    return df.withColumns(
        {
            f"{name}_{suffix}": F.sum(name).over(frames[suffix])
            for name in sums
            for suffix in frames
        }
    )


def _select_maximal(prefixes: DataFrame) -> DataFrame:
    proper_prefixes = prefixes.filter("position < n_turns").select("prefix").distinct()
    return (
        prefixes.filter("position = n_turns")
        .groupBy("prefix")
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_copies"))
        .join(proper_prefixes, "prefix", "left_anti")
        .select("conv_id", col("prefix.position").alias("n_turns"), "n_copies")
    )


def _build_trained_spans(turns_col: str) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc.offset + length(turn.header)
        end = start + length(turn.body)
        span = array(struct(start, end)).cast(SPANS)
        spans = when(turn.trained, concat(acc.spans, span)).otherwise(acc.spans)
        return struct((end + 1).alias("offset"), spans.alias("spans"))

    initial = struct(
        lit(0).cast("long").alias("offset"), array().cast(SPANS).alias("spans")
    )
    return aggregate(turns_col, initial, add_turn, lambda acc: acc.spans)
