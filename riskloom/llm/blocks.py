"""Partition a corpus into blocks of a few megabytes for multi-pass operators.

The texts are shuffled once. Every pass groups by the same column, so Spark reuses that shuffle, and
only small per-block messages are exchanged between passes; see ``key_exchange``. Passes that do not
need the full text use a checkpointed ``Digest`` of each block instead.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    unhex,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from riskloom.llm import ragged
from riskloom.llm.documents import pack_passthrough_columns
from riskloom.llm.key_exchange import MESSAGE_SCHEMA, Answers, KeyExchange, pack, unpack
from riskloom.llm.texts import ROW_OVERHEAD, Texts
from riskloom.operators.joins import Lookup, salted_join
from riskloom.session import checkpoint, checkpoint_and_release

# A Python worker needs about 40 times this much memory. Larger blocks mean fewer, larger messages.
BLOCK_BYTES = 4 << 20

# Sentinel for a null doc_id, so that those documents sort last.
MAX_DOC_ID = np.iinfo(np.int64).max

Columns = Mapping[str, np.ndarray | pa.Array | pa.ChunkedArray]


@dataclass(frozen=True)
class Block:
    """The rows of one block, in the same order in every pass, with duplicates last."""

    number: int
    rows: pa.Table

    @classmethod
    def of(cls, rows: pa.Table) -> "Block":
        """Build a block by sorting the rows of one group."""
        sort_keys = [("is_copy", "ascending"), ("row_hash", "ascending")]
        return cls(rows["block"][0].as_py(), rows.sort_by(sort_keys))

    @property
    def ids(self) -> np.ndarray:
        """Each row's ``doc_id``, with nulls replaced by ``MAX_DOC_ID``."""
        return self.rows["doc_id"].fill_null(MAX_DOC_ID).to_numpy()

    @property
    def is_copy(self) -> np.ndarray:
        """Whether each row is flagged as an exact duplicate of a text with a smaller id."""
        return self.rows["is_copy"].to_numpy()

    def texts(self) -> Texts:
        """Return all texts in the block."""
        return Texts.of(self.rows["text"])

    def originals(self) -> Texts:
        """Return the texts not flagged as duplicates, at the same indices as in ``texts()``."""
        return Texts.of(self.rows["text"][: int((~self.is_copy).sum())])

    def null_where_no_text(self, values: pa.Array) -> pa.ChunkedArray:
        """Return the per-row ``values``, set to null wherever the row's text is null."""
        return pc.if_else(
            self.rows["text"].is_valid(), values, pa.scalar(None, values.type)
        )


@dataclass(frozen=True)
class Digest:
    """A block summary: named integer arrays, plus the block's ``rows`` without their texts."""

    number: int
    rows: pa.Table
    packed: Mapping[str, bytes]

    @classmethod
    def of(cls, table: pa.Table) -> "Digest":
        """Deserialise a digest from its single-row table."""
        block_id, rows, names, arrays = (column[0] for column in table.columns)
        packed = dict(zip(names.as_py(), arrays.as_py(), strict=True))
        return cls(block_id.as_py(), pa.Table.from_struct_array(rows.values), packed)

    def __getitem__(self, name: str) -> np.ndarray:
        return unpack(self.packed[name])[0]


@dataclass(frozen=True)
class BlockedCorpus:
    """Documents with ``block``, ``doc_id``, ``text`` and the passthrough columns in ``stowed``.

    ``has_crowds`` indicates skew: some (id, text) pair repeats often enough to overflow a block.
    """

    rows: DataFrame
    blocks: int
    has_crowds: bool
    kind: type[Block] | type[Digest] = Block

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        block_bytes: int,
        flag_copies: bool = False,
        any_ids: bool = False,
    ) -> "BlockedCorpus":
        """Measure ``docs`` and hash-partition them by id and text, spreading out duplicate texts.

        Skewed rows are salted individually. Block assignment does not affect any result. Ids are
        cast to long unless ``any_ids`` is set, for callers that only pass them through.
        """
        id_type = docs.select("doc_id").dtypes[0][1] if any_ids else "long"
        rows = pack_passthrough_columns(docs, doc_id=id_type, text="string")
        rows = rows.withColumn("row_hash", xxhash64("doc_id", "text"))
        rows = rows.withColumn("lot", col("row_hash"))
        summary = (
            checkpoint(_summarise_rows(rows)) if flag_copies else _summarise_rows(rows)
        )
        key_stats = summary.groupBy("row_hash").agg(
            F.sum("bytes").alias("size"),
            (F.sum("bytes") - F.max("bytes") > block_bytes).alias("is_crowd"),
        )
        size, n_hot_keys = key_stats.agg(
            zeroifnull(F.sum("size")), count_if("is_crowd")
        ).first()
        if n_hot_keys:
            hot_keys = Lookup.of(key_stats.where("is_crowd").select("row_hash"))
            salted = _with_tie_breakers(
                hot_keys.attach(rows, ["row_hash"], "left_semi")
            )
            rows = hot_keys.attach(rows, ["row_hash"], "left_anti").unionByName(salted)
            summary = hot_keys.attach(summary, ["row_hash"], "left_anti")
            summary = summary.unionByName(_summarise_rows(salted))
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        n_blocks = max(math.ceil(size / block_bytes), parallelism)
        block = pmod("lot", lit(n_blocks)).cast("int").alias("block")

        rows = rows.select(block, "*").drop("lot")
        if not flag_copies:
            return cls(rows.withColumn("is_copy", lit(False)), n_blocks, n_hot_keys > 0)
        duplicates = (
            _find_duplicate_rows(summary)
            .groupBy(block)
            .agg(collect_set("row_hash").alias("copies"))
        )
        is_copy = coalesce(array_contains("copies", col("row_hash")), lit(False))
        flagged = rows.join(duplicates.hint("shuffle_hash"), "block", "left")
        return cls(
            flagged.withColumn("is_copy", is_copy).drop("copies"),
            n_blocks,
            n_hot_keys > 0,
        )

    def scan(self, func: Callable[..., Columns], schema: str | StructType) -> DataFrame:
        """Apply ``func`` to each block and return the resulting rows."""
        output_schema = _parse_schema(schema)
        block_cls = self.kind

        def process_block(rows: pa.Table) -> pa.Table:
            return to_arrow_table(func(block_cls.of(rows)), output_schema)

        def process_digests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    yield from process_block(pa.table(batch.slice(i, 1))).to_batches()

        if block_cls is Digest:
            return self.rows.mapInArrow(process_digests, output_schema)
        return self.rows.groupBy("block").applyInArrow(process_block, output_schema)

    def revisit(
        self,
        messages: DataFrame,
        func: Callable[..., Columns],
        schema: str | StructType,
    ) -> DataFrame:
        """Cogroup each block with its ``messages``, apply ``func`` and return the resulting rows."""
        output_schema = _parse_schema(schema)
        block_cls = self.kind
        cogrouped = self.rows.groupBy("block").cogroup(messages.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda rows, msgs: to_arrow_table(
                func(block_cls.of(rows), msgs), output_schema
            ),
            output_schema,
        )

    def annotate(
        self, messages: DataFrame, func: Callable[..., Columns], schema: str
    ) -> DataFrame:
        """Like ``revisit``, but return one result per row alongside ``doc_id`` and ``stowed``."""
        passthrough = self._carried()
        return self.revisit(
            messages,
            lambda block, msgs: {c: block.rows[c] for c in passthrough.names}
            | func(block, msgs),
            StructType([*passthrough, *_parse_schema(schema)]),
        )

    def digested(
        self, func: Callable[[Block], Columns], schema: str = ""
    ) -> "BlockedCorpus":
        """Checkpoint the output of ``func`` for each block as a ``Digest`` and drop the texts.

        Outputs named in ``schema`` become additional row columns. All others must be integer
        arrays, of any length.
        """
        row_schema = StructType(
            [*self._carried(), *(_parse_schema(schema) if schema else [])]
        )

        def build_digest(block: Block) -> Columns:
            outputs = {name: block.rows[name] for name in ("doc_id", "stowed")} | func(
                block
            )
            rows = (
                to_arrow_table(outputs, row_schema).to_struct_array().combine_chunks()
            )
            array_names = [name for name in outputs if name not in row_schema.names]
            return {
                "block": [block.number],
                "rows": ragged.to_lists([0, len(rows)], rows),
                "names": [array_names],
                "arrays": [
                    [pack(outputs[name].astype(np.int64)[None]) for name in array_names]
                ],
            }

        fields = _parse_schema("block int").add("rows", ArrayType(row_schema))
        fields = StructType(
            [*fields, *_parse_schema("names array<string>, arrays array<binary>")]
        )
        return replace(
            self,
            rows=checkpoint_and_release(self.scan(build_digest, fields)),
            kind=Digest,
        )

    def count_keys(self, key_func: Callable[[Block], np.ndarray]) -> DataFrame:
        """Count 64-bit hashes across the corpus and return messages for ``KeyCounts`` to read.

        Only the upper bits of each key are sent; the number of bits grows with the block count.
        Keys that collide on those bits are counted together, so about one count in 5,000 is too
        high. Counts are never too low.
        """
        counter = KeyCounts(self.blocks)
        exchange = KeyExchange(self.blocks)

        def send_counts(block: Block) -> pa.Table:
            return exchange.send(block.number, *counter.tally(key_func(block)))

        return exchange.answers(self.scan(send_counts, MESSAGE_SCHEMA))

    def _carried(self) -> StructType:
        if self.kind is Digest:
            return self.rows.schema["rows"].dataType.elementType
        return self.rows.select("doc_id", "stowed").schema


@dataclass(frozen=True)
class KeyCounts:
    """The per-block steps of ``BlockedCorpus.count_keys``."""

    blocks: int

    def tally(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's distinct keys and their counts in ``KeyExchange`` input format."""
        distinct, counts = np.unique(self._shorten(keys), return_counts=True)
        return distinct[None], counts[None]

    def read(self, messages: pa.Table, keys: np.ndarray) -> np.ndarray:
        """Return the corpus-wide count for each of the block's ``keys``."""
        keys, (totals,) = self._shorten(keys), Answers.of(messages).values
        sorted_keys = np.sort(keys)
        repeated_keys = sorted_keys[ragged.run_bounds(sorted_keys)[:-1][totals > 1]]
        indices = pc.index_in(keys, pa.array(repeated_keys)).fill_null(
            len(repeated_keys)
        )
        return np.append(totals[totals > 1], 1)[indices.to_numpy()]

    def _shorten(self, keys: np.ndarray) -> np.ndarray:
        """Zero the low bits of each key, which are not sent."""
        dropped_bits = max(32 - self.blocks.bit_length(), 0)
        return keys >> dropped_bits << dropped_bits


def to_arrow_table(columns: Columns, schema: StructType) -> pa.Table:
    """Build an Arrow table from ``columns``, cast to match the Spark ``schema``."""
    return pa.table({name: columns[name] for name in schema.names}).cast(
        to_arrow_schema(schema)
    )


def _parse_schema(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _summarise_rows(rows: DataFrame) -> DataFrame:
    """Replace each row's text with its SHA-256 digest and the estimated row size in bytes."""
    return rows.select(
        "row_hash",
        "lot",
        "doc_id",
        unhex(sha2("text", 256)).alias("digest"),
        (zeroifnull(octet_length("text")).cast("long") + ROW_OVERHEAD).alias("bytes"),
    )


def _with_tie_breakers(rows: DataFrame) -> DataFrame:
    """Salt identical rows by position, checkpointing so passes and retries see the same salts."""
    return checkpoint(rows.withColumn("lot", xxhash64(monotonically_increasing_id())))


def _find_duplicate_rows(summary: DataFrame) -> DataFrame:
    """Return the rows whose text also occurs under a smaller id."""
    summary = summary.withColumn("doc_id", coalesce("doc_id", lit(MAX_DOC_ID)))
    ids = summary.groupBy("digest").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high")
    )
    return salted_join(summary, ids.where("low < high"), ["digest"]).where(
        "doc_id > low"
    )
