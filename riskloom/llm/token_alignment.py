"""Token alignment between two tokenizers, for cross-vocabulary distillation.

Each token covers a byte interval. Overlapping intervals from both tokenizers are coalesced into
*groups*, the shortest spans that start and end on a shared token boundary. Within a group, each
overlapping pair of an A token and a B token is a *link*. Tokens never cross word boundaries, so
each distinct word in a batch is aligned once and per-text results are assembled from the words.
"""

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit
from pyspark.sql.types import StructType

from riskloom.llm import bpe, ragged
from riskloom.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus, Columns, Digest
from riskloom.llm.documents import pack_passthrough_columns, restore_passthrough_columns
from riskloom.llm.key_exchange import MESSAGE_SCHEMA, Answers, KeyExchange
from riskloom.llm.texts import mix64, text_chunks
from riskloom.llm.tokenizer_pair import EncodedTexts, TokenizerPair, Tokens
from riskloom.session import broadcast_object, checkpoint_and_release

DEFAULT_PIECE_FILE = "piece_bpe_32k.model"

_CHUNK_BYTES = 1 << 20
_WORDS_WRITTEN_AT_ONCE = 1 << 16
_ALIGNMENT_COLUMNS = ("a_ids", "b_ids", "a_groups", "b_groups", "link_a", "link_b")
_METRICS_SCHEMA = (
    "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
)
_LINK_STATS_SCHEMA = "n_best long, count_sum long"


@dataclass(frozen=True)
class TokenAligner:
    """Aligns the tokens of each space-prefixed text using a ``TokenizerPair`` broadcast once.

    A text has no tokens, groups or links if it is null, is empty or fails to round-trip through
    either tokenizer. Document ids are not used, so they may be null, duplicated or of any type, and
    duplicate rows are counted separately. Texts are never truncated, and empty input produces empty
    output. Output columns overwrite input columns with the same name.
    """

    tokenizers: Broadcast

    @classmethod
    def load(
        cls, spark: SparkSession, a_file: str | None = None, b_file: str | None = None
    ) -> "TokenAligner":
        """Load a ``tokenizer.json`` and SentencePiece model, by default from ``$TOKENIZER_DIR``."""
        a_path = Path(a_file or Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_FILE))
        b_path = Path(b_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_PIECE_FILE))
        pair = TokenizerPair(a_path.read_text(encoding="utf-8"), b_path.read_bytes())
        return cls(broadcast_object(spark, pair))

    def align(self, docs: DataFrame) -> DataFrame:
        """Add alignment columns to every row, without a shuffle.

        ``a_ids`` and ``b_ids`` hold the token ids, and ``a_groups`` and ``b_groups`` their group
        indices. Link ``i`` connects the tokens at positions ``link_a[i]`` and ``link_b[i]``. All
        indices are zero-based.
        """

        def align_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                self._align(texts).by_text()
                for texts in text_chunks(batches, _CHUNK_BYTES)
            )

        alignment = arrow_udf(
            align_batches,
            ", ".join(f"{name} array<int>" for name in _ALIGNMENT_COLUMNS),
        )("text")
        aligned_df = pack_passthrough_columns(docs, text="string").withColumn(
            "found", alignment
        )
        return restore_passthrough_columns(
            aligned_df,
            docs,
            {"text": "text"} | {n: col("found")[n] for n in _ALIGNMENT_COLUMNS},
        )

    def pair_counts(self, docs: DataFrame) -> DataFrame:
        """Count the ``documents`` in which each (``a_id``, ``b_id``) pair is linked.

        Use this table to map one vocabulary's embeddings onto the other's.
        """

        def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for texts in text_chunks((batch["text"] for batch in batches), BLOCK_BYTES):
                pairs = self._align(texts).pairs()
                yield pa.record_batch(
                    {name: pairs[name] for name in ("a_id", "b_id", "holders")}
                )

        texts_df = docs.select(col("text").cast("string"))
        # A pair's document count is zero if it only occurs in texts that failed to round-trip.
        partial_counts = texts_df.mapInArrow(
            count_pairs, "a_id int, b_id int, holders long"
        ).filter("holders > 0")
        return partial_counts.groupBy("a_id", "b_id").agg(
            F.sum("holders").alias("documents")
        )

    def weigh_links(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Score each row's links against the corpus-wide ``pair_counts`` and drop ``text``.

        Adds ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; ``count_sum``, the sum of the links'
        pair counts; and ``n_best``, the number of links with the maximum count for their A id,
        including ties. ``groups_sha256`` is the hash of the groups serialised as
        ``a1,a2|b1;a3|b2``, or '' if there are none.

        Texts are tokenized once. Pair counts are neither broadcast nor joined to the links: each
        block requests counts for its own pairs. ``block_bytes`` does not affect the results.
        """
        blocked_corpus = BlockedCorpus.of(docs, block_bytes, any_ids=True)
        corpus = blocked_corpus.digested(self._digest, _METRICS_SCHEMA)
        exchange = KeyExchange(corpus.blocks)

        def request_counts(block: Digest) -> pa.Table:
            keys = _pair_keys(block["a_id"], block["b_id"])
            return exchange.send(block.number, keys[None], block["holders"][None])

        counts = checkpoint_and_release(
            exchange.answers(corpus.scan(request_counts, MESSAGE_SCHEMA))
        )
        max_counts = corpus.revisit(counts, _max_pair_counts, "a_id long, highest long")
        # Safe to collect: at most one row per token in A's vocabulary.
        max_counts = checkpoint_and_release(
            max_counts.groupBy("a_id").agg(F.max("highest"))
        ).toArrow()
        max_count_by_a_id = np.bincount(
            max_counts[0].to_numpy(), max_counts[1].to_numpy()
        )

        def compute_link_stats(block: Digest, told: pa.Table) -> Columns:
            (totals,), texts = Answers.of(told).values, (
                block["words"],
                block["bounds"],
            )
            link_pairs = block["link_pairs"]
            link_bounds = block["link_bounds"]
            pair_stats = {
                "count_sum": totals,
                "n_best": totals == max_count_by_a_id[block["a_id"]],
            }
            return {
                n: _sum_per_text(_segment_sums(v[link_pairs], link_bounds), *texts)
                for n, v in pair_stats.items()
            }

        output_names = StructType.fromDDL(
            f"doc_id long, {_METRICS_SCHEMA}, {_LINK_STATS_SCHEMA}"
        ).names
        output_columns = {"text": lit(None)} | {name: name for name in output_names}
        return restore_passthrough_columns(
            corpus.annotate(counts, compute_link_stats, _LINK_STATS_SCHEMA),
            docs,
            output_columns,
        ).drop("text")

    def _align(self, texts: pa.Array | pa.ChunkedArray) -> "_Alignment":
        return _Alignment.of(self.tokenizers.value.encode(texts))

    def _digest(self, block: Block) -> Columns:
        """Compute per-row metrics and the intermediate arrays needed to score links later."""
        alignment = self._align(block.rows["text"])
        words, bounds, a, b = alignment.encoded
        offsets_by_metric = {
            "n_a": a.bounds,
            "n_b": b.bounds,
            "n_groups": alignment.group_bounds,
            "n_links": alignment.link_bounds,
        }
        return {
            **{
                name: _sum_per_text(np.diff(offsets), words, bounds)
                for name, offsets in offsets_by_metric.items()
            },
            "groups_sha256": pa.array(alignment.group_digests(), pa.string()),
            "words": words,
            "bounds": bounds,
            "link_bounds": alignment.link_bounds,
            **alignment.pairs(),
        }


def coalesce_intervals(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a group index for each half-open interval.

    A new group begins when an interval starts at or after the end of all earlier intervals.
    """
    order = np.lexsort((ends, starts))
    running_max_end = np.maximum.accumulate(ends[order])
    groups = np.zeros(len(order), np.int64)
    groups[order[1:]] = np.cumsum(starts[order[1:]] >= running_max_end[:-1])
    return groups


@dataclass(frozen=True)
class _Alignment:
    """Groups and links of a batch's distinct words, with batch-wide indices and word offsets."""

    encoded: EncodedTexts
    a_groups: np.ndarray
    b_groups: np.ndarray
    group_bounds: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray
    link_bounds: np.ndarray

    @classmethod
    def of(cls, encoded: EncodedTexts) -> "_Alignment":
        a, b = encoded.a, encoded.b
        starts = np.append(a.edges[:-1], b.edges[:-1])
        ends = np.append(a.edges[1:], b.edges[1:])
        a_groups, b_groups = np.split(coalesce_intervals(starts, ends), [len(a.ids)])
        group_bounds = np.append(0, a_groups + 1)[a.bounds]
        # Each A token overlaps a contiguous range of its group's B tokens, so only those pairs
        # are generated.
        first_overlap = np.searchsorted(b.edges[1:], a.edges[:-1], side="right")
        overlap_counts = np.searchsorted(b.edges[:-1], a.edges[1:]) - first_overlap
        link_a = np.repeat(np.arange(len(a.ids)), overlap_counts)
        link_b = ragged.concat_ranges(first_overlap, overlap_counts)
        link_bounds = ragged.lengths_to_bounds(overlap_counts)[a.bounds]
        return cls(
            encoded, a_groups, b_groups, group_bounds, link_a, link_b, link_bounds
        )

    def by_text(self) -> pa.StructArray:
        """Return each text's alignment arrays, with indices relative to the start of the text."""
        words, bounds, a, b = self.encoded

        def gather(
            values: np.ndarray,
            value_bounds: np.ndarray,
            target_bounds: np.ndarray | None = None,
        ):
            """Gather ``values``, split into words by ``value_bounds``, into one list per text.

            If the values are indices, ``target_bounds`` gives the word offsets of the indexed
            array and is used to make them relative to the text.
            """
            sizes = np.diff(value_bounds)[words]
            gathered = values[ragged.concat_ranges(value_bounds[words], sizes)]
            if target_bounds is not None:
                batch_offsets = ragged.lengths_to_bounds(np.diff(target_bounds)[words])
                offsets_in_text = batch_offsets[:-1] - np.repeat(
                    batch_offsets[bounds[:-1]], np.diff(bounds)
                )
                gathered = gathered + np.repeat(
                    offsets_in_text - target_bounds[words], sizes
                )
            return ragged.to_lists(
                ragged.lengths_to_bounds(sizes)[bounds], gathered.astype(np.int32)
            )

        columns = [
            gather(a.ids, a.bounds),
            gather(b.ids, b.bounds),
            gather(self.a_groups, a.bounds, target_bounds=self.group_bounds),
            gather(self.b_groups, b.bounds, target_bounds=self.group_bounds),
            gather(self.link_a, self.link_bounds, target_bounds=a.bounds),
            gather(self.link_b, self.link_bounds, target_bounds=b.bounds),
        ]
        return pa.StructArray.from_arrays(columns, _ALIGNMENT_COLUMNS)

    def pairs(self) -> dict[str, np.ndarray]:
        """Return distinct id pairs in key order, their document counts and each link's pair."""
        words, bounds, a, b = self.encoded
        a_ids = a.ids[self.link_a]
        b_ids = b.ids[self.link_b]
        keys, link_pairs = np.unique(_pair_keys(a_ids, b_ids), return_inverse=True)
        representative_links = np.empty(len(keys), np.int64)
        representative_links[link_pairs] = np.arange(len(link_pairs))

        text_indices, words = _distinct_per_text(ragged.owners(bounds), words)
        link_counts = np.diff(self.link_bounds)[words]
        pair_indices = link_pairs[
            ragged.concat_ranges(self.link_bounds[words], link_counts)
        ]
        deduplicated_pairs = _distinct_per_text(
            np.repeat(text_indices, link_counts), pair_indices
        )[1]
        return {
            "a_id": a_ids[representative_links],
            "b_id": b_ids[representative_links],
            "holders": np.bincount(deduplicated_pairs, minlength=len(keys)),
            "link_pairs": link_pairs,
        }

    def group_digests(self) -> list[str]:
        """Return the SHA-256 of each text's groups, or '' if it has none.

        Groups are serialised as ``a1,a2|b1;a3|b2``. That is several times as long as the text, so
        it is hashed in chunks.
        """
        words, bounds, a, b = self.encoded

        def serialise_groups(tokens: Tokens, groups: np.ndarray) -> pa.Array:
            ids = pa.array(tokens.ids).cast(pa.string())
            return pc.binary_join(ragged.to_lists(ragged.run_bounds(groups), ids), ",")

        sides = serialise_groups(a, self.a_groups), serialise_groups(b, self.b_groups)
        group_strings = pc.binary_join_element_wise(*sides, "|")
        groups_by_word = pc.binary_join(
            ragged.to_lists(self.group_bounds, group_strings), ";"
        )

        digests = {}
        split_points = np.union1d(
            bounds, np.arange(0, len(words), _WORDS_WRITTEN_AT_ONCE)
        )
        for chunk in ragged.chunk_by_size(
            np.diff(split_points), _WORDS_WRITTEN_AT_ONCE
        ):
            offsets = split_points[chunk.start : chunk.stop + 1]
            segment_lists = ragged.to_lists(
                offsets - offsets[0],
                groups_by_word.take(words[offsets[0] : offsets[-1]]),
            )
            segments = pc.binary_join(segment_lists, ";").cast(pa.binary()).to_pylist()
            for text_index, segment in zip(
                ragged.find_list_indices(bounds, offsets[:-1]).tolist(), segments
            ):
                if text_index in digests:
                    digests[text_index].update(b";" + segment)
                else:
                    digests[text_index] = hashlib.sha256(segment)
        return [
            digests[i].hexdigest() if i in digests else ""
            for i in range(len(bounds) - 1)
        ]


def _pair_keys(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    """Hash id pairs to uniformly distributed, collision-free keys."""
    return mix64(a_ids.astype(np.uint64) << 32 | b_ids.astype(np.uint64))


def _max_pair_counts(block: Digest, told: pa.Table) -> Columns:
    """Return the maximum count per A id among the pairs owned by the block."""
    (totals,), owned = Answers.of(told)
    pairs = pa.table({"a_id": block["a_id"][owned], "total": totals[owned]})
    max_counts = pairs.group_by("a_id", use_threads=False).aggregate([("total", "max")])
    return {"a_id": max_counts["a_id"], "highest": max_counts["total_max"]}


def _distinct_per_text(
    text_indices: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed_keys = np.sort(text_indices << 32 | items)
    return np.divmod(packed_keys[ragged.run_bounds(packed_keys)[:-1]], 1 << 32)


def _segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(ragged.lengths_to_bounds(values)[bounds])


def _sum_per_text(
    word_values: np.ndarray, words: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    return _segment_sums(word_values[words], bounds)
