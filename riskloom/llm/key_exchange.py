"""Aggregate values by key across a corpus and return to each block the results for its own keys.

This is equivalent to a ``groupBy`` and a join back, for a key cardinality close to the corpus word
count. One row per key would take several times the size of the text. Instead, each block sends its
keys in ascending order, split into a few *messages* of packed arrays. Responses come back in the
same order, so they can omit the keys.

With an all-to-all shuffle, the message count would grow quadratically with corpus size, so fan-out
and fan-in are capped at ``FAN_OUT``. Larger corpora use additional levels of receivers, which merge
equal keys, forward them, and relay the responses back. Each receiver therefore holds about one
block's worth of keys, even if a key occurs in every block.

Each level keeps a copy of the keys on disk until the responses arrive. To limit disk usage, keys
can be sent in *waves*, each covering a hash range and completing before the next one starts.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from riskloom.llm import ragged

# With 4 MiB blocks, one level handles 2 GiB of text, two handle 1 TiB and three handle 512 TiB.
FAN_OUT = 512

# ``block`` is the message destination. In a request, it holds the receiver ID.
MESSAGE_SCHEMA = "block int, sender int, keys binary, values binary"

Combine = Callable[[np.ndarray, np.ndarray], np.ndarray]


class MergedKeys(NamedTuple):
    """Sorted distinct keys, their aggregated values, and the group index of each input key."""

    keys: np.ndarray
    values: np.ndarray
    groups: np.ndarray


class Answers(NamedTuple):
    """Aggregated values for a block's keys. Each key is *owned* by exactly one of its senders."""

    values: np.ndarray
    owned: np.ndarray

    @classmethod
    def of(cls, messages: pa.Table | pa.RecordBatch, width: int = 1) -> "Answers":
        """Decode response messages with ``width`` values per key."""
        packed = messages.sort_by("sender")["values"].to_pylist()
        rows = np.hstack([np.empty((width + 1, 0), np.int64), *map(unpack, packed)])
        return cls(rows[1:], rows[0] == 1)


def add_up(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum the segments of ``values`` that begin at the offsets in ``starts``."""
    return np.add.reduceat(values, starts, axis=1)


@dataclass(frozen=True)
class KeyExchange:
    """A multi-level aggregation by key across the blocks with IDs in ``range(blocks)``.

    Keys and values are matrices with one column per key. A key has one or more uint64 components,
    the first of which is a hash. ``combine`` must be commutative and associative.
    """

    blocks: int
    combine: Combine = add_up
    fan_out: int = field(default_factory=lambda: FAN_OUT)

    @property
    def levels(self) -> int:
        """The number of receivers each key passes through."""
        return max(math.ceil(math.log2(self.blocks) / math.log2(self.fan_out)), 1)

    @property
    def radix(self) -> int:
        """The number of receivers each sender writes to."""
        return math.ceil(self.blocks ** (1 / self.levels))

    def merge(self, keys: np.ndarray, values: np.ndarray) -> MergedKeys:
        """Aggregate values by key."""
        order = np.argsort(keys[0]) if len(keys) == 1 else np.lexsort(keys[::-1])
        keys = keys.take(order, axis=1)
        is_new = np.ones(len(order), bool)
        is_new[1:] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
        starts = np.flatnonzero(is_new)
        groups = np.empty_like(order)
        groups[order] = np.cumsum(is_new) - 1
        combined = self.combine(values.take(order, axis=1), starts)
        return MergedKeys(keys.take(starts, axis=1), combined, groups)

    def send(
        self, sender: int, keys: np.ndarray, values: np.ndarray, level: int = 0
    ) -> pa.Table:
        """Build request messages for ``keys``, which must be distinct and in ascending order.

        To pick the receiver, each level replaces one digit of the sender ID with the matching digit
        of the hash bucket, most significant first.
        """
        radix = self.radix
        stride = radix ** (self.levels - level - 1)
        digits = hash_to_bucket(keys[0], radix**self.levels) // stride % radix
        bounds = ragged.run_bounds(digits)
        parts = [slice(start, end) for start, end in pairwise(bounds.tolist())]
        deltas = keys.copy()
        deltas[0, 1:] -= keys[0, :-1]
        deltas[0, bounds[:-1]] = keys[0, bounds[:-1]]
        return _build_messages(
            sender + (digits[bounds[:-1]] - sender // stride % radix) * stride,
            np.full(len(parts), sender),
            [pack(deltas[:, part]) for part in parts],
            [pack(values[:, part]) for part in parts],
        )

    def answers(self, requests_df: DataFrame, level: int = 0) -> DataFrame:
        """Aggregate the requests and return response messages for ``Answers`` to decode."""
        grouped = requests_df.groupBy("block")
        if level + 1 == self.levels:
            return grouped.applyInArrow(
                lambda requests: self._answer(requests), MESSAGE_SCHEMA
            )
        forwarded_df = grouped.applyInArrow(
            lambda requests: self._pass_on(requests, level + 1), MESSAGE_SCHEMA
        )
        cogrouped = grouped.cogroup(
            self.answers(forwarded_df, level + 1).groupBy("block")
        )
        return cogrouped.applyInArrow(
            lambda requests, responses: self._answer(requests, responses),
            MESSAGE_SCHEMA,
        )

    def joined(self, wave_responses: Sequence[DataFrame]) -> DataFrame:
        """Union the responses from all waves, as if the keys had been sent in a single wave."""
        num_receivers = self.radix**self.levels
        renumbered = (
            responses_df.withColumn("sender", col("sender") + wave * num_receivers)
            for wave, responses_df in enumerate(wave_responses)
        )
        return reduce(DataFrame.union, renumbered)

    def _receive(self, requests: pa.Table) -> tuple[MergedKeys, np.ndarray]:
        """Decode requests and return the merged keys and each message's offsets before merging."""
        keys, values = (
            [*map(unpack, requests[name].to_pylist())] for name in ("keys", "values")
        )
        for deltas in keys:
            np.cumsum(deltas[0], out=deltas[0])
        bounds = ragged.lengths_to_bounds([part.shape[1] for part in keys])
        return self.merge(np.hstack(keys).view(np.uint64), np.hstack(values)), bounds

    def _pass_on(self, requests: pa.Table, level: int) -> pa.Table:
        merged = self._receive(requests)[0]
        return self.send(
            requests["block"][0].as_py(), merged.keys, merged.values, level
        )

    def _answer(
        self, requests: pa.Table, responses: pa.Table | None = None
    ) -> pa.Table:
        # Sort so that key ownership is deterministic across task retries.
        requests = requests.sort_by("sender")
        (_, totals, groups), bounds = self._receive(requests)
        positions = np.arange(len(groups))
        owned = ragged.group_minimum(groups, positions) == positions
        if responses is not None:
            totals, owned_by_receiver = Answers.of(responses, len(totals))
            owned &= owned_by_receiver[groups]
        rows = np.vstack([owned, totals.take(groups, axis=1)])
        packed = [pack(rows[:, start:end]) for start, end in pairwise(bounds.tolist())]
        return _build_messages(
            requests["sender"], requests["block"], [None] * len(packed), packed
        )


def select_wave(
    keys: np.ndarray, values: np.ndarray, wave: int, num_waves: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select one wave's sorted keys and values, rescaling the hashes to span all receivers."""
    range_start, range_end = (
        -(-(boundary << 64) // num_waves) for boundary in (wave, wave + 1)
    )
    in_wave = (keys[0] >= range_start) & (keys[0] <= range_end - 1)
    rescaled_keys = keys[:, in_wave]
    rescaled_keys[0] *= np.uint64(num_waves)
    return rescaled_keys, values[:, in_wave]


def union_by_topic(*message_dfs: DataFrame) -> DataFrame:
    """Union message DataFrames for use in one pass, tagging each with its index as ``topic``."""
    tagged_dfs = (
        df.withColumn("topic", lit(topic)) for topic, df in enumerate(message_dfs)
    )
    return reduce(DataFrame.union, tagged_dfs)


def filter_by_topic(messages: pa.Table, number: int) -> pa.Table:
    """Return the messages that ``union_by_topic`` tagged with topic ``number``."""
    return messages.filter(pc.equal(messages["topic"], number))


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map uint64 hashes uniformly to ``num_buckets`` buckets using their upper 32 bits."""
    return ((hashes >> 32) * np.uint64(num_buckets) >> 32).view(np.int64)


def pack(matrix: np.ndarray) -> bytes:
    """Serialize a 64-bit integer matrix, compressing each byte plane of each row separately."""
    rows = np.ascontiguousarray(matrix).view(np.uint64)
    widths = [
        math.ceil(int(row_max).bit_length() / 8)
        for row_max in rows.max(axis=1, initial=1)
    ]
    header = bytes([len(rows), *widths])
    stream = zstandard.ZstdCompressor(1).compressobj(
        len(header) + sum(widths) * rows.shape[1]
    )
    parts = [stream.compress(header)]
    for row, width in zip(rows.view(np.uint8), widths, strict=True):
        for byte_index in range(width):
            plane = stream.compress(np.ascontiguousarray(row[byte_index::8]))
            parts += [plane, stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)]
    return b"".join([*parts, stream.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """Deserialize the output of ``pack`` into a matrix of signed 64-bit integers."""
    data = zstandard.decompress(packed)
    widths = data[1 : 1 + data[0]]
    planes = np.frombuffer(data, np.uint8)[1 + len(widths) :].reshape(sum(widths), -1)
    matrix = np.zeros((len(widths), planes.shape[1], 8), np.uint8)
    plane_offset = 0
    for row, width in zip(matrix, widths, strict=True):
        for byte_index in range(width):
            row[:, byte_index] = planes[plane_offset + byte_index]
        plane_offset += width
    return matrix.view(np.int64)[:, :, 0]


def _build_messages(blocks, senders, keys: list, values: list) -> pa.Table:
    fields = {
        "block": pa.int32(),
        "sender": pa.int32(),
        "keys": pa.binary(),
        "values": pa.binary(),
    }
    return pa.table([blocks, senders, keys, values], schema=pa.schema(fields))
