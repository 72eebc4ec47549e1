"""Shard assignment using Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table, and the shards claim
their next preferred free slot in round-robin order. Slot counts differ by at most one, and adding
or removing a shard reassigns few other slots. Assigning a row to a shard takes one lookup in the
broadcast table.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, lit, pmod, struct, xxhash64

from riskloom.functions.columns import as_column
from riskloom.sources.inputs import local_table

# The table is broadcast, so its size is bounded. This is enough for 10,000 shards of 100 slots.
MAX_SLOTS = 1_000_003


def shard_names(count: int) -> list[str]:
    """Return ``count`` shard names. Existing names stay the same as ``count`` grows."""
    return [f"shard-{index:05d}" for index in range(count)]


@dataclass(frozen=True)
class ShardTable:
    """Lookup table that maps each slot to a shard.

    Keys are hashed as strings, so ``7`` and ``"7"`` map to the same shard. Null is treated as the
    empty string. Rows with equal keys, including duplicate rows, share a shard. Other columns are
    never inspected, so nulls and long texts pass through unchanged. Empty input gives empty output.
    """

    owners: tuple[str, ...]

    @classmethod
    def fill(
        cls, shards: Iterable[str] | Mapping[str, float], slots: int = 65_537
    ) -> "ShardTable":
        """Distribute a prime number of slots across shards, in proportion to weights if given."""
        weights = (
            dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1.0)
        )
        if not 0 < len(weights) <= slots or min(weights.values()) <= 0:
            raise ValueError(
                "there must be from one shard to one per slot, with positive weights"
            )
        if slots > MAX_SLOTS or not _is_prime(slots):
            raise ValueError(f"the number of slots must be a prime up to {MAX_SLOTS}")
        preferences = {shard: _iter_slot_preferences(shard, slots) for shard in weights}
        owners: dict[int, str] = {}
        schedule = _weighted_round_robin(weights)
        while len(owners) < slots:
            shard = next(schedule)
            owners[next(slot for slot in preferences[shard] if slot not in owners)] = (
                shard
            )
        return cls(tuple(owners[slot] for slot in range(slots)))

    def place(self, df: DataFrame, key: str = "doc_id") -> DataFrame:
        """Add a ``shard`` column without a shuffle, replacing any existing column of that name."""
        lookup_df = local_table(
            df.sparkSession, enumerate(self.owners), "slot long, shard string"
        )
        key_text = coalesce(as_column(key).cast("string"), lit(""))
        slot = pmod(xxhash64(key_text), len(self.owners))
        payload = struct(
            *(as_column(name) for name in df.columns if name.lower() != "shard")
        )
        keyed_df = df.select(payload.alias("row"), slot.alias("slot"))
        return keyed_df.join(broadcast(lookup_df), "slot", "left").select(
            "row.*", "shard"
        )

    def write(self, df: DataFrame, path: str, key: str = "doc_id") -> DataFrame:
        """Write Parquet partitioned by shard to the new directory ``path``, and read it back.

        A shard too large for one task, for example due to a hot key, is split across several tasks.
        """
        sharded_df = self.place(df, key)
        sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
        return df.sparkSession.read.schema(sharded_df.schema).parquet(path)

    def moved_share(self, other: "ShardTable") -> float:
        """Return the fraction of keys reassigned by ``other``, a table with the same slot count."""
        num_moved = sum(a != b for a, b in zip(self.owners, other.owners, strict=True))
        return num_moved / len(self.owners)


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )


def _iter_slot_preferences(shard: str, slots: int) -> Iterator[int]:
    """Iterate slots in the shard's preferred order. ``slots`` is prime, so any step visits all."""
    digest = hashlib.sha256(shard.encode()).digest()
    start = int.from_bytes(digest[:8]) % slots
    step = int.from_bytes(digest[8:16]) % (slots - 1) + 1
    return (position % slots for position in range(start, start + slots * step, step))


def _weighted_round_robin(weights: Mapping[str, float]) -> Iterator[str]:
    """Cycle through shards in name order indefinitely. Lower-weight shards skip some rounds."""
    max_weight = max(weights.values())
    credits = dict.fromkeys(sorted(weights), 0.0)
    while True:
        for shard in credits:
            credits[shard] += weights[shard]
            if credits[shard] >= max_weight:
                credits[shard] -= max_weight
                yield shard
