"""Parquet tables that persist between job runs. Each table assumes one writer at a time."""

import secrets
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    to_date,
    xxhash64,
)
from pyspark.sql.types import StructType

from riskloom.operators.joins import Lookup, filter_by_keys
from riskloom.operators.tables import latest_per_key
from riskloom.session import checkpoint
from riskloom.sources import folders
from riskloom.sources.inputs import local_table

# Number of hash buckets for a new ``KeyedTable``. Aim for a few hundred megabytes per bucket.
BUCKETS_SETTING = "spark.riskloom.stateBuckets"
DEFAULT_BUCKETS = 16

# Buckets are sorted by key hash and use small Parquet pages, so lookups read few unrelated rows.
_KEY_HASH = "_place"
_PAGE_ROWS = 256
# Maximum number of keys pushed down to the scan. More would make query planning too expensive.
_MAX_PUSHDOWN_KEYS = 2000
# Spark pushes IN lists up to this length to Parquet as individual values, enabling page skipping.
_KEYS_PER_IN_LIST = 10


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    folders.require_safe_overwrite(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)
    folders.mark_committed(df.sparkSession, path)
    return _read(df.sparkSession, df.schema, [path])


def replace_partitions(
    df: DataFrame, path: str, column: str, values: Iterable[int]
) -> DataFrame:
    """Overwrite the partitions for ``values`` with ``df`` and return the whole table."""
    spark = df.sparkSession
    partitions = [f"{path}/{column}={value}" for value in values]
    files_before = {
        partition: folders.list_entries(spark, partition) for partition in partitions
    }
    writer = df.hint("rebalance", column).write.partitionBy(column)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    # Dynamic overwrite skips partitions with no incoming rows, so clear those explicitly.
    for partition, files in files_before.items():
        if files and files == folders.list_entries(spark, partition):
            overwrite_table(df.drop(column).filter(lit(False)), partition)
    return _read(spark, df.schema, [path]).select(*df.columns)


def append_new_rows(df: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Append the rows whose key is not yet in the table and return the whole table."""
    spark, new_rows = df.sparkSession, df
    if folders.exists(spark, path):
        existing_keys = _read(spark, df.schema, [path]).select(*keys)
        new_rows = df.join(existing_keys, list(keys), "left_anti").select(*df.columns)
    _append_writer(new_rows).parquet(path)
    return _read(spark, df.schema, [path])


@dataclass(frozen=True)
class EventLog:
    """An append-only table, partitioned by day and deduplicated on ``key``.

    A replayed event keeps its original timestamp, so only that day's partition is checked. The
    table itself serves as the deduplication state, so events can arrive arbitrarily late.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: str
    timestamp: str

    def unseen(self, events: DataFrame) -> DataFrame:
        """Return the ``events`` that are not yet in the table."""
        if not folders.list_entries(self.spark, self.path):
            return events
        events = checkpoint(events)
        days = collect_set(to_date(self.timestamp))
        days, min_key, max_key = events.agg(
            days, F.min(self.key), F.max(self.key)
        ).first()
        # Keys mostly increase over time, so a range filter skips most files in each partition.
        existing_keys = (
            self.read(days)
            .select(self.key)
            .filter(col(self.key).between(min_key, max_key))
        )
        return events.join(
            filter_by_keys(existing_keys, events, [self.key]), self.key, "left_anti"
        )

    def append(self, events: DataFrame, all_unseen: bool = False) -> None:
        """Idempotently append the ``unseen`` events. Keys must be unique within ``events``."""
        new_events = events if all_unseen else self.unseen(events)
        with_day = new_events.select(
            *self.schema.names, to_date(self.timestamp).alias("day")
        )
        _append_writer(with_day.hint("rebalance", "day")).partitionBy("day").parquet(
            self.path
        )

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read all events, or only the partitions for ``days``."""
        paths = (
            [self.path] if days is None else [f"{self.path}/day={day}" for day in days]
        )
        existing_paths = [path for path in paths if folders.exists(self.spark, path)]
        return _read(self.spark, self.schema, existing_paths).select(*self.schema.names)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with atomic upserts that write only the changed rows.

    Each write creates a versioned directory holding either a snapshot or a change set, and becomes
    visible once committed. Readers see the latest snapshot with subsequent changes applied, never
    a partial write. Old versions are not deleted here; see ``superseded``.

    Set ``repeats_keys`` if a snapshot can contain duplicate keys. A ``bucketed`` table partitions
    each write by key hash and sorts each bucket, so a lookup of a few keys reads only the pages
    that contain them.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    repeats_keys: bool = False
    max_change_sets: int = 32
    bucketed: bool = False

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._current())

    def last_tag(self) -> str | None:
        """Return the latest commit's tag, which lets a job skip a write it has already made."""
        commits = self._current()
        return commits[-1].split("-", 3)[3] if commits else None

    def version(self) -> int:
        """Return the table version, which increases with every commit."""
        commits = self._current()
        return int(commits[-1].split("-")[0]) if commits else 0

    def bucket(self) -> Column:
        """Return the bucket ID of a row's key. The first write fixes the bucket count."""
        return pmod(self._hash(), self._bucket_count()).cast("int")

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct bucket IDs for the keys in ``rows``."""
        return rows.agg(collect_set(self.bucket())).first()[0] if self.bucketed else [0]

    def near(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows whose key is in ``keys_df``, plus any others the scan cannot prune."""
        if self.bucketed:
            hash_rows = (
                keys_df.select(self._place()).distinct().take(_MAX_PUSHDOWN_KEYS + 1)
            )
            if (
                len(key_hashes := sorted(key_hash for (key_hash,) in hash_rows))
                <= _MAX_PUSHDOWN_KEYS
            ):
                return self.read(
                    {key_hash >> 32 for key_hash in key_hashes}, key_hashes
                )
        return self.read(self.buckets_of(keys_df))

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key is in ``keys_df``."""
        return (
            filter_by_keys(self.near(keys_df), keys_df, self.keys)
            if self.exists()
            else self.read()
        )

    def replace(self, df: DataFrame, tag: str = "") -> None:
        """Write ``df`` as a new snapshot, filling missing columns with nulls."""
        missing_fields = [
            field for field in self.schema if field.name not in df.columns
        ]
        rows = df.withColumns(
            {field.name: lit(None).cast(field.dataType) for field in missing_fields}
        )
        self._write(rows, "snapshot", tag)

    def upsert(self, changes: DataFrame, tag: str = "") -> None:
        """Upsert ``changes`` (one row per key), replacing all existing rows with a matching key."""
        commits = self._current()
        if not commits:
            self.replace(changes, tag)
        elif len(commits) > self.max_change_sets:
            self.replace(self.overlay(self.read(), changes), tag)
        else:
            self._write(changes, "changes", tag)

    def newer(self, updates: DataFrame, order: Sequence[str]) -> DataFrame:
        """Return each key's latest update by ``order``, unless the stored row is at least as new.

        Stored rows with nulls in ``order`` are treated as older than any update.
        """
        latest = latest_per_key(updates, self.keys, order)
        if not self.exists():
            return latest
        versioned_rows = self.near(updates).filter(col(order[0]).isNotNull())
        stored_versions = versioned_rows.select(
            *self.keys, struct(*order).alias("_stored")
        )
        return (
            latest.join(stored_versions, list(self.keys), "left")
            .filter(col("_stored").isNull() | (struct(*order) > col("_stored")))
            .select(*updates.columns)
        )

    def read(
        self, buckets: Collection[int] | None = None, places: Sequence[int] = ()
    ) -> DataFrame:
        """Read the current version, or only its ``buckets``. Later writes do not affect it."""
        schema = StructType([*self.schema]).add(_KEY_HASH, "long")

        def scan(paths: Sequence[str]) -> DataFrame:
            return _read(self.spark, schema, paths).filter(
                _build_in_predicate(places) if places else "true"
            )

        commit_paths = [self._folders(name, buckets) for name in self._current()]
        snapshot = scan(commit_paths[0] if commit_paths else []).drop(_KEY_HASH)
        change_sets = [paths for paths in commit_paths[1:] if paths]
        if not change_sets:
            return snapshot
        changes = scan([path for paths in change_sets for path in paths])
        if len(change_sets) > 1:
            with_file_path = changes.withColumn(
                "_file", col("_metadata.file_path")
            ).drop(_KEY_HASH)
            changes = latest_per_key(with_file_path, self.keys, ["_file"]).drop("_file")
        return self.overlay(snapshot, changes.drop(_KEY_HASH))

    def overlay(self, rows: DataFrame, changes: DataFrame) -> DataFrame:
        """Merge ``changes`` into ``rows``, replacing the rows with a matching key."""
        changed_keys = changes.select(*self.keys)
        if self.repeats_keys:
            unchanged_rows = Lookup.of(changed_keys).attach(
                rows, self.keys, "left_anti"
            )
        else:
            unchanged_rows = rows.join(changed_keys, list(self.keys), "left_anti")
        return unchanged_rows.unionByName(changes).select(*self.schema.names)

    def compact(self) -> None:
        """Compact the change sets into a new snapshot, so reads no longer need a merge."""
        self.replace(self.read(), self.last_tag() or "")

    def superseded(self) -> list[str]:
        """List the directories older than the latest snapshot, which a retention job may delete."""
        commits = self._current()
        return [
            f"{self.path}/{name}"
            for name in self._writes()
            if commits and name < commits[0]
        ]

    def _hash(self) -> Column:
        return xxhash64(
            *(col(key).cast(self.schema[key].dataType) for key in self.keys)
        )

    def _place(self) -> Column:
        """Pack the bucket ID and 32 hash bits into a sort key, so a key matches only one page."""
        return shiftleft(self.bucket().cast("long"), 32) + shiftrightunsigned(
            self._hash(), 32
        )

    def _bucket_count(self) -> int:
        if not self.bucketed:
            return 1
        if version_dirs := self._writes():
            return int(version_dirs[-1].split("-")[2])
        return int(self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))

    def _folders(self, version_dir: str, buckets: Collection[int] | None) -> list[str]:
        """List the data paths of one version, optionally restricted to ``buckets``."""
        path = f"{self.path}/{version_dir}"
        if not self.bucketed:
            return [path]
        existing = {entry.name for entry in folders.list_entries(self.spark, path)}
        requested = (
            existing if buckets is None else {f"bucket={bucket}" for bucket in buckets}
        )
        return [f"{path}/{name}" for name in sorted(existing & requested)]

    def _writes(self) -> list[str]:
        """List the directory names of all writes, committed or not, oldest first."""
        return [entry.name for entry in folders.list_entries(self.spark, self.path)]

    def _current(self) -> list[str]:
        """List the latest committed snapshot and later committed change sets, oldest first."""
        commits = []
        for name in reversed(self._writes()):
            if folders.is_committed(self.spark, f"{self.path}/{name}"):
                commits.insert(0, name)
                if name.split("-")[1] == "snapshot":
                    break
        return commits

    def _write(self, df: DataFrame, kind: str, tag: str) -> None:
        next_version = 1 + max(
            (int(name.split("-")[0]) for name in self._writes()), default=0
        )
        path = f"{self.path}/{next_version:09d}-{kind}-{self._bucket_count()}-{tag}"
        rows = df.select(*self.schema.names)
        if self.bucketed:
            rows = rows.withColumns({"bucket": self.bucket(), _KEY_HASH: self._place()})
            rows = rows.hint("rebalance", "bucket").sortWithinPartitions(
                "bucket", _KEY_HASH
            )
            writer = rows.write.option("parquet.page.row.count.limit", _PAGE_ROWS)
            writer.parquet(path, partitionBy="bucket")
        else:
            rows.write.parquet(path)
        folders.mark_committed(self.spark, path)


def _build_in_predicate(places: Sequence[int]) -> str:
    """Build a SQL predicate on key hashes: a full IN list to filter rows, short ones for pushdown.

    The short lists form a balanced OR tree, since a chain of thousands would overflow the stack.
    """

    def build_in_list(hashes: Sequence[int]) -> str:
        return f"{_KEY_HASH} IN ({', '.join(map(str, hashes))})"

    def build_or_tree(hashes: Sequence[int]) -> str:
        if len(hashes) <= _KEYS_PER_IN_LIST:
            return build_in_list(hashes)
        return f"({build_or_tree(hashes[: len(hashes) // 2])} OR {build_or_tree(hashes[len(hashes) // 2 :])})"

    return f"{build_in_list(places)} AND {build_or_tree(places)}"


def _append_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that appends whole files to a table through its own staging directory.

    By default all jobs share one staging directory, so a rerun would also commit the completed
    tasks of a killed job, duplicating the rows it has just written.
    """
    attempt_id = 1 + secrets.randbits(30)
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


def _read(spark: SparkSession, schema: StructType, paths: Sequence[str]) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else local_table(spark, [], schema)
    )
