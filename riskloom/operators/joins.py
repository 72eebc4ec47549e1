"""Skew-resistant joins for data in which one key holds a large share of the rows."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from riskloom.functions.columns import all_not_null, as_column, quoted, unused_prefix
from riskloom.session import checkpoint

BROADCAST_LIMIT_SETTING = "spark.riskloom.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024

# Each split of a hot key is at most 1/N the size of an average shuffle partition.
_SPLITS_PER_PARTITION = 4
# Spark does not rebalance a fixed number of tasks, so splits that share a task must be smaller.
_SPLITS_PER_FIXED_TASK = 16
# This sample fraction is enough to detect a key that could overload a task.
_PROBED_SHARE = 0.01
_HASH_ENTRY_BYTES = 32


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table and whether it is small enough to broadcast."""

    table: DataFrame
    fits_broadcast: bool

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Checkpoint ``df`` and compare its size with the session's broadcast limit."""
        table = checkpoint(df)
        limit = table.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
        return cls(table, _estimate_size_bytes(table) <= int(limit))

    def part(self, transform: Callable[[DataFrame], DataFrame]) -> "Lookup":
        """Apply a filter or projection without re-estimating the table's size."""
        return replace(self, table=transform(self.table))

    def attach(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        how: str = "left",
        key_rows: DataFrame | None = None,
    ) -> DataFrame:
        """Join onto ``rows`` with a broadcast join if the table fits, else with ``salted_join``."""
        if self.fits_broadcast:
            return rows.join(broadcast(self.table), list(keys), how)
        return salted_join(rows, self.table, keys, how, key_rows)


def join_group_stats(df: DataFrame, stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Append each group's statistics to its rows. A row with a null key gets nulls."""
    stat_cols = [name for name in stats.columns if name not in keys]
    return (
        Lookup.of(stats)
        .attach(df, keys)
        .selectExpr(*map(quoted, [*df.columns, *stat_cols]))
    )


def filter_by_keys(
    table: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``table`` whose key is in ``keys_df``. Few keys need only a scan."""
    distinct_keys = keys_df.selectExpr(*map(quoted, keys)).distinct()
    return Lookup.of(distinct_keys).attach(table, keys, "left_semi")


def salted_join(
    rows: DataFrame,
    partners: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_rows: DataFrame | None = None,
    *,
    many_partners: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Equi-join ``rows`` (left) to ``partners`` (right), salting hot keys to mitigate skew.

    Each hot key gets a grid of salt buckets. Left records are replicated across one grid row and
    right records across one grid column, so every pair matches exactly once. The grid has a single
    column unless ``many_partners`` indicates that the right side can also be skewed.

    Hot keys are detected by sampling ``rows``, or ``key_rows`` if given as a cheaper table with the
    same keys. Sampling affects only load balancing: every row is joined. Input columns may have any
    names. Full outer joins are not supported.

    ``tasks`` sets the minimum number of join tasks, regardless of how well the rows compress,
    whether a side is broadcast, or which session runs the plan.
    """
    if how not in ("inner", "left", "right", "left_semi", "left_anti"):
        raise ValueError(f"cannot salt a {how} join")
    keys = list(keys)
    if many_partners and how in ("left_semi", "left_anti"):
        partners = partners.select(*keys).distinct()
        many_partners = False
    num_splits = _SPLITS_PER_FIXED_TASK * tasks if tasks else _get_split_count(rows)
    sampled_keys = _sample_join_keys(rows if key_rows is None else key_rows, keys)
    if many_partners:
        sampled_keys = sampled_keys.union(
            _sample_join_keys(partners, keys, is_partner=True)
        )
    grids = _plan_hot_key_grids(sampled_keys, num_splits)
    if grids is None:
        return _join(rows, partners, keys, how, tasks)

    prefix = unused_prefix([*rows.columns, *partners.columns])
    salt_col = f"{prefix}cell"
    shape_cols = [f"{prefix}lines", f"{prefix}columns"]
    left_copies, right_copies = copies_cols = [
        f"{prefix}row_copies",
        f"{prefix}partner_copies",
    ]
    grids = grids.toDF(*keys, *shape_cols)
    grid_rows, grid_cols = (coalesce(name, lit(1)) for name in shape_cols)

    def with_salt(side: DataFrame, num_buckets: Column) -> DataFrame:
        # Null keys never match, so they can go to any salt bucket.
        bucket = pmod(
            _row_salt(side, keys),
            when(all_not_null(keys), num_buckets).otherwise(num_splits),
        )
        return side.join(broadcast(grids), keys, "left").withColumn(salt_col, bucket)

    salt = col(salt_col)
    left = with_salt(rows, grid_rows)
    right = with_salt(partners, grid_cols)
    if many_partners:
        left_salts = sequence(salt * grid_cols, (salt + 1) * grid_cols - 1)
        left = left.withColumn(salt_col, explode(left_salts))
    right_salts = sequence(salt, salt + (grid_rows - 1) * grid_cols, grid_cols)
    right = right.withColumn(salt_col, explode(right_salts))
    left = left.withColumn(left_copies, grid_cols).drop(*shape_cols)
    right = right.withColumn(right_copies, grid_rows).drop(*shape_cols)
    joined = _join(left, right, [*keys, salt_col], how, tasks)
    if how in ("left", "right"):
        # Drop unmatched replicas: a replicated row always has a match in some bucket.
        joined = joined.filter(
            all_not_null(copies_cols) | (coalesce(*copies_cols) == 1)
        )
    return joined.drop(salt_col, *copies_cols)


def has_hot_value(df: DataFrame, columns: Sequence[str]) -> bool:
    """Check a sample for a value in any of ``columns`` frequent enough to overload a task."""
    sampled_keys = _sample_join_keys(df, columns)
    hashes = array(*(xxhash64(lit(name), name) for name in sampled_keys.columns[:-1]))
    counts = sampled_keys.select(explode(hashes).alias("hash")).groupBy("hash").count()
    max_count, total = counts.agg(F.max("count"), F.sum("count")).collect()[0]
    return bool(total) and max_count > max(
        total / len(columns) / _get_split_count(df), 1
    )


def join_history_to_accounts(
    history: DataFrame, accounts: DataFrame, key: str, *, tasks: int | None = None
) -> DataFrame:
    """Right-join history rows to their accounts.

    History without an account is dropped, and an account without history is kept as one row
    with null history columns. Either or both tables may be skewed on the join key.
    See ``salted_join`` for ``tasks``.
    """
    return salted_join(
        history, accounts, [key], "right", many_partners=True, tasks=tasks
    )


def null_safe_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join on ``keys``, treating null keys as equal."""
    left, right = (side.withColumn("_keys", struct(*keys)) for side in (left, right))
    return left.join(right.drop(*keys), "_keys", "left").drop("_keys")


def assemble_features(
    spine: DataFrame, tables: Iterable[DataFrame], key: str
) -> DataFrame:
    """Left-join feature tables, each with one row per key, onto ``spine``."""
    for table in tables:
        spine = spine.join(table, key, "left")
    return spine


def _join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, tasks: int | None
) -> DataFrame:
    if tasks:
        left, right = (
            side.repartition(tasks, *map(as_column, keys)) for side in (left, right)
        )
    return left.join(right, keys, how)


def _estimate_size_bytes(table: DataFrame) -> int:
    """Estimate in-memory size from per-row hash entries, field slots and non-numeric data."""
    terms = [f"{_HASH_ENTRY_BYTES + 8 * len(table.columns)}L"]
    for field in table.schema:
        if not isinstance(field.dataType, NumericType):
            terms.append(f"zeroifnull(octet_length(string({quoted(field.name)})))")
    return table.selectExpr(f"sum({' + '.join(terms)})").first()[0] or 0


def _row_salt(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return a salt that varies within a key, even for duplicate rows in different partitions.

    The salt is independent of row order, so it is deterministic across task retries. It hashes
    only two columns, so that Spark can still prune the rest.
    """
    value_cols = [
        name for name, dtype in rows.dtypes if name not in keys and "map<" not in dtype
    ]
    return xxhash64(spark_partition_id(), *map(as_column, value_cols[:2]))


def _get_split_count(df: DataFrame) -> int:
    return _SPLITS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def _sample_join_keys(
    side: DataFrame, keys: Sequence[str], is_partner: bool = False
) -> DataFrame:
    """Sample a fixed fraction of the join keys, aliased by position, and append ``_is_partner``."""
    keys_df = side.selectExpr(
        *(f"{quoted(key)} AS key{i}" for i, key in enumerate(keys))
    )
    # PySpark ignores ``seed`` unless the fraction is also passed as a keyword argument.
    sampled_keys = keys_df.sample(fraction=_PROBED_SHARE, seed=1)
    return sampled_keys.withColumn("_is_partner", lit(is_partner))


def _plan_hot_key_grids(sampled_keys: DataFrame, num_splits: int) -> DataFrame | None:
    """Return salt grid dimensions for keys above ``1 / num_splits`` of the join cost, if any.

    Fewer than ``num_splits`` keys can qualify. A key's cost counts its left rows, right rows and
    matched pairs, so it can be hot without being skewed on either side. The dimensions minimize
    replication. Each side's split count is capped at its sampled row count, so a key is never
    replicated for rows that do not exist.
    """
    keys = sampled_keys.columns[:-1]
    key_stats = sampled_keys.groupBy(*keys).agg(
        expr("count_if(NOT _is_partner) AS _rows"),
        expr("count_if(_is_partner) AS _partners"),
    )
    # The first sampled occurrence proves only one row exists, so only later ones are scaled up.
    left_size, right_size = (
        f"(1 + greatest({side} - 1, 0) / {_PROBED_SHARE}D)"
        for side in ("_rows", "_partners")
    )
    pairs = when(
        all_not_null(keys), expr(f"({left_size} - 1) * ({right_size} - 1)")
    ).otherwise(0)
    key_stats = key_stats.withColumn(
        "_work", pairs + expr(f"(_rows + _partners) / {_PROBED_SHARE}D")
    )
    num_buckets = ceil(
        col("_work") * num_splits / key_stats.agg(F.sum("_work")).scalar()
    )
    grid_rows = f"least(ceil(sqrt(_cells * {left_size} / {right_size})), _cells, greatest(_rows, 1))"
    grid_cols = f"least(ceil(_cells / {grid_rows}), greatest(_partners, 1))"
    grids = key_stats.withColumn("_cells", num_buckets).selectExpr(
        *keys, f"{grid_rows} AS _lines", f"{grid_cols} AS _columns"
    )
    hot_keys = grids.filter("_lines * _columns > 1").toArrow()
    return (
        sampled_keys.sparkSession.createDataFrame(hot_keys, grids.schema)
        if len(hot_keys)
        else None
    )
