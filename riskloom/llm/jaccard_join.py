"""Exact Jaccard self-join on word shingles, using set-relation skipping (Wang et al., 2017).

1. Shingles are counted across the corpus and each set is sorted by ascending frequency. A shingle
   that occurs once cannot be in an intersection, so sets with the same size and shared shingles
   have the same links. They collapse into one equivalence *class*, which also handles duplicates.
2. Highly similar classes are clustered into *families* of bounded size, stored as deltas from a
   pivot set.
3. Index-level skipping. Each prefix shingle's posting list is partitioned into blocks by set size
   and shingle position. A probe checks the block header and skips the block if no entry has enough
   remaining shingles to meet the required overlap.
4. Answer-level skipping. For each candidate pair of families, only the pivots are intersected and
   member overlaps are derived from the result. Only a spanning forest and link counts are emitted.

Counting links requires a product of the two families' deltas for every candidate pair. Computing
only connected components is cheaper: families linked to the same *leader* are not compared with
each other, so the cost of a large near-duplicate cluster is linear in its size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    ln,
    min_by,
    monotonically_increasing_id,
    nullif,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.llm import ragged
from riskloom.llm.blocks import (
    BLOCK_BYTES,
    MAX_DOC_ID,
    Block,
    BlockedCorpus,
    Columns,
    KeyCounts,
)
from riskloom.llm.documents import (
    row_key,
    pack_passthrough_columns,
    restore_passthrough_columns,
)
from riskloom.llm.set_families import Family, cluster_by_pivots, min_connected_rows
from riskloom.llm.texts import Texts, hash_windows, mix64
from riskloom.operators.components import connected_components
from riskloom.operators.joins import Lookup, salted_join
from riskloom.session import checkpoint_and_release

# Approximate maximum shingles per cell, the bucket within which families are clustered.
_CELL_SHINGLES = 1 << 19
# Approximate maximum entries per index block. Frequent shingles' posting lists are salted to fit.
_BLOCK_ENTRIES = 4096
# Band resolution: sizes within a block differ by a fraction of about 1 / _BANDS, as do reaches.
_BANDS = 16
# Smaller families do not indicate a large cluster, so using them as leaders would save no work.
_MIN_LEADER_SIZE = 4

# A class is identified by its minimum id and a digest of its size and shared shingles.
_NODE_TYPE = "struct<doc_id: long, digest: long>"
_SETS_SCHEMA = """doc_id long, row_hash long, size int, cell long, digest long, shared array<long>,
    prefix_counts array<long>"""
_FAMILIES_SCHEMA = f"""cell long, nodes array<{_NODE_TYPE}>, sizes array<long>, copies array<long>,
    pivot array<long>, changes array<array<long>>, is_core boolean,
    entries array<struct<shingle: long, holders: long, size: long, reach: long>>"""
_LINKS_SCHEMA = (
    f"node {_NODE_TYPE}, cell long, partner {_NODE_TYPE}, n_links long, high long"
)


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    block_bytes: int = BLOCK_BYTES,
    family_size: int = 1024,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Only ASCII letters are lowercased, and words are split on ASCII whitespace. A text with fewer
    than ``shingle_words`` words forms a single shingle. Shingles are compared by 64-bit hash.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id
    in its connected component) and, if ``count_links`` is set, ``n_links`` (the number of other
    rows linked to it). Other input columns are ignored.

    Texts that are null or have no words have no shingles or links. Rows with a null ``doc_id`` are
    linked normally, but ``component_id`` is null if the component has no non-null id. Duplicate
    rows link to each other. Texts are never truncated, and empty input produces empty output.
    ``block_bytes`` and ``family_size`` limit per-task memory and do not affect the result.
    """
    join = _Join(shingle_words, percent, family_size, count_links)
    corpus = BlockedCorpus.of(docs.select("doc_id", "text"), block_bytes)
    return _assign_components(corpus, join).select(
        "doc_id",
        col("size").cast("long").alias("n_shingles"),
        coalesce(nullif("root.doc_id", lit(MAX_DOC_ID)), "doc_id").alias(
            "component_id"
        ),
        *([zeroifnull("n_links").alias("n_links")] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    block_bytes: int = BLOCK_BYTES,
    family_size: int = 1024,
) -> DataFrame:
    """Deduplicate to one row per ``jaccard_join`` component, preserving all columns.

    Keeps the row with the minimum id (nulls last), breaking ties by a hash of the text. Rows with
    the same id and text are always deduplicated.
    """
    join = _Join(shingle_words, percent, family_size, count_links=False)
    corpus = BlockedCorpus.of(docs.select("doc_id", "text"), block_bytes)
    components = _assign_components(corpus, join).withColumn(
        "row", struct("doc_id", "row_hash")
    )
    min_key = min_by("row", struct(isnull("doc_id"), "row")).alias("row")
    singleton_key = when(isnull("root"), col("row")).alias("alone")
    keys_to_keep = components.groupBy("root", singleton_key).agg(min_key).select("row")
    keyed_df = pack_passthrough_columns(docs, doc_id="long", text="string").select(
        "*", row_key()
    )
    if corpus.has_crowds:
        # Deduplicate first to avoid skew: the join would shuffle all rows of a hot key to one task.
        keyed_df = keyed_df.dropDuplicates(["row"])
    deduplicated_df = keyed_df.join(
        checkpoint_and_release(keys_to_keep), "row", "left_semi"
    ).dropDuplicates(["row"])
    return restore_passthrough_columns(
        deduplicated_df, docs, {"doc_id": "doc_id", "text": "text"}
    )


def _assign_components(corpus: BlockedCorpus, join: "_Join") -> DataFrame:
    """Return each row's set size and, for linked rows, the link count and component ``root``."""
    counts = corpus.count_keys(lambda block: join.shingle_sets(block)[1])
    ordered_sets = partial(join.ordered_sets, KeyCounts(corpus.blocks))
    sets = checkpoint_and_release(corpus.revisit(counts, ordered_sets, _SETS_SCHEMA))

    families = _map_rows(_cells(sets), join.families, _FAMILIES_SCHEMA)
    families = checkpoint_and_release(
        families.withColumn("id", monotonically_increasing_id())
    )
    links = _compute_links(families, join)

    roots = connected_components(links.select("node", "partner"))
    classes = links.groupBy("node", "cell").agg(F.sum("n_links").alias("n_links"))
    classes = classes.join(roots, "node", "left").select(
        "cell", "node.digest", "n_links", coalesce("root", "node").alias("root")
    )
    return salted_join(
        sets.drop("shared", "prefix_counts"), classes, ["cell", "digest"], "left"
    )


def _cells(sets: DataFrame) -> DataFrame:
    """Collect classes into one row per cell. Duplicates are aggregated before the shuffle."""
    classes = (
        sets.where("cell IS NOT NULL")
        .groupBy("cell", "digest", "size", "shared", "prefix_counts")
        .agg(
            F.min(coalesce("doc_id", lit(MAX_DOC_ID))).alias("doc_id"),
            count("*").alias("n"),
        )
    )
    node = struct("doc_id", "digest").alias("node")
    member = struct(node, "size", col("n").alias("copies"), "shared", "prefix_counts")
    return classes.groupBy("cell").agg(
        sort_array(collect_list(member)).alias("members")
    )


def _compute_links(families: DataFrame, join: "_Join") -> DataFrame:
    """Compute links within each family and between candidate pairs of families."""
    payload = struct("id", "cell", "nodes", "sizes", "copies", "pivot", "changes")
    left_df = families.select(col("id").alias("low"), payload.alias("left"))
    right_df = families.select(col("id").alias("high"), payload.alias("right"))
    max_partitions = int(families.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        joined_df = salted_join(
            salted_join(pairs, right_df, ["high"]), left_df, ["low"], key_rows=pairs
        )
        # Pairs are small but CPU-heavy, so repartition explicitly to avoid size-based coalescing.
        repartitioned_df = joined_df.repartition(
            min(pairs.count() + 1, max_partitions), "low", "high"
        )
        return checkpoint_and_release(
            _map_rows(
                repartitioned_df.select("left", "right"), join.links, _LINKS_SCHEMA
            )
        )

    multi_doc_families = families.where("copies != array(1L)").select(
        payload.alias("left")
    )
    links = checkpoint_and_release(
        _map_rows(multi_doc_families, join.links, _LINKS_SCHEMA)
    )
    families_with_leader = families.withColumn("leader", lit(None).cast("long"))
    if not join.count_links:
        leader_pairs = checkpoint_and_release(_find_leaders(families.where("is_core")))
        leader_links = verify_pairs(leader_pairs)
        followers = leader_pairs.join(
            leader_links.select("high").distinct(), "high"
        ).toDF("id", "leader")
        families_with_leader = families.join(followers, "id", "left")
        links = links.union(leader_links)
    candidates = _candidates(
        families_with_leader.select("id", inline("entries"), "leader")
    )
    return links.union(verify_pairs(checkpoint_and_release(candidates)))


def _find_leaders(cores: DataFrame) -> DataFrame:
    """Pair each core (``high``) with the largest core that shares a prefix shingle (``low``)."""
    rank = struct(size("nodes").alias("members"), "id").alias("rank")
    entries = cores.select(col("id").alias("high"), rank, inline("entries"))
    eligible = entries.where(col("rank.members") >= _MIN_LEADER_SIZE)
    largest_by_shingle = eligible.groupBy("shingle").agg(F.max("rank").alias("largest"))
    candidates = (
        Lookup.of(largest_by_shingle)
        .attach(entries, ["shingle"], "inner")
        .groupBy("high")
    )
    return candidates.agg(F.max("largest")["id"].alias("low")).where("low != high")


def _candidates(entries: DataFrame) -> DataFrame:
    """Find pairs of families that share a prefix shingle and pass the positional filter.

    Each side's size must be at most the other's ``reach`` (its maximum partner size). The smaller
    set of a linked pair always has ``reach >= size``, so only those entries are indexed. Families
    with the same leader are indexed in separate blocks, which they skip when probing.
    """
    blocks = (
        entries.where("reach >= size")
        .groupBy(
            "shingle",
            col("leader").alias("led_by"),
            floor(ln("size") * _BANDS).alias("size_band"),
            floor(col("reach") * _BANDS / col("size")).alias("position_band"),
            pmod(xxhash64("id"), ceil(col("holders") / _BLOCK_ENTRIES)).alias("salt"),
        )
        .agg(
            F.min("size").alias("least_size"),
            F.max("reach").alias("best_reach"),
            collect_list(struct("id", "size", "reach")).alias("listed"),
        )
    )
    return (
        Lookup.of(blocks)
        .attach(entries, ["shingle"], "inner")
        .where(
            "least_size <= reach AND size <= best_reach AND (leader = led_by) IS NOT TRUE"
        )
        .select("id", "size", "reach", explode("listed").alias("other"))
        .where("other.id != id AND other.size <= reach AND size <= other.reach")
        .select(
            least("id", "other.id").alias("low"),
            greatest("id", "other.id").alias("high"),
        )
        .distinct()
    )


def _map_rows(df: DataFrame, function, schema: str) -> DataFrame:
    """Flat-map ``function`` over ``df``, passing each row's columns as Arrow scalars."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 64):
                rows = zip(*batch[start : start + 64].columns, strict=True)
                records = [record for row in rows for record in function(*row)]
                yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return df.mapInArrow(map_batches, spark_schema)


@dataclass(frozen=True)
class _Join:
    """Join parameters and executor-side logic for text blocks, cells and family pairs."""

    shingle_words: int
    percent: int
    family_size: int
    count_links: bool

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be 1 to 100 percent"
            )

    def shingle_sets(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and each text's distinct shingle hashes in ascending order."""
        texts = Texts.of(pc.ascii_lower(block.rows["text"]))
        words = texts.words()
        word_counts = np.diff(words.bounds)
        window_sizes = np.minimum(word_counts, self.shingle_words)
        n_shingles = np.where(word_counts > 0, word_counts - window_sizes + 1, 0)
        shingles = hash_windows(
            texts.hash_slices(words.starts, words.ends),
            ragged.concat_ranges(words.bounds[:-1], n_shingles),
            np.repeat(window_sizes, n_shingles),
        )
        bounds = ragged.lengths_to_bounds(n_shingles)
        for start, end in pairwise(bounds.tolist()):
            shingles[start:end].sort()
        is_first = np.zeros(len(shingles) + 1, bool)
        is_first[ragged.run_bounds(shingles)] = is_first[bounds] = True
        return ragged.lengths_to_bounds(is_first)[bounds], shingles[is_first[:-1]]

    def ordered_sets(
        self, counter: KeyCounts, block: Block, count_table: pa.Table
    ) -> Columns:
        """Return each row's set size and, if there are enough for a link, its shared shingles.

        Similar sets usually get the same cell key: the minimum shingle hash from the last prefix
        position onwards, salted by class according to that shingle's document frequency.
        """
        bounds, shingles = self.shingle_sets(block)
        counts = counter.read(count_table, shingles)
        sizes = np.diff(bounds)
        row_indices = ragged.owners(bounds)
        min_overlap = -(-sizes * self.percent // 100)
        n_shared = np.diff(ragged.lengths_to_bounds(counts > 1)[bounds])
        n_shared[n_shared < min_overlap] = 0
        can_link = n_shared > 0
        indices = np.flatnonzero((counts > 1) & can_link[row_indices])
        indices = indices[np.lexsort((counts[indices], row_indices[indices]))]
        shingles = shingles[indices]
        counts = counts[indices]
        bounds = ragged.lengths_to_bounds(n_shared)
        prefix_lengths = np.where(can_link, n_shared - min_overlap + 1, 0)

        digests = mix64(sizes.astype(np.uint64))
        cells = np.zeros(len(sizes), np.uint64)
        digests[can_link] += np.add.reduceat(shingles, bounds[:-1][can_link])
        for row in np.flatnonzero(can_link):
            start = bounds[row] + prefix_lengths[row] - 1
            min_index = start + shingles[start : bounds[row + 1]].argmin()
            capacity = min(
                self.family_size, max(_CELL_SHINGLES >> int(sizes[row]).bit_length(), 1)
            )
            cells[row] = shingles[min_index] ^ digests[row] % np.uint64(
                -(-counts[min_index] // capacity)
            )
        prefix_counts = counts[ragged.concat_ranges(bounds[:-1], prefix_lengths)]
        return {
            "doc_id": block.rows["doc_id"],
            "row_hash": block.rows["row_hash"],
            "size": sizes,
            "cell": pa.array(cells.view(np.int64), mask=~can_link),
            "digest": digests.view(np.int64),
            "shared": ragged.to_lists(bounds, shingles.view(np.int64)),
            "prefix_counts": ragged.to_lists(
                ragged.lengths_to_bounds(prefix_lengths), prefix_counts
            ),
        }

    def families(self, cell: pa.Scalar, members: pa.ListScalar) -> Iterator[dict]:
        """Cluster one cell's classes into families.

        Unless links are counted, each cluster's largest connected component becomes its own family,
        called a *core*. A single link to a core then connects to all of its members.
        """
        nodes, sizes, copies, shared, prefix_counts = members.values.flatten()
        sizes = sizes.to_numpy().astype(np.int64)
        copies = copies.to_numpy()
        sets = [value.values.to_numpy() for value in shared]
        counts = [value.values.to_numpy() for value in prefix_counts]
        for pivot, cluster in cluster_by_pivots(sets):
            in_core = np.full(len(cluster), not self.count_links)
            if in_core.sum() > 1:
                full_family = Family.around(
                    sets[pivot], [sets[i] for i in cluster], sizes[cluster]
                )
                component_ids = min_connected_rows(
                    full_family.links(full_family, self.percent)
                )[0]
                in_core = component_ids == np.bincount(component_ids).argmax()
            for is_core in np.unique(in_core):
                indices = cluster[in_core == is_core]
                family = Family.around(
                    sets[pivot], [sets[i] for i in indices], sizes[indices]
                )
                prefixes = [(sets[i], counts[i]) for i in indices]
                yield {
                    "cell": cell.as_py(),
                    "nodes": nodes.take(indices).to_pylist(),
                    "sizes": family.sizes,
                    "copies": copies[indices],
                    "pivot": family.pivot,
                    "changes": np.split(family.changes, family.bounds[1:-1]),
                    "is_core": is_core,
                    "entries": self._entries(prefixes, family.sizes, copies[indices]),
                }

    def links(
        self, left: pa.StructScalar, right: pa.StructScalar | None = None
    ) -> Iterator[dict]:
        """Compute links between two families, or within ``left`` if ``right`` is omitted.

        Yields each linked class with its link count and one partner in the same component. These
        edges alone preserve the connectivity of the full link graph.
        """
        is_self_join = right is None
        right = left if is_self_join else right
        links = _parse_family(left).links(_parse_family(right), self.percent)
        row_partners, column_partners = min_connected_rows(links)
        if is_self_join:
            # Row i and column i are the same class; combining their edges spans each component.
            counts = links @ _field_to_numpy(left, "copies") - links.diagonal()
            sides = [(left, counts, np.minimum(row_partners, column_partners))]
        else:
            sides = [
                (left, links @ _field_to_numpy(right, "copies"), row_partners),
                (right, _field_to_numpy(left, "copies") @ links, column_partners),
            ]
        left_nodes = left["nodes"].as_py()
        for side, counts, partners in sides:
            nodes = side["nodes"].as_py()
            common_fields = {"cell": side["cell"].as_py(), "high": right["id"].as_py()}
            for i in np.flatnonzero(counts):
                partner = left_nodes[partners[i]]
                yield common_fields | {
                    "node": nodes[i],
                    "partner": partner,
                    "n_links": counts[i],
                }

    def _entries(
        self,
        members: list[tuple[np.ndarray, np.ndarray]],
        sizes: np.ndarray,
        copies: np.ndarray,
    ) -> pa.StructArray:
        """Build a family's index entries: the minimum size and maximum reach per prefix shingle.

        Two sets can only overlap from their first common shingle onwards. A shingle's ``reach`` is
        the largest partner size for which those remaining shingles can still meet the threshold.
        Shingles that occur only within the family are not indexed.
        """
        prefix_lengths = np.array([len(counts) for _, counts in members])
        shingles = np.concatenate([shared[: len(counts)] for shared, counts in members])
        doc_freqs = np.concatenate([counts for _, counts in members])
        n_remaining = -ragged.concat_ranges(
            -np.array([len(shared) for shared, _ in members]), prefix_lengths
        )
        sizes = np.repeat(sizes, prefix_lengths)
        max_partner_sizes = n_remaining * (100 + self.percent) // self.percent - sizes

        order = np.argsort(shingles)
        run_starts = ragged.run_bounds(shingles[order])[:-1]
        entries = {
            "shingle": shingles[order[run_starts]],
            "holders": doc_freqs[order[run_starts]],
            "size": np.minimum.reduceat(sizes[order], run_starts),
            "reach": np.maximum.reduceat(max_partner_sizes[order], run_starts),
        }
        occurs_elsewhere = (
            np.add.reduceat(np.repeat(copies, prefix_lengths)[order], run_starts)
            < entries["holders"]
        )
        return pa.StructArray.from_arrays(
            [v[occurs_elsewhere] for v in entries.values()], list(entries)
        )


def _field_to_numpy(family: pa.StructScalar, name: str) -> np.ndarray:
    return family[name].values.to_numpy()


def _parse_family(family: pa.StructScalar) -> Family:
    deltas = family["changes"].values
    pivot = _field_to_numpy(family, "pivot")
    sizes = _field_to_numpy(family, "sizes")
    return Family(pivot, ragged.flatten(deltas), ragged.list_bounds(deltas), sizes)
