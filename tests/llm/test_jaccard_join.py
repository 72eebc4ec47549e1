"""Tests for the Jaccard join and its connected components against brute-force references."""

import random
import re
import string

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from riskloom.llm import jaccard_join as join_module
from riskloom.llm.jaccard_join import drop_near_duplicates, jaccard_join
from riskloom.llm.queries import near_duplicate_groups
from riskloom.llm.set_families import Family
from riskloom.operators.components import connected_components
from riskloom.sources.inputs import local_table
from tests.llm import corpora
from tests.support import read_rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def hash_shingles(text, size):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    starts = range(max(len(words) - size + 1, 1)) if words else []
    return {hash(tuple(words[start : start + size])) for start in starts}


def brute_force(rows, size=5, percent=80):
    """Yield each row's ID, shingle count, component ID and link count."""
    shingle_sets = [hash_shingles(text, size) for _, text in rows]
    neighbors = [set() for _ in rows]
    for i, a in enumerate(shingle_sets):
        for j, b in enumerate(shingle_sets[:i]):
            if a and 100 * min(len(a), len(b)) >= percent * max(len(a), len(b)):
                if 100 * (overlap := len(a & b)) >= percent * (
                    len(a) + len(b) - overlap
                ):
                    neighbors[i].add(j)
                    neighbors[j].add(i)
    for i, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {i}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbors[j] for j in frontier)) - visited
        ids = [rows[j][0] for j in visited if rows[j][0] is not None]
        yield doc_id, len(shingle_sets[i]), min(ids, default=None), len(neighbors[i])


def generate_mutated_corpus(seed):
    """Generate texts by successive small edits, so many pairs are near the similarity threshold."""
    rng = random.Random(seed)
    texts = [
        corpora.generate_text(rng, n_words).split()
        for n_words in (4, 9, 14, 30, 50, 50, 90, 200)
    ]
    for _ in range(300):
        words = list(rng.choice(texts))
        pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
        words[pos : pos + rng.randrange(3)] = rng.choices(
            ["A", "a", f"n{len(texts)}"], k=2
        )
        texts.append(words[: rng.choice([None, None, -1])])
    ids = rng.sample(range(1000, 5000), len(texts))
    return list(
        zip(ids, map(" ".join, texts), strict=True)
    ) + corpora.generate_corpus_with_duplicates(seed)


def test_overlaps_derived_from_pivots_are_exact():
    rng = np.random.default_rng(3)

    def make_family():
        pivot, *members = (np.flatnonzero(rng.random(6000) < 0.5) for _ in range(6))
        return Family.around(pivot, members, np.full(5, 6000)), [
            set(m) for m in members
        ]

    (left, left_sets), (right, right_sets) = make_family(), make_family()
    assert left.overlaps(right).tolist() == [
        [len(a & b) for b in right_sets] for a in left_sets
    ]


@pytest.mark.parametrize(
    "size, percent, family_size", [(5, 80, 1024), (5, 80, 2), (2, 55, 16)]
)
def test_matches_brute_force(spark, at_scale, size, percent, family_size):
    rows = generate_mutated_corpus(family_size)
    joined_df = jaccard_join(
        corpora.create_documents_df(spark, rows), size, percent, 20_000, family_size
    )
    expected = brute_force(rows, size, percent)
    assert corpora.sort_rows(joined_df.collect()) == corpora.sort_rows(expected)


def test_components_match_brute_force_without_link_counts(spark):
    rows = generate_mutated_corpus(3)
    joined_df = jaccard_join(
        corpora.create_documents_df(spark, rows), family_size=8, count_links=False
    )
    expected = (row[:3] for row in brute_force(rows))
    assert corpora.sort_rows(joined_df.collect()) == corpora.sort_rows(expected)


def generate_near_duplicates(count):
    rng, rows = random.Random(4), []
    for doc_id in range(count):
        words = [f"w{i}" for i in range(250)]
        for pos in rng.sample(range(250), 2):
            words[pos] = "edited"
        rows.append((doc_id, " ".join(words)))
    return rows


def test_family_pairs_are_balanced_across_partitions(spark, monkeypatch):
    partition_sizes = []
    original_map_rows = join_module._map_rows

    def spy_map_rows(df, *args):
        if df.columns == ["left", "right"]:
            partition_sizes.extend(
                size for _, size in df.groupBy(spark_partition_id()).count().collect()
            )
        return original_map_rows(df, *args)

    monkeypatch.setattr(join_module, "_map_rows", spy_map_rows)
    jaccard_join(
        corpora.create_documents_df(spark, generate_near_duplicates(400)),
        family_size=20,
    )
    assert len(partition_sizes) == 8 and max(partition_sizes) < sum(partition_sizes) / 4


def test_large_near_duplicate_group_avoids_comparing_all_family_pairs(
    spark, monkeypatch
):
    rows = generate_near_duplicates(3000)
    candidate_counts = []
    original_candidates = join_module._candidates

    def spy_candidates(entries):
        candidate_counts.append(original_candidates(entries).count())
        return original_candidates(entries)

    monkeypatch.setattr(join_module, "_candidates", spy_candidates)
    deduplicated_df = drop_near_duplicates(
        corpora.create_documents_df(spark, rows), family_size=20
    )
    assert deduplicated_df.collect() == rows[:1]
    assert candidate_counts[0] < 5 * 3000 / 20


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{i}" for i in range(100_004)]
    template = " ".join(f"t{i}" for i in range(21))
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:80_004])),
        (3, " ".join(words[-80_003:])),
    ]
    # These differ only in shingles unique to each document, but enough to fall below the threshold.
    rows += [(4, f"{template} a b c"), (5, f"{template} d e f")]
    actual = (
        jaccard_join(corpora.create_documents_df(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in actual] == [1, 1, 3, 4, 5]
    assert [row.n_links for row in actual] == [1, 1, 0, 0, 0]


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = random.Random(1).sample(range(100, 160), 60)
    edges = [*zip(chain, chain[1:]), *((leaf, 99) for leaf in range(5, 60)), (3, 3)]
    roots_df = connected_components(local_table(spark, edges, "a long, b long"))
    expected = dict.fromkeys(range(101, 160), 100) | dict.fromkeys(
        [*range(6, 60), 99], 5
    )
    assert dict(roots_df.collect()) == expected


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (7, "a b c"),
        (None, "a b c"),
        (3, "A b  c"),
        (3, "A b  c"),
        (None, "x"),
        (None, "X"),
    ]
    rows += [(8, None), (9, None), (10, ""), (11, "alone"), (11, "apart")]
    deduplicated_df = drop_near_duplicates(
        corpora.with_conflicting_columns(corpora.create_documents_df(spark, rows))
    )
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        10,
        11,
        11,
        3,
        8,
        9,
        None,
    ]
    corpora.assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_table(spark):
    assert jaccard_join(corpora.create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("count_links", [False, True])
def test_sample_corpus_groups_match_brute_force(spark, medium_dir, count_links):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(medium_dir, "documents")]
    groups_df = near_duplicate_groups(spark, medium_dir, count_links)
    expected = (row[: 3 + count_links] for row in brute_force(rows))
    assert corpora.sort_rows(groups_df.collect()) == corpora.sort_rows(expected)
