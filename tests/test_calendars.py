"""Tests for bitmap calendars against a month-by-month reference, using multi-block histories."""

import random
from collections import Counter

import pytest

from riskloom.operators.calendars import find_spells, transition_counts
from riskloom.sources.inputs import local_table

RANKS = 4


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    random_rows = [
        (key, rng.randrange(-140, 140), rng.randrange(RANKS))
        for key in range(12)
        for _ in range(60 * key + 1)
    ]
    return random_rows + [(99, month, 1) for month in range(-200, 200)]


@pytest.fixture(scope="module")
def ranks(rows):
    return {(key, month): rank for key, month, rank in sorted(rows)}


@pytest.fixture
def table(spark, rows):
    return local_table(spark, rows, "key int, month int, rank int")


def test_transition_counts_match_reference(table, ranks):
    expected = Counter(
        (rank, ranks[key, month + 1])
        for (key, month), rank in ranks.items()
        if (key, month + 1) in ranks
    )
    actual = transition_counts(table, "key", "month", "rank", RANKS).collect()
    assert {
        (row.origin, row.destination): row.transitions for row in actual
    } == expected


def test_spells_match_reference(table, ranks):
    last_month_by_key = dict(sorted(ranks))
    expected = []
    for (key, start), rank in ranks.items():
        if rank and not ranks.get((key, start - 1)):
            end = start
            while ranks.get((key, end + 1)):
                end += 1
            peak_rank = max(ranks[key, month] for month in range(start, end + 1))
            outcome = "ongoing" if end == last_month_by_key[key] else "gap"
            outcome = "ended" if (key, end + 1) in ranks else outcome
            expected.append((key, start, end, end - start + 1, peak_rank, outcome))
    assert sorted(
        find_spells(table, "key", "month", "rank", RANKS).collect()
    ) == sorted(expected)
