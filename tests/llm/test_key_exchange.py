"""Tests for aggregating values by key across blocks, with single- and multi-level exchanges."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from riskloom.llm import key_exchange
from riskloom.llm.jaccard_join import jaccard_join
from riskloom.llm.key_exchange import (
    MESSAGE_SCHEMA,
    Answers,
    KeyExchange,
    select_wave,
    pack,
    unpack,
)
from riskloom.llm.substring_dedup import remove_repeated_windows
from riskloom.llm.suffix_dedup import remove_repeated_bytes
from riskloom.llm.texts import mix64
from tests.llm import (
    corpora,
    test_jaccard_join,
    test_substring_dedup,
    test_suffix_dedup,
)


def make_block_keys(block, count=300):
    """Generate a block's keys: one shared by every block, and the rest by only a few."""
    random_keys = np.random.default_rng(block).integers(1, 20 * count, count, np.uint64)
    return np.unique(mix64(np.append(np.uint64(0), random_keys) + np.uint64(1)))


def send_keys(exchange, block, keys):
    return exchange.send(
        block, keys[None], np.stack([np.ones(len(keys), int), keys.view(int) % 5])
    )


@pytest.mark.parametrize(
    "values", [[], [0, 255], [256, 7], [2**32, 1], [-1, -(2**63), 2**63 - 1]]
)
def test_pack_unpack_round_trips(values):
    matrix = np.array([values, [3] * len(values)], np.int64)
    assert np.array_equal(unpack(pack(matrix)), matrix)


@pytest.mark.parametrize("fan_out, levels", [(512, 1), (5, 2), (3, 3)])
def test_each_block_receives_totals_and_each_key_has_one_owner(spark, fan_out, levels):
    exchange = KeyExchange(23, fan_out=fan_out)
    keys = [make_block_keys(block)[: None if block != 4 else 0] for block in range(23)]
    messages = pa.concat_tables(
        send_keys(exchange, *block_and_keys) for block_and_keys in enumerate(keys)
    )
    responses = exchange.answers(
        spark.createDataFrame(messages.combine_chunks(), MESSAGE_SCHEMA)
    ).toArrow()
    totals = Counter(np.concatenate(keys).tolist())
    owner_counts = Counter()
    for block, block_keys in enumerate(keys):
        (counts, sums), owned = Answers.of(
            responses.filter(pc.field("block") == block), 2
        )
        assert counts.tolist() == [totals[key] for key in block_keys.tolist()]
        assert np.array_equal(sums, counts * (block_keys.view(int) % 5))
        owner_counts.update(block_keys[owned].tolist())
    assert owner_counts == Counter(set(totals)) and exchange.levels == levels


@pytest.mark.parametrize("blocks", [8, 64, 512])
def test_messages_per_level_scale_linearly_with_bounded_fan_in(blocks):
    exchange = KeyExchange(blocks, fan_out=8)
    messages = pa.concat_tables(
        send_keys(exchange, block, make_block_keys(block)) for block in range(blocks)
    )
    for level in range(1, exchange.levels + 1):
        assert Counter(messages["block"].to_pylist()) == dict.fromkeys(range(blocks), 8)
        if level < exchange.levels:
            received = messages.sort_by("block")
            batches = (
                received[start : start + 8] for start in range(0, len(received), 8)
            )
            messages = pa.concat_tables(
                exchange._pass_on(batch, level) for batch in batches
            )


@pytest.mark.parametrize("waves", [1, 2, 3, 7])
def test_waves_range_partition_keys_and_each_reaches_all_receivers(waves):
    boundaries = [
        (wave << 64) // waves + offset
        for wave in range(waves + 1)
        for offset in (-1, 0, 1)
    ]
    keys = np.union1d(
        make_block_keys(0, 3000),
        np.array([b for b in boundaries if 0 <= b < 2**64], np.uint64),
    )
    partitions = [
        select_wave(keys[None], np.arange(len(keys))[None], n, waves)
        for n in range(waves)
    ]
    assert np.hstack([indices[0] for _, indices in partitions]).tolist() == list(
        range(len(keys))
    )
    for rescaled_keys, indices in partitions:
        assert (rescaled_keys[0, 1:] > rescaled_keys[0, :-1]).all()
        assert len(KeyExchange(8).send(0, rescaled_keys, indices)) == 8


def test_multi_level_exchange_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(key_exchange, "FAN_OUT", 4)
    rows = corpora.generate_corpus_with_duplicates(3)
    docs = corpora.create_documents_df(spark, rows)
    for operator, test_module, length in [
        (remove_repeated_windows, test_substring_dedup, 20),
        (remove_repeated_bytes, test_suffix_dedup, 50),
    ]:
        expected = corpora.sort_rows(test_module.brute_force(rows, length))
        assert test_module.outcome(operator(docs, block_bytes=6000)) == expected
    joined_rows = jaccard_join(docs, block_bytes=6000).collect()
    assert corpora.sort_rows(joined_rows) == corpora.sort_rows(
        test_jaccard_join.brute_force(rows)
    )
