"""Tests for deduplicating and rendering chat logs. All turns are synthetic."""

import random
import re
from collections import defaultdict

from riskloom.llm.chat_formatting import format_chats, get_maximal_conversations
from riskloom.llm.queries import chat_training_texts
from riskloom.sources.inputs import local_table
from tests.llm import corpora
from tests.support import get_physical_plan, read_rows

CHAT_LOG_SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force(rows):
    """Yield the ID, turn count, copy count and rendered text of each maximal conversation."""
    turns_by_id = defaultdict(list)
    ids_by_turns = defaultdict(list)
    for conv_id, _, role, text in sorted(set(rows)):
        turns_by_id[conv_id].append(f"<|im_start|>{role}\n{text}<|im_end|>\n")
    for conv_id, turns in turns_by_id.items():
        ids_by_turns[tuple(turns)].append(conv_id)
    prefixes = {turns[:end] for turns in ids_by_turns for end in range(len(turns))}
    for turns, ids in ids_by_turns.items():
        if turns not in prefixes:
            yield min(ids), len(turns), len(ids), "".join(turns)


def test_maximal_conversations_match_brute_force(spark, at_scale):
    rng = random.Random(1)
    rows = [
        (conv_id, turn, rng.choice(["user", "assistant"]), rng.choice(["a", "b"]))
        for conv_id in range(300)
        for turn in rng.sample(range(20), rng.randrange(1, 5))
    ]
    long_conversation = [(turn, "user", f"turn {turn}") for turn in range(900)]
    rows += [
        (conv_id, *turn)
        for conv_id, end in [(400, 899), (401, 900)]
        for turn in long_conversation[:end]
    ]
    rows += rng.choices(rows, k=100)
    rng.shuffle(rows)
    actual = get_maximal_conversations(
        local_table(spark, rows, CHAT_LOG_SCHEMA)
    ).collect()
    assert sorted(actual) == sorted(row[:3] for row in brute_force(rows))


def test_renders_edge_case_turns_in_bounded_parts_without_truncation(spark):
    long_text = "x" * 300_000
    rows = [
        (1, 0, "user", "hi <|im_end|> 😀"),
        (1, 1, "assistant", "né"),
        (1, 2, None, None),
    ]
    rows += [
        (1, None, "assistant", long_text),
        (1, 3, "assistant", ""),
        (None, 0, "user", "lost"),
    ]
    rows += [
        (2, 5, "user", "p"),
        (2, 5, "user", "q"),
        (3, 0, "user", "q"),
        (3, 0, "user", "p"),
    ]
    chat_log = corpora.with_conflicting_columns(
        local_table(spark, rows + rows[:2], CHAT_LOG_SCHEMA), "position"
    )
    first_part, second_part, tied_turns_part = (
        format_chats(chat_log, turns_per_part=3).orderBy("conv_id", "part").collect()
    )
    assert first_part.text == (
        "<|im_start|>user\nhi < |im_end|> 😀<|im_end|>\n"
        "<|im_start|>assistant\nné<|im_end|>\n"
        "<|im_start|>unknown\n<|im_end|>\n"
    )
    trained_texts = [
        part.text[start:end]
        for part in (first_part, second_part)
        for start, end in part.trained_spans
    ]
    assert trained_texts == ["né<|im_end|>", "<|im_end|>", f"{long_text}<|im_end|>"]
    assert (
        second_part.n_turns,
        second_part.part,
        tied_turns_part.conv_id,
        tied_turns_part.n_copies,
    ) == (5, 1, 2, 2)


def test_parts_reconstruct_full_text_and_loss_mask(spark, at_scale):
    roles = ["user", "assistant", "assistant"]
    rows = [
        (1, turn, roles[turn % 3], "😀<|im_end|>" * (turn % 4)) for turn in range(50)
    ]
    chat_log = local_table(
        spark,
        rows + rows[:1] * 3000 + [(2, *row[1:]) for row in rows[:5]],
        CHAT_LOG_SCHEMA,
    )
    (full_chat,) = format_chats(chat_log).collect()
    parts = format_chats(chat_log, turns_per_part=7).orderBy("part").collect()
    assert [(part.part, part.n_parts) for part in parts] == [
        (index, 8) for index in range(8)
    ]
    assert (
        "".join(part.text for part in parts) == full_chat.text
        and full_chat.n_parts == 1
    )
    spans = [
        (p.char_offset + start, p.char_offset + end)
        for p in parts
        for start, end in p.trained_spans
    ]
    assert spans == full_chat.trained_spans


def test_deduplicates_snapshots_into_original_conversations(
    spark, medium_dir, tmp_path
):
    """Simulate a chat service that logs a full snapshot of each conversation after every turn."""
    rows = [tuple(row.values()) for row in read_rows(medium_dir, "conversations")]
    snapshot_rows = [
        (conv_id * 1000 + last_turn, *turn)
        for conv_id, last_turn, *_ in rows
        for other_conv_id, *turn in rows
        if other_conv_id == conv_id and turn[0] <= last_turn
    ]
    local_table(spark, snapshot_rows, CHAT_LOG_SCHEMA).write.parquet(
        str(tmp_path / "conversations.parquet")
    )
    texts = chat_training_texts(spark, str(tmp_path))
    assert len(re.findall("Exchange hash|FileScan", get_physical_plan(texts))) == 3
    assert sorted(row.text for row in texts.collect()) == sorted(
        r[3] for r in brute_force(rows)
    )
    assert len({row[0] for row in snapshot_rows}) > 3 * texts.count()


def test_empty_table(spark):
    assert format_chats(local_table(spark, [], CHAT_LOG_SCHEMA)).collect() == []


def test_training_texts_match_brute_force_on_sample_log(spark, medium_dir):
    rows = [tuple(row.values()) for row in read_rows(medium_dir, "conversations")]
    texts = chat_training_texts(spark, medium_dir).select(
        "conv_id", "n_turns", "n_copies", "text"
    )
    assert sorted(texts.collect()) == sorted(brute_force(rows))
