"""Test chat snapshot deduplication against a brute-force reference. All chat turns are synthetic."""

import random
from collections import Counter

import pytest

from eodlake.llm.chats import ChatTemplate, format_chats, maximal_conversations
from tests.builders import values


def create_turns_df(spark, rows):
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return turns_df.selectExpr(
        "*", "1 AS part", "2 AS digest", "3 AS position", "4 AS high", "5 AS messages"
    )


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("part_turns", [3, 1024])
def test_removes_prefix_and_duplicate_conversations(spark, part_turns):
    rng = random.Random(1)
    messages = [("user", "a"), ("user", "b"), ("assistant", "a"), ("use", "ra")]
    chats = {
        n: (("system", "hi"), *rng.choices(messages, k=rng.randrange(6)))
        for n in range(400)
    }
    chats |= {
        400 + n: tuple(("user", str(turn)) for turn in range(length))
        for n, length in enumerate((1500, 1499))
    }
    rows = [
        (n, n % 3 + (1 + n % 2) * i, *message)
        for n, chat in chats.items()
        for i, message in enumerate(chat)
    ]
    prefixes = {chat[:length] for chat in chats.values() for length in range(len(chat))}
    copy_counts = Counter(chats.values())
    min_conv_ids = {chat: n for n, chat in reversed(chats.items())}

    result_df = maximal_conversations(
        create_turns_df(spark, rows + rows[::7]), part_turns=part_turns
    )
    assert values(result_df, "conv_id", "n_turns", "n_copies") == Counter(
        (min_conv_ids[chat], len(chat), count)
        for chat, count in copy_counts.items()
        if chat not in prefixes
    )


def test_renders_template_and_marks_training_spans(spark):
    chat = [
        ("user", "Größe? 😀"),
        ("assistant", "Big."),
        ("user", "Why?"),
        ("assistant", "z" * 200_000),
    ]
    snapshots = [
        (length, turn, *chat[turn]) for length in (1, 2, 3, 4) for turn in range(length)
    ]
    (row,) = format_chats(create_turns_df(spark, snapshots[::-1])).collect()
    assert (row.conv_id, row.part, row.n_turns, row.n_copies) == (4, 0, 4, 1)
    assert row.text == "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in chat
    )
    span_texts = [row.text[start:end] for start, end in row.trained_spans]
    assert span_texts == [f"{text}<|im_end|>\n" for _, text in chat[1::2]]


def test_handles_nulls_ties_duplicates_and_multipart_chats(spark):
    rows = [
        (None, 0, "user", "lost"),
        (1, None, None, None),
        (1, 1, "bot", "x"),
        (1, 1, "bot", "x"),
        (1, 12, "bot", "late"),
        (2, 0, "a", "tie"),
        (2, 0, "b", "tie"),
        (3, 5, "b", "tie"),
        (3, 5, "a", "tie"),
    ]
    result_df = format_chats(
        create_turns_df(spark, rows),
        ChatTemplate("[", "]", ";", ("bot",)),
        part_turns=10,
    )
    assert values(result_df, "conv_id", "part", "n_turns", "n_copies", "text") == {
        (1, 0, 3, 1, "[unknown];[bot]x;"): 1,
        (1, 1, 3, 1, "[bot]late;"): 1,
        (2, 0, 2, 2, "[a]tie;[b]tie;"): 1,
    }
    assert format_chats(create_turns_df(spark, [])).isEmpty()
