"""Tests for chat formatting. All messages are synthetic."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from firmlake.llm.chat import (
    as_reply_chains,
    format_reply_trees,
    extract_masked_texts,
    parse_turns,
)
from firmlake.llm.queries import conversation_digests
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    row_counts,
    generate_prose,
    has_python_operator,
    table,
)

MESSAGE_SCHEMA = "conv_id long, message_id string, parent_id string, role string, text string, score double"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_conversation_paths(formatted_df):
    rows = formatted_df.select(
        "conv_id", "rank", parse_turns(F.col("text"))["text"]
    ).collect()
    return {(conv_id, rank): " ".join(turn_texts) for conv_id, rank, turn_texts in rows}


def test_ranks_branches_by_mean_score_then_length(spark, cluster_like, without_python):
    tree = [
        ("q", None, None),
        ("a", "q", 0.25),
        ("b", "q", 0.75),
        ("c", "b", None),
        ("d", "c", 0.75),
        ("e", "c", 0.25),
    ]
    tree += [("f", "q", 0.75), ("g", "q", None)]
    rows = [
        (1, message_id, parent_id, "user", message_id, score)
        for message_id, parent_id, score in tree
    ]
    formatted_df = format_reply_trees(
        table(spark, rows, MESSAGE_SCHEMA).withColumn("rank", F.lit("own")), branches=4
    )
    assert not has_python_operator(formatted_df)
    assert collect_conversation_paths(formatted_df) == {
        (1, 1): "q b c d",
        (1, 2): "q f",
        (1, 3): "q b c e",
        (1, 4): "q a",
    }


def test_applies_chat_template_and_loss_mask(spark):
    turns = table(
        spark,
        [(1, 0, "user", "Hi 🙂"), (1, 1, "assistant", r"\ ### </turn>")],
        TURN_SCHEMA,
    )
    row = format_reply_trees(as_reply_chains(turns)).first()
    assert (
        row.text
        == "### user: Hi 🙂</turn>\n"
        + r"### assistant: \\ #\#\# <\/turn></turn>"
        + "\n"
    )
    assert [row.text[start : start + length] for start, length in row.loss_spans] == [
        r"\\ #\#\# <\/turn>"
    ]


def test_handles_cycles_orphans_and_duplicate_ids(spark):
    edges = [
        (1, "a", "b"),
        (1, "b", "a"),
        (1, "c", "b"),
        (1, "r", None),
        (2, "s", "s"),
        (3, "o", "gone"),
    ]
    edges += [
        (3, "p", "o"),
        (3, "p", "o"),
        (3, None, "p"),
        (None, "x", None),
        (None, "y", "x"),
    ]
    messages = table(
        spark, [(*edge, "user", edge[1], None) for edge in edges], MESSAGE_SCHEMA
    )
    assert collect_conversation_paths(format_reply_trees(messages, branches=9)) == {
        (1, 1): "r",
        (3, 1): "o p",
        (None, 1): "x y",
    }


def test_adversarial_long_and_deep_conversations_round_trip(spark):
    rng, fragments = random.Random(0), [
        "\\",
        "#",
        "### ",
        ":",
        " ",
        "</turn>",
        "</turn",
        "<",
        "/",
        ">",
        "\n",
        "﻿",
        "é",
    ]

    def generate_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    conversations = [
        [
            (rng.choice(["assistant", generate_fuzz_text()]), generate_fuzz_text())
            for _ in range(n)
        ]
        for n in (1, 2, 5, 257)
    ]
    conversations.append(
        [
            ("assistant", text or "")
            for text in [*EDGE_CASE_TEXTS, generate_prose(1, 200_000)]
        ]
    )
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in enumerate(conversations)
        for turn, message in enumerate(messages)
    ]
    formatted_df = format_reply_trees(
        as_reply_chains(table(spark, rows, TURN_SCHEMA))
    ).orderBy("conv_id")
    parsed_rows = formatted_df.select(
        parse_turns(F.col("text")),
        extract_masked_texts(F.col("text"), F.col("loss_spans")),
    ).collect()
    for messages, (turns, masked_texts) in zip(conversations, parsed_rows, strict=True):
        assert [tuple(turn) for turn in turns] == messages
        assert masked_texts == [text for role, text in messages if role == "assistant"]


def test_digests_handle_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 7, "assistant", "é"),
        (1, 7, "assistant", "é"),
        (1, 2, None, None),
    ]
    turns_text = "\n\nassistant\né\nassistant\né\nuser\nlast\n"
    masked_text = "éé"
    digests = conversation_digests(table(spark, rows, TURN_SCHEMA)).drop(
        "formatted_chars"
    )
    assert row_counts(digests) == {
        (
            1,
            4,
            sha256(turns_text.encode()).hexdigest(),
            2,
            sha256(masked_text.encode()).hexdigest(),
        ): 1
    }


def test_empty_input_returns_no_rows(spark):
    assert format_reply_trees(table(spark, [], MESSAGE_SCHEMA)).collect() == []
