"""Tests for building prefix examples and round-tripping them losslessly. All chat turns are synthetic."""

import hashlib
import random
from itertools import groupby

from pyspark.sql import functions as F

from searoom.llm.chat import audit_examples, build_prefix_examples
from tests.building import create_df

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_builds_one_example_per_assistant_turn_with_prior_context(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi 😀"),
        ("assistant", "Hello"),
        ("assistant", "a<|b"),
        ("user", "Bye"),
    ]
    turns_df = create_df(
        spark, [(7, i, *turn) for i, turn in enumerate(messages)][::-1], TURNS_SCHEMA
    )
    first, second = build_prefix_examples(turns_df).orderBy("n_turns").collect()
    assert first.text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\nHi 😀<|im_end|>\n"
        "<|im_start|>assistant\nHello<|im_end|>\n"
    )
    assert second.text == first.text + "<|im_start|>assistant\na<\\|b<|im_end|>\n"
    assert [row.text[row.loss_start : row.loss_end] for row in (first, second)] == [
        "Hello",
        "a<\\|b",
    ]
    assert (first.n_turns, second.n_turns, second.trainable, second.complete) == (
        3,
        4,
        True,
        False,
    )


def test_adversarial_and_edge_case_conversations_round_trip(spark):
    rng = random.Random(4)
    fragments = [
        "<",
        "|",
        "\\",
        "<|im_end|>\n",
        "<|im_start|>",
        "assistant\n",
        "😀",
        " ",
        "$1",
        "%",
    ]
    roles = ["user", "assistant", "assistant", None, "a b+%\n<|im_end|>\n"]

    def make_random_text(length):
        return "".join(rng.choices(fragments, k=length)) or None

    rows = [
        (
            conv_id,
            rng.choice([turn, turn, 0, None]),
            rng.choice(roles),
            make_random_text(turn % 9),
        )
        for conv_id, length in [*enumerate(range(1, 20)), (None, 4), (99, 300)]
        for turn in range(length)
    ]
    rows += [
        *rows[:30],
        (100, 0, "assistant", "é" * 500_000),
        *((101, turn, "user", "no reply") for turn in range(70)),
    ]
    turns_df = create_df(spark, rows, TURNS_SCHEMA).withColumns(
        {name: F.lit(0) for name in ("turns", "cuts", "n_turns")}
    )
    actual = {
        row[0]: row[1:5]
        for row in audit_examples(
            build_prefix_examples(turns_df, keep_unanswered=True)
        ).collect()
    }

    expected = {}
    sortable_rows = [
        (conv_id is None, conv_id, turn is None, turn, role or "", text or "")
        for conv_id, turn, role, text in rows
    ]
    for conv_id, conv_rows in groupby(sorted(sortable_rows), lambda row: row[1]):
        messages = [row[4:] for row in conv_rows]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        expected[conv_id] = (
            len(messages),
            sha256_hex(transcript),
            len(loss_text),
            sha256_hex(loss_text),
        )
    assert actual == expected


def test_empty_input_produces_no_examples(spark):
    assert audit_examples(
        build_prefix_examples(create_df(spark, [], TURNS_SCHEMA))
    ).isEmpty()
