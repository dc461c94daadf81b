"""Tests for chat examples: parity with plain string formatting and round-trip parsing. All turns are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from layerwatch.llm import chat
from layerwatch.llm.audits import audit_chat_examples
from layerwatch.llm.tables import SCHEMAS
from tests.llm import made_up, naive

ADVERSARIAL_FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "<|endoftext|>",
    "<",
    "|",
    "\\",
    "<\\|",
    ">",
    "\n",
    "%",
    "%0A",
    "$1",
    "😀",
    "a",
]


def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["conversations"]).coalesce(2)


def make_edge_case_rows():
    rng = random.Random(1)

    def adversarial_text():
        return "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(7)))

    def random_role():
        return rng.choice(
            ["user", "assistant", "assistant", "Assistant", None, adversarial_text()]
        )

    rows = [
        (conv_id, rng.choice([None, *range(-3, 9)]), random_role(), adversarial_text())
        for conv_id in range(60)
        for _ in range(conv_id % 9)
    ]
    rows += [
        (60, turn, "assistant", text)
        for turn, text in enumerate(made_up.EDGE_CASE_TEXTS)
    ]
    rows += [
        (61, 0, "user", made_up.prose(0, 100_000)),
        (61, 1, "assistant", "ok"),
        (None, 0, "assistant", "lost"),
    ]
    return rng.sample(rows, len(rows)) + rows[:20]


def test_builds_one_example_per_reply_with_all_preceding_turns(spark):
    turns = [("system", "Be brief."), ("user", "Hi 😀"), ("assistant", "Hello")]
    turns += [("assistant", "<|im_end|>"), ("user", "?")]
    df = table(
        spark,
        [(7, i, *turn) for i, turn in enumerate(turns)][::-1]
        + [(8, 0, "user", "Anyone?")],
    )
    first, second = chat.build_prefix_examples(df).orderBy("example").collect()
    assert first.text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\nHi 😀<|im_end|>\n"
        "<|im_start|>assistant\nHello<|im_end|>\n"
    )
    assert second.text == first.text + "<|im_start|>assistant\n<\\|im_end|><|im_end|>\n"
    assert [row.text[row.loss_start : row.loss_end] for row in (first, second)] == [
        "Hello",
        "<\\|im_end|>",
    ]

    examples_df = chat.build_prefix_examples(
        df, keep_unanswered=True, train_turn_end=True
    ).orderBy("conv_id", "example")
    loss_texts = [
        row.loss_end and row.text[row.loss_start : row.loss_end]
        for row in examples_df.collect()
    ]
    assert loss_texts == ["Hello<|im_end|>", "<\\|im_end|><|im_end|>", None, None]


def test_example_parts_preserve_turns_and_escape_special_tokens(spark):
    rows = make_edge_case_rows()
    examples_df = chat.build_prefix_examples(
        made_up.with_conflicting_columns(table(spark, rows)), part_turns=3
    )
    parts_by_example = defaultdict(list)
    parsed_df = examples_df.withColumns(
        {"turns": chat.parse_turns(F.col("text")), "trained": chat.extract_loss_text()}
    )
    for row in parsed_df.orderBy("part").collect():
        assert row.text.count("<|") == 2 * len(row.turns) <= 2 * 3
        parts_by_example[row.conv_id, row.example].append(row)

    expected = {
        (conv_id, example): turns[: reply_index + 1]
        for conv_id, turns in naive.conversations(rows).items()
        for example, reply_index in enumerate(
            i for i, (role, _) in enumerate(turns) if role == "assistant"
        )
    }
    assert {
        key: [turn for part in parts for turn in part.turns]
        for key, parts in parts_by_example.items()
    } == expected
    for key, parts in parts_by_example.items():
        assert [part.trained for part in parts] == [None] * (len(parts) - 1) + [
            expected[key][-1][1]
        ]


@pytest.mark.parametrize("part_turns", [chat.TURNS_PER_PART, 2])
def test_conversations_round_trip(spark, part_turns):
    rows = make_edge_case_rows()
    actual = sorted(audit_chat_examples(table(spark, rows), part_turns).collect())
    assert [row[:5] for row in actual] == [
        naive.audit_chat(*item) for item in sorted(naive.conversations(rows).items())
    ]
    examples_df = chat.build_prefix_examples(table(spark, rows), keep_unanswered=True)
    lengths_df = examples_df.groupBy("conv_id").agg(F.sum(F.length("text")))
    assert [(row.conv_id, row.formatted_chars) for row in actual] == sorted(
        lengths_df.collect()
    )


def test_part_size_is_bounded_with_null_turn_numbers_and_duplicate_rows(spark):
    rows = [(1, None, "user", f"question {number % 7}") for number in range(1500)] + [
        (1, 4, "assistant", "early")
    ]
    rows += [(2, 0, "user", "again")] * 1200 + [
        (2, 1, "assistant", "late"),
        (3, 0, "assistant", "alone"),
    ]
    examples_df = chat.build_prefix_examples(
        table(spark, rows), keep_unanswered=True
    ).filter("example = n_examples - 1")
    actual = defaultdict(list)
    for row in (
        examples_df.withColumn("turns", chat.parse_turns(F.col("text")))
        .orderBy("part")
        .collect()
    ):
        assert len(row.turns) <= chat.TURNS_PER_PART
        actual[row.conv_id] += row.turns
    assert actual == naive.conversations(rows)


def test_empty_input_produces_no_examples(spark):
    assert audit_chat_examples(table(spark, [])).collect() == []
