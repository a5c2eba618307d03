"""Tests that each reply yields one example that round-trips exactly. All turns are synthetic."""

import random
from hashlib import sha256

from pyspark.sql.functions import col, spark_partition_id

from tests.llm.support import table
from tests.support import to_multiset, to_tuples
from tillworks.llm.chat import build_prefix_examples, parse_turns, trainable_text
from tillworks.llm.reports import conversation_digests

EDGE_CASE_FRAGMENTS = [
    "#",
    "### ",
    "assistant",
    ": ",
    ":",
    "</turn>",
    "<",
    "\n",
    "\r",
    "\\",
    "$1",
    "😀\u2028",
]


def build_examples(spark, rows, **options):
    return build_prefix_examples(table(spark, rows, "conversations"), **options)


def parse_examples(examples_df):
    rows = examples_df.select(
        "conv_id", parse_turns(col("text")), trainable_text()
    ).collect()
    return [
        (conv_id, tuple(map(tuple, turns)), reply) for conv_id, turns, reply in rows
    ]


def test_examples_include_context_and_only_last_reply_is_trainable(spark):
    turns = [
        ("user", "Hi"),
        ("assistant", "Yo"),
        ("user", "##"),
        ("assistant", "é"),
        ("user", "?"),
    ]
    rows = [(1, turn_index, *turn) for turn_index, turn in enumerate(turns)]
    first = "### user: Hi</turn>\n### assistant: Yo</turn>\n"
    second = first + "### user: #\\#</turn>\n### assistant: é</turn>\n"
    assert sorted(to_tuples(build_examples(spark, rows[::-1]))) == [
        (1, 2, first, first.index("Yo"), first.index("Yo") + 2, False),
        (1, 4, second, second.index("é"), second.index("é") + 1, False),
    ]


def test_roles_and_texts_with_template_delimiters_round_trip(spark):
    rng, rows, expected = random.Random(0), [], []
    for conv_id in range(150):
        turns = []
        for turn_index in range(n_turns := 100 if conv_id == 0 else rng.randint(1, 5)):
            role, text = (
                "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 5)))
                for _ in range(2)
            )
            turns.append((rng.choice([role, "assistant"]), text))
            rows.append((conv_id, turn_index, *turns[-1]))
            if turns[-1][0] == "assistant" or turn_index == n_turns - 1:
                expected.append(
                    (conv_id, tuple(turns), text * (turns[-1][0] == "assistant"))
                )
    assert to_multiset(
        parse_examples(build_examples(spark, rows, keep_unanswered=True))
    ) == to_multiset(expected)


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    long_text = "long " * 200_000
    rows = [
        (1, None, "assistant", None),
        *[(1, 0, "user", "b")] * 2,
        (1, 0, None, long_text),
    ]
    rows += [
        (None, 0, "assistant", "x"),
        (None, 1, "assistant", "y"),
        (2, 0, "user", "alone"),
    ]
    assert to_multiset(parse_examples(build_examples(spark, rows))) == to_multiset(
        [
            (1, (("", long_text), ("user", "b"), ("user", "b"), ("assistant", "")), ""),
            (None, (("assistant", "x"),), "x"),
            (None, (("assistant", "y"),), "y"),
        ]
    )


def test_long_conversation_is_expanded_across_partitions(spark):
    examples_df = build_examples(
        spark, [(1, turn_index, "assistant", "a") for turn_index in range(200)]
    )
    partition_ids = [
        partition_id
        for (partition_id,) in examples_df.select(spark_partition_id()).collect()
    ]
    assert len(partition_ids) == 200 and len(set(partition_ids)) > 1


def test_digests_cover_all_turns_and_each_reply_once(spark):
    rows = [(1, 0, "assistant", "a\\"), (1, 1, "assistant", "😀"), (1, 2, "user", "")]
    (digests,) = conversation_digests(
        build_examples(spark, rows, keep_unanswered=True)
    ).collect()
    turns = "assistant\na\\\nassistant\n😀\nuser\n\n".encode()
    replies = "a\\😀".encode()
    assert digests[:5] == (
        1,
        3,
        sha256(turns).hexdigest(),
        3,
        sha256(replies).hexdigest(),
    )
