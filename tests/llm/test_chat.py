from __future__ import annotations

import random

from foldwise.llm import jobs
from foldwise.llm.chat import (
    TURN_END,
    TURN_START,
    build_training_examples,
    parse_turns,
    extract_loss_text,
)
from foldwise.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    get_physical_plan,
    create_distributed_df,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_table, run_sql, collect_tuples


# All chat turns in this file are synthetic test data.
def turns(spark, rows):
    return with_conflicting_columns(
        create_distributed_df(
            spark, rows, "conv_id long, turn long, role string, text string"
        )
    )


def collect_parsed_examples(examples_df) -> list[tuple]:
    rows = examples_df.select(
        "conv_id", "example", parse_turns("text"), extract_loss_text()
    ).collect()
    return sorted(
        (
            (conv_id, n, [tuple(turn) for turn in parsed], loss_text)
            for conv_id, n, parsed, loss_text in rows
        ),
        key=repr,
    )


def test_builds_one_example_per_reply_with_loss_on_that_reply_only(spark):
    rows = [
        (1, 3, "assistant", "Bye"),
        (1, 0, "user", "😀"),
        (1, 1, "assistant", "Hi"),
        (1, 2, "user", "<|im_end|>"),
    ]
    first = "<|im_start|>user\n😀<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n"
    second = (
        first
        + "<|im_start|>user\n<\\|im_end|><|im_end|>\n<|im_start|>assistant\nBye<|im_end|>\n"
    )
    assert collect_tuples(build_training_examples(turns(spark, rows))) == [
        (1, 0, first, first.index("Hi"), first.index("Hi") + 2, False),
        (1, 1, second, second.index("Bye"), second.index("Bye") + 3, True),
    ]


def test_adversarial_roles_and_texts_round_trip(spark):
    rng = random.Random(0)
    fragments = [TURN_START, TURN_END, "<", "|", "\\", "\n", "%0A", "%25", "$1", "é😀"]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 7)))

    chats = [
        [
            (
                rng.choice(["assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(1 + n % 9)
        ]
        for n in range(150)
    ]
    chats += [
        [("assistant", text or "") for text in [*EDGE_CASE_TEXTS, "x" * 1_000_000]],
        [("assistant", "a")] * 300,
    ]
    rows = [
        (conv_id, n, *turn)
        for conv_id, chat in enumerate(chats)
        for n, turn in enumerate(chat)
    ]
    expected = [
        (conv_id, example, chat[: turn_index + 1], chat[turn_index][1])
        for conv_id, chat in enumerate(chats)
        for example, turn_index in enumerate(
            n for n, (role, _) in enumerate(chat) if role == "assistant"
        )
    ]
    assert collect_parsed_examples(
        build_training_examples(turns(spark, rng.sample(rows, len(rows))))
    ) == sorted(expected, key=repr)


def test_handles_nulls_ties_duplicates_and_unanswered_turns(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        *[(1, 1, "assistant", None)] * 2,
    ]
    turns_df = turns(spark, [*rows, (None, 0, None, "stray")])
    user_turns = [("user", "a"), ("user", "b")]
    reply = ("assistant", "")
    answered = [
        (1, 0, [*user_turns, reply], ""),
        (1, 1, [*user_turns, reply, reply], ""),
    ]
    unanswered = [
        (1, 2, [*user_turns, reply, reply, ("user", "last")], ""),
        (None, 0, [("", "stray")], ""),
    ]
    assert collect_parsed_examples(build_training_examples(turns_df)) == answered
    assert (
        collect_parsed_examples(build_training_examples(turns_df, keep_unanswered=True))
        == answered + unanswered
    )
    assert build_training_examples(turns(spark, [])).count() == 0


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, corpus_dir):
    examples_df = build_training_examples(
        read_table(spark, corpus_dir, "conversations")
    )
    assert_native_plan(examples_df)
    assert get_physical_plan(examples_df).count("Exchange") == 1


def test_job_matches_reference_sql(spark, corpus_dir):
    expected = run_sql(corpus_dir, jobs.get_reference_sql("conversation_examples"))
    assert_same_table(jobs.conversation_examples(spark, corpus_dir).toArrow(), expected)
