"""Chat formatting by prefix-target expansion, with built-in functions only.

Every assistant turn becomes a training example of its own: all turns before it are context, and only its text is under
the loss mask. Turns are written as ``<|im_start|>role\\ntext<|im_end|>\\n``. No text can forge these markers, because
every ``<|`` in it gets a backslash between the two characters, as do those that already have some there.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    col,
    collect_list,
    concat,
    left,
    length,
    lit,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from foldwise.functions.sql import as_column
from foldwise.llm.columns import evaluate_once, prefix_sums, text_or_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def build_training_examples(
    turns: DataFrame,
    trained_role: str = "assistant",
    keep_unanswered: bool = False,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """One example per turn of ``trained_role``: the id, ``example``, ``text``, ``loss_start``, ``loss_end``, ``whole``.

    Examples count from 0, the loss mask is in code points with its end excluded, and ``whole`` marks the example that
    holds its entire conversation. With ``keep_unanswered``, a conversation that does not end in a reply gets such an
    example too, with an empty mask, so that no turn is lost.

    Null roles and texts are empty. Turns without a number come last, and ties are ordered by role and text; repeated
    rows are repeated turns. Rows with a null id are one conversation. Other columns are ignored, and no rows give no
    rows. Nothing is truncated, so a task holds one conversation at a time: no more than its last example is long.
    """
    number = as_column(turn_column)
    turn = struct(
        number.isNull().alias("unnumbered"),
        number.alias("number"),
        text_or_empty(role_column).alias("role"),
        text_or_empty(text_column).alias("text"),
    )
    conversations = (
        turns.select(as_column(id_column).alias("id"), turn.alias("turn"))
        .groupBy("id")
        .agg(
            transform(
                sort_array(collect_list("turn")),
                lambda one: _render_turn(one, trained_role),
            ).alias("turns")
        )
    )
    transcript = array_join(
        transform("turns", lambda one: concat(one.header, one.body, lit(TURN_END))), ""
    )
    examples = conversations.withColumn("transcript", transcript).select(
        "id",
        "transcript",
        posexplode(_compute_example_spans(col("turns"), keep_unanswered)).alias(
            "example", "cut"
        ),
    )
    return examples.select(
        col("id").alias(id_column),
        "example",
        left("transcript", col("cut.end")).alias("text"),
        "cut.loss_start",
        "cut.loss_end",
        "cut.whole",
    )


def parse_turns(formatted: Column | str) -> Column:
    """The turns of a formatted text as an array of ``role`` and ``text``, exactly as they were before formatting."""

    def parse(block: Column) -> Column:
        header = substring_index(block, "\n", 1)
        role = _unescape_role(substr(header, lit(len(TURN_START) + 1)))
        return struct(
            role.alias("role"),
            unescape(substr(block, length(header) + 2)).alias("text"),
        )

    blocks = F.filter(
        split(text_or_empty(formatted), re.escape(TURN_END)), lambda block: block != ""
    )
    return transform(blocks, parse)


def extract_loss_text() -> Column:
    """For a row of ``expand_replies``, the text under the loss mask, unescaped."""
    return unescape(
        substr("text", col("loss_start") + 1, col("loss_end") - col("loss_start"))
    )


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """A line break ends the header, so those in a role are percent-encoded."""
    return escape(regexp_replace(regexp_replace(role, "%", "%25"), "\n", "%0A"))


def _unescape_role(role: Column) -> Column:
    return regexp_replace(regexp_replace(unescape(role), "%0A", "\n"), "%25", "%")


def _render_turn(turn: Column, trained_role: str) -> Column:
    return struct(
        concat(lit(TURN_START), _escape_role(turn.role), lit("\n")).alias("header"),
        escape(turn.text).alias("body"),
        (turn.role == trained_role).alias("trained"),
    )


def _compute_example_spans(turns: Column, keep_unanswered: bool) -> Column:
    """For each example of a conversation, where it ends in the transcript and where its mask lies."""

    def of_ends(ends: Column) -> Column:
        def cut(turn: Column, place: Column) -> Column:
            body_end = ends[place] - len(TURN_END)
            whole = place == size(turns) - 1
            fields = struct(
                ends[place].alias("end"),
                (body_end - when(turn.trained, length(turn.body)).otherwise(0)).alias(
                    "loss_start"
                ),
                body_end.alias("loss_end"),
                whole.alias("whole"),
            )
            return when(turn.trained | (whole & lit(keep_unanswered)), fields)

        return array_compact(transform(turns, cut))

    lengths = transform(
        turns, lambda turn: length(turn.header) + length(turn.body) + len(TURN_END)
    )
    return evaluate_once(prefix_sums(lengths), of_ends)
