r"""Chat formatting: one training example per assistant turn, with all earlier turns as context.

Each turn is formatted as `### <role>: <text></turn>` plus a line feed. Delimiters inside roles and
text are backslash-escaped, and literal backslashes are doubled: `###` becomes `#\#\#` and
`</turn>` becomes `<\/turn>`. This prevents turn injection and lets examples round-trip exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    expr,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from tillworks.llm.columns import with_columns_evaluated_once, text_or_empty
from tillworks.sizing import get_shuffle_partitions

TURN_START = "### "
ROLE_END = ": "
TURN_END = "</turn>\n"
# Escaping inserts a backslash after each character matched by these patterns.
TEXT_ESCAPE_PATTERN = r"\\|#(?=#)|<(?=/turn>)"
ROLE_ESCAPE_PATTERN = TEXT_ESCAPE_PATTERN + "|:(?= )"
# Long conversations are split across tasks in chunks of this many examples.
EXAMPLES_PER_TASK = 16


def build_prefix_examples(
    turns: DataFrame, target_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Expand rows of `conv_id`, `turn`, `role` and `text` into training examples.

    Each example has `conv_id`, `n_turns` and the `text` of the conversation's first `n_turns` turns,
    ending in a `target_role` reply. The loss mask covers only that reply's text: the 0-based code
    point range [`loss_start`, `loss_end`). `is_last` marks an example with the full conversation.
    With `keep_unanswered`, a conversation that does not end in a reply also produces a full
    example, with an empty loss mask, so that no turn is dropped.

    Turns are ordered by `turn`, nulls last, then by role and text. Duplicate rows are kept. A null
    role or text is treated as empty. Each row with a null `conv_id` is a separate conversation.
    Each example is a single value, so a conversation must fit in one task's memory.
    """
    conversations = _group_conversations(turns)

    def is_example_end(n_turns: Column) -> Column:
        is_reply = element_at("turns", n_turns)["role"] == target_role
        return is_reply | (lit(keep_unanswered) & (n_turns == size("turns")))

    formatted_df = with_columns_evaluated_once(
        conversations,
        written=transform(
            "turns", lambda turn: _format_turn(turn["role"], turn["text"])
        ),
        counts=F.filter(sequence(lit(1), size("turns")), is_example_end),
        total=size("turns"),
    ).drop("turns")
    examples = _repartition_long_conversations(formatted_df).select(
        "*", explode("counts").alias("n_turns")
    )
    examples = examples.select(
        "conv_id",
        "n_turns",
        expr("concat_ws('', slice(written, 1, n_turns)) AS text"),
        expr("element_at(written, n_turns) AS reply"),
        expr("n_turns = total AS is_last"),
    )
    header = _format_header(lit(target_role))
    reply_chars = length("reply") - length(header) - len(TURN_END)
    loss_chars = when(col("reply").startswith(header), reply_chars).otherwise(0)
    loss_end = length("text") - len(TURN_END)
    return examples.select(
        "conv_id",
        "n_turns",
        "text",
        (loss_end - loss_chars).alias("loss_start"),
        loss_end.alias("loss_end"),
        "is_last",
    )


def parse_turns(text: Column) -> Column:
    """Parse an example's text into an array of unescaped (`role`, `text`) structs."""

    def parse_turn(formatted_turn: Column) -> Column:
        parts = split(substr(formatted_turn, lit(len(TURN_START) + 1)), ROLE_END, 2)
        return struct(
            _unescape(parts[0]).alias("role"), _unescape(parts[1]).alias("text")
        )

    return transform(array_remove(split(text, TURN_END), ""), parse_turn)


def trainable_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return _unescape(expr("substr(text, loss_start + 1, loss_end - loss_start)"))


def _group_conversations(turns: DataFrame) -> DataFrame:
    is_unnumbered = col("turn").isNull().alias("unnumbered")
    turn = struct(is_unnumbered, "turn", text_or_empty("role"), text_or_empty())
    has_conv_id = col("conv_id").isNotNull()
    grouped_df = (
        turns.filter(has_conv_id).groupBy("conv_id").agg(sort_array(collect_list(turn)))
    )
    null_id_df = turns.filter(~has_conv_id).select("conv_id", array(turn))
    return grouped_df.union(null_id_df).toDF("conv_id", "turns")


def _repartition_long_conversations(conversations: DataFrame) -> DataFrame:
    """Split long conversations across partitions, as output size is quadratic in turn count."""
    is_long = size("counts") > EXAMPLES_PER_TASK
    chunk_start = explode(sequence(lit(1), size("counts"), lit(EXAMPLES_PER_TASK)))
    chunks_df = (
        conversations.filter(is_long)
        .withColumn("first", chunk_start)
        .withColumn("counts", F.slice("counts", "first", EXAMPLES_PER_TASK))
        .withColumn("written", F.slice("written", 1, array_max("counts")))
        .repartition(get_shuffle_partitions(conversations), "conv_id", "first")
    )
    return conversations.filter(~is_long).unionByName(chunks_df.drop("first"))


def _format_turn(role: Column, text: Column) -> Column:
    return concat(
        _format_header(role), _escape(text, TEXT_ESCAPE_PATTERN), lit(TURN_END)
    )


def _format_header(role: Column) -> Column:
    return concat(lit(TURN_START), _escape(role, ROLE_ESCAPE_PATTERN), lit(ROLE_END))


def _escape(text: Column, pattern: str) -> Column:
    return regexp_replace(text, pattern, r"$0\\")


def _unescape(text: Column) -> Column:
    return regexp_replace(text, r"\\(.)", "$1")
