"""Checksums and summaries of large operator outputs, used to validate and compare runs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    length,
    lit,
    sha1,
    struct,
    transform,
    when,
)

from tillworks.llm.chat import parse_turns, trainable_text
from tillworks.llm.warc.reader import resolve_revisits
from tillworks.storage.workspace import materialize


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Compute counts and checksums per conversation, including trailing unanswered turns.

    `turns_sha256` hashes the role and text of every turn, each followed by a newline. `loss_chars`
    and `loss_sha256` cover all trainable text in order, and `formatted_chars` is the total length
    of all examples. Rows with a null `conv_id` are aggregated into one group.
    """
    reply = struct("n_turns", trainable_text().alias("text"))
    turns = parse_turns(when(col("is_last"), col("text")))
    lines = transform(
        turns, lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    parsed = examples.select(
        "conv_id",
        reply.alias("reply"),
        lines.alias("lines"),
        length("text").alias("chars"),
    )
    return (
        parsed.groupBy("conv_id")
        .agg(
            expr("bigint(max(array_size(lines))) AS n_turns"),
            expr("max(sha2(array_join(lines, ''), 256)) AS turns_sha256"),
            expr("array_join(sort_array(collect_list(reply)).text, '') AS trainable"),
            expr("sum(chars) AS formatted_chars"),
            expr("count(*) AS n_examples"),
        )
        .selectExpr(
            "conv_id",
            "n_turns",
            "turns_sha256",
            "bigint(length(trainable)) AS loss_chars",
            "sha2(trainable, 256) AS loss_sha256",
            "formatted_chars",
            "n_examples",
        )
    )


def payload_index(records: DataFrame) -> DataFrame:
    """Return each WARC record's payload size and SHA-1, resolving revisits to their response."""
    payload_size = length("payload").cast("long")
    digest_cols = {"payload_bytes": payload_size, "payload_digest": sha1("payload")}
    with_digests = materialize(
        records.withColumns(digest_cols).drop("payload"), "payloads"
    )
    return resolve_revisits(with_digests, *digest_cols).select(
        "page_id", *digest_cols, "record_type", "refers_to", "url", "segments", "status"
    )
