"""Document log probabilities under a trained language model."""

import math
import pickle
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, expr, monotonically_increasing_id

from tillworks.llm.batches import (
    Batches,
    counts_to_offsets,
    to_list_array,
    split_batches_by_size,
)
from tillworks.llm.language_model.maxent import tokenize_texts
from tillworks.llm.language_model.training import LanguageModel, sent_to_tasks
from tillworks.operators.joins import lookup_join
from tillworks.storage.workspace import materialize, scratch_tables

PARTIAL_SCORES_SCHEMA = "doc_id bigint, n_tokens bigint, log_counts double, log_gain double, unlisted array<bigint>"


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row, returning `doc_id`, `n_tokens`, `n_known`, `base_score` and `score`.

    `n_known` counts the tokens seen in training. `score` is the log10 probability of the whole
    text, including the end-of-text token. `base_score` is the same under the add-one smoothed
    unigram model that training starts from. Divide by `n_tokens` to compare documents. Null text
    is treated as empty, and every row is scored, including rows with null or duplicate ids.
    """
    spark = documents.sparkSession
    texts = documents.select(col("doc_id").cast("long"), "text")
    with scratch_tables(spark) as store:
        with sent_to_tasks(spark, model.maxent) as broadcast_model:
            partial_scores = texts.mapInArrow(
                partial(_score_texts, broadcast_model), PARTIAL_SCORES_SCHEMA
            )
            partial_scores = store(
                partial_scores.withColumn("row", monotonically_increasing_id()),
                "scores",
            )
        rare_tokens = partial_scores.select("row", explode("unlisted").alias("token"))
        rare_stats = (
            lookup_join(rare_tokens, model.counts, "token", "inner")
            .groupBy("row")
            .agg(
                count("*").alias("n_rare"),
                expr("sum(log10(count + 1)) AS rare_log_counts"),
            )
        )
        log_normalizer = col("n_tokens") * math.log10(model.smoothed_total)
        scores = (
            partial_scores.join(rare_stats, "row", "left")
            .withColumn(
                "base_score",
                expr("log_counts + nvl(rare_log_counts, 0)") - log_normalizer,
            )
            .selectExpr(
                "doc_id",
                "n_tokens",
                "n_tokens - size(unlisted) + nvl(n_rare, 0) AS n_known",
                "base_score",
                "base_score + log_gain AS score",
            )
        )
        return materialize(scores, "document-scores")


def _score_texts(sent: Broadcast, batches: Batches) -> Batches:
    """Compute partial scores, leaving counts of tokens outside the broadcast vocabulary to a join."""
    maxent = pickle.loads(sent.value)
    # Out-of-vocabulary tokens have rank -1, which indexes the appended zero.
    log_counts = np.log10(np.append(maxent.counts, 0) + 1)
    for chunk in split_batches_by_size(batches):
        tokens, offsets = tokenize_texts(chunk["text"])
        ranks = maxent.ranks(tokens)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": np.diff(offsets),
                "log_counts": np.add.reduceat(log_counts[ranks], offsets[:-1]),
                "log_gain": np.add.reduceat(
                    maxent.log_gains(tokens, offsets), offsets[:-1]
                ),
                "unlisted": to_list_array(
                    tokens[ranks < 0], counts_to_offsets(ranks < 0)[offsets]
                ),
            }
        )
