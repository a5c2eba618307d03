"""Token counting and weight fitting for the maximum-entropy language model."""

import pickle
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    length,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from tillworks.llm.batches import (
    Batches,
    to_binary_array,
    from_binary_array,
    group_offsets,
    split_batches_by_size,
    rebatch_by_key,
)
from tillworks.llm.language_model.classes import BRANCHING_FACTOR, WordClasses
from tillworks.llm.language_model.maxent import MaxentModel, tokenize_texts
from tillworks.storage.workspace import Materializer, materialize, scratch_tables

TOKEN_COUNT_BATCH_SIZE = 2**22
# Each task emits its partial sums as NUM_BLOCKS blocks of weight rows. A tree aggregation then
# merges up to AGGREGATION_FAN_IN partial sums per node.
NUM_BLOCKS = 64
AGGREGATION_FAN_IN = 32
TOKENS_PER_ROW = 16
MIN_TABLE_BITS = 16


@dataclass(frozen=True)
class TrainingConfig:
    """Model size limits and training hyperparameters.

    Context features use each token's own hash. The `class_words` most frequent tokens are also
    predicted individually; rarer ones are hashed into up to `rare_classes` classes and split their
    class's probability by count. Counts are broadcast for at most `listed_tokens` tokens, and the
    rest are looked up with a join. The weight table has one row per TOKENS_PER_ROW corpus tokens,
    rounded up to a power of two. It is capped at 2 ** `table_bits` rows of 64 bytes, which bounds
    its broadcast size.

    Documents are split by hash into `updates` mini-batches, each producing one weight update, so
    every document is used in training. `prior` is a pseudo-count that damps a weight's updates
    until it has seen about that many events.
    """

    class_words: int = 2**14
    rare_classes: int = 2**14
    listed_tokens: int = 2**20
    table_bits: int = 18
    updates: int = 4
    step_size: float = 0.5
    prior: float = 20.0

    def __post_init__(self) -> None:
        if 2**self.table_bits < NUM_BLOCKS:
            raise ValueError(f"the weight table needs at least {NUM_BLOCKS} rows")


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. The `counts` table holds every `token` seen, so it grows with the corpus."""

    counts: DataFrame
    total_tokens: int
    distinct_tokens: int
    maxent: MaxentModel

    @property
    def smoothed_total(self) -> int:
        """The total token count after add-one smoothing, including one unknown token."""
        return self.total_tokens + self.distinct_tokens + 1


def train_language_model(
    documents: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a language model on the `text` of all rows.

    Tokens are ASCII-lowercased words followed by an end-of-text token; null text yields only that
    token. Duplicate rows are counted each time. Empty input produces a model with no vocabulary
    that assigns every text probability 1.

    Each update is a diagonal Newton step using the curvature accumulated so far. Gradients are
    summed before the step, so the model does not depend on how the rows are partitioned.
    """
    texts = documents.select("text")
    with scratch_tables(documents.sparkSession) as store:
        partial_counts = texts.mapInArrow(_count_tokens, "token bigint, count bigint")
        counts = partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        model = _build_unigram_model(materialize(counts, "token-counts"), config)
        maxent, curvature = model.maxent, config.prior
        for update in range(config.updates):
            mini_batch = texts.filter(
                pmod(xxhash64("text"), lit(config.updates)) == update
            )
            observed, expected = _aggregate_feature_counts(mini_batch, maxent, store)
            curvature = curvature + (observed + expected) / 2
            step = config.step_size * (observed - expected) / curvature
            maxent = replace(
                maxent, weights=np.ascontiguousarray(maxent.weights + step)
            )
    return replace(model, maxent=maxent)


@contextmanager
def sent_to_tasks(spark: SparkSession, maxent: MaxentModel) -> Iterator[Broadcast]:
    """Broadcast the model, pickled together with its code, and destroy the broadcast on exit.

    `TrainingConfig` bounds the broadcast size.
    """
    broadcast_model = spark.sparkContext.broadcast(cloudpickle.dumps(maxent))
    try:
        yield broadcast_model
    finally:
        broadcast_model.destroy()


def _count_tokens(batches: Batches) -> Batches:
    def build_count_batch(token_arrays: list[np.ndarray]) -> pa.RecordBatch:
        tokens, counts = np.unique(np.concatenate(token_arrays), return_counts=True)
        return pa.record_batch({"token": tokens, "count": counts})

    buffer = []
    for chunk in split_batches_by_size(batches):
        buffer.append(tokenize_texts(chunk["text"])[0])
        if sum(map(len, buffer)) >= TOKEN_COUNT_BATCH_SIZE:
            yield build_count_batch(buffer)
            buffer = []
    if buffer:
        yield build_count_batch(buffer)


def _build_unigram_model(counts: DataFrame, config: TrainingConfig) -> LanguageModel:
    """Build the initial unigram model, with all weights zero.

    Tokens are bucketed by the bit length of their counts and the broadcast vocabulary takes whole
    buckets, which finds the frequency cutoff without a global sort.
    """
    count_bits = length(F.bin("count"))
    histogram = counts.groupBy(count_bits).agg(count("*"), F.sum("count")).collect()
    total, distinct, cutoff_bits = 0, 0, 0
    for bits, num_tokens, occurrences in sorted(histogram, reverse=True):
        total = total + occurrences
        distinct = distinct + num_tokens
        if distinct > config.listed_tokens:
            cutoff_bits = max(cutoff_bits, bits)
    vocab = counts.filter(count_bits > cutoff_bits).toArrow()
    vocab = vocab.sort_by([("count", "descending"), ("token", "ascending")])
    word_freqs = vocab["count"].to_numpy()[: config.class_words] + 1
    rare_classes = max(min(distinct - len(word_freqs), config.rare_classes), 1)
    # Spread the unknown token's pseudo-count evenly across the rare classes.
    unknown_freqs = np.full(rare_classes, 1 / rare_classes)
    class_totals = counts.groupBy(pmod("token", lit(rare_classes))).agg(
        expr("sum(count + 1)")
    )
    rare_freqs = np.zeros(rare_classes, np.int64)
    for rare_class, freq in class_totals.collect():
        rare_freqs[rare_class] = freq
    np.subtract.at(
        rare_freqs,
        vocab["token"].to_numpy()[: len(word_freqs)] % rare_classes,
        word_freqs,
    )
    table_bits = max((total // TOKENS_PER_ROW).bit_length(), MIN_TABLE_BITS)
    maxent = MaxentModel(
        tokens=vocab["token"].to_numpy(),
        counts=vocab["count"].to_numpy(),
        classes=WordClasses.build(np.append(word_freqs, unknown_freqs + rare_freqs)),
        weights=np.zeros(
            (2 ** min(table_bits, config.table_bits), BRANCHING_FACTOR), np.float32
        ),
        rare_classes=rare_classes,
    )
    return LanguageModel(counts, total, distinct, maxent)


def _aggregate_feature_counts(
    texts: DataFrame, maxent: MaxentModel, store: Materializer
) -> np.ndarray:
    """Sum the observed and expected feature counts for every weight over all texts."""
    with sent_to_tasks(texts.sparkSession, maxent) as broadcast_model:
        partial_sums = texts.mapInArrow(
            partial(_count_features, broadcast_model), "block bigint, sums binary"
        )
        merged = store(
            _merge_partial_sums(partial_sums.withColumn("part", spark_partition_id())),
            "gradient",
        )
    while not merged.filter("part > 0").isEmpty():
        merged = store(_merge_partial_sums(merged), "gradient")
    totals = np.zeros((NUM_BLOCKS, 2 * maxent.weights.size // NUM_BLOCKS), np.float32)
    for batch in merged.toArrow().to_batches():
        sums = from_binary_array(batch["sums"], np.float32)[0]
        totals[batch["block"].to_numpy()] = sums.reshape(len(batch), -1)
    return totals.reshape(-1, 2, BRANCHING_FACTOR).transpose(1, 0, 2)


def _count_features(sent: Broadcast, batches: Batches) -> Batches:
    maxent = pickle.loads(sent.value)
    totals = np.zeros((2, BRANCHING_FACTOR, len(maxent.weights)))
    for chunk in split_batches_by_size(batches):
        tokens, offsets = tokenize_texts(chunk["text"])
        maxent.add_counts(tokens, offsets, totals)
    totals_by_row = np.ascontiguousarray(totals.transpose(2, 0, 1), np.float32)
    sums = to_binary_array(
        totals_by_row, np.arange(NUM_BLOCKS + 1) * (totals_by_row.size // NUM_BLOCKS)
    )
    yield pa.record_batch({"block": np.arange(NUM_BLOCKS), "sums": sums})


def _merge_partial_sums(partial_sums: DataFrame) -> DataFrame:
    """Run one level of the tree aggregation, merging partial sums in groups of AGGREGATION_FAN_IN."""

    def sum_by_node(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "node"):
            values = from_binary_array(batch["sums"], np.float32)[0].reshape(
                len(batch), -1
            )
            group_starts = group_offsets(batch["node"].to_numpy())[:-1]
            totals = np.add.reduceat(values, group_starts, dtype=np.float64).astype(
                np.float32
            )
            sums = to_binary_array(
                totals, np.arange(len(group_starts) + 1) * totals.shape[1]
            )
            yield batch.select(["part", "block"]).take(group_starts).append_column(
                "sums", sums
            )

    return (
        partial_sums.withColumn("part", expr(f"part div {AGGREGATION_FAN_IN}"))
        .withColumn("node", col("part") * NUM_BLOCKS + col("block"))
        .repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(sum_by_node, "part bigint, block bigint, sums binary")
    )
