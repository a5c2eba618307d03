"""Approximate word counts in bounded memory, using a mergeable Misra-Gries summary.

See Agarwal et al., "Mergeable Summaries", PODS 2012.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillworks.operators.words import WORD_SEPARATOR


def summarize_words(lines: DataFrame, counters: int) -> DataFrame:
    """Return up to `counters` (`word`, `count`) rows per partition, plus one with a null word.

    Summed across partitions, each word is undercounted by at most 1 / (counters + 1) of the total
    word count. The null row holds all occurrences not attributed to a word, so the counts of all
    rows add up to the exact total.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"word": pa.string(), "count": pa.int64()})
        summary, total_words = schema.empty_table(), 0
        for batch in batches:
            words = pc.split_pattern(batch["value"], WORD_SEPARATOR).flatten()
            total_words += len(words)
            batch_counts = pa.Table.from_arrays(
                words.value_counts().flatten(), schema=schema
            )
            merged = pa.concat_tables([summary, batch_counts]).group_by(
                "word", use_threads=False
            )
            merged = merged.aggregate([("count", "sum")])
            counts = merged["count_sum"].to_numpy()
            if len(counts) > counters:
                counts = counts - np.partition(counts, -counters - 1)[-counters - 1]
            summary = pa.table([merged["word"], counts], schema=schema).filter(
                counts > 0
            )
        yield from summary.to_batches()
        yield pa.record_batch(
            [[None], [total_words - summary["count"].to_numpy().sum()]], schema=schema
        )

    return lines.select("value").mapInArrow(
        summarize_partition, "word string, count bigint"
    )
