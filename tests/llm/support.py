"""Test helpers for generating synthetic text and building small corpus tables."""

import random
import re
from collections.abc import Iterable, Iterator
from itertools import accumulate
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from tests.support import sample_archive
from tillworks.llm.tables import CORPUS_TABLES, tokenizer_path

COMMON_WORDS = (
    "the of and to a in is that it for was on with as be by are this at from".split()
)
SYLLABLES = "ka ro mi tu len sor bä ñe vi do pra gu".split()
COMMON_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(COMMON_WORDS) + 1)))
# Column names that the operators use internally, added to inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "row row_key key kept count words terms lines digest digests host seed position bucket cell "
    "component place rank share length offset shard content turns n_turns start _salt token score"
).split()


class TextGenerator:
    """Seeded synthetic text generator. About a third of the words are common English words."""

    def __init__(self, seed: int = 0):
        self.random = random.Random(seed)

    def word(self) -> str:
        return "".join(self.random.choices(SYLLABLES, k=4))

    def words(self, count: int) -> list[str]:
        common_words = self.random.choices(
            COMMON_WORDS, cum_weights=COMMON_WEIGHTS, k=count
        )
        return [
            word if self.random.random() < 1 / 3 else self.word()
            for word in common_words
        ]

    def text(self, count: int) -> str:
        return " ".join(self.words(count))

    def edited(self, text: str, n_substitutions: int) -> str:
        words = text.split()
        for position in self.random.sample(range(len(words)), n_substitutions):
            words[position] = self.word()
        return " ".join(words)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters only."""
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def build_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the named corpus schema, padding short rows with nulls."""
    schema = to_arrow_schema(CORPUS_TABLES[name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(
    spark: SparkSession, rows: Iterable[tuple], name: str = "documents"
) -> DataFrame:
    """Build a corpus DataFrame with extra columns that collide with the operators' internal names."""
    df = spark.createDataFrame(build_arrow_table(name, rows), CORPUS_TABLES[name])
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def write_corpus(directory: Path, **tables: Iterable[tuple]) -> str:
    """Write a corpus archive and return its path. Unspecified tables are written empty."""
    for name in CORPUS_TABLES:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def read_sample_rows(scale_factor: str, name: str = "documents") -> list[tuple]:
    """Read a table from a sample archive as a list of tuples."""
    rows = pq.read_table(f"{sample_archive(scale_factor)}/{name}.parquet").to_pylist()
    return [tuple(row.values()) for row in rows]


def expected_pieces(documents: Iterable[tuple], max_tokens: int) -> Iterator[tuple]:
    """Yield each piece's document ID, index, start, length and checksum, using the tokenizer directly."""
    tokenizer = Tokenizer.from_file(tokenizer_path())
    for doc_id, text, *_ in documents:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), max_tokens)):
            piece_ids = ids[start : start + max_tokens]
            yield doc_id, piece_index, start, len(piece_ids), crc32(piece_ids)
