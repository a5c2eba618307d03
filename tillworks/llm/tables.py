"""Table schemas for corpus archives, and the default tokenizer for jobs."""

import os

from pyspark.sql import DataFrame, SparkSession

from tillworks.errors import SettingsError
from tillworks.schemas import INTEGER, TEXT, build_schema
from tillworks.sources.archive import read_archived

CORPUS_TABLES = {
    "documents": build_schema(
        doc_id=INTEGER, text=TEXT, lang=TEXT, source=TEXT, n_chars=INTEGER
    ),
    "benchmark": build_schema(item_id=INTEGER, text=TEXT),
    "conversations": build_schema(conv_id=INTEGER, turn=INTEGER, role=TEXT, text=TEXT),
    "pages": build_schema(page_id=INTEGER, url=TEXT, html=TEXT),
}
TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
DEFAULT_TOKENIZER = "word_bpe_49k.json"


def read_corpus(
    spark: SparkSession, source: str, table: str = "documents"
) -> DataFrame:
    """Read one of CORPUS_TABLES from an archive."""
    return read_archived(spark, source, table, CORPUS_TABLES[table])


def tokenizer_path(tokenizer: str = DEFAULT_TOKENIZER) -> str:
    """Resolve a bare filename against `$TOKENIZER_DIR`; return any other path unchanged."""
    if os.path.dirname(tokenizer):
        return tokenizer
    if TOKENIZER_FOLDER_VARIABLE not in os.environ:
        raise SettingsError(
            f"set {TOKENIZER_FOLDER_VARIABLE} to the folder that holds {tokenizer}"
        )
    return os.path.join(os.environ[TOKENIZER_FOLDER_VARIABLE], tokenizer)
