"""Jobs that run the operators on a corpus archive. List them with `python -m tillworks.llm --help`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, length, lit

from tillworks.llm.boilerplate import BoilerplateRules, boilerplate_report
from tillworks.llm.chat import build_prefix_examples
from tillworks.llm.columns import text_or_empty
from tillworks.llm.decontamination import contamination_report
from tillworks.llm.language_model.scoring import score_documents
from tillworks.llm.language_model.training import train_language_model
from tillworks.llm.minhash.groups import near_duplicate_groups
from tillworks.llm.minhash.sketches import SimilarityConfig
from tillworks.llm.packing.sequences import assemble_sequences, pack_pieces
from tillworks.llm.packing.tokens import END_TOKEN, MAX_TOKENS, tokenize_into_pieces
from tillworks.llm.passages.repeats import remove_repeated_passages
from tillworks.llm.passages.rules import PassageRules
from tillworks.llm.quality import assess_quality
from tillworks.llm.reports import payload_index
from tillworks.llm.sharding import SlotMap, assign_shards
from tillworks.llm.tables import DEFAULT_TOKENIZER, read_corpus, tokenizer_path
from tillworks.llm.warc.reader import read_archives
from tillworks.llm.warc.writer import write_archives
from tillworks.storage.folders import read_folder, write_folder
from tillworks.storage.workspace import materialize, new_work_path

NUM_SHARDS = 24
# A document's stored size includes its id as well as its text.
ID_BYTES = 8


def repeated_passages(
    spark: SparkSession, source: str, min_words: int = 50
) -> DataFrame:
    """Remove passages that are exact or near duplicates of text in an earlier document."""
    return remove_repeated_passages(read_corpus(spark, source), PassageRules(min_words))


def near_duplicates(
    spark: SparkSession, source: str, shingle_words: int = 3, percent: int = 85
) -> DataFrame:
    """Group near-duplicate documents by shingle similarity and mark each group's first as kept."""
    return near_duplicate_groups(
        read_corpus(spark, source), SimilarityConfig(shingle_words, percent)
    )


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Assess each document's quality by length, repetition and divergence from its language."""
    return assess_quality(read_corpus(spark, source))


def shard_manifest(
    spark: SparkSession,
    source: str,
    shards: int = NUM_SHARDS,
    slot_map: str | None = None,
) -> DataFrame:
    """Assign each document a shard and a `slot` within it, balancing shards by byte size.

    `slot_map` is the directory of the persisted slot map. Reuse the same path to rebalance after
    the corpus grows or the shard count changes.
    """
    text = text_or_empty().cast("binary")
    sizes = read_corpus(spark, source).select(
        "doc_id",
        (length(text).cast("long") + ID_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    sizes = materialize(sizes, "document-sizes")
    key = ("doc_id", "text_crc32")
    return assign_shards(
        sizes, key, col("size"), shards, SlotMap(spark, slot_map)
    ).selectExpr(
        *sizes.columns,
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
        "map_version",
    )


def write_shards(
    spark: SparkSession,
    source: str,
    target: str,
    shards: int = NUM_SHARDS,
    slot_map: str | None = None,
) -> DataFrame:
    """Write the documents as Parquet partitioned by shard, assigned as in `shard_manifest`."""
    text = text_or_empty().cast("binary")
    documents = read_corpus(spark, source).withColumn("text_crc32", crc32(text))
    size = length(text) + ID_BYTES
    key = ("doc_id", "text_crc32")
    sharded = assign_shards(documents, key, size, shards, SlotMap(spark, slot_map))
    write_folder(sharded, target, partition_by=["shard"])
    return read_folder(spark, target, schema=sharded.schema)


def sequence_manifest(
    spark: SparkSession,
    source: str,
    tokenizer: str = DEFAULT_TOKENIZER,
    end_token: int = END_TOKEN,
    max_tokens: int = MAX_TOKENS,
) -> DataFrame:
    """Plan how to pack the documents into as few token sequences as possible.

    Returns one row per piece, with its placement and a checksum instead of its token ids.
    """
    documents = read_corpus(spark, source)
    pieces = tokenize_into_pieces(
        documents, tokenizer_path(tokenizer), end_token, max_tokens
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), max_tokens
    )


def training_sequences(
    spark: SparkSession,
    source: str,
    tokenizer: str = DEFAULT_TOKENIZER,
    end_token: int = END_TOKEN,
    max_tokens: int = MAX_TOKENS,
) -> DataFrame:
    """Build the token id sequences planned by `sequence_manifest`, one row per sequence."""
    documents = read_corpus(spark, source)
    pieces = tokenize_into_pieces(
        documents, tokenizer_path(tokenizer), end_token, max_tokens
    )
    return assemble_sequences(pack_pieces(pieces, max_tokens))


def boilerplate_free_texts(
    spark: SparkSession,
    source: str,
    max_ratio: float = BoilerplateRules.max_ratio,
    min_pages: int = BoilerplateRules.min_pages,
) -> DataFrame:
    """Remove boilerplate lines that appear in many documents from the same source."""
    return boilerplate_report(
        read_corpus(spark, source), BoilerplateRules(max_ratio, min_pages)
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that contain a passage from a benchmark item, allowing word substitutions."""
    return contamination_report(
        read_corpus(spark, source), read_corpus(spark, source, "benchmark")
    )


def chat_examples(
    spark: SparkSession, source: str, keep_unanswered: bool = False
) -> DataFrame:
    """Build one training example per assistant turn, with the preceding turns as context."""
    turns = read_corpus(spark, source, "conversations")
    return build_prefix_examples(turns, keep_unanswered=keep_unanswered)


def archive_pages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the pages as WARC files, then read them back and return a payload index."""
    folder = target or new_work_path(spark, "warc")
    write_archives(read_corpus(spark, source, "pages"), folder)
    return payload_index(read_archives(spark, folder))


def archived_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory of WARC files, reassembling each record and decoding its payload."""
    return read_archives(spark, folder)


def language_model_scores(
    spark: SparkSession, source: str, folds: int = 7, held_out_fold: int = 2
) -> DataFrame:
    """Train a language model on all but the held-out fold, then score every document.

    A document's fold is the CRC-32 of its id as a string, modulo `folds`. Rows with a null id are
    included in the training set.
    """
    documents = read_corpus(spark, source)
    is_held_out = expr(f"crc32(string(doc_id)) % {folds} <=> {held_out_fold}")
    model = train_language_model(documents.filter(~is_held_out))
    return score_documents(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.total_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


JOBS = (
    document_quality,
    boilerplate_free_texts,
    near_duplicates,
    repeated_passages,
    benchmark_contamination,
    language_model_scores,
    sequence_manifest,
    training_sequences,
    shard_manifest,
    write_shards,
    chat_examples,
    archive_pages,
    archived_records,
)
