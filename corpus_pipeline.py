"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus archive path.
Cheap filters run first. Boilerplate is removed before deduplication so that a shared footer cannot
cause missed or false near-duplicate matches. This file belongs to the `tillworks.llm` package.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tillworks.cli import main
from tillworks.llm.boilerplate import BoilerplateRules, strip_boilerplate
from tillworks.llm.decontamination import drop_contaminated
from tillworks.llm.minhash.groups import drop_near_duplicates
from tillworks.llm.packing.sequences import pack_pieces
from tillworks.llm.packing.tokens import tokenize_into_pieces
from tillworks.llm.quality import keep_passing_documents
from tillworks.llm.tables import read_corpus, tokenizer_path
from tillworks.storage.workspace import materialize, scratch_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or statistical outliers for their language."""
    return keep_passing_documents(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that repeat across many documents from the same source.

    Duplicate documents count once, so a heavily duplicated text is not stripped as boilerplate
    and the deduplication stage can still keep one copy.
    """
    return strip_boilerplate(docs, BoilerplateRules(copies_count_once=True))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap an item in the archive's benchmark table."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces and assign each piece a sequence and an offset."""
    return pack_pieces(
        tokenize_into_pieces(docs, tokenizer_path()).withColumn(
            "ids_crc32", crc32("ids")
        )
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the archive's documents, materializing each as Parquet in the shared workspace."""
    docs = read_corpus(spark, sf_dir)
    *cleaning_stages, (last_name, last_stage) = STAGES
    with scratch_tables(spark) as write_scratch:
        for name, stage in cleaning_stages:
            docs = write_scratch(stage(spark, docs, sf_dir), name)
        return materialize(last_stage(spark, docs, sf_dir), last_name)


if __name__ == "__main__":
    main(jobs=[run])
