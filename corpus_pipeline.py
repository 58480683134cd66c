"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's full output and
``sf_dir`` contains ``documents`` and ``benchmark``. Filters return rows unchanged, including any
extra columns. The first stage drops null and empty texts, and the second drops duplicate rows.
Only those two stages can drop a row with a null id. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortrank.llm.corpus import read_corpus_table
from cohortrank.llm.decontamination import drop_contaminated
from cohortrank.llm.exact_dedup import drop_exact_duplicates
from cohortrank.llm.language_id import drop_unidentified, train_dictionaries
from cohortrank.llm.near_dedup import drop_near_duplicates
from cohortrank.llm.packing import pack_documents
from cohortrank.storage.workspace import checkpoint_as_parquet


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language dictionaries on labelled documents; drop documents that clearly match none."""
    return drop_unidentified(docs, train_dictionaries(docs))


def keep_one_of_equal_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a verbatim or edited copy of a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents' token ids as chunks packed into 1,024-token sequences."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", keep_one_of_equal_texts),
    ("near_dedup", keep_one_of_similar_texts),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = checkpoint_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
