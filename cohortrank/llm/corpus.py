"""Read and filter documents that may have arbitrary extra columns."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from cohortrank.operators.joins import join_lookup
from cohortrank.sources.tables import table_path


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir``, inferring the schema from its files."""
    return spark.read.parquet(table_path(data_dir, name))


def select_and_cast(df: DataFrame, **types: str) -> DataFrame:
    """Select the named columns and cast them to the given types."""
    columns = (
        col(name).cast(data_type).alias(name) for name, data_type in types.items()
    )
    return _alias_other_columns(df, *types).select(*columns)


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return select_and_cast(docs, doc_id="bigint", text="string").fillna({"text": ""})


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether ``doc_id`` hashes to ``fold`` out of ``n_folds``. A null ID matches no fold."""
    return expr(f"crc32(CAST(doc_id AS STRING)) % {n_folds:d} <=> {fold:d}")


def filter_documents(
    docs: DataFrame, filter_func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Filter documents with ``filter_func``, preserving all original columns.

    The function receives ``doc_id`` and ``text`` by name and all other columns under temporary
    aliases, so they cannot collide with its intermediate columns.
    """
    aliased = _alias_other_columns(docs, "doc_id", "text")
    return filter_func(aliased).select(*aliased.columns).toDF(*docs.columns)


def filter_by_id(
    docs: DataFrame, ids: DataFrame, how: Literal["left_semi", "left_anti"]
) -> DataFrame:
    """Semi- or anti-join documents on ``doc_id``. Text is shuffled only if ``ids`` is large."""

    def join_ids(df: DataFrame) -> DataFrame:
        return join_lookup(df, ids.select("doc_id"), ["doc_id"], how, few_match=True)

    return filter_documents(docs, join_ids)


def _alias_other_columns(df: DataFrame, *names: str) -> DataFrame:
    columns = enumerate(df.columns)
    return df.toDF(
        *(name if name in names else f"_other_{index}" for index, name in columns)
    )
