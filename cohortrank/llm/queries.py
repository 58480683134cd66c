"""Entry points that run each operator with production settings, as ``function(spark, data_dir)``.

The data directory contains the ``documents`` and ``benchmark`` Parquet tables. Where a result can
be expressed in SQL, a ``*_SQL`` constant holds the equivalent DuckDB query.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from cohortrank.llm.corpus import in_fold, read_corpus_table
from cohortrank.llm.decontamination import detect_contamination
from cohortrank.llm.exact_dedup import find_exact_duplicates
from cohortrank.llm.language_id import identify_languages, train_dictionaries
from cohortrank.llm.lm_scoring import score_documents, train_language_model
from cohortrank.llm.near_dedup import find_near_duplicates
from cohortrank.llm.packing import pack_documents
from cohortrank.llm.personal_data import SEED_RULES, find_personal_data
from cohortrank.llm.secret_scan import GENERIC_RULES, find_secrets
from cohortrank.llm.spans import span_report_columns
from cohortrank.llm.substring_dedup import remove_repeated_passages


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document kept from it."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir))


EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW same AS (PARTITION BY text)
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    pieces = pack_documents(read_corpus_table(spark, data_dir))
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with long duplicate passages removed."""
    return remove_repeated_passages(read_corpus_table(spark, data_dir))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's personal data by kind, plus identifiers detected from context."""
    detections = find_personal_data(read_corpus_table(spark, data_dir))
    return detections.select(
        "doc_id", *span_report_columns(col("spans"), list(SEED_RULES))
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of the corpus and holding out the rest."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(2, 4)
    return identify_languages(docs, train_dictionaries(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        col("lang").alias("lang_pred"),
        col("margin").alias("score"),
        "rejected",
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a verbatim or edited copy of a benchmark item."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return detect_contamination(read_corpus_table(spark, data_dir), benchmark)


def secrets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's likely credentials by generic kind, plus those in known formats."""
    detections = find_secrets(read_corpus_table(spark, data_dir))
    kinds = [rule.kind for rule in GENERIC_RULES]
    return detections.select("doc_id", *span_report_columns(col("spans"), kinds))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood, training on 90% of the corpus and holding out the rest."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(0, 10)
    scores = score_documents(docs, train_language_model(docs.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept."""
    return find_near_duplicates(read_corpus_table(spark, data_dir))


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[i:i + 4], ' ')
        FOR i IN generate_series(1, greatest(len(words) - 4, 1))
    ]) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM split LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), overlap AS (
    SELECT a.doc_id AS source, b.doc_id AS target, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT source, target
    FROM overlap JOIN sizes a ON a.doc_id = source JOIN sizes b ON b.doc_id = target
    WHERE 100 * common >= 75 * (a.size + b.size - common)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM sizes
    UNION
    SELECT doc_id, target FROM reach JOIN links ON source = reached
)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id)
GROUP BY doc_id, size
"""
