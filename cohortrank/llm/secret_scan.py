"""Scan documents for credentials with a trigram index, using only Spark built-ins.

Each rule's regex runs only on the candidate documents returned by the index. A rule with no
required trigrams, such as a run of hexadecimal digits, falls back to a full scan.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    length,
    regexp_extract,
    sort_array,
    when,
)

from cohortrank.llm.corpus import select_document_texts
from cohortrank.llm.spans import find_spans, empty_spans
from cohortrank.llm.trigram_index import (
    BIT,
    BLOCK,
    MATCH_ALL,
    build_index,
    search_index,
    trigram_query,
)
from cohortrank.operators.joins import join_lookup


@dataclass(frozen=True)
class SecretRule:
    """A rule that flags ``pattern`` matches whose capture ``group`` is at least ``min_length`` long."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def is_valid(self, match: Column) -> Column:
        """Check whether a match meets the minimum length."""
        captured = (
            regexp_extract(match, self.pattern, self.group) if self.group else match
        )
        return length(captured) >= self.min_length


# Assignments to credential-like names, cloud access key ids and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Credentials identifiable by their published formats.
FORMAT_RULES = (
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"
    ),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abpr]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_login", r"://[^\s:/@]{1,64}:[^\s/@]{3,128}@"),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = GENERIC_RULES + FORMAT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``doc_id`` and sorted secret ``spans``. A span covers the full match.

    ``index`` may be a saved ``build_index`` result for the same documents. A null or empty text
    has no spans. Duplicate rows and rows with a null id get their own results.
    """
    texts = select_document_texts(docs)
    queries = {rule: trigram_query(rule.pattern) for rule in rules}
    index_queries = {
        rule: query for rule, query in queries.items() if query != MATCH_ALL
    }
    if index_queries:
        if index is None:
            index = build_index(
                docs,
                set().union(*(query.trigrams() for query in index_queries.values())),
            )
        candidates = search_index(index, list(index_queries.values()))
        texts = texts.withColumn("block", expr(BLOCK))
        texts = join_lookup(texts, candidates, ["block"], "left", few_match=True)

    def find_rule_spans(rank: int, rule: SecretRule) -> Column:
        spans = find_spans(col("text"), rule.kind, rank, rule.pattern, rule.is_valid)
        if rule not in index_queries:
            return spans
        is_candidate = expr(
            f"(candidates[{list(index_queries).index(rule)}] & {BIT}) != 0"
        )
        return when(is_candidate, spans).otherwise(empty_spans())

    spans = concat(
        empty_spans(), *(find_rule_spans(rank, rule) for rank, rule in enumerate(rules))
    )
    # Wrap in explode to evaluate once: Spark does not inline generator expressions downstream.
    return texts.select("doc_id", explode(array(sort_array(spans))).alias("spans"))
