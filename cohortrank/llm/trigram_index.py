"""An inverted index of trigrams that narrows down where a regular expression can match.

This follows Cox, "Regular expression matching with a trigram index" (2012), with built-in functions
only. Postings are bitmaps over blocks of 64 document ids, so a trigram that is in every document is
still many small rows, and a Boolean query is evaluated block by block with bit operations.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    col,
    contains,
    exists,
    explode,
    expr,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from cohortrank.llm.corpus import select_document_texts

# Where a document's bit lies. Rows that share a bit only become each other's candidates.
BLOCK = "shiftright(coalesce(doc_id, 0), 6)"
BIT = "shiftleft(1L, CAST(coalesce(doc_id, 0) & 63 AS INT))"

# A part of an expression is spelled out only while it has at most this many spellings.
_MAX_EXPANSIONS = 16

_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)

# Syntax that Python would read otherwise than Java does: nested and intersected character classes,
# and the class of vertical white space.
_JAVA_ONLY_SYNTAX = re.compile(r"\[[^\]]*(\[|&&)|\\v")


@dataclass(frozen=True)
class Query:
    """A condition on a text's lower-case trigrams: ``all`` or ``any`` of the terms must hold."""

    combine: Literal["all", "any"]
    terms: tuple["str | Query", ...]

    def trigrams(self) -> set[str]:
        """Every trigram that the query mentions."""
        parts = (
            {term} if isinstance(term, str) else term.trigrams() for term in self.terms
        )
        return set().union(*parts)


# The query of an expression without mandatory trigrams.
MATCH_ALL = Query("all", ())


def trigram_query(pattern: str) -> Query:
    """A condition that every text with a match satisfies; ``EVERYTHING`` if none is known."""
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _sequence_query(syntax.parse(pattern))
    except re.error:
        return MATCH_ALL


def build_index(docs: DataFrame, only: Iterable[str] | None = None) -> DataFrame:
    """The postings ``trigram``, ``block`` and ``bits`` of all documents, in lower case.

    A full index is worth storing for rules yet to come. If the rules are known, the postings of
    ``only`` their trigrams answer them just as well at a fraction of the cost.
    """
    lowered = select_document_texts(docs).select(
        "doc_id", explode(array(lower("text"))).alias("text")
    )
    if only is None:
        trigrams = array_distinct(regexp_extract_all("text", lit("(?s)(?=(...))"), 1))
    else:
        wanted = lit(sorted(only)).cast("array<string>")
        trigrams = F.filter(wanted, lambda trigram: contains("text", trigram))
    postings = lowered.select("doc_id", explode(trigrams).alias("trigram"))
    by_block = postings.groupBy("trigram", expr(BLOCK).alias("block"))
    return by_block.agg(bit_or(expr(BIT)).alias("bits"))


def search_index(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Each ``block`` that has ``candidates``: one bitmap per query. None may be ``EVERYTHING``."""

    def bitmap(term: str | Query) -> Column:
        if isinstance(term, str):
            return bit_or(when(col("trigram") == term, col("bits")).otherwise(0))
        if term.combine == "all":
            return reduce(
                lambda some, more: some.bitwiseAND(more), map(bitmap, term.terms)
            )
        return reduce(lambda some, more: some.bitwiseOR(more), map(bitmap, term.terms))

    needed = sorted(set().union(*(query.trigrams() for query in queries)))
    blocks = index.filter(col("trigram").isin(needed)).groupBy("block")
    found = blocks.agg(array(*map(bitmap, queries)).alias("candidates"))
    return found.filter(exists("candidates", lambda bits: bits != 0))


def _sequence_query(items: Iterable[tuple]) -> Query:
    """The query for a sequence of parsed items."""
    conditions, run = [], {""}
    for item in items:
        own = _expand_item(item)
        if longer := _concat_expansions(run, own):
            run = longer
            continue
        conditions.append(_contains_any_query(run))
        if own is None:
            conditions.append(_subpattern_query(*item))
        run = _concat_expansions({text[-2:] for text in run}, own) or own or {""}
    return _and_query([*conditions, _contains_any_query(run)])


def _subpattern_query(code, value) -> Query:
    if code is syntax.SUBPATTERN:
        return _sequence_query(value[-1])
    if code is syntax.BRANCH:
        return _or_query([_sequence_query(branch) for branch in value[1]])
    if code in _REPEAT_OPCODES:
        least, _, body = value
        return _sequence_query(list(body) * min(least, 3))
    return MATCH_ALL


def _expand_item(item: tuple) -> set[str] | None:
    """All lower-case strings that an item can match, or None if they are many or not ASCII."""
    code, value = item
    if code is syntax.LITERAL:
        return {chr(value).lower()} if value < 128 else None
    if code in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    if code is syntax.RANGE and value[1] - value[0] < _MAX_EXPANSIONS:
        return _union_expansions(
            _expand_item((syntax.LITERAL, each))
            for each in range(value[0], value[1] + 1)
        )
    if code is syntax.IN:
        return _union_expansions(map(_expand_item, value))
    if code is syntax.BRANCH:
        return _union_expansions(map(_expand_sequence, value[1]))
    if code is syntax.SUBPATTERN:
        return _expand_sequence(value[-1])
    if code in _REPEAT_OPCODES and value[1] <= 3:
        least, most, body = value
        return _union_expansions(
            _expand_sequence(list(body) * n) for n in range(least, most + 1)
        )
    return None


def _expand_sequence(items: Iterable[tuple]) -> set[str] | None:
    return reduce(_concat_expansions, map(_expand_item, items), {""})


def _concat_expansions(
    heads: set[str] | None, tails: set[str] | None
) -> set[str] | None:
    if heads is None or tails is None or len(heads) * len(tails) > _MAX_EXPANSIONS:
        return None
    return {head + tail for head in heads for tail in tails}


def _union_expansions(choices: Iterable[set[str] | None]) -> set[str] | None:
    choices = list(choices)
    return None if None in choices else _concat_expansions(set().union(*choices), {""})


def _contains_any_query(strings: set[str]) -> Query:
    """The query for a text that contains one of the strings."""
    return _or_query(
        [
            _and_query([s[at : at + 3] for at in range(len(s) - 2)])
            for s in sorted(strings)
        ]
    )


def _and_query(terms: list[str | Query]) -> Query:
    return Query(
        "all", tuple(dict.fromkeys(term for term in terms if term != MATCH_ALL))
    )


def _or_query(terms: list[Query]) -> Query:
    return (
        MATCH_ALL if MATCH_ALL in terms else Query("any", tuple(dict.fromkeys(terms)))
    )
