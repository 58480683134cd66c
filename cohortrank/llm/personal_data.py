"""Detect personal data (PII) by bootstrapped contextual extraction, using only Spark built-ins.

Addresses and numbers that match a strict rule are the seeds. The words around any identifier-like
token form its context patterns. In the bipartite graph of patterns and distinct tokens, a pattern
is scored by the known tokens it occurs with and propagates that confidence to unknown ones, which
support more patterns in the next pass (based on Agichtein and Gravano, "Snowball", 2000). For
example, "call me on", learned from international numbers, detects a local one that no rule matches.

The texts are read once and never shuffled. The graph stores only hashes.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    forall,
    get,
    inline,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)

from cohortrank.functions.columns import named_columns
from cohortrank.llm.corpus import select_document_texts
from cohortrank.llm.spans import find_spans, let, map_matches, empty_spans, span
from cohortrank.operators.joins import join_aggregates
from cohortrank.storage.workspace import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_as_parquet,
)

DISCOVERED_KIND = "identifier"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    octet_pattern = "^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9]?)$"
    return forall(split(value, r"\."), lambda octet: octet.rlike(octet_pattern))


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    def is_valid(digits: Column) -> Column:
        terms = transform(split(reverse(digits), ""), luhn_term)
        checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
        return length(digits).between(14, 19) & (checksum % 10 == 0)

    return let(_extract_digits(value), is_valid)


# Regex and match validator for each seed kind. The possessive quantifiers and lookbehinds do not
# change the matches. They keep matching linear and stack depth constant on very long runs.
SEED_RULES: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _has_valid_octets),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(10, 15),
    ),
}

# Every seed and every other identifier contains at least one of these characters.
_PREFILTER_PATTERN = "[0-9@]"

# Candidate identifiers: groups of digits, or a token containing a digit or an at sign.
_MENTION_PATTERN = (
    r"(?<![\w.%+@/-])(?:[+(]?[0-9][ ().0-9-]{4,30}[0-9](?![\w@])"
    r"|[A-Za-z_.%+/-]*+[0-9@](?:[\w.%+@/-]*\w)?)"
)
_MIN_MENTION_CHARS = 6
_MIN_MENTION_DIGITS = 4
_CONTEXT_CHARS = 60


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting a pattern: ``min_support`` known tokens and ``min_confidence``.

    A pattern's confidence is the total confidence of its distinct tokens divided by (count + 1).
    Confidence propagates at most ``passes`` steps from the seeds, which limits semantic drift.
    """

    passes: int = 3
    min_support: int = 3
    min_confidence: float = 0.7


def find_personal_data(
    docs: DataFrame, settings: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and its sorted ``spans`` of personal data.

    A span's kind is a ``SEED_RULES`` key, or ``identifier`` for a token that contains no seed but
    occurs with a trusted pattern anywhere in the corpus. A null or empty text has no spans.
    Duplicate rows and rows with a null id get their own results, and duplicates add no support.
    """
    scanned = checkpoint_as_parquet(
        _extract_seeds_and_mentions(select_document_texts(docs)), "mentions"
    )
    mentions = scanned.select("row", inline("mentions"))
    known_tokens = _bootstrap_identifiers(mentions, settings)
    discovered = join_aggregates(
        mentions.filter("NOT seeded"), known_tokens, ["token"], "left_semi"
    )
    span_column = span(col("start"), col("end"), DISCOVERED_KIND, len(SEED_RULES))
    discovered_spans = discovered.groupBy("row").agg(
        collect_list(span_column).alias("added")
    )
    spans = sort_array(concat("seeds", coalesce("added", empty_spans())))
    return scanned.join(discovered_spans, "row", "left").select(
        "doc_id", spans.alias("spans")
    )


def _extract_seeds_and_mentions(texts: DataFrame) -> DataFrame:
    """Extract each row's ``seeds`` and its ``mentions`` of candidate identifiers."""
    prefiltered_text = when(
        col("text").rlike(_PREFILTER_PATTERN), col("text")
    ).otherwise("")
    # Wrap in explode to evaluate once: Spark does not inline generator expressions downstream.
    rows = texts.select("doc_id", explode(array(prefiltered_text)).alias("text"))
    text = col("text")
    rules = enumerate(SEED_RULES.items())
    seeds = concat(
        *(find_spans(text, kind, rank, *rule) for rank, (kind, rule) in rules)
    )
    mentions = F.filter(
        map_matches(text, _MENTION_PATTERN, _build_mention), lambda x: x.isNotNull()
    )
    return rows.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        seeds.alias("seeds"),
        mentions.alias("mentions"),
    )


def _build_mention(
    value: Column, start: Column, before: Column, after: Column
) -> Column:
    def extract_words(context: Column) -> Column:
        return regexp_extract_all(lower(context), lit(r"\p{L}+"), 0)

    def hash_pattern(name: str, first: Column, second: Column) -> Column:
        is_complete = first.isNotNull() & second.isNotNull()
        return when(is_complete, xxhash64(lit(name), first, second))

    def build_patterns(left: Column, right: Column) -> Column:
        leading = hash_pattern("leading", get(left, 1), get(left, 0))
        around = hash_pattern("around", get(left, 0), get(right, 0))
        label = hash_pattern("label", get(left, 0), lit(""))
        return F.filter(array(leading, around, label), lambda x: x.isNotNull())

    def contains_seed(regex: str, is_valid: Callable[[Column], Column]) -> Column:
        return exists(regexp_extract_all(value, lit(regex), 0), is_valid)

    left_context = reverse(
        extract_words(substring(before, -_CONTEXT_CHARS, _CONTEXT_CHARS))
    )
    right_context = extract_words(substring(after, 1, _CONTEXT_CHARS))
    has_seed = array_contains(
        array(*(contains_seed(*rule) for rule in SEED_RULES.values())), True
    )
    is_identifier_like = value.contains("@") | (
        length(_extract_digits(value)) >= _MIN_MENTION_DIGITS
    )
    mention = struct(
        start.alias("start"),
        (start + length(value)).alias("end"),
        xxhash64(lower(value)).alias("token"),
        has_seed.alias("seeded"),
        let(left_context, lambda left: build_patterns(left, right_context)).alias(
            "patterns"
        ),
    )
    return when((length(value) >= _MIN_MENTION_CHARS) & is_identifier_like, mention)


def _bootstrap_identifiers(mentions: DataFrame, settings: BootstrapConfig) -> DataFrame:
    """Return the seeds and all tokens reached via trusted patterns, with their ``confidence``."""
    edges = checkpoint(
        mentions.select("token", explode("patterns").alias("pattern")).distinct()
    )
    seeds = (
        mentions.filter("seeded")
        .select("token", *named_columns(confidence="1D"))
        .distinct()
    )
    known_tokens, known_count = checkpoint_with_count(seeds)
    for _ in range(settings.passes):
        by_pattern = join_aggregates(edges, known_tokens, ["token"], "left").groupBy(
            "pattern"
        )
        scores = by_pattern.agg(
            *named_columns(
                support="count(confidence)",
                confidence="sum(confidence) / (count(*) + 1)",
            )
        )
        trusted_patterns = scores.filter(col("support") >= settings.min_support).filter(
            F.round("confidence", 9) >= settings.min_confidence
        )
        propagated = join_aggregates(edges, trusted_patterns, ["pattern"]).select(
            "token", "confidence"
        )
        previous_count = known_count
        known_tokens, known_count = checkpoint_with_count(
            propagated.unionByName(known_tokens)
            .groupBy("token")
            .agg(*named_columns(confidence="max(confidence)"))
        )
        if known_count == previous_count:
            break
    return known_tokens
