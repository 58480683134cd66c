"""Test the trigram index and secret scan against plain regex searches. All credentials are fake."""

import random
import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortrank.llm.queries import secrets_report
from cohortrank.llm.secret_scan import (
    FORMAT_RULES,
    GENERIC_RULES,
    SecretRule,
    find_secrets,
)
from cohortrank.llm.trigram_index import (
    MATCH_ALL,
    Query,
    build_index,
    search_index,
    trigram_query,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpora import documents, write_documents

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = {
    "assign": (ASSIGNMENT_PATTERN, lambda match: len(match[2]) >= 6),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
FRAGMENTS = [
    *" =:'\"é😀İ\n",
    "ToKeN",
    "token=",
    "api_key: ",
    "apikey",
    "AKIA",
    "X" * 8,
    "0abc" * 3,
]

PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "abc", "cab", "[ab]", "[^a]", "[a-c]", ".", r"\d", "é"]),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.lists(inner, min_size=2, max_size=3).map(
            lambda parts: f"({'|'.join(parts)})"
        ),
        st.builds(
            "(?:{}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", "{2,5}"])
        ),
    ),
    max_leaves=8,
)


def matches_term(term: Query | str, text: str) -> bool:
    if isinstance(term, str):
        return term in text.lower()
    return {"all": all, "any": any}[term.combine](
        matches_term(subterm, text) for subterm in term.terms
    )


def build_expected_report(doc_id: int | None, text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = (sum(span[2] == kind for span in spans) for kind in RULES)
    return (
        doc_id,
        *counts,
        sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


@settings(max_examples=200, deadline=None)
@given(PATTERNS, st.data())
def test_every_regex_match_satisfies_its_trigram_query(pattern, data):
    assert matches_term(
        trigram_query(pattern), data.draw(st.from_regex(pattern, fullmatch=True))
    )


@pytest.mark.parametrize(
    "pattern", ["[0-9a-f]{24,}", "ab.cd", "abc|d", r"\p{L}abc", "[a[b]]cde"]
)
def test_regex_without_required_trigrams_falls_back_to_full_scan(pattern):
    assert trigram_query(pattern) == MATCH_ALL


def test_only_hex_rule_requires_full_scan():
    rules = GENERIC_RULES + FORMAT_RULES
    assert [
        rule.kind for rule in rules if trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


def test_postings_are_intersected_within_a_document(spark):
    rows = [(0, "a TOKEN"), (1, "toke"), (2, "oken"), (63, "tok oke ken"), (64, "")]
    docs_df = documents(spark, rows)
    assert_rows_equal(
        search_index(build_index(docs_df), [trigram_query("token")]), [(0, [1 - 2**63])]
    )


def test_scan_matches_reference_regexes(spark, tmp_path, either_route):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(2000)]
    texts += [None, "é token=abcdef " * 3000, "0" * 300_000]
    rows = [
        *enumerate(texts, -700),
        (None, "secret=abcdef"),
        *[(2**63 - 1, "passwd:123456")] * 2,
    ]
    report_df = secrets_report(spark, write_documents(tmp_path, rows))
    assert_rows_equal(report_df, [build_expected_report(*row) for row in rows])


def test_detects_well_known_secret_formats(spark):
    texts_by_kind = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nAAAA\n",
        "github": "ghp_" + "x" * 36,
        "slack": "xoxb-" + "x" * 12,
        "jwt": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
        "url_login": "ftp://someone:made-up@host.example",
    }
    result_df = find_secrets(documents(spark, enumerate(texts_by_kind.values())))
    assert_rows_equal(
        result_df.select("doc_id", "spans.kind"),
        [(n, [kind]) for n, kind in enumerate(texts_by_kind)],
    )


def test_verifies_only_candidates_from_provided_index(spark):
    docs_df = documents(spark, [(1, "pin 1234"), (2, "pin 5678")])
    index = build_index(docs_df.filter("doc_id = 1"))
    result_df = find_secrets(docs_df, [SecretRule("pin", r"pin \d+")], index)
    assert_rows_equal(result_df, [(1, [(0, 0, 8, "pin")]), (2, [])])


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(documents(spark, [])).collect() == []
