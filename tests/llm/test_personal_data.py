"""Test PII seeds against reference regexes, plus context bootstrapping. All data is synthetic."""

import random
import re
from hashlib import sha256

from cohortrank.llm.personal_data import BootstrapConfig, find_personal_data
from cohortrank.llm.queries import personal_data_report
from tests.comparison import assert_rows_equal
from tests.llm.corpora import documents, read_rows, write_documents


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    luhn_terms = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(text)[::-1])
    ]
    return 14 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(extract_digits(m)) <= 15),
}
FRAGMENTS = [
    *"  ..--+@()a7é😀\n",
    *(
        "a@b.example",
        "10.0.0.0255",
        "1.256",
        "4111 1111 1111 1111",
        "+1 (202) 555-0142",
        "0000000",
    ),
]


def build_expected_report(doc_id: int | None, text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = (sum(span[2] == kind for span in spans) for kind in RULES)
    return doc_id, *counts, sha256(serialized_spans.encode()).hexdigest()


def find_identifiers(
    spark, texts: list[str], settings: BootstrapConfig = BootstrapConfig()
) -> set[str]:
    result_rows = find_personal_data(
        documents(spark, enumerate(texts)), settings
    ).collect()
    spans = ((texts[row.doc_id], span) for row in result_rows for span in row.spans)
    return {
        text[span.start : span.end] for text, span in spans if span.kind == "identifier"
    }


def test_seed_spans_match_reference_regexes(spark, tiny_dir, tmp_path):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(1500)]
    texts += [
        None,
        "a@b.c_d@e.f",
        "é 1.2.3.4 x" * 700,
        *(r["text"] for r in read_rows(tiny_dir)),
    ]
    rows = [
        *enumerate(texts),
        (None, "a@b.example"),
        (-1, "10.0.0.1"),
        (-1, "10.0.0.1"),
    ]
    report_df = personal_data_report(spark, write_documents(tmp_path, rows))
    assert_rows_equal(
        report_df.drop("spans"), [build_expected_report(*row) for row in rows]
    )


def test_long_repetitive_input_does_not_hang_or_overflow_stack(spark):
    texts = [
        "a" * 300_000 + " @",
        "7" * 300_000,
        "1 " * 150_000,
        "a@b" + ".c" * 100_000,
    ]
    result_df = find_personal_data(documents(spark, enumerate(texts)))
    assert_rows_equal(
        result_df, [(0, []), (1, []), (2, []), (3, [(0, 0, 200_003, "email")])]
    )


def test_bootstrapping_iteratively_discovers_identifiers_from_seed_contexts(spark):
    local_numbers = [f"555-010{n}" for n in range(3)]
    texts = [f"Please call me on +1 202 555 01{n:02d} today" for n in range(40)]
    texts += [
        f"Call me on {number}, or dial extension {number}" for number in local_numbers
    ]
    texts += [f"dial extension +1 202 555 01{n}" for n in (50, 51, 52)]
    texts += [
        "dial extension X-7731",
        "the order 2024-0001 is late",
        "call me on Monday",
    ]
    assert find_identifiers(spark, texts, BootstrapConfig(passes=1)) == set(
        local_numbers
    )
    assert find_identifiers(spark, texts) == {*local_numbers, "X-7731"}


def test_duplicate_seeds_do_not_add_pattern_support(spark):
    assert (
        find_identifiers(spark, ["write to a@b.example"] * 50 + ["write to ZZ-12345"])
        == set()
    )


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
