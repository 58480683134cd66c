"""Test block-based exact deduplication against grouping by the full text."""

import random
from hashlib import sha256

from cohortrank.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from cohortrank.llm.queries import EXACT_DUPLICATE_GROUPS_SQL, exact_duplicate_groups
from tests.comparison import assert_rows_equal
from tests.llm.corpora import documents, generate_text, sql_rows, write_documents

EDGE_CASE_ROWS = [
    (7, "a b"),
    (7, "a b"),
    (7, "other"),
    (None, "a\tb"),
    (None, "alone"),
    (9, "other"),
]


def test_duplicate_groups_match_reference_sql(spark, tiny_dir):
    expected = sql_rows(EXACT_DUPLICATE_GROUPS_SQL, tiny_dir)
    assert not all(is_kept for *_, is_kept, _ in expected)
    assert_rows_equal(exact_duplicate_groups(spark, tiny_dir), expected)


def test_distinguishes_texts_built_from_the_same_blocks(
    spark, tmp_path, without_broadcasts
):
    rng = random.Random(1)
    fragments = ["ab", "ab", "ab", "é", "a", " ", "\n\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(600)]
    texts += [None, "", " ", "\v\f", "\xa0", *("ab" * count for count in range(14))]
    rows = list(enumerate(texts, start=-5))
    expected = sql_rows(EXACT_DUPLICATE_GROUPS_SQL, write_documents(tmp_path, rows))
    assert_rows_equal(
        find_exact_duplicates(documents(spark, rows), block_bytes=2), expected
    )


def test_distinguishes_long_texts_differing_only_in_last_character(spark):
    text = generate_text(100_000, 1)
    rows = [(1, text + "a"), (2, text + "b"), (3, text.replace(" ", "\r\n") + "a")]
    result_df = find_exact_duplicates(documents(spark, rows), block_bytes=1 << 17)
    assert_rows_equal(result_df.select("doc_id", "keep_id"), [(1, 1), (2, 2), (3, 1)])


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    ab_hash, other_hash, alone_hash = (
        sha256(text).hexdigest() for text in (b"a b", b"other", b"alone")
    )
    assert_rows_equal(
        find_exact_duplicates(documents(spark, EDGE_CASE_ROWS)),
        [
            (7, 7, 3, True, ab_hash),
            (7, 7, 3, False, ab_hash),
            (None, 7, 3, False, ab_hash),
            (7, 7, 2, True, other_hash),
            (9, 7, 2, False, other_hash),
            (None, None, 1, True, alone_hash),
        ],
    )


def test_removes_duplicates_and_preserves_columns(spark, either_route):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(7, "a b"), (7, "other"), (None, "alone")],
    )


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
