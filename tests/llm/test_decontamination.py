"""Test seed-and-extend alignment against brute-force alignment and on injected benchmark items."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortrank.llm.decontamination import (
    alignment_score,
    find_benchmark_matches,
    detect_contamination,
    drop_contaminated,
    score_upper_bound,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpora import documents, replace_words, generate_text, table, words

BENCHMARK_ITEM = generate_text(40, "item")


def create_benchmark_df(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def make_contaminated_document(
    doc_id: int, passage: str, before: int = 100
) -> tuple[int, str]:
    return (
        doc_id,
        f"{generate_text(before, doc_id)} {passage} {generate_text(60, -doc_id)}",
    )


def compute_brute_force_overlaps(
    rows: list[tuple], items: list[tuple], needed: int
) -> list[tuple]:
    scored_pairs = (
        (
            doc_id,
            item_id,
            alignment_score(np.array(item.split()), np.array(text.split())),
        )
        for doc_id, text in rows
        for item_id, item in items
    )
    return [pair for pair in scored_pairs if pair[2] >= needed]


@given(*[st.lists(st.integers(0, 2), max_size=14)] * 2)
def test_alignment_score_matches_full_dp_matrix(item, passage):
    matrix = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        diagonal = matrix[i, j] + (2 if item[i] == passage[j] else -1)
        matrix[i + 1, j + 1] = max(
            0, diagonal, matrix[i, j + 1] - 1, matrix[i + 1, j] - 1
        )
    assert alignment_score(np.array(item), np.array(passage)) == matrix.max()


@given(*[st.lists(st.integers(0, 6), max_size=14)] * 2)
def test_upper_bound_is_never_below_alignment_score(item, passage):
    pair = np.array(item), np.array(passage)
    assert score_upper_bound(*pair) >= alignment_score(*pair)


def test_flags_edited_copies_but_not_clean_documents(spark, without_broadcasts):
    item_words = BENCHMARK_ITEM.split()
    contaminated_rows = [
        make_contaminated_document(1, BENCHMARK_ITEM),
        make_contaminated_document(2, ", ".join(item_words).upper(), before=240),
        make_contaminated_document(
            3, replace_words(BENCHMARK_ITEM, range(3, 40, 4)), before=40_000
        ),
        make_contaminated_document(
            4,
            " ".join(
                [*item_words[:10], "quite", "new", *item_words[10:25], *item_words[28:]]
            ),
        ),
        make_contaminated_document(5, " ".join(item_words[20:] + item_words[:20])),
    ]
    clean_rows = [
        make_contaminated_document(6, ""),
        make_contaminated_document(7, " ".join(item_words[:7])),
        make_contaminated_document(8, " ".join(item_words[::-1])),
    ]
    result_df = detect_contamination(
        documents(spark, contaminated_rows + clean_rows),
        create_benchmark_df(spark, [(9, BENCHMARK_ITEM)]),
    )
    similarities = {1: 1.0, 2: 1.0, 3: 51 / 80, 4: 69 / 80, 5: 0.5}
    assert_rows_equal(
        result_df,
        [
            (doc_id, True, 1, 9, similarity)
            for doc_id, similarity in similarities.items()
        ]
        + [(doc_id, False, 0, None, 0.0) for doc_id, _ in clean_rows],
    )


def test_seeded_alignment_matches_brute_force(spark):
    preamble = generate_text(6, "every item starts so")
    items = [(n, f"{preamble} {generate_text(24 + n, ('item', n))}") for n in range(12)]
    rows = [
        make_contaminated_document(
            n, replace_words(items[n % 12][1], range(n % 5, 60, 5 + n % 3))
        )
        for n in range(1, 25)
    ]
    rows += [make_contaminated_document(n, items[0][1]) for n in range(25, 45)]
    rows += [make_contaminated_document(n, preamble) for n in range(45, 60)]
    scored_pairs = (
        (
            doc_id,
            item_id,
            alignment_score(np.array(item.split()), np.array(text.split())),
        )
        for doc_id, text in rows
        for item_id, item in items
    )
    expected = [pair for pair in scored_pairs if pair[2] >= 26]
    matches_df = find_benchmark_matches(
        documents(spark, rows), create_benchmark_df(spark, items)
    )
    assert len(expected) == 44
    assert_rows_equal(matches_df.drop("similarity"), expected)


def test_shared_passage_matches_every_item_containing_it(spark, without_broadcasts):
    # The questions and their edited copies are synthetic test data.
    passage = generate_text(40, "reading passage")
    items = [(n, replace_words(BENCHMARK_ITEM, [20], mark=n)) for n in range(9)]
    items += [
        (n, f"{passage} {generate_text(12, ('question', n))}") for n in range(10, 40)
    ]
    rows = [
        make_contaminated_document(1, replace_words(BENCHMARK_ITEM, [20])),
        make_contaminated_document(2, passage),
        make_contaminated_document(3, items[-1][1]),
    ]
    # The passage excerpt is too short to match any item except the one whose question follows it.
    rows.append(
        make_contaminated_document(
            4,
            replace_words(
                " ".join(items[-1][1].split()[30:]), [10, 11, 14, 15, 18, 19]
            ),
        )
    )
    rows.append(
        make_contaminated_document(
            5, replace_words(" ".join(items[-1][1].split()[30:]), range(10, 22, 2))
        )
    )
    expected = compute_brute_force_overlaps(rows, items, needed=26)
    matches_df = find_benchmark_matches(
        documents(spark, rows), create_benchmark_df(spark, items)
    )
    assert len(expected) == 9 + 30 + 30 + 1 + 1
    assert_rows_equal(matches_df.drop("similarity"), expected)


def test_detects_copy_with_no_shared_word_trigram(spark):
    item_words = BENCHMARK_ITEM.split()
    rows = [
        make_contaminated_document(1, replace_words(BENCHMARK_ITEM, range(2, 40, 3))),
        make_contaminated_document(
            2, " ".join(word for i, word in enumerate(item_words) if i % 3 != 2)
        ),
        make_contaminated_document(
            3, " well ".join(" ".join(item_words[i : i + 2]) for i in range(0, 40, 2))
        ),
    ]
    matches_df = find_benchmark_matches(
        documents(spark, rows), create_benchmark_df(spark, [(9, BENCHMARK_ITEM)])
    )
    assert_rows_equal(matches_df.select("doc_id", "score"), [(1, 41), (2, 41), (3, 61)])


@pytest.mark.parametrize("copies", [1, 500])
def test_detects_heavily_edited_copy_regardless_of_frequency(spark, copies):
    # The item and its edited copies are synthetic test data.
    item = generate_text(17, "short item")
    rows = [
        make_contaminated_document(n, replace_words(item, range(2, 17, 3)), before=n)
        for n in range(1, copies + 1)
    ]
    matches_df = find_benchmark_matches(
        documents(spark, rows), create_benchmark_df(spark, [(9, item)])
    )
    assert_rows_equal(
        matches_df.select("doc_id", "score"), [(doc_id, 19) for doc_id, _ in rows]
    )


def test_single_seed_extends_over_entire_copy(spark):
    # Synthetic copies with filler words inserted, so only three words at one end remain contiguous.
    item_words = [f"w{i}" for i in range(400)]
    gaps = [" ", " ", *[" so ", " and so ", " and so ", " and so "] * 99, " so "]
    rows = [
        make_contaminated_document(
            doc_id, "".join(map("".join, zip(item_words, [*separators, ""])))
        )
        for doc_id, separators in [(1, gaps), (2, gaps[::-1])]
    ]
    matches_df = find_benchmark_matches(
        documents(spark, rows), create_benchmark_df(spark, [(9, " ".join(item_words))])
    )
    assert_rows_equal(matches_df.select("doc_id", "score"), [(1, 106), (2, 106)])


def test_detects_short_frequent_item_at_every_offset(spark):
    item = generate_text(4, "short")
    rows = [
        make_contaminated_document(offset, item, offset) for offset in range(1, 530)
    ]
    matches_df = find_benchmark_matches(
        documents(spark, rows), create_benchmark_df(spark, [(9, item)])
    )
    assert_rows_equal(
        matches_df.select("doc_id", "similarity"), [(doc_id, 1.0) for doc_id, _ in rows]
    )


def test_document_containing_entire_benchmark_matches_every_item(spark):
    items = [(n, generate_text(20, ("item", n))) for n in range(1100)]
    rows = [
        (1, "\n".join(text for _, text in items)),
        make_contaminated_document(2, items[7][1]),
    ]
    result_df = detect_contamination(
        documents(spark, rows), create_benchmark_df(spark, items)
    )
    assert_rows_equal(result_df, [(1, True, 1100, 0, 1.0), (2, True, 1, 7, 1.0)])


def test_handles_null_empty_short_and_duplicate_rows(spark):
    short_item = " ".join(words(4, "short"))
    items = [
        (2, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (3, None),
        (4, ""),
        (5, "two words"),
        (None, short_item),
    ]
    retained_rows = [(1, None), (2, ""), (3, "two words"), (None, BENCHMARK_ITEM)]
    docs_df = documents(
        spark,
        [
            *retained_rows,
            (4, BENCHMARK_ITEM),
            (4, BENCHMARK_ITEM),
            make_contaminated_document(5, short_item),
        ],
    )
    result_df = drop_contaminated(docs_df, create_benchmark_df(spark, items))
    assert result_df.columns == docs_df.columns
    assert_rows_equal(result_df.select("doc_id", "text"), retained_rows)


def test_empty_benchmark_flags_no_documents(spark):
    result_df = detect_contamination(
        documents(spark, [(1, BENCHMARK_ITEM), (None, None)]),
        create_benchmark_df(spark, []),
    )
    assert_rows_equal(
        result_df, [(1, False, 0, None, 0.0), (None, False, 0, None, 0.0)]
    )
