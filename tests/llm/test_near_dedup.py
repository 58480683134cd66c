"""Test the Chosen Path similarity join against comparing all document pairs that share a shingle."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortrank.llm import near_dedup
from cohortrank.llm.chosen_path import SimilarityConfig
from cohortrank.llm.near_dedup import find_near_duplicates
from cohortrank.llm.prefix_filter import assign_prefix_nodes
from cohortrank.llm.queries import NEAR_DUPLICATE_GROUPS_SQL, near_duplicate_groups
from cohortrank.llm.shingles import minhash_signature, jaccard_adjacency_matrix
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    documents,
    replace_words,
    generate_text,
    sql_rows,
    words,
    write_documents,
)


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1),
    st.sampled_from([1, 700]),
)
def test_adjacency_matrix_matches_exact_jaccard(sets, width):
    expanded_sets = [
        np.concatenate([np.arange(width) + width * n for n in elements])
        for elements in sets
    ]
    expected = [[4 * len(a & b) >= 3 * len(a | b) for b in sets] for a in sets]
    assert jaccard_adjacency_matrix(expanded_sets, 75).tolist() == expected


def test_minhash_approximates_jaccard_for_large_sets():
    rng = np.random.default_rng(1)
    shingles = rng.integers(0, 2**64, 12_000, np.uint64)
    multipliers = rng.integers(0, 2**32, 1000, np.uint32) | 1
    first, second = (
        minhash_signature(s, multipliers) for s in (shingles[1500:], shingles[:-1500])
    )
    assert (first == second).mean() == pytest.approx(0.75, abs=0.04)


def test_higher_recall_requires_more_trees():
    assert [SimilarityConfig(recall=recall).trees for recall in (0.9, 0.999)] == [7, 20]


def test_duplicate_groups_match_reference_sql(spark, small_dir):
    expected = sql_rows(NEAR_DUPLICATE_GROUPS_SQL, small_dir)
    assert_rows_equal(near_duplicate_groups(spark, small_dir), expected)


def test_handles_threshold_boundary_transitive_matches_and_edge_cases(spark):
    def make_prefix(num_shingles: int, seed: int) -> str:
        return " ".join(words(200, seed)[: num_shingles + 4])

    long_text = generate_text(60_000, 3)
    rows = [(1, make_prefix(45, 1)), (2, make_prefix(60, 1)), (3, make_prefix(80, 1))]
    rows += [(4, make_prefix(74, 2)), (5, make_prefix(99, 2))]
    rows += [(6, long_text), (7, replace_words(long_text, range(0, 60_000, 99)))]
    rows += [
        (8, None),
        (9, ""),
        (10, " \n"),
        (11, "Few words"),
        (12, "few\tWORDS "),
        (13, "few"),
    ]
    rows += [(None, "few words"), (14, "é"), (14, "é"), (15, "É")]
    assert_rows_equal(
        find_near_duplicates(documents(spark, rows)),
        [
            (1, 45, 1, True),
            (2, 60, 1, False),
            (3, 80, 1, False),
            (4, 74, 4, True),
            (5, 99, 5, True),
        ]
        + [
            (6, 59_996, 6, True),
            (7, 59_996, 6, False),
            *((n, 0, n, True) for n in (8, 9, 10)),
        ]
        + [
            (11, 1, 11, True),
            (12, 1, 11, False),
            (13, 1, 13, True),
            (None, 1, None, True),
        ]
        + [(14, 1, 14, True), (14, 1, 14, True), (15, 1, 15, True)],
    )


def test_finds_all_matches_in_clusters_far_larger_than_leaf_size(
    spark, tmp_path, without_broadcasts
):
    rng = random.Random(1)
    original = generate_text(150, 1)
    passage = generate_text(40, 2)
    texts = [
        replace_words(original, rng.sample(range(150), n % 7), n) for n in range(160)
    ]
    texts += [replace_words(text, [rng.randrange(150)], "again") for text in texts[::4]]
    texts += [f"{passage} {generate_text(60, n)}" for n in range(100)]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    expected = sql_rows(NEAR_DUPLICATE_GROUPS_SQL, write_documents(tmp_path, rows))
    assert 110 < sum(is_kept for *_, is_kept in expected) < 200
    assert_rows_equal(
        find_near_duplicates(documents(spark, rows), SimilarityConfig(leaf_size=25)),
        expected,
    )


def test_templated_texts_avoid_all_pairs_comparison(spark, tmp_path, monkeypatch):
    candidate_counts = []
    original_confirmed_links = near_dedup._confirmed_links

    def confirmed_links_spy(members, *args):
        candidate_counts.append(members.count())
        return original_confirmed_links(members, *args)

    monkeypatch.setattr(near_dedup, "_confirmed_links", confirmed_links_spy)
    texts = [
        f"{generate_text(100, 'template')} {generate_text(25, n)}" for n in range(400)
    ]
    texts += [replace_words(text, [112, 120]) for text in texts[::20]]
    rows = list(enumerate(texts))
    config = SimilarityConfig(leaf_size=25)
    expected = sql_rows(NEAR_DUPLICATE_GROUPS_SQL, write_documents(tmp_path, rows))
    assert sum(is_kept for *_, is_kept in expected) == 400
    assert_rows_equal(find_near_duplicates(documents(spark, rows), config), expected)
    assert sum(candidate_counts) < 2 * len(rows)


def test_finds_all_matches_in_oversized_nodes_at_max_depth(spark, monkeypatch):
    monkeypatch.setattr(SimilarityConfig, "crowd_agreement", 1000)
    rows = [(n, f"{generate_text(2000, 1)} ending{n}") for n in range(30)]
    result_df = find_near_duplicates(
        documents(spark, rows), SimilarityConfig(leaf_size=2)
    )
    assert_rows_equal(result_df, [(n, 1997, 0, n == 0) for n in range(30)])


@pytest.mark.parametrize("percent", [50, 75])
def test_similar_pairs_share_a_prefix_node_with_either_side_flagged_close(
    spark, percent
):
    rng = random.Random(percent)
    sets = [set(rng.sample("abcdefghijklmn", rng.randint(0, 12))) for _ in range(300)]
    docs_df = documents(spark, enumerate(map(" ".join, sets))).select("doc_id", "text")
    nodes_by_doc = defaultdict(dict)
    for row in assign_prefix_nodes(
        docs_df, SimilarityConfig(percent, shingle_words=1)
    ).collect():
        nodes_by_doc[row.doc_id][row.node] = row.close
    similar_pairs = [
        (nodes_by_doc[m], nodes_by_doc[n])
        for (m, a), (n, b) in combinations(enumerate(sets), 2)
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]
    assert len(similar_pairs) > 300
    assert all(
        any(a[node] or b[node] for node in a.keys() & b.keys())
        for a, b in similar_pairs
    )
