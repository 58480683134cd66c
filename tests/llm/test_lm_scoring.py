"""Check GRU gradients numerically, and test scores against unigram counts and on held-out text."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from cohortrank.llm.batches import lengths_to_offsets
from cohortrank.llm.gru import END, Network, Weights, backpropagate, log_likelihoods
from cohortrank.llm.lm_scoring import score_documents, train_language_model
from cohortrank.llm.queries import language_model_scores
from tests.comparison import assert_rows_equal
from tests.llm.corpora import documents, generate_text, read_rows

SMALL_NETWORK = Network(hidden=3, classes=2, members=3)
DOCUMENTS = [[3, 1, 5, END], [END], [2, 2, 4, 1, 5, 3, END]]


def make_random_parameters() -> np.ndarray:
    return np.random.default_rng(1).normal(
        0, 0.7, len(SMALL_NETWORK.initial(np.ones(SMALL_NETWORK.units)))
    )


def reference_log_likelihood(weights: Weights, document: list[int]) -> float:
    state = np.zeros(SMALL_NETWORK.hidden)
    previous_id = END
    total = 0.0
    for token_id in document:
        input_proj = (
            weights.embedding[previous_id] @ weights.inward + weights.gate_bias[:, 0]
        )
        hidden_proj = state @ weights.recurrent
        reset, update = 1 / (1 + np.exp(-2 * (input_proj[:2] + hidden_proj[:2])))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, member_id = divmod(token_id, SMALL_NETWORK.members)
        class_scores = np.exp(weights.to_class @ state + weights.class_bias[:, 0])
        member_scores = np.exp(
            weights.to_member[class_id] @ state + weights.member_bias[class_id, :, 0]
        )
        total += math.log(
            class_scores[class_id]
            / class_scores.sum()
            * member_scores[member_id]
            / member_scores.sum()
        )
        previous_id = token_id
    return total


def tokens(text: str | None) -> list[bytes | None]:
    return [*(text or "").encode().lower().split(), None]


def compute_count_based_scores(
    training_texts: list[str | None], rows: list[tuple]
) -> list[tuple]:
    counts = Counter(token for text in training_texts for token in tokens(text))
    total, scores = counts.total(), []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokens(text)]
        probabilities = (
            (count + 0.1) / (total + 0.1 * (len(counts) + 1)) for count in token_counts
        )
        base_score = math.fsum(map(math.log10, probabilities))
        scores.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), total, base_score)
        )
    return scores


def test_batched_log_likelihoods_match_reference_across_windows():
    weights = SMALL_NETWORK.views(make_random_parameters())
    sequences = [*DOCUMENTS, [*random.Random(1).choices(range(1, 6), k=6000), END]]
    actual = log_likelihoods(
        weights,
        np.concatenate(sequences),
        lengths_to_offsets(list(map(len, sequences))),
    )
    assert actual == pytest.approx(
        [reference_log_likelihood(weights, sequence) for sequence in sequences]
    )


def test_backpropagation_matches_numerical_gradient():
    def compute_loss(params: np.ndarray) -> float:
        return -2 * sum(
            reference_log_likelihood(SMALL_NETWORK.views(params), sequence)
            for sequence in DOCUMENTS
        )

    params = make_random_parameters()
    gradient = np.zeros_like(params)
    batch = np.stack(
        [np.concatenate(DOCUMENTS), np.concatenate(DOCUMENTS[::-1])], axis=1
    )
    views = SMALL_NETWORK.views(params), SMALL_NETWORK.views(gradient)
    backpropagate(
        *views, np.roll(batch, 1, axis=0), batch, np.ones((2, SMALL_NETWORK.hidden))
    )
    perturbations = 1e-6 * np.eye(len(params))
    numerical_gradient = [
        (compute_loss(params + delta) - compute_loss(params - delta)) / 2e-6
        for delta in perturbations
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_unigram_baseline_is_exact_and_gru_outperforms_it_on_held_out_text(
    spark, small_dir
):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small_dir)]
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    scored_rows = language_model_scores(spark, small_dir).collect()
    expected = compute_count_based_scores(
        [text for doc_id, text in rows if doc_id not in held_out_ids], rows
    )
    assert_rows_equal([(row.doc_id, *row[2:6]) for row in scored_rows], expected)
    held_out_rows = [row for row in scored_rows if row.held_out]
    assert {row.doc_id for row in held_out_rows} == held_out_ids
    gain = sum(row.score - row.base_score for row in held_out_rows)
    assert gain > 0.15 * sum(row.n_tokens for row in held_out_rows)


def test_model_learns_word_order(spark):
    cycle = "one two three four five six".split()
    model = train_language_model(
        documents(spark, enumerate([" ".join(cycle * 20)] * 300))
    )
    eval_df = documents(
        spark, enumerate(" ".join(words * 5) for words in (cycle, cycle[::-1]))
    )
    forward, backward = sorted(score_documents(eval_df, model).collect())
    assert forward.base_score == pytest.approx(backward.base_score)
    assert backward.score < backward.base_score < forward.score < 0


def test_scores_edge_case_rows_with_most_words_outside_head_vocabulary(
    spark, without_broadcasts
):
    training_rows = [(n, generate_text(200, n)) for n in range(30)] + [
        (None, None),
        *[(31, "É é A a")] * 2,
    ]
    rows = [*training_rows, (40, ""), (41, " \n"), (42, generate_text(30_000, 42))]
    rows += [(43, "x" * 99 + " un\xa0seen")]
    model = train_language_model(documents(spark, training_rows), head_words=50)
    scored_rows = score_documents(documents(spark, rows), model).collect()
    assert_rows_equal(
        [row[:5] for row in scored_rows],
        compute_count_based_scores([text for _, text in training_rows], rows),
    )
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_model_trained_on_empty_input_is_uniform(spark):
    model = train_language_model(documents(spark, []))
    assert score_documents(documents(spark, []), model).collect() == []
    [row] = score_documents(documents(spark, [(1, "two words")]), model).collect()
    assert tuple(row) == pytest.approx(
        (1, 3, 0, 0, 0.0, -3 * math.log10(Network().units))
    )
