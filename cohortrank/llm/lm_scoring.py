"""Score whole documents with a recurrent language model trained on the corpus.

The network predicts each token's unit id. When several words share a unit, its probability is split
in proportion to their counts, so the model assigns a probability to any word in an open vocabulary.

Every training token is counted and seen once by the network. Each task trains a model replica on
its partition, and Spark averages the replicas after each training phase (McMahan et al., 2017).
Only frequent (head) word counts are broadcast. Rare words are joined, as they create no hot keys.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from cohortrank.functions.columns import named_columns
from cohortrank.llm.batches import group_text_batches, map_batches, lengths_to_offsets
from cohortrank.llm.corpus import select_document_texts
from cohortrank.llm.gru import Network, Trainer, log_likelihoods
from cohortrank.llm.vocabulary import (
    SMOOTHING,
    Vocabulary,
    count_tokens,
    build_vocabulary,
    token_keys,
)
from cohortrank.storage.workspace import checkpoint_as_parquet

# The document hash buckets (out of 16) and learning rate for each phase. Early phases are short so
# that replicas converge on a shared hidden representation before training independently for longer.
TRAINING_PHASES = ((range(0, 1), 0.01), (range(1, 4), 0.007), (range(4, 16), 0.004))

_HEAD_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, log_counts double, rare array<long>, "
    "unit_score double"
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, the broadcast fields of its ``Vocabulary``, and all token counts."""

    network: Network
    vector: np.ndarray
    head: Broadcast
    counts: DataFrame


def train_language_model(
    docs: DataFrame, network: Network = Network(), head_words: int = 1 << 19
) -> LanguageModel:
    """Train a language model on all documents, without deduplicating rows.

    ``head_words`` limits how many word counts are broadcast. Empty input yields a uniform model.
    The weights depend on the input partitioning, but the counts do not.
    """
    texts = select_document_texts(docs)
    counts = checkpoint_as_parquet(count_tokens(texts), "token-counts")
    vocabulary = build_vocabulary(counts, network.units, head_words)
    # Broadcast a plain dict, since executors can't unpickle the class unless the package is installed.
    head = docs.sparkSession.sparkContext.broadcast(asdict(vocabulary))

    vector = network.initial(vocabulary.unit_counts)
    for buckets, rate in TRAINING_PHASES:
        train = partial(
            _train_replica, network=network, vector=vector, rate=rate, head=head
        )
        phase_texts = texts.filter(pmod(xxhash64("doc_id"), 16).isin(*buckets)).select(
            "text"
        )
        replicas = map_batches(
            phase_texts, train, "place long, weight float, tokens long"
        )
        mean_expr = "sum(CAST(weight AS DOUBLE) * tokens) / sum(tokens)"
        averaged = (
            replicas.groupBy("place")
            .agg(*named_columns(weight=mean_expr))
            .toArrow()
            .sort_by("place")
        )
        if averaged.num_rows:
            vector = averaged["weight"].to_numpy().astype(np.float32)
    return LanguageModel(network, vector, head, counts)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the log10 probability of its full text.

    ``base_score`` is the same measure under a smoothed unigram baseline. ``n_tokens`` is the text's
    token count, ``n_known`` the number of those seen in training, and ``train_tokens`` the total
    number of training tokens. A null or empty text is scored as a single end token. Duplicate rows
    and rows with a null id are each scored separately.
    """
    vocabulary = Vocabulary(**model.head.value)
    score = partial(
        _score_partition, network=model.network, vector=model.vector, head=model.head
    )
    scored = map_batches(select_document_texts(docs), score, _HEAD_SCORE_SCHEMA)
    scored = checkpoint_as_parquet(
        scored.withColumn("row", monotonically_increasing_id()), "scores"
    )

    tail_counts = model.counts.filter(col("count") < vocabulary.head_count)
    rare_stats = (
        scored.select("row", explode("rare").alias("key"))
        .join(tail_counts, "key")
        .groupBy("row")
    )
    # Rare words were initially scored as unseen. Correct their scores using the actual counts.
    gain_expr = f"sum(log10(count / {SMOOTHING}D + 1))"
    rare_stats = rare_stats.agg(
        *named_columns(rare_known="count(*)", rare_gain=gain_expr)
    )
    log_counts = "log_counts + coalesce(rare_gain, 0)"
    log_total = math.log10(vocabulary.total + SMOOTHING * (vocabulary.distinct + 1))
    return scored.join(rare_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        *named_columns(
            n_known="n_known + coalesce(rare_known, 0)",
            train_tokens=f"{vocabulary.total}L",
            base_score=f"{log_counts} - n_tokens * {log_total}D",
            score=f"{log_counts} + unit_score",
        ),
    )


def _train_replica(
    batches: Iterator[pa.RecordBatch],
    network: Network,
    vector: np.ndarray,
    rate: float,
    head: Broadcast,
) -> Iterator[pa.RecordBatch]:
    vocabulary = Vocabulary(**head.value)
    trainer = Trainer(network, vector, rate)
    num_tokens = 0
    for batch_group in group_text_batches(batches):
        keys_by_batch = (token_keys(batch["text"])[0] for batch in batch_group)
        unit_ids = np.concatenate(
            [vocabulary.look_up(keys)[0] for keys in keys_by_batch]
        )
        trainer.learn(unit_ids)
        num_tokens += len(unit_ids)
    if num_tokens:
        indices = np.arange(len(vector))
        yield pa.record_batch(
            {
                "place": indices,
                "weight": trainer.vector,
                "tokens": np.full_like(indices, num_tokens),
            }
        )


def _score_partition(
    batches: Iterator[pa.RecordBatch],
    network: Network,
    vector: np.ndarray,
    head: Broadcast,
) -> Iterator[pa.RecordBatch]:
    """Compute each document's ``log_counts`` and ``unit_score``.

    Their sum is the document's log10 probability before the rare-word correction.
    """
    vocabulary = Vocabulary(**head.value)
    log_unit_counts = np.log(vocabulary.unit_counts)
    for batch_group in group_text_batches(batches):
        unit_ids, stats_batches = zip(
            *(_count_head_tokens(batch, vocabulary) for batch in batch_group)
        )
        unit_ids = np.concatenate(unit_ids)
        doc_stats = pa.Table.from_batches(stats_batches)
        offsets = lengths_to_offsets(doc_stats["n_tokens"].to_numpy())
        log_probs = log_likelihoods(network.views(vector), unit_ids, offsets)
        unit_score = (
            log_probs - np.add.reduceat(log_unit_counts[unit_ids], offsets[:-1])
        ) / np.log(10)
        yield from doc_stats.append_column(
            "unit_score", pa.array(unit_score)
        ).to_batches()


def _count_head_tokens(
    batch: pa.RecordBatch, vocabulary: Vocabulary
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return the batch's unit ids, plus each document's head token statistics and rare token keys."""
    keys, offsets = token_keys(batch["text"])
    unit_ids, head_indices = vocabulary.look_up(keys)
    is_rare = head_indices < 0
    counts = np.where(is_rare, 0, vocabulary.counts[head_indices])

    def sum_per_document(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, offsets[:-1])

    rare_offsets = lengths_to_offsets(sum_per_document(is_rare)).astype(np.int32)
    return unit_ids, pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets),
            "n_known": sum_per_document(counts > 0),
            "log_counts": sum_per_document(np.log10(counts + SMOOTHING)),
            "rare": pa.ListArray.from_arrays(rare_offsets, keys[is_rare]),
        }
    )
