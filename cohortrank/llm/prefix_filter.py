"""Exact prefix filtering for dense groups of similar sets that chosen-path trees cannot split.

Based on Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection" (2008).
All sets sort their shingles in one global order, rarest first. The overlap of two sets is bounded
by the shorter suffix starting at their first common shingle, so in similar sets that shingle comes
early. Texts that share a template or a passage, but too little else to match, are never compared.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from cohortrank.functions.columns import named_columns
from cohortrank.llm.batches import map_batches, slice_text_batches, to_utf8_bytes
from cohortrank.llm.chosen_path import SimilarityConfig
from cohortrank.llm.shingles import build_shingle_sets
from cohortrank.operators.joins import join_aggregates
from cohortrank.storage.workspace import checkpoint_as_parquet

# Shingles are counted in a fixed number of hash buckets, so collisions overestimate frequencies.
# That can add comparisons but never drops a match, since the filter is exact for any ordering.
_COUNT_BUCKETS = 1 << 22

_COUNT_SCHEMA = pa.schema([("cell", pa.int32()), ("count", pa.int64())])
_PREFIX_SCHEMA = pa.schema(
    [
        ("node", pa.int64()),
        ("largest_partner", pa.int64()),
        ("doc_id", pa.int64()),
        ("n_shingles", pa.int64()),
        ("commonness", pa.float32()),
    ]
)


def assign_prefix_nodes(texts: DataFrame, settings: SimilarityConfig) -> DataFrame:
    """Assign each (``doc_id``, ``text``) row to one ``node`` per shingle in its prefix.

    Any two similar sets share a node in which at least one of them is ``close``. A node has at
    most ``size`` members. Its ``pivot`` is the close member with the highest mean shingle
    frequency, and therefore the one most likely to be similar to the others.
    """
    texts = checkpoint_as_parquet(texts, "crowded")
    counts = texts.sparkSession.sparkContext.broadcast(
        _build_frequency_table(texts, settings)
    )
    prefixes = map_batches(
        texts, partial(_emit_prefixes, counts=counts, settings=settings), _PREFIX_SCHEMA
    )
    prefixes = checkpoint_as_parquet(prefixes, "prefixes")
    prefixes = prefixes.select(
        "*", *named_columns(close="largest_partner >= n_shingles")
    )

    node_stats = prefixes.groupBy("node").agg(
        *named_columns(
            size="count(*)",
            pivot="max(IF(close, struct(commonness, doc_id), NULL)).doc_id",
            smallest="min(IF(close, n_shingles, NULL))",
            largest="max(IF(close, largest_partner, NULL))",
        )
    )
    members = join_aggregates(
        prefixes, node_stats.filter("size > 1 AND pivot IS NOT NULL"), ["node"]
    )
    candidates = members.filter("largest_partner >= smallest AND n_shingles <= largest")
    return candidates.select("node", "doc_id", "close", "size", "pivot")


def _max_candidate_sizes(size: int, threshold_percent: int) -> np.ndarray:
    """Return the maximum size of a similar set for each position of the first common shingle."""
    suffix_lengths = np.arange(size, 0, -1)
    suffix_lengths = suffix_lengths[100 * suffix_lengths >= threshold_percent * size]
    return (100 + threshold_percent) * suffix_lengths // threshold_percent - size


def _build_frequency_table(texts: DataFrame, settings: SimilarityConfig) -> np.ndarray:
    """Build a lookup table of shingle document frequencies, indexed by hash bucket."""
    bucket_counts = map_batches(
        texts, partial(_count_shingle_buckets, settings=settings), _COUNT_SCHEMA
    )
    bucket_counts = bucket_counts.groupBy("cell").agg(
        *named_columns(count="float(sum(count))")
    )
    repeated = bucket_counts.filter("count > 1").toArrow()
    frequencies = np.ones(_COUNT_BUCKETS, np.float32)
    frequencies[repeated["cell"].to_numpy()] = repeated["count"].to_numpy()
    return frequencies


def _count_shingle_buckets(
    batches: Iterator[pa.RecordBatch], settings: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        shingles = np.concatenate(
            list(
                build_shingle_sets(to_utf8_bytes(batch["text"]), settings.shingle_words)
            )
        )
        buckets = (shingles % _COUNT_BUCKETS).astype(np.int32)
        yield pa.record_batch(
            list(np.unique(buckets, return_counts=True)), schema=_COUNT_SCHEMA
        )


def _emit_prefixes(
    batches: Iterator[pa.RecordBatch], counts: Broadcast, settings: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    def build_prefix(doc_id: int, shingles: np.ndarray) -> tuple[np.ndarray, ...]:
        frequencies = counts.value[shingles % _COUNT_BUCKETS]
        max_sizes = _max_candidate_sizes(len(shingles), settings.percent)
        prefix = shingles[np.lexsort((shingles, frequencies))[: len(max_sizes)]]
        mean_frequency = frequencies.sum() / max(len(shingles), 1)
        doc_columns = (
            np.full(len(max_sizes), value)
            for value in (doc_id, len(shingles), mean_frequency)
        )
        return prefix.view(np.int64), max_sizes, *doc_columns

    for batch in slice_text_batches(batches):
        shingle_sets = build_shingle_sets(
            to_utf8_bytes(batch["text"]), settings.shingle_words
        )
        columns = zip(*map(build_prefix, batch["doc_id"].to_pylist(), shingle_sets))
        yield pa.record_batch(
            [np.concatenate(chunks) for chunks in columns], schema=_PREFIX_SCHEMA
        )
