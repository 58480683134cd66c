"""Detect benchmark items in training documents, including edited or paraphrased copies.

Uses a seed-and-extend search, with all short word n-grams of the items as seeds. An n-gram may skip
one word, so seeds still match when every third word is substituted, inserted or deleted. Joining on
the seeds yields candidate pairs of passages and items. Every pair that shares a seed, regardless of
its frequency in the benchmark or corpus, is scored by local alignment (Smith and Waterman, 1981),
which tolerates such edits. Word comparison ignores case and ASCII punctuation.

The benchmark can be arbitrarily large: only a bounded-size bitset of its seeds is broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from cohortrank.functions.columns import named_columns
from cohortrank.llm.batches import (
    map_batches,
    lengths_to_offsets,
    slice_text_batches,
    to_utf8_bytes,
)
from cohortrank.llm.corpus import select_document_texts, filter_by_id, select_and_cast
from cohortrank.llm.words import ALPHANUMERIC_TABLE, Words, ngram_hashes
from cohortrank.operators.joins import join_aggregates
from cohortrank.storage.workspace import checkpoint, checkpoint_as_parquet

# Alignment score per matching word. A substitution, insertion or deletion has a penalty of 1.
MATCH_SCORE = 2

# Seed positions are tracked in blocks of this many words.
_BLOCK_WORDS = 128

_SEED_GAPS = (0, 1)

# Send a document once per batch of items, not once per item, as it may contain a whole benchmark.
_ITEMS_PER_BATCH = 512

_FILTER_BITS_PER_SEED = 512
_MAX_FILTER_BITS = 1 << 28


@dataclass(frozen=True)
class MatchConfig:
    """Seed length and match thresholds.

    ``seed_words`` is the n-gram size. Thresholds are expressed as equivalent numbers of matching
    words. An alignment is a match if it reaches both ``min_share`` of the item's length and
    ``min_words``, or ``sure_words`` regardless of item length, or the full length of a shorter item.
    """

    seed_words: int = 3
    min_share: float = 0.5
    min_words: int = 8
    sure_words: int = 13

    def needed_score(self, num_words: int) -> float:
        """Return the minimum score required to match an item of ``num_words`` words."""
        partial_match_words = max(self.min_words, round(self.min_share * num_words, 9))
        return MATCH_SCORE * min(num_words, self.sure_words, partial_match_words)


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, settings: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the ``doc_id``, ``item_id``, ``score`` and ``similarity`` of each match.

    Similarity is the score as a fraction of an exact match's score. Items are deduplicated by text,
    keeping the smallest id. Null texts, texts shorter than a seed and documents with a null id
    never match. Rows with the same id are treated as one document.
    """
    texts = select_document_texts(docs).filter("doc_id IS NOT NULL")
    items = select_and_cast(benchmark, item_id="bigint", text="string").filter(
        "text IS NOT NULL"
    )
    items = items.groupBy("text").agg(*named_columns(item_id="min(item_id)"))
    items = checkpoint_as_parquet(
        items.withColumn("item", monotonically_increasing_id()), "items"
    )
    seeds = checkpoint_as_parquet(_build_seeds(items, settings), "seeds")
    pairs = checkpoint(_find_candidate_pairs(texts, seeds, settings))

    candidate_docs = filter_by_id(texts, pairs.select("doc_id").distinct(), "left_semi")
    docs_with_items = candidate_docs.join(
        _batch_candidate_items(pairs, items), "doc_id"
    )
    align = partial(_align_pairs, settings=settings)
    matches = map_batches(
        docs_with_items, align, "doc_id long, item_id long, words long, score long"
    )
    max_scores = named_columns(
        score="max(score)", similarity=f"max(score / ({MATCH_SCORE} * words))"
    )
    return matches.groupBy("doc_id", "item_id").agg(*max_scores)


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and matched item count, ``n_items``.

    ``item_id`` and ``similarity`` describe the best match, with ties broken by smallest id, and are
    null and 0 for a clean document. See ``find_benchmark_matches`` for edge cases.
    """
    best_item_expr = "min(struct(-similarity, item_id)).item_id"
    matches = find_benchmark_matches(docs, benchmark, settings).groupBy("doc_id")
    matches = matches.agg(
        *named_columns(
            n_items="count(*)", item_id=best_item_expr, similarity="max(similarity)"
        )
    )
    report_columns = named_columns(
        contaminated="n_items IS NOT NULL",
        n_items="coalesce(n_items, 0)",
        item_id="item_id",
        similarity="coalesce(similarity, 0)",
    )
    doc_ids = select_and_cast(docs, doc_id="bigint")
    return doc_ids.join(matches, "doc_id", "left").select("doc_id", *report_columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that match any benchmark item, preserving all columns."""
    contaminated_ids = (
        find_benchmark_matches(docs, benchmark, settings).select("doc_id").distinct()
    )
    return filter_by_id(docs, contaminated_ids, "left_anti")


def alignment_score(item: np.ndarray, passage: np.ndarray) -> int:
    """Compute the Smith-Waterman local alignment score of two word sequences."""
    positions = np.arange(len(passage) + 1, dtype=np.int32)
    row, best_score = np.zeros_like(positions), 0
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, MATCH_SCORE, -1)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] - 1), 0)
        # The gap penalty is 1 per word, so one cumulative maximum covers all horizontal gaps.
        row = np.maximum.accumulate(row + positions) - positions
        best_score = max(best_score, int(row.max()))
    return best_score


def score_upper_bound(item: np.ndarray, passage: np.ndarray) -> int:
    """Compute a cheap upper bound on ``alignment_score`` by ignoring the item's word order."""
    sorted_words = np.sort(item)
    is_match = np.searchsorted(sorted_words, passage, "right") > np.searchsorted(
        sorted_words, passage
    )
    prefix_sums = lengths_to_offsets(np.where(is_match, MATCH_SCORE, -1))
    return int((prefix_sums - np.minimum.accumulate(prefix_sums)).max())


def _build_seeds(items: DataFrame, settings: MatchConfig) -> DataFrame:
    """Extract each ``item``'s seeds. Seeds found in the same set of items share a ``family``.

    The family id is a hash. A collision only produces extra candidate pairs to align.
    """
    ngrams = _extract_ngrams(
        items.selectExpr("item AS owner", "text"), settings.seed_words, None
    )
    ngrams = ngrams.selectExpr("owner AS item", "seed").distinct()
    families = ngrams.groupBy("seed").agg(
        *named_columns(family="bit_xor(xxhash64(item))")
    )
    return join_aggregates(ngrams, families, ["seed"])


def _find_candidate_pairs(
    texts: DataFrame, seeds: DataFrame, settings: MatchConfig
) -> DataFrame:
    """Return (``doc_id``, ``item``) pairs that share seeds, and the ``blocks`` those seeds start in."""
    hits = _extract_ngrams(
        texts.toDF("owner", "text"), settings.seed_words, _build_seed_filter(seeds)
    )
    family_hits = join_aggregates(
        hits, seeds.select("seed", "family").distinct(), ["seed"]
    )
    # Limit fan-out: text shared by many items joins to each item once, rather than once per seed.
    family_hits = family_hits.groupBy("owner", "family").agg(
        *named_columns(blocks="collect_set(block)")
    )
    item_hits = join_aggregates(
        family_hits, seeds.select("family", "item").distinct(), ["family"]
    )
    pairs = item_hits.groupBy(*named_columns(doc_id="owner"), "item")
    return pairs.agg(
        *named_columns(
            blocks="sort_array(array_distinct(flatten(collect_list(blocks))))"
        )
    )


def _batch_candidate_items(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Group each ``doc_id``'s candidate ``items`` into bounded-size batches, one per row."""
    row_number = "row_number() OVER (PARTITION BY doc_id ORDER BY item)"
    numbered = pairs.select(
        "*", *named_columns(bundle=f"({row_number} - 1) DIV {_ITEMS_PER_BATCH}")
    )
    item_batches = numbered.join(items, "item").groupBy("doc_id", "bundle")
    return item_batches.agg(
        *named_columns(items="collect_list(struct(item_id, text, blocks))")
    )


def _build_seed_filter(seeds: DataFrame) -> Broadcast:
    """Broadcast a one-hash Bloom filter of the seeds. As it fills, more false positives reach the join."""
    num_bits = min(
        _FILTER_BITS_PER_SEED << seeds.count().bit_length(), _MAX_FILTER_BITS
    )
    masks = seeds.groupBy(*named_columns(cell=f"shiftright(seed & {num_bits - 1}, 6)"))
    masks = masks.agg(
        *named_columns(bits="bit_or(shiftleft(1L, CAST(seed & 63 AS INT)))")
    ).toArrow()
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[masks["cell"].to_numpy()] = masks["bits"].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(bitset)


def _extract_ngrams(texts: DataFrame, size: int, wanted: Broadcast | None) -> DataFrame:
    """Return the distinct n-gram hashes (``seed``) per ``owner`` and ``block``."""
    emit = partial(_emit_ngrams, size=size, wanted=wanted)
    return map_batches(texts, emit, "owner long, block long, seed long")


def _emit_ngrams(
    batches: Iterator[pa.RecordBatch], size: int, wanted: Broadcast | None
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = _split(batch["text"])
        hashes, tables = words.hashes(), []
        for gap in _SEED_GAPS:
            ngrams = ngram_hashes(hashes, size, gap).view(np.int64)
            positions = np.arange(len(ngrams))
            if wanted is not None:
                masks = wanted.value[(ngrams >> 6) & (len(wanted.value) - 1)]
                positions = np.flatnonzero((masks >> (ngrams & 63)) & 1)
            text_idx = np.searchsorted(words.offsets, positions, "right") - 1
            columns = {
                "owner": batch["owner"].take(text_idx),
                "block": (positions - words.offsets[text_idx]) // _BLOCK_WORDS,
                "seed": ngrams[positions],
            }
            tables.append(
                pa.table(columns).filter(
                    positions + size + gap <= words.offsets[text_idx + 1]
                )
            )
        combined = pa.concat_tables(tables)
        yield from combined.group_by(
            combined.column_names, use_threads=False
        ).aggregate([]).to_batches()


def _align_pairs(
    batches: Iterator[pa.RecordBatch], settings: MatchConfig
) -> Iterator[pa.RecordBatch]:
    def hash_words(texts: pa.Array) -> list[np.ndarray]:
        words = _split(texts)
        return np.split(words.hashes(), words.offsets[1:-1])

    for batch in slice_text_batches(batches):
        item_ids, item_texts, blocks = batch["items"].flatten().flatten()
        doc_indices = np.repeat(
            np.arange(batch.num_rows), batch["items"].value_lengths().to_numpy()
        )
        items, texts = hash_words(item_texts), hash_words(batch["text"])
        lengths = [len(item) for item in items]
        min_scores = [settings.needed_score(length) for length in lengths]
        pairs = zip(
            items,
            (texts[doc_idx] for doc_idx in doc_indices),
            blocks.to_pylist(),
            min_scores,
        )
        scores = np.array([_score_candidate(*pair) for pair in pairs], np.int64)
        columns = [
            batch["doc_id"].take(doc_indices),
            item_ids,
            pa.array(lengths),
            pa.array(scores),
        ]
        aligned = pa.record_batch(
            columns, names=["doc_id", "item_id", "words", "score"]
        )
        yield aligned.filter(scores >= min_scores)


def _score_candidate(
    item: np.ndarray, text: np.ndarray, blocks: list[int], min_score: float
) -> int:
    """Return the best alignment score near the blocks. Scores below ``min_score`` may be underestimated."""
    # Each item word offsets at most MATCH_SCORE insertions, which bounds the alignment length.
    passages = (
        text[span]
        for span in _merge_block_ranges(blocks, (1 + MATCH_SCORE) * len(item))
    )
    candidates = (
        passage for passage in passages if score_upper_bound(item, passage) >= min_score
    )
    return max((alignment_score(item, passage) for passage in candidates), default=0)


def _merge_block_ranges(blocks: list[int], margin: int) -> list[slice]:
    """Convert sorted blocks to word ranges padded by ``margin``, merging any that overlap or touch."""
    merged: list[slice] = []
    for block in blocks:
        start = max(block * _BLOCK_WORDS - margin, 0)
        if merged and start <= merged[-1].stop:
            start = merged.pop().start
        merged.append(slice(start, (block + 1) * _BLOCK_WORDS + margin))
    return merged


def _split(texts: pa.Array) -> Words:
    return Words.split(to_utf8_bytes(pc.utf8_lower(texts)), ALPHANUMERIC_TABLE)
