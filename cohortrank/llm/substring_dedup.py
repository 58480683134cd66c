"""Deduplicate passages using content-defined chunking.

A rolling gear hash is computed over each text. A chunk starts at every word where the hash is a
local minimum, so boundaries depend on only a few nearby words and an insertion shifts only the
nearest ones. The first chunk with a given digest is kept. A run of later duplicates is removed if
it is long enough to be a passage rather than a phrase.

Digests are used only as a grouping key, never as a join key: each document is joined to the list of
its first-occurrence chunks, and all its other chunks are duplicates. This avoids a hot key even
when a passage appears in a third of the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrank.functions.columns import named_columns
from cohortrank.llm.batches import (
    rows_to_batches,
    map_batches,
    lengths_to_offsets,
    slice_text_batches,
    to_utf8_bytes,
)
from cohortrank.llm.corpus import select_document_texts
from cohortrank.llm.words import SPACE, WHITESPACE_TABLE, mix64

# A random value per byte. The hash is 16 bits wide, so it depends on only the last 16 bytes.
_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)

# Characters from U+3000 up have at least this UTF-8 lead byte. Their scripts do not use spaces, so
# each character counts as a word.
_IDEOGRAPH_LEAD_BYTE = 0xE3

_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_CLEANED_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("repeated_chars", pa.int64()),
        ("removed_chars", pa.int64()),
        ("removed_spans", pa.list_(_SPAN_TYPE)),
    ]
)


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk size and minimum duplicate length for passage deduplication.

    A boundary has the lowest hash within ``reach`` words, so chunks average 2 * reach + 1 words.

    A run of duplicate chunks must have at least ``min_words`` words to be removed. The chunks at
    either end of a passage include surrounding text and are kept, so set it to half the length of
    the shortest passage that must be detected.
    """

    reach: int = 2
    min_words: int = 25


@dataclass(frozen=True)
class Chunks:
    """Chunks of a batch of texts. Text i has chunks ``offsets[i]`` up to ``offsets[i + 1]``."""

    data: bytes
    bounds: np.ndarray
    words_before: np.ndarray
    offsets: np.ndarray

    @classmethod
    def cut(cls, texts: list[bytes], reach: int) -> "Chunks":
        """Split texts into contiguous chunks, treating all whitespace characters as equivalent."""
        data = b"".join(texts).translate(WHITESPACE_TABLE)
        values = np.frombuffer(data, np.uint8)
        text_starts = lengths_to_offsets([len(text) for text in texts])
        after_space = np.append(True, values == SPACE)
        after_space[text_starts] = True
        word_starts = np.flatnonzero(
            after_space[:-1] & (values != SPACE) | (values >= _IDEOGRAPH_LEAD_BYTE)
        )
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(word_starts, text_starts))
        )

        # Use the hash just before each word, unless its window overlaps the previous text.
        hashes = gear_hashes(values)[word_starts - 1].astype(np.int32)
        is_boundary = word_starts - text_starts[text_indices] >= 16
        hashes[~is_boundary] = 1 << 16
        for step in range(1, reach + 1):
            crosses_texts = text_indices[step:] != text_indices[:-step]
            is_boundary[step:] &= crosses_texts | (hashes[step:] < hashes[:-step])
            is_boundary[:-step] &= crosses_texts | (hashes[:-step] <= hashes[step:])
        bounds = np.sort(
            np.concatenate([word_starts[is_boundary], np.unique(text_starts)])
        )
        offsets = np.searchsorted(bounds, text_starts)
        return cls(data, bounds, np.searchsorted(word_starts, bounds), offsets)

    def digests(self) -> np.ndarray:
        """Hash each chunk to 64 bits. A false removal would need several consecutive collisions."""
        chunks = (self.data[start:end] for start, end in pairwise(self.bounds.tolist()))
        return np.fromiter(map(xxhash.xxh3_64_intdigest, chunks), np.uint64).view(
            np.int64
        )


def gear_hashes(values: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR[byte]`` at each byte, vectorized by window doubling."""
    hashes = _GEAR_TABLE[values]
    for window in (1, 2, 4, 8):
        hashes[window:] += hashes[:-window] << window
    return hashes


def remove_repeated_passages(
    docs: DataFrame, settings: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove passages that occur in a document with a smaller id or earlier in the same document.

    Returns one row per input row with ``doc_id``, the remaining ``text``, ``repeated_chars``
    (characters in passages that occur more than once, including the first occurrence),
    ``removed_chars`` and ``removed_spans`` (code point offsets into the original text). Null text
    becomes an empty string, null ids sort first, and duplicate rows count as one document.
    """
    # Rows with a null id get a negative surrogate id hashed from the text. The version
    # distinguishes different texts that share an id.
    key_columns = named_columns(
        owner="coalesce(doc_id, xxhash64(text) | shiftleft(1L, 63))",
        version="hash(text)",
    )
    keyed_docs = select_document_texts(docs).select("*", *key_columns)
    hash_chunks = partial(_hash_chunks, reach=settings.reach)
    chunks = map_batches(
        keyed_docs, hash_chunks, "digest long, owner long, version int, place int"
    )
    occurrence = "struct(owner, version, place)"
    first_occurrences = chunks.groupBy("digest").agg(
        *named_columns(
            first=f"min({occurrence})",
            repeated=f"min({occurrence}) != max({occurrence})",
        )
    )
    first_occurrences_by_doc = first_occurrences.groupBy(
        *named_columns(owner="first.owner", version="first.version")
    ).agg(
        *named_columns(firsts="collect_list(first.place * 2 + CAST(repeated AS INT))")
    )
    annotated_docs = keyed_docs.join(
        first_occurrences_by_doc, ["owner", "version"], "left"
    )
    deduplicate = partial(_remove_duplicate_chunks, settings=settings)
    return map_batches(
        annotated_docs.select("doc_id", "text", "firsts"), deduplicate, _CLEANED_SCHEMA
    )


def _hash_chunks(
    batches: Iterator[pa.RecordBatch], reach: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        chunks = Chunks.cut(to_utf8_bytes(batch["text"]), reach)
        row_indices = np.repeat(np.arange(batch.num_rows), np.diff(chunks.offsets))
        yield pa.record_batch(
            {
                "digest": chunks.digests(),
                "owner": batch["owner"].take(row_indices),
                "version": batch["version"].take(row_indices),
                "place": (
                    np.arange(len(row_indices)) - chunks.offsets[row_indices]
                ).astype(np.int32),
            }
        )


def _remove_duplicate_chunks(
    batches: Iterator[pa.RecordBatch], settings: ChunkingConfig
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        yield from rows_to_batches(
            _cleaned_rows(batch, settings), _CLEANED_SCHEMA, batch.num_rows
        )


def _cleaned_rows(batch: pa.RecordBatch, settings: ChunkingConfig) -> Iterator[tuple]:
    texts = to_utf8_bytes(batch["text"])
    chunks = Chunks.cut(texts, settings.reach)
    packed_occurrences = batch["firsts"].flatten().to_numpy()
    occurrences_per_text = batch["firsts"].value_lengths().fill_null(0).to_numpy()
    first_indices = (
        np.repeat(chunks.offsets[:-1], occurrences_per_text) + packed_occurrences // 2
    )
    is_duplicate, is_repeated = np.ones((2, chunks.offsets[-1]), bool)
    is_duplicate[first_indices] = False
    is_repeated[first_indices] = packed_occurrences % 2

    duplicate_ranges = _find_duplicate_ranges(chunks, is_duplicate, settings.min_words)
    repeated_ranges = _find_duplicate_ranges(chunks, is_repeated, settings.min_words)
    for index, (doc_id, text) in enumerate(zip(batch["doc_id"].to_pylist(), texts)):
        if index not in repeated_ranges:
            yield doc_id, text, 0, 0, []
            continue
        removed_ranges = duplicate_ranges.get(index, [])
        char_offsets = lengths_to_offsets(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
        spans = [
            (char_offsets[start], char_offsets[end]) for start, end in removed_ranges
        ]
        retained_ranges = zip(
            [0, *(end for _, end in removed_ranges)],
            [*(start for start, _ in removed_ranges), None],
        )
        yield (
            doc_id,
            b"".join(text[start:end] for start, end in retained_ranges),
            sum(
                char_offsets[end] - char_offsets[start]
                for start, end in repeated_ranges[index]
            ),
            sum(end - start for start, end in spans),
            spans,
        )


def _find_duplicate_ranges(
    chunks: Chunks, flags: np.ndarray, min_words: int
) -> dict[int, list[tuple]]:
    """Map each text index to the byte ranges of flagged chunk runs of at least ``min_words``."""
    continues_run = np.zeros(len(flags) + 1, bool)
    continues_run[1:-1] = flags[:-1] & flags[1:]
    continues_run[chunks.offsets] = False
    starts = np.flatnonzero(flags & ~continues_run[:-1])
    stops = np.flatnonzero(flags & ~continues_run[1:]) + 1
    has_min_words = (
        chunks.words_before[stops] - chunks.words_before[starts] >= min_words
    )

    ranges_by_text: dict[int, list[tuple]] = {}
    for start, stop in zip(starts[has_min_words], stops[has_min_words]):
        text_index = int(np.searchsorted(chunks.offsets, start, "right")) - 1
        text_start = chunks.bounds[chunks.offsets[text_index]]
        ranges_by_text.setdefault(text_index, []).append(
            tuple(chunks.bounds[[start, stop]] - text_start)
        )
    return ranges_by_text
