"""Split texts into words and compute 64-bit hashes of words and word n-grams."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import xxhash

from cohortrank.llm.batches import lengths_to_offsets

SPACE = ord(" ")

# Tables for bytes.translate that map word delimiters to spaces: whitespace for the first two,
# and all non-alphanumeric ASCII for the last. The last two also lowercase A-Z.
WHITESPACE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
WHITESPACE_LOWER_TABLE = WHITESPACE_TABLE.lower()
ALPHANUMERIC_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else SPACE for b in range(256)
).lower()

# Words up to this length use vectorized hashing, eight bytes at a time.
_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Constants from the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_ROUNDS = ((30, np.uint64(0xBF58476D1CE4E5B9)), (27, np.uint64(0x94D049BB133111EB)))


@dataclass(frozen=True)
class Words:
    """Words of a batch of texts. Text i has words ``offsets[i]`` up to ``offsets[i + 1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: Sequence[bytes], table: bytes) -> "Words":
        """Normalize the texts with one of the translation tables above and split on spaces."""
        data = b" ".join([b"", *texts, b" " * 8]).translate(table)
        is_word_byte = np.frombuffer(data, np.uint8) != SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = np.ascontiguousarray(boundaries[::2])
        offsets = np.searchsorted(
            starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        return cls(data, starts, boundaries[1::2] - starts, offsets)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or only its first ``max_bytes`` bytes if given."""
        lengths = (
            self.lengths if max_bytes is None else np.minimum(self.lengths, max_bytes)
        )
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        first_block = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(first_block + lengths.astype(np.uint64) * _GOLDEN_RATIO_64)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            block = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining_bytes > 8]
        for word_index, start, length in zip(
            pending, self.starts[pending], lengths[pending]
        ):
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[start : start + length]
            )
        return hashes


def ngram_hashes(word_hashes: np.ndarray, size: int, gap: int = 0) -> np.ndarray:
    """Hash every n-gram of ``size`` words, skipping ``gap`` words before its last word."""
    num_ngrams = max(len(word_hashes) - size - gap + 1, 0)
    hashes = word_hashes[:num_ngrams].copy()
    for position in range(1, size):
        start = position + gap if position == size - 1 else position
        hashes *= _GOLDEN_RATIO_64
        hashes += word_hashes[start : start + num_ngrams]
    return mix64(hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values in place."""
    for shift, multiplier in _MIX_ROUNDS:
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values
