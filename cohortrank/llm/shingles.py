"""Word shingle sets, their MinHash sketches, and all-pairs comparison within small groups."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from cohortrank.llm.words import WHITESPACE_LOWER_TABLE, Words, ngram_hashes

_SHINGLES_PER_BLOCK = 2048
_SKETCHES_PER_BLOCK = 16


def build_shingle_sets(texts: Sequence[bytes], size: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct shingle hashes. Fewer than ``size`` words form one shingle."""
    words = Words.split(texts, WHITESPACE_LOWER_TABLE)
    word_hashes = words.hashes()
    shingles = ngram_hashes(word_hashes, size)
    for start, stop in pairwise(words.offsets.tolist()):
        if stop - start < size:
            yield ngram_hashes(word_hashes[start:stop], max(stop - start, 1))
        else:
            sorted_shingles = np.sort(shingles[start : stop - size + 1])
            yield sorted_shingles[
                np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
            ]


def minhash_signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the shingle with the minimum multiplicative hash for each odd 32-bit multiplier."""
    block_size = max(_SHINGLES_PER_BLOCK, 2 * len(multipliers))
    if len(shingles) > block_size:
        blocks = (
            shingles[i : i + block_size] for i in range(0, len(shingles), block_size)
        )
        block_minima = np.concatenate(
            [minhash_signature(block, multipliers) for block in blocks]
        )
        return minhash_signature(np.sort(block_minima), multipliers)
    return shingles[(multipliers[:, None] * shingles.astype(np.uint32)).argmin(axis=1)]


def sketch_agreements(sketches: np.ndarray) -> np.ndarray:
    """Count matching byte positions for each pair of sketches. Width must be a multiple of 8."""
    block_size = _SKETCHES_PER_BLOCK
    match_masks = (
        sketches[i : i + block_size, None] == sketches
        for i in range(0, len(sketches), block_size)
    )
    return np.vstack(
        [
            np.bitwise_count(mask.view(np.uint64)).sum(2, np.uint16)
            for mask in match_masks
        ]
    )


def jaccard_adjacency_matrix(
    shingle_sets: Sequence[np.ndarray], threshold_percent: int
) -> np.ndarray:
    """Return a boolean matrix of set pairs with Jaccard similarity at or above the threshold."""
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[order]
    # Only shingles shared by multiple sets get a column in the incidence matrix.
    is_duplicate = np.append(False, shingles[1:] == shingles[:-1])
    is_shared = is_duplicate | np.append(is_duplicate[1:], False)
    set_indices = set_indices[is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1

    intersection_sizes = np.zeros((len(shingle_sets), len(shingle_sets)))
    column_count = columns[-1] + 1 if len(columns) else 0
    for start in range(0, column_count, _SHINGLES_PER_BLOCK):
        width = min(_SHINGLES_PER_BLOCK, column_count - start)
        block = slice(*np.searchsorted(columns, [start, start + width]))
        incidence = np.zeros((len(shingle_sets), width), np.float32)
        incidence[set_indices[block], columns[block] - start] = 1
        intersection_sizes += incidence @ incidence.T
    np.fill_diagonal(intersection_sizes, sizes)
    return 100 * intersection_sizes >= threshold_percent * (
        sizes[:, None] + sizes - intersection_sizes
    )


def find_connected_groups(adjacency: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the indices of each non-singleton connected component of a symmetric adjacency matrix."""
    np.fill_diagonal(adjacency, False)
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        component = frontier = np.arange(len(adjacency)) == unvisited.argmax()
        while frontier.any():
            frontier = adjacency[frontier].any(axis=0) & ~component
            component = component | frontier
        unvisited &= ~component
        yield np.flatnonzero(component)
