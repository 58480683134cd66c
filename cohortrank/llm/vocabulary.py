"""Count the tokens in a corpus and map them to neural network units.

A text's tokens are its words, with A-Z lowercased, plus an end-of-text token. Each token has a
64-bit key whose low bits give its family, a hash bucket of its first three bytes. The most frequent
words get dedicated units. All other words, including unseen ones, share their family's unit.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cohortrank.functions.columns import named_columns
from cohortrank.llm.batches import group_text_batches, map_batches, to_utf8_bytes
from cohortrank.llm.words import WHITESPACE_LOWER_TABLE, Words

FAMILIES = 128
END_KEY = 0

# Additive smoothing applied to every count, including those of unseen words.
SMOOTHING = 0.1

# Log-scale frequency band used to choose the cutoff for the vocabulary head.
_FREQUENCY_BAND = "CAST(8 * log2(count) AS INT)"


@dataclass
class Vocabulary:
    """Counts for a bounded set of the most frequent tokens (the head), plus corpus totals.

    The head holds the end token, then every word seen at least ``head_count`` times by descending
    count. Its first ``own_units`` entries have dedicated units. ``unit_counts`` are smoothed.
    """

    keys: np.ndarray
    counts: np.ndarray
    head_count: int
    own_units: int
    unit_counts: np.ndarray
    total: int
    distinct: int

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's unit and its index in the head (-1 if absent)."""
        indices = self._index.get_indexer(keys)
        family_units = len(self.unit_counts) - FAMILIES + (keys & (FAMILIES - 1))
        units = np.where(
            (indices >= 0) & (indices < self.own_units), indices, family_units
        )
        return units.astype(np.min_scalar_type(len(self.unit_counts))), indices


def token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token keys of all texts and each text's start offset."""
    words = Words.split(to_utf8_bytes(texts), WHITESPACE_LOWER_TABLE)
    families = words.hashes(max_bytes=3).view(np.int64) & (FAMILIES - 1)
    keys = words.hashes().view(np.int64) & -FAMILIES | families
    offsets = words.offsets + np.arange(len(words.offsets))
    return np.insert(keys, words.offsets[1:], END_KEY), offsets


def count_tokens(texts: DataFrame) -> DataFrame:
    """Return the ``count`` of each token ``key`` in the texts."""
    partial_counts = map_batches(
        texts.select("text"), _count_partition_tokens, "key long, count long"
    )
    return partial_counts.groupBy("key").agg(*named_columns(count="sum(count)"))


def build_vocabulary(
    counts: DataFrame, num_units: int, max_head_words: int
) -> Vocabulary:
    """Build a vocabulary from stored token counts, with at most ``max_head_words`` head words."""
    if num_units <= FAMILIES:
        raise ValueError(f"a network needs more than {FAMILIES} units")
    # Aggregate to one row per family and frequency band. The end token gets its own family here.
    family_expr = f"IF(key = {END_KEY}, {FAMILIES}, key & {FAMILIES - 1})"
    histogram = counts.groupBy(*named_columns(family=family_expr, band=_FREQUENCY_BAND))
    histogram = histogram.agg(
        *named_columns(words="count(*)", tokens="sum(count)", lowest="min(count)")
    )
    histogram = histogram.toArrow().to_pandas()
    is_end_token = histogram.family == FAMILIES
    total = int(histogram.tokens.sum())
    end_count = int(histogram.tokens[is_end_token].sum())

    bands = (
        histogram[~is_end_token]
        .groupby("band")
        .agg({"words": "sum", "lowest": "min"})[::-1]
    )
    min_head_count = int(
        min(bands.lowest[bands.words.cumsum() <= max_head_words], default=total + 1)
    )
    head = counts.where(
        (col("count") >= min_head_count) & (col("key") != END_KEY)
    ).toArrow()
    head = head.sort_by([("count", "descending"), ("key", "ascending")])
    keys = np.append(END_KEY, head["key"].to_numpy())
    head_counts = np.append(end_count, head["count"].to_numpy())

    num_dedicated = min(num_units - FAMILIES, len(keys))
    unit_counts = np.full(num_units, SMOOTHING)
    unit_counts[:num_dedicated] += head_counts[:num_dedicated]
    family_counts = unit_counts[-FAMILIES:]
    word_bins = histogram[~is_end_token]
    np.add.at(
        family_counts,
        word_bins.family,
        (word_bins.tokens + SMOOTHING * word_bins.words).to_numpy(),
    )
    np.subtract.at(
        family_counts,
        keys[1:num_dedicated] & (FAMILIES - 1),
        unit_counts[1:num_dedicated],
    )
    num_distinct = int(histogram.words.sum())
    return Vocabulary(
        keys,
        head_counts,
        min_head_count,
        num_dedicated,
        unit_counts,
        total,
        num_distinct,
    )


def _count_partition_tokens(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch_group in group_text_batches(batches):
        keys = np.concatenate([token_keys(batch["text"])[0] for batch in batch_group])
        keys, counts = np.unique(keys, return_counts=True)
        yield pa.record_batch({"key": keys, "count": counts})
