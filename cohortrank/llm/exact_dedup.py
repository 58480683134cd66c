"""Exact deduplication using deterministic block ids.

Implements the naming scheme of Karp, Miller and Rosenberg (1972). Texts are split into fixed-size
blocks, which are sorted to give each distinct block an integer id (the ``name`` column). Adjacent
pairs of ids are then assigned new ids the same way, level by level, until each document has one.
Two documents have the same final id and level only if their texts are equal: hashes only partition
the rows, so collisions cannot cause false matches.

Text is shuffled once. Each later level processes only the documents that still have multiple ids.
"""

import hashlib
import re
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, monotonically_increasing_id

from cohortrank.functions.columns import named_columns
from cohortrank.llm.batches import (
    map_batches,
    lengths_to_offsets,
    slice_text_batches,
    to_utf8_bytes,
)
from cohortrank.llm.corpus import select_document_texts, filter_by_id, filter_documents
from cohortrank.llm.words import WHITESPACE_TABLE
from cohortrank.operators.joins import join_lookup, join_aggregates
from cohortrank.storage.workspace import checkpoint, checkpoint_with_metrics

# Number of hash buckets that values are ranked within. A surrogate id is rank * _BUCKETS + bucket.
_BUCKETS = 1 << 24

_SLICE_BYTES = 16 * 1024 * 1024
_SPACES = re.compile(b"  +")
_TEXT_SHA256 = (
    r"sha2(regexp_replace(coalesce(text, ''), r'[\x20\x09-\x0D]+', ' '), 256)"
)
_BLOCK_SCHEMA = (
    "row long, place int, width int, block binary, twin_row long, twin_place int, "
    "doc_id long, sha256 binary"
)


def find_exact_duplicates(docs: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """Group documents whose texts are identical after collapsing whitespace runs to one space.

    Returns each row's ``doc_id``, its group's ``keep_id`` and ``group_size``, a ``kept`` flag, and
    the ``text_sha256`` of the normalised text. Exactly one row per group is kept, even if rows are
    fully duplicated: the one with the smallest id, nulls last. Null and empty texts belong to the
    same group.
    """
    if block_bytes < 1:
        raise ValueError("block_bytes must be at least 1")
    # Sort so that row ids are deterministic across task retries.
    rows = select_document_texts(docs).sortWithinPartitions("doc_id", "text")
    rows = rows.withColumn("row", monotonically_increasing_id())
    blocks = map_batches(
        rows, partial(_split_into_blocks, block_bytes=block_bytes), _BLOCK_SCHEMA
    )
    blocks_with_ids, metrics = checkpoint_with_metrics(
        _assign_block_ids(blocks), width="max(width)"
    )

    levels = [checkpoint(_resolve_duplicate_block_ids(blocks_with_ids))]
    for _ in range(((metrics["width"] or 1) - 1).bit_length()):
        levels.append(checkpoint(_assign_pair_ids(levels[-1].filter("width > 1"))))
    final_ids = (
        level_ids.filter("width = 1").select("row", lit(level).alias("level"), "name")
        for level, level_ids in enumerate(levels)
    )
    documents = blocks_with_ids.filter("place = 0").select("row", "doc_id", "sha256")
    return _select_canonical_documents(
        documents.join(reduce(DataFrame.unionByName, final_ids), "row")
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, preserving all columns."""
    groups = find_exact_duplicates(docs, block_bytes)
    id_flags = groups.groupBy("doc_id").agg(
        *named_columns(all_kept="every(kept)", some_kept="any(kept)")
    )
    drop_ids, metrics = checkpoint_with_metrics(
        id_flags.filter("NOT all_kept"), shared="count_if(some_kept)"
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        unaffected = filter_by_id(df, drop_ids, "left_anti")
        if not metrics["shared"]:
            return unaffected
        # When a kept row and a dropped row share an id, disambiguate them by text hash.
        join_keys = ["doc_id", "text_sha256"]
        canonical_keys = filter_by_id(
            groups.filter("kept").select(*join_keys), drop_ids, "left_semi"
        )
        hashed = df.select("*", *named_columns(text_sha256=_TEXT_SHA256))
        canonical_rows = join_lookup(
            hashed, canonical_keys, join_keys, "left_semi"
        ).dropDuplicates(join_keys)
        return unaffected.unionByName(canonical_rows.drop("text_sha256"))

    return filter_documents(docs, deduplicate)


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per block. Duplicates in a slice have null content and reference the first occurrence.

    This limits skew: even a very common block is shuffled and sorted only once per slice.
    """
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        texts = [
            _SPACES.sub(b" ", text.translate(WHITESPACE_TABLE))
            for text in to_utf8_bytes(batch["text"])
        ]
        block_starts = [range(0, max(len(text), 1), block_bytes) for text in texts]
        blocks = [
            text[i : i + block_bytes]
            for text, starts in zip(texts, block_starts)
            for i in starts
        ]
        first_seen: dict[bytes, int] = {}
        first_idx = np.array(
            [first_seen.setdefault(block, i) for i, block in enumerate(blocks)]
        )

        block_counts = np.array([len(starts) for starts in block_starts], np.int32)
        doc_idx = np.repeat(np.arange(len(texts)), block_counts)
        block_idx = np.arange(len(blocks))
        row_ids = batch["row"].to_numpy()[doc_idx]
        positions = (block_idx - lengths_to_offsets(block_counts)[doc_idx]).astype(
            np.int32
        )
        first_block_doc_idx = pa.array(doc_idx, mask=positions > 0)
        digests = pa.array(
            [hashlib.sha256(text).digest() for text in texts], pa.binary()
        )
        yield pa.record_batch(
            {
                "row": row_ids,
                "place": positions,
                "width": block_counts[doc_idx],
                "block": pa.array(blocks, pa.binary(), mask=first_idx != block_idx),
                "twin_row": row_ids[first_idx],
                "twin_place": positions[first_idx],
                "doc_id": batch["doc_id"].take(first_block_doc_idx),
                "sha256": digests.take(first_block_doc_idx),
            }
        )


def _assign_surrogate_ids(df: DataFrame, value_expr: str, hash_expr: str) -> DataFrame:
    """Assign each distinct value an id in ``name``. Equal values must hash equally under ``hash_expr``."""
    rank = f"dense_rank() OVER (PARTITION BY bucket ORDER BY {value_expr})"
    bucketed = df.select("*", *named_columns(bucket=f"pmod({hash_expr}, {_BUCKETS})"))
    return bucketed.select(
        *df.columns, *named_columns(name=f"{rank} * {_BUCKETS}L + bucket")
    )


def _assign_block_ids(blocks: DataFrame) -> DataFrame:
    """Assign ids to non-null blocks. Duplicates get a null id and are spread evenly to avoid skew."""
    hash_expr = "IF(block IS NULL, xxhash64(row, place), xxhash64(block))"
    ranked = _assign_surrogate_ids(blocks, "block", hash_expr)
    return ranked.withColumn("name", expr("IF(block IS NULL, NULL, name)")).drop(
        "block"
    )


def _resolve_duplicate_block_ids(blocks: DataFrame) -> DataFrame:
    """Build level 0 by giving each duplicate block the id of its first occurrence.

    Returns each block's ``row``, position (``place``), row block count (``width``) and id (``name``).
    """
    join_keys = ["twin_row", "twin_place"]
    originals = blocks.filter("name IS NOT NULL")
    duplicates = (
        blocks.filter("name IS NULL")
        .drop("name")
        .join(originals.select(*join_keys, "name"), join_keys)
    )
    return originals.unionByName(duplicates).select("row", "place", "width", "name")


def _assign_pair_ids(level_ids: DataFrame) -> DataFrame:
    """Build the next level from adjacent id pairs, padding an unpaired last id with the unused id 0."""
    halved = level_ids.select(
        "row",
        *named_columns(
            place="CAST(place DIV 2 AS INT)",
            width="CAST((width + 1) DIV 2 AS INT)",
            former="IF(place % 2 = 0, name, 0)",
            latter="IF(place % 2 = 1, name, 0)",
        ),
    )
    pairs = halved.groupBy("row", "place", "width")
    pairs = pairs.agg(*named_columns(former="max(former)", latter="max(latter)"))
    distinct_pairs = pairs.select("former", "latter").distinct()
    pair_ids = _assign_surrogate_ids(
        distinct_pairs, "former, latter", "xxhash64(former, latter)"
    )
    return join_aggregates(pairs, pair_ids, ["former", "latter"]).drop(
        "former", "latter"
    )


def _select_canonical_documents(documents: DataFrame) -> DataFrame:
    group_keys = ["level", "name"]
    groups = documents.groupBy(*group_keys).agg(
        *named_columns(
            keeper="min(struct(doc_id IS NULL, doc_id, row))", group_size="count(*)"
        )
    )
    return join_aggregates(documents, groups, group_keys).select(
        "doc_id",
        *named_columns(keep_id="keeper.doc_id"),
        "group_size",
        *named_columns(kept="row = keeper.row", text_sha256="lower(hex(sha256))"),
    )
