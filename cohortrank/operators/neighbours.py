"""Exact k-nearest-neighbour search between two large DataFrames of low-dimensional points.

A k-d tree partitions the targets into cells with equal row counts. Each query first searches its
own cell to get an upper bound on the neighbour distance, then probes only the other cells within
that radius. Neither side is broadcast, and cells with many queries are sharded across tasks.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from cohortrank.functions.columns import named_columns
from cohortrank.limits import TASK_ROWS
from cohortrank.operators.kdtree import KdTree, find_k_nearest
from cohortrank.storage.workspace import checkpoint, checkpoint_with_count

# Cap the size of the collected sample and the tree sent to tasks. Larger inputs get larger cells.
_MAX_CELLS = 2**16
_SAMPLE_PER_CELL = 32

# Minimum number of queries that justifies replicating a cell's targets to another shard.
_MIN_SHARD_ROWS = 2000


def nearest_neighbours(
    queries: DataFrame, targets: DataFrame, features: Sequence[str], k: int
) -> DataFrame:
    """Return up to ``k`` nearest targets for each query, by Euclidean distance.

    Both inputs must have a unique string ``id`` and non-null double ``features`` columns. The
    result has ``id``, ``place`` (the 1-based rank), ``neighbour`` and ``distance``.
    """
    spark = queries.sparkSession
    # A query needs at most `k` targets with identical coordinates, so drop the rest.
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(features)} ORDER BY id) AS copy"
    )
    pruned_targets = (
        targets.selectExpr("id", *features, row_number_expr)
        .filter(f"copy <= {k:d}")
        .drop("copy")
    )
    targets, target_count = checkpoint_with_count(pruned_targets)
    queries = queries.select("id", *features)

    num_cells = min(math.ceil(target_count / TASK_ROWS.of(spark)), _MAX_CELLS)
    if num_cells <= 1:
        queries, targets = (
            df.selectExpr("*", "0L AS cell") for df in (queries, targets)
        )
        matches = _search_cells(queries, targets, features, k)
        return matches.filter("neighbour IS NOT NULL").drop("cell", *features)

    sample_fraction = min(1.0, _SAMPLE_PER_CELL * num_cells / target_count)
    sample = targets.sample(sample_fraction, seed=0).select(*features).toArrow()
    tree = KdTree(_to_point_matrix(sample, features), num_cells)
    assign_cells = partial(_assign_cells, tree, features)
    schema_with_cell = StructType(
        [*targets.schema.toNullable(), StructField("cell", LongType())]
    )
    queries, targets = (
        checkpoint(df.mapInArrow(assign_cells, schema_with_cell))
        for df in (queries, targets)
    )
    same_cell_matches = checkpoint(_search_cells(queries, targets, features, k))

    _set_cell_bounds(tree, targets, features)
    expand_queries = partial(_expand_to_candidate_cells, tree, features)
    cross_cell_queries = checkpoint(
        same_cell_matches.filter(f"place = {k:d}").mapInArrow(
            expand_queries, schema_with_cell
        )
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY id ORDER BY distance, neighbour) AS place"
    )
    return (
        same_cell_matches.unionByName(
            _search_cells(cross_cell_queries, targets, features, k)
        )
        .filter("neighbour IS NOT NULL")
        .selectExpr("id", rank_expr, "neighbour", "distance")
        .filter(f"place <= {k:d}")
    )


def _search_cells(
    queries: DataFrame, targets: DataFrame, features: Sequence[str], k: int
) -> DataFrame:
    """Return ``k`` rows per (query, cell) pair with the nearest targets in that cell."""
    num_shards_expr = _shards_per_cell(queries)
    sharded_queries = queries.select(
        "*", *named_columns(shard=f"pmod(xxhash64(id), {num_shards_expr})")
    )
    replicated_targets = targets.filter(f"{num_shards_expr} > 0").selectExpr(
        "cell AS target_cell",
        f"explode(sequence(0L, {num_shards_expr} - 1)) AS target_shard",
        "id AS neighbour",
        *(f"{feature} AS target_{feature}" for feature in features),
    )
    feature_ddl = ", ".join(f"{feature} DOUBLE" for feature in features)
    schema = f"id STRING, {feature_ddl}, cell BIGINT, place INT, neighbour STRING, distance DOUBLE"
    cogrouped = sharded_queries.groupBy("cell", "shard").cogroup(
        replicated_targets.groupBy("target_cell", "target_shard")
    )
    return cogrouped.applyInArrow(
        lambda left, right: _search_cell(left, right, features, k), schema
    )


def _shards_per_cell(queries: DataFrame) -> str:
    """Build a SQL expression mapping ``cell`` to the number of shards for its queries."""
    spark = queries.sparkSession
    query_counts = dict(queries.groupBy("cell").count().collect())
    rows_per_core = sum(query_counts.values()) / spark.sparkContext.defaultParallelism
    rows_per_shard = min(max(rows_per_core, _MIN_SHARD_ROWS), TASK_ROWS.of(spark))
    cell_ids = range(max(query_counts, default=0) + 1)
    shard_counts = ", ".join(
        str(math.ceil(query_counts.get(cell_id, 0) / rows_per_shard))
        for cell_id in cell_ids
    )
    return f"get(array({shard_counts}), CAST(cell AS INT))"


def _search_cell(
    queries: pa.Table, targets: pa.Table, features: Sequence[str], k: int
) -> pa.Table:
    """Search one cell, padding to ``k`` rows per query with null neighbours at infinite distance."""
    indices = np.full((len(queries), k), -1)
    distances = np.full((len(queries), k), np.inf)
    targets = targets.sort_by("neighbour")
    num_matches = min(k, len(targets))
    if num_matches and len(queries):
        target_points = _to_point_matrix(
            targets, [f"target_{feature}" for feature in features]
        )
        indices[:, :num_matches], distances[:, :num_matches] = find_k_nearest(
            _to_point_matrix(queries, features), target_points, num_matches
        )
    repeated_queries = queries.select(["id", *features, "cell"]).take(
        np.arange(len(queries)).repeat(k)
    )
    ranks = np.tile(np.arange(1, k + 1, dtype=np.int32), len(queries))
    neighbours = targets["neighbour"].take(
        pa.array(indices.ravel(), mask=indices.ravel() < 0)
    )
    return (
        repeated_queries.append_column("place", pa.array(ranks))
        .append_column("neighbour", neighbours)
        .append_column("distance", pa.array(distances.ravel()))
    )


def _set_cell_bounds(tree: KdTree, targets: DataFrame, features: Sequence[str]) -> None:
    """Update the tree with each cell's exact bounding box, computed from all targets."""
    corner_aggs = [
        {f"{bound}_{feature}": f"{bound}({feature})" for feature in features}
        for bound in ("min", "max")
    ]
    bounding_boxes = (
        targets.groupBy("cell")
        .agg(*named_columns(**corner_aggs[0], **corner_aggs[1]))
        .toArrow()
    )
    for corner in corner_aggs:
        tree.cover(
            bounding_boxes["cell"].to_numpy(),
            _to_point_matrix(bounding_boxes, list(corner)),
        )


def _assign_cells(
    tree: KdTree, features: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "cell", pa.array(tree.leaf_of(_to_point_matrix(batch, features)))
        )


def _expand_to_candidate_cells(
    tree: KdTree, features: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replicate each query to all other cells that may contain a target closer than ``distance``."""
    for batch in batches:
        row_indices, cell_ids = tree.leaves_within(
            _to_point_matrix(batch, features), batch["distance"].to_numpy()
        )
        is_other_cell = cell_ids != batch["cell"].to_numpy()[row_indices]
        queries = batch.select(["id", *features]).take(row_indices[is_other_cell])
        yield queries.append_column("cell", pa.array(cell_ids[is_other_cell]))


def _to_point_matrix(
    table: pa.Table | pa.RecordBatch, columns: Sequence[str]
) -> np.ndarray:
    return np.column_stack([table[column].to_numpy() for column in columns])
