"""Chosen-path trees for grouping similar sets into small nodes.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018). Each
tree's root partitions the sets by one MinHash token. An oversized node selects further tokens by
hashing its own path and branches on them, so the collision probability of two sets depends only on
their similarity. Enough independent trees are built to reach the target recall.

Highly similar sets would be replicated at every level and rarely separated, so an oversized node
of such sets does not branch, nor does one at maximum depth. Their members are deduplicated across
trees and returned as ``crowded`` for exact comparison. This bounds the replication of each set,
regardless of how many others are similar to it.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame

from cohortrank.functions.columns import named_columns
from cohortrank.operators.joins import join_aggregates
from cohortrank.storage.workspace import (
    checkpoint_compact,
    checkpoint_with_metrics,
    coalesce_by_row_count,
)

# Number of MinHash tokens per sketch. One byte of each is stored, packed eight per long.
SKETCH_TOKENS = 128

# Fraction of the false negative budget allocated to sketch comparison.
_SKETCH_FALSE_NEGATIVE_RATE = 0.01

# Maximum tree depth. Deeper nodes hold more similar sets, which branching separates less
# effectively, so the leaf size limit grows by ``leaf_size`` at each level.
_LEVELS = 4

# Number of member pairs sampled to decide whether an oversized node branches. The sample does not
# decide whether any pair is linked.
_SAMPLED_PAIRS = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the set similarity join.

    Sets of ``shingle_words``-word shingles are linked if their Jaccard similarity is at least
    ``percent`` percent. A pair exactly at the threshold is found with probability ``recall``,
    regardless of node depth. Pairs above the threshold or near the roots have much higher recall.
    Nodes of up to ``leaf_size`` sets, or a small multiple at deeper levels, are compared
    exhaustively.
    """

    percent: int = 75
    shingle_words: int = 5
    recall: float = 0.999
    leaf_size: int = 250

    def __post_init__(self) -> None:
        if not (0 < self.percent < 100 and 0 < self.recall < 1 and self.leaf_size > 1):
            raise ValueError(
                "percent and recall must be proper shares, and leaf_size above 1"
            )

    @property
    def branches(self) -> int:
        """Branching factor per set, chosen so a similar pair shares over one child on average."""
        return math.ceil(1.1 / (self.percent / 100) ** 2)

    @property
    def trees(self) -> int:
        """Number of trees for the target recall, given the survival probability of shared paths."""
        threshold, survival_prob = self.percent / 100, 1.0
        for _ in range(200):
            survival_prob = 1 - (1 - threshold**2 * survival_prob) ** self.branches
        max_miss_rate = (1 - self.recall) * (1 - _SKETCH_FALSE_NEGATIVE_RATE)
        return math.ceil(
            math.log(max_miss_rate) / math.log(1 - threshold * survival_prob)
        )

    @property
    def plausible_agreement(self) -> int:
        """High-probability lower bound on the number of matching sketch tokens for linked sets."""
        threshold, n = self.percent / 100, SKETCH_TOKENS
        binomial_pmf = (
            math.comb(n, k) * threshold**k * (1 - threshold) ** (n - k)
            for k in range(n)
        )
        return sum(
            cdf <= (1 - self.recall) * _SKETCH_FALSE_NEGATIVE_RATE
            for cdf in accumulate(binomial_pmf)
        )

    @property
    def crowd_agreement(self) -> int:
        """Sketch agreement at which a node's oversized children would total half its row count."""
        shared_fraction = math.sqrt(0.5 / self.branches)
        return math.ceil(SKETCH_TOKENS * shared_fraction / (2 - shared_fraction))


@dataclass(frozen=True)
class Forest:
    """Final node assignments of the sets. Both DataFrames have ``doc_id`` and ``sketch``.

    ``leaves`` also has a ``node`` column. ``crowded`` has one row per set in an oversized node that
    did not branch, or is None if there was no such node.
    """

    leaves: DataFrame
    crowded: DataFrame | None


def build_forest(sets: DataFrame, settings: SimilarityConfig) -> Forest:
    """Build all trees at once, level by level, from rows of ``doc_id``, ``roots`` and ``sketch``.

    Node sizes are computed with partial aggregation, and adaptive query execution handles join
    skew from large nodes.
    """
    roots = sets.selectExpr("doc_id", "explode(roots) AS node")
    members = _with_node_sizes(roots).join(sets.select("doc_id", "sketch"), "doc_id")

    children = f"explode(array({', '.join(map(_child_node_id, range(settings.branches)))})) AS node"
    leaf_dfs, crowded_dfs = [], []
    for depth in range(1, _LEVELS + 1):
        is_large = f"size > {settings.leaf_size * depth:d}"
        level, _, n_large_rows = _checkpoint_and_count(members, is_large)
        leaf_dfs.append(
            level.filter(f"NOT {is_large}").select("node", "doc_id", "sketch")
        )
        if not n_large_rows:
            break
        is_terminal = (
            "true" if depth == _LEVELS else f"likeness >= {settings.crowd_agreement}"
        )
        nodes, n_large_nodes, n_terminal = _checkpoint_and_count(
            _estimate_node_similarity(level.filter(is_large)), is_terminal
        )
        large_members = join_aggregates(level.filter(is_large), nodes, ["node"])
        if n_terminal:
            crowded_dfs.append(
                large_members.filter(is_terminal).select("doc_id", "sketch")
            )
        if n_terminal == n_large_nodes:
            break
        branched = large_members.filter(f"NOT {is_terminal}").selectExpr(
            "doc_id", "sketch", children
        )
        members = _with_node_sizes(checkpoint_compact(branched))

    leaves = reduce(DataFrame.unionByName, leaf_dfs)
    if not crowded_dfs:
        return Forest(leaves, None)
    return Forest(
        leaves,
        checkpoint_compact(reduce(DataFrame.unionByName, crowded_dfs).distinct()),
    )


def _checkpoint_and_count(df: DataFrame, condition: str) -> tuple[DataFrame, int, int]:
    """Checkpoint a DataFrame, counting all its rows and those that match the condition."""
    checkpointed, counts = checkpoint_with_metrics(
        df, rows="count(*)", met=f"count_if({condition})"
    )
    return (
        coalesce_by_row_count(checkpointed, counts["rows"]),
        counts["rows"],
        counts["met"],
    )


def _with_node_sizes(members: DataFrame) -> DataFrame:
    """Add the node ``size`` to each member and drop singleton nodes."""
    nodes = (
        members.groupBy("node").agg(*named_columns(size="count(*)")).filter("size > 1")
    )
    return join_aggregates(members, nodes, ["node"])


def _estimate_node_similarity(members: DataFrame) -> DataFrame:
    """Estimate each node's ``likeness`` as the mean sketch agreement of sampled member pairs."""
    sample_keys = (f"xxhash64(node, sketch, {seed})" for seed in range(_SAMPLED_PAIRS))
    agreements = (
        _sketch_agreement(f"min_by(sketch, {key})", f"max_by(sketch, {key})")
        for key in sample_keys
    )
    mean_agreement = named_columns(
        likeness=f"({' + '.join(agreements)}) / {_SAMPLED_PAIRS}"
    )
    return members.groupBy("node").agg(*mean_agreement)


def _sketch_agreement(left: str, right: str) -> str:
    """Return a SQL expression counting the matching bytes of two sketches."""
    any_bit_set = " | ".join(
        f"shiftrightunsigned(differing, {shift})" for shift in range(8)
    )
    subtract_mismatches = f"(agreeing, differing) -> agreeing - bit_count(({any_bit_set}) & {0x0101010101010101})"
    return f"aggregate(zip_with({left}, {right}, (a, b) -> a ^ b), {SKETCH_TOKENS}, {subtract_mismatches})"


def _child_node_id(branch: int) -> str:
    """Return a SQL expression for the child node ID, shared by sets matching both chosen tokens."""
    positions = (
        f"pmod(hash(node, {branch}, {seed}), {SKETCH_TOKENS})" for seed in range(2)
    )
    tokens = (
        f"shiftright(sketch[shiftright({pos}, 3)], {pos} % 8 * 8) & 255"
        for pos in positions
    )
    return f"xxhash64(node, {branch}, {', '.join(tokens)})"
