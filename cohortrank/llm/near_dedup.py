"""Near-duplicate detection using a chosen-path set similarity join over MinHash tokens.

Documents with identical shingle sets are deduplicated first. The ``chosen_path`` trees then operate
on sketches only. Sketches are compared pairwise within each small node, and the texts of each
candidate group are shuffled together once to verify its edges on the full shingle sets. A group
emits one edge per member rather than one per pair.

Sets that the trees cannot split are regrouped by ``prefix_filter``, which has no false negatives.
In a group that is still large (a dense node), members are first compared with the pivot. Only those
left outside the pivot's connected component are then compared with the others, in tiles of bounded
size. That step costs the product of the two counts, distributed evenly across the cluster.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cohortrank.functions.columns import named_columns
from cohortrank.llm.batches import (
    rows_to_batches,
    map_batches,
    batches_to_rows,
    slice_text_batches,
    to_utf8_bytes,
)
from cohortrank.llm.chosen_path import SKETCH_TOKENS, SimilarityConfig, build_forest
from cohortrank.llm.corpus import select_document_texts, filter_by_id
from cohortrank.llm.prefix_filter import assign_prefix_nodes
from cohortrank.llm.shingles import (
    find_connected_groups,
    minhash_signature,
    build_shingle_sets,
    jaccard_adjacency_matrix,
    sketch_agreements,
)
from cohortrank.llm.words import mix64
from cohortrank.operators.components import connected_components
from cohortrank.operators.joins import join_aggregates
from cohortrank.storage.workspace import checkpoint_compact, checkpoint_as_parquet

# Bit flags: two members of a node are compared if the bitwise OR of their sides is _BOTH.
_LEFT, _RIGHT, _BOTH = 1, 2, 3

_LONGS = pa.list_(pa.int64())
_PROFILES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_shingles", pa.int64()),
        ("digest", pa.binary()),
        ("sketch", _LONGS),
        ("roots", _LONGS),
    ]
)
_GROUPS = pa.schema([("anchor", pa.int64()), ("ids", _LONGS)])
_LINKS = pa.schema([("source", pa.int64()), ("target", pa.int64())])


def find_near_duplicates(
    docs: DataFrame, settings: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents into connected components by shingle set similarity.

    Text is split on whitespace, with A-Z lowercased. Returns each row's ``doc_id``, ``n_shingles``,
    ``component_id`` (the minimum id in its component) and ``kept`` (whether the row has that id).
    Null texts and texts without words never match. Rows with a null id never match either, and
    are kept. Duplicate rows get the same result.
    """
    texts = select_document_texts(docs)
    signatures = map_batches(
        texts, partial(_compute_signatures, settings=settings), _PROFILES
    )
    signatures = checkpoint_as_parquet(signatures, "profiles")
    representatives = signatures.filter("digest IS NOT NULL").groupBy("digest")
    representatives = representatives.agg(
        *named_columns(first="min(struct(doc_id, sketch, roots))")
    )
    distinct_sets = checkpoint_as_parquet(
        representatives.select("digest", "first.*"), "sets"
    )

    components = _find_components(distinct_sets, texts, settings)
    labelled = distinct_sets.join(components, "doc_id", "left")
    labelled = labelled.selectExpr("digest", "coalesce(label, doc_id) AS label")
    documents = join_aggregates(signatures, labelled, ["digest"], "left")
    result_columns = named_columns(
        component_id="coalesce(label, doc_id)", kept="coalesce(label = doc_id, true)"
    )
    return documents.select("doc_id", "n_shingles", *result_columns)


def drop_near_duplicates(
    docs: DataFrame, settings: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all input columns."""
    duplicate_ids = (
        find_near_duplicates(docs, settings)
        .filter("NOT kept")
        .select("doc_id")
        .distinct()
    )
    return filter_by_id(docs, duplicate_ids, "left_anti")


def _find_components(
    distinct_sets: DataFrame, texts: DataFrame, settings: SimilarityConfig
) -> DataFrame:
    """Return the component ``label`` of every ``doc_id`` with at least one edge."""
    forest = build_forest(distinct_sets, settings)
    leaves = forest.leaves.select("*", *named_columns(label="doc_id", side=str(_BOTH)))
    if forest.crowded is None:
        return _label_components(_confirmed_links(leaves, texts, settings))

    nodes = checkpoint_compact(
        assign_prefix_nodes(_select_member_texts(forest.crowded, texts), settings)
    )
    is_dense = f"size > {settings.leaf_size:d}"
    dense_nodes = (
        nodes.filter(is_dense)
        .groupBy("pivot", "doc_id")
        .agg(*named_columns(close="any(close)"))
    )
    dense_nodes = checkpoint_compact(dense_nodes.join(forest.crowded, "doc_id"))
    job_columns = named_columns(
        job="pivot", label="doc_id", side=f"IF(doc_id = pivot, {_LEFT}, {_RIGHT})"
    )
    pivot_tiles = _tile_comparisons(
        dense_nodes.select("doc_id", "sketch", *job_columns), settings.leaf_size
    )
    labels = _label_components(
        _confirmed_links(leaves.unionByName(pivot_tiles), texts, settings)
    )

    pending_nodes = _tile_comparisons(
        _remaining_dense_node_comparisons(dense_nodes, labels), settings.leaf_size
    )
    small_nodes = _find_unresolved_nodes(nodes.filter(f"NOT {is_dense}"), labels)
    pending_nodes = pending_nodes.unionByName(
        small_nodes.join(forest.crowded, "doc_id")
    )
    known_edges = labels.selectExpr("doc_id AS source", "label AS target")
    return _label_components(
        _confirmed_links(pending_nodes, texts, settings).unionByName(known_edges)
    )


def _label_components(edges: DataFrame) -> DataFrame:
    """Label each ``doc_id`` in the edge list with the minimum id in its connected component."""
    nodes = checkpoint_compact(connected_components(edges))
    min_ids = nodes.groupBy("component").agg(*named_columns(label="min(node)"))
    labelled = join_aggregates(nodes, min_ids, ["component"])
    return checkpoint_compact(labelled.selectExpr("node AS doc_id", "label"))


def _find_unresolved_nodes(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Return members of small nodes that span multiple components, deduplicating identical nodes."""
    members = nodes.join(labels, "doc_id", "left")
    member_expr = "struct(coalesce(label, doc_id) AS label, doc_id)"
    groups = members.groupBy("node").agg(
        *named_columns(members=f"sort_array(collect_set({member_expr}))")
    )
    groups = groups.filter("members[0].label != element_at(members, -1).label")
    columns = ("xxhash64(members) AS node", "inline(members)", f"{_BOTH} AS side")
    return groups.select("members").distinct().selectExpr(*columns)


def _remaining_dense_node_comparisons(
    dense_nodes: DataFrame, labels: DataFrame
) -> DataFrame:
    """Build the comparisons still needed in each dense node once its pivot's component is known.

    Every ``close`` member must be compared with every other member, unless both are already in
    that component. Job 0 compares close members outside the component with all members. Job 1
    compares the remaining members outside the component with the close members inside it.
    """
    pivot_labels = labels.selectExpr("doc_id AS pivot", "label AS crowd")
    members = join_aggregates(
        dense_nodes.join(labels, "doc_id", "left"), pivot_labels, ["pivot"], "left"
    )
    label_columns = named_columns(
        crowd="coalesce(crowd, pivot)", label="coalesce(label, doc_id)"
    )
    members = checkpoint_compact(
        members.select("pivot", "doc_id", "sketch", "close", *label_columns)
    )
    assignment_rules = (
        ("label != crowd AND close", 0, _LEFT),
        ("true", 0, _RIGHT),
        ("label != crowd AND NOT close", 1, _LEFT),
        ("label = crowd AND close", 1, _RIGHT),
    )
    rule_exprs = (
        "struct({} AS taken, {} AS job, {} AS side)".format(*rule)
        for rule in assignment_rules
    )
    assignments = members.selectExpr(
        "*", f"inline(array({', '.join(rule_exprs)}))"
    ).filter("taken")
    return assignments.selectExpr(
        "doc_id", "sketch", "xxhash64(pivot, job) AS job", "label", "side"
    )


def _tile_comparisons(members: DataFrame, size: int) -> DataFrame:
    """Tile each job's left-right cross product into nodes of about ``size`` members per side."""
    block_counts = members.groupBy("job").agg(
        *named_columns(
            lefts=f"ceil(count_if(side = {_LEFT}) / {size:d})",
            rights=f"ceil(count_if(side = {_RIGHT}) / {size:d})",
        )
    )
    with_counts = join_aggregates(
        members, block_counts.filter("lefts > 0 AND rights > 0"), ["job"]
    )
    is_left = f"side = {_LEFT}"
    block_expr = f"pmod(xxhash64(doc_id), IF({is_left}, lefts, rights))"
    replicated = with_counts.selectExpr(
        "*", f"explode(sequence(0, IF({is_left}, rights, lefts) - 1)) other"
    )
    node_expr = f"IF({is_left}, xxhash64(job, {block_expr}, other), xxhash64(job, other, {block_expr}))"
    return replicated.select(
        *named_columns(node=node_expr), "doc_id", "sketch", "label", "side"
    )


def _confirmed_links(
    members: DataFrame, texts: DataFrame, settings: SimilarityConfig
) -> DataFrame:
    """Return verified similarity edges within each bounded node, skipping same-label candidates."""
    nodes = members.groupBy("node").agg(
        *named_columns(members="collect_list(struct(doc_id, sketch, label, side))")
    )
    find_candidates = partial(
        _find_candidate_groups, agreement=settings.plausible_agreement
    )
    candidates = map_batches(nodes, find_candidates, _GROUPS)

    # Many trees produce nearly the same group. Merge them so the texts are shuffled only once.
    candidates = candidates.groupBy("anchor").agg(
        *named_columns(several="collect_set(ids)")
    )
    merged_ids = "sort_array(array_distinct(flatten(several)))"
    within_limit = f"size({merged_ids}) <= {2 * settings.leaf_size:d}"
    groups = candidates.selectExpr(
        f"explode(IF({within_limit}, array({merged_ids}), several)) AS ids"
    )
    group_members = groups.selectExpr(
        "xxhash64(ids) AS meeting", "explode(ids) AS doc_id"
    )
    group_members = checkpoint_compact(group_members)

    member_texts = _select_member_texts(group_members, texts)
    group_texts = group_members.join(member_texts, "doc_id").select(
        "meeting", "doc_id", col("text").cast("binary")
    )
    group_texts = group_texts.repartition("meeting").sortWithinPartitions("meeting")
    return map_batches(
        group_texts, partial(_verify_candidates, settings=settings), _LINKS
    )


def _select_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the distinct rows of ``texts`` whose ``doc_id`` appears in ``members``."""
    return filter_by_id(
        texts, members.select("doc_id").distinct(), "left_semi"
    ).distinct()


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], settings: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    salts = mix64(np.arange(1, SKETCH_TOKENS + settings.trees + 1, dtype=np.uint64))
    multipliers = salts.astype(np.uint32) | 1

    def build_signature_row(doc_id: int | None, shingles: np.ndarray) -> tuple:
        if doc_id is None or not len(shingles):
            return doc_id, len(shingles), None, None, None
        tokens = mix64(minhash_signature(shingles, multipliers) + salts)
        sketch = tokens[:SKETCH_TOKENS].astype(np.uint8).view(np.int64)
        roots = tokens[SKETCH_TOKENS:].view(np.int64)
        return doc_id, len(shingles), xxhash.xxh3_128_digest(shingles), sketch, roots

    for batch in slice_text_batches(batches):
        shingle_sets = build_shingle_sets(
            to_utf8_bytes(batch["text"]), settings.shingle_words
        )
        rows = map(build_signature_row, batch["doc_id"].to_pylist(), shingle_sets)
        yield from rows_to_batches(rows, _PROFILES, batch.num_rows)


def _find_candidate_groups(
    batches: Iterator[pa.RecordBatch], agreement: int
) -> Iterator[pa.RecordBatch]:
    """Group each node's ids by sketch similarity. Leaf groups are keyed by their minimum id."""

    def iter_groups(batch: pa.RecordBatch) -> Iterator[tuple]:
        ids, sketches, labels, sides = batch["members"].values.flatten()
        ids = ids.to_numpy()
        labels = labels.to_numpy()
        sides = sides.to_numpy()
        sketches = (
            sketches.flatten().to_numpy().view(np.uint8).reshape(-1, SKETCH_TOKENS)
        )
        bounds = pairwise(batch["members"].offsets.to_pylist())
        for node, node_slice in zip(
            batch["node"].to_pylist(), (slice(*pair) for pair in bounds)
        ):
            is_candidate = sketch_agreements(sketches[node_slice]) >= agreement
            is_candidate &= labels[node_slice, None] != labels[node_slice]
            is_candidate &= (sides[node_slice, None] | sides[node_slice]) == _BOTH
            for group in find_connected_groups(is_candidate):
                group_ids = np.sort(ids[node_slice][group])
                yield (
                    group_ids[0] if sides[node_slice.start] == _BOTH else node
                ), group_ids

    for batch in batches:
        yield from rows_to_batches(iter_groups(batch), _GROUPS, size=4096)


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], settings: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    def iter_edges() -> Iterator[tuple]:
        for _, rows in groupby(batches_to_rows(batches), itemgetter(0)):
            _, ids, texts = zip(*rows)
            shingle_sets = list(build_shingle_sets(texts, settings.shingle_words))
            for source, *targets in find_connected_groups(
                jaccard_adjacency_matrix(shingle_sets, settings.percent)
            ):
                yield from ((ids[source], ids[target]) for target in targets)

    return rows_to_batches(iter_edges(), _LINKS, size=4096)
