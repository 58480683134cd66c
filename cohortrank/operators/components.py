"""Connected components of a graph given as a DataFrame of edges.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). Each pass shrinks the graph by a constant fraction, so even a long chain takes a
logarithmic number of passes. A high-degree node costs only a partial min aggregation and a salted
join.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from cohortrank.functions.columns import named_columns
from cohortrank.limits import TASK_ROWS
from cohortrank.operators.joins import join_lookup
from cohortrank.storage.workspace import checkpoint, checkpoint_with_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to every ``node`` that has an edge to another node.

    Edges are undirected and given by the ``source`` and ``target`` columns. Each component is
    labelled with one of its nodes.
    """
    max_task_rows = TASK_ROWS.of(edges.sparkSession)
    edges, edge_count = checkpoint_with_count(_simplify_edges(edges))
    leaders_by_level = []
    while edge_count > max_task_rows:
        leaders = checkpoint(_select_leaders(edges, seed=len(leaders_by_level)))
        edges, edge_count = checkpoint_with_count(
            _simplify_edges(_contract_edges(edges, leaders))
        )
        leaders_by_level.append(leaders)

    node_type = edges.schema["source"].dataType
    schema = StructType(
        [StructField("node", node_type), StructField("component", node_type)]
    )
    labels = edges.coalesce(1).mapInArrow(_label_with_union_find, schema)
    for leaders in reversed(leaders_by_level):
        leader_labels = labels.withColumnRenamed("node", "leader")
        labels = join_lookup(leaders, leader_labels, ["leader"], "left")
        # An unlabelled leader had no edges left because its whole component was contracted into it.
        labels = labels.selectExpr("node", "coalesce(component, leader) AS component")
    return labels


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate the undirected edges."""
    endpoints = named_columns(
        source="least(source, target)", target="greatest(source, target)"
    )
    return edges.filter("source != target").select(*endpoints).distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader: the node itself or a neighbour, whichever has the lowest hash."""
    priorities = (
        f"struct(xxhash64({seed}, {endpoint}), {endpoint} AS id)"
        for endpoint in ("source", "target")
    )
    candidate_columns = named_columns(
        node="explode(array(source, target))", first=f"least({', '.join(priorities)})"
    )
    return (
        edges.select(*candidate_columns)
        .groupBy("node")
        .agg(*named_columns(leader="min(first).id"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        joined = join_lookup(
            edges, leaders.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    return edges


def _label_with_union_find(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find on the remaining edges, which are known to fit in a single task."""
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    node_type = None
    for batch in batches:
        node_type = batch["source"].type
        for source, target in zip(
            batch["source"].to_pylist(), batch["target"].to_pylist()
        ):
            parent[find_root(target)] = find_root(source)
    if parent:
        nodes = list(parent)
        columns = [
            pa.array(nodes, node_type),
            pa.array(map(find_root, nodes), node_type),
        ]
        yield pa.record_batch(columns, names=["node", "component"])
