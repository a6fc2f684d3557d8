"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration assigns the nodes a new pseudo-random rank and merges every node into the
lowest-ranked node found to be reachable from it. This removes a constant fraction of the nodes
for any graph shape, so a chain needs a logarithmic number of iterations rather than one per edge.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the integer nodes of `(node, other)` edges with a `root` that identifies the component.

    Nodes whose only edge is a self-loop are omitted.
    """
    root_mappings = []
    remaining_edges = _drop_loops_and_duplicates(edges)
    while True:
        seed = F.lit(len(root_mappings))
        ranked_edges = remaining_edges.select(
            "*", F.xxhash64("node", seed), F.xxhash64("other", seed)
        )
        roots = materialize(
            ranked_edges.mapInArrow(
                _compute_batch_roots, "node long, root long, rank long"
            )
            .groupBy("node")
            .agg(F.min_by("root", "rank").alias("root")),
            "component-roots",
        )
        root_mappings.append(roots)
        contracted_edges = _relabel_nodes(
            _relabel_nodes(remaining_edges, "node", roots), "other", roots
        )
        remaining_edges = materialize(
            _drop_loops_and_duplicates(contracted_edges), "component-edges"
        )
        if remaining_edges.isEmpty():
            break
    labels = root_mappings.pop()
    while root_mappings:
        labels = _relabel_nodes(root_mappings.pop(), "root", labels)
    return labels


def compute_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest node in each node's component, for an in-memory edge list.

    Nodes are numbered from 0 to `num_nodes - 1`.
    """
    roots = np.arange(num_nodes)
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _compute_batch_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node it can reach within its Arrow batch.

    Following whole paths rather than single edges reduces the number of iterations.
    """
    for batch in batches:
        node, other, node_rank, other_rank = (
            column.to_numpy() for column in batch.columns
        )
        endpoints = np.rec.fromarrays(
            [np.append(node_rank, other_rank), np.append(node, other)]
        )
        ranked_nodes, inverse_indices = np.unique(endpoints, return_inverse=True)
        ranks = ranked_nodes["f0"]
        nodes = ranked_nodes["f1"]
        roots = compute_component_roots(len(nodes), *np.split(inverse_indices, 2))
        yield pa.record_batch(
            {"node": nodes, "root": nodes[roots], "rank": ranks[roots]}
        )


def _relabel_nodes(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    mapping = roots.select(F.col("node").alias(column), F.col("root").alias("new_name"))
    relabelled = df.join(mapping, column, "left").withColumn(
        column, F.coalesce("new_name", column)
    )
    return relabelled.select(*df.columns)


def _drop_loops_and_duplicates(edges: DataFrame) -> DataFrame:
    return (
        edges.select("node", "other").filter(F.col("node") != F.col("other")).distinct()
    )
