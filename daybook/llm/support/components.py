"""Connected components by hooking and shortcutting (Liu and Tarjan, SOSA 2019).

Near-duplicate edges arrive as stars centered on low node IDs. This algorithm leaves converged stars
unchanged, so it usually takes one or two iterations, and logarithmically many for a long chain.
"""

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.support.joins import shuffled_join
from daybook.llm.support.scratch import Scratch
from daybook.operators.components import compute_component_roots
from daybook.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Edges are small, and larger partitions let each task compress more paths locally.
LINKS_PER_TASK = 100_000

_BATCHES_PER_CHUNK = 64


def component_roots(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each linked `node` to its `root`, the smallest node in its connected component.

    `edges` must be a materialized DataFrame of `(node, root)` pairs.
    """
    node = F.col("node")
    root = F.col("root")
    parent = F.col("parent")
    edges = edges.select("node", "root").filter(node != root)
    while True:
        num_partitions = math.ceil((edges.count() + 1) / LINKS_PER_TASK)
        stars = edges.coalesce(num_partitions).mapInArrow(
            _contract_to_star_edges, "node long, root long"
        )
        stars = scratch.table(stars, "stars")
        # A root counts as its own parent, so `torn` flags any node with more than one distinct parent.
        endpoints = stars.select(
            F.explode(F.array(node, root)).alias("node"), root
        ).groupBy("node")
        parents = endpoints.agg(
            F.min(root).alias("parent"), (F.min(root) < F.max(root)).alias("torn")
        )
        parents = scratch.table(parents.coalesce(num_partitions), "parents")
        if parents.filter("torn").isEmpty():
            return parents.select("node", parent.alias("root"))

        root_parents = parents.select(node.alias("root"), parent.alias("above"))
        joined = shuffled_join(
            shuffled_join(stars, root_parents, ["root"], node), parents, ["node"]
        )
        # Shortcut each node's parent edge to its grandparent, and move its other edges to its parent.
        updated_edges = joined.select(
            F.when(root == parent, node).otherwise(parent), "above"
        )
        edges = scratch.table(
            updated_edges.toDF("node", "root").filter(node != root).distinct(), "links"
        )


def _contract_to_star_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace each chunk of edges with star edges that have the same connected components."""
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.concat_batches(chunk).columns]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[compute_component_roots(len(nodes), *np.split(node_indices, 2))]
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
        )
