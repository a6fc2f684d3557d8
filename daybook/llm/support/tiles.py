"""Find connected components within groups without enumerating pairs or loading a large group at once.

Each group is partitioned into tiles that fit in one task, and each task emits a spanning forest.
Most groups fit in a single tile. In larger groups, a few pivots are replicated to every tile, and
members connected to them are marked `settled`: they are known to share a component and need no
further comparison with each other. Only the remaining (open) members are compared against all other
tiles. A densely connected group of any size therefore takes linear work, and no connection is
missed in a sparse one.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.support.batches import find_equal_runs, map_batches, rebatch_by_key
from daybook.llm.support.joins import lookup
from daybook.llm.support.scratch import Scratch
from daybook.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# The factory takes a tile's rows and returns a predicate that tests one row against candidate rows.
LinkPredicate = Callable[[int, np.ndarray], np.ndarray]
LinkPredicateFactory = Callable[[pa.RecordBatch], LinkPredicate]

_TILE_PAIR_KEY = ("group", "tile", "other_tile")
_PIVOT_RARITY = 32


def link_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    comparer: LinkPredicateFactory,
    scratch: Scratch,
) -> DataFrame:
    """Return `(node, root)` edges that span the components `comparer` defines within each group.

    `members` has the long columns `group` and `node`, plus `load`, the fraction of a tile that the
    member occupies (at most 1). `payloads` has one row per `node` with the columns `comparer` reads.
    """
    num_tiles = F.col("tiles")
    member_hash = F.xxhash64("node", "group")
    group_sizes = members.groupBy("group").agg(F.ceil(F.sum("load")).alias("tiles"))
    large_groups = scratch.table(group_sizes.filter(num_tiles > 1), "large-groups")
    members = lookup(members, large_groups, ["group"], "node", "left").fillna(
        {"tiles": 1}
    )

    is_pivot = (num_tiles > 1) & (F.pmod(member_hash, num_tiles * _PIVOT_RARITY) == 0)
    assigned_tiles = F.when(is_pivot, _index_range(num_tiles)).otherwise(
        F.array(F.pmod(member_hash, num_tiles))
    )
    assignments = members.withColumn("pivot", is_pivot).withColumn(
        "tile", F.explode(assigned_tiles)
    )
    intra_tile_edges = _compare_tile_pairs(
        assignments.withColumn("other_tile", F.col("tile")), payloads, comparer
    )
    intra_tile_edges = scratch.table(intra_tile_edges, "links-within-tiles")
    if large_groups.isEmpty():
        return intra_tile_edges.select("node", "root")
    assignments = _build_cross_tile_pairs(
        lookup(intra_tile_edges, large_groups, ["group"], "node", "semi"), scratch
    )
    cross_tile_edges = scratch.table(
        _compare_tile_pairs(assignments, payloads, comparer), "links-across-tiles"
    )
    return intra_tile_edges.union(cross_tile_edges).select("node", "root")


def _build_cross_tile_pairs(intra_tile_edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Re-tile each group, open (unsettled) members first, and pair each open tile with every tile."""
    is_settled = F.col("settled")
    load = F.col("load")
    member_hash = F.xxhash64("node", "group")
    members = intra_tile_edges.groupBy("group", "node", "load").agg(
        F.bool_or(is_settled).alias("settled")
    )
    tile_counts = members.groupBy("group").agg(
        F.ceil(F.sum(F.when(is_settled, 0).otherwise(load))).alias("open_tiles"),
        F.ceil(F.sum(F.when(is_settled, load).otherwise(0))).alias("settled_tiles"),
    )
    num_open = F.col("open_tiles")
    num_settled = F.col("settled_tiles")
    members = lookup(
        members,
        scratch.table(tile_counts.filter(num_open > 0), "open"),
        ["group"],
        "node",
    )
    own_tile = F.when(
        is_settled, num_open + F.pmod(member_hash, num_settled)
    ).otherwise(F.pmod(member_hash, num_open))
    paired_tile = F.explode(
        _index_range(F.when(is_settled, num_open).otherwise(num_open + num_settled))
    )
    pair_columns = {
        "tile": F.least(own_tile, "met"),
        "other_tile": F.greatest(own_tile, "met"),
    }
    return members.withColumn("met", paired_tile).withColumns(
        pair_columns | {"pivot": F.lit(False)}
    )


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _compare_tile_pairs(
    assignments: DataFrame, payloads: DataFrame, comparer: LinkPredicateFactory
) -> DataFrame:
    df = assignments.select(*_TILE_PAIR_KEY, "node", "load", "pivot").join(
        payloads, "node"
    )
    schema = "group long, node long, load double, root long, settled boolean"
    df = df.repartition(*_TILE_PAIR_KEY).sortWithinPartitions(*_TILE_PAIR_KEY, "node")
    return map_batches(df, partial(_connect_tile_pairs, comparer), schema)


def _connect_tile_pairs(
    comparer: LinkPredicateFactory, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, _TILE_PAIR_KEY):
        nodes = batch["node"].to_numpy()
        is_pivot = batch["pivot"].to_numpy(zero_copy_only=False)
        roots = nodes.copy()
        is_settled = np.zeros(len(nodes), bool)
        for pair_slice in find_equal_runs(
            *(batch[key].to_numpy() for key in _TILE_PAIR_KEY)
        ):
            is_linked = comparer(batch[pair_slice])
            root_indices = _find_component_roots(
                np.arange(pair_slice.stop - pair_slice.start), is_linked
            )
            roots[pair_slice] = nodes[pair_slice][root_indices]
            if len(pivots := np.flatnonzero(is_pivot[pair_slice])):
                # All tiles in a group share the same pivots, so they pick the same largest pivot component.
                pivot_root = np.bincount(
                    _find_component_roots(pivots, is_linked)
                ).argmax()
                is_settled[pair_slice] = root_indices == root_indices[pivot_root]
        passthrough_columns = {name: batch[name] for name in ("group", "node", "load")}
        yield pa.record_batch(
            passthrough_columns | {"root": roots, "settled": is_settled}
        )


def _find_component_roots(
    row_indices: np.ndarray, is_linked: LinkPredicate
) -> np.ndarray:
    """Map each row to the first row in its connected component, without retesting visited rows."""
    root_indices = row_indices.copy()
    unvisited = np.arange(len(row_indices))
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_neighbor = is_linked(row_indices[frontier.pop()], row_indices[unvisited])
            frontier.extend(unvisited[is_neighbor])
            root_indices[unvisited[is_neighbor]] = row_indices[root]
            unvisited = unvisited[~is_neighbor]
    return root_indices
