"""Detect ticker aliases (ids of one company under successive tickers) from identical bars.

A naive self-join on bar values would produce every pair of ids that share a bar, and a placeholder
bar or a copied series can be shared by millions. This algorithm is exact but never enumerates id
pairs:

1. Keep only bars that occur under more than one id, and only ids with enough of those bars.
2. Group ids with identical sets of shared bars into a *cohort*, which is processed once.
3. Generate candidates by prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006): two cohorts
   that share `n` bars must share one outside the `n - 1` most frequent bars of either, so those
   frequent bars are not indexed.
4. Pack cohorts into *blocks* of a few bounded-size *tiles*. Each pair of blocks with a common
   candidate bar is shuffled together once, and each pair of their tiles is compared with a single
   matrix multiplication, which yields a count and one edge per cohort.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.components import connected_components, compute_component_roots
from daybook.operators.series import get_usable_bars
from daybook.operators.sharding import self_join_within_groups, with_shard
from daybook.runtime import materialize, register_pickle_by_value
from daybook.schemas import INSTRUMENT_KEY, RAW_VALUES

register_pickle_by_value(__name__)

TILES_PER_BLOCK = 8
_BLOCKS_PER_PARTITION = 64


def find_alias_groups(
    bars: DataFrame, min_shared: int = 5, tile_size: int = 512
) -> DataFrame:
    """Return one row per id sharing at least `min_shared` identical bars with another in its market.

    A group is a connected component of these links. `group_id` is its lowest id, `group_size` is
    its number of ids and `links` is the number of ids directly linked to this one.
    """
    bars_by_id = materialize(
        _collect_shared_bars_by_id(bars, min_shared), "alias-holdings"
    )
    cohorts = _add_row_ids(
        bars_by_id.groupBy("bars").agg(
            F.count("*").alias("ids"), F.min("source_id").alias("least")
        ),
        "cohort",
    )
    edges = materialize(
        _build_candidate_block_pairs(
            cohorts, min_shared, TILES_PER_BLOCK * tile_size
        ).mapInArrow(
            partial(_compare_blocks, min_shared=min_shared, tile_size=tile_size),
            "cohort long, partners long, other long",
        ),
        "alias-links",
    )
    # Every cohort matches itself, so subtract one to exclude each id's self-match.
    link_counts = edges.groupBy("cohort").agg((F.sum("partners") - 1).alias("links"))
    roots = connected_components(edges.withColumnRenamed("cohort", "node"))
    linked_cohorts = (
        cohorts.join(link_counts.filter(F.col("links") > 0), "cohort")
        .join(roots.withColumnRenamed("node", "cohort"), "cohort", "left")
        .withColumn("root", F.coalesce("root", "cohort"))
    )
    groups = materialize(
        linked_cohorts.groupBy("root").agg(
            F.min("least").alias("group_id"), F.sum("ids").alias("group_size")
        ),
        "alias-groups",
    )
    return bars_by_id.join(linked_cohorts.join(groups, "root"), "bars").select(
        *INSTRUMENT_KEY, "group_id", "group_size", "links"
    )


def _collect_shared_bars_by_id(bars: DataFrame, min_shared: int) -> DataFrame:
    """Collect the surrogate keys of each id's shared bars, sorted by ascending frequency."""
    join_keys = ["market", "date", *RAW_VALUES]
    # Including superseded rows avoids a shuffle, and at worst keeps a bar that produces no links.
    bar_counts = bars.groupBy(*join_keys).agg(F.count("*").alias("holders"))
    shared_bars = _add_row_ids(bar_counts.filter(F.col("holders") > 1), "bar")
    return (
        get_usable_bars(bars, *RAW_VALUES)
        .join(shared_bars, join_keys)
        .groupBy(*INSTRUMENT_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("holders", "bar")))["bar"].alias(
                "bars"
            )
        )
        .filter(F.size("bars") >= min_shared)
    )


def _add_row_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Add a unique row id, materializing the result so ids stay stable across task retries."""
    return materialize(
        df.withColumn(id_col, F.monotonically_increasing_id()), f"alias-{id_col}s"
    )


def _build_candidate_block_pairs(
    cohorts: DataFrame, min_shared: int, block_size: int
) -> DataFrame:
    """Return the members of each block pair that may contain linked cohorts, flagging self-pairs."""
    # Sharding by the most frequent candidate bar packs cohorts sharing a hot key into full blocks.
    with_anchor = cohorts.withColumn(
        "candidates", F.slice("bars", 1, F.size("bars") - (min_shared - 1))
    ).withColumn("anchor", F.element_at("candidates", -1))
    with_block = with_shard(with_anchor, ["anchor"], "cohort", block_size).withColumn(
        "block", F.struct("anchor", "shard")
    )
    blocks = with_block.groupBy("block").agg(
        F.collect_list(F.struct("cohort", "ids", "bars"))
    )
    inverted_index = with_block.select(
        F.explode("candidates").alias("bar"), "block"
    ).distinct()
    num_partitions = cohorts.sparkSession.sparkContext.defaultParallelism
    return (
        self_join_within_groups(
            materialize(inverted_index, "alias-index"),
            "bar",
            "block",
            _BLOCKS_PER_PARTITION,
        )
        # Pairs are tiny but expensive to compare, so the partition count must not depend on size.
        .repartition(num_partitions, "left", "right")
        .distinct()
        .join(blocks.toDF("left", "left_members"), "left")
        .join(blocks.toDF("right", "right_members"), "right")
        .select(
            "left_members",
            "right_members",
            (F.col("left") == F.col("right")).alias("same"),
        )
    )


def _compare_blocks(
    batches: Iterator[pa.RecordBatch], min_shared: int, tile_size: int
) -> Iterator[pa.RecordBatch]:
    def split_tiles(block: pa.ListScalar) -> list[pa.StructArray]:
        return [
            block.values[i : i + tile_size] for i in range(0, len(block), tile_size)
        ]

    def pair_tiles(
        left: pa.ListScalar, right: pa.ListScalar, is_same: pa.Scalar
    ) -> Iterator[tuple]:
        if is_same.as_py():
            return combinations_with_replacement(split_tiles(left), 2)
        return product(split_tiles(left), split_tiles(right))

    for batch in batches:
        links = [
            _find_tile_links(left, right, left is right, min_shared)
            for block_pair in zip(*batch.columns)
            for left, right in pair_tiles(*block_pair)
        ]
        if links:
            yield pa.record_batch(
                list(np.hstack(links)), names=["cohort", "partners", "other"]
            )


def _find_tile_links(
    left: pa.StructArray, right: pa.StructArray, is_same_tile: bool, min_shared: int
) -> np.ndarray:
    """Return a three-row array: the linked cohorts, the number of ids each links to in the other
    tile, and the root cohort of its connected component within the two tiles."""
    members = pa.concat_arrays([left, right])
    cohorts = members.field("cohort").to_numpy()
    id_counts = members.field("ids").to_numpy()
    bar_lists = members.field("bars")
    distinct_bars, col_indices = np.unique(
        bar_lists.flatten().to_numpy(), return_inverse=True
    )
    incidence = np.zeros((len(members), len(distinct_bars)), dtype=np.float32)
    incidence[bar_lists.value_parent_indices().to_numpy(), col_indices] = 1

    n_left = len(left)
    adjacency = incidence[:n_left] @ incidence[n_left:].T >= min_shared
    link_counts = np.append(
        adjacency @ id_counts[n_left:], id_counts[:n_left] @ adjacency
    )
    left_indices, right_indices = np.nonzero(adjacency)
    roots = compute_component_roots(len(members), left_indices, right_indices + n_left)
    if is_same_tile:
        link_counts[n_left:] = 0
    return np.stack([cohorts, link_counts, cohorts[roots]])[:, link_counts > 0]
