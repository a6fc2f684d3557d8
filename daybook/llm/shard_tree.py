"""Assign rows to shards with a weighted hash tree (Weil et al., "CRUSH", 2006).

Each row is routed from region to rack to shard by weighted rendezvous hashing. At each level, every
child draws an exponential variate from the hash of the row's key and its own name, with a rate
equal to its weight, and the smallest draw is selected. Children are therefore selected in
proportion to their weights, and changing a weight only moves rows into or out of the affected
subtree. No Python runs on the executors.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.support.numbering import (
    assign_group_row_numbers,
    compute_partition_offsets,
    sort_with_monotonic_id,
)

_LEVEL_SCHEMA = "array<array<struct<node: int, name: string, weight: double>>>"


class Shard(NamedTuple):
    """A leaf of the tree. The weight of a rack or region is the sum of its shards' weights."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def build_uniform_tree(
    num_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build a tree of equally weighted shards, filling racks and regions in order.

    Adding shards in a new region only moves rows to those shards. Adding a shard to an existing
    region increases that region's weight, so some rows also move to its other shards.
    """
    racks = (number // shards_per_rack for number in range(num_shards))
    return [
        Shard(f"region-{rack // racks_per_region}", f"rack-{rack}", number)
        for number, rack in enumerate(racks)
    ]


def assign_shard(key: Column | str, tree: Sequence[Shard]) -> Column:
    """Return the shard number for a key, determined only by the key and the tree.

    Equal keys map to the same shard, as do all null keys. Shards with weight 0 receive no rows.
    """

    def score_child(child: Column) -> Column:
        hash_bits = F.shiftrightunsigned(F.xxhash64(key, child["name"]), 12)
        uniform = (hash_bits + 0.5) / 2.0**52
        return F.struct(-F.log(uniform) / child["weight"], child["node"].alias("node"))

    node = F.lit(0)
    for level in _build_tree_levels(tree):
        children = F.from_json(F.lit(json.dumps(level)), _LEVEL_SCHEMA)[node]
        node = F.array_min(F.transform(children, score_child))["node"]
    return node


def write_shards(
    df: DataFrame, tree: Sequence[Shard], path: str, key_column: str = "doc_id"
) -> None:
    """Write all rows to a new `path`, partitioned by shard, to be read with `read_shards`.

    Each shard is sorted by key, nulls first, and split into as many files as its size requires.
    Duplicate rows are preserved, and rows with equal keys get consecutive slots in unspecified
    order. Values are stored unchanged, including nulls and long values, but existing `shard` and
    `slot` columns are replaced. Empty input reads back as an empty DataFrame.
    """
    spark = df.sparkSession
    sharded_df = df.withColumn("shard", assign_shard(key_column, tree))
    # Salt with a content hash so that a hot key can be split across files.
    sharded_df = sharded_df.withColumn(
        "slot", F.xxhash64(*_get_hashable_columns(sharded_df))
    )
    sharded_df = sort_with_monotonic_id(
        sharded_df, ["shard", key_column, "slot"], "slot"
    )
    sharded_df.write.partitionBy("shard").parquet(f"{path}/rows")
    stored_df = spark.read.schema(sharded_df.schema).parquet(f"{path}/rows")
    compute_partition_offsets(stored_df, "shard", "slot").write.parquet(
        f"{path}/pieces"
    )
    sharded_df.limit(0).write.parquet(f"{path}/schema")


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read rows written by `write_shards`, with their `shard` and a gapless, 0-based `slot`."""
    stored_df = spark.read.schema(spark.read.parquet(f"{path}/schema").schema).parquet(
        f"{path}/rows"
    )
    return assign_group_row_numbers(
        stored_df, spark.read.parquet(f"{path}/pieces"), "shard", "slot"
    )


def _build_tree_levels(tree: Sequence[Shard]) -> list[list[list[dict]]]:
    """Return the child nodes, indexed by level and then by parent.

    A child's `node` is its index in the next level, or its shard number at the leaf level.
    """
    shards = [shard for shard in tree if shard.weight]
    if not shards or min(shard.weight for shard in shards) < 0:
        raise ValueError("weights must not be negative, and one must be positive")
    if len({shard.number for shard in tree}) < len(tree):
        raise ValueError("shard numbers must differ")
    levels, parents = [], [()]
    for depth in 1, 2, 3:
        weights, children = Counter(), defaultdict(list)
        for shard in sorted(shards):
            weights[shard[:depth]] += shard.weight
        for index, (node_path, weight) in enumerate(weights.items()):
            node = node_path[-1] if depth == 3 else index
            children[node_path[:-1]].append(
                {"node": node, "name": json.dumps(node_path), "weight": weight}
            )
        levels.append([children[parent] for parent in parents])
        parents = list(weights)
    return levels


def _get_hashable_columns(df: DataFrame) -> list[Column]:
    hashable_types = "string", "binary", "int", "bigint"
    return [
        F.col(f"`{name.replace('`', '``')}`")
        for name, dtype in df.dtypes
        if dtype in hashable_types
    ]
