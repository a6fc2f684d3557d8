"""Mitigate data skew by sharding groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.runtime import materialize


def with_shard(
    df: DataFrame, group_columns: Sequence[str], member_column: str, limit: int
) -> DataFrame:
    """Add a `shard` column that splits each group into `shards` parts of roughly `limit` rows or fewer.

    The shard counts of oversized groups are materialized first. Spark can then broadcast them if
    there are few, or otherwise apply skew-join handling, which it cannot do on an aggregate.
    """
    shard_counts = df.groupBy(*group_columns).agg(
        F.ceil(F.count("*") / limit).alias("shards")
    )
    oversized_groups = materialize(
        shard_counts.filter(F.col("shards") > 1), "oversized-groups"
    )
    joined = df.join(oversized_groups, list(group_columns), "left").fillna(
        {"shards": 1}
    )
    return joined.withColumn(
        "shard", F.pmod(F.xxhash64(member_column, *group_columns), "shards")
    )


def self_join_within_groups(
    df: DataFrame, group_column: str, member_column: str, limit: int
) -> DataFrame:
    """Return all `(left, right)` member pairs per group with `left <= right`, including self-pairs.

    Large groups are joined shard by shard, so each join key yields at most about `limit ** 2` rows.
    """
    all_shards = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    replicated = with_shard(df, [group_column], member_column, limit).select(
        group_column, member_column, "shard", all_shards
    )
    join_keys = [group_column, "left_shard", "right_shard"]
    left = replicated.toDF(group_column, "left", "left_shard", "right_shard")
    right = replicated.toDF(group_column, "right", "right_shard", "left_shard")
    # Input rows are tiny but fan out heavily, so the partition count must not depend on input size.
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    pairs = left.repartition(num_partitions, *join_keys).join(right, join_keys)
    return pairs.filter(F.col("left") <= F.col("right")).select("left", "right")
