"""Assign zero-based row numbers within groups of any size without shuffling a group to one task.

Rows are range-partitioned, sorted and materialized with an ID that is consecutive within each
partition. The group's row counts in earlier partitions then convert that ID to a gapless row number.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.support.joins import enrich_with_lookup

# `monotonically_increasing_id` uses this many low bits for the row number, below the partition ID.
_ROW_BITS = 33


def sort_with_monotonic_id(
    df: DataFrame, order_by: Sequence[Column | str], id_column: str
) -> DataFrame:
    """Sort by `order_by` and add a monotonically increasing `id_column`.

    `order_by` must start with the group column, and the caller must materialize the result.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn(id_column, F.monotonically_increasing_id())


def compute_partition_offsets(
    materialized_df: DataFrame, group_column: str, id_column: str
) -> DataFrame:
    """Return the row count (`rows`) and ID-to-row-number `offset` per `group` and partition (`piece`)."""
    partition_stats = materialized_df.groupBy(
        F.col(group_column).alias("group"),
        _extract_partition_id(id_column).alias("piece"),
    )
    partition_stats = partition_stats.agg(
        F.count("*").alias("rows"), F.max(id_column).alias("last")
    )
    cumulative_rows = F.sum("rows").over(Window.partitionBy("group").orderBy("piece"))
    return partition_stats.withColumn(
        "offset", cumulative_rows - 1 - F.col("last")
    ).drop("last")


def assign_group_row_numbers(
    materialized_df: DataFrame, offsets: DataFrame, group_column: str, id_column: str
) -> DataFrame:
    """Replace `id_column` with the row number within each group. `group_column` must not be null."""
    join_keys = {
        "group": F.col(group_column),
        "piece": _extract_partition_id(id_column),
    }
    return enrich_with_lookup(
        materialized_df,
        join_keys,
        offsets,
        lambda match: {id_column: F.col(id_column) + match.offset},
        id_column,
    )


def _extract_partition_id(id_column: str) -> Column:
    return F.shiftright(id_column, _ROW_BITS)
