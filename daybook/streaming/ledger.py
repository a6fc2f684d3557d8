"""Parquet-backed streaming state: the parsed and reduced rows that can still affect the output."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook import schemas
from daybook.markets import MarketDay
from daybook.runtime import cached, create_local_table
from daybook.store.dataset import DailyDataset, PartitionStats, Partition
from daybook.store.folders import HadoopFileSystem
from daybook.streaming.feed import Feed


class Ledger:
    """A streaming state table as of the end of a micro-batch. See `merge_batch`."""

    def __init__(
        self, dataset: DailyDataset, slots: dict[str, int], touched: list[Partition]
    ):
        self._files = dataset
        self._slots = slots
        self.touched = touched
        self.days = sorted({MarketDay(*partition[:2]) for partition in touched})

    def read(self, prefixes: Iterable[Partition] | None = None) -> DataFrame:
        """Read the partitions that match `prefixes`, by default those affected by the batch."""
        depth = len(self._files.partition_by) - 1
        partitions = [
            (*partition, self._slots[_format_partition_key(partition)])
            for prefix in (self.touched if prefixes is None else prefixes)
            for partition in self._files.partitions(prefix, depth)
            if _format_partition_key(partition) in self._slots
        ]
        return self._files.read(partitions).drop("slot")


def merge_batch(
    feed: Feed,
    table_name: str,
    batch_df: DataFrame,
    batch_id: int,
    reduce_fn: Callable[[DataFrame], DataFrame],
    partition_by: Sequence[str] = schemas.MARKET_DAY_KEY,
    *,
    keep: Callable[[DataFrame], DataFrame] = lambda existing_df: existing_df,
    touched: Iterable[Partition] | None = None,
    on_merged: Callable[[DataFrame], Mapping[Partition, int]] | None = None,
) -> Ledger:
    """Overwrite each affected partition with `reduce_fn` applied to its existing and incoming rows.

    Each partition is double-buffered across two slots. A batch reads the slot left by the previous
    batch and writes the other, so the merge is idempotent: a retry after a crash starts from the
    same state and does not double count. Call this for every batch, even an empty one.

    Args:
        keep: Filter that selects the existing rows to retain.
        touched: The partitions of `batch_df`, if known. Avoids an extra pass to compute them.
        on_merged: Called with the merged rows while they are cached, if any partition is affected.
            Returns an upper bound on each partition's row count, which is enough to distribute
            the write without running a count.
    """
    spark = feed.spark
    table_dir = f"{feed.state_dir}/{table_name}"
    partition_cols = list(partition_by)
    fs = HadoopFileSystem(spark, table_dir)
    schema = schemas.table(reduce_fn(batch_df).schema.toNullable(), slot=schemas.LONG)
    dataset = DailyDataset(
        spark, f"{table_dir}/rows", schema, [*partition_cols, "slot"]
    )
    slots = (
        json.loads(fs.read_text(f"{table_dir}/slots-{(batch_id - 1) % 2}"))
        if batch_id
        else {}
    )

    with cached(batch_df) if touched is None else nullcontext():
        if touched is None:
            touched = batch_df.select(*partition_cols).distinct().collect()
        touched = sorted(map(tuple, touched))
        write_slots = {
            partition: 1 - slots.get(_format_partition_key(partition), 1)
            for partition in touched
        }
        if touched:
            existing_df = keep(Ledger(dataset, slots, touched).read())
            merged_df = reduce_fn(
                batch_df.unionByName(existing_df, allowMissingColumns=True)
            )
            # Small enough to broadcast: one row per affected partition.
            slot_lookup = [
                (*partition, slot) for partition, slot in write_slots.items()
            ]
            slot_lookup = create_local_table(
                spark,
                slot_lookup,
                StructType([schema[c] for c in dataset.partition_by]),
            )
            with cached(
                merged_df.join(F.broadcast(slot_lookup), partition_cols)
            ) as output_df:
                partition_stats = None
                if on_merged:
                    row_counts = on_merged(output_df.drop("slot"))
                    partition_stats = {
                        (*p, slot): PartitionStats(row_counts[p])
                        for p, slot in write_slots.items()
                    }
                # Write last, because Spark then invalidates any cache that reads from this directory.
                dataset.replace(output_df, extents=partition_stats)
    slots |= {
        _format_partition_key(partition): slot
        for partition, slot in write_slots.items()
    }
    fs.write_text(f"{table_dir}/slots-{batch_id % 2}", json.dumps(slots))
    return Ledger(dataset, slots, touched)


def _format_partition_key(partition: Partition) -> str:
    return "/".join(map(str, partition))
