"""Partitioned datasets that overwrite whole partitions, which makes writes idempotent."""

import dataclasses
import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook import schemas
from daybook.operators.normalize import conform_to_schema
from daybook.runtime import cached, run_concurrently, create_local_table
from daybook.store.date_spans import EMPTY_DATE_RANGE, DateRangeIndex, DateRange
from daybook.store.folders import HadoopFileSystem, partition_folder

Partition = tuple
_PARTITION_VALUE_PARSERS = {
    schemas.STRING: str,
    schemas.DATE: date.fromisoformat,
    schemas.LONG: int,
}


class PartitionStats(NamedTuple):
    """A partition's row count and, if available, its minimum and maximum `date`."""

    size: int
    first: date | None = None
    last: date | None = None


def partition_stats_agg(condition: Column) -> Column:
    """Aggregate the rows matching `condition` into `PartitionStats` values, or null if none match."""
    row_count = F.count_if(condition)
    date_col = F.when(condition, F.col("date"))
    return F.when(row_count > 0, F.struct(row_count, F.min(date_col), F.max(date_col)))


@dataclass(frozen=True)
class Dataset:
    """A file-based table with an explicit schema and Hive-style `column=value` partitions.

    Attributes:
        partition_by: the partition columns; empty for an unpartitioned, read-only table.
        sort_by: the columns that rows are sorted by within each file.
        records_empty: whether to write an empty file for a partition with no rows,
            which distinguishes "loaded but empty" from "never loaded".
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    records_empty: bool = False
    file_format: str = "parquet"

    def partitions(
        self, prefix: Partition = (), depth: int | None = None
    ) -> list[Partition]:
        """List the stored partitions under `prefix` in sorted order, down to `depth` levels."""
        if len(prefix) == (depth or len(self.partition_by)):
            return [prefix]
        column = self.partition_by[len(prefix)]
        parse = _PARTITION_VALUE_PARSERS[self.schema[column].dataType]
        values = sorted(
            map(parse, self._folders.partition_values(self._folder(prefix), column))
        )
        return [
            partition
            for value in values
            for partition in self.partitions((*prefix, value), depth)
        ]

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the whole dataset, or the given partitions (or prefixes) without listing any others.

        Missing paths are treated as empty. Any other error is raised.
        """
        paths = (
            [self.path]
            if partitions is None
            else sorted(set(map(self._folder, partitions)))
        )
        existing_paths = [path for path in paths if self._folders.exists(path)]
        if not existing_paths:
            return create_local_table(self.spark, [], self.schema)
        reader = self.spark.read.format(self.file_format).schema(self.schema)
        if self.partition_by:
            reader = reader.option("basePath", self.path)
        if self.file_format == "text":
            reader = reader.option("wholetext", True)
        # Spark reads an empty-string partition value back as null.
        string_columns = [
            name
            for name in self.partition_by
            if self.schema[name].dataType == schemas.STRING
        ]
        df = reader.load(existing_paths)
        return conform_to_schema(
            df.fillna("", string_columns) if string_columns else df, self.schema
        )

    def read_dated(
        self, prefix: Partition, start: date | None, end: date | None
    ) -> DataFrame:
        """Read the rows under `prefix` whose `date` is within the optional, inclusive bounds."""
        df = self.read(self._may_hold(prefix, start, end) if start or end else [prefix])
        if start:
            df = df.filter(F.col("date") >= start)
        return df.filter(F.col("date") <= end) if end else df

    def replace(self, df: DataFrame, covering: Iterable[Partition] = ()) -> None:
        """Overwrite every partition present in `df`, and clear the other partitions in `covering`.

        `df` is computed once. Adaptive query execution (AQE) sizes the files and splits a large
        partition across tasks.
        """
        self.overwrite(
            conform_to_schema(df, self.schema).hint("rebalance", *self.partition_by),
            covering,
        )

    def upsert(
        self, df: DataFrame, keys: DataFrame, affected_partitions: Iterable[Partition]
    ) -> None:
        """Replace the rows matching `keys` with `df`, within `affected_partitions`."""
        affected_partitions = set(map(tuple, affected_partitions))
        unchanged_df = self.read(affected_partitions).join(
            keys, keys.columns, "left_anti"
        )
        self.replace(
            unchanged_df.unionByName(conform_to_schema(df, self.schema)),
            covering=affected_partitions,
        )

    def overwrite(self, df: DataFrame, covering: Iterable[Partition] = ()) -> None:
        """Like `replace`, but without a shuffle, for data that is already well distributed.

        Spark stages the new files and commits them only after every task has succeeded. A failed
        write therefore leaves the existing data intact, and `df` may be derived from that data.
        """
        if not self.partition_by:
            raise ValueError(f"{self.path} has no partitions to replace")
        previous_files = {
            partition: self._some_file(partition) for partition in covering
        }
        (
            df.sortWithinPartitions(*self.partition_by, *self.sort_by)
            .write.format(self.file_format)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.partition_by)
            .save(self.path)
        )
        # File names are unique per write, so an unchanged name means the partition received no rows.
        self.clear(
            partition
            for partition, file in previous_files.items()
            if file == self._some_file(partition)
        )

    def clear(self, partitions: Iterable[Partition]) -> None:
        """Clear each partition explicitly, since dynamic overwrite skips partitions with no rows."""

        def clear_partition(partition: Partition) -> None:
            if len(partition) != len(self.partition_by):
                raise ValueError(
                    f"{partition} does not name one partition of {self.path}"
                )
            partition_path = self._folder(partition)
            if self.records_empty or self._folders.exists(partition_path):
                empty_df = create_local_table(self.spark, [], self.schema).drop(
                    *self.partition_by
                )
                empty_df.write.format(self.file_format).mode("overwrite").save(
                    partition_path
                )

        run_concurrently(
            self.spark,
            *[partial(clear_partition, partition) for partition in partitions],
        )

    def _may_hold(
        self, prefix: Partition, start: date | None, end: date | None
    ) -> list[Partition]:
        return [prefix]

    def _some_file(self, partition: Partition) -> str | None:
        return self._folders.first_name(f"{self._folder(partition)}/part-*")

    def _folder(self, partition: Partition) -> str:
        return "/".join(
            [self.path, *map(partition_folder, self.partition_by, partition)]
        )

    @cached_property
    def _folders(self) -> HadoopFileSystem:
        return HadoopFileSystem(self.spark, self.path)


@dataclass(frozen=True)
class DailyDataset(Dataset):
    """A dataset partitioned by market and day, where one write may span thousands of partitions.

    AQE considers only byte size and would assign many small days to a single task. The rows are
    therefore counted first, then repartitioned based on both file count and row count.

    Attributes:
        rows_per_file: the approximate number of rows that each task writes.
        notes_dates: whether to index each partition's `date` range, for pruning in `read_dated`.
    """

    rows_per_file: int = 1_000_000
    notes_dates: bool = False

    def replace(
        self,
        df: DataFrame,
        covering: Iterable[Partition] = (),
        cache: bool = False,
        extents: Mapping[Partition, PartitionStats] | None = None,
    ) -> dict[Partition, int]:
        """Overwrite the partitions present in `df`, clear the others in `covering`, and return row
        counts per partition. Set `cache` if `df` is too expensive to compute twice, or skip the count
        by passing `extents`, the precomputed stats for exactly the partitions present in `df`.
        """
        df = conform_to_schema(df, self.schema)
        with cached(df) if cache else nullcontext():
            if extents is None:
                extents = self._extents(df)
            row_counts, date_ranges = {}, {}
            for partition, (row_count, min_date, max_date) in extents.items():
                row_counts[partition], date_ranges[partition] = (
                    row_count,
                    min_date and (min_date, max_date),
                )
            self._note_spans(dict.fromkeys(date_ranges))
            if row_counts:
                self.overwrite(self._distributed(df, list(row_counts.values())))
        self._note_spans(date_ranges)
        self.clear(set(covering) - row_counts.keys())
        return row_counts

    def clear(self, partitions: Iterable[Partition]) -> None:
        """Clear the given partitions and mark them as empty, so that date-filtered reads skip them."""
        days = list(partitions)
        super().clear(days)
        existing_days = (day for day in days if self._folders.exists(self._folder(day)))
        self._note_spans(dict.fromkeys(existing_days, EMPTY_DATE_RANGE))

    def _may_hold(
        self, prefix: Partition, start: date | None, end: date | None
    ) -> list[Partition]:
        return [
            partition
            for market in self.partitions(prefix, depth=1)
            for partition in self._spans(market).overlapping(
                self.partitions(market), start, end
            )
        ]

    def _extents(self, df: DataFrame) -> dict[Partition, PartitionStats]:
        date_col = F.col("date") if self.notes_dates else F.lit(None)
        stats_df = df.groupBy(*self.partition_by).agg(
            F.count("*"), F.min(date_col), F.max(date_col)
        )
        return {
            tuple(partition): PartitionStats(row_count, min_date, max_date)
            for *partition, row_count, min_date, max_date in stats_df.collect()
        }

    def _note_spans(self, date_ranges: Mapping[Partition, DateRange | None]) -> None:
        for market in {partition[:1] for partition in date_ranges if self.notes_dates}:
            self._spans(market).update(
                {key: date_ranges[key] for key in date_ranges if key[:1] == market}
            )

    def _spans(self, market: Partition) -> DateRangeIndex:
        return DateRangeIndex(self._folders, self._folder(market))

    def _distributed(self, df: DataFrame, row_counts: list[int]) -> DataFrame:
        """Repartition to produce one file per day, unless a day exceeds `rows_per_file`.

        Large days are range-partitioned by the sort order, so that no task receives a whole day and
        a lookup can skip all but one file. The input partition ID salts runs of equal keys.
        """
        num_partitions = max(
            math.ceil(sum(row_counts) / self.rows_per_file),
            min(len(row_counts), self.spark.sparkContext.defaultParallelism),
        )
        if max(row_counts) <= self.rows_per_file:
            return df.repartition(num_partitions, *self.partition_by)
        sort_columns = [*self.partition_by, *self.sort_by]
        return df.repartitionByRange(
            num_partitions, *sort_columns, F.spark_partition_id()
        )


def instrument_bucket(num_buckets: int) -> Column:
    """Return the hash bucket of each row's `source_id`, in the range `[0, num_buckets)`."""
    return F.pmod(F.xxhash64("source_id"), F.lit(num_buckets))


@dataclass(frozen=True)
class BucketedDataset(DailyDataset):
    """A daily dataset in which each day is subpartitioned by instrument hash bucket.

    This produces more files, but an upsert rewrites only the buckets of the affected instruments.
    """

    buckets: int = 1

    def replace(
        self,
        df: DataFrame,
        covering: Iterable[Partition] = (),
        cache: bool = False,
        extents: Mapping[Partition, PartitionStats] | None = None,
    ) -> dict[Partition, int]:
        """Overwrite whole days, like `DailyDataset`. Ignores `extents` and counts rows per bucket."""
        bucket_row_counts = self._by_bucket.replace(self._bucketed(df), cache=cache)
        day_row_counts = Counter()
        for (*day, _), row_count in bucket_row_counts.items():
            day_row_counts[tuple(day)] += row_count
        self._by_bucket.clear(
            self._buckets_of(day_row_counts) - bucket_row_counts.keys()
        )
        self.clear(set(covering) - day_row_counts.keys())
        return dict(day_row_counts)

    def upsert(
        self, df: DataFrame, keys: DataFrame, affected_partitions: Iterable[Partition]
    ) -> None:
        """Replace the rows matching `keys` with `df`. `keys` must identify days and instruments."""
        affected_buckets = (
            self._bucketed(keys)
            .select(*self._by_bucket.partition_by)
            .distinct()
            .collect()
        )
        self._by_bucket.upsert(self._bucketed(df), keys, affected_buckets)
        self.clear(
            day
            for day in affected_partitions
            if not self._folders.exists(self._folder(day))
        )

    def clear(self, partitions: Iterable[Partition]) -> None:
        """Clear all buckets of the given daily partitions."""
        days = list(partitions)
        bucket_dataset = dataclasses.replace(
            self._by_bucket, records_empty=self.records_empty
        )
        bucket_dataset.clear(self._buckets_of(days) | {(*day, 0) for day in days})

    def read_dated(
        self, prefix: Partition, start: date | None, end: date | None
    ) -> DataFrame:
        """Read the rows under `prefix` whose `date` is within the optional, inclusive bounds."""
        return self._by_bucket.read_dated(prefix, start, end).drop("bucket")

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", instrument_bucket(self.buckets))

    def _buckets_of(self, days: Iterable[Partition]) -> set[Partition]:
        return {bucket for day in days for bucket in self._by_bucket.partitions(day)}

    @cached_property
    def _by_bucket(self) -> DailyDataset:
        return DailyDataset(
            self.spark,
            self.path,
            schemas.table(self.schema, bucket=schemas.LONG),
            (*self.partition_by, "bucket"),
            self.sort_by,
            rows_per_file=self.rows_per_file,
            notes_dates=self.notes_dates,
        )
