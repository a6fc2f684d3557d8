"""Dataset definitions for a store: paths, schemas and partitioning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daybook import schemas
from daybook.sources.manifests import parse_manifests
from daybook.store.dataset import BucketedDataset, DailyDataset, Dataset
from daybook.store.folders import HadoopFileSystem

_RUN_PARTITION_COLUMNS = ("market", "run_date")
_MONTH_PARTITION_COLUMNS = ("market", "month")
_ID_COLUMNS = ("source_id",)
_ID_DATE_COLUMNS = ("source_id", "date")
_BUCKET_METADATA_SCHEMA = schemas.table(buckets=schemas.LONG, note=schemas.STRING)


class Store:
    """The collection of datasets under one root directory.

    Loaded data is partitioned by market and run date. A row belongs to the run that wrote it,
    regardless of its own date, so rerunning one day never overwrites another day's data.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

        def table(subdir: str, schema: StructType, *args, **kwargs) -> Dataset:
            return Dataset(spark, f"{self.root}/{subdir}", schema, *args, **kwargs)

        def daily_table(
            subdir: str, schema: StructType, *args, **kwargs
        ) -> DailyDataset:
            return DailyDataset(spark, f"{self.root}/{subdir}", schema, *args, **kwargs)

        # If the bars are bucketed, this dataset's only partition records the number of buckets per day.
        self._bucketing = table(
            "bar_layout", _BUCKET_METADATA_SCHEMA, ["buckets"], records_empty=True
        )
        self.universe = daily_table(
            "universe",
            schemas.SNAPSHOT,
            _RUN_PARTITION_COLUMNS,
            _ID_COLUMNS,
            records_empty=True,
        )
        self.quarantine = daily_table(
            "quarantine",
            schemas.STORED_QUARANTINE_ENTRY,
            _RUN_PARTITION_COLUMNS,
            _ID_COLUMNS,
            notes_dates=True,
        )
        self.warnings = daily_table(
            "warnings", schemas.LOAD_WARNING, _RUN_PARTITION_COLUMNS, _ID_COLUMNS
        )
        self.dividends = daily_table(
            "dividends", schemas.STORED_DIVIDEND, _RUN_PARTITION_COLUMNS, _ID_COLUMNS
        )
        self.splits = daily_table(
            "splits", schemas.STORED_SPLIT, _RUN_PARTITION_COLUMNS, _ID_COLUMNS
        )

        self.instruments = table(
            "instruments", schemas.INSTRUMENT, ["market"], _ID_COLUMNS
        )
        # Snapshot of the instrument master just before a run date, so that date can be replayed.
        self.restore_points = table(
            "restore_points",
            schemas.SNAPSHOT,
            _RUN_PARTITION_COLUMNS,
            records_empty=True,
        )
        # The as-of date of each market's imported instrument master.
        self.master_imports = table("master_imports", schemas.MASTER_IMPORT, ["market"])
        # Days whose listings passed the safety guard because its threshold was raised.
        self.guard_waivers = table(
            "guard_waivers", schemas.GUARD_OVERRIDE, _RUN_PARTITION_COLUMNS
        )

        # One JSON record per run. It is read as text so that corrupt records are not dropped.
        self.manifests = daily_table(
            "runs", schemas.STORED_MANIFEST, _RUN_PARTITION_COLUMNS, file_format="json"
        )
        self.manifest_texts = daily_table(
            "runs", schemas.RAW_MANIFEST, _RUN_PARTITION_COLUMNS, file_format="text"
        )
        # The delivery that the streaming ingest has applied for each market-day.
        self.deliveries = table("deliveries", schemas.APPLIED_DELIVERY, ["market"])

        self.derived_dividends = daily_table(
            "derived/dividends", schemas.DIVIDEND, ["market", "ex_date"]
        )
        self.derived_splits = daily_table(
            "derived/splits", schemas.SPLIT, ["market", "date"]
        )
        self.panel = table(
            "derived/panel", schemas.PANEL_ROW, ["market", "year"], _ID_DATE_COLUMNS
        )

        self.spikes = table(
            "monitoring/spikes",
            schemas.SPIKE,
            _MONTH_PARTITION_COLUMNS,
            _ID_DATE_COLUMNS,
        )
        self.failure_tallies = table(
            "monitoring/failure_tallies",
            schemas.FAILURE_COUNT,
            _MONTH_PARTITION_COLUMNS,
        )
        self.fetch_health = table(
            "monitoring/fetch_health", schemas.FETCH_WINDOW, ["month"]
        )

    @property
    def bars(self) -> DailyDataset:
        """The OHLCV bars dataset, bucketed if this store is configured for bucketing."""
        args = (
            self.spark,
            f"{self.root}/ohlcv",
            schemas.STORED_BAR,
            _RUN_PARTITION_COLUMNS,
            _ID_DATE_COLUMNS,
        )
        options = {"records_empty": True, "notes_dates": True}
        if bucket_metadata := self._bucketing.partitions():
            return BucketedDataset(*args, **options, buckets=bucket_metadata[0][0])
        return DailyDataset(*args, **options)

    def use_buckets(self, num_buckets: int) -> None:
        """Enable bucketing of daily bar partitions, unless the store already has bars or is bucketed."""
        if num_buckets > 1 and not (self.exists() or self._bucketing.partitions()):
            self._bucketing.clear([(num_buckets,)])

    @property
    def exports(self) -> dict[str, Dataset]:
        """The datasets that can also be represented as flat tables, keyed by table name."""
        return {
            "stored_bars": self.bars,
            "instruments": self.instruments,
            "quarantine_log": self.quarantine,
            "run_manifests": self.manifest_texts,
        }

    def exists(self) -> bool:
        """Return whether any bars have ever been written under the root."""
        return HadoopFileSystem(self.spark, self.root).exists(f"{self.root}/ohlcv")

    def run_history(self) -> DataFrame:
        """Return all stored run manifests, parsed into typed rows."""
        return parse_manifests(self.manifest_texts.read())

    def views(self) -> dict[str, DataFrame]:
        """Return the loaded datasets as DataFrames, keyed by SQL view name."""
        return {
            "bars": self.bars.read(),
            "instruments": self.instruments.read(),
            "universe": self.universe.read(),
            "quarantine_log": self.quarantine.read(),
            "warnings": self.warnings.read(),
            "dividends": self.dividends.read(),
            "splits": self.splits.read(),
            "runs": self.run_history(),
        }
