"""Streaming file source over a landing directory."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from daybook import schemas
from daybook.markets import MarketDay
from daybook.operators.calendar import collect_market_days
from daybook.sources.tables import table_path
from daybook.store.folders import HadoopFileSystem


@dataclass(frozen=True)
class Feed:
    """Input configuration for one streaming job.

    Attributes:
        folder: Landing directory. Each file is processed once; replacing it later has no effect.
        state_dir: Directory for the job's checkpoint and state. Use shared storage on a cluster.
        interval: Trigger interval, such as "5 minutes". If unset, the job processes all available
            files and stops, and the next start resumes from the checkpoint.
        max_files_per_batch: Maximum files per micro-batch, used to split up a backlog.
    """

    spark: SparkSession
    folder: str
    state_dir: str
    interval: str | None = None
    max_files_per_batch: int | None = None

    def path(self, table: str | None = None) -> str:
        """Return the landing directory or, for a job with several inputs, the path of `table` in it."""
        return table_path(self.folder, table) if table else self.folder

    def read(self, schema: StructType, table: str | None = None) -> DataFrame:
        """Read the Parquet files that arrive in `path(table)` as a streaming DataFrame."""
        return self._reader(schema).parquet(self.path(table))

    def start(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that calls `process_batch` for each micro-batch of new or updated rows.

        After a crash, the last batch is reprocessed with the same batch ID.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.state_dir}/progress")
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )

    def start_on_manifests(
        self, process_days: Callable[[list[MarketDay]], None]
    ) -> StreamingQuery:
        """Start a query that calls `process_days` with the market-days that have a new manifest.

        `folder` must be a store's manifest directory. Every job writes a day's manifest after its
        data, so this detects reruns as well as new days. A manifest that is replaced before it is
        read is skipped, and its replacement triggers the call instead.
        """
        HadoopFileSystem(self.spark, self.folder).make(self.folder)
        reader = self._reader(
            schemas.table(schemas.table(body=schemas.STRING), schemas.MARKET_DAY)
        )
        manifests_df = reader.option("ignoreMissingFiles", True).text(
            self.folder, wholetext=True
        )
        return self.start(
            manifests_df,
            lambda batch_df, _: process_days(collect_market_days(batch_df.fillna(""))),
        )

    def _reader(self, schema: StructType) -> DataStreamReader:
        reader = self.spark.readStream.schema(schema)
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        # By default Spark ignores a file that is moved in with a timestamp over a week old.
        return reader.option("maxFileAge", "36500d")
