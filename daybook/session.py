"""SparkSession setup for Daybook's entry points. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from daybook.runtime import is_local

DEFAULT_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Standard timestamps have column statistics and are supported by every Parquet reader.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let AQE coalesce a small day's cached data into a few partitions, as it does uncached results.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # API responses compress so well that a shuffle partition of the default 1 MB takes seconds to parse.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Capturing a Python call site for every column costs more than planning most queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One load generates more classes than the default of 100, so each batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

LOCAL_SPARK_CONFIG = {
    # On a local disk, listing directories on the driver is faster than launching a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}


def build_session(
    app_name: str = "daybook",
    master: str | None = None,
    config: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Values in `config` override the defaults."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONFIG, **(config or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark):
        shuffle_config = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
        for key, value in {**LOCAL_SPARK_CONFIG, **shuffle_config}.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
    return spark
