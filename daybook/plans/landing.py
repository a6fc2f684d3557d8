"""Append fetcher output to the landing tables that the load jobs read."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.markets import validate_market
from daybook.runtime import cached
from daybook.sources.saved_replies import (
    CALL_TABLES,
    SAVED_LINE_SCHEMA,
    read_saved_responses,
)
from daybook.sources.tables import TABLE_SCHEMAS, table_path
from daybook.store import Dataset
from daybook.store.folders import HadoopFileSystem

log = logging.getLogger(__name__)

UNREADABLE_REPLIES = "unreadable_replies"

_CALL_KEY = ["seq", "run_date", "ticker"]


def land_rows(df: DataFrame, data_dir: str, table: str) -> None:
    """Append a provider file's rows to a landing table, offsetting `seq` past the existing rows.

    Landing a file twice is safe because deduplication keeps the latest copy of each row.
    """
    max_seq = _landed(df.sparkSession, data_dir, table).agg(F.max("seq")).first()[0]
    append_rows(
        df.withColumn("seq", F.col("seq") + (max_seq or 0) + 1), data_dir, table
    )


def land_replies(
    spark: SparkSession, market: str, source_dir: str, data_dir: str
) -> int:
    """Append a market's saved API calls to its landing table, skipping those already present.

    Retries and failed calls are retained. Malformed or incomplete lines are written to the
    `unreadable_replies` table, and their count is returned. The operation is idempotent.
    """
    validate_market(market)
    table = CALL_TABLES[market]
    with cached(read_saved_responses(spark, source_dir, market)) as saved_df:
        calls_df = saved_df.filter("readable").select(*TABLE_SCHEMAS[table].names)
        run_dates = [
            row.run_date for row in calls_df.select("run_date").distinct().collect()
        ]
        existing_df = _landed(spark, data_dir, table).filter(
            F.col("run_date").isin(run_dates)
        )
        new_df = calls_df.dropDuplicates(_CALL_KEY).join(
            existing_df, _CALL_KEY, "left_anti"
        )
        append_rows(new_df, data_dir, table)

        unreadable_df = saved_df.filter(~F.col("readable")).select(
            *SAVED_LINE_SCHEMA.names
        )
        if unreadable_count := unreadable_df.count():
            path = table_path(data_dir, UNREADABLE_REPLIES)
            recorded_df = Dataset(spark, path, SAVED_LINE_SCHEMA).read()
            unreadable_df.subtract(recorded_df).write.mode("append").parquet(path)
            log.warning(
                "%d unreadable lines of %s were set aside in %s",
                unreadable_count,
                source_dir,
                path,
            )
    return unreadable_count


def append_rows(df: DataFrame, data_dir: str, table: str) -> None:
    """Append rows to a landing table using its existing partitioning, or `run_date` if new."""
    path = table_path(data_dir, table)
    partition_cols = _detect_partition_columns(
        HadoopFileSystem(df.sparkSession, path), path
    )
    df.hint("rebalance", *partition_cols).write.mode("append").partitionBy(
        partition_cols
    ).parquet(path)


def _detect_partition_columns(fs: HadoopFileSystem, path: str) -> list[str]:
    """Return a table's partition columns. Spark would not read rows written in another layout."""
    if fs.is_file(path):
        raise ValueError(
            f"{path} is a single file; move it into a folder of that name first"
        )
    partition_cols, current_dir = [], path
    while partition := fs.first_name(f"{current_dir}/*=*"):
        if fs.first_name(f"{current_dir}/*.parquet"):
            raise ValueError(
                f"{current_dir} holds both files and partitions, so some rows are not read"
            )
        partition_cols.append(partition.partition("=")[0])
        current_dir += f"/{partition}"
    return (
        partition_cols
        if partition_cols or fs.first_name(f"{path}/[^_.]*")
        else ["run_date"]
    )


def _landed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return Dataset(spark, table_path(data_dir, table), TABLE_SCHEMAS[table]).read()
