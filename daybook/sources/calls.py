"""Retry deduplication and error handling shared by both providers' per-ticker API calls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.operators.latest import keep_latest
from daybook.operators.quarantine import API_ERROR, INGESTION


def get_latest_calls(calls: DataFrame, market: str) -> DataFrame:
    """Return the latest call per run date and ticker, adding `market` and `source_id`.

    A retry supersedes all earlier attempts. Both providers use the ticker as the instrument ID.
    """
    keyed_calls = calls.withColumnRenamed("ticker", "source_id")
    latest_calls = keep_latest(keyed_calls, ["source_id", "run_date"], by="seq")
    return latest_calls.withColumns(
        {"market": F.lit(market), "ticker": F.col("source_id")}
    )


def to_quarantine_entries(failed_calls: DataFrame, error_detail: Column) -> DataFrame:
    """Convert each failed call to a quarantine entry. Expects calls from `get_latest_calls`."""
    return failed_calls.select(
        "source_id",
        "ticker",
        "market",
        F.col("run_date").alias("date"),
        F.lit(INGESTION).alias("stage"),
        F.lit(API_ERROR).alias("error_type"),
        error_detail.alias("error_detail"),
        "run_date",
    )
