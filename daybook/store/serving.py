"""Read API for research and backtesting. Results are lazy, so callers can filter them further."""

from collections.abc import Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import schemas
from daybook.functions.columns import all_of
from daybook.operators.series import SERIES_KEY
from daybook.schemas import INSTRUMENT_KEY
from daybook.store.dataset import Dataset


def get_bars(
    bars: Dataset,
    market: str | None,
    start: date | None = None,
    end: date | None = None,
    ticker: str | None = None,
    source_id: str | None = None,
) -> DataFrame:
    """Return the bars for a market (all markets if `None`), ordered by source ID and date.

    Missing or empty filters are ignored. Date bounds are inclusive and apply to the bar's own
    date. Delisted instruments are included, and a bar stored by several runs appears once per run.
    """
    df = _read_market(bars, market, start, end)
    df = _filter_by_values(df, ticker=ticker, source_id=source_id)
    return df.select(*schemas.BAR.names).orderBy("source_id", "date")


def get_series(bars: Dataset, market: str, ticker: str) -> DataFrame:
    """Return a ticker's adjusted closes in date order, across all source IDs it has mapped to."""
    df = _filter_by_values(_read_market(bars, market), ticker=ticker)
    return df.select("date", "adj_close").orderBy("date")


def get_universe(
    instruments: Dataset, market: str | None, active_only: bool = True
) -> DataFrame:
    """Return the instrument master for a market (all markets if `None`)."""
    master_df = _read_market(instruments, market)
    return master_df.filter("is_active") if active_only else master_df


def get_quarantine_log(
    log: Dataset, market: str | None, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return a market's quarantine entries, newest first. Null dates sort last and fail any date filter."""
    df = _read_market(log, market, start, end)
    # Break ties by input partition to avoid skew: a day with many failures is sorted by many tasks.
    return df.select(*schemas.QUARANTINE_ENTRY.names).orderBy(
        F.desc_nulls_last("date"), F.spark_partition_id()
    )


def active_price_history(
    bars: Dataset, instruments_df: DataFrame, start: date
) -> DataFrame:
    """Return adjusted closes of active instruments from `start` onward, ordered by ticker and date."""
    active_df = instruments_df.filter("is_active").select(
        *INSTRUMENT_KEY, "name", "exchange"
    )
    return (
        _read_market(bars, None, start)
        .join(active_df, SERIES_KEY)
        .orderBy("ticker", "date", "source_id")
        .select("market", "date", "ticker", "adj_close", "name", "exchange")
    )


def run_sql(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    statement: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a SQL statement with `tables` registered as temporary views. Named parameters (`:name`)
    are bound as values and never interpolated into the SQL text."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement, args=dict(parameters or {}))


def _read_market(
    dataset: Dataset,
    market: str | None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    if market is None:
        return dataset.read_dated((), start, end)
    return dataset.read_dated((market,), start, end).filter(F.col("market") == market)


def _filter_by_values(df: DataFrame, **filters: str | None) -> DataFrame:
    """Apply an equality filter for each column that is given a non-empty value.

    A global sort reads its input twice, first to sample it. Shuffling the few matching rows
    beforehand means that the store's files are scanned only once.
    """
    conditions = [F.col(column) == value for column, value in filters.items() if value]
    return df.filter(all_of(conditions)).hint("rebalance") if conditions else df
