"""Read queries over the stored datasets for research and backtesting."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.markets import KRX, US
from daybook.monitoring.failures import count_daily_failures
from daybook.queries.common import (
    BAR_COLUMNS_SQL,
    HISTORY_END,
    INDEX_FUND,
    create_scratch_store,
    read_input,
)
from daybook.runtime import union_all
from daybook.sources.tables import TABLE_SCHEMAS, table_path
from daybook.store import Dataset, Store, serving

_NEW_YEAR = date(2026, 1, 1)


def _open_dataset(spark: SparkSession, data_dir: str, name: str) -> Dataset:
    """Open a dataset in place, from the store if one exists and otherwise from a flat table."""
    store = Store(spark, data_dir)
    flat_dataset = Dataset(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])
    return store.exports[name] if store.exists() else flat_dataset


def _union_labelled_results(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union the results, preserving each one's row order and adding its label as `request`."""
    return union_all(
        df.select(F.lit(request).alias("request"), "*")
        for request, df in results.items()
    )


def active_price_history(
    spark: SparkSession, data_dir: str, start: date = _NEW_YEAR
) -> DataFrame:
    """Return active instruments' adjusted closes, names and exchanges, by ticker and date."""
    bars = _open_dataset(spark, data_dir, "stored_bars")
    return serving.active_price_history(
        bars, read_input(spark, data_dir, "instruments"), start
    )


ACTIVE_PRICE_HISTORY_SQL = """
SELECT market, date, b.ticker, adj_close, name, exchange
FROM stored_bars b JOIN instruments USING (market, source_id)
WHERE is_active AND date >= '2026-01-01' ORDER BY b.ticker, date"""


def query_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four typical bar queries: by date range, by ticker, by ID and for a whole market."""
    bars = create_scratch_store(spark, data_dir, "stored_bars").bars
    return _union_labelled_results(
        {
            "range": serving.get_bars(
                bars, US, date(2025, 12, 15), date(2026, 1, 15), ticker=""
            ),
            "ticker": serving.get_bars(bars, US, start=_NEW_YEAR, ticker=INDEX_FUND),
            "id": serving.get_bars(bars, KRX, source_id="004210"),
            "all": serving.get_bars(bars, KRX),
        }
    )


BAR_REQUESTS_SQL = f"""
SELECT 'range' AS request, {BAR_COLUMNS_SQL} FROM stored_bars
WHERE market = 'us' AND date BETWEEN '2025-12-15' AND '2026-01-15'
UNION ALL SELECT 'ticker', {BAR_COLUMNS_SQL} FROM stored_bars
WHERE market = 'us' AND ticker = '{INDEX_FUND}' AND date >= '2026-01-01'
UNION ALL SELECT 'id', {BAR_COLUMNS_SQL} FROM stored_bars
WHERE market = 'krx' AND source_id = '004210'
UNION ALL SELECT 'all', {BAR_COLUMNS_SQL} FROM stored_bars WHERE market = 'krx'"""


def query_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the instrument master across markets, once for active instruments and once for all."""
    master = _open_dataset(spark, data_dir, "instruments")
    return _union_labelled_results(
        {
            "active": serving.get_universe(master, market=None),
            "all": serving.get_universe(master, market=None, active_only=False),
        }
    )


UNIVERSE_REQUESTS_SQL = """
SELECT 'active' AS request, * FROM instruments WHERE is_active
UNION ALL SELECT 'all', * FROM instruments"""


def query_quarantine_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the US quarantine log for a date range and the full KRX log, each newest first."""
    quarantine_log = _open_dataset(spark, data_dir, "quarantine_log")
    return _union_labelled_results(
        {
            "range": serving.get_quarantine_log(
                quarantine_log, US, date(2025, 9, 1), date(2026, 1, 15)
            ),
            "all": serving.get_quarantine_log(quarantine_log, KRX),
        }
    )


LOG_REQUESTS_SQL = """
SELECT 'range' AS request, * EXCLUDE (run_date) FROM quarantine_log
WHERE market = 'us' AND date BETWEEN '2025-09-01' AND '2026-01-15'
UNION ALL SELECT 'all', * EXCLUDE (run_date) FROM quarantine_log WHERE market = 'krx'"""


def ticker_series(
    spark: SparkSession, data_dir: str, market: str = US, ticker: str = INDEX_FUND
) -> DataFrame:
    """Return one ticker's adjusted closes, ordered by date."""
    return serving.get_series(
        _open_dataset(spark, data_dir, "stored_bars"), market, ticker
    )


TICKER_SERIES_SQL = f"""
SELECT date, adj_close FROM stored_bars WHERE market = 'us' AND ticker = '{INDEX_FUND}'
ORDER BY date"""


def price_panel(
    spark: SparkSession,
    data_dir: str,
    start: date = _NEW_YEAR,
    end: date = date(2026, 3, 15),
) -> DataFrame:
    """Return the adjusted closes of all instruments in a date range, ordered by ID and date."""
    bars = serving.get_bars(
        _open_dataset(spark, data_dir, "stored_bars"), None, start, end
    )
    return bars.select("market", "source_id", "ticker", "date", "adj_close")


PRICE_PANEL_SQL = """
SELECT market, source_id, ticker, date, adj_close FROM stored_bars
WHERE date BETWEEN '2026-01-01' AND '2026-03-15' ORDER BY source_id, date"""


def cross_section(
    spark: SparkSession, data_dir: str, run_date: date = HISTORY_END
) -> DataFrame:
    """Return all adjusted closes stored for `run_date`, regardless of each bar's trading date."""
    bars = read_input(spark, data_dir, "stored_bars").filter(
        F.col("run_date") == run_date
    )
    return bars.select("market", "source_id", "ticker", "date", "adj_close")


CROSS_SECTION_SQL = f"""
SELECT market, source_id, ticker, date, adj_close FROM stored_bars
WHERE run_date = '{HISTORY_END}'"""


def quarantine_for_day(
    spark: SparkSession, data_dir: str, run_date: date = date(2026, 1, 13)
) -> DataFrame:
    """Return the quarantine entries for `run_date`."""
    entries = read_input(spark, data_dir, "quarantine_log").filter(
        F.col("run_date") == run_date
    )
    return entries.select("market", "source_id", "ticker", "error_type", "error_detail")


FAILURES_OF_DAY_SQL = """
SELECT market, source_id, ticker, error_type, error_detail FROM quarantine_log
WHERE run_date = '2026-01-13'"""


def quarantine_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantine entries per market and trading date, newest first."""
    return count_daily_failures(read_input(spark, data_dir, "quarantine_log"))


DAILY_FAILURE_COUNTS_SQL = """
SELECT market, date, count(*) AS quarantined FROM quarantine_log
GROUP BY ALL ORDER BY date DESC NULLS LAST"""

# Spark SQL. Bars and quarantine entries are aggregated per instrument before joining the master.
COVERAGE_STATEMENT = """
SELECT market, exchange, asset_type,
       count(*) AS instruments,
       count_if(is_active) AS active,
       coalesce(sum(stored.bars), 0) AS bars,
       coalesce(sum(logged.entries), 0) AS quarantined,
       max(stored.last_date) AS last_date
FROM instruments
LEFT JOIN (SELECT market, source_id, count(*) AS bars, max(date) AS last_date
           FROM bars WHERE date >= :start GROUP BY market, source_id) AS stored
    USING (market, source_id)
LEFT JOIN (SELECT market, source_id, count(*) AS entries
           FROM quarantine_log WHERE date >= :start GROUP BY market, source_id) AS logged
    USING (market, source_id)
GROUP BY market, exchange, asset_type"""


def adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str = COVERAGE_STATEMENT,
    start: date = date(2025, 10, 1),
    **parameters,
) -> DataFrame:
    """Run SQL over `bars`, `instruments` and `quarantine_log`, binding `:start` and any other named
    parameters. The default statement summarizes coverage by exchange and asset type."""
    tables = {
        "bars": read_input(spark, data_dir, "stored_bars"),
        "instruments": read_input(spark, data_dir, "instruments"),
        "quarantine_log": read_input(spark, data_dir, "quarantine_log"),
    }
    return serving.run_sql(spark, tables, statement, {"start": start, **parameters})


COVERAGE_SUMMARY_SQL = """
WITH counted AS (
    SELECT market, source_id, date, 'bar' AS kind FROM stored_bars WHERE date >= '2025-10-01'
    UNION ALL SELECT market, source_id, date, 'entry' FROM quarantine_log WHERE date >= '2025-10-01'
    UNION ALL SELECT market, source_id, NULL, 'instrument' FROM instruments
)
SELECT market, exchange, asset_type, count(*) FILTER (kind = 'instrument') AS instruments,
       count(*) FILTER (kind = 'instrument' AND is_active) AS active,
       count(*) FILTER (kind = 'bar') AS bars, count(*) FILTER (kind = 'entry') AS quarantined,
       max(date) FILTER (kind = 'bar') AS last_date
FROM instruments JOIN counted USING (market, source_id) GROUP BY ALL"""
