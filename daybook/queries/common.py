"""Shared defaults, helpers and SQL fragments for the query modules."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.plans.imports import copy_tables
from daybook.plans.load import NO_LISTINGS_ERROR, NO_PRICES_ERROR
from daybook.plans.runs import Run
from daybook.runtime import new_scratch_path
from daybook.sources.tables import read_table
from daybook.store import Store

# Date ranges of the stored history and of the newly landed input.
HISTORY_START = date(2025, 8, 1)
HISTORY_END = date(2026, 1, 30)
LOAD_START = date(2026, 2, 2)
LOAD_END = date(2026, 3, 13)
INDEX_FUND = "ZQIDX"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from `data_dir`, preferring the store's export if it is also a store root."""
    store = Store(spark, data_dir)
    if table_name in store.exports and store.exists():
        return store.exports[table_name].read()
    return read_table(spark, data_dir, table_name)


def read_inputs(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read the named tables from `data_dir`, in the order given."""
    return [read_input(spark, data_dir, name) for name in table_names]


def create_scratch_store(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Store:
    """Create a store in the scratch directory, seeded with the named tables from `data_dir`."""
    store = Store(spark, new_scratch_path(spark, "store"))
    copy_tables(
        store, {name: read_input(spark, data_dir, name) for name in table_names}
    )
    return store


def raise_on_unexpected_failures(runs: list[Run]) -> None:
    """Raise if a run failed for any reason other than missing input.

    Missing input is a valid outcome. Any other failure would leave the result silently incomplete.
    """
    for run in runs:
        if set(run.errors) - {NO_LISTINGS_ERROR, NO_PRICES_ERROR}:
            raise RuntimeError(
                f"{run.market} {run.date} could not be loaded: {run.errors[0]}"
            )


def is_session_sql(market_expr: str, date_expr: str) -> str:
    """Build a SQL predicate that is true when the market is open on the given date."""
    return f"""(isodow({date_expr}) <= 5 AND NOT EXISTS (
        FROM market_holidays closed WHERE closed.market = {market_expr} AND closed.date = {date_expr}))"""


def sessions_sql(
    start: date, end: date, markets: str = "VALUES ('krx'), ('us')"
) -> str:
    """Build a SQL query for the trading sessions in a date range, numbered per market."""
    return f"""
    SELECT m.market, d.day::DATE AS date,
           (row_number() OVER (PARTITION BY m.market ORDER BY d.day))::INT AS position
    FROM ({markets}) m(market), generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY) d(day)
    WHERE {is_session_sql("m.market", "d.day::DATE")}"""


PROVIDER_SQL = "CASE market WHEN 'krx' THEN 'pykrx' WHEN 'us' THEN 'tiingo' END"

BAR_COLUMNS_SQL = """source_id, ticker, date, open, high, low, close, volume,
    adj_open, adj_high, adj_low, adj_close, adj_volume, market, source, fetched_at"""

CURRENT_BARS_SQL = """
SELECT * FROM stored_bars
QUALIFY row_number() OVER (PARTITION BY market, source_id, date ORDER BY run_date DESC) = 1"""

HISTORY_WINDOW_SQL = "WINDOW history AS (PARTITION BY market, source_id ORDER BY date)"
