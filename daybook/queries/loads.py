"""Queries that run daily loads and backfills end to end and return the stored output."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from daybook.markets import KRX, MARKETS, US
from daybook.operators.quarantine import extract_rule_code
from daybook.plans.load import run_backfill, run_daily
from daybook.queries.common import (
    BAR_COLUMNS_SQL,
    LOAD_END,
    LOAD_START,
    create_scratch_store,
    raise_on_unexpected_failures,
    sessions_sql,
)
from daybook.queries.ingestion import (
    CALL_ERRORS_SQL,
    KRX_ADJUSTED_PRICES_SQL,
    KRX_BARS_ADJUSTED_AS_RAW_SQL,
    KRX_BARS_SQL,
    US_BARS_SQL,
)
from daybook.queries.universe import ACTIVE_BY_DAY_SQL, SNAPSHOTS_SQL
from daybook.queries.validation import failures_sql, valid_bars_sql
from daybook.runtime import run_concurrently, union_all
from daybook.store import Store

LANDED_SESSIONS_SQL = f"""
SELECT market, date AS run_date,
       EXISTS (FROM listings l WHERE l.market = s.market AND l.run_date = s.date) AS has_listings,
       if(market = 'krx', date IN (SELECT run_date FROM krx_prices),
                          date IN (SELECT run_date FROM us_responses)) AS has_prices
FROM ({sessions_sql(LOAD_START, LOAD_END)}) s"""

VALID_DAILY_KRX_SQL = valid_bars_sql(
    f"SELECT *, date AS run_date FROM ({KRX_BARS_ADJUSTED_AS_RAW_SQL})"
)

_LOADED_DAYS_SQL = f"FROM ({LANDED_SESSIONS_SQL}) WHERE has_listings AND has_prices"

_FETCHED_KRX_SQL = f"""
SELECT seq, run_date, {BAR_COLUMNS_SQL}
FROM (SELECT * EXCLUDE (adj_open, adj_high, adj_low, adj_close, adj_volume), date AS run_date
      FROM ({KRX_BARS_SQL}))
SEMI JOIN ({_LOADED_DAYS_SQL}) USING (market, run_date)
LEFT JOIN (FROM ({KRX_ADJUSTED_PRICES_SQL}) p SEMI JOIN ({ACTIVE_BY_DAY_SQL}) a
           ON a.market = 'krx' AND a.source_id = p.source_id AND a.run_date = p.date)
USING (source_id, date)"""

_FETCHED_US_SQL = f"""
SELECT position AS seq, run_date, {BAR_COLUMNS_SQL}
FROM ({US_BARS_SQL}) SEMI JOIN ({ACTIVE_BY_DAY_SQL}) USING (market, run_date, source_id)"""

_FETCHED_SQL = f"({_FETCHED_KRX_SQL}) UNION ALL ({_FETCHED_US_SQL})"


def _load_daily_bars(
    spark: SparkSession, data_dir: str, market: str, day: date
) -> DataFrame:
    store = create_scratch_store(spark, data_dir, "instruments")
    run = run_daily(store, market, day, data_dir)
    raise_on_unexpected_failures([run] if run else [])
    return store.bars.read([(market, day)]).drop("run_date")


def _build_backfilled_store(
    spark: SparkSession, data_dir: str, start: date, end: date, *markets: str
) -> Store:
    store = create_scratch_store(spark, data_dir, "instruments")
    backfill_tasks = [
        partial(run_backfill, store, market, start, end, data_dir) for market in markets
    ]
    for backfill in run_concurrently(spark, *backfill_tasks):
        raise_on_unexpected_failures(backfill.runs)
    return store


def daily_run_krx(
    spark: SparkSession, data_dir: str, day: date = LOAD_START
) -> DataFrame:
    """Run the KRX daily load, with adjusted prices copied from raw, and return the stored bars."""
    return _load_daily_bars(spark, data_dir, KRX, day)


DAILY_KRX_BARS_SQL = f"""
SELECT {BAR_COLUMNS_SQL}
FROM ({VALID_DAILY_KRX_SQL})
SEMI JOIN ({_LOADED_DAYS_SQL}) USING (market, run_date)
WHERE run_date = '{LOAD_START}'"""


def daily_run_us(
    spark: SparkSession, data_dir: str, day: date = LOAD_START
) -> DataFrame:
    """Run the US daily load and return the stored bars. Only instruments that are active after
    that day's listing update are loaded."""
    return _load_daily_bars(spark, data_dir, US, day)


DAILY_US_BARS_SQL = f"""
SELECT {BAR_COLUMNS_SQL} FROM ({valid_bars_sql(_FETCHED_US_SQL)}) WHERE run_date = '{LOAD_START}'"""


def backfill_krx(
    spark: SparkSession, data_dir: str, start: date = LOAD_START, end: date = LOAD_END
) -> DataFrame:
    """Backfill KRX sessions with provider-adjusted prices and return the stored bars."""
    return _build_backfilled_store(spark, data_dir, start, end, KRX).bars.read()


BACKFILLED_KRX_BARS_SQL = f"""
SELECT {BAR_COLUMNS_SQL}, run_date FROM ({valid_bars_sql(_FETCHED_KRX_SQL)})"""


def backfill_us(
    spark: SparkSession, data_dir: str, start: date = LOAD_START, end: date = LOAD_END
) -> DataFrame:
    """Backfill US sessions for each day's active instruments and return the stored bars."""
    return _build_backfilled_store(spark, data_dir, start, end, US).bars.read()


BACKFILLED_US_BARS_SQL = f"""
SELECT {BAR_COLUMNS_SQL}, run_date FROM ({valid_bars_sql(_FETCHED_US_SQL)})"""


def backfill_quarantine_log(
    spark: SparkSession, data_dir: str, start: date = LOAD_START, end: date = LOAD_END
) -> DataFrame:
    """Backfill both markets and return the quarantine log of failed API calls and rejected bars."""
    quarantine_log = _build_backfilled_store(
        spark, data_dir, start, end, *MARKETS
    ).quarantine.read()
    entry_columns = quarantine_log.drop("created_at", "run_date").columns
    return quarantine_log.select(
        *entry_columns, extract_rule_code().alias("rule"), "run_date"
    )


BACKFILL_LOG_SQL = f"""
SELECT source_id, ticker, market, date, stage, error_type, error_detail, rule, run_date
FROM ({failures_sql(_FETCHED_SQL)})
UNION ALL
SELECT * FROM (SELECT *, NULL AS rule, date AS run_date FROM ({CALL_ERRORS_SQL}))
SEMI JOIN ({ACTIVE_BY_DAY_SQL}) USING (market, run_date, source_id)
SEMI JOIN ({_LOADED_DAYS_SQL}) USING (market, run_date)"""


def backfill_run_manifests(
    spark: SparkSession, data_dir: str, start: date = LOAD_START, end: date = LOAD_END
) -> DataFrame:
    """Backfill both markets and return each session's run manifest, without timing columns."""
    run_history = _build_backfilled_store(
        spark, data_dir, start, end, *MARKETS
    ).run_history()
    manifests = run_history.drop(
        "readable", "started_at", "finished_at", "duration_seconds"
    )
    return manifests.withColumnRenamed("run_date", "date")


BACKFILL_MANIFESTS_SQL = f"""
SELECT market, run_date AS date, if(has_listings AND has_prices, 'success', 'failed') AS status,
       coalesce(listed, 0) AS universe_size, coalesce(fetched, 0) AS fetched_count,
       coalesce(rejected, 0) AS quarantined_count, 0::BIGINT AS skipped_count,
       ['instruments', 'universe', 'ohlcv', 'quarantine'][:CASE
           WHEN NOT has_listings THEN 0 WHEN NOT has_prices THEN 2 WHEN rejected IS NULL THEN 3
           ELSE 4 END] AS files_written,
       CASE WHEN NOT has_listings THEN ['no list of instruments has landed']
            WHEN NOT has_prices THEN ['no prices have landed'] ELSE [] END AS errors
FROM ({LANDED_SESSIONS_SQL})
LEFT JOIN (SELECT market, run_date, count(*) AS listed FROM ({SNAPSHOTS_SQL}) GROUP BY ALL)
    USING (market, run_date)
LEFT JOIN (SELECT market, run_date, count(*) AS fetched FROM ({_FETCHED_SQL}) GROUP BY ALL)
    USING (market, run_date)
LEFT JOIN (SELECT market, run_date, count(*) FILTER (stage = 'validation') AS rejected
           FROM ({BACKFILL_LOG_SQL}) GROUP BY ALL)
    USING (market, run_date)"""


def load_warnings(
    spark: SparkSession, data_dir: str, start: date = LOAD_START, end: date = LOAD_END
) -> DataFrame:
    """Backfill both markets and return the instruments that had off-date or duplicate bars."""
    return _build_backfilled_store(
        spark, data_dir, start, end, *MARKETS
    ).warnings.read()


LOAD_WARNINGS_SQL = f"""
WITH fetched AS MATERIALIZED (FROM ({_FETCHED_SQL}) WHERE source_id IS NOT NULL),
warned AS (
    SELECT *, 'off_date' AS warning FROM fetched WHERE date <> run_date
    UNION ALL
    (SELECT *, 'duplicate' FROM fetched
     QUALIFY seq < max(seq) OVER (PARTITION BY market, run_date, source_id, date))
)
SELECT market, run_date, source_id, warning, count(*) AS bars, min(date) AS first_date,
       max(date) AS last_date, count(DISTINCT date) FILTER (v.seq IS NOT NULL) AS stored
FROM warned LEFT JOIN ({valid_bars_sql("FROM fetched")}) v USING (market, run_date, source_id, date)
GROUP BY ALL"""


_PLAN_START = date(2025, 3, 16)
_PLAN_END = date(2026, 3, 16)


def backfill_dry_run(
    spark: SparkSession, data_dir: str, start: date = _PLAN_START, end: date = _PLAN_END
) -> DataFrame:
    """Return the numbered sessions a backfill of both markets would load, without writing data."""
    store = create_scratch_store(spark, data_dir)
    plans = [
        run_backfill(store, market, start, end, data_dir, dry_run=True)
        for market in MARKETS
    ]
    return union_all(plan.sessions for plan in plans)


BACKFILL_PLAN_SQL = f"""
SELECT *, max(position) OVER (PARTITION BY market) AS total
FROM ({sessions_sql(_PLAN_START, _PLAN_END)})"""
