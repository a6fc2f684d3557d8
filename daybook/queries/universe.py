"""Queries for daily universe snapshots, the instrument master and its change history."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.markets import US, MarketDay
from daybook.operators import listing_history
from daybook.operators.calendar import collect_market_days, filter_to_sessions
from daybook.operators.master import Replay
from daybook.operators.watchlists import filter_to_tickers, apply_watchlists
from daybook.plans.master_upkeep import rebuild_master, update_master
from daybook.queries.common import (
    LOAD_END,
    LOAD_START,
    is_session_sql,
    create_scratch_store,
    read_input,
)
from daybook.runtime import materialize, new_scratch_path
from daybook.sources.listings import build_snapshots
from daybook.sources.ticker_file import read_ticker_file, write_ticker_file
from daybook.store import Store


def read_session_listings(
    spark: SparkSession, data_dir: str, start: date, end: date
) -> DataFrame:
    """Read the raw listings for the trading sessions in a date range."""
    listings = read_input(spark, data_dir, "listings").filter(
        F.col("run_date").between(start, end)
    )
    return filter_to_sessions(listings, read_input(spark, data_dir, "market_holidays"))


def replay_listings(spark: SparkSession, data_dir: str, listings: DataFrame) -> Replay:
    """Apply each day of `listings` to the master in `data_dir` without saving the result."""
    master = read_input(spark, data_dir, "instruments")
    snapshots = materialize(build_snapshots(listings), "snapshots")
    return Replay.of(master, snapshots, collect_market_days(listings))


def _store_snapshots(store: Store, listings: DataFrame) -> list[MarketDay]:
    days = collect_market_days(listings)
    store.universe.replace(build_snapshots(listings), covering=days, cache=True)
    return days


def _read_us_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_snapshots(
        read_input(spark, data_dir, "listings").filter(F.col("market") == US)
    )


def universe_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each input market-day's eligible instruments as reported, and read them back."""
    store = create_scratch_store(spark, data_dir)
    _store_snapshots(store, read_input(spark, data_dir, "listings"))
    return store.universe.read()


SNAPSHOTS_SQL = """
SELECT run_date, ticker AS source_id, ticker, name, market,
       if(market = 'krx', 'stock', lower(l.asset_type)) AS asset_type, exchange,
       if(market = 'krx', 'KRW', 'USD') AS currency, true AS is_active,
       NULL::DATE AS delisted_date, run_date AS first_seen, run_date AS last_updated
FROM listings l
WHERE ticker IS NOT NULL AND (market = 'krx' OR (
    market = 'us' AND l.asset_type IN ('Stock', 'ETF') AND price_currency = 'USD'
    AND (end_date IS NULL OR end_date > run_date)))
QUALIFY row_number() OVER (PARTITION BY market, run_date, ticker ORDER BY seq DESC) = 1"""


def filter_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the daily US universe by each watchlist. An empty watchlist keeps all instruments."""
    watchlists = read_input(spark, data_dir, "watchlists")
    filtered_snapshots = apply_watchlists(
        _read_us_snapshots(spark, data_dir), watchlists
    )
    return filtered_snapshots.select(
        "list_name", "run_date", "source_id", "name", "asset_type", "exchange"
    )


WATCHLIST_UNIVERSES_SQL = f"""
SELECT list_name, run_date, source_id, name, asset_type, exchange
FROM (SELECT list_name, list(ticker) FILTER (ticker IS NOT NULL) AS members
      FROM watchlists GROUP BY ALL)
JOIN ({SNAPSHOTS_SQL}) ON members IS NULL OR list_contains(members, ticker)
WHERE market = 'us'"""


def filter_ticker_file(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Filter the daily US universe to the tickers in a CSV file. If `path` is omitted, export the
    watchlists to a scratch file and use that."""
    if path is None:
        path = new_scratch_path(spark, "tickers")
        write_ticker_file(read_input(spark, data_dir, "watchlists"), path)
    return filter_to_tickers(
        _read_us_snapshots(spark, data_dir), read_ticker_file(spark, path)
    )


TICKER_FILE_UNIVERSE_SQL = f"""
SELECT * FROM ({SNAPSHOTS_SQL})
WHERE market = 'us' AND ticker IN (SELECT ticker FROM watchlists WHERE ticker <> '')"""


def _master_states_sql(
    days: str, opening: str = "FROM instruments", kept: str = "true"
) -> str:
    """Build SQL for the master's state after each daily snapshot. `days` filters the listings `l`
    and `kept` filters the snapshots. `is_active` is null until an ID is added to the master.
    """
    return f"""
    WITH RECURSIVE snapshots AS MATERIALIZED (FROM ({SNAPSHOTS_SQL}) WHERE {kept}),
    steps AS MATERIALIZED (
        SELECT market, run_date, row_number() OVER (PARTITION BY market ORDER BY run_date) AS step
        FROM (SELECT DISTINCT market, run_date FROM listings l WHERE {days})
    ),
    states AS (
        SELECT 0::BIGINT AS step, NULL::DATE AS run_date, false AS tripped, false AS listed,
               source_id, ticker, name, market, asset_type, exchange, currency,
               is_active, delisted_date, first_seen, last_updated
        FROM (SELECT market, source_id FROM ({opening})
              UNION SELECT market, source_id FROM snapshots)
        LEFT JOIN ({opening}) USING (market, source_id)
        UNION ALL
        SELECT step + 1, today, trips, present, source_id,
               if(present AND NOT trips, new.ticker, ticker),
               if(present AND NOT trips, new.name, name), market,
               if(trips, asset_type, coalesce(asset_type, new.asset_type)),
               if(present AND NOT trips, new.exchange, exchange),
               if(trips, currency, coalesce(currency, new.currency)),
               CASE WHEN trips THEN is_active WHEN present THEN true
                    WHEN is_active IS NOT NULL THEN false END,
               CASE WHEN trips THEN delisted_date
                    WHEN present AND NOT is_active THEN NULL
                    WHEN is_active AND NOT present THEN today ELSE delisted_date END,
               if(trips, first_seen, coalesce(first_seen, new.first_seen)),
               if(trips OR present, today, last_updated)
        FROM (SELECT m.*, d.run_date AS today, s AS new, s.source_id IS NOT NULL AS present,
                     5 * count(*) FILTER (m.is_active AND s.source_id IS NULL) OVER of_market
                       > count(*) FILTER (m.is_active) OVER of_market AS trips
              FROM states m
              JOIN steps d ON d.market = m.market AND d.step = m.step + 1
              LEFT JOIN snapshots s
                ON s.market = m.market AND s.source_id = m.source_id AND s.run_date = d.run_date
              WINDOW of_market AS (PARTITION BY m.market))
    )
    SELECT *, lag(states) OVER (PARTITION BY market, source_id ORDER BY step) AS old FROM states"""


def last_state_sql(states_sql: str) -> str:
    """Build SQL for the final state of each market's instrument master."""
    return f"""
    SELECT * EXCLUDE (step, run_date, tripped, listed, old) FROM ({states_sql})
    WHERE is_active IS NOT NULL QUALIFY step = max(step) OVER (PARTITION BY market)"""


_ON_SESSIONS_SQL = is_session_sql("l.market", "l.run_date")
_BACKFILL_STATES_SQL = _master_states_sql(
    f"run_date BETWEEN '{LOAD_START}' AND '{LOAD_END}' AND {_ON_SESSIONS_SQL}"
)
CURRENT_MASTER_SQL = last_state_sql(_master_states_sql(_ON_SESSIONS_SQL))

_CORE_TICKERS_SQL = (
    "SELECT ticker FROM watchlists WHERE list_name = 'core' AND ticker IS NOT NULL"
)
WATCHED_US_STATES_SQL = _master_states_sql(
    f"market = 'us' AND {_ON_SESSIONS_SQL}",
    opening="FROM instruments WHERE false",
    kept=f"market = 'us' AND (ticker IN ({_CORE_TICKERS_SQL}) OR NOT EXISTS ({_CORE_TICKERS_SQL}))",
)


def reconcile_instruments(
    spark: SparkSession, data_dir: str, day: date = LOAD_START
) -> DataFrame:
    """Return the master after merging in one day's universe, unless the delisting guard trips."""
    store = create_scratch_store(spark, data_dir, "instruments")
    listings = read_input(spark, data_dir, "listings").filter(F.col("run_date") == day)
    update_master(store, _store_snapshots(store, listings), holidays=None)
    return store.instruments.read()


RECONCILED_MASTER_SQL = last_state_sql(_master_states_sql(f"run_date = '{LOAD_START}'"))


def backfill_instruments(
    spark: SparkSession, data_dir: str, start: date = LOAD_START, end: date = LOAD_END
) -> DataFrame:
    """Return the master after applying each session's snapshot in a date range, in order."""
    store = create_scratch_store(spark, data_dir, "instruments")
    days = _store_snapshots(store, read_session_listings(spark, data_dir, start, end))
    update_master(store, days, holidays=None)
    return store.instruments.read()


BACKFILLED_MASTER_SQL = last_state_sql(_BACKFILL_STATES_SQL)


def late_backfill_instruments(
    spark: SparkSession, data_dir: str, start: date = LOAD_START, end: date = LOAD_END
) -> DataFrame:
    """Return the master after backfilling the second half of a date range before the first.

    The result must match an in-order backfill: older snapshots must not delist newer instruments.
    """
    store = create_scratch_store(spark, data_dir, "instruments")
    midpoint = start + (end - start) // 2
    for range_start, range_end in (midpoint + timedelta(days=1), end), (
        start,
        midpoint,
    ):
        days = _store_snapshots(
            store, read_session_listings(spark, data_dir, range_start, range_end)
        )
        update_master(store, days, holidays=None)
    return store.instruments.read()


def rebuild_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the instrument master using only the stored snapshots."""
    store = create_scratch_store(spark, data_dir)
    _store_snapshots(store, read_input(spark, data_dir, "listings"))
    rebuild_master(store, read_input(spark, data_dir, "market_holidays"))
    return store.instruments.read()


REBUILT_MASTER_SQL = last_state_sql(
    _master_states_sql(_ON_SESSIONS_SQL, "FROM instruments WHERE false")
)


def delisting_guard(
    spark: SparkSession, data_dir: str, start: date = LOAD_START, end: date = LOAD_END
) -> DataFrame:
    """Report each session's ratio of missing active instruments and whether the guard tripped."""
    listings = read_session_listings(spark, data_dir, start, end)
    return replay_listings(spark, data_dir, listings).guard_report()


GUARD_REPORT_SQL = f"""
SELECT market, run_date, count(*) FILTER (old.is_active) AS active_before,
       count(*) FILTER (listed) AS snapshot_size,
       count(*) FILTER (old.is_active AND NOT listed) AS missing,
       if(active_before = 0, 0, missing / active_before) AS missing_ratio,
       bool_or(tripped) AS tripped
FROM ({_BACKFILL_STATES_SQL}) WHERE step > 0 GROUP BY market, run_date"""


def active_by_day(
    spark: SparkSession, data_dir: str, start: date = LOAD_START, end: date = LOAD_END
) -> DataFrame:
    """Return the instruments to fetch prices for: those active after each session's snapshot."""
    listings = read_session_listings(spark, data_dir, start, end)
    return replay_listings(spark, data_dir, listings).active_by_day()


ACTIVE_BY_DAY_SQL = f"""
SELECT market, run_date, source_id FROM ({_BACKFILL_STATES_SQL}) WHERE is_active AND step > 0"""


def listing_events(
    spark: SparkSession, data_dir: str, start: date = LOAD_START, end: date = LOAD_END
) -> DataFrame:
    """Return the new listings, delistings and relistings in a date range."""
    listings = read_session_listings(spark, data_dir, start, end)
    return listing_history.build_listing_events(
        replay_listings(spark, data_dir, listings)
    )


LISTING_EVENTS_SQL = f"""
SELECT market, source_id, run_date AS date,
       CASE WHEN old.is_active IS NULL THEN 'listed' WHEN is_active THEN 'relisted'
            ELSE 'delisted' END AS event,
       name, exchange
FROM ({_BACKFILL_STATES_SQL}) WHERE step > 0 AND is_active IS DISTINCT FROM old.is_active"""


def attribute_changes(
    spark: SparkSession, data_dir: str, start: date = LOAD_START, end: date = LOAD_END
) -> DataFrame:
    """Return every ticker, name and exchange change applied to the master in a date range."""
    listings = read_session_listings(spark, data_dir, start, end)
    return listing_history.find_attribute_changes(
        replay_listings(spark, data_dir, listings)
    )


ATTRIBUTE_CHANGES_SQL = f"""
SELECT * FROM (
    SELECT market, source_id, run_date AS date, unnest(['ticker', 'name', 'exchange']) AS attribute,
           unnest([old.ticker, old.name, old.exchange]) AS old_value,
           unnest([ticker, name, exchange]) AS new_value
    FROM ({_BACKFILL_STATES_SQL}) WHERE old.is_active IS NOT NULL)
WHERE old_value IS DISTINCT FROM new_value"""


def listing_spells(
    spark: SparkSession, data_dir: str, start: date = LOAD_START, end: date = LOAD_END
) -> DataFrame:
    """Return each instrument's listing periods, for building point-in-time universes."""
    listings = read_session_listings(spark, data_dir, start, end)
    return listing_history.build_listing_periods(
        replay_listings(spark, data_dir, listings)
    )


LISTING_SPELLS_SQL = f"""
WITH changes AS MATERIALIZED ({LISTING_EVENTS_SQL}),
openings AS (
    SELECT market, source_id, DATE '-infinity' AS since, first_seen, is_active, delisted_date
    FROM instruments
    UNION ALL
    SELECT market, source_id, date, date, true, NULL FROM changes WHERE event <> 'delisted'
),
ended AS (
    SELECT *, (SELECT min(date) FROM changes e
               WHERE e.market = o.market AND e.source_id = o.source_id
                 AND e.event = 'delisted' AND e.date > o.since) AS left_on
    FROM openings o
)
SELECT market, source_id,
       (row_number() OVER (PARTITION BY market, source_id ORDER BY since))::INT AS spell,
       first_seen AS valid_from, if(is_active, left_on, delisted_date) AS valid_to,
       is_active AND left_on IS NULL AS is_open
FROM ended"""
