"""Data quality checks and audits for landed input and stored data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.markets import MARKETS, US
from daybook.monitoring import (
    failures,
    halts,
    landing,
    notices,
    prices,
    refetch,
    store_health,
)
from daybook.operators.calendar import build_trading_sessions
from daybook.operators.validation import check_latest_deliveries, filter_valid_bars
from daybook.queries.common import (
    CURRENT_BARS_SQL,
    HISTORY_END,
    HISTORY_START,
    HISTORY_WINDOW_SQL,
    LOAD_END,
    LOAD_START,
    is_session_sql,
    read_input,
    read_inputs,
    sessions_sql,
)
from daybook.queries.ingestion import US_REPLIES_SQL
from daybook.queries.loads import LANDED_SESSIONS_SQL
from daybook.queries.storage import (
    DERIVED_DIVIDENDS_SQL,
    DERIVED_SPLITS_SQL,
    RUN_HISTORY_SQL,
)
from daybook.queries.universe import (
    ACTIVE_BY_DAY_SQL,
    replay_listings,
    read_session_listings,
)
from daybook.queries.validation import NEWEST_DELIVERIES_SQL, NEWEST_VALID_BARS_SQL
from daybook.runtime import materialize
from daybook.sources.manifests import parse_manifests
from daybook.sources.us import parse_responses


def trading_day_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each landed market and run date is a trading day, and count its input rows."""
    table_names = "listings", "krx_prices", "us_responses", "market_holidays"
    return landing.check_trading_days(*read_inputs(spark, data_dir, *table_names))


TRADING_DAY_GATE_SQL = f"""
SELECT market, run_date,
       CASE WHEN isodow(run_date) > 5 THEN 'weekend'
            WHEN {is_session_sql("d.market", "d.run_date")} THEN 'run' ELSE 'holiday' END
           AS decision,
       listing_rows, price_rows
FROM (SELECT market, run_date, count(*) FILTER (listing) AS listing_rows,
             count(*) FILTER (NOT listing) AS price_rows
      FROM (SELECT market, run_date, true AS listing FROM listings
            UNION ALL SELECT 'krx', run_date, false FROM krx_prices
            UNION ALL SELECT 'us', run_date, false FROM us_responses)
      GROUP BY ALL) d"""


def listing_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count eligible listings, and excluded listings by reason, per market and run date."""
    return landing.count_listing_exclusions(read_input(spark, data_dir, "listings"))


LISTING_EXCLUSIONS_SQL = """
SELECT market, run_date,
       CASE WHEN ticker IS NULL THEN 'no_ticker' WHEN market = 'krx' THEN 'eligible'
            WHEN market <> 'us' THEN 'unknown_market'
            WHEN asset_type IS NULL OR asset_type NOT IN ('Stock', 'ETF') THEN 'other_asset_type'
            WHEN price_currency IS DISTINCT FROM 'USD' THEN 'other_currency'
            WHEN end_date <= run_date THEN 'ended' ELSE 'eligible' END AS finding,
       count(*) AS listings
FROM listings GROUP BY ALL"""


def fetch_coverage(
    spark: SparkSession, data_dir: str, start: date = LOAD_START, end: date = LOAD_END
) -> DataFrame:
    """Report fetch coverage of active instruments, and calls for inactive ones, per US session."""
    listings = read_session_listings(spark, data_dir, start, end).filter(
        F.col("market") == US
    )
    responses = read_input(spark, data_dir, "us_responses").filter(
        F.col("run_date").between(start, end)
    )
    return landing.compute_fetch_coverage(
        replay_listings(spark, data_dir, listings), parse_responses(responses)
    )


FETCH_COVERAGE_SQL = f"""
WITH matched AS (
    FROM (SELECT run_date, source_id AS ticker, true AS wanted
          FROM ({ACTIVE_BY_DAY_SQL}) WHERE market = 'us')
    FULL JOIN ({US_REPLIES_SQL}) USING (run_date, ticker)
)
SELECT run_date, count(wanted) AS active,
       count(*) FILTER (wanted AND good AND len(elements) > 0) AS with_bars,
       count(*) FILTER (wanted AND good AND len(elements) = 0) AS empty,
       count(*) FILTER (wanted AND NOT good) AS failed,
       count(*) FILTER (wanted AND good IS NULL) AS not_called,
       count(*) FILTER (wanted IS NULL AND good IS NOT NULL) AS inactive_called
FROM ({LANDED_SESSIONS_SQL}) LEFT JOIN matched USING (run_date)
WHERE market = 'us' AND has_listings GROUP BY ALL"""


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct instruments and instrument-days in the landed bars, by market and month."""
    return landing.estimate_distinct_coverage(read_input(spark, data_dir, "raw_bars"))


def approx_refetched_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find instruments with about 2% or more of all landed bars, such as one fetched in a loop."""
    return landing.find_heavy_hitters(read_input(spark, data_dir, "raw_bars"))


def check_adjusted_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored bars whose adjusted prices violate a rule that loads only apply to raw prices."""
    return prices.find_adjusted_price_violations(
        read_input(spark, data_dir, "stored_bars")
    )


STRICT_ADJUSTED_FAILURES_SQL = """
SELECT market, run_date, source_id, date,
       CASE WHEN o <= 0 OR h <= 0 OR l <= 0 OR c <= 0 THEN 'V1' WHEN h < l THEN 'V2'
            WHEN h < o OR h < c THEN 'V3' WHEN l > o OR l > c THEN 'V4' END AS rule,
       adj_open, adj_high, adj_low, adj_close
FROM (SELECT *, nullif(adj_open, 'NaN') AS o, nullif(adj_high, 'NaN') AS h,
             nullif(adj_low, 'NaN') AS l, nullif(adj_close, 'NaN') AS c
      FROM stored_bars)
WHERE c IS NOT NULL AND rule IS NOT NULL"""


def price_spikes(
    spark: SparkSession, data_dir: str, threshold: float = prices.SPIKE_THRESHOLD
) -> DataFrame:
    """Find raw closes whose relative change from the previous close exceeds `threshold`."""
    return prices.price_spikes(read_input(spark, data_dir, "stored_bars"), threshold)


PRICE_SPIKES_SQL = f"""
SELECT market, source_id, date, lag(date) OVER history AS prev_date,
       lag(close) OVER history AS prev_close, close, close / prev_close - 1 AS change
FROM ({CURRENT_BARS_SQL}) WHERE close > 0 AND isfinite(close)
{HISTORY_WINDOW_SQL}
QUALIFY change > 0.5 OR change < -0.5"""


def explain_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify price spikes as splits, one-day bad prints or unexplained moves that need review."""
    return prices.classify_spikes(
        *read_inputs(spark, data_dir, "stored_bars", "corporate_actions")
    )


SPIKE_CAUSES_SQL = f"""
WITH spikes AS ({PRICE_SPIKES_SQL})
SELECT market, source_id, date, change, CASE
    WHEN EXISTS (FROM corporate_actions o WHERE o.market = s.market AND o.source_id = s.source_id
                 AND kind = 'split' AND ex_date > s.prev_date AND ex_date <= s.date)
        THEN 'notified_split'
    WHEN EXISTS (FROM ({DERIVED_SPLITS_SQL}) o WHERE o.market = s.market
                 AND o.source_id = s.source_id AND o.date > s.prev_date AND o.date <= s.date)
        THEN 'derived_split'
    WHEN EXISTS (FROM spikes o WHERE o.market = s.market AND o.source_id = s.source_id
                 AND (o.prev_date = s.date OR o.date = s.prev_date) AND o.change * s.change < 0)
        THEN 'misprint'
    ELSE 'unexplained' END AS cause
FROM spikes s"""

_HALT_TABLES = "stored_bars", "instruments", "market_holidays"


def suspected_halts(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    end: date = HISTORY_END,
) -> DataFrame:
    """Find listed instruments with zero volume or no bar on a trading day."""
    return halts.find_suspected_halts(
        *read_inputs(spark, data_dir, *_HALT_TABLES), start, end
    )


LISTED_SESSIONS_SQL = f"""
SELECT market, source_id, date, position
FROM instruments
JOIN ({sessions_sql(HISTORY_START, HISTORY_END, "SELECT DISTINCT market FROM instruments")})
    USING (market)
WHERE date >= first_seen AND (delisted_date IS NULL OR date < delisted_date)"""

_HALTED_SESSIONS_SQL = f"""
SELECT market, source_id, date, if(volume = 0, 'zero_volume', 'no_bar') AS reason, position
FROM ({LISTED_SESSIONS_SQL}) LEFT JOIN ({CURRENT_BARS_SQL}) USING (market, source_id, date)
WHERE run_date IS NULL OR volume = 0"""

SUSPECTED_HALTS_SQL = f"SELECT * EXCLUDE (position) FROM ({_HALTED_SESSIONS_SQL})"


def halt_episodes(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    end: date = HISTORY_END,
) -> DataFrame:
    """Group suspected halts on consecutive sessions into episodes to highlight long suspensions."""
    return halts.find_halt_episodes(
        *read_inputs(spark, data_dir, *_HALT_TABLES), start, end
    )


HALT_EPISODES_SQL = f"""
SELECT *, (SELECT min(date) FROM ({CURRENT_BARS_SQL}) b
           WHERE b.market = e.market AND b.source_id = e.source_id
             AND b.date > e.end_date AND volume > 0) AS resumed_date
FROM (SELECT market, source_id, min(date) AS start_date, max(date) AS end_date,
             count(*) AS sessions, count(*) FILTER (reason = 'zero_volume') AS zero_volume_sessions
      FROM (SELECT *, position - row_number() OVER history AS episode
            FROM ({_HALTED_SESSIONS_SQL}) {HISTORY_WINDOW_SQL})
      GROUP BY market, source_id, episode) e"""


def master_bar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between the stored bars and the instrument master."""
    bars, instruments = read_inputs(spark, data_dir, "stored_bars", "instruments")
    return store_health.audit_bars_against_master(bars, instruments)


MASTER_BAR_AUDIT_SQL = f"""
WITH bars AS ({CURRENT_BARS_SQL}),
known AS (SELECT *, b.ticker IS DISTINCT FROM i.ticker AS renamed
          FROM bars b JOIN instruments i USING (market, source_id)),
problems AS (
    SELECT market, source_id, 'not_in_master' AS problem, date
    FROM bars ANTI JOIN instruments USING (market, source_id)
    UNION ALL SELECT market, source_id, 'before_first_seen', date FROM known WHERE date < first_seen
    UNION ALL SELECT market, source_id, 'after_delisting', date FROM known
              WHERE date >= delisted_date
    UNION ALL SELECT market, source_id, 'other_ticker', date FROM known WHERE renamed
    UNION ALL SELECT market, source_id, 'no_bars', NULL
              FROM instruments ANTI JOIN bars USING (market, source_id)
)
SELECT market, source_id, problem, count(date) AS bars,
       min(date) AS first_date, max(date) AS last_date
FROM problems GROUP BY ALL"""


def store_gaps(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    end: date = HISTORY_END,
) -> DataFrame:
    """Report each session's load state per market: ok, empty, failed, unreadable or no manifest."""
    bars, manifests, holidays = read_inputs(
        spark, data_dir, "stored_bars", "run_manifests", "market_holidays"
    )
    sessions = build_trading_sessions(holidays, MARKETS, start, end)
    return store_health.store_gaps(bars, parse_manifests(manifests), sessions)


STORE_GAPS_SQL = f"""
SELECT *, max(run_date) FILTER (state = 'ok') OVER (PARTITION BY market ORDER BY run_date)
              AS last_ok
FROM (SELECT market, run_date, coalesce(stored, 0) AS bars,
             CASE WHEN readable IS NULL THEN 'no_manifest' WHEN NOT readable THEN 'unreadable'
                  WHEN status IS DISTINCT FROM 'success' THEN 'failed'
                  WHEN bars = 0 THEN 'empty' ELSE 'ok' END AS state
      FROM (SELECT market, date AS run_date FROM ({sessions_sql(HISTORY_START, HISTORY_END)}))
      LEFT JOIN (SELECT market, run_date, count(*) AS stored FROM stored_bars GROUP BY ALL)
          USING (market, run_date)
      LEFT JOIN ({RUN_HISTORY_SQL}) USING (market, run_date))"""


def manifest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each successful run's manifest counts with stored row counts and flag conflicts."""
    table_names = "stored_bars", "quarantine_log", "run_manifests"
    bars, quarantine_log, manifests = read_inputs(spark, data_dir, *table_names)
    return store_health.audit_manifests(
        bars, quarantine_log, parse_manifests(manifests)
    )


MANIFEST_AUDIT_SQL = f"""
SELECT *, nullif(concat_ws(',',
              if(bars > fetched_count, 'more_bars_than_fetched', NULL),
              if(bars = 0 AND fetched_count > quarantined_count, 'bars_missing', NULL),
              if(logged <> quarantined_count, 'log_differs', NULL)), '') AS problems
FROM (SELECT market, run_date, fetched_count,
             (SELECT count(*) FROM stored_bars b
              WHERE b.market = r.market AND b.run_date = r.run_date) AS bars,
             quarantined_count,
             (SELECT count(*) FROM quarantine_log q
              WHERE q.market = r.market AND q.run_date = r.run_date AND stage = 'validation')
                 AS logged
      FROM ({RUN_HISTORY_SQL}) r WHERE status = 'success')"""


def restated_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bars that applying the re-fetch to the store would add, remove or restate."""
    return refetch.find_restated_bars(
        *read_inputs(spark, data_dir, "stored_bars", "raw_bars")
    )


RESTATED_BARS_SQL = f"""
SELECT market, run_date, source_id, date,
       CASE WHEN o.volume IS NULL THEN 'added' WHEN n.volume IS NULL THEN 'removed'
            ELSE 'restated' END AS change,
       if(change = 'restated', concat_ws(',',
           if(nullif(o.open, 'NaN') IS DISTINCT FROM n.open, 'open', NULL),
           if(nullif(o.high, 'NaN') IS DISTINCT FROM n.high, 'high', NULL),
           if(nullif(o.low, 'NaN') IS DISTINCT FROM n.low, 'low', NULL),
           if(nullif(o.close, 'NaN') IS DISTINCT FROM n.close, 'close', NULL),
           if(o.volume <> n.volume, 'volume', NULL)), NULL) AS changed_columns,
       nullif(o.close, 'NaN') AS old_close, n.close AS new_close
FROM (FROM stored_bars SEMI JOIN raw_bars USING (market, run_date)) o
FULL JOIN ({NEWEST_VALID_BARS_SQL}) n USING (market, run_date, source_id, date)
WHERE changed_columns IS DISTINCT FROM ''"""


def stale_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-instrument drift of stored adjusted closes from the latest provider adjustment."""
    return refetch.find_stale_adjustments(
        *read_inputs(spark, data_dir, "stored_bars", "raw_bars")
    )


STALE_ADJUSTMENTS_SQL = f"""
SELECT market, source_id, count(*) AS compared, count(*) FILTER (drift > 0.002::DOUBLE) AS stale,
       min(date) FILTER (drift > 0.002::DOUBLE) AS first_stale,
       max(date) FILTER (drift > 0.002::DOUBLE) AS last_stale, max(drift) AS max_drift
FROM (SELECT market, source_id, date,
             abs((n.adj_close / n.close) / (o.adj_close / o.close) - 1) AS drift
      FROM stored_bars o JOIN ({NEWEST_VALID_BARS_SQL}) n USING (market, run_date, source_id, date)
      WHERE n.close > 0 AND n.adj_close > 0 AND o.close > 0 AND o.adj_close > 0
        AND isfinite(o.close) AND isfinite(o.adj_close))
GROUP BY ALL HAVING stale > 0"""


def rebackfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the instruments and run date ranges to re-fetch because of a later dividend or split."""
    bars, corporate_actions = read_inputs(
        spark, data_dir, "stored_bars", "corporate_actions"
    )
    return refetch.build_rebackfill_plan(bars, corporate_actions)


REBACKFILL_PLAN_SQL = """
SELECT market, source_id, count(DISTINCT (b.run_date, date)) AS stale_bars,
       min(b.run_date) AS start_date, max(b.run_date) AS end_date,
       count(DISTINCT (kind, ex_date)) AS events, bool_or(kind = 'split') AS has_split
FROM stored_bars b JOIN corporate_actions USING (market, source_id)
WHERE kind IN ('dividend', 'split') AND adj_close IS NOT NULL
  AND ex_date > date AND ex_date > make_timestamp(epoch_us(b.fetched_at))::DATE
GROUP BY ALL"""


def corporate_action_audit(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2025, 12, 1),
    end: date = HISTORY_END,
) -> DataFrame:
    """Reconcile dividend and split notices in a date range with the re-fetched adjusted prices."""
    raw_bars, corporate_actions = read_inputs(
        spark, data_dir, "raw_bars", "corporate_actions"
    )
    valid_bars = materialize(
        filter_valid_bars(check_latest_deliveries(raw_bars)), "refetched-bars"
    )
    return notices.audit_notices(valid_bars, corporate_actions, start, end)


NOTICE_AUDIT_SQL = f"""
WITH stored_bars AS MATERIALIZED ({NEWEST_VALID_BARS_SQL}),
from_prices AS (
    SELECT market, source_id, 'split' AS kind, date AS ex_date, ratio_to AS implied
    FROM ({DERIVED_SPLITS_SQL})
    UNION ALL SELECT market, source_id, 'dividend', ex_date, amount FROM ({DERIVED_DIVIDENDS_SQL})
),
from_notices AS (
    SELECT market, source_id, kind, ex_date, seq,
           if(kind = 'split', ratio_to, amount) AS above,
           if(kind = 'split', ratio_from, 1) AS below,
           if(above > 0 AND below > 0 AND isfinite(above) AND isfinite(below), above / below, NULL)
               AS notified
    FROM corporate_actions WHERE kind IN ('split', 'dividend') AND source_id IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY market, source_id, kind, ex_date)
)
SELECT market, source_id, kind, ex_date, notified, implied,
       CASE WHEN seq IS NULL THEN 'no_notice' WHEN implied IS NULL THEN 'not_in_prices'
            WHEN notified IS NULL THEN 'incomplete'
            WHEN notified / implied NOT BETWEEN 0.95::DOUBLE AND 1.05::DOUBLE THEN 'differs'
            ELSE 'confirmed' END AS state
FROM from_notices FULL JOIN from_prices USING (market, source_id, kind, ex_date)
WHERE ex_date BETWEEN '2025-12-01' AND '{HISTORY_END}' AND (market, kind) <> ('krx', 'dividend')"""


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which quarantined instrument-days the re-fetch recovers and which still fail."""
    return refetch.classify_quarantine_recovery(
        *read_inputs(spark, data_dir, "quarantine_log", "raw_bars")
    )


QUARANTINE_RECOVERY_SQL = f"""
SELECT market, run_date, source_id, date, entries,
       CASE WHEN refetched IS NULL THEN 'not_refetched' WHEN seq IS NOT NULL THEN 'recovered'
            WHEN delivered THEN 'still_bad' ELSE 'absent' END AS outcome,
       close
FROM (SELECT market, run_date, source_id, date, count(*) AS entries FROM quarantine_log
      WHERE source_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT DISTINCT market, run_date, true AS refetched FROM raw_bars)
    USING (market, run_date)
LEFT JOIN (SELECT DISTINCT market, run_date, source_id, date, true AS delivered
           FROM ({NEWEST_DELIVERIES_SQL})) USING (market, run_date, source_id, date)
LEFT JOIN ({NEWEST_VALID_BARS_SQL}) USING (market, run_date, source_id, date)"""


def quarantine_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find instruments that were quarantined on three or more consecutive sessions."""
    quarantine_log, holidays = read_inputs(
        spark, data_dir, "quarantine_log", "market_holidays"
    )
    return failures.find_failure_streaks(quarantine_log, holidays)


FAILURE_STREAKS_SQL = f"""
WITH sessions AS (
    SELECT *, row_number() OVER (PARTITION BY market ORDER BY run_date) AS position
    FROM (SELECT market,
                 unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE
                     AS run_date
          FROM quarantine_log GROUP BY market) d
    WHERE {is_session_sql("d.market", "d.run_date")}
)
SELECT market, source_id, min(run_date) AS start_date, max(run_date) AS end_date,
       count(DISTINCT run_date) AS sessions, count(*) AS entries,
       count(*) FILTER (stage = 'ingestion') AS ingestion_entries
FROM (SELECT *, position - dense_rank() OVER (PARTITION BY market, source_id ORDER BY run_date)
                    AS streak
      FROM quarantine_log JOIN sessions USING (market, run_date) WHERE source_id IS NOT NULL)
GROUP BY market, source_id, streak HAVING count(DISTINCT run_date) >= 3"""
