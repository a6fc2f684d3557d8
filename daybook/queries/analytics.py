"""Time series and statistics for backtests and research."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.analytics import aliases, outliers, panels, portfolios, returns
from daybook.plans.derived import export_panel
from daybook.queries.common import (
    CURRENT_BARS_SQL,
    HISTORY_END,
    HISTORY_START,
    HISTORY_WINDOW_SQL,
    INDEX_FUND,
    create_scratch_store,
    read_input,
    read_inputs,
)
from daybook.queries.monitoring import LISTED_SESSIONS_SQL

_PRICED_BARS_SQL = (
    f"FROM ({CURRENT_BARS_SQL}) WHERE adj_close > 0 AND isfinite(adj_close)"
)


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's adjusted-close returns, flagging moves beyond 50% as suspect."""
    return returns.compute_daily_returns(read_input(spark, data_dir, "stored_bars"))


DAILY_RETURNS_SQL = f"""
SELECT market, source_id, date, lag(date) OVER history AS prev_date, adj_close,
       adj_close / lag(adj_close) OVER history - 1 AS ret, ret > 0.5 OR ret < -0.5 AS suspect
FROM ({_PRICED_BARS_SQL}) {HISTORY_WINDOW_SQL} QUALIFY prev_date IS NOT NULL"""

TRUSTED_RETURNS_SQL = f"SELECT * FROM ({DAILY_RETURNS_SQL}) WHERE NOT suspect"


def rolling_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's 20-day moving average, range and volatility on adjusted closes."""
    return returns.compute_rolling_statistics(
        read_input(spark, data_dir, "stored_bars")
    )


ROLLING_STATISTICS_SQL = f"""
SELECT market, source_id, date, (count(*) OVER recent)::INT AS observations,
       if(observations = 20, avg(adj_close) OVER recent, NULL) AS mean_close,
       if(observations = 20, min(adj_close) OVER recent, NULL) AS min_close,
       if(observations = 20, max(adj_close) OVER recent, NULL) AS max_close,
       if(observations = 20, stddev_samp(ret) OVER recent, NULL) AS volatility
FROM ({TRUSTED_RETURNS_SQL})
WINDOW recent AS (PARTITION BY market, source_id ORDER BY date ROWS 19 PRECEDING)"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's total return and maximum peak-to-trough drawdown."""
    return returns.compute_max_drawdown(read_input(spark, data_dir, "stored_bars"))


MAX_DRAWDOWN_SQL = f"""
WITH peaks AS (
    SELECT *, max(adj_close) OVER history AS peak FROM ({_PRICED_BARS_SQL}) {HISTORY_WINDOW_SQL}
),
falls AS (
    SELECT *, 1 - adj_close / peak AS drawdown,
           min(date) OVER (PARTITION BY market, source_id, peak) AS peaked
    FROM peaks
)
SELECT market, source_id, count(*) AS bars,
       last(adj_close ORDER BY date) / first(adj_close ORDER BY date) - 1 AS total_return,
       max(drawdown) AS max_drawdown, first(peaked ORDER BY drawdown DESC, date) AS peak_date,
       first(date ORDER BY drawdown DESC, date) AS trough_date
FROM falls GROUP BY ALL"""


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily adjusted bars by calendar month."""
    return panels.aggregate_monthly_bars(read_input(spark, data_dir, "stored_bars"))


MONTHLY_BARS_SQL = f"""
SELECT market, source_id, date_trunc('month', date)::DATE AS month,
       min(date) AS first_date, max(date) AS last_date, count(*) AS bars,
       first(adj_open ORDER BY date) FILTER (adj_open > 0 AND isfinite(adj_open)) AS adj_open,
       max(adj_high) FILTER (adj_high > 0 AND isfinite(adj_high)) AS adj_high,
       min(adj_low) FILTER (adj_low > 0 AND isfinite(adj_low)) AS adj_low,
       last(adj_close ORDER BY date) FILTER (adj_close > 0 AND isfinite(adj_close)) AS adj_close,
       sum(adj_volume)::BIGINT AS adj_volume
FROM ({CURRENT_BARS_SQL}) GROUP BY ALL"""


def backtest_panel(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    end: date = HISTORY_END,
) -> DataFrame:
    """Export a forward-filled panel of adjusted closes by market and year, and read it back."""
    inputs = read_inputs(
        spark, data_dir, "stored_bars", "instruments", "market_holidays"
    )
    store = create_scratch_store(spark, data_dir)
    export_panel(store, panels.build_backtest_panel(*inputs, start, end))
    return store.panel.read().drop("year")


BACKTEST_PANEL_SQL = f"""
SELECT s.market, s.source_id, s.date, adj_close, b.date AS price_date,
       coalesce(b.date < s.date, false) AS carried
FROM ({LISTED_SESSIONS_SQL}) s ASOF LEFT JOIN ({_PRICED_BARS_SQL}) b
  ON s.market = b.market AND s.source_id = b.source_id AND s.date >= b.date"""


def liquid_universe(spark: SparkSession, data_dir: str, places: int = 25) -> DataFrame:
    """Return the top instruments by traded value per market and month, as watchlist candidates."""
    return panels.rank_by_traded_value(
        read_input(spark, data_dir, "stored_bars"), places
    )


MOST_TRADED_SQL = f"""
SELECT market, month,
       (row_number() OVER (PARTITION BY market, month ORDER BY median_value DESC, source_id))::INT
           AS place,
       source_id, bars, median_value
FROM (SELECT market, source_id, date_trunc('month', date)::DATE AS month, count(*) AS bars,
             list_sort(list(close * volume))[(count(*) + 1) // 2] AS median_value
      FROM ({CURRENT_BARS_SQL}) WHERE close > 0 AND isfinite(close) AND volume >= 0
      GROUP BY ALL HAVING bars >= 10)
QUALIFY place <= 25"""


def survivorship_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare an equal-weight index of all instruments with one of only those still active."""
    bars_df, instruments_df = read_inputs(spark, data_dir, "stored_bars", "instruments")
    return portfolios.compute_survivorship_index(bars_df, instruments_df)


SURVIVORSHIP_INDEX_SQL = f"""
SELECT *, 100 * product(1 + mean_ret) OVER so_far AS index_level,
       100 * product(1 + coalesce(survivor_ret, 0)) OVER so_far AS survivor_level
FROM (SELECT market, date, count(*) AS members, count(*) FILTER (is_active) AS survivors,
             avg(ret) AS mean_ret, avg(ret) FILTER (is_active) AS survivor_ret
      FROM ({TRUSTED_RETURNS_SQL}) JOIN instruments USING (market, source_id) GROUP BY ALL)
WINDOW so_far AS (PARTITION BY market ORDER BY date)"""


def watchlist_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily equal-weight return of each watchlist."""
    return portfolios.compute_watchlist_returns(
        *read_inputs(spark, data_dir, "stored_bars", "watchlists")
    )


WATCHLIST_RETURNS_SQL = f"""
SELECT list_name, date, members, count(*) AS priced, count(*) FILTER (ret > 0) AS advancers,
       avg(ret) AS mean_ret
FROM (SELECT list_name, count(DISTINCT ticker) AS members, list(ticker) AS tickers
      FROM watchlists GROUP BY ALL)
JOIN ({TRUSTED_RETURNS_SQL}) ON members = 0 OR list_contains(tickers, source_id)
WHERE market = 'us' GROUP BY ALL"""


def cross_market_beta(
    spark: SparkSession, data_dir: str, benchmark: str = INDEX_FUND
) -> DataFrame:
    """Compute each instrument's beta and correlation to a US benchmark, without look-ahead bias."""
    return portfolios.compute_benchmark_betas(
        read_input(spark, data_dir, "stored_bars"), benchmark
    )


BENCHMARK_BETAS_SQL = f"""
WITH moves AS (SELECT *, date - if(market = 'us', 0, 1) AS known FROM ({TRUSTED_RETURNS_SQL}))
SELECT r.market, r.source_id, count(*) AS pairs,
       CASE WHEN min(b.ret) = max(b.ret) THEN NULL WHEN min(r.ret) = max(r.ret) THEN 0
            ELSE regr_slope(r.ret, b.ret) END AS beta,
       if(min(b.ret) < max(b.ret) AND min(r.ret) < max(r.ret), corr(r.ret, b.ret), NULL)
           AS correlation
FROM moves r
ASOF JOIN (FROM moves WHERE market = 'us' AND source_id = '{INDEX_FUND}') b ON r.known >= b.date
WHERE r.date - b.date <= if(r.market = 'us', 0, 7)
GROUP BY ALL HAVING pairs >= 20"""


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily return quantiles per market and month, for tuning the spike threshold."""
    return returns.compute_return_quantiles(read_input(spark, data_dir, "stored_bars"))


def clipped_return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each instrument's outlier returns, using iterative sigma clipping to avoid masking."""
    return outliers.find_return_outliers(read_input(spark, data_dir, "stored_bars"))


CLIPPED_OUTLIERS_SQL = f"""
WITH RECURSIVE passes AS (
    SELECT market, source_id, date, ret, 0 AS removed_in, 0::DOUBLE AS z_score, true AS goes_on
    FROM ({DAILY_RETURNS_SQL})
    UNION ALL
    SELECT *, max(abs(z)) OVER (PARTITION BY market, source_id) > 5
    FROM (SELECT market, source_id, date, ret, removed_in + 1,
                 (ret - avg(ret) OVER own) / stddev_samp(ret) OVER own AS z
          FROM passes WHERE goes_on AND abs(z_score) <= 5
          WINDOW own AS (PARTITION BY market, source_id)
          QUALIFY count(*) OVER own >= 30 AND min(ret) OVER own < max(ret) OVER own)
)
SELECT * EXCLUDE (goes_on) FROM passes WHERE abs(z_score) > 5"""


def alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group a company's IDs across ticker changes so that backtests do not double-count it."""
    return aliases.find_alias_groups(read_input(spark, data_dir, "stored_bars"))


ALIAS_GROUPS_SQL = f"""
WITH RECURSIVE usable AS (
    FROM ({CURRENT_BARS_SQL})
    WHERE open > 0 AND high > 0 AND low > 0 AND close > 0 AND volume > 0
      AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
),
linked AS MATERIALIZED (
    SELECT market, a.source_id, b.source_id AS partner
    FROM usable a JOIN usable b USING (market, date, open, high, low, close, volume)
    WHERE a.source_id <> b.source_id GROUP BY ALL HAVING count(*) >= 5
),
reached AS (
    FROM linked
    UNION
    SELECT r.market, r.source_id, l.partner
    FROM reached r JOIN linked l ON l.market = r.market AND l.source_id = r.partner
)
SELECT * FROM (SELECT market, source_id, min(partner) AS group_id, count(*) AS group_size
               FROM reached GROUP BY ALL)
JOIN (SELECT market, source_id, count(*) AS links FROM linked GROUP BY ALL)
    USING (market, source_id)"""
