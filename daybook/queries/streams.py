"""Queries that replay archived tables through streaming jobs in micro-batches, with a restart."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from daybook.monitoring.store_health import with_stored_bar_counts
from daybook.plans.load import LoadSettings
from daybook.queries.common import (
    BAR_COLUMNS_SQL,
    is_session_sql,
    create_scratch_store,
    read_input,
    read_inputs,
)
from daybook.queries.ingestion import (
    CALL_ERRORS_SQL,
    KRX_BARS_ADJUSTED_AS_RAW_SQL,
    US_BARS_SQL,
)
from daybook.queries.loads import VALID_DAILY_KRX_SQL
from daybook.queries.universe import WATCHED_US_STATES_SQL, last_state_sql
from daybook.queries.validation import (
    NEWEST_VALID_BARS_SQL,
    failures_sql,
    valid_bars_sql,
)
from daybook.runtime import broadcast_days, run_concurrently
from daybook.schemas import INSTRUMENT_KEY, MARKET_DAY_KEY
from daybook.streaming import ingest, spikes, tallies, us_market
from daybook.streaming.playback import play_back


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw bars into an empty store and return the stored bars with delivery numbers."""
    store = create_scratch_store(spark, data_dir)
    start_job = partial(ingest.start_delivery_ingest, store=store)
    play_back(read_input(spark, data_dir, "raw_bars"), "seq", start_job)
    bars = store.bars.read()
    deliveries = broadcast_days(store.deliveries.read())
    return bars.join(deliveries, MARKET_DAY_KEY).select(*bars.columns, "delivery")


DELIVERED_BARS_SQL = (
    f"SELECT {BAR_COLUMNS_SQL}, run_date, delivery FROM ({NEWEST_VALID_BARS_SQL})"
)


def stream_krx_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream KRX price records into an empty store and return the stored bars."""
    krx_prices, holidays = read_inputs(spark, data_dir, "krx_prices", "market_holidays")
    store = create_scratch_store(spark, data_dir)
    play_back(
        krx_prices,
        "seq",
        partial(ingest.start_krx_ingest, store=store, holidays=holidays),
    )
    return store.bars.read()


KRX_SESSION_BARS_SQL = f"""
SELECT {BAR_COLUMNS_SQL}, run_date FROM ({VALID_DAILY_KRX_SQL}) b
WHERE {is_session_sql("b.market", "b.run_date")}"""


def stream_us_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream US API responses into an empty store and return the stored bars."""
    us_responses, holidays = read_inputs(
        spark, data_dir, "us_responses", "market_holidays"
    )
    store = create_scratch_store(spark, data_dir)
    play_back(
        us_responses,
        "seq",
        partial(us_market.start_us_ingest, store=store, holidays=holidays),
    )
    return store.bars.read()


_US_ARRIVALS_SQL = f"SELECT *, position AS seq FROM ({US_BARS_SQL})"
US_SESSION_BARS_SQL = f"""
SELECT {BAR_COLUMNS_SQL}, run_date FROM ({valid_bars_sql(_US_ARRIVALS_SQL)}) b
WHERE {is_session_sql("b.market", "b.run_date")}"""


def stream_run_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both markets' prices into one store and return its manifests with bar counts."""
    table_names = "krx_prices", "us_responses", "market_holidays"
    krx_prices, us_responses, holidays = read_inputs(spark, data_dir, *table_names)
    store = create_scratch_store(spark, data_dir)
    store.use_buckets(us_market.DEFAULT_BUCKETS)
    job_kwargs = {"store": store, "holidays": holidays}
    run_concurrently(
        spark,
        lambda: play_back(
            krx_prices, "seq", partial(ingest.start_krx_ingest, **job_kwargs)
        ),
        lambda: play_back(
            us_responses, "seq", partial(us_market.start_us_ingest, **job_kwargs)
        ),
    )
    manifest_columns = "status", "fetched_count", "quarantined_count", "files_written"
    return with_stored_bar_counts(
        store.run_history().select(*MARKET_DAY_KEY, *manifest_columns),
        store.bars.read(),
    )


_STREAMED_BARS_SQL = f"""
(SELECT *, date AS run_date FROM ({KRX_BARS_ADJUSTED_AS_RAW_SQL}))
UNION ALL BY NAME ({_US_ARRIVALS_SQL})"""
STREAMED_MANIFESTS_SQL = f"""
WITH fetched AS MATERIALIZED ({_STREAMED_BARS_SQL}),
everything AS (
    SELECT 'krx' AS market, run_date, 'landed' AS kind FROM krx_prices
    UNION ALL SELECT 'us', run_date, 'landed' FROM us_responses
    UNION ALL SELECT market, run_date, 'fetched' FROM fetched
    UNION ALL SELECT market, run_date, 'rejected' FROM ({failures_sql("FROM fetched")})
    UNION ALL SELECT market, run_date, 'stored' FROM ({valid_bars_sql("FROM fetched")})
    UNION ALL SELECT market, date, 'failed' FROM ({CALL_ERRORS_SQL}) WHERE market = 'us'
)
SELECT market, run_date, 'success' AS status, count(*) FILTER (kind = 'fetched') AS fetched_count,
       count(*) FILTER (kind = 'rejected') AS quarantined_count,
       if(bool_or(kind IN ('rejected', 'failed')), ['ohlcv', 'quarantine'], ['ohlcv'])
           AS files_written,
       count(*) FILTER (kind = 'stored') AS bars
FROM everything d WHERE {is_session_sql("d.market", "d.run_date")} GROUP BY market, run_date"""


def stream_watchlist_run(
    spark: SparkSession, data_dir: str, list_name: str = "core"
) -> DataFrame:
    """Stream US listings and API responses into an empty store restricted to one watchlist. Return
    the stored bars with `is_active` and `first_seen` from the final instrument master.
    """
    inputs = {
        name: read_input(spark, data_dir, name) for name in ("listings", "us_responses")
    }
    store = create_scratch_store(spark, data_dir)
    settings = LoadSettings(list_name=list_name)
    start_job = partial(
        us_market.start_us_market, store=store, data_dir=data_dir, settings=settings
    )
    play_back(inputs, "seq", start_job)
    bars = store.bars.read()
    status_columns = ["is_active", "first_seen"]
    master = store.instruments.read().select(*INSTRUMENT_KEY, *status_columns)
    return bars.join(master, INSTRUMENT_KEY, "left").select(
        *bars.columns, *status_columns
    )


WATCHED_US_BARS_SQL = f"""
WITH watched AS MATERIALIZED ({WATCHED_US_STATES_SQL})
SELECT {BAR_COLUMNS_SQL}, run_date, is_active, first_seen
FROM ({US_SESSION_BARS_SQL})
SEMI JOIN (FROM watched WHERE is_active) USING (market, run_date, source_id)
JOIN (SELECT market, source_id, is_active, first_seen FROM ({last_state_sql("FROM watched")}))
    USING (market, source_id)"""


def stream_instrument_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream listings into the existing instrument master and return the updated master."""
    store = create_scratch_store(spark, data_dir, "instruments")
    start_job = partial(ingest.start_master_upkeep, store=store, data_dir=data_dir)
    play_back(read_input(spark, data_dir, "listings"), "seq", start_job)
    return store.instruments.read()


def stream_price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored bars and return the price spike warnings remaining after the last batch."""
    store = create_scratch_store(spark, data_dir)
    start_job = partial(spikes.start_spike_watch, store=store)
    play_back(read_input(spark, data_dir, "stored_bars"), "fetched_at", start_job)
    return store.spikes.read().drop("month")


def stream_quarantine_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the quarantine log and return failure counts per run, stage and error type."""
    store = create_scratch_store(spark, data_dir)
    start_job = partial(tallies.start_failure_tally, store=store)
    play_back(read_input(spark, data_dir, "quarantine_log"), "created_at", start_job)
    return store.failure_tallies.read().drop("month")


FAILURE_TALLIES_SQL = """
SELECT market, run_date, stage, error_type, count(*) AS entries,
       count(DISTINCT source_id) AS instruments, max(created_at) AS last_logged
FROM quarantine_log GROUP BY ALL"""


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream US API responses and return call counts by outcome for each 15-minute window."""
    store = create_scratch_store(spark, data_dir)
    start_job = partial(tallies.start_fetch_health, store=store)
    play_back(read_input(spark, data_dir, "us_responses"), "seq", start_job)
    return store.fetch_health.read().drop("month")


FETCH_HEALTH_SQL = """
SELECT to_timestamp(floor(epoch(fetched_at) / 900) * 900) AS window_start, count(*) AS calls,
       count(*) FILTER (status = 200) AS ok, count(*) FILTER (status = 429) AS throttled,
       count(*) FILTER (status IS NULL) AS no_reply,
       count(*) FILTER (status NOT IN (200, 429)) AS other_errors,
       count(*) FILTER (attempt > 1) AS retries
FROM us_responses GROUP BY ALL"""
