"""Queries that write, refresh and recover a store, and load or derive corporate actions."""

from pyspark.sql import DataFrame, SparkSession

from daybook import schemas
from daybook.markets import MarketDay
from daybook.monitoring.store_health import (
    compute_control_totals,
    with_stored_bar_counts,
)
from daybook.operators.calendar import filter_to_market_days
from daybook.plans import derived
from daybook.plans.refresh import apply_deliveries, recover_incomplete_runs
from daybook.queries.common import (
    BAR_COLUMNS_SQL,
    CURRENT_BARS_SQL,
    HISTORY_WINDOW_SQL,
    PROVIDER_SQL,
    create_scratch_store,
    read_input,
    raise_on_unexpected_failures,
)
from daybook.queries.validation import (
    NEWEST_DELIVERIES_SQL,
    NEWEST_VALID_BARS_SQL,
    failures_sql,
)
from daybook.runtime import create_local_table
from daybook.schemas import MARKET_DAY_KEY
from daybook.sources.manifests import parse_manifests


def write_bar_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all bars, overwrite each market's last day like a rerun, and return control totals."""
    store = create_scratch_store(spark, data_dir, "stored_bars")
    last_days = [
        MarketDay(*partition) for partition in dict(store.bars.partitions()).items()
    ]
    store.bars.replace(
        filter_to_market_days(read_input(spark, data_dir, "stored_bars"), last_days)
    )
    return compute_control_totals(store.bars.read())


BAR_INVENTORY_SQL = """
SELECT market, run_date, count(*) AS bars, count(DISTINCT source_id) AS instruments,
       count(*) FILTER (date <> run_date) AS off_date, count(adj_close) AS adjusted,
       min(source_id) AS first_id, max(source_id) AS last_id, sum(volume)::BIGINT AS volume
FROM stored_bars GROUP BY ALL"""


def refresh_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each re-fetched market-day with its latest delivery and return all stored bars."""
    store = create_scratch_store(spark, data_dir, "stored_bars")
    raise_on_unexpected_failures(
        apply_deliveries(store, read_input(spark, data_dir, "raw_bars"))
    )
    return store.bars.read()


REFRESHED_BARS_SQL = f"""
SELECT * FROM stored_bars ANTI JOIN raw_bars USING (market, run_date)
UNION ALL
SELECT {BAR_COLUMNS_SQL}, run_date FROM ({NEWEST_VALID_BARS_SQL})"""


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the JSON run manifests into a typed table, including legacy and malformed records."""
    return parse_manifests(read_input(spark, data_dir, "run_manifests"))


def _manifest_value_sql(
    key: str, json_types: str, sql_type: str, condition: str = "true"
) -> str:
    value_sql = f"json_extract_string(record, '$.{key}')"
    return f"""CASE WHEN json_type(record, '$.{key}') IN ({json_types})
        AND {condition.replace("VALUE", value_sql)} THEN TRY_CAST({value_sql} AS {sql_type}) END"""


_HAS_OFFSET_SQL = (
    r"regexp_matches(VALUE, 'T\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)$')"
)
_ONLY_STRINGS_SQL = (
    "list_has_all(['VARCHAR'], json_type(TRY_CAST(VALUE AS JSON), '$[*]'))"
)
_TEXT = "'VARCHAR'"
_WHOLE = "'BIGINT', 'UBIGINT'"
_LIST = "'ARRAY'"
_JSON_NUMBER_TYPES = f"{_WHOLE}, 'DOUBLE'"
RUN_HISTORY_SQL = f"""
SELECT market, run_date, coalesce(json_type(record) = 'OBJECT', false) AS readable,
    {_manifest_value_sql("status", _TEXT, "VARCHAR")} AS status,
    {_manifest_value_sql("started_at", _TEXT, "TIMESTAMPTZ", _HAS_OFFSET_SQL)} AS started_at,
    {_manifest_value_sql("finished_at", _TEXT, "TIMESTAMPTZ", _HAS_OFFSET_SQL)} AS finished_at,
    {_manifest_value_sql("duration_seconds", _JSON_NUMBER_TYPES, "DOUBLE")} AS duration_seconds,
    {_manifest_value_sql("universe_size", _WHOLE, "BIGINT")} AS universe_size,
    {_manifest_value_sql("fetched_count", _WHOLE, "BIGINT")} AS fetched_count,
    {_manifest_value_sql("quarantined_count", _WHOLE, "BIGINT")} AS quarantined_count,
    {_manifest_value_sql("skipped_count", _WHOLE, "BIGINT")} AS skipped_count,
    {_manifest_value_sql("files_written", _LIST, "JSON", _ONLY_STRINGS_SQL)}::VARCHAR[]
        AS files_written,
    {_manifest_value_sql("errors", _LIST, "JSON", _ONLY_STRINGS_SQL)}::VARCHAR[] AS errors
FROM (SELECT *, TRY_CAST(body AS JSON) AS record FROM run_manifests)"""


def refresh_run_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a store and return all manifests with a `refreshed` flag and stored bar counts."""
    store = create_scratch_store(spark, data_dir, "stored_bars", "run_manifests")
    runs = apply_deliveries(store, read_input(spark, data_dir, "raw_bars"))
    rows = [(run.market, run.date, True) for run in runs]
    refreshed_days = create_local_table(
        spark, rows, schemas.table(schemas.MARKET_DAY, refreshed=schemas.BOOLEAN)
    )
    manifests = (
        store.run_history().join(refreshed_days, MARKET_DAY_KEY, "left").fillna(False)
    )
    manifest_columns = (
        "readable",
        "status",
        "fetched_count",
        "quarantined_count",
        "files_written",
        "errors",
    )
    return with_stored_bar_counts(
        manifests.select(*refreshed_days.columns, *manifest_columns), store.bars.read()
    )


REFRESHED_MANIFESTS_SQL = f"""
WITH delivered AS (
    SELECT market, run_date, count(*) FILTER (fetched) AS fetched_count,
           count(*) FILTER (NOT fetched) AS quarantined_count
    FROM (SELECT market, run_date, true AS fetched FROM ({NEWEST_DELIVERIES_SQL})
          UNION ALL SELECT market, run_date, false FROM ({failures_sql(NEWEST_DELIVERIES_SQL)}))
    GROUP BY ALL
),
records AS (
    SELECT market, run_date, false AS refreshed, readable, status, fetched_count, quarantined_count,
           files_written, errors
    FROM ({RUN_HISTORY_SQL}) ANTI JOIN delivered USING (market, run_date)
    UNION ALL
    SELECT market, run_date, true, true, 'success', fetched_count, quarantined_count,
           if(quarantined_count > 0, ['ohlcv', 'quarantine'], ['ohlcv']), []
    FROM delivered
)
SELECT records.*, coalesce(stored, 0) AS bars
FROM records
LEFT JOIN (SELECT market, run_date, count(*) AS stored FROM ({REFRESHED_BARS_SQL}) GROUP BY ALL)
    USING (market, run_date)"""


def recover_failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun market-days that have no successful manifest and report the action taken per day."""
    store = create_scratch_store(
        spark, data_dir, "stored_bars", "quarantine_log", "run_manifests"
    )
    return recover_incomplete_runs(store, read_input(spark, data_dir, "raw_bars"))


RECOVERY_REPORT_SQL = f"""
WITH everything AS (
    SELECT market, run_date, 'bar' AS kind FROM stored_bars
    UNION ALL SELECT market, run_date, 'entry' FROM quarantine_log
    UNION ALL SELECT market, run_date, 'landed' FROM raw_bars
    UNION ALL SELECT market, run_date, if(status = 'success', 'finished', 'unfinished')
              FROM ({RUN_HISTORY_SQL})
    UNION ALL SELECT market, run_date, 'new bar' FROM ({NEWEST_VALID_BARS_SQL})
    UNION ALL SELECT market, run_date, 'new entry' FROM ({failures_sql(NEWEST_DELIVERIES_SQL)})
)
SELECT market, run_date,
       CASE WHEN bool_or(kind = 'finished') THEN 'kept' WHEN bool_or(kind = 'landed') THEN 'rerun'
            ELSE 'no_input' END AS action,
       count(*) FILTER (kind = 'bar') AS bars_before,
       if(action = 'rerun', count(*) FILTER (kind = 'new bar'), bars_before) AS bars_after,
       if(action = 'rerun', count(*) FILTER (kind = 'new entry'), count(*) FILTER (kind = 'entry'))
           AS quarantined_after
FROM everything GROUP BY market, run_date"""


def load_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write provider-reported dividends as is, by run date, and read them back."""
    store = create_scratch_store(spark, data_dir)
    derived.store_notified_dividends(
        store, read_input(spark, data_dir, "corporate_actions")
    )
    return store.dividends.read()


NOTIFIED_DIVIDENDS_SQL = f"""
SELECT source_id, ticker, ex_date, amount, currency, market, {PROVIDER_SQL} AS source,
       fetched_at, run_date
FROM corporate_actions WHERE kind = 'dividend'"""


def load_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write provider-reported splits as is, by run date, and read them back."""
    store = create_scratch_store(spark, data_dir)
    derived.store_notified_splits(
        store, read_input(spark, data_dir, "corporate_actions")
    )
    return store.splits.read()


NOTIFIED_SPLITS_SQL = f"""
SELECT source_id, ticker, ex_date AS date, ratio_from, ratio_to, market, {PROVIDER_SQL} AS source,
       fetched_at, run_date
FROM corporate_actions WHERE kind = 'split'"""


def derive_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer splits from changes in the ratio of adjusted to raw volume, and store them."""
    bars = read_input(spark, data_dir, "stored_bars")
    return derived.store_derived_splits(
        create_scratch_store(spark, data_dir), bars
    ).drop("fetched_at")


DERIVED_SPLITS_SQL = f"""
SELECT market, source_id, ticker, date, lag(date) OVER history AS prev_date,
       1::DOUBLE AS ratio_from,
       lag(adj_volume / volume) OVER history / (adj_volume / volume) AS ratio_to
FROM ({CURRENT_BARS_SQL}) WHERE volume > 0 AND adj_volume > 0
{HISTORY_WINDOW_SQL}
QUALIFY ratio_to < 0.95::DOUBLE OR ratio_to > 1.05::DOUBLE"""


def derive_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer cash dividends from changes in the ratio of adjusted to raw close, and store them."""
    bars = read_input(spark, data_dir, "stored_bars")
    return derived.store_derived_dividends(
        create_scratch_store(spark, data_dir), bars
    ).drop("fetched_at")


DERIVED_DIVIDENDS_SQL = f"""
WITH steps AS (
    SELECT *, adj_close / close AS f, lag(adj_close / close) OVER history AS prev_f,
           lag(close) OVER history AS prev_close,
           lag(adj_volume / volume) OVER history / (adj_volume / volume) AS shares
    FROM ({CURRENT_BARS_SQL})
    WHERE close > 0 AND isfinite(close) AND adj_close > 0 AND isfinite(adj_close)
      AND volume > 0 AND adj_volume > 0
    {HISTORY_WINDOW_SQL}
),
payouts AS (
    SELECT *, if(shares BETWEEN 0.95::DOUBLE AND 1.05::DOUBLE, 1, shares) AS s,
           1 - s * prev_f / f AS payout
    FROM steps
)
SELECT market, source_id, ticker, date AS ex_date, prev_close / s * payout AS amount, payout,
       CASE market WHEN 'krx' THEN 'KRW' WHEN 'us' THEN 'USD' END AS currency
FROM payouts WHERE payout > 0.002::DOUBLE"""
