"""Queries that parse landed provider data into the canonical schema."""

from pyspark.sql import DataFrame, SparkSession

from daybook.operators.adjustments import (
    copy_raw_to_adjusted,
    join_provider_adjustments,
)
from daybook.operators.normalize import normalize_deliveries
from daybook.operators.validation import pick_survivors
from daybook.queries.common import (
    BAR_COLUMNS_SQL,
    PROVIDER_SQL,
    read_input,
    read_inputs,
)
from daybook.schemas import ADJUSTED_VALUES, BAR, RAW_VALUES
from daybook.sources import krx, us


def _numbers_sql(texts: dict[str, str]) -> str:
    """Build a SELECT list that parses each price or volume column from its string expression."""
    numeric_pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"

    def parse_number_sql(name: str, expr: str) -> str:
        as_double = f"TRY_CAST({expr} AS DOUBLE)"
        as_decimal = f"TRY_CAST(trim({expr}) AS DECIMAL(38, 18))"
        cast_expr = (
            f"CASE WHEN {as_decimal} = trunc({as_decimal}) THEN TRY_CAST({as_decimal} AS BIGINT) END"
            if name.endswith("volume")
            else f"CASE WHEN isfinite({as_double}) THEN {as_double} END"
        )
        return f"CASE WHEN regexp_full_match({expr}, '{numeric_pattern}') THEN {cast_expr} END AS {name}"

    return ",\n".join(parse_number_sql(name, expr) for name, expr in texts.items())


def normalize_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw bars and cast them to canonical types. Unparseable values become null."""
    return normalize_deliveries(read_input(spark, data_dir, "raw_bars").distinct())


TYPED_BARS_SQL = rf"""
SELECT seq, run_date, delivery, source_id, ticker,
       CASE WHEN regexp_full_match(trim(r.date), '\d{{8}}')
            THEN try_strptime(trim(r.date), '%Y%m%d')::DATE
            WHEN regexp_matches(trim(r.date), '^\d{{4}}-\d\d-\d\d([T ]|$)')
            THEN TRY_CAST(trim(r.date)[:10] AS DATE) END AS date,
       {_numbers_sql({name: f"r.{name}" for name in RAW_VALUES + ADJUSTED_VALUES})},
       market, {PROVIDER_SQL} AS source, fetched_at
FROM (SELECT DISTINCT * FROM raw_bars) r"""


def ingest_krx_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each KRX price file line into an unvalidated bar, matching columns by header."""
    return krx.parse_price_bars(read_input(spark, data_dir, "krx_prices")).drop(
        "run_date"
    )


_KRX_FIELDS = {
    name: f"fields[list_position(headers, '{header}')]"
    for name, header in krx.VALUE_HEADERS.items()
}
KRX_BARS_SQL = f"""
SELECT seq, nullif(fields[coalesce(list_position(headers, '티커'), 1)], '') AS source_id,
       source_id AS ticker, run_date AS date, {_numbers_sql(_KRX_FIELDS)},
       NULL::DOUBLE AS adj_open, NULL::DOUBLE AS adj_high, NULL::DOUBLE AS adj_low,
       NULL::DOUBLE AS adj_close, NULL::BIGINT AS adj_volume,
       'krx' AS market, 'pykrx' AS source, fetched_at
FROM (SELECT *, split(header_line, ',') AS headers, split(data_line, ',') AS fields
      FROM krx_prices)"""


def ingest_krx_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return provider-adjusted prices from the latest API call for each KRX ticker and date."""
    adjusted_prices = krx.extract_adjusted_prices(
        read_input(spark, data_dir, "krx_adjusted")
    )
    return adjusted_prices.drop("market", "run_date")


_LAST_CALL_SQL = (
    "QUALIFY row_number() OVER (PARTITION BY run_date, ticker ORDER BY seq DESC) = 1"
)
KRX_ADJUSTED_PRICES_SQL = f"""
SELECT ticker AS source_id, run_date AS date,
       if(isfinite(bars[1].open), bars[1].open, NULL) AS adj_open,
       if(isfinite(bars[1].high), bars[1].high, NULL) AS adj_high,
       if(isfinite(bars[1].low), bars[1].low, NULL) AS adj_low,
       if(isfinite(bars[1].close), bars[1].close, NULL) AS adj_close,
       bars[1].volume AS adj_volume
FROM (FROM krx_adjusted {_LAST_CALL_SQL})
WHERE error IS NULL AND len(bars) > 0"""


def fill_adjusted_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KRX bars with adjusted values copied from raw, as a daily run validates them."""
    return copy_raw_to_adjusted(ingest_krx_bars(spark, data_dir))


KRX_BARS_ADJUSTED_AS_RAW_SQL = f"""
SELECT * REPLACE (open AS adj_open, high AS adj_high, low AS adj_low, close AS adj_close,
                  volume AS adj_volume)
FROM ({KRX_BARS_SQL})"""


def merge_raw_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the latest bar per KRX ticker and date to the provider's adjusted values.
    Unmatched bars get null adjusted values. Rows without a ticker are not deduplicated.
    """
    price_lines, adjusted_calls = read_inputs(
        spark, data_dir, "krx_prices", "krx_adjusted"
    )
    merged = join_provider_adjustments(
        pick_survivors(krx.parse_price_bars(price_lines)),
        krx.extract_adjusted_prices(adjusted_calls),
    )
    return merged.select("seq", *BAR.names)


KRX_BARS_ADJUSTED_BY_PROVIDER_SQL = f"""
SELECT seq, {BAR_COLUMNS_SQL}
FROM (SELECT * EXCLUDE (adj_open, adj_high, adj_low, adj_close, adj_volume) FROM ({KRX_BARS_SQL})
      QUALIFY source_id IS NULL OR seq = max(seq) OVER (PARTITION BY source_id, date))
LEFT JOIN ({KRX_ADJUSTED_PRICES_SQL}) USING (source_id, date)"""


def ingest_us_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the latest response per ticker and run date into unvalidated bars, skipping
    failed or malformed responses."""
    return us.extract_response_bars(
        us.parse_responses(read_input(spark, data_dir, "us_responses"))
    )


US_REPLIES_SQL = rf"""
WITH parsed AS (
    SELECT *, TRY_CAST(body AS JSON) AS document FROM us_responses {_LAST_CALL_SQL}
)
SELECT *, json_extract(document, '$[*]') AS elements,
       coalesce(status = 200 AND json_type(document) = 'ARRAY' AND len(elements) = len(list_filter(
           elements,
           lambda e: list_has_all(json_keys(e), ['open', 'high', 'low', 'close', 'volume'])
                 AND regexp_matches(json_extract_string(e, '$.date'), '^\d{{4}}-\d\d-\d\d')
                 AND TRY_CAST(json_extract_string(e, '$.date')[:10] AS DATE) IS NOT NULL
       )), false) AS good
FROM parsed"""

_US_FIELDS = {
    name: f"json_extract_string(element, '$.{us.ADJUSTED_KEYS.get(name, name)}')"
    for name in RAW_VALUES + ADJUSTED_VALUES
}
US_BARS_SQL = f"""
SELECT run_date, position::INT AS position, ticker AS source_id, ticker,
       TRY_CAST(json_extract_string(element, '$.date')[:10] AS DATE) AS date,
       {_numbers_sql(_US_FIELDS)}, 'us' AS market, 'tiingo' AS source, fetched_at
FROM (SELECT run_date, ticker, fetched_at,
             unnest(elements) AS element, unnest(range(len(elements))) AS position
      FROM ({US_REPLIES_SQL}) WHERE good)"""


def ingest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a quarantine entry for each market, ticker and date whose latest API call failed."""
    us_errors = us.extract_response_errors(
        us.parse_responses(read_input(spark, data_dir, "us_responses"))
    )
    krx_errors = krx.extract_adjusted_call_errors(
        read_input(spark, data_dir, "krx_adjusted")
    )
    return us_errors.unionByName(krx_errors).drop("run_date")


CALL_ERRORS_SQL = f"""
WITH failed AS (
    SELECT 'us' AS market, ticker, run_date, coalesce(
        error,
        CASE WHEN status IS NULL THEN 'no reply'
             WHEN status <> 200 THEN 'HTTP status ' || status
             ELSE 'the body is not a JSON array of complete bars' END) AS error
    FROM ({US_REPLIES_SQL}) WHERE NOT good
    UNION ALL
    SELECT 'krx', ticker, run_date, error
    FROM (FROM krx_adjusted {_LAST_CALL_SQL}) WHERE error IS NOT NULL
)
SELECT ticker AS source_id, ticker, market, run_date AS date,
       'ingestion' AS stage, 'api_error' AS error_type, error AS error_detail
FROM failed"""
