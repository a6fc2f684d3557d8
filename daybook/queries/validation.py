"""Validation queries for raw text bars. A run is one delivery of one market-day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.monitoring import deliveries
from daybook.operators.normalize import normalize_deliveries
from daybook.operators.validation import (
    check_bars,
    build_quarantine_entries,
    filter_valid_bars,
    validate,
)
from daybook.queries.common import read_input
from daybook.queries.ingestion import TYPED_BARS_SQL
from daybook.runtime import materialize, new_scratch_path
from daybook.schemas import DELIVERY_KEY

# (rule code, failure condition, quarantine log message), in order of precedence.
_RULES_SQL = [
    (
        "V1",
        "open <= 0 OR high <= 0 OR low <= 0 OR close <= 0",
        "V1: Non-positive price",
    ),
    ("V2", "high < low", "V2: high < low"),
    ("V3", "high < open OR high < close", "V3: high < open or close"),
    ("V4", "low > open OR low > close", "V4: low > open or close"),
    ("V5", "volume < 0", "V5: Negative volume"),
    ("A1", "adj_close <= 0", "Adj: adj_close <= 0"),
    ("A2", "adj_close IS NOT NULL AND adj_high < adj_low", "Adj: adj_high < adj_low"),
]


def _read_typed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_deliveries(read_input(spark, data_dir, "raw_bars"))


def _checked_bars_sql(bars: str, run: str) -> str:
    """Build SQL adding each row's first failed rule number and whether deduplication keeps it."""
    when_clauses = " ".join(
        f"WHEN {rule[1]} THEN {rule_number}"
        for rule_number, rule in enumerate(_RULES_SQL, 1)
    )
    return f"""
    SELECT *, CASE {when_clauses} END AS broken,
           source_id IS NOT NULL AND date IS NOT NULL AS keyed,
           seq = max(seq) OVER (PARTITION BY {run}, source_id, date) AS survives
    FROM ({bars})"""


def valid_bars_sql(bars: str, run: str = "market, run_date") -> str:
    """Build SQL selecting the valid, deduplicated rows of the `bars` query."""
    return f"""
    SELECT * EXCLUDE (broken, keyed, survives) FROM ({_checked_bars_sql(bars, run)})
    WHERE keyed AND survives AND broken IS NULL AND volume IS NOT NULL"""


def failures_sql(bars: str, run: str = "market, run_date") -> str:
    """Build SQL selecting the quarantined rows of the `bars` query, with errors and `rule`."""
    rule_codes, _, error_details = map(list, zip(*_RULES_SQL))
    return f"""
    SELECT *, 'validation' AS stage,
           if(broken IS NULL, 'missing_data', 'validation_failed') AS error_type,
           {error_details}[broken] AS error_detail, {rule_codes}[broken] AS rule
    FROM ({_checked_bars_sql(bars, run)})
    WHERE NOT keyed OR broken <= 5 OR (survives AND (broken IS NOT NULL OR volume IS NULL))
    QUALIFY NOT keyed OR 1 = row_number() OVER (
        PARTITION BY {run}, source_id, date ORDER BY broken NULLS LAST, seq)"""


def validate_bars(
    spark: SparkSession, data_dir: str, rejects_dir: str | None = None
) -> DataFrame:
    """Return the valid bars of every delivery. Write quarantine entries for rejected bars to
    `rejects_dir`, which must not exist yet and defaults to a new scratch directory."""
    checked_bars = materialize(
        check_bars(_read_typed_bars(spark, data_dir), DELIVERY_KEY), "checked"
    )
    entries = build_quarantine_entries(checked_bars, DELIVERY_KEY).withColumn(
        "created_at", F.current_timestamp()
    )
    entries.write.parquet(rejects_dir or new_scratch_path(spark, "quarantine"))
    return filter_valid_bars(checked_bars)


VALID_BARS_SQL = valid_bars_sql(TYPED_BARS_SQL, "market, run_date, delivery")

NEWEST_DELIVERIES_SQL = f"""
FROM ({TYPED_BARS_SQL}) QUALIFY delivery = max(delivery) OVER (PARTITION BY market, run_date)"""

NEWEST_VALID_BARS_SQL = valid_bars_sql(NEWEST_DELIVERIES_SQL)


def quarantine_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one entry per failed (delivery, instrument, date), with the first rule it violated."""
    return validate(_read_typed_bars(spark, data_dir), DELIVERY_KEY).quarantined


QUARANTINE_ENTRIES_SQL = f"""
SELECT seq, run_date, delivery, source_id, ticker, market, date, stage, error_type, error_detail
FROM ({failures_sql(TYPED_BARS_SQL, "market, run_date, delivery")})"""


def validation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivery's rows by validation outcome."""
    return deliveries.count_validation_outcomes(_read_typed_bars(spark, data_dir))


VALIDATION_COUNTS_SQL = f"""
SELECT market, run_date, delivery, count(*) AS fetched,
       count(*) FILTER (date IS DISTINCT FROM run_date) AS off_date,
       count(*) FILTER (NOT keyed) AS unkeyed,
       count(*) FILTER (keyed AND NOT survives) AS superseded,
       count(*) FILTER (keyed AND survives AND (broken IS NOT NULL OR volume IS NULL)) AS rejected,
       count(*) FILTER (keyed AND survives AND broken IS NULL AND volume IS NOT NULL) AS valid
FROM ({_checked_bars_sql(TYPED_BARS_SQL, "market, run_date, delivery")})
GROUP BY ALL"""


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per raw bar and violated rule, including the bar's prices."""
    return deliveries.find_rule_violations(_read_typed_bars(spark, data_dir))


RULE_VIOLATIONS_SQL = f"""
SELECT seq, rule, if(rule = 'V6', 'warning', 'quarantine') AS severity, market, run_date,
       source_id, date, open, high, low, close, volume, adj_high, adj_low, adj_close
FROM (SELECT *, unnest([{", ".join(f"if({condition}, '{code}', NULL)" for code, condition, _ in _RULES_SQL)},
                        if(date IS DISTINCT FROM run_date, 'V6', NULL)]) AS rule
      FROM ({TYPED_BARS_SQL}))
WHERE rule IS NOT NULL"""


def duplicate_bar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (instrument, date) keys within each delivery."""
    return deliveries.find_duplicate_keys(_read_typed_bars(spark, data_dir))


DUPLICATE_KEYS_SQL = f"""
SELECT market, run_date, delivery, source_id, date, count(*) AS copies,
       count(DISTINCT (open, high, low, close, volume)) AS versions, max(seq) AS kept_seq,
       last(close ORDER BY seq) AS kept_close, last(volume ORDER BY seq) AS kept_volume
FROM ({TYPED_BARS_SQL})
WHERE source_id IS NOT NULL AND date IS NOT NULL
GROUP BY ALL HAVING copies > 1"""
