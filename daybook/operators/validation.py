"""Deduplicate and validate bars, splitting them into valid bars and quarantine entries."""

from collections.abc import Callable, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import first_matching_label, lookup
from daybook.functions.rules import (
    RULE_DETAILS,
    has_required_keys,
    quarantine_rules,
    raw_rules,
)
from daybook.operators.normalize import normalize_deliveries
from daybook.operators.quarantine import MISSING_DATA, VALIDATION, VALIDATION_FAILED
from daybook.runtime import broadcast_days
from daybook.schemas import DELIVERY_KEY, MARKET_DAY_KEY

OUTCOME_COLUMNS = ("arrivals", "valid", "failure")
_RANK_BY_RULE = {code: rank for rank, code in enumerate(RULE_DETAILS)}
_DETAIL_BY_RANK = dict(enumerate(RULE_DETAILS.values()))


class ValidationResult(NamedTuple):
    """Valid bars and quarantine entries. The same instrument and date can appear in both."""

    valid: DataFrame
    quarantined: DataFrame


def is_storable() -> Column:
    """Return whether a bar has its required keys and a volume, and violates no quarantine rule."""
    return (
        has_required_keys()
        & F.col("volume").isNotNull()
        & _first_violation_rank(quarantine_rules).isNull()
    )


def pick_survivors(
    bars: DataFrame, run_key: Sequence[str] = MARKET_DAY_KEY
) -> DataFrame:
    """Deduplicate typed bars, keeping the highest `seq` (the survivor) per run, instrument and date.

    Two audit columns account for the superseded rows: `arrivals` counts all rows for the key, and
    `raw_offence` holds the highest-precedence raw rule violated, with the earliest row to violate
    it. `bars` may include previously deduplicated rows, whose audit columns are carried forward.

    This is a single aggregation with a map-side combine, so a repeatedly fetched instrument does
    not cause skew. Rows without an id or date are grouped by their own `seq`, which preserves each
    of them and prevents null from becoming a hot key.
    """
    audit_columns = {
        "arrivals": F.lit(1),
        "raw_offence": F.when(F.col("rank").isNotNull(), _violation_struct()),
    }
    if audit_columns.keys() <= set(bars.columns):
        audit_columns = {
            name: F.coalesce(name, default) for name, default in audit_columns.items()
        }
    ranked = bars.withColumn("rank", _first_violation_rank(raw_rules))
    return merge_survivors(ranked.withColumns(audit_columns).drop("rank"), run_key)


def merge_survivors(
    survivors: DataFrame, run_key: Sequence[str] = MARKET_DAY_KEY
) -> DataFrame:
    """Merge separately deduplicated batches of the same runs, combining their audit columns."""
    key_columns = ["source_id", "date", *run_key]
    bar_columns = survivors.drop("arrivals", "raw_offence").columns
    value_struct = F.struct(*[name for name in bar_columns if name not in key_columns])
    return (
        survivors.groupBy(
            *key_columns, F.when(~has_required_keys(), F.col("seq")).alias("lone_seq")
        )
        .agg(
            F.max_by(value_struct, "seq").alias("survivor"),
            F.sum("arrivals").alias("arrivals"),
            F.min("raw_offence").alias("raw_offence"),
        )
        .select(
            *[
                name if name in key_columns else f"survivor.{name}"
                for name in bar_columns
            ],
            "arrivals",
            "raw_offence",
        )
    )


def with_validation_outcomes(survivors: DataFrame) -> DataFrame:
    """Add `valid` (whether the bar can be stored) and `failure` (the failure to log, if any).

    An invalid latest row never falls back to an earlier valid one. Raw rule violations in
    superseded rows are still logged, so a key can be both valid and logged.
    """
    evaluated = survivors.withColumns(
        {"rank": _first_violation_rank(quarantine_rules), "valid": is_storable()}
    )
    failure = F.coalesce("raw_offence", F.when(~F.col("valid"), _violation_struct()))
    return evaluated.withColumn("failure", failure).drop("rank", "raw_offence")


def check_bars(bars: DataFrame, run_key: Sequence[str] = MARKET_DAY_KEY) -> DataFrame:
    """Deduplicate typed bars and add the validation outcome columns."""
    return with_validation_outcomes(pick_survivors(bars, run_key))


def filter_valid_bars(checked_bars: DataFrame) -> DataFrame:
    """Return the valid bars without the outcome columns."""
    return checked_bars.filter("valid").drop(*OUTCOME_COLUMNS)


def build_quarantine_entries(
    checked_bars: DataFrame, run_key: Sequence[str] = MARKET_DAY_KEY
) -> DataFrame:
    """Build one quarantine entry per failure. Failures with no violated rule are missing data."""
    rank = F.col("failure.rank")
    return checked_bars.filter(F.col("failure").isNotNull()).select(
        "failure.seq",
        *[name for name in run_key if name != "market"],
        "source_id",
        "failure.ticker",
        "market",
        "date",
        F.lit(VALIDATION).alias("stage"),
        F.when(rank.isNull(), MISSING_DATA)
        .otherwise(VALIDATION_FAILED)
        .alias("error_type"),
        lookup(rank, _DETAIL_BY_RANK).alias("error_detail"),
    )


def validate(
    bars: DataFrame, run_key: Sequence[str] = MARKET_DAY_KEY
) -> ValidationResult:
    """Split typed bars into valid bars and quarantine entries."""
    checked_bars = check_bars(bars, run_key)
    return ValidationResult(
        filter_valid_bars(checked_bars), build_quarantine_entries(checked_bars, run_key)
    )


def get_latest_deliveries(raw_bars: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per market-day with its highest delivery number.

    `keep` lists additional columns to return, which must be constant within a delivery.
    """
    extra_aggs = [F.max_by(name, "delivery").alias(name) for name in keep]
    return raw_bars.groupBy(*MARKET_DAY_KEY).agg(
        F.max("delivery").alias("delivery"), *extra_aggs
    )


def filter_to_deliveries(df: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Keep rows that belong to the given delivery for their market-day."""
    return df.join(broadcast_days(deliveries), DELIVERY_KEY, "left_semi")


def check_latest_deliveries(raw_bars: DataFrame) -> DataFrame:
    """Check each market-day's latest delivery. Older deliveries are dropped before parsing."""
    latest_bars = filter_to_deliveries(raw_bars, get_latest_deliveries(raw_bars))
    return check_bars(normalize_deliveries(latest_bars), DELIVERY_KEY)


@cache
def _first_violation_rank(rules: Callable[[], dict[str, Column]]) -> Column:
    return first_matching_label(
        {_RANK_BY_RULE[code]: is_violated for code, is_violated in rules().items()}
    )


def _violation_struct() -> Column:
    """Return the fields logged for a failing row. The struct that sorts first is the one reported."""
    return F.struct("rank", "seq", "ticker")
