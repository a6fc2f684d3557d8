"""Validation reports for landed bars, with more detail than the quarantine log.

Each report takes typed bars. Rows with the same `seq` are copies of one source row and count once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import explode_labels
from daybook.functions.rules import (
    DATE_MISMATCH_RULE,
    has_required_keys,
    has_date_mismatch,
    quarantine_rules,
)
from daybook.operators.validation import is_storable
from daybook.schemas import DELIVERY_KEY, MARKET_DAY_KEY, RAW_VALUES, STORED_BAR_KEY

OFF_DATE = "off_date"
DUPLICATE = "duplicate"

_DELIVERED_BAR_KEY = [*DELIVERY_KEY, "source_id", "date"]


def count_validation_outcomes(bars: DataFrame) -> DataFrame:
    """Count each delivery's rows by outcome: fetched = unkeyed + superseded + rejected + valid.

    `off_date` is a separate warning count that overlaps these outcomes.
    """
    counts_by_key = (
        bars.withColumn("storable", is_storable())
        .groupBy(*_DELIVERED_BAR_KEY)
        .agg(
            F.count_distinct("seq").alias("rows"),
            F.max_by("storable", "seq").alias("storable"),
        )
    )
    row_count = F.col("rows")
    storable = F.col("storable")
    return counts_by_key.groupBy(*DELIVERY_KEY).agg(
        F.sum(row_count).alias("fetched"),
        F.sum(F.when(has_date_mismatch(), row_count).otherwise(0)).alias("off_date"),
        F.sum(F.when(has_required_keys(), 0).otherwise(row_count)).alias("unkeyed"),
        F.sum(F.when(has_required_keys(), row_count - 1).otherwise(0)).alias(
            "superseded"
        ),
        F.count_if(has_required_keys() & ~storable).alias("rejected"),
        F.count_if(storable).alias("valid"),
    )


def find_rule_violations(bars: DataFrame) -> DataFrame:
    """Return one row per bar and violated rule, including the values that the rules check."""
    output_cols = [*STORED_BAR_KEY, *RAW_VALUES, "adj_high", "adj_low", "adj_close"]
    violated_rule = explode_labels(
        quarantine_rules() | {DATE_MISMATCH_RULE: has_date_mismatch()}
    )
    severity = F.when(F.col("rule") == DATE_MISMATCH_RULE, "warning").otherwise(
        "quarantine"
    )
    # Deduplicate last, so that only the few violating rows are shuffled.
    return (
        bars.withColumn("rule", violated_rule)
        .select("seq", "rule", severity.alias("severity"), *output_cols)
        .distinct()
    )


def find_duplicate_keys(bars: DataFrame) -> DataFrame:
    """Return instrument-dates that are duplicated within a delivery, with the row count, the
    number of distinct versions and the row that deduplication keeps."""
    versions = (
        bars.groupBy(*_DELIVERED_BAR_KEY, *RAW_VALUES)
        .agg(F.count_distinct("seq").alias("copies"), F.max("seq").alias("seq"))
        .filter(has_required_keys())
    )
    return (
        versions.groupBy(*_DELIVERED_BAR_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
            F.max("seq").alias("kept_seq"),
            F.max_by("close", "seq").alias("kept_close"),
            F.max_by("volume", "seq").alias("kept_volume"),
        )
        .filter(F.col("copies") > 1)
    )


def build_load_warnings(checked_bars: DataFrame) -> DataFrame:
    """Summarize `off_date` and `duplicate` warnings per run and instrument.

    Expects deduplicated bars with their validation results. `bars` counts the affected bars, and
    `stored` counts the affected dates for which a bar was still stored.
    """
    arrivals = F.col("arrivals")
    warning = explode_labels({OFF_DATE: has_date_mismatch(), DUPLICATE: arrivals > 1})
    affected_count = F.when(F.col("warning") == DUPLICATE, arrivals - 1).otherwise(
        arrivals
    )
    return (
        checked_bars.filter(has_required_keys())
        .withColumn("warning", warning)
        .groupBy(*MARKET_DAY_KEY, "source_id", "warning")
        .agg(
            F.sum(affected_count).alias("bars"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count_if("valid").alias("stored"),
        )
    )
