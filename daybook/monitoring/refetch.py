"""Compare stored data with a re-fetch, and identify data that needs to be backfilled again."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import (
    concat_matching_labels,
    first_matching_label,
    is_positive,
    nan_to_null,
    relative_change,
    to_utc_date,
)
from daybook.functions.rules import has_required_keys
from daybook.operators.normalize import DIVIDEND_KIND, SPLIT_KIND
from daybook.operators.validation import (
    check_latest_deliveries,
    get_latest_deliveries,
    filter_valid_bars,
)
from daybook.runtime import broadcast_days
from daybook.schemas import (
    INSTRUMENT_KEY,
    MARKET_DAY_KEY,
    RAW_PRICES,
    RAW_VALUES,
    STORED_BAR_KEY,
)

# Adjusted prices are published with limited precision, so any smaller drift is rounding noise.
DRIFT_TOLERANCE = 0.002


def find_restated_bars(stored_bars: DataFrame, raw_bars: DataFrame) -> DataFrame:
    """Return the bars that a re-fetch would add, remove or restate, and the changed raw columns."""

    def pack_raw_values(bars: DataFrame, output_col: str) -> DataFrame:
        prices = [nan_to_null(F.col(price)).alias(price) for price in RAW_PRICES]
        return bars.select(
            *STORED_BAR_KEY, F.struct(*prices, "volume").alias(output_col)
        )

    refetched_days = broadcast_days(get_latest_deliveries(raw_bars))
    old_bars = pack_raw_values(
        stored_bars.join(refetched_days, MARKET_DAY_KEY, "left_semi"), "old"
    )
    new_bars = pack_raw_values(
        filter_valid_bars(check_latest_deliveries(raw_bars)), "new"
    )
    old, new = F.col("old"), F.col("new")
    changed_columns = F.when(
        old.isNotNull() & new.isNotNull(),
        concat_matching_labels(
            {name: ~old[name].eqNullSafe(new[name]) for name in RAW_VALUES}
        ),
    )
    change_type = first_matching_label(
        {"added": old.isNull(), "removed": new.isNull()}
    ).otherwise("restated")
    return (
        old_bars.join(new_bars, STORED_BAR_KEY, "full")
        .filter(~old.eqNullSafe(new))
        .select(
            *STORED_BAR_KEY,
            change_type.alias("change"),
            changed_columns.alias("changed_columns"),
            old["close"].alias("old_close"),
            new["close"].alias("new_close"),
        )
    )


def find_stale_adjustments(
    stored_bars: DataFrame, raw_bars: DataFrame, tolerance: float = DRIFT_TOLERANCE
) -> DataFrame:
    """Find instruments whose stored adjustment factors have drifted from those of a re-fetch.

    Factors are compared instead of prices, so a correction that scales the raw and adjusted close
    equally does not count as drift.
    """

    def compute_factors(bars: DataFrame, output_col: str) -> DataFrame:
        close = F.col("close")
        adj_close = F.col("adj_close")
        usable_bars = bars.filter(is_positive(close) & is_positive(adj_close))
        return usable_bars.select(
            *STORED_BAR_KEY, (adj_close / close).alias(output_col)
        )

    refetched_bars = filter_valid_bars(check_latest_deliveries(raw_bars))
    drift = nan_to_null(F.abs(relative_change(F.col("new"), F.col("old"))))
    stale_date = F.when(drift > tolerance, F.col("date"))
    return (
        compute_factors(stored_bars, "old")
        .join(compute_factors(refetched_bars, "new"), STORED_BAR_KEY)
        .groupBy(*INSTRUMENT_KEY)
        .agg(
            F.count("*").alias("compared"),
            F.count(stale_date).alias("stale"),
            F.min(stale_date).alias("first_stale"),
            F.max(stale_date).alias("last_stale"),
            F.max(drift).alias("max_drift"),
        )
        .filter(F.col("stale") > 0)
    )


def build_rebackfill_plan(stored_bars: DataFrame, notices: DataFrame) -> DataFrame:
    """Return the instruments and run date ranges to re-fetch because of a later dividend or split.

    A stored row reflects events up to its bar date or its fetch date, whichever is later. Any
    event after that date makes it stale.
    """
    events = (
        notices.filter(
            F.col("kind").isin(DIVIDEND_KIND, SPLIT_KIND) & F.col("ex_date").isNotNull()
        )
        .groupBy(*INSTRUMENT_KEY)
        .agg(
            F.collect_set(F.struct("ex_date", "kind")).alias("events"),
            F.max("ex_date").alias("last_event"),
        )
    )
    # Pre-aggregate to one row per instrument and calendar day to avoid a hot key in the join.
    as_of_date = F.greatest("date", to_utc_date(F.col("fetched_at"))).alias(
        "known_through"
    )
    bars_by_as_of_date = (
        stored_bars.filter(F.col("adj_close").isNotNull())
        .groupBy(*INSTRUMENT_KEY, as_of_date)
        .agg(
            F.count("*").alias("bars"),
            F.min("run_date").alias("start_date"),
            F.max("run_date").alias("end_date"),
        )
    )
    stale_instruments = (
        bars_by_as_of_date.join(events, INSTRUMENT_KEY)
        .filter(F.col("last_event") > F.col("known_through"))
        .groupBy(*INSTRUMENT_KEY)
        .agg(
            F.sum("bars").alias("stale_bars"),
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.min("known_through").alias("known_through"),
            F.any_value("events").alias("events"),
        )
    )
    missed_events = F.filter(
        "events", lambda event: event["ex_date"] > F.col("known_through")
    )
    return stale_instruments.select(
        *INSTRUMENT_KEY,
        "stale_bars",
        "start_date",
        "end_date",
        F.size(missed_events).cast("bigint").alias("events"),
        F.array_contains(missed_events["kind"], SPLIT_KIND).alias("has_split"),
    )


def classify_quarantine_recovery(
    quarantine_log: DataFrame, raw_bars: DataFrame
) -> DataFrame:
    """Classify the re-fetch outcome for each quarantined instrument and date.

    `outcome` is `not_refetched` if the market-day was not re-fetched. Otherwise it is
    `recovered`, `still_bad` or `absent`, based on that day's latest delivery.
    """
    quarantine_counts = (
        quarantine_log.filter(has_required_keys())
        .groupBy(*STORED_BAR_KEY)
        .agg(F.count("*").alias("entries"))
    )
    refetched_bars = check_latest_deliveries(raw_bars).select(
        *STORED_BAR_KEY, "valid", "close"
    )
    is_valid = F.col("valid")
    outcome = first_matching_label(
        {
            "not_refetched": F.col("delivery").isNull(),
            "recovered": is_valid,
            "still_bad": ~is_valid,
        }
    ).otherwise("absent")
    return (
        quarantine_counts.join(refetched_bars, STORED_BAR_KEY, "left")
        .join(broadcast_days(get_latest_deliveries(raw_bars)), MARKET_DAY_KEY, "left")
        .select(
            *STORED_BAR_KEY,
            "entries",
            outcome.alias("outcome"),
            F.when(is_valid, F.col("close")).alias("close"),
        )
    )
