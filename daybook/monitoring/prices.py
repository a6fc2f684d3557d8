"""Anomaly checks for stored prices that passed validation but may need review."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import (
    first_matching_label,
    is_positive,
    nan_to_null,
    relative_change,
)
from daybook.functions.rules import price_rules
from daybook.operators.corporate_actions import NO_SPLIT_RANGE
from daybook.operators.normalize import extract_notified_splits
from daybook.operators.series import (
    SERIES_KEY,
    get_current_bars,
    history_window,
    lag_value,
    lag_non_null,
    get_usable_bars,
)
from daybook.schemas import ADJUSTED_PRICES, BAR_KEY, STORED_BAR_KEY

SPIKE_THRESHOLD = 0.5


def find_adjusted_price_violations(bars: DataFrame) -> DataFrame:
    """Return stored rows whose adjusted prices violate any of the four raw price rules."""
    prices = [nan_to_null(F.col(name)) for name in ADJUSTED_PRICES]
    rule = first_matching_label(price_rules(*prices))
    return bars.filter(prices[-1].isNotNull() & rule.isNotNull()).select(
        *STORED_BAR_KEY, rule.alias("rule"), *ADJUSTED_PRICES
    )


def close_changes(bars: DataFrame) -> DataFrame:
    """Return current bars with a usable close, adding `prev_date`, `prev_close` and `change`."""
    lag_cols = {"prev_date": lag_value("date"), "prev_close": lag_value("close")}
    change = relative_change(F.col("close"), F.col("prev_close"))
    return (
        get_usable_bars(bars, "close")
        .withColumns(lag_cols)
        .withColumn("change", change)
    )


def price_spikes(bars: DataFrame, threshold: float = SPIKE_THRESHOLD) -> DataFrame:
    """Return bars whose raw close moved strictly more than `threshold` from the previous close."""
    spikes = close_changes(bars).filter(F.abs("change") > threshold)
    return spikes.select(*BAR_KEY, "prev_date", "prev_close", "close", "change")


def classify_spikes(
    bars: DataFrame, notices: DataFrame, threshold: float = SPIKE_THRESHOLD
) -> DataFrame:
    """Label each spike with the first matching `cause`.

    - `notified_split`: the provider reported a split effective since the previous bar.
    - `derived_split`: the adjusted volumes imply a split since the previous bar.
    - `misprint`: the previous or next bar is a spike in the opposite direction.
    - `unexplained`: none of the above.
    """

    def is_since_previous_bar(event_date: Column) -> Column:
        return (event_date > F.col("prev_date")) & (event_date <= F.col("date"))

    is_increase = F.col("change") > 0
    reverses_previous = (lag_value("date") == F.col("prev_date")) & (
        lag_value(is_increase) != is_increase
    )
    reversed_by_next = (F.lead("prev_date").over(history_window()) == F.col("date")) & (
        F.lead(is_increase).over(history_window()) != is_increase
    )
    cause = first_matching_label(
        {
            "notified_split": F.exists("notified", is_since_previous_bar),
            "derived_split": is_since_previous_bar(F.col("last_split")),
            "misprint": F.col("reverted"),
        }
    ).otherwise("unexplained")
    notified_splits = extract_notified_splits(notices).groupBy(*SERIES_KEY)
    return (
        _compute_changes_and_splits(bars)
        .filter(F.abs("change") > threshold)
        .withColumn("reverted", reverses_previous | reversed_by_next)
        .join(
            notified_splits.agg(F.collect_set("date").alias("notified")),
            SERIES_KEY,
            "left",
        )
        .select(*BAR_KEY, "change", cause.alias("cause"))
    )


def _compute_changes_and_splits(bars: DataFrame) -> DataFrame:
    """Compute each close's `change` since `prev_date` and the volume-implied `last_split` so far.

    A bar may have a usable close but no usable volumes, or vice versa, so each calculation skips
    its own nulls within a single pass.
    """
    close = F.when(is_positive(F.col("close")), F.col("close"))
    volume = F.col("volume")
    adj_volume = F.col("adj_volume")
    volume_factor = F.when((volume > 0) & (adj_volume > 0), adj_volume / volume)
    changes = get_current_bars(bars).select(
        *BAR_KEY,
        lag_non_null(F.when(close.isNotNull(), F.col("date"))).alias("prev_date"),
        relative_change(close, lag_non_null(close)).alias("change"),
        (lag_non_null(volume_factor) / volume_factor).alias("shares"),
    )
    split_date = F.when(~F.col("shares").between(*NO_SPLIT_RANGE), F.col("date"))
    return changes.withColumn("last_split", F.max(split_date).over(history_window()))
