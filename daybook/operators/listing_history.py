"""Derive listing history, which the master does not store, from each instrument's observations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.columns import explode_labels
from daybook.operators.master import MUTABLE_ATTRIBUTES, Replay
from daybook.schemas import INSTRUMENT_KEY

LISTED = "listed"
RELISTED = "relisted"
DELISTED = "delisted"


def build_listing_events(replay: Replay) -> DataFrame:
    """Return one row per listing, delisting and relisting, with the name and exchange at the time."""
    event = explode_labels(
        {event_type: F.col(event_type) for event_type in (LISTED, RELISTED, DELISTED)}
    )
    event_date = F.when(F.col("event") == DELISTED, F.col("next_accepted")).otherwise(
        F.col("run_date")
    )
    return (
        _flag_transitions(replay)
        .withColumn("event", event)
        .select(*INSTRUMENT_KEY, event_date.alias("date"), "event", "name", "exchange")
    )


def build_listing_periods(replay: Replay) -> DataFrame:
    """Return each instrument's numbered listing periods. `valid_to` is exclusive."""
    is_period_start = (F.col("ordinal") == 0) | F.col(LISTED) | F.col(RELISTED)
    is_initially_inactive = ~F.col("is_active")
    end_date = F.when(F.col(DELISTED), F.col("next_accepted")).when(
        is_initially_inactive, F.col("delisted_date")
    )
    return (
        _flag_transitions(replay)
        .withColumn(
            "spell", _over_instrument_window(F.count_if(is_period_start)).cast("int")
        )
        .groupBy(*INSTRUMENT_KEY, "spell")
        .agg(
            F.min_by("first_seen", "ordinal").alias("valid_from"),
            F.max(end_date).alias("valid_to"),
            (~F.bool_or(F.col(DELISTED) | is_initially_inactive)).alias("is_open"),
        )
    )


def find_attribute_changes(replay: Replay) -> DataFrame:
    """Return one row per ticker, name or exchange change made by an accepted snapshot."""
    comparisons = [
        F.struct(
            F.lit(name).alias("attribute"),
            _over_instrument_window(F.lag(name)).alias("old_value"),
            F.col(name).alias("new_value"),
        )
        for name in MUTABLE_ATTRIBUTES
    ]
    has_previous = _over_instrument_window(F.lag("ordinal")).isNotNull()
    return (
        replay.sightings()
        .withColumn("comparisons", F.when(has_previous, F.array(*comparisons)))
        .select(
            *INSTRUMENT_KEY, F.col("run_date").alias("date"), F.inline("comparisons")
        )
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def _flag_transitions(replay: Replay) -> DataFrame:
    """Flag observations that are a new listing, a relisting or the last before a delisting."""
    ordinal = F.col("ordinal")
    previous_ordinal = _over_instrument_window(F.lag(ordinal))
    active_in_previous = (previous_ordinal == ordinal - 1) & _over_instrument_window(
        F.lag("is_active")
    )
    present_in_next = _over_instrument_window(F.lead(ordinal)).eqNullSafe(ordinal + 1)
    return replay.sightings().withColumns(
        {
            LISTED: previous_ordinal.isNull() & (ordinal > 0),
            RELISTED: previous_ordinal.isNotNull() & ~active_in_previous,
            DELISTED: F.col("is_active")
            & F.col("next_accepted").isNotNull()
            & ~present_in_next,
        }
    )


def _over_instrument_window(expr: Column) -> Column:
    return expr.over(Window.partitionBy(*INSTRUMENT_KEY).orderBy("ordinal"))
