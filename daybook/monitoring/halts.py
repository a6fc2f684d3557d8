"""Suspected trading halts. Neither provider reports halts, so they look the same as data gaps."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.columns import first_matching_label
from daybook.operators.series import SERIES_KEY, align_bars_with_sessions
from daybook.schemas import BAR_KEY, INSTRUMENT_KEY, STORED_BAR_KEY

NO_BAR = "no_bar"
ZERO_VOLUME = "zero_volume"
_REQUIRED_COLUMNS = [*STORED_BAR_KEY, "volume"]


def find_suspected_halts(
    bars: DataFrame, instruments: DataFrame, holidays: DataFrame, start: date, end: date
) -> DataFrame:
    """Return the sessions in which a listed instrument has a missing or zero-volume bar."""
    return (
        align_bars_with_sessions(
            bars.select(*_REQUIRED_COLUMNS), instruments, holidays, start, end
        )
        .filter(F.col("position").isNotNull() & _halt_reason().isNotNull())
        .select(*BAR_KEY, _halt_reason().alias("reason"))
    )


def find_halt_episodes(
    bars: DataFrame, instruments: DataFrame, holidays: DataFrame, start: date, end: date
) -> DataFrame:
    """Group consecutive halted sessions into episodes, each with the date trading resumed."""
    is_halted = F.col("position").isNotNull() & _halt_reason().isNotNull()
    # In descending date order, the next date with volume is a running minimum.
    desc_window = Window.partitionBy(*SERIES_KEY).orderBy(F.desc("date"))
    next_traded_date = F.min(F.when(F.col("volume") > 0, F.col("date"))).over(
        desc_window
    )
    # Gaps and islands: session number plus running halt count is constant within an episode.
    episode_id = F.col("position") + F.count_if(is_halted).over(desc_window)
    return (
        align_bars_with_sessions(
            bars.select(*_REQUIRED_COLUMNS), instruments, holidays, start, end
        )
        .withColumns({"next_traded": next_traded_date, "episode": episode_id})
        .filter(is_halted)
        .groupBy(*INSTRUMENT_KEY, "episode")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("sessions"),
            F.count_if(_halt_reason() == ZERO_VOLUME).alias("zero_volume_sessions"),
            F.max_by("next_traded", "date").alias("resumed_date"),
        )
        .drop("episode")
    )


def _halt_reason() -> Column:
    return first_matching_label(
        {NO_BAR: F.col("run_date").isNull(), ZERO_VOLUME: F.col("volume") == 0}
    )
