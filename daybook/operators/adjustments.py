"""Populate the adjusted columns of raw bars, from either the raw values or provider data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.schemas import ADJUSTED_VALUES, BAR_KEY, RAW_VALUES


def copy_raw_to_adjusted(bars: DataFrame) -> DataFrame:
    """Copy each raw column to its adjusted column, including nulls.

    On the day a bar is fetched, there is no later split or dividend to adjust for.
    """
    return bars.withColumns(dict(zip(ADJUSTED_VALUES, map(F.col, RAW_VALUES))))


def join_provider_adjustments(bars: DataFrame, adjusted_bars: DataFrame) -> DataFrame:
    """Left join the adjusted values from `adjusted_bars`, which must have one row per bar key.

    Unmatched bars are kept with null adjusted values. Deduplicate `bars` first, or a heavily
    duplicated instrument code becomes a hot key in this join.
    """
    adjusted_values = adjusted_bars.select(*BAR_KEY, *ADJUSTED_VALUES)
    return (
        bars.drop(*ADJUSTED_VALUES)
        .join(adjusted_values, BAR_KEY, "left")
        .select(*bars.columns)
    )
