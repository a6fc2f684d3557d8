"""Infer splits and dividends from changes in a provider's adjustment factors.

Results are only reliable for bars that were fetched together. Across fetches, a change may just
mark the boundary between an older and a newer adjustment.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.markets import get_currency
from daybook.operators.series import lag_value, get_usable_bars
from daybook.schemas import INSTRUMENT_KEY

# Adjusted values are published with limited precision, so smaller changes are rounding noise.
NO_SPLIT_RANGE = (0.95, 1.05)
MIN_PAYOUT = 0.002


def derive_splits(
    bars: DataFrame, no_split_range: tuple[float, float] = NO_SPLIT_RANGE
) -> DataFrame:
    """Infer a `ratio_to`-for-1 split wherever the share ratio is outside `no_split_range`."""
    return (
        get_usable_bars(bars, "volume", "adj_volume")
        .select(
            *INSTRUMENT_KEY,
            "ticker",
            "date",
            lag_value("date").alias("prev_date"),
            F.lit(1.0).alias("ratio_from"),
            _share_ratio().alias("ratio_to"),
            "fetched_at",
        )
        .filter(~F.col("ratio_to").between(*no_split_range))
    )


def derive_dividends(
    bars: DataFrame,
    min_payout: float = MIN_PAYOUT,
    no_split_range: tuple[float, float] = NO_SPLIT_RANGE,
) -> DataFrame:
    """Infer a cash dividend wherever the price factor increases by more than a split explains.

    `payout` is the dividend as a fraction of the previous close, and `amount` is per share after
    any split on the same day.
    """
    price_factor = F.col("adj_close") / F.col("close")
    split_ratio = F.when(_share_ratio().between(*no_split_range), 1.0).otherwise(
        _share_ratio()
    )
    payout = 1 - F.try_divide(split_ratio * lag_value(price_factor), price_factor)
    return (
        get_usable_bars(bars, "close", "adj_close", "volume", "adj_volume")
        .select(
            *INSTRUMENT_KEY,
            "ticker",
            F.col("date").alias("ex_date"),
            (lag_value("close") / split_ratio * payout).alias("amount"),
            payout.alias("payout"),
            get_currency(F.col("market")).alias("currency"),
            "fetched_at",
        )
        .filter((F.col("payout") > min_payout) & ~F.isnan("payout"))
    )


def _share_ratio() -> Column:
    """Return the number of new shares per old share since the previous bar."""
    volume_factor = F.col("adj_volume") / F.col("volume")
    return lag_value(volume_factor) / volume_factor
