"""Adjusted-close returns and per-instrument time series statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import relative_change
from daybook.operators.series import (
    SERIES_KEY,
    history_window,
    lag_value,
    get_usable_bars,
)
from daybook.schemas import BAR_KEY, INSTRUMENT_KEY

# A larger move is more likely a bad price or a stale adjustment than a real return.
SUSPECT_RETURN_THRESHOLD = 0.5
RETURN_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def compute_daily_returns(bars: DataFrame) -> DataFrame:
    """Compute the return `ret` between an instrument's consecutive priced bars, across any gap."""
    adj_close = F.col("adj_close")
    return (
        get_usable_bars(bars, "adj_close")
        .select(
            *BAR_KEY,
            lag_value("date").alias("prev_date"),
            adj_close,
            relative_change(adj_close, lag_value(adj_close)).alias("ret"),
        )
        .filter(F.col("ret").isNotNull())
        .withColumn("suspect", F.abs("ret") > SUSPECT_RETURN_THRESHOLD)
    )


def compute_valid_returns(bars: DataFrame) -> DataFrame:
    """Compute daily returns, excluding those flagged as suspect."""
    return compute_daily_returns(bars).filter(~F.col("suspect")).drop("suspect")


def compute_rolling_statistics(bars: DataFrame, window_size: int = 20) -> DataFrame:
    """Compute mean, range and volatility over each instrument's last `window_size` valid returns.

    The statistics are null until the window is full.
    """
    window = history_window().rowsBetween(1 - window_size, 0)
    observations = F.least(F.row_number().over(history_window()), F.lit(window_size))

    def over_full_window(statistic: Column) -> Column:
        return F.when(observations == window_size, statistic.over(window))

    return compute_valid_returns(bars).select(
        *BAR_KEY,
        observations.alias("observations"),
        over_full_window(F.avg("adj_close")).alias("mean_close"),
        over_full_window(F.min("adj_close")).alias("min_close"),
        over_full_window(F.max("adj_close")).alias("max_close"),
        over_full_window(F.stddev_samp("ret")).alias("volatility"),
    )


def compute_max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each instrument's total return and maximum drawdown."""
    # Structs compare field by field, so negating the date makes `max` break ties by earliest date.
    tiebreaker = (-F.unix_date("date")).alias("earliness")
    peak = F.max(F.struct("adj_close", tiebreaker, "date")).over(history_window())
    drawdown = F.struct(
        (1 - F.col("adj_close") / F.col("peak.adj_close")).alias("max_drawdown"),
        tiebreaker,
        F.col("peak.date").alias("peak_date"),
        F.col("date").alias("trough_date"),
    )
    total_return = relative_change(
        F.max_by("adj_close", "date"), F.min_by("adj_close", "date")
    )
    return (
        get_usable_bars(bars, "adj_close")
        .withColumn("peak", peak)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("bars"),
            total_return.alias("total_return"),
            F.max(drawdown).alias("fall"),
        )
        .select(*INSTRUMENT_KEY, "bars", "total_return", "fall.*")
        .drop("earliness")
    )


def compute_return_quantiles(bars: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of all returns per market and month, with rank error `1 / accuracy`.

    A market-month is far too large for one task, so each task emits a mergeable quantile sketch.
    """
    quantiles = F.percentile_approx("ret", list(RETURN_QUANTILES.values()), accuracy)
    return (
        compute_daily_returns(bars)
        .groupBy("market", F.trunc("date", "month").alias("month"))
        .agg(
            F.count("*").alias("observations"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(RETURN_QUANTILES)
            ],
        )
    )
