"""Backtest datasets built from the stored bars: daily panels, monthly bars and liquidity ranks."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.columns import is_positive
from daybook.operators.series import (
    SERIES_KEY,
    align_bars_with_sessions,
    get_current_bars,
    history_window,
    get_usable_bars,
)
from daybook.schemas import BAR_KEY, INSTRUMENT_KEY, STORED_BAR_KEY


def build_backtest_panel(
    bars: DataFrame, instruments: DataFrame, holidays: DataFrame, start: date, end: date
) -> DataFrame:
    """Return the adjusted close of every instrument for each session on which it was listed.

    Sessions without a usable bar are forward-filled with the price from `price_date`. There is no
    look-ahead, and delisted instruments are included for the period in which they were listed.
    """

    def forward_fill(col_name: str) -> Column:
        value_if_priced = F.when(is_positive(F.col("adj_close")), F.col(col_name))
        return F.last(value_if_priced, ignorenulls=True).over(history_window())

    history_df = bars.filter(F.col("date") <= end).select(*STORED_BAR_KEY, "adj_close")
    is_filled = F.coalesce(F.col("price_date") < F.col("date"), F.lit(False))
    return (
        align_bars_with_sessions(history_df, instruments, holidays, start, end)
        .withColumns(
            {"adj_close": forward_fill("adj_close"), "price_date": forward_fill("date")}
        )
        .filter(F.col("position").isNotNull())
        .select(*BAR_KEY, "adj_close", "price_date", is_filled.alias("carried"))
    )


def aggregate_monthly_bars(bars: DataFrame) -> DataFrame:
    """Aggregate adjusted bars by calendar month, ignoring invalid prices column by column."""

    def when_valid(price_col: str, value_col: str) -> Column:
        return F.when(is_positive(F.col(price_col)), F.col(value_col))

    return (
        get_current_bars(bars)
        .groupBy(*INSTRUMENT_KEY, _month_column())
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("bars"),
            F.min_by("adj_open", when_valid("adj_open", "date")).alias("adj_open"),
            F.max(when_valid("adj_high", "adj_high")).alias("adj_high"),
            F.min(when_valid("adj_low", "adj_low")).alias("adj_low"),
            F.max_by("adj_close", when_valid("adj_close", "date")).alias("adj_close"),
            F.try_sum("adj_volume").alias("adj_volume"),
        )
    )


def rank_by_traded_value(
    bars: DataFrame, top_n: int = 25, min_bars: int = 10
) -> DataFrame:
    """Return the top instruments per market and month by exact lower median of daily traded value.

    Spark pushes the limit on `place` below the shuffle, so the final ranking only processes each
    partition's top rows.
    """
    traded_values = F.sort_array(F.collect_list(F.col("close") * F.col("volume")))
    lower_median = F.element_at(traded_values, F.ceil(F.count("*") / 2).cast("int"))
    rank_window = Window.partitionBy("market", "month").orderBy(
        F.desc("median_value"), "source_id"
    )
    return (
        get_usable_bars(bars, "close")
        .filter(F.col("volume") >= 0)
        .groupBy(*SERIES_KEY, _month_column())
        .agg(F.count("*").alias("bars"), lower_median.alias("median_value"))
        .filter(F.col("bars") >= min_bars)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("market", "month", "place", "source_id", "bars", "median_value")
    )


def _month_column() -> Column:
    return F.trunc("date", "month").alias("month")
