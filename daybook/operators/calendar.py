"""Trading calendar operators. A session is a weekday that is not in the market's holiday table.

Session and market-day tables have at most one row per market and calendar day, regardless of data
volume, so they are safe to broadcast or collect.
"""

from collections import defaultdict
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook import schemas
from daybook.functions.columns import any_of
from daybook.markets import MarketDay
from daybook.runtime import broadcast_days, create_local_table
from daybook.schemas import MARKET_DAY_KEY

OPEN = "run"
WEEKEND = "weekend"
HOLIDAY = "holiday"


def with_session_decision(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add a `decision` column that classifies each row's market-day as open, weekend or holiday."""
    closed_days = _broadcast_holidays(holidays).withColumn("decision", F.lit(HOLIDAY))
    decision = F.when(_is_weekend(), WEEKEND).otherwise(
        F.coalesce("decision", F.lit(OPEN))
    )
    return df.join(closed_days, MARKET_DAY_KEY, "left").withColumn("decision", decision)


def filter_to_sessions(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Keep rows whose run date is a trading session. Closed days are dropped, not rolled back."""
    weekdays = df.filter(~_is_weekend())
    return weekdays.join(
        _broadcast_holidays(holidays), MARKET_DAY_KEY, "left_anti"
    ).select(*df.columns)


def build_sessions_in_range(
    markets: DataFrame, holidays: DataFrame, start: date | Column, end: date | Column
) -> DataFrame:
    """Build the trading sessions from `start` to `end` inclusive.

    `markets` must have one row per market. Returns `market`, `date` and `position`, the 1-based
    session number within the market.
    """
    start_col, end_col = F.lit(start), F.lit(end)
    days = markets.select(
        "market",
        F.explode(F.when(start_col <= end_col, F.sequence(start_col, end_col))).alias(
            "run_date"
        ),
    )
    position = F.row_number().over(Window.partitionBy("market").orderBy("run_date"))
    return filter_to_sessions(days, holidays).select(
        "market", F.col("run_date").alias("date"), position.alias("position")
    )


def build_trading_sessions(
    holidays: DataFrame, markets: Iterable[str], start: date, end: date
) -> DataFrame:
    """Build numbered sessions for the given markets, with each market's session count as `total`."""
    markets_df = create_local_table(
        holidays.sparkSession,
        [[market] for market in markets],
        schemas.table(market=schemas.STRING),
    )
    total = F.max("position").over(Window.partitionBy("market"))
    return build_sessions_in_range(markets_df, holidays, start, end).withColumn(
        "total", total
    )


def collect_market_days(df: DataFrame) -> list[MarketDay]:
    """Collect the distinct market-days in `df` as a sorted list."""
    return sorted(
        MarketDay(*row) for row in df.select(*MARKET_DAY_KEY).distinct().collect()
    )


def filter_to_market_days(df: DataFrame, days: Iterable[MarketDay]) -> DataFrame:
    """Filter to the given market-days with a predicate that can be pushed down to the scan."""
    dates_by_market = defaultdict(list)
    for market, run_date in days:
        dates_by_market[market].append(run_date)
    predicates = [
        (F.col("market") == name) & F.col("run_date").isin(dates_by_market[name])
        for name in dates_by_market
    ]
    return df.filter(any_of([F.lit(False), *predicates]))


def _broadcast_holidays(holidays: DataFrame) -> DataFrame:
    return broadcast_days(
        holidays.select("market", F.col("date").alias("run_date")).distinct()
    )


def _is_weekend() -> Column:
    return F.weekday("run_date") >= 5
