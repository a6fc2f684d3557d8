"""Supported markets and their static metadata."""

from datetime import date, datetime
from typing import NamedTuple
from zoneinfo import ZoneInfo

from pyspark.sql import Column

from daybook.functions.columns import lookup

KRX = "krx"
US = "us"
MARKETS = (KRX, US)

# Data provider (as recorded in the `source` column), currency and time zone of each market.
PROVIDERS = {KRX: "pykrx", US: "tiingo"}
CURRENCIES = {KRX: "KRW", US: "USD"}
TIME_ZONES = {KRX: "Asia/Seoul", US: "America/New_York"}


class MarketDay(NamedTuple):
    """A market and run date: the unit in which data is loaded, stored and overwritten."""

    market: str
    run_date: date


def get_provider(market: Column) -> Column:
    """Return the market's data provider, or null for an unknown market."""
    return lookup(market, PROVIDERS)


def get_currency(market: Column) -> Column:
    """Return the market's trading currency, or null for an unknown market."""
    return lookup(market, CURRENCIES)


def get_market_today(market: str) -> date:
    """Return the current date in the market's time zone."""
    return datetime.now(ZoneInfo(TIME_ZONES[market])).date()


def validate_market(market: str) -> None:
    """Raise `ValueError` if the market is not supported."""
    if market not in MARKETS:
        raise ValueError(f"market must be one of {', '.join(MARKETS)}, not {market!r}")
