"""Load a market's trading days from the landing tables into a store.

The run date is an ordinary column, so months of sessions need the same few Spark jobs as a single
day. The daily run is a one-day backfill.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.markets import KRX, US, MarketDay, validate_market
from daybook.operators.calendar import (
    collect_market_days,
    filter_to_market_days,
    build_trading_sessions,
)
from daybook.operators.guard import DEFAULT_SAFETY_THRESHOLD
from daybook.operators.watchlists import (
    filter_to_named_watchlist,
    filter_to_tickers,
    filter_to_watchlist,
)
from daybook.plans.master_upkeep import (
    get_active_instruments,
    replay_changes,
    write_master,
)
from daybook.plans.prices import (
    store_adjusted_krx_lines,
    store_krx_lines,
    store_us_calls,
)
from daybook.plans.runs import Run, load_with_failure_isolation, now, write_manifests
from daybook.runtime import run_concurrently
from daybook.sources.listings import build_snapshots
from daybook.sources.tables import read_table
from daybook.sources.ticker_file import read_ticker_file
from daybook.store import Store

PRICE_TABLES = {KRX: "krx_prices", US: "us_responses"}
NO_LISTINGS_ERROR = "no list of instruments has landed"
NO_PRICES_ERROR = "no prices have landed"


@dataclass(frozen=True)
class LoadSettings:
    """Configuration options for a load.

    Attributes:
        safety_threshold: the maximum fraction of active instruments that may go missing in one day.
        watchlist: the US tickers to load; empty for all.
        ticker_file: a CSV file whose first column contains the US tickers to load.
        list_name: the list in the `watchlists` table that contains the US tickers to load.
        days_per_batch: the number of sessions loaded and recorded per batch. Limits how much data
            a long backfill holds on the executors and how much work is lost if it is interrupted.
    """

    safety_threshold: float = DEFAULT_SAFETY_THRESHOLD
    watchlist: Sequence[str] = ()
    ticker_file: str | None = None
    list_name: str | None = None
    days_per_batch: int = 64

    def snapshots(self, listings: DataFrame, market: str, data_dir: str) -> DataFrame:
        """Build snapshots from one market's listings, applying any configured US ticker filters."""
        if market != US:
            return build_snapshots(listings)
        spark = listings.sparkSession
        filtered_df = build_snapshots(filter_to_watchlist(listings, self.watchlist))
        if self.ticker_file:
            filtered_df = filter_to_tickers(
                filtered_df, read_ticker_file(spark, self.ticker_file)
            )
        if self.list_name:
            watchlists_df = read_table(spark, data_dir, "watchlists")
            filtered_df = filter_to_named_watchlist(
                filtered_df, watchlists_df, self.list_name
            )
        return filtered_df


DEFAULT_SETTINGS = LoadSettings()


class BackfillResult(NamedTuple):
    """The numbered trading sessions of a backfill and their run records."""

    sessions: DataFrame
    runs: list[Run]


def run_daily(
    store: Store,
    market: str,
    day: date,
    data_dir: str,
    settings: LoadSettings = DEFAULT_SETTINGS,
    provider_adjusted: bool = False,
) -> Run | None:
    """Load one day from the tables in `data_dir`, overwriting any data stored for that day.

    On a non-trading day, write nothing and return `None`. Korean adjusted prices equal the raw
    prices unless `provider_adjusted` is set; US responses always include adjusted prices.
    """
    loader = _MarketLoader(store, market, data_dir, settings, provider_adjusted)
    return next(iter(loader.load(loader.sessions(day, day))), None)


def run_backfill(
    store: Store,
    market: str,
    start: date,
    end: date,
    data_dir: str,
    settings: LoadSettings = DEFAULT_SETTINGS,
    dry_run: bool = False,
) -> BackfillResult:
    """Load every session from `start` to `end` inclusive, with provider-adjusted prices.

    A failed day gets a failed manifest and does not stop the others. A dry run only lists the
    sessions.
    """
    loader = _MarketLoader(store, market, data_dir, settings, provider_adjusted=True)
    sessions_df = loader.sessions(start, end)
    return BackfillResult(sessions_df, [] if dry_run else loader.load(sessions_df))


@dataclass(frozen=True)
class _MarketLoader:
    """Load one market: snapshots first, then the master and prices in parallel, then manifests."""

    store: Store
    market: str
    data_dir: str
    settings: LoadSettings
    provider_adjusted: bool

    def __post_init__(self):
        validate_market(self.market)

    def sessions(self, start: date, end: date) -> DataFrame:
        return build_trading_sessions(
            self._table("market_holidays"), [self.market], start, end
        )

    def load(self, sessions_df: DataFrame) -> list[Run]:
        days = sorted(
            MarketDay(*row) for row in sessions_df.select("market", "date").collect()
        )
        batches = batched(days, self.settings.days_per_batch)
        return [run for batch in batches for run in self._load_batch(batch)]

    def _load_batch(self, days: Sequence[MarketDay]) -> list[Run]:
        started_at = now()
        runs = load_with_failure_isolation(days, self._load_together)
        write_manifests(self.store, runs, started_at)
        return runs

    def _load_together(self, days: Sequence[MarketDay]) -> list[Run]:
        """Load `days`, isolating price failures without undoing or retrying the universe update."""
        listings_df = self._landed("listings", days)
        listing_days = collect_market_days(listings_df)
        runs = {day: Run(*day, errors=(NO_LISTINGS_ERROR,)) for day in days}
        if not listing_days:
            return list(runs.values())

        snapshots_df = self.settings.snapshots(listings_df, self.market, self.data_dir)
        universe_sizes = self.store.universe.replace(
            snapshots_df, covering=listing_days, cache=True
        )
        holidays_df = self._table("market_holidays")
        replay = replay_changes(
            self.store, listing_days, holidays_df, self.settings.safety_threshold
        )
        load_prices = partial(
            self._load_prices,
            active=get_active_instruments(self.store, listing_days, replay),
        )
        _, price_runs = run_concurrently(
            self.store.spark,
            lambda: write_master(self.store, replay),
            lambda: load_with_failure_isolation(listing_days, load_prices),
        )
        runs |= {
            day: run.after_universe(universe_sizes.get(day, 0))
            for day, run in zip(listing_days, price_runs)
        }
        return list(runs.values())

    def _load_prices(self, days: Sequence[MarketDay], active: DataFrame) -> list[Run]:
        price_days = collect_market_days(self._landed(PRICE_TABLES[self.market], days))
        runs_by_day = (
            dict(zip(price_days, self._store_prices(price_days, active)))
            if price_days
            else {}
        )
        return [
            runs_by_day.get(day, Run(*day, errors=(NO_PRICES_ERROR,))) for day in days
        ]

    def _store_prices(self, days: Sequence[MarketDay], active: DataFrame) -> list[Run]:
        prices_df = self._landed(PRICE_TABLES[self.market], days)
        if self.market == US:
            return store_us_calls(self.store, prices_df, days, active)
        if not self.provider_adjusted:
            return store_krx_lines(self.store, prices_df, days)
        calls_df = self._landed("krx_adjusted", days)
        return store_adjusted_krx_lines(self.store, prices_df, days, calls_df, active)

    def _landed(self, table: str, days: Sequence[MarketDay]) -> DataFrame:
        df = self._table(table)
        if "market" not in df.columns:
            df = df.withColumn("market", F.lit(self.market))
        return filter_to_market_days(df, days)

    def _table(self, name: str) -> DataFrame:
        return read_table(self.store.spark, self.data_dir, name)
