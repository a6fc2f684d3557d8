"""Streaming ingestion of whole market-days, using the same steps as the batch jobs.

Each incoming row is parsed once and merged into a state table that keeps one row per key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook import schemas
from daybook.markets import KRX, MARKETS, MarketDay
from daybook.operators.adjustments import copy_raw_to_adjusted
from daybook.operators.calendar import collect_market_days, filter_to_sessions
from daybook.operators.normalize import normalize_deliveries
from daybook.operators.validation import (
    get_latest_deliveries,
    merge_survivors,
    filter_to_deliveries,
    pick_survivors,
    with_validation_outcomes,
)
from daybook.plans.load import DEFAULT_SETTINGS, LoadSettings
from daybook.plans.master_upkeep import update_master
from daybook.plans.prices import store_checked_bars
from daybook.plans.refresh import (
    build_arrival_bitmaps,
    count_fetched,
    merge_arrival_bitmaps,
    store_deliveries,
)
from daybook.plans.runs import now, write_manifests
from daybook.runtime import cached, create_local_table, union_all
from daybook.schemas import DELIVERY_KEY
from daybook.sources import krx
from daybook.sources.listings import deciding_listings
from daybook.sources.tables import read_table
from daybook.store import Store
from daybook.streaming.feed import Feed
from daybook.streaming.ledger import merge_batch


def start_delivery_ingest(feed: Feed, store: Store) -> StreamingQuery:
    """Sync each market-day's bars, quarantine log and manifest with its latest delivery of raw bars.

    Late rows from a superseded delivery are dropped before parsing, and a newer delivery evicts
    the state of the previous one.
    """

    def process_batch(batch: DataFrame, number: int) -> None:
        started_at = now()
        latest_deliveries_df, fetched_counts = _record_arrivals(
            feed, store, batch, number
        )

        def write_days(survivors_df: DataFrame) -> dict[MarketDay, int]:
            runs = store_deliveries(
                store,
                with_validation_outcomes(survivors_df),
                fetched_counts,
                cache=False,
            )
            store.deliveries.replace(latest_deliveries_df)
            write_manifests(store, runs, started_at)
            return fetched_counts

        merge_batch(
            feed,
            "survivors",
            normalize_deliveries(filter_to_deliveries(batch, latest_deliveries_df)),
            number,
            lambda bars_df: pick_survivors(bars_df, DELIVERY_KEY),
            keep=lambda existing_df: filter_to_deliveries(
                existing_df, latest_deliveries_df
            ),
            touched=fetched_counts.keys(),
            on_merged=write_days,
        )

    return feed.start(feed.read(schemas.RAW_BAR), process_batch)


def _record_arrivals(
    feed: Feed, store: Store, batch: DataFrame, number: int
) -> tuple[DataFrame, dict[MarketDay, int]]:
    """Record which rows have arrived, in a single pass over the micro-batch.

    Returns the latest delivery of every market-day, and the cumulative row count of each day
    whose latest delivery has rows in this batch.
    """
    fetched_counts = {}

    def merge_latest_bitmaps(df: DataFrame) -> DataFrame:
        return merge_arrival_bitmaps(filter_to_deliveries(df, latest_deliveries_df))

    def update_counts(arrivals_df: DataFrame) -> dict[MarketDay, int]:
        fetched_counts.update(count_fetched(arrivals_df, days))
        return fetched_counts

    with cached(build_arrival_bitmaps(batch)) as bitmaps_df:
        deliveries_df = get_latest_deliveries(
            bitmaps_df.select(*DELIVERY_KEY).union(store.deliveries.read())
        )
        latest_deliveries_df = create_local_table(
            feed.spark, deliveries_df.collect(), schemas.APPLIED_DELIVERY
        )
        days = collect_market_days(
            filter_to_deliveries(bitmaps_df, latest_deliveries_df)
        )
        merge_batch(
            feed,
            "arrivals",
            bitmaps_df,
            number,
            merge_latest_bitmaps,
            touched=days,
            on_merged=update_counts,
        )
    return latest_deliveries_df, fetched_counts


def start_krx_ingest(feed: Feed, store: Store, holidays: DataFrame) -> StreamingQuery:
    """Update each KRX session's bars, quarantine log and manifest as price lines arrive.

    Adjusted values are copied from the raw values, as in a daily run.
    """

    def process_batch(lines_df: DataFrame, number: int) -> None:
        started_at = now()
        survivors_df = pick_survivors(
            krx.parse_price_bars(lines_df).drop(*schemas.ADJUSTED_VALUES)
        )
        state = merge_batch(feed, "survivors", survivors_df, number, merge_survivors)
        if state.days:
            validated_df = with_validation_outcomes(copy_raw_to_adjusted(state.read()))
            write_manifests(
                store, store_checked_bars(store, validated_df, state.days), started_at
            )

    lines_df = feed.read(schemas.KRX_PRICE_LINE).withColumn("market", F.lit(KRX))
    return feed.start(filter_to_sessions(lines_df, holidays), process_batch)


def start_master_upkeep(
    feed: Feed, store: Store, data_dir: str, settings: LoadSettings = DEFAULT_SETTINGS
) -> StreamingQuery:
    """Update the universe snapshots and the instrument master as listings arrive.

    `data_dir` contains the holidays and any watchlists. Partially delivered listings may temporarily
    delist instruments or trigger the safety guard. When the remaining rows arrive, the master is
    replayed from before that day, which reverts these effects.
    """
    holidays = read_table(feed.spark, data_dir, "market_holidays")

    def process_batch(listings: DataFrame, number: int) -> None:
        days = store_listings(feed, store, listings, number, data_dir, settings)
        update_master(store, days, holidays, settings.safety_threshold)

    return feed.start(feed.read(schemas.LISTING), process_batch)


def store_listings(
    feed: Feed,
    store: Store,
    listings: DataFrame,
    number: int,
    data_dir: str,
    settings: LoadSettings,
) -> Sequence[MarketDay]:
    """Update the universe snapshots from one micro-batch of listings and return the affected days."""
    state = merge_batch(
        feed, "listings", deciding_listings(listings), number, deciding_listings
    )

    def build_snapshots(market: str) -> DataFrame:
        days = [day for day in state.days if day.market == market]
        return settings.snapshots(state.read(days), market, data_dir)

    store.universe.replace(
        union_all(map(build_snapshots, MARKETS)), covering=state.days, cache=True
    )
    return state.days
