"""Streaming ingestion of per-ticker US API responses, optionally together with the listings.

The latest response for each ticker and day is kept as state, bucketed by ticker. Each micro-batch
validates only the responses that changed and rewrites only the buckets that contain them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook import schemas
from daybook.markets import US, MarketDay
from daybook.operators.calendar import collect_market_days, filter_to_sessions
from daybook.operators.latest import symmetric_difference, keep_latest
from daybook.operators.master import filter_to_active
from daybook.operators.normalize import conform_to_schema
from daybook.operators.quarantine import VALIDATION, merge_quarantine_entries
from daybook.operators.validation import build_quarantine_entries, filter_valid_bars
from daybook.plans.load import (
    DEFAULT_SETTINGS,
    NO_LISTINGS_ERROR,
    NO_PRICES_ERROR,
    LoadSettings,
)
from daybook.plans.master_upkeep import (
    get_active_instruments,
    replay_changes,
    write_master,
)
from daybook.plans.prices import check_replies, aggregate_per_day, list_price_files
from daybook.plans.runs import Run, now, write_manifests
from daybook.runtime import cached, run_concurrently, materialize
from daybook.schemas import MARKET_DAY_KEY
from daybook.sources import us
from daybook.sources.tables import read_table
from daybook.store import DailyDataset, Store
from daybook.store.dataset import instrument_bucket
from daybook.streaming.feed import Feed
from daybook.streaming.ingest import store_listings
from daybook.streaming.ledger import Ledger, merge_batch

# The bucket count must not change after a job's first run. Size it so one day's bucket fills a file.
DEFAULT_BUCKETS = 8

_TICKER_DAY_SCHEMA = schemas.table(schemas.MARKET_DAY, source_id=schemas.STRING)


def start_us_ingest(
    feed: Feed, store: Store, holidays: DataFrame, buckets: int = DEFAULT_BUCKETS
) -> StreamingQuery:
    """Update each US session's bars, quarantine log and manifest as responses arrive.

    A ticker's latest response replaces all bars from its earlier ones, even if it is empty or failed,
    and a successful retry clears the logged error. A new store also uses `buckets` for its bars; in
    an unbucketed store, the other tickers' bars for an affected day are rewritten too.
    """

    def process_batch(calls_df: DataFrame, batch_id: int) -> None:
        started_at = now()
        state = _merge_latest_responses(feed, calls_df, batch_id, buckets)
        if state.days:
            new_responses_df = state.read().filter(F.col("batch") == batch_id)
            _upsert_responses(
                store,
                new_responses_df,
                new_responses_df.select(*_TICKER_DAY_SCHEMA.names),
                state.days,
            )
            runs = _summarize_runs(store, state.read(state.days), state.days)
            write_manifests(store, runs, started_at)

    store.use_buckets(buckets)
    calls_df = feed.read(schemas.US_CALL).withColumn("market", F.lit(US))
    return feed.start(filter_to_sessions(calls_df, holidays), process_batch)


def start_us_market(
    feed: Feed,
    store: Store,
    data_dir: str,
    settings: LoadSettings = DEFAULT_SETTINGS,
    buckets: int = DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Sync the master, snapshots, bars, quarantine log and manifests with US listings and responses.

    The feed directory contains the `listings` and `us_responses` tables, and `data_dir` contains the
    holidays and any watchlists. Responses are kept in state even for inactive instruments, so a late
    listing can add or remove bars for its own day and for later days.
    """
    holidays = read_table(feed.spark, data_dir, "market_holidays")
    # The active instruments, per day, whose responses have been applied to the store.
    applied_keys = DailyDataset(
        feed.spark, f"{feed.state_dir}/admitted", _TICKER_DAY_SCHEMA, MARKET_DAY_KEY
    )

    def apply_listings(
        listing_days: Sequence[MarketDay],
    ) -> tuple[set[MarketDay], DataFrame]:
        """Update the master and return the potentially affected days and their active instruments."""
        if not listing_days:
            return set(), applied_keys.read([])
        replay = replay_changes(
            store, listing_days, holidays, settings.safety_threshold
        )
        _, active_df = run_concurrently(
            feed.spark,
            lambda: write_master(store, replay),
            lambda: materialize(
                get_active_instruments(store, listing_days, replay), "active"
            ),
        )
        return {
            *listing_days,
            *(MarketDay(step.market, step.run_date) for step in replay.steps),
        }, active_df

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        started_at = now()
        listings_df = conform_to_schema(batch_df.filter("is_listing"), schemas.LISTING)
        calls_df = conform_to_schema(
            batch_df.filter(~F.col("is_listing")), schemas.US_CALL
        )
        listing_days, state = run_concurrently(
            feed.spark,
            lambda: store_listings(
                feed, store, listings_df, batch_id, data_dir, settings
            ),
            lambda: _merge_latest_responses(feed, calls_df, batch_id, buckets),
        )
        replayed_days, replayed_active_df = apply_listings(listing_days)
        response_keys_df = (
            state.read()
            .filter(F.col("batch") == batch_id)
            .select(*_TICKER_DAY_SCHEMA.names)
        )
        changed_keys_df = symmetric_difference(
            replayed_active_df, applied_keys.read(replayed_days)
        ).union(response_keys_df)
        changed_keys_df = materialize(changed_keys_df, "changed-tickers")

        days = sorted(
            {*listing_days, *state.days, *collect_market_days(changed_keys_df)}
        )
        active_df = replayed_active_df.union(
            applied_keys.read(set(days) - replayed_days)
        )
        responses_df = state.read(days)
        active_responses_df = filter_to_active(responses_df, active_df)
        updates_df = filter_to_active(
            responses_df.join(changed_keys_df, changed_keys_df.columns, "left_semi"),
            active_df,
        )
        _upsert_responses(store, updates_df, changed_keys_df, days)
        runs = _finalize_runs(
            store,
            _summarize_runs(store, active_responses_df, days),
            collect_market_days(responses_df),
        )
        write_manifests(store, runs, started_at)
        # Write this last so that a retried batch still detects the changes it has to apply.
        applied_keys.replace(replayed_active_df, covering=replayed_days)

    store.use_buckets(buckets)
    listings_df = feed.read(schemas.LISTING, "listings").filter(F.col("market") == US)
    calls_df = feed.read(schemas.US_CALL, "us_responses").withColumn(
        "market", F.lit(US)
    )
    combined_df = listings_df.withColumn("is_listing", F.lit(True)).unionByName(
        calls_df.withColumn("is_listing", F.lit(False)), allowMissingColumns=True
    )
    return feed.start(filter_to_sessions(combined_df, holidays), process_batch)


def _merge_latest_responses(
    feed: Feed, calls_df: DataFrame, batch_id: int, buckets: int
) -> Ledger:
    """Merge a batch into the latest responses, tagging each with its `batch` ID and `fetched` bar count."""
    fetched_count = F.zeroifnull(F.array_size("elements"))
    metadata_cols = {
        "batch": F.lit(batch_id),
        "fetched": fetched_count,
        "bucket": instrument_bucket(buckets),
    }
    return merge_batch(
        feed,
        "replies",
        us.parse_responses(calls_df).withColumns(metadata_cols),
        batch_id,
        lambda responses_df: keep_latest(
            responses_df, ["source_id", *MARKET_DAY_KEY], by="seq"
        ),
        [*MARKET_DAY_KEY, "bucket"],
    )


def _upsert_responses(
    store: Store,
    responses_df: DataFrame,
    changed_keys_df: DataFrame,
    days: Sequence[MarketDay],
) -> None:
    """Replace the bars and quarantine entries of the changed ticker-days with those from `responses_df`."""
    with cached(check_replies(responses_df)) as validated_df:
        failure_dfs = build_quarantine_entries(
            validated_df
        ), us.extract_response_errors(responses_df)
        entries_df = merge_quarantine_entries(*failure_dfs, created_at=now())
        run_concurrently(
            store.spark,
            lambda: store.bars.upsert(
                filter_valid_bars(validated_df), changed_keys_df, days
            ),
            lambda: store.quarantine.upsert(entries_df, changed_keys_df, days),
        )


def _summarize_runs(
    store: Store, responses_df: DataFrame, days: Sequence[MarketDay]
) -> list[Run]:
    """Build one run summary per day from all of its latest responses and stored quarantine entries."""
    quarantine_aggs = {
        "entries": F.count("*"),
        "rejected": F.count_if(F.col("stage") == VALIDATION),
    }
    fetched_counts, quarantine_counts = run_concurrently(
        store.spark,
        lambda: aggregate_per_day(responses_df, days, bars=F.sum("fetched")),
        lambda: aggregate_per_day(store.quarantine.read(days), days, **quarantine_aggs),
    )
    return [
        Run(
            *day,
            fetched_count=fetched_counts[day]["bars"],
            quarantined_count=quarantine_counts[day]["rejected"],
            files_written=list_price_files(quarantine_counts[day]["entries"] > 0),
        )
        for day in days
    ]


def _finalize_runs(
    store: Store, runs: Sequence[Run], price_days: Sequence[MarketDay]
) -> list[Run]:
    """Finalize the runs as a backfill would: a day fails until both its listings and prices arrive."""
    days = [MarketDay(run.market, run.date) for run in runs]
    listing_days = sorted(set(days) & set(store.universe.partitions((US,))))
    universe_sizes = aggregate_per_day(
        store.universe.read(listing_days), listing_days, size=F.count("*")
    )

    def finalize_run(day: MarketDay, run: Run) -> Run:
        if day not in universe_sizes:
            return Run(*day, errors=(NO_LISTINGS_ERROR,))
        run = run if day in price_days else Run(*day, errors=(NO_PRICES_ERROR,))
        return run.after_universe(universe_sizes[day]["size"])

    return list(map(finalize_run, days, runs))
