"""Validate and write prices for a set of market-days. Shared by batch and streaming jobs."""

from collections.abc import Sequence
from contextlib import nullcontext
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.rules import has_required_keys, has_date_mismatch
from daybook.markets import MarketDay
from daybook.monitoring.deliveries import build_load_warnings
from daybook.operators.adjustments import (
    copy_raw_to_adjusted,
    join_provider_adjustments,
)
from daybook.operators.master import filter_to_active
from daybook.operators.quarantine import merge_quarantine_entries
from daybook.operators.validation import (
    check_bars,
    build_quarantine_entries,
    pick_survivors,
    filter_valid_bars,
    with_validation_outcomes,
)
from daybook.plans.runs import Run, now
from daybook.runtime import cached, run_concurrently
from daybook.schemas import MARKET_DAY_KEY
from daybook.sources import krx, us
from daybook.store import Store
from daybook.store.dataset import partition_stats_agg


def store_krx_lines(
    store: Store, lines_df: DataFrame, days: Sequence[MarketDay]
) -> list[Run]:
    """Store Korean price lines, using the raw values as the adjusted values.

    The price file covers the whole exchange, and its lines are not filtered to listed instruments.
    """
    return store_checked_bars(
        store,
        check_bars(copy_raw_to_adjusted(krx.parse_price_bars(lines_df))),
        days,
        warn=True,
    )


def store_adjusted_krx_lines(
    store: Store,
    lines_df: DataFrame,
    days: Sequence[MarketDay],
    calls_df: DataFrame,
    active: DataFrame,
) -> list[Run]:
    """Store Korean price lines, with the provider's adjusted values for the `active` instruments.

    A failed API call is logged but never drops the bar. Rows are deduplicated before each join
    to avoid skewed join keys.
    """
    adjusted_df = filter_to_active(krx.extract_adjusted_prices(calls_df), active)
    deduped_df = join_provider_adjustments(
        pick_survivors(krx.parse_price_bars(lines_df)), adjusted_df
    )
    errors_df = filter_to_active(krx.extract_adjusted_call_errors(calls_df), active)
    return store_checked_bars(
        store, with_validation_outcomes(deduped_df), days, errors_df, warn=True
    )


def store_us_calls(
    store: Store, calls_df: DataFrame, days: Sequence[MarketDay], active: DataFrame
) -> list[Run]:
    """Store the bars from US API responses for the `active` instruments."""
    with cached(filter_to_active(us.parse_responses(calls_df), active)) as responses_df:
        errors_df = us.extract_response_errors(responses_df)
        return store_checked_bars(
            store, check_replies(responses_df), days, errors_df, warn=True
        )


def check_replies(responses_df: DataFrame) -> DataFrame:
    """Validate the bars in parsed US responses, using array position as the arrival order."""
    return check_bars(
        us.extract_response_bars(responses_df).withColumnRenamed("position", "seq")
    )


def store_checked_bars(
    store: Store,
    checked_df: DataFrame,
    days: Sequence[MarketDay],
    *call_error_dfs: DataFrame,
    warn: bool = False,
    cache: bool = True,
) -> list[Run]:
    """Overwrite the bar and quarantine partitions for `days` with the validation results.

    A day's bars are cleared if none are valid, and its quarantine log is cleared if nothing failed.
    Warnings are overwritten if `warn` is set, and otherwise cleared as stale. Pass `cache=False`
    if `checked_df` is derived directly from data that is already cached.
    """
    arrivals = F.col("arrivals")
    metrics = {
        "fetched_count": F.sum(arrivals),
        "quarantined_count": F.count("failure"),
    }
    if warn:
        metrics["off_date_count"] = F.sum(
            F.when(has_required_keys() & has_date_mismatch(), arrivals)
        )
        metrics["duplicate_count"] = F.sum(F.when(has_required_keys(), arrivals - 1))

    def store_warnings() -> None:
        if warn and any(run.off_date_count or run.duplicate_count for run in runs):
            store.warnings.replace(build_load_warnings(checked_df), covering=days)
        else:
            store.warnings.clear(days)

    with cached(checked_df) if cache else nullcontext():
        # Compute the run metrics and the partition stats that both writes need in a single pass.
        valid_agg = partition_stats_agg(F.col("valid"))
        failed_agg = partition_stats_agg(F.col("failure").isNotNull())
        daily_stats = aggregate_per_day(
            checked_df, days, valid=valid_agg, failed=failed_agg, **metrics
        )
        runs = [
            Run(*day, **{name: daily_stats[day][name] for name in metrics})
            for day in days
        ]
        bar_stats, quarantine_stats = (
            {day: stats[name] for day, stats in daily_stats.items() if stats[name]}
            for name in ("valid", "failed")
        )
        quarantine_df = merge_quarantine_entries(
            build_quarantine_entries(checked_df), *call_error_dfs, created_at=now()
        )
        _, quarantine_counts, _ = run_concurrently(
            store.spark,
            lambda: store.bars.replace(
                filter_valid_bars(checked_df), days, extents=bar_stats
            ),
            lambda: store.quarantine.replace(
                quarantine_df,
                days,
                cache=bool(call_error_dfs),
                extents=None if call_error_dfs else quarantine_stats,
            ),
            store_warnings,
        )
    return [
        run._replace(files_written=list_price_files(day in quarantine_counts))
        for day, run in zip(days, runs)
    ]


def aggregate_per_day(
    df: DataFrame, days: Sequence[MarketDay], **aggregations: Column
) -> dict[MarketDay, dict[str, Any]]:
    """Collect named aggregates for each market-day in `days` or `df`, defaulting to 0."""
    results = {day: dict.fromkeys(aggregations, 0) for day in days}
    for market, run_date, *values in (
        df.groupBy(*MARKET_DAY_KEY).agg(*aggregations.values()).collect()
    ):
        results[MarketDay(market, run_date)] = {
            name: value or 0 for name, value in zip(aggregations, values)
        }
    return results


def list_price_files(has_quarantine_entries: bool) -> tuple[str, ...]:
    """Return the manifest's `files_written` entries for a day whose prices were stored."""
    return ("ohlcv", "quarantine") if has_quarantine_entries else ("ohlcv",)
