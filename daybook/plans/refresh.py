"""Apply re-fetched days to an existing store."""

from collections.abc import Mapping, Sequence
from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import first_matching_label
from daybook.markets import MarketDay
from daybook.operators.calendar import collect_market_days, filter_to_market_days
from daybook.operators.normalize import normalize_deliveries
from daybook.operators.validation import (
    check_bars,
    get_latest_deliveries,
    filter_to_deliveries,
)
from daybook.plans.prices import aggregate_per_day, store_checked_bars
from daybook.plans.runs import Run, load_with_failure_isolation, now, write_manifests
from daybook.runtime import materialize, create_local_table
from daybook.schemas import DELIVERY_KEY, MARKET_DAY_KEY
from daybook.sources.manifests import STATUS_SUCCESS
from daybook.store import Store

KEPT = "kept"
RERUN = "rerun"
NO_INPUT = "no_input"


def apply_deliveries(
    store: Store, raw_bars_df: DataFrame, days: Sequence[MarketDay] | None = None
) -> list[Run]:
    """Overwrite each delivered market-day, or each of `days` if given, with its latest delivery.

    Bars that are missing or invalid in that delivery are removed from the day. Each day gets a new
    manifest. A day that cannot be written gets a failed manifest and does not stop the others.
    """
    started_at, precomputed_df = now(), None
    if days is None:
        # If this scan fails, each attempt below reads only its own days, isolating the bad ones.
        with suppress(PySparkException, Py4JJavaError):
            precomputed_df = _get_latest_delivery_counts(raw_bars_df)
        days = collect_market_days(
            raw_bars_df if precomputed_df is None else precomputed_df
        )

    def load_batch(batch_days: Sequence[MarketDay]) -> list[Run]:
        batch_df = filter_to_market_days(raw_bars_df, batch_days)
        latest_df = (
            _get_latest_delivery_counts(batch_df)
            if precomputed_df is None
            else precomputed_df
        )
        checked_df = check_bars(
            normalize_deliveries(filter_to_deliveries(batch_df, latest_df)),
            DELIVERY_KEY,
        )
        fetched_counts = {
            (row.market, row.run_date): row.fetched for row in latest_df.collect()
        }
        return store_deliveries(
            store, checked_df, {day: fetched_counts.get(day) or 0 for day in batch_days}
        )

    runs = load_with_failure_isolation(days, load_batch)
    write_manifests(store, runs, started_at)
    return runs


def store_deliveries(
    store: Store,
    checked_df: DataFrame,
    fetched_counts: Mapping[MarketDay, int],
    cache: bool = True,
) -> list[Run]:
    """Store one validated delivery per day in `fetched_counts`, which gives its input row count."""
    runs = store_checked_bars(store, checked_df, list(fetched_counts), cache=cache)
    return [
        run._replace(fetched_count=count)
        for run, count in zip(runs, fetched_counts.values())
    ]


def count_fetched(
    bitmaps_df: DataFrame, days: Sequence[MarketDay]
) -> dict[MarketDay, int]:
    """Count rows per day from `build_arrival_bitmaps` output. A row landed twice counts once."""
    counts = aggregate_per_day(bitmaps_df, days, fetched=_arrival_count())
    return {day: counts[day]["fetched"] for day in days}


def build_arrival_bitmaps(raw_bars_df: DataFrame) -> DataFrame:
    """Encode each delivery's distinct `seq` values as a bitmap, with one row per 64-bit `word`."""
    bit_mask = F.expr("shiftleft(1L, int(pmod(seq, 64)))").alias("bits")
    word_index = F.shiftright("seq", 6).alias("word")
    return merge_arrival_bitmaps(
        raw_bars_df.select(*DELIVERY_KEY, word_index, bit_mask)
    )


def merge_arrival_bitmaps(bitmaps_df: DataFrame) -> DataFrame:
    """Merge partial results of `build_arrival_bitmaps` with a bitwise OR."""
    return bitmaps_df.groupBy(*DELIVERY_KEY, "word").agg(F.bit_or("bits").alias("bits"))


def recover_incomplete_runs(store: Store, raw_bars_df: DataFrame) -> DataFrame:
    """Rerun the delivered market-days that have no successful manifest, and report on all days.

    Stored bars alone do not mean a day is complete, since a run may have crashed between writes.
    For the same reason, manifests are written last: if this job crashes, the next run retries.
    """
    status_df = store.run_history().select(
        *MARKET_DAY_KEY, (F.col("status") == STATUS_SUCCESS).alias("finished")
    )
    action = first_matching_label(
        {KEPT: F.col("finished"), RERUN: F.col("landed") > 0}
    ).otherwise(NO_INPUT)
    # Materialize the recovery plan now, because its source datasets are about to be overwritten.
    plan_df = materialize(
        status_df.join(
            _count_rows_per_day(raw_bars_df, "landed"), MARKET_DAY_KEY, "full"
        )
        .join(
            _count_rows_per_day(store.bars.read(), "bars_before"),
            MARKET_DAY_KEY,
            "full",
        )
        .select(*MARKET_DAY_KEY, action.alias("action"), "bars_before"),
        "recovery-plan",
    )
    rerun_days = collect_market_days(plan_df.filter(F.col("action") == RERUN))
    if failed_runs := [
        run for run in apply_deliveries(store, raw_bars_df, rerun_days) if run.errors
    ]:
        raise RuntimeError(
            f"{len(failed_runs)} days failed again, the first as {failed_runs[0]}"
        )
    return (
        plan_df.join(
            _count_rows_per_day(store.bars.read(), "bars_after"), MARKET_DAY_KEY, "left"
        )
        .join(
            _count_rows_per_day(store.quarantine.read(), "quarantined_after"),
            MARKET_DAY_KEY,
            "full",
        )
        .fillna(0)
        .fillna(NO_INPUT, "action")
    )


def _get_latest_delivery_counts(raw_bars_df: DataFrame) -> DataFrame:
    """Eagerly compute each market-day's latest delivery and its `fetched` row count in one scan."""
    counts_df = (
        build_arrival_bitmaps(raw_bars_df)
        .groupBy(*DELIVERY_KEY)
        .agg(_arrival_count().alias("fetched"))
    )
    latest_df = get_latest_deliveries(counts_df, keep=["fetched"])
    return create_local_table(
        raw_bars_df.sparkSession, latest_df.collect(), latest_df.schema
    )


def _arrival_count() -> Column:
    return F.sum(F.bit_count("bits"))


def _count_rows_per_day(df: DataFrame, output_col: str) -> DataFrame:
    return df.groupBy(*MARKET_DAY_KEY).agg(F.count("*").alias(output_col))
