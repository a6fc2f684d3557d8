"""Data quality checks on the landing zone, to run before or alongside a load."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.markets import KRX, US
from daybook.operators.calendar import with_session_decision
from daybook.operators.master import Replay
from daybook.runtime import union_all
from daybook.schemas import MARKET_DAY_KEY
from daybook.sources.listings import exclusion_reason

# HyperLogLog with 2^16 registers: a standard error of 0.4% using 32 KB per sketch.
SKETCH_BITS = 16
# With this many counters, the error in a frequent item's count is below 0.1% of all rows.
TRACKED_ITEMS = 4096


def check_trading_days(
    listings: DataFrame, krx_prices: DataFrame, us_calls: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Report whether the exchange was open and how many rows landed for each landed market-day."""
    landed_dfs = [
        listings.select(*MARKET_DAY_KEY, F.lit(True).alias("is_listing")),
        *[
            df.select(
                F.lit(market).alias("market"),
                "run_date",
                F.lit(False).alias("is_listing"),
            )
            for market, df in {KRX: krx_prices, US: us_calls}.items()
        ],
    ]
    counts = (
        union_all(landed_dfs)
        .groupBy(*MARKET_DAY_KEY)
        .agg(
            F.count_if("is_listing").alias("listing_rows"),
            F.count_if(~F.col("is_listing")).alias("price_rows"),
        )
    )
    return with_session_decision(counts, holidays).select(
        *MARKET_DAY_KEY, "decision", "listing_rows", "price_rows"
    )


def count_listing_exclusions(listings: DataFrame) -> DataFrame:
    """Count each listing snapshot's rows by `finding`: `eligible` or the exclusion reason.

    When the guard triggers, this distinguishes a truncated snapshot from one whose labels changed.
    """
    finding = F.coalesce(exclusion_reason(), F.lit("eligible")).alias("finding")
    return listings.groupBy(*MARKET_DAY_KEY, finding).agg(
        F.count("*").alias("listings")
    )


def compute_fetch_coverage(replay: Replay, responses: DataFrame) -> DataFrame:
    """Count fetch outcomes for active instruments, and calls for inactive ones, per US run date."""
    is_us = F.col("market") == US
    join_keys = ["source_id", *MARKET_DAY_KEY]
    expected_calls = (
        replay.active_by_day().filter(is_us).withColumn("wanted", F.lit(True))
    )
    elements = F.col("elements")
    outcome = (
        F.when(elements.isNull(), "failed")
        .when(F.size(elements) == 0, "empty")
        .otherwise("with_bars")
    )
    actual_calls = responses.select(*join_keys, outcome.alias("outcome"))
    category = F.when(F.col("wanted").isNull(), "inactive_called").otherwise(
        F.coalesce("outcome", F.lit("not_called"))
    )
    categories = ["with_bars", "empty", "failed", "not_called", "inactive_called"]
    counts = (
        actual_calls.join(expected_calls, join_keys, "full")
        .groupBy("run_date")
        .agg(
            F.count("wanted").alias("active"),
            *[F.count_if(category == name).alias(name) for name in categories],
        )
    )
    run_dates = replay.guard_report().filter(is_us).select("run_date")
    return run_dates.join(counts, "run_date", "left").fillna(0)


def estimate_distinct_coverage(raw_bars: DataFrame) -> DataFrame:
    """Estimate distinct instruments and instrument-days per market, by month and overall ('all').

    The input is scanned once and only sketches are shuffled. Monthly sketches are merged to
    produce the total.
    """

    def build_sketch(*columns: str) -> Column:
        # Hash first, because the sketch ignores empty strings and accepts only a single column.
        key_hash = F.when(F.col("source_id").isNotNull(), F.xxhash64(*columns))
        return F.hll_sketch_agg(key_hash, SKETCH_BITS)

    monthly = raw_bars.groupBy(
        "market", F.trunc("run_date", "month").alias("month")
    ).agg(
        F.count("*").alias("landed_rows"),
        build_sketch("source_id").alias("instruments"),
        build_sketch("source_id", "run_date").alias("instrument_days"),
    )
    period = F.explode(F.array(F.date_format("month", "yyyy-MM"), F.lit("all")))
    return (
        monthly.withColumn("period", period)
        .groupBy("market", "period")
        .agg(
            F.sum("landed_rows").alias("landed_rows"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in ("instruments", "instrument_days")
            ],
        )
    )


def find_heavy_hitters(
    raw_bars: DataFrame, upper_threshold: float = 0.02, lower_threshold: float = 0.015
) -> DataFrame:
    """Find instruments that account for a large share of all landed rows with a non-null id.

    Instruments with a share of at least `upper_threshold` are always reported, and those below
    `lower_threshold` never are. A fixed-size frequent-items sketch finds them in one pass,
    regardless of cardinality. Its error bound is deterministic and well within the gap between
    the two thresholds.
    """
    max_items_tracked = max(
        TRACKED_ITEMS, math.ceil(10 / (upper_threshold - lower_threshold))
    )
    most_frequent = F.call_function(
        "approx_top_k",
        F.col("source_id"),
        F.lit(math.ceil(1 / lower_threshold)),
        F.lit(max_items_tracked),
    )
    by_market = (
        raw_bars.filter(F.col("source_id").isNotNull())
        .groupBy("market")
        .agg(F.count("*").alias("rows"), most_frequent.alias("leaders"))
    )
    overall = by_market.agg(
        F.sum("rows").alias("total_rows"),
        F.collect_list(F.struct("market", "leaders")).alias("markets"),
    )
    return (
        overall.select("total_rows", F.inline("markets"))
        .select(
            "market",
            F.inline("leaders").alias("source_id", "estimated_rows"),
            "total_rows",
        )
        .filter(
            F.col("estimated_rows")
            >= F.col("total_rows") * (upper_threshold + lower_threshold) / 2
        )
    )
