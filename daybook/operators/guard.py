"""Mass-delisting guard that rejects a snapshot missing too many of the active instruments.

Each snapshot is compared with the last *accepted* one, so the decisions are sequential. However,
they depend only on how many ids two days have in common. Spark counts those overlaps for all days
in one job, and the driver then iterates over the counts, which are a few values per market-day.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from datetime import date
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook import schemas
from daybook.markets import MarketDay
from daybook.runtime import broadcast_days, create_local_table
from daybook.schemas import INSTRUMENT_KEY, MARKET_DAY_KEY

DEFAULT_SAFETY_THRESHOLD = 0.20

# Overlaps are precomputed for days up to this many steps apart. A longer streak of rejected days
# triggers one extra job, which compares the last accepted day with all later days.
LOOKAHEAD = 4

GUARD_STEP_SCHEMA = schemas.table(
    schemas.MARKET_DAY,
    active_before=schemas.LONG,
    snapshot_size=schemas.LONG,
    missing=schemas.LONG,
    missing_ratio=schemas.DOUBLE,
    tripped=schemas.BOOLEAN,
)


class GuardStep(NamedTuple):
    """Result of the guard check for one market-day."""

    market: str
    run_date: date
    active_before: int
    snapshot_size: int
    missing: int
    missing_ratio: float
    tripped: bool


def evaluate_guard_steps(
    master: DataFrame,
    snapshots: DataFrame,
    days: Iterable[MarketDay],
    threshold: float = DEFAULT_SAFETY_THRESHOLD,
    threshold_overrides: Mapping[MarketDay, float] | None = None,
) -> list[GuardStep]:
    """Check the snapshots of `days` in date order, starting from the master's active ids.

    A day trips the guard if the fraction of active ids it is missing strictly exceeds `threshold`,
    in which case the active set is unchanged. A day with no rows counts as an empty snapshot.
    `threshold_overrides` can raise the threshold for individual days, but not lower it.
    """
    numbered_days = [
        (market, run_date, step_number)
        for _, market_days in groupby(sorted(set(days)), key=itemgetter(0))
        for step_number, (market, run_date) in enumerate(market_days, start=1)
    ]
    presence = _build_presence(master, snapshots, numbered_days)
    overlap_counts = defaultdict(int, _count_overlaps(_build_lookahead_pairs(presence)))
    last_accepted = defaultdict(int)
    steps = []
    for market, run_date, step_number in numbered_days:
        anchor_step = last_accepted[market]
        if step_number - anchor_step == LOOKAHEAD + 1:
            overlap_counts.update(
                _count_overlaps(_build_anchor_pairs(presence, market, anchor_step))
            )
        active_count = overlap_counts[market, anchor_step, anchor_step]
        missing_count = active_count - overlap_counts[market, anchor_step, step_number]
        missing_ratio = missing_count / active_count if active_count else 0.0
        snapshot_size = overlap_counts[market, step_number, step_number]
        tripped = missing_ratio > max(
            threshold, (threshold_overrides or {}).get(MarketDay(market, run_date), 0.0)
        )
        steps.append(
            GuardStep(
                market,
                run_date,
                active_count,
                snapshot_size,
                missing_count,
                missing_ratio,
                tripped,
            )
        )
        if not tripped:
            last_accepted[market] = step_number
    return steps


def _build_presence(
    master: DataFrame, snapshots: DataFrame, numbered_days: list[tuple]
) -> DataFrame:
    """Return the instruments listed at each step. Step 0 is the master's active set."""
    schema = schemas.table(schemas.MARKET_DAY, step=schemas.INT)
    step_lookup = broadcast_days(
        create_local_table(master.sparkSession, numbered_days, schema)
    )
    active_ids = master.filter("is_active").select(
        *INSTRUMENT_KEY, F.lit(0).alias("step")
    )
    return active_ids.union(
        snapshots.join(step_lookup, MARKET_DAY_KEY).select(*active_ids.columns)
    )


def _build_lookahead_pairs(presence: DataFrame) -> DataFrame:
    window = Window.partitionBy(*INSTRUMENT_KEY).orderBy("step")
    upcoming_steps = F.array(
        *[F.lead("step", offset).over(window) for offset in range(LOOKAHEAD + 1)]
    )
    return (
        presence.withColumn("upcoming", upcoming_steps)
        .select("market", "step", F.explode("upcoming").alias("later"))
        .filter(F.col("later") - F.col("step") <= LOOKAHEAD)
    )


def _build_anchor_pairs(
    presence: DataFrame, market: str, anchor_step: int
) -> DataFrame:
    market_presence = presence.filter(F.col("market") == market)
    return (
        market_presence.filter(F.col("step") > anchor_step)
        .join(
            market_presence.filter(F.col("step") == anchor_step),
            INSTRUMENT_KEY,
            "left_semi",
        )
        .select(
            "market", F.lit(anchor_step).alias("step"), F.col("step").alias("later")
        )
    )


def _count_overlaps(pairs: DataFrame) -> dict[tuple[str, int, int], int]:
    count_rows = pairs.groupBy("market", "step", "later").count().collect()
    return {
        (market, step, later_step): count
        for market, step, later_step, count in count_rows
    }
