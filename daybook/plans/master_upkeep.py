"""Keep the instrument master consistent with the stored snapshots applied in date order.

A new day is applied incrementally to the current master. That would be incorrect for a rerun, a
correction or an out-of-order load, because an old snapshot would delist everything listed since.
Each update therefore first saves the master as of just before its first day as a restore point,
and a backdated update replays from the nearest one. The result depends only on the snapshots, not
on when or how often they were loaded, and the cost only on how far back the change goes.
"""

import logging
from collections.abc import Iterable
from functools import partial
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook import schemas
from daybook.markets import MarketDay
from daybook.operators.calendar import filter_to_sessions
from daybook.operators.guard import DEFAULT_SAFETY_THRESHOLD
from daybook.operators.master import Replay
from daybook.runtime import run_concurrently, create_local_table, union_all
from daybook.store import Store

log = logging.getLogger(__name__)

# Earlier restore points to retain for fast reruns. Beyond these, only each month's first is kept.
RECENT_RESTORE_POINTS = 5


def update_master(
    store: Store,
    changed: Iterable[MarketDay],
    holidays: DataFrame | None,
    threshold: float = DEFAULT_SAFETY_THRESHOLD,
) -> None:
    """Update the master after the snapshots for the `changed` days have been written.

    If `holidays` is given, snapshots of non-trading days are ignored; otherwise all are used.
    A master that exists before the first update is treated as the state before all snapshots,
    unless `record_master_import` has set its as-of date, in which case older snapshots are skipped.
    """
    write_master(store, replay_changes(store, changed, holidays, threshold))


def replay_changes(
    store: Store,
    changed: Iterable[MarketDay],
    holidays: DataFrame | None,
    threshold: float,
) -> Replay:
    """Run `update_master` without the final `write_master`. The result stays valid after it."""
    as_of_dates = dict(store.master_imports.read().collect())
    days = _list_snapshot_days(store, holidays)
    days = [
        day for day in days if day.run_date >= as_of_dates.get(day.market, day.run_date)
    ]
    first_changes = _first_day_per_market(set(changed) & set(days))
    tasks = [
        partial(_find_replay_start, store, day, days, threshold)
        for day in first_changes
    ]
    return _replay_from(
        store, dict(run_concurrently(store.spark, *tasks)), days, threshold
    )


def write_master(store: Store, replay: Replay) -> None:
    """Overwrite the master partition of each market that has a step in `replay`."""
    partitions = {(step.market,) for step in replay.steps}
    store.instruments.overwrite(replay.master(), covering=partitions)


def get_active_instruments(
    store: Store, days: Iterable[MarketDay], replay: Replay
) -> DataFrame:
    """Return the active instruments after each step of `replay` and on the remaining `days`.

    Days that predate an imported master are not replayed, so they fall back to their own snapshots.
    """
    replayed_days = {(step.market, step.run_date) for step in replay.steps}
    active_df = replay.active_by_day()
    return active_df.union(
        store.universe.read(set(days) - replayed_days).select(*active_df.columns)
    )


def record_master_import(store: Store, master_df: DataFrame) -> None:
    """Record an imported master's as-of date per market so that older snapshots are not applied."""
    as_of_df = master_df.groupBy("market").agg(F.max("last_updated").alias("as_of"))
    store.master_imports.replace(as_of_df.dropna())


def rebuild_master(
    store: Store, holidays: DataFrame, threshold: float = DEFAULT_SAFETY_THRESHOLD
) -> None:
    """Rebuild the master from the stored snapshots, discarding its current contents."""
    days = _list_snapshot_days(store, holidays)
    initial_masters = dict.fromkeys(
        _first_day_per_market(days), store.instruments.read([])
    )
    write_master(store, _replay_from(store, initial_masters, days, threshold))
    store.master_imports.clear((day.market,) for day in initial_masters)


def _find_replay_start(
    store: Store, changed: MarketDay, days: list[MarketDay], threshold: float
) -> tuple[MarketDay, DataFrame]:
    """Return the day to replay a market from, and its master as of just before that day."""
    master_df = store.instruments.read([(changed.market,)])
    restore_points = store.restore_points.partitions((changed.market,))
    earlier_days = [
        day for day in days if day.market == changed.market and day < changed
    ]
    if not restore_points and not earlier_days:
        return changed, master_df

    last_applied = master_df.agg(F.max("last_updated")).first()[0]
    if not restore_points or (
        last_applied
        and last_applied < changed.run_date
        and restore_points[-1] < changed
    ):
        unapplied_days = [
            day
            for day in earlier_days
            if not last_applied or day.run_date > last_applied
        ]
        return min(unapplied_days, default=changed), master_df

    # An empty restore point is stale, except for the first one, which precedes every snapshot.
    candidates = [point for point in reversed(restore_points[1:]) if point <= changed]
    valid_points = (
        point
        for point in candidates
        if not store.restore_points.read([point]).isEmpty()
    )
    point = next(valid_points, restore_points[0])
    restored_df = store.restore_points.read([point])
    catchup_days = [day for day in earlier_days if day >= point]
    return changed, (
        _replay_snapshots(store, restored_df, catchup_days, threshold).master()
        if catchup_days
        else restored_df
    )


def _replay_from(
    store: Store,
    initial_masters: dict[MarketDay, DataFrame],
    days: list[MarketDay],
    threshold: float,
) -> Replay:
    """Save each initial master as a restore point, then replay the snapshots from that day on."""
    start_dates = dict(initial_masters.keys())

    def filter_from_start(candidates: Iterable[tuple]) -> list[MarketDay]:
        return [
            MarketDay(market, run_date)
            for market, run_date in candidates
            if market in start_dates and run_date >= start_dates[market]
        ]

    dated_masters = [
        df.withColumn("run_date", F.lit(day.run_date))
        for day, df in initial_masters.items()
    ]
    new_points_df = union_all([store.restore_points.read([]), *dated_masters])
    saved_points = store.restore_points.partitions()
    expired_points = [
        point
        for day in initial_masters
        for point in _find_expired_restore_points(day, saved_points)
    ]
    store.restore_points.replace(
        new_points_df,
        covering=[*initial_masters, *filter_from_start(saved_points), *expired_points],
    )

    replay = _replay_snapshots(
        store,
        store.restore_points.read(initial_masters),
        filter_from_start(days),
        threshold,
    )
    for step in replay.steps:
        if step.tripped:
            log.warning(
                "too many instruments vanished, so this list was not applied: %s", step
            )
    return replay


def _find_expired_restore_points(
    new_point: MarketDay, saved_points: list[tuple]
) -> list[tuple]:
    """Return the restore point leaving the retention window, unless it is its month's first."""
    earlier_points = [
        point
        for point in saved_points
        if point[0] == new_point.market and point < new_point
    ]
    outside_window = earlier_points[:-RECENT_RESTORE_POINTS]
    months = [run_date.replace(day=1) for _, run_date in outside_window[-2:]]
    return outside_window[-1:] if len(set(months)) < len(months) else []


def _replay_snapshots(
    store: Store, opening: DataFrame, days: list[MarketDay], threshold: float
) -> Replay:
    """Replay stored snapshots, saving an override for each day that needed a raised threshold.

    Without the override, a later backfill spanning a real mass delisting would reject that
    snapshot and every subsequent one.
    """
    override_rows = store.guard_waivers.read().collect()
    overrides = {
        MarketDay(market, run_date): max_ratio
        for market, run_date, max_ratio in override_rows
    }
    replay = Replay.of(opening, store.universe.read(days), days, threshold, overrides)
    new_overrides = [
        (step.market, step.run_date, threshold)
        for step in replay.steps
        if DEFAULT_SAFETY_THRESHOLD < step.missing_ratio <= threshold
    ]
    if new_overrides:
        store.guard_waivers.overwrite(
            create_local_table(store.spark, new_overrides, schemas.GUARD_OVERRIDE)
        )
    return replay


def _list_snapshot_days(store: Store, holidays: DataFrame | None) -> list[MarketDay]:
    stored_days = [MarketDay(*partition) for partition in store.universe.partitions()]
    if holidays is None:
        return stored_days
    sessions_df = filter_to_sessions(
        create_local_table(store.spark, stored_days, schemas.MARKET_DAY), holidays
    )
    return sorted(MarketDay(*row) for row in sessions_df.collect())


def _first_day_per_market(days: Iterable[MarketDay]) -> list[MarketDay]:
    return [next(group) for _, group in groupby(sorted(days), key=attrgetter("market"))]
