"""Tests for the instrument master: daily merge rules, multi-day replay and out-of-order loads."""

import random
from datetime import date, timedelta

import pytest

from daybook import schemas
from daybook.markets import MarketDay
from daybook.operators.guard import LOOKAHEAD
from daybook.operators.master import Replay
from daybook.plans import master_upkeep
from daybook.plans.master_upkeep import rebuild_master, update_master
from tests.building import FRI, MON, SAT, THU, TUE, WED, make_df, instrument
from tests.comparing import assert_same_rows, collect_sorted_rows

PREVIOUS_TRADING_DAY = date(2026, 1, 30)
STATUS_COLUMNS = "source_id", "is_active", "delisted_date", "last_updated"


def apply_daily_snapshot(
    master: dict, snapshot: dict, day: date, threshold: float
) -> dict:
    """Merge one market's daily snapshot into the master.

    This is the pure-Python reference implementation. Both inputs map source IDs to rows.
    """
    active_ids = {key for key, row in master.items() if row["is_active"]}
    if active_ids and len(active_ids - snapshot.keys()) / len(active_ids) > threshold:
        return {key: row | {"last_updated": day} for key, row in master.items()}
    merged = snapshot | master
    for key, row in master.items():
        if key in snapshot:
            update_columns = ("ticker", "name", "exchange", "last_updated", "is_active")
            relisting_updates = {} if key in active_ids else {"delisted_date": None}
            merged[key] = (
                row
                | {name: snapshot[key][name] for name in update_columns}
                | relisting_updates
            )
        elif key in active_ids:
            merged[key] = row | {"is_active": False, "delisted_date": day}
    return merged


def build_expected_master(
    initial_rows: list[dict], snapshots: dict[date, list], threshold: float
) -> list[tuple]:
    master = {row["source_id"]: row for row in initial_rows}
    for day, rows in sorted(snapshots.items()):
        master = apply_daily_snapshot(
            master, {row["source_id"]: row for row in rows}, day, threshold
        )
    return [
        tuple(row[name] for name in schemas.INSTRUMENT.names) for row in master.values()
    ]


def replay_monday_snapshot(
    spark, initial_rows: list[dict], snapshot: list[dict], threshold: float = 0.2
):
    inputs = make_df(spark, schemas.INSTRUMENT, initial_rows), make_df(
        spark, schemas.SNAPSHOT, snapshot
    )
    return Replay.of(*inputs, [MarketDay("krx", MON)], threshold).master()


def instruments(ids: str, day: date = PREVIOUS_TRADING_DAY, **overrides) -> list[dict]:
    return [instrument(source_id, day, **overrides) for source_id in ids]


def test_initial_load_inserts_all_instruments(spark):
    master = replay_monday_snapshot(spark, [], instruments("AB", MON))
    assert collect_sorted_rows(master, "source_id", "is_active", "first_seen") == [
        ("A", True, MON),
        ("B", True, MON),
    ]


def test_snapshot_lists_delists_and_relists_instruments(spark):
    initial_rows = instruments("AB") + instruments(
        "CD", is_active=False, delisted_date=PREVIOUS_TRADING_DAY
    )
    master = replay_monday_snapshot(
        spark, initial_rows, instruments("ACE", MON), threshold=0.5
    )
    assert collect_sorted_rows(master, *STATUS_COLUMNS) == [
        ("A", True, None, MON),
        ("B", False, MON, PREVIOUS_TRADING_DAY),
        ("C", True, None, MON),
        ("D", False, PREVIOUS_TRADING_DAY, PREVIOUS_TRADING_DAY),
        ("E", True, None, MON),
    ]


def test_upsert_overwrites_mutable_columns_even_with_null_and_preserves_others(spark):
    snapshot = instruments("A", MON, name=None, exchange="KOSDAQ", asset_type="etf")
    master = replay_monday_snapshot(spark, instruments("A"), snapshot)
    assert collect_sorted_rows(
        master, "name", "exchange", "asset_type", "first_seen"
    ) == [(None, "KOSDAQ", "stock", PREVIOUS_TRADING_DAY)]


def test_guard_accepts_missing_ratio_equal_to_threshold(spark):
    master = replay_monday_snapshot(
        spark, instruments("ABCDE"), instruments("ABCD", MON)
    )
    assert collect_sorted_rows(master.filter("NOT is_active"), "source_id") == [("E",)]


def test_tripped_guard_changes_only_last_updated(spark):
    initial_rows = instruments("ABC") + instruments("D", is_active=False)
    master = replay_monday_snapshot(
        spark, initial_rows, instruments("ADE", MON, name="New")
    )
    assert collect_sorted_rows(master, "name", "is_active", "last_updated") == [
        (f"{source_id} Corp", source_id != "D", MON) for source_id in "ABCD"
    ]


def test_batch_replay_matches_sequential_daily_updates(spark):
    rng = random.Random(7)
    initial_rows = []
    snapshots = []
    days = []
    expected = []
    for market in map(str, range(40)):

        def sample_instruments(day: date, min_count: int) -> list[dict]:
            ids = rng.sample("ABCDEF", rng.randint(min_count, 6))
            asset_type = rng.choice(["stock", "etf"])
            return instruments(
                ids, day, market=market, name=str(day), asset_type=asset_type
            )

        market_rows = [
            row
            | {
                "is_active": rng.random() < 0.7,
                "delisted_date": rng.choice([None, PREVIOUS_TRADING_DAY]),
            }
            for row in sample_instruments(PREVIOUS_TRADING_DAY, 0)
        ]
        dates = [MON + timedelta(offset) for offset in range(rng.randint(0, 10))]
        market_snapshots = {
            day: sample_instruments(day, rng.choice([0, 3])) for day in dates
        }
        initial_rows += market_rows
        snapshots += [row for rows in market_snapshots.values() for row in rows]
        days += [MarketDay(market, day) for day in dates]
        expected += build_expected_master(market_rows, market_snapshots, threshold=0.4)

    inputs = make_df(spark, schemas.INSTRUMENT, initial_rows), make_df(
        spark, schemas.SNAPSHOT, snapshots
    )
    replay = Replay.of(*inputs, days, threshold=0.4)
    assert {step.tripped for step in replay.steps} == {True, False}
    assert_same_rows(replay.master().collect(), expected)


def test_guard_compares_against_last_accepted_snapshot_beyond_lookahead(spark):
    daily_ids = ["ABCDE", *["AB"] * (2 * LOOKAHEAD), "BCDE", "CDE"]
    dates = [MON + timedelta(offset) for offset in range(len(daily_ids))]
    rows = [row for ids, day in zip(daily_ids, dates) for row in instruments(ids, day)]
    inputs = make_df(spark, schemas.INSTRUMENT, []), make_df(
        spark, schemas.SNAPSHOT, rows
    )
    replay = Replay.of(*inputs, [MarketDay("krx", day) for day in dates])
    assert [step.missing for step in replay.steps] == [0, *[3] * (2 * LOOKAHEAD), 1, 1]
    active_counts = (
        replay.active_by_day().groupBy("run_date").count().orderBy("run_date").collect()
    )
    assert [row["count"] for row in active_counts] == [5, *[5] * (2 * LOOKAHEAD), 4, 4]


@pytest.mark.parametrize(
    "opening", [[], instruments("ABCZ")], ids=["first use", "imported"]
)
def test_stored_master_is_independent_of_load_order(spark, store, opening):
    store.instruments.replace(make_df(spark, schemas.INSTRUMENT, opening))
    snapshots = {}
    for day, ids in [
        (TUE, "ABCD"),
        (THU, "BCDX"),
        (MON, "ABE"),
        (FRI, "B"),
        (THU, "ABCE"),
    ]:
        snapshots[day] = instruments(ids, day)
        store.universe.replace(make_df(spark, schemas.SNAPSHOT, snapshots[day]))
        update_master(store, [MarketDay("krx", day)], holidays=None, threshold=0.5)
        assert_same_rows(
            store.instruments.read().collect(),
            build_expected_master(opening, snapshots, 0.5),
        )


def test_old_restore_points_are_pruned_and_their_days_can_be_rerun(
    spark, store, monkeypatch
):
    def load_snapshot(day: date, ids: str) -> None:
        snapshots[day] = instruments(ids, day)
        store.universe.replace(make_df(spark, schemas.SNAPSHOT, snapshots[day]))
        update_master(store, [MarketDay("krx", day)], holidays=None, threshold=0.5)

    monkeypatch.setattr(master_upkeep, "RECENT_RESTORE_POINTS", 1)
    initial_rows, snapshots = instruments("ABC"), {}
    store.instruments.replace(make_df(spark, schemas.INSTRUMENT, initial_rows))
    for day, ids in {MON: "ABCD", TUE: "BCD", WED: "BCDE", THU: "CDE"}.items():
        load_snapshot(day, ids)
    assert {row.run_date for row in store.restore_points.read().collect()} == {
        MON,
        WED,
        THU,
    }
    load_snapshot(TUE, "ABX")
    assert_same_rows(
        store.instruments.read().collect(),
        build_expected_master(initial_rows, snapshots, 0.5),
    )


def test_replacing_first_snapshot_with_empty_one_clears_master(spark, store):
    days = [MarketDay("krx", MON)]
    for rows in instruments("AB", MON), []:
        store.universe.replace(make_df(spark, schemas.SNAPSHOT, rows), covering=days)
        update_master(store, days, holidays=None)
        assert store.instruments.read().count() == len(rows)


def test_next_run_applies_snapshot_from_interrupted_run(spark, store):
    snapshots = {
        MON: instruments("A", MON),
        TUE: instruments("AB", TUE),
        WED: instruments("AB", WED),
    }
    for day, rows in snapshots.items():
        store.universe.replace(make_df(spark, schemas.SNAPSHOT, rows))
        if day != TUE:
            update_master(store, [MarketDay("krx", day)], holidays=None)
    assert_same_rows(
        store.instruments.read().collect(), build_expected_master([], snapshots, 0.2)
    )


def test_threshold_override_persists_when_earlier_day_is_rerun(spark, store):
    ids_by_day = {MON: "ABCD", TUE: "AB", WED: "ABE"}
    snapshots = {day: instruments(ids, day) for day, ids in ids_by_day.items()}
    for day, threshold in (MON, 0.2), (TUE, 0.6), (WED, 0.2), (MON, 0.2):
        store.universe.replace(make_df(spark, schemas.SNAPSHOT, snapshots[day]))
        update_master(
            store, [MarketDay("krx", day)], holidays=None, threshold=threshold
        )
    assert_same_rows(
        store.instruments.read().collect(), build_expected_master([], snapshots, 0.6)
    )


def test_rejected_snapshot_is_logged(spark, store, caplog):
    store.instruments.replace(make_df(spark, schemas.INSTRUMENT, instruments("ABC")))
    store.universe.replace(make_df(spark, schemas.SNAPSHOT, instruments("A", MON)))
    update_master(store, [MarketDay("krx", MON)], holidays=None)
    assert "was not applied" in caplog.text and "missing=2" in caplog.text


def test_rebuild_discards_existing_master_and_skips_non_trading_days(spark, store):
    store.instruments.replace(make_df(spark, schemas.INSTRUMENT, instruments("Z")))
    rows = instruments("A", MON) + instruments("AB", TUE) + instruments("AC", SAT)
    store.universe.replace(make_df(spark, schemas.SNAPSHOT, rows))
    rebuild_master(
        store, make_df(spark, schemas.HOLIDAY, [{"market": "krx", "date": TUE}])
    )
    assert collect_sorted_rows(store.instruments.read(), *STATUS_COLUMNS) == [
        ("A", True, None, MON)
    ]
