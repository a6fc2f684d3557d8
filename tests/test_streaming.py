"""The streaming jobs end in the same state whatever the batches, their order and the crashes."""

import random
from datetime import date, timedelta
from functools import partial
from pathlib import Path
from unittest.mock import create_autospec

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from daybook import cli, schemas
from daybook.monitoring.prices import price_spikes
from daybook.monitoring.store_health import store_gaps
from daybook.plans.refresh import apply_deliveries
from daybook.queries import streams
from daybook.runtime import run_concurrently
from daybook.sources.tables import TABLE_SCHEMAS, table_path
from daybook.streaming import ingest, spikes, tallies, us_market
from daybook.streaming.feed import Feed
from daybook.streaming.ledger import Ledger
from tests.awkward_tables import EdgeCaseTableGenerator
from tests.building import (
    MON,
    NOON,
    TUE,
    WED,
    with_arrival_order,
    bar,
    make_df,
    make_listings,
    with_read_counter,
    make_bar_series,
    make_raw_bar,
    us_reply,
    write_parquet_file,
    write_tables,
)
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.definitions import REFERENCE_SQL


class CrashingStreamSource(Feed):
    """Dies after a batch is handled but before that is recorded, so it will be handled again."""

    def start(self, rows, handle):
        def handle_and_die(batch, number):
            handle(batch, number)
            raise RuntimeError("power cut")

        return super().start(rows, handle_and_die)


def make_batch_runner(spark, folder: Path, schema, start_job):
    """A function that lands rows as one file and lets a newly started job catch up."""
    feed = Feed(spark, str(folder / "landing"), str(folder / "state"))
    numbers = iter(range(100))

    def land(*rows: dict) -> None:
        write_parquet_file(
            folder / "landing" / f"{next(numbers)}.parquet", schema, rows
        )
        start_job(feed).awaitTermination()

    return land


def make_us_batch_runner(spark, store, folder: Path):
    holidays = make_df(spark, schemas.HOLIDAY, [])
    job = partial(us_market.start_us_ingest, store=store, holidays=holidays)
    return make_batch_runner(spark, folder, schemas.US_CALL, job)


def count_rows_written(folder: Path, action) -> int:
    """How many rows the Parquet files hold that `action` makes below `folder`."""
    before = set(folder.rglob("*.parquet"))
    action()
    return sum(
        pq.read_metadata(file).num_rows
        for file in set(folder.rglob("*.parquet")) - before
    )


def test_shuffled_batches_and_a_crash_change_nothing(
    spark, tmp_path_factory, monkeypatch
):
    def play_back_badly(archive, _arrival, start_job):
        folder = tmp_path_factory.mktemp("stream")
        place = spark, str(folder / "landing"), str(folder / "state")
        tables = archive if isinstance(archive, dict) else {None: archive}
        rows = {name: table.toArrow().to_pylist() for name, table in tables.items()}

        def land(part: int) -> None:
            for name, table in tables.items():
                shuffled = random.Random(3).sample(rows[name], len(rows[name]))
                file = Path(Feed(*place).path(name)) / f"{part}.parquet"
                write_parquet_file(file, table.schema, shuffled[part::3])

        land(0)
        start_job(Feed(*place)).awaitTermination()
        land(1)
        with pytest.raises(StreamingQueryException, match="power cut"):
            start_job(CrashingStreamSource(*place)).awaitTermination()
        land(2)
        start_job(Feed(*place, max_files_per_batch=1)).awaitTermination()

    def compare(query) -> int:
        return assert_matches_sql(
            query(spark, data_dir), REFERENCE_SQL[query], data_dir
        )

    monkeypatch.setattr(streams, "play_back", play_back_badly)
    data_dir = write_tables(
        tmp_path_factory.mktemp("tables"), **EdgeCaseTableGenerator(seed=2).all()
    )
    queries = [query for query in REFERENCE_SQL if query.__module__ == streams.__name__]
    sizes = run_concurrently(spark, *[partial(compare, query) for query in queries])
    assert len(sizes) == 9 and all(sizes)


def test_late_rows_withdraw_and_replace_bars_and_the_log_follows(
    spark, store, tmp_path
):
    job = partial(ingest.start_delivery_ingest, store=store)
    land = make_batch_runner(spark, tmp_path, schemas.RAW_BAR, job)

    def stored_and_logged() -> list[list]:
        return [
            collect_sorted_rows(part.read(), "source_id")
            for part in (store.bars, store.quarantine)
        ]

    land(make_raw_bar("A", seq=1))
    land(make_raw_bar("A", seq=2, open=0))
    assert stored_and_logged() == [[], [("A",)]]
    land(make_raw_bar("B", seq=3, delivery=2), make_raw_bar("straggler", seq=4))
    assert stored_and_logged() == [[("B",)], []]
    land(make_raw_bar("B", seq=3, delivery=2), make_raw_bar("C", seq=5, delivery=2))
    assert collect_sorted_rows(store.run_history(), "status", "fetched_count") == [
        ("success", 2)
    ]


def test_a_batch_is_read_twice_and_each_ledger_once(
    spark, store, tmp_path, monkeypatch
):
    reads = spark.sparkContext.accumulator(0)
    read_feed = Feed.read
    monkeypatch.setattr(
        Feed, "read", lambda *args: with_read_counter(read_feed(*args), reads)
    )
    monkeypatch.setattr(
        Ledger, "read", create_autospec(Ledger.read, side_effect=Ledger.read)
    )
    job = partial(ingest.start_delivery_ingest, store=store)
    land = make_batch_runner(spark, tmp_path, schemas.RAW_BAR, job)
    land(make_raw_bar("A", seq=1))
    land(make_raw_bar("B", seq=2))
    assert collect_sorted_rows(store.bars.read(), "source_id") == [("A",), ("B",)]
    assert (reads.value, Ledger.read.call_count) == (4, 4)


def test_older_deliveries_are_dropped_before_they_are_parsed(
    spark, store, tmp_path, monkeypatch
):
    picked, pick = [], ingest.pick_survivors

    def noting_pick(*args):
        picked.append(pick(*args))
        return picked[-1]

    monkeypatch.setattr(ingest, "pick_survivors", noting_pick)
    job = partial(ingest.start_delivery_ingest, store=store)
    land = make_batch_runner(spark, tmp_path, schemas.RAW_BAR, job)
    land(make_raw_bar("A", seq=1))
    land(make_raw_bar("B", seq=2, delivery=2))
    plan = picked[-1]._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 1
    assert plan.index("RLIKE") < plan.index("Join LeftSemi") < plan.index("LogicalRDD")


def test_copies_offences_and_null_keys_carry_over_between_batches(
    spark, store, tmp_path
):
    job = partial(ingest.start_delivery_ingest, store=store)
    land = make_batch_runner(spark, tmp_path, schemas.RAW_BAR, job)
    bad = make_raw_bar("A", seq=1, open=0)
    unkeyed = make_raw_bar(None, seq=2)
    homeless = make_raw_bar("B", TUE, seq=3, delivery=None), make_raw_bar(
        "C", seq=4, market=None
    )
    land(bad, bad, unkeyed, *homeless)
    land()
    land(make_raw_bar("A", seq=5), unkeyed, make_raw_bar(None, seq=6))
    assert collect_sorted_rows(store.bars.read(), "source_id", "open") == [("A", 70.0)]
    logged = store.quarantine.read().groupBy("error_type").count()
    assert dict(logged.collect()) == {"validation_failed": 1, "missing_data": 2}
    recorded = collect_sorted_rows(
        store.run_history(), "run_date", "fetched_count", "quarantined_count"
    )
    assert recorded == [(MON, 4, 3)]


def test_a_good_retry_clears_the_logged_error(spark, store, tmp_path):
    land = make_us_batch_runner(spark, store, tmp_path)
    throttled, retry = with_arrival_order(
        {"ticker": "A", "run_date": MON, "status": status, "body": "[]"}
        for status in (429, 200)
    )
    land(throttled)
    assert collect_sorted_rows(store.quarantine.read(), "error_detail") == [
        ("HTTP status 429",)
    ]
    land(retry)
    assert store.quarantine.read().isEmpty()


def test_a_late_reply_rewrites_only_its_bucket_and_the_day_counts_as_done(
    spark, store, tmp_path
):
    land = make_us_batch_runner(spark, store, tmp_path)
    *on_time, late = with_arrival_order(
        [*map(us_reply, map(str, range(800))), us_reply("7", MON, [MON, TUE])]
    )
    land(*on_time)
    # An eighth of the day's bars, and an eighth of the replies that the job remembers.
    assert count_rows_written(tmp_path, lambda: land(late)) < 250
    monday = make_df(spark, schemas.HOLIDAY, [{"market": "us", "date": MON}])
    gaps = store_gaps(store.bars.read(), store.run_history(), monday)
    assert collect_sorted_rows(gaps, "bars", "state") == [(801, "ok")]


def test_a_late_listing_admits_and_withdraws_bars_of_watched_tickers(store, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    landing = tmp_path / "landing"
    numbers = iter(range(100))

    def land(**tables: list[dict]) -> list[tuple]:
        number = next(numbers)
        for name, rows in tables.items():
            file = Path(table_path(landing, name)) / f"{number}.parquet"
            write_parquet_file(
                file, TABLE_SCHEMAS[name], with_arrival_order(rows, 100 * number)
            )
        folders = "--data", data_dir, "--store", store.root, "--landing", str(landing)
        settings = "--safety-threshold", "0.5", "--watchlist", "A", "B", "C"
        assert cli.main(["stream", "us-market", *folders, *settings]) == 0
        return collect_sorted_rows(store.bars.read(), "run_date", "source_id")

    replies = [us_reply(ticker, day) for ticker in "ABCX" for day in (MON, TUE)]
    assert land(listings=make_listings("CX", TUE, "us"), us_responses=replies) == [
        (TUE, "C")
    ]
    assert collect_sorted_rows(store.run_history(), "run_date", "status") == [
        (MON, "failed"),
        (TUE, "success"),
    ]
    # Beside Monday's list, Tuesday's has lost too much, and Monday's stays in force.
    both_days = [(day, ticker) for day in (MON, TUE) for ticker in "AB"]
    assert land(listings=make_listings("ABX", MON, "us")) == both_days
    assert land(listings=make_listings("A", TUE, "us")) == [*both_days[:3], (TUE, "C")]
    recorded = collect_sorted_rows(
        store.run_history(), "status", "universe_size", "fetched_count"
    )
    assert recorded == [("success", 2, 2)] * 2


def test_the_monitors_follow_repeated_corrected_and_clean_reruns(spark, store):
    def follow(monitor: str) -> int:
        return cli.main(["follow", monitor, "--store", store.root])

    def rerun(*rows: dict) -> tuple[int, list]:
        apply_deliveries(
            store, make_df(spark, schemas.RAW_BAR, with_arrival_order(rows))
        )
        run_concurrently(spark, partial(follow, "spikes"), partial(follow, "failures"))
        warnings = collect_sorted_rows(store.spikes.read().drop("month"))
        assert warnings == collect_sorted_rows(price_spikes(store.bars.read()))
        return len(warnings), collect_sorted_rows(
            store.failure_tallies.read(), "run_date", "entries"
        )

    misprint = make_raw_bar("A", TUE, close=710.0, high=710.0)
    bad = make_raw_bar("B", TUE, open=0)
    assert rerun() == (0, [])
    assert rerun(make_raw_bar("A", MON), make_raw_bar("A", WED), misprint, bad) == (
        2,
        [(TUE, 1)],
    )
    assert rerun(misprint, bad) == (2, [(TUE, 1)])
    assert rerun(bad, make_raw_bar("C", TUE, open=0)) == (0, [(TUE, 2)])
    assert rerun(make_raw_bar("A", TUE)) == (0, [])


def test_an_old_bar_redoes_only_its_own_instrument(spark, store, tmp_path, monkeypatch):
    def counting(closes):
        redone.append(closes.count())
        return close_changes(closes)

    job = partial(spikes.start_spike_watch, store=store)
    land = make_batch_runner(spark, tmp_path, schemas.STORED_BAR, job)
    land(
        *(
            row
            for number in range(200)
            for row in make_bar_series(str(number), [10] * 40)
        )
    )
    redone, close_changes = [], spikes.close_changes
    monkeypatch.setattr(spikes, "close_changes", counting)
    assert (
        count_rows_written(
            tmp_path, lambda: land(bar("7", TUE, close=99.0, run_date=WED))
        )
        < 100
    )
    assert redone == [41] and collect_sorted_rows(store.spikes.read(), "date") == [
        (TUE,),
        (WED,),
    ]


def test_a_previous_close_is_remembered_across_months_and_can_be_corrected(
    spark, store, tmp_path
):
    job = partial(spikes.start_spike_watch, store=store)
    land = make_batch_runner(spark, tmp_path, schemas.STORED_BAR, job)
    october = date(2025, 10, 1)
    december = date(2025, 12, 1)
    land(bar("A", october, close=10.0), bar("other", december))
    land(bar("A", MON, close=20.0))
    assert collect_sorted_rows(store.spikes.read(), "date", "prev_date", "change") == [
        (MON, october, 1.0)
    ]
    land(bar("A", october, close=19.0, run_date=MON))
    assert store.spikes.read().isEmpty()


def test_a_call_weeks_late_still_counts_in_its_quarter_hour(spark, store, tmp_path):
    job = partial(tallies.start_fetch_health, store=store)
    land = make_batch_runner(spark, tmp_path, schemas.US_CALL, job)
    quarter_past = NOON + timedelta(minutes=15)
    much_later = NOON + timedelta(days=40)
    land({"fetched_at": NOON, "status": 200}, {"fetched_at": much_later, "status": 200})
    land(
        {"fetched_at": quarter_past - timedelta(microseconds=1)},
        {"fetched_at": quarter_past},
    )
    assert collect_sorted_rows(
        store.fetch_health.read(), "window_start", "calls", "ok", "no_reply"
    ) == [
        (NOON, 2, 1, 1),
        (quarter_past, 1, 0, 1),
        (much_later, 1, 1, 0),
    ]
    state_folders = list((tmp_path / "state/progress/state/0").glob("[0-9]*"))
    assert len(state_folders) == tallies.STATE_PARTITIONS
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
