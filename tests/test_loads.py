"""End-to-end tests for daily runs, backfills, refreshes and recovery, from landed input to the store."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from daybook import cli, schemas
from daybook.markets import MarketDay
from daybook.operators.normalize import normalize_deliveries
from daybook.operators.validation import check_bars
from daybook.plans import imports, load, refresh
from daybook.plans.load import LoadSettings, run_backfill, run_daily
from daybook.plans.prices import store_checked_bars
from daybook.queries import storage
from daybook.sources.tables import read_table, table_path
from daybook.store import Store
from tests.building import (
    FRI,
    MON,
    SAT,
    THU,
    TUE,
    WED,
    with_arrival_order,
    bar,
    make_df,
    instrument,
    make_listings,
    with_read_counter,
    price_line,
    make_bar_series,
    make_raw_bar,
    us_reply,
    write_parquet_file,
    write_tables,
)
from tests.comparing import collect_sorted_rows


def collect_store_contents(store: Store) -> list[list[tuple]]:
    """Collect the rows of every store view, excluding timestamp and duration columns."""
    timing_columns = "created_at", "started_at", "finished_at", "duration_seconds"
    return [
        collect_sorted_rows(df.drop(*timing_columns)) for df in store.views().values()
    ]


def write_krx_monday_tables(directory: Path, *lines: dict) -> str:
    return write_tables(
        directory,
        listings=with_arrival_order(make_listings("AB", MON)),
        krx_prices=with_arrival_order(lines),
    )


def test_corrected_rerun_overwrites_partition_and_clears_quarantine(store, tmp_path):
    initial_dir = write_krx_monday_tables(
        tmp_path / "first", price_line("A"), price_line("B", open=0)
    )
    run = run_daily(store, "krx", MON, initial_dir)
    assert run[2:] == (
        2,
        2,
        1,
        0,
        ("instruments", "universe", "ohlcv", "quarantine"),
        (),
        0,
        0,
    )
    assert collect_sorted_rows(
        store.bars.read(), "source_id", "adj_close", "adj_volume"
    ) == [("A", 71.0, 1000)]
    assert store.quarantine.read().first().created_at is not None

    corrected_dir = write_krx_monday_tables(
        tmp_path / "second", price_line("B"), price_line("unlisted")
    )
    run_daily(store, "krx", MON, corrected_dir)
    assert collect_sorted_rows(store.bars.read(), "source_id") == [
        ("B",),
        ("unlisted",),
    ]
    assert store.quarantine.read().isEmpty()
    (manifest,) = store.run_history().collect()
    assert (manifest.status, manifest.quarantined_count, manifest.errors) == (
        "success",
        0,
        [],
    )
    assert manifest.started_at < manifest.finished_at and manifest.duration_seconds > 0


def test_non_trading_days_and_dry_runs_write_nothing(store, tmp_path):
    holidays = [{"market": "krx", "date": TUE}, {"market": "us", "date": WED}]
    listings = with_arrival_order(
        make_listings("A", MON) + make_listings("A", TUE) + make_listings("A", SAT)
    )
    data_dir = write_tables(tmp_path, listings=listings, market_holidays=holidays)
    assert run_daily(store, "krx", TUE, data_dir) is None
    assert run_daily(store, "krx", SAT, data_dir) is None
    plan = run_backfill(store, "krx", MON, WED, data_dir, dry_run=True)
    assert collect_sorted_rows(plan.sessions) == [
        ("krx", MON, 1, 2),
        ("krx", WED, 2, 2),
    ]
    assert not Path(store.root).exists()


def test_failed_rerun_is_recorded_and_preserves_existing_bars(store, tmp_path):
    run_daily(
        store, "krx", MON, write_krx_monday_tables(tmp_path / "first", price_line("A"))
    )
    run = run_daily(store, "krx", MON, write_krx_monday_tables(tmp_path / "no prices"))
    assert (run.status, run.files_written) == ("failed", ("instruments", "universe"))
    assert collect_sorted_rows(store.run_history(), "status", "errors") == [
        ("failed", [load.NO_PRICES_ERROR])
    ]
    assert store.bars.read().count() == 1


def test_rejects_unknown_market(store, tmp_path):
    with pytest.raises(ValueError, match="krx, us"):
        run_daily(store, "KRX", MON, str(tmp_path))


@pytest.mark.parametrize("by_file", [False, True], ids=["watchlist", "ticker file"])
def test_us_run_loads_only_selected_tickers(store, tmp_path, by_file):
    listings = with_arrival_order(make_listings("AB", MON, "us"))
    responses = with_arrival_order(map(us_reply, "AB"))
    data_dir = write_tables(tmp_path, listings=listings, us_responses=responses)
    (tmp_path / "chosen.csv").write_text("A,note\nB,the first line is a header\n")
    options = (
        {"ticker_file": str(tmp_path / "chosen.csv")}
        if by_file
        else {"watchlist": ["B", "C"]}
    )
    assert (
        run_daily(store, "us", MON, data_dir, LoadSettings(**options)).universe_size
        == 1
    )
    assert collect_sorted_rows(store.bars.read(), "source_id") == [("B",)]


def test_backfill_matches_daily_runs_after_interrupt_and_restart(
    spark, store, tmp_path, monkeypatch
):
    ids_by_day = {MON: "ABCDE", TUE: "AX", THU: "BCDEFGH"}
    data_dir = write_tables(
        tmp_path,
        listings=with_arrival_order(
            row
            for day, ids in ids_by_day.items()
            for row in make_listings(ids, day, "us")
        ),
        us_responses=with_arrival_order(
            us_reply(ticker, day) for day in ids_by_day for ticker in "ABFX"
        ),
    )
    for day in MON, TUE, WED, THU:
        run_daily(store, "us", day, data_dir)

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    backfill_store = Store(spark, str(tmp_path / "at once"))
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(load, "store_us_calls", raise_interrupt)
        run_backfill(backfill_store, "us", MON, THU, data_dir)
    runs = run_backfill(
        backfill_store, "us", MON, THU, data_dir, LoadSettings(days_per_batch=3)
    ).runs
    assert [run.status for run in runs] == ["success", "success", "failed", "success"]
    assert collect_store_contents(backfill_store) == collect_store_contents(store)


def test_backfill_fails_only_the_day_with_a_corrupt_file(store, tmp_path):
    listings = with_arrival_order(make_listings("A", MON) + make_listings("A", TUE))
    write_parquet_file(
        Path(table_path(tmp_path, "listings")), schemas.LISTING, listings
    )
    write_parquet_file(
        Path(table_path(tmp_path, "market_holidays")), schemas.HOLIDAY, []
    )
    write_parquet_file(
        Path(table_path(tmp_path, "krx_adjusted")), schemas.KRX_ADJUSTED_CALL, []
    )
    prices_dir = Path(table_path(tmp_path, "krx_prices"))
    for day in MON, TUE:
        lines = with_arrival_order([price_line("A", day)])
        write_parquet_file(
            prices_dir / f"run_date={day}/0.parquet", schemas.KRX_PRICE_LINE, lines
        )
    (prices_dir / f"run_date={MON}/0.parquet").write_text("made-up damage")

    run_backfill(store, "krx", MON, TUE, str(tmp_path))
    assert collect_sorted_rows(store.run_history(), "run_date", "status") == [
        (MON, "failed"),
        (TUE, "success"),
    ]
    assert collect_sorted_rows(store.bars.read(), "run_date") == [(TUE,)]


def test_price_load_failure_does_not_roll_back_or_repeat_universe_update(
    store, tmp_path, monkeypatch
):
    lines = with_arrival_order(price_line("A", day) for day in (MON, TUE))
    listings = with_arrival_order(make_listings("AB", MON) + make_listings("AB", TUE))
    data_dir = write_tables(tmp_path, listings=listings, krx_prices=lines)
    Path(table_path(data_dir, "krx_adjusted")).write_text("made-up damage")
    monkeypatch.setattr(load, "write_master", Mock(wraps=load.write_master))

    run_backfill(store, "krx", MON, TUE, data_dir)
    history = collect_sorted_rows(
        store.run_history(), "status", "universe_size", "files_written"
    )
    assert history == [("failed", 2, ["instruments", "universe"])] * 2
    assert load.write_master.call_count == 1 and store.instruments.read().count() == 2


def test_run_predating_imported_master_stores_bars_without_delisting(
    spark, store, tmp_path
):
    rows = [
        instrument(source_id, MON, market="us", last_updated=THU)
        for source_id in "ABCDE"
    ]
    master = make_df(
        spark, schemas.INSTRUMENT, [*rows, instrument("NEW", THU, market="us")]
    )
    imports.import_tables(store, {"instruments": master})
    listings = with_arrival_order(
        make_listings("ABCDEX", TUE, "us") + make_listings("ABCDE", FRI, "us")
    )
    data_dir = write_tables(
        tmp_path,
        listings=listings,
        us_responses=with_arrival_order([us_reply("X", TUE)]),
    )

    assert run_daily(store, "us", TUE, data_dir).universe_size == 6
    assert collect_sorted_rows(store.bars.read(), "source_id") == [("X",)]
    assert collect_sorted_rows(store.instruments.read()) == collect_sorted_rows(master)
    run_daily(store, "us", FRI, data_dir)
    delisted = store.instruments.read().filter("NOT is_active")
    assert collect_sorted_rows(delisted, "source_id", "delisted_date") == [("NEW", FRI)]


def test_run_counts_and_date_ranges_for_both_writes_share_one_scan(spark, store):
    rows = [
        make_raw_bar("A", run_date=WED),
        make_raw_bar("B", TUE, run_date=WED, open=0),
    ]
    rows.append(make_raw_bar(None, THU, date="unknown"))
    checked_df = check_bars(
        normalize_deliveries(make_df(spark, schemas.RAW_BAR, with_arrival_order(rows)))
    )
    days = [MarketDay("krx", day) for day in (WED, THU, FRI)]
    rows_read = spark.sparkContext.accumulator(0)
    runs = store_checked_bars(
        store, with_read_counter(checked_df, rows_read), days, cache=False
    )
    assert rows_read.value == 3 * len(rows)
    metrics = [
        (run.fetched_count, run.quarantined_count, len(run.files_written))
        for run in runs
    ]
    assert metrics == [(2, 1, 2), (1, 1, 2), (0, 0, 1)]
    assert store.bars.partitions() == days
    assert collect_sorted_rows(store.bars.read_dated((), MON, MON), "source_id") == [
        ("A",)
    ]
    assert collect_sorted_rows(
        store.quarantine.read_dated((), TUE, TUE), "source_id"
    ) == [("B",)]
    assert not store.bars.read_dated((), TUE, FRI).inputFiles()


def test_refresh_records_success_or_failure_per_day(spark, store, tmp_path):
    table_dir = Path(table_path(tmp_path, "raw_bars"))
    for day in MON, TUE:
        duplicated_rows = (
            with_arrival_order(
                [make_raw_bar("A", day), make_raw_bar("B", day, open=0)], 63
            )
            * 2
        )
        write_parquet_file(
            table_dir / f"run_date={day}/0.parquet", schemas.RAW_BAR, duplicated_rows
        )
    (table_dir / f"run_date={TUE}/0.parquet").write_text("made-up damage")
    days = [MarketDay("krx", MON), MarketDay("krx", TUE)]
    refresh.apply_deliveries(store, read_table(spark, str(tmp_path), "raw_bars"), days)
    history = collect_sorted_rows(
        store.run_history(), "run_date", "status", "fetched_count", "files_written"
    )
    assert history == [
        (MON, "success", 2, ["ohlcv", "quarantine"]),
        (TUE, "failed", 0, []),
    ]


def test_refresh_overwrites_partitions_with_latest_delivery(spark, store):
    existing_rows = [bar("old", day) for day in (MON, TUE, WED)]
    store.bars.replace(make_df(spark, schemas.STORED_BAR, existing_rows))
    store.quarantine.replace(
        make_df(spark, schemas.STORED_QUARANTINE_ENTRY, existing_rows)
    )
    incoming_rows = [
        make_raw_bar("new", delivery=2),
        make_raw_bar("outdated"),
        make_raw_bar("bad", TUE, open=0),
    ]
    refresh.apply_deliveries(
        store, make_df(spark, schemas.RAW_BAR, with_arrival_order(incoming_rows))
    )
    assert collect_sorted_rows(store.bars.read(), "run_date", "source_id") == [
        (MON, "new"),
        (WED, "old"),
    ]
    assert collect_sorted_rows(store.quarantine.read(), "run_date", "source_id") == [
        (TUE, "bad"),
        (WED, "old"),
    ]


def test_refresh_scans_deliveries_twice(spark, store):
    rows = with_arrival_order(
        [
            make_raw_bar("outdated"),
            make_raw_bar("A", delivery=2),
            make_raw_bar("B", TUE),
        ]
    )
    rows_read = spark.sparkContext.accumulator(0)
    refresh.apply_deliveries(
        store, with_read_counter(make_df(spark, schemas.RAW_BAR, rows), rows_read)
    )
    assert collect_sorted_rows(store.bars.read(), "source_id") == [("A",), ("B",)]
    assert rows_read.value == 2 * len(rows)


def test_refresh_run_manifests_needs_no_extra_scan(spark, tmp_path, monkeypatch):
    superseded_rows = [make_raw_bar(source_id) for source_id in "ABC"]
    rows = (
        with_arrival_order(
            [
                *superseded_rows,
                make_raw_bar("A", delivery=2),
                make_raw_bar(None, delivery=2),
            ]
        )
        * 2
    )
    rows_read = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        storage,
        "read_input",
        lambda *args: with_read_counter(read_table(*args), rows_read),
    )
    manifests = storage.refresh_run_manifests(
        spark, write_tables(tmp_path, raw_bars=rows)
    )
    manifest_rows = collect_sorted_rows(
        manifests, "status", "fetched_count", "quarantined_count", "bars"
    )
    assert manifest_rows == [("success", 2, 1, 1)]
    assert rows_read.value == 2 * len(rows)


def test_refresh_handles_nulls_duplicates_and_empty_input(spark, store):
    assert refresh.apply_deliveries(store, make_df(spark, schemas.RAW_BAR, [])) == []
    store.bars.replace(make_df(spark, schemas.STORED_BAR, [bar("old", TUE)]))
    rows = [
        make_raw_bar("A"),
        make_raw_bar("A"),
        make_raw_bar(None),
        make_raw_bar("B", delivery=None),
    ]
    rows += [make_raw_bar("C", TUE, delivery=None), make_raw_bar("D", WED, seq=None)]
    runs = refresh.apply_deliveries(
        store, make_df(spark, schemas.RAW_BAR, with_arrival_order(rows) * 2)
    )
    metrics = [
        (run.date, run.status, run.fetched_count, run.quarantined_count) for run in runs
    ]
    assert metrics == [
        (MON, "success", 3, 1),
        (TUE, "success", 0, 0),
        (WED, "success", 0, 1),
    ]
    assert collect_sorted_rows(store.bars.read(), "source_id") == [("A",)]


def test_refresh_fails_only_the_day_with_a_schema_mismatch(spark, store, tmp_path):
    table_dir = Path(table_path(tmp_path, "raw_bars"))
    write_parquet_file(
        table_dir / f"run_date={MON}/0.parquet",
        schemas.RAW_BAR,
        with_arrival_order([make_raw_bar("A")]),
    )
    # Simulate a schema mismatch: this file stores seq as a string, so its deliveries cannot be counted.
    invalid_schema = schemas.table(
        market=schemas.STRING, delivery=schemas.INT, seq=schemas.STRING
    )
    write_parquet_file(
        table_dir / f"run_date={TUE}/0.parquet",
        invalid_schema,
        [make_raw_bar("B", TUE, seq="two")],
    )
    runs = refresh.apply_deliveries(store, read_table(spark, str(tmp_path), "raw_bars"))
    assert [(run.date, run.status) for run in runs] == [
        (MON, "success"),
        (TUE, "failed"),
    ]
    assert collect_sorted_rows(store.bars.read(), "source_id") == [("A",)]


def test_recovery_reruns_incomplete_days_once(spark, store):
    # Truncate Tuesday's manifest to simulate a crash during the write.
    success_json = '{"status": "success"}'
    bodies = {MON: success_json, TUE: success_json[:-1], FRI: '{"status": "failed"}'}
    manifest_rows = [
        {"market": "krx", "run_date": day, "body": body} for day, body in bodies.items()
    ]
    store.manifest_texts.replace(make_df(spark, schemas.RAW_MANIFEST, manifest_rows))
    raw_bars = make_df(
        spark,
        schemas.RAW_BAR,
        with_arrival_order(make_raw_bar("A", day) for day in (MON, TUE, WED)),
    )

    def recover() -> list[tuple]:
        report = refresh.recover_incomplete_runs(store, raw_bars).orderBy("run_date")
        return report.select("action", "bars_before", "bars_after").collect()

    assert recover() == [
        ("kept", 0, 0),
        ("rerun", 0, 1),
        ("rerun", 0, 1),
        ("no_input", 0, 0),
    ]
    assert recover() == [
        ("kept", 0, 0),
        ("kept", 1, 1),
        ("kept", 1, 1),
        ("no_input", 0, 0),
    ]


def test_cli_loads_queries_and_reports_failure(store, tmp_path, capsys):
    def run_cli(*args: object) -> int:
        return cli.main([*map(str, args), "--store", store.root])

    krx_args = (
        "--market",
        "krx",
        "--data",
        write_krx_monday_tables(tmp_path, price_line("005930")),
    )
    assert [run_cli("run", *krx_args, "--date", day) for day in (MON, SAT, TUE)] == [
        0,
        0,
        1,
    ]
    assert run_cli("query", "--market", "krx", "--ticker", "005930") == 0
    assert "|005930" in capsys.readouterr().out
    run_cli(
        "sql", "SELECT status FROM runs WHERE run_date = :day", "--param", f"day={TUE}"
    )
    assert "|failed|" in capsys.readouterr().out


def test_cli_report_reads_live_store(spark, tmp_path):
    bars_df = make_df(spark, schemas.STORED_BAR, make_bar_series("A", [10, 12, 13]))
    Store(spark, str(tmp_path)).bars.replace(bars_df)
    output_path = str(tmp_path / "report")
    options = [
        "--data",
        str(tmp_path),
        "--param",
        "threshold=0.1",
        "--output",
        output_path,
    ]
    assert cli.main(["report", "price_spikes", *options]) == 0
    assert collect_sorted_rows(
        spark.read.parquet(output_path), "source_id", "date"
    ) == [("A", TUE)]


def test_cli_report_requires_date_range_parameters(spark, tmp_path):
    with pytest.raises(ValueError, match="needs these dates as parameters: end"):
        cli.main(
            ["report", "store_gaps", "--data", str(tmp_path), "--param", f"start={MON}"]
        )


def test_cli_lands_download_and_streams_it_into_store(spark, tmp_path):
    write_parquet_file(
        Path(table_path(tmp_path, "market_holidays")), schemas.HOLIDAY, []
    )
    line = price_line("005930")
    csv_path = tmp_path / "download.csv"
    csv_path.write_text(
        f"{line['header_line']}\n{line['data_line']}\n", encoding="utf-8"
    )
    data_args = ["--data", str(tmp_path)]
    landing_dir = table_path(tmp_path, "krx_prices")
    assert cli.main(["land", "krx-prices", str(MON), str(csv_path), *data_args]) == 0
    assert (
        cli.main(
            [
                "stream",
                "krx",
                *data_args,
                "--store",
                str(tmp_path),
                "--landing",
                landing_dir,
            ]
        )
        == 0
    )
    stored_df = Store(spark, str(tmp_path)).bars.read()
    assert collect_sorted_rows(stored_df, "source_id", "date", "adj_close") == [
        ("005930", MON, 71.0)
    ]
