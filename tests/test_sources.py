"""Test reading of provider input. All responses and files, including malformed ones, are synthetic."""

import json
from datetime import date

import pytest

from daybook import schemas
from daybook.plans.landing import land_rows
from daybook.sources import krx, provider_files, us
from daybook.sources.listings import build_snapshots
from daybook.sources.manifests import parse_manifests
from daybook.sources.parquet_tree import read_parquet_tree
from daybook.sources.tables import read_table
from daybook.sources.ticker_file import read_ticker_file, write_ticker_file
from tests.building import (
    MON,
    QUOTE,
    TUE,
    with_arrival_order,
    bar,
    make_df,
    make_listings,
    write_parquet_file,
)
from tests.comparing import collect_sorted_rows

RESPONSE_ELEMENT = {"date": "2026-02-02T00:00:00+09:00", **QUOTE, "adjClose": 35.5}
OK_RESPONSE = {"status": 200, "body": json.dumps([RESPONSE_ELEMENT])}
THROTTLED_RESPONSE = {"status": 429, "body": '{"detail": "slow down"}'}

# Each case is (a ticker's API calls in order, expected bar count, whether an error is expected).
CALL_CASES = {
    "good": ([OK_RESPONSE], 1, False),
    "no data": ([{"status": 200, "body": "[]"}], 0, False),
    "not found": ([{"status": 404, "body": OK_RESPONSE["body"]}], 0, True),
    "no reply": ([{"error": "timeout"}], 0, True),
    "throttled then good": ([THROTTLED_RESPONSE, OK_RESPONSE], 1, False),
    "good then throttled": ([OK_RESPONSE, THROTTLED_RESPONSE], 0, True),
    "an object": ([{"status": 200, "body": json.dumps(RESPONSE_ELEMENT)}], 0, True),
    "cut short": ([{"status": 200, "body": OK_RESPONSE["body"][:-1]}], 0, True),
    "false ending": (
        [{"status": 200, "body": OK_RESPONSE["body"] + ",null] <html>"}],
        0,
        True,
    ),
    "null value": (
        [{"status": 200, "body": json.dumps([RESPONSE_ELEMENT | {"close": None}])}],
        1,
        False,
    ),
    "one element lacks keys": (
        [
            {
                "status": 200,
                "body": json.dumps([RESPONSE_ELEMENT, {"date": "2026-02-03"}]),
            }
        ],
        0,
        True,
    ),
}


@pytest.fixture(scope="module")
def us_outcomes(spark):
    calls = [
        {"ticker": name, "run_date": MON} | call
        for name, case in CALL_CASES.items()
        for call in case[0]
    ]
    responses = us.parse_responses(
        make_df(spark, schemas.US_CALL, with_arrival_order(calls))
    )
    return (
        us.extract_response_bars(responses).collect(),
        us.extract_response_errors(responses).collect(),
    )


@pytest.mark.parametrize("name", CALL_CASES)
def test_latest_us_call_determines_outcome(us_outcomes, name):
    bars, errors = (
        [row for row in rows if row.source_id == name] for rows in us_outcomes
    )
    _, expected_bar_count, expect_error = CALL_CASES[name]
    actual = [(row.date, row.open, row.adj_close, row.adj_open) for row in bars]
    assert actual == [(MON, 70.0, 35.5, None)] * expected_bar_count
    assert [(row.stage, bool(row.error_detail)) for row in errors] == [
        ("ingestion", True)
    ] * expect_error


def test_unquoted_json_volume_keeps_full_precision(spark):
    volumes = {
        "1000.00000000000001": None,
        "9007199254740993.0": 2**53 + 1,
        "1.5E+3": 1500,
    }
    calls = [
        OK_RESPONSE | {"ticker": n, "body": OK_RESPONSE["body"].replace("1000", n)}
        for n in volumes
    ]
    bars = us.extract_response_bars(
        us.parse_responses(make_df(spark, schemas.US_CALL, with_arrival_order(calls)))
    )
    assert dict(collect_sorted_rows(bars, "ticker", "volume")) == volumes


def test_krx_fields_are_resolved_by_header_name(spark):
    lines = [
        {
            "header_line": "종가,티커,거래량,등락률",
            "data_line": "71,005930,10,0.5,surplus",
        },
        {"header_line": ",거래량,종가", "data_line": "000660,20"},
        {"header_line": "티커,종가,종가", "data_line": ",1,2"},
    ]
    bars = krx.parse_price_bars(
        make_df(spark, schemas.KRX_PRICE_LINE, with_arrival_order(lines))
    )
    assert collect_sorted_rows(bars, "seq", "source_id", "close", "volume") == [
        (1, "005930", 71.0, 10),
        (2, "000660", None, 20),
        (3, None, 1.0, None),
    ]


def test_adjusted_prices_do_not_fall_back_to_earlier_call(spark):
    calls = [
        {"ticker": "first bar", "bars": [QUOTE, QUOTE | {"close": 1.0}]},
        {"ticker": "emptied", "bars": [QUOTE]},
        {"ticker": "emptied", "bars": []},
        {"ticker": "failed", "bars": [QUOTE]},
        {"ticker": "failed", "bars": [QUOTE], "error": "timeout"},
    ]
    calls_df = make_df(spark, schemas.KRX_ADJUSTED_CALL, with_arrival_order(calls))
    assert collect_sorted_rows(
        krx.extract_adjusted_prices(calls_df), "source_id", "adj_close"
    ) == [("first bar", 71.0)]
    errors = krx.extract_adjusted_call_errors(calls_df)
    assert collect_sorted_rows(errors, "source_id", "error_detail") == [
        ("failed", "timeout")
    ]


def test_us_snapshot_includes_only_active_usd_stocks_and_etfs(spark):
    overrides = {
        "fund": {"asset_type": "ETF", "end_date": TUE},
        "mutual": {"asset_type": "Mutual Fund"},
        "lower case": {"asset_type": "stock"},
        "euro": {"price_currency": "EUR"},
        "ends today": {"end_date": MON},
        "reused": {},
    }
    rows = [
        row | overrides[row["ticker"]] for row in make_listings(overrides, MON, "us")
    ]
    rows.append(rows[-1] | {"name": "Former", "end_date": date(2020, 1, 1)})
    snapshot = build_snapshots(
        make_df(spark, schemas.LISTING, with_arrival_order(rows))
    )
    assert collect_sorted_rows(snapshot, "name", "asset_type") == [
        ("fund Corp", "etf"),
        ("reused Corp", "stock"),
    ]


def test_ticker_file_round_trip_preserves_text(spark, tmp_path):
    tickers = [
        "005930",
        " A ",
        "NULL",
        "ticker",
        "#1",
        'a,"b"',
        "two\nlines",
        "back\\slash",
    ]
    rows = [{"list_name": "x", "ticker": ticker} for ticker in [*tickers, None, ""]]
    write_ticker_file(
        make_df(spark, schemas.WATCHLIST_ENTRY, rows), str(tmp_path / "file")
    )
    entries = read_ticker_file(spark, str(tmp_path / "file")).collect()
    assert sorted(entry.ticker for entry in entries) == sorted(tickers)


def test_manifest_type_mismatch_nulls_only_affected_column(spark):
    body = json.dumps(
        {"status": "success", "universe_size": "5", "fetched_count": 4, "errors": []}
    )
    rows = [{"market": "whole", "body": body}, {"market": "cut", "body": body[:-1]}]
    rows.append({"market": "followed", "body": f"{body},null] cut"})
    runs = parse_manifests(make_df(spark, schemas.RAW_MANIFEST, rows))
    columns = "market", "readable", "status", "universe_size", "fetched_count", "errors"
    assert collect_sorted_rows(runs, *columns) == [
        ("cut", False, None, None, None, None),
        ("followed", False, None, None, None, None),
        ("whole", True, "success", None, 4, []),
    ]


def test_read_parquet_tree_merges_schemas_by_column_name(spark, tmp_path):
    old_schema = schemas.table(source_id=schemas.STRING, close=schemas.DOUBLE)
    new_schema = schemas.table(
        currency=schemas.STRING, open=schemas.DOUBLE, source_id=schemas.STRING
    )
    write_parquet_file(tmp_path / "2025.parquet", old_schema, [bar("old")])
    write_parquet_file(
        tmp_path / "a/b/2026.parquet", new_schema, [bar("new", currency="KRW")]
    )
    (tmp_path / "a/2027.parquet.tmp").write_text("half written")
    df = read_parquet_tree(spark, [str(tmp_path), str(tmp_path / "missing")])
    assert df.columns == [*schemas.BAR.names, "currency"]
    assert collect_sorted_rows(df, "source_id", "open", "close", "currency") == [
        ("new", 70.0, None, "KRW"),
        ("old", None, 71.0, None),
    ]


@pytest.mark.parametrize("folder", [".", "missing"])
def test_read_parquet_tree_without_files_returns_empty_df(spark, tmp_path, folder):
    df = read_parquet_tree(spark, [str(tmp_path / folder)])
    assert (df.columns, df.count()) == (schemas.BAR.names, 0)


def test_later_price_file_gets_higher_sequence_numbers(spark, tmp_path):
    files = {"first": "005930,1\n000660,2\n005930,3\n", "second": "000660,4\n"}
    for name, lines in files.items():
        (tmp_path / name).write_text(f"티커,종가\n{lines}", encoding="utf-8")
        lines_df = provider_files.read_krx_price_file(spark, str(tmp_path / name), MON)
        land_rows(lines_df, str(tmp_path), "krx_prices")
    bars = (
        krx.parse_price_bars(read_table(spark, str(tmp_path), "krx_prices"))
        .orderBy("seq")
        .collect()
    )
    assert [(row.source_id, row.close) for row in bars] == [
        ("005930", 1.0),
        ("000660", 2.0),
        ("005930", 3.0),
        ("000660", 4.0),
    ]
    assert len({row.seq for row in bars}) == 4


def test_builds_snapshots_from_krx_and_us_listings(spark, tmp_path):
    (tmp_path / "krx.csv").write_text("code,name\n005930,가나전자\n", encoding="utf-8")
    (tmp_path / "us.csv").write_text(
        "ticker,exchange,assetType,priceCurrency,startDate,endDate\n"
        "AAA,NYSE,Stock,USD,2001-01-02,\nOLD,NYSE,Stock,USD,2001-01-02,2020-01-02\n"
    )
    krx_listings = provider_files.read_krx_code_list(
        spark, str(tmp_path / "krx.csv"), MON, "KOSPI"
    )
    us_listings = provider_files.read_us_ticker_list(
        spark, str(tmp_path / "us.csv"), MON
    )
    snapshots = build_snapshots(krx_listings.unionByName(us_listings))
    assert collect_sorted_rows(
        snapshots, "source_id", "name", "exchange", "currency", "first_seen"
    ) == [
        ("005930", "가나전자", "KOSPI", "KRW", MON),
        ("AAA", "", "NYSE", "USD", MON),
    ]
