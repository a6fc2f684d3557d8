"""Tests for landing provider files and saved responses. All inputs, even malformed ones, are synthetic."""

import json
from pathlib import Path

import pytest

from daybook import cli, schemas
from daybook.plans.landing import UNREADABLE_REPLIES, land_rows, land_replies
from daybook.sources.tables import read_table, table_path
from tests.building import (
    MON,
    QUOTE,
    TUE,
    with_arrival_order,
    make_df,
    make_listings,
    price_line,
    us_reply,
    write_parquet_file,
)
from tests.comparing import collect_sorted_rows


def write_saved_responses(path: Path, calls: list[dict], *malformed_lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "\n".join(
            [*(json.dumps(call, default=str) for call in calls), *malformed_lines]
        )
    )


@pytest.mark.parametrize(
    "folder", ["", f"run_date={MON}", f"market=krx/run_date={MON}"]
)
def test_land_rows_preserves_existing_partition_layout(spark, tmp_path, folder):
    table_dir = Path(table_path(tmp_path, "listings"))
    write_parquet_file(
        table_dir / folder / "0.parquet",
        schemas.LISTING,
        with_arrival_order(make_listings("A", MON)),
    )
    land_rows(
        make_df(spark, schemas.LISTING, with_arrival_order(make_listings("B", TUE), 0)),
        str(tmp_path),
        "listings",
    )
    landed_df = read_table(spark, str(tmp_path), "listings")
    assert collect_sorted_rows(landed_df, "seq", "run_date", "ticker") == [
        (1, MON, "A"),
        (2, TUE, "B"),
    ]


@pytest.mark.parametrize("files", [[""], ["0.parquet", f"run_date={MON}/0.parquet"]])
def test_land_rows_rejects_single_file_or_mixed_layout(spark, tmp_path, files):
    lines = with_arrival_order([price_line("A")])
    for file in files:
        write_parquet_file(
            Path(table_path(tmp_path, "krx_prices")) / file,
            schemas.KRX_PRICE_LINE,
            lines,
        )
    with pytest.raises(ValueError, match="krx_prices"):
        land_rows(
            make_df(spark, schemas.KRX_PRICE_LINE, lines), str(tmp_path), "krx_prices"
        )


def test_land_replies_is_idempotent_and_quarantines_malformed_lines(spark, tmp_path):
    payloads = [None, [], [None, QUOTE | {"open": float("nan"), "low": float("-inf")}]]
    calls = with_arrival_order(
        {"ticker": "005930", "bars": bars, "error": "NULL\n"} for bars in payloads
    )
    truncated = json.dumps(calls[0], default=str)[:-1]
    with_trailing_text = json.dumps(calls[0], default=str) + " x"
    write_saved_responses(
        tmp_path / f"saved/krx/{MON}/0.json",
        calls + calls[:1],
        truncated,
        with_trailing_text,
        "{}",
        "",
    )
    write_saved_responses(tmp_path / f"saved/krx/{MON}/1.json.tmp", [], "half written")
    for market, malformed_count in ("krx", 3), ("krx", 3), ("us", 0):
        assert (
            land_replies(spark, market, f"{tmp_path}/saved", str(tmp_path))
            == malformed_count
        )

    landed_rows = (
        read_table(spark, str(tmp_path), "krx_adjusted").orderBy("seq").collect()
    )
    assert [row.bars for row in landed_rows] == [
        None,
        [],
        [None, (None, 72.0, None, 71.0, 1000)],
    ]
    assert {(row.run_date, row.ticker, row.error) for row in landed_rows} == {
        (MON, "005930", "NULL\n")
    }
    assert spark.read.parquet(table_path(tmp_path, UNREADABLE_REPLIES)).count() == 3


def test_cli_loads_saved_us_responses_and_records_warnings(store, tmp_path, caplog):
    def run_cli(*args: object) -> int:
        return cli.main([*map(str, args), "--data", str(tmp_path)])

    def land_and_run(seq: int, *dates) -> None:
        call = us_reply("A", TUE, dates) | {"attempt": 1}
        write_saved_responses(
            tmp_path / f"saved/us/{TUE}/{seq}.json", with_arrival_order([call], seq)
        )
        assert run_cli("land-replies", tmp_path / "saved", "--market", "us") == 0
        assert (
            run_cli("run", "--market", "us", "--date", TUE, "--store", store.root) == 0
        )

    write_parquet_file(
        Path(table_path(tmp_path, "market_holidays")), schemas.HOLIDAY, []
    )
    (tmp_path / "tickers.csv").write_text(
        "ticker,assetType,priceCurrency\nA,Stock,USD\n"
    )
    assert run_cli("land", "us-tickers", TUE, tmp_path / "tickers.csv") == 0
    land_and_run(1, MON, TUE, TUE, TUE)
    assert collect_sorted_rows(store.bars.read(), "date") == [(MON,), (TUE,)]
    assert collect_sorted_rows(store.warnings.read(), "warning", "bars") == [
        ("duplicate", 2),
        ("off_date", 1),
    ]
    assert f"us {TUE}: 1 off-date and 2 duplicate bars" in caplog.text
    land_and_run(2, TUE)
    assert store.warnings.read().isEmpty()
