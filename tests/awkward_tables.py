"""Small edge-case input tables. All data is synthetic, including the malformed text.

They cover cases that are rare in the sample tables: NaN and infinity, a third market, ids that
differ only in case or Unicode normalization, constant price series, bars dated after their run
date, and long streaks of rejected listings.
"""

import json
import math
import random
from collections.abc import Iterator
from datetime import UTC, date, datetime, timedelta

from daybook.schemas import ADJUSTED_PRICES, RAW_PRICES

MARKETS = ("krx", "us", "x/y=z")
IDS = (
    "004210",
    "4210",
    "ZQIDX",
    "A",
    "a",
    " A",
    "NULL",
    "",
    "é",
    "é",
    "𝔸",
    "ｚ",
    'q,"',
)
EDGE_CASE_NUMBERS = (None, math.nan, math.inf, -math.inf, 0.0, -0.0, -3.0)
EDGE_CASE_STRINGS = (
    None,
    "",
    " 7 ",
    ".5",
    "5.",
    "1e3",
    "10.5",
    "-2",
    "0",
    "NaN",
    "1e999",
    "5d",
    "１２",
)


def _date_range(start: date, end: date) -> list[date]:
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]


HISTORY_DATES = _date_range(date(2025, 9, 26), date(2025, 10, 3)) + _date_range(
    date(2025, 12, 12), date(2026, 1, 31)
)
LOAD_DATES = _date_range(date(2026, 1, 30), date(2026, 2, 20)) + [
    date(2026, 3, 13),
    date(2026, 3, 16),
]


class EdgeCaseTableGenerator:
    """Generates random rows for every input table from a single seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.arrivals = iter(self.random.sample(range(10**6), 10**4))

    def all(self) -> dict[str, list[dict]]:
        """Generate the rows of every table, keyed by table name."""
        return {
            "stored_bars": list(self._stored_bars()),
            "raw_bars": list(self._raw_bars()),
            "instruments": list(self._instruments()),
            "listings": list(self._listings()),
            "krx_prices": list(self._krx_prices()),
            "krx_adjusted": list(self._krx_adjusted()),
            "us_responses": list(self._us_responses()),
            "corporate_actions": list(self._corporate_actions()),
            "quarantine_log": list(self._quarantine_log()),
            "run_manifests": list(self._run_manifests()),
            "market_holidays": [
                {
                    "market": self._one(MARKETS),
                    "date": self._one(HISTORY_DATES + LOAD_DATES[4:]),
                }
                for _ in range(16)
            ]
            * 2,
            "watchlists": [{"list_name": "empty"}, {"list_name": "also empty"}]
            + [
                {"list_name": self._one("abc"), "ticker": self._id()} for _ in range(14)
            ],
        }

    def _one(self, options):
        return self.random.choice(options)

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def _mostly(self, value, alternatives=(None,), rate: float = 0.05):
        return self._one(alternatives) if self._chance(rate) else value

    def _id(self) -> str | None:
        return self._mostly(self._one(IDS))

    def _instant(self, day: date) -> datetime:
        midnight = datetime(day.year, day.month, day.day, tzinfo=UTC)
        return midnight + timedelta(minutes=5 * self.random.randrange(600))

    def _landed(self, day: date, **values) -> dict:
        ingest_metadata = {"seq": next(self.arrivals), "fetched_at": self._instant(day)}
        return {"run_date": day, **ingest_metadata, **values}

    def _quote(self, price: float = 8.0) -> dict:
        ohlc = {
            "open": price,
            "high": price * 1.25,
            "low": price * 0.75,
            "close": price,
        }
        prices = {
            name: self._mostly(value, (1.0, 99.0), 0.02) for name, value in ohlc.items()
        }
        return prices | {
            "volume": self._mostly(100 * self.random.randint(1, 3), (0, -1))
        }

    def _text_quote(self) -> dict:
        quote = self._quote()
        return {
            name: self._mostly(str(value), EDGE_CASE_STRINGS)
            for name, value in quote.items()
        }

    def _stored_bars(self) -> Iterator[dict]:
        for market in MARKETS:
            prev_id_quotes = {}
            for source_id in IDS[:4] if market == MARKETS[-1] else IDS:
                price, adj_factor, quotes = 8.0, 1.0, {}
                copied_dates = set(
                    self.random.sample(HISTORY_DATES, self._one((0, 8, 14)))
                )
                for day in HISTORY_DATES:
                    price *= self._mostly(
                        self.random.uniform(0.97, 1.03), (0.5, 1.5, 4.0, 0.25)
                    )
                    adj_factor *= self._mostly(1.0, (2.0, 0.5, 1.01))
                    quotes[day] = self._quote(8.0 if source_id == "4210" else price)
                    quote = (
                        prev_id_quotes.get(day, quotes[day])
                        if day in copied_dates
                        else quotes[day]
                    )
                    run_dates = {
                        self._mostly(day, HISTORY_DATES)
                        for _ in range(self._mostly(2, (0,), 0.1))
                    }
                    for run_date in sorted(run_dates):
                        yield self._stored_bar(quote, adj_factor) | {
                            "market": market,
                            "source_id": source_id,
                            "ticker": self._mostly(source_id, (None, "OLD")),
                            "date": day,
                            "run_date": run_date,
                            "fetched_at": self._instant(run_date),
                        }
                prev_id_quotes = quotes

    def _stored_bar(self, quote: dict, adj_factor: float) -> dict:
        prices = [
            quote[name] * scale for scale in (1.0, adj_factor) for name in RAW_PRICES
        ]
        corrupted_prices = [
            self._mostly(price, EDGE_CASE_NUMBERS, 0.03) for price in prices
        ]
        return dict(zip(RAW_PRICES + ADJUSTED_PRICES, corrupted_prices)) | {
            "volume": quote["volume"],
            "adj_volume": self._mostly(int(quote["volume"] / adj_factor)),
            "source": "provider",
        }

    def _raw_bars(self) -> Iterator[dict]:
        for _ in range(900):
            run_date = self._one(HISTORY_DATES[-12:])
            day = self._mostly(run_date, HISTORY_DATES[-12:])
            date_strings = (
                f"{day}",
                f"{day:%Y%m%d}",
                f" {day}T23:00:00-05:00",
                f"{day} noon",
            )
            edge_case_dates = (
                None,
                "2026-02-30",
                f"{day}x",
                "2026",
                "00010101",
                "1582-10-10",
            )
            adjusted = {
                f"adj_{name}": text for name, text in self._text_quote().items()
            }
            row = self._landed(
                run_date,
                market=self._one(MARKETS),
                delivery=(
                    self._one((1, 2, 2)) if run_date.day % 3 else self._mostly(1, (3,))
                ),
                source_id=self._id(),
                ticker=self._id(),
                date=self._mostly(self._one(date_strings), edge_case_dates),
                **self._text_quote(),
                **adjusted,
            )
            yield from [row] * self._mostly(1, (2, 3))

    def _instruments(self) -> Iterator[dict]:
        for market in MARKETS:
            for source_id in (*IDS[:-2], "no bars"):
                is_active = self._chance(0.8)
                yield {
                    "market": market,
                    "source_id": source_id,
                    "ticker": self._mostly(source_id, ("OLD",), 0.2),
                    "name": self._one((None, "", "Name")),
                    "exchange": self._one((None, "", "X")),
                    "asset_type": self._one(("stock", "etf")),
                    "currency": "EUR",
                    "is_active": is_active,
                    "delisted_date": self._mostly(
                        None, HISTORY_DATES, 0.3 if is_active else 0.7
                    ),
                    "first_seen": self._mostly(
                        HISTORY_DATES[0], HISTORY_DATES + LOAD_DATES, 0.3
                    ),
                    "last_updated": self._mostly(HISTORY_DATES[-2], LOAD_DATES, 0.2),
                }

    def _listings(self) -> Iterator[dict]:
        for market in MARKETS:
            for day in LOAD_DATES:
                is_truncated = (market == "us" and 9 <= day.day <= 18) or self._chance(
                    0.1
                )
                tickers = self.random.sample(IDS, 4 if is_truncated else len(IDS) - 1)
                for ticker in self._mostly(
                    [*tickers, self._id(), self._id()], ([], [None]), 0.12
                ):
                    yield self._landed(
                        day,
                        market=market,
                        ticker=ticker,
                        name=self._mostly("Name", (None, "", "Name "), 0.2),
                        exchange=self._mostly("X", (None, "Y")),
                        asset_type=self._mostly(
                            self._one(("Stock", "ETF")), (None, "stock"), 0.02
                        ),
                        price_currency=self._mostly("USD", (None, "usd"), 0.02),
                        end_date=self._mostly(None, (day, day + timedelta(1))),
                    )

    def _krx_prices(self) -> Iterator[dict]:
        headers = (
            "티커,시가,고가,저가,종가,거래량",
            ",시가,고가,저가,종가,거래량,종가",
            "티커,종가,고가,저가,시가,거래량,티커",
            "티커, 시가,고가,저가,종가",
        )
        for _ in range(400):
            fields = [
                text or "" for text in (self._id(), *self._text_quote().values(), "9")
            ]
            line = ",".join(fields[: self._mostly(7, (0, 1, 4))])
            yield self._landed(
                self._one(LOAD_DATES[:-2]),
                header_line=self._one(headers),
                data_line=line,
            )

    def _krx_adjusted(self) -> Iterator[dict]:
        for _ in range(400):
            first_bar = self._quote() | {
                self._one(RAW_PRICES): self._mostly(8.0, EDGE_CASE_NUMBERS, 0.3)
            }
            yield self._landed(
                self._one(LOAD_DATES),
                ticker=self._one(IDS),
                bars=self._mostly(
                    [first_bar], (None, [], [None], [first_bar, self._quote(2.0)]), 0.3
                ),
                error=self._mostly(None, ("timeout", ""), 0.1),
            )

    def _us_responses(self) -> Iterator[dict]:
        for _ in range(500):
            day = self._one(LOAD_DATES[:-3] + LOAD_DATES[-2:])
            body = json.dumps(
                [self._element(day) for _ in range(self._mostly(1, (0, 2, 3), 0.4))]
            )
            malformed_bodies = (
                None,
                "",
                "null",
                "[null]",
                "[1]",
                "<html>",
                body[:-1],
                body[1:-1],
                body * 2,
            )
            yield self._landed(
                day,
                ticker=self._one(IDS),
                attempt=self._one((1, 2)),
                status=self._mostly(200, (None, 429, 500), 0.15),
                body=self._mostly(body, malformed_bodies, 0.15),
                error=self._mostly(None, ("timeout",)),
            )

    def _element(self, day: date) -> dict:
        edge_case_values = (*EDGE_CASE_STRINGS, True, [1], {"a": 1}, 1e3, 2.5)
        values = self._quote() | {
            "adjClose": 7.5,
            "adjHigh": 9,
            "adjLow": 6,
            "Close": 1,
        }
        element = {
            key: self._mostly(value, edge_case_values) for key, value in values.items()
        }
        edge_case_dates = (
            None,
            20260202,
            "20260202",
            "2026-02-30",
            "2026-01-05 and on",
        )
        element["date"] = self._mostly(f"{day}T23:00:00-05:00", edge_case_dates, 0.15)
        element.pop(self._mostly("no such key", list(element), 0.1), None)
        return element

    def _corporate_actions(self) -> Iterator[dict]:
        for _ in range(120):
            yield self._landed(
                self._one(HISTORY_DATES[-6:]),
                market=self._one(MARKETS),
                kind=self._mostly(self._one(("dividend", "split")), ("Split",)),
                source_id=self._id(),
                ex_date=self._mostly(self._one(HISTORY_DATES)),
                amount=self._one(EDGE_CASE_NUMBERS),
                ratio_to=self._one((None, 2.0)),
            )

    def _quarantine_log(self) -> Iterator[dict]:
        for _ in range(500):
            run_date = self._mostly(self._one(HISTORY_DATES[-16:]), LOAD_DATES[:5])
            entry = {
                "market": self._one(MARKETS),
                "source_id": self._id(),
                "date": self._mostly(run_date, (None, *HISTORY_DATES[:3]), 0.2),
                "stage": self._one(("ingestion", "validation")),
                "error_type": self._one(("api_error", "missing_data")),
                "error_detail": self._one((None, "two\nlines")),
                "created_at": self._instant(run_date),
                "run_date": self._mostly(run_date, (date(2026, 1, 13),), 0.02),
            }
            yield from [entry] * self._mostly(1, (2,))

    def _run_manifests(self) -> Iterator[dict]:
        for market in MARKETS:
            for day in self.random.sample(HISTORY_DATES[-16:], 12):
                manifest = {
                    "status": self._mostly(
                        "success", ("failed", "Success", None, 1), 0.5
                    ),
                    "started_at": self._one(
                        ("2026-01-05T07:00:12Z", "2026-01-05T07:00:12", 5)
                    ),
                    "finished_at": self._one(("2026-01-05T16:00:12.5+09:00", "soon")),
                    "duration_seconds": self._one((3, 1.5, "1.5", True)),
                    "fetched_count": self._one((12, 1.5, "12", 10**30)),
                    "quarantined_count": self._one((0, 4)),
                    "files_written": self._one(([], ["b", "a"], ["a", 1], "a")),
                    self._one(("errors", "Errors")): self._one((["x"], ["x", None])),
                }
                body = json.dumps(manifest, indent=self._one((None, 2)))
                malformed_bodies = ("", "null", body[:-1], f"[{body}]", f"{body} x")
                yield {
                    "market": market,
                    "run_date": day,
                    "body": self._mostly(body, malformed_bodies, 0.25),
                }
