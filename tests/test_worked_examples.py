"""Tests that run report queries on small inputs and compare them with hand-computed results."""

import json
import math
import statistics
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, timedelta
from typing import NamedTuple

import pytest

from daybook.queries import (
    analytics,
    ingestion,
    loads,
    monitoring,
    serving,
    universe,
    validation,
)
from tests.building import (
    FRI,
    MON,
    NOON,
    QUOTE,
    SAT,
    THU,
    TUE,
    WED,
    with_arrival_order,
    bar,
    instrument,
    make_listings,
    price_line,
    make_bar_series,
    make_raw_bar,
    us_reply,
    write_tables,
)
from tests.comparing import assert_same_rows

LAST_FRI = date(2026, 1, 30)
NEXT_MON = date(2026, 2, 9)
NEXT_TUE = date(2026, 2, 10)
FEBRUARY = date(2026, 2, 1)


class Example(NamedTuple):
    """A query with its input tables, parameters and expected rows for the selected columns."""

    query: Callable
    tables: dict[str, list[dict]]
    columns: str
    expected: list[tuple]
    parameters: dict = {}


def entry(source_id: str | None, day: date = MON, stage: str = "validation") -> dict:
    return {
        "market": "krx",
        "source_id": source_id,
        "date": day,
        "run_date": day,
        "stage": stage,
    }


def make_action_notice(
    source_id: str | None, kind: str, ex_date: date | None, **fields
) -> dict:
    return {
        "market": "krx",
        "source_id": source_id,
        "kind": kind,
        "ex_date": ex_date,
    } | fields


def make_manifest(day: date, **fields) -> dict:
    return {"market": "krx", "run_date": day, "body": json.dumps(fields)}


def make_watchlist_entries(**watchlists: list) -> list[dict]:
    return [
        {"list_name": name, "ticker": ticker}
        for name in watchlists
        for ticker in watchlists[name]
    ]


# E is delisted on Monday, a drop of exactly 20%. Tuesday's truncated snapshot is rejected, so X is
# first listed on Wednesday, when E and Z are relisted. A's name becomes null and is then restored.
WEEK_OF_LISTINGS_TABLES = {
    "instruments": [
        *(instrument(source_id, exchange=None) for source_id in "ABCDE"),
        instrument("Z", is_active=False, ticker="OLD", exchange=""),
    ],
    "listings": with_arrival_order(
        [
            *make_listings("ABCD", MON),
            make_listings("A", MON)[0] | {"name": None},
            *make_listings("AX", TUE),
            *make_listings("ABCDEXZ", WED),
            *make_listings("A", SAT),
        ]
    ),
}

# The first row is duplicated with the same `seq` and should be counted only once.
SINGLE_DELIVERY_TABLES = with_arrival_order(
    [
        make_raw_bar("A"),
        make_raw_bar("A") | {"date": "20260202"},
        make_raw_bar("A", close=None, volume=-1),
        make_raw_bar("B", LAST_FRI, run_date=MON),
        make_raw_bar(None, high=1),
        make_raw_bar("C", adj_close="0", adj_high="1", adj_low="2") | {"date": "soon"},
        make_raw_bar("D", adj_high="1", adj_low="2"),
    ]
)
SINGLE_DELIVERY_TABLES = {
    "raw_bars": [SINGLE_DELIVERY_TABLES[0], *SINGLE_DELIVERY_TABLES]
}

EXAMPLES = [
    Example(
        serving.active_price_history,
        {
            "instruments": [
                instrument("A", ticker="NEW"),
                instrument("B", is_active=False),
            ],
            "stored_bars": [
                bar("A", date(2025, 12, 31), adj_close=1.0, run_date=MON),
                bar("A", date(2026, 1, 1)),
                *(bar("A", MON, adj_close=2.0, run_date=day) for day in (MON, TUE)),
                bar("A", market="us"),
                bar("B"),
            ],
        },
        "date ticker adj_close name",
        [(date(2026, 1, 1), "A", None, "A Corp"), *[(MON, "A", 2.0, "A Corp")] * 2],
    ),
    Example(
        ingestion.merge_raw_adjusted,
        {
            "krx_prices": with_arrival_order(
                [price_line("A", close=70), *map(price_line, ["A", "B", "", ""])]
            ),
            "krx_adjusted": with_arrival_order(
                {"ticker": ticker, "run_date": day, "bars": [QUOTE | {"close": 35.5}]}
                for ticker, day in [("A", MON), ("B", TUE), ("C", MON)]
            ),
        },
        "source_id close adj_close",
        [("A", 71.0, 35.5), ("B", 71.0, None), *[(None, 71.0, None)] * 2],
    ),
    Example(
        loads.backfill_krx,
        {
            "listings": with_arrival_order(make_listings("ABC", MON)),
            "krx_prices": with_arrival_order(
                map(price_line, ["A", "B", "C", "unlisted"])
            ),
            "krx_adjusted": with_arrival_order(
                {
                    "ticker": ticker,
                    "run_date": MON,
                    "bars": [QUOTE | {"close": close}],
                    "error": error,
                }
                for ticker, close, error in [
                    ("A", 35.5, None),
                    ("B", 35.5, "timeout"),
                    ("C", 0.0, None),
                    ("unlisted", 35.5, None),
                ]
            ),
        },
        "source_id close adj_close",
        [("A", 71.0, 35.5), ("B", 71.0, None), ("unlisted", 71.0, None)],
        {"start": MON, "end": MON},
    ),
    Example(
        loads.load_warnings,
        {
            "listings": with_arrival_order(
                make_listings("A", MON) + make_listings("A", MON, "us")
            ),
            "krx_prices": with_arrival_order(
                [*map(price_line, ["U", "U", "", ""]), price_line("U", open=0)]
            ),
            "us_responses": with_arrival_order(
                [us_reply("A", MON, [MON, MON])]
                + [
                    us_reply(ticker, MON, [LAST_FRI, LAST_FRI, MON, TUE])
                    for ticker in "AB"
                ]
            ),
        },
        "source_id warning bars first_date last_date stored",
        [
            ("U", "duplicate", 2, MON, MON, 0),
            ("A", "duplicate", 1, LAST_FRI, LAST_FRI, 1),
            ("A", "off_date", 3, LAST_FRI, TUE, 2),
        ],
        {"start": MON, "end": MON},
    ),
    Example(
        universe.filter_watchlist,
        {
            "listings": with_arrival_order(
                make_listings("AB", MON, "us") + make_listings("C", MON)
            ),
            "watchlists": make_watchlist_entries(
                some=["A", "A", "b", " B", "C"], blank=[None], other=["X"]
            ),
        },
        "list_name source_id",
        [("some", "A"), ("blank", "A"), ("blank", "B")],
    ),
    Example(
        universe.listing_events,
        WEEK_OF_LISTINGS_TABLES,
        "source_id date event",
        [
            ("E", MON, "delisted"),
            ("E", WED, "relisted"),
            ("X", WED, "listed"),
            ("Z", WED, "relisted"),
        ],
    ),
    Example(
        universe.listing_spells,
        WEEK_OF_LISTINGS_TABLES,
        "source_id spell valid_from valid_to is_open",
        [
            *((source_id, 1, LAST_FRI, None, True) for source_id in "ABCD"),
            ("E", 1, LAST_FRI, MON, False),
            ("E", 2, WED, None, True),
            ("X", 1, WED, None, True),
            ("Z", 1, LAST_FRI, None, False),
            ("Z", 2, WED, None, True),
        ],
    ),
    Example(
        universe.attribute_changes,
        WEEK_OF_LISTINGS_TABLES,
        "source_id date attribute old_value new_value",
        [
            ("A", MON, "name", "A Corp", None),
            ("A", WED, "name", None, "A Corp"),
            ("Z", WED, "ticker", "OLD", "Z"),
            ("Z", WED, "exchange", "", None),
        ],
    ),
    Example(
        monitoring.listing_exclusions,
        {
            "listings": with_arrival_order(
                make_listings("A", MON, "us")[0] | overrides
                for overrides in [
                    {},
                    {"end_date": TUE},
                    {"end_date": MON},
                    {"asset_type": "stock", "price_currency": "EUR"},
                    {"price_currency": None},
                    {"ticker": None},
                    {"market": "krx", "asset_type": None},
                ]
            )
        },
        "market finding listings",
        [
            ("krx", "eligible", 1),
            ("us", "eligible", 2),
            ("us", "ended", 1),
            ("us", "other_asset_type", 1),
            ("us", "other_currency", 1),
            ("us", "no_ticker", 1),
        ],
    ),
    Example(
        validation.validation_counts,
        SINGLE_DELIVERY_TABLES,
        "fetched off_date unkeyed superseded rejected valid",
        [(7, 2, 2, 2, 1, 2)],
    ),
    Example(
        validation.rule_violations,
        SINGLE_DELIVERY_TABLES,
        "seq rule severity",
        [
            (3, "V5", "quarantine"),
            (4, "V6", "warning"),
            (5, "V2", "quarantine"),
            (5, "V3", "quarantine"),
            (6, "V6", "warning"),
            (6, "A1", "quarantine"),
            (6, "A2", "quarantine"),
        ],
    ),
    Example(
        validation.duplicate_bar_keys,
        SINGLE_DELIVERY_TABLES,
        "source_id date copies versions kept_seq kept_close kept_volume",
        [("A", MON, 3, 2, 3, None, -1)],
    ),
    Example(
        monitoring.trading_day_gate,
        {
            "listings": with_arrival_order(
                make_listings("AA", MON) + make_listings("A", SAT)
            ),
            "krx_prices": with_arrival_order([price_line("A", TUE)]),
            "us_responses": with_arrival_order([us_reply("A", TUE)] * 2),
            "market_holidays": [
                {"market": "krx", "date": day} for day in (TUE, TUE, SAT)
            ],
        },
        "market run_date decision listing_rows price_rows",
        [
            ("krx", MON, "run", 2, 0),
            ("krx", TUE, "holiday", 0, 1),
            ("krx", SAT, "weekend", 1, 0),
            ("us", TUE, "run", 0, 2),
        ],
    ),
    Example(
        monitoring.fetch_coverage,
        {
            "listings": with_arrival_order(
                make_listings("ABCD", MON, "us") + make_listings("A", TUE, "us")
            ),
            "us_responses": with_arrival_order(
                [
                    *map(us_reply, "ACXX"),
                    us_reply("B", MON, []),
                    us_reply("C") | {"status": 500},
                ]
            ),
        },
        "run_date active with_bars empty failed not_called inactive_called",
        [(MON, 4, 1, 1, 1, 1, 1), (TUE, 4, 0, 0, 0, 4, 0)],
    ),
    Example(
        monitoring.check_adjusted_strict,
        {
            "stored_bars": [
                bar("first rule", adj_close=5.0, adj_low=0.0, adj_high=1.0),
                bar("low", adj_close=5.0, adj_low=6.0, adj_open=math.nan),
                bar("no close", adj_close=math.nan, adj_low=-1.0),
                bar("bad raw", adj_close=5.0, adj_low=math.nan, open=-1.0),
            ]
        },
        "source_id rule",
        [("first rule", "V1"), ("low", "V4")],
    ),
    Example(
        monitoring.explain_spikes,
        {
            "stored_bars": [
                *make_bar_series("notified", [8, None, 2]),
                *make_bar_series("too early", [8, 2]),
                *make_bar_series("blip", [1, 10, 1]),
                # The implied split falls on a bar with a null close.
                bar("derived", MON, close=8.0, adj_volume=4000),
                bar("derived", TUE, close=None, adj_volume=1000),
                bar("derived", WED, close=2.0),
            ],
            "corporate_actions": [
                *[make_action_notice("notified", "split", TUE)] * 2,
                make_action_notice("too early", "split", MON),
            ],
        },
        "source_id date change cause",
        [
            ("notified", WED, -0.75, "notified_split"),
            ("too early", TUE, -0.75, "unexplained"),
            ("blip", TUE, 9.0, "misprint"),
            ("blip", WED, -0.9, "misprint"),
            ("derived", WED, -0.75, "derived_split"),
        ],
    ),
    Example(
        monitoring.master_bar_audit,
        {
            "instruments": [instrument("A", TUE, delisted_date=WED), instrument("B")],
            "stored_bars": [
                *make_bar_series("A", [1] * 4),
                bar("A", TUE, ticker=None, run_date=FRI),
                bar("C"),
            ],
        },
        "source_id problem bars first_date last_date",
        [
            ("A", "before_first_seen", 1, MON, MON),
            ("A", "other_ticker", 1, TUE, TUE),
            ("A", "after_delisting", 2, WED, THU),
            ("B", "no_bars", 0, None, None),
            ("C", "not_in_master", 1, MON, MON),
        ],
    ),
    Example(
        monitoring.store_gaps,
        {
            "stored_bars": [bar("A", MON), bar("A", MON, run_date=TUE), bar("A", THU)],
            "run_manifests": [
                make_manifest(TUE, status="success"),
                make_manifest(WED, status="success"),
                make_manifest(THU),
                make_manifest(FRI) | {"body": "{"},
            ],
            "market_holidays": [
                {"market": "us", "date": day} for day in (MON, TUE, WED, THU)
            ],
        },
        "market run_date bars state last_ok",
        [
            ("krx", MON, 1, "no_manifest", None),
            ("krx", TUE, 1, "ok", TUE),
            ("krx", WED, 0, "empty", TUE),
            ("krx", THU, 1, "failed", TUE),
            ("krx", FRI, 0, "unreadable", TUE),
            ("us", FRI, 0, "no_manifest", None),
        ],
        {"start": MON, "end": SAT},
    ),
    Example(
        monitoring.manifest_audit,
        {
            "stored_bars": [bar("A"), bar("A", TUE), bar("B", TUE)],
            "quarantine_log": [entry("B"), entry("C", stage="ingestion")],
            "run_manifests": [
                make_manifest(
                    MON, status="success", fetched_count=3, quarantined_count=1
                ),
                make_manifest(
                    TUE, status="success", fetched_count=1, quarantined_count=1
                ),
                make_manifest(
                    WED, status="success", fetched_count=1, quarantined_count=0
                ),
                make_manifest(THU, status="failed"),
            ],
        },
        "run_date bars logged problems",
        [
            (MON, 1, 1, None),
            (TUE, 2, 0, "more_bars_than_fetched,log_differs"),
            (WED, 0, 0, "bars_missing"),
        ],
    ),
    Example(
        monitoring.restated_bars,
        {
            "stored_bars": [
                *map(bar, ["changed", "gone"]),
                bar("same", open=math.nan),
                bar("another day", TUE),
            ],
            "raw_bars": with_arrival_order(
                [
                    make_raw_bar("gone"),
                    make_raw_bar("changed", delivery=2, close=70.0, volume=5),
                    make_raw_bar("same", delivery=2, open=None, adj_close="1"),
                    make_raw_bar("new", delivery=2),
                ]
            ),
        },
        "source_id change changed_columns old_close new_close",
        [
            ("changed", "restated", "close,volume", 71.0, 70.0),
            ("gone", "removed", None, 71.0, None),
            ("new", "added", None, None, 71.0),
        ],
    ),
    Example(
        monitoring.stale_adjustments,
        {
            "stored_bars": make_bar_series("split", [71, 71, 71])
            + make_bar_series("corrected", [7.1]),
            "raw_bars": with_arrival_order(
                [
                    make_raw_bar("split", MON, adj_close="35.5"),
                    make_raw_bar("split", TUE, adj_close="71.1"),
                    make_raw_bar("split", WED),
                    make_raw_bar("corrected", adj_close="71"),
                ]
            ),
        },
        "source_id compared stale first_stale last_stale max_drift",
        [("split", 2, 1, MON, MON, 0.5)],
    ),
    Example(
        monitoring.rebackfill_plan,
        {
            "stored_bars": [
                *make_bar_series("A", [1, None, 1, 1]),
                *make_bar_series("fetched late", [1], fetched_at=NOON + timedelta(3)),
            ],
            "corporate_actions": [
                *[make_action_notice("A", "dividend", THU)] * 2,
                make_action_notice("A", "dividend", TUE),
                make_action_notice("A", "split", MON),
                make_action_notice("A", "split", None),
                make_action_notice("fetched late", "split", THU),
            ],
        },
        "source_id stale_bars start_date end_date events has_split",
        [("A", 2, MON, WED, 2, False)],
    ),
    Example(
        monitoring.corporate_action_audit,
        {
            "raw_bars": with_arrival_order(
                make_raw_bar(source_id, day, adj_volume=adj_volume)
                for source_id in ("silent", "right", "wrong", "vague")
                for day, adj_volume in [(MON, "2000"), (TUE, "1000")]
            ),
            "corporate_actions": with_arrival_order(
                [
                    make_action_notice(
                        "right", "split", TUE, ratio_from=1.0, ratio_to=9.0
                    ),
                    make_action_notice(
                        "right", "split", TUE, ratio_from=2.0, ratio_to=4.1
                    ),
                    make_action_notice(
                        "wrong", "split", TUE, ratio_from=1.0, ratio_to=3.0
                    ),
                    make_action_notice(
                        "vague", "split", TUE, ratio_from=0.0, ratio_to=2.0
                    ),
                    make_action_notice("unseen", "split", TUE),
                    make_action_notice("unseen", "split", WED),
                    make_action_notice("unseen", "dividend", TUE, amount=1.0),
                    make_action_notice(None, "split", TUE),
                ]
            ),
        },
        "source_id notified implied state",
        [
            ("silent", None, 2.0, "no_notice"),
            ("right", 2.05, 2.0, "confirmed"),
            ("wrong", 3.0, 2.0, "differs"),
            ("vague", None, 2.0, "incomplete"),
            ("unseen", None, None, "not_in_prices"),
        ],
        {"start": TUE, "end": TUE},
    ),
    Example(
        monitoring.quarantine_recovery,
        {
            "quarantine_log": [
                *map(entry, ["A", "A", "B", "C", None]),
                entry("A", TUE),
            ],
            "raw_bars": with_arrival_order(
                [
                    make_raw_bar("C"),
                    *(make_raw_bar(source_id, delivery=2) for source_id in "AB"),
                    make_raw_bar("B", delivery=2, volume=None),
                ]
            ),
        },
        "run_date source_id entries outcome close",
        [
            (MON, "A", 2, "recovered", 71.0),
            (MON, "B", 1, "still_bad", None),
            (MON, "C", 1, "absent", None),
            (TUE, "A", 1, "not_refetched", None),
        ],
    ),
    Example(
        monitoring.quarantine_streaks,
        {
            "quarantine_log": [
                *(entry("A", day) for day in (MON, TUE, THU, FRI, SAT, NEXT_TUE)),
                entry("A", FRI, "ingestion"),
                *(entry(None, day) for day in (MON, TUE, WED)),
            ],
            "market_holidays": [{"market": "krx", "date": NEXT_MON}],
        },
        "source_id start_date end_date sessions entries ingestion_entries",
        [("A", THU, NEXT_TUE, 3, 4, 1)],
    ),
    Example(
        analytics.rolling_statistics,
        # The first return is excluded as suspect, so only the last row has a full 20-return window.
        {"stored_bars": make_bar_series("A", [1] + [100] * 20 + [110])},
        "observations mean_close min_close max_close volatility",
        [
            *((observations, None, None, None, None) for observations in range(1, 20)),
            (20, 100.5, 100.0, 110.0, statistics.stdev([0] * 19 + [0.1])),
        ],
    ),
    Example(
        analytics.monthly_bars,
        {
            "stored_bars": [
                bar("A", LAST_FRI),
                bar(
                    "A", MON, adj_open=0.0, adj_high=math.inf, adj_low=3.0, adj_volume=5
                ),
                bar("A", TUE, adj_open=9.0, adj_high=99.0, adj_volume=99),
                bar("A", TUE, adj_open=4.0, adj_high=6.0, adj_close=5.0, adj_volume=7)
                | {"run_date": WED},
                bar("A", WED, adj_open=8.0, adj_low=-1.0, adj_close=math.nan),
            ]
        },
        "month first_date last_date bars adj_open adj_high adj_low adj_close adj_volume",
        [
            (date(2026, 1, 1), LAST_FRI, LAST_FRI, 1, None, None, None, None, None),
            (FEBRUARY, MON, WED, 3, 4.0, 6.0, 3.0, 5.0, 12),
        ],
    ),
    Example(
        analytics.liquid_universe,
        {
            "stored_bars": [
                *make_bar_series("a", range(1, 11)),
                *make_bar_series("B", [5] * 10),
                *make_bar_series("third", [4] * 11),
                *make_bar_series("too few", [99] * 9 + [None]),
            ]
        },
        "month place source_id bars median_value",
        [(FEBRUARY, 1, "B", 10, 5000.0), (FEBRUARY, 2, "a", 10, 5000.0)],
        {"places": 2},
    ),
    Example(
        analytics.survivorship_index,
        {
            "instruments": [instrument("alive"), instrument("gone", is_active=False)],
            "stored_bars": [
                *make_bar_series("alive", [10, 11, 99]),
                *make_bar_series("gone", [10, 7, 3.5]),
                *make_bar_series("unknown", [10, 12]),
            ],
        },
        "date members survivors mean_ret survivor_ret index_level survivor_level",
        [(TUE, 2, 1, -0.1, 0.1, 90.0, 110.0), (WED, 1, 0, -0.5, None, 45.0, 110.0)],
    ),
    Example(
        analytics.watchlist_returns,
        {
            "stored_bars": [
                *make_bar_series("A", [10, 12], market="us"),
                *make_bar_series("B", [10, 10], market="us"),
                *make_bar_series("C", [10, 9]),
            ],
            "watchlists": make_watchlist_entries(
                some=["A", "A", "b", "C"], blank=[None], other=["X"]
            ),
        },
        "list_name date members priced advancers mean_ret",
        [("some", TUE, 3, 1, 1, 0.2), ("blank", TUE, 0, 2, 1, 0.1)],
    ),
]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> Iterator[dict[Callable, Future]]:
    """Yield a future per selected example, run concurrently because small jobs mostly sit idle."""

    def run_example(example: Example, data_dir: str) -> list:
        result_df = example.query(spark, data_dir, **example.parameters)
        return result_df.select(*example.columns.split()).collect()

    module_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            example.query: pool.submit(
                run_example,
                example,
                write_tables(tmp_path_factory.mktemp("example"), **example.tables),
            )
            for example in (test.callspec.params["example"] for test in module_tests)
        }


@pytest.mark.parametrize(
    "example", EXAMPLES, ids=lambda example: example.query.__name__
)
def test_query_returns_expected_rows(results, example):
    assert_same_rows(results[example.query].result(), example.expected)
