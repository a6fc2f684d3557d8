"""Tests for bar validation and the quarantine entries logged for rejected bars."""

import pytest

from daybook import schemas
from daybook.operators.quarantine import merge_quarantine_entries
from daybook.operators.validation import validate
from tests.building import MON, NOON, TUE, with_arrival_order, bar, make_df
from tests.comparing import collect_sorted_rows

SEQUENCED_BAR_SCHEMA = schemas.table(schemas.STORED_BAR, seq=schemas.LONG)
NON_POSITIVE_PRICE_ERROR = "V1: Non-positive price"

# Each case: (overrides to a valid bar in arrival order, expected closes, expected quarantine errors).
VALIDATION_CASES = {
    "good": ([{}], [71], []),
    "negative open": ([{"open": -100}], [], [NON_POSITIVE_PRICE_ERROR]),
    "zero low": ([{"low": 0}], [], [NON_POSITIVE_PRICE_ERROR]),
    "high below low": ([{"high": 68}], [], ["V2: high < low"]),
    "high below open": ([{"high": 69}], [], ["V3: high < open or close"]),
    "low above open": ([{"low": 71}], [], ["V4: low > open or close"]),
    "negative volume": ([{"volume": -1}], [], ["V5: Negative volume"]),
    "zero volume": ([{"volume": 0}], [71], []),
    "no volume": ([{"volume": None}], [], ["missing_data"]),
    "no close": ([{"close": None}], [None], []),
    "no open and a high close": (
        [{"open": None, "close": 73}],
        [],
        ["V3: high < open or close"],
    ),
    "negative adjusted close": ([{"adj_close": -50}], [], ["Adj: adj_close <= 0"]),
    "adjusted range": (
        [{"adj_close": 1, "adj_high": 1, "adj_low": 2}],
        [],
        ["Adj: adj_high < adj_low"],
    ),
    "adjusted range without a close": ([{"adj_high": 1, "adj_low": 2}], [71], []),
    "dated another day": ([{"date": TUE}], [71], []),
    "the last of two wins": ([{"close": 70}, {"close": 72}], [72], []),
    "bad then good": ([{"open": -1}, {}], [71], [NON_POSITIVE_PRICE_ERROR]),
    "good then bad": ([{}, {"open": -1}], [], [NON_POSITIVE_PRICE_ERROR]),
    "bad adjusted then good": ([{"adj_close": 0}, {}], [71], []),
    "no volume then good": ([{"volume": None}, {}], [71], []),
    "the first rule wins": (
        [{"volume": -1}, {"open": 0}, {"high": 1}],
        [],
        [NON_POSITIVE_PRICE_ERROR],
    ),
}


@pytest.fixture(scope="module")
def outcomes(spark):
    rows = [
        bar(name, **overrides)
        for name, case in VALIDATION_CASES.items()
        for overrides in case[0]
    ]
    return [
        df.collect()
        for df in validate(
            make_df(spark, SEQUENCED_BAR_SCHEMA, with_arrival_order(rows))
        )
    ]


@pytest.mark.parametrize("name", VALIDATION_CASES)
def test_validation_outcome(outcomes, name):
    valid_rows, quarantined_rows = (
        [row for row in rows if row.source_id == name] for rows in outcomes
    )
    _, expected_closes, expected_errors = VALIDATION_CASES[name]
    assert [row.close for row in valid_rows] == expected_closes
    assert [
        row.error_detail or row.error_type for row in quarantined_rows
    ] == expected_errors


def test_each_null_key_row_is_quarantined_once(spark):
    rows = with_arrival_order([bar(None), bar(None, adj_close=0), bar("A", date=None)])
    valid_df, quarantine_df = validate(
        make_df(spark, SEQUENCED_BAR_SCHEMA, rows + rows)
    )
    assert valid_df.isEmpty()
    assert collect_sorted_rows(quarantine_df, "seq", "error_type") == [
        (1, "missing_data"),
        (2, "validation_failed"),
        (3, "missing_data"),
    ]


def test_runs_and_markets_are_validated_independently(spark):
    rows = with_arrival_order(
        [bar(), bar(run_date=TUE, open=0), bar(market="us", open=0)]
    )
    valid_df, _ = validate(make_df(spark, SEQUENCED_BAR_SCHEMA, rows))
    assert collect_sorted_rows(valid_df, "market", "run_date") == [("krx", MON)]


@pytest.mark.parametrize("partitions", [1, 7])
def test_heavily_duplicated_key_gives_same_result_regardless_of_partitioning(
    spark, partitions
):
    rows = with_arrival_order(
        bar(volume=-1 if seq % 100 == 7 else seq) for seq in range(1, 3001)
    )
    valid_df, quarantine_df = validate(
        make_df(spark, SEQUENCED_BAR_SCHEMA, rows).repartition(partitions)
    )
    assert collect_sorted_rows(valid_df, "volume") == [(3000,)]
    assert collect_sorted_rows(quarantine_df, "seq") == [(7,)]


@pytest.mark.parametrize("ingestion, validation", [(0, 0), (1, 0), (0, 1), (1, 1)])
def test_merge_keeps_quarantine_entries_from_both_stages(spark, ingestion, validation):
    stage_dfs = [
        make_df(
            spark,
            schemas.QUARANTINE_ENTRY,
            [{"source_id": "A", "date": MON}] * entry_count,
        )
        for entry_count in (ingestion, validation)
    ]
    merged_df = merge_quarantine_entries(*stage_dfs, created_at=NOON)
    assert merged_df.columns == schemas.STORED_QUARANTINE_ENTRY.names
    assert collect_sorted_rows(merged_df, "created_at") == [(NOON,)] * (
        ingestion + validation
    )
