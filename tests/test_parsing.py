"""Test parsing of numbers, dates and JSON from provider text. Malformed inputs are synthetic."""

import math
import re
from datetime import UTC, date, datetime
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daybook import schemas
from daybook.functions import parsing
from daybook.functions.json_text import parse_json_strict
from daybook.operators.normalize import (
    normalize_bars,
    normalize_dividends,
    normalize_splits,
)
from tests.building import make_df

NUMBER_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
NUMBER_LIKE_STRINGS = st.text("0123456789+-.eE dx\t", max_size=6) | st.from_regex(
    r"-?[019]{0,20}(\.[05]{0,25})?(e-?[0-9]{1,2})?", fullmatch=True
)


def apply_parser(spark, parser, texts) -> dict:
    df = make_df(
        spark, schemas.table(text=schemas.STRING), [{"text": text} for text in texts]
    )
    return dict(df.select("text", parser(F.col("text"))).collect())


def test_parse_price(spark):
    valid = {
        "70.5": 70.5,
        " -3 ": -3.0,
        ".5": 0.5,
        "5.": 5.0,
        "+2.07e+04": 20700.0,
        "0": 0.0,
    }
    invalid = [
        None,
        "",
        "NaN",
        "inf",
        "1e999",
        "1,200",
        "$5",
        "5d",
        "0x1p3",
        "５",
        "5\n",
        ".",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert apply_parser(spark, parsing.parse_price, expected) == expected


def test_parse_volume(spark):
    valid = {
        "1000.0": 1000,
        " 1e3 ": 1000,
        "-1": -1,
        "+007": 7,
        "-0.0": 0,
        "0e99": 0,
        "1200e-2": 12,
        "9223372036854775807.0": 2**63 - 1,
        "-9223372036854775808": -(2**63),
    }
    invalid = [
        None,
        "",
        "10.5",
        "9.9",
        "1e-99",
        "1e19",
        str(2**63),
        "1." + "0" * 50 + "1",
    ]
    expected = valid | dict.fromkeys([*invalid, "1e-999999999", "1e999999999999"])
    assert apply_parser(spark, parsing.parse_volume, expected) == expected


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(NUMBER_LIKE_STRINGS, min_size=20, max_size=40))
def test_numeric_parsers_match_decimal_reference(spark, texts):
    decimals = {text: Decimal(text) for text in texts if NUMBER_PATTERN.fullmatch(text)}
    prices = {
        text: float(value)
        for text, value in decimals.items()
        if math.isfinite(float(value))
    }
    in_long_range = {
        text: value for text, value in decimals.items() if -(2**63) <= value < 2**63
    }
    volumes = {
        text: int(value) for text, value in in_long_range.items() if value == int(value)
    }
    assert (
        apply_parser(spark, parsing.parse_price, texts) == dict.fromkeys(texts) | prices
    )
    assert (
        apply_parser(spark, parsing.parse_volume, texts)
        == dict.fromkeys(texts) | volumes
    )


def test_parse_day_ignores_time_zone(spark):
    valid = [
        "20260315",
        " 2026-03-15 ",
        "2026-03-15T00:00:00+09:00",
        "2026-03-15 23:00 -05:00",
    ]
    malformed = [None, "", "2026", "2026-3-15", "2026-03-15x"]
    out_of_range = ["2026-02-30", "20261301", "00000101"]
    expected = dict.fromkeys(valid, date(2026, 3, 15)) | dict.fromkeys(
        malformed + out_of_range
    )
    assert apply_parser(spark, parsing.parse_day, expected) == expected


def test_parse_instant_requires_utc_offset(spark):
    texts = ["2026-03-13T16:00:12.5+09:00", "2026-03-13T07:00:12"]
    with_offset, without_offset = apply_parser(
        spark, parsing.parse_instant, texts
    ).values()
    assert with_offset.astimezone(UTC) == datetime(2026, 3, 13, 7, 0, 12, 500_000, UTC)
    assert without_offset is None


def test_parse_instant_accepts_missing_seconds(spark):
    instants = apply_parser(
        spark, parsing.parse_instant, ["2026-02-02T10:00+09:00", "2026-02-02T01:00Z"]
    )
    assert {ts.astimezone(UTC) for ts in instants.values()} == {
        datetime(2026, 2, 2, 1, tzinfo=UTC)
    }


def test_parse_json_strict_requires_single_complete_document(spark):
    invalid = [
        None,
        "",
        '["a"',
        '["a"] x',
        '["a"]]',
        '["a"],["b"]',
        "['a']",
        '"a"',
        "null",
    ]
    invalid += [
        '["a"],null] <html>',
        '["a"],"end":null} <html>',
        '["a"]} cut',
        '["a"],"more":[]',
    ]
    expected = {' ["a"]\n': ["a"], "[]": []} | dict.fromkeys(invalid)
    assert (
        apply_parser(
            spark, lambda text: parse_json_strict(text, schemas.STRING_ARRAY), expected
        )
        == expected
    )


def test_normalize_bars_casts_types_and_adds_missing_columns(spark):
    provider_schema = schemas.table(
        source_id=schemas.LONG,
        date=schemas.STRING,
        close=schemas.DOUBLE,
        volume=schemas.DOUBLE,
    )
    rows = [{"source_id": 5930, "date": "20260315", "close": math.nan, "volume": 1e7}]
    normalized_df = normalize_bars(
        make_df(spark, provider_schema, rows), source="pykrx"
    )
    assert normalized_df.dtypes == make_df(spark, schemas.BAR, []).dtypes
    non_null = {
        name: value
        for name, value in normalized_df.first().asDict().items()
        if value is not None
    }
    assert non_null == {
        "source_id": "5930",
        "date": date(2026, 3, 15),
        "volume": 10_000_000,
        "market": "pykrx",
        "source": "pykrx",
    }


def test_normalize_corporate_actions_applies_schema_and_source(spark):
    id_only_df = make_df(
        spark, schemas.table(source_id=schemas.STRING), [{"source_id": "A"}]
    )
    dividends = normalize_dividends(id_only_df, "tiingo")
    splits = normalize_splits(id_only_df, "tiingo")
    assert dividends.columns == [*schemas.DIVIDEND.names, "run_date"]
    assert splits.columns == [*schemas.SPLIT.names, "run_date"]
    assert dividends.first().source == splits.first().source == "tiingo"
