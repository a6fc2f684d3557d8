"""Build small DataFrames and input directories from dict rows. Omitted columns are null."""

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook import schemas
from daybook.sources.tables import TABLE_SCHEMAS, table_path

MON, TUE, WED, THU, FRI, SAT = (date(2026, 2, day) for day in range(2, 8))
NOON = datetime(2026, 2, 2, 12, tzinfo=UTC)
QUOTE = {"open": 70.0, "high": 72.0, "low": 69.0, "close": 71.0, "volume": 1000}


def make_df(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the given schema."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def with_read_counter(df: DataFrame, read_counter: Accumulator) -> DataFrame:
    """Return the same rows, incrementing `read_counter` each time a row is read."""

    def increment_counter() -> bool:
        read_counter.add(1)
        return True

    return df.where(F.udf(increment_counter, "boolean").asNondeterministic()())


def write_parquet_file(path: Path, schema: StructType, rows: Iterable[dict]) -> None:
    """Write a single Parquet file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every input table to `folder` and return its path. Omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet_file(
            Path(table_path(str(folder), name)), schema, tables.get(name, [])
        )
    return str(folder)


def with_arrival_order(rows: Iterable[dict], first_seq: int = 1) -> list[dict]:
    """Add `seq` in input order and a fixed `fetched_at`, unless a row already sets them."""
    return [
        {"seq": seq, "fetched_at": NOON} | row
        for seq, row in enumerate(rows, first_seq)
    ]


def bar(source_id: str | None = "005930", day: date = MON, **changes) -> dict:
    """Build a valid stored bar whose run date defaults to its bar date."""
    key_fields = {
        "source_id": source_id,
        "ticker": source_id,
        "date": day,
        "run_date": day,
    }
    return (
        key_fields
        | QUOTE
        | {"market": "krx", "source": "pykrx", "fetched_at": NOON}
        | changes
    )


def make_raw_bar(source_id: str | None = "005930", day: date = MON, **changes) -> dict:
    """Build a valid raw bar from a first delivery, with its date and values as strings."""
    typed_bar = bar(source_id, day, **{"delivery": 1} | changes)
    return typed_bar | {
        name: str(typed_bar[name]) for name in ("date", *schemas.RAW_VALUES)
    }


def make_bar_series(
    source_id: str, closes: Sequence[float | None], start: date = MON, **changes
) -> list:
    """Build one bar per calendar day, using `closes` as both the raw and adjusted closes."""
    return [
        bar(
            source_id,
            start + timedelta(offset),
            close=close,
            adj_close=close,
            **changes,
        )
        for offset, close in enumerate(closes)
    ]


def instrument(source_id: str, day: date = date(2026, 1, 30), **changes) -> dict:
    """Build an active KRX stock record, also usable as its row in the snapshot for `day`."""
    return {
        "source_id": source_id,
        "ticker": source_id,
        "name": f"{source_id} Corp",
        "market": "krx",
        "asset_type": "stock",
        "exchange": "KOSPI",
        "currency": "KRW",
        "is_active": True,
        "delisted_date": None,
        "first_seen": day,
        "last_updated": day,
        "run_date": day,
    } | changes


def make_listings(tickers: Iterable[str], day: date, market: str = "krx") -> list[dict]:
    """Build one day's listing rows for eligible instruments."""
    common = {
        "market": market,
        "run_date": day,
        "asset_type": "Stock",
        "price_currency": "USD",
    }
    return [common | {"ticker": ticker, "name": f"{ticker} Corp"} for ticker in tickers]


def price_line(code: str, day: date = MON, **changes) -> dict:
    """Build a valid line of the KRX price file."""
    line = ",".join(map(str, [code, *(QUOTE | changes).values()]))
    return {
        "run_date": day,
        "header_line": "티커,시가,고가,저가,종가,거래량",
        "data_line": line,
    }


def us_reply(ticker: str, day: date = MON, dates: Sequence[date] | None = None) -> dict:
    """Build a successful US API response with a bar for each of `dates` (default: `day` only)."""
    elements = [
        QUOTE | {"date": str(bar_date)}
        for bar_date in ([day] if dates is None else dates)
    ]
    return {
        "ticker": ticker,
        "run_date": day,
        "status": 200,
        "body": json.dumps(elements),
    }


def _to_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
