"""KRX source: the exchange-wide daily price file and per-ticker API calls for adjusted prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook import schemas
from daybook.functions.columns import finite_or_null
from daybook.markets import KRX
from daybook.operators.normalize import normalize_bars
from daybook.sources.calls import get_latest_calls, to_quarantine_entries

# The price file's column headers.
CODE_HEADER = "티커"
VALUE_HEADERS = {
    "open": "시가",
    "high": "고가",
    "low": "저가",
    "close": "종가",
    "volume": "거래량",
}


def parse_price_bars(lines: DataFrame) -> DataFrame:
    """Parse each price file line into an unvalidated bar, keeping its `seq` and `run_date`.

    Column order varies between files, so fields are looked up by header. The provider may leave the
    ticker code column unnamed, in which case it is the first column. The file has no adjusted prices.
    """

    def get_header_index(header: str) -> Column:
        return F.array_position("headers", header).cast("int") - 1

    def get_field(index: Column) -> Column:
        return F.nullif(F.get("fields", index), F.lit(""))

    split_lines = lines.withColumns(
        {"headers": F.split("header_line", ","), "fields": F.split("data_line", ",")}
    )
    ticker = get_field(F.greatest(get_header_index(CODE_HEADER), F.lit(0)))
    raw_bars = split_lines.select(
        "seq",
        "run_date",
        ticker.alias("source_id"),
        ticker.alias("ticker"),
        F.col("run_date").alias("date"),
        *[
            get_field(get_header_index(header)).alias(name)
            for name, header in VALUE_HEADERS.items()
        ],
        F.lit(KRX).alias("market"),
        "fetched_at",
    )
    return normalize_bars(raw_bars, keep=["seq", "run_date"])


def extract_adjusted_prices(calls: DataFrame) -> DataFrame:
    """Extract adjusted values per market, ticker and date from the first bar of the latest call."""
    first_bars = calls.select(
        "seq",
        "run_date",
        "ticker",
        (F.col("error").isNull() & (F.size("bars") > 0)).alias("answered"),
        *[F.get("bars", 0)[name].alias(name) for name in schemas.RAW_VALUES],
    )
    return (
        get_latest_calls(first_bars, KRX)
        .filter("answered")
        .select(
            *schemas.MARKET_DAY_KEY,
            "source_id",
            F.col("run_date").alias("date"),
            *[
                finite_or_null(F.col(name)).alias(f"adj_{name}")
                for name in schemas.RAW_PRICES
            ],
            F.col("volume").alias("adj_volume"),
        )
    )


def extract_adjusted_call_errors(calls: DataFrame) -> DataFrame:
    """Return quarantine entries where the latest call failed. An empty response is not a failure."""
    failed_calls = get_latest_calls(calls, KRX).filter(F.col("error").isNotNull())
    return to_quarantine_entries(failed_calls, F.col("error"))
