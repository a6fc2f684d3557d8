"""Readers that load downloaded provider files into the landing table schemas.

Each reader takes one file and assigns `seq` in file order, starting from 0. All fields are read as
strings, because schema inference would turn the ticker code `005930` into 5930.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook import schemas
from daybook.functions.parsing import parse_day
from daybook.markets import KRX, US
from daybook.operators.normalize import conform_to_schema

# Maps the US ticker list's headers to landing table column names, where they differ.
US_LIST_HEADERS = {
    "assetType": "asset_type",
    "priceCurrency": "price_currency",
    "startDate": "start_date",
    "endDate": "end_date",
}


def read_krx_price_file(spark: SparkSession, path: str, run_date: date) -> DataFrame:
    """Read a daily KRX price file as `krx_prices` rows, pairing each data line with the header."""
    lines = spark.read.text(path).filter(F.col("value") != "")
    header = "".join(lines.first() or ())
    data_lines = lines.filter(F.col("value") != header).select(
        F.lit(header).alias("header_line"), F.col("value").alias("data_line")
    )
    return _to_landing_schema(data_lines, run_date, schemas.KRX_PRICE_LINE)


def read_krx_code_list(
    spark: SparkSession, path: str, run_date: date, exchange: str
) -> DataFrame:
    """Read a Korean exchange's CSV of ticker codes and names (with a header) as `listings` rows."""
    csv_schema = schemas.table(ticker=schemas.STRING, name=schemas.STRING)
    codes = spark.read.csv(path, schema=csv_schema, header=True, escape='"')
    listings = codes.withColumns({"market": F.lit(KRX), "exchange": F.lit(exchange)})
    return _to_landing_schema(listings, run_date, schemas.LISTING)


def read_us_ticker_list(spark: SparkSession, path: str, run_date: date) -> DataFrame:
    """Read the US provider's CSV of supported tickers as `listings` rows.

    `name` and `exchange` default to empty strings if the file lacks those columns.
    """
    tickers = spark.read.csv(path, header=True, escape='"').withColumnsRenamed(
        US_LIST_HEADERS
    )
    existing_columns = set(tickers.columns)
    default_columns = {
        name: F.lit("") for name in {"name", "exchange"} - existing_columns
    }
    date_columns = {
        name: parse_day(F.col(name))
        for name in {"start_date", "end_date"} & existing_columns
    }
    listings = tickers.withColumns(
        {"market": F.lit(US), **default_columns, **date_columns}
    )
    return _to_landing_schema(listings, run_date, schemas.LISTING)


def _to_landing_schema(df: DataFrame, run_date: date, schema: StructType) -> DataFrame:
    # An input split has fewer rows than bytes, so byte offset plus row index preserves file order.
    row_index_in_split = F.monotonically_increasing_id() % 2**33
    ingestion_columns = {
        "seq": F.col("_metadata.file_block_start") + row_index_in_split,
        "run_date": F.lit(run_date),
        "fetched_at": F.col("_metadata.file_modification_time"),
    }
    return conform_to_schema(df.withColumns(ingestion_columns), schema)
