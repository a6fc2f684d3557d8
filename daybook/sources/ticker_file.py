"""Read and write ticker files: CSV with a header row and tickers in the first column."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import schemas

# Use standard CSV quoting and keep values verbatim: whitespace and leading zeros are significant.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_ticker_file(watchlists: DataFrame, path: str) -> None:
    """Write watchlist entries to a new directory of CSV part files, with `ticker` first."""
    watchlists.select("ticker", "list_name").write.csv(path, **_CSV_OPTIONS)


def read_ticker_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the non-empty values of the first column as `ticker`, regardless of its header."""
    csv_schema = schemas.table(ticker=schemas.STRING)
    tickers = spark.read.csv(path, schema=csv_schema, multiLine=True, **_CSV_OPTIONS)
    return tickers.filter(F.col("ticker") != "")
