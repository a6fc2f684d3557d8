"""Input tables: raw provider data, configuration and exports from an existing store."""

from pyspark.sql import DataFrame, SparkSession

from daybook import schemas

TABLE_SCHEMAS = {
    "raw_bars": schemas.RAW_BAR,
    "listings": schemas.LISTING,
    "krx_prices": schemas.KRX_PRICE_LINE,
    "krx_adjusted": schemas.KRX_ADJUSTED_CALL,
    "us_responses": schemas.US_CALL,
    "corporate_actions": schemas.CORPORATE_ACTION_NOTICE,
    "market_holidays": schemas.HOLIDAY,
    "watchlists": schemas.WATCHLIST_ENTRY,
    "stored_bars": schemas.STORED_BAR,
    "instruments": schemas.INSTRUMENT,
    "quarantine_log": schemas.STORED_QUARANTINE_ENTRY,
    "run_manifests": schemas.RAW_MANIFEST,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory of them."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table using its schema from `TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )
