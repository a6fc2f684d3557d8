"""Reader for per-ticker API responses that a fetcher saved as JSON Lines.

Files are stored under `<base_dir>/<market>/<run date>/`. Each record has the columns of its market's
landing table. If `run_date` is omitted, it is taken from the directory name.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import schemas
from daybook.functions.columns import all_of, finite_or_null
from daybook.functions.json_text import parse_json_strict
from daybook.markets import KRX, US
from daybook.runtime import create_local_table
from daybook.sources.tables import TABLE_SCHEMAS
from daybook.store.folders import HadoopFileSystem

CALL_TABLES = {KRX: "krx_adjusted", US: "us_responses"}
SAVED_LINE_SCHEMA = schemas.table(file=schemas.STRING, line=schemas.STRING)

_REQUIRED_COLUMNS = ("seq", "run_date", "ticker", "attempt", "fetched_at")


def read_saved_responses(spark: SparkSession, base_dir: str, market: str) -> DataFrame:
    """Read each saved `line` with its source `file`, parsed call columns and a `readable` flag.

    A missing directory yields an empty DataFrame. `.tmp` files from incomplete writes are ignored.
    """
    schema = TABLE_SCHEMAS[CALL_TABLES[market]]
    path = f"{base_dir}/{market}"
    lines = create_local_table(spark, [], SAVED_LINE_SCHEMA)
    if HadoopFileSystem(spark, path).exists(path):
        raw_lines = spark.read.text(path, recursiveFileLookup=True)
        lines = raw_lines.select("_metadata.file_path", "value").toDF(
            *SAVED_LINE_SCHEMA.names
        )
    lines = lines.filter((F.trim("line") != "") & ~F.col("file").endswith(".tmp"))

    record = parse_json_strict(F.col("line"), schema, allowNonNumericNumbers="true")
    calls = lines.withColumn("record", record).select(
        *SAVED_LINE_SCHEMA.names, "record.*"
    )
    date_from_path = F.regexp_extract("file", r"(\d{4}-\d\d-\d\d)/[^/]*$", 1).try_cast(
        "date"
    )
    calls = calls.withColumn("run_date", F.coalesce("run_date", date_from_path))
    has_required_fields = all_of(
        F.col(name).isNotNull() for name in _REQUIRED_COLUMNS if name in schema.names
    )
    return nullify_non_finite_prices(calls).withColumn("readable", has_required_fields)


def nullify_non_finite_prices(calls: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices in the `bars` column with null, if that column exists."""
    if "bars" not in calls.columns:
        return calls
    return calls.withColumn("bars", F.transform("bars", _sanitize_quote))


def _sanitize_quote(quote: Column) -> Column:
    prices = [finite_or_null(quote[name]).alias(name) for name in schemas.RAW_PRICES]
    return F.when(quote.isNotNull(), F.struct(*prices, quote["volume"].alias("volume")))
