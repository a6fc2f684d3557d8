"""Schemas and key columns for all input and stored tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
STRING_ARRAY = ArrayType(STRING)


def table(*parents: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `parents` followed by `columns`, all nullable."""
    parent_fields = [field for parent in parents for field in parent]
    return StructType(
        parent_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# IDs are only unique within a market, so every key starts with `market`.
INSTRUMENT_KEY = ["market", "source_id"]
BAR_KEY = ["market", "source_id", "date"]
MARKET_DAY_KEY = ["market", "run_date"]
STORED_BAR_KEY = ["market", "run_date", "source_id", "date"]
DELIVERY_KEY = ["market", "run_date", "delivery"]

RAW_PRICES = ["open", "high", "low", "close"]
RAW_VALUES = [*RAW_PRICES, "volume"]
ADJUSTED_PRICES = [f"adj_{name}" for name in RAW_PRICES]
ADJUSTED_VALUES = [f"adj_{name}" for name in RAW_VALUES]

MARKET_DAY = table(market=STRING, run_date=DATE)
QUOTE = table(**dict.fromkeys(RAW_PRICES, DOUBLE), volume=LONG)
ADJUSTED_QUOTE = table(**dict.fromkeys(ADJUSTED_PRICES, DOUBLE), adj_volume=LONG)
_INSTRUMENT_ID_FIELDS = table(source_id=STRING, ticker=STRING)
_PROVENANCE_FIELDS = table(market=STRING, source=STRING, fetched_at=TIMESTAMP)

# Canonical schemas, as served to consumers.
BAR = table(
    _INSTRUMENT_ID_FIELDS, table(date=DATE), QUOTE, ADJUSTED_QUOTE, _PROVENANCE_FIELDS
)
DIVIDEND = table(
    _INSTRUMENT_ID_FIELDS,
    table(ex_date=DATE, amount=DOUBLE, currency=STRING),
    _PROVENANCE_FIELDS,
)
SPLIT = table(
    _INSTRUMENT_ID_FIELDS,
    table(date=DATE, ratio_from=DOUBLE, ratio_to=DOUBLE),
    _PROVENANCE_FIELDS,
)
INSTRUMENT = table(
    _INSTRUMENT_ID_FIELDS,
    name=STRING,
    market=STRING,
    asset_type=STRING,
    exchange=STRING,
    currency=STRING,
    is_active=BOOLEAN,
    delisted_date=DATE,
    first_seen=DATE,
    last_updated=DATE,
)
QUARANTINE_ENTRY = table(
    _INSTRUMENT_ID_FIELDS,
    market=STRING,
    date=DATE,
    stage=STRING,
    error_type=STRING,
    error_detail=STRING,
    created_at=TIMESTAMP,
)
RUN_OUTCOME = table(
    status=STRING,
    started_at=TIMESTAMP,
    finished_at=TIMESTAMP,
    duration_seconds=DOUBLE,
    universe_size=LONG,
    fetched_count=LONG,
    quarantined_count=LONG,
    skipped_count=LONG,
    files_written=STRING_ARRAY,
    errors=STRING_ARRAY,
)
MANIFEST = table(table(market=STRING, date=DATE), RUN_OUTCOME)

# Storage schemas: the same records plus the `run_date` of the run that wrote them.
STORED_BAR = table(BAR, run_date=DATE)
STORED_DIVIDEND = table(DIVIDEND, run_date=DATE)
STORED_SPLIT = table(SPLIT, run_date=DATE)
STORED_QUARANTINE_ENTRY = table(QUARANTINE_ENTRY, run_date=DATE)
STORED_MANIFEST = table(
    MANIFEST, off_date_count=LONG, duplicate_count=LONG, run_date=DATE
)
SNAPSHOT = table(table(run_date=DATE), INSTRUMENT)
RAW_MANIFEST = table(MARKET_DAY, body=STRING)

# Job metadata recorded per market-day.
APPLIED_DELIVERY = table(MARKET_DAY, delivery=INT)
GUARD_OVERRIDE = table(MARKET_DAY, threshold=DOUBLE)
LOAD_WARNING = table(
    MARKET_DAY,
    source_id=STRING,
    warning=STRING,
    bars=LONG,
    first_date=DATE,
    last_date=DATE,
    stored=LONG,
)
MASTER_IMPORT = table(market=STRING, as_of=DATE)

# Derived tables. `month` (the first day of the month) and `year` are partition columns.
PANEL_ROW = table(
    market=STRING,
    source_id=STRING,
    date=DATE,
    adj_close=DOUBLE,
    price_date=DATE,
    carried=BOOLEAN,
    year=LONG,
)
SPIKE = table(
    market=STRING,
    source_id=STRING,
    date=DATE,
    prev_date=DATE,
    prev_close=DOUBLE,
    close=DOUBLE,
    change=DOUBLE,
    month=DATE,
)
FAILURE_COUNT = table(
    MARKET_DAY,
    stage=STRING,
    error_type=STRING,
    entries=LONG,
    instruments=LONG,
    last_logged=TIMESTAMP,
    month=DATE,
)
FETCH_WINDOW = table(
    window_start=TIMESTAMP,
    **dict.fromkeys(
        ["calls", "ok", "throttled", "no_reply", "other_errors", "retries"], LONG
    ),
    month=DATE,
)

# Landing schemas for raw provider data. `seq` is the arrival order within a table: higher is later.
RAW_BAR = table(
    seq=LONG,
    market=STRING,
    run_date=DATE,
    delivery=INT,
    **dict.fromkeys(
        ["source_id", "ticker", "date", *RAW_VALUES, *ADJUSTED_VALUES], STRING
    ),
    fetched_at=TIMESTAMP,
)
LISTING = table(
    seq=LONG,
    market=STRING,
    run_date=DATE,
    ticker=STRING,
    name=STRING,
    exchange=STRING,
    asset_type=STRING,
    price_currency=STRING,
    start_date=DATE,
    end_date=DATE,
    fetched_at=TIMESTAMP,
)
KRX_PRICE_LINE = table(
    seq=LONG, run_date=DATE, header_line=STRING, data_line=STRING, fetched_at=TIMESTAMP
)
KRX_ADJUSTED_CALL = table(
    seq=LONG,
    run_date=DATE,
    ticker=STRING,
    bars=ArrayType(QUOTE),
    error=STRING,
    fetched_at=TIMESTAMP,
)
US_CALL = table(
    seq=LONG,
    run_date=DATE,
    ticker=STRING,
    attempt=INT,
    status=INT,
    body=STRING,
    error=STRING,
    fetched_at=TIMESTAMP,
)
CORPORATE_ACTION_NOTICE = table(
    seq=LONG,
    market=STRING,
    run_date=DATE,
    kind=STRING,
    source_id=STRING,
    ticker=STRING,
    ex_date=DATE,
    amount=DOUBLE,
    currency=STRING,
    ratio_from=DOUBLE,
    ratio_to=DOUBLE,
    fetched_at=TIMESTAMP,
)
HOLIDAY = table(market=STRING, date=DATE, label=STRING)
WATCHLIST_ENTRY = table(list_name=STRING, ticker=STRING)
