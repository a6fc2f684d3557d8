"""Normalize provider data to the canonical schemas."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from daybook import schemas
from daybook.functions.columns import finite_or_null
from daybook.functions.parsing import parse_as
from daybook.markets import get_provider

DIVIDEND_KIND = "dividend"
SPLIT_KIND = "split"


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match `schema`. Missing columns are filled with null."""
    input_types = {field.name: field.dataType for field in df.schema}

    def conform_field(field: StructField) -> Column | str:
        if input_types.get(field.name) == field.dataType:
            return field.name
        value = F.col(field.name) if field.name in input_types else F.lit(None)
        return value.cast(field.dataType).alias(field.name)

    if list(input_types.items()) == [(field.name, field.dataType) for field in schema]:
        return df
    return df.select(*map(conform_field, schema))


def normalize_bars(
    bars: DataFrame, source: str | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Cast string or loosely typed bars to the canonical schema, preceded by the `keep` columns.

    No rows are rejected here: missing or unparseable values become null and are handled by
    validation. `source` defaults to the market's provider, and is also used as the market if the
    input has no `market` column.
    """
    if "market" not in bars.columns:
        bars = bars.withColumn("market", F.lit(source))
    bars = _with_source(bars, source)
    input_types = {field.name: field.dataType for field in bars.schema}
    return bars.select(
        *keep,
        *[_cast_bar_field(name, input_types.get(name)) for name in schemas.BAR.names]
    )


def normalize_deliveries(raw_bars: DataFrame) -> DataFrame:
    """Parse raw landed bars, keeping their sequence number, run date and delivery number."""
    return normalize_bars(raw_bars, keep=["seq", "run_date", "delivery"])


def normalize_dividends(dividends: DataFrame, source: str | None = None) -> DataFrame:
    """Conform dividends to the storage schema without validating their values."""
    return conform_to_schema(_with_source(dividends, source), schemas.STORED_DIVIDEND)


def normalize_splits(splits: DataFrame, source: str | None = None) -> DataFrame:
    """Conform splits to the storage schema without validating their values."""
    return conform_to_schema(_with_source(splits, source), schemas.STORED_SPLIT)


def extract_notified_dividends(notices: DataFrame) -> DataFrame:
    """Extract dividends from provider notices, including duplicates and corrections."""
    return normalize_dividends(notices.filter(F.col("kind") == DIVIDEND_KIND))


def extract_notified_splits(notices: DataFrame) -> DataFrame:
    """Extract splits from provider notices, using the ex-date as the split date."""
    splits = notices.filter(F.col("kind") == SPLIT_KIND)
    return normalize_splits(splits.withColumnRenamed("ex_date", "date"))


@cache
def _cast_bar_field(name: str, given: DataType | None) -> Column:
    """Cast a bar column from the `given` type. Cached because parsing expressions are large."""
    target_type = schemas.BAR[name].dataType
    value = F.col(name)
    if given is None:
        value = F.lit(None).cast(target_type)
    elif given != target_type:
        value = parse_as(value, target_type)
    elif target_type == schemas.DOUBLE:
        value = finite_or_null(value)
    return value.alias(name)


def _with_source(df: DataFrame, source: str | None) -> DataFrame:
    return df.withColumn(
        "source", F.lit(source) if source else get_provider(F.col("market"))
    )
