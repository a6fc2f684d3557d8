"""Strict parsers for provider text fields. Unparseable values become null.

Spark's casts alone are too permissive for price data: they accept `NaN`, `5d` and `0x1p3` as
numbers and `2026` as a date. Each parser therefore validates the format before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from daybook import schemas
from daybook.functions.columns import finite_or_null

_NUMBER_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_INTEGER_PATTERN = r"\A *+[+-]?+\d++ *+\z"
_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_COMPACT_DATE_PATTERN = r"\A(?!0000)(\d{4})(\d\d)(\d\d)\z"
_TIMESTAMP_PATTERN = (
    rf"\A{_ISO_DATE_PATTERN}T\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)\z"
)


def parse_price(text: Column) -> Column:
    """Parse a finite decimal with optional sign, fraction, exponent and surrounding spaces."""
    return finite_or_null(F.when(text.rlike(_NUMBER_PATTERN), text).try_cast("double"))


def parse_volume(text: Column) -> Column:
    """Parse an integral value that fits in 64 bits: `1000.0` and `1e3` are valid, `10.5` is not."""
    # The lambda keeps the rare formats out of codegen. Inlining them for every field of a bar makes
    # one method too large for the JVM to compile, which doubles the time per row.
    fallback = F.transform(F.array(text), _parse_integral_decimal)[0]
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint")).otherwise(
        fallback
    )


def _parse_integral_decimal(text: Column) -> Column:
    """Round to the nearest integer, returning null if that changes any significant digit."""
    # Check the magnitude as a double first, since a decimal cast raises on an extreme exponent.
    rounded = F.when(F.abs(parse_price(text)).between(1, 1e19), text).try_cast(
        "decimal(19,0)"
    )
    input_digits = F.btrim(F.regexp_replace(text, r"[eE].*|\D", ""), F.lit("0"))
    rounded_digits = F.btrim(rounded.cast("string"), F.lit("-0"))
    is_zero = text.rlike(_NUMBER_PATTERN) & (input_digits == "")
    return F.when(is_zero, 0).when(
        input_digits == rounded_digits, rounded.try_cast("bigint")
    )


def parse_date_prefix(text: Column) -> Column:
    """Parse a valid `yyyy-MM-dd` date from the start of the text."""
    return F.when(
        text.rlike(rf"\A{_ISO_DATE_PATTERN}"), F.substring(text, 1, 10)
    ).try_cast("date")


def parse_day(text: Column) -> Column:
    """Parse a valid date formatted as `yyyyMMdd`, or as `yyyy-MM-dd` with an optional time suffix.

    The date is used as written. Parsing via a timestamp would shift Korean midnight back a day.
    """
    trimmed = F.trim(text)
    return (
        F.when(
            trimmed.rlike(rf"\A{_ISO_DATE_PATTERN}(?:[T ]|\z)"),
            F.substring(trimmed, 1, 10),
        )
        .when(
            trimmed.rlike(_COMPACT_DATE_PATTERN),
            F.regexp_replace(trimmed, _COMPACT_DATE_PATTERN, "$1-$2-$3"),
        )
        .try_cast("date")
    )


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, requiring an explicit UTC offset so that it is unambiguous."""
    with_seconds = F.regexp_replace(text, r"T\d\d:\d\d(?!:)", "$0:00")
    return F.when(text.rlike(_TIMESTAMP_PATTERN), with_seconds).try_cast("timestamp")


_PARSERS = {
    schemas.DOUBLE: parse_price,
    schemas.LONG: parse_volume,
    schemas.DATE: parse_day,
}


def parse_as(value: Column, data_type: DataType) -> Column:
    """Parse a bar field with the parser for its type, falling back to `try_cast`."""
    parser = _PARSERS.get(data_type)
    return parser(value.cast("string")) if parser else value.try_cast(data_type)
