"""Strict JSON parsing for responses and records that may be truncated or malformed."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType

from daybook import schemas
from daybook.functions.parsing import parse_instant

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Regex of the variant types accepted for each column type.
_JSON_TYPE_PATTERNS = {
    schemas.STRING: "STRING",
    schemas.LONG: "BIGINT",
    schemas.DOUBLE: r"BIGINT|DOUBLE|DECIMAL\(.*\)",
    schemas.STRING_ARRAY: "ARRAY<STRING>|ARRAY<VOID>",
}


def parse_json_strict(text: Column, data_type: DataType, **options: str) -> Column:
    """Parse the text as exactly one complete JSON value of the given type, or return null.

    On its own, `from_json` ignores trailing content and accepts an object as a single-element
    array. Wrapping the text as the first of exactly two members of an object prevents both. The
    second member is a sentinel keyed by the text's own hash, so the input cannot forge it.
    """
    sentinel = F.md5(text)
    wrapped = F.concat(
        F.lit('{"value":'), text, F.lit(',"'), sentinel, F.lit('":null}')
    )
    parsed = F.from_json(
        wrapped, MapType(schemas.STRING, data_type), _STRICT_JSON_OPTIONS | options
    )
    # `transform` binds the parsed value to a lambda variable, so it is evaluated only once.
    return F.transform(
        F.array(parsed),
        lambda obj: F.when(
            F.map_keys(obj) == F.array(F.lit("value"), sentinel), obj["value"]
        ),
    )[0]


def cast_variant_strict(value: Column, data_type: DataType) -> Column:
    """Cast a variant to `data_type`, or return null on a type mismatch (`"5"` is not a number)."""
    if data_type == schemas.TIMESTAMP:
        return parse_instant(cast_variant_strict(value, schemas.STRING))
    typed_value = F.try_variant_get(value, "$", data_type.simpleString())
    type_matches = F.schema_of_variant(value).rlike(
        f"^(?:{_JSON_TYPE_PATTERNS[data_type]})$"
    )
    if isinstance(data_type, ArrayType):
        type_matches &= F.forall(typed_value, lambda item: item.isNotNull())
    return F.when(type_matches, typed_value)
