"""US source: one HTTP call per ticker and run date, returning a JSON array of daily bars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType

from daybook import schemas
from daybook.functions.columns import all_of
from daybook.functions.json_text import parse_json_strict
from daybook.functions.parsing import parse_date_prefix
from daybook.markets import US
from daybook.operators.normalize import normalize_bars
from daybook.sources.calls import get_latest_calls, to_quarantine_entries

# The provider's JSON keys for the optional adjusted values. Raw values use the canonical names.
ADJUSTED_KEYS = {
    "adj_open": "adjOpen",
    "adj_high": "adjHigh",
    "adj_low": "adjLow",
    "adj_close": "adjClose",
    "adj_volume": "adjVolume",
}

# Use maps rather than structs, because a missing key invalidates a response but a null value does not.
_RESPONSE_BODY_TYPE = ArrayType(MapType(schemas.STRING, schemas.STRING))
# Spark parses an unquoted number with a fraction or an exponent as a double, which can lose
# precision for a volume. Such numbers are quoted before parsing.
_DECIMAL_PATTERN = r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?"
_UNQUOTED_VOLUME_PATTERN = rf'("(?:volume|adjVolume)"\s*+:\s*+)({_DECIMAL_PATTERN})'


def parse_responses(calls: DataFrame) -> DataFrame:
    """Return the latest call per run date and ticker, with its body parsed into `elements`.

    `elements` is null unless the response is valid: status 200 and a JSON array in which every
    element has a valid date and all raw value keys. Superseded responses are never parsed.
    """

    def has_required_fields(element: Column) -> Column:
        has_keys = all_of(
            F.map_contains_key(element, key) for key in schemas.RAW_VALUES
        )
        return parse_date_prefix(element["date"]).isNotNull() & has_keys

    body = F.regexp_replace("body", _UNQUOTED_VOLUME_PATTERN, '$1"$2"')
    parsed_body = F.transform(
        F.array(body), lambda text: parse_json_strict(text, _RESPONSE_BODY_TYPE)
    )[0]
    success_body = F.when(F.col("status") == 200, parsed_body)
    valid_bodies = F.filter(
        F.array(success_body), lambda elements: F.forall(elements, has_required_fields)
    )
    responses = get_latest_calls(calls, US).withColumn(
        "elements", F.get(valid_bodies, 0)
    )
    return responses.drop("attempt", "body")


def extract_response_bars(responses: DataFrame) -> DataFrame:
    """Explode valid responses into one unvalidated bar per element, with `run_date` and `position`."""
    exploded_responses = responses.select(
        "*", F.posexplode("elements").alias("position", "element")
    )
    element = F.col("element")
    raw_bars = exploded_responses.select(
        "run_date",
        "position",
        "source_id",
        "ticker",
        parse_date_prefix(element["date"]).alias("date"),
        *[element[name].alias(name) for name in schemas.RAW_VALUES],
        *[element[key].alias(name) for name, key in ADJUSTED_KEYS.items()],
        "market",
        "fetched_at",
    )
    return normalize_bars(raw_bars, keep=["run_date", "position"])


def extract_response_errors(responses: DataFrame) -> DataFrame:
    """Return quarantine entries for invalid responses, using the client's error message if present."""
    status = F.col("status")
    fallback_message = (
        F.when(status.isNull(), "no reply")
        .when(status != 200, F.format_string("HTTP status %d", status))
        .otherwise("the body is not a JSON array of complete bars")
    )
    failed_calls = responses.filter(F.col("elements").isNull())
    return to_quarantine_entries(failed_calls, F.coalesce("error", fallback_message))
