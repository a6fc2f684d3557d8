"""Parsing of stored run manifests, which may be outdated, truncated or manually edited."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from daybook import schemas
from daybook.functions.json_text import parse_json_strict, cast_variant_strict

STATUS_SUCCESS = "success"
STATUS_FAILED = "failed"

_VARIANT_RECORD_SCHEMA = schemas.table(
    **dict.fromkeys(schemas.RUN_OUTCOME.names, VariantType())
)


def parse_manifests(raw_manifests: DataFrame) -> DataFrame:
    """Parse each `(market, run_date, body)` row into typed columns.

    `readable` is true if the body is a single complete JSON object. If it is not, all parsed columns
    are null. If it is, a missing key or a value of the wrong type nulls only that column.
    """
    record = F.col("record")
    return raw_manifests.withColumn(
        "record", parse_json_strict(F.col("body"), _VARIANT_RECORD_SCHEMA)
    ).select(
        *schemas.MARKET_DAY_KEY,
        record.isNotNull().alias("readable"),
        *[
            cast_variant_strict(record[field.name], field.dataType).alias(field.name)
            for field in schemas.RUN_OUTCOME
        ],
    )
