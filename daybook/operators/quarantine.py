"""The quarantine log, which records rejected data and the reason for each rejection."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook import schemas
from daybook.functions.columns import lookup
from daybook.functions.rules import RULE_DETAILS
from daybook.operators.normalize import conform_to_schema
from daybook.runtime import union_all

# Values of the `stage` column.
INGESTION = "ingestion"
VALIDATION = "validation"

# Values of the `error_type` column.
API_ERROR = "api_error"
VALIDATION_FAILED = "validation_failed"
MISSING_DATA = "missing_data"


def merge_quarantine_entries(
    *stage_entries: DataFrame, created_at: datetime
) -> DataFrame:
    """Union the entries of several stages into one log. An instrument may fail in multiple stages."""
    merged = union_all(
        conform_to_schema(entries, schemas.STORED_QUARANTINE_ENTRY)
        for entries in stage_entries
    )
    return merged.withColumn("created_at", F.lit(created_at))


def extract_rule_code() -> Column:
    """Return the code of a log entry's violated rule, or null for other error types."""
    code_by_detail = {detail: code for code, detail in RULE_DETAILS.items()}
    return F.when(
        F.col("error_type") == VALIDATION_FAILED,
        lookup(F.col("error_detail"), code_by_detail),
    )
