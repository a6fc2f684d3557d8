"""Validation rules for daily bars. A comparison with null never counts as a violation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.schemas import RAW_PRICES

# Maps each quarantine rule code to its `error_detail` in the log, in order of precedence.
RULE_DETAILS = {
    "V1": "V1: Non-positive price",
    "V2": "V2: high < low",
    "V3": "V3: high < open or close",
    "V4": "V4: low > open or close",
    "V5": "V5: Negative volume",
    "A1": "Adj: adj_close <= 0",
    "A2": "Adj: adj_high < adj_low",
}
DATE_MISMATCH_RULE = "V6"


def price_rules(
    open_: Column, high: Column, low: Column, close: Column
) -> dict[str, Column]:
    """Return the violation conditions for OHLC prices, keyed by rule code."""
    return {
        "V1": F.least(open_, high, low, close) <= 0,
        "V2": high < low,
        "V3": high < F.greatest(open_, close),
        "V4": low > F.least(open_, close),
    }


def raw_rules() -> dict[str, Column]:
    """Return the validation rules for a bar's raw prices and volume."""
    return {**price_rules(*map(F.col, RAW_PRICES)), "V5": F.col("volume") < 0}


def adjusted_price_rules() -> dict[str, Column]:
    """Return the validation rules for adjusted prices, which apply only if `adj_close` is set."""
    adj_close = F.col("adj_close")
    return {
        "A1": adj_close <= 0,
        "A2": adj_close.isNotNull() & (F.col("adj_high") < F.col("adj_low")),
    }


def quarantine_rules() -> dict[str, Column]:
    """Return all rules that quarantine a bar, in order of precedence."""
    return raw_rules() | adjusted_price_rules()


def has_date_mismatch() -> Column:
    """Check whether the bar's date differs from its run date. This is only a warning."""
    return ~F.col("date").eqNullSafe(F.col("run_date"))


def has_required_keys() -> Column:
    """Check that the bar's `source_id` and `date` are both non-null."""
    return F.col("source_id").isNotNull() & F.col("date").isNotNull()
