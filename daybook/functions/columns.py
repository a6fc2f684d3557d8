"""Small general-purpose column expressions."""

import math
import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with SQL OR."""
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with SQL AND."""
    return reduce(operator.and_, conditions)


def first_matching_label(cases: Mapping[Any, Column]) -> Column:
    """Return the first label whose condition is true, else null. Supports chaining `otherwise`."""
    (label, condition), *rest = cases.items()
    case_expr = F.when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr


def concat_matching_labels(cases: Mapping[str, Column]) -> Column:
    """Return the labels whose conditions are true, comma-separated in order, or null if none."""
    joined = F.concat_ws(
        ",", *[F.when(condition, label) for label, condition in cases.items()]
    )
    return F.nullif(joined, F.lit(""))


def explode_labels(cases: Mapping[str, Column]) -> Column:
    """Emit one row per label whose condition is true. Labels must not contain commas."""
    return F.explode(F.split(concat_matching_labels(cases), ","))


def lookup(key: Column, mapping: Mapping) -> Column:
    """Look up `key` in a small constant mapping, returning null if it is missing."""
    return F.coalesce(
        *[F.when(key == map_key, value) for map_key, value in mapping.items()]
    )


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return F.nanvl(number, F.lit(None).cast("double"))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Infinity times zero is NaN. Unlike a conditional, this lets Spark evaluate `number` once.
    return nan_to_null(number + number * 0.0)


def is_positive(number: Column) -> Column:
    """Check that a number is finite and positive, as required of a usable price or volume."""
    return (number > 0) & (number < math.inf)


def relative_change(new: Column, old: Column) -> Column:
    """Return `new / old - 1`, or null if `old` is zero."""
    return F.try_divide(new, old) - 1


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
