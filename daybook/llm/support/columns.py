"""Column expressions and helpers for adding columns without name collisions."""

import string
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY = ("id_hash", "text_hash")
SPANS_SCHEMA = "array<struct<start: int, stop: int>>"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def row_key(id_column: str, text_column: str) -> dict[str, Column]:
    """Build a key of two 64-bit hashes that identifies documents even with null or duplicate IDs."""
    return dict(zip(ROW_KEY, (F.xxhash64(id_column), F.xxhash64(text_column))))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key in the mapping, for use in `select`."""
    return [column.alias(name) for name, column in columns.items()]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name, based on `name`, that collides with no column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a top-level column, overwriting columns with the same name."""
    struct_column = unique_column_name(df, "fields")
    df = df.withColumn(struct_column, struct)
    fields = df.schema[struct_column].dataType.names
    return df.withColumns(
        {field: F.col(struct_column)[field] for field in fields}
    ).drop(struct_column)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` uses it in a lambda."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def ascending_sequence(first: Column | int, last: Column) -> Column:
    """Return the integers from `first` to `last`, inclusive.

    The result is empty if `last` is less than `first`, whereas `F.sequence` would count down.
    """
    return F.when(last >= first, F.sequence(F.lit(first), last)).otherwise(F.array())


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """Extract the lowercased host, from the first `://` to `/`, `?` or `#`; empty without `://`."""
    return ascii_lower(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to `?` or `#`; empty without `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def merge_spans(start_column: str, stop_column: str) -> Column:
    """Aggregate a document's half-open spans into a sorted array, merging any that overlap or touch.

    Starts and stops are sorted independently; a merged span ends where the next start exceeds a stop.
    """

    def merge_sorted_endpoints(endpoints: Column) -> Column:
        starts = endpoints["starts"]
        stops = endpoints["stops"]
        merged_starts = F.filter(
            starts,
            lambda start, i: F.coalesce(start > F.get(stops, i - 1), F.lit(True)),
        )
        merged_stops = F.filter(
            stops, lambda stop, i: F.coalesce(F.get(starts, i + 1) > stop, F.lit(True))
        )
        return F.arrays_zip(merged_starts, merged_stops).cast(SPANS_SCHEMA)

    starts, stops = (
        F.sort_array(F.collect_list(name)) for name in (start_column, stop_column)
    )
    return bind_once(
        F.struct(starts.alias("starts"), stops.alias("stops")), merge_sorted_endpoints
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of an array of disjoint spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )
