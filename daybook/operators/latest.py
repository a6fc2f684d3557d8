"""Keep-last deduplication and diffing of two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, key_columns: Sequence[str], by: str) -> DataFrame:
    """Return the row with the highest value of `by` for each key. Tied rows must be identical.

    Uses an aggregation rather than a ranking window: partial aggregation deduplicates before the
    shuffle, so a key with millions of rows is shuffled as one row per task. Each column is
    aggregated separately so that Spark can prune unused columns from the scan.
    """
    agg_exprs = [
        F.max_by(name, by).alias(name)
        for name in df.columns
        if name not in (*key_columns, by)
    ]
    return (
        df.groupBy(*key_columns)
        .agg(F.max(by).alias(by), *agg_exprs)
        .select(*df.columns)
    )


def symmetric_difference(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    """Return the distinct rows that appear in exactly one of the two DataFrames."""
    combined = new_df.withColumn("side", F.lit(1)).unionByName(
        old_df.withColumn("side", F.lit(2))
    )
    flagged = combined.groupBy(*new_df.columns).agg(
        (F.min("side") == F.max("side")).alias("one_side")
    )
    return flagged.filter("one_side").drop("one_side")
