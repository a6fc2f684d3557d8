"""Filter a universe by watchlist. Ticker matching is exact, including case and whitespace."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of salt buckets used to distribute joins that replicate rows across many watchlists.
_NUM_BUCKETS = 256


def filter_to_tickers(df: DataFrame, tickers: DataFrame) -> DataFrame:
    """Keep rows whose ticker is in `tickers`. Returns no rows if `tickers` is empty."""
    return df.join(tickers.select("ticker").distinct(), "ticker", "left_semi").select(
        *df.columns
    )


def filter_to_watchlist(df: DataFrame, watchlist: Collection[str]) -> DataFrame:
    """Keep rows whose ticker is in `watchlist`. An empty watchlist keeps all rows."""
    return df.filter(F.col("ticker").isin(list(watchlist))) if watchlist else df


def filter_to_named_watchlist(
    df: DataFrame, watchlists: DataFrame, list_name: str
) -> DataFrame:
    """Keep rows whose ticker is in the named watchlist. An empty or missing one keeps all rows."""
    members = get_watchlist_members(watchlists.filter(F.col("list_name") == list_name))
    return df if members.isEmpty() else filter_to_tickers(df, members)


def get_watchlist_members(watchlists: DataFrame) -> DataFrame:
    """Return the distinct `(list_name, ticker)` pairs, excluding null tickers."""
    return (
        watchlists.filter(F.col("ticker").isNotNull())
        .select("list_name", "ticker")
        .distinct()
    )


def count_watchlist_members(watchlists: DataFrame) -> DataFrame:
    """Count each watchlist's distinct tickers as `members`, which may be 0."""
    return watchlists.groupBy("list_name").agg(
        F.count_distinct("ticker").alias("members")
    )


def join_watchlists_by_ticker(df: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Return each row once for every watchlist that contains its ticker.

    The join is salted: watchlists are hashed into buckets, and a row is replicated only to the
    buckets that contain its ticker. A ticker on many watchlists is therefore spread across many
    tasks, while a rare one is not replicated unnecessarily.
    """
    bucket = F.pmod(F.xxhash64("list_name"), F.lit(_NUM_BUCKETS))
    members = get_watchlist_members(watchlists).withColumn("share", bucket)
    salted_df = df.join(members.select("ticker", "share").distinct(), "ticker")
    return salted_df.join(members, ["ticker", "share"]).select("list_name", *df.columns)


def cross_join_empty_watchlists(df: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Return each row once for every empty watchlist, since an empty watchlist matches all rows.

    Neither side is bounded in size, so the join is salted with a hash of the row. This distributes
    the work evenly and still lets Spark broadcast the watchlists when there are few.
    """
    replicated_watchlists = (
        count_watchlist_members(watchlists)
        .filter(F.col("members") == 0)
        .select(
            "list_name",
            F.explode(F.sequence(F.lit(0), F.lit(_NUM_BUCKETS - 1))).alias("share"),
        )
    )
    salted_df = df.withColumn("share", F.pmod(F.hash(*df.columns), F.lit(_NUM_BUCKETS)))
    return salted_df.join(replicated_watchlists, "share").select(
        "list_name", *df.columns
    )


def apply_watchlists(df: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Apply all watchlists at once, returning each one's matching rows labelled with `list_name`."""
    matched_df = join_watchlists_by_ticker(df, watchlists)
    return cross_join_empty_watchlists(df, watchlists).unionByName(matched_df)
