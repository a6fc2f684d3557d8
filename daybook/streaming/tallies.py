"""Streaming failure counts and fetch health metrics for monitoring a run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook import schemas
from daybook.functions.columns import to_utc_date
from daybook.markets import MarketDay
from daybook.runtime import cached, setting, create_local_table
from daybook.store import Store
from daybook.streaming.feed import Feed
from daybook.streaming.ledger import merge_batch

HTTP_OK = 200
HTTP_TOO_MANY_REQUESTS = 429
STATE_PARTITIONS = 4
_FAILURE_COUNT_KEY = [*schemas.MARKET_DAY_KEY, "stage", "error_type"]


def start_failure_tally(feed: Feed, store: Store) -> StreamingQuery:
    """Keep `store.failure_tallies` in sync with all quarantine entries received from the feed.

    The distinct instrument count is exact, which requires a counter per source ID and run.
    Ingested files cannot be retracted; use `follow_failures` to handle reruns.
    """

    def process_batch(entries_df: DataFrame, batch_id: int) -> None:
        state = merge_batch(
            feed, "failures", _count_per_instrument(entries_df), batch_id, _sum_counts
        )
        _upsert_failure_counts(store, state.read(), state.days)

    return feed.start(feed.read(schemas.STORED_QUARANTINE_ENTRY), process_batch)


def follow_failures(feed: Feed, store: Store) -> StreamingQuery:
    """Keep `store.failure_tallies` in sync with the store's own quarantine log, including after reruns.

    The feed must point to the store's manifest directory. Each day with a new manifest is recounted.
    """

    def process_days(days: list[MarketDay]) -> None:
        _upsert_failure_counts(
            store, _count_per_instrument(store.quarantine.read(days)), days
        )

    return feed.start_on_manifests(process_days)


def start_fetch_health(
    feed: Feed, store: Store, window: str = "15 minutes"
) -> StreamingQuery:
    """Update `store.fetch_health` with the US provider's call counts per time window, by outcome.

    The state is six counters per window regardless of call volume, so Spark's state store can
    retain it indefinitely and late calls are still counted in the correct window.
    """
    status = F.col("status")
    counts_df = (
        feed.read(schemas.US_CALL)
        .groupBy(F.window("fetched_at", window)["start"].alias("window_start"))
        .agg(
            F.count("*").alias("calls"),
            F.count_if(status == HTTP_OK).alias("ok"),
            F.count_if(status == HTTP_TOO_MANY_REQUESTS).alias("throttled"),
            F.count_if(status.isNull()).alias("no_reply"),
            F.count_if(~status.isin(HTTP_OK, HTTP_TOO_MANY_REQUESTS)).alias(
                "other_errors"
            ),
            F.count_if(F.col("attempt") > 1).alias("retries"),
        )
        .withColumn("month", F.trunc(to_utc_date(F.col("window_start")), "month"))
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df) as updates_df:
            months = updates_df.select("month").distinct().collect()
            store.fetch_health.upsert(
                updates_df, updates_df.select("window_start"), months
            )

    # A query keeps its initial shuffle partition count and writes one state file per partition in
    # every batch. The thousands of partitions typical on a cluster are excessive for this small state.
    with setting(feed.spark, "spark.sql.shuffle.partitions", str(STATE_PARTITIONS)):
        return feed.start(counts_df, upsert_batch)


def _count_per_instrument(entries_df: DataFrame) -> DataFrame:
    return _sum_counts(
        entries_df.withColumns(
            {"entries": F.lit(1), "last_logged": F.col("created_at")}
        )
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_FAILURE_COUNT_KEY, "source_id").agg(*_failure_count_aggs())


def _failure_count_aggs() -> list[Column]:
    return [
        F.sum("entries").alias("entries"),
        F.max("last_logged").alias("last_logged"),
    ]


def _upsert_failure_counts(
    store: Store, counts: DataFrame, days: list[MarketDay]
) -> None:
    totals_df = counts.groupBy(*_FAILURE_COUNT_KEY).agg(
        F.count("source_id").alias("instruments"), *_failure_count_aggs()
    )
    store.failure_tallies.upsert(
        totals_df.withColumn("month", F.trunc("run_date", "month")),
        create_local_table(store.spark, days, schemas.MARKET_DAY),
        [(day.market, day.run_date.replace(day=1)) for day in days],
    )
