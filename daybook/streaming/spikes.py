"""Incremental price spike detection, updated as bars are stored and corrected.

Each micro-batch recomputes only the instruments whose closes changed, each from the month of its own
earliest change. The preceding close can be arbitrarily old, so each instrument's last usable close
of every month is kept as state, bucketed by instrument.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook import schemas
from daybook.markets import MarketDay
from daybook.monitoring.prices import SPIKE_THRESHOLD, close_changes
from daybook.operators.latest import symmetric_difference, keep_latest
from daybook.operators.series import SERIES_KEY, history_window
from daybook.runtime import run_concurrently, materialize, union_all
from daybook.store import DailyDataset, Dataset, Store
from daybook.store.dataset import Partition, instrument_bucket
from daybook.streaming.feed import Feed

# The bucket count must not change after a job's first run.
DEFAULT_BUCKETS = 8

_CLOSE_SCHEMA = schemas.table(
    schemas.MARKET_DAY,
    source_id=schemas.STRING,
    date=schemas.DATE,
    close=schemas.DOUBLE,
)
_PARTITIONED_CLOSE_SCHEMA = schemas.table(
    _CLOSE_SCHEMA, bucket=schemas.LONG, month=schemas.DATE
)
_PARTITION_COLUMNS = ["market", "bucket", "month"]

# Maps each affected partition prefix, `(market,)` or `(market, bucket)`, to its earliest changed month.
StartMonthByPartition = dict[Partition, date]


def start_spike_watch(
    feed: Feed,
    store: Store,
    threshold: float = SPIKE_THRESHOLD,
    buckets: int = DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Keep `store.spikes` in sync with all stored bars received from the feed.

    A late or corrected bar can add, update or delete warnings, including those of the next bar.
    Ingested files cannot be retracted, so a correction must come from a later run; use
    `follow_spikes` to handle reruns.
    """
    schema = schemas.table(_PARTITIONED_CLOSE_SCHEMA, batch=schemas.LONG)
    closes = DailyDataset(
        feed.spark, f"{feed.state_dir}/closes", schema, [*_PARTITION_COLUMNS, "batch"]
    )

    def read_closes_since(start_months: StartMonthByPartition) -> DataFrame:
        return closes.read(_list_month_partitions(closes, start_months))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Each batch overwrites only its own partitions, so retries are idempotent.
        closes.replace(
            _add_partition_columns(batch_df, buckets).withColumn(
                "batch", F.lit(batch_id)
            )
        )
        _recompute_spikes(feed, store, batch_df, read_closes_since, threshold, buckets)

    return feed.start(
        feed.read(schemas.STORED_BAR).select(*_CLOSE_SCHEMA.names), process_batch
    )


def follow_spikes(
    feed: Feed,
    store: Store,
    threshold: float = SPIKE_THRESHOLD,
    buckets: int = DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Keep `store.spikes` in sync with the store's own bars, including after reruns.

    The feed must point to the store's manifest directory. Each day with a new manifest is diffed
    against its previously processed closes.
    """
    processed = DailyDataset(
        feed.spark, f"{feed.state_dir}/seen", _CLOSE_SCHEMA, schemas.MARKET_DAY_KEY
    )

    def read_closes_since(start_months: StartMonthByPartition) -> DataFrame:
        market_starts = _get_earliest_month_per_market(start_months).items()
        return union_all(
            store.bars.read_dated(market, start, None)
            for market, start in market_starts
        )

    def process_days(days: list[MarketDay]) -> None:
        # Bars without a manifest, such as imported ones, are picked up when the next manifest arrives.
        days = {*days, *set(store.bars.partitions()).difference(processed.partitions())}
        stored_df = materialize(
            store.bars.read(days).select(*_CLOSE_SCHEMA.names), "stored-closes"
        )
        _recompute_spikes(
            feed,
            store,
            symmetric_difference(stored_df, processed.read(days)),
            read_closes_since,
            threshold,
            buckets,
        )
        processed.replace(stored_df, covering=days)

    return feed.start_on_manifests(process_days)


def _recompute_spikes(
    feed: Feed,
    store: Store,
    changed_closes_df: DataFrame,
    read_closes_since: Callable[[StartMonthByPartition], DataFrame],
    threshold: float,
    buckets: int,
) -> None:
    """Recompute spike warnings and month-end closes for instruments with added or removed closes."""
    month_ends = DailyDataset(
        feed.spark,
        f"{feed.state_dir}/month_ends",
        _PARTITIONED_CLOSE_SCHEMA,
        _PARTITION_COLUMNS,
    )
    changed_instruments = _add_partition_columns(changed_closes_df, buckets).groupBy(
        *SERIES_KEY, "bucket"
    )
    changed_instruments = materialize(
        changed_instruments.agg(F.min("month").alias("since")), "changed-instruments"
    )
    start_month_rows = (
        changed_instruments.groupBy("market", "bucket").agg(F.min("since")).collect()
    )
    start_months = {
        (market, bucket): month for market, bucket, month in start_month_rows
    }
    if not start_months:
        return

    def join_changed(df: DataFrame) -> DataFrame:
        return df.join(changed_instruments.drop("bucket"), SERIES_KEY)

    # Month-end closes before `since` are never rewritten, so a retried batch starts from the same input.
    needs_recompute = F.col("date") >= F.col("since")
    prior_df = join_changed(
        month_ends.read(start_months).select(*_CLOSE_SCHEMA.names)
    ).filter(~needs_recompute)
    recent_df = join_changed(
        read_closes_since(start_months).select(*_CLOSE_SCHEMA.names)
    ).filter(needs_recompute)
    closes_df = recent_df.unionByName(keep_latest(prior_df, SERIES_KEY, by="date"))
    is_month_end = ~F.lead("month").over(history_window()).eqNullSafe(F.col("month"))
    flags = {"is_month_end": is_month_end, "is_spike": F.abs("change") > threshold}
    flagged_df = _add_partition_columns(close_changes(closes_df), buckets).withColumns(
        flags
    )
    flagged_df = materialize(
        flagged_df.filter(
            needs_recompute & (flagged_df.is_month_end | flagged_df.is_spike)
        ),
        "revisions",
    )

    def upsert_flagged(
        target: Dataset, flag_col: str, target_start_months: StartMonthByPartition
    ) -> None:
        partitions = _list_month_partitions(target, target_start_months)
        stale_keys_df = (
            join_changed(target.read(partitions))
            .filter(needs_recompute)
            .select(*schemas.BAR_KEY)
        )
        target.upsert(flagged_df.filter(flag_col), stale_keys_df, partitions)

    run_concurrently(
        feed.spark,
        lambda: upsert_flagged(
            store.spikes, "is_spike", _get_earliest_month_per_market(start_months)
        ),
        lambda: upsert_flagged(month_ends, "is_month_end", start_months),
    )


def _add_partition_columns(closes_df: DataFrame, buckets: int) -> DataFrame:
    return closes_df.withColumns(
        {"bucket": instrument_bucket(buckets), "month": F.trunc("date", "month")}
    )


def _list_month_partitions(
    dataset: Dataset, start_months: StartMonthByPartition
) -> list[Partition]:
    """List the existing month partitions under each prefix, from that prefix's start month onward."""
    return [
        partition
        for prefix, start_month in start_months.items()
        for partition in dataset.partitions(prefix, depth=len(prefix) + 1)
        if partition[-1] >= start_month
    ]


def _get_earliest_month_per_market(
    start_months: StartMonthByPartition,
) -> StartMonthByPartition:
    latest_first = sorted(start_months.items(), key=lambda item: item[1], reverse=True)
    return {(market,): month for (market, _), month in latest_first}
