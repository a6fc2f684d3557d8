"""Write corporate actions and other tables derived from loaded data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.calendar import collect_market_days
from daybook.operators.corporate_actions import derive_dividends, derive_splits
from daybook.operators.normalize import (
    normalize_dividends,
    normalize_splits,
    extract_notified_dividends,
    extract_notified_splits,
)
from daybook.runtime import materialize
from daybook.store import Store


def store_notified_dividends(store: Store, notices: DataFrame) -> None:
    """Overwrite the dividends of every market-day that has notices of any kind."""
    store.dividends.replace(
        extract_notified_dividends(notices), covering=collect_market_days(notices)
    )


def store_notified_splits(store: Store, notices: DataFrame) -> None:
    """Overwrite the splits of every market-day that has notices of any kind."""
    store.splits.replace(
        extract_notified_splits(notices), covering=collect_market_days(notices)
    )


def store_derived_dividends(store: Store, bars: DataFrame) -> DataFrame:
    """Infer dividends from all of a store's bars, write them by ex-date, and return them.

    They are stored separately from notified dividends. Previously inferred dividends that the bars
    no longer support are deleted.
    """
    dividends = materialize(derive_dividends(bars), "dividends")
    target_table = store.derived_dividends
    target_table.replace(
        normalize_dividends(dividends), covering=target_table.partitions()
    )
    return dividends


def store_derived_splits(store: Store, bars: DataFrame) -> DataFrame:
    """Infer splits from all of a store's bars, overwrite the derived splits, and return them."""
    splits = materialize(derive_splits(bars), "splits")
    target_table = store.derived_splits
    target_table.replace(normalize_splits(splits), covering=target_table.partitions())
    return splits


def export_panel(store: Store, panel: DataFrame) -> None:
    """Overwrite the stored backtest panel's market-year partitions that have rows in `panel`.

    The panel is already evenly partitioned by instrument, so it is written without a shuffle.
    """
    store.panel.overwrite(panel.withColumn("year", F.year("date")))
