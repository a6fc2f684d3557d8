"""Initialize a store from external data: flat exports or a directory tree of daily files."""

import re
from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook import schemas
from daybook.markets import MarketDay
from daybook.plans.master_upkeep import record_master_import
from daybook.runtime import run_concurrently, create_local_table
from daybook.store import Dataset, Store
from daybook.store.folders import HadoopFileSystem

_DATE_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"
_DAY_FILE_SCHEMA = schemas.table(schemas.MARKET_DAY, name=schemas.STRING)


def copy_tables(store: Store, tables: Mapping[str, DataFrame]) -> None:
    """Copy tables, keyed by their `store.exports` name, into the store. Manifests are unchanged."""
    copy_tasks = [
        partial(store.exports[name].replace, df) for name, df in tables.items()
    ]
    run_concurrently(store.spark, *copy_tasks)


def import_tables(store: Store, tables: Mapping[str, DataFrame]) -> None:
    """Import another store's exports and prevent older snapshots from updating its master."""
    if "instruments" in tables:
        record_master_import(store, tables["instruments"])
    copy_tables(store, tables)


def import_day_files(store: Store, root: str) -> None:
    """Import a single-machine archive with one file per market and day into the store.

    Any part of this layout may be missing, and other files are ignored:

        ohlcv/<market>/<year>/<date>.parquet     meta/instruments_<market>.parquet
        universe/<market>/<date>.parquet         meta/quarantine/<date>_<market>.parquet
        dividends/..., splits/... like ohlcv     meta/runs/<date>_<market>.json

    Each file overwrites the market-day partition given by its path. Values are copied unchanged,
    including corrupt manifests, so the import is idempotent. The archive is never modified.
    """
    yearly_layout = "{market}/{year}/{day}.parquet"
    targets = {
        f"ohlcv/{yearly_layout}": store.bars,
        f"dividends/{yearly_layout}": store.dividends,
        f"splits/{yearly_layout}": store.splits,
        "universe/{market}/{day}.parquet": store.universe,
        "meta/quarantine/{day}_{market}.parquet": store.quarantine,
    }
    run_concurrently(
        store.spark,
        *[
            partial(_copy_daily_partitions, root, layout, target)
            for layout, target in targets.items()
        ],
        partial(
            _copy_manifests, root, "meta/runs/{day}_{market}.json", store.manifest_texts
        ),
        partial(_copy_master, f"{root}/meta/instruments_*.parquet", store),
    )


def _copy_daily_partitions(root: str, layout: str, target: Dataset) -> None:
    if files := _list_day_files(HadoopFileSystem(target.spark, root), root, layout):
        df = target.spark.read.schema(target.schema).parquet(*files)
        run_date = F.substring("_metadata.file_name", 1, 10).cast("date")
        target.replace(df.withColumn("run_date", run_date), covering=files.values())


def _copy_manifests(root: str, layout: str, target: Dataset) -> None:
    if files := _list_day_files(HadoopFileSystem(target.spark, root), root, layout):
        text_df = target.spark.read.text(list(files), wholetext=True)
        bodies_df = text_df.select("_metadata.file_name", "value").toDF("name", "body")
        # Spark skips empty files, so join from the file list to keep them as corrupt manifests.
        file_rows = [(*day, path.rpartition("/")[2]) for path, day in files.items()]
        files_df = create_local_table(target.spark, file_rows, _DAY_FILE_SCHEMA)
        target.replace(files_df.join(bodies_df, "name", "left").fillna("", "body"))


def _copy_master(pattern: str, store: Store) -> None:
    if files := HadoopFileSystem(store.spark, pattern).matching(pattern):
        master_df = store.spark.read.schema(schemas.INSTRUMENT).parquet(*files)
        import_tables(store, {"instruments": master_df})


def _list_day_files(
    fs: HadoopFileSystem, root: str, layout: str
) -> dict[str, MarketDay]:
    """Map each file under `root` that matches `layout` to the market-day parsed from its path."""
    paths = fs.matching(f"{root}/{layout.format(market='*', year='*', day=_DATE_GLOB)}")
    regex = layout.format(
        market="(?P<market>[^/]+)", year="[^/]+", day=f"(?P<day>{_DATE_GLOB})"
    )
    matches = {path: re.search(f"{regex}$", path) for path in paths}
    return {
        path: MarketDay(match["market"], date.fromisoformat(match["day"]))
        for path, match in matches.items()
    }
