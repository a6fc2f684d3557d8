"""Test overwriting, importing and serving stored datasets."""

import dataclasses
import re
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from daybook import runtime, schemas
from daybook.plans import derived
from daybook.plans.imports import import_day_files
from daybook.store import Store, serving
from tests.building import (
    MON,
    THU,
    TUE,
    WED,
    bar,
    make_df,
    instrument,
    make_bar_series,
    write_parquet_file,
)
from tests.comparing import collect_sorted_rows

SPARK_ERRORS = PySparkException, Py4JJavaError


def bars(spark, *rows: dict):
    return make_df(spark, schemas.STORED_BAR, rows)


def read_ids_by_file(directory: str) -> list[list[str]]:
    files = sorted(Path(directory).rglob("*.parquet"))
    return [pq.ParquetFile(file).read()["source_id"].to_pylist() for file in files]


def test_partition_is_written_as_single_file_sorted_by_id(spark, store):
    df = bars(spark, bar("999999"), bar("005930"), bar("035420"), bar("000660"))
    store.bars.replace(df.withColumn("market", F.lit("krx")))
    partition_dir = f"{store.bars.path}/market=krx/run_date={MON}"
    assert read_ids_by_file(partition_dir) == [["000660", "005930", "035420", "999999"]]
    dir_names = [
        path.name for path in Path(store.bars.path).rglob("*") if path.is_dir()
    ]
    assert dir_names == ["market=krx", f"run_date={MON}"]


def test_large_partition_is_split_into_files_by_id_range(spark, store):
    ids = [f"{number:04}" for number in range(400)]
    small_file_dataset = dataclasses.replace(store.bars, rows_per_file=100)
    small_file_dataset.replace(bars(spark, *map(bar, ids[1::2] + ids[::2])))
    ids_by_file = read_ids_by_file(store.bars.path)
    assert sum(ids_by_file, []) == ids
    assert max(map(len, ids_by_file)) <= 150


def test_large_partition_of_identical_rows_is_split_across_files(spark, store):
    entries = make_df(
        spark, schemas.STORED_QUARANTINE_ENTRY, [bar(None)] * 400
    ).repartition(8)
    dataclasses.replace(store.quarantine, rows_per_file=100).replace(entries)
    row_counts = list(map(len, read_ids_by_file(store.quarantine.path)))
    assert sum(row_counts) == 400 and max(row_counts) <= 200


def test_rerun_overwrites_run_date_partition_regardless_of_bar_date(spark, store):
    store.bars.replace(bars(spark, bar("A"), bar("B", TUE), bar("C", TUE, market="us")))
    store.bars.replace(bars(spark, bar("D", MON, run_date=TUE)))
    assert collect_sorted_rows(store.bars.read(), "source_id") == [
        ("A",),
        ("C",),
        ("D",),
    ]


@pytest.mark.parametrize("name", ["universe", "restore_points"])
def test_target_partition_without_new_rows_is_truncated(spark, store, name):
    dataset, market = getattr(store, name), "a/b=c %"
    rows = [instrument("A", day, market=market) for day in (MON, TUE, WED)]
    dataset.replace(make_df(spark, schemas.SNAPSHOT, rows))
    dataset.replace(
        make_df(spark, schemas.SNAPSHOT, rows[:1]), [(market, MON), (market, TUE)]
    )
    assert collect_sorted_rows(dataset.read(), "market", "run_date") == [
        (market, MON),
        (market, WED),
    ]
    assert dataset.partitions() == [(market, MON), (market, TUE), (market, WED)]


def test_empty_string_market_round_trips(spark, store):
    store.bars.replace(bars(spark, bar(market="")))
    assert store.bars.partitions() == [("", MON)]
    assert collect_sorted_rows(
        serving.get_bars(store.bars, "", start=MON), "market"
    ) == [("",)]


def test_bucketed_store_overwrites_entire_partitions(spark, store):
    store.use_buckets(4)
    store.bars.replace(
        bars(spark, *(bar(name, day) for name in "ABCDEF" for day in (MON, TUE)))
    )
    reopened = Store(spark, store.root).bars
    row_counts = reopened.replace(
        bars(spark, bar("G")), covering=[("krx", TUE), ("krx", WED)]
    )
    assert row_counts == {("krx", MON): 1}
    assert collect_sorted_rows(reopened.read()) == collect_sorted_rows(
        bars(spark, bar("G"))
    )
    assert reopened.partitions() == [("krx", MON), ("krx", TUE), ("krx", WED)]


@pytest.mark.parametrize("buckets", [1, 4])
def test_date_filter_prunes_run_date_partitions(spark, store, buckets):
    def get_scanned_run_dates(df) -> list[str]:
        return sorted(
            {re.search("run_date=([^/]+)", file)[1] for file in df.inputFiles()}
        )

    rows = [*make_bar_series("A", [1, 2, 3, 4]), bar("late", TUE, run_date=THU)]
    store.use_buckets(buckets)
    store.bars.replace(bars(spark, *rows))
    store.quarantine.replace(make_df(spark, schemas.STORED_QUARANTINE_ENTRY, rows))
    readers = {
        serving.get_bars: store.bars,
        serving.get_quarantine_log: store.quarantine,
    }
    for reader, dataset in readers.items():
        result_df = reader(dataset, None, TUE, TUE)
        assert get_scanned_run_dates(result_df) == [str(TUE), str(THU)]
        assert collect_sorted_rows(result_df, "source_id") == [("A",), ("late",)]
    master = make_df(spark, schemas.INSTRUMENT, [instrument("A")])
    assert get_scanned_run_dates(
        serving.active_price_history(store.bars, master, THU)
    ) == [str(THU)]

    store.bars.replace(bars(spark, bar("A", THU), bar("moved", TUE, run_date=WED)))
    assert get_scanned_run_dates(serving.get_bars(store.bars, "krx", TUE, TUE)) == [
        str(TUE),
        str(WED),
    ]
    Path(f"{store.bars.path}/market=krx/_date_spans.json").write_text("made-up damage")
    assert serving.get_bars(store.bars, "krx", TUE, TUE).count() == 2


def test_failed_overwrite_preserves_existing_master(spark, store):
    master = make_df(spark, schemas.INSTRUMENT, [instrument("A"), instrument("B")])
    store.instruments.replace(master)
    failing_expr = F.when(
        F.col("source_id") == "B", F.raise_error("disk full")
    ).otherwise("New")
    with pytest.raises(SPARK_ERRORS):
        store.instruments.overwrite(
            store.instruments.read().withColumn("name", failing_expr)
        )
    assert collect_sorted_rows(store.instruments.read()) == collect_sorted_rows(master)


def test_missing_dataset_is_served_as_empty_df(store):
    expected_schemas = {
        serving.get_bars(store.bars, "us", ticker="A"): schemas.BAR,
        serving.get_universe(store.instruments, "us"): schemas.INSTRUMENT,
        serving.get_quarantine_log(store.quarantine, "us"): schemas.QUARANTINE_ENTRY,
    }
    for df, schema in expected_schemas.items():
        assert (df.schema, df.count()) == (schema, 0)


def test_corrupt_file_raises_instead_of_returning_empty_result(spark, store):
    store.bars.replace(bars(spark, bar()))
    Path(f"{store.bars.path}/market=krx/run_date={MON}/x.parquet").write_text(
        "made-up damage"
    )
    with pytest.raises(SPARK_ERRORS):
        serving.get_bars(store.bars, "krx").collect()


def test_bar_filters_are_optional_inclusive_and_combined(spark, store):
    store.bars.replace(
        bars(spark, *make_bar_series("B", [4, 5, 6]), *make_bar_series("A", [1, 2, 3]))
    )

    def get_closes(**filters) -> list[float]:
        return [
            row.close
            for row in serving.get_bars(store.bars, "krx", **filters).collect()
        ]

    assert get_closes(ticker="") == [1, 2, 3, 4, 5, 6]
    assert get_closes(start=TUE, end=TUE) == [2, 5]
    assert get_closes(start=TUE, ticker="B") == [5, 6]
    assert get_closes(ticker="A", source_id="B") == []


def test_bound_parameters_prevent_sql_injection(spark, store):
    store.bars.replace(bars(spark, bar("A"), bar("' OR ''='")))
    statement = "SELECT source_id FROM bars WHERE ticker = :ticker"
    result_df = serving.run_sql(
        spark, store.views(), statement, {"ticker": "' OR ''='"}
    )
    assert collect_sorted_rows(result_df) == [("' OR ''='",)]


def test_derived_split_is_removed_after_bar_correction(spark, store):
    rows = [bar("A", MON, adj_volume=2000), bar("A", TUE, adj_volume=1000)]
    derived.store_derived_splits(store, bars(spark, *rows))
    stored = collect_sorted_rows(
        store.derived_splits.read(), "date", "ratio_from", "ratio_to", "source"
    )
    assert stored == [(TUE, 1.0, 2.0, "pykrx")]
    correction = bar("A", MON, adj_volume=1000, run_date=WED)
    derived.store_derived_splits(store, bars(spark, *rows, correction))
    assert store.derived_splits.read().isEmpty()


def test_derived_dividend_is_adjusted_for_same_day_split(spark, store):
    previous_bar = bar("A", MON, close=100.0, adj_close=49.0, adj_volume=2000)
    ex_date_bar = bar("A", TUE, close=49.0, adj_close=49.0, adj_volume=1000)
    derived.store_derived_dividends(store, bars(spark, previous_bar, ex_date_bar))
    stored = collect_sorted_rows(
        store.derived_dividends.read(), "ex_date", "amount", "currency"
    )
    assert stored == [(TUE, pytest.approx(1.0), "KRW")]


def test_import_day_files_derives_run_date_from_file_name(store, tmp_path):
    archive = tmp_path / "archive"
    write_parquet_file(
        archive / f"ohlcv/krx/2026/{TUE}.parquet", schemas.BAR, [bar("A", MON)]
    )
    write_parquet_file(
        archive / f"universe/krx/{TUE}.parquet", schemas.INSTRUMENT, [instrument("A")]
    )
    write_parquet_file(
        archive / "meta/instruments_krx.parquet", schemas.INSTRUMENT, [instrument("A")]
    )
    write_parquet_file(
        archive / f"meta/quarantine/{TUE}_krx.parquet",
        schemas.QUARANTINE_ENTRY,
        [bar("B")],
    )
    (archive / "meta/runs").mkdir()
    (archive / f"meta/runs/{TUE}_krx.json").write_text('{\n  "status": "success"\n}')
    (archive / f"meta/runs/{WED}_krx.json").write_text("")
    (archive / f"ohlcv/krx/2026/{WED}.parquet.tmp").write_text("half written")
    import_day_files(store, str(archive))
    assert collect_sorted_rows(store.bars.read(), "source_id", "date", "run_date") == [
        ("A", MON, TUE)
    ]
    assert collect_sorted_rows(store.instruments.read(), "source_id") == [("A",)]
    assert (
        store.universe.partitions() == store.quarantine.partitions() == [("krx", TUE)]
    )
    assert collect_sorted_rows(
        store.run_history(), "market", "run_date", "readable", "status"
    ) == [
        ("krx", TUE, True, "success"),
        ("krx", WED, False, None),
    ]


def test_scratch_paths_are_unique_and_under_shared_checkpoint_dir():
    mock_spark = SimpleNamespace(
        conf={"spark.master": "yarn", "spark.checkpoint.dir": "hdfs:/shared"}
    )
    first = runtime.new_scratch_path(mock_spark, "test")
    second = runtime.new_scratch_path(mock_spark, "test")
    assert first != second and first.startswith("hdfs:/shared/")


def test_materialize_leaves_session_checkpoint_dir_unchanged(spark):
    assert runtime.materialize(spark.range(3), "test").count() == 3
    is_configured = spark.conf.get("spark.checkpoint.dir", None) is not None
    assert (spark.sparkContext.getCheckpointDir() is not None) == is_configured


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    mock_spark = SimpleNamespace(
        conf={"spark.master": "yarn"},
        sparkContext=SimpleNamespace(getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.new_scratch_path(mock_spark, "test")
