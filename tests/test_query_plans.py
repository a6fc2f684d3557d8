"""Test the physical plan properties that queries rely on to scale."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from daybook import schemas
from daybook.operators.watchlists import join_watchlists_by_ticker
from daybook.queries import (
    analytics,
    ingestion,
    monitoring,
    serving,
    universe,
    validation,
)
from daybook.runtime import setting
from daybook.sources.tables import TABLE_SCHEMAS, table_path
from daybook.store.serving import get_bars
from tests.building import TUE, make_df, make_bar_series, write_parquet_file


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def as_if_large(spark, tmp_path):
    """Simulate large inputs by planning queries over multi-file tables with auto-broadcast disabled."""
    for name, schema in TABLE_SCHEMAS.items():
        for part in "ab":
            write_parquet_file(
                Path(table_path(tmp_path, name)) / f"{part}.parquet", schema, []
            )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield lambda query: query(spark, str(tmp_path))
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange (?:hash|range)partitioning", plan))


@pytest.mark.parametrize(
    "query, most_shuffles",
    [
        (ingestion.ingest_krx_bars, 0),
        (ingestion.ingest_us_bars, 1),
        (validation.quarantine_entries, 1),
        (validation.rule_violations, 1),
        (monitoring.check_adjusted_strict, 0),
        (monitoring.price_spikes, 1),
        (analytics.rolling_statistics, 1),
        (analytics.max_drawdown, 1),
        (analytics.monthly_bars, 1),
        # One shuffle for the bars and one for the corporate action notices.
        (monitoring.explain_spikes, 2),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_queries_limit_shuffles_and_avoid_python_udfs(
    plan_of, as_if_large, query, most_shuffles
):
    plan = plan_of(as_if_large(query))
    assert count_shuffles(plan) <= most_shuffles
    assert "Python" not in plan


@pytest.mark.parametrize(
    "query",
    [
        serving.active_price_history,
        serving.adhoc_sql,
        universe.filter_watchlist,
        analytics.watchlist_returns,
        analytics.survivorship_index,
        monitoring.explain_spikes,
        monitoring.master_bar_audit,
        monitoring.rebackfill_plan,
    ],
    ids=lambda query: query.__name__,
)
def test_large_tables_avoid_broadcast_and_cartesian_joins(plan_of, as_if_large, query):
    assert not re.search("Broadcast|CartesianProduct", plan_of(as_if_large(query)))


@pytest.mark.parametrize(
    "query",
    [
        ingestion.ingest_us_bars,
        ingestion.ingest_errors,
        ingestion.merge_raw_adjusted,
        ingestion.normalize_bars,
        validation.quarantine_entries,
        validation.validation_counts,
        validation.duplicate_bar_keys,
        universe.filter_watchlist,
        monitoring.rebackfill_plan,
    ],
    ids=lambda query: query.__name__,
)
def test_duplicates_are_partially_aggregated_before_first_shuffle(
    plan_of, as_if_large, query
):
    stages = plan_of(as_if_large(query)).split("Exchange hashpartitioning")
    scan_stages = [stage for stage in stages if "FileScan" in stage]
    assert scan_stages and all(
        re.search("(?s)Aggregate.*FileScan", stage) for stage in scan_stages
    )


@pytest.mark.parametrize("query", [monitoring.explain_spikes, analytics.daily_returns])
def test_bars_are_scanned_once(plan_of, as_if_large, query):
    plan = plan_of(as_if_large(query), "formatted")
    assert len(re.findall("Location: .*stored_bars", plan)) == 1


def test_watchlist_join_spreads_skewed_ticker_across_tasks(spark, as_if_large):
    ticker = F.when(F.col("id") % 2 == 0, "HOT").otherwise(F.col("id").cast("string"))
    watchlists_df = spark.range(2000).select(
        F.col("id").alias("list_name"), ticker.alias("ticker")
    )
    tickers_df = spark.createDataFrame(
        zip(["HOT", *map(str, range(2000))]), "ticker string"
    )
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        joined = join_watchlists_by_ticker(tickers_df, watchlists_df).withColumn(
            "task", F.spark_partition_id()
        )
        joined = joined.toPandas()
    assert sorted(joined.list_name) == list(range(2000))
    assert joined.task.value_counts().max() < 500


def test_ranking_applies_top_n_limit_before_shuffle(plan_of, as_if_large):
    assert re.search(
        "WindowGroupLimit.*Partial", plan_of(as_if_large(analytics.liquid_universe))
    )


def test_daily_returns_prunes_unused_columns(plan_of, as_if_large):
    plan = plan_of(as_if_large(analytics.daily_returns), "formatted")
    scanned_columns = set(
        re.findall(r"(\w+):", " ".join(re.findall("ReadSchema: struct<(.*)>", plan)))
    )
    assert scanned_columns == {"market", "source_id", "date", "run_date", "adj_close"}


def test_serving_uses_partition_pruning_and_predicate_pushdown(spark, store, plan_of):
    store.bars.replace(
        make_df(spark, schemas.STORED_BAR, make_bar_series("A", [1, 2, 3]))
    )
    plan = plan_of(get_bars(store.bars, "krx", start=TUE, source_id="A"), "formatted")
    assert f"GreaterThanOrEqual(date,{TUE})" in plan and "EqualTo(source_id,A)" in plan
    single_run_plan = plan_of(
        store.bars.read().where(f"run_date = '{TUE}'"), "formatted"
    )
    assert re.search(f"PartitionFilters: .*run_date.* = {TUE}", single_run_plan)
