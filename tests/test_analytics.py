"""Known-answer tests for time series analytics, trading halts, alias detection and sketches."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from itertools import combinations_with_replacement

import pytest
from pyspark.sql import functions as F

from daybook import schemas
from daybook.analytics.aliases import find_alias_groups
from daybook.analytics.outliers import find_return_outliers
from daybook.analytics.panels import build_backtest_panel
from daybook.analytics.portfolios import compute_benchmark_betas
from daybook.analytics.returns import compute_max_drawdown
from daybook.monitoring import landing
from daybook.monitoring.halts import find_halt_episodes
from daybook.monitoring.prices import price_spikes
from daybook.operators.components import connected_components
from daybook.operators.sharding import self_join_within_groups
from daybook.queries import analytics, serving
from daybook.sources.tables import read_table
from tests.building import (
    FRI,
    MON,
    THU,
    TUE,
    WED,
    bar,
    make_df,
    instrument,
    make_bar_series,
    write_tables,
)
from tests.comparing import (
    assert_matches_sql,
    connect_duckdb,
    collect_sorted_rows,
    sample_dir,
)

NEXT_MON, NEXT_TUE, NEXT_WED = (day + timedelta(7) for day in (MON, TUE, WED))


def bars(spark, rows):
    return make_df(spark, schemas.STORED_BAR, rows)


def test_price_spikes_exclude_exact_threshold_and_days_with_invalid_correction(spark):
    rows = make_bar_series("A", [8, 12, 6, 100, 2]) + [
        bar("A", THU, close=None, run_date=FRI)
    ]
    assert collect_sorted_rows(
        price_spikes(bars(spark, rows)), "date", "prev_date"
    ) == [(FRI, WED)]


def test_drawdown_breaks_ties_by_earliest_peak_and_trough(spark):
    rows = make_bar_series("falls", [8, 8, 4, 8, 4]) + make_bar_series("rises", [1, 2])
    assert collect_sorted_rows(
        compute_max_drawdown(bars(spark, rows)).drop("market")
    ) == [
        ("falls", 5, -0.5, 0.5, MON, WED),
        ("rises", 2, 1.0, 0.0, MON, MON),
    ]


def test_halt_episode_spans_non_trading_days(spark):
    rows = [bar("A", THU), bar("A", FRI, volume=0), bar("A", NEXT_WED)]
    master = make_df(spark, schemas.INSTRUMENT, [instrument("A")])
    holidays = make_df(spark, schemas.HOLIDAY, [{"market": "krx", "date": NEXT_MON}])
    episodes = find_halt_episodes(bars(spark, rows), master, holidays, THU, NEXT_WED)
    assert collect_sorted_rows(episodes) == [
        ("krx", "A", FRI, NEXT_TUE, 2, 1, NEXT_WED)
    ]


def test_panel_only_forward_fills_prices_and_ends_at_delisting(spark):
    master = make_df(spark, schemas.INSTRUMENT, [instrument("A", delisted_date=THU)])
    prices = bars(spark, make_bar_series("A", [5, None, 7], start=TUE))
    panel = build_backtest_panel(
        prices, master, make_df(spark, schemas.HOLIDAY, []), MON, FRI
    )
    assert collect_sorted_rows(panel, "date", "adj_close", "price_date", "carried") == [
        (MON, None, None, False),
        (TUE, 5.0, TUE, False),
        (WED, 5.0, TUE, True),
    ]


def test_betas_align_krx_with_previous_us_close(spark):
    rng = random.Random(1)
    closes = [100 + rng.random() for _ in range(30)]
    rows = make_bar_series("FUND", closes, market="us") + make_bar_series(
        "echo", closes, start=TUE
    )
    betas = compute_benchmark_betas(
        bars(spark, rows + make_bar_series("flat", [1] * 30)), "FUND"
    )
    approx_one = pytest.approx(1.0)
    assert collect_sorted_rows(betas, "source_id", "beta", "correlation") == [
        ("FUND", approx_one, approx_one),
        ("echo", approx_one, approx_one),
        ("flat", 0.0, None),
    ]


def test_iterative_clipping_finds_outlier_masked_by_larger_one(spark):
    closes = [(100 + day % 2) * (1.3 if day >= 20 else 1) for day in range(80)] + [5000]
    outliers = find_return_outliers(
        bars(
            spark, make_bar_series("A", closes) + make_bar_series("short", closes[-29:])
        )
    )
    assert collect_sorted_rows(outliers, "source_id", "removed_in", "date") == [
        ("A", 1, MON + timedelta(80)),
        ("A", 2, MON + timedelta(20)),
    ]


def test_connected_components_handles_long_chains_across_batches(spark):
    links = spark.range(30_000).where("id % 10000 <> 0")
    edges = links.select(
        F.xxhash64("id").alias("node"), F.xxhash64(F.col("id") - 1).alias("other")
    )
    sizes = connected_components(edges).groupBy("root").count()
    assert collect_sorted_rows(sizes, "count") == [(10_000,)] * 3


def test_alias_groups_match_sql_with_many_near_duplicates(spark, tmp_path):
    rng = random.Random(5)
    rows = []
    for instrument_id in range(240):
        # Odd IDs share a placeholder bar on four days, which is not enough to make them aliases.
        cluster_id = instrument_id % 6
        sample_rate = rng.choice([0.05, 0.1, 0.3, 1.0])
        for day in range(24):
            if day < 4 and instrument_id % 2 or day >= 4 and rng.random() < sample_rate:
                volume = 1 if day < 4 else 100 + cluster_id
                rows.append(
                    bar(f"{instrument_id:03}", MON + timedelta(day), volume=volume)
                )
    data_dir = write_tables(tmp_path, stored_bars=rows)
    groups = find_alias_groups(read_table(spark, data_dir, "stored_bars"), tile_size=4)
    assert 100 < assert_matches_sql(groups, analytics.ALIAS_GROUPS_SQL, data_dir) < 240


def test_self_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(200).withColumn("bar", F.lit("hot"))
    pairs = self_join_within_groups(skewed_df, "bar", "id", limit=20).withColumn(
        "task", F.spark_partition_id()
    )
    pairs_pdf = pairs.toPandas()
    assert sorted(zip(pairs_pdf.left, pairs_pdf.right)) == [
        *combinations_with_replacement(range(200), 2)
    ]
    assert pairs_pdf.task.nunique() >= min(spark.sparkContext.defaultParallelism, 8)


def test_approx_quantiles_are_observed_returns_within_rank_tolerance(spark):
    data_dir = sample_dir("sf0.1")
    returns = defaultdict(list)
    statement = (
        f"SELECT market, date, ret FROM ({analytics.DAILY_RETURNS_SQL}) ORDER BY ret"
    )
    for market, day, ret in connect_duckdb(data_dir).sql(statement).fetchall():
        returns[market, day.replace(day=1)].append(ret)
    quantile_rows = analytics.approx_return_quantiles(spark, data_dir).collect()
    assert len(quantile_rows) == len(returns)
    for market, month, observations, *estimates in quantile_rows:
        sorted_returns = returns[market, month]
        assert observations == len(sorted_returns) and set(estimates) <= set(
            sorted_returns
        )
        tolerance = 0.001 * observations + 1
        for quantile, estimate in zip([0.01, 0.25, 0.5, 0.75, 0.99], estimates):
            min_rank = bisect_left(sorted_returns, estimate) + 1
            max_rank = bisect_right(sorted_returns, estimate)
            assert (
                min_rank - tolerance <= quantile * observations <= max_rank + tolerance
            )


def test_approx_distinct_counts_are_within_tolerance_and_skip_only_null_ids(spark):
    large_df = spark.range(600_000).select(
        F.lit("us").alias("market"),
        F.date_add(F.lit(MON), (F.col("id") % 2 * 30).cast("int")).alias("run_date"),
        F.floor(F.col("id") / 4).cast("string").alias("source_id"),
    )
    small_df = bars(spark, map(bar, [None, "", "a", "A", "A"])).select(
        *large_df.columns
    )

    def approx(expected: int):
        return pytest.approx(expected, rel=0.02)

    assert collect_sorted_rows(
        landing.estimate_distinct_coverage(large_df.union(small_df))
    ) == [
        ("krx", "2026-02", 5, 3, 3),
        ("krx", "all", 5, 3, 3),
        ("us", "2026-02", 300_000, approx(150_000), approx(150_000)),
        ("us", "2026-03", 300_000, approx(150_000), approx(150_000)),
        ("us", "all", 600_000, approx(150_000), approx(300_000)),
    ]


def test_finds_heavy_hitters_when_cardinality_far_exceeds_counters(spark):
    bucket = F.col("id") % 1000
    source_id = (
        F.when(bucket < 20, "2.0%").when(bucket < 34, "1.4%").when(bucket < 364, "33%")
    )
    landed_df = spark.range(300_000).select(
        F.when(bucket < 500, "us").otherwise("krx").alias("market"),
        source_id.otherwise(F.col("id").cast("string")).alias("source_id"),
    )
    assert collect_sorted_rows(landing.find_heavy_hitters(landed_df)) == [
        ("us", "2.0%", pytest.approx(6_000, abs=300), 300_000),
        ("us", "33%", pytest.approx(99_000, abs=300), 300_000),
    ]


@pytest.mark.parametrize(
    "query, order",
    [
        (serving.active_price_history, lambda row: (row.ticker or "", row.date)),
        (serving.price_panel, lambda row: (row.source_id, row.date)),
        (serving.query_bars, lambda row: (row.source_id, row.date)),
        (serving.ticker_series, lambda row: row.date),
        (
            serving.query_quarantine_log,
            lambda row: -row.date.toordinal() if row.date else 0,
        ),
        (
            serving.quarantine_daily_counts,
            lambda row: -row.date.toordinal() if row.date else 0,
        ),
    ],
    ids=lambda value: value.__name__,
)
def test_serving_query_results_are_sorted_per_request(spark, query, order):
    keys_by_request = defaultdict(list)
    for row in query(spark, sample_dir("sf0.01")).collect():
        keys_by_request[row.asDict().get("request")].append(order(row))
    assert keys_by_request and all(
        keys == sorted(keys) for keys in keys_by_request.values()
    )
