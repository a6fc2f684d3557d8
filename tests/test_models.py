"""Test the models against brute-force NumPy references and held-out outcomes."""

import math
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from daybook import schemas
from daybook.models.anomalies import score_bars
from daybook.models.clusters import cluster_profiles
from daybook.models.delisting import predict_delisting_risk
from daybook.models.factors import fit_factors
from daybook.models.peers import find_correlated_peers
from daybook.models.profiles import Profiles, build_profiles, to_list_array
from daybook.queries.analytics import TRUSTED_RETURNS_SQL
from daybook.queries.common import read_inputs
from daybook.runtime import materialize
from daybook.sources.tables import read_table
from tests.awkward_tables import EdgeCaseTableGenerator
from tests.building import MON, bar, make_df, instrument, make_bar_series, write_tables
from tests.comparing import (
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
    sample_dir,
)

CUTOFFS = date(2025, 9, 30), date(2025, 11, 30), date(2026, 1, 30)


def compute_reference_profiles(data_dir: str) -> dict[str, pd.DataFrame]:
    """Return a pandas DataFrame per market, with one normalized return profile per row."""
    returns = connect_duckdb(data_dir).sql(TRUSTED_RETURNS_SQL).df()
    profiles_by_market = {}
    for market, market_returns in returns.groupby("market"):
        wide = market_returns.pivot(index="source_id", columns="date", values="ret")
        wide = wide[(wide.count(axis=1) >= 40) & (wide.nunique(axis=1) > 1)]
        centered = wide.sub(wide.mean(axis=1), axis=0).fillna(0)
        if len(centered):
            profiles_by_market[market] = centered.div(
                np.linalg.norm(centered, axis=1), axis=0
            )
    return profiles_by_market


@pytest.fixture(scope="module", params=["sample", "awkward"])
def profiled(request, spark, tmp_path_factory):
    if request.param == "sample":
        data_dir = sample_dir("sf0.1")
    else:
        data_dir = write_tables(
            tmp_path_factory.mktemp("awkward"), **EdgeCaseTableGenerator(seed=1).all()
        )
    return build_profiles(
        read_table(spark, data_dir, "stored_bars")
    ), compute_reference_profiles(data_dir)


def make_synthetic_profiles(spark, returns: np.ndarray) -> tuple[Profiles, np.ndarray]:
    """Build single-market profiles from synthetic returns, using each row index as the source ID."""
    centered = returns - returns.mean(axis=1, keepdims=True)
    matrix = centered / np.linalg.norm(centered, axis=1, keepdims=True)
    ids = np.arange(len(matrix)).astype(str)
    arrow_table = pa.table(
        {
            "market": ["us"] * len(ids),
            "source_id": ids,
            "profile": to_list_array(matrix),
        }
    )
    dates = np.datetime64(MON) + np.arange(matrix.shape[1])
    profiles_df = materialize(spark.createDataFrame(arrow_table), "profiles")
    return Profiles(profiles_df, {"us": dates}, {"us": len(matrix)}), matrix


@pytest.mark.parametrize(
    "options, allowed_loss",
    [({"max_loss": 1e-9, "probes": 1024}, 1e-9), ({"bucket_size": 100}, 0.05)],
    ids=["every profile a probe", "small buckets"],
)
def test_peer_similarities_are_exact_and_near_optimal(profiled, options, allowed_loss):
    profiles, reference = profiled
    peers = find_correlated_peers(profiles, **options).toPandas()
    assert set(peers.market) == set(reference)
    for market, market_peers in peers.sort_values("place").groupby("market"):
        similarity = reference[market] @ reference[market].T
        num_peers = min(5, len(similarity) - 1)
        assert len(market_peers) == num_peers * len(similarity)
        for source_id, group in market_peers.groupby("source_id"):
            assert (
                len(set(group.peer_id) - {source_id}) == num_peers == group.place.max()
            )
            assert group.similarity.is_monotonic_decreasing
            assert np.allclose(
                group.similarity, similarity.loc[source_id, group.peer_id]
            )
        top_similarities = np.sort(similarity.to_numpy(), axis=1)[
            :, -num_peers - 1 : -1
        ]
        assert top_similarities.mean() - market_peers.similarity.mean() <= allowed_loss


def test_peers_are_near_optimal_in_large_market_of_small_groups(spark):
    rng = np.random.default_rng(1)
    group_returns = np.repeat(rng.standard_normal((4000, 120)), 6, axis=0)
    returns = math.sqrt(0.6) * group_returns + math.sqrt(0.4) * rng.standard_normal(
        group_returns.shape
    )
    profiles, matrix = make_synthetic_profiles(spark, returns)
    row_count, actual_mean = (
        find_correlated_peers(profiles).agg(F.count("*"), F.avg("similarity")).first()
    )
    optimal_mean = np.sort(matrix[::25] @ matrix.T, axis=1)[:, -6:-1].mean()
    assert row_count == 5 * 24_000 and optimal_mean - actual_mean <= 0.05


def test_clusters_report_exact_distances_and_beat_single_cluster_baseline(profiled):
    profiles, reference = profiled
    clusters = cluster_profiles(profiles).toPandas().set_index("source_id")
    for market, matrix in reference.items():
        assignments = clusters[clusters.market == market].sort_index()
        assert list(assignments.index) == list(matrix.index) and set(
            assignments.cluster
        ) <= set(range(8))
        residuals = matrix - matrix.groupby(assignments.cluster).transform("mean")
        assert np.allclose(assignments.distance, (residuals**2).sum(axis=1))
        if len(matrix) >= 100:
            assert (
                assignments.distance.sum()
                <= 0.85 * ((matrix - matrix.mean()) ** 2).to_numpy().sum()
            )


@pytest.mark.parametrize("block", [256, 40], ids=["one pass", "iterated"])
def test_factors_match_leading_singular_vectors(spark, profiled, tmp_path, block):
    profiles, reference = profiled
    model = fit_factors(profiles, block=block)
    model.save(str(tmp_path))
    summary = model.summary.toPandas().set_index(["market", "factor"]).sort_index()
    loadings = pd.read_parquet(tmp_path / "loadings").set_index(
        ["market", "factor", "source_id"]
    )
    values = pd.read_parquet(tmp_path / "values")
    assert np.allclose(
        (values.value**2).groupby([values.market, values.factor]).sum(), 1
    )
    for market, matrix in reference.items():
        left_vectors, singular_values, _ = np.linalg.svd(matrix, full_matrices=False)
        expected_shares = singular_values[:5] ** 2 / len(matrix)
        assert np.allclose(
            summary.loc[market].explained_share, expected_shares, rtol=1e-8
        )
        assert np.allclose(
            summary.loc[market].cumulative_share, expected_shares.cumsum()
        )
        actual_loadings = (
            loadings.loading.loc[market].unstack("factor").loc[matrix.index]
        )
        assert np.allclose(
            actual_loadings.abs(),
            np.abs(left_vectors * singular_values)[:, :5],
            atol=1e-3,
        )


def test_factors_converge_on_long_history_without_dominant_factor(spark):
    profiles, matrix = make_synthetic_profiles(
        spark, np.random.default_rng(1).normal(size=(900, 400))
    )
    shares = fit_factors(profiles).summary.toPandas().explained_share
    assert np.allclose(
        shares, np.linalg.svd(matrix, compute_uv=False)[:5] ** 2 / 900, rtol=1e-8
    )


def test_models_handle_identical_profiles_and_single_instrument_market(spark):
    closes = [100 + day * 7 % 5 for day in range(45)]
    rows = [row for i in range(250) for row in make_bar_series(str(i), closes)]
    rows += make_bar_series("alone", closes, market="us") + make_bar_series(
        "flat", [1] * 45
    )
    profiles = build_profiles(make_df(spark, schemas.STORED_BAR, rows))
    assert profiles.counts == {"krx": 250, "us": 1}
    peers = find_correlated_peers(profiles, bucket_size=100).toPandas()
    assert len(peers) == 250 * 5 and np.allclose(peers.similarity, 1)
    clusters = cluster_profiles(profiles).select("market", "cluster").distinct()
    assert collect_sorted_rows(clusters) == [("krx", 0), ("us", 0)]
    assert_same_rows(
        fit_factors(profiles).summary.collect(),
        [("krx", 1, 250, 1.0, 1.0), ("us", 1, 1, 1.0, 1.0)],
    )


def test_delisting_risk_ranks_future_delistings_without_data_leakage(spark):
    bars, master = read_inputs(spark, sample_dir("sf0.1"), "stored_bars", "instruments")
    scored = (
        predict_delisting_risk(bars, master, *CUTOFFS)
        .toPandas()
        .set_index(["market", "source_id"])
    )
    delisted_risk = scored.risk[scored.delisted].to_numpy()
    active_risk = scored.risk[~scored.delisted].to_numpy()
    assert scored.risk.between(0, 1).all()
    assert (delisted_risk[:, None] > active_risk).mean() >= 0.62

    delisted_date = F.col("delisted_date")
    as_of_master = master.withColumn(
        "delisted_date", F.when(delisted_date <= CUTOFFS[1], delisted_date)
    )
    as_of_bars = bars.where(F.col("run_date") <= CUTOFFS[1])
    as_of_scored = predict_delisting_risk(as_of_bars, as_of_master, *CUTOFFS).toPandas()
    assert np.allclose(
        as_of_scored.set_index(["market", "source_id"]).risk[scored.index], scored.risk
    )


def test_delisting_risk_uses_bars_of_any_age(spark):
    start_date = date(2025, 4, 1)
    declining = [10, 8, 6]
    steady = [10, 10, 10]
    master = [instrument(name, start_date) for name in ("sinking", "steady")]
    master.append(instrument("left", start_date, delisted_date=date(2025, 10, 15)))
    closes = {"left": declining, "sinking": declining, "steady": steady}
    rows = [
        row
        for name in closes
        for row in make_bar_series(name, closes[name], start=start_date)
    ]
    input_dfs = make_df(spark, schemas.STORED_BAR, rows), make_df(
        spark, schemas.INSTRUMENT, master
    )
    risks = dict(
        collect_sorted_rows(
            predict_delisting_risk(*input_dfs, *CUTOFFS), "source_id", "risk"
        )
    )
    assert risks["sinking"] > risks["steady"] + 0.1


def test_delisting_risk_is_constant_without_delistings(spark):
    master = make_df(
        spark, schemas.INSTRUMENT, [instrument(name, date(2025, 8, 1)) for name in "AB"]
    )
    bars = make_df(
        spark,
        schemas.STORED_BAR,
        make_bar_series("A", [1, math.nan, 2], start=date(2025, 11, 3)),
    )
    assert collect_sorted_rows(
        predict_delisting_risk(bars, master, *CUTOFFS), "source_id", "risk"
    ) == [
        ("A", 0.0),
        ("B", 0.0),
    ]


def test_flags_injected_anomalies_with_reason_and_ignores_splits(spark):
    rng = np.random.default_rng(2)
    bars_by_id = defaultdict(list)
    for source_id in [
        "blip",
        "jump",
        "split",
        "range",
        "volume",
        "factor",
        "uneven",
        *"abcdefgh",
    ]:
        for day, close in enumerate(50 * np.exp(rng.normal(0, 0.015, 60).cumsum())):
            range_factor = rng.uniform(1.005, 1.02)
            raw_prices = {
                "open": close,
                "high": close * range_factor,
                "low": close / range_factor,
                "close": close,
            }
            prices = raw_prices | {
                f"adj_{name}": price for name, price in raw_prices.items()
            }
            volume = int(rng.lognormal(10, 0.3))
            bars_by_id[source_id].append(
                bar(source_id, MON + timedelta(day), **prices, volume=volume)
            )

    def scale_columns(
        source_id: str, days: slice, factor: float, columns: list[str]
    ) -> None:
        for row in bars_by_id[source_id][days]:
            row.update({name: row[name] * factor for name in columns})

    # Inject synthetic anomalies, all of which pass validation.
    single_day = slice(30, 31)
    remaining_days = slice(30, None)
    price_columns = schemas.RAW_PRICES + schemas.ADJUSTED_PRICES
    scale_columns("blip", single_day, 1.3, price_columns)
    scale_columns("jump", remaining_days, 0.5, price_columns)
    scale_columns("split", remaining_days, 0.5, price_columns)
    scale_columns("range", single_day, 1.5, ["high", "adj_high"])
    scale_columns("volume", single_day, 1000, ["volume"])
    scale_columns("factor", single_day, 1.05, schemas.ADJUSTED_PRICES)
    scale_columns("uneven", single_day, 1.05, ["adj_high"])
    edge_case_bars = make_bar_series(
        "odd", [None, math.nan, math.inf], open=None, high=None, volume=0
    )
    rows = [row for series in bars_by_id.values() for row in series] + edge_case_bars
    anomaly_date = MON + timedelta(30)
    split_notice = {
        "market": "krx",
        "source_id": "split",
        "kind": "split",
        "ex_date": anomaly_date,
    }

    scored = score_bars(
        make_df(spark, schemas.STORED_BAR, rows),
        make_df(spark, schemas.INSTRUMENT, map(instrument, bars_by_id)),
        make_df(spark, schemas.CORPORATE_ACTION_NOTICE, [split_notice]),
    )
    assert scored.where("score >= 0 AND NOT isnan(score)").count() == len(rows)
    assert collect_sorted_rows(
        scored.where("anomalous"), "source_id", "date", "reason"
    ) == [
        ("blip", anomaly_date, "price_blip"),
        ("factor", anomaly_date, "adjustment_blip"),
        ("jump", anomaly_date, "price_jump"),
        ("range", anomaly_date, "wide_range"),
        ("uneven", anomaly_date, "uneven_adjustment"),
        ("volume", anomaly_date, "odd_volume"),
    ]
