"""Queries that fit models on the stored bars. These have no SQL equivalent."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.models.anomalies import score_bars
from daybook.models.clusters import cluster_profiles
from daybook.models.delisting import predict_delisting_risk
from daybook.models.factors import fit_factors
from daybook.models.peers import find_correlated_peers
from daybook.models.profiles import build_profiles
from daybook.queries.common import HISTORY_END, read_input, read_inputs
from daybook.runtime import new_scratch_path


def approx_correlated_peers(
    spark: SparkSession, data_dir: str, peers: int = 5
) -> DataFrame:
    """Find each instrument's most correlated peers in its market using an approximate search."""
    return find_correlated_peers(
        build_profiles(read_input(spark, data_dir, "stored_bars")), peers
    )


def return_clusters(spark: SparkSession, data_dir: str, clusters: int = 8) -> DataFrame:
    """Cluster each market's instruments by the similarity of their returns."""
    return cluster_profiles(
        build_profiles(read_input(spark, data_dir, "stored_bars")), clusters
    )


def return_factors(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the variance explained by each market's top five factors. Factor values and
    loadings are saved to `model_dir`, a new directory that defaults to a scratch path.
    """
    model = fit_factors(build_profiles(read_input(spark, data_dir, "stored_bars")))
    model.save(model_dir or new_scratch_path(spark, "factors"))
    return model.summary


def delisting_risk_model(
    spark: SparkSession,
    data_dir: str,
    train_at: date = date(2025, 9, 30),
    score_at: date = date(2025, 11, 30),
    horizon: date = HISTORY_END,
) -> DataFrame:
    """Return each listed instrument's predicted risk of delisting by `horizon` and the outcome."""
    bars, instruments = read_inputs(spark, data_dir, "stored_bars", "instruments")
    return predict_delisting_risk(bars, instruments, train_at, score_at, horizon)


def bar_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored bar's anomaly score, relative to its instrument type, and the reason."""
    table_names = "stored_bars", "instruments", "corporate_actions"
    return score_bars(*read_inputs(spark, data_dir, *table_names))
