"""Cluster instruments with correlated returns, as a proxy for sectors."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.models.factors import fit_factors
from daybook.models.profiles import Profiles
from daybook.runtime import run_concurrently, materialize, union_all
from daybook.schemas import INSTRUMENT_KEY


def cluster_profiles(profiles: Profiles, clusters: int = 8, seed: int = 0) -> DataFrame:
    """Run k-means on each market's instruments, using their top factor loadings as features.

    Most of a profile is idiosyncratic noise. Dropping it improves the clusters, and each iteration
    reads only a few values per instrument regardless of history length. `distance` is computed on
    the full profile, as the squared distance to the centroid of its cluster.
    """
    # Round to nine decimals so that profiles differing only by floating-point noise are identical.
    rounded_loadings = F.transform(
        "loadings", lambda loading: F.rint(loading * 1e9) / 1e9
    )
    with_loadings = materialize(
        fit_factors(profiles, factors=clusters).profiles, "loadings"
    )
    features_df = with_loadings.withColumn(
        "features", array_to_vector(rounded_loadings)
    )

    def cluster_market(market: str) -> DataFrame:
        market_df = features_df.filter(F.col("market") == market)
        # The block solver fails on a market with fewer distinct profiles than clusters.
        k_means = KMeans(k=clusters, seed=seed, solver="row", predictionCol="cluster")
        return k_means.fit(market_df).transform(market_df)

    fit_tasks = [partial(cluster_market, market) for market in profiles.counts]
    empty_df = features_df.filter(F.lit(False)).withColumn("cluster", F.lit(0))
    assignments = union_all(
        [empty_df, *run_concurrently(features_df.sparkSession, *fit_tasks)]
    )
    # Small enough to broadcast: at most `clusters` vectors per market.
    centroids = assignments.groupBy("market", "cluster").agg(
        vector_to_array(Summarizer.mean(array_to_vector("profile"))).alias("mean")
    )
    squared_diffs = F.zip_with(
        "profile", "mean", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    return assignments.join(F.broadcast(centroids), ["market", "cluster"]).select(
        *INSTRUMENT_KEY, "observations", "cluster", distance.alias("distance")
    )
