"""Approximate nearest neighbor (ANN) search for each instrument's most correlated peers.

Profiles are assigned to buckets of bounded size, each bucket is searched exactly with a matrix
product, and the candidates are merged into the running top k. Passes alternate between two
bucketing strategies: random hyperplane LSH (Charikar, STOC 2002), and NN-Descent, which relies on
a peer's peers being likely peers (Dong, Charikar and Li, WWW 2011).

The number of passes needed depends on the data. Exact peers are therefore computed by brute force
for a small sample of probes, and each market is searched until the similarity loss on those probes
is within tolerance, regardless of the market's size.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.columns import lookup
from daybook.models.profiles import Profiles, split_by_market, to_list_array, to_matrix
from daybook.operators.sharding import with_shard
from daybook.runtime import materialize, register_pickle_by_value
from daybook.schemas import INSTRUMENT_KEY

register_pickle_by_value(__name__)

HASH_TABLES_PER_PASS = 8

_BUCKET_KEY = ["market", "pass", "bucketing", "bucket"]
_CANDIDATE_SCHEMA = "market string, source_id string, peer_id string, similarity double"


def find_correlated_peers(
    profiles: Profiles,
    peers: int = 5,
    max_loss: float = 0.035,
    probes: int = 256,
    bucket_size: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Return each profile's approximate top `peers` in its market, ranked by exact similarity.

    The search stops when the mean similarity is within `max_loss` of that of the exact top peers,
    with a margin of two standard errors, as measured on `probes` profiles per market.
    """
    if not (0 < peers < probes and max_loss > 0 and bucket_size >= 20 * peers):
        raise ValueError(
            "max_loss must be positive, and probes and buckets far larger than peers"
        )
    vectors = profiles.table.select(*INSTRUMENT_KEY, "profile")
    sample = _sample_probes(vectors, probes, seed)
    scored = vectors.mapInArrow(
        partial(_score_probes_and_seed_peers, sample, peers),
        f"{_CANDIDATE_SCHEMA}, exact boolean",
    )
    scored = materialize(scored, "peer-probes")
    ground_truth = _mean_similarity(_rank_peers(scored.filter("exact"), peers), "best")
    top_peers = _rank_peers(scored.filter(~F.col("exact")), peers)

    rng = np.random.default_rng(seed)
    pass_counter = count()
    pending_markets = profiles.counts
    while pending_markets:
        pass_index = next(pass_counter)
        is_pending = F.col("market").isin(list(pending_markets))
        if pass_index % 2:
            assignments = _bucket_by_peers(
                top_peers.filter(is_pending), pending_markets, bucket_size / (4 * peers)
            )
        else:
            assignments = _bucket_by_hyperplanes(
                vectors.filter(is_pending), sample, pending_markets, bucket_size, rng
            )
        # Oversized buckets (e.g. of identical profiles) are sharded differently in every pass.
        assignments = materialize(
            assignments.withColumn("pass", F.lit(pass_index)), "peer-buckets"
        )
        assignments = with_shard(assignments, _BUCKET_KEY, "source_id", bucket_size)
        buckets = assignments.join(vectors, INSTRUMENT_KEY).groupBy(
            *_BUCKET_KEY, "shard"
        )
        candidates = buckets.applyInArrow(
            lambda bucket: _find_top_k_peers(bucket, bucket, peers), _CANDIDATE_SCHEMA
        )
        top_peers = materialize(
            _rank_peers(top_peers.drop("place").union(candidates), peers), "peers"
        )
        losses = _compute_loss_bounds(top_peers, ground_truth).items()
        pending_markets = {
            market: profiles.counts[market]
            for market, loss in losses
            if loss > max_loss
        }
    return top_peers


def _sample_probes(vectors: DataFrame, probes: int, seed: int) -> dict[str, pa.Table]:
    """Sample up to `probes` profiles per market. Each task applies the limit before the shuffle."""
    sort_key = F.xxhash64("source_id", F.lit(seed))
    row_number = F.row_number().over(
        Window.partitionBy("market").orderBy(sort_key, "source_id")
    )
    sampled = vectors.withColumn("number", row_number).filter(F.col("number") <= probes)
    return dict(split_by_market([sampled.toArrow()]))


def _score_probes_and_seed_peers(
    sample: dict[str, pa.Table], peers: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the probes' top peers per batch, flagged `exact`, and initial peers for every profile.

    The initial peers are arbitrary and ensure that even an outlier profile has enough peers.
    """
    for market, batch in split_by_market(batches):
        probes = sample[market]
        for queries, corpus, exact in (probes, batch, True), (
            batch,
            probes[: peers + 1],
            False,
        ):
            candidates = _find_top_k_peers(queries, corpus, peers)
            yield from candidates.append_column(
                "exact", pa.repeat(exact, len(candidates))
            ).to_batches()


def _bucket_by_hyperplanes(
    vectors: DataFrame,
    sample: dict[str, pa.Table],
    market_sizes: dict[str, int],
    bucket_size: int,
    rng: np.random.Generator,
) -> DataFrame:
    """Assign each profile to one bucket in each of several random hyperplane LSH tables.

    Each table uses enough hyperplanes to keep the average bucket well below `bucket_size`. They
    pass through the market's mean profile; otherwise the common market factor would put most
    instruments on the same side.
    """
    hyperplanes = {}
    for market, size in sorted(market_sizes.items()):
        mean = to_matrix(sample[market]).mean(axis=0)
        num_bits = math.ceil(math.log2(1 + size / bucket_size)) + 1
        hyperplanes[market] = mean, rng.standard_normal(
            (len(mean), HASH_TABLES_PER_PASS, num_bits)
        )

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for market, batch in split_by_market(batches):
            mean, normals = hyperplanes[market]
            hash_bits = np.tensordot(to_matrix(batch) - mean, normals, axes=1) > 0
            buckets = to_list_array(hash_bits @ 2 ** np.arange(hash_bits.shape[-1]))
            yield batch.drop_columns("profile").append_column("buckets", buckets)

    assignments = vectors.mapInArrow(
        assign_buckets, "market string, source_id string, buckets array<long>"
    )
    return assignments.select(
        *INSTRUMENT_KEY, F.posexplode("buckets").alias("bucketing", "bucket")
    )


def _bucket_by_peers(
    top_peers: DataFrame, market_sizes: dict[str, int], hubs_per_bucket: float
) -> DataFrame:
    """Bucket each profile with its peers and reverse peers, in a single hash table."""
    bucket_counts = {
        market: math.ceil(size / hubs_per_bucket) + 1
        for market, size in market_sizes.items()
    }
    endpoints = F.array("source_id", "peer_id")
    neighborhoods = top_peers.withColumn("hub", F.explode(endpoints)).withColumn(
        "source_id", F.explode(endpoints)
    )
    bucket = F.pmod(F.xxhash64("hub"), lookup(F.col("market"), bucket_counts)).alias(
        "bucket"
    )
    return neighborhoods.select(
        *INSTRUMENT_KEY, F.lit(0).alias("bucketing"), bucket
    ).distinct()


def _rank_peers(candidates: DataFrame, peers: int) -> DataFrame:
    rank_window = Window.partitionBy(*INSTRUMENT_KEY).orderBy(
        F.desc("similarity"), "peer_id"
    )
    return (
        candidates.repartition(*INSTRUMENT_KEY)
        .groupBy(*INSTRUMENT_KEY, "peer_id")
        .agg(F.max("similarity").alias("similarity"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= peers)
        .select(*INSTRUMENT_KEY, "place", "peer_id", "similarity")
    )


def _mean_similarity(ranked: DataFrame, output_col: str) -> DataFrame:
    return ranked.groupBy(*INSTRUMENT_KEY).agg(F.avg("similarity").alias(output_col))


def _compute_loss_bounds(
    top_peers: DataFrame, ground_truth: DataFrame
) -> dict[str, float]:
    """Return the probes' mean similarity loss plus two standard errors for each market."""
    loss = F.col("best") - F.col("reached")
    probe_scores = _mean_similarity(
        top_peers.join(ground_truth, INSTRUMENT_KEY, "left_semi"), "reached"
    )
    upper_bound = F.avg(loss) + 2 * F.stddev_pop(loss) / F.sqrt(F.count("*"))
    return dict(
        probe_scores.join(ground_truth, INSTRUMENT_KEY)
        .groupBy("market")
        .agg(upper_bound)
        .collect()
    )


def _find_top_k_peers(queries: pa.Table, corpus: pa.Table, peers: int) -> pa.Table:
    """Return up to `peers + 1` nearest neighbors in `corpus` per query, excluding self-matches."""
    similarity = to_matrix(queries) @ to_matrix(corpus).T
    # Take one extra, since the best match may be the query profile itself.
    k = min(peers + 1, len(corpus))
    query_indices = np.repeat(np.arange(len(queries)), k)
    peer_indices = np.argpartition(similarity, -k, axis=1)[:, -k:].ravel()
    candidates = pa.table(
        {
            "market": queries["market"].take(query_indices),
            "source_id": queries["source_id"].take(query_indices),
            "peer_id": corpus["source_id"].take(peer_indices),
            "similarity": similarity[query_indices, peer_indices],
        }
    )
    return candidates.filter(
        pc.not_equal(candidates["source_id"], candidates["peer_id"])
    )
