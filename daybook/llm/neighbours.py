"""Approximate nearest-neighbour search by cosine similarity over learned partitions.

A router (see `router`) is fitted on a bounded sample and assigns each row to one partition. Each
query probes its most probable partitions, whose rows are reranked exactly. The number of probes is
tuned by measuring recall against brute force, so unstructured data costs runtime, not accuracy.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.router import Router, fit_router
from daybook.llm.support.scratch import Scratch, materialize_result
from daybook.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Approximate number of a partition's rows, and of the queries probing it, that a task holds.
ROWS_PER_BLOCK = 2048
QUERIES_PER_BLOCK = 1024

# Rounding error in a matrix product varies by position, but stays well below this tolerance.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class VectorIndex:
    """All valid vectors with their `id` and `partition`, plus the router that partitioned them."""

    router: Router
    rows: DataFrame


def select_valid_vectors(
    df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Return the integer `id` and `vector` of each row that can be indexed or used as a query.

    Drops rows with a null id, and vectors that are null, empty, all zero or contain a null or
    non-finite component. Duplicate ids keep their minimum vector. Other columns are ignored.
    """
    vector = F.col(vector_column).cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    valid_df = df.filter(
        F.col(id_column).isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    valid_df = valid_df.select(
        F.col(id_column).cast("long").alias("id"), vector.alias("vector")
    )
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def build_index(
    vectors: DataFrame, partitions: int = 128, sample_rows: int = 8192
) -> VectorIndex:
    """Index the output of `select_valid_vectors`, fitting the router on up to `sample_rows` rows.

    Only vectors with the most common dimensionality are indexed. Empty input gives an empty index.
    """
    with Scratch(vectors.sparkSession, "vector-index") as scratch:
        vectors = scratch.table(vectors, "vectors")
        dimensions = vectors.agg(F.mode(F.size("vector"), True)).first()[0] or 1
        vectors = vectors.filter(F.size("vector") == dimensions)
        sample = _to_scaled_matrix(
            _sample_vectors(vectors, sample_rows).toArrow()["vector"], dimensions
        )
        router = fit_router(_l2_normalize(sample), partitions)
        partitioned = vectors.withColumn("partition", _predict_partition(router))
        return VectorIndex(router, materialize_result(partitioned, "vector-index"))


def estimate_probes_for_recall(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    sample_rows: int = 256,
) -> int:
    """Estimate the minimum number of partitions to probe to reach the target `recall` at `k`.

    Recall is measured on up to `sample_rows` queries against a brute-force search of all rows.
    """
    ground_truth = search(
        index, _sample_vectors(queries, sample_rows), k, index.router.partitions
    )
    probe_ranks = sorted(row.probe for row in ground_truth.select("probe").collect())
    return probe_ranks[math.ceil(recall * len(probe_ranks)) - 1] if probe_ranks else 1


def search(index: VectorIndex, queries: DataFrame, k: int, probes: int) -> DataFrame:
    """Return the `k` nearest rows for each query, searching its top `probes` partitions.

    `queries` must be in the format returned by `select_valid_vectors`. The output columns are
    `query_id`, `rank` (1-based), `id`, `score` (double-precision cosine similarity) and `probe`
    (1-based rank of the row's partition for that query). Ties are broken by smaller id, and a
    query never matches its own id.

    Additional partitions are probed if needed, so each query gets `k` rows, or all rows of a
    smaller index. Queries whose dimensionality differs from the index's return no rows.
    """
    router = index.router
    index_rows = materialize_result(
        _limit_duplicate_vectors(index.rows, k), "contenders"
    )
    partition_sizes = _count_rows_per_partition(index_rows, router)
    queries = queries.filter(F.size("vector") == router.dimensions)
    routed_queries = queries.withColumn(
        "routes", _select_probe_partitions(router, probes, partition_sizes, k)
    )
    routed_queries = materialize_result(routed_queries, "queries")
    query_probes = routed_queries.select(
        "id", "vector", F.posexplode("routes").alias("probe", "partition")
    )

    num_row_blocks = _count_partition_blocks(partition_sizes, ROWS_PER_BLOCK)
    num_query_blocks = _count_partition_blocks(
        _count_rows_per_partition(query_probes, router), QUERIES_PER_BLOCK
    )
    group_keys = "partition", "row_block", "query_block"
    index_rows = _replicate_to_block_pairs(
        index_rows, "row_block", num_row_blocks, "query_block", num_query_blocks
    )
    query_probes = _replicate_to_block_pairs(
        query_probes, "query_block", num_query_blocks, "row_block", num_row_blocks
    )
    block_pairs = query_probes.groupBy(*group_keys).cogroup(
        index_rows.groupBy(*group_keys)
    )
    schema = "query_id long, id long, score double, probe int"
    candidates = block_pairs.applyInArrow(
        lambda query_block, row_block: _rerank(query_block, row_block, k), schema
    )

    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = candidates.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score", "probe"
    )


def _sample_vectors(vectors: DataFrame, size: int) -> DataFrame:
    """Return a deterministic sample of up to `size` rows, independent of input partitioning."""
    id_hash = F.xxhash64("id")
    sampling_modulus = max(vectors.count() // (2 * size), 1)
    return (
        vectors.filter(F.pmod(id_hash, F.lit(sampling_modulus)) == 0)
        .orderBy(id_hash)
        .limit(size)
    )


def _limit_duplicate_vectors(df: DataFrame, k: int) -> DataFrame:
    """Keep only the `k + 1` smallest ids for each distinct vector.

    Identical vectors tie, so only their `k` smallest ids can rank in a query's top `k`, plus one
    more in case the query's own id is excluded. This bounds the per-query cost of large duplicate
    groups. Spark applies the window limit both before and after the shuffle, so no task receives
    the whole group.
    """
    duplicate_rank = F.row_number().over(
        Window.partitionBy("partition", "vector").orderBy("id")
    )
    return (
        df.withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= k + 1)
        .drop("copy")
    )


def _predict_partition(router: Router) -> Column:
    def route(vectors: pa.Array) -> pa.Array:
        return pa.array(
            router.route(_l2_normalize(_to_scaled_matrix(vectors, router.dimensions)))[
                :, 0
            ]
        )

    return F.arrow_udf(route, "int")("vector")


def _select_probe_partitions(
    router: Router, probes: int, partition_sizes: np.ndarray, k: int
) -> Column:
    """Select each query's top `probes` partitions, or more if needed to cover `k` other rows."""

    def route(vectors: pa.Array) -> pa.Array:
        ranked_partitions = router.route(
            _l2_normalize(_to_scaled_matrix(vectors, router.dimensions))
        )
        probe_mask = (
            partition_sizes[ranked_partitions].cumsum(axis=1)
            - partition_sizes[ranked_partitions]
            <= k
        )
        probe_mask[:, :probes] = True
        return pa.ListArray.from_arrays(
            np.append(0, probe_mask.sum(axis=1).cumsum()), ranked_partitions[probe_mask]
        )

    return F.arrow_udf(route, "array<int>")("vector")


def _count_rows_per_partition(df: DataFrame, router: Router) -> np.ndarray:
    counts = dict(df.groupBy("partition").count().collect())
    return np.array(
        [counts.get(partition, 0) for partition in range(router.partitions)], np.int64
    )


def _count_partition_blocks(partition_sizes: np.ndarray, block_size: int) -> Column:
    """Return a column with the number of blocks in each row's partition."""
    return F.lit(np.ceil(partition_sizes / block_size).astype(np.int64))[
        F.col("partition")
    ]


def _replicate_to_block_pairs(
    df: DataFrame,
    block_column: str,
    num_blocks: Column,
    other: str,
    num_other_blocks: Column,
) -> DataFrame:
    """Hash each row into one block on its own side and replicate it across all `other` blocks."""
    df = df.filter(num_other_blocks > 0).withColumn(
        block_column, F.pmod(F.xxhash64("id", "partition"), num_blocks)
    )
    return df.withColumn(other, F.explode(F.sequence(F.lit(0), num_other_blocks - 1)))


def _rerank(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return the top `k` rows by cosine similarity for each query in one block pair."""
    query_indices = [np.zeros(0, int)]
    ids = [np.zeros(0, np.int64)]
    scores = [np.zeros(0)]
    if len(queries) and len(rows):
        dimensions = len(rows["vector"][0])
        row_ids = rows["id"].to_numpy()
        query_matrix = _to_scaled_matrix(queries["vector"], dimensions)
        row_matrix = _to_scaled_matrix(rows["vector"], dimensions)
        query_norms = _l2_norms(query_matrix)
        row_norms = _l2_norms(row_matrix)
        approx_scores = _l2_normalize(query_matrix) @ _l2_normalize(row_matrix).T
        approx_scores[queries["id"].to_numpy()[:, None] == row_ids] = -np.inf
        kth = min(k, len(rows))
        cutoffs = np.partition(approx_scores, -kth)[:, -kth] - _ROUNDING_TOLERANCE
        for query_index, cutoff in enumerate(cutoffs):
            # Rescore row by row so that identical vectors get the same score at any position.
            candidates = np.flatnonzero(approx_scores[query_index] > cutoff)
            dot_products = (row_matrix[candidates] * query_matrix[query_index]).sum(
                axis=1
            )
            cosines = dot_products / (row_norms[candidates] * query_norms[query_index])
            top_k = np.lexsort((row_ids[candidates], -cosines))[:k]
            query_indices.append(np.full(len(top_k), query_index))
            ids.append(row_ids[candidates[top_k]])
            scores.append(cosines[top_k])
    query_indices = np.concatenate(query_indices)
    return pa.table(
        {
            "query_id": queries["id"].to_numpy()[query_indices],
            "id": np.concatenate(ids),
            "score": np.concatenate(scores),
            "probe": queries["probe"].to_numpy()[query_indices] + 1,
        }
    )


def _to_scaled_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Stack vectors into a matrix, scaling each row by a power of two.

    The scaling is exact and prevents overflow or underflow when computing norms.
    """
    matrix = np.asarray(pc.list_flatten(vectors), np.float64).reshape(-1, dimensions)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt((matrix * matrix).sum(axis=1))


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / _l2_norms(matrix)[:, None]
