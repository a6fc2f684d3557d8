"""Tests for approximate nearest neighbour search over learned partitions, against brute force."""

import math

import numpy as np
import pytest

from daybook.llm import neighbours
from daybook.llm.neighbours import (
    build_index,
    estimate_probes_for_recall,
    search,
    select_valid_vectors,
)
from daybook.llm.router import MAX_IMBALANCE, partition_graph, build_knn_graph
from tests.comparing import assert_same_rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def generate_clustered_vectors(num_vectors: int, num_clusters: int) -> np.ndarray:
    rng = np.random.default_rng(num_clusters)
    centroids = rng.standard_normal((num_clusters, 24))
    return centroids[np.arange(num_vectors) % num_clusters] + 0.4 * rng.standard_normal(
        (num_vectors, 24)
    )


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@pytest.mark.parametrize(
    "clusters, most_probes", [(40, 3), (3000, 24)], ids=["clustered", "noise"]
)
def test_search_meets_target_recall_on_held_out_queries(spark, clusters, most_probes):
    matrix = generate_clustered_vectors(3000, clusters)
    vectors_df = select_valid_vectors(
        spark.createDataFrame(enumerate(matrix.tolist()), EMBEDDING_SCHEMA)
    )
    index = build_index(vectors_df, partitions=32, sample_rows=1500)
    probes = estimate_probes_for_recall(index, vectors_df.where("id % 11 = 1"), 5)
    actual = search(index, vectors_df.where("id % 11 = 0"), 5, probes).collect()

    similarities = l2_normalize(matrix) @ l2_normalize(matrix).T - 3 * np.eye(3000)
    query_ids = range(0, 3000, 11)
    expected = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in np.argsort(-similarities[query_id])[:5]
    }
    assert (
        index.rows.count() == 3000
        and probes <= most_probes
        and len(actual) == len(expected)
    )
    assert len({(row.query_id, row.id) for row in actual} & expected) >= 0.9 * len(
        expected
    )
    assert all(
        math.isclose(row.score, similarities[row.query_id, row.id]) for row in actual
    )


def test_graph_partitions_are_balanced_with_low_edge_cut():
    graph = build_knn_graph(l2_normalize(generate_clustered_vectors(2000, 50)))
    partition_ids = partition_graph(graph, 10, np.random.default_rng(0))
    assert np.bincount(partition_ids).max() <= math.ceil((1 + MAX_IMBALANCE) * 200)
    assert (partition_ids[graph] == partition_ids[:, None]).mean() > 0.9


def test_duplicate_vectors_across_blocks_break_ties_by_smallest_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "ROWS_PER_BLOCK", 16)
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 8)
    matrix = generate_clustered_vectors(300, 5)
    matrix[::3] = matrix[0]
    vectors_df = select_valid_vectors(
        spark.createDataFrame(enumerate(matrix.tolist()), EMBEDDING_SCHEMA)
    )
    result_df = search(
        build_index(vectors_df), vectors_df.where("id % 3 = 0"), 2, probes=1
    )
    expected = [
        (query_id, rank, vec_id)
        for query_id in range(0, 300, 3)
        for rank, vec_id in enumerate(
            [vec_id for vec_id in (0, 3, 6) if vec_id != query_id][:2], 1
        )
    ]
    assert_same_rows(result_df.select("query_id", "rank", "id").collect(), expected)
    candidate_files = [path for path in result_df.inputFiles() if "contenders" in path]
    assert spark.read.parquet(*candidate_files).count() == 200 + 3


def test_search_probes_more_partitions_until_enough_candidates(spark):
    matrix = generate_clustered_vectors(200, 20)
    vectors_df = select_valid_vectors(
        spark.createDataFrame(enumerate(matrix.tolist()), EMBEDDING_SCHEMA)
    )
    result_pdf = search(build_index(vectors_df), vectors_df, 30, probes=1).toPandas()
    assert result_pdf.groupby("query_id").id.nunique().tolist() == [30] * 200
    assert 1 < result_pdf.probe.max() < 10


def test_search_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [(1, [3.0, 4.0]), (1, [3.0, 4.0]), (2, [1e300, 0.0]), (3, [0.0, -1e-300])]
    rows += [(None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    embeddings_df = spark.createDataFrame(rows, EMBEDDING_SCHEMA).selectExpr(
        "*", "'own' AS id", "0 AS vector"
    )
    vectors_df = select_valid_vectors(embeddings_df)
    result_df = search(
        build_index(vectors_df), vectors_df.where("id NOT IN (2, 3)"), 5, probes=1
    )
    assert_same_rows(
        result_df.drop("probe").collect(), [(1, 1, 2, 0.6), (1, 2, 3, -0.8)]
    )


def test_empty_input_returns_no_rows(spark):
    vectors_df = select_valid_vectors(spark.createDataFrame([], EMBEDDING_SCHEMA))
    index = build_index(vectors_df)
    assert (
        search(
            index, vectors_df, 5, estimate_probes_for_recall(index, vectors_df, 5)
        ).collect()
        == []
    )
