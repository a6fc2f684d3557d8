"""Tests that the shared utilities return complete results when splitting large or skewed inputs."""

import random
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from daybook.llm.support import components
from daybook.llm.support.batches import rebatch_by_key
from daybook.llm.support.columns import merge_spans
from daybook.llm.support.components import component_roots
from daybook.llm.support.joins import lookup
from daybook.llm.support.scratch import Scratch, materialize_result
from daybook.llm.support.tiles import link_within_groups
from daybook.runtime import setting
from tests.comparing import collect_sorted_rows


def test_lookup_salts_skewed_key_without_losing_rows(spark, as_if_large):
    join_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    skewed_df = spark.range(3000).select("id", join_key)
    lookup_df = spark.range(2000).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        joined_df = lookup(skewed_df, lookup_df, ["key"], "id", "left")
        result_pdf = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert sorted(result_pdf.id) == list(range(3000))
    assert (
        result_pdf.value.fillna(-1)
        == np.where(result_pdf.key < 2000, result_pdf.key * 2, -1)
    ).all()
    assert result_pdf.task.value_counts().max() < 750


def test_lookup_broadcasts_only_when_measured_size_is_small(spark, capsys):
    df = spark.range(10)
    for width, join_strategy in (10, "BroadcastHashJoin [id"), (
        4_000_000,
        "ShuffledHashJoin [id",
    ):
        lookup_df = df.withColumn(
            "texts", F.array(F.repeat(F.col("id").cast("string"), width))
        )
        lookup(df, lookup_df, ["id"], "id").explain()
        assert join_strategy in capsys.readouterr().out


def test_scratch_deletes_temp_tables_on_exit_and_keeps_materialized_results(spark):
    with Scratch(spark, "test") as scratch:
        temp_df = scratch.table(spark.range(3), "passing")
        temp_file = temp_df.inputFiles()[0]
        result_df = materialize_result(temp_df, "test")
    assert not Path(urlparse(temp_file).path).exists() and result_df.count() == 3


def test_merges_adjacent_and_nested_spans(spark):
    spans_df = spark.createDataFrame(
        [(9, 12), (0, 5), (1, 2), (5, 7), (9, 10)], "start int, stop int"
    )
    assert spans_df.agg(merge_spans("start", "stop")).first()[0] == [(0, 7), (9, 12)]


def test_rebatch_by_key_keeps_each_group_in_one_batch():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 2], [2], [2, 3, 3])]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, ["key"])] == [
        [1],
        [2, 2, 2],
        [3, 3],
    ]


def test_shuffled_chain_across_partitions_is_one_connected_component(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 8)
    chain = random.Random(1).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), (70, 71), (80, 80)]
    edges_df = spark.createDataFrame(edges, "node long, root long")
    coalescing_disabled = setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    with coalescing_disabled, Scratch(spark, "test") as scratch:
        roots = dict(component_roots(edges_df, scratch).collect())
    assert roots == dict.fromkeys(chain, 0) | {70: 70, 71: 70}


def test_dense_group_across_tiles_is_connected_with_linear_edge_count(spark):
    def make_match_all_predicate(tile):
        assert len(tile) < 200
        return lambda row, candidates: np.ones(len(candidates), bool)

    nodes_df = spark.range(3000).toDF("node")
    members_df = nodes_df.withColumns(
        {"group": F.lit(7).cast("long"), "load": F.lit(0.01)}
    )
    with Scratch(spark, "test") as scratch:
        edges_df = link_within_groups(
            members_df, nodes_df, make_match_all_predicate, scratch
        )
        assert edges_df.count() < 4000
        assert collect_sorted_rows(
            component_roots(edges_df, scratch).groupBy("root").count()
        ) == [(0, 3000)]
