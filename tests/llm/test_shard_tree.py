"""Tests that shard assignment follows weights and rebalances rows only where weights change."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from daybook.llm.shard_tree import (
    Shard,
    read_shards,
    build_uniform_tree,
    assign_shard,
    write_shards,
)
from daybook.runtime import setting
from tests.comparing import assert_same_rows
from tests.llm.corpora import assert_columns_preserved, make_documents_df


def compute_shard_assignments(
    spark, old_tree: list[Shard], new_tree: list[Shard]
) -> pd.DataFrame:
    columns = {
        "before": assign_shard("id", old_tree),
        "after": assign_shard("id", new_tree),
    }
    return spark.range(60_000).withColumns(columns).toPandas()


def test_assignment_is_proportional_to_weight_and_independent_of_shard_order(spark):
    tree = [Shard("a", "r", 5, 1), Shard("a", "r", 3, 2)]
    tree += [Shard("a", "s", 9, 3), Shard("b", "r", 0, 4)]
    assignments_pdf = compute_shard_assignments(
        spark, [*tree, Shard("c", "r", 1, 0)], tree[::-1]
    )
    fractions = assignments_pdf.before.value_counts(normalize=True).to_dict()
    assert fractions == pytest.approx({5: 0.1, 3: 0.2, 9: 0.3, 0: 0.4}, abs=0.01)
    assert (assignments_pdf.before == assignments_pdf.after).all()


def test_adding_shard_in_new_region_moves_only_its_share_of_rows(spark):
    moved_pdf = compute_shard_assignments(
        spark, build_uniform_tree(8), build_uniform_tree(9)
    ).query("before != after")
    assert set(moved_pdf.after) == {8} and len(moved_pdf) == pytest.approx(
        60_000 / 9, rel=0.05
    )


def test_reweighting_within_rack_moves_rows_only_within_that_rack(spark):
    first, second, *others = tree = build_uniform_tree(8)
    reweighted_tree = [first._replace(weight=1.5), second._replace(weight=0.5), *others]
    moved_pdf = compute_shard_assignments(spark, tree, reweighted_tree).query(
        "before != after"
    )
    assert set(zip(moved_pdf.before, moved_pdf.after)) == {(1, 0)}


def test_increasing_shard_weight_moves_rows_only_into_its_region(spark):
    first, *others = tree = build_uniform_tree(12)
    moved_pdf = compute_shard_assignments(
        spark, tree, [first._replace(weight=3), *others]
    ).query("before != after")
    assert set(moved_pdf.after) == {0, 1, 2, 3}


def test_written_shards_contain_all_rows_in_contiguous_slots(spark, tmp_path):
    rows = [(doc_id, "text") for doc_id in range(600)] + [
        (7, f"hot {n}") for n in range(400)
    ]
    rows += [(None, None), (None, ""), (1, "text"), (2, "long " * 400_000)]
    docs_df = make_documents_df(spark, rows, "shard", "slot", "piece", "group", "a.b")
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        write_shards(docs_df, build_uniform_tree(3), str(tmp_path))
    shards_df = read_shards(spark, str(tmp_path))
    actual = (
        shards_df.withColumn("own", assign_shard("doc_id", build_uniform_tree(3)))
        .orderBy("slot")
        .collect()
    )

    assert_same_rows([(row.doc_id, row.text) for row in actual], rows)
    assert_columns_preserved(actual, "piece", "group", "a.b")
    for shard in range(3):
        shard_rows = [row for row in actual if row.shard == shard]
        assert [(row.own, row.slot) for row in shard_rows] == [
            (shard, slot) for slot in range(len(shard_rows))
        ]
        keys = [-1 if row.doc_id is None else row.doc_id for row in shard_rows]
        assert keys == sorted(keys)
    assert spark.read.parquet(f"{tmp_path}/pieces").agg(F.max("rows")).first()[0] < 250


def test_empty_input_writes_empty_shards(spark, tmp_path):
    write_shards(make_documents_df(spark, []), build_uniform_tree(8), str(tmp_path))
    shards_df = read_shards(spark, str(tmp_path))
    assert shards_df.collect() == [] and set(shards_df.columns) == {
        "doc_id",
        "text",
        "shard",
        "slot",
    }


@pytest.mark.parametrize(
    "tree", [[], [Shard("a", "r", 0, -1)], build_uniform_tree(2) * 2]
)
def test_invalid_tree_raises_value_error(spark, tree):
    with pytest.raises(ValueError):
        assign_shard("id", tree)
