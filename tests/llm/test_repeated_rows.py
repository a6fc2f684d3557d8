"""Tests that duplicate rows are collapsed for search, salted across tasks, and all get a result."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from daybook.llm.decontamination import mark_contamination
from daybook.llm.suffix_dedup import find_repeats
from daybook.llm.support.joins import shuffled_join
from daybook.llm.support.repeated_rows import deduplicate_keyed_texts, salt_source
from daybook.llm.support.scratch import Scratch
from daybook.runtime import setting
from tests.llm.corpora import make_documents_df, generate_text


@pytest.mark.parametrize("large", [False, True])
def test_deduplicates_only_rows_with_same_id_and_text(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rows = (
        [(None, "a")] * 500
        + [(None, "b"), (1, "c"), (2, "c"), (3, "c")]
        + [(4, None)] * 3
    )
    with Scratch(spark, "test") as scratch:
        actual = deduplicate_keyed_texts(
            make_documents_df(spark, rows, "copy"), "doc_id", "text", 2, scratch
        ).collect()
    assert Counter(row.text for row in actual) == {"a": 2, "b": 1, "c": 3, None: 2}


def test_salted_join_spreads_duplicate_rows_across_partitions(spark, as_if_large):
    duplicates_df = spark.range(0, 3200, numPartitions=32).selectExpr(
        "id % 1 AS key", "NULL AS doc_id"
    )
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        joined_df = shuffled_join(
            duplicates_df, spark.range(1).toDF("key"), ["key"], salt_source("doc_id")
        )
        partition_sizes = Counter(
            row[0] for row in joined_df.select(F.spark_partition_id()).collect()
        )
    assert partition_sizes.total() == 3200 and max(partition_sizes.values()) <= 1600


def test_every_duplicate_with_null_id_gets_a_result(spark):
    rng = random.Random(1)
    benchmark_text = generate_text(rng, 13, "south")
    unique_text = generate_text(rng, 100)
    duplicate_text = f"{generate_text(rng, 100)} {benchmark_text}"
    docs_df = make_documents_df(
        spark, [(None, duplicate_text)] * 3000 + [(None, unique_text)]
    )
    benchmark_df = spark.createDataFrame(
        [(1, benchmark_text)], "item_id long, text string"
    )
    hits = mark_contamination(docs_df, benchmark_df).select("text", "n_hit").collect()
    assert Counter(map(tuple, hits)) == {
        (duplicate_text, 13): 3000,
        (unique_text, 0): 1,
    }
    repeats = Counter(
        (row.text, *map(tuple, row.repeats)) for row in find_repeats(docs_df).collect()
    )
    assert repeats == {
        (duplicate_text, (0, len(duplicate_text.encode()))): 3000,
        (unique_text,): 1,
    }
