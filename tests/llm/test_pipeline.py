"""End-to-end tests that each pipeline stage handles its target rows and preserves clean ones."""

import random
from pathlib import Path

from pyspark.sql import functions as F

import corpus_pipeline
from daybook.llm import bpe
from daybook.sources.tables import table_path
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    assert_columns_preserved,
    replace_random_words,
    generate_text,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
CONFLICTING_COLUMNS = "kept", "score", "repeats", "contaminated", "found", "prediction"


def write_corpus(
    spark, output_dir: Path, rows: list[tuple], benchmark_text: str
) -> str:
    docs_df = spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumn(
        "n_chars", F.lit(None).cast("long")
    )
    docs_df = docs_df.withColumns(
        dict.fromkeys(("n_tokens", *CONFLICTING_COLUMNS), F.lit("own"))
    )
    docs_df.write.parquet(table_path(output_dir, "documents"))
    benchmark_df = spark.createDataFrame(
        [(1, benchmark_text)], "item_id long, text string"
    )
    benchmark_df.write.parquet(table_path(output_dir, "benchmark"))
    return str(output_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(1)
    original = generate_text(rng, 300)
    shared_passage = generate_text(rng, 60)
    benchmark_text = generate_text(rng, 20)
    prefix_a = generate_text(rng, 100) + "1"
    prefix_b = generate_text(rng, 100) + "2"
    long_text = generate_text(rng, 50_000)
    clean_rows = [
        (doc_id, generate_text(rng, 80, "south"), "south") for doc_id in range(20, 30)
    ]
    clean_rows += [
        (1, original, "north"),
        (None, generate_text(rng, 50), None),
        (10, long_text, "north"),
    ]
    rows = [
        *clean_rows,
        clean_rows[0],
        (2, original, "north"),
        (3, replace_random_words(rng, original, 2), "north"),
        (4, prefix_a + shared_passage, "north"),
        (5, prefix_b + shared_passage, "north"),
        (6, f"{generate_text(rng, 50)} {benchmark_text}", "north"),
        (7, "12345 !!!", "north"),
        (8, "", "north"),
        (9, None, None),
    ]
    encoded_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows, benchmark_text)
    )
    actual = bpe.decode(encoded_df, bpe.load_vocabulary()).collect()
    assert_same_rows(
        [row[:3] for row in actual],
        [*clean_rows, (4, prefix_a, "north"), (5, prefix_b, "north")],
    )
    for row in actual:
        assert row.decoded == row.text and row.round_trip
        assert (row.n_chars, row.n_tokens) == (len(row.text), len(row.token_ids))
    assert_columns_preserved(actual, *CONFLICTING_COLUMNS)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], "item")).collect()
        == []
    )
