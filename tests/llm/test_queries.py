"""Tests for the report queries on sample tables, against Python or SQL reference results."""

import hashlib
import html
import os
import re
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from daybook.llm import bpe, queries
from daybook.sources.tables import table_path
from tests.comparing import assert_same_rows, collect_sorted_rows, sample_dir
from tests.llm.test_near_duplicates import brute_force_near_duplicates
from tests.llm.test_suffix_dedup import brute_force_repeated_spans


@pytest.fixture(scope="module")
def data_dir() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="module")
def docs(data_dir) -> list[tuple]:
    docs_pdf = pd.read_parquet(table_path(data_dir, "documents"))
    return list(zip(docs_pdf.doc_id, docs_pdf.text))


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_benchmark_overlap_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    connection = duckdb.connect()
    for table_name in "documents", "benchmark":
        connection.sql(
            f"CREATE VIEW {table_name} AS FROM '{table_path(data_dir, table_name)}'"
        )
    actual = queries.benchmark_overlap(spark, data_dir).collect()
    assert_same_rows(actual, connection.sql(queries.BENCHMARK_OVERLAP_SQL).fetchall())
    assert any(row.contaminated for row in actual)


def test_page_texts_match_article_text_blocks(spark):
    data_dir = sample_dir("sf0.01")
    rows_by_page_id = {
        row.page_id: row for row in queries.page_texts(spark, data_dir).collect()
    }
    for page in pd.read_parquet(table_path(data_dir, "pages")).itertuples():
        article = re.search("(?s)<article>(.*)</article>", page.html)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert rows_by_page_id[page.page_id][1:4] == (page.url, text, len(text))
    removed_counts = [
        row.n_template_subtrees
        for row in rows_by_page_id.values()
        if row.n_template_subtrees
    ]
    assert (len(removed_counts), sum(removed_counts)) == (12, 18)


def test_token_digests_match_reference_tokenizer(spark, data_dir, docs):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY_FILE)
    )
    token_ids = {
        doc_id: np.array(tokenizer.encode(text).ids, "<u4") for doc_id, text in docs
    }
    expected = [
        (
            doc_id,
            len(token_ids[doc_id]),
            sha256(token_ids[doc_id].tobytes()),
            sha256(text.encode()),
        )
        for doc_id, text in docs
    ]
    assert_same_rows(queries.token_round_trip(spark, data_dir).collect(), expected)


def test_near_duplicate_groups_match_brute_force(spark, data_dir, docs):
    actual = queries.near_duplicate_groups(spark, data_dir).collect()
    assert_same_rows(actual, brute_force_near_duplicates(docs, width=2))


def test_repeated_bytes_match_brute_force(spark, data_dir, docs):
    byte_lengths = {doc_id: len(text.encode()) for doc_id, text in docs}
    expected = [
        (
            doc_id,
            byte_lengths[doc_id],
            byte_lengths[doc_id] - len(remaining),
            len(spans),
            sha256(remaining),
        )
        for doc_id, spans, remaining in brute_force_repeated_spans(docs, 200)
    ]
    assert_same_rows(queries.repeated_bytes(spark, data_dir).collect(), expected)


def test_url_block_probabilities_agree_with_verdicts(spark):
    verdicts_pdf = queries.url_verdicts(spark, sample_dir("sf0.1")).toPandas()
    matched_pdf = verdicts_pdf[verdicts_pdf.rule.notna()]
    unmatched_pdf = verdicts_pdf[verdicts_pdf.rule.isna()]
    assert (
        (matched_pdf.block_probability > 0.5) == (matched_pdf.verdict == "block")
    ).mean() > 0.85
    assert (
        (unmatched_pdf.block_probability > 0.5) == (unmatched_pdf.verdict == "block")
    ).all()


def test_nearest_embeddings_meet_target_recall(spark, data_dir):
    embeddings_pdf = pd.read_parquet(table_path(data_dir, "embeddings")).set_index(
        "vec_id"
    )
    matrix = np.stack(embeddings_pdf.embedding).astype(float)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    similarities = pd.DataFrame(
        matrix @ matrix.T, embeddings_pdf.index, embeddings_pdf.index
    )
    query_ids = embeddings_pdf.index[embeddings_pdf.index % 50 == 0]
    expected = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in similarities[query_id].drop(query_id).nlargest(5).index
    }
    actual = set(
        collect_sorted_rows(
            queries.nearest_embeddings(spark, data_dir), "query_id", "vec_id"
        )
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_language_predictions_are_accurate_on_held_out_documents(spark):
    data_dir = sample_dir("sf0.01")
    labels_pdf = pd.read_parquet(table_path(data_dir, "documents"))
    result_pdf = (
        queries.document_languages(spark, data_dir).toPandas().merge(labels_pdf)
    )
    assert list(result_pdf.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in result_pdf.doc_id
    ]
    assert (result_pdf.lang_pred == result_pdf.lang)[result_pdf.held_out].mean() >= 0.95


def test_document_shards_are_complete_and_rebalance_only_to_new_shard(
    spark, data_dir, docs
):
    actual = queries.document_shards(spark, data_dir).collect()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "key")
        for doc_id, text in docs
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    assert {row.shard for row in actual} == set(range(8))
    assert {row.grown_shard for row in actual if row.grown_shard != row.shard} == {8}
