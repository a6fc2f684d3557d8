"""Reports that run the corpus operators on a directory of tables, as `query(spark, data_dir)`.

Large operator outputs are reported as digests so that runs can be compared.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import bpe, neighbours
from daybook.llm.decontamination import mark_contamination
from daybook.llm.language_id import identify_language, train_language_model
from daybook.llm.near_duplicates import group_near_duplicates
from daybook.llm.shard_tree import (
    read_shards,
    build_uniform_tree,
    assign_shard,
    write_shards,
)
from daybook.llm.site_templates import remove_templates
from daybook.llm.suffix_dedup import find_repeats, remove_spans
from daybook.llm.support.columns import total_span_length
from daybook.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from daybook.runtime import new_scratch_path
from daybook.sources.tables import table_path

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of `documents`, `benchmark`, `pages`, `embeddings` or `conversations`."""
    return spark.read.parquet(table_path(data_dir, table_name))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, and which items it matches."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return mark_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'doc' AS kind, doc_id AS id, text FROM documents
          UNION ALL SELECT 'item', item_id, text FROM benchmark)),
words AS (
    SELECT kind, id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS start
    FROM texts),
runs AS (
    SELECT kind, id, n, start, list(word) OVER (
        PARTITION BY kind, id ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM words WHERE kind = 'doc'),
windows AS (
    SELECT id AS item_id, words[start:start + 12] AS run
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 11, 2))) AS start FROM texts
          WHERE kind = 'item' AND len(words) > 0)),
hits AS (
    SELECT id, item_id, unnest(range(start, start + width)) AS word
    FROM (SELECT id, start, width, run[1:width] AS run
          FROM runs, (SELECT DISTINCT len(run) AS width FROM windows) WHERE start + width <= n)
    JOIN windows USING (run)),
totals AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM hits GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * totals.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN totals USING (id) WHERE kind = 'doc'"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing site templates and other boilerplate."""
    pages = read_corpus_table(spark, data_dir, "pages")
    n_chars = F.length("text").cast("long").alias("n_chars")
    extracted = remove_templates(pages)
    return extracted.select("page_id", "url", "text", n_chars, "n_template_subtrees")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    vocabulary = bpe.load_vocabulary()
    return bpe.encode(docs, vocabulary, packed=True, decoded="decoded").select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with word-bigram Jaccard similarity >= 0.8 and flag which ones to keep."""
    groups = group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=2
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using `URL_RULES`, falling back to models trained on them."""
    classified = classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the `k` nearest neighbours of each embedding whose id is divisible by `query_every`."""
    vectors = neighbours.select_valid_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )
    index = neighbours.build_index(vectors)
    queries = index.rows.filter(F.col("id") % query_every == 0).select("id", "vector")
    results = neighbours.search(
        index, queries, k, neighbours.estimate_probes_for_recall(index, queries, k)
    )
    return results.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's bytes in repeated 200-byte substrings, and a digest of the rest."""
    return find_repeats(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        total_span_length(F.col("repeats")).alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2(remove_spans(F.col("text"), "repeats"), 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding 20% of them out of training for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    predictions = identify_language(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to eight shards and report each one's shard before and after adding a ninth.

    Eight shards fill two regions, so the ninth starts a new region and rows only move to it.
    """
    path = new_scratch_path(spark, "shards")
    text = F.coalesce("text", F.lit(""))
    write_shards(
        read_corpus_table(spark, data_dir, "documents"), build_uniform_tree(8), path
    )
    return read_shards(spark, path).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        assign_shard("doc_id", build_uniform_tree(9)).alias("grown_shard"),
    )
