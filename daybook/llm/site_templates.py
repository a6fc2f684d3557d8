"""Extract the main text of web pages by removing each site's template.

The subtrees of every page are hashed, and Spark counts how many of a host's pages contain each one.
Subtrees found on several pages are boilerplate (menus, footers, notices) regardless of their markup,
and are removed. A host can have any number of them, so each page is joined only with those it contains.
"""

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.page_layout import PageLayout
from daybook.llm.support.columns import (
    alias_columns,
    unique_column_name,
    url_host,
    with_struct_fields,
)
from daybook.llm.support.joins import enrich_with_lookup, shuffled_join
from daybook.llm.support.repeated_rows import salt_source
from daybook.llm.support.scratch import Scratch, materialize_result
from daybook.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_PAGES = 3


def learn_templates(
    pages: DataFrame,
    min_pages: int = MIN_PAGES,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each (`host`, `subtree`) pair that occurs on at least `min_pages` of the host's pages.

    The threshold is independent of the host's size, so all of its layouts and editions are detected.
    Pages with the same main text count once, so duplicate pages or rows do not cause an article to
    be classified as template. Pages without a host are excluded.
    """
    with Scratch(pages.sparkSession, "site-templates") as scratch:
        occurrences = _extract_subtree_occurrences(
            pages, url_column, html_column, scratch
        )
        return materialize_result(
            _find_frequent_subtrees(occurrences, min_pages), "templates"
        )


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Add each page's main `text` and `n_template_subtrees`, the number of subtrees removed.

    Removes the host's template and any boilerplate identified by the page's own markup (see
    `page_layout`). Character references are decoded, whitespace within a block is collapsed to a
    single space, and blocks are joined with newlines.

    Null or empty HTML produces empty text, and malformed or very long HTML is parsed in full. A
    page with a null URL or an unknown host has no template. All rows are preserved, including
    duplicates. Existing columns with the output names are overwritten, and empty input produces
    empty output.
    """
    with Scratch(pages.sparkSession, "site-templates") as scratch:
        occurrences = _extract_subtree_occurrences(
            pages, url_column, html_column, scratch
        )
        return _with_main_text(
            pages, _match_templates(occurrences, templates), url_column, html_column
        )


def remove_templates(
    pages: DataFrame,
    min_pages: int = MIN_PAGES,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Apply `learn_templates` and `extract_main_text` to the same pages, hashing them only once."""
    with Scratch(pages.sparkSession, "site-templates") as scratch:
        occurrences = _extract_subtree_occurrences(
            pages, url_column, html_column, scratch
        )
        matches = _match_templates(
            occurrences, _find_frequent_subtrees(occurrences, min_pages)
        )
        return _with_main_text(pages, matches, url_column, html_column)


def _page_key(url_column: str, html_column: str) -> dict[str, Column]:
    """Build the join key for a page.

    Collisions are harmless: colliding pages share matches, which are all template on that host.
    """
    return {"host": url_host(F.col(url_column)), "html_hash": F.xxhash64(html_column)}


def _extract_subtree_occurrences(
    pages: DataFrame, url_column: str, html_column: str, scratch: Scratch
) -> DataFrame:
    """Return one row per candidate template `subtree`, with its page's key and `text_hash`."""
    page_key = _page_key(url_column, html_column)
    keyed_pages = pages.select(
        *alias_columns(page_key), F.make_valid_utf8(html_column).alias("html")
    )
    hashed_pages = keyed_pages.filter(F.col("host") != "").mapInArrow(
        _hash_subtrees,
        "host string, html_hash long, text_hash long, subtrees array<long>",
    )
    hashed_pages = scratch.table(hashed_pages, "hashed")
    return hashed_pages.select(
        *page_key, "text_hash", F.explode("subtrees").alias("subtree")
    )


def _find_frequent_subtrees(occurrences: DataFrame, min_pages: int) -> DataFrame:
    counts = occurrences.groupBy("host", "subtree").agg(
        F.count_distinct("text_hash").alias("pages")
    )
    return counts.filter(F.col("pages") >= min_pages).drop("pages")


def _match_templates(occurrences: DataFrame, templates: DataFrame) -> DataFrame:
    """For each page key, collect the page's `subtrees` that match the host's template."""
    matched_subtrees = shuffled_join(
        occurrences, templates, ["host", "subtree"], salt_source("html_hash"), "semi"
    )
    matches = matched_subtrees.groupBy("host", "html_hash").agg(
        F.collect_set("subtree").alias("subtrees")
    )
    return materialize_result(matches, "template-matches")


def _with_main_text(
    pages: DataFrame, matches: DataFrame, url_column: str, html_column: str
) -> DataFrame:
    template_column = unique_column_name(pages, "template")

    def build_outputs(match: Column) -> dict[str, Column]:
        return {template_column: match.subtrees}

    page_key = _page_key(url_column, html_column)
    pages = enrich_with_lookup(
        pages, page_key, matches, build_outputs, salt_source(url_column), shuffled_join
    )
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    extract_udf = F.arrow_udf(
        _extract_text_batch, "text string, n_template_subtrees long"
    ).asNondeterministic()
    return with_struct_fields(
        pages, extract_udf(F.make_valid_utf8(html_column), template_column)
    ).drop(template_column)


def _hash_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        text_hashes, subtrees = [], []
        for html in batch["html"]:
            layout = PageLayout(html.as_py())
            text_hashes.append(
                xxhash.xxh3_64_intdigest(layout.main_text()[0].encode()) >> 1
            )
            subtrees.append(list(layout.template_candidates()))
        hashed_batch = batch.drop_columns("html").append_column(
            "text_hash", pa.array(text_hashes, pa.int64())
        )
        yield hashed_batch.append_column(
            "subtrees", pa.array(subtrees, pa.list_(pa.int64()))
        )


def _extract_text_batch(pages: pa.Array, templates: pa.Array) -> pa.Array:
    results = [
        PageLayout(html.as_py()).main_text(set(template.as_py() or ()))
        for html, template in zip(pages, templates)
    ]
    return pa.array(
        results, pa.struct({"text": pa.string(), "n_template_subtrees": pa.int64()})
    )
