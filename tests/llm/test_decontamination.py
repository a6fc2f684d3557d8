"""Test that winnowing finds exactly the same n-gram matches as a brute-force search."""

import random
import re

from pyspark.sql import functions as F

from daybook.llm.decontamination import (
    drop_contaminated,
    mark_contamination,
    winnow,
    tokenize_words,
)
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import assert_columns_preserved, make_documents_df, generate_text

ITEM_SCHEMA = "item_id long, text string"


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(text: str | None, items: list[tuple]) -> tuple:
    doc_words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item)) for item_id, item in items if split_words(item)
    ):
        width = min(13, len(item_words))
        ngrams = {
            tuple(item_words[i : i + width]) for i in range(len(item_words) - width + 1)
        }
        for i in range(len(doc_words)):
            if tuple(doc_words[i : i + width]) in ngrams:
                hit_positions.update(range(i, i + width))
                matched_ids.add(item_id)
    return (
        len(doc_words),
        len(hit_positions),
        sorted(matched_ids - {None}),
        bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words),
    )


def assert_equals_brute_force(spark) -> None:
    rng = random.Random(1)
    items = list(
        enumerate(generate_text(rng, size, "south") for size in (40, 14, 13, 12, 7))
    )
    items += [
        (5, "Solo"),
        (6, "two WÖRDS"),
        (7, "la " * 20),
        (8, "?!"),
        (9, None),
        items[0],
    ]
    items += [(None, generate_text(rng, 15, "east")), (10, items[0][1])]
    texts = [
        None,
        "",
        "...",
        "SOLO!",
        "two wörds",
        "Two,WÖRDS",
        "la " * 12,
        "la " * 13 + "x la",
    ]
    for _, item in items * 4:
        excerpt = (item or "").split()[rng.randint(0, 2) :][
            : rng.choice([12, 13, 14, 99])
        ]
        prefix, suffix = (
            generate_text(rng, rng.choice([0, 1, 5, 200])) for _ in range(2)
        )
        texts.append(
            " ".join([prefix, rng.choice([" ", ", ", "_\n"]).join(excerpt), suffix])
        )
    texts.append(f"{generate_text(rng, 30_000)} {items[2][1]}")
    rows = [
        *enumerate(texts),
        (None, items[1][1]),
        (None, "clean"),
        (3, "SOLO!"),
        (3, "other"),
    ]

    colliding_columns = "id_hash", "found", "hits", "words", "a.b"
    docs_df = make_documents_df(spark, rows, "n_hit", *colliding_columns)
    marked_rows = mark_contamination(
        docs_df, spark.createDataFrame(items, ITEM_SCHEMA)
    ).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in marked_rows
    ]
    assert_same_rows(
        actual,
        [(doc_id, *brute_force_contamination(text, items)) for doc_id, text in rows],
    )
    assert_columns_preserved(marked_rows, *colliding_columns)


def test_matches_brute_force_on_edge_cases_and_short_items(spark):
    assert_equals_brute_force(spark)


def test_matches_brute_force_when_benchmark_is_too_large_to_broadcast(
    spark, as_if_large
):
    assert_equals_brute_force(spark)


def test_five_percent_contamination_threshold_is_inclusive(spark):
    rng = random.Random(2)
    item = generate_text(rng, 13, "south")
    rows = [
        (1, f"{item} {generate_text(rng, 247)}"),
        (2, f"{generate_text(rng, 248)} {item}"),
        (3, None),
    ]
    docs_df = make_documents_df(spark, rows, "contaminated")
    items_df = spark.createDataFrame([(1, item)], ITEM_SCHEMA)
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns and collect_sorted_rows(
        clean_df, "doc_id"
    ) == [(2,), (3,)]
    spans = collect_sorted_rows(
        mark_contamination(docs_df, items_df), "doc_id", "hit_spans"
    )
    assert spans == [(1, [(0, 13)]), (2, [(248, 261)]), (3, [])]


def test_winnowing_covers_every_window_with_few_fingerprints(spark):
    docs_df = make_documents_df(spark, [(1, generate_text(random.Random(3), 3012))])
    runs = docs_df.select(F.inline(winnow(tokenize_words("text"), 13))).collect()
    assert [i for run in runs for i in range(run.first, run.last + 1)] == list(
        range(3000)
    )
    assert len(runs) < 1000


def test_empty_tables(spark):
    no_items_df, one_item_df = (
        spark.createDataFrame(items, ITEM_SCHEMA) for items in ([], [(1, "a")])
    )
    marked_df = mark_contamination(make_documents_df(spark, [(1, "a b")]), no_items_df)
    assert collect_sorted_rows(marked_df, "n_words", "n_hit", "contaminated") == [
        (2, 0, False)
    ]
    assert mark_contamination(make_documents_df(spark, []), one_item_df).collect() == []
