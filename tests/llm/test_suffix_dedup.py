"""Tests that substring deduplication by prefix doubling matches brute-force window counting."""

import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daybook.llm import suffix_dedup
from daybook.llm.suffix_dedup import (
    choose_anchors,
    find_repeats,
    remove_repeats,
    remove_spans,
)
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    assert_columns_preserved,
    make_documents_df,
    replace_random_words,
    generate_text,
)


def brute_force_repeated_spans(rows: list[tuple], length: int) -> list[tuple]:
    encoded_texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        data[start : start + length]
        for data in encoded_texts
        for start in range(len(data))
    )
    results = []
    for (doc_id, _), data in zip(rows, encoded_texts):
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if window_counts[data[start : start + length]] > 1:
                repeat_mask[start : start + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", repeat_mask)]
        results.append(
            (
                doc_id,
                spans,
                bytes(
                    b for b, is_repeated in zip(data, repeat_mask) if not is_repeated
                ),
            )
        )
    return results


def assert_equals_brute_force(spark, length: int, seed_length: int | None) -> None:
    rng = random.Random(length)
    source = generate_text(rng, 3000, "east")
    passage = generate_text(rng, 70, "south")
    digits = "".join(rng.choices("0123456789", k=3 * length))
    exact_length = digits[:length]
    too_short = digits[length + 1 : 2 * length]
    split_text = digits[2 * length :]
    texts = [
        None,
        "",
        "tiny",
        "tiny",
        "a" * length,
        "b" * (length + 1),
        "xyz" * 300,
        source,
    ]
    texts += [
        f"<{exact_length}>",
        f"[{exact_length}]",
        f"<{too_short}>",
        f"[{too_short}]",
        split_text,
        split_text[:9],
        split_text[9:],
    ]
    texts += [
        f"{generate_text(rng, 20)}{passage}{generate_text(rng, 20)}" for _ in range(30)
    ]
    texts += [
        replace_random_words(rng, source[:3000], num_edits)
        for num_edits in (0, 0, 1, 3, 10, 30)
    ]
    for _ in range(40):
        starts = rng.choices(range(len(source)), k=3)
        texts.append(
            "".join(
                source[start : start + rng.randint(length // 3, length)]
                for start in starts
            )
        )
    intra_doc_repeat = generate_text(rng, 50)
    texts.append(f"{intra_doc_repeat} {generate_text(rng, 30_000)} {intra_doc_repeat}")
    duplicate_row = (900, generate_text(rng, 60))
    rows = [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (900, generate_text(rng, 60)),
    ]
    rows += [(None, passage), (None, intra_doc_repeat[1:])]

    conflicting_columns = "id_hash", "found", "spans", "rank"
    annotated = find_repeats(
        make_documents_df(spark, rows, "repeats", *conflicting_columns),
        length,
        seed_length,
    )
    annotated = annotated.withColumn(
        "rest", remove_spans(F.col("text"), "repeats")
    ).collect()
    actual = [
        (row.doc_id, list(map(tuple, row.repeats)), bytes(row.rest))
        for row in annotated
    ]
    assert_same_rows(actual, brute_force_repeated_spans(rows, length))
    assert_columns_preserved(annotated, *conflicting_columns)


@pytest.mark.parametrize("length, seed_length", [(200, None), (45, 6)])
def test_repeats_match_brute_force(spark, length, seed_length):
    assert_equals_brute_force(spark, length, seed_length)


def test_repeats_match_brute_force_with_skewed_ranks(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "ANCHORS_PER_TASK", 4)
    assert_equals_brute_force(spark, 200, None)


def test_remove_repeats_respects_utf8_boundaries_and_drops_fully_repeated_rows(spark):
    shared_text = generate_text(random.Random(1), 60)
    # "é" and "è" share their first UTF-8 byte, so that byte is part of the repeated span.
    rows = [(1, f"one{shared_text}é!"), (2, f"two{shared_text}è?"), (3, shared_text)]
    rows += [(4, None), (5, ""), (6, "own")]
    docs_df = make_documents_df(spark, rows, "repeats")
    deduplicated_df = remove_repeats(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (1, "one!"),
        (2, "two?"),
        *rows[3:],
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_repeats(make_documents_df(spark, [])).collect() == []


@given(st.binary(min_size=30, max_size=90), st.integers(1, 30))
def test_anchor_depends_only_on_its_window(text, seed_length):
    for start, anchor in enumerate(choose_anchors(text, 30, seed_length)):
        assert [anchor - start] == list(
            choose_anchors(text[start : start + 30], 30, seed_length)
        )
        assert start <= anchor <= start + 30 - seed_length
