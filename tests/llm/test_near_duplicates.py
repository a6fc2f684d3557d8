"""Test that HyperMinHash finds the same near-duplicate groups as an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from daybook.llm import near_duplicates
from daybook.llm.hyperminhash import estimate_jaccard, build_sketch
from daybook.llm.near_duplicates import (
    choose_band_width,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    assert_columns_preserved,
    make_documents_df,
    replace_random_words,
    generate_text,
)


def brute_force_near_duplicates(rows: list[tuple], width: int) -> list[tuple]:
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        ngrams = (words[i : i + width] for i in range(max(len(words) - width, 0) + 1))
        shingle_sets.append({b" ".join(ngram) for ngram in ngrams if ngram})
    groups = list(range(len(rows)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= 80 * (len(a) + len(b) - len(a & b)):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    component_ids = {}
    for (doc_id, _), group in zip(rows, groups):
        if doc_id is not None:
            component_ids[group] = min(component_ids.get(group, doc_id), doc_id)
    return [
        (
            doc_id,
            len(shingles),
            component_ids.get(group),
            doc_id == component_ids.get(group),
        )
        for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups)
    ]


def assert_equals_brute_force(spark, width: int) -> None:
    rng = random.Random(width)
    base_text = generate_text(rng, 200)
    long_text = generate_text(rng, 20_000)
    texts = [
        None,
        "",
        " \n",
        " \n",
        "One",
        "oNE\t",
        "É",
        "é",
        "a b",
        "A\x0bB",
        "a\xa0b",
        long_text,
    ]
    texts += [
        replace_random_words(rng, long_text, 50),
        *[base_text] * 40,
        *(generate_text(rng, 30) for _ in range(20)),
    ]
    texts += [
        replace_random_words(rng, base_text, rng.randint(1, 30 // width))
        for _ in range(80)
    ]
    texts.append(generate_text(rng, 150))
    for _ in range(25):
        texts.append(replace_random_words(rng, texts[-1], 12 // width))
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        (None, base_text),
        (None, "alone"),
        (7, texts[7]),
        (7, "another text"),
    ]

    colliding_columns = "digest", "found", "node", "id", "key_salt"
    grouped_rows = group_near_duplicates(
        make_documents_df(spark, rows, "kept", *colliding_columns), width
    ).collect()
    actual = [
        (row.doc_id, row.n_shingles, row.component_id, row.kept) for row in grouped_rows
    ]
    assert_same_rows(actual, brute_force_near_duplicates(rows, width))
    assert_columns_preserved(grouped_rows, *colliding_columns)


def test_matches_brute_force_on_duplicates_transitive_chains_and_edge_cases(spark):
    assert_equals_brute_force(spark, width=5)


def test_matches_brute_force_when_groups_exceed_tile_size(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "SKETCHES_PER_TILE", 16)
    monkeypatch.setattr(near_duplicates, "TEXTS_PER_TILE", 16)
    monkeypatch.setattr(near_duplicates, "SHINGLES_PER_TILE", 5000)
    assert_equals_brute_force(spark, width=2)


def test_threshold_is_inclusive_and_one_row_per_group_is_kept(spark):
    texts_at_threshold = [
        f"{n}a {n}b {n}c {n}d {n}e" + suffix
        for n in range(200)
        for suffix in ("", " more")
    ]
    rows = [
        *enumerate(texts_at_threshold),
        (0, texts_at_threshold[0]),
        (500, "p q r s"),
        (501, "p q r s t"),
        (502, None),
    ]
    docs_df = make_documents_df(
        spark, [*rows, (None, "no id"), (None, "No ID")], "kept", "group"
    )
    deduplicated_df = drop_near_duplicates(docs_df, shingle_words=2)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = [*range(0, 400, 2), 500, 501, 502, None]
    assert_same_rows(deduplicated_df.select("doc_id").collect(), zip(expected_ids))


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("size", [9, 180, 9000])
def test_jaccard_estimates_are_unbiased_across_set_sizes(size):
    def sample_estimate(overlap: int) -> float:
        hashes = rng.integers(2**64, size=2 * size - overlap, dtype=np.uint64)
        sketch_a = build_sketch(hashes[:size])
        sketch_b = build_sketch(hashes[-size:])
        return estimate_jaccard(sketch_a, size, sketch_b[None], np.array([size]))[0]

    rng = np.random.default_rng(size)
    similar, disjoint = (
        [sample_estimate(overlap) for _ in range(400)] for overlap in (size * 8 // 9, 0)
    )
    assert np.mean(similar) == pytest.approx(0.8, abs=0.005) and np.std(similar) < 0.03
    assert np.mean(disjoint) == pytest.approx(0, abs=1.2e-4)


def test_band_width_increases_with_threshold():
    assert (
        choose_band_width(0.5)
        < choose_band_width(0.8)
        == 6
        < choose_band_width(0.95)
        < choose_band_width(1)
        == 256
    )
    with pytest.raises(ValueError, match="cannot find"):
        choose_band_width(0.01)
