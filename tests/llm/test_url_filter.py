"""Tests that rules classify matching synthetic URLs and rule-trained models classify the rest."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from daybook.llm.queries import URL_RULES
from daybook.llm.support.scratch import Scratch
from daybook.llm.url_filter import (
    UrlRule,
    apply_rules,
    count_transitions,
    classify_urls,
    compute_log_likelihood_ratios,
)
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import assert_columns_preserved, generate_text

PAGE_SCHEMA = "page_id long, url string"


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (
            "http://A.Example.ORG/en/12?x",
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/21#/es/", "example.org", "/en/21", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("x://com/de/a://b", "com", "/de/a://b", "com/de/", "block"),
        ("http://a.com/DE/", "a.com", "/DE/", None, None),
        ("http://É.org?/", "É.org", "", None, None),
        ("http://tie.net/", "tie.net", "/", "tie.net/", "block"),
        ("example.org/es/", "", "", None, None),
        (None, "", "", None, None),
    ]
    urls_df = spark.createDataFrame([row[:1] for row in expected], "url string")
    rules = [*URL_RULES, UrlRule("allow", "tie.net"), UrlRule("block", "tie.net")]
    assert_same_rows(apply_rules(urls_df, rules).collect(), expected)


def log_likelihood(
    url: str, training_urls: list[str], max_order: int, min_count: int
) -> float:
    def extract_transitions(text: str) -> list[tuple[list[str], str]]:
        padded = "\x02" * max_order + text + "\x03"
        positions = range(max_order, len(padded))
        return [
            ([padded[pos - n : pos] for n in range(max_order + 1)], padded[pos])
            for pos in positions
        ]

    transition_counts = defaultdict(Counter)
    for contexts, char in (
        transition for text in training_urls for transition in extract_transitions(text)
    ):
        for context in contexts:
            transition_counts[context][char] += 1
    total_log_prob = 0
    for contexts, char in extract_transitions(url):
        prob = 1 / 256
        for char_counts in (transition_counts[context] for context in contexts):
            if char_counts.total() >= min_count:
                prob = (char_counts[char] + len(char_counts) * prob) / (
                    char_counts.total() + len(char_counts)
                )
        total_log_prob += math.log(prob)
    return total_log_prob / (len(url) + 1)


def test_log_likelihood_ratios_match_reference_implementation(spark, as_if_large):
    rng = random.Random(1)
    allowed, blocked = (
        [generate_text(rng, 3, language) for _ in range(30)]
        for language in ("north", "south")
    )
    labelled_rows = [(url, "allow") for url in allowed] + [
        (url, "block") for url in blocked
    ]
    query_urls = ["", "😀\nka", allowed[0], blocked[0], "kaki bélu"]
    with Scratch(spark, "test") as scratch:
        models = count_transitions(
            spark.createDataFrame(labelled_rows, ["url", "verdict"]), 3, scratch
        )
        urls_df = spark.createDataFrame(zip(query_urls), ["url"])
        actual = dict(
            compute_log_likelihood_ratios(urls_df, models, 2, scratch).collect()
        )
    expected = [
        log_likelihood(url, blocked, 3, 2) - log_likelihood(url, allowed, 3, 2)
        for url in query_urls
    ]
    assert actual == pytest.approx(dict(zip(query_urls, expected)))


def test_models_generalize_to_hosts_without_rules(spark):
    def generate_urls(host: str, language: str, count: int) -> list[str]:
        return [
            f"http://{host}/{generate_text(rng, 4, language).replace(' ', '/')}"
            for _ in range(count)
        ]

    rng = random.Random(2)
    training_urls = generate_urls("good.test", "north", 150) + generate_urls(
        "evil.test", "south", 150
    )
    expected_allowed = generate_urls("new.test", "north", 50)
    expected_blocked = generate_urls("new.test", "south", 50)
    rule_override_url = generate_urls("good.test", "south", 1)[0]
    long_url = "http://new.test/" + "bélumo" * 20_000
    rows = [
        *enumerate(
            [
                *training_urls,
                *expected_allowed,
                *expected_blocked,
                rule_override_url,
                long_url,
            ]
        ),
        *[(None, None)] * 2,
    ]
    pages_df = spark.createDataFrame(rows, PAGE_SCHEMA)
    pages_df = pages_df.withColumns(
        dict.fromkeys(["verdict", "found", "url_"], F.lit("own"))
    )
    actual = classify_urls(
        pages_df, [UrlRule("allow", "good.test"), UrlRule("block", "evil.test")]
    ).collect()

    verdicts = {row.url: row.verdict for row in actual}
    assert len(actual) == len(rows) and all(
        0 < row.block_probability < 1 for row in actual
    )
    assert sum(verdicts[url] == "allow" for url in expected_allowed) >= 48
    assert sum(verdicts[url] == "block" for url in expected_blocked) >= 48
    assert (verdicts[rule_override_url], verdicts[long_url]) == ("allow", "block")
    assert_columns_preserved(actual, "found", "url_")


def test_falls_back_to_rules_when_training_data_lacks_a_class(spark):
    pages_df = spark.createDataFrame(
        [(1, "http://a.com/de/"), (2, "http://a.net/de/")], PAGE_SCHEMA
    )
    classified_df = classify_urls(pages_df, URL_RULES)
    assert collect_sorted_rows(
        classified_df, "page_id", "verdict", "block_probability"
    ) == [
        (1, "block", None),
        (2, "allow", None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(spark.createDataFrame([], PAGE_SCHEMA), []).collect() == []
