"""Test naive Bayes language identification on held-out texts in synthetic languages."""

import random

import numpy as np
import pytest

from daybook.llm import language_id
from daybook.llm.language_id import (
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    SYLLABLES,
    assert_columns_preserved,
    make_documents_df,
    generate_text,
)

LABELLED_TEXT_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark) -> language_id.LanguageModel:
    rng = random.Random(1)
    rows = [
        (generate_text(rng, 40, language), language)
        for language in SYLLABLES
        for _ in range(20)
    ]
    rows += [(None, "north"), ("123", "digits"), ("kaki", None), ("kaki", "und")]
    return train_language_model(spark.createDataFrame(rows, LABELLED_TEXT_SCHEMA))


def test_probabilities_sum_to_one_per_language_over_observed_buckets(model):
    assert model.languages == ("east", "north", "south")
    observed_weights = model.weights[model.weights.any(axis=1)]
    assert np.allclose(np.exp(observed_weights / 2**16).sum(axis=0), 1, atol=1e-4)
    assert np.allclose(np.exp(model.log_priors), 1 / 3)


def test_identifies_held_out_two_word_texts(spark, model):
    rng = random.Random(2)
    rows = [
        (generate_text(rng, 2, lang).upper(), lang)
        for lang in SYLLABLES
        for _ in range(100)
    ]
    predictions_df = identify_language(
        spark.createDataFrame(rows, LABELLED_TEXT_SCHEMA), model
    )
    assert (
        predictions_df.filter("lang_pred = lang AND score BETWEEN 0.5 AND 1").count()
        >= 297
    )


def test_rejects_unknown_languages_even_with_high_score(spark, model):
    rng = random.Random(4)
    known_texts = [
        generate_text(rng, num_words, lang)
        for lang in SYLLABLES
        for num_words in (1, 2, 5, 50) * 10
    ]
    known_texts.append(f"{generate_text(rng, 50)} αυτή είναι άλλη γλώσσα")
    # Synthetic samples: unseen scripts (one followed by a known word) and gibberish.
    unknown_texts = [
        "αυτή είναι μια άλλη γλώσσα " * 20 + "kaki",
        "这是一种不同的语言",
        "xqzj wwxf zzxq",
    ]
    docs_df = make_documents_df(
        spark, enumerate(known_texts + unknown_texts), "familiar"
    )
    predictions = {row.text: row for row in identify_language(docs_df, model).collect()}
    assert predictions[unknown_texts[0]].score > 0.9
    assert {text for text, row in predictions.items() if not row.familiar} == set(
        unknown_texts
    )
    filtered_rows = filter_by_language_score(docs_df, model).collect()
    assert sorted(row.text for row in filtered_rows) == sorted(known_texts)
    assert_columns_preserved(filtered_rows, "familiar")


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, model
):
    rng = random.Random(3)
    mostly_south = (
        f"{generate_text(rng, 50_000)} {generate_text(rng, 200_000, 'south')}"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?!"),
        (4, mostly_south),
        (None, "ka"),
        (None, "ka"),
    ]
    docs_df = make_documents_df(spark, rows, "score", "fields", "prediction")
    predictions = identify_language(docs_df, model).orderBy("doc_id").collect()
    assert [row.lang_pred for row in predictions] == [
        "north",
        "north",
        "und",
        "und",
        "und",
        "south",
    ]
    assert [row.score for row in predictions] == [
        predictions[1].score,
        predictions[0].score,
        0,
        0,
        0,
        1,
    ]
    assert_columns_preserved(predictions, "fields")
    filtered_df = filter_by_language_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns and collect_sorted_rows(
        filtered_df, "doc_id"
    ) == [(4,), (None,), (None,)]


def test_ties_break_alphabetically_and_can_be_filtered_by_min_score(spark):
    tied_model = train_language_model(
        spark.createDataFrame([("same", "b"), ("same", "a")], LABELLED_TEXT_SCHEMA)
    )
    docs_df = make_documents_df(spark, [(1, "same")])
    assert collect_sorted_rows(
        identify_language(docs_df, tied_model), "lang_pred", "score"
    ) == [("a", 0.5)]
    assert filter_by_language_score(docs_df, tied_model, min_score=0.6).isEmpty()


def test_empty_tables(spark, model):
    empty_model = train_language_model(spark.createDataFrame([], LABELLED_TEXT_SCHEMA))
    docs_df = make_documents_df(spark, [(1, "kaki"), (2, "123")])
    assert (
        collect_sorted_rows(
            identify_language(docs_df, empty_model), "lang_pred", "score"
        )
        == [("und", 0.0)] * 2
    )
    assert collect_sorted_rows(filter_by_language_score(docs_df, empty_model)) == [
        (1, "kaki")
    ]
    assert identify_language(make_documents_df(spark, []), model).collect() == []


def test_rejects_too_many_labels_to_broadcast(spark):
    with pytest.raises(ValueError, match="more than 256"):
        train_language_model(spark.range(300).selectExpr("'a' AS text", "id AS lang"))
