"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "north": "ka ki ko ta ti to sa si ran kin".split(),
    "south": "bé lu mo né pu dre lai ço vu ge".split(),
    "east": "жа ви ро ду ше мы ль не го па".split(),
}


def generate_text(rng: random.Random, num_words: int, language: str = "north") -> str:
    """Generate `num_words` words of one to five random syllables each."""
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text(rng, 1, "south")
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a multi-partition DataFrame of `doc_id` and `text`.

    Each of `extra_columns` is filled with the sentinel "own", to test column name collisions.
    """
    rows = list(rows)
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        **{name: pa.array(["own"] * len(rows), pa.string()) for name in extra_columns},
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def assert_columns_preserved(rows: list, *columns: str) -> None:
    """Assert that the given extra columns from `make_documents_df` are unchanged."""
    assert rows and all(row[column] == "own" for row in rows for column in columns)
