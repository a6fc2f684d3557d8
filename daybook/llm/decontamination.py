"""Find benchmark text in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each sliding window of words is fingerprinted by its minimum k-gram hash. Adjacent windows usually
share that minimum, so few fingerprints are stored. Identical windows always have the same
fingerprint, so there are no false negatives. Training and benchmark fingerprints are joined, and
each hit is expanded to full windows and verified by exact match. No Python runs on the executors.
"""

import math
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.support.columns import (
    ROW_KEY,
    SPANS_SCHEMA,
    ascii_lower,
    ascending_sequence,
    bind_once,
    alias_columns,
    row_key,
    total_span_length,
    merge_spans,
    unique_column_name,
)
from daybook.llm.support.joins import enrich_with_lookup, lookup
from daybook.llm.support.repeated_rows import deduplicate_keyed_texts, salt_source
from daybook.llm.support.scratch import Scratch, materialize_result

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]++"

# Longer k-grams produce fewer false positives, while shorter ones produce fewer fingerprints.
_NGRAM_LENGTH_RATIO = 0.6


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Annotate each document with its overlap with `benchmark`, a table of `item_id` and `text`.

    A window is `window` consecutive words of a benchmark item, or the whole item if it is shorter.
    Matching is ASCII case-insensitive. The following columns are added or replaced:

    - `n_words` and `n_hit`: the total word count and the number of words in matching windows;
    - `hit_spans`: the merged spans of matched words, as half-open word offsets;
    - `item_ids`: the sorted, distinct IDs of the benchmark items with a matching window;
    - `contaminated`: whether there is a match and at least `min_percent` of the words are matched.

    Null and empty texts have no words, and long texts are not truncated. Each row is evaluated on
    its own text, so rows with null or duplicate IDs and duplicate rows are all preserved. Items
    with a null ID still match but are omitted from `item_ids`. An empty benchmark produces no
    matches, and an empty `docs` produces no rows.
    """

    def build_output_columns(match: Column) -> dict[str, Column]:
        spans = F.coalesce(match.hit_spans, F.array().cast(SPANS_SCHEMA))
        return {
            "n_words": _word_count(text_column),
            "n_hit": total_span_length(spans),
            "hit_spans": spans,
            "item_ids": F.coalesce(match.item_ids, F.array()),
            "contaminated": _is_contaminated(match, text_column, min_percent),
        }

    matches = _find_benchmark_matches(docs, benchmark, window, id_column, text_column)
    return enrich_with_lookup(
        docs,
        row_key(id_column, text_column),
        matches,
        build_output_columns,
        salt_source(id_column),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that `mark_contamination` flags as contaminated, keeping the input schema."""
    flag_column = unique_column_name(docs, "contaminated")

    def build_output_columns(match: Column) -> dict[str, Column]:
        return {flag_column: _is_contaminated(match, text_column, min_percent)}

    matches = _find_benchmark_matches(
        docs, benchmark, window, id_column, text_column
    ).drop("item_ids")
    flagged = enrich_with_lookup(
        docs,
        row_key(id_column, text_column),
        matches,
        build_output_columns,
        salt_source(id_column),
    )
    return flagged.filter(~F.col(flag_column)).drop(flag_column)


def tokenize_words(text_column: str) -> Column:
    """Split a text column into words, lowercasing ASCII letters."""
    return F.regexp_extract_all(
        ascii_lower(F.coalesce(text_column, F.lit(""))), F.lit(WORD_PATTERN), 0
    )


def winnow(words: Column, winnow_length: int) -> Column:
    """Fingerprint every sliding window of `winnow_length` words.

    Each element holds a `fingerprint` and the `first` and `last` start offsets of the consecutive
    windows that share it.
    """
    k = math.ceil(_NGRAM_LENGTH_RATIO * winnow_length)

    def run_length_encode(min_hashes: Column) -> Column:
        def build_run(starts: Column, first: Column, index: Column) -> Column:
            last = F.coalesce(F.get(starts, index + 1), F.size(min_hashes)) - 1
            return F.struct(
                *alias_columns(
                    {"fingerprint": min_hashes[first], "first": first, "last": last}
                )
            )

        offsets = ascending_sequence(0, F.size(min_hashes) - 1)
        run_starts = F.filter(
            offsets, lambda i: ~min_hashes[i].eqNullSafe(F.get(min_hashes, i - 1))
        )
        return bind_once(
            run_starts,
            lambda starts: F.transform(
                starts, lambda start, i: build_run(starts, start, i)
            ),
        )

    def drop_partial_windows(min_hashes: Column) -> Column:
        return F.slice(
            min_hashes, 1, F.greatest(F.size(min_hashes) - winnow_length + 1, F.lit(0))
        )

    ngram_hashes = _sliding_reduce(
        F.transform(words, lambda word: F.xxhash64(word)), k, F.xxhash64
    )
    return bind_once(
        bind_once(
            _sliding_reduce(ngram_hashes, winnow_length - k + 1, F.least),
            drop_partial_windows,
        ),
        run_length_encode,
    )


def _sliding_reduce(
    values: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each sliding window of `width` values by combining two possibly overlapping halves."""
    if width == 1:
        return values
    step = width // 2

    def combine_halves(halves: Column) -> Column:
        return F.transform(
            halves, lambda half, i: combine(half, F.get(halves, i + step))
        )

    return bind_once(_sliding_reduce(values, width - step, combine), combine_halves)


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, id_column: str, text_column: str
) -> DataFrame:
    """Return `hit_spans` and `item_ids` by row key for documents containing a benchmark window."""
    if window < 1:
        raise ValueError("a window has at least one word")
    with Scratch(docs.sparkSession, "decontamination") as scratch:
        texts = deduplicate_keyed_texts(docs, id_column, text_column, 1, scratch)
        windows = scratch.table(_build_benchmark_windows(benchmark, window), "windows")
        window_lengths = {
            row.length for row in windows.select("length").distinct().collect()
        }
        winnow_lengths = _choose_winnow_lengths(window_lengths or {window})
        benchmark_fingerprints = scratch.table(
            _fingerprint_benchmark_windows(windows, winnow_lengths), "test-fingerprints"
        )

        doc_fingerprints = bind_once(
            tokenize_words("text"),
            lambda w: F.concat(*(winnow(w, n) for n in winnow_lengths)),
        )
        hits = lookup(
            texts.select(*ROW_KEY, F.inline(doc_fingerprints)),
            benchmark_fingerprints,
            ["fingerprint"],
            "id_hash",
        )
        hit = F.struct("first", "last", "length")
        hits = scratch.table(
            hits.groupBy(*ROW_KEY).agg(F.collect_set(hit).alias("hits")), "hits"
        )

        candidate_windows = bind_once(
            tokenize_words("text"),
            lambda words: _expand_hits_to_windows(words, F.col("hits")),
        )
        candidates = lookup(texts, hits, ROW_KEY).select(
            *ROW_KEY, F.inline(candidate_windows)
        )
        occurrences = lookup(candidates, windows.drop("length"), ["words"], "id_hash")
        matches = occurrences.groupBy(*ROW_KEY).agg(
            merge_spans("start", "stop").alias("hit_spans"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
        return materialize_result(matches, "benchmark-quotes")


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the distinct benchmark windows with their `words`, `length` and source `item_ids`."""

    def extract_windows(words: Column) -> Column:
        offsets = F.sequence(F.lit(1), F.greatest(F.size(words) - window + 1, F.lit(1)))
        return F.transform(offsets, lambda start: F.slice(words, start, window))

    item_windows = benchmark.select(
        "item_id",
        F.explode(bind_once(tokenize_words("text"), extract_windows)).alias("run"),
    )
    return (
        item_windows.filter(F.size("run") > 0)
        .groupBy(F.array_join("run", " ").alias("words"), F.size("run").alias("length"))
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def _choose_winnow_lengths(window_lengths: Collection[int]) -> list[int]:
    """Choose the winnowing lengths. A length `n` covers benchmark windows of length `[n, 2n)`."""
    winnow_lengths = []
    for length in sorted(window_lengths):
        if not winnow_lengths or length >= 2 * winnow_lengths[-1]:
            winnow_lengths.append(length)
    return winnow_lengths


def _fingerprint_benchmark_windows(
    windows: DataFrame, winnow_lengths: list[int]
) -> DataFrame:
    """Return the distinct pairs of prefix fingerprint and length for the benchmark windows."""
    words = F.split("words", " ")
    length = F.col("length")
    prefix_fingerprints = [
        F.when(length >= n, winnow(F.slice(words, 1, n), n)[0])
        for n in winnow_lengths[::-1]
    ]
    fingerprint = F.coalesce(*prefix_fingerprints)["fingerprint"]
    return windows.select(fingerprint.alias("fingerprint"), "length").distinct()


def _expand_hits_to_windows(words: Column, hits: Column) -> Column:
    """Expand a document's hits into candidate windows with `start`, `stop` and `words` fields."""

    def expand_hit(hit: Column) -> Column:
        length = hit["length"]

        def build_window(start: Column) -> Column:
            text = F.array_join(F.slice(words, start + 1, length), " ")
            return F.struct(
                *alias_columns({"start": start, "stop": start + length, "words": text})
            )

        last_start = F.least(hit["last"], F.size(words) - length)
        return F.transform(ascending_sequence(hit["first"], last_start), build_window)

    return F.flatten(F.transform(hits, expand_hit))


def _word_count(text_column: str) -> Column:
    return F.regexp_count(F.coalesce(text_column, F.lit("")), F.lit(WORD_PATTERN)).cast(
        "long"
    )


def _is_contaminated(match: Column, text_column: str, min_percent: int) -> Column:
    meets_threshold = 100 * total_span_length(
        match.hit_spans
    ) >= min_percent * _word_count(text_column)
    return F.when(match.isNotNull(), meets_threshold).otherwise(False)
