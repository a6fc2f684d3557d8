"""Identify languages by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts per partition and aggregates the counts in Spark.
Feature hashing bounds the model size, so the log-probability matrix can be broadcast regardless of
corpus size, and scoring needs no shuffle.

Naive Bayes is overconfident even for texts in languages it was not trained on. The top prediction
is therefore compared with a background model that is uniform over buckets. A text that is no more
likely under the predicted language than under the background model gets `familiar` set to false.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.support.batches import (
    decode_code_points,
    flatten_bytes,
    map_batches,
    iter_text_chunks,
)
from daybook.llm.support.columns import unique_column_name, with_struct_fields
from daybook.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED = "und"
MAX_NGRAM_ORDER = 4
BUCKET_BITS = 17
# The weight matrix takes about 0.5 MB per language. Training fails if there are more labels.
MAX_LANGUAGES = 256

_PREDICTION_SCHEMA = "lang_pred string, score double, familiar boolean"
_NO_NGRAM_BUCKET = 1 << BUCKET_BITS
_CHUNK_CHARS = 1 << 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Log-probabilities are stored as fixed-point integers so that scores do not depend on batching.
_UNITS_PER_NAT = 1 << 16


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes language classifier.

    `weights[bucket, i]` is the log-probability of a bucket's n-grams in `languages[i]`.
    `chance[bucket]` is the background model's weight, on the same scale, for unknown languages.
    """

    languages: tuple[str, ...]
    log_priors: np.ndarray
    weights: np.ndarray
    chance: np.ndarray


def train_language_model(
    docs: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train on all rows that have a label other than `und` and at least one letter in their text.

    Texts are not truncated and rows are not deduplicated. If no rows qualify, the model has no
    languages.
    """
    text = F.make_valid_utf8(text_column)
    label = F.col(label_column).cast("string")
    labelled = docs.select(label.alias("label"), text.alias("text"))
    labelled = labelled.filter(F.col("label") != UNDETERMINED)
    distinct_labels = labelled.select("label").distinct()
    labels = sorted(row.label for row in distinct_labels.take(MAX_LANGUAGES + 1))
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(
            f"{label_column} has more than {MAX_LANGUAGES} different values"
        )

    partial_counts = map_batches(
        labelled,
        lambda batches: _count_ngrams(batches, labels),
        "language int, bucket int, n long",
    )
    totals = (
        partial_counts.groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((_NO_NGRAM_BUCKET + 1, len(labels)))
    counts[totals["bucket"].to_numpy(), totals["language"].to_numpy()] = totals[
        "n"
    ].to_numpy()

    language_indices = np.flatnonzero(counts[_NO_NGRAM_BUCKET])
    n_texts = counts[_NO_NGRAM_BUCKET, language_indices]
    # Buckets not seen in training keep a weight of 0, so they do not favour any language.
    seen_buckets = np.flatnonzero(counts[:_NO_NGRAM_BUCKET].any(axis=1))
    smoothed = counts[np.ix_(seen_buckets, language_indices)] + smoothing
    weights = np.zeros((_NO_NGRAM_BUCKET + 1, len(language_indices)), np.int32)
    weights[seen_buckets] = np.rint(
        np.log(smoothed / smoothed.sum(axis=0)) * _UNITS_PER_NAT
    )
    languages = tuple(labels[index] for index in language_indices)
    background_weights = _compute_background_weights(
        seen_buckets,
        counts[:_NO_NGRAM_BUCKET].sum() / max(len(language_indices), 1),
        smoothing,
    )
    return LanguageModel(
        languages, np.log(n_texts / n_texts.sum()), weights, background_weights
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred`, `score` and `familiar` columns, based only on each row's full text.

    `score` is the posterior probability of `lang_pred` among the model's languages. `familiar` is
    true if the text is more likely under that language than under the background model.

    Null texts, texts without letters and models without languages yield `und`, with `score` 0 and
    `familiar` false. Ties are broken by language sort order. All rows are preserved, including
    duplicates, and existing columns with these three names are replaced.
    """
    return with_struct_fields(
        docs, _build_prediction_column(docs.sparkSession, model, text_column)
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows that `identify_language` marks as `familiar` with a score of at least `min_score`.

    The schema is unchanged. If the model has no languages, every text containing a letter is kept.
    """
    if not model.languages:
        return docs.filter(F.col(text_column).rlike(r"\p{L}"))
    prediction_column = unique_column_name(docs, "prediction")
    predicted = docs.withColumn(
        prediction_column,
        _build_prediction_column(docs.sparkSession, model, text_column),
    )
    return predicted.filter(
        F.col(prediction_column).familiar
        & (F.col(prediction_column).score >= min_score)
    ).drop(prediction_column)


def _compute_background_weights(
    seen_buckets: np.ndarray, ngrams_per_language: float, smoothing: float
) -> np.ndarray:
    """Compute the per-bucket weights of the uniform background model.

    Unseen buckets have weight 0 in every language, so the penalty that the languages would have
    incurred is credited to the background model instead.
    """
    log_unseen = np.log(
        smoothing / (ngrams_per_language + smoothing * _NO_NGRAM_BUCKET)
    )
    log_uniform = -np.log(_NO_NGRAM_BUCKET)
    weights = np.full(_NO_NGRAM_BUCKET + 1, log_uniform - log_unseen)
    weights[seen_buckets], weights[_NO_NGRAM_BUCKET] = log_uniform, 0
    return np.rint(weights * _UNITS_PER_NAT).astype(np.int32)


def _build_prediction_column(
    spark: SparkSession, model: LanguageModel, text_column: str
) -> Column:
    labels = pa.array([*model.languages, UNDETERMINED])
    log_priors = model.log_priors
    broadcast_weights = spark.sparkContext.broadcast(
        np.column_stack([model.weights, model.chance])
    )

    def predict(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks(texts, _CHUNK_CHARS)
        results = (
            _classify(chunk, broadcast_weights.value, log_priors) for chunk in chunks
        )
        language_indices, scores, is_familiar = map(np.concatenate, zip(*results))
        columns = labels.take(language_indices), scores, is_familiar
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "familiar"])

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    predict_udf = F.arrow_udf(predict, _PREDICTION_SCHEMA).asNondeterministic()
    return predict_udf(F.make_valid_utf8(text_column))


def _classify(texts: pa.Array, weights: np.ndarray, log_priors: np.ndarray) -> tuple:
    """Return each text's language index, posterior probability and `familiar` flag.

    The index for `und` is `len(log_priors)`. The last column of `weights` is the background model.
    """
    if not len(log_priors):
        return (
            np.zeros(len(texts), int),
            np.zeros(len(texts)),
            np.zeros(len(texts), bool),
        )
    letters, offsets = _normalize_letters(texts)
    log_likelihoods = np.zeros((len(texts), weights.shape[1]), np.int64)
    # The buckets and offsets are the column indices and row pointers of a CSR text-by-bucket
    # matrix, so multiplying it by the weights is a gather followed by a per-row sum.
    for start, ngram_buckets in _iter_ngram_buckets(letters):
        gathered = sum(weights.take(buckets, axis=0) for buckets in ngram_buckets)
        first, last = (
            np.searchsorted(offsets, [start, start + len(gathered) - 1], "right") - 1
        )
        row_pointers = np.maximum(offsets[first : last + 1] - start, 0)
        log_likelihoods[first : last + 1] += np.add.reduceat(
            gathered, row_pointers, dtype=np.int64
        )
    log_likelihoods, background_log_likelihood = (
        log_likelihoods[:, :-1],
        log_likelihoods[:, -1],
    )
    # Each character is counted once per n-gram order, so scale down to avoid overconfidence.
    logits = log_likelihoods / (_UNITS_PER_NAT * MAX_NGRAM_ORDER) + log_priors
    posterior = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
    has_letter = np.maximum.reduceat(letters, offsets) > 0
    language_indices = logits.argmax(axis=1)
    is_familiar = (
        log_likelihoods[np.arange(len(texts)), language_indices]
        > background_log_likelihood
    )
    return (
        np.where(has_letter, language_indices, len(log_priors)),
        posterior * has_letter,
        is_familiar,
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], labels: list[str]
) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams by language and bucket. `_NO_NGRAM_BUCKET` holds text counts."""
    counts = defaultdict(lambda: np.zeros(_NO_NGRAM_BUCKET + 1, np.int64))
    for batch in batches:
        for label in batch["label"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["label"], label))
            for letters, offsets in map(
                _normalize_letters, iter_text_chunks(texts, _CHUNK_CHARS)
            ):
                counts[label][_NO_NGRAM_BUCKET] += np.count_nonzero(
                    np.maximum.reduceat(letters, offsets)
                )
                for _, ngram_buckets in _iter_ngram_buckets(letters):
                    bucket_counts = np.bincount(
                        np.concatenate(ngram_buckets), minlength=_NO_NGRAM_BUCKET
                    )
                    counts[label][:_NO_NGRAM_BUCKET] += bucket_counts[:_NO_NGRAM_BUCKET]
    for label, bucket_counts in counts.items():
        buckets = np.flatnonzero(bucket_counts).astype(np.int32)
        language = np.full_like(buckets, labels.index(label))
        yield pa.record_batch(
            {"language": language, "bucket": buckets, "n": bucket_counts[buckets]}
        )


def _normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated lowercase code points of the texts and each text's start offset.

    Non-letters are replaced with 0, and a 0 separator is inserted before each text.
    """
    lowered = pc.utf8_lower(texts)
    lengths = pc.utf8_length(lowered).to_numpy()
    starts = np.cumsum(lengths) - lengths
    code_points = decode_code_points(flatten_bytes(lowered)[0])
    letters = code_points * np.char.isalpha(code_points.view("<U1"))
    return np.insert(letters, starts, 0), starts + np.arange(len(texts))


def _iter_ngram_buckets(letters: np.ndarray) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield each chunk's offset and, per n-gram order, the hash bucket at each position.

    An n-gram may include the separator at either end of a word, but never spans two words.
    """
    padded = np.append(letters, np.zeros(MAX_NGRAM_ORDER, np.uint32))
    for start in range(0, len(letters), _CHUNK_CHARS):
        stop = min(start + _CHUNK_CHARS, len(letters))
        shifted = [
            padded[start + index : stop + index] for index in range(MAX_NGRAM_ORDER)
        ]
        is_letter = [characters > 0 for characters in shifted]
        hashes, ngram_buckets = np.uint32(1), []
        for order, characters in enumerate(shifted, 1):
            hashes = (
                hashes ^ (hashes >> np.uint32(15)) ^ characters
            ) * _HASH_MULTIPLIER
            interior_masks = is_letter[1 : order - 1]
            in_word = (
                np.all(interior_masks, axis=0)
                if interior_masks
                else np.any(is_letter[:order], axis=0)
            )
            buckets = hashes >> np.uint32(32 - BUCKET_BITS)
            ngram_buckets.append(
                np.maximum(buckets, ~in_word * np.uint32(_NO_NGRAM_BUCKET))
            )
        yield start, ngram_buckets
