"""Allow or block URLs by rule, falling back to a likelihood ratio when no rule matches.

URLs labelled by the rules train two character-level Markov models, one on allowed URLs and one on
blocked URLs. A URL's score is the difference between its per-character log-likelihoods, and a
logistic curve fitted on held-out URLs converts the score to a block probability. The models are
count tables applied through joins, so they can scale with the corpus.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.support.columns import alias_columns, url_host, url_path
from daybook.llm.support.joins import enrich_with_lookup, lookup, shuffled_join
from daybook.llm.support.repeated_rows import salt_source
from daybook.llm.support.scratch import Scratch, materialize_result

ALLOW, BLOCK = VERDICTS = ("allow", "block")

_START, _END = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256
# One fold of the labelled URLs is held out from training to calibrate the scores.
_NUM_FOLDS = 5
# Scores are on a log scale, so this precision yields few histogram bins for any number of URLs.
_SCORE_DECIMALS = 2


class UrlRule(NamedTuple):
    """A rule that applies a verdict to a host and its subdomains, for paths prefixed by `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class MarkovModels:
    """Count tables for contexts of up to `depth` characters, with separate columns per verdict."""

    depth: int
    transitions: DataFrame  # Transition count per `context` and next `character`.
    contexts: (
        DataFrame  # Total count and number of distinct next characters per `context`.
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    depth: int = 4,
    min_count: int = 3,
    max_probability: float = 0.5,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Add `host`, `path`, `rule`, `log_ratio`, `block_probability` and `verdict` to each row.

    The longest matching rule wins, and block rules win ties. A URL that matches no rule is blocked
    only if its probability is strictly greater than `max_probability`. The models use up to `depth`
    characters of context, backing off from contexts seen fewer than `min_count` times.

    Null URLs are treated as empty strings, and long URLs are not truncated. URLs are deduplicated
    before training and scoring. Unless the holdout set contains both verdicts, the probability is
    null and only rules can block. All rows are kept, existing columns with the output names are
    overwritten, and empty input returns no rows.
    """
    url = F.coalesce(url_column, F.lit(""))
    with Scratch(pages.sparkSession, "url-filter") as scratch:
        urls = scratch.table(
            apply_rules(pages.select(url.alias("url")).distinct(), rules), "urls"
        )
        is_holdout = F.pmod(F.xxhash64("url"), F.lit(_NUM_FOLDS)) == 0
        models = count_transitions(
            urls.filter(~is_holdout).dropna(subset="verdict"), depth, scratch
        )
        scores = compute_log_likelihood_ratios(urls, models, min_count, scratch)
        scored = scratch.table(urls.join(scores, "url"), "scores")
        probability = _calibrate_probability(
            scored.filter(is_holdout).dropna(subset="verdict")
        )
        model_verdict = F.when(probability > max_probability, BLOCK).otherwise(ALLOW)
        verdict_columns = {
            "block_probability": probability,
            "verdict": F.coalesce("verdict", model_verdict),
        }
        classified = materialize_result(
            scored.withColumns(verdict_columns), "url-verdicts"
        )

    def get_output_columns(matched: Column) -> dict[str, Column]:
        return {name: matched[name] for name in classified.drop("url").columns}

    return enrich_with_lookup(
        pages,
        {"url": url},
        classified,
        get_output_columns,
        salt_source(id_column),
        shuffled_join,
    )


def apply_rules(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add each `url`'s `host`, `path`, and winning `rule` and `verdict` (null if none matches)."""
    host, path = F.col("host"), F.col("path")
    rule_matches = []
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK, r)
    ):
        if rule.verdict not in VERDICTS:
            raise ValueError(f"{rule} must {ALLOW} or {BLOCK}")
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_matches.append(
            F.when(is_match, F.lit([rule.host + rule.path, rule.verdict]))
        )
    best_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    parsed = urls.withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    )
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def count_transitions(
    labelled: DataFrame, depth: int, scratch: Scratch
) -> MarkovModels:
    """Train the models on `url` and `verdict`. Lower-order counts are rolled up from the n-grams."""
    ngrams = labelled.select("verdict", _explode_ngrams(depth)).groupBy("gram")
    ngrams = ngrams.agg(
        *(
            F.count_if(F.col("verdict") == verdict).alias(verdict)
            for verdict in VERDICTS
        )
    )
    transitions = _explode_contexts(ngrams, depth).groupBy("context", "character")
    transitions = transitions.agg(
        *(F.sum(verdict).alias(verdict) for verdict in VERDICTS)
    )
    transitions = scratch.table(transitions, "transitions")
    contexts = transitions.groupBy("context").agg(
        *(F.sum(verdict).alias(f"{verdict}_total") for verdict in VERDICTS),
        *(
            F.count_if(F.col(verdict) > 0).alias(f"{verdict}_kinds")
            for verdict in VERDICTS
        ),
    )
    return MarkovModels(depth, transitions, scratch.table(contexts, "contexts"))


def compute_log_likelihood_ratios(
    urls: DataFrame, models: MarkovModels, min_count: int, scratch: Scratch
) -> DataFrame:
    """Return the mean per-character log-likelihood ratio (block / allow) of each distinct `url`.

    Each distinct n-gram is scored once, and the scores are joined back to the URLs.
    """
    ngrams = urls.select("url", _explode_ngrams(models.depth))
    context_counts = _explode_contexts(ngrams.select("gram").distinct(), models.depth)
    context_counts = lookup(
        context_counts, models.contexts, ["context"], "gram", "left"
    )
    context_counts = lookup(
        context_counts, models.transitions, ["context", "character"], "gram", "left"
    ).fillna(0)
    count_columns = [
        f"{verdict}{suffix}"
        for verdict in VERDICTS
        for suffix in ("", "_total", "_kinds")
    ]
    counts_by_length = F.sort_array(
        F.collect_list(F.struct(F.length("context"), *count_columns))
    )
    context_counts = context_counts.groupBy("gram").agg(counts_by_length.alias("steps"))
    log_ratio = F.log(
        _smoothed_probability(BLOCK, min_count)
        / _smoothed_probability(ALLOW, min_count)
    )
    # Cast to decimal so that the sum does not depend on aggregation order.
    log_ratios = context_counts.select(
        "gram", log_ratio.cast("decimal(18, 12)").alias("ratio")
    )
    scored = lookup(ngrams, scratch.table(log_ratios, "gram-ratios"), ["gram"], "url")
    return scored.groupBy("url").agg(F.avg("ratio").cast("double").alias("log_ratio"))


def _explode_ngrams(depth: int) -> Column:
    """Explode `url` into one n-gram per character and end marker, with `depth` of left context."""
    padded = F.concat(F.lit(_START * depth), "url", F.lit(_END))
    ngram_pattern = F.lit(f"(?s)(?=(.{{{depth + 1}}})).")
    return F.explode(F.regexp_extract_all(padded, ngram_pattern, 1)).alias("gram")


def _explode_contexts(ngrams: DataFrame, depth: int) -> DataFrame:
    """Pair each n-gram's last `character` with every `context` of length 0 to `depth`."""
    contexts = [
        F.substring("gram", depth + 1 - length, length) for length in range(depth + 1)
    ]
    columns = {
        "character": F.substring("gram", -1, 1),
        "context": F.explode(F.array(*contexts)),
    }
    return ngrams.select("*", *alias_columns(columns))


def _smoothed_probability(verdict: str, min_count: int) -> Column:
    """Return the Witten-Bell smoothed probability, skipping contexts rarer than `min_count`."""

    def interpolate(lower_order: Column, counts: Column) -> Column:
        total = counts[f"{verdict}_total"]
        num_distinct = counts[f"{verdict}_kinds"]
        interpolated = (counts[verdict] + num_distinct * lower_order) / (
            total + num_distinct
        )
        return F.when(total >= max(min_count, 1), interpolated).otherwise(lower_order)

    return F.aggregate("steps", F.lit(_UNSEEN_CHAR_PROBABILITY), interpolate)


def _calibrate_probability(holdout: DataFrame) -> Column:
    """Convert `log_ratio` to a block probability using Platt scaling on a score histogram."""
    bins = holdout.groupBy(F.round("log_ratio", _SCORE_DECIMALS).alias("score"))
    bins = bins.agg(*(F.count_if(F.col("verdict") == verdict) for verdict in VERDICTS))
    scores, allowed, blocked = np.array(sorted(bins.collect()), float).reshape(-1, 3).T
    if not (allowed.any() and blocked.any()):
        return F.lit(None).cast("double")
    # Smooth the targets away from 0 and 1 to keep the slope finite when the classes are separable.
    targets = blocked * (blocked.sum() + 1) / (blocked.sum() + 2) + allowed / (
        allowed.sum() + 2
    )
    slope, intercept = _fit_logistic(scores, targets, allowed + blocked)
    return 1 / (1 + F.exp(-(slope * F.col("log_ratio") + intercept)))


def _fit_logistic(
    scores: np.ndarray, successes: np.ndarray, trials: np.ndarray
) -> list[float]:
    """Fit the slope and intercept using Newton's method with a step-halving line search."""
    features = np.column_stack([scores, np.ones_like(scores)])

    def loss(weights: np.ndarray) -> float:
        return trials @ np.logaddexp(0, features @ weights) - successes @ (
            features @ weights
        )

    weights = np.zeros(2)
    while True:
        probabilities = np.exp(-np.logaddexp(0, -features @ weights))
        hessian = features.T * (trials * probabilities * (1 - probabilities)) @ features
        step = (
            np.linalg.pinv(hessian) @ features.T @ (successes - trials * probabilities)
        )
        new_weights = min(
            (weights + step / 2**halvings for halvings in range(20)), key=loss
        )
        if loss(weights) - loss(new_weights) < 1e-9 * trials.sum():
            return new_weights.tolist()
        weights = new_weights
