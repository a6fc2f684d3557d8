"""Predict which listed instruments are likely to be delisted soon.

Delisting tends to be preceded by falling prices, high volatility and trading inactivity. A logistic
regression is trained on these signals at one cutoff and scores the instruments listed at a later one.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.analytics.returns import SUSPECT_RETURN_THRESHOLD
from daybook.functions.columns import finite_or_null, relative_change
from daybook.operators.series import SERIES_KEY, lag_value, get_usable_bars
from daybook.runtime import run_concurrently, materialize
from daybook.schemas import INSTRUMENT_KEY

REGULARISATION = 0.02
# Features are z-scored within their market and clipped to this many standard deviations.
FEATURE_CAP = 3.0
FEATURES = ("drift", "volatility", "day_range", "idle_share", "newness", "is_fund")


def predict_delisting_risk(
    bars: DataFrame,
    instruments: DataFrame,
    train_at: date,
    score_at: date,
    horizon: date,
    half_life: float = 30.0,
) -> DataFrame:
    """Return a `risk` score between 0 and 1 for each instrument listed at `score_at`.

    The model is trained on instruments listed at `train_at`, labelled by whether they were delisted
    by `score_at`. Scores are point-in-time: bars stored and delistings after `score_at` do not
    affect them. For evaluation, `delisted` shows whether the instrument was delisted by `horizon`.

    All bars stored by a cutoff are used, with weights that halve every `half_life` days of age.
    """
    training_df, scoring_df = run_concurrently(
        bars.sparkSession,
        lambda: _build_features(bars, instruments, train_at, half_life),
        lambda: _build_features(bars, instruments, score_at, half_life),
    )
    training_df = training_df.withColumn(
        "label", _is_delisted_by(score_at).cast("double")
    )
    base_rate = training_df.agg(F.avg("label")).first()[0] or 0.0
    if 0 < base_rate < 1:
        assembled_df = training_df.withColumn(
            "features", array_to_vector(F.array(*FEATURES))
        )
        model = LogisticRegression(regParam=REGULARISATION).fit(assembled_df)
        terms = [
            F.col(name) * float(weight)
            for name, weight in zip(FEATURES, model.coefficients)
        ]
        risk = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    else:
        risk = F.lit(base_rate)
    return scoring_df.select(
        *INSTRUMENT_KEY, _is_delisted_by(horizon).alias("delisted"), risk.alias("risk")
    )


def _build_features(
    bars: DataFrame, instruments: DataFrame, cutoff: date, half_life: float
) -> DataFrame:
    """Compute `FEATURES` for each instrument listed at `cutoff`, using only data stored by then.

    Features are standardised within each market as of the cutoff, so a market-wide decline does
    not raise every risk score. Missing features (no bars) are imputed with the market mean.
    """
    listed = instruments.filter(
        (F.col("first_seen") <= cutoff) & ~_is_delisted_by(cutoff)
    ).select(
        *INSTRUMENT_KEY,
        "delisted_date",
        _recency_weight("first_seen", cutoff, half_life).alias("newness"),
        (F.col("asset_type") == "etf").cast("double").alias("is_fund"),
    )
    raw_features = materialize(
        listed.join(
            _aggregate_trading_features(bars, cutoff, half_life), SERIES_KEY, "left"
        ),
        "features",
    )
    # Small enough to broadcast: one row per market.
    market_stats = raw_features.groupBy("market").agg(
        *[F.avg(name).alias(f"{name}_mean") for name in FEATURES],
        *[F.stddev_pop(name).alias(f"{name}_spread") for name in FEATURES],
    )

    def standardise(name: str) -> Column:
        z_score = F.try_divide(
            F.col(name) - F.col(f"{name}_mean"), F.col(f"{name}_spread")
        )
        return F.greatest(
            F.least(F.zeroifnull(z_score), F.lit(FEATURE_CAP)), F.lit(-FEATURE_CAP)
        )

    return raw_features.join(F.broadcast(market_stats), "market").select(
        *INSTRUMENT_KEY,
        "delisted_date",
        *[standardise(name).alias(name) for name in FEATURES],
    )


def _aggregate_trading_features(
    bars: DataFrame, cutoff: date, half_life: float
) -> DataFrame:
    def weighted_mean(value: Column) -> Column:
        weight = F.when(value.isNotNull(), _recency_weight("date", cutoff, half_life))
        return F.try_divide(F.sum(weight * value), F.sum(weight))

    valid_return = F.when(F.abs("ret") <= SUSPECT_RETURN_THRESHOLD, F.col("ret"))
    return (
        get_usable_bars(bars.filter(F.col("run_date") <= cutoff), "adj_close")
        .withColumn("ret", relative_change(F.col("adj_close"), lag_value("adj_close")))
        .groupBy(*SERIES_KEY)
        .agg(
            weighted_mean(F.log1p(valid_return)).alias("drift"),
            F.sqrt(weighted_mean(valid_return * valid_return)).alias("volatility"),
            weighted_mean(finite_or_null(F.log("high") - F.log("low"))).alias(
                "day_range"
            ),
            weighted_mean((F.col("volume") == 0).cast("double")).alias("idle_share"),
        )
    )


def _recency_weight(date_column: str, cutoff: date, half_life: float) -> Column:
    return F.pow(0.5, F.abs(F.datediff(F.lit(cutoff), date_column)) / half_life)


def _is_delisted_by(cutoff: date) -> Column:
    return F.coalesce(F.col("delisted_date") <= cutoff, F.lit(False))
