"""Score stored bars for anomalies, to catch provider errors that pass all rule-based checks.

Each bar gets several metrics that are independent of currency and price level. The model is the
median and 95th percentile of each metric per market and asset type. The tail probability drops
tenfold between the two, so a score of `n` means "about one in 10ⁿ", assuming the tail keeps
decaying at that rate. Percentiles are robust to the errors present in the training data.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.columns import is_positive
from daybook.operators.normalize import extract_notified_splits
from daybook.operators.series import SERIES_KEY, get_current_bars, history_window
from daybook.runtime import materialize
from daybook.schemas import BAR_KEY, INSTRUMENT_KEY, RAW_PRICES

ANOMALY_THRESHOLD = 6.0

# Maps each metric to its minimum spread. Without this floor, a metric that is almost always zero
# would flag rounding noise as anomalous.
ANOMALY_METRICS = {
    "price_blip": 1.0,
    "price_jump": 1.0,
    "wide_range": 1.0,
    "odd_volume": 0.25,
    "adjustment_blip": 0.002,
    "uneven_adjustment": 0.002,
}

# Shrink each instrument's typical daily move toward a prior with this weight (in days) and size,
# so that short or flat histories do not make every move look extreme.
_PRIOR_DAYS, _PRIOR_MOVE = 10, 0.015


def score_bars(
    bars: DataFrame,
    instruments: DataFrame,
    notices: DataFrame,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Return each current bar's `score`, highest-scoring metric (`reason`) and `anomalous` flag."""
    asset_types = instruments.select(*INSTRUMENT_KEY, "asset_type")
    metrics = materialize(
        _compute_metrics(bars, notices)
        .join(asset_types, SERIES_KEY, "left")
        .fillna("unknown", "asset_type"),
        "bar-measures",
    )
    peer_group = ["market", "asset_type"]
    percentiles = [
        F.percentile_approx(name, [0.5, 0.95], accuracy=1000).alias(f"{name}_norm")
        for name in ANOMALY_METRICS
    ]
    baselines = materialize(metrics.groupBy(*peer_group).agg(*percentiles), "bar-norms")

    def score_metric(name: str) -> Column:
        median = F.col(f"{name}_norm")[0]
        p95 = F.col(f"{name}_norm")[1]
        score = (F.col(name) - median) / F.greatest(
            p95 - median, F.lit(ANOMALY_METRICS[name])
        )
        return F.when(
            score > 0, F.struct(score.alias("score"), F.lit(name).alias("reason"))
        )

    score = F.zeroifnull("worst.score")
    return (
        metrics.join(baselines, peer_group)
        .withColumn("worst", F.greatest(*map(score_metric, ANOMALY_METRICS)))
        .select(
            *BAR_KEY,
            score.alias("score"),
            "worst.reason",
            (score > threshold).alias("anomalous"),
        )
    )


def _compute_metrics(bars: DataFrame, notices: DataFrame) -> DataFrame:
    """Compute `ANOMALY_METRICS` for each current bar. A metric is null if its inputs are missing."""
    series_window = Window.partitionBy(*SERIES_KEY)
    splits = extract_notified_splits(notices).groupBy(*SERIES_KEY)
    log_factors = [_safe_log(f"adj_{name}") - _safe_log(name) for name in RAW_PRICES]
    log_close, log_factor, smoothed, daily_move = map(
        F.col, ["level", "factor", "smooth", "move"]
    )

    series = (
        get_current_bars(bars)
        .select(
            *BAR_KEY,
            _safe_log("close").alias("level"),
            log_factors[-1].alias("factor"),
            _safe_log("volume").alias("size"),
            (_safe_log("high") - _safe_log("low")).alias("range"),
            (F.greatest(*log_factors) - F.least(*log_factors)).alias(
                "uneven_adjustment"
            ),
        )
        .withColumns(
            {
                "smooth": _median_filter(log_close),
                "smooth_factor": _median_filter(log_factor),
                "move": F.abs(log_close - _previous_non_null(log_close)),
                "last_priced": _previous_non_null(
                    F.when(log_close.isNotNull(), F.col("date"))
                ),
            }
        )
        .join(splits.agg(F.collect_set("date").alias("splits")), SERIES_KEY, "left")
    )

    num_days = F.count(daily_move).over(series_window)
    median_move = F.zeroifnull(F.median(daily_move).over(series_window))
    typical_move = (num_days * median_move + _PRIOR_DAYS * _PRIOR_MOVE) / (
        num_days + _PRIOR_DAYS
    )
    # A split affects only the raw series, and a stale adjustment only the adjusted series.
    adjusted = smoothed + F.col("smooth_factor")
    jump = F.least(
        F.abs(smoothed - _previous_non_null(smoothed)),
        F.abs(adjusted - _previous_non_null(adjusted)),
    )
    has_split_notice = F.exists(
        "splits",
        lambda split_date: (split_date > F.col("last_priced"))
        & (split_date <= F.col("date")),
    )
    # Use traded value rather than volume because it is unaffected by splits.
    log_traded_value = F.col("size") + smoothed
    return series.select(
        *BAR_KEY,
        (F.abs(log_close - smoothed) / typical_move).alias("price_blip"),
        (F.when(has_split_notice, 0.0).otherwise(jump) / typical_move).alias(
            "price_jump"
        ),
        (F.abs("range") / typical_move).alias("wide_range"),
        F.abs(log_traded_value - F.median(log_traded_value).over(series_window)).alias(
            "odd_volume"
        ),
        F.abs(log_factor - F.col("smooth_factor")).alias("adjustment_blip"),
        "uneven_adjustment",
    )


def _safe_log(name: str) -> Column:
    return F.log(F.when(is_positive(F.col(name)), F.col(name)))


def _previous_non_null(value: Column) -> Column:
    """Return the instrument's last non-null value before the current row."""
    return F.last(value, True).over(
        history_window().rowsBetween(Window.unboundedPreceding, -1)
    )


def _median_filter(value: Column) -> Column:
    """Apply a centred three-point median filter, which removes one-day spikes but preserves
    level shifts."""
    prev_value = F.coalesce(_previous_non_null(value), value)
    next_value = F.coalesce(
        F.lead(value).over(history_window()),
        F.lead(value, 2).over(history_window()),
        value,
    )
    median = F.greatest(
        F.least(prev_value, next_value),
        F.least(F.greatest(prev_value, next_value), value),
    )
    return F.when(value.isNotNull(), median)
