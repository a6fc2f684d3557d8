"""Per-instrument return outlier detection using iterative sigma clipping."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.analytics.returns import compute_daily_returns
from daybook.operators.series import SERIES_KEY
from daybook.runtime import register_pickle_by_value
from daybook.schemas import INSTRUMENT_KEY

register_pickle_by_value(__name__)

_OUTLIERS_SCHEMA = "array<struct<position: int, removed_in: int, z_score: double>>"
_OUTLIERS_ARROW_TYPE = pa.list_(
    pa.struct(
        {"position": pa.int32(), "removed_in": pa.int32(), "z_score": pa.float64()}
    )
)
# Lets borderline series pass the prefilter, since Spark and NumPy may round differently.
_TOLERANCE_FACTOR = 1 - 1e-6


def find_return_outliers(
    bars: DataFrame, sigmas: float = 5.0, min_remaining: int = 30
) -> DataFrame:
    """Find outlier returns by sigma clipping each instrument's series until convergence.

    Each iteration removes all returns more than `sigmas` standard deviations from the mean of the
    remaining returns. Iterating exposes outliers masked by a larger bad price. `removed_in` is the
    iteration that removed the return, and `z_score` is its z-score in that iteration.

    A series has at most one value per calendar day, so all its iterations run in one task after a
    single shuffle. Series with no outliers in the first iteration are filtered out in the JVM.
    """

    @F.arrow_udf(_OUTLIERS_SCHEMA)
    def sigma_clip_udf(series: pa.Array) -> pa.Array:
        outliers = [
            list(_sigma_clip(s.values.to_numpy(), sigmas, min_remaining))
            for s in series
        ]
        return pa.array(outliers, _OUTLIERS_ARROW_TYPE)

    max_deviation = F.greatest(F.max("ret") - F.avg("ret"), F.avg("ret") - F.min("ret"))
    has_outlier = max_deviation > sigmas * _TOLERANCE_FACTOR * F.stddev_samp("ret")
    outlier = F.col("series")[F.col("position")]
    return (
        compute_daily_returns(bars)
        .groupBy(*SERIES_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("date", "ret"))).alias("series"),
            has_outlier.alias("has_outlier"),
        )
        .filter("has_outlier")
        .select("*", F.inline(sigma_clip_udf("series.ret")))
        .select(
            *INSTRUMENT_KEY,
            outlier["date"].alias("date"),
            outlier["ret"].alias("ret"),
            "removed_in",
            "z_score",
        )
    )


def _sigma_clip(
    returns: np.ndarray, sigmas: float, min_remaining: int
) -> Iterator[tuple]:
    positions = np.arange(len(returns))
    iteration = 0
    while len(returns) >= min_remaining and returns.min() < returns.max():
        iteration += 1
        z_scores = (returns - returns.mean()) / returns.std(ddof=1)
        is_outlier = np.abs(z_scores) > sigmas
        if not is_outlier.any():
            return
        for position, z_score in zip(positions[is_outlier], z_scores[is_outlier]):
            yield position, iteration, z_score
        returns = returns[~is_outlier]
        positions = positions[~is_outlier]
