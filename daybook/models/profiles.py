"""Return profiles: normalized per-instrument return vectors whose dot products are correlations.

A profile has one element per date of its market: the mean-centered return, or 0 where the return
is missing. The vector is L2-normalized, and its dimension depends only on the market's calendar.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.analytics.returns import compute_valid_returns
from daybook.operators.series import SERIES_KEY
from daybook.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

MIN_OBSERVATIONS = 40
# Profiles are built in matrices of at most this many elements (32 MB).
_MAX_CELLS = 4_000_000
_SCHEMA = "market string, source_id string, observations long, profile array<double>"


@dataclass(frozen=True)
class Profiles:
    """Return profiles for all markets.

    Attributes:
        table: materialized DataFrame of `market`, `source_id`, `observations` and `profile`.
        dates: the date of each profile element, by market.
        counts: the number of profiles by market, omitting markets that have none.
    """

    table: DataFrame
    dates: dict[str, np.ndarray]
    counts: dict[str, int]


def build_profiles(
    bars: DataFrame, min_observations: int = MIN_OBSERVATIONS
) -> Profiles:
    """Build profiles for instruments with enough valid returns and non-zero variance."""
    calendars = bars.select("market", "date").distinct().groupBy("market")
    dates = {
        market: np.sort(np.array(market_dates, dtype="datetime64[D]"))
        for market, market_dates in calendars.agg(F.collect_list("date")).collect()
    }
    series = (
        compute_valid_returns(bars)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("observations"),
            F.sort_array(F.collect_list(F.struct("date", "ret"))).alias("returns"),
            (F.min("ret") < F.max("ret")).alias("varies"),
        )
        .filter(F.col("varies") & (F.col("observations") >= min_observations))
    )
    table = materialize(
        series.mapInArrow(partial(_build_profile_batches, dates=dates), _SCHEMA),
        "profiles",
    )
    return Profiles(table, dates, dict(table.groupBy("market").count().collect()))


def split_by_market(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split each batch by market, so that all profiles in a sub-batch have the same dimension."""
    for batch in batches:
        for market in batch["market"].unique():
            yield market.as_py(), batch.filter(pc.equal(batch["market"], market))


def to_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Convert a single market's profiles to a matrix with one row per profile."""
    return pc.list_flatten(batch["profile"]).to_numpy().reshape(len(batch), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _build_profile_batches(
    batches: Iterator[pa.RecordBatch], dates: dict[str, np.ndarray]
) -> Iterator[pa.RecordBatch]:
    for market, market_batch in split_by_market(batches):
        chunk_size = max(1, _MAX_CELLS // len(dates[market]))
        for start in range(0, len(market_batch), chunk_size):
            chunk = market_batch.slice(start, chunk_size)
            profiles = to_list_array(
                _build_normalized_matrix(chunk["returns"], dates[market])
            )
            yield chunk.select(["market", "source_id", "observations"]).append_column(
                "profile", profiles
            )


def _build_normalized_matrix(series: pa.ListArray, dates: np.ndarray) -> np.ndarray:
    lengths = series.value_lengths().to_numpy()
    row_indices = np.repeat(np.arange(len(series)), lengths)
    return_dates, returns = (
        field.to_numpy(zero_copy_only=False) for field in series.flatten().flatten()
    )
    means = np.bincount(row_indices, returns) / lengths
    matrix = np.zeros((len(series), len(dates)))
    matrix[row_indices, np.searchsorted(dates, return_dates)] = (
        returns - means[row_indices]
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
