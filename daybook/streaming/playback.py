"""Replay archived tables through a streaming job to simulate incremental file arrival."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook.runtime import new_scratch_path
from daybook.streaming.feed import Feed


def play_back(
    archive: DataFrame | Mapping[str, DataFrame],
    arrival_col: str,
    start_job: Callable[[Feed], StreamingQuery],
    num_waves: int = 3,
) -> None:
    """Replay one table, or several keyed by name, in `num_waves` chunks ordered by `arrival_col`.

    The job is started after each wave is written and stops once it has caught up, so every wave
    after the first is processed by a job that resumed from its checkpoint.
    """
    tables = archive if isinstance(archive, Mapping) else {None: archive}
    spark = next(iter(tables.values())).sparkSession
    scratch_dir = new_scratch_path(spark, "playback")
    feed = Feed(spark, f"{scratch_dir}/landing", f"{scratch_dir}/state")
    wave_exprs = {
        name: _assign_wave(df, arrival_col, num_waves) for name, df in tables.items()
    }
    for wave in range(num_waves):
        for name, df in tables.items():
            df.filter(wave_exprs[name] == wave).write.mode("append").parquet(
                feed.path(name)
            )
        start_job(feed).awaitTermination()


def _assign_wave(df: DataFrame, arrival_col: str, num_waves: int) -> Column:
    arrival_time = F.col(arrival_col).cast("double")
    probabilities = [wave / num_waves for wave in range(1, num_waves)]
    boundaries = df.select(arrival_time.alias(arrival_col)).approxQuantile(
        arrival_col, probabilities, 0.01
    )
    return sum(
        (F.when(arrival_time > boundary, 1).otherwise(0) for boundary in boundaries),
        F.lit(0),
    )
