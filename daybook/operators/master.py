"""Apply daily universe snapshots to the instrument master.

Applying a snapshot inserts new ids, updates the attributes of listed ones, delists active ids that
are missing and relists inactive ids that reappear. A snapshot rejected by the guard only updates
`last_updated`.

Once the guard has checked the days, there is no need to loop over them. An instrument's final
state is determined by its observations (`Replay.sightings`): its row in the opening master and its
rows in the accepted snapshots. Any number of days therefore costs one shuffle by instrument, with
at most one row per instrument and day.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, zip_longest
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook import schemas
from daybook.markets import MarketDay
from daybook.operators.guard import (
    DEFAULT_SAFETY_THRESHOLD,
    GUARD_STEP_SCHEMA,
    GuardStep,
    evaluate_guard_steps,
)
from daybook.operators.normalize import conform_to_schema
from daybook.runtime import broadcast_days, create_local_table
from daybook.schemas import INSTRUMENT_KEY, MARKET_DAY_KEY

# Mutable attributes come from the latest accepted observation, immutable ones from the first.
MUTABLE_ATTRIBUTES = ("ticker", "name", "exchange")
IMMUTABLE_ATTRIBUTES = ("asset_type", "currency", "first_seen")

_TIMELINE_SCHEMA = schemas.table(
    schemas.MARKET_DAY,
    ordinal=schemas.INT,
    next_accepted=schemas.DATE,
    last_rejected=schemas.DATE,
)


@dataclass(frozen=True)
class Replay:
    """An opening master, the snapshots to apply to it, and the guard result for each day."""

    opening: DataFrame
    snapshots: DataFrame
    steps: Sequence[GuardStep]

    @classmethod
    def of(
        cls,
        opening: DataFrame,
        snapshots: DataFrame,
        days: Iterable[MarketDay],
        threshold: float = DEFAULT_SAFETY_THRESHOLD,
        threshold_overrides: Mapping[MarketDay, float] | None = None,
    ) -> "Replay":
        """Create a replay by running the guard over `days`. Snapshots of other days are ignored."""
        return cls(
            opening,
            snapshots,
            evaluate_guard_steps(
                opening, snapshots, days, threshold, threshold_overrides
            ),
        )

    def guard_report(self) -> DataFrame:
        """Return the guard results as a DataFrame."""
        return create_local_table(
            self.opening.sparkSession, self.steps, GUARD_STEP_SCHEMA
        )

    def sightings(self) -> DataFrame:
        """Return all observations: the union of the opening master and the accepted snapshots.

        Opening rows have a null `run_date` and an `ordinal` of 0; each market's accepted days are
        numbered from 1. `next_accepted` is the next accepted day after the row's, and
        `last_rejected` is the market's last rejected day; either is null if there is none.
        """
        spark = self.opening.sparkSession
        timeline = broadcast_days(
            create_local_table(spark, self._timeline(), _TIMELINE_SCHEMA)
        )
        opening_rows = (
            conform_to_schema(self.opening, schemas.INSTRUMENT)
            .join(timeline.filter(F.col("ordinal") == 0), "market", "left")
            .withColumn("ordinal", F.lit(0))
        )
        snapshot_rows = (
            conform_to_schema(self.snapshots, schemas.SNAPSHOT)
            .join(timeline, MARKET_DAY_KEY)
            .withColumns({"is_active": F.lit(True), "first_seen": F.col("run_date")})
        )
        return opening_rows.unionByName(snapshot_rows)

    def master(self) -> DataFrame:
        """Return the instrument master after the last step."""
        is_opening = F.col("ordinal") == 0
        last_value_columns = (
            *MUTABLE_ATTRIBUTES,
            "is_active",
            "run_date",
            "next_accepted",
            "last_rejected",
        )
        summary = (
            self.sightings()
            .groupBy("source_id", "market")
            .agg(
                *[
                    F.min_by(name, "ordinal").alias(name)
                    for name in IMMUTABLE_ATTRIBUTES
                ],
                *[F.max_by(name, "ordinal").alias(name) for name in last_value_columns],
                F.max(F.when(is_opening, F.col("delisted_date"))).alias(
                    "opening_delisted_date"
                ),
                F.max(F.when(is_opening, F.col("last_updated"))).alias(
                    "opening_last_updated"
                ),
                (F.count_if("is_active") == F.max("ordinal") + 1).alias("never_away"),
            )
        )
        was_active = F.col("is_active")
        is_newly_delisted = was_active & F.col("next_accepted").isNotNull()
        status_unchanged = ~was_active | F.col("never_away")
        return summary.withColumns(
            {
                "is_active": was_active & ~is_newly_delisted,
                "delisted_date": F.when(is_newly_delisted, F.col("next_accepted")).when(
                    status_unchanged, F.col("opening_delisted_date")
                ),
                "last_updated": F.coalesce(
                    F.greatest("run_date", "last_rejected"), "opening_last_updated"
                ),
            }
        ).select(*schemas.INSTRUMENT.names)

    def active_by_day(self) -> DataFrame:
        """Return `(market, run_date, source_id)` for the instruments active after each step.

        A rejected day carries forward the ids of the last accepted snapshot, or of the opening
        master if there is none.
        """
        effective_ordinals = []
        for market, steps in groupby(self.steps, key=attrgetter("market")):
            ordinal = 0
            for step in steps:
                ordinal += not step.tripped
                effective_ordinals.append((market, step.run_date, ordinal))
        schema = schemas.table(schemas.MARKET_DAY, ordinal=schemas.INT)
        days = broadcast_days(
            create_local_table(self.opening.sparkSession, effective_ordinals, schema)
        )
        active_ids = (
            self.sightings().filter("is_active").select(*INSTRUMENT_KEY, "ordinal")
        )
        return active_ids.join(days, ["market", "ordinal"]).select(
            *MARKET_DAY_KEY, "source_id"
        )

    def _timeline(self) -> Iterable[tuple]:
        for market, group in groupby(self.steps, key=attrgetter("market")):
            steps = list(group)
            accepted_dates = [step.run_date for step in steps if not step.tripped]
            last_rejected = max(
                (step.run_date for step in steps if step.tripped), default=None
            )
            for ordinal, (run_date, next_accepted) in enumerate(
                zip_longest([None, *accepted_dates], accepted_dates)
            ):
                yield market, run_date, ordinal, next_accepted, last_rejected


def filter_to_active(df: DataFrame, active: DataFrame) -> DataFrame:
    """Keep rows whose instrument is active on their run date, according to `Replay.active_by_day`."""
    return df.join(active, ["source_id", *MARKET_DAY_KEY], "left_semi")
