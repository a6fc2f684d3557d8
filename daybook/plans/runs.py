"""Run records, failure isolation and manifest writing."""

import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from daybook import schemas
from daybook.markets import MarketDay
from daybook.runtime import create_local_table
from daybook.sources.manifests import STATUS_FAILED, STATUS_SUCCESS
from daybook.store import Store

log = logging.getLogger(__name__)


class Run(NamedTuple):
    """The outcome and metrics of a run for one market-day.

    `fetched_count` is measured before deduplication. `quarantined_count` covers validation
    failures only; failed provider calls are in the quarantine log. `off_date_count` and
    `duplicate_count` count bars that triggered a warning, and are `None` if the job skips those
    checks.
    """

    market: str
    date: date
    universe_size: int = 0
    fetched_count: int = 0
    quarantined_count: int = 0
    skipped_count: int = 0
    files_written: tuple[str, ...] = ()
    errors: tuple[str, ...] = ()
    off_date_count: int | None = None
    duplicate_count: int | None = None

    @property
    def status(self) -> str:
        """Return `STATUS_FAILED` if the run has any errors, otherwise `STATUS_SUCCESS`."""
        return STATUS_FAILED if self.errors else STATUS_SUCCESS

    def after_universe(self, universe_size: int) -> "Run":
        """Return a copy with the universe size set and the master and snapshot marked written."""
        files = ("instruments", "universe", *self.files_written)
        return self._replace(universe_size=universe_size, files_written=files)


def now() -> datetime:
    """Return the current UTC timestamp, for audit columns."""
    return datetime.now(UTC)


def load_with_failure_isolation(
    days: Sequence[MarketDay], load_fn: Callable[[Sequence[MarketDay]], list[Run]]
) -> list[Run]:
    """Load all days in one batch. On a Spark error, bisect and retry to isolate the failed days."""
    try:
        return load_fn(days) if days else []
    except (PySparkException, Py4JJavaError) as error:
        log.warning("loading %s to %s failed", days[0], days[-1], exc_info=True)
        message, _, _stack_trace = str(error).partition("\n\tat ")
    if len(days) == 1:
        return [Run(*days[0], errors=(message,))]
    halves = days[: len(days) // 2], days[len(days) // 2 :]
    return [
        run for half in halves for run in load_with_failure_isolation(half, load_fn)
    ]


def write_manifests(store: Store, runs: Sequence[Run], started_at: datetime) -> None:
    """Overwrite the JSON manifest for each run's day. Call this only after the data is written.

    Days loaded in the same batch share their start time, finish time and duration.
    """
    finished_at = now()
    timing = {
        "started_at": started_at,
        "finished_at": finished_at,
        "duration_seconds": (finished_at - started_at).total_seconds(),
    }
    records = []
    for run in runs:
        log.log(
            logging.ERROR if run.errors else logging.INFO, "%s: %s", run.status, run
        )
        if run.off_date_count or run.duplicate_count:
            counts = run.off_date_count, run.duplicate_count
            log.warning(
                "%s %s: %d off-date and %d duplicate bars",
                run.market,
                run.date,
                *counts
            )
        record = run._asdict() | timing | {"status": run.status, "run_date": run.date}
        records.append([record[name] for name in schemas.STORED_MANIFEST.names])
    if records:
        store.manifests.overwrite(
            create_local_table(store.spark, records, schemas.STORED_MANIFEST)
        )
