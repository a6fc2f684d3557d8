"""Per-instrument time series over stored bars.

All per-instrument history calculations build on this module. Bars are shuffled once by instrument
and sorted by date; downstream windows, joins and aggregations on the instrument reuse that
partitioning. A run stores at most one bar per instrument and date, however often it was fetched,
so each series is bounded by the calendar and task size does not grow with data volume.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from daybook.functions.columns import all_of, is_positive
from daybook.operators.calendar import build_sessions_in_range
from daybook.runtime import broadcast_days
from daybook.schemas import BAR_KEY

# The instrument key with the id first, since Spark's sort compares the first column's prefix first.
SERIES_KEY = ["source_id", "market"]


def history_window() -> WindowSpec:
    """Return a window partitioned by instrument and ordered by date."""
    return Window.partitionBy(*SERIES_KEY).orderBy("date")


def lag_value(column: Column | str) -> Column:
    """Return the value from the instrument's previous row, regardless of any gap in dates."""
    return F.lag(column).over(history_window())


def lag_non_null(column: Column) -> Column:
    """Return the last non-null value from the instrument's preceding rows."""
    preceding_window = history_window().rowsBetween(Window.unboundedPreceding, -1)
    return F.last(column, ignorenulls=True).over(preceding_window)


def get_current_bars(bars: DataFrame) -> DataFrame:
    """Keep the latest run's bar per instrument and date, as later runs may correct earlier ones."""
    flagged = bars.withColumn("is_last", _is_latest_for_date())
    return flagged.filter("is_last").drop("is_last")


def get_usable_bars(bars: DataFrame, *columns: str) -> DataFrame:
    """Return the current bars in which all of `columns` are finite and positive.

    There is no fallback to an older run when the current bar is unusable.
    """
    return get_current_bars(bars).filter(
        all_of(is_positive(F.col(name)) for name in columns)
    )


def align_bars_with_sessions(
    bars: DataFrame, instruments: DataFrame, holidays: DataFrame, start: date, end: date
) -> DataFrame:
    """Align the current bars with the sessions on which each instrument was listed.

    Returns one row per instrument and date that has a bar, a session or both. `position` is the
    session number within the range and is null where no bar was expected; `run_date` is null where
    there is no bar.

    Session rows are never shuffled. Each master row is repartitioned together with the instrument's
    bars and only then expanded to one row per session. A session row sorts directly after the bars
    of its date and takes its values from the preceding row.
    """
    sessions = build_sessions_in_range(
        instruments.select("market").distinct(), holidays, start, end
    )
    open_days = broadcast_days(sessions.toDF("open_market", "open_day", "position"))
    open_day = F.col("open_day")
    delisted_date = F.col("delisted_date")
    # Master rows have a null date. Bars get a null join key and pass through the join unchanged.
    is_listed = (
        (F.when(F.col("date").isNull(), F.col("market")) == F.col("open_market"))
        & (open_day >= F.col("first_seen"))
        & (delisted_date.isNull() | (open_day < delisted_date))
    )

    def get_current_bar_value(name: str) -> Column:
        follows_bar = F.lag("date").over(_date_and_run_window()) == F.col("date")
        bar_value = F.when(F.col("position").isNull(), F.col(name))
        return bar_value.when(
            follows_bar, F.lag(name).over(_date_and_run_window())
        ).alias(name)

    listings = instruments.select(*SERIES_KEY, "first_seen", "delisted_date")
    value_columns = [
        get_current_bar_value(name) for name in bars.columns if name not in BAR_KEY
    ]
    return (
        bars.unionByName(listings, allowMissingColumns=True)
        .repartition(*SERIES_KEY)
        .join(open_days, is_listed, "left")
        .withColumn("date", F.coalesce("date", open_day))
        .select(
            *BAR_KEY, "position", *value_columns, _is_latest_for_date().alias("is_last")
        )
        .filter(F.col("is_last") & F.col("date").isNotNull())
        .drop("is_last")
    )


def _date_and_run_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEY).orderBy("date", F.asc_nulls_last("run_date"))


def _is_latest_for_date() -> Column:
    return ~F.lead("date").over(_date_and_run_window()).eqNullSafe(F.col("date"))
