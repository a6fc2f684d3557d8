"""Reconcile the stored datasets with each other and with the trading calendar."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.columns import (
    concat_matching_labels,
    explode_labels,
    first_matching_label,
)
from daybook.functions.rules import has_date_mismatch
from daybook.operators.quarantine import VALIDATION
from daybook.operators.series import SERIES_KEY, get_current_bars
from daybook.schemas import BAR_KEY, INSTRUMENT_KEY, MARKET_DAY_KEY
from daybook.sources.manifests import STATUS_SUCCESS


def compute_control_totals(bars: DataFrame) -> DataFrame:
    """Compute control totals for each stored market-day, for reconciliation with the source."""
    return bars.groupBy(*MARKET_DAY_KEY).agg(
        F.count("*").alias("bars"),
        F.count_distinct("source_id").alias("instruments"),
        F.count_if(has_date_mismatch()).alias("off_date"),
        F.count("adj_close").alias("adjusted"),
        F.min("source_id").alias("first_id"),
        F.max("source_id").alias("last_id"),
        F.try_sum("volume").alias("volume"),
    )


def summarize_market_days(
    bars: DataFrame, instruments: DataFrame, quarantine_log: DataFrame, runs: DataFrame
) -> DataFrame:
    """Summarize each market-day that has a bar, a quarantine log entry or a manifest."""
    quarantine_counts = quarantine_log.groupBy(*MARKET_DAY_KEY).agg(
        F.count("*").alias("quarantined")
    )
    return (
        bars.join(instruments.select(*INSTRUMENT_KEY, "is_active"), SERIES_KEY, "left")
        .groupBy(*MARKET_DAY_KEY)
        .agg(
            F.count("*").alias("bars"),
            F.count_if(has_date_mismatch()).alias("off_date"),
            F.count_if("is_active").alias("active_bars"),
        )
        .join(quarantine_counts, MARKET_DAY_KEY, "full")
        .join(
            runs.select(*MARKET_DAY_KEY, "readable", "status"), MARKET_DAY_KEY, "full"
        )
        .fillna(0)
    )


def with_stored_bar_counts(market_days: DataFrame, bars: DataFrame) -> DataFrame:
    """Add a `bars` column with the number of bars stored for each market-day."""
    bar_counts = bars.groupBy(*MARKET_DAY_KEY).agg(F.count("*").alias("bars"))
    return market_days.join(bar_counts, MARKET_DAY_KEY, "left").fillna(0, "bars")


def store_gaps(bars: DataFrame, runs: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return each session's `state` and the market's latest `ok` session on or before it.

    The states are `no_manifest`, `unreadable`, `failed`, `empty` and `ok`.
    """
    market_days = sessions.select("market", F.col("date").alias("run_date"))
    state = first_matching_label(
        {
            "no_manifest": F.col("readable").isNull(),
            "unreadable": ~F.col("readable"),
            "failed": ~F.col("status").eqNullSafe(STATUS_SUCCESS),
            "empty": F.col("bars") == 0,
        }
    ).otherwise("ok")
    running_window = Window.partitionBy("market").orderBy("run_date")
    last_ok = F.max(F.when(F.col("state") == "ok", F.col("run_date"))).over(
        running_window
    )
    return (
        with_stored_bar_counts(market_days, bars)
        .join(runs, MARKET_DAY_KEY, "left")
        .select(*MARKET_DAY_KEY, "bars", state.alias("state"))
        .withColumn("last_ok", last_ok)
    )


def audit_manifests(
    bars: DataFrame, quarantine_log: DataFrame, runs: DataFrame
) -> DataFrame:
    """Reconcile each successful run's manifest counts with the stored counts for its market-day.

    `problems` is a comma-separated list of inconsistencies, or null if there are none. Storing
    fewer bars than were fetched is allowed, since duplicates and invalid rows are dropped.
    """
    validation_failures = quarantine_log.filter(F.col("stage") == VALIDATION)
    logged_counts = validation_failures.groupBy(*MARKET_DAY_KEY).agg(
        F.count("*").alias("logged")
    )
    fetched = F.col("fetched_count")
    quarantined = F.col("quarantined_count")
    problems = concat_matching_labels(
        {
            "more_bars_than_fetched": F.col("bars") > fetched,
            "bars_missing": (F.col("bars") == 0) & (fetched > quarantined),
            "log_differs": F.col("logged") != quarantined,
        }
    )
    return (
        with_stored_bar_counts(runs.filter(F.col("status") == STATUS_SUCCESS), bars)
        .join(logged_counts, MARKET_DAY_KEY, "left")
        .fillna(0, "logged")
        .select(
            *MARKET_DAY_KEY,
            fetched,
            "bars",
            quarantined,
            "logged",
            problems.alias("problems"),
        )
    )


def audit_bars_against_master(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return one row per instrument and type of mismatch between its bars and its master record."""
    master = instruments.select(
        *INSTRUMENT_KEY,
        F.col("ticker").alias("master_ticker"),
        "first_seen",
        "delisted_date",
        F.lit(True).alias("in_master"),
    )
    bar_date = F.col("date")
    in_master = F.col("in_master").isNotNull()
    problem = explode_labels(
        {
            "not_in_master": ~in_master,
            "before_first_seen": bar_date < F.col("first_seen"),
            "after_delisting": bar_date >= F.col("delisted_date"),
            "other_ticker": in_master
            & bar_date.isNotNull()
            & ~F.col("ticker").eqNullSafe(F.col("master_ticker")),
            "no_bars": bar_date.isNull(),
        }
    )
    return (
        get_current_bars(bars)
        .select(*BAR_KEY, "ticker")
        .join(master, SERIES_KEY, "full")
        .withColumn("problem", problem)
        .groupBy(*INSTRUMENT_KEY, "problem")
        .agg(
            F.count(bar_date).alias("bars"),
            F.min(bar_date).alias("first_date"),
            F.max(bar_date).alias("last_date"),
        )
    )
