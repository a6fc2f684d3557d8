"""Summaries of the quarantine log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.calendar import build_sessions_in_range
from daybook.operators.quarantine import INGESTION
from daybook.operators.series import history_window
from daybook.runtime import broadcast_days
from daybook.schemas import INSTRUMENT_KEY


def count_daily_failures(quarantine_log: DataFrame) -> DataFrame:
    """Count log entries per market and trading date, sorted by date descending with nulls last."""
    counts = quarantine_log.groupBy("market", "date").agg(
        F.count("*").alias("quarantined")
    )
    return counts.orderBy(F.desc_nulls_last("date"), "market")


def find_failure_streaks(
    quarantine_log: DataFrame, holidays: DataFrame, min_sessions: int = 3
) -> DataFrame:
    """Find streaks of consecutive sessions in which an instrument was quarantined.

    Quarantined instruments are not retried, so a streak continues until someone investigates.
    """
    date_ranges = quarantine_log.groupBy("market").agg(
        F.min("run_date").alias("first_run"), F.max("run_date").alias("last_run")
    )
    sessions = build_sessions_in_range(
        date_ranges, holidays, F.col("first_run"), F.col("last_run")
    )
    failing_sessions = (
        quarantine_log.filter(F.col("source_id").isNotNull())
        .groupBy(*INSTRUMENT_KEY, F.col("run_date").alias("date"))
        .agg(
            F.count("*").alias("entries"),
            F.count_if(F.col("stage") == INGESTION).alias("ingestion_entries"),
        )
        .join(broadcast_days(sessions), ["market", "date"])
    )
    # Gaps and islands: session number minus row number is constant across consecutive sessions.
    streak_id = F.col("position") - F.row_number().over(history_window())
    return (
        failing_sessions.withColumn("streak", streak_id)
        .groupBy(*INSTRUMENT_KEY, "streak")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("sessions"),
            F.sum("entries").alias("entries"),
            F.sum("ingestion_entries").alias("ingestion_entries"),
        )
        .filter(F.col("sessions") >= min_sessions)
        .drop("streak")
    )
