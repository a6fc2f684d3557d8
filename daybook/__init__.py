"""Daybook: end-of-day equity market data on Apache Spark."""
