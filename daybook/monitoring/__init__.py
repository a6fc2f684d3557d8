"""Read-only data quality warnings and audits for landed and stored data."""
