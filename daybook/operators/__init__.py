"""Transformations used by the load pipelines. Each processes multiple markets and days at once."""
