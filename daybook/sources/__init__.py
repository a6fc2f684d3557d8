"""Readers that convert raw provider data into canonical records."""
