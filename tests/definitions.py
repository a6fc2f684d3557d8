"""Mapping from query to reference SQL, for every query that has a SQL definition."""

from daybook.queries import (
    analytics,
    ingestion,
    loads,
    monitoring,
    serving,
    storage,
    streams,
    universe,
    validation,
)

REFERENCE_SQL = {
    loads.daily_run_krx: loads.DAILY_KRX_BARS_SQL,
    loads.daily_run_us: loads.DAILY_US_BARS_SQL,
    loads.backfill_krx: loads.BACKFILLED_KRX_BARS_SQL,
    loads.backfill_us: loads.BACKFILLED_US_BARS_SQL,
    loads.backfill_quarantine_log: loads.BACKFILL_LOG_SQL,
    loads.backfill_run_manifests: loads.BACKFILL_MANIFESTS_SQL,
    loads.backfill_dry_run: loads.BACKFILL_PLAN_SQL,
    ingestion.ingest_krx_bars: ingestion.KRX_BARS_SQL,
    ingestion.ingest_krx_adjusted: ingestion.KRX_ADJUSTED_PRICES_SQL,
    ingestion.fill_adjusted_from_raw: ingestion.KRX_BARS_ADJUSTED_AS_RAW_SQL,
    ingestion.merge_raw_adjusted: ingestion.KRX_BARS_ADJUSTED_BY_PROVIDER_SQL,
    ingestion.ingest_us_bars: ingestion.US_BARS_SQL,
    ingestion.ingest_errors: ingestion.CALL_ERRORS_SQL,
    ingestion.normalize_bars: ingestion.TYPED_BARS_SQL,
    validation.validate_bars: validation.VALID_BARS_SQL,
    validation.quarantine_entries: validation.QUARANTINE_ENTRIES_SQL,
    validation.validation_counts: validation.VALIDATION_COUNTS_SQL,
    validation.rule_violations: validation.RULE_VIOLATIONS_SQL,
    validation.duplicate_bar_keys: validation.DUPLICATE_KEYS_SQL,
    universe.universe_snapshots: universe.SNAPSHOTS_SQL,
    universe.filter_watchlist: universe.WATCHLIST_UNIVERSES_SQL,
    universe.filter_ticker_file: universe.TICKER_FILE_UNIVERSE_SQL,
    universe.reconcile_instruments: universe.RECONCILED_MASTER_SQL,
    universe.backfill_instruments: universe.BACKFILLED_MASTER_SQL,
    universe.late_backfill_instruments: universe.BACKFILLED_MASTER_SQL,
    universe.rebuild_instruments: universe.REBUILT_MASTER_SQL,
    universe.delisting_guard: universe.GUARD_REPORT_SQL,
    universe.active_by_day: universe.ACTIVE_BY_DAY_SQL,
    universe.listing_events: universe.LISTING_EVENTS_SQL,
    universe.attribute_changes: universe.ATTRIBUTE_CHANGES_SQL,
    universe.listing_spells: universe.LISTING_SPELLS_SQL,
    storage.write_bar_store: storage.BAR_INVENTORY_SQL,
    storage.refresh_store: storage.REFRESHED_BARS_SQL,
    storage.recover_failed_runs: storage.RECOVERY_REPORT_SQL,
    storage.run_history: storage.RUN_HISTORY_SQL,
    storage.load_dividends: storage.NOTIFIED_DIVIDENDS_SQL,
    storage.load_splits: storage.NOTIFIED_SPLITS_SQL,
    storage.derive_splits: storage.DERIVED_SPLITS_SQL,
    storage.derive_dividends: storage.DERIVED_DIVIDENDS_SQL,
    serving.active_price_history: serving.ACTIVE_PRICE_HISTORY_SQL,
    serving.query_bars: serving.BAR_REQUESTS_SQL,
    serving.query_universe: serving.UNIVERSE_REQUESTS_SQL,
    serving.query_quarantine_log: serving.LOG_REQUESTS_SQL,
    serving.ticker_series: serving.TICKER_SERIES_SQL,
    serving.price_panel: serving.PRICE_PANEL_SQL,
    serving.cross_section: serving.CROSS_SECTION_SQL,
    serving.quarantine_for_day: serving.FAILURES_OF_DAY_SQL,
    serving.quarantine_daily_counts: serving.DAILY_FAILURE_COUNTS_SQL,
    serving.adhoc_sql: serving.COVERAGE_SUMMARY_SQL,
    monitoring.trading_day_gate: monitoring.TRADING_DAY_GATE_SQL,
    monitoring.listing_exclusions: monitoring.LISTING_EXCLUSIONS_SQL,
    monitoring.fetch_coverage: monitoring.FETCH_COVERAGE_SQL,
    monitoring.check_adjusted_strict: monitoring.STRICT_ADJUSTED_FAILURES_SQL,
    monitoring.price_spikes: monitoring.PRICE_SPIKES_SQL,
    monitoring.explain_spikes: monitoring.SPIKE_CAUSES_SQL,
    monitoring.suspected_halts: monitoring.SUSPECTED_HALTS_SQL,
    monitoring.halt_episodes: monitoring.HALT_EPISODES_SQL,
    monitoring.master_bar_audit: monitoring.MASTER_BAR_AUDIT_SQL,
    monitoring.store_gaps: monitoring.STORE_GAPS_SQL,
    monitoring.manifest_audit: monitoring.MANIFEST_AUDIT_SQL,
    monitoring.restated_bars: monitoring.RESTATED_BARS_SQL,
    monitoring.stale_adjustments: monitoring.STALE_ADJUSTMENTS_SQL,
    monitoring.rebackfill_plan: monitoring.REBACKFILL_PLAN_SQL,
    monitoring.quarantine_recovery: monitoring.QUARANTINE_RECOVERY_SQL,
    monitoring.quarantine_streaks: monitoring.FAILURE_STREAKS_SQL,
    analytics.daily_returns: analytics.DAILY_RETURNS_SQL,
    analytics.rolling_statistics: analytics.ROLLING_STATISTICS_SQL,
    analytics.max_drawdown: analytics.MAX_DRAWDOWN_SQL,
    analytics.monthly_bars: analytics.MONTHLY_BARS_SQL,
    analytics.backtest_panel: analytics.BACKTEST_PANEL_SQL,
    analytics.liquid_universe: analytics.MOST_TRADED_SQL,
    analytics.survivorship_index: analytics.SURVIVORSHIP_INDEX_SQL,
    analytics.watchlist_returns: analytics.WATCHLIST_RETURNS_SQL,
    analytics.cross_market_beta: analytics.BENCHMARK_BETAS_SQL,
    analytics.clipped_return_outliers: analytics.CLIPPED_OUTLIERS_SQL,
    analytics.alias_groups: analytics.ALIAS_GROUPS_SQL,
    streams.incremental_ingest: streams.DELIVERED_BARS_SQL,
    streams.stream_krx_ingest: streams.KRX_SESSION_BARS_SQL,
    streams.stream_us_ingest: streams.US_SESSION_BARS_SQL,
    streams.stream_instrument_master: universe.CURRENT_MASTER_SQL,
    streams.stream_price_spikes: monitoring.PRICE_SPIKES_SQL,
    streams.stream_quarantine_counts: streams.FAILURE_TALLIES_SQL,
    streams.stream_fetch_health: streams.FETCH_HEALTH_SQL,
    streams.stream_run_manifests: streams.STREAMED_MANIFESTS_SQL,
    streams.stream_watchlist_run: streams.WATCHED_US_BARS_SQL,
    storage.refresh_run_manifests: storage.REFRESHED_MANIFESTS_SQL,
    loads.load_warnings: loads.LOAD_WARNINGS_SQL,
    monitoring.corporate_action_audit: monitoring.NOTICE_AUDIT_SQL,
}
