"""Compare each deterministic job with its DuckDB reference query on sample and edge-case data."""

import pytest

from quaywork.feed import crosschecks as feed_sql
from quaywork.feed import messages, quote_events, relays, results, traffic
from quaywork.quotes import copies, volume
from quaywork.quotes import crosschecks as quotes_sql
from quaywork.risk import crosschecks as risk_sql
from quaywork.risk import loads, maintenance, register, reports
from quaywork.transactions import crosschecks as txn_sql
from quaywork.transactions import reports as txn_reports
from quaywork.warehouse import crosschecks as warehouse_sql
from quaywork.warehouse import inventory, routines
from tests.support import assert_matches_sql

STATEMENTS = {
    loads.split_to_columns: risk_sql.SPLIT_LINES,
    loads.schema_cast: risk_sql.CAST_LINES,
    loads.ingest_quarantine: risk_sql.QUARANTINED_LINES,
    loads.loader_disagreements: risk_sql.LOADER_MISMATCHES,
    loads.resent_files: risk_sql.RESENT_FILES,
    loads.text_sink: risk_sql.EXPORTED_RESULTS,
    txn_reports.transaction_records: txn_sql.TRANSACTION_RECORDS,
    txn_reports.header_drift_report: txn_sql.HEADER_DRIFT,
    txn_reports.suggested_column_types: txn_sql.SUGGESTED_TYPES,
    inventory.table_scan: warehouse_sql.ALL_RESULTS,
    maintenance.table_overwrite: risk_sql.LANDED_RESULTS,
    copies.table_copy: quotes_sql.COPIED_QUOTES,
    inventory.dataset_copy: warehouse_sql.COLUMN_STATS,
    copies.view_snapshot_copy: quotes_sql.HIGH_COST_QUOTES,
    copies.copy_reconcile: quotes_sql.MIRROR_DIFFERENCES,
    copies.copy_incremental_merge: quotes_sql.SYNCHRONIZED_MIRROR,
    copies.copy_changed_days: quotes_sql.CHANGED_DAYS,
    copies.quote_history: quotes_sql.QUOTE_VERSIONS,
    copies.json_export_reload: quotes_sql.RELOADED_QUOTES,
    maintenance.pnl_upsert: risk_sql.MERGED_RESULTS,
    maintenance.pnl_replace_jobs: risk_sql.RELOADED_JOBS,
    maintenance.pnl_dedup_in_place: risk_sql.DISTINCT_RESULTS,
    reports.control_totals: risk_sql.CONTROL_TOTALS,
    copies.query_append: quotes_sql.PREMIUM_HISTORY,
    reports.job_summary_table: risk_sql.JOB_SUMMARY,
    reports.job_tail_risk: risk_sql.JOB_TAIL_RISK,
    reports.worst_scenarios: risk_sql.WORST_SCENARIOS,
    reports.desk_rollup: risk_sql.DESK_ROLLUP,
    reports.limit_breaches: risk_sql.LIMIT_BREACHES,
    reports.tail_contributions: risk_sql.TAIL_CONTRIBUTIONS,
    reports.job_statistics: risk_sql.JOB_STATISTICS,
    reports.rerun_changes: risk_sql.RERUN_CHANGES,
    reports.factor_coverage: risk_sql.FACTOR_COVERAGE,
    txn_reports.account_balances: txn_sql.ACCOUNT_BALANCES,
    messages.printed_payloads: feed_sql.PRINTED_PAYLOADS,
    volume.quote_items: quotes_sql.QUOTE_ITEMS,
    register.runs_with_books: risk_sql.RUNS_WITH_BOOKS,
    traffic.stream_subscription_counts: feed_sql.SUBSCRIPTION_COUNTS,
    relays.stream_sink: feed_sql.ALL_DELIVERIES,
    relays.stream_passthrough: feed_sql.DELIVERY_RECEIPTS,
    relays.stream_bounded_drain: feed_sql.LISTENER_RUNS,
    results.stream_pnl_ingest: feed_sql.STREAMED_RESULTS,
    results.stream_pnl_upsert: feed_sql.LATEST_RESULTS,
    results.stream_desk_totals: feed_sql.DESK_TOTALS,
    traffic.stream_window_counts: feed_sql.WINDOW_COUNTS,
    traffic.stream_publisher_sessions: feed_sql.PUBLISHER_SESSIONS,
    quote_events.stream_quote_latency: feed_sql.QUOTE_LATENCIES,
    register.job_completeness: risk_sql.JOB_COMPLETENESS,
    register.scenario_gaps: risk_sql.SCENARIO_GAPS,
    register.book_tree_rollup: risk_sql.BOOK_TOTALS,
    register.rerun_chain_roots: risk_sql.RERUN_FAMILIES,
    inventory.table_profile: warehouse_sql.COLUMN_PROFILES,
    inventory.hot_layout_keys: warehouse_sql.HOT_KEYS,
    routines.archive_results: warehouse_sql.ARCHIVE_CONTROL,
    routines.merge_summary: warehouse_sql.MERGED_SUMMARY,
    routines.quote_extract: warehouse_sql.QUOTE_EXTRACT,
}


@pytest.mark.parametrize("job", STATEMENTS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), STATEMENTS[job], data_dir)
