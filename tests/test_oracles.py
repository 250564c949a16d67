"""Jobs with an exact SQL statement of their result, compared with DuckDB on the same files."""

import os

import pytest

from tests.compare import diff
from tracelink.operators import link as link_ops
from tracelink.operators import relink as relink_ops
from tracelink.operators import traces as trace_ops
from tracelink.plans import linking, maintenance, reports

CASES = [
    (linking.link_cascade, link_ops.LINK_CASCADE_SQL),
    (linking.link_mode_counts, link_ops.LINK_MODE_COUNTS_SQL),
    (linking.tracking_key_extract, trace_ops.TRACKING_KEY_EXTRACT_SQL),
    (linking.trace_normalize, trace_ops.TRACE_NORMALIZE_SQL),
    (linking.distinct_tracking_keys, trace_ops.DISTINCT_TRACKING_KEYS_SQL),
    (linking.tracking_match_count, trace_ops.TRACKING_MATCH_COUNT_SQL),
    (linking.latest_trace, trace_ops.LATEST_TRACE_SQL),
    (linking.tracking_candidates, relink_ops.TRACKING_CANDIDATES_SQL),
    (linking.tracking_fanout, trace_ops.TRACKING_FANOUT_SQL),
    (linking.key_source_conflicts, trace_ops.KEY_SOURCE_CONFLICTS_SQL),
    (linking.trace_rewrite_audit, trace_ops.TRACE_REWRITE_AUDIT_SQL),
    (maintenance.index_upsert, trace_ops.INDEX_UPSERT_SQL),
    (maintenance.relink_by_trace, relink_ops.RELINK_BY_TRACE_SQL),
    (maintenance.relink_by_tracking, relink_ops.RELINK_BY_TRACKING_SQL),
    (maintenance.unmatched_backlog, relink_ops.UNMATCHED_BACKLOG_SQL),
    (maintenance.reconcile_by_trace, relink_ops.RECONCILE_BY_TRACE_SQL),
    (maintenance.reconcile_by_tracking, relink_ops.RECONCILE_BY_TRACKING_SQL),
    (maintenance.retention_purge_preview, maintenance.RETENTION_PURGE_PREVIEW_SQL),
    (maintenance.retention_purge, maintenance.RETENTION_PURGE_SQL),
    (maintenance.reconcile_sweep, maintenance.RECONCILE_SWEEP_SQL),
    (maintenance.link_microbatch, maintenance.LINK_MICROBATCH_SQL),
    (reports.link_coverage_by_pims_day, reports.LINK_COVERAGE_BY_PIMS_DAY_SQL),
    (reports.stale_backlog, reports.STALE_BACKLOG_SQL),
    (reports.feedback_score_summary, reports.FEEDBACK_SCORE_SUMMARY_SQL),
    (reports.feedback_rate_by_endpoint, reports.FEEDBACK_RATE_BY_ENDPOINT_SQL),
    (reports.peak_rate_by_ip, reports.PEAK_RATE_BY_IP_SQL),
    (reports.client_retry_report, reports.CLIENT_RETRY_REPORT_SQL),
    (reports.orphan_feedback, reports.ORPHAN_FEEDBACK_SQL),
    (reports.late_trace_report, reports.LATE_TRACE_REPORT_SQL),
    (reports.feedback_delay_by_pims, reports.FEEDBACK_DELAY_BY_PIMS_SQL),
    (reports.stored_tracking_repeats, reports.STORED_TRACKING_REPEATS_SQL),
    (reports.unlinked_reasons, reports.UNLINKED_REASONS_SQL),
    (reports.trace_arrival_lag, reports.TRACE_ARRIVAL_LAG_SQL),
    (reports.endpoint_rating_trend, reports.ENDPOINT_RATING_TREND_SQL),
    (linking.link_drift, link_ops.LINK_DRIFT_SQL),
    (maintenance.feedback_dedupe, maintenance.FEEDBACK_DEDUPE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, folder):
    from tests.conftest import data_root

    data_dir = os.path.join(data_root(), folder)
    assert diff(job(spark, data_dir), sql, data_dir) is None
