"""Tests that compare every query expressible in SQL with its reference SQL, run on DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from casemill.queries import (
    analytics,
    analytics_sql,
    cleaning,
    cleaning_sql,
    identities,
    identities_sql,
    jobs,
    jobs_sql,
    loading,
    loading_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
    upkeep,
    upkeep_sql,
)
from tests.support import assert_tables_equal, run_duckdb

STATEMENTS = {
    jobs.full_run: jobs_sql.FULL_RUN_OVERVIEW,
    jobs.resume_full_run: jobs_sql.FULL_RUN_TRENDS,
    jobs.run_audit: jobs_sql.RUN_AUDIT,
    jobs.load_and_clean: jobs_sql.LOAD_AND_CLEAN,
    jobs.stage_all_columns: jobs_sql.STAGE_ALL_COLUMNS,
    jobs.build_model_customers: jobs_sql.BUILD_MODEL_CUSTOMERS,
    jobs.build_model_complaints: jobs_sql.BUILD_MODEL_COMPLAINTS,
    jobs.integrate_customers: jobs_sql.INTEGRATE_CUSTOMERS,
    jobs.integrate_complaints: jobs_sql.INTEGRATE_COMPLAINTS,
    jobs.publish_reports: jobs_sql.REPORT_SIZES,
    jobs.run_sql_statement: jobs_sql.SLOW_BRANCHES,
    loading.read_sheet_files: loading_sql.READ_SHEET_FILES,
    loading.sheet_inventory: loading_sql.SHEET_INVENTORY,
    loading.normalize_headers: loading_sql.NORMALIZE_HEADERS,
    loading.check_sheet_columns: loading_sql.CHECK_SHEET_COLUMNS,
    loading.merge_sheets: loading_sql.MERGE_SHEETS,
    loading.unloaded_cells: loading_sql.UNLOADED_CELLS,
    loading.write_staging_table: loading_sql.WRITE_STAGING_TABLE,
    cleaning.clean_text: cleaning_sql.CLEAN_TEXT,
    cleaning.format_phones: cleaning_sql.FORMAT_PHONES,
    cleaning.region_scores: cleaning_sql.REGION_SCORES,
    cleaning.correct_regions: cleaning_sql.CORRECT_REGIONS,
    cleaning.parse_typed_cells: cleaning_sql.PARSE_TYPED_CELLS,
    cleaning.clean_cases: cleaning_sql.CLEAN_CASES,
    cleaning.repair_turnaround: cleaning_sql.REPAIR_TURNAROUND,
    cleaning.turnaround_metrics: cleaning_sql.TURNAROUND_METRICS,
    quality.column_profile: quality_sql.COLUMN_PROFILE,
    quality.sheet_quality_scorecard: quality_sql.SHEET_QUALITY_SCORECARD,
    quality.duplicate_cases: quality_sql.DUPLICATE_CASES,
    quality.cleaning_audit_trail: quality_sql.CLEANING_AUDIT_TRAIL,
    quality.rejected_cases: quality_sql.REJECTED_CASES,
    quality.reconcile_unresolved: quality_sql.RECONCILE_UNRESOLVED,
    quality.doubtful_region_spellings: quality_sql.DOUBTFUL_REGION_SPELLINGS,
    quality.region_rule_accuracy: quality_sql.REGION_RULE_ACCURACY,
    quality.turnaround_agreement: quality_sql.TURNAROUND_AGREEMENT,
    quality.profile_match_stats: quality_sql.PROFILE_MATCH_STATS,
    quality.shared_client_phones: quality_sql.SHARED_CLIENT_PHONES,
    quality.frequent_callers: quality_sql.FREQUENT_CALLERS,
    reports.customer_overview: reports_sql.CUSTOMER_OVERVIEW,
    reports.complaint_summary: reports_sql.COMPLAINT_SUMMARY,
    reports.regional_stats: reports_sql.REGIONAL_STATS,
    reports.complaint_status: reports_sql.COMPLAINT_STATUS,
    reports.monthly_trends: reports_sql.MONTHLY_TRENDS,
    reports.refresh_monthly_summary: reports_sql.MONTHLY_SUMMARY,
    upkeep.sync_profile_ids: upkeep_sql.SYNC_PROFILE_IDS,
    upkeep.sync_second_numbers: upkeep_sql.SYNC_SECOND_NUMBERS,
    upkeep.repair_nulls: upkeep_sql.REPAIR_NULLS,
    upkeep.constraint_violations: upkeep_sql.CONSTRAINT_VIOLATIONS,
    upkeep.relink_orphan_complaints: upkeep_sql.RELINK_ORPHAN_COMPLAINTS,
    upkeep.merge_complaints: upkeep_sql.MERGE_COMPLAINTS,
    identities.best_customer_record: identities_sql.BEST_CUSTOMER_RECORD,
    identities.customer_history: identities_sql.CUSTOMER_HISTORY,
    identities.similar_customers: identities_sql.SIMILAR_CUSTOMERS,
    identities.identity_clusters: identities_sql.IDENTITY_CLUSTERS,
    identities.consolidate_customers: identities_sql.CONSOLIDATE_CUSTOMERS,
    analytics.caller_history: analytics_sql.CALLER_HISTORY,
    analytics.regional_dashboard: analytics_sql.REGIONAL_DASHBOARD,
    analytics.complaint_type_trends: analytics_sql.COMPLAINT_TYPE_TRENDS,
    analytics.complaint_spikes: analytics_sql.COMPLAINT_SPIKES,
    analytics.reversal_reasons: analytics_sql.REVERSAL_REASONS,
    analytics.branch_stats: analytics_sql.BRANCH_STATS,
    analytics.complaints_by_demographic: analytics_sql.COMPLAINTS_BY_DEMOGRAPHIC,
    analytics.top_complainants: analytics_sql.TOP_COMPLAINANTS,
    analytics.customer_cohorts: analytics_sql.CUSTOMER_COHORTS,
    analytics.repeat_complaints: analytics_sql.REPEAT_COMPLAINTS,
    analytics.daily_backlog: analytics_sql.DAILY_BACKLOG,
    analytics.backlog_ageing: analytics_sql.BACKLOG_AGEING,
    analytics.resolution_curve: analytics_sql.RESOLUTION_CURVE,
    analytics.rep_performance: analytics_sql.REP_PERFORMANCE,
    streams.stream_sheet_inbox: loading_sql.MERGE_SHEETS,
    streams.stream_clean_cases: streams_sql.STAGED_CASES,
    streams.stream_link_customers: streams_sql.LINKED_CASES,
    streams.stream_regional_stats: reports_sql.REGIONAL_STATS,
    streams.stream_intake_windows: streams_sql.INTAKE_WINDOWS,
    streams.stream_case_status: streams_sql.CASE_STATUSES,
    streams.stream_overdue_alerts: streams_sql.OVERDUE_ALERTS,
    streams.stream_contact_sessions: streams_sql.CONTACT_SESSIONS,
}

# Disable auto-broadcast on the edge-case dataset to exercise the join strategies used when both sides are large.
SETTINGS = {
    "sample_dir": {},
    "awkward_dir": {"spark.sql.autoBroadcastJoinThreshold": "-1"},
}


def compare(session, query, data_dir: str, settings: dict[str, str]) -> None:
    for key, value in settings.items():
        session.conf.set(key, value)
    expected = run_duckdb(STATEMENTS[query], data_dir)
    assert expected.num_rows > 0
    assert_tables_equal(query(session, data_dir), expected)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, each in its own session, since small jobs leave most cores idle."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool, futures = ThreadPoolExecutor(4), {}
    for params in selected_params:
        query = params["query"]
        fixture_name = params["tables"]
        data_dir = request.getfixturevalue(fixture_name)
        futures[query, fixture_name] = pool.submit(
            compare, spark.newSession(), query, data_dir, SETTINGS[fixture_name]
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", STATEMENTS)
@pytest.mark.parametrize("tables", SETTINGS)
def test_query_matches_reference_sql(comparisons, query, tables):
    comparisons[query, tables].result()
