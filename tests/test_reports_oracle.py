"""Reports against their SQL statements, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest

from helpers import as_rows, duck
from repolens.operators import activity, completion, dashboard, derived, integrity, projects, repo_reports, reports
from repolens.plans import load_jobs, report_jobs
from repolens.sources import landing

CASES = [
    ("contributor_shares", report_jobs.contributor_shares, reports.CONTRIBUTOR_SHARES_SQL, True),
    ("monthly_commits", report_jobs.monthly_commits, reports.MONTHLY_COMMITS_SQL, True),
    ("language_breakdown", report_jobs.language_breakdown, reports.LANGUAGE_BREAKDOWN_SQL, True),
    ("contributor_activity", report_jobs.contributor_activity, reports.CONTRIBUTOR_ACTIVITY_SQL, True),
    ("repo_summary", report_jobs.repo_summary, reports.REPO_SUMMARY_SQL, False),
    ("top_contributors", report_jobs.top_contributors, reports.TOP_CONTRIBUTORS_SQL, True),
    ("commits_in_range", report_jobs.commits_in_range, reports.COMMITS_IN_RANGE_SQL, True),
    ("contributor_report", report_jobs.contributor_report, reports.CONTRIBUTOR_REPORT_SQL, False),
    ("top_contributor_ids", report_jobs.top_contributor_ids, reports.TOP_CONTRIBUTOR_IDS_SQL, True),
    ("commit_rows_in_range", report_jobs.commit_rows_in_range, reports.COMMIT_ROWS_IN_RANGE_SQL, True),
    ("commits_for_repo", report_jobs.commits_for_repo, reports.COMMITS_FOR_REPO_SQL, False),
    ("repo_contributor_shares", report_jobs.repo_contributor_shares, repo_reports.REPO_CONTRIBUTOR_SHARES_SQL, False),
    ("repo_monthly_commits", report_jobs.repo_monthly_commits, repo_reports.REPO_MONTHLY_COMMITS_SQL, False),
    ("repo_language_breakdown", report_jobs.repo_language_breakdown, repo_reports.REPO_LANGUAGE_BREAKDOWN_SQL, False),
    ("repo_top_contributors", report_jobs.repo_top_contributors, repo_reports.REPO_TOP_CONTRIBUTORS_SQL, False),
    ("repo_dashboard_kpis", report_jobs.repo_dashboard_kpis, repo_reports.REPO_DASHBOARD_KPIS_SQL, False),
    ("dashboard_kpis", report_jobs.dashboard_kpis, dashboard.DASHBOARD_KPIS_SQL, False),
    ("dashboard_months", report_jobs.dashboard_months, dashboard.DASHBOARD_MONTHS_SQL, True),
    ("backfill_contributor_summary", load_jobs.backfill_contributor_summary, derived.BACKFILL_CONTRIBUTOR_SUMMARY_SQL, False),
    ("summary_drift_audit", load_jobs.summary_drift_audit, integrity.SUMMARY_DRIFT_AUDIT_SQL, False),
    ("check_columns", load_jobs.check_columns, integrity.CHECK_COLUMNS_SQL, False),
    ("commit_hour_profile", report_jobs.commit_hour_profile, activity.COMMIT_HOUR_PROFILE_SQL, False),
    ("read_responses", load_jobs.read_responses, landing.READ_RESPONSES_SQL, False),
    ("repair_duplicate_commits", load_jobs.repair_duplicate_commits, integrity.REPAIR_DUPLICATE_COMMITS_SQL, False),
    ("delete_repositories", load_jobs.delete_repositories, integrity.DELETE_REPOSITORIES_SQL, False),
    ("delete_contributors", load_jobs.delete_contributors, integrity.DELETE_CONTRIBUTORS_SQL, False),
    ("dashboard_languages", report_jobs.dashboard_languages, dashboard.DASHBOARD_LANGUAGES_SQL, True),
    ("dashboard_leaderboard", report_jobs.dashboard_leaderboard, dashboard.DASHBOARD_LEADERBOARD_SQL, True),
    ("contributor_retention", report_jobs.contributor_retention, activity.CONTRIBUTOR_RETENTION_SQL, False),
    (
        "repo_contributor_retention",
        report_jobs.repo_contributor_retention,
        activity.REPO_CONTRIBUTOR_RETENTION_SQL,
        False,
    ),
    ("stale_repositories", report_jobs.stale_repositories, repo_reports.STALE_REPOSITORIES_SQL, False),
    ("repo_bus_factor", report_jobs.repo_bus_factor, projects.REPO_BUS_FACTOR_SQL, False),
    ("commit_date_gaps", load_jobs.commit_date_gaps, completion.COMMIT_DATE_GAPS_SQL, False),
    ("check_unique", load_jobs.check_unique, integrity.CHECK_UNIQUE_SQL, False),
    ("check_foreign_keys", load_jobs.check_foreign_keys, integrity.CHECK_FOREIGN_KEYS_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, folder, name, job, sql, ordered):
    root = f"{data_dir}/{folder}"
    got = as_rows(job(spark, root).collect(), ordered)
    want = as_rows(duck(root).execute(sql).fetchall(), ordered)
    assert got == want


def test_integrity_audit_matches_sql(spark, data_dir, out_dir):
    root = f"{data_dir}/odd"
    got = as_rows(load_jobs.warehouse_integrity_audit(spark, root, out_dir).collect())
    assert got == as_rows(duck(root).execute(integrity.WAREHOUSE_INTEGRITY_AUDIT_SQL).fetchall())
