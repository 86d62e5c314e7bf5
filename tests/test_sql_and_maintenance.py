"""SQL layer, deletes and dashboard refresh against the DataFrame reports and plain counts."""

from __future__ import annotations

import pytest

from helpers import as_rows, duck
from repolens.operators import integrity, reports
from repolens.plans import analytics, load_jobs
from repolens.sources.warehouse import load_tables


def test_table_functions_equal_reports(spark, sf001):
    tables = load_tables(spark, sf001)
    analytics.register_functions(spark, tables)
    people, commits = tables["contributors"], tables["commits"]
    cases = [
        ("SELECT * FROM get_top_contributors(5)", reports.top_contributors(people, commits, 5)),
        ("SELECT * FROM get_top_contributors(NULL)", reports.top_contributors(people, commits, None)),
        ("SELECT * FROM get_commits_in_range(DATE'2024-01-01', DATE'2024-12-31')",
         reports.commits_in_range(commits, "2024-01-01", "2024-12-31")),
        ("SELECT * FROM get_contributor_report('qua%')", reports.contributor_report(people, commits, "qua%")),
        ("SELECT * FROM get_contributor_report('DEPSBUMPER[bot]')",
         reports.contributor_report(people, commits, "DEPSBUMPER[bot]")),
        ("SELECT * FROM get_contributor_report('\\\\qua%')", reports.contributor_report(people, commits, "\\qua%")),
    ]
    for sql, want in cases:
        assert as_rows(spark.sql(sql).collect(), True) == as_rows(want.collect(), True), sql


def test_views_equal_reports(spark, sf001):
    tables = load_tables(spark, sf001)
    analytics.register_views(spark, tables)
    got = spark.sql("SELECT * FROM vw_top_contributors").collect()
    assert as_rows(got, True) == as_rows(reports.contributor_shares(tables["contributors"], tables["commits"]).collect(), True)
    assert spark.sql("SELECT count(*) FROM vw_monthly_commits").first()[0] == reports.monthly_commits(tables["commits"]).count()


def test_delete_repositories_counts(spark, sf001, out_dir):
    got = {r.table: r.rows_removed for r in load_jobs.delete_repositories(spark, sf001, out_root=out_dir).collect()}
    con = duck(sf001)
    want = {t: con.execute(f"SELECT count(*) FROM {t} WHERE {c} = 48213907").fetchone()[0]
            for t, c in [("repositories", "id"), ("commits", "repo_id"), ("languages", "repo_id"), ("sync_log", "repo_id")]}
    assert got == {**want, "contributor_summary": 0}
    left = load_tables(spark, out_dir, ["commits", "languages"])
    assert left["commits"].where("repo_id = 48213907").count() == 0
    assert left["commits"].count() == con.execute("SELECT count(*) FROM commits").fetchone()[0] - want["commits"]


def test_delete_contributors_nulls_commits_and_refuses_summary_ids(spark, sf001, out_dir):
    got = {r.table: (r.rows_removed, r.rows_nulled) for r in load_jobs.delete_contributors(spark, sf001, out_root=out_dir).collect()}
    con = duck(sf001)
    removed = con.execute(
        "SELECT count(*) FROM contributors WHERE id NOT IN (SELECT contributor_id FROM contributor_summary)").fetchone()[0]
    nulled = con.execute(
        "SELECT count(*) FROM commits WHERE contributor_id IN (SELECT id FROM contributors) "
        "AND contributor_id NOT IN (SELECT contributor_id FROM contributor_summary)").fetchone()[0]
    assert got == {"contributors": (removed, 0), "commits": (0, nulled)}
    tables = load_tables(spark, sf001)
    with pytest.raises(integrity.SummaryReferenceError):
        integrity.delete_contributors(tables, tables["contributor_summary"].select("contributor_id").limit(1))


def test_dashboard_refresh_counts(spark, sf001, out_dir):
    got = {r.dataset: r.rows for r in analytics.dashboard_refresh(spark, sf001, out_dir).collect()}
    tables = load_tables(spark, sf001)
    shares = reports.contributor_shares(tables["contributors"], tables["commits"]).count()
    months = reports.monthly_commits(tables["commits"]).count()
    assert got == {
        "dashboard_kpis": 1,
        "dashboard_leaderboard": min(15, shares),
        "dashboard_months": min(18, months),
        "dashboard_languages": tables["languages"].count(),
        "summary_json": 1,
        "contributors_json": 1,
    }
