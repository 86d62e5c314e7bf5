"""Reports over small made-up tables whose answers are worked out by hand.

The rows are invented for the test: three repositories, four accounts, five
language rows and nine commits chosen to hit month edges, the midnight end
bound of date ranges, undated and unattributed commits, ties and wildcards.
Commit a1 is stored twice, as a replayed append would leave it.
"""

from __future__ import annotations

from datetime import datetime as dt
from decimal import Decimal

import pytest

from repolens.operators import dashboard, derived, reports
from repolens.schemas import COMMITS, CONTRIBUTORS, CONTRIBUTOR_SUMMARY, LANGUAGES, REPOSITORIES


@pytest.fixture(scope="module")
def t(spark):
    repos = spark.createDataFrame(
        [(i, n.split("/")[1], n, None, None, s, 0, None, "main", None, None, dt(2025, 1, 1))
         for i, n, s in [(1, "acme/api", 48930), (2, "acme/web", 0), (3, "acme/empty", None)]],
        REPOSITORIES,
    )
    people = spark.createDataFrame(
        [(10, "ann_lee", None, "p/10", "User"), (11, "AnnXLee", None, "p/11", "User"),
         (12, "ci[bot]", None, "p/12", "Bot"), (13, "idle", None, "p/13", "User")],
        CONTRIBUTORS,
    )
    langs = spark.createDataFrame(
        [(1, 1, "PHP", 201), (2, 1, "Go", 14799), (3, 2, "Go", 5000), (4, 2, "Shell", 0), (5, 2, "Text", None)],
        LANGUAGES,
    )
    ins = dt(2025, 1, 1)
    rows = [
        ("a1", 1, 10, dt(2024, 1, 1)), ("a1", 1, 10, dt(2024, 1, 1)),
        ("a2", 1, 10, dt(2024, 1, 31, 23, 59, 59)), ("a3", 1, 10, dt(2024, 3, 15, 12)), ("a4", 1, 10, None),
        ("b1", 1, 11, dt(2024, 2, 1, 1, 30)), ("b2", 2, 11, dt(2024, 12, 31)), ("c1", 2, 12, None),
        ("n1", 1, None, dt(2024, 3, 20, 8)), ("n2", 2, None, dt(2024, 12, 31, 9)),
    ]
    commits = spark.createDataFrame(
        [(s, r, c, f"name-{s}", None, f"msg {s}", ts, ins) for s, r, c, ts in rows], COMMITS
    )
    summary = spark.createDataFrame([], CONTRIBUTOR_SUMMARY)
    return dict(repositories=repos, contributors=people, languages=langs, commits=commits, contributor_summary=summary)


def pick(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_contributor_shares(t):
    out = reports.contributor_shares(t["contributors"], t["commits"])
    assert pick(out, "login", "total_commits", "commit_percentage") == [
        ("ann_lee", 4, Decimal("57.14")), ("AnnXLee", 2, Decimal("28.57")), ("ci[bot]", 1, Decimal("14.29"))]


def test_monthly_commits(t):
    assert pick(reports.monthly_commits(t["commits"]), "month", "commit_count", "active_contributors") == [
        ("2024-12", 2, 1), ("2024-03", 2, 1), ("2024-02", 1, 1), ("2024-01", 2, 1)]


def test_language_breakdown(t):
    assert pick(reports.language_breakdown(t["languages"]), "language", "bytes", "percentage") == [
        ("Text", None, None), ("Go", 14799, Decimal("74.00")), ("Go", 5000, Decimal("25.00")),
        ("PHP", 201, Decimal("1.01")), ("Shell", 0, Decimal("0.00"))]


def test_contributor_activity(t):
    out = reports.contributor_activity(t["contributors"], t["commits"])
    assert [(lg, m.strftime("%Y-%m"), n, run) for lg, m, n, run in pick(out, "login", "month", "monthly_commits", "running_total")] == [
        ("AnnXLee", "2024-02", 1, 1), ("AnnXLee", "2024-12", 1, 2), ("ann_lee", "2024-01", 2, 2), ("ann_lee", "2024-03", 1, 3)]


def test_repo_summary(t):
    out = reports.repo_summary(t["repositories"], t["commits"])
    assert sorted(pick(out, "full_name", "total_commits", "total_contributors")) == [
        ("acme/api", 6, 2), ("acme/empty", 0, 0), ("acme/web", 3, 2)]


def test_top_contributors_and_limits(t):
    assert pick(reports.top_contributors(t["contributors"], t["commits"], 2), "login", "total_commits") == [
        ("ann_lee", 4), ("AnnXLee", 2)]
    assert len(reports.top_contributors(t["contributors"], t["commits"], None).collect()) == 3
    with pytest.raises(ValueError):
        reports.top_contributors(t["contributors"], t["commits"], -1)


def test_date_range_excludes_later_on_end_date(t):
    expected = ["b2", "n1", "a3", "b1", "a2", "a1"]
    assert [r.sha for r in reports.commits_in_range(t["commits"], "2024-01-01", "2024-12-31").collect()] == expected
    assert [r.sha for r in reports.commit_rows_in_range(t["commits"]).collect()] == expected


def test_contributor_report_patterns(t):
    rep = lambda p: pick(reports.contributor_report(t["contributors"], t["commits"], p),
                         "login", "total_commits", "months_active", "avg_commits_per_month")
    assert rep("ann_lee") == [("AnnXLee", 2, 2, Decimal("1.00")), ("ann_lee", 4, 2, Decimal("2.00"))]
    assert rep("CI%") == [("ci[bot]", 1, 0, None)]
    assert rep("idle") == []
    assert rep("ann\\_lee") == [("ann_lee", 4, 2, Decimal("2.00"))]
    assert rep("\\ann_lee") == [("AnnXLee", 2, 2, Decimal("1.00")), ("ann_lee", 4, 2, Decimal("2.00"))]


def test_top_contributor_ids_null_group_competes(t):
    assert pick(reports.top_contributor_ids(t["commits"]), "contributor_id", "total") == [
        (10, 4), (11, 2), (None, 2), (12, 1)]


def test_commits_for_smallest_repository(t):
    assert sorted(r.sha for r in reports.commits_for_repo(t["commits"], t["repositories"]).collect()) == [
        "a1", "a2", "a3", "a4", "b1", "n1"]


def test_backfill(t):
    out = derived.backfill_contributor_summary(t["contributor_summary"], t["contributors"], t["commits"])
    assert sorted(pick(out, "contributor_id", "login", "total_commits")) == [
        (10, "ann_lee", 4), (11, "AnnXLee", 2), (12, "ci[bot]", 1)]


def test_dashboard(t):
    kpis = dashboard.dashboard_kpis(t["repositories"], t["commits"], t["languages"]).collect()
    assert [tuple(r) for r in kpis] == [(6, 2, "48,930", "—", "—", 5)]
    board = dashboard.dashboard_leaderboard(t["contributors"], t["commits"], 2).collect()
    assert [(r.position, r.login, r.first_commit, r.latest_commit) for r in board] == [
        (1, "ann_lee", "2024-01-01", "2024-03-15"), (2, "AnnXLee", "2024-02-01", "2024-12-31")]
    months = dashboard.dashboard_months(t["commits"], 3).collect()
    assert [r.month for r in months] == ["2024-02", "2024-03", "2024-12"]


def test_json_routes(t):
    import json

    summary = json.loads(dashboard.summary_json(t["repositories"], t["commits"]).first().json)
    assert summary["full_name"] == "acme/api" and summary["total_commits"] == 6 and summary["description"] is None
    assert summary["first_commit_date"].startswith("2024-01-01T00:00:00")
    empty = dashboard.summary_json(t["repositories"].limit(0), t["commits"]).first().json
    assert empty == "{}"
    people = json.loads(dashboard.contributors_json(t["contributors"], t["commits"], 2).first().json)
    assert [(p["login"], p["commit_percentage"]) for p in people] == [("ann_lee", 57.14), ("AnnXLee", 28.57)]


def test_apply_defaults_fills_only_omitted_columns(spark):
    from repolens.operators.integrity import apply_defaults

    # Made-up rows: one contributor sent without a type column, one with an explicit NULL type.
    omitted = spark.createDataFrame([(14, "newbie")], "id bigint, login string")
    explicit = spark.createDataFrame([(15, "ghost", None)], "id bigint, login string, type string")
    assert apply_defaults(omitted, "contributors", "2025-01-02 00:00:00").first().type == "User"
    assert apply_defaults(explicit, "contributors", "2025-01-02 00:00:00").first().type is None
    log = apply_defaults(spark.createDataFrame([(1, 7)], "id bigint, repo_id bigint"), "sync_log", "2025-01-02 00:00:00")
    row = log.first()
    assert (row.commits_fetched, row.contributors_fetched, row.synced_at) == (0, 0, dt(2025, 1, 2))


def test_assign_ids_are_consecutive_in_order(spark):
    from repolens.operators.ids import assign_ids

    # Made-up rows: 500 new keys in scrambled order after a table whose largest id is 41.
    current = spark.createDataFrame([(7,), (41,)], "id bigint")
    new = spark.createDataFrame([((k * 37) % 500, f"k{(k * 37) % 500:03d}") for k in range(500)], "n int, name string")
    got = [(r.id, r.name) for r in assign_ids(current, new.repartition(7), ["name"]).orderBy("id").collect()]
    assert got == [(42 + i, f"k{i:03d}") for i in range(500)]
    empty = spark.createDataFrame([], "id bigint")
    assert [r.id for r in assign_ids(empty, new.limit(3), ["name"]).collect()] == [1, 2, 3]


def test_dashboard_without_repositories(t):
    none = t["repositories"].where("id < 0")
    kpis = [tuple(r) for r in dashboard.dashboard_kpis(none, t["commits"], t["languages"]).collect()]
    assert kpis == [(None, None, "—", "—", "—", 5)]
    assert dashboard.summary_json(none, t["commits"]).first().json == "{}"
