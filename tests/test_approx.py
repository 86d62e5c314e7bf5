"""Approximate aggregates against exact counts over the same tables."""

from __future__ import annotations

import pytest

from helpers import duck
from repolens.plans import report_jobs


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_monthly_estimates_within_five_percent(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = {r.month: (r.commit_count, r.approx_active_contributors)
           for r in report_jobs.approx_monthly_active_contributors(spark, root).collect()}
    exact = duck(root).execute("""
        SELECT strftime(committed_at AT TIME ZONE 'UTC', '%Y-%m'), count(DISTINCT sha), count(DISTINCT contributor_id)
        FROM commits WHERE committed_at IS NOT NULL GROUP BY 1""").fetchall()
    assert set(got) == {m for m, _, _ in exact}
    for month, n, k in exact:
        assert got[month][0] == n
        assert abs(got[month][1] - k) <= 0.05 * k


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_repo_estimates_within_five_percent(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = {r.repo_id: (r.commits, r.approx_contributors)
           for r in report_jobs.approx_repo_contributor_counts(spark, root).collect()}
    exact = duck(root).execute(
        "SELECT repo_id, count(DISTINCT sha), count(DISTINCT contributor_id) FROM commits GROUP BY 1").fetchall()
    assert set(got) == {r for r, _, _ in exact}
    for repo, n, k in exact:
        assert got[repo][0] == n
        assert abs(got[repo][1] - k) <= 0.05 * k


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("share", [0.01, 0.002, 0.05])
def test_heavy_hitters_bounds(spark, data_dir, folder, share):
    root = f"{data_dir}/{folder}"
    got = {r.contributor_id: r.est_commits
           for r in report_jobs.approx_top_contributor_ids(spark, root, share).collect()}
    con = duck(root)
    total = con.execute("SELECT count(DISTINCT sha) FROM commits").fetchone()[0]
    exact = dict(con.execute("SELECT contributor_id, count(DISTINCT sha) FROM commits GROUP BY 1").fetchall())
    for cid, c in exact.items():
        if c >= share * total:
            assert cid in got
        if c < share * total / 2:
            assert cid not in got
    for cid, est in got.items():
        assert abs(est - exact[cid]) <= 0.001 * total
