"""One sync of a hand-made repository through the whole batch load, checked row by row.

Everything here is made up for the test: a three-repository warehouse with
four accounts, then one landed sync of repository 1 that renames it, renames
an account, lists an anonymous and an untyped account, re-sends a stored
commit, sends one commit twice, one without author or message key and one
whose author login differs only in case.
"""

from __future__ import annotations

import json
from datetime import datetime as dt

import pytest

from repolens.operators import derived
from repolens.plans.sync import sync_landed_runs
from repolens.schemas import API_RESPONSES, COMMITS, CONTRIBUTORS, CONTRIBUTOR_SUMMARY, LANGUAGES, REPOSITORIES, SYNC_LOG
from repolens.sources.warehouse import load_tables, write_table

RUN_TS = dt(2025, 1, 2)


def commit(sha, login, message=..., date="2025-01-01T10:00:00Z"):
    body = {"sha": sha, "author": None if login is None else {"login": login},
            "commit": {"author": {"name": "n", "email": "e", "date": date}}}
    if message is not ...:
        body["commit"]["message"] = message
    return body


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warehouse"))
    ins = dt(2025, 1, 1)
    repos = spark.createDataFrame(
        [(i, n.split("/")[1], n, None, None, 10, 1, 0, "main", dt(2020, 1, 1), dt(2024, 1, 1), ins)
         for i, n in [(1, "acme/api"), (2, "acme/web"), (3, "acme/empty")]], REPOSITORIES)
    people = spark.createDataFrame(
        [(10, "ann_lee", None, "p/10", "User"), (11, "AnnXLee", None, "p/11", "User"),
         (12, "ci[bot]", None, "p/12", "Bot"), (13, "idle", None, "p/13", "User")], CONTRIBUTORS)
    langs = spark.createDataFrame([(1, 1, "PHP", 201), (2, 1, "Go", 14799), (3, 2, "Go", 5000)], LANGUAGES)
    rows = [("a1", 1, 10), ("a2", 1, 10), ("a3", 1, 10), ("a4", 1, 10), ("b1", 1, 11), ("b2", 2, 11), ("c1", 2, 12),
            ("n1", 1, None), ("n2", 2, None)]
    commits = spark.createDataFrame([(s, r, c, "x", None, "old", dt(2024, 1, 1), ins) for s, r, c in rows], COMMITS)
    summary = derived.backfill_contributor_summary(spark.createDataFrame([], CONTRIBUTOR_SUMMARY), people, commits)
    for name, df in [("repositories", repos), ("contributors", people), ("languages", langs), ("commits", commits),
                     ("contributor_summary", summary), ("sync_log", spark.createDataFrame([], SYNC_LOG))]:
        write_table(df, root, name)
    repo_body = {"id": 1, "name": "api2", "full_name": "acme/api2", "html_url": "u", "stargazers_count": 1300,
                 "forks_count": 1, "open_issues_count": 0, "default_branch": "main",
                 "created_at": "2020-01-01T00:00:00Z", "updated_at": "2025-01-01T00:00:00+02:00"}
    contributors_body = [{"id": 10, "login": "ann_new", "type": "Bot"}, {"type": "Anonymous"},
                         {"id": 14, "login": "newbie"}]
    commits_body = [commit("a1", "ann_lee", "new message"), commit("d1", "ann_new", "m"), commit("d1", "ann_new", "m"),
                    commit("d2", None), commit("d3", "ANN_NEW", None)]
    landing = [
        (7, 1, "repository", 1, 200, dt(2025, 1, 1, 12), json.dumps(repo_body)),
        (7, 1, "contributors", 1, 200, dt(2025, 1, 1, 12, 0, 1), json.dumps(contributors_body)),
        (7, 1, "commits", 1, 200, dt(2025, 1, 1, 12, 0, 2), json.dumps(commits_body)),
        (7, 1, "languages", 1, 200, dt(2025, 1, 1, 12, 0, 3), json.dumps({"Go": 15000, "Rust": 7})),
    ]
    landing_path = f"{root}/landing.parquet"
    spark.createDataFrame(landing, API_RESPONSES).write.parquet(landing_path)
    out = f"{root}/next"
    report = {r.table: (r.rows_inserted, r.rows_updated) for r in sync_landed_runs(spark, landing_path, root, out, RUN_TS).collect()}
    return report, load_tables(spark, out)


def test_repository_rename_is_not_applied(loaded):
    _, t = loaded
    r = t["repositories"].where("id = 1").first()
    assert (r.name, r.full_name, r.stars, r.last_synced_at) == ("api", "acme/api", 1300, RUN_TS)
    assert r.updated_at == dt(2024, 12, 31, 22)


def test_contributors(loaded):
    _, t = loaded
    got = {r.id: (r.login, r.type) for r in t["contributors"].collect()}
    assert got[10] == ("ann_new", "User")
    assert got[14] == ("newbie", "User")
    assert len(got) == 5


def test_commits(loaded):
    _, t = loaded
    got = {r.sha: (r.contributor_id, r.message, r.inserted_at) for r in t["commits"].collect()}
    assert got["a1"] == (10, "old", dt(2025, 1, 1))
    assert got["d1"] == (10, "m", RUN_TS)
    assert got["d2"] == (None, "", RUN_TS)
    assert got["d3"] == (None, None, RUN_TS)
    assert t["commits"].where("sha = 'd1'").count() == 1


def test_languages_log_and_summary(loaded):
    report, t = loaded
    langs = {(r.repo_id, r.language): (r.id, r.bytes) for r in t["languages"].collect()}
    assert langs[(1, "Go")] == (2, 15000) and langs[(1, "PHP")] == (1, 201) and langs[(1, "Rust")] == (4, 7)
    log = [tuple(r) for r in t["sync_log"].collect()]
    assert log == [(1, 1, RUN_TS, 5, 3)]
    assert t["contributor_summary"].where("contributor_id = 10").first().asDict() == {
        "contributor_id": 10, "login": "ann_lee", "total_commits": 5}
    assert report["commits"] == (3, 0) and report["contributors"] == (1, 1) and report["sync_log"] == (1, 0)
    assert report["languages"] == (1, 1) and report["repositories"] == (0, 1) and report["contributor_summary"] == (0, 1)


def _sync(spark, tmp_path_factory, landing_rows, max_commits=1000):
    """Base warehouse of the module fixture plus one made-up landing; returns (report, tables, out)."""
    root = str(tmp_path_factory.mktemp("case"))
    ins = dt(2025, 1, 1)
    repos = spark.createDataFrame(
        [(i, n.split("/")[1], n, None, None, 10, 1, 0, "main", dt(2020, 1, 1), dt(2024, 1, 1), ins)
         for i, n in [(1, "acme/api"), (2, "acme/web")]], REPOSITORIES)
    people = spark.createDataFrame([(10, "ann_lee", None, "p/10", "User"), (13, "idle", None, "p/13", "User")],
                                   CONTRIBUTORS)
    commits = spark.createDataFrame([("a1", 1, 10, "x", None, "old", dt(2024, 1, 1), ins)], COMMITS)
    for name, df in [("repositories", repos), ("contributors", people), ("commits", commits)]:
        write_table(df, root, name)
    spark.createDataFrame(landing_rows, API_RESPONSES).write.parquet(f"{root}/landing.parquet")
    out = f"{root}/next"
    report = {r.table: (r.rows_inserted, r.rows_updated)
              for r in sync_landed_runs(spark, f"{root}/landing.parquet", root, out, RUN_TS, max_commits).collect()}
    return report, load_tables(spark, out), out


def _repo(repo_id):
    return json.dumps({"id": repo_id, "name": "r", "full_name": f"acme/r{repo_id}", "html_url": "u",
                       "stargazers_count": 1, "forks_count": 0, "open_issues_count": 0, "default_branch": "main",
                       "created_at": "2020-01-01T00:00:00Z", "updated_at": "2025-01-01T00:00:00Z"})


def test_cap_counts_repeats_and_stored_commits(spark, tmp_path_factory):
    rows = [(1, 1, "repository", 1, 200, dt(2025, 1, 1), _repo(1)),
            (1, 1, "commits", 1, 200, dt(2025, 1, 1, 0, 1),
             json.dumps([commit("a1", "ann_lee"), commit("d1", "ann_lee"), commit("d2", None)]))]
    report, t, _ = _sync(spark, tmp_path_factory, rows, max_commits=2)
    assert sorted(r.sha for r in t["commits"].collect()) == ["a1", "d1"]
    assert [r.commits_fetched for r in t["sync_log"].collect()] == [2]


def test_fork_history_stays_with_first_repository(spark, tmp_path_factory):
    rows = [(1, 2, "repository", 1, 200, dt(2025, 1, 1), _repo(2)),
            (1, 2, "commits", 1, 200, dt(2025, 1, 1, 0, 1), json.dumps([commit("a1", "ann_lee")]))]
    report, t, _ = _sync(spark, tmp_path_factory, rows)
    assert [(r.sha, r.repo_id) for r in t["commits"].collect()] == [("a1", 1)]
    assert report["commits"] == (0, 0)
    # Repository 2 is stamped by its own snapshot, repository 1 gains nothing.
    stamps = {r.id: r.last_synced_at for r in t["repositories"].collect()}
    assert stamps == {1: dt(2025, 1, 1), 2: RUN_TS}


def test_login_collision_is_reported_by_the_audit(spark, tmp_path_factory):
    rows = [(1, 1, "repository", 1, 200, dt(2025, 1, 1), _repo(1)),
            (1, 1, "contributors", 1, 200, dt(2025, 1, 1, 0, 1), json.dumps([{"id": 15, "login": "idle"}]))]
    _, _, out = _sync(spark, tmp_path_factory, rows)
    audit = spark.read.parquet(f"{out}/v000001/integrity_audit.parquet")
    assert ("contributors", "unique:login", "idle") in {tuple(r) for r in audit.collect()}
