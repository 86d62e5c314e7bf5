"""Commits dropped from rewritten histories, and people erased from tables and landing."""

from __future__ import annotations

import json
import os
from collections import defaultdict
from datetime import datetime as dt

import brute
import pytest
from helpers import as_rows

from repolens.operators import erasure, rewrites
from repolens.plans import load_jobs
from repolens.plans.sync import open_landing
from repolens.schemas import API_RESPONSES, COMMITS, CONTRIBUTORS
from repolens.sources import warehouse
from repolens.sources.warehouse import scan_table


def rows_of(spark, root, name):
    return [r.asDict() for r in scan_table(spark, root, name).distinct().collect()]


def gone_by_hand(responses, commits):
    """{sha: (repo_id, run_id, moved_to)} by going through runs one at a time."""
    listed = defaultdict(set)
    for c in brute.parsed_commits(responses):
        listed[c["repo_id"], c["run_id"]].add(c["sha"])
    pages = defaultdict(list)
    for r, info in brute.judge(responses):
        if r["endpoint"] == "commits" and info["run_ok"]:
            pages[info["run_repo_id"], r["run_id"]].append((r, info))
    newest = {}
    for (repo, run), found in pages.items():
        kept = sorted((r["page"], i["elements"], r["fetched_at"]) for r, i in found if i["accepted"])
        if kept and (kept[-1][1] < 100 or any(i["ends"] for _, i in found)):
            newest[repo] = max(newest.get(repo, (run, kept[0][2])), (run, kept[0][2]))
    gone = {}
    for c in commits:
        run, at = newest.get(c["repo_id"], (None, None))
        if run is None or c["inserted_at"] >= at:
            continue
        if any(c["sha"] in shas for (repo, r), shas in listed.items() if repo == c["repo_id"] and r >= run):
            continue
        moved = [repo for repo, (r, _) in newest.items() if repo != c["repo_id"] and c["sha"] in listed[repo, r]]
        gone[c["sha"]] = (c["repo_id"], run, min(moved, default=None))
    return gone


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pruned_commits_equal_a_walk_over_runs(spark, data_dir, out_dir, folder):
    root = os.path.join(data_dir, folder)
    found = load_jobs.prune_rewritten_history(spark, root, out_dir)
    expected = gone_by_hand(rows_of(spark, root, "api_responses"), rows_of(spark, root, "commits"))
    assert {r.sha: (r.repo_id, r.run_id, r.moved_to) for r in found.collect()} == expected
    kept = {r.sha: r.repo_id for r in scan_table(spark, out_dir, "commits").collect()}
    stored = {r.sha: r.repo_id for r in scan_table(spark, root, "commits").collect()}
    for sha, (_, _, moved_to) in expected.items():
        stored[sha] = moved_to
    assert kept == {sha: repo for sha, repo in stored.items() if repo is not None}
    taken = spark.read.parquet(f"{out_dir}/pruned_commits.parquet")
    assert sorted(r.sha for r in taken.collect()) == sorted(expected)
    # Running again over what was written finds nothing.
    batch = open_landing(spark, f"{root}/api_responses.parquet")
    listings = rewrites.complete_listings(batch.judged)
    assert rewrites.rewritten_commits(scan_table(spark, out_dir, "commits"), batch.commits(), listings).isEmpty()


def response(run, endpoint, page, body, hour=0, repo=1):
    text = body if isinstance(body, str) else json.dumps(body)
    return (run, repo, endpoint, page, 200, dt(2026, 1, run, hour), text)


def repository(repo):
    keys = ["html_url", "stargazers_count", "forks_count", "open_issues_count", "default_branch", "created_at", "updated_at"]
    return {"id": repo, "name": f"r{repo}", "full_name": f"ann/r{repo}", "owner": {"login": "ann"}} | dict.fromkeys(keys)


def commit(sha, name="Ann", email="ann@example.test", login=None):
    signed = {"name": name, "email": email, "date": "2025-01-01T00:00:00Z"}
    return {"sha": sha, "commit": {"author": signed, "committer": signed, "message": f"by {name}"}, "author": login and {"login": login}}


def stored(sha, repo=1, account=None, name=None, email=None, day=1):
    return (sha, repo, account, name, email, "text", None, dt(2025, 1, day))


def landed(spark, out_dir, rows):
    spark.createDataFrame(rows, API_RESPONSES).write.parquet(f"{out_dir}/api_responses.parquet")


def test_only_complete_listings_take_commits_out(spark, out_dir):
    page = [commit(f"p{i}") for i in range(100)]
    rows = [response(run, "repository", 1, repository(repo), repo=repo) for run, repo in ((2, 1), (3, 1), (4, 2), (5, 3), (6, 4))]
    rows += [
        response(2, "commits", 1, [commit("a")]),
        response(3, "commits", 1, [commit("later")] + page[1:]),  # page 2 is missing: not complete
        response(4, "commits", 1, page, repo=2),
        response(4, "commits", 2, [], repo=2),  # ends the listing
        response(5, "commits", 1, [commit("x")], repo=3),
        response(6, "commits", 1, [], repo=4),  # no commit at all decides nothing
    ]
    landed(spark, out_dir, rows)
    commits = [stored("a"), stored("later"), stored("x"), stored("x"), stored("lost", 2), stored("p5", 2), stored("e", 4), stored("o", 9)]
    commits.append(("new", 1, None, None, None, "stored after the listing", None, dt(2026, 2, 1)))
    spark.createDataFrame(commits, COMMITS).write.parquet(f"{out_dir}/commits.parquet")
    found = load_jobs.prune_rewritten_history(spark, out_dir, f"{out_dir}/new")
    assert as_rows(found.collect()) == as_rows([("x", 1, 2, 3), ("lost", 2, 4, None)])


def test_commits_are_not_broadcast(spark, out_dir):
    """Landed commits reach their stored copies by a shuffle, however small Spark takes them for."""
    pages = [response(1, "repository", 1, repository(1)), response(1, "commits", 1, [commit("a"), commit("b")])]
    landed(spark, out_dir, pages)
    batch = open_landing(spark, f"{out_dir}/api_responses.parquet", materialize=True)
    stored_commits = spark.createDataFrame([stored("a"), stored("c")], COMMITS)
    listed, listings = batch.commits().select("run_id", "repo_id", "sha"), rewrites.complete_listings(batch.judged)
    gone = rewrites.rewritten_commits(stored_commits, listed, listings)
    plan = gone._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "BroadcastHashJoin" in line]
    assert joins and not [line for line in joins if "sha#" in line or "BuildLeft" in line]


def mail(text):
    return "".join(c.lower() if c.isascii() else c for c in (text or "").strip(" "))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_erased_people_do_not_come_back(spark, data_dir, out_dir, folder):
    root = os.path.join(data_dir, folder)
    result = load_jobs.erase_people(spark, root, out_root=out_dir)
    before = {r["sha"]: r for r in rows_of(spark, root, "commits")}
    counted = {r["contributor_id"] for r in rows_of(spark, root, "contributor_summary")}
    ids = {r["id"] for r in rows_of(spark, root, "contributors")} - counted
    owners = defaultdict(set)
    for c in before.values():
        if c["contributor_id"] is not None:
            owners[mail(c["author_email"])].add(c["contributor_id"])
    theirs = {m for m, who in owners.items() if m and who <= ids}
    for c in before.values():
        if c["contributor_id"] in ids or (c["contributor_id"] is None and mail(c["author_email"]) in theirs):
            c.update(contributor_id=None, author_name=None, author_email=None)
    assert as_rows(result.collect()) == as_rows(c.values() for c in before.values())
    assert {r["id"] for r in rows_of(spark, out_dir, "contributors")} == counted & {r["id"] for r in rows_of(spark, root, "contributors")}

    old, new = (open_landing(spark, f"{folder}/api_responses.parquet") for folder in (root, out_dir))
    page = ["run_id", "endpoint", "page", "fetched_at", "elements"]
    assert as_rows(old.accepted.select(page).collect()) == as_rows(new.accepted.select(page).collect())
    assert not {r.id for r in new.contributors().collect()} & ids
    assert not {mail(r.author_email) for r in new.commits().collect()} & theirs
    kept = ["run_id", "repo_id", "page", "pos", "sha", "message", "committed_at"]
    assert as_rows(old.commits().select(kept).collect()) == as_rows(new.commits().select(kept).collect())


def test_people_leave_every_part_of_the_landing(spark, out_dir):
    """All people and addresses here are made up for the test."""
    bob = commit("c2", "Bob", "bob@example.test", "bob")
    mixed = commit("c3", "Bob", "bob@example.test", "bob")
    mixed["commit"]["committer"] = {"name": "Ann", "email": " ANN@example.test ", "date": "2025-01-02T00:00:00Z"}
    accounts = [{"id": 7, "login": "ann-before"}, {"id": 8, "login": "bob"}, {"type": "Anonymous", "email": "ann@example.test"}]
    rows = [
        response(1, "repository", 1, repository(1)),
        response(1, "contributors", 1, accounts),
        response(1, "commits", 1, [commit("c1"), bob, mixed, commit("c4", "A.", "old@example.test", "ann-before")]),
        response(2, "repository", 1, repository(1)),
        response(2, "contributors", 1, [{"id": 7, "login": "ann"}]),
        response(2, "contributors", 1, [{"id": 7, "login": "ann-before"}]),  # two answers at one time: neither loads
        response(2, "commits", 1, '[{"sha": "c5", "commit": {"author": {"name": "Ann"'),  # cut off
        response(3, "commits", 1, [bob]),
    ]
    responses = spark.createDataFrame(rows, API_RESPONSES)
    commits = spark.createDataFrame(
        [stored("s1", 1, 7, "Ann", "Ann@example.test"), stored("s2", 1, None, "Ann", "ann@example.test "),
         stored("s3", 1, 7, "Pair", "pair@example.test"), stored("s4", 1, 8, "Pair", "pair@example.test"),
         stored("s5", 1, None, "Pair", "pair@example.test"), stored("s6"), stored("s6")], COMMITS)
    contributors = spark.createDataFrame([(7, "ann", None, None, "User"), (8, "bob", None, None, "User")], CONTRIBUTORS)
    ids = spark.createDataFrame([(7,), (7,)], "id bigint")
    known = erasure.identities_of(ids, contributors, commits, responses).checkpoint()
    assert sorted(r.identity for r in known.collect()) == ["account:7", "email:ann@example.test", "login:ann", "login:ann-before"]
    left = {r.sha: (r.contributor_id, r.author_name) for r in erasure.erase_from_commits(commits, known).collect()}
    assert left == {"s1": (None, None), "s2": (None, None), "s3": (None, None), "s4": (8, "Pair"), "s5": (None, "Pair"), "s6": (None, None)}

    cleaned = erasure.erase_from_responses(responses, known).collect()
    bodies = {(r.run_id, r.endpoint): r.body for r in cleaned}
    assert len({(r.run_id, r.endpoint, r.page, r.body) for r in cleaned}) == len(rows)
    assert "owner" not in json.loads(bodies[1, "repository"])
    assert json.loads(bodies[1, "contributors"]) == [{"type": "Anonymous"}, accounts[1], {"type": "Anonymous"}]
    c1, c2, c3, c4 = json.loads(bodies[1, "commits"])
    date = {"date": "2025-01-01T00:00:00Z"}
    assert c1 == {"sha": "c1", "commit": {"author": date, "committer": date, "message": "by Ann"}}
    assert c2 == bob
    assert c3["commit"]["author"] == bob["commit"]["author"] and c3["commit"]["committer"] == {"date": "2025-01-02T00:00:00Z"}
    assert "author" not in c4 and c4["commit"]["author"] == c4["commit"]["committer"] == date
    assert bodies[2, "commits"] == ""
    assert bodies[3, "commits"] == rows[-1][-1]
    assert erasure.erase_from_responses(responses.limit(0), known).isEmpty()


def test_a_loaded_warehouse_gets_the_change_as_one_version(spark, odd, out_dir):
    tables = warehouse.load_tables(spark, odd)
    warehouse.write_version(spark, out_dir, tables)
    load_jobs.erase_people(spark, odd, out_root=out_dir)
    assert warehouse.manifest(spark, out_dir)[0] == 2
    assert scan_table(spark, out_dir, "repositories").count() == tables["repositories"].count()
    assert not spark.read.parquet(f"{out_dir}/v000002/api_responses.parquet").isEmpty()
