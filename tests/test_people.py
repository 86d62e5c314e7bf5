"""Repaired commit dates, people behind accounts and addresses, and repositories that share people."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from datetime import datetime as dt

import pytest
from helpers import as_rows, duck

from repolens.operators import completion, people
from repolens.plans import load_jobs
from repolens.schemas import COMMITS, CONTRIBUTORS
from repolens.sources import warehouse


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_equal_sql(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    con = duck(root)
    for job, sql in (
        (load_jobs.repair_commit_dates, completion.REPAIRED_DATES_SQL),
        (load_jobs.related_repositories, people.RELATED_REPOSITORIES_SQL),
    ):
        assert as_rows(job(spark, root).collect()) == as_rows(con.execute(sql).fetchall())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_people_equal_a_search_over_links(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    near, carried = defaultdict(set), {}
    for r in warehouse.scan_table(spark, root, "commits").select("sha", "contributor_id", "author_email").collect():
        mail = (r.author_email or "").strip(" ")
        mail = "".join(c.lower() if c.isascii() else c for c in mail)
        ids = [f"account:{r.contributor_id}"] * (r.contributor_id is not None) + [f"email:{mail}"] * (mail != "")
        for one in ids:
            near[one].update(ids)
            carried[r.sha] = one
    person = {}
    for start in sorted(near, key=str.encode):
        waiting = [start] if start not in person else []
        while waiting:
            one = waiting.pop()
            if one not in person:
                person[one] = start
                waiting += near[one]
    count = defaultdict(lambda: [0, 0, 0])
    for one, name in person.items():
        count[name][one.startswith("email:")] += 1
    for one in carried.values():
        count[person[one]][2] += 1
    want = [(one, name, *count[name]) for one, name in person.items()]
    assert as_rows(load_jobs.resolve_people(spark, root).collect()) == as_rows(want)


def test_repaired_dates_stay_repaired(spark, out_dir):
    day, early, late = dt(2025, 1, 1), dt(1970, 1, 1), dt(2090, 1, 1)
    # Made-up commits: (sha, author date, committer date).
    made = [("kept", day, early), ("old", early, day), ("far", late, late), ("none", None, None), ("filled", None, day)]
    made += [("edge", dt(2025, 1, 2), day), ("past", dt(2025, 1, 2, 0, 0, 1), None)]
    commits = spark.createDataFrame([(s, 1, None, None, None, "", a, day) for s, a, _ in made * 2], COMMITS)
    warehouse.write_version(spark, out_dir, {"commits": commits})
    dates = spark.createDataFrame([(s, c) for s, _, c in made], "sha string, committer_date timestamp")
    found = {r.sha: r.new_date for r in completion.repaired_dates(commits, dates).collect()}
    assert found == {"old": day, "far": None, "filled": day, "past": None}
    changed = {r.sha: r.new_date for r in load_jobs.repair_commit_dates(spark, out_dir, out_root=out_dir).collect()}
    assert changed == {"old": None, "far": None, "past": None}  # this warehouse has no committer dates
    assert load_jobs.repair_commit_dates(spark, out_dir, out_root=out_dir).isEmpty()
    assert warehouse.scan_table(spark, out_dir, "commits").count() == 2 * len(made)


def test_repositories_with_the_same_people(spark):
    draw = random.Random(5)
    accounts = spark.createDataFrame([(i, f"p{i}", None, None, "Bot" if i == 0 else None) for i in range(12)], CONTRIBUTORS)
    crews = [set(draw.sample(range(13), draw.randint(1, 4))) for _ in range(15)] + [{1}]
    repos = {r: draw.choice(crews) if r % 2 else {1} for r in range(60)}  # half of them are kept by one person alone
    day = dt(2025, 1, 1)
    rows = [(f"{r}-{p}", r, p, None, None, "", day, day) for r, crew in repos.items() for p in crew]
    got = defaultdict(list)
    for r in people.related_repositories(accounts, spark.createDataFrame(rows, COMMITS), 3).orderBy("repo_id", "rank").collect():
        got[r.repo_id].append((r.rank, r.related_repo_id, r.shared_people, r.similarity))
    repos = {r: crew - {0, 12} for r, crew in repos.items()}  # the bot and an unknown account
    for r, crew in repos.items():
        near = sorted((-len(crew & c) / len(crew | c), o, len(crew & c)) for o, c in repos.items() if o != r and crew & c)[:3]
        assert got[r] == [(k + 1, o, shared, -s) for k, (s, o, shared) in enumerate(near)]


def test_no_commits(spark):
    commits, accounts = spark.createDataFrame([], COMMITS), spark.createDataFrame([], CONTRIBUTORS)
    assert people.resolve_people(commits).isEmpty() and people.related_repositories(accounts, commits).isEmpty()
