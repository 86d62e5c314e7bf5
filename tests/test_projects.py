"""Project reports and commit completion over small made-up tables with answers worked out by hand."""

from __future__ import annotations

import random
from datetime import datetime as dt

from repolens.operators import completion, components, monitoring, projects
from repolens.plans import analytics, load_jobs
from repolens.schemas import COMMITS, CONTRIBUTORS
from repolens.sources import warehouse


def rows(frame):
    return sorted(tuple(r) for r in frame.collect())


def commits(spark, *found):
    """Made-up commits from (sha, repo_id, contributor_id, author_email)."""
    day = dt(2025, 1, 1)
    return spark.createDataFrame([(s, r, c, None, mail, "", day, day) for s, r, c, mail in found], COMMITS)


def test_bus_factor_counts_people_with_equally_many_commits(spark):
    people = spark.createDataFrame([(i, f"p{i}", None, None, "Bot" if i == 9 else None) for i in range(1, 10)], CONTRIBUTORS)
    # Repository 1: six people with one commit each, a bot with ten. Repository 2: one with three, two with one.
    made = [(f"a{i}", 1, i, None) for i in range(1, 7)] + [(f"b{i}", 1, 9, None) for i in range(10)]
    made += [(f"c{i}", 2, 1, None) for i in range(3)] + [("c3", 2, 2, None), ("c4", 2, 3, None), ("c4", 2, 3, None)]
    assert rows(projects.repo_bus_factor(people, commits(spark, *made))) == [(1, 6, 6, 3), (2, 5, 3, 1)]


def test_fork_families_join_through_others(spark):
    stored = commits(spark, ("x", 5, None, None), ("y", 7, None, None), ("alone", 8, None, None), ("z", 20, None, None))
    landed = spark.createDataFrame([("x", 6), ("y", 6), ("y", 6), ("z", 21), ("alone", 8)], "sha string, repo_id long")
    assert rows(projects.fork_families(stored, landed)) == [
        (5, 5, 3, 1), (6, 5, 3, 2), (7, 5, 3, 1), (20, 20, 2, 1), (21, 20, 2, 1)]
    assert rows(projects.fork_families(stored, landed.limit(0))) == []


def test_history_starts_a_version_when_values_return(spark):
    made = [(1, run, dt(2025, 1, run), "a/b", None, "main", stars, 0, 0) for run, stars in ((3, 6), (1, 5), (2, 5), (4, 5))]
    schema = "id long, run_id long, fetched_at timestamp, full_name string, description string, default_branch string"
    frame = spark.createDataFrame(made, schema + ", stars int, forks int, open_issues int")
    got = [(r.version, r.stars, r.valid_from.day, r.valid_to and r.valid_to.day, r.snapshots)
           for r in projects.repository_history(frame).orderBy("version").collect()]
    assert got == [(1, 5, 1, 3, 2), (2, 6, 3, 4, 1), (3, 5, 4, None, 1)]


def test_stored_committer_dates_stay(spark):
    stored = spark.createDataFrame([("a", dt(2025, 1, 1)), ("b", None), ("c", None)], "sha string, committer_date timestamp")
    landed = spark.createDataFrame(
        [(1, 1, 0, "a", dt(2025, 2, 1)), (1, 1, 1, "b", None), (3, 1, 0, "b", dt(2025, 4, 1)), (2, 1, 0, "b", dt(2025, 5, 1)),
         (1, 1, 2, "new", None)], "run_id long, page int, pos int, sha string, committer_date timestamp")
    merged = completion.merge_committer_dates(stored, landed)
    want = {"a": dt(2025, 1, 1), "b": dt(2025, 5, 1), "c": None, "new": None}
    assert {r.sha: r.committer_date for r in merged.collect()} == want
    assert {r.sha: r.committer_date for r in completion.merge_committer_dates(merged, landed).collect()} == want


def test_email_must_belong_to_one_known_account(spark):
    people = spark.createDataFrame([(i, f"p{i}", None, None, None) for i in (1, 2)], CONTRIBUTORS)
    made = [("k1", 1, 1, "Ann@x.org "), ("k2", 1, 77, "ann@x.org"), ("k3", 1, 1, "shared@x.org"), ("k4", 1, 2, "shared@x.org"),
            ("o1", 3, None, " ann@X.org"), ("o1", 3, None, " ann@X.org"), ("o2", 3, None, "shared@x.org"), ("o3", 3, None, " "),
            ("o4", 3, None, None)]
    assert rows(completion.authors_by_email(commits(spark, *made), people)) == [("o1", 3, 1)]


def test_logins_match_by_simple_case_mapping(spark):
    people = spark.createDataFrame([(1, "οδοσ", None, None, None), (2, "iris", None, None, None)], CONTRIBUTORS)
    missed = spark.createDataFrame([("ΟΔΟΣ", "a", None), ("İRIS", "b", None)], "author_login string, sha string, contributor_id long")
    assert {r.author_login: r.case_match for r in monitoring.unresolved_author_logins(missed, people).collect()} == {
        "ΟΔΟΣ": "οδοσ", "İRIS": "iris"}


def test_sql_report_reads_escapes_in_pairs(spark):
    # Made-up logins; a backslash makes the next character literal.
    people = spark.createDataFrame([(1, "a\\b", None, None, None), (2, "ab", None, None, None), (3, "a\\", None, None, None)], CONTRIBUTORS)
    found = commits(spark, ("x", 1, 1, None), ("y", 1, 2, None), ("z", 1, 3, None))
    analytics.register_functions(spark, {"commits": found, "contributors": people})
    for pattern, login in (("a\\\\b", "a\\b"), ("a\\b", "ab"), ("a\\", "a\\")):
        got = spark.sql("SELECT login FROM get_contributor_report(:p)", args={"p": pattern}).collect()
        assert [r.login for r in got] == [login]


def test_commits_beyond_the_cap_are_stored_once(spark, data_dir, out_dir):
    root = f"{data_dir}/sf0.001"
    load_jobs.sync_landed_runs(spark, root, out_dir)
    added = load_jobs.load_capped_commits(spark, root, out_dir)
    stored = warehouse.scan_table(spark, out_dir, "commits").select("sha")
    assert load_jobs.parse_commits(spark, root).join(stored, "sha", "left_anti").isEmpty()
    assert added.count() == added.select("sha").distinct().count()
    assert load_jobs.load_capped_commits(spark, root, out_dir).isEmpty()


def test_a_long_chain_of_links_is_one_component(spark):
    name = random.Random(2).sample(range(10_000), 3_000)
    links = spark.createDataFrame([*zip(name, name[1:]), (20_001, 20_000)], "a long, b long")
    found = dict(rows(components.connected_components(links)))
    assert found == {**dict.fromkeys(name, min(name)), 20_000: 20_000, 20_001: 20_000}
