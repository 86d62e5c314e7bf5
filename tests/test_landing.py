"""Landing jobs against the plain-Python statement of the paging and parsing rules."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

import brute
from repolens.plans import load_jobs
from repolens.sources import landing


def landed_rows(folder):
    pdf = pq.read_table(f"{folder}/api_responses.parquet").to_pandas()
    pdf["fetched_at"] = pdf.fetched_at.dt.tz_convert(None)
    return [dict(r) for r in pdf.drop_duplicates().to_dict("records")]


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_read_responses_drops_repeats_and_superseded_403(spark, folder):
    rows = landed_rows(folder)
    got = load_jobs.read_responses(spark, folder).collect()
    latest = {}
    for r in rows:
        k = (r["run_id"], r["endpoint"], r["page"])
        latest[k] = max(latest.get(k, r["fetched_at"]), r["fetched_at"])
    want = [r for r in rows if r["status"] != 403 or r["fetched_at"] >= latest[(r["run_id"], r["endpoint"], r["page"])]]
    assert len(got) == len(want)
    assert {(r.run_id, r.endpoint, r.page, r.fetched_at, r.body) for r in got} == {
        (r["run_id"], r["endpoint"], r["page"], r["fetched_at"], r["body"]) for r in want
    }


def test_accepted_pages(spark, folder):
    rows = landed_rows(folder)
    got = sorted((r.run_id, r.endpoint, r.page, r.elements) for r in load_jobs.accepted_pages(spark, folder).collect())
    want = sorted((r["run_id"], r["endpoint"], r["page"], i["elements"]) for r, i in brute.accepted(rows))
    assert got == want


def test_quarantine(spark, folder, out_dir):
    rows = landed_rows(folder)
    got = sorted(tuple(r) for r in load_jobs.quarantine_bad_responses(spark, folder, out_dir).collect())
    want = sorted(brute.quarantine(rows))
    assert got == want


def _key(d):
    return (d["run_id"], d["page"], d["pos"])


def test_parse_commits(spark, folder):
    rows = landed_rows(folder)
    got = sorted((r.asDict() for r in load_jobs.parse_commits(spark, folder).collect()), key=_key)
    assert got == sorted(brute.parsed_commits(rows), key=_key)


def test_parse_contributors(spark, folder):
    rows = landed_rows(folder)
    got = sorted((r.asDict() for r in load_jobs.parse_contributors(spark, folder).collect()), key=_key)
    assert got == sorted(brute.parsed_contributors(rows), key=_key)


def test_parse_repositories_and_languages(spark, folder):
    rows = landed_rows(folder)
    got = sorted(tuple(r) for r in load_jobs.parse_repositories(spark, folder).collect())
    cols = ["run_id", "id", "name", "full_name", "description", "url", "stars", "forks", "open_issues",
            "default_branch", "created_at", "updated_at"]
    assert got == sorted(tuple(d[c] for c in cols) for d in brute.parsed_repositories(rows))
    got = sorted(tuple(r) for r in load_jobs.parse_languages(spark, folder).collect())
    want = sorted((d["run_id"], d["repo_id"], d["language"], d["bytes"]) for d in brute.parsed_languages(rows))
    assert got == want


# Made-up responses for the paging rules: one run whose second commits page
# fails, then a short page, then a 403 that a later 200 supersedes.
def _made_up(spark, rows):
    return spark.createDataFrame(rows, landing.API_RESPONSES)


def test_paging_cut_offs(spark):
    from datetime import datetime as dt

    repo = '{"id": 7, "name": "n", "full_name": "o/n", "html_url": "u", "stargazers_count": 1, "forks_count": 0, "open_issues_count": 0, "default_branch": "main", "created_at": "2020-01-01T00:00:00Z", "updated_at": "2020-01-01T00:00:00Z"}'
    full = "[" + ",".join('{"sha": "%040d", "commit": {"message": "m"}}' % i for i in range(100)) + "]"
    short = '[{"sha": "' + "a" * 40 + '", "commit": {"message": null}}]'
    rows = [
        (1, 7, "repository", 1, 200, dt(2026, 7, 1, 0, 0, 0), repo),
        (1, 7, "commits", 1, 200, dt(2026, 7, 1, 0, 0, 1), full),
        (1, 7, "commits", 2, 500, dt(2026, 7, 1, 0, 0, 2), '{"message": "Server Error"}'),
        (1, 7, "commits", 3, 200, dt(2026, 7, 1, 0, 0, 3), full),
        (2, 7, "repository", 1, 403, dt(2026, 7, 2, 0, 0, 0), '{"message": "rate"}'),
        (2, 7, "repository", 1, 200, dt(2026, 7, 2, 0, 1, 0), repo),
        (2, 7, "commits", 1, 200, dt(2026, 7, 2, 0, 1, 1), short),
        (2, 7, "commits", 2, 200, dt(2026, 7, 2, 0, 1, 2), full),
        (3, 7, "repository", 1, 502, dt(2026, 7, 3, 0, 0, 0), "<html>bad gateway</html>"),
        (3, 7, "commits", 1, 200, dt(2026, 7, 3, 0, 0, 1), full),
        (4, 7, "repository", 1, 200, dt(2026, 7, 4, 0, 0, 0), repo),
        (4, 7, "commits", 1, 200, dt(2026, 7, 4, 0, 0, 1), full[:500]),
    ]
    raw = _made_up(spark, rows)
    acc = landing.accepted_pages(landing.drop_superseded_rate_limits(raw))
    got = sorted((r.run_id, r.endpoint, r.page) for r in acc.collect())
    assert got == [(1, "commits", 1), (1, "repository", 1), (2, "commits", 1), (2, "repository", 1), (4, "repository", 1)]
    reasons = sorted((r.run_id, r.endpoint, r.page, r.reason) for r in landing.quarantine_bad_responses(raw).collect())
    assert reasons == [
        (1, "commits", 2, "http_status"),
        (1, "commits", 3, "after_stop"),
        (2, "commits", 2, "after_stop"),
        (3, "commits", 1, "run_dropped"),
        (3, "repository", 1, "run_dropped"),
        (4, "commits", 1, "malformed"),
    ]
    msgs = {r.page: r.message for r in landing.parse_commits(acc).where("run_id = 2").collect()}
    assert msgs == {1: None}
