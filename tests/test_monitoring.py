"""Ingestion-quality reports against by-hand versions."""

from __future__ import annotations

import pytest

import brute
from repolens.plans import load_jobs
from test_landing import landed_rows
from test_merge import warehouse


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    tables = warehouse(folder)
    rows = landed_rows(folder)
    people = brute.merge_contributors(tables["contributors"], brute.parsed_contributors(rows))
    return folder, tables, rows, people


def test_sync_run_report(spark, case):
    folder, tables, rows, people = case
    got = sorted(tuple(r) for r in load_jobs.sync_run_report(spark, folder).collect())
    assert got == brute.run_report(rows, tables["commits"], people)


def test_shared_history_commits(spark, case):
    folder, tables, rows, _ = case
    got = sorted(tuple(r) for r in load_jobs.shared_history_commits(spark, folder).collect())
    assert got == brute.shared_history(rows, tables["commits"])


def test_unresolved_author_logins(spark, case):
    folder, tables, rows, people = case
    res = brute.resolve(brute.capped_commits(rows), people)
    got = sorted(tuple(r) for r in load_jobs.unresolved_author_logins(spark, folder).collect())
    assert got == brute.unresolved(res, people)
