"""Warehouse versions: loads add parts by reference, and a failed load changes nothing."""

from __future__ import annotations

import shutil

import pytest

from repolens.plans import load_jobs
from repolens.plans.sync import sync_landed_runs
from repolens.sources import warehouse
from repolens.sources.warehouse import load_tables, manifest


def counts(spark, root):
    return {n: df.count() for n, df in load_tables(spark, root).items()}


def test_in_place_load_references_earlier_commit_parts(spark, sf001, out_dir):
    load_jobs.sync_landed_runs(spark, sf001, out_dir)
    version, parts = manifest(spark, out_dir)
    assert version == 1
    assert f"{sf001}/commits.parquet" in parts["commits"] and len(parts["commits"]) == 2
    shutil.copy(f"{sf001}/api_responses.parquet", f"{out_dir}/landing.parquet")
    before = counts(spark, out_dir)
    report = {r.table: r.rows_inserted for r in sync_landed_runs(spark, f"{out_dir}/landing.parquet", out_dir, out_dir).collect()}
    version, parts = manifest(spark, out_dir)
    assert version == 2 and len(parts["commits"]) == 3
    after = counts(spark, out_dir)
    assert report["commits"] == 0 and after["commits"] == before["commits"]
    assert after["sync_log"] == before["sync_log"] + report["sync_log"]


def test_failed_load_leaves_tables_as_they_were(spark, sf001, out_dir, monkeypatch):
    load_jobs.sync_landed_runs(spark, sf001, out_dir)
    shutil.copy(f"{sf001}/api_responses.parquet", f"{out_dir}/landing.parquet")
    before = counts(spark, out_dir)
    real = warehouse.write_table
    calls = {"n": 0}

    def failing(*args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 3:
            raise RuntimeError("executor lost")
        return real(*args, **kwargs)

    monkeypatch.setattr(warehouse, "write_table", failing)
    with pytest.raises(RuntimeError):
        sync_landed_runs(spark, f"{out_dir}/landing.parquet", out_dir, out_dir)
    monkeypatch.setattr(warehouse, "write_table", real)
    assert manifest(spark, out_dir)[0] == 1
    assert counts(spark, out_dir) == before
