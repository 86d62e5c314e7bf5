"""Jobs that other tests reach only through their parts."""

from __future__ import annotations

from helpers import as_rows
from repolens.operators import derived, merge
from repolens.plans import analytics, load_jobs
from repolens.sources.warehouse import load_tables, manifest, write_version


def test_touch_last_synced_stamps_repositories_that_gain_commits(spark, odd, out_dir):
    got = load_jobs.touch_last_synced(spark, odd)
    gained = load_jobs.insert_new_commits(spark, odd, out_dir)
    want = derived.touch_last_synced(load_jobs.upsert_repositories(spark, odd), gained, load_jobs.DEFAULT_RUN_TS)
    assert as_rows(got.collect()) == as_rows(want.select(*merge.REPOSITORY_COLUMNS).collect())


def test_install_analytics_changes_a_loaded_warehouse(spark, odd, out_dir):
    tables = load_tables(spark, odd)
    write_version(spark, out_dir, {**tables, "contributor_summary": tables["contributor_summary"].limit(0)})
    got = analytics.install_analytics(spark, out_dir, out_dir)
    assert got.count() > 0 and manifest(spark, out_dir)[0] == 2
    assert as_rows(load_tables(spark, out_dir)["contributor_summary"].collect()) == as_rows(got.collect())
