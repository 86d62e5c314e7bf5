"""Changes to a loaded warehouse in place, the commit cap, and response bodies with trailing text."""

from __future__ import annotations

from datetime import datetime

import pytest

from repolens.operators import approx, merge
from repolens.plans import load_jobs, report_jobs
from repolens.sources import landing, warehouse


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory, data_dir):
    out = str(tmp_path_factory.mktemp("warehouse"))
    load_jobs.sync_landed_runs(spark, f"{data_dir}/sf0.001", out).collect()
    return out


def test_deletes_and_repairs_take_effect_in_place(spark, loaded):
    repo = warehouse.scan_table(spark, loaded, "commits").groupBy("repo_id").count().orderBy("count").first()[0]
    load_jobs.delete_repositories(spark, loaded, ids=(repo,), out_root=loaded).collect()
    for name, column in (("repositories", "id"), ("commits", "repo_id"), ("sync_log", "repo_id")):
        assert warehouse.scan_table(spark, loaded, name).where(f"{column} = {repo}").isEmpty()
    load_jobs.repair_duplicate_commits(spark, loaded, out_root=loaded)
    commits = warehouse.scan_table(spark, loaded, "commits")
    assert commits.count() == commits.select("sha").distinct().count() > 0


def test_failed_delete_changes_nothing(spark, loaded, monkeypatch):
    before = warehouse.manifest(spark, loaded)
    write = warehouse.write_table

    def fail_on_commits(df, root, name, **options):
        if name == "commits":
            raise OSError("disk full")
        return write(df, root, name, **options)

    monkeypatch.setattr(warehouse, "write_table", fail_on_commits)
    repo = warehouse.scan_table(spark, loaded, "repositories").first()["id"]
    with pytest.raises(OSError):
        load_jobs.delete_repositories(spark, loaded, ids=(repo,), out_root=loaded)
    assert warehouse.manifest(spark, loaded) == before


def test_commit_cap_can_be_lifted_and_reports_what_it_cuts(spark):
    listed = spark.createDataFrame([(r, 1, i) for r, n in ((1, 5), (2, 2)) for i in range(n)], "run_id long, page int, pos int")
    assert merge.cap_commits(listed, None).count() == 7 and merge.cap_commits(listed, 3).count() == 5
    assert [tuple(r) for r in merge.commits_cut_by_cap(listed, 3).collect()] == [(1, 2)]
    assert merge.commits_cut_by_cap(listed, None).isEmpty()


def test_text_after_the_json_value_is_malformed(spark):
    bodies = ['{"Go": 1}', '{"Go": 1}<html>error', '{"Go": 1}, {"C": 2}', "", '{"Go": 1} ']
    at = datetime(2026, 7, 1)
    rows = [(i, 1, "languages", 1, 200, at, b) for i, b in enumerate(bodies)]
    judged = landing.judge_pages(spark.createDataFrame(rows, landing.API_RESPONSES)).collect()
    assert {r.run_id for r in judged if not r.malformed} == {0, 4}


def test_small_groups_are_estimated_within_five_percent(spark):
    rows = [(f"{g}-{i}", g, g * 1000 + i) for g in range(3000) for i in range(2 + g % 18)]
    commits = spark.createDataFrame(rows, "sha string, repo_id long, contributor_id long")
    off = approx.approx_repo_contributor_counts(commits).where("abs(approx_contributors - commits) > 0.05 * commits")
    assert off.isEmpty()


def test_json_routes_are_written(spark, data_dir, out_dir):
    for name in ("summary_json", "contributors_json"):
        text = getattr(report_jobs, name)(spark, f"{data_dir}/sf0.001", out_root=out_dir).first()[0]
        assert spark.read.text(f"{out_dir}/{name}").first()[0] == text
