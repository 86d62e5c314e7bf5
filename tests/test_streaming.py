"""The landing stream, stopped and restarted, ends where a batch load of the whole landing does."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from repolens.plans import load_jobs
from repolens.plans.sync import sync_landed_runs
from repolens.sources.warehouse import last_step, load_tables, manifest
from repolens.streaming import jobs as stream_jobs
from repolens.streaming.landing_stream import StreamPaths, _BatchWriter, read_output, run_landing_stream

COMMIT_COLS = ["sha", "repo_id", "contributor_id", "author_name", "author_email", "message", "committed_at"]


def split_landing(src: str, folder: str, parts: int = 6) -> list[str]:
    """Write the landed rows as ``parts`` files; pages of one run spread over several files."""
    table = pq.read_table(src)
    files = []
    for k in range(parts):
        idx = [i for i in range(table.num_rows) if (i * 7 + 3) % parts == k]
        path = os.path.join(folder, f"part-{k:02d}.parquet")
        pq.write_table(table.take(idx), path)
        files.append(path)
    return files


def rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def streamed(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    staging = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = split_landing(f"{root}/api_responses.parquet", staging)
    paths = StreamPaths(checkpoint=f"{out}/_checkpoint", root=out)
    # First run sees half of the files, one file per micro-batch; later files
    # land afterwards, as a late delivery would.
    for f in files[:3]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    run_landing_stream(spark, landing, root, paths, max_files_per_trigger=1)
    first = read_output(spark, paths, "commits_appended").count()
    for f in files[3:]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    run_landing_stream(spark, landing, root, paths, max_files_per_trigger=2)
    return root, paths, first


def test_commits_equal_batch_and_written_once(spark, streamed, out_dir):
    root, paths, first = streamed
    got = read_output(spark, paths, "commits_appended")
    want = load_jobs.insert_new_commits(spark, root, out_dir)
    assert rows(got, COMMIT_COLS) == rows(want, COMMIT_COLS)
    assert got.count() == got.select("sha").distinct().count()
    assert 0 < first <= got.count()


def test_summary_equals_batch(spark, streamed, out_dir):
    root, paths, _ = streamed
    got = read_output(spark, paths, "contributor_summary")
    want = load_jobs.refresh_contributor_summary(spark, root, out_dir)
    cols = ["contributor_id", "login", "total_commits"]
    assert rows(got, cols) == rows(want, cols)


def test_monthly_equals_batch(spark, streamed, out_dir):
    root, paths, _ = streamed
    got = read_output(spark, paths, "monthly_commits")
    base = load_jobs.load_tables(spark, root)
    added = load_jobs.insert_new_commits(spark, root, out_dir)
    from repolens.operators.reports import monthly_commits

    want = monthly_commits(base["commits"].unionByName(added))
    cols = ["month", "commit_count", "active_contributors"]
    assert rows(got, cols) == rows(want, cols)


def test_repositories_equal_batch(spark, streamed, out_dir):
    root, paths, _ = streamed
    got = read_output(spark, paths, "repositories")
    want = load_jobs.upsert_repositories(spark, root, out_dir)
    cols = [c for c in want.columns if c != "last_synced_at"]
    assert rows(got, cols) == rows(want, cols)


def test_sync_log_one_row_per_run(spark, streamed, out_dir):
    root, paths, _ = streamed
    got = read_output(spark, paths, "sync_log_appended")
    want = load_jobs.append_sync_log(spark, root, out_dir)
    cols = ["repo_id", "commits_fetched", "contributors_fetched"]
    assert rows(got, cols) == rows(want, cols)
    stored_max = load_jobs.scan_table(spark, root, "sync_log").agg({"id": "max"}).first()[0]
    ids = [r.id for r in got.collect()]
    assert len(ids) == len(set(ids)) and min(ids) > stored_max


def test_a_replayed_micro_batch_adds_nothing(spark, streamed):
    root, paths, _ = streamed
    version, step = manifest(spark, paths.sink)[0], last_step(spark, paths.sink, paths.job)
    assert version == step + 1  # one version per micro-batch
    _BatchWriter(root, paths, 1000)(spark.read.parquet(f"{paths.root}/landed/batch_id={step}"), step)
    assert manifest(spark, paths.sink)[0] == version


def test_a_batch_load_between_two_runs_of_the_stream_counts(spark, data_dir, out_dir):
    """The stream appends to a warehouse that another job also loads."""
    root = f"{data_dir}/sf0.001"
    landing, warehouse = tempfile.mkdtemp(prefix="run-", dir="/tmp"), f"{out_dir}/warehouse"
    files = split_landing(f"{root}/api_responses.parquet", tempfile.mkdtemp(prefix="run-", dir="/tmp"), 2)
    paths = StreamPaths(f"{out_dir}/_checkpoint", f"{out_dir}/stream", warehouse)
    os.link(files[0], f"{landing}/0.parquet")
    run_landing_stream(spark, landing, root, paths)
    sync_landed_runs(spark, f"{root}/api_responses.parquet", warehouse, warehouse)
    loaded = load_tables(spark, warehouse)["commits"].count()
    os.link(files[1], f"{landing}/1.parquet")
    run_landing_stream(spark, landing, root, paths)
    tables = load_tables(spark, warehouse)
    assert tables["commits"].count() == loaded
    counts = tables["commits"].where("contributor_id is not null").groupBy("contributor_id")
    fresh = {r.contributor_id: r.n for r in counts.agg(F.countDistinct("sha").alias("n")).collect()}
    added = load_jobs.insert_new_commits(spark, root).select("contributor_id").distinct().collect()
    summary = {r.contributor_id: r.total_commits for r in tables["contributor_summary"].collect()}
    assert added and all(summary[i] == fresh[i] for (i,) in added if i is not None)
    assert tables["sync_log"].count() == tables["sync_log"].select("id").distinct().count()


@pytest.fixture(scope="module")
def in_parts(data_dir):
    """A folder of tables whose landing is a folder of part files, and where its streams keep their state."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in os.listdir(f"{data_dir}/sf0.001"):
        if name != "api_responses.parquet":
            os.symlink(f"{data_dir}/sf0.001/{name}", f"{root}/{name}")
    os.mkdir(f"{root}/api_responses.parquet")
    split_landing(f"{data_dir}/sf0.001/api_responses.parquet", f"{root}/api_responses.parquet", 3)
    return root, tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_commits_of_a_landing_in_parts(spark, in_parts):
    root, state = in_parts
    want = rows(load_jobs.insert_new_commits(spark, root), COMMIT_COLS)
    assert want and rows(stream_jobs.stream_commit_sync(spark, root, state), COMMIT_COLS) == want


def test_summary_of_a_landing_in_parts(spark, in_parts):
    root, state = in_parts
    cols = ["contributor_id", "login", "total_commits"]
    want = rows(load_jobs.refresh_contributor_summary(spark, root), cols)
    assert want and rows(stream_jobs.stream_contributor_summary(spark, root, state), cols) == want


def test_months_of_a_landing_in_parts(spark, in_parts):
    root, state = in_parts
    got = {r.month: r.commit_count for r in stream_jobs.stream_monthly_commits(spark, root, state).collect()}
    added = load_jobs.insert_new_commits(spark, root)
    shas = load_tables(spark, root)["commits"].unionByName(added).select("sha", "committed_at").distinct()
    want = shas.where("committed_at is not null").groupBy(F.date_trunc("month", "committed_at")).count()
    assert got and sorted(got.values()) == sorted(r["count"] for r in want.collect())


def test_repositories_of_a_landing_in_parts(spark, in_parts):
    root, state = in_parts
    want = load_jobs.upsert_repositories(spark, root)
    cols = [c for c in want.columns if c != "last_synced_at"]
    assert rows(stream_jobs.stream_repository_upserts(spark, root, state), cols) == rows(want, cols) != []


def test_sync_log_of_a_landing_in_parts(spark, in_parts):
    root, state = in_parts
    cols = ["id", "repo_id", "commits_fetched", "contributors_fetched"]
    want = rows(load_jobs.append_sync_log(spark, root), cols)
    assert want and rows(stream_jobs.stream_sync_log(spark, root, state), cols) == want
