"""Load and merge jobs against a by-hand application of the same rules."""

from __future__ import annotations

from datetime import datetime

import pyarrow.parquet as pq
import pytest

import brute
from repolens.plans import load_jobs, sync
from repolens.sources.warehouse import is_committed, load_tables
from test_landing import landed_rows

RUN_TS = datetime(2027, 1, 1)
TABLE_NAMES = ["repositories", "contributors", "commits", "languages", "sync_log", "contributor_summary"]


def warehouse(folder):
    out = {}
    for name in TABLE_NAMES:
        pdf = pq.read_table(f"{folder}/{name}.parquet").to_pandas()
        for c in pdf.columns:
            if str(pdf[c].dtype).startswith("datetime64"):
                pdf[c] = pdf[c].dt.tz_convert(None).astype(object).where(pdf[c].notna(), None)
        recs = pdf.astype(object).where(pdf.notna(), None).to_dict("records")
        for r in recs:
            for k, v in r.items():
                if hasattr(v, "to_pydatetime"):
                    r[k] = v.to_pydatetime()
                elif isinstance(v, float) and v.is_integer():
                    r[k] = int(v)
        out[name] = recs
    return out


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def dict_rows(records, cols):
    return sorted((tuple(r[c] for c in cols) for r in records), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    tables = warehouse(folder)
    rows = landed_rows(folder)
    new_tables, inserted, log, res = brute.sync_batch(tables, rows, RUN_TS)
    return folder, tables, rows, new_tables, inserted, log


def test_upsert_repositories(spark, case, out_dir):
    folder, _, _, new, *_ = case
    got = load_jobs.upsert_repositories(spark, folder, out_dir)
    assert rows_of(got) == dict_rows(new["repositories"], got.columns)


def test_upsert_contributors(spark, case, out_dir):
    folder, _, _, new, *_ = case
    got = load_jobs.upsert_contributors(spark, folder, out_dir)
    assert rows_of(got) == dict_rows(new["contributors"], got.columns)


def test_insert_new_commits(spark, case, out_dir):
    folder, _, _, _, inserted, _ = case
    got = load_jobs.insert_new_commits(spark, folder, out_dir)
    assert rows_of(got) == dict_rows(inserted.values(), got.columns)


def test_upsert_languages(spark, case, out_dir):
    folder, _, _, new, *_ = case
    got = load_jobs.upsert_languages(spark, folder, out_dir)
    assert rows_of(got) == dict_rows(new["languages"], got.columns)


def test_append_sync_log(spark, case, out_dir):
    folder, _, _, _, _, log = case
    got = load_jobs.append_sync_log(spark, folder, out_dir)
    assert rows_of(got) == dict_rows(log, got.columns)


def test_refresh_contributor_summary(spark, case, out_dir):
    folder, _, _, new, *_ = case
    got = load_jobs.refresh_contributor_summary(spark, folder, out_dir)
    assert rows_of(got) == dict_rows(new["contributor_summary"], got.columns)


def test_sync_landed_runs_and_rerun(spark, case, out_dir):
    folder, tables, _, new, inserted, log = case
    report = {r.table: (r.rows_inserted, r.rows_updated) for r in load_jobs.sync_landed_runs(spark, folder, out_dir).collect()}
    assert is_committed(spark, out_dir)
    written = load_tables(spark, out_dir)
    for name in TABLE_NAMES:
        assert rows_of(written[name]) == dict_rows(new[name], written[name].columns), name
    assert report["commits"] == (len(inserted), 0)
    assert report["sync_log"] == (len(log), 0)
    # Loading the same landing again on the result changes nothing but the log.
    import shutil
    again = out_dir + "-again"
    shutil.copy(f"{folder}/api_responses.parquet", f"{out_dir}/api_responses.parquet")
    report2 = {r.table: (r.rows_inserted, r.rows_updated) for r in load_jobs.sync_landed_runs(spark, out_dir, again).collect()}
    assert report2 == {n: ((len(log), 0) if n == "sync_log" else (0, 0)) for n in TABLE_NAMES}


def test_rebuild_matches_run_by_run_replay(spark, case, out_dir):
    folder, tables, rows, *_ = case
    final, appended = brute.replay_runs(tables, rows)
    got = load_jobs.rebuild_warehouse(spark, folder, out_dir)
    assert rows_of(got) == dict_rows(appended.values(), ["sha", "repo_id", "contributor_id", "inserted_at"])
    written = load_tables(spark, out_dir)
    for name in TABLE_NAMES:
        assert rows_of(written[name]) == dict_rows(final[name], written[name].columns), name


def test_a_stopped_rebuild_continues_where_it_stopped(spark, case, out_dir, monkeypatch):
    folder, tables, rows, *_ = case
    final, appended = brute.replay_runs(tables, rows)
    args = (spark, f"{folder}/api_responses.parquet", folder, out_dir)
    real, steps = sync.write_version, []

    def stopping(*a, **kw):
        steps.append(kw["step"][1])
        if len(steps) == 2:
            raise RuntimeError("stopped")
        return real(*a, **kw)

    monkeypatch.setattr(sync, "write_version", stopping)
    per_step = 1 + len({r["run_id"] for r in rows}) // 2
    with pytest.raises(RuntimeError):
        sync.rebuild_warehouse_from_landing(*args, runs_per_step=per_step)
    got = sync.rebuild_warehouse_from_landing(*args, runs_per_step=per_step)
    assert len(steps) == 3 and steps[1] == steps[2]
    assert rows_of(got) == dict_rows(appended.values(), ["sha", "repo_id", "contributor_id", "inserted_at"])
    written = load_tables(spark, out_dir)
    for name in TABLE_NAMES:
        assert rows_of(written[name]) == dict_rows(final[name], written[name].columns), name


def test_a_rebuild_takes_few_steps_however_many_runs_landed(spark, monkeypatch):
    monkeypatch.setattr(sync, "LEAST_RUNS", 10)
    landed = lambda n: spark.range(n).selectExpr("id AS run_id")
    assert sync._run_ranges(landed(8), None) == []
    assert sync._run_ranges(landed(25), None) == [9, 19]
    assert len(sync._run_ranges(landed(4000), None)) == sync.REBUILD_STEPS - 1
