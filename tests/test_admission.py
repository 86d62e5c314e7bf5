"""Existing tables loaded into a new warehouse keep every rule; what breaks one is set aside."""

from __future__ import annotations

import collections

import pytest

from repolens.plans import load_jobs
from repolens.schemas import MAX_LENGTH, REQUIRED, UNIQUE_KEYS, WAREHOUSE
from repolens.sources.warehouse import load_tables


def admitted_by_hand(tables):
    """{table: (loaded, refused, cleared)}, row by row."""
    report, ids = {}, {}
    for name, schema in WAREHOUSE.items():
        columns = schema.fieldNames()
        rows = [dict(zip(columns, row, strict=True)) for row in tables[name]]
        passing, cleared = [], set()
        for row in rows:
            sound = all(row[c] is not None for c in REQUIRED[name])
            sound &= all(len(row[c] or "") <= limit for c, limit in MAX_LENGTH.items() if c in columns)
            sound &= "repo_id" not in columns or row["repo_id"] in ids["repositories"]
            sound &= name != "contributor_summary" or row["contributor_id"] in ids["contributors"]
            if sound:
                if name == "commits" and row["contributor_id"] not in ids["contributors"] | {None}:
                    cleared.add(row["sha"])
                passing.append(row)
        first = columns[0]
        top = {}
        for key in UNIQUE_KEYS[name]:
            for row in passing:
                value = key, tuple(row[c] for c in key)
                top[value] = max(top.get(value, row[first]), row[first])
        stays = {r[first] for r in passing if all(top[k, tuple(r[c] for c in k)] == r[first] for k in UNIQUE_KEYS[name])}
        ids[name] = stays
        report[name] = len(stays), len(rows) - len(stays), len(cleared & stays)
    return report


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_equals_judging_row_by_row_and_the_audit_is_empty(spark, data_dir, out_dir, folder):
    root = f"{data_dir}/{folder}"
    report = load_jobs.import_warehouse(spark, root, out_dir)
    tables = {name: [tuple(r) for r in df.collect()] for name, df in load_tables(spark, root).items()}
    got = {r.table: (r.rows_loaded, r.rows_refused, r.links_cleared) for r in report.collect()}
    assert got == admitted_by_hand(tables)
    assert load_jobs.warehouse_integrity_audit(spark, out_dir).count() == 0
    refused = collections.Counter()
    for r in spark.read.parquet(f"{out_dir}/v000001/refused.parquet").collect():
        assert r.rule
        refused[r.table] += r.copies
    assert {name: refused[name] for name in WAREHOUSE} == {name: n for name, (_, n, _) in got.items()}


def test_missing_columns_and_tables(spark, out_dir):
    spark.createDataFrame([(1, "a", "o/a", None)], "id long, name string, full_name string, forks int").write.parquet(
        f"{out_dir}/in/repositories.parquet"
    )
    load_jobs.import_warehouse(spark, f"{out_dir}/in", f"{out_dir}/out")
    tables = load_tables(spark, f"{out_dir}/out")
    row = tables["repositories"].first()
    assert (row.stars, row.forks, str(row.created_at)[:10]) == (0, None, "2027-01-01")
    assert tables["commits"].count() == 0
