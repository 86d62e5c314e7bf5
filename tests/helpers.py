"""Comparison helpers for the tests."""

from __future__ import annotations

import decimal
import json
from datetime import datetime

import duckdb

TABLES = ["api_responses", "repositories", "contributors", "commits", "languages", "sync_log", "contributor_summary"]
TABLES += ["committer_dates"]


def norm(v):
    if isinstance(v, datetime) and v.tzinfo is not None:
        v = v.replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def as_rows(values, ordered=False):
    out = [tuple(norm(x) for x in r) for r in values]
    return out if ordered else sorted(out, key=lambda r: json.dumps(r, default=str))


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
