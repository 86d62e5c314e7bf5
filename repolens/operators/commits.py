"""Shared building blocks over the commits fact table.

A sha can be stored more than once (replayed appends); such rows are exact
copies, so every report counts distinct shas. Deduplicating on ``sha`` first
spreads the work evenly (shas are uniformly hashed), after which the report
aggregates are plain counts that Spark combines map-side. That keeps hot
groups -- the unattributed NULL group, a monorepo, a busy bot -- from
landing in one task, which a ``count(DISTINCT sha)`` grouped by the hot key
would do.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_commits(commits: DataFrame, *cols: str) -> DataFrame:
    """One row per sha with the requested columns (copies of a sha are identical)."""
    wanted = ["sha", *[c for c in cols if c != "sha"]]
    return commits.select(*wanted).dropDuplicates(["sha"])


def utc_midnight(day: str | date | datetime) -> Column:
    """Midnight UTC of a calendar date as a timestamp literal (session zone is UTC)."""
    if isinstance(day, datetime):
        day = day.date()
    text = day.isoformat() if isinstance(day, date) else str(day)
    return F.lit(text).cast("date").cast("timestamp")


def smallest_id(frame: DataFrame, column: str = "id"):
    """The smallest value of ``column``, fetched as one scalar (None when empty).

    Used to pick "the repository with the smallest id" as a literal, which
    lets the commits scan prune row groups by ``repo_id``.
    """
    return frame.agg(F.min(column)).first()[0]
