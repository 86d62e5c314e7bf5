"""State derived from the commits table and kept current per batch.

``last_synced_at`` stamps and the maintained per-contributor commit counts
(``contributor_summary``) are updated as set operations over the rows a
batch inserted, recounting only the keys it touched.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.operators.commits import unique_commits
from repolens.operators.merge import REPOSITORY_COLUMNS, ts_literal

SUMMARY_COLUMNS = ["contributor_id", "login", "total_commits"]


def touch_last_synced(
    repositories: DataFrame, new_commits: DataFrame, run_ts: datetime | str | Column
) -> DataFrame:
    """Set last_synced_at = run_ts on every repository that gained a new commit."""
    gained = new_commits.select(F.col("repo_id").alias("id")).distinct().withColumn("_gained", F.lit(True))
    return repositories.join(gained, "id", "left").select(
        *[
            F.when(F.col("_gained"), ts_literal(run_ts)).otherwise(F.col(c)).alias(c)
            if c == "last_synced_at"
            else F.col(c)
            for c in REPOSITORY_COLUMNS
        ]
    )


def _merge_counts(summary: DataFrame, counts: DataFrame, with_status: bool) -> DataFrame:
    """Keyed merge of recounted (contributor_id, login, total_commits) into the summary.

    A stored row keeps its login and takes the new count; a new id is added
    with the given login; rows without a recount are unchanged.
    """
    cur = summary.select(*SUMMARY_COLUMNS).withColumn("_cur", F.lit(True))
    inc = counts.select(
        "contributor_id", F.col("login").alias("_new_login"), F.col("total_commits").alias("_new_total")
    ).withColumn("_in", F.lit(True))
    j = cur.join(inc, "contributor_id", "full_outer")
    new = F.col("_cur").isNull()
    hit = F.col("_in").isNotNull()
    out = j.select(
        "contributor_id",
        F.when(new, F.col("_new_login")).otherwise(F.col("login")).alias("login"),
        F.when(hit, F.col("_new_total")).otherwise(F.col("total_commits")).cast("int").alias("total_commits"),
        F.when(new, "insert")
        .when(hit & ~F.col("total_commits").eqNullSafe(F.col("_new_total")), "update")
        .otherwise("same")
        .alias("_status"),
    )
    return out if with_status else out.drop("_status")


def refresh_contributor_summary(
    summary: DataFrame,
    contributors: DataFrame,
    commits: DataFrame,
    new_commits: DataFrame,
    with_status: bool = False,
) -> DataFrame:
    """Recount every contributor who gained a commit in this batch.

    Touched ids are the non-null contributor ids of the inserted rows that
    exist in ``contributors``. Their counts are recounted as distinct shas
    over ``commits`` plus the inserted rows. Commits are counted per contributor
    before they meet the touched ids, so a bot's commits are never shuffled by it.
    """
    touched = (
        new_commits.where(F.col("contributor_id").isNotNull())
        .select("contributor_id")
        .distinct()
        .join(contributors.select(F.col("id").alias("contributor_id"), "login"), "contributor_id")
    )
    columns = ["sha", "contributor_id"]
    attributed = commits.select(*columns).unionByName(new_commits.select(*columns)).where("contributor_id is not null")
    counts = (
        unique_commits(attributed, "contributor_id")
        .groupBy("contributor_id")
        .agg(F.count(F.lit(1)).alias("total_commits"))
        .join(touched, "contributor_id")
    )
    return _merge_counts(summary, counts, with_status)


def backfill_contributor_summary(
    summary: DataFrame, contributors: DataFrame, commits: DataFrame, with_status: bool = False
) -> DataFrame:
    """Recount the summary for every contributors id that has at least one commit."""
    counts = (
        unique_commits(commits, "contributor_id")
        .where(F.col("contributor_id").isNotNull())
        .groupBy("contributor_id")
        .agg(F.count(F.lit(1)).alias("total_commits"))
        .join(contributors.select(F.col("id").alias("contributor_id"), "login"), "contributor_id")
    )
    return _merge_counts(summary, counts, with_status)


BACKFILL_CONTRIBUTOR_SUMMARY_SQL = """
WITH counts AS (
  SELECT c.contributor_id, p.login, count(DISTINCT c.sha) AS n
  FROM commits c JOIN contributors p ON p.id = c.contributor_id
  GROUP BY c.contributor_id, p.login
)
SELECT coalesce(s.contributor_id, counts.contributor_id) AS contributor_id,
       CASE WHEN s.contributor_id IS NULL THEN counts.login ELSE s.login END AS login,
       (CASE WHEN counts.contributor_id IS NULL THEN s.total_commits ELSE counts.n END)::INTEGER AS total_commits
FROM contributor_summary s FULL OUTER JOIN counts ON s.contributor_id = counts.contributor_id
"""


def commit_counts(commits: DataFrame) -> DataFrame:
    """(contributor_id, total_commits): distinct shas per non-null contributor id."""
    return (
        unique_commits(commits, "contributor_id")
        .where(F.col("contributor_id").isNotNull())
        .groupBy("contributor_id")
        .agg(F.count(F.lit(1)).alias("total_commits"))
    )


def refresh_summary_from_counts(
    summary: DataFrame, contributors: DataFrame, stored_counts: DataFrame, new_commits: DataFrame
) -> DataFrame:
    """:func:`refresh_contributor_summary` from precomputed stored counts.

    ``stored_counts`` is :func:`commit_counts` of the stored commits. New
    rows never repeat a stored sha, so a touched id's recount is its stored
    count plus its new distinct shas -- no pass over the stored commits.
    """
    fresh = commit_counts(new_commits).withColumnRenamed("total_commits", "_new")
    touched = fresh.join(contributors.select(F.col("id").alias("contributor_id"), "login"), "contributor_id")
    counts = touched.join(stored_counts, "contributor_id", "left").select(
        "contributor_id", "login", (F.coalesce("total_commits", F.lit(0)) + F.col("_new")).alias("total_commits")
    )
    return _merge_counts(summary, counts, with_status=False)
