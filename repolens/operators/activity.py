"""Activity-pattern reports: when commits happen and how long contributors stay active."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from repolens.functions.text import month_start
from repolens.operators.commits import unique_commits


def commit_hour_profile(commits: DataFrame) -> DataFrame:
    """Distinct dated commits per repository, UTC ISO weekday (1 = Monday) and hour."""
    dated = unique_commits(commits, "repo_id", "committed_at").where(F.col("committed_at").isNotNull())
    return dated.groupBy(
        "repo_id",
        ((F.dayofweek("committed_at") + 5) % 7 + 1).alias("weekday"),
        F.hour("committed_at").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("commit_count"))


COMMIT_HOUR_PROFILE_SQL = """
SELECT repo_id, isodow(committed_at AT TIME ZONE 'UTC') AS weekday,
       hour(committed_at AT TIME ZONE 'UTC') AS hour, count(DISTINCT sha) AS commit_count
FROM commits WHERE committed_at IS NOT NULL
GROUP BY 1, 2, 3
"""


def contributor_retention(commits: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Monthly cohorts of contributors by first commit month, and how many commit n months later.

    Works on (contributor, month) activity pairs -- at most one row per
    contributor and month -- so a prolific contributor costs no more than
    an occasional one once the pairs are formed. Attributed, dated commits
    only; months are UTC. ``by`` names extra grouping columns (such as
    ``repo_id``): a contributor then joins one cohort per group, dated by
    their first commit in that group.
    """
    keys = [*by, "contributor_id"]
    active = (
        commits.where(F.col("contributor_id").isNotNull() & F.col("committed_at").isNotNull())
        .select(*keys, month_start("committed_at").alias("month"))
        .distinct()
    )
    # After the distinct a contributor has at most one row per month, so the
    # window reads the pairs once instead of joining them to their own minimum.
    cohort_start = F.min("month").over(Window.partitionBy(*keys))
    offsets = active.withColumn("cohort", cohort_start).select(
        *by,
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
        F.months_between("month", "cohort").cast("int").alias("months_after"),
    )
    counts = offsets.groupBy(*by, "cohort_month", "months_after").agg(F.count(F.lit(1)).alias("active_contributors"))
    # One row per cohort and offset, so each window partition holds at most a
    # few hundred rows; the offset-0 row always exists and is the cohort size.
    cohort = Window.partitionBy(*by, "cohort_month")
    size = F.max(F.when(F.col("months_after") == 0, F.col("active_contributors"))).over(cohort)
    return counts.withColumn("cohort_size", size)


def repo_contributor_retention(commits: DataFrame) -> DataFrame:
    """Contributor retention cohorts per repository, to compare how well projects keep contributors.

    Every group key includes the contributor or the cohort month, so a
    repository holding most of the commits still spreads over many tasks.
    """
    return contributor_retention(commits, by=("repo_id",))


CONTRIBUTOR_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT contributor_id, date_trunc('month', committed_at AT TIME ZONE 'UTC') AS month
  FROM commits WHERE contributor_id IS NOT NULL AND committed_at IS NOT NULL
), first AS (SELECT contributor_id, min(month) AS cohort FROM active GROUP BY 1),
counts AS (
  SELECT strftime(f.cohort, '%Y-%m') AS cohort_month, CAST(datediff('month', f.cohort, a.month) AS INTEGER) AS months_after,
         count(*) AS active_contributors
  FROM active a JOIN first f USING (contributor_id) GROUP BY 1, 2
)
SELECT c.cohort_month, c.months_after, c.active_contributors, s.active_contributors AS cohort_size
FROM counts c JOIN counts s ON s.cohort_month = c.cohort_month AND s.months_after = 0
"""


REPO_CONTRIBUTOR_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT repo_id, contributor_id, date_trunc('month', committed_at AT TIME ZONE 'UTC') AS month
  FROM commits WHERE contributor_id IS NOT NULL AND committed_at IS NOT NULL
), first AS (SELECT repo_id, contributor_id, min(month) AS cohort FROM active GROUP BY 1, 2),
counts AS (
  SELECT a.repo_id, strftime(f.cohort, '%Y-%m') AS cohort_month,
         CAST(datediff('month', f.cohort, a.month) AS INTEGER) AS months_after, count(*) AS active_contributors
  FROM active a JOIN first f USING (repo_id, contributor_id) GROUP BY 1, 2, 3
)
SELECT c.repo_id, c.cohort_month, c.months_after, c.active_contributors, s.active_contributors AS cohort_size
FROM counts c JOIN counts s ON s.repo_id = c.repo_id AND s.cohort_month = c.cohort_month AND s.months_after = 0
"""
