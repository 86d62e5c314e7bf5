"""Per-repository variants of the reports, computed for every repository at once.

The single-repository reports treat the warehouse as one project; these keep
``repo_id`` as a grouping key so one pass answers every repository. Per-repo
totals are windows partitioned by ``repo_id`` over already-aggregated rows
(one per contributor or language), never over raw commits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repolens.functions.numeric import percent_of
from repolens.functions.text import thousands_text
from repolens.operators.commits import unique_commits
from repolens.operators.reports import _monthly_pairs, _per_repository


def repo_contributor_shares(contributors: DataFrame, commits: DataFrame) -> DataFrame:
    """Per (repository, contributor): commits, first/latest commit and share of the repo's attributed commits."""
    per = (
        unique_commits(commits, "repo_id", "contributor_id", "committed_at")
        .where(F.col("contributor_id").isNotNull())
        .groupBy("repo_id", "contributor_id")
        .agg(
            F.count(F.lit(1)).alias("total_commits"),
            F.min("committed_at").alias("first_commit"),
            F.max("committed_at").alias("latest_commit"),
        )
    )
    people = contributors.select(F.col("id").alias("contributor_id"), "login")
    joined = per.join(people, "contributor_id").withColumn(
        "_repo_total", F.sum("total_commits").over(Window.partitionBy("repo_id"))
    )
    return joined.select(
        "repo_id",
        "contributor_id",
        "login",
        "total_commits",
        "first_commit",
        "latest_commit",
        percent_of("total_commits", "_repo_total").alias("commit_percentage"),
    )


REPO_CONTRIBUTOR_SHARES_SQL = """
WITH per AS (
  SELECT repo_id, contributor_id, count(*) AS n, min(committed_at) AS f, max(committed_at) AS l
  FROM (SELECT DISTINCT sha, repo_id, contributor_id, committed_at FROM commits) c
  WHERE contributor_id IS NOT NULL GROUP BY 1, 2
), j AS (
  SELECT per.*, p.login, sum(per.n) OVER (PARTITION BY per.repo_id)::HUGEINT AS total
  FROM per JOIN contributors p ON p.id = per.contributor_id
)
SELECT repo_id, contributor_id, login, n::BIGINT AS total_commits,
       f AT TIME ZONE 'UTC' AS first_commit, l AT TIME ZONE 'UTC' AS latest_commit,
       (((n::HUGEINT * 20000 + total) // (2 * total))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2)
         AS commit_percentage
FROM j
"""


def repo_monthly_commits(commits: DataFrame) -> DataFrame:
    """Commits and distinct active contributors per (repository, UTC month)."""
    return (
        _monthly_pairs(commits, "repo_id")
        .groupBy("repo_id", "month")
        .agg(
            F.sum("n").cast("bigint").alias("commit_count"),
            F.count("contributor_id").alias("active_contributors"),
        )
    )


REPO_MONTHLY_COMMITS_SQL = """
SELECT repo_id, strftime(committed_at AT TIME ZONE 'UTC', '%Y-%m') AS month,
       count(*)::BIGINT AS commit_count,
       count(DISTINCT contributor_id)::BIGINT AS active_contributors
FROM (SELECT DISTINCT sha, repo_id, contributor_id, committed_at FROM commits) c
WHERE committed_at IS NOT NULL
GROUP BY 1, 2
"""


def repo_language_breakdown(languages: DataFrame) -> DataFrame:
    """Each language row with its share of its repository's stored bytes."""
    with_total = languages.withColumn("_repo_total", F.sum("bytes").over(Window.partitionBy("repo_id")))
    return with_total.select("repo_id", "language", "bytes", percent_of("bytes", "_repo_total").alias("percentage"))


REPO_LANGUAGE_BREAKDOWN_SQL = """
WITH t AS (SELECT *, sum(bytes) OVER (PARTITION BY repo_id)::HUGEINT AS total FROM languages)
SELECT repo_id, language, bytes,
       CASE WHEN bytes IS NULL OR total IS NULL OR total = 0 THEN NULL
            ELSE (((bytes::HUGEINT * 20000 + total) // (2 * total))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2)
       END AS percentage
FROM t
"""


def repo_top_contributors(contributors: DataFrame, commits: DataFrame, n: int = 10) -> DataFrame:
    """For every repository, its n busiest logins ranked from 1 (ties by login).

    Ranking is a per-repository ``row_number`` with a filter, which Spark
    executes as a group limit before the shuffle, so only n rows per
    repository and partition travel.
    """
    if n is None or n < 0:
        raise ValueError(f"n must be a non-negative number of rows, got {n}")
    people = contributors.select(F.col("id").alias("contributor_id"), "login")
    per = (
        unique_commits(commits, "repo_id", "contributor_id", "committed_at")
        .where(F.col("contributor_id").isNotNull())
        .groupBy("repo_id", "contributor_id")
        .agg(F.count(F.lit(1)).alias("n"), F.min("committed_at").alias("f"), F.max("committed_at").alias("l"))
        .join(people, "contributor_id")
        .groupBy("repo_id", "login")
        .agg(
            F.sum("n").cast("bigint").alias("total_commits"),
            F.min("f").alias("first_commit"),
            F.max("l").alias("latest_commit"),
        )
    )
    order = Window.partitionBy("repo_id").orderBy(F.desc("total_commits"), F.asc("login"))
    return (
        per.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select("repo_id", "rank", "login", "total_commits", "first_commit", "latest_commit")
    )


REPO_TOP_CONTRIBUTORS_SQL = """
WITH g AS (
  SELECT c.repo_id, p.login, count(DISTINCT c.sha) AS total_commits,
         min(c.committed_at) AS f, max(c.committed_at) AS l
  FROM commits c JOIN contributors p ON p.id = c.contributor_id
  GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY repo_id ORDER BY total_commits DESC, login) AS rank FROM g
)
SELECT repo_id, rank::INTEGER AS rank, login, total_commits::BIGINT AS total_commits,
       f AT TIME ZONE 'UTC' AS first_commit, l AT TIME ZONE 'UTC' AS latest_commit
FROM r WHERE rank <= 10
"""


def repo_dashboard_kpis(repositories: DataFrame, commits: DataFrame, languages: DataFrame) -> DataFrame:
    """The dashboard's headline figures for every repository."""
    stats = _per_repository(commits).withColumnRenamed("repo_id", "id")
    langs = languages.groupBy(F.col("repo_id").alias("id")).agg(F.count(F.lit(1)).alias("languages_count"))
    return (
        repositories.select("id", "full_name", "stars", "forks", "open_issues")
        .join(stats, "id", "left")
        .join(langs, "id", "left")
        .select(
            F.col("id").alias("repo_id"),
            "full_name",
            F.coalesce("total_commits", F.lit(0)).cast("bigint").alias("total_commits"),
            F.coalesce("total_contributors", F.lit(0)).cast("bigint").alias("total_contributors"),
            thousands_text("stars").alias("stars_text"),
            thousands_text("forks").alias("forks_text"),
            thousands_text("open_issues").alias("open_issues_text"),
            F.coalesce("languages_count", F.lit(0)).cast("bigint").alias("languages_count"),
        )
    )


REPO_DASHBOARD_KPIS_SQL = """
WITH s AS (
  SELECT repo_id, count(*) AS n, count(DISTINCT contributor_id) AS k
  FROM (SELECT DISTINCT sha, repo_id, contributor_id FROM commits) c GROUP BY repo_id
), l AS (SELECT repo_id, count(*) AS n FROM languages GROUP BY repo_id)
SELECT r.id AS repo_id, r.full_name,
       coalesce(s.n, 0)::BIGINT AS total_commits, coalesce(s.k, 0)::BIGINT AS total_contributors,
       CASE WHEN coalesce(r.stars, 0) = 0 THEN '—' ELSE format('{:,}', r.stars) END AS stars_text,
       CASE WHEN coalesce(r.forks, 0) = 0 THEN '—' ELSE format('{:,}', r.forks) END AS forks_text,
       CASE WHEN coalesce(r.open_issues, 0) = 0 THEN '—' ELSE format('{:,}', r.open_issues) END
         AS open_issues_text,
       coalesce(l.n, 0)::BIGINT AS languages_count
FROM repositories r LEFT JOIN s ON s.repo_id = r.id LEFT JOIN l ON l.repo_id = r.id
"""


def stale_repositories(
    repositories: DataFrame,
    commits: DataFrame,
    sync_log: DataFrame,
    max_age_days: int = 30,
    as_of: Column | None = None,
) -> DataFrame:
    """Repositories whose newest commit or newest sync is older than ``max_age_days``, to plan the next syncs.

    The newest sync of a repository is the later of its ``last_synced_at``
    and its newest sync-log row. ``as_of`` defaults to the latest sync the
    warehouse records anywhere, so the report is about the data, not the
    wall clock. A repository with no dated commit or never synced counts as
    stale on that side (its age is null). Ages are whole days (floor); a
    commit dated after ``as_of`` has a negative age and is not stale.
    Both per-repository maxima are partial aggregates, so a repository
    holding most commits costs one combined row per task before the
    shuffle; the as-of time is a scalar subquery.
    """
    newest_commit = (
        commits.where(F.col("committed_at").isNotNull())
        .groupBy(F.col("repo_id").alias("id"))
        .agg(F.max("committed_at").alias("last_commit_at"))
    )
    logged = sync_log.groupBy(F.col("repo_id").alias("id")).agg(F.max("synced_at").alias("logged_sync_at"))
    if as_of is None:
        as_of = F.greatest(
            sync_log.agg(F.max("synced_at")).scalar(), repositories.agg(F.max("last_synced_at")).scalar()
        )
    joined = (
        repositories.select("id", "full_name", "last_synced_at")
        .join(newest_commit, "id", "left")
        .join(logged, "id", "left")
        .select(
            "id",
            "full_name",
            "last_commit_at",
            F.greatest("last_synced_at", "logged_sync_at").alias("last_synced_at"),
            as_of.alias("as_of"),
        )
    )

    def age(ts: str) -> Column:
        return F.floor((F.unix_micros(F.col("as_of")) - F.unix_micros(F.col(ts))) / F.lit(86_400_000_000)).cast("int")

    aged = joined.select(
        "id",
        "full_name",
        "last_commit_at",
        "last_synced_at",
        age("last_commit_at").alias("commit_age_days"),
        age("last_synced_at").alias("sync_age_days"),
    )
    stale_commit = F.coalesce(F.col("commit_age_days") > max_age_days, F.lit(True))
    stale_sync = F.coalesce(F.col("sync_age_days") > max_age_days, F.lit(True))
    return aged.select("*", stale_commit.alias("stale_commit"), stale_sync.alias("stale_sync")).where(
        F.col("stale_commit") | F.col("stale_sync")
    )


STALE_REPOSITORIES_SQL = """
WITH c AS (SELECT repo_id AS id, max(committed_at) AS last_commit_at FROM commits
           WHERE committed_at IS NOT NULL GROUP BY 1),
l AS (SELECT repo_id AS id, max(synced_at) AS logged_sync_at FROM sync_log GROUP BY 1),
clock AS (SELECT greatest((SELECT max(synced_at) FROM sync_log), (SELECT max(last_synced_at) FROM repositories)) AS as_of),
j AS (
  SELECT r.id, r.full_name, c.last_commit_at, greatest(r.last_synced_at, l.logged_sync_at) AS last_synced_at,
         (SELECT as_of FROM clock) AS as_of
  FROM repositories r LEFT JOIN c USING (id) LEFT JOIN l USING (id)
), a AS (
  SELECT id, full_name, last_commit_at, last_synced_at,
         CAST(floor((epoch_us(as_of) - epoch_us(last_commit_at)) / 86400000000) AS INTEGER) AS commit_age_days,
         CAST(floor((epoch_us(as_of) - epoch_us(last_synced_at)) / 86400000000) AS INTEGER) AS sync_age_days
  FROM j
)
SELECT *, coalesce(commit_age_days > 30, true) AS stale_commit, coalesce(sync_age_days > 30, true) AS stale_sync
FROM a WHERE coalesce(commit_age_days > 30, true) OR coalesce(sync_age_days > 30, true)
"""
