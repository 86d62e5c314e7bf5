"""Activity reports over the warehouse tables.

Each report aggregates the commits fact table by its key *before* joining a
dimension, because dimension keys are unique: the join then sees one row per
key instead of one per commit, and hot keys are collapsed map-side.

Every report has a ``*_SQL`` constant beside it: the same answer written as
plain SQL over the tables (registered as views under their own names), used
by the test-suite as an independent statement of what the report returns.
Timestamps there are UTC wall-clock values.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolens.functions.numeric import half_up_ratio, percent_of
from repolens.functions.text import month_start, month_text
from repolens.operators.commits import smallest_id, unique_commits, utc_midnight

COMMIT_COLUMNS = [
    "sha",
    "repo_id",
    "contributor_id",
    "author_name",
    "author_email",
    "message",
    "committed_at",
    "inserted_at",
]


def _per_contributor(commits: DataFrame) -> DataFrame:
    """Distinct-sha count, first and latest commit per non-null contributor id."""
    return (
        unique_commits(commits, "contributor_id", "committed_at")
        .where(F.col("contributor_id").isNotNull())
        .groupBy("contributor_id")
        .agg(
            F.count(F.lit(1)).alias("total_commits"),
            F.min("committed_at").alias("first_commit"),
            F.max("committed_at").alias("latest_commit"),
        )
    )


# ---------------------------------------------------------------- contributor shares

def contributor_shares(contributors: DataFrame, commits: DataFrame) -> DataFrame:
    """Contributors ranked by commits, with first/latest commit and share of attributed commits.

    The share's denominator is the sum over the output rows, so unattributed
    commits and ids missing from ``contributors`` are excluded from it. It is a
    scalar subquery rather than a window over the whole result, which would
    move every row into a single partition.
    """
    people = contributors.select(F.col("id").alias("contributor_id"), "login", "profile_url")
    ranked = _per_contributor(commits).join(people, "contributor_id")
    # Projected once so the subquery runs once, however often the ratio reads it.
    with_total = ranked.withColumn("_total", ranked.agg(F.sum("total_commits")).scalar())
    return with_total.select(
        "login",
        "profile_url",
        "total_commits",
        "first_commit",
        "latest_commit",
        percent_of("total_commits", "_total").alias("commit_percentage"),
    ).orderBy(F.desc("total_commits"), F.asc("login"), F.asc("profile_url"))


CONTRIBUTOR_SHARES_SQL = """
WITH per AS (
  SELECT contributor_id, count(*) AS n, min(committed_at) AS f, max(committed_at) AS l
  FROM (SELECT DISTINCT sha, contributor_id, committed_at FROM commits) c
  WHERE contributor_id IS NOT NULL GROUP BY contributor_id
), j AS (
  SELECT p.login, p.profile_url, per.n, per.f, per.l
  FROM per JOIN contributors p ON p.id = per.contributor_id
), t AS (SELECT sum(n)::HUGEINT AS total FROM j)
SELECT login, profile_url, n::BIGINT AS total_commits,
       f AT TIME ZONE 'UTC' AS first_commit, l AT TIME ZONE 'UTC' AS latest_commit,
       (((n::HUGEINT * 20000 + t.total) // (2 * t.total))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2)
         AS commit_percentage
FROM j, t
ORDER BY n DESC, login, profile_url
"""


# ---------------------------------------------------------------- monthly commits

def _monthly_pairs(commits: DataFrame, *keys: str) -> DataFrame:
    """Commit counts per (keys, month, contributor), undated commits dropped."""
    return (
        unique_commits(commits, *keys, "contributor_id", "committed_at")
        .where(F.col("committed_at").isNotNull())
        .withColumn("month", month_text("committed_at"))
        .groupBy(*keys, "month", "contributor_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def monthly_commits(commits: DataFrame) -> DataFrame:
    """Commits and distinct active contributors per UTC month, newest first.

    Counting distinct contributors is done as a two-level aggregation (by
    month and contributor, then by month) so a busy month is not funnelled
    through one task.
    """
    return monthly_from_pairs(_monthly_pairs(commits))


def monthly_pairs(commits: DataFrame) -> DataFrame:
    """(month, contributor_id, n): distinct dated commits per month and contributor (NULL included)."""
    return _monthly_pairs(commits)


def monthly_from_pairs(pairs: DataFrame) -> DataFrame:
    """monthly_commits from (month, contributor_id, n) pairs of commit sets that share no sha."""
    return (
        pairs.groupBy("month", "contributor_id")
        .agg(F.sum("n").alias("n"))
        .groupBy("month")
        .agg(
            F.sum("n").cast("bigint").alias("commit_count"),
            F.count("contributor_id").alias("active_contributors"),
        )
        .orderBy(F.desc("month"))
    )


MONTHLY_COMMITS_SQL = """
SELECT strftime(committed_at AT TIME ZONE 'UTC', '%Y-%m') AS month,
       count(*)::BIGINT AS commit_count,
       count(DISTINCT contributor_id)::BIGINT AS active_contributors
FROM (SELECT DISTINCT sha, contributor_id, committed_at FROM commits) c
WHERE committed_at IS NOT NULL
GROUP BY 1 ORDER BY 1 DESC
"""


# ---------------------------------------------------------------- language breakdown

def language_breakdown(languages: DataFrame) -> DataFrame:
    """Every language row with its share of all stored bytes, largest first (NULL first)."""
    with_total = languages.withColumn("_total", languages.agg(F.sum("bytes")).scalar())
    return with_total.select(
        "language", "bytes", percent_of("bytes", "_total").alias("percentage"), "repo_id"
    ).orderBy(F.desc_nulls_first("bytes"), F.asc("language"), F.asc("repo_id")).drop("repo_id")


LANGUAGE_BREAKDOWN_SQL = """
WITH t AS (SELECT sum(bytes)::HUGEINT AS total FROM languages)
SELECT language, bytes,
       CASE WHEN bytes IS NULL OR t.total IS NULL OR t.total = 0 THEN NULL
            ELSE (((bytes::HUGEINT * 20000 + t.total) // (2 * t.total))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2)
       END AS percentage
FROM languages, t
ORDER BY bytes DESC NULLS FIRST, language, repo_id
"""


# ---------------------------------------------------------------- contributor activity

def contributor_activity(contributors: DataFrame, commits: DataFrame) -> DataFrame:
    """Monthly commits per login with a running total over the login's months."""
    per_month = (
        unique_commits(commits, "contributor_id", "committed_at")
        .where(F.col("committed_at").isNotNull() & F.col("contributor_id").isNotNull())
        .withColumn("month", month_start("committed_at"))
        .groupBy("contributor_id", "month")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    people = contributors.select(F.col("id").alias("contributor_id"), "login")
    by_login = (
        per_month.join(people, "contributor_id")
        .groupBy("login", "month")
        .agg(F.sum("n").cast("bigint").alias("monthly_commits"))
    )
    running = Window.partitionBy("login").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return by_login.withColumn("running_total", F.sum("monthly_commits").over(running)).orderBy(
        "login", "month"
    )


CONTRIBUTOR_ACTIVITY_SQL = """
WITH m AS (
  SELECT p.login, date_trunc('month', c.committed_at AT TIME ZONE 'UTC') AS month, count(*) AS n
  FROM (SELECT DISTINCT sha, contributor_id, committed_at FROM commits) c
  JOIN contributors p ON p.id = c.contributor_id
  WHERE c.committed_at IS NOT NULL
  GROUP BY 1, 2
)
SELECT login, month, n::BIGINT AS monthly_commits,
       (sum(n) OVER (PARTITION BY login ORDER BY month))::BIGINT AS running_total
FROM m ORDER BY login, month
"""


# ---------------------------------------------------------------- repository summary

def _per_repository(commits: DataFrame) -> DataFrame:
    """Distinct shas, distinct contributors, first and latest commit per repo_id."""
    pairs = (
        unique_commits(commits, "repo_id", "contributor_id", "committed_at")
        .groupBy("repo_id", "contributor_id")
        .agg(F.count(F.lit(1)).alias("n"), F.min("committed_at").alias("f"), F.max("committed_at").alias("l"))
    )
    return pairs.groupBy("repo_id").agg(
        F.sum("n").cast("bigint").alias("total_commits"),
        F.count("contributor_id").alias("total_contributors"),
        F.min("f").alias("first_commit_date"),
        F.max("l").alias("latest_commit_date"),
    )


REPO_SUMMARY_COLUMNS = [
    "full_name",
    "description",
    "stars",
    "forks",
    "open_issues",
    "default_branch",
    "total_commits",
    "total_contributors",
    "first_commit_date",
    "latest_commit_date",
    "last_synced_at",
]


def repo_summary(repositories: DataFrame, commits: DataFrame, keep_id: bool = False) -> DataFrame:
    """One row per repository with commit and contributor counts and commit date range."""
    stats = _per_repository(commits).withColumnRenamed("repo_id", "id")
    joined = repositories.join(stats, "id", "left").select(
        "id",
        "full_name",
        "description",
        "stars",
        "forks",
        "open_issues",
        "default_branch",
        F.coalesce("total_commits", F.lit(0)).cast("bigint").alias("total_commits"),
        F.coalesce("total_contributors", F.lit(0)).cast("bigint").alias("total_contributors"),
        "first_commit_date",
        "latest_commit_date",
        "last_synced_at",
    )
    return joined if keep_id else joined.drop("id")


REPO_SUMMARY_SQL = """
WITH c AS (SELECT DISTINCT sha, repo_id, contributor_id, committed_at FROM commits),
s AS (
  SELECT repo_id, count(*) AS n, count(DISTINCT contributor_id) AS k,
         min(committed_at) AS f, max(committed_at) AS l
  FROM c GROUP BY repo_id
)
SELECT r.full_name, r.description, r.stars, r.forks, r.open_issues, r.default_branch,
       coalesce(s.n, 0)::BIGINT AS total_commits, coalesce(s.k, 0)::BIGINT AS total_contributors,
       s.f AT TIME ZONE 'UTC' AS first_commit_date, s.l AT TIME ZONE 'UTC' AS latest_commit_date,
       r.last_synced_at AT TIME ZONE 'UTC' AS last_synced_at
FROM repositories r LEFT JOIN s ON s.repo_id = r.id
"""


# ---------------------------------------------------------------- top contributors

def _per_login(contributors: DataFrame, commits: DataFrame) -> DataFrame:
    people = contributors.select(F.col("id").alias("contributor_id"), "login")
    return (
        _per_contributor(commits)
        .join(people, "contributor_id")
        .groupBy("login")
        .agg(
            F.sum("total_commits").cast("bigint").alias("total_commits"),
            F.min("first_commit").alias("first_commit"),
            F.max("latest_commit").alias("latest_commit"),
        )
    )


def _check_limit(n: int | None) -> None:
    if n is not None and n < 0:
        raise ValueError(f"n must be a non-negative number of rows, got {n}")


def top_contributors(contributors: DataFrame, commits: DataFrame, n: int | None = 10) -> DataFrame:
    """The n logins with the most commits (ids sharing a login merge); n=None returns all."""
    _check_limit(n)
    out = _per_login(contributors, commits).orderBy(F.desc("total_commits"), F.asc("login"))
    return out if n is None else out.limit(n)


TOP_CONTRIBUTORS_SQL = """
SELECT p.login, count(DISTINCT c.sha)::BIGINT AS total_commits,
       min(c.committed_at) AT TIME ZONE 'UTC' AS first_commit,
       max(c.committed_at) AT TIME ZONE 'UTC' AS latest_commit
FROM commits c JOIN contributors p ON p.id = c.contributor_id
GROUP BY p.login
ORDER BY total_commits DESC, p.login
LIMIT 10
"""


# ---------------------------------------------------------------- commits in a date range

def commits_in_range(commits: DataFrame, start_date: str | date, end_date: str | date) -> DataFrame:
    """Commits dated from start_date 00:00 UTC to end_date 00:00 UTC inclusive, newest first.

    The end bound is midnight, so commits later on the end date are excluded.
    The bounds are literals, so the range filter reaches the Parquet scan.
    """
    in_range = F.col("committed_at").between(utc_midnight(start_date), utc_midnight(end_date))
    return (
        commits.where(in_range)
        .select("sha", "author_name", "message", "committed_at")
        .dropDuplicates(["sha"])
        .orderBy(F.desc("committed_at"), F.asc("sha"))
    )


COMMITS_IN_RANGE_SQL = """
SELECT DISTINCT sha, author_name, message, committed_at AT TIME ZONE 'UTC' AS committed_at
FROM commits
WHERE committed_at BETWEEN TIMESTAMPTZ '2024-01-01 00:00:00+00' AND TIMESTAMPTZ '2024-12-31 00:00:00+00'
ORDER BY committed_at DESC, sha
"""


# ---------------------------------------------------------------- contributor report

def like_pattern(pattern: str) -> str:
    """Normalise a login pattern for Spark's LIKE with backslash as escape.

    ``%`` and ``_`` are wildcards and a backslash makes the next character
    literal. Spark only accepts an escape before ``%``, ``_`` or ``\\``, so an
    escaped ordinary character is written as itself and a trailing backslash
    as an escaped backslash.
    """
    out, i = [], 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\":
            if i + 1 == len(pattern):
                out.append("\\\\")
            else:
                nxt = pattern[i + 1]
                out.append("\\" + nxt if nxt in "%_\\" else nxt)
                i += 1
        else:
            out.append(ch)
        i += 1
    return "".join(out)


def contributor_report(contributors: DataFrame, commits: DataFrame, pattern: str) -> DataFrame:
    """Commits, active months, first/latest commit and average per active month for matching logins."""
    matching = contributors.where(F.col("login").ilike(like_pattern(pattern))).select(
        F.col("id").alias("contributor_id"), "login"
    )
    per_month = (
        commits.select("sha", "contributor_id", "committed_at")
        .join(matching, "contributor_id")
        .dropDuplicates(["sha"])
        .withColumn("month", month_start("committed_at"))
        .groupBy("login", "month")
        .agg(F.count(F.lit(1)).alias("n"), F.min("committed_at").alias("f"), F.max("committed_at").alias("l"))
    )
    return (
        per_month.groupBy("login")
        .agg(
            F.sum("n").cast("bigint").alias("total_commits"),
            F.count("month").alias("months_active"),
            F.min("f").alias("first_commit"),
            F.max("l").alias("latest_commit"),
        )
        .withColumn("avg_commits_per_month", half_up_ratio("total_commits", "months_active"))
        .orderBy("login")
    )


CONTRIBUTOR_REPORT_SQL = """
SELECT p.login, count(DISTINCT c.sha)::BIGINT AS total_commits,
       count(DISTINCT date_trunc('month', c.committed_at AT TIME ZONE 'UTC'))::BIGINT AS months_active,
       min(c.committed_at) AT TIME ZONE 'UTC' AS first_commit,
       max(c.committed_at) AT TIME ZONE 'UTC' AS latest_commit,
       CASE WHEN count(DISTINCT date_trunc('month', c.committed_at AT TIME ZONE 'UTC')) = 0 THEN NULL
            ELSE (((count(DISTINCT c.sha)::HUGEINT * 200
                    + count(DISTINCT date_trunc('month', c.committed_at AT TIME ZONE 'UTC')))
                   // (2 * count(DISTINCT date_trunc('month', c.committed_at AT TIME ZONE 'UTC'))))
                  ::DECIMAL(38,0) * 0.01)::DECIMAL(38,2)
       END AS avg_commits_per_month
FROM commits c JOIN contributors p ON p.id = c.contributor_id
WHERE p.login ILIKE 'qua%' ESCAPE '\\'
GROUP BY p.login
ORDER BY p.login
"""


# ---------------------------------------------------------------- top contributor ids

def top_contributor_ids(commits: DataFrame, n: int | None = 10) -> DataFrame:
    """The n contributor_id groups with the most commits; the NULL group competes too."""
    _check_limit(n)
    out = (
        unique_commits(commits, "contributor_id")
        .groupBy("contributor_id")
        .agg(F.count(F.lit(1)).alias("total"))
        .orderBy(F.desc("total"), F.asc_nulls_last("contributor_id"))
    )
    return out if n is None else out.limit(n)


TOP_CONTRIBUTOR_IDS_SQL = """
SELECT contributor_id, count(DISTINCT sha)::BIGINT AS total
FROM commits GROUP BY contributor_id
ORDER BY total DESC, contributor_id ASC NULLS LAST
LIMIT 10
"""


# ---------------------------------------------------------------- whole commit rows

def commit_rows_in_range(
    commits: DataFrame, start_date: str | date = "2024-01-01", end_date: str | date = "2024-12-31"
) -> DataFrame:
    """Whole commit rows dated within the bounds (calendar 2024 by default), newest first."""
    in_range = F.col("committed_at").between(utc_midnight(start_date), utc_midnight(end_date))
    return (
        commits.where(in_range)
        .select(*COMMIT_COLUMNS)
        .dropDuplicates(["sha"])
        .orderBy(F.desc("committed_at"), F.asc("sha"))
    )


COMMIT_ROWS_IN_RANGE_SQL = """
SELECT DISTINCT sha, repo_id, contributor_id, author_name, author_email, message,
       committed_at AT TIME ZONE 'UTC' AS committed_at, inserted_at AT TIME ZONE 'UTC' AS inserted_at
FROM commits
WHERE committed_at BETWEEN TIMESTAMPTZ '2024-01-01 00:00:00+00' AND TIMESTAMPTZ '2024-12-31 00:00:00+00'
ORDER BY committed_at DESC, sha
"""


def commits_for_repo(commits: DataFrame, repositories: DataFrame, repo_id: int | None = None) -> DataFrame:
    """All commits of one repository: ``repo_id``, or the repository with the smallest id."""
    chosen = smallest_id(repositories) if repo_id is None else repo_id
    if chosen is None:
        return commits.select(*COMMIT_COLUMNS).where(F.lit(False))
    return commits.where(F.col("repo_id") == F.lit(chosen)).select(*COMMIT_COLUMNS).dropDuplicates(["sha"])


COMMITS_FOR_REPO_SQL = """
SELECT DISTINCT sha, repo_id, contributor_id, author_name, author_email, message,
       committed_at AT TIME ZONE 'UTC' AS committed_at, inserted_at AT TIME ZONE 'UTC' AS inserted_at
FROM commits WHERE repo_id = (SELECT min(id) FROM repositories)
"""
