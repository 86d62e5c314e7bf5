"""Datasets behind the activity dashboard and its two JSON routes.

Each dataset is small by construction (one row, or the first n rows of a
report), so the bounded ones are the only places where rows meet in a
single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolens.functions.text import date_text, thousands_text
from repolens.operators.commits import smallest_id
from repolens.operators.reports import (
    CONTRIBUTOR_SHARES_SQL,
    LANGUAGE_BREAKDOWN_SQL,
    REPO_SUMMARY_COLUMNS,
    contributor_shares,
    language_breakdown,
    monthly_commits,
    repo_summary,
)

#: ISO-8601 with offset for JSON timestamps (the session zone is UTC, so "Z").
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

def _share_order() -> list:
    """The order of contributor_shares: commits descending, then login and profile_url."""
    return [F.desc("total_commits"), F.asc("login"), F.asc("profile_url")]


def first_repository_summary(repositories: DataFrame, commits: DataFrame) -> DataFrame:
    """repo_summary (with id) of the repository with the smallest id; no row when there is none."""
    return _first_repository_summary(repositories, commits)


def _first_repository_summary(repositories: DataFrame, commits: DataFrame) -> DataFrame:
    """repo_summary of the repository with the smallest id (no row when there is none)."""
    first = smallest_id(repositories)
    if first is None:
        return repo_summary(repositories.where(F.lit(False)), commits.where(F.lit(False)), keep_id=True)
    repo = repositories.where(F.col("id") == F.lit(first))
    return repo_summary(repo, commits.where(F.col("repo_id") == F.lit(first)), keep_id=True)


def dashboard_kpis(repositories: DataFrame, commits: DataFrame, languages: DataFrame) -> DataFrame:
    """One row: the first repository's commits, contributors, formatted counters and the language row count."""
    return kpis_from_summary(_first_repository_summary(repositories, commits), languages)


def kpis_from_summary(summary: DataFrame, languages: DataFrame) -> DataFrame:
    """dashboard_kpis from the first repository's summary row (none when there is no repository)."""
    # One struct-valued scalar subquery: NULL fields when there is no repository.
    repo = summary.select(
        F.struct("total_commits", "total_contributors", "stars", "forks", "open_issues").alias("r")
    ).scalar()
    counted = languages.agg(F.count(F.lit(1)).alias("languages_count")).withColumn("_r", repo)
    return counted.select(
        F.col("_r.total_commits").alias("total_commits"),
        F.col("_r.total_contributors").alias("total_contributors"),
        thousands_text(F.col("_r.stars")).alias("stars_text"),
        thousands_text(F.col("_r.forks")).alias("forks_text"),
        thousands_text(F.col("_r.open_issues")).alias("open_issues_text"),
        "languages_count",
    )


DASHBOARD_KPIS_SQL = """
WITH r AS (SELECT * FROM repositories ORDER BY id LIMIT 1),
s AS (
  SELECT count(DISTINCT sha) AS n, count(DISTINCT contributor_id) AS k
  FROM commits WHERE repo_id = (SELECT id FROM r)
)
SELECT CASE WHEN r.id IS NULL THEN NULL ELSE s.n::BIGINT END AS total_commits,
       CASE WHEN r.id IS NULL THEN NULL ELSE s.k::BIGINT END AS total_contributors,
       CASE WHEN coalesce(r.stars, 0) = 0 THEN '—' ELSE format('{:,}', r.stars) END AS stars_text,
       CASE WHEN coalesce(r.forks, 0) = 0 THEN '—' ELSE format('{:,}', r.forks) END AS forks_text,
       CASE WHEN coalesce(r.open_issues, 0) = 0 THEN '—' ELSE format('{:,}', r.open_issues) END
         AS open_issues_text,
       (SELECT count(*) FROM languages)::BIGINT AS languages_count
FROM s LEFT JOIN r ON true
"""


def dashboard_leaderboard(contributors: DataFrame, commits: DataFrame, n: int = 15) -> DataFrame:
    """The first n rows of contributor_shares with a 1-based position and date texts."""
    return leaderboard_from_shares(contributor_shares(contributors, commits), n)


def leaderboard_from_shares(shares: DataFrame, n: int = 15) -> DataFrame:
    """dashboard_leaderboard from contributor_shares rows."""
    top = shares.orderBy(*_share_order()).limit(n)
    position = F.row_number().over(Window.orderBy(*_share_order())).cast("int")
    return top.select(
        position.alias("position"),
        "login",
        "total_commits",
        "commit_percentage",
        date_text("first_commit").alias("first_commit"),
        date_text("latest_commit").alias("latest_commit"),
    ).orderBy("position")


def dashboard_months(commits: DataFrame, n: int = 18) -> DataFrame:
    """The n latest months that have commits, returned oldest first."""
    return months_from_monthly(monthly_commits(commits), n)


def months_from_monthly(monthly: DataFrame, n: int = 18) -> DataFrame:
    """dashboard_months from monthly_commits rows."""
    latest = monthly.orderBy(F.desc("month")).limit(n)
    return latest.select("month", "commit_count").orderBy("month")


DASHBOARD_LANGUAGES_SQL = f"""
SELECT language, percentage FROM ({LANGUAGE_BREAKDOWN_SQL}) breakdown
"""

DASHBOARD_MONTHS_SQL = """
SELECT month, commit_count FROM (
  SELECT strftime(committed_at AT TIME ZONE 'UTC', '%Y-%m') AS month, count(DISTINCT sha)::BIGINT AS commit_count
  FROM commits WHERE committed_at IS NOT NULL GROUP BY 1 ORDER BY 1 DESC LIMIT 18
) ORDER BY month
"""


DASHBOARD_LEADERBOARD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_commits DESC, login, profile_url) AS INTEGER) AS position,
       login, total_commits, commit_percentage,
       coalesce(strftime(first_commit, '%Y-%m-%d'), '—') AS first_commit,
       coalesce(strftime(latest_commit, '%Y-%m-%d'), '—') AS latest_commit
FROM ({CONTRIBUTOR_SHARES_SQL}) shares
ORDER BY position
LIMIT 15
"""


def dashboard_languages(languages: DataFrame) -> DataFrame:
    """(language, percentage) for every row of language_breakdown, same order."""
    return languages_from_breakdown(language_breakdown(languages))


def languages_from_breakdown(breakdown: DataFrame) -> DataFrame:
    """dashboard_languages from language_breakdown rows."""
    return breakdown.select("language", "percentage")


def summary_json(repositories: DataFrame, commits: DataFrame) -> DataFrame:
    """The first repository's summary as one JSON object, or ``{}`` without repositories."""
    return summary_json_from_summary(_first_repository_summary(repositories, commits), repositories)


def summary_json_from_summary(summary: DataFrame, repositories: DataFrame) -> DataFrame:
    """summary_json from the first repository's summary row."""
    obj = F.to_json(F.struct(*REPO_SUMMARY_COLUMNS), JSON_OPTIONS)
    anchor = repositories.agg(F.min("id").alias("id"))
    return anchor.join(summary, "id", "left").select(
        F.when(F.col("id").isNull(), F.lit("{}")).otherwise(obj).alias("json")
    )


def contributors_json(contributors: DataFrame, commits: DataFrame, n: int = 20) -> DataFrame:
    """The first n rows of contributor_shares as one JSON array, in report order."""
    return contributors_json_from_shares(contributor_shares(contributors, commits), n)


def contributors_json_from_shares(shares: DataFrame, n: int = 20) -> DataFrame:
    """contributors_json from contributor_shares rows."""
    fields = ["login", "profile_url", "total_commits", "first_commit", "latest_commit", "commit_percentage"]
    top = shares.orderBy(*_share_order()).limit(n)
    position = F.row_number().over(Window.orderBy(*_share_order()))
    items = top.select(F.struct(position.alias("pos"), F.struct(*fields).alias("item")).alias("e"))
    collected = items.agg(F.sort_array(F.collect_list("e")).alias("es"))
    return collected.select(F.to_json(F.transform("es", lambda e: e["item"]), JSON_OPTIONS).alias("json"))
