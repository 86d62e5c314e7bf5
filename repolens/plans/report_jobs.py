"""Report jobs over a warehouse folder: ``job(spark, root) -> DataFrame``.

Each job reads the tables it needs from ``root`` (see
:mod:`repolens.sources.warehouse`), pins the session to UTC and returns the
lazy report. Parameters carry the defaults of the dashboard and SQL layer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repolens.operators import activity, approx, projects
from repolens.operators import dashboard as dash
from repolens.operators import repo_reports as rr
from repolens.operators import reports as rep
from repolens.session import scratch_path, use_utc
from repolens.sources.warehouse import scan_table


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [scan_table(spark, root, n) for n in names]


def contributor_shares(spark: SparkSession, root: str) -> DataFrame:
    return rep.contributor_shares(*_t(spark, root, "contributors", "commits"))


def monthly_commits(spark: SparkSession, root: str) -> DataFrame:
    return rep.monthly_commits(*_t(spark, root, "commits"))


def language_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return rep.language_breakdown(*_t(spark, root, "languages"))


def contributor_activity(spark: SparkSession, root: str) -> DataFrame:
    return rep.contributor_activity(*_t(spark, root, "contributors", "commits"))


def repo_summary(spark: SparkSession, root: str) -> DataFrame:
    return rep.repo_summary(*_t(spark, root, "repositories", "commits"))


def top_contributors(spark: SparkSession, root: str, n: int | None = 10) -> DataFrame:
    return rep.top_contributors(*_t(spark, root, "contributors", "commits"), n=n)


def commits_in_range(
    spark: SparkSession, root: str, start_date: str = "2024-01-01", end_date: str = "2024-12-31"
) -> DataFrame:
    return rep.commits_in_range(*_t(spark, root, "commits"), start_date, end_date)


def contributor_report(spark: SparkSession, root: str, pattern: str = "qua%") -> DataFrame:
    return rep.contributor_report(*_t(spark, root, "contributors", "commits"), pattern)


def top_contributor_ids(spark: SparkSession, root: str, n: int | None = 10) -> DataFrame:
    return rep.top_contributor_ids(*_t(spark, root, "commits"), n=n)


def commit_rows_in_range(spark: SparkSession, root: str) -> DataFrame:
    return rep.commit_rows_in_range(*_t(spark, root, "commits"))


def commits_for_repo(spark: SparkSession, root: str) -> DataFrame:
    return rep.commits_for_repo(*_t(spark, root, "commits", "repositories"))


def repo_contributor_shares(spark: SparkSession, root: str) -> DataFrame:
    return rr.repo_contributor_shares(*_t(spark, root, "contributors", "commits"))


def repo_monthly_commits(spark: SparkSession, root: str) -> DataFrame:
    return rr.repo_monthly_commits(*_t(spark, root, "commits"))


def repo_language_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return rr.repo_language_breakdown(*_t(spark, root, "languages"))


def repo_top_contributors(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return rr.repo_top_contributors(*_t(spark, root, "contributors", "commits"), n=n)


def repo_dashboard_kpis(spark: SparkSession, root: str) -> DataFrame:
    return rr.repo_dashboard_kpis(*_t(spark, root, "repositories", "commits", "languages"))


def dashboard_kpis(spark: SparkSession, root: str) -> DataFrame:
    return dash.dashboard_kpis(*_t(spark, root, "repositories", "commits", "languages"))


def dashboard_leaderboard(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    return dash.dashboard_leaderboard(*_t(spark, root, "contributors", "commits"), n=n)


def dashboard_months(spark: SparkSession, root: str, n: int = 18) -> DataFrame:
    return dash.dashboard_months(*_t(spark, root, "commits"), n=n)


def dashboard_languages(spark: SparkSession, root: str) -> DataFrame:
    return dash.dashboard_languages(*_t(spark, root, "languages"))


def _served(spark: SparkSession, text: DataFrame, out_root: str | None, name: str) -> DataFrame:
    """Write a route's one-row JSON text where the API serves it, and return it as written."""
    path = f"{out_root or scratch_path(spark, 'routes')}/{name}"
    text.coalesce(1).write.mode("overwrite").text(path)
    return spark.read.text(path).toDF(*text.columns)


def summary_json(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return _served(spark, dash.summary_json(*_t(spark, root, "repositories", "commits")), out_root, "summary_json")


def contributors_json(spark: SparkSession, root: str, n: int = 20, out_root: str | None = None) -> DataFrame:
    text = dash.contributors_json(*_t(spark, root, "contributors", "commits"), n=n)
    return _served(spark, text, out_root, "contributors_json")


def approx_monthly_active_contributors(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_monthly_active_contributors(*_t(spark, root, "commits"))


def approx_repo_contributor_counts(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_repo_contributor_counts(*_t(spark, root, "commits"))


def approx_top_contributor_ids(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    return approx.approx_top_contributor_ids(*_t(spark, root, "commits"), share=share)


def commit_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    return activity.commit_hour_profile(*_t(spark, root, "commits"))


def contributor_retention(spark: SparkSession, root: str) -> DataFrame:
    return activity.contributor_retention(*_t(spark, root, "commits"))


def repo_contributor_retention(spark: SparkSession, root: str) -> DataFrame:
    return activity.repo_contributor_retention(*_t(spark, root, "commits"))


def stale_repositories(spark: SparkSession, root: str, max_age_days: int = 30) -> DataFrame:
    return rr.stale_repositories(*_t(spark, root, "repositories", "commits", "sync_log"), max_age_days=max_age_days)


def repo_bus_factor(spark: SparkSession, root: str) -> DataFrame:
    return projects.repo_bus_factor(*_t(spark, root, "contributors", "commits"))
