"""The SQL layer and the analytics/dashboard entry points.

``register_views`` makes the five reports queryable by name from SQL;
``register_functions`` adds three parameterised reports as SQL table
functions. Function bodies are inlined into the calling query, so a literal
argument folds into the plan (``get_top_contributors(10)`` runs as a top-k).
They read the base tables through temp views named after the tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.operators import dashboard as dash
from repolens.operators import derived, reports
from repolens.session import scratch_path, use_checkpoints
from repolens.sources.warehouse import load_tables, store_table

VIEWS = {
    "vw_top_contributors": lambda t: reports.contributor_shares(t["contributors"], t["commits"]),
    "vw_monthly_commits": lambda t: reports.monthly_commits(t["commits"]),
    "vw_language_breakdown": lambda t: reports.language_breakdown(t["languages"]),
    "vw_contributor_activity": lambda t: reports.contributor_activity(t["contributors"], t["commits"]),
    "vw_repo_summary": lambda t: reports.repo_summary(t["repositories"], t["commits"]),
}

# Distinct commits: copies of a sha are identical, so any value per sha serves.
_UNIQUE_COMMITS = """
SELECT sha, any_value(contributor_id) AS contributor_id, any_value(author_name) AS author_name,
       any_value(message) AS message, any_value(committed_at) AS committed_at
FROM commits GROUP BY sha
"""

FUNCTIONS_SQL = [
    f"""
CREATE OR REPLACE TEMPORARY FUNCTION get_top_contributors(n INT DEFAULT 10)
RETURNS TABLE (login STRING, total_commits BIGINT, first_commit TIMESTAMP, latest_commit TIMESTAMP)
RETURN
  WITH c AS ({_UNIQUE_COMMITS}),
  per AS (
    SELECT contributor_id, count(*) AS k, min(committed_at) AS f, max(committed_at) AS l
    FROM c WHERE contributor_id IS NOT NULL AND CASE WHEN n < 0 THEN raise_error('n must not be negative') ELSE true END
    GROUP BY contributor_id),
  g AS (
    SELECT p.login, CAST(sum(k) AS BIGINT) AS total_commits, min(f) AS first_commit, max(l) AS latest_commit
    FROM per JOIN contributors p ON p.id = per.contributor_id GROUP BY p.login),
  -- The first n of each of 256 groups of logins hold the first n of all.
  placed AS (SELECT *, row_number() OVER (PARTITION BY pmod(hash(login), 256) ORDER BY total_commits DESC, login) AS place
             FROM g),
  ranked AS (SELECT *, row_number() OVER (ORDER BY total_commits DESC, login) AS rn FROM placed WHERE place <= n),
  chosen AS (
    SELECT login, total_commits, first_commit, latest_commit FROM ranked WHERE rn <= n
    UNION ALL
    SELECT login, total_commits, first_commit, latest_commit FROM g WHERE n IS NULL)
  SELECT login, total_commits, first_commit, latest_commit FROM chosen ORDER BY total_commits DESC, login
""",
    """
CREATE OR REPLACE TEMPORARY FUNCTION get_commits_in_range(start_date DATE, end_date DATE)
RETURNS TABLE (sha STRING, author_name STRING, message STRING, committed_at TIMESTAMP)
RETURN
  SELECT DISTINCT sha, author_name, message, committed_at FROM commits
  WHERE committed_at BETWEEN CAST(start_date AS TIMESTAMP) AND CAST(end_date AS TIMESTAMP)
  ORDER BY committed_at DESC, sha
""",
    f"""
CREATE OR REPLACE TEMPORARY FUNCTION get_contributor_report(pattern STRING)
RETURNS TABLE (login STRING, total_commits BIGINT, months_active BIGINT, first_commit TIMESTAMP,
               latest_commit TIMESTAMP, avg_commits_per_month DECIMAL(38,2))
RETURN
  WITH m AS (
    SELECT p.login, date_trunc('month', c.committed_at) AS month, count(*) AS k,
           min(c.committed_at) AS f, max(c.committed_at) AS l
    FROM ({_UNIQUE_COMMITS}) c JOIN contributors p ON p.id = c.contributor_id
    WHERE p.login ILIKE regexp_replace(
      pattern, '\\\\\\\\([^%_\\\\\\\\])|(\\\\\\\\[%_\\\\\\\\])|(\\\\\\\\)$', '$1$2$3$3') ESCAPE '\\\\'
    GROUP BY p.login, date_trunc('month', c.committed_at)),
  g AS (
    SELECT login, CAST(sum(k) AS BIGINT) AS total_commits, count(month) AS months_active,
           min(f) AS first_commit, max(l) AS latest_commit
    FROM m GROUP BY login)
  SELECT login, total_commits, months_active, first_commit, latest_commit,
         CASE WHEN months_active = 0 THEN NULL
              ELSE CAST(CAST((CAST(total_commits AS DECIMAL(38,0)) * 200 + months_active)
                             DIV (2 * CAST(months_active AS DECIMAL(38,0))) AS DECIMAL(38,0)) * 0.01
                        AS DECIMAL(38,2))
         END AS avg_commits_per_month
  FROM g ORDER BY login
""",
]


def register_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
    """Expose the warehouse tables to SQL as temp views under their own names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def register_views(spark: SparkSession, tables: Mapping[str, DataFrame]) -> list[str]:
    """Register the five report views; returns their names."""
    use_checkpoints(spark)
    for name, build in VIEWS.items():
        build(tables).createOrReplaceTempView(name)
    return list(VIEWS)


def register_functions(spark: SparkSession, tables: Mapping[str, DataFrame]) -> list[str]:
    """Register the three report table functions over the given tables; returns their names."""
    use_checkpoints(spark)
    register_tables(spark, {n: tables[n] for n in ("commits", "contributors")})
    for statement in FUNCTIONS_SQL:
        spark.sql(statement)
    return ["get_top_contributors", "get_commits_in_range", "get_contributor_report"]


def sql_report_views(spark: SparkSession, root: str) -> DataFrame:
    """Register the report views over ``root`` and return ``SELECT * FROM vw_repo_summary``."""
    register_views(spark, load_tables(spark, root, ["repositories", "contributors", "commits", "languages"]))
    return spark.sql("SELECT * FROM vw_repo_summary")


def sql_report_functions(spark: SparkSession, root: str) -> DataFrame:
    """Register the table functions over ``root`` and return ``get_top_contributors()``."""
    register_functions(spark, load_tables(spark, root, ["contributors", "commits"]))
    return spark.sql("SELECT * FROM get_top_contributors()")


def install_analytics(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Backfill the maintained summary, write it, and register the report views and functions."""
    use_checkpoints(spark)
    out = out_root or scratch_path(spark, "analytics")
    t = load_tables(spark, root, ["contributor_summary", "contributors", "commits", "repositories", "languages"])
    summary = derived.backfill_contributor_summary(t["contributor_summary"], t["contributors"], t["commits"])
    written = store_table(spark, summary, out, "contributor_summary")
    register_views(spark, t)
    register_functions(spark, t)
    return written


DATASETS = [
    "dashboard_kpis",
    "dashboard_leaderboard",
    "dashboard_months",
    "dashboard_languages",
    "summary_json",
    "contributors_json",
]


def dashboard_datasets(tables: Mapping[str, DataFrame], materialize: bool = False) -> dict[str, DataFrame]:
    """The six datasets of the dashboard page and its API routes, all from the same tables.

    The contributor shares and the first repository's summary each feed two
    datasets; they are computed once (and checkpointed with
    ``materialize``), so the commits table is de-duplicated once per refresh
    rather than once per dataset.
    """
    repos, people, commits, langs = (tables[n] for n in ("repositories", "contributors", "commits", "languages"))
    shares = reports.contributor_shares(people, commits)
    summary = dash.first_repository_summary(repos, commits)
    if materialize:
        shares, summary = shares.checkpoint(), summary.checkpoint()
    return {
        "dashboard_kpis": dash.kpis_from_summary(summary, langs),
        "dashboard_leaderboard": dash.leaderboard_from_shares(shares, 15),
        "dashboard_months": dash.months_from_monthly(reports.monthly_commits(commits), 18),
        "dashboard_languages": dash.languages_from_breakdown(reports.language_breakdown(langs)),
        "summary_json": dash.summary_json_from_summary(summary, repos),
        "contributors_json": dash.contributors_json_from_shares(shares, 20),
    }


def dashboard_refresh(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Rebuild every dashboard dataset from one snapshot of the tables and report row counts.

    The tables are read once and every dataset is built from those same
    DataFrames, whose file lists are fixed when they are created; written
    warehouse folders are never modified in place. The JSON datasets are
    written as text files where the API routes serve them.
    """
    use_checkpoints(spark)
    out = out_root or scratch_path(spark, "dashboard")
    tables = load_tables(spark, root, ["repositories", "contributors", "commits", "languages"])
    counts = []
    for name, df in dashboard_datasets(tables, materialize=True).items():
        path = f"{out}/{name}"
        if name.endswith("_json"):
            df.coalesce(1).write.mode("overwrite").text(path)
            written = spark.read.text(path)
        else:
            small = name != "dashboard_languages"  # the others have a fixed number of rows
            (df.coalesce(1) if small else df).write.mode("overwrite").parquet(path)
            written = spark.read.parquet(path)
        counts.append(written.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("dataset"), "rows"))
    out_df = counts[0]
    for c in counts[1:]:
        out_df = out_df.unionByName(c)
    return out_df
