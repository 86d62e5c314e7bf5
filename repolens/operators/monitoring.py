"""Ingestion-quality reports over landed syncs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sync_run_report(
    responses: DataFrame, judged: DataFrame, capped: DataFrame, resolved: DataFrame, new_commits: DataFrame
) -> DataFrame:
    """Per landed run: acceptance, pages and elements fetched, commits new and unattributed.

    ``responses`` are the landed rows as stored (a run's repo_id is the
    smallest envelope repo_id among them); ``judged`` is :func:`repolens.sources.landing.judge_pages` output;
    ``new_commits`` must carry ``run_id`` (the run whose row was stored).
    Runs that are not accepted get zeros.
    """
    runs = responses.groupBy("run_id").agg(F.min("repo_id").alias("repo_id"))
    loaded = judged.where(F.col("accepted") & F.col("run_ok"))
    pages = loaded.groupBy("run_id").agg(
        F.lit(True).alias("accepted"),
        F.count(F.when(F.col("endpoint") == "contributors", 1)).alias("contributor_pages"),
        F.count(F.when(F.col("endpoint") == "commits", 1)).alias("commit_pages"),
        F.sum(F.when(F.col("endpoint") == "contributors", F.col("elements"))).alias("contributors_fetched"),
    )
    fetched = capped.groupBy("run_id").agg(F.count(F.lit(1)).alias("commits_fetched"))
    unattributed = (
        resolved.where(F.col("contributor_id").isNull())
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("commits_unattributed"))
    )
    new = new_commits.groupBy("run_id").agg(F.count(F.lit(1)).alias("commits_new"))
    j = runs.join(pages, "run_id", "left").join(fetched, "run_id", "left").join(new, "run_id", "left").join(
        unattributed, "run_id", "left"
    )
    ok = F.coalesce(F.col("accepted"), F.lit(False))

    def zero_if_rejected(c: str):
        return F.when(ok, F.coalesce(F.col(c), F.lit(0))).otherwise(F.lit(0)).cast("int").alias(c)

    return j.select(
        "run_id",
        "repo_id",
        ok.alias("accepted"),
        zero_if_rejected("contributor_pages"),
        zero_if_rejected("commit_pages"),
        zero_if_rejected("contributors_fetched"),
        zero_if_rejected("commits_fetched"),
        zero_if_rejected("commits_new"),
        zero_if_rejected("commits_unattributed"),
    )


def shared_history_commits(commits: DataFrame, capped: DataFrame) -> DataFrame:
    """Shas seen under two or more repositories (stored or landed) and the repository that keeps each.

    Only stored rows whose sha was landed can matter, so the stored table is
    first reduced to the landed shas with a semi join.
    """
    landed = capped.select("sha", "repo_id", "run_id", "page", "pos", F.lit(1).alias("_landed"))
    stored = (
        commits.select("sha", "repo_id")
        .join(capped.select("sha").distinct(), "sha", "left_semi")
        .select(
            "sha",
            "repo_id",
            F.lit(None).cast("bigint").alias("run_id"),
            F.lit(None).cast("int").alias("page"),
            F.lit(None).cast("int").alias("pos"),
            F.lit(0).alias("_landed"),
        )
    )
    both = landed.unionByName(stored)
    per_pair = both.groupBy("sha", "repo_id").agg(
        F.min(F.struct("_landed", "run_id", "page", "pos")).alias("_first")
    )
    per_sha = per_pair.groupBy("sha").agg(
        F.count(F.lit(1)).alias("repositories"),
        F.min(F.struct(F.col("_first"), F.col("repo_id"))).alias("_keep"),
    )
    return per_sha.where(F.col("repositories") >= 2).select(
        "sha", F.col("_keep.repo_id").alias("kept_repo_id"), F.col("repositories").cast("int").alias("repositories")
    )


def _folded(login: str) -> Column:
    """A login in lower case, each character by itself: no final sigma, and a dotted capital I becomes i."""
    letters = F.split(F.translate(login, "\u0130", "i"), "")
    return F.array_join(F.transform(letters, F.lower), "")


def unresolved_author_logins(resolved: DataFrame, contributors: DataFrame) -> DataFrame:
    """Landed author logins that matched no contributor, with commits and a case-insensitive match."""
    misses = (
        resolved.where(F.col("author_login").isNotNull() & F.col("contributor_id").isNull())
        .select("author_login", "sha")
        .distinct()
        .groupBy("author_login")
        .agg(F.count(F.lit(1)).alias("commits"))
    )
    folded = contributors.groupBy(_folded("login").alias("_folded")).agg(F.min("login").alias("case_match"))
    return misses.withColumn("_folded", _folded("author_login")).join(folded, "_folded", "left").select(
        "author_login", "commits", "case_match"
    )
