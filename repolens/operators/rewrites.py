"""Stored commits that a rewritten history no longer contains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.operators.commits import unique_commits
from repolens.schemas import PAGE_SIZE


def complete_listings(judged: DataFrame) -> DataFrame:
    """(repo_id, run_id, listed_at) of every repository's newest run that listed all its commits.

    ``judged`` holds the pages with the decisions taken for them. A listing is
    complete when its last accepted page is short or an empty page follows;
    one without any commit decides nothing. ``listed_at`` is when its first
    page was fetched.
    """
    accepted = F.col("accepted")
    runs = (
        judged.where("endpoint = 'commits' AND run_ok")
        .groupBy("run_id", F.col("run_repo_id").alias("repo_id"))
        .agg(
            F.max(F.when(accepted & (F.col("page") == 1), F.col("fetched_at"))).alias("listed_at"),
            F.bool_or((accepted & (F.col("elements") < PAGE_SIZE)) | F.col("ends_listing")).alias("complete"),
        )
    )
    newest = F.max(F.struct("run_id", "listed_at")).alias("newest")
    return runs.where("complete AND listed_at IS NOT NULL").groupBy("repo_id").agg(newest).select("repo_id", "newest.*")


def rewritten_commits(commits: DataFrame, listed: DataFrame, listings: DataFrame) -> DataFrame:
    """(sha, repo_id, run_id, moved_to) of the stored commits that are gone from their repository.

    ``listed`` holds (run_id, repo_id, sha) of all landed commits, without a cap
    per run, and ``listings`` the complete listings. A commit is gone when it was
    stored before its repository's listing was fetched and neither that listing
    nor a later run has it. ``moved_to`` is the smallest other repository whose
    own listing has it, NULL if there is none.
    """
    newest = listings.select("repo_id", F.col("run_id").alias("listing"))
    # Spark takes parsed pages for small and would broadcast their commits instead of one row per repository.
    current = listed.join(F.broadcast(newest), "repo_id").where("run_id >= listing")
    # Every join on commits has the sha in its key, so a repository with most commits is spread over all tasks.
    old = unique_commits(commits, "repo_id", "inserted_at").join(listings, "repo_id").where("inserted_at < listed_at")
    present = current.select("repo_id", "sha").hint("merge")
    gone = old.join(present, ["repo_id", "sha"], "left_anti").select("sha", "repo_id", "run_id")
    elsewhere = current.where("run_id = listing").groupBy("sha").agg(F.min("repo_id").alias("moved_to"))
    return gone.join(elsewhere.hint("merge"), "sha", "left").select("sha", "repo_id", "run_id", "moved_to")
