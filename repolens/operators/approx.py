"""Approximate aggregates for very large commit tables.

Distinct contributors are estimated with HyperLogLog sketches
(``hll_sketch_agg``), which merge map-side: a month or a repository
holding a third of all commits costs one sketch per task, not one shuffle
partition full of ids. Commit counts stay exact (distinct shas).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.functions.text import month_text
from repolens.operators.commits import unique_commits

#: Binary logarithm of a sketch's buckets: a standard deviation of about 0.7%.
#: Small groups are kept as lists of hashes and so counted nearly exactly.
SKETCH_BITS = 14

#: Relative standard deviation of the total-commits estimate behind the
#: heavy-hitter cut; the cut tolerates a 20% error.
TOTAL_RSD = 0.05


def _distinct(column: str, sketch_bits: int) -> Column:
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(sketch_bits)))
    return F.coalesce(estimate, F.lit(0)).cast("bigint")


def approx_monthly_active_contributors(commits: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Per UTC month: exact distinct commits and an estimate of distinct contributors."""
    return (
        unique_commits(commits, "contributor_id", "committed_at")
        .where(F.col("committed_at").isNotNull())
        .groupBy(month_text("committed_at").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("commit_count"),
            _distinct("contributor_id", sketch_bits).alias("approx_active_contributors"),
        )
    )


def approx_repo_contributor_counts(commits: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Per repository: exact distinct commits and an estimate of distinct contributors."""
    return (
        unique_commits(commits, "repo_id", "contributor_id")
        .groupBy("repo_id")
        .agg(
            F.count(F.lit(1)).alias("commits"),
            _distinct("contributor_id", sketch_bits).alias("approx_contributors"),
        )
    )


def approx_top_contributor_ids(commits: DataFrame, share: float = 0.01) -> DataFrame:
    """Heavy committers: every contributor_id group (NULL included) with at least ``share`` of all commits.

    Groups are first measured by row count, which needs no shuffle of shas
    (partial counts per task) and can only over-count a group, by its
    repeated rows. Groups whose row count reaches half the threshold are the
    candidates -- at most ``2 / share`` of them relative to the rows per
    distinct commit, a bound on the broadcast. Only the candidates' rows are
    de-duplicated by sha to count their commits exactly, so the reported
    ``est_commits`` equals the exact count. The total N of distinct commits
    is a coarse sketch estimate (within 20% at four standard deviations);
    the cut at ``0.75 * share * N_est`` then keeps every group with
    ``share * N`` commits and no group below ``share * N / 2``. Candidates
    are the groups whose row count (never below their commit count) reaches
    the same cut.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be in (0, 1], got {share}")
    keyed = commits.select("sha", "contributor_id")
    cut = F.lit(0.75 * share) * keyed.agg(F.approx_count_distinct("sha", TOTAL_RSD)).scalar()
    rows = keyed.groupBy("contributor_id").agg(F.count(F.lit(1)).alias("_rows"))
    candidates = rows.where(F.col("_rows") >= cut).select("contributor_id")
    exact = (
        keyed.join(
            F.broadcast(candidates),
            keyed["contributor_id"].eqNullSafe(candidates["contributor_id"]),
            "left_semi",
        )
        .dropDuplicates(["sha"])
        .groupBy("contributor_id")
        .agg(F.count(F.lit(1)).alias("est_commits"))
    )
    return exact.where(F.col("est_commits") >= cut)
