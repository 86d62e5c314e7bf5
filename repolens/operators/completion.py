"""What else is known of stored commits: committer dates, repaired author dates, and authors found by e-mail address."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.operators.commits import unique_commits, utc_midnight
from repolens.operators.quantiles import exact_quantiles


def merge_committer_dates(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """(sha, committer_date) for every sha of either table; a stored date stays.

    Any other sha takes the first date in ``landed`` by (run_id, page, pos),
    or NULL when no landed row has one.
    """
    dated = F.when(F.col("committer_date").isNotNull(), F.struct("run_id", "page", "pos", "committer_date"))
    found = landed.groupBy("sha").agg(F.min(dated)["committer_date"].alias("landed_date"))
    return stored.join(found, "sha", "full_outer").select(
        "sha", F.coalesce("committer_date", "landed_date").alias("committer_date")
    )


def mail_address(text: Column | str = "author_email") -> Column:
    """An e-mail address, by default a commit author's, without surrounding spaces and in ASCII lower case."""
    return F.translate(F.trim(text), ascii_uppercase, ascii_lowercase)


def authors_by_email(commits: DataFrame, contributors: DataFrame) -> DataFrame:
    """(sha, repo_id, contributor_id) of unattributed commits whose e-mail address belongs to one known account.

    Addresses are compared without surrounding spaces and ignoring ASCII
    case. An address that commits of several accounts carry identifies nobody.
    """
    mailed = commits.select("sha", "repo_id", "contributor_id", mail_address().alias("address")).where("address <> ''")
    owners = (
        mailed.where("contributor_id IS NOT NULL")
        .select("address", "contributor_id")
        .distinct()
        .join(contributors.select(F.col("id").alias("contributor_id")), "contributor_id", "left_semi")
        .groupBy("address")
        .agg(F.min("contributor_id").alias("contributor_id"), F.max("contributor_id").alias("last"))
        .where("contributor_id = last")
        .drop("last")
    )
    orphans = mailed.where("contributor_id IS NULL").select("sha", "repo_id", "address").distinct()
    return orphans.join(owners, "address").select("sha", "repo_id", "contributor_id")


def repaired_dates(commits: DataFrame, dates: DataFrame) -> DataFrame:
    """(sha, repo_id, old_date, new_date) of the commits whose author date is impossible.

    A date is possible from 1971 up to a day after the commit was stored. An
    impossible author date gives way to the committer date if that is possible
    and else to NULL; a missing one is filled the same way.
    """

    def possible(name: str) -> Column:
        latest = F.col("inserted_at") + F.expr("INTERVAL 24 HOURS")
        return F.coalesce(F.col(name).between(utc_midnight("1971-01-01"), latest), F.lit(False))

    wrong = unique_commits(commits.where(~possible("committed_at")), "repo_id", "committed_at", "inserted_at")
    dates = dates.join(wrong, "sha", "left_semi").groupBy("sha").agg(F.max("committer_date").alias("committer_date"))
    return (
        wrong.join(dates, "sha", "left")
        .withColumn("new_date", F.when(possible("committer_date"), F.col("committer_date")))
        .where(~F.col("committed_at").eqNullSafe(F.col("new_date")))
        .select("sha", "repo_id", F.col("committed_at").alias("old_date"), "new_date")
    )


REPAIRED_DATES_SQL = """
WITH c AS (
  SELECT DISTINCT sha, repo_id, committed_at AS old_date, inserted_at + INTERVAL 24 HOURS AS latest FROM commits
), d AS (SELECT sha, max(committer_date) AS d FROM committer_dates GROUP BY sha)
SELECT sha, repo_id, old_date, CASE WHEN d BETWEEN TIMESTAMP '1971-01-01' AND latest THEN d END AS new_date
FROM c LEFT JOIN d USING (sha)
WHERE (old_date BETWEEN TIMESTAMP '1971-01-01' AND latest) IS NOT TRUE AND old_date IS DISTINCT FROM new_date
"""


def commit_date_gaps(commits: DataFrame, dates: DataFrame) -> DataFrame:
    """Per repository, how many seconds its commits wait between being written and being applied.

    A gap is the committer date minus the author date, negative where the
    committer date is earlier; a commit without either date has none. ``later``
    and ``earlier`` count gaps above and below 0. ``median_gap`` and ``p90_gap``
    are the smallest gaps that 50 and 90 percent of all do not exceed.
    """
    dates = dates.groupBy("sha").agg(F.max("committer_date").alias("committer_date"))
    gap = F.unix_micros("committer_date") - F.unix_micros("committed_at")
    gaps = unique_commits(commits, "repo_id", "committed_at").join(dates, "sha", "left").select("repo_id", gap.alias("gap"))
    gaps = gaps.checkpoint()
    counts = gaps.groupBy("repo_id").agg(
        F.count("*").alias("commits"),
        F.count("gap").alias("with_gap"),
        F.count_if(F.col("gap") > 0).alias("later"),
        F.count_if(F.col("gap") < 0).alias("earlier"),
    )
    quantiles = exact_quantiles(gaps, "repo_id", "gap", {"median_gap": 50, "p90_gap": 90})
    seconds = [(F.col(c) / 1e6).alias(c) for c in ("median_gap", "p90_gap")]
    return counts.join(quantiles, "repo_id", "left").select(*counts.columns, *seconds)


COMMIT_DATE_GAPS_SQL = """
WITH c AS (SELECT sha, any_value(repo_id) AS repo_id, any_value(committed_at) AS committed_at FROM commits GROUP BY sha),
d AS (SELECT sha, max(committer_date) AS committer_date FROM committer_dates GROUP BY sha),
g AS (SELECT repo_id, epoch_us(committer_date) - epoch_us(committed_at) AS gap FROM c LEFT JOIN d USING (sha)),
r AS (SELECT repo_id, gap, row_number() OVER (PARTITION BY repo_id ORDER BY gap NULLS LAST) AS place,
             count(gap) OVER (PARTITION BY repo_id) AS n FROM g)
SELECT repo_id, count(*) AS commits, count(gap) AS with_gap,
       count(*) FILTER (gap > 0) AS later, count(*) FILTER (gap < 0) AS earlier,
       min(gap) FILTER (place * 2 >= n) / 1e6 AS median_gap, min(gap) FILTER (place * 10 >= n * 9) / 1e6 AS p90_gap
FROM r GROUP BY repo_id
"""
