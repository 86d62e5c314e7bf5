"""How projects are carried, related and changed: bus factor, fork families, history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolens.operators.commits import unique_commits
from repolens.operators.components import connected_components, stored

#: What makes up one version of a repository's metadata.
HISTORY_VALUES = ["full_name", "description", "default_branch", "stars", "forks", "open_issues"]


def repo_bus_factor(contributors: DataFrame, commits: DataFrame) -> DataFrame:
    """Per repository, the smallest number of people who together made half of its commits.

    Bots, unattributed commits and unknown accounts are left out. People with
    equally many commits are counted as one row before they are ranked, so
    the ranking of a repository stays small however many people it has.
    """
    people = contributors.where(~F.col("type").eqNullSafe("Bot")).select(F.col("id").alias("contributor_id"))
    alike = (
        unique_commits(commits.where("contributor_id IS NOT NULL"), "repo_id", "contributor_id")
        .groupBy("repo_id", "contributor_id")
        .agg(F.count(F.lit(1)).alias("each"))
        .join(people, "contributor_id", "left_semi")
        .groupBy("repo_id", "each")
        .agg(F.count(F.lit(1)).alias("people"))
        .withColumn("together", F.col("each") * F.col("people"))
    )
    repo = Window.partitionBy("repo_id")
    ranked = alike.withColumn("total", F.sum("together").over(repo)).withColumn(
        "before", F.sum("together").over(repo.orderBy(F.desc("each"))) - F.col("together")
    )
    needed = F.expr("greatest(0, least(people, (total - 2 * before + 2 * each - 1) div (2 * each)))")
    return ranked.groupBy("repo_id").agg(
        F.sum("together").alias("total_commits"), F.sum("people").alias("people"), F.sum(needed).alias("bus_factor")
    )


REPO_BUS_FACTOR_SQL = """
WITH p AS (
  SELECT c.repo_id, c.contributor_id, count(DISTINCT c.sha) AS n
  FROM commits c JOIN contributors u ON u.id = c.contributor_id
  WHERE u.type IS DISTINCT FROM 'Bot' GROUP BY 1, 2
), r AS (
  SELECT *, sum(n) OVER (PARTITION BY repo_id) AS total,
         sum(n) OVER (PARTITION BY repo_id ORDER BY n DESC, contributor_id ROWS UNBOUNDED PRECEDING) AS upto
  FROM p
)
SELECT repo_id, max(total)::BIGINT AS total_commits, count(*)::BIGINT AS people,
       (count(*) FILTER (WHERE 2 * (upto - n) < total))::BIGINT AS bus_factor
FROM r GROUP BY repo_id
"""


def fork_families(commits: DataFrame, landed: DataFrame) -> DataFrame:
    """Repositories that share commits, directly or through others, grouped into families.

    ``commits`` and ``landed`` both say which ``sha`` is found under which
    ``repo_id``. Every repository that has a shared commit is linked to the
    smallest one that has it, so a commit in n forks makes n links.
    """
    places = commits.select("sha", "repo_id").union(landed.select("sha", "repo_id")).distinct()
    span = places.groupBy("sha").agg(F.min("repo_id").alias("first"), F.max("repo_id").alias("last"))
    shared = places.join(span.where("first <> last").select("sha", "first"), "sha")
    links = stored(shared.groupBy("repo_id", "first").agg(F.count(F.lit(1)).alias("n")))
    families = connected_components(links.select(F.col("repo_id").alias("a"), F.col("first").alias("b")))
    sizes = families.groupBy("component").agg(F.count(F.lit(1)).alias("family_size"))
    return (
        links.groupBy(F.col("repo_id").alias("node"))
        .agg(F.sum("n").alias("shared_commits"))
        .join(families, "node")
        .join(sizes, "component")
        .select(F.col("node").alias("repo_id"), F.col("component").alias("family_id"), "family_size", "shared_commits")
    )


def repository_history(snapshots: DataFrame) -> DataFrame:
    """Versions of every repository's name, description and counters, with their period of validity.

    ``snapshots`` are parsed repository rows with the ``fetched_at`` of their
    response. Consecutive equal snapshots form one version; a return to
    earlier values starts a new one.
    """
    order = Window.partitionBy("id").orderBy("fetched_at", "run_id")
    values = F.struct(*HISTORY_VALUES)
    changed = (~values.eqNullSafe(F.lag(values).over(order))).cast("int")
    return (
        snapshots.select("id", "run_id", "fetched_at", *HISTORY_VALUES, changed.alias("changed"))
        .withColumn("version", F.sum("changed").over(order).cast("int"))
        .groupBy("id", "version", *HISTORY_VALUES)
        .agg(F.min("fetched_at").alias("valid_from"), F.count(F.lit(1)).alias("snapshots"))
        .withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy("id").orderBy("version")))
        .select("id", "version", *HISTORY_VALUES, "valid_from", "valid_to", "snapshots")
    )
