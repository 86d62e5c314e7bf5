"""People across accounts, addresses and repositories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolens.operators.commits import unique_commits
from repolens.operators.completion import mail_address
from repolens.operators.components import connected_components, stored


def resolve_people(commits: DataFrame) -> DataFrame:
    """Which accounts and e-mail addresses belong to the same person, and how many commits the person made.

    An identity is ``account:<contributor_id>`` or ``email:<address>``, the
    address without surrounding spaces and in ASCII lower case. A commit that
    carries both links them; a person is all that links connect, directly or
    through others, and is named after the smallest identity. ``accounts``,
    ``emails`` and ``commits`` are the person's, so each commit counts for one
    person at most.
    """
    address = mail_address()
    # Commits are counted per pair of identities first, so a busy bot is a few rows from here on.
    seen = stored(
        unique_commits(commits, "contributor_id", "author_email")
        .select(
            F.concat(F.lit("account:"), F.col("contributor_id").cast("string")).alias("account"),
            F.when(address != "", F.concat(F.lit("email:"), address)).alias("email"),
        )
        .where("account IS NOT NULL OR email IS NOT NULL")
        .groupBy("account", "email")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    links = seen.where("account IS NOT NULL AND email IS NOT NULL")
    people = connected_components(links.select(F.col("account").alias("a"), F.col("email").alias("b")))
    named = seen.withColumn("node", F.coalesce("account", "email")).join(people, "node", "left")
    named = named.withColumn("person", F.coalesce("component", "node"))
    identities = named.select("person", F.explode(F.array_compact(F.array("account", "email"))).alias("identity")).distinct()
    kinds = identities.groupBy("person").agg(
        F.count_if(F.col("identity").startswith("account:")).alias("accounts"),
        F.count_if(F.col("identity").startswith("email:")).alias("emails"),
    )
    made = named.groupBy("person").agg(F.sum("n").alias("commits"))
    return identities.join(kinds.join(made, "person"), "person").select("identity", "person", "accounts", "emails", "commits")


def related_repositories(contributors: DataFrame, commits: DataFrame, n: int = 10) -> DataFrame:
    """For every repository, the ``n`` others whose people overlap most with its own.

    People are known accounts other than bots with a commit there.
    ``similarity`` is the share of the two repositories' people who are in
    both; ties go to the smaller id. Repositories with exactly the same people,
    such as the many that one person keeps alone, form a crew that is compared
    once, so someone with many such repositories makes no pair for every two.
    """
    known = contributors.where(~F.col("type").eqNullSafe("Bot")).select(F.col("id").alias("contributor_id"))
    members = commits.where("contributor_id IS NOT NULL").select("repo_id", "contributor_id").distinct()
    members = members.join(known, "contributor_id", "left_semi").checkpoint()

    digest = [F.sum(F.xxhash64("contributor_id", F.lit(k)).cast("decimal(20,0)")).alias(f"digest{k}") for k in (0, 1)]
    same = ["people", "digest0", "digest1"]
    repos = members.groupBy("repo_id").agg(F.count(F.lit(1)).alias("people"), *digest)
    crews = repos.groupBy(*same).agg(F.min("repo_id").alias("crew"))
    repos = repos.join(crews, same).select("repo_id", "crew", "people").checkpoint()

    # No list names more than n + 1 repositories of one crew, the repository itself included.
    place = F.row_number().over(Window.partitionBy("crew").orderBy("repo_id"))
    first = repos.withColumn("place", place).where(F.col("place") <= n + 1).select("crew", "repo_id", "people")

    one = members.join(repos.where("repo_id = crew").select("repo_id", "people"), "repo_id")
    other = one.select("contributor_id", F.col("repo_id").alias("other"), F.col("people").alias("other_people"))
    met = one.join(other, "contributor_id").where("repo_id < other")
    met = met.groupBy("repo_id", "other", "people", "other_people").agg(F.count(F.lit(1)).alias("shared_people"))
    similarity = F.col("shared_people") / (F.col("people") + F.col("other_people") - F.col("shared_people"))
    met = met.withColumn("similarity", similarity)
    both = met.select(F.explode(F.array(
        F.struct(F.col("repo_id").alias("crew"), "other"), F.struct(F.col("other").alias("crew"), F.col("repo_id").alias("other"))
    )).alias("pair"), "shared_people", "similarity").select("pair.*", "shared_people", "similarity")

    def best(rows: DataFrame, owner: str, related: str, limit: int) -> DataFrame:
        order = Window.partitionBy(owner).orderBy(F.desc("similarity"), related)
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)

    named = first.select(F.col("crew").alias("other"), F.col("repo_id").alias("related_repo_id"))
    others = best(both, "crew", "other", n).join(named, "other")
    own = first.select("crew", F.col("repo_id").alias("related_repo_id"), F.col("people").alias("shared_people"))
    listed = others.select("crew", "related_repo_id", "shared_people", "similarity").union(own.withColumn("similarity", F.lit(1.0)))
    listed = best(listed, "crew", "related_repo_id", n + 1).drop("rank")
    found = repos.select("repo_id", "crew").join(listed, "crew").where("repo_id <> related_repo_id")
    return best(found, "repo_id", "related_repo_id", n).select(
        "repo_id", "rank", "related_repo_id", "shared_people", "similarity"
    )


RELATED_REPOSITORIES_SQL = """
WITH p AS (
  SELECT DISTINCT c.repo_id, c.contributor_id FROM commits c JOIN contributors u ON u.id = c.contributor_id
  WHERE u.type IS DISTINCT FROM 'Bot'
), s AS (SELECT repo_id, count(*) AS people FROM p GROUP BY repo_id),
m AS (
  SELECT a.repo_id, b.repo_id AS related_repo_id, count(*) AS shared_people
  FROM p a JOIN p b ON a.contributor_id = b.contributor_id AND a.repo_id <> b.repo_id GROUP BY 1, 2
), f AS (
  SELECT m.*, shared_people / (x.people + y.people - shared_people) AS similarity
  FROM m JOIN s x ON x.repo_id = m.repo_id JOIN s y ON y.repo_id = m.related_repo_id
)
SELECT repo_id, (row_number() OVER (PARTITION BY repo_id ORDER BY similarity DESC, related_repo_id))::INTEGER AS rank,
       related_repo_id, shared_people, similarity
FROM f QUALIFY rank <= 10
"""
