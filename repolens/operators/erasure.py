"""Erasing people from the stored tables and from the landed responses that would bring them back.

A person is known by identities: ``account:<contributor id>``,
``login:<login>`` and ``email:<address>``, the address without surrounding
spaces and in ASCII lower case. One set of identities, joined by key, serves
commits and landed responses alike, so any number of people can be erased at
once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.operators.completion import mail_address
from repolens.sources.landing import whole_value

_OBJECT = "map<string,variant>"
_PAGE = ["run_id", "endpoint", "page", "fetched_at"]


def _identity(kind: str, value: Column) -> Column:
    return F.when(value.cast("string") != "", F.concat(F.lit(f"{kind}:"), value.cast("string")))


def _text(element: Column, path: str) -> Column:
    return F.try_variant_get(element, path, "string")


def _elements(responses: DataFrame) -> DataFrame:
    """The elements of landed listings, and repository bodies as one element, with their place in the page."""
    value = whole_value(F.col("body"))
    return responses.where("endpoint IN ('repository', 'contributors', 'commits')").select(
        *_PAGE,
        F.xxhash64("body").alias("body_hash"),
        F.posexplode(F.coalesce(value.try_cast("array<variant>"), F.array(value))).alias("pos", "e"),
    )


def identities_of(ids: DataFrame, contributors: DataFrame, commits: DataFrame, responses: DataFrame) -> DataFrame:
    """Every ``identity`` of the people with the contributor ``id`` given.

    An address is theirs when commits with it are attributed to them and to
    nobody else. A login is theirs when they have it now or had it in a landed
    listing, unless another stored account has it now.
    """
    ids = ids.select(F.col("id").cast("bigint").alias("id")).distinct()
    theirs = ids.withColumn("theirs", F.lit(True))
    used = commits.where("contributor_id IS NOT NULL").select(F.col("contributor_id").alias("id"), mail_address().alias("address"))
    addresses = (
        used.where("address <> ''")
        .distinct()
        .join(theirs, "id", "left")
        .groupBy("address")
        .agg(F.bool_and(F.coalesce("theirs", F.lit(False))).alias("only"))
        .where("only")
    )
    landed = _elements(responses.where("endpoint = 'contributors'")).select(
        F.try_variant_get("e", "$.id", "bigint").alias("id"), _text(F.col("e"), "$.login").alias("login")
    )
    logins = contributors.select("id", "login").union(landed).join(ids, "id", "left_semi").select("login").distinct()
    others = contributors.join(ids, "id", "left_anti").select("login")
    return (
        ids.select(_identity("account", F.col("id")).alias("identity"))
        .union(addresses.select(_identity("email", F.col("address"))))
        .union(logins.join(others, "login", "left_anti").select(_identity("login", F.col("login"))))
        .where("identity IS NOT NULL")
    )


def erase_from_commits(commits: DataFrame, identities: DataFrame) -> DataFrame:
    """One row per commit, without account, author name and address where the author is erased.

    An attributed commit is theirs by its account, any other by its address.
    """
    author = F.when(F.col("contributor_id").isNotNull(), _identity("account", F.col("contributor_id")))
    author = author.otherwise(_identity("email", mail_address()))
    # Commits that name nobody are spread by their sha.
    marked = commits.dropDuplicates(["sha"]).withColumn("identity", F.coalesce(author, "sha"))
    marked = marked.join(identities.withColumn("erased", F.lit(True)), "identity", "left")
    personal = ("contributor_id", "author_name", "author_email")
    return marked.select([F.when(F.col("erased").isNull(), F.col(c)).alias(c) if c in personal else c for c in commits.columns])


def _without(value: Column, *keys: str) -> Column:
    """A JSON object without some keys; any other value as it is."""
    kept = F.map_filter(value.try_cast(_OBJECT), lambda key, _: ~key.isin(*keys))
    return F.coalesce(F.to_variant_object(kept), value)


def _erase_element(element: Column, endpoint: Column, author: Column, committer: Column) -> Column:
    """An element without the people it names as author (or as the account or owner itself) or as committer."""

    def named(key: Column) -> Column:
        return ((key == "author") & author) | ((key == "committer") & committer)

    signed = F.transform_values(
        F.try_variant_get(element, "$.commit", "variant").try_cast(_OBJECT),
        lambda key, value: F.when(named(key), _without(value, "name", "email")).otherwise(value),
    )
    kept = F.map_filter(element.try_cast(_OBJECT), lambda key, _: ~named(key))
    commit = F.transform_values(
        kept, lambda key, value: F.when(key == "commit", F.coalesce(F.to_variant_object(signed), value)).otherwise(value)
    )
    return (
        F.when(endpoint == "commits", F.to_variant_object(commit))
        .when(endpoint == "repository", _without(element, "owner"))
        .otherwise(F.parse_json(F.lit('{"type": "Anonymous"}')))
    )


def erase_from_responses(responses: DataFrame, identities: DataFrame) -> DataFrame:
    """The landed responses without the accounts, names and addresses of the people erased.

    Pages keep their number of elements, so paging decisions stay as they are:
    a listed account becomes an anonymous entry, a commit loses its author or
    committer but keeps sha, message and dates, and a repository its owner (its
    name stays, even where it contains a login). A listing that cannot be read
    as JSON is never loaded and may name anybody, so its text is removed.
    Other bodies stay as they are, letter by letter.
    """
    e = F.col("e")

    def mention(role: str, *found: Column) -> Column:
        return F.struct(F.lit(role).alias("role"), F.array_compact(F.array(*found)).alias("identities"))

    def account_of(role: str) -> list[Column]:
        return [_identity("account", _text(e, f"$.{role}.id")), _identity("login", _text(e, f"$.{role}.login"))]

    author, committer = (mail_address(_text(e, f"$.commit.{role}.email")) for role in ("author", "committer"))
    # Whoever commits under the author's address is the author, also where the address alone tells nothing.
    same = [F.when(author == committer, found) for found in account_of("author")]
    signers = F.array(
        mention("author", *account_of("author"), _identity("email", author)),
        mention("committer", *account_of("committer"), *same, _identity("email", committer)),
    )
    account = [_identity("account", _text(e, "$.id")), _identity("email", mail_address(_text(e, "$.email")))]
    owner = [_identity("account", _text(e, "$.owner.id")), _identity("login", _text(e, "$.owner.login"))]
    mentions = (
        F.when(F.col("endpoint") == "commits", signers)
        .when(F.col("endpoint") == "contributors", F.array(mention("author", *account)))
        .otherwise(F.array(mention("author", *owner)))
    )
    page = [*_PAGE, "body_hash"]
    marks = (
        _elements(responses)
        .select(*page, "pos", F.explode(mentions).alias("m"))
        .select(*page, "pos", "m.role", F.explode("m.identities").alias("identity"))
        .join(identities, "identity", "left_semi")
        .groupBy(*page)
        .agg(*[F.collect_set(F.when(F.col("role") == r, F.col("pos"))).alias(f"{r}s") for r in ("author", "committer")])
    )
    # Different answers fetched for one page at the same time must stay different: each gets its own number of blanks.
    tied = responses.groupBy(*_PAGE).agg(F.array_sort(F.collect_set(F.xxhash64("body"))).alias("answers"))
    tied = tied.where(F.size("answers") > 1)

    value = whole_value(F.col("body"))
    listed = value.try_cast("array<variant>")

    def erased(element: Column, pos: Column) -> Column:
        author, committer = F.array_contains("authors", pos), F.array_contains("committers", pos)
        return F.when(author | committer, _erase_element(element, F.col("endpoint"), author, committer)).otherwise(element)

    edited = F.when(listed.isNotNull(), F.to_json(F.transform(listed, erased))).otherwise(F.to_json(erased(value, F.lit(0))))
    unreadable = F.col("endpoint").isin("contributors", "commits") & value.isNull()
    body = F.when(unreadable, "").when(F.col("authors").isNotNull(), edited).otherwise(F.col("body"))
    blanks = F.repeat(F.lit(" "), F.coalesce(F.array_position("answers", F.col("body_hash")) - 1, F.lit(0)).cast("int"))
    return (
        responses.withColumn("body_hash", F.xxhash64("body"))
        .join(marks, page, "left")
        .join(tied, _PAGE, "left")
        .withColumn("body", F.concat(body, blanks))
        .select(*responses.columns)
    )
