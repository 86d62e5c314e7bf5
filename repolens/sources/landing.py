"""Landed API responses: reading, paging decisions, quarantine and parsing.

Each landed row is one HTTP response of one sync run (``run_id``) for one
endpoint page. Bodies are parsed once into Spark's VARIANT type
(``try_parse_json``), which keeps "key absent" apart from "key is JSON null"
and turns truncated or non-JSON bodies into NULL instead of failing.

All per-page and per-run decisions are windows partitioned by ``run_id``, so
the landing is shuffled once, by run; a run holds a bounded number of pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repolens.schemas import API_RESPONSES, PAGE_SIZE, REPOSITORY_FIELDS

#: ISO-8601 date-time accepted for commit author dates: date, 'T', time with
#: optional fraction, then 'Z', a +hh:mm / -hh:mm offset, or nothing (UTC).
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?$"

_INT_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT", "VOID"]

ACCEPTED_COLUMNS = ["run_id", "repo_id", "endpoint", "page", "fetched_at", "body", "elements"]


def _vget(v: Column | str, path: str, kind: str | None = None) -> Column:
    """``try_variant_get`` of a JSON path; without ``kind`` returns the VARIANT itself."""
    v = F.col(v) if isinstance(v, str) else v
    if kind is None:
        return F.try_variant_get(v, path, "variant")
    return F.try_variant_get(v, path, kind)


def _present(v: Column | str, path: str) -> Column:
    """The key exists (its value may be JSON null)."""
    return _vget(v, path).isNotNull()


def _has_value(v: Column | str, path: str) -> Column:
    """The key exists and is not JSON null."""
    got = _vget(v, path)
    return got.isNotNull() & ~F.is_variant_null(got)


def whole_value(body: Column) -> Column:
    """The JSON value that a body consists of; NULL when it is none or text follows it."""
    # In brackets, text after the JSON value makes the body invalid or a second element.
    values = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))), "$", "array<variant>")
    return F.when(F.size(values) == 1, F.get(values, F.lit(0)))


def iso_instant(text: Column) -> Column:
    """An ISO-8601 text read as an instant honouring its offset (NULL when unreadable)."""
    return F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))


# ---------------------------------------------------------------- reading


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read landed responses with the declared schema, dropping re-deliveries and superseded 403s.

    Exact repeats count once. A 403 is dropped when the same
    (run_id, endpoint, page) has a response fetched later; a 403 with no
    later response stays. Columns and bodies are returned unchanged.
    """
    raw = spark.read.schema(API_RESPONSES).parquet(path)
    return drop_superseded_rate_limits(raw)


def drop_superseded_rate_limits(raw: DataFrame) -> DataFrame:
    """Distinct responses without the 403s that a later fetch of the same page superseded."""
    page = Window.partitionBy("run_id", "endpoint", "page")
    distinct = raw.repartition("run_id").dropDuplicates()
    latest = F.max("fetched_at").over(page)
    return (
        distinct.withColumn("_latest", latest)
        .where((F.col("status") != 403) | (F.col("fetched_at") >= F.col("_latest")))
        .drop("_latest")
    )


READ_RESPONSES_SQL = """
WITH d AS (SELECT DISTINCT * FROM api_responses)
SELECT run_id, repo_id, endpoint, page, status, fetched_at AT TIME ZONE 'UTC' AS fetched_at, body
FROM d
WHERE status <> 403 OR fetched_at >= (
  SELECT max(e.fetched_at) FROM d e WHERE e.run_id = d.run_id AND e.endpoint = d.endpoint AND e.page = d.page)
"""


# ---------------------------------------------------------------- judging pages


def _body_checks(v: Column, endpoint: Column) -> tuple[Column, Column]:
    """(valid shape, element count) of a parsed body for its endpoint."""
    as_array = v.try_cast("array<variant>")
    as_object = v.try_cast("map<string,variant>")

    repo_ok = as_object.isNotNull()
    for key in REPOSITORY_FIELDS:
        required = key in ("id", "name", "full_name")
        repo_ok = repo_ok & (_has_value(v, f"$.{key}") if required else _present(v, f"$.{key}"))

    langs_ok = as_object.isNotNull() & F.forall(
        F.map_values(as_object), lambda x: F.schema_of_variant(x).isin(_INT_KINDS)
    )

    def contributor_ok(e: Column) -> Column:
        anonymous = F.coalesce(_vget(e, "$.type", "string") == "Anonymous", F.lit(False))
        return anonymous | (_has_value(e, "$.id") & _has_value(e, "$.login"))

    def commit_ok(e: Column) -> Column:
        date_v = _vget(e, "$.commit.author.date")
        date_s = _vget(e, "$.commit.author.date", "string")
        date_ok = (
            date_v.isNull()
            | F.is_variant_null(date_v)
            | ((F.schema_of_variant(date_v) == "STRING") & iso_instant(date_s).isNotNull())
        )
        return _has_value(e, "$.sha") & _has_value(e, "$.commit") & F.coalesce(date_ok, F.lit(False))

    contributors_ok = as_array.isNotNull() & F.forall(as_array, contributor_ok)
    commits_ok = as_array.isNotNull() & F.forall(as_array, commit_ok)

    valid = (
        F.when(endpoint == "repository", repo_ok)
        .when(endpoint == "languages", langs_ok)
        .when(endpoint == "contributors", contributors_ok)
        .when(endpoint == "commits", commits_ok)
        .otherwise(F.lit(False))
    )
    elements = F.when(endpoint.isin("contributors", "commits") & as_array.isNotNull(), F.size(as_array))
    return F.coalesce(valid, F.lit(False)), elements


def judge_pages(responses: DataFrame) -> DataFrame:
    """The latest response of every landed page with the paging decision taken for it.

    Responses superseded by a later fetch of the same page are left out.
    Adds ``failed`` (not 200, a tie between different latest responses, or a
    bad body), ``malformed``, ``empty``, ``elements``, ``accepted``,
    ``ends_listing`` (an empty page that ends a listing normally), ``run_ok``
    (the run's repository page is accepted) and ``run_repo_id`` (the id in
    the run's repository body). Expects one row per distinct response.
    """
    page_w = Window.partitionBy("run_id", "endpoint", "page")
    listing = F.col("endpoint").isin("contributors", "commits")
    parsed = whole_value(F.col("body"))
    shape_ok, elements = _body_checks(F.col("_v"), F.col("endpoint"))

    judged = (
        responses.withColumn("_latest", F.max("fetched_at").over(page_w))
        .withColumn("superseded", F.col("fetched_at") < F.col("_latest"))
        .withColumn(
            "_ties", F.sum(F.when(F.col("fetched_at") == F.col("_latest"), 1).otherwise(0)).over(page_w)
        )
        .withColumn("_v", F.when(F.col("status") == 200, parsed))
        .withColumn("malformed", (F.col("status") == 200) & ~shape_ok)
        .withColumn("elements", elements)
        .withColumn("empty", listing & (F.col("elements") == 0) & ~F.col("malformed"))
        .withColumn(
            "failed",
            ~F.col("superseded") & ((F.col("status") != 200) | F.col("malformed") | (F.col("_ties") > 1)),
        )
        .drop("_latest", "_ties")
    )

    # Listing pages: page p loads when pages 1..p exist, none failed or is
    # empty, and none before p is short. Only the latest response of a page
    # takes part; object endpoints use page 1 only.
    current = judged.where(~F.col("superseded"))
    run_ep = Window.partitionBy("run_id", "endpoint").orderBy("page")
    upto = run_ep.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = run_ep.rowsBetween(Window.unboundedPreceding, -1)
    stop_here = F.col("failed") | F.col("empty")
    short = F.coalesce(F.col("elements") < PAGE_SIZE, F.lit(False))
    decided = (
        current.withColumn("_rn", F.row_number().over(run_ep))
        .withColumn("_stop_upto", F.max(stop_here.cast("int")).over(upto))
        .withColumn("_short_before", F.coalesce(F.max(short.cast("int")).over(before), F.lit(0)))
        .withColumn(
            "accepted",
            F.when(
                listing,
                (F.col("_rn") == F.col("page")) & (F.col("_stop_upto") == 0) & (F.col("_short_before") == 0),
            ).otherwise((F.col("page") == 1) & ~F.col("failed")),
        )
        .withColumn(
            "ends_listing",
            listing
            & F.col("empty")
            & ~F.col("failed")
            & (F.col("_rn") == F.col("page"))
            & (F.coalesce(F.max(stop_here.cast("int")).over(before), F.lit(0)) == 0)
            & (F.col("_short_before") == 0),
        )
        .drop("_rn", "_stop_upto", "_short_before")
    )
    run_w = Window.partitionBy("run_id")
    repo_accepted = (F.col("endpoint") == "repository") & F.col("accepted")
    run_repo_id = _vget("_v", "$.id", "bigint")
    return decided.withColumn("run_ok", F.max(repo_accepted.cast("int")).over(run_w) == 1).withColumn(
        "run_repo_id", F.max(F.when(repo_accepted, run_repo_id)).over(run_w)
    )


def accepted_pages(responses: DataFrame) -> DataFrame:
    """The responses a sync loads, one row per (run_id, endpoint, page).

    ``responses`` is the output of :func:`read_responses`. ``elements`` is the
    array length of listing pages and NULL for object bodies.
    """
    return judge_pages(responses).where(F.col("accepted") & F.col("run_ok")).select(*ACCEPTED_COLUMNS)


def accepted_with_run_repo(responses: DataFrame) -> DataFrame:
    """Accepted pages plus ``run_repo_id``, the id in the run's repository body."""
    judged = judge_pages(responses)
    return judged.where(F.col("accepted") & F.col("run_ok")).select(*ACCEPTED_COLUMNS, "run_repo_id")


def quarantine_bad_responses(raw: DataFrame) -> DataFrame:
    """Every landed response a sync does not load, with the reason.

    ``raw`` is the landed table as stored. Exact repeats count once;
    responses superseded by a later fetch of the same page, and empty pages
    that end a listing normally, are left out. Reasons, first match wins:
    run_dropped, rate_limited, http_status, malformed, after_stop.
    """
    judged = judge_pages(raw.repartition("run_id").dropDuplicates())
    reason = (
        F.when(~F.col("run_ok"), "run_dropped")
        .when(F.col("status") == 403, "rate_limited")
        .when(F.col("status") != 200, "http_status")
        .when(F.col("malformed"), "malformed")
        .otherwise("after_stop")
    )
    loaded = F.col("accepted") & F.col("run_ok")
    return judged.where(~loaded & ~F.col("ends_listing")).select(
        "run_id", "endpoint", "page", "status", "fetched_at", reason.alias("reason")
    )


# ---------------------------------------------------------------- parsing


def _with_variant(accepted: DataFrame, endpoint: str) -> DataFrame:
    return accepted.where(F.col("endpoint") == endpoint).withColumn("_v", F.try_parse_json("body"))


def _run_repo(accepted: DataFrame) -> DataFrame:
    """``run_repo_id`` per row: the id in its run's repository body."""
    if "run_repo_id" in accepted.columns:
        return accepted
    repo_id = F.when(F.col("endpoint") == "repository", _vget(F.try_parse_json("body"), "$.id", "bigint"))
    return accepted.withColumn("run_repo_id", F.max(repo_id).over(Window.partitionBy("run_id")))


def parse_repositories(accepted: DataFrame) -> DataFrame:
    """One typed repository row per accepted run."""
    v = F.col("_v")
    description = F.when(_present(v, "$.description"), _vget(v, "$.description", "string"))
    return _with_variant(accepted, "repository").select(
        "run_id",
        _vget(v, "$.id", "bigint").alias("id"),
        _vget(v, "$.name", "string").alias("name"),
        _vget(v, "$.full_name", "string").alias("full_name"),
        description.alias("description"),
        _vget(v, "$.html_url", "string").alias("url"),
        _vget(v, "$.stargazers_count", "int").alias("stars"),
        _vget(v, "$.forks_count", "int").alias("forks"),
        _vget(v, "$.open_issues_count", "int").alias("open_issues"),
        _vget(v, "$.default_branch", "string").alias("default_branch"),
        iso_instant(_vget(v, "$.created_at", "string")).alias("created_at"),
        iso_instant(_vget(v, "$.updated_at", "string")).alias("updated_at"),
    )


def parse_contributors(accepted: DataFrame) -> DataFrame:
    """One row per listed account, Anonymous entries skipped, absent type defaulted to 'User'."""
    elems = _with_variant(accepted, "contributors").select(
        "run_id", "page", F.posexplode(F.col("_v").try_cast("array<variant>")).alias("pos", "e")
    )
    e = F.col("e")
    type_s = _vget(e, "$.type", "string")
    type_col = F.when(~_present(e, "$.type"), F.lit("User")).otherwise(type_s)
    return elems.where(~F.coalesce(type_s == "Anonymous", F.lit(False))).select(
        "run_id",
        "page",
        F.col("pos").cast("int").alias("pos"),
        _vget(e, "$.id", "bigint").alias("id"),
        _vget(e, "$.login", "string").alias("login"),
        _vget(e, "$.avatar_url", "string").alias("avatar_url"),
        _vget(e, "$.html_url", "string").alias("profile_url"),
        type_col.alias("type"),
    )


def parse_commits(accepted: DataFrame) -> DataFrame:
    """One row per listed commit with author login, git author identity, message and author date."""
    elems = (
        _run_repo(accepted)
        .where(F.col("endpoint") == "commits")
        .select(
            "run_id",
            F.col("run_repo_id").alias("repo_id"),
            "page",
            F.posexplode(F.try_parse_json("body").try_cast("array<variant>")).alias("pos", "e"),
        )
    )
    e = F.col("e")
    login = _vget(e, "$.author.login", "string")
    message = F.when(~_present(e, "$.commit.message"), F.lit("")).otherwise(_vget(e, "$.commit.message", "string"))
    return elems.select(
        "run_id",
        "repo_id",
        "page",
        F.col("pos").cast("int").alias("pos"),
        _vget(e, "$.sha", "string").alias("sha"),
        F.when(login != "", login).alias("author_login"),
        _vget(e, "$.commit.author.name", "string").alias("author_name"),
        _vget(e, "$.commit.author.email", "string").alias("author_email"),
        message.alias("message"),
        iso_instant(_vget(e, "$.commit.author.date", "string")).alias("committed_at"),
    )


def parse_committer_dates(accepted: DataFrame) -> DataFrame:
    """One row per listed commit with its committer date, NULL when absent or unreadable."""
    elems = accepted.where(F.col("endpoint") == "commits").select(
        "run_id", "page", F.posexplode(F.try_parse_json("body").try_cast("array<variant>")).alias("pos", "e")
    )
    return elems.select(
        "run_id",
        "page",
        "pos",
        _vget("e", "$.sha", "string").alias("sha"),
        iso_instant(_vget("e", "$.commit.committer.date", "string")).alias("committer_date"),
    )


def parse_languages(accepted: DataFrame) -> DataFrame:
    """One row per (run, language) key of the languages object; bytes NULL when null."""
    return (
        _run_repo(accepted)
        .where(F.col("endpoint") == "languages")
        .select(
            "run_id",
            F.col("run_repo_id").alias("repo_id"),
            F.explode(F.try_parse_json("body").try_cast("map<string,variant>")).alias("language", "b"),
        )
        .select("run_id", "repo_id", "language", _vget("b", "$", "bigint").alias("bytes"))
    )
