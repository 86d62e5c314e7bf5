"""Loading landed syncs into the warehouse tables.

Parquet tables cannot be updated in place, so every merge is a join that
returns the whole new table; callers write it to a fresh folder. Arrival
order inside the landing is ``(run_id, page, pos)``: "first" and "last" rows
of a key are picked with ``min``/``max`` over a struct that leads with that
order, which Spark aggregates map-side instead of sorting whole groups.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repolens.operators.ids import consecutive_ids

PARSED_COMMIT_COLUMNS = [
    "run_id",
    "repo_id",
    "page",
    "pos",
    "sha",
    "author_login",
    "author_name",
    "author_email",
    "message",
    "committed_at",
]

REPOSITORY_COLUMNS = [
    "id",
    "name",
    "full_name",
    "description",
    "url",
    "stars",
    "forks",
    "open_issues",
    "default_branch",
    "created_at",
    "updated_at",
    "last_synced_at",
]
REPOSITORY_KEPT = ["name", "full_name", "description", "url", "default_branch", "created_at"]
REPOSITORY_UPDATED = ["stars", "forks", "open_issues", "updated_at"]

CONTRIBUTOR_COLUMNS = ["id", "login", "avatar_url", "profile_url", "type"]
CONTRIBUTOR_UPDATED = ["login", "avatar_url", "profile_url"]


def ts_literal(run_ts: datetime | str | Column) -> Column:
    """A run timestamp as a literal; naive datetimes and texts are read as UTC."""
    if isinstance(run_ts, Column):
        return run_ts
    text = run_ts.isoformat(sep=" ") if isinstance(run_ts, datetime) else str(run_ts)
    return F.lit(text).cast("timestamp")


def _first_last(incoming: DataFrame, key: list[str], order: list[str], first: list[str], last: list[str]) -> DataFrame:
    """Per key: ``first`` columns from the earliest row and ``last`` from the latest, by ``order``."""
    aggs = []
    if first:
        aggs.append(F.min(F.struct(*order, *[c for c in first if c not in order])).alias("_first"))
    if last:
        aggs.append(F.max(F.struct(*order, *[c for c in last if c not in order])).alias("_last"))
    grouped = incoming.groupBy(*key).agg(*aggs)
    cols = [F.col(k) for k in key]
    cols += [F.col(f"_first.{c}").alias(f"first_{c}") for c in first]
    cols += [F.col(f"_last.{c}").alias(f"last_{c}") for c in last]
    return grouped.select(*cols)


# ---------------------------------------------------------------- commits


def cap_commits(parsed: DataFrame, max_commits: int | None = 1000) -> DataFrame:
    """The first ``max_commits`` listed commits of each run in API order, repeats included; all with None.

    A per-run ``row_number`` with a filter runs as a group limit before the
    shuffle; a run's listing is bounded by the cap anyway.
    """
    if max_commits is None:
        return parsed
    order = Window.partitionBy("run_id").orderBy("page", "pos")
    return (
        parsed.withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") <= max_commits)
        .drop("_rank")
    )


def commits_cut_by_cap(parsed: DataFrame, max_commits: int | None = 1000) -> DataFrame:
    """(run_id, commits_cut) for every run of which :func:`cap_commits` leaves rows out."""
    cut = F.count(F.lit(1)) - (F.count(F.lit(1)) if max_commits is None else F.lit(max_commits))
    return parsed.groupBy("run_id").agg(cut.alias("commits_cut")).where("commits_cut > 0")


def login_lookup(contributors: DataFrame) -> DataFrame:
    """login -> contributor id; when two ids share a login the larger id wins."""
    return (
        contributors.where(F.col("login").isNotNull())
        .groupBy("login")
        .agg(F.max("id").alias("contributor_id"))
    )


def attribute_commits(capped: DataFrame, contributors: DataFrame) -> DataFrame:
    """``capped`` rows with ``contributor_id`` resolved by exact login match.

    Rows without a login never join: they are set aside and unioned back,
    so the NULL key does not pile up in one shuffle partition. Adaptive
    execution splits a hot login (a bot) across tasks, and broadcasts the
    lookup when its measured size is small.
    """
    lookup = login_lookup(contributors).withColumnRenamed("login", "author_login")
    with_login = capped.where(F.col("author_login").isNotNull()).join(lookup, "author_login", "left")
    without = capped.where(F.col("author_login").isNull()).withColumn(
        "contributor_id", F.lit(None).cast("bigint")
    )
    return with_login.unionByName(without)


def resolve_authors(capped: DataFrame, contributors: DataFrame) -> DataFrame:
    """(run_id, page, pos, sha, author_login, contributor_id) for every capped commit."""
    return attribute_commits(capped, contributors).select(
        "run_id", "page", "pos", "sha", "author_login", "contributor_id"
    )


#: What a stored commit takes from its first landing.
LANDED_COLUMNS = ["repo_id", "contributor_id", "author_name", "author_email", "message", "committed_at"]


def first_landing_per_sha(resolved: DataFrame, carried: list[str] = LANDED_COLUMNS) -> DataFrame:
    """For each sha the landed row with the smallest (run_id, page, pos), with its ``carried`` columns."""
    firsts = resolved.groupBy("sha").agg(F.min(F.struct("run_id", "page", "pos", *carried)).alias("_r"))
    return firsts.select("sha", *[F.col(f"_r.{c}").alias(c) for c in ["run_id", "page", "pos", *carried]])


def stored_shas(commits: DataFrame, shas: DataFrame) -> DataFrame:
    """The distinct shas of ``shas`` that ``commits`` already holds.

    Adaptive execution broadcasts the landed shas where their measured size is
    small, so that the stored table is not shuffled.
    """
    probe = shas.select("sha").distinct()
    return commits.select("sha").join(probe, "sha", "left_semi").distinct()


def insert_new_commits(
    commits: DataFrame, resolved: DataFrame, run_ts: datetime | str | Column
) -> DataFrame:
    """Rows to append to ``commits``: the first landing of every sha not yet stored.

    ``resolved`` holds the capped commit columns plus ``contributor_id``.
    A stored sha is never updated, whatever repository it was stored under.
    """
    firsts = first_landing_per_sha(resolved)
    known = stored_shas(commits, firsts)
    return firsts.join(known, "sha", "left_anti").select(
        "sha",
        "repo_id",
        "contributor_id",
        "author_name",
        "author_email",
        "message",
        "committed_at",
        ts_literal(run_ts).alias("inserted_at"),
    )


# ---------------------------------------------------------------- keyed merges


def _merge_status(matched: Column, new: Column, old_cols: list[Column], new_cols: list[Column]) -> Column:
    """'insert' for a new key, 'update' when any value changes (NULLs compare equal), else 'same'."""
    same = F.struct(*old_cols).eqNullSafe(F.struct(*new_cols))
    return F.when(new, "insert").when(matched & ~same, "update").otherwise("same")


def upsert_repositories(
    current: DataFrame, incoming: DataFrame, run_ts: datetime | str | Column | None, with_status: bool = False
) -> DataFrame:
    """Merge parsed repository snapshots into the repositories table.

    A stored id keeps its name, full_name, description, url, default_branch
    and created_at (a rename is not applied); counters and updated_at come
    from its latest run, even NULLs; last_synced_at becomes ``run_ts``. A new
    id takes the kept columns from its earliest run. With ``run_ts=None`` the
    incoming rows carry their own ``run_ts`` column and the latest run's
    time is used (replaying runs one after another).
    """
    updated = REPOSITORY_UPDATED + (["run_ts"] if run_ts is None else [])
    inc = _first_last(incoming, ["id"], ["run_id"], REPOSITORY_KEPT, updated).withColumn("_in", F.lit(True))
    ts = F.col("last_run_ts") if run_ts is None else ts_literal(run_ts)
    cur = current.select(*REPOSITORY_COLUMNS).withColumn("_cur", F.lit(True))
    j = cur.join(inc, "id", "full_outer")
    matched = F.col("_in").isNotNull() & F.col("_cur").isNotNull()
    new = F.col("_cur").isNull()
    hit = F.col("_in").isNotNull()
    cols = [F.col("id")]
    for c in REPOSITORY_KEPT:
        cols.append(F.when(new, F.col(f"first_{c}")).otherwise(F.col(c)).alias(c))
    for c in REPOSITORY_UPDATED:
        cols.append(F.when(hit, F.col(f"last_{c}")).otherwise(F.col(c)).alias(c))
    cols.append(F.when(hit, ts).otherwise(F.col("last_synced_at")).alias("last_synced_at"))
    old = [F.col(c).alias(f"_old_{c}") for c in REPOSITORY_COLUMNS[1:]]
    out = j.select(*cols, matched.alias("_m"), new.alias("_n"), *old)
    return _finish(out, REPOSITORY_COLUMNS, with_status)


def _finish(out: DataFrame, columns: list[str], with_status: bool) -> DataFrame:
    if not with_status:
        return out.select(*columns)
    status = _merge_status(
        F.col("_m"), F.col("_n"), [F.col(f"_old_{c}") for c in columns[1:]], [F.col(c) for c in columns[1:]]
    )
    return out.select(*columns, status.alias("_status"))


def upsert_contributors(current: DataFrame, incoming: DataFrame, with_status: bool = False) -> DataFrame:
    """Merge parsed contributor listings into the contributors table.

    Rows of one id are ordered by (run_id, page, pos). A stored id takes
    login, avatar_url and profile_url from its last row, even NULLs, and
    keeps its type; a new id takes those from its last row and type from
    its first.
    """
    inc = _first_last(incoming, ["id"], ["run_id", "page", "pos"], ["type"], CONTRIBUTOR_UPDATED).withColumn(
        "_in", F.lit(True)
    )
    cur = current.select(*CONTRIBUTOR_COLUMNS).withColumn("_cur", F.lit(True))
    j = cur.join(inc, "id", "full_outer")
    matched = F.col("_in").isNotNull() & F.col("_cur").isNotNull()
    new = F.col("_cur").isNull()
    hit = F.col("_in").isNotNull()
    cols = [F.col("id")]
    for c in CONTRIBUTOR_UPDATED:
        cols.append(F.when(hit, F.col(f"last_{c}")).otherwise(F.col(c)).alias(c))
    cols.append(F.when(new, F.col("first_type")).otherwise(F.col("type")).alias("type"))
    old = [F.col(c).alias(f"_old_{c}") for c in CONTRIBUTOR_COLUMNS[1:]]
    out = j.select(*cols, matched.alias("_m"), new.alias("_n"), *old)
    return _finish(out, CONTRIBUTOR_COLUMNS, with_status)


def upsert_languages(
    current: DataFrame, incoming: DataFrame, with_status: bool = False, by_first_run: bool = False
) -> DataFrame:
    """Merge parsed language byte counts by (repo_id, language).

    bytes comes from the pair's latest run, even NULL. A stored pair keeps
    its id; new pairs get consecutive ids after the stored maximum in
    (repo_id, language) order -- or, with ``by_first_run``, in the order runs
    applied one after another would give them: by the run that first landed
    the pair, then (repo_id, language). Stored pairs missing from the landing
    stay.
    """
    key = ["repo_id", "language"]
    inc = _first_last(incoming, key, ["run_id"], ["run_id"], ["bytes"]).withColumn("_in", F.lit(True))
    cur = current.select("id", "repo_id", "language", "bytes").withColumn("_cur", F.lit(True))
    j = cur.join(inc, key, "full_outer")
    hit = F.col("_in").isNotNull()
    merged = j.select(
        "id",
        "repo_id",
        "language",
        F.when(hit, F.col("last_bytes")).otherwise(F.col("bytes")).alias("bytes"),
        (hit & F.col("_cur").isNotNull()).alias("_m"),
        F.col("_cur").isNull().alias("_n"),
        F.col("id").alias("_old_id"),
        F.col("repo_id").alias("_old_repo_id"),
        F.col("language").alias("_old_language"),
        F.col("bytes").alias("_old_bytes"),
        F.col("first_run_id").alias("_first_run"),
    )
    start = F.coalesce(current.agg(F.max("id")).scalar(), F.lit(0))
    order = ["_first_run", *key] if by_first_run else key
    fresh = consecutive_ids(merged.where(F.col("_n")).drop("id"), order, start)
    out = merged.where(~F.col("_n")).unionByName(fresh).drop("_first_run")
    return _finish(out, ["id", "repo_id", "language", "bytes"], with_status)


# ---------------------------------------------------------------- sync log


def sync_log_rows(
    accepted: DataFrame, capped: DataFrame, run_ts: datetime | str | Column | None, run_repo: DataFrame
) -> DataFrame:
    """(run_id, repo_id, synced_at, commits_fetched, contributors_fetched) per accepted run.

    Counts are rows fetched: contributor elements of accepted pages
    (anonymous ones included) and capped commit rows (repeats and already
    stored commits included); a step that fetched nothing gives 0.
    ``run_repo`` maps run_id to the repository id of its body and, when
    ``run_ts`` is None, to the run's own ``run_ts``.
    """
    contributors = (
        accepted.where(F.col("endpoint") == "contributors")
        .groupBy("run_id")
        .agg(F.sum("elements").alias("contributors_fetched"))
    )
    commits = capped.groupBy("run_id").agg(F.count(F.lit(1)).alias("commits_fetched"))
    return (
        run_repo.join(contributors, "run_id", "left")
        .join(commits, "run_id", "left")
        .select(
            "run_id",
            F.col("repo_id"),
            (F.col("run_ts") if run_ts is None else ts_literal(run_ts)).alias("synced_at"),
            F.coalesce("commits_fetched", F.lit(0)).cast("int").alias("commits_fetched"),
            F.coalesce("contributors_fetched", F.lit(0)).cast("int").alias("contributors_fetched"),
        )
    )


def append_sync_log(
    sync_log: DataFrame,
    accepted: DataFrame,
    capped: DataFrame,
    run_ts: datetime | str | Column | None,
    run_repo: DataFrame,
) -> DataFrame:
    """One sync_log row per accepted run, ids continuing after the stored maximum in run_id order."""
    rows = sync_log_rows(accepted, capped, run_ts, run_repo)
    start = F.coalesce(sync_log.agg(F.max("id")).scalar(), F.lit(0))
    return consecutive_ids(rows, ["run_id"], start).select(
        "id", "repo_id", "synced_at", "commits_fetched", "contributors_fetched"
    )
