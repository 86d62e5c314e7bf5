"""Ingestion jobs: load landed syncs into the warehouse.

``sync_landed_runs`` loads every accepted landed run as one batch;
``rebuild_warehouse_from_landing`` replays the runs in run order, each seeing
the warehouse as the earlier runs left it, but computes that replay as set
operations over all runs at once (an author resolves against the login each
contributor id had *as of* the commit's run).

Both write the next version of the warehouse (see
:mod:`repolens.sources.warehouse`): merged tables are rewritten, commits and
the sync log gain one part holding only their new rows, and the version's
manifest is written last, so a failure leaves every table as it was. The
landed batch is checkpointed once into the cluster's checkpoint folder
after its pages are judged, and the new commit rows are checkpointed before
anything derived from them is written: re-reading them lazily after the
append would find them already stored.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repolens.operators import derived, integrity, merge
from repolens.operators.ids import consecutive_ids
from repolens.operators.merge import ts_literal
from repolens.schemas import WAREHOUSE
from repolens.session import use_checkpoints
from repolens.sources import landing as land
from repolens.sources.warehouse import last_step, load_tables, manifest, read_parts, table_parts, write_version

#: Run timestamp used when a caller gives none (the landing ends 2026-12-31).
DEFAULT_RUN_TS = "2027-01-01 00:00:00"

#: Steps of a rebuild and the least runs of one. Each step reads the whole warehouse, so their number must not
#: grow with the landing.
REBUILD_STEPS, LEAST_RUNS = 4, 1000


@dataclass
class Landing:
    """One landed batch: distinct responses, the paging decisions and the accepted pages."""

    raw: DataFrame
    responses: DataFrame
    judged: DataFrame
    accepted: DataFrame

    @property
    def run_repo(self) -> DataFrame:
        """(run_id, repo_id, run_ts) of every accepted run; run_ts is its repository fetch time."""
        return self.accepted.where(F.col("endpoint") == "repository").select(
            "run_id", F.col("run_repo_id").alias("repo_id"), F.col("fetched_at").alias("run_ts")
        )

    def repositories(self) -> DataFrame:
        return land.parse_repositories(self.accepted)

    def contributors(self) -> DataFrame:
        return land.parse_contributors(self.accepted)

    def commits(self) -> DataFrame:
        return land.parse_commits(self.accepted)

    def languages(self) -> DataFrame:
        return land.parse_languages(self.accepted)

    def capped(self, max_commits: int | None = 1000) -> DataFrame:
        return merge.cap_commits(self.commits(), max_commits)


def open_landing(
    spark: SparkSession, path: str, materialize: bool = False, endpoints: list[str] | None = None
) -> Landing:
    """Read and judge a landed batch, or only some endpoints of it; ``materialize`` checkpoints the judged pages once."""
    use_checkpoints(spark)
    raw = spark.read.schema(land.API_RESPONSES).parquet(path)
    if endpoints:
        raw = raw.where(F.col("endpoint").isin(endpoints))
    responses = land.drop_superseded_rate_limits(raw)
    judged = land.judge_pages(responses).drop("_v")
    if materialize:
        judged = judged.checkpoint()
    accepted = judged.where(F.col("accepted") & F.col("run_ok")).select(*land.ACCEPTED_COLUMNS, "run_repo_id")
    return Landing(raw, responses, judged, accepted)


@dataclass
class BatchResult:
    """New warehouse tables of a batch, with per-row merge status where a table was merged."""

    tables: dict[str, DataFrame]
    statuses: dict[str, DataFrame]
    new_commits: DataFrame
    new_sync_log: DataFrame


def merge_batch(
    tables: dict[str, DataFrame],
    batch: Landing,
    run_ts: datetime | str | Column = DEFAULT_RUN_TS,
    max_commits: int | None = 1000,
    materialize: bool = False,
) -> BatchResult:
    """Apply one landed batch to the six tables (all contributors merge before any author resolves)."""
    repos = merge.upsert_repositories(tables["repositories"], batch.repositories(), run_ts, with_status=True)
    people = merge.upsert_contributors(tables["contributors"], batch.contributors(), with_status=True)
    if materialize:
        people = people.checkpoint()
    merged_people = people.drop("_status")
    capped = batch.capped(max_commits)
    resolved = merge.attribute_commits(capped, merged_people)
    new_commits = merge.insert_new_commits(tables["commits"], resolved, run_ts)
    if materialize:
        new_commits = new_commits.checkpoint()
    repos = repos.join(
        new_commits.select(F.col("repo_id").alias("id")).distinct().withColumn("_gained", F.lit(True)), "id", "left"
    ).withColumn(
        "last_synced_at", F.when(F.col("_gained"), ts_literal(run_ts)).otherwise(F.col("last_synced_at"))
    ).drop("_gained")
    summary = derived.refresh_contributor_summary(
        tables["contributor_summary"], merged_people, tables["commits"], new_commits, with_status=True
    )
    langs = merge.upsert_languages(tables["languages"], batch.languages(), with_status=True)
    log_rows = merge.append_sync_log(tables["sync_log"], batch.accepted, capped, run_ts, batch.run_repo)
    statuses = {"repositories": repos, "contributors": people, "languages": langs, "contributor_summary": summary}
    new_tables = {name: df.drop("_status") for name, df in statuses.items()}
    new_tables["commits"] = tables["commits"].unionByName(new_commits)
    new_tables["sync_log"] = tables["sync_log"].unionByName(log_rows)
    return BatchResult(new_tables, statuses, new_commits, log_rows)


def _report(spark: SparkSession, statuses: dict[str, DataFrame], inserted: dict[str, int]) -> DataFrame:
    rows = []
    for name in WAREHOUSE:
        if name in statuses:
            counts = {r["_status"]: r["n"] for r in statuses[name].groupBy("_status").agg(F.count(F.lit(1)).alias("n")).collect()}
            rows.append((name, int(counts.get("insert", 0)), int(counts.get("update", 0))))
        else:
            rows.append((name, int(inserted[name]), 0))
    return spark.createDataFrame(rows, "table string, rows_inserted bigint, rows_updated bigint")


def sync_landed_runs(
    spark: SparkSession,
    landing_path: str,
    warehouse_root: str,
    out_root: str,
    run_ts: datetime | str = DEFAULT_RUN_TS,
    max_commits: int | None = 1000,
) -> DataFrame:
    """Load every accepted landed run into the warehouse as one batch.

    Writes to ``out_root``: the six merged tables, ``quarantine`` (responses
    not loaded, with the reason) and ``integrity_audit`` (violations of the
    result), then the commit marker. Returns (table, rows_inserted,
    rows_updated). Reloading the same landing with the same run_ts on the
    result inserts only a second set of sync_log rows.
    """
    tables = load_tables(spark, warehouse_root)
    batch = open_landing(spark, landing_path, materialize=True)
    result = merge_batch(tables, batch, run_ts, max_commits, materialize=True)
    statuses = {name: df.checkpoint() for name, df in result.statuses.items()}
    log_rows = result.new_sync_log.checkpoint()
    inserted = {"commits": result.new_commits.count(), "sync_log": log_rows.count()}
    new_tables = dict(result.tables)
    for name, df in statuses.items():
        new_tables[name] = df.drop("_status")
    report = _report(spark, statuses, inserted)
    commit_version(
        spark,
        warehouse_root,
        out_root,
        {name: new_tables[name] for name in statuses},
        {"commits": result.new_commits, "sync_log": log_rows},
        {
            "quarantine": land.quarantine_bad_responses(batch.raw),
            "integrity_audit": integrity.warehouse_integrity_audit(
                {**new_tables, "sync_log": tables["sync_log"].unionByName(log_rows)}
            ),
        },
    )
    return report


def commit_version(
    spark: SparkSession,
    warehouse_root: str,
    out_root: str,
    rewritten: dict[str, DataFrame],
    appended_rows: dict[str, DataFrame],
    side_outputs: dict[str, DataFrame],
) -> int:
    """Write the next version of the warehouse into ``out_root`` and commit it.

    Appended tables keep the input warehouse's parts by reference and add
    only their new rows. ``out_root`` may be the input warehouse itself (the
    load then adds a version in place) or a new folder; the input is never
    modified either way.
    """
    if warehouse_root.rstrip("/") != out_root.rstrip("/") and manifest(spark, out_root) is not None:
        raise ValueError(f"{out_root} already holds a different warehouse")
    appended = {name: (table_parts(spark, warehouse_root, name), rows) for name, rows in appended_rows.items()}
    return write_version(spark, out_root, rewritten, appended, side_outputs)


# ---------------------------------------------------------------- run-ordered replay


def login_versions(stored: DataFrame, parsed: DataFrame) -> DataFrame:
    """(id, login, from_run, to_run): the login each id holds from a run until the next change.

    The stored login holds from the start; a run that lists an id sets the
    login of its last listing row. Consecutive runs with the same login
    collapse into one interval, so a login has only as many intervals as
    there were renames onto it.
    """
    start = F.lit(-(2**63)).cast("bigint")
    per_run = parsed.groupBy("id", "run_id").agg(F.max(F.struct("page", "pos", "login")).alias("_l")).select(
        "id", "run_id", F.col("_l.login").alias("login")
    )
    events = stored.select("id", start.alias("run_id"), "login").unionByName(per_run)
    by_id = Window.partitionBy("id").orderBy("run_id")
    changes = events.withColumn("_prev", F.lag("login").over(by_id)).where(
        F.col("_prev").isNull() | ~F.col("login").eqNullSafe(F.col("_prev"))
    )
    return changes.select(
        "id",
        "login",
        F.col("run_id").alias("from_run"),
        F.lead("run_id").over(Window.partitionBy("id").orderBy("run_id")).alias("to_run"),
    )


def attribute_as_of(capped: DataFrame, versions: DataFrame) -> DataFrame:
    """``capped`` plus ``contributor_id``: the largest id holding the author's login at the commit's run."""
    key = ["run_id", "page", "pos"]
    probe = capped.where(F.col("author_login").isNotNull()).select(*key, "author_login")
    v = versions.where(F.col("login").isNotNull())
    cond = (
        (probe["author_login"] == v["login"])
        & (probe["run_id"] >= v["from_run"])
        & (v["to_run"].isNull() | (probe["run_id"] < v["to_run"]))
    )
    matches = probe.join(v, cond).groupBy(*[probe[k] for k in key]).agg(F.max(v["id"]).alias("contributor_id"))
    return capped.join(matches, key, "left")


def replay_landing(
    tables: dict[str, DataFrame], batch: Landing, max_commits: int | None = 1000, materialize: bool = False
) -> BatchResult:
    """The tables as applying each accepted run in run_id order would leave them.

    Each run's time is the fetch time of its repository response.
    """
    runs = batch.run_repo
    repos_in = batch.repositories().join(runs.select("run_id", "run_ts"), "run_id")
    repos = merge.upsert_repositories(tables["repositories"], repos_in, None, with_status=True)
    landed_people = batch.contributors()
    people = merge.upsert_contributors(tables["contributors"], landed_people, with_status=True)
    capped = batch.capped(max_commits)
    versions = login_versions(tables["contributors"].select("id", "login"), landed_people)
    resolved = attribute_as_of(capped, versions)
    firsts = merge.first_landing_per_sha(resolved)
    known = merge.stored_shas(tables["commits"], firsts)
    new_rows = (
        firsts.join(known, "sha", "left_anti")
        .join(runs.select("run_id", "run_ts"), "run_id")
        .withColumnRenamed("run_ts", "inserted_at")
    )
    if materialize:
        new_rows = new_rows.checkpoint()
    new_commits = new_rows.select(*WAREHOUSE["commits"].fieldNames())
    # A touched id new to the summary takes the login it had when first touched,
    # which is the login its earliest inserted commit resolved through.
    first_touch = (
        new_rows.join(capped.select("run_id", "page", "pos", "author_login"), ["run_id", "page", "pos"])
        .where(F.col("contributor_id").isNotNull())
        .groupBy("contributor_id")
        .agg(F.min(F.struct("run_id", "page", "pos", "author_login")).alias("_t"))
        .select(F.col("contributor_id").alias("id"), F.col("_t.author_login").alias("login"))
    )
    summary = derived.refresh_contributor_summary(
        tables["contributor_summary"], first_touch, tables["commits"], new_commits, with_status=True
    )
    langs = merge.upsert_languages(tables["languages"], batch.languages(), with_status=True, by_first_run=True)
    log_rows = merge.append_sync_log(tables["sync_log"], batch.accepted, capped, None, runs)
    statuses = {"repositories": repos, "contributors": people, "languages": langs, "contributor_summary": summary}
    new_tables = {name: df.drop("_status") for name, df in statuses.items()}
    new_tables["commits"] = tables["commits"].unionByName(new_commits)
    new_tables["sync_log"] = tables["sync_log"].unionByName(log_rows)
    return BatchResult(new_tables, statuses, new_rows, log_rows)


def _run_ranges(accepted: DataFrame, runs_per_step: int | None) -> list[int]:
    """The last run of every step but the final one; a list as long as there are steps."""
    runs = accepted.select("run_id").distinct()
    if runs_per_step is None:
        runs_per_step = max(LEAST_RUNS, runs.count() // REBUILD_STEPS + 1)
    placed = consecutive_ids(runs, ["run_id"], 0, "place")
    return sorted(r.run_id for r in placed.where(F.col("place") % runs_per_step == 0).select("run_id").collect())


def rebuild_warehouse_from_landing(
    spark: SparkSession,
    landing_path: str,
    warehouse_root: str,
    out_root: str,
    max_commits: int | None = 1000,
    runs_per_step: int | None = None,
) -> DataFrame:
    """Replay every accepted landed run in run order and write the resulting warehouse to ``out_root``.

    Each step applies the next ``runs_per_step`` runs as one version of the new
    warehouse; by default there are at most ``REBUILD_STEPS`` steps, each but the
    last of at least ``LEAST_RUNS`` runs. A rebuild that was stopped continues after
    the last step it completed when it is started again with the same folders.

    Returns the rows appended to commits: (sha, repo_id, contributor_id,
    inserted_at), inserted_at being the time of the run that stored the row.
    """
    job = f"rebuild from {landing_path}"
    batch = open_landing(spark, landing_path, materialize=True)
    done = last_step(spark, out_root, job)
    if done is None and manifest(spark, out_root) is not None:
        raise ValueError(f"{out_root} already holds a different warehouse")
    given = table_parts(spark, warehouse_root, "commits")
    for last in [*_run_ranges(batch.accepted, runs_per_step), 2**63 - 1]:
        if done is not None and last <= done:
            continue
        begun = done is not None
        root = out_root if begun else warehouse_root
        in_step = (F.col("run_id") > (done if begun else -(2**63))) & (F.col("run_id") <= last)
        part = replace(batch, accepted=batch.accepted.where(in_step))
        result = replay_landing(load_tables(spark, root), part, max_commits, materialize=True)
        new_commits = result.new_commits.select(*WAREHOUSE["commits"].fieldNames())
        write_version(
            spark,
            out_root,
            {name: df.checkpoint().drop("_status") for name, df in result.statuses.items()},
            {
                "commits": (table_parts(spark, root, "commits"), new_commits),
                "sync_log": (table_parts(spark, root, "sync_log"), result.new_sync_log),
            },
            {} if begun else {"quarantine": land.quarantine_bad_responses(batch.raw)},
            step=(job, last),
        )
        done = last
    added = [part for part in table_parts(spark, out_root, "commits") if part not in given]
    return read_parts(spark, "commits", added).select("sha", "repo_id", "contributor_id", "inserted_at")
