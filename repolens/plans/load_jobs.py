"""Load-step jobs over a folder holding the landed responses and the warehouse tables.

Every job has the form ``job(spark, root, ...) -> DataFrame`` where ``root``
holds ``api_responses.parquet`` next to the six warehouse tables. Steps that
produce a table write it to ``out_root`` (a fresh folder under the cluster's
checkpoint folder when not given) and return what they wrote, read back.
Landing-level results are computed over the whole landing as one batch with
run time ``run_ts`` (2027-01-01 00:00:00 UTC by default).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.operators import admission, completion, derived, erasure, integrity, merge, monitoring, people, projects, rewrites
from repolens.plans.sync import DEFAULT_RUN_TS, Landing, open_landing, rebuild_warehouse_from_landing
from repolens.plans.sync import sync_landed_runs as _sync_landed_runs
from repolens.schemas import WAREHOUSE
from repolens.session import scratch_path, use_checkpoints
from repolens.sources import landing as land
from repolens.sources.warehouse import (
    load_tables,
    manifest,
    scan_table,
    store_table,
    table_parts,
    table_path,
    write_table,
    write_version,
)


def _landing(spark: SparkSession, root: str) -> Landing:
    """The judged landing, checkpointed once so every branch of a job reads it without re-parsing."""
    return open_landing(spark, table_path(root, "api_responses"), materialize=True)


def _out(spark: SparkSession, out_root: str | None, label: str) -> str:
    return out_root or scratch_path(spark, label)


# ---------------------------------------------------------------- landing


def read_responses(spark: SparkSession, root: str) -> DataFrame:
    use_checkpoints(spark)
    return land.read_responses(spark, table_path(root, "api_responses"))


def accepted_pages(spark: SparkSession, root: str) -> DataFrame:
    return land.accepted_pages(read_responses(spark, root))


def quarantine_bad_responses(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    use_checkpoints(spark)
    out = _out(spark, out_root, "quarantine")
    raw = spark.read.schema(land.API_RESPONSES).parquet(table_path(root, "api_responses"))
    land.quarantine_bad_responses(raw).write.mode("overwrite").parquet(f"{out}/quarantine.parquet")
    return spark.read.parquet(f"{out}/quarantine.parquet")


def _endpoint(spark: SparkSession, root: str, name: str) -> Landing:
    """The landing as far as one endpoint's rows depend on it: repository responses decide whether a run counts."""
    return open_landing(spark, table_path(root, "api_responses"), endpoints=sorted({"repository", name}))


def parse_repositories(spark: SparkSession, root: str) -> DataFrame:
    return _endpoint(spark, root, "repository").repositories()


def parse_contributors(spark: SparkSession, root: str) -> DataFrame:
    return _endpoint(spark, root, "contributors").contributors()


def parse_commits(spark: SparkSession, root: str) -> DataFrame:
    return _endpoint(spark, root, "commits").commits()


def parse_languages(spark: SparkSession, root: str) -> DataFrame:
    return _endpoint(spark, root, "languages").languages()


def cap_commits(spark: SparkSession, root: str, max_commits: int = 1000) -> DataFrame:
    return _landing(spark, root).capped(max_commits)


def _merged_contributors(spark: SparkSession, root: str, batch: Landing) -> DataFrame:
    """Contributors merged with the whole landing, checkpointed: several branches read them."""
    return merge.upsert_contributors(scan_table(spark, root, "contributors"), batch.contributors()).checkpoint()


def resolve_authors(spark: SparkSession, root: str) -> DataFrame:
    batch = _landing(spark, root)
    return merge.resolve_authors(batch.capped(), _merged_contributors(spark, root, batch))


def _resolved(spark: SparkSession, root: str, batch: Landing) -> DataFrame:
    return merge.attribute_commits(batch.capped(), _merged_contributors(spark, root, batch))


def _new_commit_rows(spark: SparkSession, root: str, batch: Landing, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    return merge.insert_new_commits(scan_table(spark, root, "commits"), _resolved(spark, root, batch), run_ts)


# ---------------------------------------------------------------- merges


def upsert_repositories(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    batch = _landing(spark, root)
    merged = merge.upsert_repositories(scan_table(spark, root, "repositories"), batch.repositories(), DEFAULT_RUN_TS)
    return store_table(spark, merged, _out(spark, out_root, "repositories"), "repositories")


def upsert_contributors(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    merged = _merged_contributors(spark, root, _landing(spark, root))
    return store_table(spark, merged, _out(spark, out_root, "contributors"), "contributors")


def insert_new_commits(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Rows to append to commits; written (appended) to ``out_root``'s commits table."""
    rows = _new_commit_rows(spark, root, _landing(spark, root))
    return store_table(spark, rows, _out(spark, out_root, "commits"), "commits", mode="append")


def upsert_languages(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    merged = merge.upsert_languages(scan_table(spark, root, "languages"), _landing(spark, root).languages())
    return store_table(spark, merged, _out(spark, out_root, "languages"), "languages")


def append_sync_log(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    batch = _landing(spark, root)
    rows = merge.append_sync_log(
        scan_table(spark, root, "sync_log"), batch.accepted, batch.capped(), DEFAULT_RUN_TS, batch.run_repo
    )
    return store_table(spark, rows, _out(spark, out_root, "sync_log"), "sync_log", mode="append")


def touch_last_synced(spark: SparkSession, root: str) -> DataFrame:
    batch = _landing(spark, root)
    repos = merge.upsert_repositories(scan_table(spark, root, "repositories"), batch.repositories(), DEFAULT_RUN_TS)
    firsts = merge.first_landing_per_sha(batch.capped(), ["repo_id"])
    new = firsts.join(merge.stored_shas(scan_table(spark, root, "commits"), firsts), "sha", "left_anti")
    return derived.touch_last_synced(repos, new, DEFAULT_RUN_TS)


def refresh_contributor_summary(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    batch = _landing(spark, root)
    people = _merged_contributors(spark, root, batch)
    new_rows = merge.insert_new_commits(
        scan_table(spark, root, "commits"), merge.attribute_commits(batch.capped(), people), DEFAULT_RUN_TS
    ).checkpoint()
    summary = derived.refresh_contributor_summary(
        scan_table(spark, root, "contributor_summary"), people, scan_table(spark, root, "commits"), new_rows
    )
    return store_table(spark, summary, _out(spark, out_root, "summary"), "contributor_summary")


def backfill_contributor_summary(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    t = load_tables(spark, root, ["contributor_summary", "contributors", "commits"])
    summary = derived.backfill_contributor_summary(t["contributor_summary"], t["contributors"], t["commits"])
    return store_table(spark, summary, _out(spark, out_root, "summary"), "contributor_summary")


def sync_run_report(spark: SparkSession, root: str) -> DataFrame:
    batch = _landing(spark, root)
    people = _merged_contributors(spark, root, batch)
    capped = batch.capped()
    resolved = merge.attribute_commits(capped, people)
    firsts = merge.first_landing_per_sha(resolved)
    known = merge.stored_shas(scan_table(spark, root, "commits"), firsts)
    new_rows = firsts.join(known, "sha", "left_anti")
    return monitoring.sync_run_report(batch.raw, batch.judged, capped, resolved, new_rows)


def shared_history_commits(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.shared_history_commits(scan_table(spark, root, "commits"), _landing(spark, root).capped())


def unresolved_author_logins(spark: SparkSession, root: str) -> DataFrame:
    batch = _landing(spark, root)
    people = _merged_contributors(spark, root, batch)
    return monitoring.unresolved_author_logins(merge.attribute_commits(batch.capped(), people), people)


# ---------------------------------------------------------------- whole-warehouse jobs


def sync_landed_runs(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    out = _out(spark, out_root, "warehouse")
    return _sync_landed_runs(spark, table_path(root, "api_responses"), root, out, DEFAULT_RUN_TS)


def load_capped_commits(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Append the landed commits that the cap per run kept out, and return them.

    ``warehouse`` is the one that the landing at ``root`` was loaded into; by
    default the landing is first loaded into a new one. The new version also
    holds ``commits_cut``, how many rows the cap had cut per run.
    """
    if warehouse is None:
        warehouse = scratch_path(spark, "warehouse")
        sync_landed_runs(spark, root, warehouse)
    listed = _landing(spark, root).commits()
    t = load_tables(spark, warehouse)
    attributed = merge.attribute_commits(listed, t["contributors"])
    rows = merge.insert_new_commits(t["commits"], attributed, DEFAULT_RUN_TS).checkpoint()
    summary = derived.refresh_contributor_summary(t["contributor_summary"], t["contributors"], t["commits"], rows)
    write_version(
        spark,
        warehouse,
        {
            "repositories": derived.touch_last_synced(t["repositories"], rows, DEFAULT_RUN_TS),
            "contributor_summary": summary,
        },
        {"commits": (table_parts(spark, warehouse, "commits"), rows)},
        {"commits_cut": merge.commits_cut_by_cap(listed)},
    )
    return rows


def store_committer_dates(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Add the committer dates of landed commits to the stored ones; returns the new table."""
    landed = land.parse_committer_dates(_landing(spark, root).accepted)
    dates = completion.merge_committer_dates(scan_table(spark, root, "committer_dates"), landed)
    return store_table(spark, dates, _out(spark, out_root, "committer-dates"), "committer_dates")


def reattribute_commits(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Attribute stored and newly landed commits by e-mail address, write them, and return what was found."""
    batch = _landing(spark, root)
    people = _merged_contributors(spark, root, batch)
    stored = scan_table(spark, root, "commits")
    new = merge.insert_new_commits(stored, merge.attribute_commits(batch.capped(), people), DEFAULT_RUN_TS).checkpoint()
    commits = stored.unionByName(new)
    found = completion.authors_by_email(commits, people).checkpoint()
    owners = found.select("sha", F.col("contributor_id").alias("_found"))
    attributed = commits.join(owners, "sha", "left").withColumn("contributor_id", F.coalesce("contributor_id", "_found"))
    # New commits refer to accounts that the same landing brought, so both tables change together.
    _write_all(spark, {"contributors": people, "commits": attributed}, _out(spark, out_root, "commits"), ["contributors", "commits"])
    return found


def repository_history(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the versions of every landed repository's metadata and return them."""
    batch = _landing(spark, root)
    fetched = batch.run_repo.select("run_id", F.col("run_ts").alias("fetched_at"))
    path = table_path(_out(spark, out_root, "history"), "repository_history")
    projects.repository_history(batch.repositories().join(fetched, "run_id")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def fork_families(spark: SparkSession, root: str) -> DataFrame:
    """Families of repositories that share stored or landed commits."""
    return projects.fork_families(scan_table(spark, root, "commits"), _landing(spark, root).commits())


def import_warehouse(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Load existing tables into a new warehouse that keeps every rule of the schema.

    The version also holds ``refused``: the rows set aside, each with the rule it broke.
    """
    use_checkpoints(spark)
    tables = {}
    for name in WAREHOUSE:  # read as stored: a column that is missing altogether gets its default
        parts = table_parts(spark, root, name)
        tables[name] = spark.read.parquet(*parts) if parts else scan_table(spark, root, name)
    loaded, refused, report = admission.admit_tables(tables, DEFAULT_RUN_TS)
    write_version(spark, _out(spark, out_root, "import"), loaded, side_outputs={"refused": refused})
    return report


def commit_date_gaps(spark: SparkSession, root: str) -> DataFrame:
    """How long each repository's commits wait between being written and being applied."""
    use_checkpoints(spark)
    return completion.commit_date_gaps(scan_table(spark, root, "commits"), scan_table(spark, root, "committer_dates"))


def repair_commit_dates(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the commits with their impossible author dates replaced, and return what changed."""
    use_checkpoints(spark)
    commits = scan_table(spark, root, "commits")
    changed = completion.repaired_dates(commits, scan_table(spark, root, "committer_dates")).checkpoint()
    new = changed.select("sha", "new_date", F.lit(True).alias("_changed"))
    date = F.when(F.col("_changed"), F.col("new_date")).otherwise(F.col("committed_at"))
    repaired = commits.join(new, "sha", "left").withColumn("committed_at", date)
    store_table(spark, repaired, _out(spark, out_root, "commits"), "commits")
    return changed


def resolve_people(spark: SparkSession, root: str) -> DataFrame:
    """Accounts and e-mail addresses by the person they belong to."""
    use_checkpoints(spark)
    return people.resolve_people(scan_table(spark, root, "commits"))


def related_repositories(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The repositories whose people overlap most with those of each repository."""
    use_checkpoints(spark)
    return people.related_repositories(scan_table(spark, root, "contributors"), scan_table(spark, root, "commits"), n)


def rebuild_warehouse(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    out = _out(spark, out_root, "rebuild")
    return rebuild_warehouse_from_landing(spark, table_path(root, "api_responses"), root, out)


def repair_duplicate_commits(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    use_checkpoints(spark)
    repaired = integrity.repair_duplicate_commits(scan_table(spark, root, "commits"))
    return store_table(spark, repaired, _out(spark, out_root, "commits"), "commits")


def _write_all(
    spark: SparkSession, tables: dict[str, DataFrame], out: str, names: list[str], side_outputs: dict[str, DataFrame] | None = None
) -> None:
    """Write several tables; a loaded warehouse gets them together as its next version, or none of them.

    ``side_outputs`` are not warehouse tables; they lie in the same folder as the tables written.
    """
    if manifest(spark, out) is not None:
        write_version(spark, out, {name: tables[name] for name in names}, side_outputs=side_outputs)
        return
    for name, df in (side_outputs or {}).items():
        df.write.mode("overwrite").parquet(table_path(out, name))
    for name in names:
        write_table(tables[name], out, name)


def delete_repositories(
    spark: SparkSession, root: str, ids=(48213907,), out_root: str | None = None
) -> DataFrame:
    use_checkpoints(spark)
    tables = load_tables(spark, root)
    new, report = integrity.delete_repositories(tables, list(ids))
    report = report.checkpoint()
    _write_all(spark, new, _out(spark, out_root, "delete-repos"), ["repositories", "commits", "languages", "sync_log"])
    return report


def _without_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """The contributor ids that have no row in the maintained summary."""
    counted = tables["contributor_summary"].select(F.col("contributor_id").alias("id"))
    return tables["contributors"].select("id").join(counted, "id", "left_anti")


def delete_contributors(spark: SparkSession, root: str, ids: DataFrame | None = None, out_root: str | None = None) -> DataFrame:
    """Delete the given contributors (default: every id without a summary row)."""
    use_checkpoints(spark)
    tables = load_tables(spark, root)
    new, report = integrity.delete_contributors(tables, _without_summary(tables) if ids is None else ids)
    report = report.checkpoint()
    _write_all(spark, new, _out(spark, out_root, "delete-contributors"), ["contributors", "commits"])
    return report


def erase_people(spark: SparkSession, root: str, ids: DataFrame | None = None, out_root: str | None = None) -> DataFrame:
    """Erase the people with the contributor ``id`` given (default: every id without a summary row); returns the new commits.

    Besides the tables it writes ``api_responses``, the landing without these
    people, to load from in future. The old landing and earlier versions of the
    warehouse still name them until they are removed.
    """
    use_checkpoints(spark)
    t = load_tables(spark, root, ["contributors", "commits", "contributor_summary"])
    responses = scan_table(spark, root, "api_responses")
    ids = (_without_summary(t) if ids is None else ids.select("id").distinct()).checkpoint()
    known = erasure.identities_of(ids, t["contributors"], t["commits"], responses).checkpoint()
    summary_ids = ids.select(F.col("id").alias("contributor_id"))
    new = {
        "contributors": t["contributors"].join(ids, "id", "left_anti"),
        "contributor_summary": t["contributor_summary"].join(summary_ids, "contributor_id", "left_anti"),
        "commits": erasure.erase_from_commits(t["commits"], known),
    }
    out = _out(spark, out_root, "erase-people")
    _write_all(spark, new, out, list(new), {"api_responses": erasure.erase_from_responses(responses, known)})
    return scan_table(spark, out, "commits")


def prune_rewritten_history(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Take out stored commits that their repository's history no longer contains, and return which.

    Those that another repository's history has are stored under that one.
    ``pruned_commits`` keeps all of them as they were, with the run that showed it.
    """
    batch = open_landing(spark, table_path(root, "api_responses"), materialize=True, endpoints=["commits", "repository"])
    commits = scan_table(spark, root, "commits")
    listings = rewrites.complete_listings(batch.judged).checkpoint()
    gone = rewrites.rewritten_commits(commits, batch.commits().select("run_id", "repo_id", "sha"), listings).checkpoint()
    found = gone.select("sha", "run_id", "moved_to").hint("merge")  # may be as many as the commits stored
    kept = commits.join(found, "sha", "left").where("run_id IS NULL OR moved_to IS NOT NULL")
    kept = kept.withColumn("repo_id", F.coalesce("moved_to", "repo_id"))
    taken = commits.join(found, "sha").dropDuplicates(["sha"])
    _write_all(spark, {"commits": kept}, _out(spark, out_root, "prune"), ["commits"], {"pruned_commits": taken})
    return gone


def check_columns(spark: SparkSession, root: str) -> DataFrame:
    use_checkpoints(spark)
    return integrity.check_columns(load_tables(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    use_checkpoints(spark)
    return integrity.check_unique(load_tables(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    use_checkpoints(spark)
    return integrity.check_foreign_keys(load_tables(spark, root))


def warehouse_integrity_audit(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    use_checkpoints(spark)
    out = _out(spark, out_root, "audit")
    integrity.warehouse_integrity_audit(load_tables(spark, root)).write.mode("overwrite").parquet(
        f"{out}/integrity_audit.parquet"
    )
    return spark.read.parquet(f"{out}/integrity_audit.parquet")


def summary_drift_audit(spark: SparkSession, root: str) -> DataFrame:
    use_checkpoints(spark)
    t = load_tables(spark, root, ["contributor_summary", "contributors", "commits"])
    return integrity.summary_drift_audit(t["contributor_summary"], t["contributors"], t["commits"])
