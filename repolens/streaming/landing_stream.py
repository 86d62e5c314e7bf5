"""Structured Streaming ingestion of landed API responses.

Landed response files are read as a file stream and handled per micro-batch
with ``foreachBatch``. Each micro-batch becomes one version of a warehouse,
recorded with the stream's name and the batch id: a batch that is replayed after
a stop finds itself recorded and adds nothing.

1. Only the runs that the micro-batch delivered responses for are judged and
   parsed again, over all their landed responses -- a late page or a late
   failure of a run changes that run's answer, and no watermark drops
   responses of any age. The parsed rows are kept per run; the newest batch
   that touched a run holds its current rows.
2. Only commits that these runs list, listed before or that a renamed account
   wrote can have a new answer. They are attributed and compared with what the
   stream has stored; as a rule all of them are new and one part with their
   rows is added. Where late responses change an earlier answer, the
   stream's own parts are written anew.
3. Repositories, contributors and the summary are merged on top of the newest
   version that the stream did not write, so a batch load between two runs of
   the stream counts from then on. Stored commits are counted once per such
   version.

The source warehouse is never modified unless the stream is told to append to it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repolens.operators import derived, merge, reports
from repolens.operators.ids import consecutive_ids
from repolens.schemas import API_RESPONSES, WAREHOUSE
from repolens.session import use_checkpoints
from repolens.sources import landing as land
from repolens.sources.warehouse import (
    last_step,
    load_tables,
    manifest,
    read_parts,
    table_parts,
    write_version,
)

#: What :func:`read_output` returns besides the tables of the warehouse.
OUTPUTS = ("commits_appended", "sync_log_appended", "monthly_commits")


@dataclass
class StreamPaths:
    """Folders of one streaming ingestion: its checkpoint, its state and the warehouse it appends to."""

    checkpoint: str
    root: str
    warehouse: str | None = None

    @property
    def sink(self) -> str:
        """The warehouse that gets a version per micro-batch: by default a new one that refers to the source's parts."""
        return (self.warehouse or f"{self.root}/warehouse").rstrip("/")

    @property
    def job(self) -> str:
        """The name recorded with the stream's versions."""
        return f"stream {self.checkpoint}"

    def state(self, name: str) -> str:
        return f"{self.root}/{name}"


def _stream_parts(spark: SparkSession, paths: StreamPaths, name: str) -> list[str]:
    """Parts of a table that the stream wrote and that no later version by another job has taken over."""
    newest, others = manifest(spark, paths.sink), manifest(spark, paths.sink, not_by=paths.job)
    taken = others[1].get(name, []) if others else []
    parts = newest[1].get(name, []) if newest else []
    return [part for part in parts if part.startswith(f"{paths.sink}/v") and part not in taken]


class _Tables:
    """The warehouse without what the stream added, and the stream's own rows."""

    def __init__(self, spark: SparkSession, source: str, paths: StreamPaths):
        found = manifest(spark, paths.sink, not_by=paths.job) or manifest(spark, source)
        self.version, self.parts = found or (0, {name: table_parts(spark, source, name) for name in WAREHOUSE})
        self.base = {name: read_parts(spark, name, sorted(self.parts.get(name, []))) for name in WAREHOUSE}
        self.own_parts = {name: _stream_parts(spark, paths, name) for name in WAREHOUSE}
        self.own = {name: read_parts(spark, name, parts) for name, parts in self.own_parts.items()}

    def changes(self, name: str, wanted: DataFrame, own: DataFrame) -> Changes:
        """What makes the stream's rows of a table equal ``wanted``, where ``own`` are those it may differ from.

        A row keeps the time of the micro-batch that first wrote it (its last
        column for commits, ``synced_at`` for the log).
        """
        wanted = wanted.checkpoint()
        if not self.own_parts[name]:
            return Changes([], wanted, wanted)
        key, stamp = {"commits": ("sha", "inserted_at"), "sync_log": ("id", "synced_at")}[name]
        values = F.struct(*[c for c in wanted.columns if c not in (key, stamp)])
        now = wanted.select(key, values.alias("_now"))
        same = own.select(key, values.alias("_was")).join(now, key).where(F.col("_was").eqNullSafe(F.col("_now")))
        stale = own.select(key, stamp).join(same, key, "left_anti").checkpoint()
        fresh = wanted.join(own, key, "left_anti").checkpoint()
        if stale.isEmpty():
            return Changes(self.own_parts[name], fresh, fresh)
        replaced = wanted.drop(stamp).join(stale, key).select(*wanted.columns)
        rest = self.own[name].join(stale, key, "left_anti")
        return Changes([], rest.unionByName(replaced).unionByName(fresh).checkpoint(), fresh)


class Changes(NamedTuple):
    """The stream's parts to keep, the rows to write beside them, and those of them that are new."""

    kept: list[str]
    rows: DataFrame
    fresh: DataFrame


def read_output(spark: SparkSession, paths: StreamPaths, name: str) -> DataFrame | None:
    """A table of the stream's warehouse or one of ``OUTPUTS``; None before the first micro-batch."""
    batch_id = last_step(spark, paths.sink, paths.job)
    if batch_id is None:
        return None
    if name == "monthly_commits":
        return spark.read.parquet(f"{paths.state(name)}/batch_id={batch_id}")
    if name in OUTPUTS:
        table = name.removesuffix("_appended")
        return read_parts(spark, table, _stream_parts(spark, paths, table))
    return load_tables(spark, paths.sink, [name])[name]


def _read_if_there(spark: SparkSession, schema: str, path: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def _once(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """What ``build`` gives, kept at ``path``; a mark is written last, so an interrupted write is redone."""
    if _read_if_there(spark, "done boolean", f"{path}-done").isEmpty():
        build().write.mode("overwrite").parquet(path)
        spark.createDataFrame([(True,)], "done boolean").write.mode("overwrite").parquet(f"{path}-done")
    return spark.read.parquet(path)


class _BatchWriter:
    """The foreachBatch function: keeps the warehouse equal to a batch load of everything landed."""

    def __init__(self, source: str, paths: StreamPaths, max_commits: int | None):
        self.source, self.paths, self.max_commits = source, paths, max_commits

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, paths = batch.sparkSession, self.paths
        use_checkpoints(spark)
        done = last_step(spark, paths.sink, paths.job)
        if done is not None and batch_id <= done:
            return
        ts = F.lit(datetime.now(timezone.utc).replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp")
        tables = _Tables(spark, self.source, paths)
        runs = self._parse_touched_runs(batch, batch_id, ts)

        people = merge.upsert_contributors(tables.base["contributors"], runs["contributors"]).checkpoint()
        commits = self._commit_changes(tables, runs["capped"], people, batch_id, ts)
        log = self._log_changes(spark, tables, runs["log"], batch_id)
        own = read_parts(spark, "commits", commits.kept).unionByName(commits.rows)

        state = paths.state(f"stored/version={tables.version}")
        counts = _once(spark, f"{state}/counts", lambda: derived.commit_counts(tables.base["commits"]))
        pairs = _once(spark, f"{state}/pairs", lambda: reports.monthly_pairs(tables.base["commits"]))
        summary = derived.refresh_summary_from_counts(tables.base["contributor_summary"], people, counts, own)
        monthly = reports.monthly_from_pairs(pairs.unionByName(reports.monthly_pairs(own)))
        monthly.write.mode("overwrite").parquet(f"{paths.state('monthly_commits')}/batch_id={batch_id}")

        write_version(
            spark,
            paths.sink,
            {
                "repositories": self._repositories(tables, runs["repositories"], commits.fresh, ts),
                "contributors": people,
                "contributor_summary": summary,
            },
            {
                "commits": ([*tables.parts.get("commits", []), *commits.kept], commits.rows),
                "sync_log": ([*tables.parts.get("sync_log", []), *log.kept], log.rows),
                "languages": (tables.parts.get("languages", []), None),
            },
            step=(paths.job, batch_id),
        )

    def _parse_touched_runs(self, batch: DataFrame, batch_id: int, ts) -> dict[str, DataFrame]:
        """Judge and parse the runs that this micro-batch brings responses of; returns the rows of all runs."""
        spark, landed = batch.sparkSession, self.paths.state("landed")
        batch.write.mode("overwrite").parquet(f"{landed}/batch_id={batch_id}")
        schema = T.StructType([*API_RESPONSES.fields, T.StructField("batch_id", T.LongType())])
        responses = spark.read.schema(schema).parquet(landed).where(F.col("batch_id") <= batch_id)
        touched = responses.where(F.col("batch_id") == batch_id).select("run_id").distinct()
        mine = responses.drop("batch_id").join(touched, "run_id", "left_semi")
        judged = land.judge_pages(land.drop_superseded_rate_limits(mine)).drop("_v").checkpoint()
        accepted = judged.where(F.col("accepted") & F.col("run_ok")).select(*land.ACCEPTED_COLUMNS, "run_repo_id")
        capped = merge.cap_commits(land.parse_commits(accepted), self.max_commits)
        run_repo = accepted.where(F.col("endpoint") == "repository").select("run_id", F.col("run_repo_id").alias("repo_id"))
        parsed = {
            "capped": capped,
            "contributors": land.parse_contributors(accepted),
            "repositories": land.parse_repositories(accepted),
            "log": merge.sync_log_rows(accepted, capped, ts, run_repo),
        }
        touched.write.mode("overwrite").parquet(f"{self.paths.state('runs')}/touched/batch_id={batch_id}")
        for name, rows in parsed.items():
            rows.write.mode("overwrite").parquet(f"{self.paths.state('runs')}/{name}/batch_id={batch_id}")
        return {name: self._runs(spark, name, rows.schema, batch_id) for name, rows in parsed.items()}

    def _runs(self, spark: SparkSession, name: str, schema: T.StructType, batch_id: int) -> DataFrame:
        """The parsed rows of every run as of a micro-batch: those of the newest one that touched the run."""
        folder, by_batch = self.paths.state("runs"), T.StructField("batch_id", T.LongType())
        touched = spark.read.schema("run_id bigint, batch_id bigint").parquet(f"{folder}/touched")
        newest = touched.where(F.col("batch_id") <= batch_id).groupBy("run_id").agg(F.max("batch_id").alias("batch_id"))
        rows = spark.read.schema(T.StructType([*schema.fields, by_batch])).parquet(f"{folder}/{name}")
        return rows.join(newest, ["run_id", "batch_id"], "left_semi").drop("batch_id")

    def _commit_changes(self, tables: _Tables, capped: DataFrame, people: DataFrame, batch_id: int, ts) -> Changes:
        spark = capped.sparkSession
        touched = spark.read.parquet(f"{self.paths.state('runs')}/touched/batch_id={batch_id}")
        shas = capped.join(touched, "run_id", "left_semi").select("sha")
        if tables.own_parts["commits"]:
            shas = shas.union(self._reopened(tables, capped, touched, people, batch_id))
        shas = shas.distinct().checkpoint()

        firsts = merge.first_landing_per_sha(merge.attribute_commits(capped.join(shas, "sha", "left_semi"), people))
        stored = merge.stored_shas(tables.base["commits"], shas)
        wanted = firsts.join(stored, "sha", "left_anti").withColumn("inserted_at", ts)
        wanted = wanted.select(*WAREHOUSE["commits"].fieldNames())
        return tables.changes("commits", wanted, tables.own["commits"].join(shas, "sha", "left_semi"))

    def _reopened(
        self, tables: _Tables, capped: DataFrame, touched: DataFrame, people: DataFrame, batch_id: int
    ) -> DataFrame:
        """Commits of earlier micro-batches whose answer may differ now: their run or their author's login changed."""
        before = self._runs(capped.sparkSession, "capped", capped.schema, batch_id - 1)
        no_longer = before.join(touched, "run_id", "left_semi").select("sha")
        was, now = merge.login_lookup(tables.own["contributors"]), merge.login_lookup(people)
        moved = was.unionByName(now).join(was.join(now, ["login", "contributor_id"]), "login", "left_anti")
        renamed = before.join(moved, before["author_login"] == moved["login"], "left_semi").select("sha")
        return no_longer.union(renamed)

    def _log_changes(self, spark: SparkSession, tables: _Tables, log: DataFrame, batch_id: int) -> Changes:
        """A run keeps the id and the time it was first logged with."""
        folder = self.paths.state("log_ids")
        given = _read_if_there(spark, "run_id bigint, id bigint, synced_at timestamp, batch_id bigint", folder)
        given = given.where(F.col("batch_id") < batch_id).drop("batch_id").checkpoint()
        top = F.coalesce(tables.base["sync_log"].agg(F.max("id")).scalar(), F.lit(0))
        top = F.greatest(top, F.coalesce(given.agg(F.max("id")).scalar(), F.lit(0)))
        new = consecutive_ids(log.join(given, "run_id", "left_anti"), ["run_id"], top).select(*given.columns).checkpoint()
        new.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
        wanted = log.drop("synced_at").join(given.unionByName(new), "run_id").select(*WAREHOUSE["sync_log"].fieldNames())
        return tables.changes("sync_log", wanted.join(tables.base["sync_log"], "id", "left_anti"), tables.own["sync_log"])

    def _repositories(self, tables: _Tables, snapshots: DataFrame, gained: DataFrame, ts) -> DataFrame:
        """The repositories table; rows whose values did not change keep the time they were last changed."""
        merged = merge.upsert_repositories(tables.base["repositories"], snapshots, ts)
        values = F.struct(*[c for c in WAREHOUSE["repositories"].fieldNames() if c != "last_synced_at"])
        before = tables.own["repositories"].select("id", values.alias("_was"), F.col("last_synced_at").alias("_then"))
        kept = F.when(values.eqNullSafe(F.col("_was")), F.col("_then")).otherwise(F.col("last_synced_at"))
        merged = merged.join(before, "id", "left").withColumn("last_synced_at", kept).drop("_was", "_then")
        return derived.touch_last_synced(merged, gained, ts)


def start_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    warehouse_root: str,
    paths: StreamPaths,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    max_commits: int | None = 1000,
):
    """Start the ingestion stream; returns the StreamingQuery.

    ``available_now`` processes every file present and stops (a scheduled
    run); otherwise the stream keeps running and picks up new files.
    ``max_commits`` limits the commits taken from each run; None takes all.
    """
    use_checkpoints(spark)
    reader = spark.readStream.schema(API_RESPONSES).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.parquet(landing_dir)
        .writeStream.foreachBatch(_BatchWriter(warehouse_root, paths, max_commits))
        .option("checkpointLocation", paths.checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_landing_stream(spark: SparkSession, landing_dir: str, warehouse_root: str, paths: StreamPaths, **kw) -> None:
    """Run the stream over the files present now and wait until it has consumed them."""
    query = start_landing_stream(spark, landing_dir, warehouse_root, paths, available_now=True, **kw)
    query.awaitTermination()
