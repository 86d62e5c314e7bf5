"""Streaming jobs over a folder holding the landed responses and the warehouse tables.

Each job runs the landing stream over the responses present (a scheduled
``availableNow`` run), then returns one of the tables it maintains. The
stream's checkpoint and outputs live under ``out_root`` (a fresh folder
under the cluster's checkpoint folder when not given); running again with
the same ``out_root`` resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repolens.schemas import WAREHOUSE
from repolens.session import scratch_path
from repolens.sources.warehouse import table_path
from repolens.streaming.landing_stream import StreamPaths, read_output, run_landing_stream


def run(spark: SparkSession, root: str, out_root: str | None = None, **kw) -> StreamPaths:
    """Stream ``root``'s landed responses against ``root``'s warehouse into ``out_root``."""
    out = out_root or scratch_path(spark, "stream")
    paths = StreamPaths(checkpoint=f"{out}/_checkpoint", root=out)
    folder, name = table_path(root, "api_responses").rsplit("/", 1)
    # A plain path must be a folder to a stream; as a pattern it may also be a single file.
    run_landing_stream(spark, f"{folder}/{{{name}}}", root, paths, file_glob="*", **kw)
    return paths


def _latest(spark: SparkSession, paths: StreamPaths, name: str) -> DataFrame:
    out = read_output(spark, paths, name)
    if out is None:
        raise RuntimeError("the stream has not completed a micro-batch")
    return out


def stream_commit_sync(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The commits the stream appended (one row per sha)."""
    paths = run(spark, root, out_root)
    return _latest(spark, paths, "commits_appended").select(*WAREHOUSE["commits"].fieldNames())


def stream_contributor_summary(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    paths = run(spark, root, out_root)
    return _latest(spark, paths, "contributor_summary").select(*WAREHOUSE["contributor_summary"].fieldNames())


def stream_monthly_commits(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    paths = run(spark, root, out_root)
    return _latest(spark, paths, "monthly_commits")


def stream_repository_upserts(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    paths = run(spark, root, out_root)
    return _latest(spark, paths, "repositories").select(*WAREHOUSE["repositories"].fieldNames())


def stream_sync_log(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    paths = run(spark, root, out_root)
    return _latest(spark, paths, "sync_log_appended").select(*WAREHOUSE["sync_log"].fieldNames())
