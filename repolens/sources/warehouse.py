"""Reading and writing the warehouse tables.

A warehouse is a folder. In its plain form it holds one Parquet dataset per
table, named ``<table>.parquet`` (a single file or a folder of part files).
A warehouse written by a load also holds ``_manifest``: one row per
(version, table, path) listing the Parquet parts that make up each table at
that version. Readers take the newest version, so a load becomes visible
all at once when its manifest rows are written, which is its last write; a
load that fails earlier leaves every table exactly as it was. A job that works
in steps records its name and the step with each version, so that it knows
after a stop which steps are already in the tables.

Append-only tables (``commits``, ``sync_log``) carry their earlier parts
forward by reference, wherever they live, and add one part per load, so a
load writes only its new rows, never a copy of the commit history. Merged
tables (``repositories``, ``contributors``, ``languages``,
``contributor_summary``) are rewritten per version.

Tables are read with their declared schema, so a missing column fails loudly
instead of being inferred, and a missing table reads as empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.schemas import ALL_TABLES, WAREHOUSE

MANIFEST = "_manifest"
MANIFEST_SCHEMA = "version bigint, table string, path string, job string, step bigint"

#: Sort order inside written files, so that row-group statistics prune
#: range and key filters (commits by repository and date).
LAYOUT = {"commits": ["repo_id", "committed_at"], "languages": ["repo_id"]}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _missing(err: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(err)


def _manifest_rows(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(MANIFEST_SCHEMA).json(f"{root.rstrip('/')}/{MANIFEST}")
    except AnalysisException as err:
        if not _missing(err):
            raise
        return None


def manifest(spark: SparkSession, root: str, not_by: str | None = None) -> tuple[int, dict[str, list[str]]] | None:
    """(version, {table: part paths}) of the newest committed version, or None for a plain folder.

    ``not_by`` leaves out the versions that a job of that name wrote.
    """
    rows = _manifest_rows(spark, root)
    if rows is None:
        return None
    if not_by is not None:
        rows = rows.where(~F.col("job").eqNullSafe(not_by))
    latest = rows.agg(F.max("version")).first()[0]
    if latest is None:
        return None
    parts: dict[str, list[str]] = {}
    for r in rows.where(F.col("version") == latest).collect():
        parts.setdefault(r["table"], [])
        if r["path"]:
            parts[r["table"]].append(r["path"])
    return latest, parts


def last_step(spark: SparkSession, root: str, job: str) -> int | None:
    """The last step that ``job`` recorded with a version of the warehouse at ``root``; None if it has none."""
    rows = _manifest_rows(spark, root)
    return None if rows is None else rows.where(F.col("job") == job).agg(F.max("step")).first()[0]


def table_parts(spark: SparkSession, root: str, name: str) -> list[str]:
    """The Parquet paths that make up table ``name`` in the warehouse at ``root``."""
    current = manifest(spark, root)
    if current is not None:
        return sorted(current[1].get(name, []))
    path = table_path(root, name)
    try:
        spark.read.schema(ALL_TABLES[name]).parquet(path)
    except AnalysisException as err:
        if not _missing(err):
            raise
        return []
    return [path]


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema; an absent table reads as empty."""
    current = manifest(spark, root)
    if current is not None:
        return read_parts(spark, name, sorted(current[1].get(name, [])))
    try:
        return read_parts(spark, name, [table_path(root, name)])
    except AnalysisException as err:
        if not _missing(err):
            raise
        return read_parts(spark, name, [])


def read_parts(spark: SparkSession, name: str, parts: list[str]) -> DataFrame:
    """The rows of some Parquet parts of table ``name``, with its declared columns and types."""
    schema = ALL_TABLES[name]
    if not parts:
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(*parts)
    # Parquet files may store a column as nullable even where the schema says
    # otherwise; keep the declared column order and types.
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_tables(spark: SparkSession, root: str, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """Read the warehouse tables (all six by default) from ``root``, all at the same version."""
    current = manifest(spark, root)
    out = {}
    for n in names or WAREHOUSE:
        if current is None:
            out[n] = scan_table(spark, root, n)
        else:
            out[n] = read_parts(spark, n, sorted(current[1].get(n, [])))
    return out


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project ``df`` to the declared columns and types of table ``name``."""
    schema = ALL_TABLES[name]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_table(df: DataFrame, root: str, name: str, mode: str = "overwrite", sort_by: list[str] | None = None) -> str:
    """Write one table as Parquet under ``root`` and return its path."""
    out = conform(df, name)
    sort_by = sort_by if sort_by is not None else LAYOUT.get(name)
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    path = table_path(root, name)
    out.write.mode(mode).parquet(path)
    return path


def write_version(
    spark: SparkSession,
    root: str,
    rewritten: Mapping[str, DataFrame],
    appended: Mapping[str, tuple[list[str], DataFrame | None]] | None = None,
    side_outputs: Mapping[str, DataFrame] | None = None,
    step: tuple[str, int] | None = None,
) -> int:
    """Write a new warehouse version under ``root`` and commit it by writing its manifest rows.

    ``rewritten`` tables are written whole; ``appended`` maps a table to
    (earlier part paths, new rows or None) and only the new rows are written. Tables
    not named keep the parts of the previous version at ``root``.
    ``side_outputs`` (reports that are not warehouse tables, such as the
    quarantine) are written into the version's folder first. ``step`` names the
    job and the step that the version completes. Returns the new version number. One writer per warehouse folder at a time.
    """
    current = manifest(spark, root)
    version = (current[0] if current else 0) + 1
    parts: dict[str, list[str]] = dict(current[1]) if current else {}
    folder = version_folder(root, version)
    for name, df in (side_outputs or {}).items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    for name, df in rewritten.items():
        parts[name] = [write_table(df, folder, name)]
    for name, (earlier, rows) in (appended or {}).items():
        parts[name] = [*earlier] if rows is None else [*earlier, write_table(rows, folder, name)]
    done = step or (None, None)
    rows = [(version, name, p, *done) for name, paths in sorted(parts.items()) for p in paths or [None]]
    spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("overwrite").json(
        f"{root.rstrip('/')}/{MANIFEST}/version={version}"
    )
    return version


def version_folder(root: str, version: int) -> str:
    """Folder holding the files a version wrote."""
    return f"{root.rstrip('/')}/v{version:06d}"


def is_committed(spark: SparkSession, root: str) -> bool:
    """True when ``root`` holds at least one completely written warehouse version."""
    return manifest(spark, root) is not None


def store_table(spark: SparkSession, df: DataFrame, out_root: str, name: str, mode: str = "overwrite") -> DataFrame:
    """Write a table and read back what was written; a loaded warehouse gets it as its next version."""
    current = manifest(spark, out_root)
    if current is None:
        write_table(df, out_root, name, mode=mode)
        return scan_table(spark, out_root, name)
    if mode == "append":
        version = write_version(spark, out_root, {}, {name: (current[1].get(name, []), df)})
        return spark.read.schema(df.schema).parquet(table_path(version_folder(out_root, version), name))
    write_version(spark, out_root, {name: df})
    return scan_table(spark, out_root, name)
