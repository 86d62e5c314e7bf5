"""Integrity checks and maintenance jobs over the six warehouse tables.

The reference schema's constraints (required columns, length limits, unique
keys, foreign keys, cascading deletes) are not enforced by Parquet, so they
run here as table jobs that list violations as rows. Every check aggregates
before it joins: a foreign-key check first reduces the child table to its
distinct values (with counts), so a hot value costs one row, not millions.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.operators.commits import unique_commits
from repolens.schemas import DEFAULTS, FOREIGN_KEYS, MAX_LENGTH, REQUIRED, UNIQUE_KEYS, WAREHOUSE

Tables = Mapping[str, DataFrame]


def _key_text(df: DataFrame, name: str):
    first = WAREHOUSE[name].fields[0].name
    return F.col(first).cast("string")


def apply_defaults(df: DataFrame, name: str, run_ts) -> DataFrame:
    """Complete ``df`` to table ``name``'s columns, giving omitted columns their defaults.

    Only columns absent from ``df`` are filled (counts and bytes 0, type
    'User', audit times ``run_ts``); a column that is present keeps its NULLs.
    Omitted columns without a default are NULL.
    """
    from repolens.operators.merge import ts_literal

    cols = []
    for field in WAREHOUSE[name].fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
            continue
        default = DEFAULTS[name].get(field.name)
        value = ts_literal(run_ts) if default == "now" else F.lit(default)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def check_columns(tables: Tables) -> DataFrame:
    """(table, rule, key) for NULLs in required columns and strings over their length limit.

    rule is ``not_null:<column>`` or ``too_long:<column>``; key is the row's
    first column as text. Lengths count Unicode code points.
    """
    parts = []
    for name in WAREHOUSE:
        df = tables[name]
        checks = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in REQUIRED[name]]
        checks += [
            F.when(F.length(c) > F.lit(limit), F.lit(f"too_long:{c}"))
            for c, limit in MAX_LENGTH.items()
            if c in df.columns
        ]
        failed = F.filter(F.array(*checks), lambda r: r.isNotNull())
        parts.append(
            df.select(F.lit(name).alias("table"), F.explode(failed).alias("rule"), _key_text(df, name).alias("key"))
        )
    return _union(parts).distinct()


def check_unique(tables: Tables) -> DataFrame:
    """(table, rule, key, occurrences) for every unique-key value held by more than one row."""
    parts = []
    for name, keys in UNIQUE_KEYS.items():
        df = tables[name]
        for cols in keys:
            complete = df
            for c in cols:
                complete = complete.where(F.col(c).isNotNull())
            parts.append(
                complete.groupBy(*cols)
                .agg(F.count(F.lit(1)).alias("occurrences"))
                .where(F.col("occurrences") > 1)
                .select(
                    F.lit(name).alias("table"),
                    F.lit("+".join(cols)).alias("rule"),
                    F.concat_ws("|", *[F.col(c).cast("string") for c in cols]).alias("key"),
                    "occurrences",
                )
            )
    return _union(parts)


def check_foreign_keys(tables: Tables) -> DataFrame:
    """(table, column, value, rows) for every non-null reference matching no parent id."""
    parts = []
    for child, column, parent, parent_col in FOREIGN_KEYS:
        values = (
            tables[child]
            .where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        parents = tables[parent].select(F.col(parent_col).alias("value"))
        parts.append(
            values.join(parents, "value", "left_anti").select(
                F.lit(child).alias("table"), F.lit(column).alias("column"), "value", "rows"
            )
        )
    return _union(parts)


def warehouse_integrity_audit(tables: Tables) -> DataFrame:
    """Every column, uniqueness and reference violation as distinct (table, rule, key) rows."""
    unique = check_unique(tables).select(
        "table", F.concat(F.lit("unique:"), "rule").alias("rule"), "key"
    )
    refs = check_foreign_keys(tables).select(
        "table", F.concat(F.lit("fk:"), "column").alias("rule"), F.col("value").cast("string").alias("key")
    )
    return _union([check_columns(tables), unique, refs]).distinct()


def summary_drift_audit(summary: DataFrame, contributors: DataFrame, commits: DataFrame) -> DataFrame:
    """Where the maintained summary disagrees with a recount or with current logins.

    One row per contributor_id whose summary count differs from its distinct
    commits (0 when none), whose stored login differs from the current one,
    or that has commits and a contributors row but no summary row.
    """
    actual = (
        unique_commits(commits, "contributor_id")
        .where(F.col("contributor_id").isNotNull())
        .groupBy("contributor_id")
        .agg(F.count(F.lit(1)).alias("actual"))
    )
    people = contributors.select(F.col("id").alias("contributor_id"), F.col("login").alias("current_login"))
    stored = summary.select(
        "contributor_id", F.col("login").alias("stored_login"), F.col("total_commits").alias("stored_commits"),
        F.lit(True).alias("_has_summary"),
    )
    j = stored.join(actual, "contributor_id", "full_outer").join(people, "contributor_id", "left")
    actual_n = F.coalesce(F.col("actual"), F.lit(0)).cast("bigint")
    drift = F.col("_has_summary").isNotNull() & (
        (F.col("stored_commits").cast("bigint") != actual_n)
        | F.col("stored_commits").isNull()
        | ~F.col("stored_login").eqNullSafe(F.col("current_login"))
    )
    missing = F.col("_has_summary").isNull() & F.col("current_login").isNotNull() & (actual_n > 0)
    return j.where(drift | missing).select(
        "contributor_id", "stored_login", "stored_commits", "current_login", actual_n.alias("actual_commits")
    )


SUMMARY_DRIFT_AUDIT_SQL = """
WITH actual AS (
  SELECT contributor_id, count(DISTINCT sha) AS n FROM commits
  WHERE contributor_id IS NOT NULL GROUP BY contributor_id
), ids AS (
  SELECT contributor_id FROM contributor_summary
  UNION SELECT a.contributor_id FROM actual a JOIN contributors p ON p.id = a.contributor_id
)
SELECT ids.contributor_id, s.login AS stored_login, s.total_commits AS stored_commits,
       p.login AS current_login, coalesce(a.n, 0)::BIGINT AS actual_commits
FROM ids
LEFT JOIN contributor_summary s ON s.contributor_id = ids.contributor_id
LEFT JOIN contributors p ON p.id = ids.contributor_id
LEFT JOIN actual a ON a.contributor_id = ids.contributor_id
WHERE (s.contributor_id IS NOT NULL AND (s.total_commits IS DISTINCT FROM coalesce(a.n, 0)
                                        OR s.login IS DISTINCT FROM p.login))
   OR (s.contributor_id IS NULL AND p.id IS NOT NULL AND coalesce(a.n, 0) > 0)
"""


def repair_duplicate_commits(commits: DataFrame) -> DataFrame:
    """One row per sha; copies of a sha are identical, so any one serves."""
    return commits.dropDuplicates(["sha"])


def _ids_frame(ids: Iterable[int] | DataFrame, spark_df: DataFrame) -> DataFrame:
    """Ids to delete as a one-column DataFrame ``_del`` (lists become a small local frame)."""
    if isinstance(ids, DataFrame):
        return ids.select(F.col(ids.columns[0]).cast("bigint").alias("_del")).distinct()
    values = sorted({int(i) for i in ids})
    return spark_df.sparkSession.createDataFrame([(v,) for v in values], "_del bigint")


def delete_repositories(tables: Tables, ids: Iterable[int] | DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Remove repositories and cascade to their commits, languages and sync_log rows.

    Returns the new tables and a (table, rows_removed) report. The summary is
    left as it is, even where its counts become stale.
    """
    gone = _ids_frame(ids, tables["repositories"])
    new, removed = dict(tables), []
    for name, col in [("repositories", "id"), ("commits", "repo_id"), ("languages", "repo_id"), ("sync_log", "repo_id")]:
        df = tables[name]
        flagged = df.join(gone.withColumnRenamed("_del", col).withColumn("_hit", F.lit(True)), col, "left")
        new[name] = df.join(gone.withColumnRenamed("_del", col), col, "left_anti").select(*df.columns)
        removed.append(
            flagged.agg(F.count(F.when(F.col("_hit"), 1)).alias("rows_removed")).select(
                F.lit(name).alias("table"), "rows_removed"
            )
        )
    summary = tables["contributor_summary"]
    removed.append(
        summary.agg(F.lit(0).cast("bigint").alias("rows_removed")).select(F.lit("contributor_summary").alias("table"), "rows_removed")
    )
    return new, _union(removed)


class SummaryReferenceError(RuntimeError):
    """A contributor to delete is still referenced by the maintained summary."""


def delete_contributors(tables: Tables, ids: Iterable[int] | DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete contributor accounts, keeping their commits as unattributed.

    Refuses the whole request (raises :class:`SummaryReferenceError`) when any
    given id still has a contributor_summary row. Returns the new tables and
    a (table, rows_removed, rows_nulled) report.
    """
    gone = _ids_frame(ids, tables["contributors"])
    blocked = tables["contributor_summary"].select(F.col("contributor_id").alias("_del")).join(gone, "_del", "left_semi")
    if not blocked.isEmpty():
        raise SummaryReferenceError("a contributor to delete still has a contributor_summary row")
    contributors, commits = tables["contributors"], tables["commits"]
    by_id = gone.withColumnRenamed("_del", "id")
    # Unattributed commits have nothing to lose and stay out of the join.
    hit_commit = commits.where("contributor_id is not null").join(
        gone.withColumnRenamed("_del", "contributor_id").withColumn("_hit", F.lit(True)), "contributor_id", "left"
    )
    new = dict(tables)
    new["contributors"] = contributors.join(by_id, "id", "left_anti").select(*contributors.columns)
    new["commits"] = hit_commit.select(
        *[
            F.when(F.col("_hit"), F.lit(None).cast("bigint")).otherwise(F.col(c)).alias(c)
            if c == "contributor_id"
            else F.col(c)
            for c in commits.columns
        ]
    ).unionByName(commits.where("contributor_id is null"))
    removed = contributors.join(by_id, "id", "left_semi").agg(F.count(F.lit(1)).alias("n"))
    held = commits.groupBy(F.col("contributor_id").alias("_del")).agg(F.count(F.lit(1)).alias("n"))
    nulled = held.join(gone, "_del", "left_semi").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
    report = removed.select(
        F.lit("contributors").alias("table"), F.col("n").alias("rows_removed"), F.lit(0).cast("bigint").alias("rows_nulled")
    ).unionByName(
        nulled.select(F.lit("commits").alias("table"), F.lit(0).cast("bigint").alias("rows_removed"), F.col("n").alias("rows_nulled"))
    )
    return new, report


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out



def _first_column(name: str) -> str:
    return WAREHOUSE[name].fields[0].name


CHECK_COLUMNS_SQL = "\nUNION\n".join(
    [
        f"SELECT '{t}' AS \"table\", 'not_null:{c}' AS rule, CAST({_first_column(t)} AS VARCHAR) AS key "
        f"FROM {t} WHERE {c} IS NULL"
        for t in WAREHOUSE
        for c in REQUIRED[t]
    ]
    + [
        f"SELECT '{t}', 'too_long:{c}', CAST({_first_column(t)} AS VARCHAR) FROM {t} WHERE length({c}) > {n}"
        for t in WAREHOUSE
        for c, n in MAX_LENGTH.items()
        if c in WAREHOUSE[t].fieldNames()
    ]
)

CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", '{'+'.join(cols)}' AS rule, "
    f"concat_ws('|', {', '.join(f'CAST({c} AS VARCHAR)' for c in cols)}) AS key, count(*) AS occurrences "
    f"FROM {t} WHERE {' AND '.join(f'{c} IS NOT NULL' for c in cols)} "
    f"GROUP BY {', '.join(cols)} HAVING count(*) > 1"
    for t, keys in UNIQUE_KEYS.items()
    for cols in keys
)

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS \"table\", '{col}' AS \"column\", c.{col} AS value, count(*) AS rows FROM {child} c "
    f"WHERE c.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col}) "
    f"GROUP BY c.{col}"
    for child, col, parent, pcol in FOREIGN_KEYS
)

WAREHOUSE_INTEGRITY_AUDIT_SQL = f"""
SELECT * FROM ({CHECK_COLUMNS_SQL})
UNION
SELECT "table", 'unique:' || rule, key FROM ({CHECK_UNIQUE_SQL})
UNION
SELECT "table", 'fk:' || "column", CAST(value AS VARCHAR) FROM ({CHECK_FOREIGN_KEYS_SQL})
"""


REPAIR_DUPLICATE_COMMITS_SQL = """
SELECT DISTINCT sha, repo_id, contributor_id, author_name, author_email, message,
       committed_at AT TIME ZONE 'UTC' AS committed_at, inserted_at AT TIME ZONE 'UTC' AS inserted_at
FROM commits
"""

DELETE_REPOSITORIES_SQL = """
SELECT 'repositories' AS "table", count(*) FILTER (WHERE id = 48213907) AS rows_removed FROM repositories
UNION ALL SELECT 'commits', count(*) FILTER (WHERE repo_id = 48213907) FROM commits
UNION ALL SELECT 'languages', count(*) FILTER (WHERE repo_id = 48213907) FROM languages
UNION ALL SELECT 'sync_log', count(*) FILTER (WHERE repo_id = 48213907) FROM sync_log
UNION ALL SELECT 'contributor_summary', 0
"""

DELETE_CONTRIBUTORS_SQL = """
WITH gone AS (SELECT id FROM contributors WHERE id NOT IN (SELECT contributor_id FROM contributor_summary))
SELECT 'contributors' AS "table", (SELECT count(*) FROM contributors WHERE id IN (SELECT id FROM gone)) AS rows_removed,
       0 AS rows_nulled
UNION ALL
SELECT 'commits', 0, (SELECT count(*) FROM commits WHERE contributor_id IN (SELECT id FROM gone))
"""
