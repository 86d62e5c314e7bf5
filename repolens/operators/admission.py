"""Admit existing tables into a new warehouse, row by row, so that it keeps every rule of the schema.

Parquet enforces no constraints. Here each table's rows are judged in the order
in which the tables refer to each other: a refused repository takes its commits,
languages and sync log rows with it. Equal rows are collapsed and counted
first, and references are checked by the distinct values that lead nowhere, so
neither a row repeated many times nor a repository with most of the commits
gathers in one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.operators.integrity import apply_defaults
from repolens.schemas import FOREIGN_KEYS, MAX_LENGTH, REQUIRED, UNIQUE_KEYS, WAREHOUSE

#: References that are cleared where they lead nowhere; a row with any other such reference is refused.
CLEARED = [("commits", "contributor_id")]


def _column_rule(name: str):
    """The first column rule that a row breaks, null if it keeps them all."""
    rules = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in REQUIRED[name]]
    bounded = [c for c in WAREHOUSE[name].fieldNames() if c in MAX_LENGTH]
    rules += [F.when(F.char_length(c) > MAX_LENGTH[c], F.lit(f"too_long:{c}")) for c in bounded]
    return F.coalesce(*rules)


def _judge_references(rows: DataFrame, name: str, loaded: Mapping[str, DataFrame]) -> DataFrame:
    for child, column, parent, key in FOREIGN_KEYS:
        if child != name:
            continue
        values = rows.where(F.col(column).isNotNull()).select(column).distinct()
        lost = values.join(loaded[parent].select(F.col(key).alias(column)), column, "left_anti").withColumn("_lost", F.lit(True))
        rows = rows.join(lost, column, "left")
        if (child, column) in CLEARED:
            rows = rows.withColumn("_cleared", F.coalesce("_lost", F.lit(False))).withColumn(
                column, F.when(~F.col("_cleared"), F.col(column))
            )
        else:
            rows = rows.withColumn("_rule", F.coalesce("_rule", F.when(F.col("_lost"), F.lit(f"fk:{column}"))))
        rows = rows.drop("_lost")
    return rows


def _judge_keys(rows: DataFrame, name: str) -> DataFrame:
    """Of the rows with one key that keep all other rules, the one with the largest id stays."""
    primary, *others = UNIQUE_KEYS[name]
    (first,) = primary
    for key in others:
        top = rows.where("_rule is null").groupBy(*key).agg(F.max(first).alias("_top"))
        beaten = F.when(F.col(first) < F.col("_top"), F.lit("unique:" + "+".join(key)))
        rows = rows.join(top, list(key), "left").withColumn("_rule", F.coalesce("_rule", beaten)).drop("_top")
    # Rows of one id that differ: any one may stay, so the choice only has to be the same every time.
    chosen = rows.where("_rule is null").groupBy(first).agg(F.min("_mark").alias("_chosen"))
    other = F.when(F.col("_mark") != F.col("_chosen"), F.lit(f"unique:{first}"))
    return rows.join(chosen, first, "left").withColumn("_rule", F.coalesce("_rule", other)).drop("_chosen")


def admit_tables(tables: Mapping[str, DataFrame], run_ts) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """(the rows to load by table, the refused rows, a report) for the six warehouse tables.

    A row is refused when it lacks a required value, exceeds a length, names a
    repository or a summary's contributor that is not loaded, or has the key
    of another acceptable row with a larger id; of equal rows one is loaded.
    Commits of contributors that are not loaded lose the link and stay. Columns
    that a table lacks altogether get their defaults; other nulls stay.

    Refused rows are ``table, rule, key, copies, row``: ``row`` is the row as
    JSON and ``copies`` how often it was refused. The report has ``rows_loaded``,
    ``rows_refused`` and ``links_cleared`` per table.
    """
    loaded: dict[str, DataFrame] = {}
    refused, reports = [], []
    for name, schema in WAREHOUSE.items():
        columns = schema.fieldNames()
        rows = apply_defaults(tables[name], name, run_ts).groupBy(*columns).agg(F.count("*").alias("_copies"))
        rows = rows.select(
            "*", _column_rule(name).alias("_rule"), F.xxhash64(*columns).alias("_mark"), F.lit(False).alias("_cleared")
        )
        judged = _judge_keys(_judge_references(rows, name, loaded), name).checkpoint()
        stays = F.col("_rule").isNull()
        loaded[name] = judged.where(stays).select(*columns)
        left_out = judged.select(
            F.lit(name).alias("table"),
            F.coalesce("_rule", F.lit(f"unique:{columns[0]}")).alias("rule"),
            F.col(columns[0]).cast("string").alias("key"),
            F.when(stays, F.col("_copies") - 1).otherwise(F.col("_copies")).alias("copies"),
            F.to_json(F.struct(*columns)).alias("row"),
        )
        refused.append(left_out.where("copies > 0"))
        count = F.coalesce(F.count_if(stays), F.lit(0))
        reports.append(
            judged.agg(
                F.lit(name).alias("table"),
                count.alias("rows_loaded"),
                (F.coalesce(F.sum("_copies"), F.lit(0)) - count).alias("rows_refused"),
                F.coalesce(F.count_if(stays & F.col("_cleared")), F.lit(0)).alias("links_cleared"),
            )
        )
    all_refused, report = refused[0], reports[0]
    for more, line in zip(refused[1:], reports[1:], strict=True):
        all_refused, report = all_refused.unionByName(more), report.unionByName(line)
    return loaded, all_refused, report
