"""Consecutive ids over more rows than range sampling looks at."""

from __future__ import annotations

from pyspark.sql import functions as F

from repolens.operators.ids import consecutive_ids


def test_ids_have_no_gaps_or_repeats_when_ranges_are_sampled(spark):
    rows = spark.range(0, 300_000, numPartitions=7).select(
        F.xxhash64("id").alias("key"), F.concat(F.repeat(F.lit("wide "), 40), "id").alias("text")
    )
    ids = consecutive_ids(rows, ["key"], 10).select("id", "text")
    found = ids.agg(F.count("id"), F.countDistinct("id"), F.min("id"), F.max("id"), F.max("text")).first()
    assert tuple(found)[:4] == (300_000, 300_000, 11, 300_010)
