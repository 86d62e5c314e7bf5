"""Connected components of a graph of links, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.session import scratch_path

#: Rows that one part of a stored table of links may have.
PART_ROWS = 100_000


def stored(rows: DataFrame) -> DataFrame:
    """A checkpoint of narrow rows, read in no more parts than they need.

    Repeated rounds over few rows would else write a file for every part of
    every shuffle.
    """
    saved = rows.checkpoint()
    return saved.coalesce(1 + saved.count() // PART_ROWS)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; a component is named after its smallest node.

    Each round gives a node, and the node it is named after, the smallest name
    among its neighbours and then the name that this one has itself, so whole
    parts join at once and a long chain takes few rounds. Rounds end when nothing
    changes; neither links nor names reach the driver.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    parts = 1 + both.count() // PART_ROWS

    def saved(names: DataFrame) -> DataFrame:
        """The names as Parquet, whose size Spark knows; that of a checkpoint it multiplies anew with every join."""
        path = scratch_path(names.sparkSession, "components")
        names.coalesce(parts).write.parquet(path)
        return names.sparkSession.read.schema(names.schema).parquet(path)

    names = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("name"))
    names = saved(names)
    while True:
        near = both.join(names, both["b"] == names["node"]).groupBy("a").agg(F.min("name").alias("near"))
        met = names.join(near, names["node"] == near["a"]).select("node", "name", "near")
        offers = met.select("node", F.least("name", "near").alias("next")).union(met.select("name", "near"))
        met = names.join(offers.groupBy("node").agg(F.min("next").alias("next")), "node")
        target = names.select(F.col("node").alias("next"), F.col("name").alias("beyond"))
        moved = saved(met.join(target, "next").select("node", "name", F.least("next", "beyond").alias("next")))
        changed = not moved.where("next <> name").isEmpty()
        names = moved.select("node", F.col("next").alias("name"))
        if not changed:
            return names.select("node", F.col("name").alias("component"))
