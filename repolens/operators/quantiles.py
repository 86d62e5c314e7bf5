"""Exact quantiles of many groups at once, without sorting any group.

Values are whole numbers. Each round looks at some more of their leading bits:
it counts values by those bits, finds where the wanted rank falls and keeps
only what begins that way. Counts are combined before every shuffle, so a group
that holds most of the rows is no slower than the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Trailing bits left out in each round; two rounds differ by at most 2 ** 14 counts per group.
ROUNDS = (42, 28, 14, 0)


def exact_quantiles(rows: DataFrame, group: str, value: str, percents: dict[str, int]) -> DataFrame:
    """``group`` and one column per entry of ``percents``: the smallest value that this many in a hundred don't exceed.

    ``value`` is a long column; rows where it is null are left out, and so are
    groups without any other.
    """
    counted = rows.where(F.col(value).isNotNull()).groupBy(group, F.col(value).alias("_v")).agg(F.count("*").alias("_n"))
    counted = counted.checkpoint()
    ranks = [F.struct(F.lit(c).alias("_which"), F.expr(f"(_total * {p} + 99) div 100").alias("_rank")) for c, p in percents.items()]
    totals = counted.groupBy(group).agg(F.sum("_n").alias("_total"))
    wanted = totals.select(group, F.explode(F.array(*ranks)).alias("_w")).select(group, "_w.*", F.lit(0).cast("long").alias("_begin"))
    begin = F.lit(0).cast("long")
    for bits in ROUNDS:
        kept = counted.withColumn("_begin", begin).join(wanted, [group, "_begin"])
        sums = kept.groupBy(group, "_which", "_rank", F.shiftright("_v", bits).alias("_next")).agg(F.sum("_n").alias("_n"))
        upto = F.sum("_n").over(Window.partitionBy(group, "_which").orderBy("_next"))
        found = sums.withColumn("_upto", upto).where("_upto >= _rank and _upto - _n < _rank")
        wanted = found.select(
            group, "_which", F.expr("_rank - (_upto - _n)").alias("_rank"), F.col("_next").alias("_begin")
        ).checkpoint()
        begin = F.shiftright("_v", bits)
    return wanted.groupBy(group).agg(*[F.max(F.when(F.col("_which") == c, F.col("_begin"))).alias(c) for c in percents])
