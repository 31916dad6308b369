"""Values at given ranks of a weighted column, without sorting it in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.sources.files import cut_lineage


def values_at_ranks(df: DataFrame, value: str, weight: str, ranks: Sequence[int]) -> list:
    """The values that hold the given ranks, from 1 in ascending order; a row counts ``weight`` times.

    Distinct values are dealt to tasks in ranges.  The driver adds up the
    weights of the ranges, and only the ranges that hold a rank are sorted.
    ``value`` is never null, and no rank exceeds the sum of the weights.
    """
    single = df.groupBy(F.col(value).alias("value")).agg(F.sum(weight).cast("long").alias("n"))
    dealt = cut_lineage(cut_lineage(single).repartitionByRange("value").withColumn("part", F.spark_partition_id()))
    sizes = sorted(dealt.groupBy("part").agg(F.sum("n")).collect())
    places, before = {}, 0
    for part, n in sizes:
        places |= {rank: (part, rank - before) for rank in ranks if before < rank <= before + n}
        before += n
    running = F.sum("n").over(Window.partitionBy("part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    summed = dealt.where(F.col("part").isin([part for part, _ in places.values()])).withColumn("upto", running)
    found = [F.min(F.when((F.col("part") == places[r][0]) & (F.col("upto") >= places[r][1]), F.col("value"))) for r in ranks]
    return list(summed.agg(*found).first())
