"""Spend segments with fixed starting points, so that every run gives the same ones.

Customers are grouped by age and by the logarithm of their card's total, both
on the scale of their standard deviation.  The centres start at fixed ranks of
the two and move in a fixed number of rounds.
"""

from __future__ import annotations

from math import log1p

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.operators.ranks import values_at_ranks
from spendscope.plans.spend import AS_OF_YEAR, weighted_card_totals
from spendscope.sources.files import cut_lineage, read_table

SEGMENTS = 5
ROUNDS = 20
SUMMARY = "segment int, n_customers long, mean_age double, mean_total double"


def _nearest(centres: list[tuple[float, float]]) -> Column:
    """The number, from 1, of the centre nearest to a row's ``x`` and ``y``; ties to the smaller."""
    apart = [
        F.struct(((F.col("x") - x) * (F.col("x") - x) + (F.col("y") - y) * (F.col("y") - y)).alias("d"), F.lit(j).alias("j"))
        for j, (x, y) in enumerate(centres, 1)
    ]
    return F.array_min(F.array(*apart)).getField("j")


def segment_summary(points: DataFrame, *, segments: int = SEGMENTS, rounds: int = ROUNDS) -> DataFrame:
    """Size, mean age and mean total of each segment of the points.

    ``points`` has ``age``, ``total`` and ``m``, the number of customers that
    a row stands for; rows without an age or a total are left out.  Centre j
    of k starts, in each coordinate, at the value of rank
    ceil((2j - 1) * n / 2k).  A centre that gets no points stays where it is and
    has no row at the end.  Without points the result is empty.

    A round reads the points once and brings one row per segment to the driver.
    """
    spark = points.sparkSession
    usable = points.where(F.col("age").isNotNull() & F.col("total").isNotNull())
    usable = usable.groupBy("age", "total").agg(F.sum("m").cast("long").alias("m"))
    usable = cut_lineage(usable.withColumn("spend", F.log1p(F.greatest(F.col("total"), F.lit(0.0)))))
    mean = lambda c: F.sum(F.col(c) * F.col("m")) / F.sum("m")
    n, age, spend = usable.agg(F.sum("m"), F.try_divide(F.sum(F.col("age") * F.col("m")), F.sum("m")),
                               F.try_divide(F.sum(F.col("spend") * F.col("m")), F.sum("m"))).first()
    if not n:
        return spark.createDataFrame([], SUMMARY)
    away = lambda c, middle: F.sqrt(F.sum((F.col(c) - middle) * (F.col(c) - middle) * F.col("m")) / n)
    scales = [deviation or 1.0 for deviation in usable.agg(away("age", age), away("spend", spend)).first()]

    ranks = [-(-(2 * j - 1) * n // (2 * segments)) for j in range(1, segments + 1)]
    ages = values_at_ranks(usable, "age", "m", ranks)
    totals = values_at_ranks(usable, "total", "m", ranks)
    centres = [(a / scales[0], log1p(max(t, 0.0)) / scales[1]) for a, t in zip(ages, totals, strict=True)]
    scaled = usable.withColumns({"x": F.col("age") / scales[0], "y": F.col("spend") / scales[1]})
    for _ in range(rounds - 1):
        moved = scaled.groupBy(_nearest(centres).alias("segment")).agg(mean("x"), mean("y")).collect()
        before = list(centres)
        for j, x, y in moved:
            centres[j - 1] = (x, y)
        if centres == before:
            break
    # The last round's assignment is the one that counts.
    return scaled.groupBy(_nearest(centres).alias("segment")).agg(
        F.sum("m").alias("n_customers"), mean("age").alias("mean_age"), mean("total").alias("mean_total")
    )


def run_spend_segment_summary(spark: SparkSession, data_dir: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Size, mean age and mean card total of each spend segment."""
    customers, purchases = (read_table(spark, data_dir, name) for name in ("customer_base", "purchase_transaction"))
    return segment_summary(weighted_card_totals(customers, purchases, ["age"], as_of_year))
