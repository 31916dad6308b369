"""Exact medians per group without gathering a group into one task.

``percentile``/``median`` keep every value of a group in one aggregation
buffer.  Here rows are first collapsed to distinct ``(group, value)`` pairs
with summed weights (copies of a value never travel as many rows), and each
group's middle positions are then pinned down by weighted histograms:

1. every group starts with the range ``[min, max]`` of its values and the
   weight below it (zero);
2. one pass counts the weight of the candidates in ``BUCKETS`` equal-width
   buckets of each unfinished group's range; the buckets holding the two
   middle positions are found from cumulative weights over those few rows;
3. a group is finished when both middle positions fall in one bucket whose
   values are all equal, or in two different buckets (then the middle values
   are the largest value of the first and the smallest of the second);
   otherwise its range shrinks to that one bucket and the pass repeats;
4. groups whose candidates number at most ``SMALL_SLICE`` distinct values
   are finished by sorting just those candidates.

Each pass is a distributed aggregation over the collapsed rows; only the
per-group state (a few numbers per group) is consulted between passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.operators.joins import broadcast_if_small
from spendscope.sources.files import cut_lineage

# Buckets per histogram pass.
BUCKETS = 1024
# Groups with at most this many distinct candidate values are sorted directly.
SMALL_SLICE = 250_000
# Histogram passes before the remaining candidates are sorted whatever their number.
MAX_PASSES = 12


def _null_safe(a: DataFrame, b: DataFrame, groups: list[str]):
    return [a[c].eqNullSafe(b[c]) for c in groups]


def _weighted_values(
    df: DataFrame, g: list[str], value: str, weight: str | None, count_name: str
) -> tuple[DataFrame, DataFrame]:
    """Rows per group (total weight) and distinct non-null values with summed weights.

    Copies of a value collapse map-side; the values are checkpointed because
    every pass reads them.
    """
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    rows = df.select(*g, F.col(value).cast("double").alias("_v"), w.alias("_w"))
    counts = rows.groupBy(*g).agg(F.sum("_w").alias(count_name))
    values = cut_lineage(
        rows.where(F.col("_v").isNotNull()).groupBy(*g, "_v").agg(F.sum("_w").alias("_w"))
    )
    return counts, values


def _with_medians(
    counts: DataFrame, values: DataFrame, finished: list[DataFrame], g: list[str], median_name: str, count_name: str
) -> DataFrame:
    """Every group's row count with its median (null when it has no value)."""
    medians = values.select(*g, F.lit(None).cast("double").alias("_median")).limit(0)
    for part in finished:
        medians = medians.unionByName(part)
    out = counts.join(medians, _null_safe(counts, medians, g), "left")
    return out.select(*[counts[c] for c in g], F.col("_median").alias(median_name), count_name)


def exact_median(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    median_name: str = "median",
    count_name: str = "n",
    weight: str | None = None,
) -> DataFrame:
    """Exact median of ``value`` per group: the mean of the two middle values.

    With ``weight``, a row stands for that many rows.  Returns the group
    columns, ``median_name`` (null when the group has no non-null value) and
    ``count_name``, the number of rows (total weight) of the group.
    """
    g = list(groups)
    counts, values = _weighted_values(df, g, value, weight, count_name)
    state = values.groupBy(*g).agg(
        F.sum("_w").alias("_n"),
        F.min("_v").alias("_lo"),
        F.max("_v").alias("_hi"),
        F.count(F.lit(1)).alias("_d"),
    ).select(
        *g,
        # 1-based positions of the lower and upper middle values
        ((F.col("_n") + 1) / 2).cast("long").alias("_k1"),
        (F.floor(F.col("_n") / 2) + 1).cast("long").alias("_k2"),
        "_lo",
        "_hi",
        F.lit(0).cast("long").alias("_below"),
        "_d",
    )
    state = cut_lineage(state)
    finished = []
    for _ in range(MAX_PASSES):
        small = state.where(F.col("_d") <= SMALL_SLICE)
        if small.limit(1).count():
            finished.append(_sort_slice(values, small, g))
        state = state.where(F.col("_d") > SMALL_SLICE)
        if not state.limit(1).count():
            break
        done, state = _narrow(values, state, g)
        finished.append(done)
    else:
        if state.limit(1).count():
            finished.append(_sort_slice(values, state, g))
    return _with_medians(counts, values, finished, g, median_name, count_name)


def _candidates(values: DataFrame, state: DataFrame, g: list[str]) -> DataFrame:
    """The values inside their group's range; a state of few groups goes to the values, not they to it."""
    state = broadcast_if_small(state)
    joined = values.join(state, _null_safe(values, state, g), "inner")
    return joined.where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))).select(
        *[values[c] for c in g], "_v", "_w", "_k1", "_k2", "_below", "_lo", "_hi"
    )


def _sort_slice(values: DataFrame, state: DataFrame, g: list[str]) -> DataFrame:
    """Median of groups whose candidates are few: sort them with running weights."""
    cand = _candidates(values, state, g)
    order = Window.partitionBy(*g).orderBy("_v")
    running = F.sum("_w").over(order.rowsBetween(Window.unboundedPreceding, 0))
    upto = cand.withColumn("_upto", F.col("_below") + running)
    upto = upto.withColumn("_from", F.col("_upto") - F.col("_w") + 1)
    hit1 = (F.col("_from") <= F.col("_k1")) & (F.col("_k1") <= F.col("_upto"))
    hit2 = (F.col("_from") <= F.col("_k2")) & (F.col("_k2") <= F.col("_upto"))
    return upto.groupBy(*g).agg(
        ((F.max(F.when(hit1, F.col("_v"))) + F.max(F.when(hit2, F.col("_v")))) / 2).alias("_median")
    )


def _narrow(values: DataFrame, state: DataFrame, g: list[str]) -> tuple[DataFrame, DataFrame]:
    """One histogram pass: finish the groups it can and shrink the others' ranges."""
    cand = _candidates(values, state, g)
    width = (F.col("_hi") - F.col("_lo")) / BUCKETS
    bucket = F.least(
        F.floor(F.when(width > 0, (F.col("_v") - F.col("_lo")) / width).otherwise(F.lit(0))), F.lit(BUCKETS - 1)
    ).cast("int")
    hist = cand.groupBy(*g, "_k1", "_k2", "_below", bucket.alias("_b")).agg(
        F.sum("_w").alias("_bw"),
        F.min("_v").alias("_bmin"),
        F.max("_v").alias("_bmax"),
        F.count(F.lit(1)).alias("_bd"),
    )
    order = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("_upto", F.col("_below") + F.sum("_bw").over(order))
    hist = hist.withColumn("_from", F.col("_upto") - F.col("_bw") + 1)
    in1 = (F.col("_from") <= F.col("_k1")) & (F.col("_k1") <= F.col("_upto"))
    in2 = (F.col("_from") <= F.col("_k2")) & (F.col("_k2") <= F.col("_upto"))
    picked = hist.groupBy(*g, "_k1", "_k2").agg(
        F.max(F.when(in1, F.col("_b"))).alias("_b1"),
        F.max(F.when(in2, F.col("_b"))).alias("_b2"),
        F.max(F.when(in1, F.col("_bmax"))).alias("_max1"),
        F.max(F.when(in2, F.col("_bmin"))).alias("_min2"),
        F.max(F.when(in1, F.col("_bmin"))).alias("_min1"),
        F.max(F.when(in1, F.col("_bd"))).alias("_d1"),
        F.max(F.when(in1, F.col("_from") - 1)).alias("_below1"),
    )
    picked = cut_lineage(picked)
    split = F.col("_b1") != F.col("_b2")
    single = (F.col("_b1") == F.col("_b2")) & (F.col("_min1") == F.col("_max1"))
    done = picked.where(split | single).select(
        *g,
        F.when(split, (F.col("_max1") + F.col("_min2")) / 2).otherwise(F.col("_min1")).alias("_median"),
    )
    narrowed = picked.where(~(split | single)).select(
        *g,
        "_k1",
        "_k2",
        F.col("_min1").alias("_lo"),
        F.col("_max1").alias("_hi"),
        F.col("_below1").alias("_below"),
        F.col("_d1").alias("_d"),
    )
    return done, cut_lineage(narrowed)


def approx_median(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    median_name: str = "approx_median",
    count_name: str = "n",
    weight: str | None = None,
    rank_error: float = 0.01,
) -> DataFrame:
    """A value per group whose position is within ``rank_error * n`` of ``ceil(n / 2)``.

    The weighted histograms of ``exact_median`` are used, but a group stops
    as soon as the bucket holding its middle position weighs at most
    ``rank_error * n``: that bucket's smallest value starts at most that far
    from the middle.  One pass usually suffices.
    """
    g = list(groups)
    counts, values = _weighted_values(df, g, value, weight, count_name)
    state = values.groupBy(*g).agg(
        F.sum("_w").alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")
    ).select(
        *g,
        F.ceil(F.col("_n") / 2).cast("long").alias("_k1"),
        F.ceil(F.col("_n") / 2).cast("long").alias("_k2"),
        "_lo",
        "_hi",
        F.lit(0).cast("long").alias("_below"),
        F.floor(F.col("_n") * rank_error).cast("long").alias("_tol"),
    )
    state = cut_lineage(state)
    finished = []
    for _ in range(MAX_PASSES):
        if not state.limit(1).count():
            break
        few = broadcast_if_small(state)
        joined = values.join(few, _null_safe(values, few, g), "inner")
        cand = joined.where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))).select(
            *[values[c] for c in g], "_v", "_w", "_k1", "_below", "_lo", "_hi", "_tol"
        )
        width = (F.col("_hi") - F.col("_lo")) / BUCKETS
        bucket = F.least(
            F.floor(F.when(width > 0, (F.col("_v") - F.col("_lo")) / width).otherwise(F.lit(0))), F.lit(BUCKETS - 1)
        ).cast("int")
        hist = cand.groupBy(*g, "_k1", "_below", "_tol", bucket.alias("_b")).agg(
            F.sum("_w").alias("_bw"), F.min("_v").alias("_bmin"), F.max("_v").alias("_bmax")
        )
        order = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
        hist = hist.withColumn("_upto", F.col("_below") + F.sum("_bw").over(order))
        hist = hist.withColumn("_from", F.col("_upto") - F.col("_bw") + 1)
        picked = cut_lineage(
            hist.where((F.col("_from") <= F.col("_k1")) & (F.col("_k1") <= F.col("_upto"))).select(
                *g, "_k1", "_tol", "_bw", "_bmin", "_bmax", (F.col("_from") - 1).alias("_below1")
            )
        )
        stop = (F.col("_bw") - 1 <= F.col("_tol")) | (F.col("_bmin") == F.col("_bmax"))
        finished.append(picked.where(stop).select(*g, F.col("_bmin").alias("_median")))
        state = cut_lineage(
            picked.where(~stop).select(
                *g,
                "_k1",
                F.col("_k1").alias("_k2"),
                F.col("_bmin").alias("_lo"),
                F.col("_bmax").alias("_hi"),
                F.col("_below1").alias("_below"),
                "_tol",
            )
        )
    else:
        if state.limit(1).count():
            finished.append(_sort_slice(values, state.drop("_tol"), g))
    return _with_medians(counts, values, finished, g, median_name, count_name)
