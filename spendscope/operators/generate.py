"""Repeatable random columns and draws, computed on executors.

Every random value is a function of ``(seed, tag, row id)`` through Spark's
64-bit xxHash, so a table generated from ``spark.range(n)`` has the same rows
whatever the number of partitions or executors.  ``F.rand(seed)`` does not
have that property: it depends on how rows are split into partitions.

Drawing values from another table lays its rows out as positions grouped
by value, without a single-partition sort and without gathering the copies
of a frequent value into one task (see ``value_ranges``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendscope.operators.joins import BROADCAST_ROW_LIMIT

# Upper-case letters and digits, the alphabet of card ids.
UPPER_ALNUM = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
# Lower-case letters, the alphabet of generated phone numbers.
LOWER_LETTERS = "abcdefghijklmnopqrstuvwxyz"
# Buckets used to number a table's rows in parallel.
INDEX_BUCKETS = 1024


class EmptySource(ValueError):
    """A table to draw values from has no rows."""


def random_long(seed: int, tag: str, row_id: Column | str) -> Column:
    """A repeatable 64-bit hash of ``(seed, tag, row id)``."""
    rid = F.col(row_id) if isinstance(row_id, str) else row_id
    return F.xxhash64(F.lit(seed), F.lit(tag), rid)


def random_below(seed: int, tag: str, row_id: Column | str, bound: int | Column) -> Column:
    """A repeatable integer in ``[0, bound)``."""
    b = F.lit(bound) if isinstance(bound, int) else bound
    return F.pmod(random_long(seed, tag, row_id), b.cast("long"))


def random_code(
    seed: int, tag: str, row_id: Column | str, alphabet: str, length: int, prefix: str = ""
) -> Column:
    """``prefix`` plus ``length`` characters drawn from ``alphabet``."""
    chars = [
        F.substring(F.lit(alphabet), (random_below(seed, f"{tag}:{i}", row_id, len(alphabet)) + 1).cast("int"), 1)
        for i in range(length)
    ]
    return F.concat(F.lit(prefix), *chars)


def random_day(
    seed: int, tag: str, row_id: Column | str, first: str, last: str, pattern: str
) -> Column:
    """A day drawn uniformly from ``first`` to ``last`` inclusive, formatted."""
    start, end = F.to_date(F.lit(first)), F.to_date(F.lit(last))
    span = F.datediff(end, start) + 1
    offset = random_below(seed, tag, row_id, span).cast("int")
    return F.date_format(F.date_add(start, offset), pattern)


def random_decimal(
    seed: int, tag: str, row_id: Column | str, lo: float, hi: float, scale: int
) -> Column:
    """A value from ``lo`` to ``hi`` inclusive with ``scale`` decimal places."""
    m = 10**scale
    steps = int(round((hi - lo) * m)) + 1
    k = random_below(seed, tag, row_id, steps)
    return (F.lit(int(round(lo * m))) + k) / F.lit(float(m))


def value_ranges(
    spark: SparkSession, source: DataFrame, value: str, buckets: int = INDEX_BUCKETS
) -> tuple[DataFrame, int, int]:
    """Lay the rows of ``source`` out as positions 0 to n-1, grouped by value.

    Each distinct value covers a half-open range ``[_start, _end)`` as long as
    its number of rows, so a value listed twice covers two positions.  Rows
    are counted per value first (copies of a hot value collapse map-side),
    distinct values are hashed into ``buckets`` buckets, ordered inside each
    bucket by ``(hash, value)`` with a running sum, and shifted by the sizes
    of the buckets before them (one small row per bucket).  The layout
    depends only on the data, never on partitioning.

    Returns the ranges, n and the number of distinct values.  Raises
    ``EmptySource`` for an empty table.
    """
    counts = source.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    keyed = counts.withColumn("_bucket", F.pmod(F.xxhash64(value), F.lit(buckets)).cast("int"))
    sizes = sorted(
        (r["_bucket"], r["n"], r["d"])
        for r in keyed.groupBy("_bucket").agg(F.sum("_n").alias("n"), F.count(F.lit(1)).alias("d")).collect()
    )
    total = sum(n for _, n, _ in sizes)
    distinct = sum(d for _, _, d in sizes)
    if total == 0:
        raise EmptySource("cannot draw from an empty table")
    offsets, running = [], 0
    for b, n, _ in sizes:
        offsets.append((b, running))
        running += n
    offsets_df = spark.createDataFrame(offsets, "_bucket int, _offset long")
    w = (
        Window.partitionBy("_bucket")
        .orderBy(F.xxhash64(value), F.col(value))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    upto = F.col("_offset") + F.sum("_n").over(w)
    ranges = keyed.join(F.broadcast(offsets_df), "_bucket").select(
        value, (upto - F.col("_n")).alias("_start"), upto.alias("_end")
    )
    return ranges, total, distinct


# Blocks expanded per task when a long range is cut into lookup blocks.
BLOCKS_PER_CHUNK = 1024


def draw_from(
    spark: SparkSession,
    rows: DataFrame,
    row_id: str,
    source: DataFrame,
    value: str,
    seed: int,
    tag: str,
    alias: str | None = None,
) -> DataFrame:
    """Add a value drawn uniformly over ``source``'s rows to each row of ``rows``.

    A value listed twice in ``source`` is twice as likely.  Each row draws a
    position; the value whose range holds it is found by an equi-join on the
    position's block followed by a range check.  Blocks are as long as the
    average range, so a block meets about two ranges.  A range spanning many
    blocks (a value holding a third of the source) is listed once per block;
    it is first cut into chunks of ``BLOCKS_PER_CHUNK`` blocks that are
    spread over tasks before being expanded, so no task expands it alone.
    The blocks are broadcast only when there are at most
    ``BROADCAST_ROW_LIMIT`` of them.
    """
    ranges, n, distinct = value_ranges(spark, source.select(value), value)
    size = max(1, n // distinct)
    block = F.lit(size)
    first = F.floor(F.col("_start") / block)
    last = F.floor((F.col("_end") - 1) / block)
    chunk = F.lit(BLOCKS_PER_CHUNK)
    chunks = ranges.select(
        F.col(value).alias(alias or value),
        "_start",
        "_end",
        first.alias("_first"),
        last.alias("_last"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((last - first) / chunk))).alias("_chunk"),
    )
    if distinct > BROADCAST_ROW_LIMIT:
        chunks = chunks.repartition("_start", "_chunk")
    from_block = F.col("_first") + F.col("_chunk") * chunk
    to_block = F.least(F.col("_last"), from_block + chunk - 1)
    blocks = chunks.select(
        alias or value, "_start", "_end", F.explode(F.sequence(from_block, to_block)).alias("_block")
    )
    if 2 * distinct + n // size <= BROADCAST_ROW_LIMIT:
        blocks = F.broadcast(blocks)
    picks = rows.withColumn("_pos", random_below(seed, tag, row_id, n))
    picks = picks.withColumn("_block", F.floor(F.col("_pos") / block))
    found = picks.join(blocks, "_block").where(
        (F.col("_pos") >= F.col("_start")) & (F.col("_pos") < F.col("_end"))
    )
    return found.drop("_block", "_pos", "_start", "_end")
