"""Keys with so many rows that one task should not handle them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is busy from one in so many rows.
BUSY_SHARE = 1000
# Hash buckets in which keys are counted; most hold far fewer rows than a busy key.
BUCKETS = 10 * BUSY_SHARE


def is_busy(df: DataFrame, key: str) -> Column:
    """Whether ``key`` may have more than one in ``BUSY_SHARE`` of the rows of ``df``.

    Keys are counted together in buckets of their hash, so every busy key is
    found, with the few others of its bucket.  Whatever the number of rows and
    keys, ``BUCKETS`` counts at most are shuffled per task and collected.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(BUCKETS))
    counts = df.groupBy(bucket.alias("bucket")).count().collect()
    most = sum(row["count"] for row in counts) / BUSY_SHARE
    return bucket.isin([row["bucket"] for row in counts if row["count"] > most])
