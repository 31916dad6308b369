"""Table-level operators shared by the jobs.

They are thin compositions of DataFrame calls that encode a rule worth
naming once: ordered derivations, a recipe applied to many tables, range
violations, bucket widths and ranked top-k reports.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Derivation = tuple[str, Column | Callable[[DataFrame], Column]]


def derive_columns(df: DataFrame, derivations: Sequence[Derivation]) -> DataFrame:
    """Apply derivations in order; each one sees the results of the earlier ones.

    A derivation is ``(name, column)``; a column with an existing name replaces
    it in place.  ``[("x", x + 1), ("y", x * 10)]`` on ``x = 1`` gives
    ``y = 20``, which a single ``withColumns`` call would not.
    """
    for name, expr in derivations:
        df = df.withColumn(name, expr(df) if callable(expr) else expr)
    return df


def union_all(tables: Sequence[DataFrame]) -> DataFrame:
    """Concatenate tables by column position, keeping every row."""
    if not tables:
        raise ValueError("union_all needs at least one table")
    return reduce(DataFrame.union, tables)


def load_tables(
    tables: Sequence[DataFrame],
    condition: Column | str,
    columns: Sequence[str],
    derivations: Sequence[Derivation],
) -> DataFrame:
    """One recipe applied to each table, then all results unioned.

    For each table: keep rows meeting ``condition`` (which may use any source
    column), keep ``columns``, then apply ``derivations`` in order.  Duplicate
    rows, within or across tables, are all kept.
    """
    if not tables:
        raise ValueError("load_tables needs at least one table")
    shaped = [derive_columns(t.where(condition).select(*columns), derivations) for t in tables]
    return union_all(shaped)


def range_violations(df: DataFrame, column: str, lo: int, hi: int) -> DataFrame:
    """Rows whose ``column`` lies outside ``[lo, hi]``; nulls are not reported."""
    c = F.col(column)
    return df.where((c < lo) | (c > hi))


def min_max_width(df: DataFrame, column: str, n_buckets: int, names: Sequence[str] = ("min", "max", "bucket_width")) -> DataFrame:
    """Smallest and largest value and the integer width of ``n_buckets`` buckets.

    The width is ``(max - min) div n_buckets``: 15 and 59 with five buckets
    give 8.  All three are null for an input without values.
    """
    c = F.col(column)
    lo, hi, width = names
    stats = df.agg(F.min(c).alias(lo), F.max(c).alias(hi))
    return stats.select(
        lo, hi, F.floor((F.col(hi) - F.col(lo)) / F.lit(n_buckets)).cast("int").alias(width)
    )


def top_k(
    df: DataFrame,
    order: Sequence[Column],
    k: int,
    rank_column: str = "rank",
) -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1 to ``k`` in ``rank_column``.

    ``orderBy`` followed by ``limit`` plans as a bounded top-k per partition
    and a merge of at most ``k`` rows per partition, never a full sort.  The
    numbering window then runs over those ``k`` rows only.
    """
    head = df.orderBy(*order).limit(k)
    ranked = head.withColumn(rank_column, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_column, *[c for c in head.columns])


def bottom_k(df: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """The ``k`` smallest rows in ascending ``order``."""
    return df.orderBy(*order).limit(k)
