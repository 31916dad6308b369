"""Frequent values with a deterministic error bound (Misra-Gries summaries).

Every partition keeps at most ``counters`` candidate values.  Whenever the
candidates outgrow that, all counts are lowered by the ``counters + 1``-th
largest count and values at zero are dropped; each lowering removes at least
``counters + 1`` times its size from the stored mass, so a value's count is
lowered by at most ``rows / (counters + 1)`` in a partition of ``rows``
values.  Summing the partition summaries therefore undercounts every value
by at most ``N / (counters + 1)`` over the whole input, and only
``counters`` rows per partition are shuffled whatever the number of
distinct values.

Counting inside a partition is vectorised with pandas over Arrow batches.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The per-partition functions below run in Python workers; ship them by value
# so workers need only pandas and pyspark, not this package, to run them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _prune(counts: pd.Series, counters: int) -> pd.Series:
    if len(counts) <= counters:
        return counts
    top = counts.nlargest(counters + 1)
    lowered = top.iloc[:counters] - top.iloc[-1]
    return lowered[lowered > 0]


def _summaries(column: str, counters: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        for batch in batches:
            values = batch[column].dropna()
            if values.empty:
                continue
            counts = counts.add(values.value_counts(), fill_value=0)
            if len(counts) > 8 * counters:
                counts = _prune(counts, counters)
        counts = _prune(counts, counters)
        if len(counts):
            yield pd.DataFrame({column: counts.index.astype(str), "count": counts.to_numpy().astype("int64")})

    return summarize


def frequent_values(df: DataFrame, column: str, counters: int = 1000) -> DataFrame:
    """Estimated counts of the most frequent non-null values of a text column.

    Returns ``column`` and ``count`` for every value kept by some partition
    summary.  Each estimate is at most the true count and at least the true
    count minus ``N / (counters + 1)``, where N is the number of non-null
    values.
    """
    summaries = df.select(column).mapInPandas(
        _summaries(column, counters), schema=f"`{column}` string, count long"
    )
    return summaries.groupBy(column).agg(F.sum("count").alias("count"))
