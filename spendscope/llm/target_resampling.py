"""Draw the documents that resemble a target collection, by importance resampling.

Runs of words are hashed into a fixed number of buckets.  A bucket's gain is
the log of how much more often the target uses it than the corpus does, and a
document's weight is the mean gain of its features.  With Gumbel noise that
depends on the document's id alone, the highest scores are a draw without
replacement, in proportion to the weights.

The gains are one small array that every task indexes.  To find the score at
which the draw ends, a quantile sketch names a bracket around it, exact counts
of what lies above and inside either confirm the bracket or have it widened,
and only the rows of the bracket are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm.textbatch import LETTERS_AND_DIGITS, Words, slices
from spendscope.sources.files import cut_lineage, read_table, spread

BUCKETS = 10_000
LONGEST_RUN = 1
LEAST_WORDS = 20
SHARE_PERCENT = 10
SEED = 2024
# The bracket reaches this share of the ranks to either side of the cutoff, and wider where that fails.
BRACKETS = (0.002, 0.02, 0.2)
# Longer words are hashed one by one.
LONG_WORD = 64


def _crc_steps() -> np.ndarray:
    """What each byte does to a CRC-32 (reflected polynomial 0xEDB88320)."""
    crc = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        crc = (crc >> np.uint32(1)) ^ np.where(crc & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    return crc


_STEPS = _crc_steps()
_ALL = np.uint32(0xFFFFFFFF)


def extend_crc(crc: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Each checksum continued over ``data[start:end]``, as ``zlib.crc32(part, crc)`` gives it."""
    sizes = ends - starts
    order = np.argsort(-sizes, kind="stable")
    long = int(np.searchsorted(-sizes[order], -LONG_WORD))
    out = crc.astype(np.uint32, copy=True)
    for i in order[:long]:
        out[i] = zlib.crc32(data[starts[i] : ends[i]].tobytes(), int(crc[i]))
    order = order[long:]
    state, at, sizes = out[order] ^ _ALL, starts[order], -sizes[order]
    for k in range(-int(sizes[0]) if len(order) else 0):
        n = int(np.searchsorted(sizes, -k))
        state[:n] = _STEPS[(state[:n] ^ data[at[:n] + k]) & np.uint32(255)] ^ (state[:n] >> np.uint32(8))
    out[order] = state ^ _ALL
    return out


def features(words: Words, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each run length up to ``longest``: the buckets of the texts' runs, and each text's bounds in them."""
    counts = np.diff(words.bounds)
    text = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(words))
    crc = np.zeros(len(words), dtype=np.uint32)
    for length in range(1, longest + 1):
        if length > 1:
            on = at + length - 1 < words.bounds[text + 1]
            at, text, crc = at[on], text[on], crc[on]
            inside = crc ^ _ALL
            crc = _STEPS[(inside ^ np.uint32(32)) & np.uint32(255)] ^ (inside >> np.uint32(8)) ^ _ALL
        last = at + length - 1
        crc = extend_crc(crc, words.data, words.starts[last], words.ends[last])
        yield (crc % np.uint32(buckets)).astype(np.int64), np.searchsorted(text, np.arange(len(counts) + 1))


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all texts.

    A task adds up its own counts, so at most ``buckets`` rows leave it, and as
    many reach the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                for bucket, _ in features(Words(part.column("text"), LETTERS_AND_DIGITS), longest, buckets):
                    total += np.bincount(bucket, minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["bucket", "n"])

    counted = spread(texts.select("text")).mapInArrow(run, "bucket bigint, n bigint")
    out = np.zeros(buckets, dtype=np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much likelier each bucket is in the target, with one added to every count."""
    n = len(corpus)
    own, other = float(corpus.sum() + n), float(target.sum() + n)
    return np.array(
        [math.floor(1000 * math.log((t + 1) * own / ((s + 1) * other))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)],
        dtype=np.int64,
    )


def weigh(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the floored mean gain, of every document."""
    buckets = len(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part.column("text"), LETTERS_AND_DIGITS)
                total, n = np.zeros((2, part.num_rows), dtype=np.int64)
                for bucket, bounds in features(words, longest, buckets):
                    sums = np.concatenate(([0], np.cumsum(gains[bucket])))
                    total += np.diff(sums[bounds])
                    n += np.diff(bounds)
                columns = [np.diff(words.bounds), n, total // np.maximum(n, 1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *map(pa.array, columns)], names=["doc_id", "n_words", "n_features", "weight"]
                )

    return spread(docs).mapInArrow(run, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of standard Gumbel noise that depends on the seed and the id alone."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000.0 * F.log(-F.log(uniform))).cast("bigint")


def numbered(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` with ``rank``, from 1 in the given order over all rows.

    The rows are sorted in ranges, one to a task; the driver adds up the
    sizes of the ranges.
    """
    row = F.monotonically_increasing_id()
    placed = cut_lineage(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", row))
    # The upper bits of the row number name the range, the lower 33 the place in it.
    sizes = placed.groupBy(F.shiftright("_row", 33).alias("_range")).agg(F.count("*").alias("n")).collect()
    before, offsets = 0, []
    for part, n in sorted(sizes):
        offsets.append((part, before + 1))
        before += n
    offsets = df.sparkSession.createDataFrame(offsets, "_range long, _first long")
    placed = placed.withColumn("_range", F.shiftright("_row", 33)).join(F.broadcast(offsets), "_range")
    return placed.withColumn("rank", F.col("_first") + F.col("_row").bitwiseAND((1 << 33) - 1)).drop("_range", "_row", "_first")


def _last_drawn(scored: DataFrame, percent: int) -> tuple[int, int, int] | None:
    """How many rows are drawn, and the score and id of the last one; None if the draw is empty."""
    middle = 1 - percent / 100
    for reach in (*BRACKETS, None):
        if reach is None:
            ends = [F.min("score"), F.max("score")]
        else:
            ends = [F.percentile_approx("score", min(max(middle + way * reach, 0.0), 1.0), int(4 / reach)) for way in (-1, 1)]
        n, low, high = scored.agg(F.count("*"), *ends).first()
        drawn = percent * n // 100
        if not drawn:
            return None
        inside = scored.filter(F.col("score").between(low, high))
        above, within = scored.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if above < drawn <= above + within:
            break
    last = numbered(inside, F.desc("score"), F.asc("doc_id")).filter(F.col("rank") == drawn - above).first()
    return drawn, last.score, last.doc_id


def resample(
    docs: DataFrame,
    target: DataFrame,
    *,
    percent: int = SHARE_PERCENT,
    least_words: int = LEAST_WORDS,
    longest: int = LONGEST_RUN,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """Score every document against ``target`` and rank those that are drawn.

    ``docs`` has an integer ``doc_id`` and ``text``, ``target`` has ``text``;
    further columns are ignored.  Words are runs of ASCII letters and digits
    and of any other character beyond ASCII, with A-Z in lower case; features
    are all runs of one to ``longest`` words.  ``percent`` of the documents
    with at least ``least_words`` words are drawn, rounded down, ties by the
    smaller id.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``
    (null for what is not drawn), one row per row of ``docs``.  A null or
    empty text has no features and weight 0.  A row without an id has no
    score and is never drawn.  Equal rows are drawn one by one.  An empty
    ``target`` favours what is rare in the corpus.
    """
    docs = docs.select("doc_id", "text")
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    scored = cut_lineage(
        weigh(docs, gains, longest).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
    )
    columns = ["doc_id", "n_features", "weight", "score"]
    eligible = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    last = _last_drawn(scored.filter(eligible).select("doc_id", "score"), percent)
    if last is None:
        return scored.select(*columns, F.lit(None).cast("bigint").alias("rank"))
    drawn, score, doc_id = last
    ahead = eligible & ((F.col("score") > score) | ((F.col("score") == score) & (F.col("doc_id") <= doc_id)))
    ranked = numbered(scored.filter(ahead).select(*columns), F.desc("score"), F.asc("doc_id"))
    # Rows with the last one's score and id can outnumber the places left.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.filter(~ahead).select(*columns, F.lit(None).cast("bigint").alias("rank")))


def run_target_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenth of the documents that resembles the benchmark's texts most."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
