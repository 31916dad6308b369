"""Score document quality with a sparse ensemble of rules.

A few dozen statistics of a text (its characters, words, lines and how much
they repeat) are computed in one pass.  Decision trees over the statistics of
labelled documents propose rules: every path from a root is a conjunction of
comparisons.  A logistic regression with an L1 penalty weighs the rules and
drops most of them; what is left is compiled into one Spark column expression,
so scoring runs inside the query plan and can be read and reviewed as SQL.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm.textbatch import BETWEEN_SPACES, Words, mix, slices, text_bytes
from spendscope.sources.files import cut_lineage, read_table, spread

THRESHOLD = 0.3
TREES, DEPTH, PENALTY = 20, 4, 0.0005

STATISTICS = [
    "log_bytes", "log_words", "log_lines", "lower", "upper", "digit", "white", "accented", "sentence", "symbol",
    "word_length", "long_words", "distinct_words", "top_word", "same_as_last", "distinct_pairs",
    "symbol_words", "single_bytes", "words_per_line", "distinct_lines", "short_lines", "byte_entropy",
]

_BYTES = np.arange(256)
_CLASS = np.select(
    [
        (_BYTES >= 97) & (_BYTES <= 122), (_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 48) & (_BYTES <= 57),
        (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)), _BYTES >= 128, np.isin(_BYTES, list(b".,;:!?'\"-()")),
    ],
    range(6), 6,
).astype(np.int64)


def _repeats(owner: np.ndarray, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text: the number of distinct hashes and the count of the most frequent one."""
    order = np.lexsort((hashes, owner))
    h, o = hashes[order], owner[order]
    first = np.flatnonzero(np.concatenate(([True], (h[1:] != h[:-1]) | (o[1:] != o[:-1])))) if len(h) else np.zeros(0, np.int64)
    top = np.zeros(n, dtype=np.int64)
    np.maximum.at(top, o[first], np.diff(np.append(first, len(h))))
    return np.bincount(o[first], minlength=n), top


def text_statistics(column: pa.Array) -> np.ndarray:
    """The statistics of each text, one column per name in ``STATISTICS``; an empty text has zeros."""
    raw, offsets = text_bytes(column)
    n = len(column)
    size = np.diff(offsets)
    at_least = np.maximum(size, 1)
    owner = np.repeat(np.arange(n), size)
    kinds = np.bincount(owner * 7 + _CLASS[raw], minlength=7 * n).reshape(n, 7) / at_least[:, None]
    bytes_seen = np.bincount(owner * 256 + raw, minlength=256 * n).reshape(n, 256) / at_least[:, None]
    entropy = -(bytes_seen * np.log2(np.maximum(bytes_seen, 1e-12))).sum(axis=1)

    words = Words(column, BETWEEN_SPACES)
    hashes = words.hashes()
    count = np.diff(words.bounds)
    some = np.maximum(count, 1)
    of = np.repeat(np.arange(n), count)
    length = words.ends - words.starts
    share = lambda mask: np.bincount(of[mask], minlength=n) / some
    distinct, top = _repeats(of, hashes, n)
    within = of[1:] == of[:-1]
    pairs, _ = _repeats(of[1:][within], mix(hashes[1:][within]) + hashes[:-1][within], n)
    last = _CLASS[words.data[words.ends - 1]]

    breaks = np.flatnonzero(raw == 10)
    lines = np.bincount(owner[breaks], minlength=n) + 1
    edges = np.unique(np.concatenate((offsets[:-1], breaks + 1)))
    edges = edges[edges < len(raw)]
    line_of_word = np.searchsorted(edges, words.starts, side="right") - 1
    line_hash = np.zeros(len(edges), dtype=np.uint64)
    place = np.arange(len(of), dtype=np.uint64) - words.bounds[of].astype(np.uint64)
    first_word = np.searchsorted(words.starts, edges)
    place -= (first_word[line_of_word] - words.bounds[of]).astype(np.uint64)
    np.add.at(line_hash, line_of_word, mix(hashes + place))
    line_words = np.bincount(line_of_word, minlength=len(edges))
    line_owner = owner[edges]
    full = line_words > 0
    distinct_lines, _ = _repeats(line_owner[full], line_hash[full], n)
    full_lines = np.maximum(np.bincount(line_owner[full], minlength=n), 1)
    short = np.bincount(line_owner[full & (line_words < 4)], minlength=n)

    out = np.stack(
        [
            np.log1p(size), np.log1p(count), np.log(lines), *kinds.T,
            np.bincount(of, weights=length, minlength=n) / some, share(length > 15), distinct / some, top / some,
            np.bincount(of[1:][within & (hashes[1:] == hashes[:-1])], minlength=n) / some, pairs / some,
            share(last == 6), share(length == 1), count / full_lines, distinct_lines / full_lines, short / full_lines, entropy,
        ],
        axis=1,
    )
    out[size == 0] = 0
    return out


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the text statistics of every row."""
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{s} double" for s in STATISTICS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                values = text_statistics(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(v) for v in values.T)], names=["doc_id", *STATISTICS]
                )

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def tree_rules(tree: str, names: list[str]) -> list[str]:
    """Every path from the root of a printed decision tree, as an SQL condition."""
    path: list[tuple[int, str]] = []
    rules = []
    for line in tree.splitlines():
        if found := re.match(r"(\s*)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(found[1])
            path = [p for p in path if p[0] < depth]
            path.append((depth, f"{names[int(found[2])]} {found[3]} {float(found[4])!r}D"))
            rules.append(" AND ".join(sorted(condition for _, condition in path)))
    return rules


@dataclass
class RuleEnsemble:
    """Weighted rules whose sum is the log-odds of good quality."""

    rules: list[tuple[str, float]]
    intercept: float

    def score(self) -> Column:
        """The probability of good quality as an expression over the statistics."""
        parts = [f"IF({rule}, {weight!r}D, 0D)" for rule, weight in self.rules]
        return F.expr(f"1 / (1 + exp(-({' + '.join([f'{self.intercept!r}D', *parts])})))")


def fit_rules(
    labelled: DataFrame, *, trees: int = TREES, depth: int = DEPTH, penalty: float = PENALTY, seed: int = 7
) -> RuleEnsemble:
    """Learn an ensemble from rows of statistics with a ``label`` of 0 or 1.

    Without rows of both labels no rule can be learnt; the score is then the
    share of label 1, or one half without any rows.
    """
    ones, n = labelled.agg(F.sum("label"), F.count("label")).first()
    if not n or ones in (0, n):
        share = min(max((ones or 0) / n, 0.001), 0.999) if n else 0.5
        return RuleEnsemble([], float(np.log(share / (1 - share))))
    # Both labels weigh the same in the trees, so that rare bad documents get rules too.
    balance = F.when(F.col("label") == 1, n / (2 * ones)).otherwise(n / (2 * (n - ones)))
    rows = cut_lineage(labelled.select("label", *STATISTICS, balance.alias("balance")))
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, featureSubsetStrategy="0.5", subsamplingRate=0.7, seed=seed, weightCol="balance", minInstancesPerNode=5
    ).fit(rows.select("label", "balance", array_to_vector(F.array(*STATISTICS)).alias("features")))
    rules = sorted({rule for tree in forest.trees for rule in tree_rules(tree.toDebugString, STATISTICS)})
    if not rules:
        return RuleEnsemble([], float(np.log(ones / (n - ones))))
    hits = F.array(*(F.expr(f"IF({rule}, 1D, 0D)") for rule in rules))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(
        cut_lineage(rows.select("label", hits.alias("hits"))).select("label", array_to_vector("hits").alias("features"))
    )
    weights = lasso.coefficients.toArray()
    return RuleEnsemble([(r, float(w)) for r, w in zip(rules, weights, strict=True) if w], float(lasso.intercept))


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """True for the fold of documents that training never sees, chosen by the id's CRC-32."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Each document's probability of good quality, learnt from the labels outside the held-out fold.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality`` (0 or 1); further columns are ignored.  Only the text enters
    the score.  Rows of ``labels`` with a null id or quality are ignored.
    Returns ``doc_id``, ``held_out`` and ``score``, one row per input row; null
    and empty texts get the score that the rules give to all zeros.
    """
    statistics = cut_lineage(with_statistics(spread(docs)))
    known = labels.filter("doc_id is not null and quality is not null").select(
        "doc_id", F.col("quality").cast("double").alias("label")
    )
    training = statistics.filter(~held_out()).join(known, "doc_id").drop("doc_id")
    return statistics.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), fit_rules(training).score().alias("score"))


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score and verdict."""
    scores = score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scores.withColumn("predicted", F.when(F.col("score") >= THRESHOLD, 1).otherwise(0))
