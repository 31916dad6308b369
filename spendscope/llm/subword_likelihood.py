"""Score texts by their marginal probability over all ways to cut their words into pieces.

An existing vocabulary of word pieces gives the units and, by the order of
its scores, their first weights.  A word can be cut into pieces in many ways;
its probability is the sum over all of them, which a forward recursion over
the word's characters computes in log space.  The pieces' weights are then
re-estimated from the distinct words of the training texts, with expected
counts from forward and backward recursions.

A word that the training texts hold is one piece too.  Whole words keep their
counts less a discount, and what the discounts free goes to the pieces, so
known and new words share one distribution.  Words are independent: a text's
log-probability is the sum over its words and its end, the empty word.

All of that happens once per distinct word, not once per occurrence.  Texts
look up their frequent words in a table of bounded size that every task gets;
the words beyond it are rare by construction, so joining them meets no
frequent key.
"""

from __future__ import annotations

import math
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm.textbatch import BETWEEN_SPACES, Words, slices
from spendscope.sources.files import cut_lineage, read_table, spread

WORD_START = "▁"
END = "</s>"
PASSES = 1
# Weight of the vocabulary's own scores against the counts, in pieces.
PRIOR = 100
FREQUENT_WORDS = 300_000
_NEVER = -math.inf


def vocabulary_scores(model_file: str) -> dict[str, float]:
    """Natural log weights of the pieces of a SentencePiece vocabulary, and of its end mark.

    Pieces whose scores are ranks (as in merge vocabularies) are weighted by
    one over the rank.  Bytes, written ``<0x..>``, spell characters that no
    piece holds.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = {
        model.id_to_piece(i): model.get_score(i)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
    }
    order = sorted(pieces, key=lambda piece: (not piece.startswith("<0x"), -pieces[piece], piece))
    return normalised({piece: 1 / (rank + 2) for rank, piece in enumerate([END, *order])})


def normalised(counts: dict[str, float]) -> dict[str, float]:
    """Log weights that sum to one over the pieces that begin a word, and over those that go on or end it."""
    total = defaultdict(float)
    for piece, n in counts.items():
        total[piece.startswith(WORD_START)] += n
    return {piece: math.log(n / total[piece.startswith(WORD_START)]) for piece, n in counts.items()}


def _arrivals(word: str, weights: dict[str, float], longest: int) -> list[list[tuple[int, str, float]]]:
    """For every place in the word, the pieces that end there: start, piece, weight.

    A character that is no piece is spelled by its bytes.
    """
    get = weights.get
    ends: list[list[tuple[int, str, float]]] = [[] for _ in range(len(word) + 1)]
    for j in range(1, len(word) + 1):
        at = ends[j]
        for i in range(j - longest if j > longest else 0, j):
            piece = word[i:j]
            weight = get(piece)
            if weight is not None:
                at.append((i, piece, weight))
        if get(word[j - 1]) is None:
            names = [f"<0x{b:02X}>" for b in word[j - 1].encode("utf-8", "replace")]
            at.append((j - 1, " ".join(names), sum(weights[name] for name in names)))
    return ends


def log_sum(logs: list[float]) -> float:
    """The log of a sum of numbers given by their logs."""
    most = max(logs)
    return most if len(logs) == 1 or most == _NEVER else most + math.log(sum([math.exp(x - most) for x in logs]))


def _forward(ends: list[list[tuple[int, str, float]]]) -> list[float]:
    """The log probability of reaching each place, over all ways to cut what lies before it."""
    reach = [0.0]
    for at in ends[1:]:
        reach.append(log_sum([reach[i] + weight for i, _, weight in at]))
    return reach


def log_probability(word: str, weights: dict[str, float], longest: int) -> float:
    """The log of the summed probability of all ways to cut the word into pieces."""
    return _forward(_arrivals(WORD_START + word, weights, longest))[-1] + weights[END]


def expected_pieces(word: str, weights: dict[str, float], longest: int, into: dict[str, float]) -> None:
    """Add how often each piece is expected in the word."""
    ends = _arrivals(WORD_START + word, weights, longest)
    reach = _forward(ends)
    # The share of all ways that pass through each place, from the word's end to its start.
    share = [0.0] * len(reach)
    share[-1] = 1.0
    for j in range(len(ends) - 1, 0, -1):
        if share[j]:
            for i, piece, weight in ends[j]:
                part = share[j] * math.exp(reach[i] + weight - reach[j])
                share[i] += part
                into[piece] += part
    into[END] += 1


def word_counts(docs: DataFrame, training: Column) -> DataFrame:
    """Every distinct word of the texts: ``code`` (its hash), ``word`` and ``n``, its count in the training rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple] = []

        def merged() -> tuple[np.ndarray, np.ndarray, pa.Array]:
            codes, first, place = np.unique(np.concatenate([k[0] for k in kept]), return_index=True, return_inverse=True)
            n = np.bincount(place, weights=np.concatenate([k[1] for k in kept]), minlength=len(codes)).astype(np.int64)
            return codes, n, pa.concat_arrays([k[2] for k in kept]).take(pa.array(first))

        def rows() -> pa.RecordBatch:
            codes, n, words = merged()
            return pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), words.cast(pa.string()), pa.array(n)], names=["code", "word", "n"])

        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part.column("text"), BETWEEN_SPACES)
                used = np.repeat(part.column("training").to_numpy(zero_copy_only=False).astype(np.int64), np.diff(words.bounds))
                codes, first, place = np.unique(words.hashes(), return_index=True, return_inverse=True)
                kept.append((codes, np.bincount(place, weights=used, minlength=len(codes)), words.strings().take(pa.array(first))))
            if sum(len(k[0]) for k in kept) > 600_000:
                kept[:] = [merged()]
                if len(kept[0][0]) > 400_000:
                    yield rows()
                    kept.clear()
        if kept:
            yield rows()

    rows = docs.select("text", training.alias("training")).mapInArrow(count, "code bigint, word string, n bigint")
    return rows.groupBy("code", "word").agg(F.sum("n").alias("n"))


def fit_weights(words: DataFrame, weights: dict[str, float], *, passes: int = PASSES, prior: float = PRIOR) -> dict[str, float]:
    """Re-estimate the pieces' weights from the distinct words in the column ``word``."""
    first = weights
    for _ in range(passes):
        known = words.sparkSession.sparkContext.broadcast(weights)

        def expect(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            weights, total = known.value, defaultdict(float)
            longest = max(map(len, weights))
            for batch in batches:
                for word in batch.column("word").to_pylist():
                    expected_pieces(word, weights, longest, total)
            single: dict[str, float] = defaultdict(float)
            for pieces, n in total.items():
                for piece in pieces.split(" "):
                    single[piece] += n
            yield pa.RecordBatch.from_arrays([pa.array(single.keys(), pa.string()), pa.array(single.values(), pa.float64())], names=["piece", "n"])

        found = words.select("word").mapInArrow(expect, "piece string, n double")
        counts = {r.piece: r.n for r in found.groupBy("piece").agg(F.sum("n").alias("n")).collect()}
        weights = normalised({piece: counts.get(piece, 0) + prior * math.exp(w) for piece, w in first.items()})
    return weights


def subword_likelihood(docs: DataFrame, training: Column, weights: dict[str, float]) -> DataFrame:
    """Log10 probabilities of all texts, learnt from the rows where ``training`` holds.

    ``docs`` has ``doc_id`` and ``text``; further columns are ignored.  Words
    stand between white space and are lower-cased (A-Z); every text ends with
    a mark that counts as a token.  Returns, per input row, ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens that the training texts hold),
    ``train_tokens``, ``base_score`` (whole words with one added to each
    count) and ``score`` (the subword model).  A null text is empty: its only
    token is the end.  Without training rows the vocabulary's own weights count.
    """
    training = F.coalesce(training, F.lit(False))
    docs = spread(docs.select("doc_id", "text", training.alias("training")))
    context = docs.sparkSession.sparkContext
    words = cut_lineage(word_counts(docs, F.col("training")))
    texts = docs.filter("training").count()
    n, distinct, once, twice = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), *(F.count_if(c) for c in (F.col("n") > 0, F.col("n") == 1, F.col("n") == 2))
    ).first()
    n, distinct = n + texts, distinct + (texts > 0)
    if texts:
        weights = fit_weights(words.filter("n > 0"), weights)
    known = context.broadcast(weights)
    discount = once / (once + 2 * twice) if once else 0.5
    # The share of new words: what the discounts leave of the whole words' counts.
    new = discount * distinct / n if texts else 1.0

    def word_score(word: str, count: int, weights: dict[str, float], longest: int) -> float:
        pieces = math.log(new) + log_probability(word, weights, longest)
        return log_sum([pieces, math.log((count - discount) / n) if count else _NEVER]) / math.log(10)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = known.value
        longest = max(map(len, weights))
        for batch in batches:
            rows = zip(batch.column("word").to_pylist(), batch.column("n").to_pylist(), strict=True)
            score = [word_score(word, count, weights, longest) for word, count in rows]
            yield pa.RecordBatch.from_arrays([batch.column("code"), batch.column("n"), pa.array(score, pa.float64())], names=["code", "n", "score"])

    scored = cut_lineage(words.mapInArrow(weigh, "code bigint, n bigint, score double"))
    # The table for the tasks: all words above the count that keeps it within its bound.
    room, limit = FREQUENT_WORDS, 0
    for row in scored.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).toLocalIterator():
        room -= row.words
        limit = row.n
        if room < 0:
            break
    else:
        limit = -1
    frequent = scored.filter(F.col("n") > limit).toArrow().sort_by("code")
    table = context.broadcast([frequent.column(c).to_numpy() for c in ("code", "n", "score")])
    unit = math.log10(n + distinct + 1)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts, scores = table.value
        bases = np.log10(counts + 1.0) - unit
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part.column("text"), BETWEEN_SPACES)
                sizes = np.diff(words.bounds)
                own = words.hashes().view(np.int64)
                at = np.minimum(np.searchsorted(codes, own), max(len(codes) - 1, 0))
                here = codes[at] == own if len(codes) else np.zeros(len(own), dtype=bool)
                owner = np.repeat(np.arange(len(part)), sizes)
                found, of = at[here], owner[here]
                add = lambda values: pa.array(np.bincount(of, weights=values, minlength=len(part)))
                bounds = np.concatenate(([0], np.cumsum(np.bincount(owner[~here], minlength=len(part))))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"), pa.array(sizes), add(counts[found] > 0), add(bases[found]), add(scores[found]),
                        pa.ListArray.from_arrays(pa.array(bounds), pa.array(own[~here])),
                    ],
                    names=["doc_id", "words", "known", "base", "score", "rare"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    parts = cut_lineage(
        docs.select("doc_id", "text")
        .mapInArrow(look_up, f"doc_id {kind}, words bigint, known double, base double, score double, rare array<bigint>")
        .withColumn("row", F.monotonically_increasing_id())
    )
    rare = (
        parts.select("row", F.explode("rare").alias("code"))
        .join(scored.filter(F.col("n") <= limit), "code")
        .groupBy("row")
        .agg(F.count_if(F.col("n") > 0).alias("rare_known"), F.sum(F.log10(F.col("n") + 1) - unit).alias("rare_base"), F.sum("score").alias("rare_score"))
    )
    zero = lambda column: F.coalesce(column, F.lit(0))
    return parts.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        (F.col("words") + 1).alias("n_tokens"),
        (F.col("known") + zero("rare_known") + int(texts > 0)).cast("bigint").alias("n_known"),
        F.lit(n).cast("bigint").alias("train_tokens"),
        (F.col("base") + zero("rare_base") + (math.log10(texts + 1) - unit)).alias("base_score"),
        (F.col("score") + zero("rare_score") + word_score("", texts, weights, max(map(len, weights)))).alias("score"),
    )


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the seventh of the documents that the model never learns from, chosen by the id's CRC-32."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 7 == 2


def run_subword_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability under the subword model and under whole-word counts."""
    weights = vocabulary_scores(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = subword_likelihood(read_table(spark, data_dir, "documents"), ~held_out(), weights)
    return found.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
