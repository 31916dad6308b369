"""Find passages that several documents share, and keep the first occurrence.

The units are sentences: what stands between line feeds and marks that end a
sentence.  Each unit is normalised and hashed, the digests are grouped over
all documents, and the occurrence with the smallest document id and offset
ranks first.  Later occurrences that follow one another form a passage.

Passages also begin and end within sentences.  So all runs of as many words as
a passage needs are hashed and grouped too, and those that stood before are
joined with the sentences that they meet.  A passage of enough words is
reported with its place in the original text and the place of the occurrence
that stays.

There are as many runs as words, and most stand only once.  Equal runs share
the smallest hash among the shorter runs within them, so a first look at these
few keys tells which runs have to be compared at all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm.textbatch import BETWEEN_SPACES, INVERSE, MULTIPLIER, Words, mix, powers, slices
from spendscope.sources.files import read_table, spread

# Short sentences count too: one that stands nowhere else ends a passage and stays.
MIN_UNIT_WORDS = 1
MIN_PASSAGE_WORDS = 25
# Characters of text whose runs are compared in one bucket.
BUCKET_CHARS = 8_000_000
# Bytes of text handled at once, and the most bits that say which runs may be repeated.
SLICE_BYTES = 1 << 21
FILTER_BITS = 1 << 27

_UNIT = re.compile(r"[^\n.!?。！？]+[.!?。！？]*")
_WORD, _SPACE = r"[^ \t-\r]+", r"[ \t-\r]+"


def units_of(text: str, min_words: int) -> Iterator[tuple[bytes, int, int]]:
    """Digest, start and number of words of each sentence with enough words."""
    for found in _UNIT.finditer(text):
        words = found[0].lower().split()
        if len(words) >= min_words:
            yield blake2b(" ".join(words).encode("utf-8", "replace"), digest_size=8).digest(), found.start(), len(words)


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` hashes in a row."""
    n = max(1 << 16, 1 << len(hashes).bit_length())
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * powers(MULTIPLIER, n)[: len(hashes)], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * powers(INVERSE, n)[: max(len(sums) - size, 0)])


def least_places(values: np.ndarray, size: int) -> np.ndarray:
    """Where the smallest of each ``size`` values in a row stands, the first of equal ones."""
    places, width = np.arange(len(values)), 1
    while width < size:
        step = min(width, size - width)
        left, right = places[:-step], places[step:]
        places = np.where(values[left] <= values[right], left, right)
        width += step
    return places


def packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for the numbers between each two bounds."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


class Runs:
    """The runs of ``size`` words within each text of a batch.

    ``whole`` holds their first words.  The ``key`` of a run is the smallest
    hash among the shorter runs within it, and ``place`` is where that one
    stands: equal runs have equal keys, and neighbours mostly share theirs.
    """

    def __init__(self, part: pa.RecordBatch, size: int):
        # Lower-casing goes by code point, so places stay the same.
        self.words = Words(pc.utf8_lower(part.column("text")), BETWEEN_SPACES)
        self.hashes = self.words.hashes()
        self.text = np.repeat(np.arange(len(part)), np.diff(self.words.bounds))
        self.whole = np.flatnonzero(self.text[size - 1 :] == self.text[: max(len(self.text) - size + 1, 0)])
        self.key, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        if len(self.whole):
            short = (size + 1) // 2
            keys = run_hashes(self.hashes, short)
            self.place = least_places(keys, size - short + 1)[self.whole]
            self.key = keys[self.place]


def by_bucket(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts keys of one bucket together, and their buckets in that order."""
    bucket = (keys % np.uint64(buckets)).astype(np.uint16 if buckets < 1 << 16 else np.int64)
    order = np.argsort(bucket, kind="stable")
    return order, bucket[order].astype(np.int64)


def filter_bit(keys: np.ndarray, buckets: int, bits: int) -> np.ndarray:
    """Which of its bucket's ``bits`` stands for each key."""
    return (keys // np.uint64(buckets) % np.uint64(bits)).astype(np.int64)


class RepeatedKeys:
    """The keys that several runs may have, as one bit for each of a bounded number of hash values."""

    def __init__(self, docs: DataFrame, size: int, buckets: int):
        bits = min(1 << 18, FILTER_BITS // buckets // 8 * 8 or 8)
        self.buckets, self.bits = buckets, bits

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text", SLICE_BYTES):
                    runs = Runs(part, size)
                    # Neighbours with one key in one place count once.
                    keys = runs.key[np.diff(runs.place, prepend=-1) != 0]
                    order, bucket = by_bucket(keys, buckets)
                    each = np.searchsorted(bucket, np.arange(buckets + 1))
                    yield pa.RecordBatch.from_pydict({"bucket": pa.array(np.arange(buckets)), "keys": packed(keys[order], each)})

        def mark(table: pa.Table) -> pa.Table:
            keys = np.sort(np.frombuffer(b"".join(table.column("keys").to_pylist()), np.uint64))
            marks = np.zeros(bits, dtype=bool)
            marks[filter_bit(keys[1:][keys[1:] == keys[:-1]], buckets, bits)] = True
            return pa.table({"bucket": table.column("bucket")[:1], "marks": pa.array([np.packbits(marks, bitorder="little").tobytes()], pa.binary())})

        dealt = spread(docs).mapInArrow(deal, "bucket bigint, keys binary")
        marks = np.zeros((buckets, bits // 8), dtype=np.uint8)
        for row in dealt.groupBy("bucket").applyInArrow(mark, "bucket bigint, marks binary").collect():
            marks[row.bucket] = np.frombuffer(row.marks, np.uint8)
        self.marks = docs.sparkSession.sparkContext.broadcast(marks.reshape(-1))

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """False where only one run has the key."""
        bucket = (keys % np.uint64(self.buckets)).astype(np.int64)
        bit = bucket * self.bits + filter_bit(keys, self.buckets, self.bits)
        return (self.marks.value[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1


def _dealt_runs(part: pa.RecordBatch, size: int, repeated: RepeatedKeys) -> dict[str, pa.Array]:
    """The hashes of the runs of ``size`` words that may stand elsewhere too, packed by bucket.

    Neighbours in one bucket need only their distance in characters, which is
    0 where a new stretch of neighbours begins.
    """
    runs = Runs(part, size)
    some = np.flatnonzero(repeated.may_hold(runs.key))
    order, bucket = by_bucket(runs.key[some], repeated.buckets)
    whole = runs.whole[some[order]]
    run = run_hashes(runs.hashes, size)[whole] if len(whole) else np.zeros(0, np.uint64)
    words, text = runs.words, runs.text[whole]
    points = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))
    start = points[words.starts[whole]] - points[words.offsets[text]]
    step = np.diff(start, prepend=0)
    new = (np.diff(whole, prepend=-1) != 1) | (np.diff(text, prepend=-1) != 0) | (np.diff(bucket, prepend=-1) != 0) | (step > 255)
    doc = part.column("doc_id").to_numpy().astype(np.int64)[text[new]]
    each = np.searchsorted(bucket, np.arange(repeated.buckets + 1))
    stretches = np.searchsorted(bucket[new], np.arange(repeated.buckets + 1))
    return {
        "runs": packed(run, each), "steps": packed(np.where(new, 0, step).astype(np.uint8), each),
        "run_docs": packed(doc, stretches), "run_starts": packed(start[new].astype(np.int32), stretches),
    }


def _dealt_units(part: pa.RecordBatch, min_words: int, buckets: int) -> dict[str, pa.Array]:
    """The digests of all sentences, numbered within each text and packed by bucket."""
    digests, places = [], []
    for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
        for number, (digest, start, words) in enumerate(units_of(text or "", min_words)):
            digests.append(digest)
            places.append((doc, number, start, words))
    unit = np.frombuffer(b"".join(digests), dtype=np.uint64)
    order, bucket = by_bucket(unit, buckets)
    each = np.searchsorted(bucket, np.arange(buckets + 1))
    doc, number, start, words = np.array(places, dtype=np.int64).reshape(-1, 4)[order].T
    return {
        "units": packed(unit[order], each), "unit_docs": packed(doc, each), "numbers": packed(number.astype(np.int32), each),
        "unit_starts": packed(start.astype(np.int32), each), "words": packed(words.astype(np.int32), each),
    }


def first_places(keys: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each entry, the number of the entry that has its key and stands first."""
    first = np.arange(len(keys))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    shared = order[np.append(same, False) | np.append(False, same)] if len(keys) else order
    if len(shared):
        shared = shared[np.lexsort((starts[shared], docs[shared], keys[shared]))]
        new = np.append(True, keys[shared[1:]] != keys[shared[:-1]])
        first[shared] = shared[np.maximum.accumulate(np.where(new, np.arange(len(shared)), 0))]
    return first


_KINDS = {
    "runs": np.uint64, "steps": np.uint8, "run_docs": np.int64, "run_starts": np.int32,
    "units": np.uint64, "unit_docs": np.int64, "numbers": np.int32, "unit_starts": np.int32, "words": np.int32,
}


def repeats(docs: DataFrame, min_unit_words: int, size: int) -> DataFrame:
    """Sentences, and runs of ``size`` words, that stood before in any text.

    A row is a sentence (its ``number`` in the text, ``last`` is -1) or a
    stretch of runs (``last`` is where the last one begins), with the first
    place of what begins at ``start``.  All hashes are dealt into buckets as
    packed arrays, so that no row is made per word or sentence.
    """
    docs = docs.filter("doc_id is not null").select("doc_id", "text")
    buckets = int((docs.agg(F.sum(F.length("text"))).first()[0] or 0) // BUCKET_CHARS) + 1
    repeated = RepeatedKeys(docs, size, buckets)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                columns = _dealt_runs(part, size, repeated) | _dealt_units(part, min_unit_words, buckets)
                yield pa.RecordBatch.from_pydict({"bucket": pa.array(np.arange(buckets))} | columns)

    def later(table: pa.Table) -> pa.Table:
        runs, steps, run_docs, run_starts, units, docs, numbers, starts, words = (
            np.frombuffer(b"".join(table.column(c).to_pylist()), kind) for c, kind in _KINDS.items()
        )
        first = first_places(units, docs, starts)
        again = np.flatnonzero((docs != docs[first]) | (starts != starts[first]))
        first = first[again]
        sentences = [docs[again], numbers[again], starts[again], np.full(len(again), -1), words[again], docs[first], starts[first]]

        new = steps == 0
        stretch = np.cumsum(new) - 1
        moved = np.cumsum(steps, dtype=np.int64)
        start = run_starts[stretch] + moved - moved[new][stretch]
        doc = run_docs[stretch]
        first = first_places(runs, doc, start)
        again = first != np.arange(len(first))
        begin = np.flatnonzero(again & (new | ~np.append(False, again[:-1])[: len(again)]))
        end = np.flatnonzero(again & (np.append(new[1:], True) | ~np.append(again[1:], False))[: len(again)])
        first = first[begin]
        stretches = [doc[begin], np.full(len(begin), -1), start[begin], start[end], np.full(len(begin), size), doc[first], start[first]]
        columns = [np.concatenate(pair) for pair in zip(sentences, stretches, strict=True)]
        return pa.table({c: pa.array(x.astype(kind)) for (c, kind), x in zip(names.items(), columns, strict=True)})

    names = {"doc_id": np.int64, "number": np.int32, "start": np.int32, "last": np.int32, "words": np.int32,
             "first_doc": np.int64, "first_start": np.int32}
    dealt = spread(docs).mapInArrow(deal, "bucket bigint, " + ", ".join(f"{c} binary" for c in _KINDS))
    return dealt.groupBy("bucket").applyInArrow(
        later, "doc_id bigint, number int, start int, last int, words int, first_doc bigint, first_start int"
    )


def _spans(text: str, found: list[tuple], size: int, run: re.Pattern) -> list[tuple]:
    """Start, end, words (None: to be counted) and first place of the repeated runs and of the repeated sentences in a row."""
    spans, previous = [], None
    for number, start, last, words, *first in sorted(found):
        if last >= 0:
            spans.append((start, 0, run.match(text, last).end(), size if last == start else None, *first))
            continue
        end = _UNIT.match(text, start).end()
        if previous is not None and number <= previous + 1:
            begin, _, _, so_far, *rest = spans[-1]
            spans[-1] = (begin, 1, end, so_far + words, *rest)
        else:
            spans.append((start, 1, end, words, *first))
        previous = number
    # Of a run and a sentence that begin together, the run comes first.
    return [(start, *rest) for start, _, *rest in sorted(spans, key=lambda span: span[:2])]


def _joined(text: str, spans: list[tuple]) -> Iterator[tuple]:
    """Start, end, words and first place of the passages that the spans of one text make up."""
    passage = None
    for start, end, words, *first in spans:
        if passage and (start <= passage[1] or not text[passage[1] : start].strip()):
            if end > passage[1]:
                passage[1:3] = end, None
        else:
            if passage:
                yield tuple(passage)
            passage = [start, end, words, *first]
    if passage:
        yield tuple(passage)


def repeated_passages(
    docs: DataFrame, *, min_unit_words: int = MIN_UNIT_WORDS, min_words: int = MIN_PASSAGE_WORDS
) -> DataFrame:
    """Passages of ``docs`` (a unique integer ``doc_id``, ``text``) that occurred before.

    Returns ``doc_id``, ``start`` and ``end`` (code points, end exclusive),
    ``n_words``, and where the passage begins in the text that keeps it:
    ``kept_doc_id`` and ``kept_start``.  Every run of ``min_words`` words that
    stood before belongs to a passage, wherever its sentences begin and end,
    and so do repeated sentences in a row.  Both are compared without case and
    by single spaces.  Sentences of fewer than ``min_unit_words`` are neither
    compared nor a gap in a passage.  A passage may repeat within one
    document.  Null texts and rows without an id have no passages.
    """
    one = F.struct("number", "start", "last", "words", "first_doc", "first_start")
    # Texts whose repeated sentences hold too few words together have no passage.
    found = (
        repeats(docs, min_unit_words, min_words).groupBy("doc_id")
        .agg(F.collect_list(one).alias("found"), F.sum("words").alias("words"))
        .filter(F.col("words") >= min_words).drop("words")
    )
    run = re.compile(rf"(?:{_WORD}{_SPACE}){{{min_words - 1}}}{_WORD}")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("found")
            bounds, fields = lists.offsets.to_numpy(), [field.to_numpy() for field in lists.values.flatten()]
            for i in range(len(batch)):
                doc, text = batch.column("doc_id")[i].as_py(), batch.column("text")[i].as_py()
                own = list(zip(*(field[bounds[i] : bounds[i + 1]].tolist() for field in fields), strict=True))
                rows = []
                for start, end, words, *first in _joined(text, _spans(text, own, min_words, run)):
                    words = len(text[start:end].split()) if words is None else words
                    if words >= min_words:
                        rows.append((doc, start, end, words, *first))
                if rows:
                    columns = zip(*rows, strict=True)
                    kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32())
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    names = ["doc_id", "start", "end", "n_words", "kept_doc_id", "kept_start"]
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").join(found, "doc_id")
    return texts.mapInArrow(join, "doc_id bigint, start int, end int, n_words bigint, kept_doc_id bigint, kept_start int")


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with the passages cut out, and ``removed``: the passages, with their places in the original text."""
    passage = F.struct("start", "end", *(c for c in passages.columns if c not in ("doc_id", "start", "end")))
    cuts = passages.groupBy("doc_id").agg(F.array_sort(F.collect_list(passage)).alias("removed"))
    kept = F.expr(
        "concat(aggregate(removed, named_struct('text', '', 'at', 0), (s, r) -> named_struct('text', "
        "concat(s.text, substring(text, s.at + 1, r.start - s.at)), 'at', r.end)).text, "
        "substring(text, element_at(removed, -1).end + 1))"
    )
    return docs.select("doc_id", "text").join(cuts, "doc_id", "left").select(
        "doc_id", F.when(F.col("removed").isNull(), F.col("text")).otherwise(kept).alias("text"), "removed"
    )


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage removed from the documents, with the place of the occurrence that stays.

    ``kept_sha256`` is the digest of the document's text without its passages.
    """
    docs = read_table(spark, data_dir, "documents")
    # One plan for both steps, so that the texts are dealt out by document only once.
    kept = without_passages(docs, repeated_passages(docs)).filter("removed is not null")
    digests = kept.select("doc_id", F.sha2("text", 256).alias("kept_sha256"), F.inline("removed"))
    return digests.select("doc_id", "start", "end", "n_words", "kept_doc_id", "kept_start", "kept_sha256")
