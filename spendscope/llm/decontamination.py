"""Find documents that contain passages of benchmark items.

A benchmark item is cut into windows of 13 consecutive words (an item of
fewer words is one window), and a document word is *hit* when it lies inside
an occurrence of any window.  The search is a prefix-filtered set join: words
are ordered by how rare they are over all documents, and because a window has
to be contained whole, its single rarest word is a sufficient prefix.  Only
places where that word occurs are looked at; the window's place around it
follows from the word's position, has to fit into the document, and is then
compared word by word.

The documents are read as they lie, without a shuffle.  The benchmark is the
small side: it is shipped to the tasks in blocks of bounded size, however
large it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm.textbatch import LETTERS_AND_DIGITS, Words, slices
from spendscope.operators.tables import union_all
from spendscope.sources.files import read_table, spread

# Characters of benchmark text searched for in one pass over the documents.
BLOCK_CHARS = 4_000_000
_FILTER_BITS = 20

OVERLAP_SCHEMA = "doc_id {id}, n_words bigint, spans array<struct<start:int,end:int>>, items array<string>"


@dataclass
class WindowIndex:
    """Windows of a block of items, sorted by the hash of their rarest word."""

    rarest: np.ndarray  # hash of the window's rarest word
    offset: np.ndarray  # its place in the window
    start: np.ndarray  # the window's first word in ``words``
    length: np.ndarray
    item: np.ndarray  # place in ``items``
    words: np.ndarray  # word hashes of all items
    items: list[str]
    maybe: np.ndarray  # by a hash's low bits: may it be a rarest word?


def item_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of the items, and each item's bounds in them."""
    words = Words(pa.array(texts, pa.string()), LETTERS_AND_DIGITS)
    return words.hashes(), words.bounds


def build_index(items: list[tuple[str, str | None]], window: int, frequency: dict[int, int]) -> WindowIndex:
    """Index the items' windows by their rarest word; ties go to the smaller hash."""
    hashes, bounds = item_words([text for _, text in items])
    vocabulary, place = np.unique(hashes, return_inverse=True)
    seen = np.array([frequency.get(int(h), 0) for h in vocabulary], dtype=np.int64)
    rank = np.empty(len(vocabulary), dtype=np.int64)
    rank[np.lexsort((vocabulary, seen))] = np.arange(len(vocabulary))
    ranks = rank[place]
    starts, lengths, owners, offsets = [], [], [], []
    for i in range(len(items)):
        a, b = int(bounds[i]), int(bounds[i + 1])
        if a == b:
            continue
        size = min(window, b - a)
        view = np.lib.stride_tricks.sliding_window_view(ranks[a:b], size)
        starts.append(np.arange(a, a + len(view)))
        offsets.append(view.argmin(axis=1))
        lengths.append(np.full(len(view), size))
        owners.append(np.full(len(view), i))
    join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
    start, length, owner, offset = join(starts), join(lengths), join(owners), join(offsets)
    rarest = hashes[start + offset]
    order = np.argsort(rarest, kind="stable")
    maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
    maybe[rarest & np.uint64((1 << _FILTER_BITS) - 1)] = True
    return WindowIndex(
        rarest[order], offset[order], start[order], length[order], owner[order], hashes, [i for i, _ in items], maybe
    )


def find_windows(words: Words, index: WindowIndex) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Occurrences of the index's windows: first word, word after the last, item."""
    hashes = words.hashes()
    at = np.flatnonzero(index.maybe[hashes & np.uint64((1 << _FILTER_BITS) - 1)])
    low = np.searchsorted(index.rarest, hashes[at], side="left")
    n = np.searchsorted(index.rarest, hashes[at], side="right") - low
    at, low, n = at[n > 0], low[n > 0], n[n > 0]
    found = []
    # One word may be the rarest of many windows: expand the pairs a bounded number at a time.
    for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(np.cumsum(n) // 1_000_000)) + 1):
        k = n[part]
        pair = np.repeat(low[part] - np.concatenate(([0], np.cumsum(k)[:-1])), k) + np.arange(k.sum())
        place = np.repeat(at[part], k)
        document = np.searchsorted(words.bounds, place, side="right") - 1
        first = place - index.offset[pair]
        fits = (first >= words.bounds[document]) & (first + index.length[pair] <= words.bounds[document + 1])
        first, pair = first[fits], pair[fits]
        for step in range(int(index.length[pair].max()) if len(pair) else 0):
            inside = step < index.length[pair]
            same = np.ones(len(pair), dtype=bool)
            same[inside] = hashes[first[inside] + step] == index.words[index.start[pair[inside]] + step]
            first, pair = first[same], pair[same]
        found.append((first, first + index.length[pair], index.item[pair]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _spans_by_text(words: Words, index: WindowIndex) -> tuple[list, list]:
    """Per text: the merged hit spans, in words from the text's start, and the sorted item ids."""
    n = len(words.bounds) - 1
    spans: list[list] = [[] for _ in range(n)]
    items: list[list] = [[] for _ in range(n)]
    first, end, item = find_windows(words, index)
    if len(first):
        order = np.argsort(first, kind="stable")
        first, end, item = first[order], end[order], item[order]
        text = np.searchsorted(words.bounds, first, side="right") - 1
        reach = np.maximum.accumulate(end)
        # A new span begins behind all that was hit before, or with a new text.
        new = np.concatenate(([True], (first[1:] > reach[:-1]) | (text[1:] > text[:-1])))
        begins = np.flatnonzero(new)
        for a, b in zip(begins, np.append(begins[1:], len(first)), strict=True):
            t = text[a]
            spans[t].append({"start": int(first[a] - words.bounds[t]), "end": int(reach[b - 1] - words.bounds[t])})
        for t, i in np.unique(np.stack((text, item)), axis=1).T:
            items[t].append(index.items[i])
    return spans, [sorted(set(x)) for x in items]


def _with_merged_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose ``spans``, in any order and overlapping, become sorted ones with words between them."""
    for batch in batches:
        column = batch.column("spans")
        every, sizes = column.flatten(), column.value_lengths().to_numpy()
        row = np.repeat(np.arange(len(sizes)), sizes)
        start, end = (every.field(name).to_numpy().astype(np.int64) for name in ("start", "end"))
        order = np.lexsort((start, row))
        # Rows lie so far apart that no span reaches the next one.
        apart = row * (int(end.max(initial=0)) + 2)
        start, end = (start + apart)[order], np.maximum.accumulate((end + apart)[order])
        new = np.ones(len(row), dtype=bool)
        new[1:] = start[1:] > end[:-1]
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(row))[: len(first)] - 1
        back = apart[first]
        merged = pa.StructArray.from_arrays(
            [pa.array(x - back, pa.int32()) for x in (start[first], end[last])], names=["start", "end"]
        )
        bounds = np.concatenate(([0], np.cumsum(np.bincount(row[first], minlength=len(sizes)))))
        spans = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), merged)
        yield batch.set_column(batch.schema.get_field_index("spans"), "spans", spans)


def _word_frequency(docs: DataFrame, vocabulary: np.ndarray) -> dict[int, int]:
    """How often each of the given word hashes occurs in all documents."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = known.value
        maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
        maybe[vocabulary & np.uint64((1 << _FILTER_BITS) - 1)] = True
        total = np.zeros(len(vocabulary) + 1, dtype=np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                hashes = Words(part.column("text"), LETTERS_AND_DIGITS).hashes()
                hashes = hashes[maybe[hashes & np.uint64((1 << _FILTER_BITS) - 1)]]
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                total += np.bincount(place[vocabulary[place] == hashes], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["word", "n"])

    counts = docs.mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {int(vocabulary[r.word]): r.n for r in counts.toLocalIterator()}


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 13, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Per document, the word spans that occur in a benchmark and the items they come from.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; further columns are ignored.  Returns ``doc_id``, ``n_words``,
    ``spans`` (merged, in words, end exclusive) and ``items`` (distinct ids as
    strings, sorted), one row per input row.

    A null text has no words.  Items without words or without an id are never
    found.  Items that share an id count as one.  A benchmark of more than
    ``block_chars`` is searched for in blocks, with the same result.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = OVERLAP_SCHEMA.format(id=id_type)
    benchmark = benchmark.filter("item_id is not null and text is not null").select(
        F.col("item_id").cast("string").alias("item_id"), "text"
    )
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = -(-chars // block_chars) or 1
    context = docs.sparkSession.sparkContext
    # Tells rows that share an id apart when the blocks' results are put together.
    digest = F.sha2("text", 256) if n_blocks > 1 else F.lit("")
    docs = spread(docs.select("doc_id", "text", digest.alias("digest")))

    def search(index):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            windows = WindowIndex(**index.value)
            for batch in batches:
                for part in slices(batch, "text"):
                    words = Words(part.column("text"), LETTERS_AND_DIGITS)
                    spans, items = _spans_by_text(words, windows)
                    yield pa.RecordBatch.from_arrays(
                        [
                            part.column("doc_id"),
                            pa.array(np.diff(words.bounds)),
                            pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                            pa.array(items, pa.list_(pa.string())),
                            part.column("digest"),
                        ],
                        names=["doc_id", "n_words", "spans", "items", "digest"],
                    )

        return run

    found = []
    for block in range(n_blocks):
        rows = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).collect()
        items = [(r.item_id, r.text) for r in rows]
        vocabulary = np.unique(item_words([text for _, text in items])[0])
        frequency = _word_frequency(docs, vocabulary) if len(vocabulary) else {}
        index = context.broadcast(vars(build_index(items, window, frequency)))
        found.append(docs.mapInArrow(search(index), f"{schema}, digest string"))
    if len(found) == 1:
        return found[0].drop("digest")
    # Equal rows have equal results, so one is put together for all of them and then repeated.
    whole = union_all(found).groupBy("doc_id", "digest").agg(
        F.first("n_words").alias("n_words"), F.flatten(F.collect_set("spans")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        (F.count("*") / n_blocks).cast("int").alias("copies"),
    )
    rows = whole.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return rows.select("doc_id", "n_words", "spans", "items").mapInArrow(_with_merged_spans, schema)


def contamination(docs: DataFrame, benchmark: DataFrame, *, window: int = 13, min_share: float = 0.05) -> DataFrame:
    """`benchmark_overlap` with the number of hit words and a verdict.

    A document is contaminated when at least one word, and at least
    ``min_share`` of its words, are hit.
    """
    n_hit = F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.start)")
    return (
        benchmark_overlap(docs, benchmark, window=window)
        .withColumn("n_hit", n_hit)
        .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * F.lit(min_share).cast("decimal(9,6)")))
    )


def run_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that occur in the benchmark, and whether they contaminate it."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )
