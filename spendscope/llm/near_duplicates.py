"""Group documents whose word shingles overlap, by weighted minwise hashing.

A document is the multiset of its runs of five words.  Its signature comes
from Poisson processes: every unit of a shingle's weight emits marks at rate 1
for each signature component, and a component keeps its earliest mark.  Two
documents agree in a component with a probability equal to their weighted
Jaccard similarity.  The weight axis is cut hierarchically at the powers of
two, one process per interval, and marks above a document's weight are thinned
out, so a shingle that occurs w times costs log w processes; marks later than
the time by which all components are filled are never drawn.

Documents with equal multisets are one node from then on.  Signatures are cut
into bands, the nodes of a band's bucket are compared with the bucket's
smallest node, and each such pair is verified on the whole texts.  That settles
most buckets with one comparison per member.  Buckets whose nodes are still in
different classes are then compared completely, in blocks of bounded size, so
that no link between candidates is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm.textbatch import LETTERS_AND_DIGITS, Words, mix, shingle_hashes, slices
from spendscope.operators.components import connected_classes
from spendscope.sources.files import cut_lineage, read_table, spread

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 20, 5
# Nodes of one bucket that a task compares at once, and rows dealt to one task's group.
BLOCK_NODES = 256
GROUP_ROWS = 1_000

_STEP = np.uint64(0x9E3779B97F4A7C15)


def weighted_units(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (shingle, text) pairs: shingle hash, text and the number of occurrences."""
    tagged = hashes ^ mix(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(tagged)
    tagged = tagged[order]
    first = np.flatnonzero(np.concatenate(([True], tagged[1:] != tagged[:-1]))) if len(tagged) else np.zeros(0, np.int64)
    weight = np.diff(np.append(first, len(tagged)))
    return hashes[order[first]], owner[order[first]], weight


def _uniform(bits: np.ndarray) -> np.ndarray:
    """(0, 1] from the upper 53 bits."""
    return ((bits >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53


def signatures(shingle: np.ndarray, owner: np.ndarray, weight: np.ndarray, n: int, size: int) -> np.ndarray:
    """An (n, size) array of weighted minwise hashes; rows without shingles are infinite."""
    total = np.bincount(owner, weights=weight, minlength=n)
    # Each shingle's weight intervals (0, 1], (1, 2], (2, 4], (4, 8], ... as far as its weight reaches.
    levels = np.ceil(np.log2(weight)).astype(np.int64) + 1
    unit = np.repeat(np.arange(len(shingle)), levels)
    level = np.arange(len(unit)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.where(level > 0, low, 1.0)
    seed = mix(shingle[unit] + level.astype(np.uint64) * _STEP)
    doc, top = owner[unit], weight[unit]
    out = np.full(n * size, np.inf)
    todo = total > 0
    limit = np.where(todo, (np.log(size) + 3) / np.maximum(total, 1), 0.0)
    while todo.any():
        # Texts of few shingles draw many marks from each: those are drawn in longer rows.
        rows = np.where(total < 8, 128, np.where(total < 64, 16, 2))
        for length in (2, 16, 128):
            at = np.flatnonzero((todo & (rows == length))[doc])
            _earliest_marks(out, size, length, seed[at], doc[at], low[at], width[at], top[at], limit[doc[at]])
        todo &= np.isinf(out.reshape(n, size)).any(axis=1)
        limit = np.where(todo, 2 * limit, limit)
    return out.reshape(n, size)


def _earliest_marks(out, size, length, seed, doc, low, width, top, limit) -> None:
    """Lower ``out`` to the marks that the given processes make until ``limit``, ``length`` marks a step."""
    time = np.zeros(len(seed))
    draw = np.arange(length, dtype=np.uint64) * _STEP
    simple = bool((top == 1).all())
    while len(seed):
        bits = mix(seed[:, None] + draw)
        gaps = np.log(_uniform(bits)) / (-size * width)[:, None]
        # Added one by one from the left, so that a mark's time is the same in every text.
        gaps[:, 0] += time
        times = np.cumsum(gaps, axis=1)
        row, column = np.nonzero(times <= limit[:, None])
        bits = mix(bits[row, column])
        component = doc[row] * size + (bits % np.uint64(size)).astype(np.int64)
        when = times[row, column]
        if not simple:
            within = low[row] + width[row] * _uniform(mix(bits)) <= top[row]
            component, when = component[within], when[within]
        np.minimum.at(out, component, when)
        on = times[:, -1] <= limit
        seed, doc, low, width, top, limit, time = (x[on] for x in (seed, doc, low, width, top, limit, times[:, -1]))
        draw = draw + np.full(1, length, dtype=np.uint64) * _STEP


def band_keys(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` components."""
    parts = signature.view(np.uint64).reshape(len(signature), bands, rows)
    key = np.zeros(parts.shape[:2], dtype=np.uint64)
    for r in range(rows):
        key = mix(key * _STEP + parts[:, :, r])
    return key


def sketch(docs: DataFrame, shingle_words: int, bands: int, rows: int) -> DataFrame:
    """Per document with words: a 128-bit digest of its shingle multiset, and its band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, bounds = shingle_hashes(Words(part.column("text"), LETTERS_AND_DIGITS), shingle_words)
                n = len(bounds) - 1
                shingle, owner, weight = weighted_units(hashes, np.repeat(np.arange(n), np.diff(bounds)))
                some = np.flatnonzero(np.diff(bounds))
                keys = band_keys(signatures(shingle, owner, weight, n, bands * rows), bands, rows)[some]
                digest = []
                for seed in (1, 2):
                    code = mix(mix(shingle + np.uint64(seed)) + weight.astype(np.uint64))
                    total = np.zeros(n, dtype=np.uint64)
                    np.add.at(total, owner, code)
                    digest.append(pa.array(total[some].view(np.int64)))
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(some) + 1, dtype=np.int32) * bands), pa.array(keys.ravel().view(np.int64))
                )
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(some)), *digest, lists], names=["doc_id", "high", "low", "bands"]
                )

    return docs.mapInArrow(run, "doc_id bigint, high bigint, low bigint, bands array<bigint>")


def overlap(a: pa.Array, b: pa.Array, shingle_words: int) -> np.ndarray:
    """Weighted Jaccard similarity of the texts of two columns, row by row."""
    sides = []
    for column in (a, b):
        hashes, bounds = shingle_hashes(Words(column, LETTERS_AND_DIGITS), shingle_words)
        sides.append(weighted_units(hashes, np.repeat(np.arange(len(a)), np.diff(bounds))))
    (sa, oa, wa), (sb, ob, wb) = sides
    tag = lambda s, o: s ^ mix(o.astype(np.uint64) + np.uint64(1))
    _, ia, ib = np.intersect1d(tag(sa, oa), tag(sb, ob), assume_unique=True, return_indices=True)
    shared = np.bincount(oa[ia], weights=np.minimum(wa[ia], wb[ib]), minlength=len(a))
    total = np.bincount(oa, weights=wa, minlength=len(a)) + np.bincount(ob, weights=wb, minlength=len(a)) - shared
    return shared / np.maximum(total, 1)


def _verified(pairs: DataFrame, texts: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """The pairs ``a``, ``b`` of nodes whose texts are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_a"):
                close = overlap(part.column("text_a"), part.column("text_b"), shingle_words) >= similarity
                yield pa.RecordBatch.from_arrays([part.column(c).filter(pa.array(close)) for c in ("a", "b")], names=["a", "b"])

    return (
        pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .mapInArrow(run, "a bigint, b bigint")
    )


def similarity_classes(shingle: np.ndarray, owner: np.ndarray, weight: np.ndarray, n: int, similarity: float) -> np.ndarray:
    """For each of ``n`` multisets, the first one that it is linked to, also over others.

    Two are linked when their weighted Jaccard similarity is high enough.

    A shingle of weight w counts as w separate units, so that the number of
    shared units is the sum of the smaller weights, and the shared units of
    all pairs are one matrix product.
    """
    copy = np.arange(weight.sum()) - np.repeat(np.cumsum(weight) - weight, weight)
    unit = np.repeat(shingle, weight) + copy.astype(np.uint64) * _STEP
    owner = np.repeat(owner, weight)
    _, column, seen = np.unique(unit, return_inverse=True, return_counts=True)
    total = np.bincount(owner, minlength=n)
    # Units that only one multiset holds are shared by no pair.
    number = np.cumsum(seen > 1) - 1
    common = seen[column] > 1
    column, owner = number[column[common]], owner[common]
    shared = np.zeros((n, n), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, (begin, begin + 4096))
        block = np.zeros((n, min(4096, int(column[-1]) + 1 - begin)), dtype=np.float32)
        block[owner[a:b], column[a:b] - begin] = 1
        shared += block @ block.T
    union = total[:, None] + total[None, :] - shared
    linked = shared / np.maximum(union, 1) >= similarity - 1e-9
    np.fill_diagonal(linked, True)
    first = np.arange(n)
    while True:
        nearer = np.where(linked, first, n).min(axis=1)
        if (nearer == first).all():
            return first
        first = nearer


def _links_within_buckets(buckets: DataFrame, texts: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """Links that join all similar nodes of each ``bucket``, at most one per node and block.

    A bucket is cut into blocks, and every pair of blocks is compared in one
    task; small buckets share a group.
    """
    sized = buckets.join(
        buckets.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_NODES).alias("blocks")), "bucket"
    )
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    paired = sized.withColumn("own", own).withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)"))).select(
        "node", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("part")
    )
    paired = cut_lineage(paired)
    n_groups = -(-paired.count() // GROUP_ROWS) or 1

    def compare(table: pa.Table) -> pa.Table:
        part, node = table.column("part").to_numpy(), table.column("node").to_numpy()
        order = np.argsort(part, kind="stable")
        cuts = np.flatnonzero(np.diff(part[order])) + 1
        found = []
        for rows in np.split(order, cuts):
            text = pa.concat_arrays(table.column("text").take(pa.array(rows)).chunks)
            hashes, bounds = shingle_hashes(Words(text, LETTERS_AND_DIGITS), shingle_words)
            units = weighted_units(hashes, np.repeat(np.arange(len(rows)), np.diff(bounds)))
            first = similarity_classes(*units, len(rows), similarity)
            joined = np.flatnonzero(first < np.arange(len(rows)))
            found.append(np.stack((node[rows[first[joined]]], node[rows[joined]])))
        first, other = np.concatenate(found, axis=1)
        return pa.table({"a": first, "b": other})

    return (
        paired.join(texts.select(F.col("doc_id").alias("node"), "text"), "node")
        .groupBy(F.pmod("part", F.lit(n_groups)))
        .applyInArrow(compare, "a bigint, b bigint")
    )


def near_duplicate_classes(
    docs: DataFrame,
    *,
    similarity: float = SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """The class of near duplicates that each document belongs to.

    ``docs`` has an integer ``doc_id`` and ``text``; further columns are
    ignored.  Two documents are linked when the weighted Jaccard similarity of
    their word shingles is at least ``similarity``; linked documents, also
    over others, are one class, named by its smallest id.  Words are runs of
    letters and digits in lower case.  A text of fewer words than a shingle is
    one shingle.

    Returns ``doc_id``, ``class_id`` and ``class_size``, one row per distinct
    id.  A null text or one without words is a class of its own, and rows
    without an id have no row.  Of rows that share an id one counts.
    """
    texts = docs.filter("doc_id is not null").select("doc_id", "text")
    sketches = cut_lineage(sketch(spread(texts), shingle_words, bands, rows))
    nodes = cut_lineage(sketches.groupBy("high", "low").agg(F.min("doc_id").alias("node")))
    members = (
        sketches.join(nodes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
        .select(F.col("doc_id").alias("node"), F.posexplode("bands").alias("band", "key"))
        .select("node", F.xxhash64("band", "key").alias("bucket"))
    )
    firsts = members.groupBy("bucket").agg(F.min("node").alias("first"), F.count("*").alias("n")).filter("n > 1")
    members = cut_lineage(members.join(firsts, "bucket").select("bucket", "node", "first"))
    texts = texts.join(members.select(F.col("node").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    star = members.filter("node <> first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    links = cut_lineage(_verified(star, texts, shingle_words, similarity))
    classes = connected_classes(links)

    # Buckets whose nodes are in several classes; those with the same nodes count once.
    named = members.join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
    mixed = (
        named.groupBy("bucket")
        .agg(F.min("class").alias("low"), F.max("class").alias("high"), F.count("*").alias("n"),
             F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("nodes"))
        .filter("low < high and n > 2")
        .groupBy("nodes", "n").agg(F.min("bucket").alias("bucket"))
    )
    mixed_members = members.join(mixed, "bucket", "left_semi").select("bucket", "node")
    more = cut_lineage(_links_within_buckets(mixed_members, texts, shingle_words, similarity))
    classes = connected_classes(links.union(more))

    by_node = nodes.join(classes, "node", "left").select("high", "low", F.coalesce("class", "node").alias("class_id"))
    found = sketches.select("doc_id", "high", "low").join(by_node, ["high", "low"]).select("doc_id", "class_id")
    found = found.groupBy("doc_id").agg(F.min("class_id").alias("class_id"))
    ids = docs.filter("doc_id is not null").select("doc_id").distinct()
    found = ids.join(found, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
    sizes = found.groupBy("class_id").agg(F.count("*").alias("class_size"))
    return found.join(sizes, "class_id").select("doc_id", "class_id", "class_size")


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near duplicates."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))
