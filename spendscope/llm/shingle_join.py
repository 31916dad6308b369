"""Link documents whose sets of word shingles are alike, without missing a link.

Two sets with enough in common share a subset of a size that follows from
theirs.  Small sets post all their subsets of that size: whoever posts the same
one is linked, with nothing left to compare.  Large sets have too many subsets.
They are found through inverted lists instead: a set posts its rarest shingles,
as many as guarantee that two alike sets meet in a list, and those that meet are
compared on their texts.  The boundary between small and large is the one with
the least cost for the sizes that occur.

Equal sets are one node from the start.  A node whose shingles stand mostly in no
other set can't be linked.  These are nearly all nodes of a usual table, so they are
left out before anything is posted.  In a list, the members are first
compared with one of them, in turns, which joins a group of near copies in a few
comparisons per member.  Only members of lists that still hold several classes
are compared with each other: likely partners are put into blocks, and two blocks
that meet in enough lists are compared at once, by scanning the inverted lists of
all the shingles that both hold.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendscope.llm.textbatch import BETWEEN_SPACES, Words, mix, shingle_hashes, slices
from spendscope.operators.components import connected_classes
from spendscope.operators.joins import broadcast_if_small
from spendscope.sources.files import cut_lineage, read_table, spread

SHINGLE_WORDS = 5
PERCENT = 80
# Sizes for which subsets are considered, and what comparing a large set costs, in posted keys.
MOST_SMALL, COMPARISON = 24, 50
# Shingles are ordered by how often their counter was hit; the links do not depend on that order.
COUNTERS = 1 << 16
# Shingles of documents whose keys a task looks through at once for those that several post.
TASK_SHINGLES = 1 << 22
# The part of all shingles that is looked at first for those that stand in one set alone, how many of
# them are compared in one bucket, and bytes of text whose shingles are dealt into buckets at once.
FIRST_PART, LONE_BUCKET, DEALT_BYTES = 0.3, 4_000_000, 1 << 22
# Ids of the texts that may be linked, up to which they are sent to where the texts are read.
MOST_SENT = 1_000_000
# The least share of links among the pairs of a turn for which another one is worth its many small jobs.
JOINING = 0.3
# Shingles of the nodes that are compared as one block, and shingles whose lists are scanned at once.
BLOCK_SHINGLES, SCANNED = 50_000, 4_096
# Nodes in a group whose partners are compared together, and pairs that share a task's group at least.
GROUP_NODES, BUCKET_PAIRS = 256, 500
# Shingles that the pairs of blocks in a task's group hold.
BUCKET_SHINGLES = 4_000_000


def least_shared(a: int, b: int, percent: int) -> int:
    """How many elements sets of sizes ``a`` and ``b`` must share to be linked."""
    return -(-percent * (a + b) // (100 + percent))


def partner_sizes(size: int, percent: int, most: int) -> range:
    """The sizes, up to ``most``, that a set linked with one of ``size`` can have."""
    return range(-(-percent * size // 100), min(most, 100 * size // percent) + 1)


def subset_count(size: int, percent: int, most: int) -> int:
    """How many subsets a small set posts."""
    return sum(comb(size, least_shared(size, other, percent)) for other in partner_sizes(size, percent, most))


def cheapest_boundary(sizes: dict[int, int], percent: int) -> int:
    """The largest size whose sets post subsets, at the least cost for the number of sets of each size."""

    def cost(boundary: int) -> int:
        total = 0
        for size, n in sizes.items():
            if size <= boundary:
                total += n * subset_count(size, percent, boundary)
            else:
                total += n * COMPARISON
            if 100 * size >= percent * (boundary + 1):
                total += n * (size - -(-percent * size // 100) + 1)
        return total

    return min(range(MOST_SMALL + 1), key=cost)


def distinct_shingles(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' distinct shingle hashes, text by text, the text of each, and each text's number of them."""
    hashes, bounds = shingle_hashes(Words(texts, BETWEEN_SPACES), shingle_words)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[new], owner[new]
    return hashes, owner, np.bincount(owner, minlength=len(texts))


def digests(hashes: np.ndarray, owner: np.ndarray, n: int, seed: int) -> np.ndarray:
    """A 64-bit digest of each text's set."""
    out = np.zeros(n, dtype=np.uint64)
    np.add.at(out, owner, mix(hashes + np.uint64(seed)))
    return out


def _measured(docs: DataFrame, shingle_words: int) -> tuple[DataFrame, np.ndarray]:
    """``doc_id``, set size ``n`` and a 128-bit digest of every document, and the hits of each counter.

    Both come from one pass over the texts; a task adds its counters, compressed, at its end.
    """
    blocks = 16

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, owner, n = distinct_shingles(part.column("text"), shingle_words)
                hits += np.bincount(hashes >> np.uint64(48), minlength=COUNTERS)
                high, low = (pa.array(digests(hashes, owner, len(n), seed).view(np.int64)) for seed in (1, 2))
                rows = part.num_rows
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n), high, low, pa.nulls(rows, pa.int32()), pa.nulls(rows, pa.binary())],
                    names=["doc_id", "n", "high", "low", "block", "hits"],
                )
        cut = pa.array([zlib.compress(part.tobytes(), 1) for part in np.split(hits, blocks)])
        none = pa.nulls(blocks, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [none, none, none, none, pa.array(range(blocks), pa.int32()), cut], names=["doc_id", "n", "high", "low", "block", "hits"]
        )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, hits in zip(batch.column("block").to_pylist(), batch.column("hits").to_pylist(), strict=True):
                total[block] = total.get(block, 0) + np.frombuffer(zlib.decompress(hits), dtype=np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())], names=["block", "hits"]
        )

    both = cut_lineage(spread(docs).mapInArrow(run, "doc_id bigint, n bigint, high bigint, low bigint, block int, hits binary"))
    added = both.filter("block is not null").select("block", "hits").repartition("block").mapInArrow(add, "block int, hits binary")
    hits = np.concatenate([np.frombuffer(row.hits, dtype=np.int64) for row in sorted(added.collect())])
    return both.filter("block is null").select("doc_id", "n", "high", "low"), hits


def _not_alone(docs: DataFrame, nodes: DataFrame, part: float, shingle_words: int, percent: int) -> DataFrame:
    """The ``nodes`` that may be linked with another, as enough of their shingles stand in other sets too.

    Of a linked set, a share of at most 100 - ``percent`` stands in no other.  Any ``part`` of
    all shingles can show that it is more.  Shingles are compared by 32 bits of their hashes and
    the bucket, which can only keep more nodes.
    """
    shingles = (nodes.agg(F.sum("n")).first()[0] or 0) * part
    buckets = max(int(shingles // LONE_BUCKET) + 1, docs.sparkSession.sparkContext.defaultParallelism)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch, "text", DEALT_BYTES):
                hashes, owner, n = distinct_shingles(texts.column("text"), shingle_words)
                digest = digests(hashes, owner, len(n), 1)
                posts = np.zeros(len(n), dtype=bool)
                posts[np.unique(digest, return_index=True)[1]] = True
                high = hashes >> np.uint64(32)
                on = posts[owner] & (high < np.uint64(part * (1 << 32)))
                hashes, owner, bucket = hashes[on], owner[on], (high[on] % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                found = []
                for own in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else []:
                    held = np.bincount(owner[own], minlength=len(n))
                    arrays = digest[held > 0], held[held > 0].astype(np.int32), hashes[own].astype(np.uint32)
                    found.append((bucket[own[0]], *(x.tobytes() for x in arrays)))
                if found:
                    kinds = (pa.int64(), pa.binary(), pa.binary(), pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, kind) for x, kind in zip(zip(*found, strict=True), kinds, strict=True)],
                        names=["bucket", "sets", "held", "hashes"],
                    )

    def count(table: pa.Table) -> pa.Table:
        kinds = {"sets": np.int64, "held": np.int32, "hashes": np.uint32}
        sets, held, hashes = (np.frombuffer(b"".join(table.column(c).to_pylist()), kind) for c, kind in kinds.items())
        order = np.argsort(hashes)
        hashes, sets = hashes[order], np.repeat(sets, held)[order]
        starts = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
        alone = np.minimum.reduceat(sets, starts) == np.maximum.reduceat(sets, starts)
        high, lone = np.unique(sets[starts[alone]], return_counts=True)
        return pa.table({"high": high, "lone": lone})

    dealt = spread(docs).mapInArrow(deal, "bucket bigint, sets binary, held binary, hashes binary")
    lone = dealt.groupBy("bucket").applyInArrow(count, "high bigint, lone bigint").groupBy("high").agg(F.sum("lone").alias("lone"))
    left = nodes.join(lone, "high", "left").filter(f"coalesce(lone, 0) <= n - ceil({percent} * n / 100)")
    return cut_lineage(left.drop("lone"))


def subset_keys(sets: np.ndarray, percent: int, most: int) -> Iterator[tuple[np.ndarray, bool]]:
    """For each partner size: a key for every subset that each set (a row of hashes) must share with such a partner.

    The flag says whether the partner has another size.
    """
    size = sets.shape[1]
    codes = mix(sets + np.uint64(3))
    total = codes.sum(axis=1)
    for other in partner_sizes(size, percent, most):
        left_out = list(combinations(range(size), size - least_shared(size, other, percent)))
        without = codes[:, np.array(left_out, dtype=np.int64).reshape(len(left_out), -1)].sum(axis=2, dtype=np.uint64)
        yield mix((total[:, None] - without) ^ mix(np.array([min(size, other) * 1000 + max(size, other)], dtype=np.uint64))), other != size


def _keys(docs: DataFrame, hits: np.ndarray, boundary: int, shingle_words: int, percent: int) -> DataFrame:
    """What the documents post: ``key``, ``doc_id``, ``n``, place ``at`` in the set, and ``shared``, ``apart``.

    Places are negative for subsets: -1 among sets of one size, -2 between
    two.  Of equal sets in a task one posts.  Of the documents of a task that
    post the same key, the first is dealt by the key and the others, known to
    share it, by a hash of their own in ``apart``, so that a frequent key is dealt
    over many tasks.
    """

    def post(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        key, doc, n, at = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(key, kind="stable")
        same = np.zeros(len(key), dtype=bool)
        same[1:] = key[order][1:] == key[order][:-1]
        follows, shared = np.empty_like(same), np.empty_like(same)
        follows[order] = same
        shared[order] = same | np.append(same[1:], False)
        apart = np.where(follows, 1 + (mix(doc.view(np.uint64)) % np.uint64(1 << 20)).astype(np.int64), 0)
        return pa.RecordBatch.from_arrays(
            [pa.array(key.view(np.int64)), *map(pa.array, (doc, n, at, shared, apart))], names=["key", "doc_id", "n", "at", "shared", "apart"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, waiting, seen = [], 0, np.zeros(0, dtype=np.uint64)
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, owner, n = distinct_shingles(part.column("text"), shingle_words)
                doc = part.column("doc_id").to_numpy()
                digest, first = np.unique(digests(hashes, owner, len(n), 1), return_index=True)
                first = first[~np.isin(digest, seen) & (n[first] > 0)]
                seen = np.union1d(seen, digest)
                posts = np.zeros(len(n), dtype=bool)
                posts[first] = True

                order = np.lexsort((hashes, hits[hashes >> np.uint64(48)], owner))
                starts = np.cumsum(n) - n
                at = np.arange(len(hashes)) - starts[owner]
                prefix = n - -(-percent * n // 100) + 1
                prefix[~posts | (100 * n < percent * (boundary + 1))] = 0
                on = at < prefix[owner]
                text = owner[on]
                found.append((hashes[order][on], doc[text], n[text], at[on]))
                for size in range(1, boundary + 1):
                    texts = np.flatnonzero(posts & (n == size))
                    if len(texts):
                        sets = hashes[starts[texts][:, None] + np.arange(size)]
                        for keys, between in subset_keys(sets, percent, boundary):
                            who = np.repeat(texts, keys.shape[1])
                            found.append((keys.ravel(), doc[who], n[who], np.full(len(who), -2 if between else -1)))
                waiting += len(hashes)
                if waiting > TASK_SHINGLES:
                    yield post(found)
                    found, waiting, seen = [], 0, seen[:0]
        if found:
            yield post(found)

    return spread(docs).mapInArrow(run, "key bigint, doc_id bigint, n bigint, at bigint, shared boolean, apart bigint")


def _alike(pairs: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose texts' sets are alike.

    The nodes are dealt into groups, and pairs between the same two groups are
    compared together, so that a text with many partners travels once for each
    group of them and not for each partner.
    """

    def compare(own: pa.Table, texts: pa.Table) -> pa.Table:
        texts = texts.sort_by("doc_id")
        hashes, _, sizes = distinct_shingles(pa.concat_arrays(texts.column("text").chunks), shingle_words)
        sets = np.split(hashes, np.cumsum(sizes)[:-1])
        a, b = (np.searchsorted(texts.column("doc_id").to_numpy(), own.column(c).to_numpy()) for c in ("a", "b"))
        both = np.array([len(np.intersect1d(sets[x], sets[y], assume_unique=True)) for x, y in zip(a, b, strict=True)], dtype=np.int64)
        return own.select(["a", "b"]).filter(pa.array(100 * both >= percent * (sizes[a] + sizes[b] - both)))

    wanted = cut_lineage(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    groups, buckets = -(-wanted.count() // GROUP_NODES) or 1, -(-pairs.count() // BUCKET_PAIRS) or 1
    group = lambda node: F.pmod(F.xxhash64(node), F.lit(groups))
    dealt = cut_lineage(pairs.withColumn("bucket", F.pmod(F.xxhash64(group("a"), group("b")), F.lit(buckets))))
    needed = cut_lineage(dealt.select(F.col("bucket").alias("of"), F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    texts = docs.join(broadcast_if_small(wanted), "doc_id", "left_semi").join(needed, "doc_id").select("of", "doc_id", "text")
    return dealt.groupBy("bucket").cogroup(texts.groupBy("of")).applyInArrow(compare, "a bigint, b bigint")


def _may_link(a: str, b: str, boundary: int, percent: int) -> str:
    """Members of a list in different classes whose sizes allow a link that no subset shows."""
    return (
        f"{a}.class <> {b}.class and 100 * least({a}.n, {b}.n) >= {percent} * greatest({a}.n, {b}.n) "
        f"and greatest({a}.n, {b}.n) > {boundary}"
    )


def _pairs_with_one(lists: DataFrame, turn: int, boundary: int, percent: int) -> DataFrame:
    """Each node with one other: every list names one of its members, and the most frequent is taken.

    Each turn the lists name other members.
    """
    member = F.struct("node", "class", "n")
    ones = cut_lineage(lists.groupBy("key").agg(F.min_by(member, F.xxhash64("node", F.lit(turn))).alias("one")))
    met = lists.alias("m").join(ones, "key").filter(_may_link("one", "m", boundary, percent))
    times = met.groupBy(F.col("one.node").alias("a"), F.col("m.node").alias("b")).agg(F.count("*").alias("times"))
    return times.groupBy("b").agg(F.max_by("a", F.struct("times", "a")).alias("a")).select("a", "b")


def _blocks(lists: DataFrame) -> DataFrame:
    """The lists' nodes in ``block``s of those that are likely to be alike.

    Every list names one of its members, and a node goes with the one that most
    of its lists name.  So nearly all members of a group of near copies come
    together, and are then cut into blocks of a bounded number of shingles.
    """
    ones = cut_lineage(lists.groupBy("key").agg(F.min_by("node", F.xxhash64("node")).alias("one")))
    times = lists.join(ones, "key").groupBy("node", "class", "n", "one").agg(F.count("*").alias("times"))
    most = F.max_by("one", F.struct("times", F.bitwise_not(F.xxhash64("one"))))
    named = cut_lineage(times.groupBy("node", "class", "n").agg(most.alias("one")))
    parts = cut_lineage(named.groupBy("one").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("parts")))
    return cut_lineage(named.join(parts, "one").select(
        "node", "class", "n", F.xxhash64("one", F.pmod(F.xxhash64("node"), "parts")).alias("block")
    ))


def _nodes_near_blocks(lists: DataFrame, blocks: DataFrame, percent: int) -> DataFrame:
    """The nodes that meet a block in enough lists to be alike with one of its nodes.

    One row per ``node`` and pair of blocks ``i`` <= ``j``, one of which is the
    node's own.  What two sets share is in the lists of both or, in one of them,
    behind what it posted, which bounds how much it can be.
    """
    inside = F.struct(F.min("n").alias("low"), F.max("n").alias("high"), (F.min("class") < F.max("class")).alias("mixed"))
    sizes = cut_lineage(blocks.groupBy("block").agg(inside.alias("y")).withColumnRenamed("block", "other"))
    own = cut_lineage(lists.select("key", "node").join(blocks.select("node", "n", "block"), "node"))
    held = cut_lineage(own.groupBy("key", F.col("block").alias("other")).agg((F.count("*") > 1).alias("several")))
    met = own.join(held, "key").filter("block <> other or several").groupBy("node", "n", "block", "other").agg(F.count("*").alias("met"))
    enough = met.join(sizes, "other").filter(
        f"(block <> other or y.mixed) and 100 * y.high >= {percent} * n and 100 * n >= {percent} * y.low and "
        f"{100 + percent} * (met + ceil({percent} * greatest(n, y.high) / 100) - 1) >= {percent} * (n + y.low)"
    )
    return enough.select("node", "n", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))


def shared_counts(x: list[np.ndarray], y: list[np.ndarray]) -> np.ndarray:
    """How many elements each set of ``x`` shares with each of ``y``, by scanning the lists of the elements that both hold."""
    flat = [np.concatenate(sets) for sets in (x, y)]
    owner = [np.repeat(np.arange(len(sets)), [len(s) for s in sets]) for sets in (x, y)]
    common = np.intersect1d(*flat)
    out = np.zeros((len(x), len(y)), dtype=np.int64)
    for start in range(0, len(common), SCANNED):
        part = common[start : start + SCANNED]
        held = []
        for sets, elements, of in zip((x, y), flat, owner, strict=True):
            at = np.minimum(np.searchsorted(part, elements), len(part) - 1)
            on = part[at] == elements
            held.append(np.zeros((len(sets), len(part)), dtype=np.float32))
            held[-1][of[on], at[on]] = 1
        out += (held[0] @ held[1].T).astype(np.int64)
    return out


def _links_between_blocks(met: DataFrame, classes: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that join all classes with alike nodes in a pair of blocks; those that join nothing new in a task are left out."""

    def compare(own: pa.Table, texts: pa.Table) -> pa.Table:
        texts = texts.sort_by("block")
        hashes, _, sizes = distinct_shingles(pa.concat_arrays(texts.column("text").chunks), shingle_words)
        sets = np.split(hashes, np.cumsum(sizes)[:-1])
        doc, block, own_class = (texts.column(c).to_numpy() for c in ("doc_id", "block", "class"))
        root: dict[int, int] = {}

        def find(node: int) -> int:
            while (above := root.get(node, node)) != node:
                root[node] = node = root.get(above, above)
            return node

        links = []
        for i, j in zip(own.column("i").to_pylist(), own.column("j").to_pylist(), strict=True):
            x, y = (slice(np.searchsorted(block, b), np.searchsorted(block, b, side="right")) for b in (i, j))
            both = shared_counts(sets[x], sets[y])
            alike = 100 * both >= percent * (sizes[x][:, None] + sizes[y] - both)
            a, b = np.nonzero(alike & (own_class[x][:, None] != own_class[y]))
            if len(a):
                _, first = np.unique(np.stack([own_class[x][a], own_class[y][b]]), axis=1, return_index=True)
                for k in first:
                    one, other = find(int(own_class[x][a[k]])), find(int(own_class[y][b[k]]))
                    if one != other:
                        root[one] = other
                        links.append((doc[x][a[k]], doc[y][b[k]]))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    # Alike nodes of two blocks each meet the other's block.
    size = F.struct(F.sum("n").alias("shingles"), (F.min("block") < F.max("block")).alias("both"))
    pairs = cut_lineage(met.groupBy("i", "j").agg(size.alias("of")).filter("i = j or of.both").select("i", "j", "of.shingles"))
    n_pairs, shingles = pairs.agg(F.count("*"), F.sum("shingles")).first()
    buckets = max(-(-n_pairs // BUCKET_PAIRS), -(-(shingles or 0) // BUCKET_SHINGLES), 1)
    groups = -(-classes.count() // GROUP_NODES) or 1
    group = lambda block: F.pmod(F.xxhash64(block), F.lit(groups))
    dealt = cut_lineage(pairs.select("i", "j", F.pmod(F.xxhash64(group("i"), group("j")), F.lit(buckets)).alias("bucket")))
    wanted = cut_lineage(met.join(dealt, ["i", "j"]).select(F.col("bucket").alias("of"), "block", "node").distinct())
    needed = cut_lineage(wanted.join(classes, "node").select("of", "block", "class", F.col("node").alias("doc_id")))
    nodes = broadcast_if_small(cut_lineage(needed.select("doc_id").distinct()))
    texts = docs.join(nodes, "doc_id", "left_semi").join(needed, "doc_id").select("of", "block", "class", "doc_id", "text")
    return dealt.groupBy("bucket").cogroup(texts.groupBy("of")).applyInArrow(compare, "a bigint, b bigint")


def _links_in_lists(lists: DataFrame, links: DataFrame, docs: DataFrame, boundary: int, shingle_words: int, percent: int) -> DataFrame:
    """``links`` and those between alike members of the lists, as far as they join classes.

    Each node is compared with one other member of its lists, in turns that go on
    as long as they join classes.  Then the nodes of lists that still hold several
    classes are compared in blocks with all that they can be alike with.
    """
    turn, joins = 0, True
    while joins:
        classes = connected_classes(links)
        named = lists.join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
        several = named.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high")).filter("low < high")
        mixed = cut_lineage(named.join(cut_lineage(several.select("key")), "key", "left_semi"))
        pairs = cut_lineage(_pairs_with_one(mixed, turn, boundary, percent))
        found = cut_lineage(_alike(pairs, docs, shingle_words, percent))
        links, joins = links.union(found), found.count() > JOINING * pairs.count()
        turn += 1

    blocks = _blocks(mixed)
    met = cut_lineage(_nodes_near_blocks(mixed, blocks, percent))
    return links.union(cut_lineage(_links_between_blocks(met, blocks.select("node", "class"), docs, shingle_words, percent)))


def shingle_components(
    docs: DataFrame, *, percent: int = PERCENT, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """The group of linked documents that each document belongs to.

    ``docs`` has an integer ``doc_id`` and ``text``; further columns are
    ignored.  Words are what stands between white space, with A-Z in lower case.
    A document's set holds its runs of ``shingle_words`` words; fewer words are
    one run.  Two documents are linked when what their sets share is at least
    ``percent`` of what they hold together.  Shingles are compared by 64-bit
    hashes.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    reachable over links, one row per distinct id.  A null text or one without
    words is linked with nothing.  Rows without an id have no row; of rows that
    share one, that with the smallest text counts.
    """
    docs = docs.filter("doc_id is not null").select("doc_id", "text")
    if not docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        docs = cut_lineage(docs.groupBy("doc_id").agg(F.min("text").alias("text")))
    sets, hits = _measured(docs, shingle_words)
    some = sets.filter("n > 0")
    nodes = cut_lineage(some.groupBy("high", "low").agg(F.min("doc_id").alias("node"), F.min("n").alias("n")))
    members = cut_lineage(some.select("doc_id", "high", "low").join(nodes, ["high", "low"]).select("doc_id", "node"))
    for part in (FIRST_PART, 1):
        nodes = _not_alone(docs, nodes, part, shingle_words, percent)
        ids = broadcast_if_small(nodes.select(F.col("node").alias("doc_id")), MOST_SENT)
        docs = cut_lineage(docs.join(ids, "doc_id", "left_semi"))
    small = nodes.filter(F.col("n") <= MOST_SMALL).groupBy("n").count()
    boundary = cheapest_boundary({row.n: row["count"] for row in small.collect()}, percent)

    posted = _keys(docs, hits, boundary, shingle_words, percent)
    same = F.count("*").over(Window.partitionBy("key", "apart"))
    shared = posted.withColumn("same", same).filter("shared or apart > 0 or same > 1")
    lists = shared.join(members, "doc_id").select("key", "node", "n", "at").distinct()
    lists = cut_lineage(lists)

    # Whoever posts a subset is linked with those of the size that it is meant for.
    subsets = lists.filter("at < 0")
    firsts = subsets.groupBy("key").agg(F.min("node").alias("a"), F.min("n").alias("low"), F.max("n").alias("high"), F.min("at").alias("at"))
    firsts = cut_lineage(firsts.filter("at = -1 or low < high").select("key", "a"))
    links = cut_lineage(subsets.join(firsts, "key").filter("a <> node").select("a", F.col("node").alias("b")).distinct())

    lists = lists.filter("at >= 0").drop("at")
    classes = connected_classes(_links_in_lists(lists, links, docs, boundary, shingle_words, percent))

    found = members.join(classes, "node", "left").select("doc_id", F.coalesce("class", "node").alias("component_id"))
    return sets.join(found, "doc_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def run_shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of documents that share most of their shingles."""
    return shingle_components(read_table(spark, data_dir, "documents"))
