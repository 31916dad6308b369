"""Pack token sequences of a fixed length from whole documents.

Documents are encoded, and only those longer than a sequence are cut.  How
the pieces fill sequences depends on their lengths alone, so the packing is
found on the histogram of lengths, which never has more rows than a sequence
has tokens: a packing is a set of patterns (the lengths in one sequence), each
with the number of sequences that follow it.

The search is a grouping genetic algorithm.  A child takes whole well-filled
patterns from one parent, keeps those of the other parent for which enough
pieces are left, and places the displaced pieces by best fit.  Populations
evolve apart on islands, one Spark task each, and send their best packings to
the next island between epochs.

Pieces are then numbered within their length, in buckets so that a length
that many documents share is no single task's work, and take the place that
the packing has for their number.
"""

from __future__ import annotations

import pickle
import random
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendscope.llm.textbatch import slices
from spendscope.llm.tokens import TokenIds, tokenizer_file
from spendscope.sources.files import cut_lineage, read_table, spread

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
ISLANDS, EPOCHS, GENERATIONS, POPULATION = 6, 3, 12, 8
BUCKET_PIECES = 50_000

# A packing: how many sequences hold pieces of these lengths, longest first.
Packing = Counter


def best_fit(packing: Packing, pieces: dict[int, int], capacity: int, order: list[int] | None = None) -> Packing:
    """Add ``pieces`` (count by length) to the sequences where they leave the least room.

    Equal pieces are placed together.  ``order`` gives the lengths' order,
    longest first by default.
    """
    room: list[dict] = [{} for _ in range(capacity + 1)]
    for pattern, n in packing.items():
        room[capacity - sum(pattern)][pattern] = n
    for length in order or sorted(pieces, reverse=True):
        left = pieces.get(length, 0)
        free = length
        while left and free <= capacity:
            if not room[free]:
                free += 1
                continue
            pattern, n = room[free].popitem()
            into = min(n, left)
            if n > into:
                room[free][pattern] = n - into
            grown = tuple(sorted((*pattern, length), reverse=True))
            room[free - length][grown] = room[free - length].get(grown, 0) + into
            left -= into
            if free - length >= length:
                free -= length
        each = capacity // length
        for copies, n in ((each, left // each), (left % each, 1)):
            if copies and n:
                pattern = (length,) * copies
                free = capacity - length * copies
                room[free][pattern] = room[free].get(pattern, 0) + n
    out: Packing = Counter()
    for patterns in room:
        out.update(patterns)
    return out


def crossover(giver: Packing, receiver: Packing, pieces: dict[int, int], capacity: int, rng: random.Random) -> Packing:
    """A child with whole well-filled sequences of ``giver``, and the rest by ``receiver`` and best fit."""
    left = dict(pieces)
    child: Packing = Counter()

    def take(pattern: tuple[int, ...], wanted: int) -> None:
        n = min(wanted, *(left[length] // k for length, k in Counter(pattern).items()))
        if n:
            child[pattern] += n
            for length in pattern:
                left[length] -= n

    full = sorted(giver, key=lambda p: (-sum(p), p))
    for pattern in full[: max(1, len(full) * 3 // 4)]:
        if rng.random() < 0.5:
            take(pattern, giver[pattern])
    for pattern in sorted(receiver, key=lambda p: (-sum(p), p)):
        # The least filled sequences are given up, so that best fit can spread their pieces.
        if sum(pattern) >= 0.98 * capacity:
            take(pattern, receiver[pattern])
    return best_fit(child, {length: n for length, n in left.items() if n}, capacity)


def fitness(packing: Packing, capacity: int) -> tuple[int, float]:
    """Fewer sequences first, then those with the most uneven filling, which leaves room to use."""
    return sum(packing.values()), -sum(n * (sum(p) / capacity) ** 2 for p, n in packing.items())


def evolve(population: list[Packing], pieces: dict[int, int], capacity: int, seed: int) -> list[Packing]:
    """One epoch of an island; the best packing comes first."""
    rng = random.Random(seed)
    least = -(-sum(length * n for length, n in pieces.items()) // capacity)
    rank = lambda packing: fitness(packing, capacity)
    if not population:
        population = [best_fit(Counter(), pieces, capacity)]
    if sum(min(population, key=rank).values()) > least:
        while len(population) < POPULATION:
            order = sorted(pieces, key=lambda length: -length * rng.uniform(0.8, 1.2))
            population.append(best_fit(Counter(), pieces, capacity, order))
    for _ in range(GENERATIONS):
        population.sort(key=rank)
        if sum(population[0].values()) <= least or len(population) < 2:
            break
        giver, receiver = (min(rng.sample(population, 2), key=rank) for _ in range(2))
        population[-1] = crossover(giver, receiver, pieces, capacity, rng)
    return sorted(population, key=rank)[:POPULATION]


def find_packing(spark: SparkSession, pieces: dict[int, int], capacity: int) -> Packing:
    """The best packing that the islands find for a count of pieces by length."""
    if not pieces:
        return Counter()
    least = -(-sum(length * n for length, n in pieces.items()) // capacity)
    islands = [(i, None) for i in range(ISLANDS)]
    best: Packing = Counter()
    for epoch in range(EPOCHS):

        def run(batches: Iterator[pa.RecordBatch], epoch: int = epoch) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                evolved = []
                for row in batch.to_pylist():
                    population = pickle.loads(row["population"]) if row["population"] else []
                    evolved.append(pickle.dumps(evolve(population, pieces, capacity, 1000 * epoch + row["island"])))
                yield pa.RecordBatch.from_arrays([batch.column("island"), pa.array(evolved, pa.binary())], names=["island", "population"])

        schema = "island int, population binary"
        rows = spark.createDataFrame(islands, schema).repartitionByRange(ISLANDS, "island").mapInArrow(run, schema).collect()
        evolved = [pickle.loads(row.population) for row in sorted(rows)]
        best = min((p[0] for p in evolved), key=lambda packing: fitness(packing, capacity))
        if sum(best.values()) <= least:
            break
        # The best of each island replaces the worst of the next.
        islands = [(i, pickle.dumps([*p[:-1], evolved[i - 1][0]])) for i, p in enumerate(evolved)]
    return best


def pieces_of(docs: DataFrame, definition: str, *, capacity: int = SEQUENCE_TOKENS, end: int = END_OF_DOCUMENT) -> DataFrame:
    """The documents as runs of at most ``capacity`` token ids, each document closed by the id ``end``.

    A longer document is cut so that all pieces but the first are full.
    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (unsigned
    32-bit, little-endian).
    """
    last = int(end).to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = TokenIds(definition)
        for batch in batches:
            for part in slices(batch, "text"):
                rows, owners = [], []
                texts = [text or "" for text in part.column("text").to_pylist()]
                for i, ids in enumerate(encode(texts)):
                    ids += last
                    n = len(ids) // 4
                    cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                    rows += [(k, a, b - a, ids[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                    owners += [i] * (len(cuts) - 1)
                piece, start, length, ids = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(owners)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                        pa.array(length, pa.int64()), pa.array(ids, pa.binary()),
                    ],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return spread(docs.select("doc_id", "text")).mapInArrow(
        run, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary"
    )


def pack(pieces: DataFrame, *, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``doc_id``, ``piece`` and ``length`` of 1 to ``capacity``.

    Every row is placed once, repeated rows too, and the pieces of a sequence
    lie without gaps from offset 0.
    """
    spark = pieces.sparkSession
    by_length = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    packing = find_packing(spark, by_length, capacity)

    # Places by length: a run of sequences that follow one pattern has a run of places at one offset.
    places, taken, sequence = [], Counter(), 0
    for pattern, n in sorted(packing.items(), reverse=True):
        offset = 0
        for length in pattern:
            places.append((length, taken[length], sequence, offset))
            taken[length] += n
            offset += length
        sequence += n
    places.sort()
    table = spark.sparkContext.broadcast(np.array(places, dtype=np.int64).reshape(-1, 4))

    buckets = sum(by_length.values()) // BUCKET_PIECES + 1
    dealt = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy("length", "_bucket").agg(F.count("*").alias("_n"))
    counts = counts.select("length", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece")
    numbered = (
        dealt.withColumn("_number", F.row_number().over(within) - 1)
        .join(counts, ["length", "_bucket"])
        .withColumn("_number", F.col("_number") + F.col("_before"))
        .select(*pieces.columns, "_number")
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, sequence, offset = table.value.T
        # Lengths fit into 24 bits, numbers into 40.
        key = (length << 40) + first
        for batch in batches:
            at = batch.column("_number").to_numpy()
            run = np.searchsorted(key, (batch.column("length").to_numpy() << 40) + at, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence[run] + at - first[run]), pa.array(offset[run])],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInArrow(place, f"{schema}, sequence_id bigint, offset bigint")


def run_sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces, the digest of their token ids and their places in 1024-token sequences."""
    return packed_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def packed_documents(docs: DataFrame, definition: str, *, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of all documents with a CRC-32 of their ids instead of the ids, packed into sequences.

    ``docs`` has ``doc_id`` and ``text``; further columns are ignored.  A null
    or empty text is a document of the end mark alone.
    """
    pieces = pieces_of(docs, definition, capacity=capacity)
    pieces = cut_lineage(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return pack(pieces, capacity=capacity)
