"""Remove lines that an earlier document already holds.

Every distinct line hash gets a place in a sharded index: a minimal perfect
hash numbers the shard's keys without gaps, and three arrays in that order
hold a 64-bit fingerprint, the number of documents and the smallest document
id.  Documents send their line hashes to the shard and read the arrays; lines
are never joined with lines, and texts are read where they lie until the
lines to drop are known.

A line that a large share of all documents holds makes one shard's probes
many.  They are dealt over several groups, each with its own copy of the
shard, so that no group grows with the frequency of a line.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope.llm.textbatch import mix
from spendscope.sources.files import cut_lineage, read_table, spread

SHARD_KEYS = 100_000
GROUP_PROBES = 200_000
MIN_CHARS = 10
# Bits per remaining key at each level of the perfect hash.
_SPACE = 2


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """16-byte digest of a line without outer white space and in lower case (A-Z); None if it is short."""
    key = line.strip().lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode()) < min_chars:
        return None
    return blake2b(key, digest_size=16).digest()


class PerfectHash:
    """Numbers n distinct 64-bit keys from 0 to n - 1.

    Each level is a bit array in which a key that meets no other sets its
    bit; the keys that meet go on to the next level.  A key's number is the
    count of set bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        sizes = [int(level.sum()) for level in levels]
        self.before = np.concatenate(([0], np.cumsum(sizes)))
        self.ranks = [np.cumsum(level, dtype=np.int64) - 1 for level in levels]

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        step = np.full(1, level + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mix(keys + step) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = _SPACE * len(keys) + 1
            slots = cls._slots(keys, len(levels), size)
            bits = np.bincount(slots, minlength=size) == 1
            levels.append(bits)
            keys = keys[~bits[slots]]
        return cls(levels)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The keys' numbers; -1 or a number of some other key for one that was not built in."""
        out = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for i, bits in enumerate(self.levels):
            slots = self._slots(keys[left], i, len(bits))
            here = bits[slots]
            out[left[here]] = self.before[i] + self.ranks[i][slots[here]]
            left = left[~here]
        return out

    def pack(self) -> list[bytes]:
        return [len(b).to_bytes(8, "little") + np.packbits(b).tobytes() for b in self.levels]

    @classmethod
    def unpack(cls, packed: list[bytes]) -> PerfectHash:
        unpack = lambda p: np.unpackbits(np.frombuffer(p[8:], np.uint8), count=int.from_bytes(p[:8], "little"))
        return cls([unpack(p).astype(bool) for p in packed])


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """The distinct line keys of each document: ``slot`` and ``print`` (two halves of a digest) and ``doc_id``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owners = [], []
            for i, text in enumerate(batch.column("text").cast(pa.binary())):
                own = {line_key(line, min_chars) for line in (text.as_py() or b"").split(b"\n")} - {None}
                keys.extend(own)
                owners.extend([i] * len(own))
            halves = np.frombuffer(b"".join(keys), dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), batch.column("doc_id").take(pa.array(owners, pa.int64()))],
                names=["slot", "print", "doc_id"],
            )

    return docs.filter("doc_id is not null").select("doc_id", "text").mapInArrow(run, "slot bigint, print bigint, doc_id bigint")


def build_line_index(hashes: DataFrame, shard_keys: int = SHARD_KEYS) -> tuple[DataFrame, int]:
    """One row of arrays per shard, and the number of shards."""
    lines = cut_lineage(
        hashes.groupBy("slot", "print").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("n_docs"))
    )
    n_shards = -(-lines.count() // shard_keys) or 1

    def build(table: pa.Table) -> pa.Table:
        columns = {c: table.column(c).to_numpy() for c in ("slot", "print", "first_doc", "n_docs")}
        # Keys that agree in their first half stay apart by the second.
        keys = mix(columns["slot"].view(np.uint64)) ^ columns["print"].view(np.uint64)
        perfect = PerfectHash.build(keys)
        order = np.argsort(perfect(keys))
        return pa.table(
            {
                "shard": table.column("shard").slice(0, 1),
                "levels": pa.array([perfect.pack()], pa.list_(pa.binary())),
                "prints": pa.array([columns["print"][order].tobytes()], pa.binary()),
                "first_docs": pa.array([columns["first_doc"][order].tobytes()], pa.binary()),
                "doc_counts": pa.array([columns["n_docs"][order].astype(np.int64).tobytes()], pa.binary()),
            }
        )

    sharded = lines.withColumn("shard", F.pmod("slot", F.lit(n_shards)).cast("bigint"))
    schema = "shard bigint, levels array<binary>, prints binary, first_docs binary, doc_counts binary"
    return sharded.groupBy("shard").applyInArrow(build, schema), n_shards


def repeated_lines(hashes: DataFrame, shard_keys: int = SHARD_KEYS, group_probes: int = GROUP_PROBES) -> DataFrame:
    """The line keys that each document holds but a document with a smaller id held first."""
    index, n_shards = build_line_index(hashes, shard_keys)
    probes = hashes.withColumn("shard", F.pmod("slot", F.lit(n_shards)).cast("bigint"))
    # Copies of each shard: one per so many probes.
    copies = cut_lineage(
        probes.groupBy("shard").agg(F.ceil(F.count("*") / group_probes).alias("copies"))
    )
    probes = probes.join(copies, "shard").withColumn("copy", F.pmod(F.xxhash64("doc_id"), F.col("copies"))).drop("copies")
    index = index.join(copies, "shard").withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))).drop("copies")

    def probe(lines: pa.Table, shard: pa.Table) -> pa.Table:
        arrays = {c: np.frombuffer(shard.column(c)[0].as_py(), np.int64) for c in ("prints", "first_docs", "doc_counts")}
        prints, ids = lines.column("print").to_numpy(), lines.column("doc_id").to_numpy()
        keys = mix(lines.column("slot").to_numpy().view(np.uint64)) ^ prints.view(np.uint64)
        number = PerfectHash.unpack(shard.column("levels")[0].as_py())(keys)
        known = (number >= 0) & (arrays["prints"][number] == prints)
        drop = known & (arrays["doc_counts"][number] > 1) & (arrays["first_docs"][number] != ids)
        return pa.table({"doc_id": ids[drop], "print": prints[drop]})

    return probes.groupBy("shard", "copy").cogroup(index.groupBy("shard", "copy")).applyInArrow(
        probe, "doc_id bigint, print bigint"
    )


def drop_repeated_lines(docs: DataFrame, *, min_chars: int = MIN_CHARS) -> DataFrame:
    """Each document's text without the lines that an earlier document holds.

    ``docs`` has an integer ``doc_id`` and ``text``.  Lines end at a line feed and are compared without outer white
    space and ASCII case.  A line of at least ``min_chars`` characters that
    several documents hold stays only in the one with the smallest id, there
    as often as it stood.  Returns every row with all its columns, the new
    ``text``, and ``n_lines`` (before) and ``n_dropped``; columns that already
    have these two names are replaced.

    A null or empty text is one empty line, and stays.  Rows that share an id
    are one document.  Rows without an id keep all their lines.
    """
    docs = spread(docs.drop("n_lines", "n_dropped"))
    hashes = cut_lineage(line_hashes(docs, min_chars))
    # Longer than any column of the documents, so that no name clashes.
    margin = "_" * (1 + max(map(len, docs.columns)))
    doc, gone = f"{margin}doc", f"{margin}gone"
    drops = repeated_lines(hashes).groupBy(F.col("doc_id").alias(doc)).agg(F.collect_set("print").alias(gone))
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, dropped = [], [], []
            for text, drops in zip(batch.column("text").cast(pa.binary()), batch.column(gone), strict=True):
                lines = (text.as_py() or b"").split(b"\n")
                kept = lines
                if drops.is_valid:
                    prints = {p.to_bytes(8, "little", signed=True) for p in drops.as_py()}
                    kept = [x for x in lines if (line_key(x, min_chars) or b"")[8:] not in prints]
                texts.append(b"\n".join(kept))
                before.append(len(lines))
                dropped.append(len(lines) - len(kept))
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(before), pa.array(dropped)], names=[*batch.schema.names[:-1], "n_lines", "n_dropped"]
            )

    schema = T.StructType([*docs.schema.fields, T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])
    return docs.join(drops, F.col("doc_id") == F.col(doc), "left").drop(doc).mapInArrow(keep, schema)


def run_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's line counts and the digest of what repeated-line removal leaves of it."""
    kept = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
