"""Nearest neighbours by inner product through a neighbour graph.

The graph links every vector to its nearest known ones.  Its first links come
from a few random partitions: sign patterns of random projections deal the
vectors into small cells, within which they are compared.  NN-descent then
improves them in rounds of Spark joins: the neighbours of a vector, in both
directions, are likely neighbours of one another, so they are compared among
themselves and the better links kept, until most links stay.

Queries walk the graph greedily.  Each keeps a beam of the best vectors found so
far, starts with its own links and looks at the neighbours of those in the beam,
until nothing in it is left to look at.

Equal vectors are one node of the graph, which stands for all of their ids.
Graph and search work on half-precision copies, each scaled by its own largest
component, so that one large vector takes no precision from the others.  What a
search returns is scored again on the original vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendscope.sources.files import cut_lineage, read_table, spread

LINKS = 32
PARTITIONS = 6
CELL_VECTORS = 1_000
# Neighbours, in both directions, that are compared among themselves and that a search looks at.
AROUND = 48
# Improvement ends with the round in which less than this share of the links is new.
SETTLED = 0.5
# The best vectors that a query keeps while it searches.
BEAM = 200
# Vectors that the projections' medians are taken from.
SAMPLE = 5_000
# Sizes against the table's usual one are held in these bounds, where inner products fit single precision.
LEAST_SIZE, MOST_SIZE = 1e-15, 1e15


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that can take part: no null, non-finite or all-zero vectors."""
    vector = F.col(vector_column).cast("array<double>")
    fine = "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x <> 0)"
    return table.select(F.col(id_column).cast("bigint").alias("id"), vector.alias("vector")).filter("id is not null").filter(fine)


def _halves(vectors: DataFrame) -> DataFrame:
    """``id`` and ``half``: the vector's size as a float, then its half-precision bytes at size 1.

    The size is the largest component, against the median of all vectors' sizes.
    """
    largest = F.expr("array_max(transform(vector, x -> abs(x)))")
    usual = vectors.agg(F.percentile_approx(largest, 0.5)).first()[0] or 1.0

    def packed(vector: np.ndarray) -> bytes:
        most = np.abs(vector).max()
        size = np.float32(min(max(most / usual, LEAST_SIZE), MOST_SIZE))
        return size.tobytes() + (vector / most).astype(np.float16).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            halves = [packed(np.asarray(v.values)) for v in batch.column("vector")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(halves, pa.binary())], names=["id", "half"])

    return cut_lineage(vectors.mapInArrow(run, "id bigint, half binary"))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors in single precision, at their sizes."""
    parts = column.to_pylist()
    both = np.frombuffer(b"".join(parts), dtype=np.float16).reshape(len(parts), -1)
    return both[:, 2:].astype(np.float32) * both[:, :2].copy().view(np.float32)


def _coarse(scores: np.ndarray) -> np.ndarray:
    """Scores to 15 binary places, more than half-precision components carry.

    Equal vectors then score alike, whatever order their products were added in.
    """
    bits = np.ascontiguousarray(scores, dtype=np.float32).view(np.int32)
    return ((bits + 128) & ~255).view(np.float32)


def _nearest(scores: np.ndarray, n: int) -> np.ndarray:
    """The columns of the ``n`` highest scores of each row, ties to the first columns."""
    near = np.argpartition(-scores, n - 1, axis=1)[:, :n]
    least = np.take_along_axis(scores, near, 1).min(axis=1)
    for row in np.flatnonzero((scores >= least[:, None]).sum(axis=1) > n):
        near[row] = np.argsort(-scores[row], kind="stable")[:n]
    return near


def _best(links: DataFrame, n: int) -> DataFrame:
    """The ``n`` nearest distinct neighbours of each id."""
    order = Window.partitionBy("id").orderBy(F.desc("score"), "other")
    single = links.filter("id <> other").groupBy("id", "other").agg(F.max("score").alias("score"))
    return single.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= n).drop("place")


def _cells(halves: DataFrame, partitions: int, size: int, seed: int) -> DataFrame:
    """Each vector once per partition, with the ``cell`` that it shares with at most about ``size`` others.

    A cell with many more is cut into parts, of which the vector is in ``part``.
    """
    bits = max(0, int(np.ceil(np.log2(max(halves.count(), 1) / size))))
    sample = _matrix(halves.orderBy(F.xxhash64("id")).limit(SAMPLE).toArrow().column("half"))
    planes = np.random.default_rng(seed).standard_normal((partitions, sample.shape[1], bits)).astype(np.float32)
    middle = np.median(sample @ planes, axis=1) if bits else np.zeros((partitions, 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("half"))
            for k in range(partitions):
                sides = (vectors @ planes[k] > middle[k]) @ (1 << np.arange(bits, dtype=np.int64))
                cell = pa.array(np.asarray(sides, dtype=np.int64) * partitions + k)
                yield pa.RecordBatch.from_arrays([cell, *batch.columns], names=["cell", "id", "half"])

    dealt = halves.mapInArrow(run, "cell bigint, id bigint, half binary")
    # Many similar vectors fall into one cell: it is cut into parts of bounded size.
    parts = dealt.groupBy("cell").agg(F.ceil(F.count("*") / (2 * size)).alias("parts"))
    return dealt.join(parts, "cell").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts"))).drop("parts")


def _links_within(table: pa.Table, n: int) -> pa.Table:
    """The ``n`` nearest others of each vector of a cell."""
    table = table.sort_by("id")
    ids, vectors = table.column("id").to_numpy(), _matrix(table.column("half"))
    n = min(n, len(ids) - 1)
    found = []
    for begin in range(0, len(ids) if n else 0, 512):
        scores = _coarse(vectors[begin : begin + 512] @ vectors.T)
        rows = np.arange(len(scores))
        scores[rows, begin + rows] = -np.inf
        near = _nearest(scores, n)
        found.append((np.repeat(ids[begin + rows], n), ids[near.ravel()], np.take_along_axis(scores, near, 1).ravel()))
    own, other, score = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.float32),)
    return pa.table({"id": own, "other": other, "score": score.astype(np.float32)})


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows sorted by ``key``, cut only between keys."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        keys = table.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if cut:
            yield table.slice(0, cut)
        rest = table.slice(cut)
    if rest is not None and len(rest):
        yield rest


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the neighbours of each vector that are better than a neighbour's worst one."""
    for table in whole_groups(batches, "id"):
        owner = table.column("id").to_numpy()
        first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
        for group in np.array_split(first, len(first) // 400 + 1):
            end = first[np.searchsorted(first, group[-1]) + 1] if group[-1] != first[-1] else len(owner)
            rows = table.slice(group[0], end - group[0])
            sizes = np.diff(np.append(group, end))
            most = int(sizes.max())
            at = (np.repeat(np.arange(len(group)), sizes), np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes))
            vectors = _matrix(rows.column("half"))
            padded = np.zeros((len(group), most, vectors.shape[1]), dtype=np.float32)
            padded[at] = vectors
            ids = np.full((len(group), most), -1, dtype=np.int64)
            ids[at] = rows.column("other").to_numpy()
            real, worst = np.zeros(ids.shape, dtype=bool), np.full(ids.shape, np.inf, dtype=np.float32)
            real[at], worst[at] = True, rows.column("worst").to_numpy()
            scores = _coarse(padded @ padded.transpose(0, 2, 1))
            scores[np.broadcast_to(~real[:, None, :], scores.shape)] = -np.inf
            scores[:, np.arange(most), np.arange(most)] = -np.inf
            n = min(8, most)
            near = np.argpartition(-scores, n - 1, axis=2)[:, :, :n]
            near_scores = np.take_along_axis(scores, near, 2)
            g, i, k = np.nonzero(near_scores > worst[:, :, None])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[g, i]), pa.array(ids[g, near[g, i, k]]), pa.array(near_scores[g, i, k])], names=["id", "other", "score"]
            )


def _around(graph: DataFrame) -> DataFrame:
    """The nearest neighbours of each vector among those that it links to or that link to it."""
    return _best(graph.union(graph.select("other", "id", "score")), AROUND).select("id", "other")


def neighbour_graph(
    halves: DataFrame, *, links: int = LINKS, partitions: int = PARTITIONS, cell: int = CELL_VECTORS, settled: float = SETTLED, seed: int = 5
) -> DataFrame:
    """``id``, ``other`` and ``score`` of the nearest neighbours that NN-descent finds for every vector."""
    schema = "id bigint, other bigint, score float"
    cells = _cells(halves, partitions, cell, seed).groupBy("cell", "part")
    graph = cut_lineage(_best(cells.applyInArrow(lambda table: _links_within(table, links), schema), links))
    while True:
        # A full list admits only what beats its last entry.
        worst = graph.groupBy(F.col("id").alias("other")).agg(
            F.when(F.count("*") >= links, F.min("score")).otherwise(F.lit(float("-inf"))).cast("float").alias("worst")
        )
        known = halves.select(F.col("id").alias("other"), "half").join(worst, "other", "left").fillna({"worst": float("-inf")})
        better = _around(graph).join(known, "other").repartition("id").sortWithinPartitions("id").select("id", "other", "half", "worst")
        before, graph = graph, cut_lineage(_best(graph.union(better.mapInArrow(_compare_neighbours, schema)), links))
        if graph.join(before, ["id", "other"], "left_anti").count() <= settled * graph.count():
            return graph


def _look_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The neighbours of the vectors that queries look at, where they are better than the end of the query's beam."""
    for batch in batches:
        for begin in range(0, batch.num_rows, 1_000):
            rows = batch.slice(begin, 1_000)
            near = rows.column("others")
            n = near.value_lengths().to_numpy()
            row = np.repeat(np.arange(len(n)), n)
            id_, others = rows.column("id").to_numpy()[row], near.flatten().to_numpy()
            scores = _coarse(np.einsum("ij,ij->i", _matrix(rows.column("halves").flatten()), _matrix(rows.column("half"))[row]))
            better = (scores >= rows.column("least").to_numpy()[row]) & (id_ != others)
            yield pa.RecordBatch.from_arrays([pa.array(x[better]) for x in (id_, others, scores)], names=["id", "other", "score"])


def greedy_search(halves: DataFrame, graph: DataFrame, wanted: DataFrame, *, beam: int = BEAM) -> DataFrame:
    """``id``, ``other`` and ``score`` of the best vectors that a walk through the graph finds for each ``id`` of ``wanted``.

    Each vector is kept once with all of its neighbours' halves, in the
    partitions that every step of the walk joins with.
    """
    spark = halves.sparkSession
    vectors = halves.select(F.col("id").alias("other"), "half")
    around = _around(graph).join(vectors, "other").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "id")
    near = around.groupBy(F.col("id").alias("at")).agg(F.collect_list(F.struct("other", "half")).alias("near"))
    near = near.select("at", F.col("near.other").alias("others"), F.col("near.half").alias("halves")).persist(StorageLevel.DISK_ONLY)
    asking = cut_lineage(halves.join(wanted, "id", "left_semi"))
    beams = Window.partitionBy("id")
    new, found = graph.join(wanted, "id", "left_semi"), None
    while True:
        fresh = new.withColumn("open", F.lit(True))
        every = fresh if found is None else fresh.union(found.select("id", "other", "score", F.lit(False)))
        # What was looked at once stays closed.
        single = every.groupBy("id", "other").agg(F.max("score").alias("score"), F.min("open").alias("open"))
        best = single.withColumn("place", F.row_number().over(beams.orderBy(F.desc("score"), "other"))).filter(F.col("place") <= beam)
        # A full beam admits only what beats its end.
        least = F.when(F.count("*").over(beams) >= beam, F.min("score").over(beams)).otherwise(F.lit(float("-inf")))
        found = cut_lineage(best.withColumn("least", least.cast("float")).drop("place"))
        looks = found.filter("open").select("id", F.col("other").alias("at"), "least")
        if looks.isEmpty():
            near.unpersist()
            return found.select("id", "other", "score")
        new = looks.join(asking, "id").join(near, "at").select("id", "half", "least", "others", "halves").mapInArrow(
            _look_around, "id bigint, other bigint, score float"
        )


def search(
    vectors: DataFrame, queries: Column, *, n: int = 20, beam: int = BEAM, **graph_options
) -> DataFrame:
    """The ``n`` nearest other vectors of the vectors for which ``queries`` (over ``id``) holds.

    ``vectors`` has ``id`` and ``vector``, as ``usable_vectors`` gives them,
    all of one length.  Returns ``id``, ``rank`` from 1, ``other`` and
    ``score``, ties by the smaller ``other``; fewer rows where there are
    fewer vectors.  Of rows that share an id one counts.
    """
    vectors = cut_lineage(spread(vectors).dropDuplicates(["id"]))
    if vectors.isEmpty():
        return vectors.sparkSession.createDataFrame([], "id bigint, rank int, other bigint, score double")
    # A node keeps as many ids of equal vectors as an answer can hold, and the query itself.
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    nodes = vectors.withColumn("copy", copy).filter(F.col("copy") <= n + 1).groupBy("vector").agg(
        F.min("id").alias("node"), F.collect_list("id").alias("ids")
    )
    nodes = cut_lineage(nodes)
    asked = cut_lineage(vectors.filter(queries).join(nodes, "vector").select("id", "node"))
    wanted = asked.select(F.col("node").alias("id")).distinct()
    halves = _halves(nodes.select(F.col("node").alias("id"), "vector"))
    found = greedy_search(halves, neighbour_graph(halves, **graph_options), wanted, beam=beam)

    exact = F.expr("aggregate(zip_with(vector, other_vector, (a, b) -> a * b), 0D, (s, x) -> s + x)")
    order = Window.partitionBy("node").orderBy(F.desc("score"), "other")
    pairs = _best(found, 2 * n).select("id", "other").union(wanted.select("id", F.col("id").alias("other")))
    near = (
        pairs.join(nodes.select(F.col("node").alias("other"), F.col("vector").alias("other_vector"), "ids"), "other")
        .join(nodes.select(F.col("node").alias("id"), "vector"), "id")
        .select(F.col("id").alias("node"), exact.alias("score"), F.explode("ids").alias("other"))
        .withColumn("place", F.row_number().over(order))
        .filter(F.col("place") <= n + 1)
        .groupBy("node").agg(F.array_sort(F.collect_list(F.struct("place", "other", "score"))).alias("near"))
    )
    others = F.slice(F.filter("near", lambda x: x["other"] != F.col("id")), 1, n)
    return (
        asked.join(cut_lineage(near), "node").select("id", F.posexplode(others).alias("at", "found"))
        .select("id", (F.col("at") + 1).alias("rank"), "found.other", "found.score")
    )


def run_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = usable_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return search(vectors, F.col("id") % 20 == 0).select(
        F.col("id").alias("query_id"), "rank", F.col("other").alias("vec_id"), "score"
    )
