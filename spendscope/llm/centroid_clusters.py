"""Cluster vectors around centroids, in exact integer arithmetic.

Each round hangs the centroids into a vantage-point tree, which every task
gets: an inner node holds one centroid and splits the others by their distance
to it, so the triangle inequality says how near those of a branch can be at
best.  A vector visits branches from the nearest bound on and leaves out those
that cannot hold a centroid as near as the best one found.  Bounds equal to that
distance are still visited, as a tie goes to the smaller number.

Components are whole numbers, so distances, sums and the new centroids are the
same however the rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.sources.files import cut_lineage, read_table, spread

CLUSTERS = 40
ROUNDS = 5
COMPONENTS = 64
SCALE = 256
SEED = 2
LEAF_CENTROIDS = 4
# Floating-point distances are this exact, relative to their size; bounds are lowered by as much.
SLACK = 1e-12


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact squared distances between the rows of two integer matrices."""
    most = max(np.abs(a).max(initial=0), np.abs(b).max(initial=0))
    # Doubles hold whole numbers up to 2 to the 53 and multiply faster.
    kind = np.float64 if 4 * a.shape[1] * int(most) ** 2 < 1 << 53 else np.int64
    a, b = a.astype(kind), b.astype(kind)
    return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)


class VantageTree:
    """A vantage-point tree over centroids.

    ``members[i]`` are the centroids that node ``i`` compares with, and
    ``branches[i]`` its child nodes, each with the smallest and largest distance
    of its centroids to the node's one.
    """

    def __init__(self, centroids: np.ndarray, leaf: int = LEAF_CENTROIDS):
        self.centroids = centroids
        self.members: list[np.ndarray] = []
        self.branches: list[list[tuple[int, float, float]]] = []
        self._apart = np.sqrt(squared_distances(centroids, centroids).astype(np.float64))
        self._grow(np.arange(len(centroids)), leaf)
        del self._apart

    def _grow(self, numbers: np.ndarray, leaf: int) -> int:
        node = len(self.members)
        self.members.append(numbers)
        self.branches.append([])
        if len(numbers) > leaf:
            # The centroid whose distances to the others differ most tells them apart best.
            vantage = numbers[self._apart[np.ix_(numbers, numbers)].std(axis=1).argmax()]
            rest = numbers[numbers != vantage]
            far = self._apart[vantage, rest]
            order = np.argsort(far, kind="stable")
            self.members[node] = np.array([vantage])
            for half in np.array_split(order, 2):
                child = self._grow(np.sort(rest[half]), leaf)
                self.branches[node].append((child, far[half].min(), far[half].max()))
        return node

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each vector's nearest centroid, ties to the smaller, and its squared distance.

        All vectors take a step at once, each into its own most promising node.
        """
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        number = np.full(len(vectors), len(self.centroids))
        bound = np.full((len(vectors), len(self.members)), np.inf)
        bound[:, 0] = 0
        active = np.arange(len(vectors))
        while len(active):
            node = bound[active].argmin(axis=1)
            open_ = bound[active, node] <= np.sqrt(best[active].astype(np.float64))
            active, node = active[open_], node[open_]
            for here in np.unique(node):
                rows = active[node == here]
                least = bound[rows, here]
                bound[rows, here] = np.inf
                members = self.members[here]
                squared = squared_distances(vectors[rows], self.centroids[members])
                place = squared.argmin(axis=1)
                found, who = squared[np.arange(len(rows)), place], members[place]
                better = (found < best[rows]) | ((found == best[rows]) & (who < number[rows]))
                best[rows[better]], number[rows[better]] = found[better], who[better]
                away = np.sqrt(squared[:, 0].astype(np.float64))
                for child, near, far in self.branches[here]:
                    gap = np.maximum(away - far, near - away) - SLACK * (away + far)
                    bound[rows, child] = np.maximum(gap, least)
        return number, best


def integer_vectors(table: DataFrame, id_column: str, vector_column: str, components: int, scale: int) -> DataFrame:
    """``id`` and ``vector``, each component times ``scale`` rounded down.

    Rows without an id, of another length or with a null or non-finite
    component are left out.  Components are held within the range in which
    every squared distance fits a long.
    """
    most = min(math.isqrt((1 << 61) // components), (1 << 30))
    whole = f"transform(vector, x -> int(floor(greatest(-{most}D, least({most}D, {scale} * x)))))"
    return (
        table.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
        .filter("id is not null and vector is not null")
        .filter(F.size("vector") == components)
        .filter("forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
        .select("id", F.expr(whole).alias("vector"))
    )


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.int64)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids moved to the floored means of the vectors nearest to them.

    A task sends one row per cluster and component, and the driver gets as
    many in all.
    """
    tree, size = VantageTree(centroids), centroids.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column counts the vectors.
        totals = np.zeros((len(centroids), size + 1), dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                own = _matrix(batch.column("vector"))
                number, _ = tree.nearest(own)
                order = np.argsort(number, kind="stable")
                some, first = np.unique(number[order], return_index=True)
                totals[some, :size] += np.add.reduceat(own[order], first)
                totals[some, size] += np.diff(np.append(first, len(own)))
        cluster, place = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster), pa.array(place), pa.array(totals[cluster, place])], names=["cluster", "place", "total"]
        )

    totals = np.zeros((len(centroids), size + 1), dtype=object)
    sums = vectors.mapInArrow(run, "cluster bigint, place bigint, total bigint").groupBy("cluster", "place").agg(F.sum("total"))
    for cluster, place, total in sums.collect():
        totals[cluster, place] = total
    moved = centroids.copy()
    for cluster in np.flatnonzero(totals[:, size]):
        moved[cluster] = totals[cluster, :size] // totals[cluster, size]
    return moved


def _assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``id``, ``cluster`` and ``distance`` of every vector."""
    tree = VantageTree(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                number, distance = tree.nearest(_matrix(batch.column("vector")))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(number.astype(np.int32)), pa.array(distance)], names=["id", "cluster", "distance"]
                )

    return vectors.mapInArrow(run, "id bigint, cluster int, distance bigint")


def cluster_vectors(
    table: DataFrame,
    id_column: str,
    vector_column: str,
    *,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    components: int = COMPONENTS,
    scale: int = SCALE,
    seed: int = SEED,
) -> DataFrame:
    """Assign every vector to the nearest of ``clusters`` centroids after ``rounds`` rounds.

    The first centroids are the vectors whose ids, hashed with the seed, come
    first.  A round assigns every vector and moves each centroid to the floored
    mean of its vectors; one without vectors stays.

    Returns ``id``, ``cluster``, squared ``distance``, the distances'
    sum over the cluster and over all as ``cluster_inertia`` and ``inertia``
    (null beyond the range of a long), and ``centroid_sha256``, one row per row
    that ``integer_vectors`` keeps; repeated rows count each time.  With fewer
    vectors than clusters, every vector starts one.  Other columns are ignored.
    """
    spark = table.sparkSession
    vectors = cut_lineage(spread(integer_vectors(table, id_column, vector_column, components, scale)))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.orderBy(drawn, "vector").limit(clusters).collect()
    if not first:
        schema = "id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        return spark.createDataFrame([], schema)
    centroids = np.array([row.vector for row in first], dtype=np.int64)
    for _ in range(rounds):
        moved = _moved(vectors, centroids)
        if (moved == centroids).all():
            break
        centroids = moved

    assigned = cut_lineage(_assigned(vectors, centroids))
    inertia = dict(assigned.rollup("cluster").agg(F.try_sum("distance")).collect())
    digest = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids.tolist()]
    sums = [(number, total, inertia[None], digest[number]) for number, total in inertia.items() if number is not None]
    sums = spark.createDataFrame(sums, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(sums), "cluster").select(
        "id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def run_vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its cluster."""
    found = cluster_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return found.withColumnRenamed("id", "vec_id")
