"""Sinks for streaming aggregates that survive stops and replays.

A streaming aggregation in update mode emits, per micro-batch, the keys
whose value changed with their new value.  ``EpochUpsertSink`` writes each
micro-batch into ``updates/epoch=<id>``, replacing that folder, so a batch
that Spark replays after a restart overwrites itself instead of adding
twice.  Only changed keys are written per batch, never the whole state.

Every ``snapshot_every`` epochs the sink also writes a snapshot, the newest
value of every key up to that epoch, into ``snapshots/upto=<id>``.  Readers
(``latest_by_key``) take the newest committed snapshot and only the epochs
after it, which the partition filter on ``epoch`` prunes to, so reading
stays proportional to the state plus recent changes however long the
stream has run.  A snapshot counts only once its write has committed
(Spark's ``_SUCCESS`` marker); a replayed batch rewrites it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

SNAPSHOT_EVERY = 50


def _committed_snapshots(spark: SparkSession, path: str) -> list[int]:
    """Epochs of the snapshots under ``path`` whose write has committed."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(f"{path}/snapshots")
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("upto="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name[len("upto="):]))
    return sorted(found)


def latest_by_key(
    spark: SparkSession,
    path: str,
    keys: Sequence[str],
    schema: T.StructType,
    upto: int | None = None,
) -> DataFrame:
    """The newest value of every key written under ``path`` (up to epoch ``upto``).

    ``schema`` is the schema of the written rows (keys and values).
    """
    full = T.StructType(schema.fields + [T.StructField("epoch", T.LongType())])
    snapshots = [s for s in _committed_snapshots(spark, path) if upto is None or s <= upto]
    base = snapshots[-1] if snapshots else -1
    parts = []
    if base >= 0:
        snap = spark.read.schema(schema).parquet(f"{path}/snapshots/upto={base}")
        parts.append(snap.withColumn("epoch", F.lit(base).cast("long")))
    try:
        updates = spark.read.schema(full).parquet(f"{path}/updates").where(F.col("epoch") > base)
        if upto is not None:
            updates = updates.where(F.col("epoch") <= upto)
        parts.append(updates)
    except AnalysisException:  # no epoch written yet
        pass
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    values = [f.name for f in schema.fields if f.name not in keys]
    return (
        rows.groupBy(*keys)
        .agg(F.max_by(F.struct(*values), "epoch").alias("_v"))
        .select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
    )


class EpochUpsertSink:
    """``foreachBatch`` writer of changed keys, with periodic snapshots."""

    def __init__(
        self, path: str, keys: Sequence[str], schema: T.StructType, snapshot_every: int = SNAPSHOT_EVERY
    ):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.snapshot_every = snapshot_every

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        batch.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(
            f"{self.path}/updates/epoch={epoch_id}"
        )
        if self.snapshot_every and epoch_id > 0 and epoch_id % self.snapshot_every == 0:
            spark = batch.sparkSession
            latest = latest_by_key(spark, self.path, self.keys, self.schema, upto=epoch_id)
            latest.write.mode("overwrite").parquet(f"{self.path}/snapshots/upto={epoch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """The newest value of every key."""
        return latest_by_key(spark, self.path, self.keys, self.schema)
