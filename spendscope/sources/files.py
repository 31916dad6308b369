"""Readers and writers for the file layouts the jobs exchange.

Landed data comes as CSV with a header (every column text), headerless CSV
under a declared schema, plain text read line by line, or Parquet.  Outputs
are CSV folders with a header or Parquet tables, always written into a folder
the caller names, replacing what was there.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a named Parquet table from a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def as_text(df: DataFrame) -> DataFrame:
    """Every column cast to text, as a CSV read with a header would give."""
    return df.select(
        *[
            F.col(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name).cast("string").alias(f.name)
            for f in df.schema.fields
        ]
    )


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed table with every column as text.

    A ``.parquet`` path is read as Parquet and cast to text; anything else is
    read as a folder (or file) of CSV parts with a header, without type
    inference.
    """
    if path.rstrip("/").endswith(".parquet"):
        return as_text(spark.read.parquet(path))
    return csv_header_scan(spark, path)


def csv_header_scan(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """CSV file or folder of parts with a header; every column is text."""
    return spark.read.options(**options).csv(path, header=True)


def csv_inferred_scan(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """CSV with a header whose column types are inferred by an extra pass."""
    return spark.read.options(**options).csv(path, header=True, inferSchema=True)


def csv_schema_scan(spark: SparkSession, path: str, schema: T.StructType, **options: str) -> DataFrame:
    """Headerless CSV read under a declared schema, fields bound by position."""
    return spark.read.options(**options).schema(schema).csv(path, header=False)


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per line in a ``value`` column; empty lines included."""
    return spark.read.text(path)


def csv_overwrite_sink(df: DataFrame, path: str, **options: str) -> None:
    """Replace the folder at ``path`` with CSV parts that carry a header."""
    df.write.mode("overwrite").options(**options).csv(path, header=True)


def parquet_overwrite_sink(df: DataFrame, path: str) -> None:
    """Replace the folder at ``path`` with a Parquet table."""
    df.write.mode("overwrite").parquet(path)


def sql_over_view(spark: SparkSession, df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as session view ``name`` (replacing it) and run ``sql``."""
    df.createOrReplaceTempView(name)
    return spark.sql(sql)


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job outputs.

    It is the folder named by ``spark.checkpoint.dir``, read from the
    session, so every executor can reach what a job writes there.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        # A single-machine session without a setting: every task runs on this
        # machine, so a new scratch folder is shared by all of them.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="spendscope-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def spread(df: DataFrame) -> DataFrame:
    """Spread a narrow input over the cluster before heavy per-row work.

    A single unsplittable file (one Parquet row group, a compressed text
    file) is read by one task; when the input has fewer partitions than the
    cluster's default parallelism it is redistributed round-robin.  Inputs
    that are already wide are returned unchanged, so large tables pay no
    extra shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the shared checkpoint folder and read it from there.

    Later plans that use the result several times read the checkpointed
    files instead of recomputing the inputs, and a lost executor does not
    force a recomputation from the sources.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return df.checkpoint(eager=True)


def job_folder(spark: SparkSession, job: str, inputs: Iterable[str] = ()) -> str:
    """A stable output folder for ``job`` over ``inputs`` in the shared folder.

    Rerunning the job over the same inputs reuses (and replaces) the same
    folder; different inputs get different folders.
    """
    key = hashlib.sha1("\n".join(inputs).encode()).hexdigest()[:12]
    return f"{shared_folder(spark)}/spendscope/{job}/{key}"
