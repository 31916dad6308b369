"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and its result is
written to the shared folder and read again, so that a lost executor never
costs more than the stage at work.

    python corpus_pipeline.py DATA_DIR
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm.decontamination import contamination
from spendscope.llm.line_dedup import drop_repeated_lines
from spendscope.llm.near_duplicates import near_duplicate_classes
from spendscope.llm.packing import packed_documents
from spendscope.llm.quality_rules import THRESHOLD, score_quality
from spendscope.llm.tokens import tokenizer_file
from spendscope.sources.files import read_table, shared_folder


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows whose id is not among the rejected ones; rows without an id stay."""
    rejected = rejected.select(F.col("doc_id").alias("_rejected"))
    return docs.join(rejected, docs.doc_id == rejected._rejected, "left_anti")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the rules learnt from the labels do not reject."""
    scores = score_quality(docs, read_table(spark, sf_dir, "labels"))
    return _without(docs, scores.filter(F.col("score") < THRESHOLD))


def drop_lines_seen_before(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without the lines that an earlier one holds; those that lose all their text that way go."""
    kept = drop_repeated_lines(docs).filter(r"n_dropped = 0 or text rlike '\\S'")
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each class of near duplicates."""
    return _without(docs, near_duplicate_classes(docs).filter("class_id <> doc_id"))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth occurs in the benchmark."""
    return _without(docs, contamination(docs, read_table(spark, sf_dir, "benchmark")).filter("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces and their places in training sequences."""
    return packed_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_lines_seen_before),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", keep_uncontaminated),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    folder = f"{shared_folder(spark)}/corpus_pipeline/{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus pipeline").getOrCreate(), sys.argv[1]).show()
