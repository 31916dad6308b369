"""The corpus pipeline from documents to packed sequences."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from spendscope.sources.files import read_table

COPIES = 10_000_000


def test_planted_near_copies_go_and_no_packed_document_is_empty(spark, scratch):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = read_table(spark, data_dir, "documents")
    # Made-up pairs of near copies: the same words in one line each, with another word at the end.
    long = docs.filter("size(split(text, ' ')) between 100 and 1000")
    one_line = F.concat(F.translate("text", "\n", " "), F.lit(" again"), F.col("doc_id").cast("string"))
    first, second = (long.withColumn("doc_id", F.col("doc_id") + k * COPIES).withColumn("text", one_line) for k in (1, 2))
    second = second.withColumn("text", F.concat("text", F.lit("x")))
    docs.unionByName(first).unionByName(second).write.parquet(f"{scratch}/documents.parquet")
    for name in ("labels", "benchmark"):
        read_table(spark, data_dir, name).write.parquet(f"{scratch}/{name}.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    lengths = {r.doc_id: r.n for r in packed.groupBy("doc_id").agg(F.sum("length").alias("n")).collect()}
    assert COPIES < max(lengths) < 2 * COPIES
    assert min(lengths.values()) > 1


def test_documents_that_lose_all_their_lines_go(spark):
    line = "a line that several documents hold"
    rows = [(1, f"{line}\nown text"), (2, line), (3, f" \n{line}"), (4, f"{line}\nshort"), (5, ""), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_lines_seen_before(spark, docs, "").collect()
    assert {r.doc_id: r.text for r in kept} == {1: f"{line}\nown text", 4: "short", 5: "", 6: ""}
