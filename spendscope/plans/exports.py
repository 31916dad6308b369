"""CSV export of purchases and an incremental per-card totals table.

The totals table is maintained by upsert: each arrival day's purchases are
reduced per card and merged into the stored table, which is rewritten as a
new version; a commit log records which days were merged, so rerunning a day
that is already merged changes nothing, and a stop between writing a
version and committing it only leaves an uncommitted version that the next
run overwrites.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from spendscope.functions.measures import exact_sum
from spendscope.functions.parsing import read_decimal
from spendscope.functions.timekeys import utc_date
from spendscope.plans.spend import CARD_SPEND_TOTALS_SQL
from spendscope.sources.files import csv_header_scan, csv_overwrite_sink, job_folder, read_table, spread

PURCHASE_COLUMNS = ["card_id", "product_id", "date", "amount", "received_at"]


def export_csv(spark: SparkSession, df: DataFrame, out_dir: str, columns: list[str]) -> DataFrame:
    """Write ``df`` as CSV parts with a header (replacing the folder) and read it back as text."""
    # Values may hold line breaks.  Files with such values cannot be split, so their size is bounded.
    csv_overwrite_sink(df, out_dir, maxRecordsPerFile="1000000")
    return csv_header_scan(spark, out_dir, multiLine="true").select(columns)


def run_export_purchases_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases round-tripped through a CSV folder, every column as text."""
    out = job_folder(spark, "purchases_csv", [data_dir])
    # Spread a narrow input so the CSV parts are written by several tasks.
    purchases = spread(read_table(spark, data_dir, "purchase_transaction"))
    return export_csv(spark, purchases, out, PURCHASE_COLUMNS)


# --------------------------------------------------------------------------
# Incremental per-card totals
# --------------------------------------------------------------------------


def _commits(spark: SparkSession, store_dir: str) -> list[tuple[int, dt.date]]:
    try:
        rows = spark.read.parquet(f"{store_dir}/commits").collect()
    except AnalysisException:
        return []
    return sorted((r["version"], r["batch"]) for r in rows)


def merged_batches(spark: SparkSession, store_dir: str) -> list[dt.date]:
    """Arrival days already merged into the stored table."""
    return sorted({b for _, b in _commits(spark, store_dir)})


def stored_totals(spark: SparkSession, store_dir: str) -> DataFrame | None:
    """The latest committed totals table, or None before the first merge."""
    commits = _commits(spark, store_dir)
    if not commits:
        return None
    return spark.read.parquet(f"{store_dir}/state/v={commits[-1][0]}")


def daily_deltas(purchases: DataFrame) -> DataFrame:
    """Readable amount sum and row count per arrival day and card, in one pass."""
    return (
        purchases.where(F.col("card_id").isNotNull())
        .groupBy(utc_date("received_at").alias("batch"), "card_id")
        .agg(exact_sum(read_decimal("amount")).alias("total"), F.count(F.lit(1)).alias("n_purchases"))
    )


def merge_batches(spark: SparkSession, deltas: DataFrame, batches: list[dt.date], store_dir: str) -> list[dt.date]:
    """Upsert the given arrival days into the stored totals; returns the days merged.

    Days already in the commit log are skipped, so rerunning a merged day
    changes nothing.  The pending days' deltas are summed per card and
    joined once with the current table (full outer join: existing cards add
    up, new cards are inserted); the result is written as a new version and
    then the days are committed with it.  A stop before the commit leaves
    an uncommitted version that the next run overwrites.
    """
    done = set(merged_batches(spark, store_dir))
    pending = sorted({b for b in batches if b not in done})
    if not pending:
        return []
    commits = _commits(spark, store_dir)
    version = commits[-1][0] + 1 if commits else 1
    delta = (
        deltas.where(F.col("batch").isin(pending))
        .groupBy("card_id")
        .agg(F.sum("total").alias("total"), F.sum("n_purchases").alias("n_purchases"))
    )
    previous = stored_totals(spark, store_dir)
    if previous is None:
        merged = delta
    else:
        p, d = previous.alias("p"), delta.alias("d")
        merged = p.join(d, "card_id", "full_outer").select(
            "card_id",
            F.when(F.col("p.total").isNull() & F.col("d.total").isNull(), F.lit(None).cast("double"))
            .otherwise(F.coalesce("p.total", F.lit(0.0)) + F.coalesce("d.total", F.lit(0.0)))
            .alias("total"),
            (F.coalesce("p.n_purchases", F.lit(0)) + F.coalesce("d.n_purchases", F.lit(0)))
            .cast("long")
            .alias("n_purchases"),
        )
    merged.write.mode("overwrite").parquet(f"{store_dir}/state/v={version}")
    log = spark.createDataFrame([(version, b) for b in pending], "version int, batch date")
    log.coalesce(1).write.mode("append").parquet(f"{store_dir}/commits")
    return pending


def merge_batch(spark: SparkSession, purchases: DataFrame, batch: dt.date, store_dir: str) -> bool:
    """Upsert one arrival day of ``purchases``, reading only that day; False if it was already merged."""
    start = dt.datetime.combine(batch, dt.time(), dt.timezone.utc)
    day = purchases.where((F.col("received_at") >= F.lit(start)) & (F.col("received_at") < F.lit(start + dt.timedelta(days=1))))
    return bool(merge_batches(spark, daily_deltas(day), [batch], store_dir))


def incremental_card_totals(spark: SparkSession, purchases: DataFrame, store_dir: str) -> DataFrame:
    """Merge every arrival day not yet merged, one after the other, and return the stored table."""
    days = purchases.select(utc_date("received_at").alias("day")).where("day is not null").distinct().collect()
    done = set(merged_batches(spark, store_dir))
    for day in sorted({r["day"] for r in days} - done):
        merge_batch(spark, purchases, day, store_dir)
    stored = stored_totals(spark, store_dir)
    if stored is None:
        return spark.createDataFrame([], "card_id string, total double, n_purchases long")
    return stored


def run_card_spend_by_arrival_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable amount and purchase rows per card and arrival day, what one day adds to the stored totals."""
    deltas = daily_deltas(read_table(spark, data_dir, "purchase_transaction"))
    return deltas.select("card_id", F.col("batch").alias("arrival_date"), "total", "n_purchases")


# Version of the store's layout (deltas, versions, commit log); a new layout
# gets a new folder instead of merging into a store it cannot read.
STORE_LAYOUT = "3"


def run_incremental_card_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-card totals maintained by per-day upserts; safe to rerun."""
    store = job_folder(spark, "incremental_card_totals", [data_dir, STORE_LAYOUT])
    return incremental_card_totals(spark, read_table(spark, data_dir, "purchase_transaction"), store)


# Reference SQL (DuckDB): after every batch the stored totals equal the per-card totals.
INCREMENTAL_CARD_TOTALS_SQL = CARD_SPEND_TOTALS_SQL
CARD_SPEND_BY_ARRIVAL_DAY_SQL = """
SELECT card_id, CAST(received_at AS DATE) AS arrival_date,
       sum(CASE WHEN regexp_full_match(trim(amount), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(amount) AS DOUBLE) END) AS total,
       count(*) AS n_purchases
FROM purchase_transaction WHERE card_id IS NOT NULL GROUP BY 1, 2
"""
