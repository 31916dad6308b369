"""Who calls when: bursts of calls per phone number, and distinct callers per day, week and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendscope.functions.timekeys import utc_date
from spendscope.plans.calls import distinct_calls
from spendscope.sources.files import job_folder, read_table

GAP_MINUTES = 30
# Registers of a summary, as a power of two: a standard error of 0.3% in 128 KB.
SKETCH_SIZE = 17
DAILY_CALLERS = "callers binary, day date"


def call_slots(calls: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Distinct calls added up per phone number and time slot as long as the gap.

    Calls that start within one slot always belong to the same session, so a
    number has at most 48 rows a day for a gap of 30 minutes, however much it
    calls.  The sums do not depend on the order in which calls arrive, so
    ``calls`` may be a stream.
    """
    at = F.unix_micros("start_datetime")
    return (
        distinct_calls(calls.where("start_datetime is not null"))
        .groupBy("msisdn", (at - F.pmod(at, F.lit(gap_minutes * 60_000_000))).alias("slot"))
        .agg(
            F.min("start_datetime").alias("first"),
            F.max("start_datetime").alias("last"),
            F.count(F.lit(1)).alias("n_calls"),
            F.sum("duration_sec").cast("long").alias("total_duration_sec"),
        )
    )


def sessions_of_slots(slots: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Join the slots of ``call_slots`` into sessions.

    A session ends where the next call starts ``gap_minutes`` or more after the
    start of the one before.
    """
    in_order = Window.partitionBy("msisdn").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    begun = slots.withColumn("begins", F.when(pause >= gap_minutes * 60_000_000, 1).otherwise(0))
    numbered = begun.withColumn("session", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("msisdn", "session").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("last_call_start"),
        F.sum("n_calls").alias("n_calls"),
        F.sum("total_duration_sec").alias("total_duration_sec"),
    ).drop("session")


def call_sessions(calls: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Bursts of calls per phone number, each call starting less than the gap after the one before."""
    return sessions_of_slots(call_slots(calls, gap_minutes), gap_minutes)


def run_call_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of calls per phone number."""
    return call_sessions(read_table(spark, data_dir, "call_records"))


def store_daily_callers(calls: DataFrame, folder: str) -> None:
    """Write one summary of the distinct callers of each UTC day in ``calls``.

    Only the summaries of those days are replaced.  ``calls`` must hold all calls
    that started on them.
    """
    # The prefix lets an empty phone number count, too.
    callers = F.hll_sketch_agg(F.concat(F.lit("n"), "msisdn"), SKETCH_SIZE)
    daily = calls.where("start_datetime is not null").groupBy(utc_date("start_datetime").alias("day")).agg(callers.alias("callers"))
    daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(folder)


def distinct_callers(spark: SparkSession, folder: str) -> DataFrame:
    """The estimated number of distinct callers of every day, week and month, from the daily summaries alone."""
    starts = {"day": F.col("day"), "week": F.trunc("day", "week"), "month": F.trunc("day", "month")}
    periods = F.array(*[F.struct(F.lit(name).alias("period"), start.alias("period_start")) for name, start in starts.items()])
    daily = spark.read.schema(DAILY_CALLERS).parquet(folder)
    return (
        daily.select(F.explode(periods).alias("p"), "callers")
        .groupBy("p.period", "p.period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("callers")).alias("approx_callers"))
    )


def run_distinct_callers_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct callers per day, week and month, through stored daily summaries."""
    folder = job_folder(spark, "daily_callers", [data_dir, str(SKETCH_SIZE)])
    store_daily_callers(read_table(spark, data_dir, "call_records"), folder)
    return distinct_callers(spark, folder)


# Reference SQL (DuckDB over call_records) stating what the job returns.
CALL_SESSIONS_SQL = """
WITH c AS (SELECT DISTINCT call_id, msisdn, start_datetime, duration_sec FROM call_records WHERE start_datetime IS NOT NULL),
     b AS (SELECT *, CASE WHEN epoch_us(start_datetime) - epoch_us(lag(start_datetime) OVER w) >= 1800000000 THEN 1 ELSE 0 END AS begins
           FROM c WINDOW w AS (PARTITION BY msisdn ORDER BY start_datetime, call_id)),
     s AS (SELECT *, sum(begins) OVER (PARTITION BY msisdn ORDER BY start_datetime, call_id) AS session FROM b)
SELECT msisdn, min(start_datetime) AS session_start, max(start_datetime) AS last_call_start, count(*) AS n_calls,
       CAST(sum(duration_sec) AS BIGINT) AS total_duration_sec
FROM s GROUP BY msisdn, session
"""
