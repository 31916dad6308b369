"""Streaming versions of the batch reports.

Every job reads its table as a stream of arriving Parquet files under a
declared schema, keeps its progress and state in a checkpoint folder, and
writes through a sink that tolerates replays, so a job stopped at any point
and started again over the same checkpoint neither loses nor double-counts
rows.  Each function runs the stream over all input available now
(``availableNow`` trigger) and returns the resulting table; scheduled with
another trigger, the same plan keeps the table current.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope.functions.measures import exact_sum, fahrenheit_from_tenths
from spendscope.functions.parsing import read_decimal
from spendscope.functions.text import words
from spendscope.functions.timekeys import truncate_to_hour
from spendscope.plans.callers import CALL_SESSIONS_SQL, GAP_MINUTES, call_slots, sessions_of_slots
from spendscope.plans.calls import CALLS_PER_HOUR_SQL
from spendscope.plans.households import PURCHASES_AFTER_CALLS_SQL, awaiting_matches, purchases_after_calls
from spendscope.plans.spend import (
    AVG_SPEND_BY_AGE_GROUP_SQL,
    CARD_SPEND_TOTALS_SQL,
    avg_by_age_group,
    enrich_customers,
    spend_cube_weighted,
)
from spendscope.plans.text import WORD_COUNT_SQL
from spendscope.plans.weather import MIN_TEMPERATURE_BY_STATION_SQL
from spendscope.sources.files import job_folder, read_landed, read_table, table_path
from spendscope.sources.schemas import CALL_RECORD, LINE, PURCHASE, READING
from spendscope.streaming.sinks import EpochUpsertSink

CARD_TOTALS = T.StructType(
    [
        T.StructField("card_id", T.StringType()),
        T.StructField("total", T.DoubleType()),
        T.StructField("n_purchases", T.LongType()),
    ]
)
WORD_COUNTS = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])
STATION_MIN = T.StructType([T.StructField("stationID", T.StringType()), T.StructField("min_tenths", T.FloatType())])
HOURLY_CALLS = T.StructType(
    [
        T.StructField("hour_start", T.TimestampType()),
        T.StructField("n_calls", T.LongType()),
        T.StructField("total_duration_sec", T.LongType()),
    ]
)

CALL_SLOTS = T.StructType(
    [
        T.StructField("msisdn", T.StringType()),
        T.StructField("slot", T.LongType()),
        T.StructField("first", T.TimestampType()),
        T.StructField("last", T.TimestampType()),
        T.StructField("n_calls", T.LongType()),
        T.StructField("total_duration_sec", T.LongType()),
    ]
)
PURCHASES_AFTER_CALLS = T.StructType(
    [
        T.StructField("card_id", T.StringType()),
        T.StructField("product_id", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("call_id", T.LongType()),
        T.StructField("call_start", T.TimestampType()),
    ]
)


def file_stream(
    spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None = None
) -> DataFrame:
    """A stream of the Parquet files at ``source``.

    ``source`` is a folder (every file in it) or a single ``.parquet`` file,
    which is streamed from its folder with a file-name filter.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not _is_directory(spark, source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def _is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def _run(writer, checkpoint: str, path: str | None = None) -> None:
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = writer.start(path) if path else writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _run_during(deliveries: Iterable[object], writer, checkpoint: str, path: str) -> None:
    """Run one stream over what is there and all deliveries, each processed before the next is taken."""
    query = writer.option("checkpointLocation", checkpoint).start(path)
    try:
        query.processAllAvailable()
        for _ in deliveries:
            query.processAllAvailable()
    finally:
        query.stop()


def ingest(spark: SparkSession, source: str, schema: T.StructType, work_dir: str) -> DataFrame:
    """Append every row of the stream to a Parquet table exactly once.

    The file sink commits each micro-batch in its metadata log; readers of
    the table see only committed files, so a restart never duplicates rows.
    """
    stream = file_stream(spark, source, schema)
    _run(stream.writeStream.format("parquet").outputMode("append"), f"{work_dir}/checkpoint", f"{work_dir}/table")
    return spark.read.schema(schema).parquet(f"{work_dir}/table")


def stream_card_totals(spark: SparkSession, source: str, work_dir: str) -> DataFrame:
    """Running total and row count per card, upserted per micro-batch."""
    purchases = file_stream(spark, source, PURCHASE).where(F.col("card_id").isNotNull())
    totals = purchases.groupBy("card_id").agg(
        exact_sum(read_decimal("amount")).alias("total"), F.count(F.lit(1)).alias("n_purchases")
    )
    sink = EpochUpsertSink(f"{work_dir}/totals", ["card_id"], CARD_TOTALS)
    _run(totals.writeStream.outputMode("update").foreachBatch(sink), f"{work_dir}/checkpoint")
    return sink.read(spark)


def stream_avg_spend_by_age_group(
    spark: SparkSession, source: str, customers: DataFrame, work_dir: str
) -> DataFrame:
    """The age-band spend report kept current over streamed purchases.

    One stream keeps each card's running total, so all figures of the report
    come from the same purchases, whatever arrives while it runs.  Only those
    totals, one row per card, meet the customers, which are counted per card
    and band.
    """
    totals = stream_card_totals(spark, source, work_dir)
    return avg_by_age_group(spend_cube_weighted(enrich_customers(customers), totals))


def stream_calls_per_hour(spark: SparkSession, source: str, work_dir: str) -> DataFrame:
    """Distinct calls and duration per UTC hour, repeats counted once.

    The de-duplication state keeps every call id seen, with no watermark,
    because a copy may arrive at any later time and no call may be dropped.
    """
    # Copies of a call are identical, so calls without a start time are
    # dropped before de-duplication and never enter its state.
    calls = (
        file_stream(spark, source, CALL_RECORD)
        .where(F.col("start_datetime").isNotNull())
        .dropDuplicates(["call_id"])
    )
    hourly = (
        calls.groupBy(truncate_to_hour("start_datetime").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("n_calls"), F.sum("duration_sec").cast("long").alias("total_duration_sec"))
    )
    sink = EpochUpsertSink(f"{work_dir}/hourly", ["hour_start"], HOURLY_CALLS)
    _run(hourly.writeStream.outputMode("update").foreachBatch(sink), f"{work_dir}/checkpoint")
    return sink.read(spark)


def stream_calls_per_hour_with_watermark(
    spark: SparkSession,
    source: str,
    work_dir: str,
    delay: str = "2 hours",
    files_per_batch: int | None = None,
    deliveries: Iterable[object] | None = None,
) -> DataFrame:
    """Hourly distinct calls with an event-time watermark.

    Calls that start more than ``delay`` before the latest start time seen
    are discarded as too late; an hour is emitted once the watermark passes
    its end, and its state is then dropped, so state stays bounded.

    Each step of ``deliveries`` lands more calls in ``source`` while the stream
    runs; the next one is taken when they are processed and the watermark has moved.
    """
    calls = (
        file_stream(spark, source, CALL_RECORD, files_per_batch)
        .where(F.col("start_datetime").isNotNull())
        .withWatermark("start_datetime", delay)
        .dropDuplicatesWithinWatermark(["call_id"])
    )
    hourly = calls.groupBy(F.window("start_datetime", "1 hour")).agg(
        F.count(F.lit(1)).alias("n_calls"), F.sum("duration_sec").cast("long").alias("total_duration_sec")
    )
    out = hourly.select(F.col("window.start").alias("hour_start"), "n_calls", "total_duration_sec")
    writer = out.writeStream.format("parquet").outputMode("append")
    if deliveries is None:
        _run(writer, f"{work_dir}/checkpoint", f"{work_dir}/hourly")
    else:
        _run_during(deliveries, writer, f"{work_dir}/checkpoint", f"{work_dir}/hourly")
    return spark.read.schema(HOURLY_CALLS).parquet(f"{work_dir}/hourly")


def stream_call_sessions(spark: SparkSession, source: str, work_dir: str, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Bursts of calls per phone number, kept current as calls arrive in any order.

    The stream adds calls up per time slot, which no later call can move to
    another one; slots become sessions when they are read.  So a late call can
    still join two sessions, and none is dropped.
    """
    slots = call_slots(file_stream(spark, source, CALL_RECORD), gap_minutes)
    sink = EpochUpsertSink(f"{work_dir}/slots", ["msisdn", "slot"], CALL_SLOTS)
    _run(slots.writeStream.outputMode("update").foreachBatch(sink), f"{work_dir}/checkpoint")
    return sessions_of_slots(sink.read(spark), gap_minutes)


def stream_purchases_after_calls(spark: SparkSession, purchases: str, calls: str, customers: DataFrame, work_dir: str) -> DataFrame:
    """Purchases within a day after a call of the same customer, found while both stream in.

    Each micro-batch is joined as a table, with itself and with the rows that
    wait from earlier ones.  Those that a later arrival can still match wait in
    files, so memory does not bound how much arrives at once.  A replayed
    micro-batch finds what its first run found and replaces what that wrote;
    repeated deliveries are dropped when the table is read.
    """
    bought = file_stream(spark, purchases, PURCHASE).select("card_id", "product_id", "received_at")
    called = file_stream(spark, calls, CALL_RECORD).select("call_id", "msisdn", "start_datetime", "par_day")
    arrivals = bought.unionByName(called, allowMissingColumns=True)
    # Two folders take turns: one is read while the other is replaced.
    waiting = lambda epoch: f"{work_dir}/waiting/{epoch % 2}"

    def match(batch: DataFrame, epoch: int) -> None:
        sides = lambda rows: (
            rows.where("received_at is not null").select(*bought.columns), rows.where("start_datetime is not null").select(*called.columns)
        )
        new_purchases, new_calls = sides(batch)
        met, arrived = purchases_after_calls(new_purchases, customers, new_calls), batch
        if epoch:
            earlier = batch.sparkSession.read.schema(batch.schema).parquet(waiting(epoch - 1))
            old_purchases, old_calls = sides(earlier)
            arrived = batch.union(earlier)
            met = purchases_after_calls(new_purchases, customers, new_calls.union(old_calls)).union(
                purchases_after_calls(old_purchases, customers, new_calls)
            )
        met.write.mode("overwrite").parquet(f"{work_dir}/table/epoch={epoch}")
        awaiting_matches(arrived).write.mode("overwrite").parquet(waiting(epoch))

    _run(arrivals.writeStream.foreachBatch(match), f"{work_dir}/checkpoint")
    if not _is_directory(spark, f"{work_dir}/table"):  # nothing has arrived yet
        return spark.createDataFrame([], PURCHASES_AFTER_CALLS)
    return spark.read.schema(PURCHASES_AFTER_CALLS).parquet(f"{work_dir}/table").select(*PURCHASES_AFTER_CALLS.names).distinct()


def stream_word_count(spark: SparkSession, source: str, work_dir: str) -> DataFrame:
    """Running word counts over streamed lines."""
    lines = file_stream(spark, source, LINE)
    counts = lines.select(F.explode(words("value")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count")
    )
    sink = EpochUpsertSink(f"{work_dir}/counts", ["word"], WORD_COUNTS)
    _run(counts.writeStream.outputMode("update").foreachBatch(sink), f"{work_dir}/checkpoint")
    return sink.read(spark)


def stream_min_temperature(spark: SparkSession, source: str, work_dir: str) -> DataFrame:
    """Running lowest reading per station, converted to Fahrenheit on read."""
    readings = file_stream(spark, source, READING)
    lows = readings.groupBy("stationID").agg(F.min("temperature").alias("min_tenths"))
    sink = EpochUpsertSink(f"{work_dir}/lows", ["stationID"], STATION_MIN)
    _run(lows.writeStream.outputMode("update").foreachBatch(sink), f"{work_dir}/checkpoint")
    latest = sink.read(spark)
    return latest.select("stationID", fahrenheit_from_tenths("min_tenths").alias("minT"))


# --------------------------------------------------------------------------
# Jobs over a data folder
# --------------------------------------------------------------------------


# Version of the layout of checkpoints and sinks; a new layout gets new folders
# instead of resuming from state it cannot read.
STATE_LAYOUT = "6"


def _work(spark: SparkSession, job: str, data_dir: str) -> str:
    return job_folder(spark, job, [data_dir, STATE_LAYOUT])


def run_streaming_purchase_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases landed exactly once into a table through a file stream."""
    return ingest(spark, table_path(data_dir, "purchase_transaction"), PURCHASE, _work(spark, "stream_ingest", data_dir))


def run_streaming_spend_by_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running purchase total per card over the purchase stream."""
    return stream_card_totals(
        spark, table_path(data_dir, "purchase_transaction"), _work(spark, "stream_card_totals", data_dir)
    )


def run_streaming_avg_spend_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """The age-band spend report over the purchase stream."""
    customers = read_landed(spark, table_path(data_dir, "customer_base"))
    return stream_avg_spend_by_age_group(
        spark, table_path(data_dir, "purchase_transaction"), customers, _work(spark, "stream_age_report", data_dir)
    )


def run_streaming_calls_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly distinct calls over the call-record stream."""
    return stream_calls_per_hour(spark, table_path(data_dir, "call_records"), _work(spark, "stream_calls", data_dir))


def run_streaming_late_call_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly distinct calls with a watermark that drops very late calls."""
    return stream_calls_per_hour_with_watermark(
        spark, table_path(data_dir, "call_records"), _work(spark, "stream_calls_watermark", data_dir)
    )


def run_streaming_call_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of calls per phone number over the call-record stream."""
    return stream_call_sessions(spark, table_path(data_dir, "call_records"), _work(spark, "stream_call_sessions", data_dir))


def run_streaming_purchases_after_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases within a day after a call of the same customer, over both streams."""
    purchases, calls = (table_path(data_dir, name) for name in ("purchase_transaction", "call_records"))
    customers = read_table(spark, data_dir, "customer_base")
    return stream_purchases_after_calls(spark, purchases, calls, customers, _work(spark, "stream_purchases_after_calls", data_dir))


def run_streaming_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word counts over the line stream."""
    return stream_word_count(spark, table_path(data_dir, "book_lines"), _work(spark, "stream_words", data_dir))


def run_streaming_min_temperature_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running lowest reading per station over the reading stream."""
    return stream_min_temperature(
        spark, table_path(data_dir, "station_readings"), _work(spark, "stream_min_temperature", data_dir)
    )


# Reference SQL (DuckDB): once all input is processed, each stream's table
# equals the batch job's result over the same rows.
STREAMING_PURCHASE_INGEST_SQL = (
    "SELECT card_id, product_id, date, amount, received_at FROM purchase_transaction"
)
STREAMING_SPEND_BY_CARD_SQL = CARD_SPEND_TOTALS_SQL
STREAMING_AVG_SPEND_BY_AGE_GROUP_SQL = AVG_SPEND_BY_AGE_GROUP_SQL
STREAMING_CALLS_PER_HOUR_SQL = CALLS_PER_HOUR_SQL
STREAMING_CALL_SESSIONS_SQL = CALL_SESSIONS_SQL
STREAMING_PURCHASES_AFTER_CALLS_SQL = PURCHASES_AFTER_CALLS_SQL
STREAMING_WORD_COUNT_SQL = WORD_COUNT_SQL
STREAMING_MIN_TEMPERATURE_BY_STATION_SQL = MIN_TEMPERATURE_BY_STATION_SQL
