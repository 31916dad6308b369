"""Streaming jobs across stops and restarts over arriving files."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

from spendscope.plans.spend import card_spend_totals
from spendscope.sources.schemas import CALL_RECORD, PURCHASE
from spendscope.streaming import jobs


def land(spark, rows, schema, folder, name):
    """Write one arriving file into ``folder``."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/_staging_{name}")
    part = glob.glob(f"{folder}/_staging_{name}/part-*.parquet")[0]
    shutil.copy(part, f"{folder}/incoming/{name}.parquet")


def purchase(card, amount, day=1):
    return (card, 1, f"0{day}/06/2020", amount, dt.datetime(2020, 6, day, 8, 0))


def test_ingest_is_exactly_once_across_restarts(spark, scratch):
    os.makedirs(f"{scratch}/incoming")
    land(spark, [purchase("A", "1.0"), purchase("A", "1.0")], PURCHASE, scratch, "f1")
    first = jobs.ingest(spark, f"{scratch}/incoming", PURCHASE, f"{scratch}/work").count()
    land(spark, [purchase("B", "2.0")], PURCHASE, scratch, "f2")
    out = jobs.ingest(spark, f"{scratch}/incoming", PURCHASE, f"{scratch}/work")
    # a third run with nothing new adds nothing
    again = jobs.ingest(spark, f"{scratch}/incoming", PURCHASE, f"{scratch}/work")
    assert first == 2 and out.count() == 3 and again.count() == 3


def test_running_card_totals_equal_batch_totals(spark, scratch):
    os.makedirs(f"{scratch}/incoming")
    batches = [
        [purchase("A", "1.5"), purchase("B", "n/a"), purchase(None, "9")],
        [purchase("A", "2.5", 2), purchase("C", " 4"), purchase("B", None, 2)],
    ]
    for i, rows in enumerate(batches):
        land(spark, rows, PURCHASE, scratch, f"f{i}")
        got = jobs.stream_card_totals(spark, f"{scratch}/incoming", f"{scratch}/work")
    every = spark.createDataFrame([r for b in batches for r in b], PURCHASE)
    expected = {r["card_id"]: (r["total"], r["n_purchases"]) for r in card_spend_totals(every).collect()}
    assert {r["card_id"]: (r["total"], r["n_purchases"]) for r in got.collect()} == expected == {
        "A": (4.0, 2), "B": (None, 2), "C": (4.0, 1)
    }


def call(call_id, hour, day=7, duration=60):
    start = dt.datetime(2020, 6, day, hour, 10) if hour is not None else None
    return (call_id, "0abc", start, f"202006{day:02d}", duration)


def test_repeated_call_counts_once_however_late(spark, scratch):
    os.makedirs(f"{scratch}/incoming")
    land(spark, [call(1, 3), call(2, 3), call(3, None)], CALL_RECORD, scratch, "f1")
    jobs.stream_calls_per_hour(spark, f"{scratch}/incoming", f"{scratch}/work")
    # made-up repeated delivery of call 1 in a much later file, plus a new call
    land(spark, [call(1, 3), call(4, 5, day=8)], CALL_RECORD, scratch, "f2")
    got = jobs.stream_calls_per_hour(spark, f"{scratch}/incoming", f"{scratch}/work")
    rows = sorted((r["hour_start"], r["n_calls"], r["total_duration_sec"]) for r in got.collect())
    assert rows == [(dt.datetime(2020, 6, 7, 3, 0), 2, 120), (dt.datetime(2020, 6, 8, 5, 0), 1, 60)]


def test_watermark_drops_calls_that_arrive_too_late(spark, scratch):
    os.makedirs(f"{scratch}/incoming")
    land(spark, [call(10, 3, day=7), call(11, 4, day=7)], CALL_RECORD, scratch, "f1")
    land(spark, [call(12, 9, day=8)], CALL_RECORD, scratch, "f2")
    land(spark, [call(15, 10, day=8)], CALL_RECORD, scratch, "f3")
    # arrives two batches after the watermark passed 7 June (Spark filters late
    # rows against the previous batch's watermark): discarded
    land(spark, [call(13, 3, day=7)], CALL_RECORD, scratch, "f4")
    land(spark, [call(14, 20, day=9)], CALL_RECORD, scratch, "f5")
    got = jobs.stream_calls_per_hour_with_watermark(
        spark, f"{scratch}/incoming", f"{scratch}/work", delay="2 hours", files_per_batch=1
    )
    counts = {r["hour_start"]: r["n_calls"] for r in got.collect()}
    assert counts.get(dt.datetime(2020, 6, 7, 3, 0)) == 1
    assert counts.get(dt.datetime(2020, 6, 7, 4, 0)) == 1


def test_the_watermark_moves_between_deliveries_to_a_running_stream(spark, scratch):
    os.makedirs(f"{scratch}/incoming")

    def deliver():
        # made-up calls; the third delivery is a day older than the one before
        for number, late in enumerate([call(10, 3, day=7), call(11, 9, day=8), call(12, 4, day=7)]):
            yield land(spark, [late], CALL_RECORD, scratch, f"f{number}")

    got = jobs.stream_calls_per_hour_with_watermark(spark, f"{scratch}/incoming", f"{scratch}/work", deliveries=deliver())
    assert [(r["hour_start"], r["n_calls"]) for r in got.collect()] == [(dt.datetime(2020, 6, 7, 3, 0), 1)]


def test_snapshots_bound_what_readers_scan(spark, scratch):
    from pyspark.sql import types as T

    from spendscope.streaming.sinks import EpochUpsertSink

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    sink = EpochUpsertSink(f"{scratch}/sink", ["k"], schema, snapshot_every=2)
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 5)], [("b", 7)], [(None, 3)]]
    for epoch, rows in enumerate(batches):
        sink(spark.createDataFrame(rows, schema), epoch)
    # a replayed batch overwrites its own epoch
    sink(spark.createDataFrame([("b", 7)], schema), 3)
    got = {r["k"]: r["v"] for r in sink.read(spark).collect()}
    assert got == {"a": 2, "b": 7, "c": 5, None: 3}
    assert os.path.exists(f"{scratch}/sink/snapshots/upto=2/_SUCCESS")
    assert os.path.exists(f"{scratch}/sink/snapshots/upto=4/_SUCCESS")


def test_age_band_report_stays_right_across_restarts(spark, scratch):
    from spendscope.plans.spend import avg_by_age_group, customer_card_totals, spend_cube

    # made-up customers: card A on two rows, B with only unreadable amounts, C without a valid birthday
    customers = spark.createDataFrame(
        [
            ("0a", "A", "P", "n", "01-01-1990"),
            ("0a2", "A", "Q", "n", "01-01-1975"),
            ("0b", "B", "P", "n", "01-01-1990"),
            ("0c", "C", "P", "n", "bad"),
            ("0d", "D", "P", "n", "01-01-1990"),
        ],
        "msisdn string, card_id string, province string, name string, birth_day string",
    )
    os.makedirs(f"{scratch}/incoming")
    batches = [
        [purchase("A", "10"), purchase("B", "n/a"), purchase("C", "5"), purchase("X", "7")],
        [purchase("A", "2.5", 2), purchase("B", None, 2), purchase("C", "1e1", 2), purchase("D", "4", 2)],
    ]
    for i, rows in enumerate(batches):
        land(spark, rows, PURCHASE, scratch, f"f{i}")
        got = jobs.stream_avg_spend_by_age_group(spark, f"{scratch}/incoming", customers, f"{scratch}/work")
    every = spark.createDataFrame([r for b in batches for r in b], PURCHASE)
    want = {r["age_group"]: r["average_total"] for r in avg_by_age_group(spend_cube(customer_card_totals(customers, every))).collect()}
    assert {r["age_group"]: r["average_total"] for r in got.collect()} == want
    assert want == {3: (12.5 + 4.0) / 2, 4: 12.5, None: 15.0}


def test_age_band_report_ignores_a_file_that_arrives_during_the_run(spark, scratch, monkeypatch):
    # a made-up customer and purchases
    customers = spark.createDataFrame(
        [("0a", "A", "P", "n", "01-01-1990")],
        "msisdn string, card_id string, province string, name string, birth_day string",
    )
    os.makedirs(f"{scratch}/incoming")
    land(spark, [purchase("A", "100")], PURCHASE, scratch, "f1")

    class LandsAnother(jobs.EpochUpsertSink):
        def __call__(self, batch, epoch_id):
            if epoch_id == 0:
                land(spark, [purchase("A", "50", 2)], PURCHASE, scratch, "f2")
            super().__call__(batch, epoch_id)

    def report():
        rows = jobs.stream_avg_spend_by_age_group(spark, f"{scratch}/incoming", customers, f"{scratch}/work").collect()
        return [(r["age_group"], r["average_total"]) for r in rows]

    monkeypatch.setattr(jobs, "EpochUpsertSink", LandsAnother)
    assert report() == [(3, 100.0)]
    assert report() == [(3, 150.0)]
