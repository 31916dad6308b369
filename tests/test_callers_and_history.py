"""Call sessions, distinct callers, purchases after calls and revised reports, on made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from compare import data_root
from spendscope.operators.generate import EmptySource
from spendscope.plans import callers, history, synth
from spendscope.plans.history import spend_report_revisions, unusual_purchases
from spendscope.plans.households import purchases_after_calls
from spendscope.sources import files
from spendscope.sources.files import read_table
from spendscope.sources.schemas import CALL_RECORD, PURCHASE
from spendscope.streaming import jobs
from test_streaming import land


def at(day, hour=0, minute=0, second=0):
    return dt.datetime(2020, 6, day, hour, minute, second)


def call(call_id, start, msisdn="0abc", loaded=None, duration=60):
    return (call_id, msisdn, start, loaded or (start or at(1)).strftime("%Y%m%d"), duration)


def sessions(df):
    return sorted((r.msisdn, r.session_start, r.last_call_start, r.n_calls, r.total_duration_sec) for r in df.collect())


def test_a_pause_as_long_as_the_gap_ends_a_session(spark):
    rows = [
        call(1, at(1, 23, 50)), call(2, at(2, 0, 19, 59)), call(2, at(2, 0, 19, 59)),  # over midnight; one delivered twice
        call(3, at(2, 0, 49, 59)), call(4, at(2, 0, 49, 59), duration=None),  # exactly the gap later, and two at once
        call(5, at(1, 23, 50), "0xyz", duration=None), call(6, None),
    ]
    got = sessions(callers.call_sessions(spark.createDataFrame(rows, CALL_RECORD)))
    assert got == [
        ("0abc", at(1, 23, 50), at(2, 0, 19, 59), 2, 120), ("0abc", at(2, 0, 49, 59), at(2, 0, 49, 59), 2, 60),
        ("0xyz", at(1, 23, 50), at(1, 23, 50), 1, None),
    ]
    assert callers.call_sessions(spark.createDataFrame([], CALL_RECORD)).count() == 0


def test_streamed_sessions_equal_stored_ones_in_any_order_and_across_restarts(spark, scratch):
    os.makedirs(f"{scratch}/incoming")
    rng = random.Random(3)
    rows = [call(i, at(1) + dt.timedelta(minutes=rng.randint(0, 4000)), rng.choice(["0a", "0b"]), duration=i) for i in range(150)]
    rng.shuffle(rows)
    for i, part in enumerate((rows[:50], rows[50:100] + rows[:10], rows[100:])):
        land(spark, part, CALL_RECORD, scratch, f"f{i}")
        got = jobs.stream_call_sessions(spark, f"{scratch}/incoming", f"{scratch}/work")
    want = sessions(callers.call_sessions(spark.createDataFrame(rows, CALL_RECORD)))
    assert sessions(got) == want and len(want) > 10


def test_distinct_callers_stay_within_two_percent_of_the_exact_number(spark, scratch):
    rows = spark.range(300_000).selectExpr(
        "id as call_id", "concat('0', hash(id) % 40000) as msisdn",
        "timestamp_seconds(1590796800 + pmod(hash(id, 7), 40 * 86400)) as start_datetime",
    )
    tables = [rows, read_table(spark, f"{data_root()}/sf0.01", "call_records")]
    for i, calls in enumerate(tables):
        callers.store_daily_callers(calls, f"{scratch}/{i}")
        got = {(r.period, r.period_start): r.approx_callers for r in callers.distinct_callers(spark, f"{scratch}/{i}").collect()}
        counts = calls.where("start_datetime is not null").selectExpr("msisdn", "date(start_datetime) as d").distinct().collect()
        numbers = {}
        for row in counts:
            for period, start in (("day", row.d), ("week", row.d - dt.timedelta(row.d.weekday())), ("month", row.d.replace(day=1))):
                numbers.setdefault((period, start), set()).add(row.msisdn)
        assert got.keys() == numbers.keys()
        assert all(abs(got[key] - len(who)) <= 0.02 * len(who) for key, who in numbers.items())


def test_a_rerun_of_a_day_replaces_its_summary_alone(spark, scratch):
    store = lambda rows: callers.store_daily_callers(spark.createDataFrame(rows, CALL_RECORD), f"{scratch}/daily")
    found = lambda: {(r.period, r.period_start.day): r.approx_callers for r in callers.distinct_callers(spark, f"{scratch}/daily").collect()}
    store([])
    assert found() == {}
    store([call(1, at(1), "0a"), call(2, at(1), "0b"), call(3, at(2), "0a"), call(4, at(2), ""), call(5, None, "0z")])
    assert found() == {("day", 1): 2, ("day", 2): 2, ("week", 1): 3, ("month", 1): 3}
    store([call(3, at(2), "0a")])
    assert found() == {("day", 1): 2, ("day", 2): 1, ("week", 1): 2, ("month", 1): 2}


def purchase(card, received, amount="1.0", product=1):
    return (card, product, "01/06/2020", amount, received)


def test_purchases_after_calls_while_both_stream_in(spark, scratch):
    customers = spark.createDataFrame([("0a", "A"), ("0b", "A"), ("0a", "A"), ("0c", "C")], "msisdn string, card_id string")
    bought, called = f"{scratch}/bought", f"{scratch}/called"
    for folder in (bought, called):
        os.makedirs(f"{folder}/incoming")
    deliveries = []
    for day in range(1, 13):
        deliveries.append((
            [purchase("A", at(day, 12)), purchase("A", at(day, 12)), purchase("C", at(day, 0), product=None), purchase(None, at(day, 1))],
            # A call of the day, one that loads three days late, and one that loads too late.
            [call(day, at(day, 12), "0a"), call(100 + day, at(day, 11), "0b", f"202006{day + 3:02d}"), call(200 + day, at(day, 11), "0c", f"202006{day + 4:02d}")],
        ))
    every = [[row for d in deliveries for row in d[side]] for side in (0, 1)]
    for day in range(1, 17):
        new = deliveries[day - 1][0] if day <= 12 else [purchase("Z", at(day))]
        land(spark, new, PURCHASE, bought, f"f{day:02d}")
        loaded = [row for row in every[1] if row[3] == f"202006{day:02d}"] or [call(900 + day, at(day), "0z")]
        land(spark, loaded, CALL_RECORD, called, f"f{day:02d}")
        if day in (5, 16):
            got = jobs.stream_purchases_after_calls(spark, f"{bought}/incoming", f"{called}/incoming", customers, f"{scratch}/work")
    batch = purchases_after_calls(spark.createDataFrame(every[0], PURCHASE), customers, spark.createDataFrame(every[1], CALL_RECORD))
    want = {("A", 1, at(d, 12), d - 1, at(d - 1, 12)) for d in range(2, 13)}
    want |= {("A", 1, at(d, 12), 100 + d, at(d, 11)) for d in range(1, 13)}
    assert sorted(map(tuple, got.collect())) == sorted(want) == sorted(map(tuple, batch.distinct().collect()))

    stream = lambda folder, schema: jobs.file_stream(spark, f"{folder}/incoming", schema, files_per_batch=1)
    met = purchases_after_calls(stream(bought, PURCHASE), customers, stream(called, CALL_RECORD))
    query = met.writeStream.format("memory").queryName("met").option("checkpointLocation", f"{scratch}/state").trigger(availableNow=True).start()
    query.awaitTermination()
    assert {tuple(row) for row in spark.table("met").collect()} == want
    kept = query.lastProgress["stateOperators"][0]["numRowsTotal"]
    assert kept < 35, "purchases and calls that nothing can match any more are dropped"


def test_only_rows_that_can_still_match_wait_in_files(spark, scratch):
    customers = spark.createDataFrame([("0a", "A")], "msisdn string, card_id string")
    bought, called = f"{scratch}/bought", f"{scratch}/called"
    for folder in (bought, called):
        os.makedirs(f"{folder}/incoming")
    run = lambda: jobs.stream_purchases_after_calls(spark, f"{bought}/incoming", f"{called}/incoming", customers, f"{scratch}/work")
    assert run().count() == 0
    waiting = []
    # Purchases are ahead of the calls at first, then both are far beyond the first days.
    for number, (purchases, calls) in enumerate([([1, 2, 9], []), ([], [1, 2]), ([20], [20])]):
        land(spark, [purchase("A", at(day, 12)) for day in purchases] + [purchase(None, at(20))], PURCHASE, bought, f"f{number}")
        land(spark, [call(day, at(day, 11), "0a") for day in calls], CALL_RECORD, called, f"f{number}")
        got = run()
        rows = spark.read.parquet(f"{scratch}/work/waiting/{number % 2}").collect()
        waiting.append(sorted((r.received_at or r.start_datetime).day for r in rows))
    assert sorted((r.received_at.day, r.call_id) for r in got.collect()) == [(1, 1), (2, 2), (20, 20)]
    assert waiting == [[1, 2, 9], [1, 2, 9], [20, 20]]


def test_unusual_purchases_compare_with_strictly_earlier_ones(spark):
    rng = random.Random(4)
    rows = [purchase(rng.choice("AAAB"), at(1, rng.randint(0, 5), rng.choice([0, 30])), str(rng.choice([0.1, 0.3, 1, 3, 20])), i) for i in range(200)]
    rows += rows[:20] + [purchase("A", at(2), "n/a", 0), purchase("A", at(2), "-5", 0), purchase(None, at(2), "9", 0)]
    # Exactly ten times the mean of five equal amounts is not more.
    rows += [purchase("T", at(1, hour), "0.1", 1) for hour in range(5)] + [purchase("T", at(2), "1.0", 1), purchase("S", at(2), "1.0", 1)]
    valid = [(c, p, r, float(a)) for c, p, _, a, r in set(rows) if c and a not in ("n/a", "-5")]
    want = []
    for card, product, received, amount in valid:
        earlier = [a for c, _, r, a in valid if c == card and r < received]
        if len(earlier) >= 5 and amount > 10 * sum(earlier) / len(earlier) * (1 + 1e-12):
            want.append((card, product, received, amount, len(earlier), pytest.approx(sum(earlier) / len(earlier))))
    got = unusual_purchases(spark.createDataFrame(rows, PURCHASE).repartition(5)).collect()
    assert sorted(map(tuple, got)) == sorted(want, key=lambda row: row[:4])
    assert unusual_purchases(spark.createDataFrame([], PURCHASE)).count() == 0


def test_only_purchases_of_busy_cards_are_cut_into_hours(spark, monkeypatch):
    rng = random.Random(6)
    moment = lambda: at(rng.randint(1, 3), rng.randint(0, 23), rng.choice([0, 30]))
    cards = ["busy"] * 2000 + [f"card{i}" for i in range(900) for _ in range(6)]
    rows = [purchase(card, moment(), rng.choice(["0.1", "1", "1.0", "30", "1e31"]), rng.choice([1, None])) for card in cards]
    rows += rows[::50] + [purchase(card, moment(), amount) for card in ("busy", "card1", None) for amount in (None, "", "0", "-1", "n/a")]
    rows += [(*rows[0][:2], None, *rows[0][3:])] * 2 + [(*rows[-20][:2], "02/06/2020", *rows[-20][3:])]
    bought = {}
    for card, product, _, amount, received in {row for row in rows if row[0] and row[3] not in (None, "", "0", "-1", "n/a")}:
        bought.setdefault(card, {}).setdefault(received, []).append((product, float(amount)))
    want = []
    for card, moments in bought.items():
        count = total = 0
        for received in sorted(moments):
            want += [(card, p, received, a, count, pytest.approx(total / count)) for p, a in moments[received] if count >= 3 and a > 4 * total / count * (1 + 1e-12)]
            count, total = count + len(moments[received]), total + sum(a for _, a in moments[received])

    stored = []

    def cut_lineage(df):
        kept = files.cut_lineage(df)
        stored.extend(row.card_id for row in kept.select("card_id").collect())
        return kept

    monkeypatch.setattr(history, "cut_lineage", cut_lineage)
    got = unusual_purchases(spark.createDataFrame(rows, PURCHASE).repartition(5), min_earlier=3, factor=4).collect()
    key = lambda row: (*row[:1], row[1] or 0, *row[2:5])
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key) and len({row[0] for row in want}) > 100
    assert "busy" in stored and len(set(stored)) < 100, "other cards need no sums carried from hour to hour"


def test_revised_reports_keep_days_on_which_nothing_changed(spark):
    customers = spark.createDataFrame(
        [("01", "A", "p", "n", "01-01-1990"), ("02", "A", "p", "n", "01-01-1990"), ("03", "B", "p", "n", None)],
        "msisdn string, card_id string, province string, name string, birth_day string",
    )
    rows = [purchase("A", at(1), "n/a"), purchase("Z", at(2)), purchase("A", at(3), "5"), purchase("B", at(3), "7"), purchase("A", at(4), "1")]
    got = spend_report_revisions(customers, spark.createDataFrame(rows, PURCHASE)).collect()
    key = lambda row: (row[0], row[1] or 0)
    assert sorted(((r.report_date.day, r.age_group, r.average_total, r.n_pairs) for r in got), key=key) == [
        (1, 3, None, 2), (2, 3, None, 2), (3, None, 7.0, 1), (3, 3, 5.0, 2), (4, None, 7.0, 1), (4, 3, 6.0, 2)
    ]
    assert spend_report_revisions(customers, spark.createDataFrame([], PURCHASE)).count() == 0


def test_report_on_generated_tables(spark, scratch):
    names = (read_table(spark, f"{data_root()}/sf0.001", name) for name in ("province_ref", "forename_ref"))
    provinces, forenames = names
    report = lambda out: sorted(map(tuple, synth.synthetic_spend_report(spark, provinces, forenames, f"{scratch}/{out}", 20_000, 100_000).collect()))
    got = report("a")
    assert [row[:2] for row in got] == [(1, "10 - 19"), (2, "20 - 29"), (3, "30 - 39"), (4, "40 - 49"), (5, "50 - 60")]
    assert [row[2] for row in got] == pytest.approx([2768.7] * 5, rel=0.05)
    assert [row[3] for row in got] == pytest.approx([3576, 3974, 3972, 3974, 4370], rel=0.1)
    assert report("b") == got
    with pytest.raises(EmptySource):
        synth.synthetic_spend_report(spark, provinces.limit(0), forenames, f"{scratch}/c", 10, 10)
