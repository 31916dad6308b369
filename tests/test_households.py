"""Households, calls before purchases and reading gaps against plain versions, on made-up rows."""

from __future__ import annotations

import bisect
import datetime as dt
import random
from collections import defaultdict

from spendscope.plans import households
from spendscope.plans.households import customer_households, last_call_before_purchase
from spendscope.plans.weather import reading_gaps
from spendscope.sources import files


def test_households_follow_chains_of_shared_cards_and_phones(spark):
    rng = random.Random(4)
    pairs = [("a", "X"), ("b", "X"), ("b", "Y"), ("c", "Y"), ("X", "a")]  # a phone never matches a card
    pairs += [(f"chain{i:02}", f"card{i + k:02}") for i in range(40) for k in (0, 1)]
    pairs += [(f"p{rng.randint(0, 60)}", f"c{rng.randint(0, 60)}") for _ in range(45)]
    pairs += [(f"crowd{i}", "shared") for i in range(200)]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for phone, card in pairs:
        parent[root(("phone", phone))] = root(("card", card))
    members = defaultdict(set)
    for node in list(parent):
        members[root(node)].add(node)
    want = set()
    for phone, card in pairs:
        household = members[root(("phone", phone))]
        phones = {name for kind, name in household if kind == "phone"}
        want.add((phone, card, min(phones), len(phones), len(household) - len(phones)))
    rows = spark.createDataFrame([*pairs, *pairs[:9], (None, "X"), ("a", None)], "msisdn string, card_id string").repartition(5)
    got = [tuple(r) for r in customer_households(rows).collect()]
    assert len(got) == len(want) and set(got) == want


def test_the_latest_earlier_call_is_found_across_hours(spark):
    rng = random.Random(5)
    at = lambda minutes: dt.datetime(2020, 6, 1) + dt.timedelta(minutes=minutes)
    owners = [("p1", "A"), ("p2", "A"), ("p2", "B"), ("p3", "C"), ("p1", "A")]
    calls = [(i, rng.choice(["p1", "p2", "p9"]), at(rng.randint(0, 900))) for i in range(60)] + [(99, "p1", None)]
    calls += [(200, "p1", at(500)), (201, "p2", at(500)), *calls[:9]]
    purchases = [(rng.choice(["A", "B", "C", "D", None]), i % 7, at(rng.randint(0, 2000))) for i in range(200)]
    purchases += [("A", 1, at(500)), ("A", 1, at(501)), ("A", 1, at(501))]
    want = []
    for card, product, when in purchases:
        phones = {phone for phone, own in owners if own == card}
        start, call = max(((s, c) for c, phone, s in calls if phone in phones and s and s < when), default=(None, None))
        want.append((card, product, when, call, start))
    got = last_call_before_purchase(
        spark.createDataFrame(purchases, "card_id string, product_id int, received_at timestamp"),
        spark.createDataFrame(owners, "msisdn string, card_id string"),
        spark.createDataFrame(calls, "call_id long, msisdn string, start_datetime timestamp"),
    )
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


def test_only_events_of_busy_cards_are_cut_into_hours(spark, monkeypatch):
    rng = random.Random(7)
    moment = lambda: dt.datetime(2020, 6, 1) + dt.timedelta(minutes=rng.randint(0, 3000))
    owners = [("busy1", "busy"), ("busy2", "busy"), ("busy2", "card1"), (None, "card2"), ("p3", None), *[(f"p{i}", f"card{i}") for i in range(900)]]
    phones = ["busy1", "busy2"] * 750 + [f"p{i}" for i in range(0, 900, 2) for _ in range(3)] + ["unknown"] * 20
    calls = [(i, phone, moment() if i % 40 else None) for i, phone in enumerate(phones)]
    cards = ["busy"] * 1500 + [f"card{i}" for i in range(900) for _ in range(4)] + ["unknown"] * 5 + [None] * 50
    purchases = [(card, rng.choice([1, 2, None]), moment()) for card in cards]
    purchases += purchases[::70]
    phones_of, called = defaultdict(set), defaultdict(list)
    for phone, card in owners:
        phones_of[card].add(phone)
    for card in set(cards) - {None}:
        called[card] = sorted((start, i) for i, phone, start in calls if start and phone in phones_of[card])
    want = []
    for card, product, when in purchases:
        earlier = bisect.bisect_left(called[card], (when, -1))
        start, call = called[card][earlier - 1] if earlier else (None, None)
        want.append((card, product, when, call, start))

    carried = []

    def cut_lineage(df):
        kept = files.cut_lineage(df)
        if "carried" in df.columns:
            carried.extend(row.card_id for row in kept.select("card_id").collect())
        return kept

    monkeypatch.setattr(households, "cut_lineage", cut_lineage)
    got = last_call_before_purchase(
        spark.createDataFrame(purchases, "card_id string, product_id int, received_at timestamp").repartition(5),
        spark.createDataFrame(owners + owners[:50], "msisdn string, card_id string"),
        spark.createDataFrame(calls + calls[::9], "call_id long, msisdn string, start_datetime timestamp"),
    )
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))
    assert "busy" in carried and len(set(carried)) < 100, "other cards need no call carried from hour to hour"


def test_gaps_lie_between_readings_of_the_same_measure(spark):
    rows = [
        ("S", 20200105, "TMIN", 1.0), ("S", 20200101, "tmin", 1.0), ("S", 20200101, "TMIN ", 2.0),
        ("S", 20200103, "TMIN", None), ("S", 20200103, "TMIN", float("nan")), ("S", 20200230, "TMIN", 1.0),
        ("S", 20200103, "TMAX", 1.0), ("S", 20200228, "PRCP", 0.0), ("S", 20200301, "PRCP", 0.0),
        ("S", 20200302, "PRCP", 0.0), ("S", 20200103, None, 1.0),
    ]
    readings = spark.createDataFrame(rows, "stationID string, date int, measure_type string, temperature float")
    day = dt.date
    assert sorted(map(tuple, reading_gaps(readings).collect())) == [
        ("S", "PRCP", day(2020, 2, 29), day(2020, 2, 29), 1), ("S", "TMIN", day(2020, 1, 2), day(2020, 1, 4), 3)
    ]
