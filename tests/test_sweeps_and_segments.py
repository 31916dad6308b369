"""Products bought together, peaks of concurrent calls and spend segments against plain versions, on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter
from itertools import permutations

import pytest

from spendscope.operators.ranks import values_at_ranks
from spendscope.plans.calls import peak_concurrent_calls
from spendscope.plans.orders import products_bought_together
from spendscope.plans.segments import segment_summary


@pytest.mark.parametrize("block", [500, 3])
def test_products_bought_together_however_customers_are_cut(spark, block):
    rng = random.Random(1)
    # Customer 0 bought nearly everything.
    rows = [(0, p) for p in range(25)] + [(rng.randint(1, 12), rng.choice([None, *range(30)])) for _ in range(150)]
    rows += rows[:40] + [(77, 500)]
    orders = spark.createDataFrame([(c, p, 1.0) for c, p in rows], "customerID int, productID int, price double").repartition(4)
    baskets = {c: {p for d, p in rows if d == c and p is not None} for c, _ in rows}
    together = Counter(pair for basket in baskets.values() for pair in permutations(basket, 2))
    want = []
    for product in {p for basket in baskets.values() for p in basket}:
        buyers = sum(product in basket for basket in baskets.values())
        best = sorted((-n, b) for (a, b), n in together.items() if a == product)[:5]
        want += [(product, rank, b, -n, -n / buyers) for rank, (n, b) in enumerate(best, 1)]
    assert sorted(map(tuple, products_bought_together(orders, block=block).collect())) == sorted(want)


def test_peaks_count_calls_over_midnight_and_on_days_without_starts(spark):
    utc = lambda *at: dt.datetime(2020, 6, *at, tzinfo=dt.timezone.utc)
    hour = 3600
    rows = [
        (1, utc(1, 10), hour), (1, utc(1, 10), hour), (2, utc(1, 11), hour),  # the second starts as the first ends
        (3, utc(1, 23), 2 * hour), (4, utc(1, 23, 30), 72 * hour),  # over midnight, and over three midnights
        (5, utc(2, 0), 60), (6, utc(2, 12), 0), (7, utc(2, 12), -5), (8, utc(2, 12), None), (9, None, 60),
        (10, utc(9, 23), hour),  # ends at midnight, so the 10th has no row
    ]
    calls = spark.createDataFrame(rows, "call_id long, start_datetime timestamp, duration_sec int")
    got = peak_concurrent_calls(calls).selectExpr("day(call_date)", "peak_calls", "unix_seconds(peak_at)").collect()
    want = [(1, 2, utc(1, 23, 30)), (2, 3, utc(2, 0)), (3, 1, utc(3, 0)), (4, 1, utc(4, 0)), (9, 1, utc(9, 23))]
    assert sorted(map(tuple, got)) == [(day, n, int(at.timestamp())) for day, n, at in want]
    assert peak_concurrent_calls(calls.where("call_id > 99")).count() == 0


def plain_segments(points, k=5, rounds=20):
    n = len(points)
    raw = [(a, math.log1p(max(t, 0.0))) for a, t in points]
    deviation = []
    for values in zip(*raw):
        mean = sum(values) / n
        deviation.append(math.sqrt(sum((v - mean) ** 2 for v in values) / n) or 1.0)
    scaled = [tuple(v / d for v, d in zip(row, deviation)) for row in raw]
    columns = [sorted(values) for values in zip(*scaled)]
    centres = [tuple(c[math.ceil((2 * j - 1) * n / (2 * k)) - 1] for c in columns) for j in range(1, k + 1)]
    for _ in range(rounds):
        own = [min(range(k), key=lambda j: (math.dist(p, centres[j]) ** 2, j)) for p in scaled]
        for j in range(k):
            if group := [p for p, o in zip(scaled, own) if o == j]:
                centres[j] = tuple(sum(v) / len(group) for v in zip(*group))
    out = []
    for j in range(k):
        if group := [p for p, o in zip(points, own) if o == j]:
            out.append((j + 1, len(group), *(sum(v) / len(group) for v in zip(*group))))
    return out


@pytest.mark.parametrize("seed, n", [(1, 300), (2, 40), (3, 3)])
def test_segments_match_plain_rounds(spark, seed, n):
    rng = random.Random(seed)
    rows = [(rng.randint(10, 60), round(rng.lognormvariate(6, 1.5) - 40, 1), rng.randint(1, 3)) for _ in range(n)]
    odd = [(None, 5.0, 1), (30, None, 1)]
    table = spark.createDataFrame(rows + odd, "age int, total double, m long").repartition(4)
    want = plain_segments([(a, t) for a, t, m in rows for _ in range(m)])
    got = sorted(map(tuple, segment_summary(table).collect()))
    assert [r[:2] for r in got] == [w[:2] for w in want]
    assert [v for r in got for v in r[2:]] == pytest.approx([v for w in want for v in w[2:]])


def test_segments_of_equal_points_and_of_none(spark):
    table = spark.createDataFrame([(30, 5.0, 7)], "age int, total double, m long")
    assert [tuple(r) for r in segment_summary(table).collect()] == [(1, 7, 30.0, 5.0)]
    assert segment_summary(table.where("m > 7")).count() == 0


def test_values_at_ranks_match_a_sorted_list(spark):
    rng = random.Random(5)
    rows = [(rng.randint(0, 50), rng.randint(1, 4)) for _ in range(200)]
    flat = sorted(v for v, w in rows for _ in range(w))
    ranks = [1, 2, 77, len(flat) // 2, len(flat)]
    got = values_at_ranks(spark.createDataFrame(rows, "v int, w int").repartition(5), "v", "w", ranks)
    assert got == [flat[r - 1] for r in ranks]
