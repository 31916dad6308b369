"""Table operators: derivations, unions, schema binding, medians and draws."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope.operators import (
    EmptySource,
    broadcast_if_small,
    derive_columns,
    draw_from,
    exact_median,
    is_busy,
    load_tables,
    min_max_width,
    range_violations,
    top_k,
    union_all,
)
from spendscope.operators import quantiles
from spendscope.sources import SchemaMismatch, bind_schema
from spendscope.sources.schemas import PERSON


def test_derivations_see_earlier_results(spark):
    df = spark.createDataFrame([(1,)], "x int")
    out = derive_columns(df, [("x", F.col("x") + 1), ("y", F.col("x") * 10)])
    assert out.collect()[0].asDict() == {"x": 2, "y": 20}


def test_union_all_keeps_duplicates_and_needs_tables(spark):
    df = spark.createDataFrame([(1,), (1,)], "x int")
    assert union_all([df, df]).count() == 4
    with pytest.raises(ValueError):
        union_all([])


def test_load_tables_recipe(spark):
    feed = spark.createDataFrame(
        [("1", "a", "49", "385"), ("2", "b", "50", "1"), ("3", "c", "33", "n/a")], "id string, name string, age string, total string"
    )
    from spendscope.functions import read_int

    out = load_tables(
        [feed, feed],
        read_int("age") < 50,
        ["name", "age", "total"],
        [("total", read_int("total") + 1000), ("new", read_int("age") + 200)],
    )
    rows = sorted(tuple(r) for r in out.collect())
    assert rows == [("a", "49", 1385, 249)] * 2 + [("c", "33", None, 233)] * 2
    with pytest.raises(ValueError):
        load_tables([], F.lit(True), ["name"], [])


def test_range_violations_skip_nulls(spark):
    df = spark.createDataFrame([(0,), (1,), (5,), (6,), (None,)], "g int")
    assert sorted(r[0] for r in range_violations(df, "g", 1, 5).collect()) == [0, 6]


def test_min_max_width(spark):
    df = spark.createDataFrame([(15,), (59,), (30,), (None,)], "age int")
    assert tuple(min_max_width(df, "age", 5).collect()[0]) == (15, 59, 8)
    empty = spark.createDataFrame([], "age int")
    assert tuple(min_max_width(empty, "age", 5).collect()[0]) == (None, None, None)


def test_top_k_ranks(spark):
    df = spark.createDataFrame([("a", 3), ("b", 5), ("c", 5), ("d", 1)], "w string, n int")
    out = top_k(df, [F.col("n").desc(), F.col("w")], 3).collect()
    assert [(r["rank"], r["w"]) for r in out] == [(1, "b"), (2, "c"), (3, "a")]


def test_bind_schema(spark):
    ok = spark.createDataFrame([(1, "x", 2, 3, "extra")], "id int, name string, age int, friends int, more string")
    bound = bind_schema(ok, PERSON)
    assert bound.schema["id"].dataType == T.LongType() and "more" in bound.columns
    with pytest.raises(SchemaMismatch):
        bind_schema(spark.createDataFrame([(1, "x", "2", 3)], "id long, name string, age string, friends int"), PERSON)
    with pytest.raises(SchemaMismatch):
        bind_schema(spark.createDataFrame([(1, "x", 2, 3)], "id long, name string, age long, friends int"), PERSON)
    with pytest.raises(SchemaMismatch):
        bind_schema(spark.createDataFrame([(1, "x", 2)], "id long, name string, age int"), PERSON)


def test_broadcast_if_small(spark):
    df = spark.range(10)
    assert "broadcast" in str(broadcast_if_small(df, 100)._jdf.queryExecution().logical()).lower()
    assert "broadcast" not in str(broadcast_if_small(df, 5)._jdf.queryExecution().logical()).lower()


def brute_median(values):
    vals = sorted(v for v in values if v is not None)
    return statistics.median(vals) if vals else None


@pytest.mark.parametrize("small_slice", [50_000, 3])
def test_exact_median_matches_brute_force(spark, monkeypatch, small_slice):
    # small_slice=3 forces histogram passes for every group with more values
    monkeypatch.setattr(quantiles, "SMALL_SLICE", small_slice)
    rng = random.Random(5)
    rows = []
    for g, size in [(1, 1), (2, 2), (3, 501), (4, 1200), (None, 40), (6, 3)]:
        for _ in range(size):
            rows.append((g, rng.choice([None, round(rng.uniform(0, 1000), 1), 7.0])))
    rows.append((7, None))
    df = spark.createDataFrame(rows, "g int, v double").repartition(5)
    got = {r["g"]: (r["median"], r["n"]) for r in exact_median(df, ["g"], "v").collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        med, n = got[g]
        assert n == len(vals)
        want = brute_median(vals)
        assert (med is None and want is None) or med == pytest.approx(want, abs=1e-9)


def test_draw_from_is_weighted_repeatable_and_skew_safe(spark):
    # a third of the source rows are one value, and "b" is listed twice
    source_rows = [("hot",)] * 300 + [("b",), ("b",)] + [(f"v{i}",) for i in range(598)]
    source = spark.createDataFrame(source_rows, "v string")
    rows = spark.range(30_000).withColumnRenamed("id", "_row")
    a = draw_from(spark, rows.repartition(3), "_row", source.repartition(7), "v", 11, "t")
    b = draw_from(spark, rows.repartition(11), "_row", source.repartition(2), "v", 11, "t")
    got_a = sorted((r["_row"], r["v"]) for r in a.collect())
    got_b = sorted((r["_row"], r["v"]) for r in b.collect())
    assert got_a == got_b
    assert len(got_a) == 30_000
    counts = Counter(v for _, v in got_a)
    assert set(counts) <= {v for (v,) in source_rows}
    assert 9_000 < counts["hot"] < 11_000
    assert 30 < counts["b"] < 170
    with pytest.raises(EmptySource):
        draw_from(spark, rows, "_row", spark.createDataFrame([], "v string"), "v", 1, "t")


def test_caller_function_as_derived_column(spark):
    from spendscope.functions import python_column, read_int

    feed = spark.createDataFrame([("a", "49", "385"), ("b", "7", None)], "name string, age string, total string")

    def add_thousand(total):
        return total + 1000

    out = derive_columns(
        feed,
        [
            ("total", python_column(add_thousand, "double", read_int("total"))),
            ("label", python_column(lambda n, t: n + ":" + t.astype(str), "string", "name", "total")),
        ],
    )
    rows = sorted(tuple(r) for r in out.select("name", "total", "label").collect())
    assert rows == [("a", 1385.0, "a:1385.0"), ("b", None, "b:nan")]


def test_frequent_values_error_bound(spark):
    from spendscope.operators import frequent_values

    rng = random.Random(3)
    # a skewed made-up vocabulary: word i has weight 1 / (i + 1)
    vocab = [f"w{i}" for i in range(3000)]
    weights = [1 / (i + 1) for i in range(3000)]
    values = rng.choices(vocab, weights, k=60_000)
    df = spark.createDataFrame([(v,) for v in values], "word string").repartition(6)
    counters = 50
    got = {r["word"]: r["count"] for r in frequent_values(df, "word", counters).collect()}
    true = Counter(values)
    bound = len(values) / (counters + 1)
    for w, c in got.items():
        assert true[w] - bound <= c <= true[w]
    for w, c in true.items():
        if c > 2 * bound:
            assert w in got


def test_every_busy_key_is_found(spark):
    rows = spark.range(50_000).select(F.when(F.col("id") % 5 == 0, "busy").when(F.col("id") % 7 > 0, F.concat(F.lit("k"), F.col("id") % 9001)).alias("key"))
    found = {row.key for row in rows.where(is_busy(rows, "key")).distinct().collect()}
    assert {"busy", None} <= found and len(found) < 20
    assert rows.limit(0).where(is_busy(rows.limit(0), "key")).count() == 0


def test_spread_only_widens_narrow_inputs(spark):
    from spendscope.sources import spread

    target = spark.sparkContext.defaultParallelism
    narrow = spark.range(100).coalesce(1)
    assert spread(narrow).rdd.getNumPartitions() == target
    wide = spark.range(100).repartition(target + 3)
    assert spread(wide) is wide


def test_cut_lineage_reads_the_checkpoint(spark):
    from spendscope.sources import cut_lineage

    df = spark.range(10).withColumn("x", F.col("id") * 2)
    cut = cut_lineage(df)
    assert sorted(r["x"] for r in cut.collect()) == [2 * i for i in range(10)]
    assert "Range" not in cut._jdf.queryExecution().optimizedPlan().toString()



@pytest.mark.parametrize("buckets", [1024, 2])
def test_weighted_exact_median_matches_expanded_rows(spark, monkeypatch, buckets):
    monkeypatch.setattr(quantiles, "SMALL_SLICE", 2)
    monkeypatch.setattr(quantiles, "BUCKETS", buckets)
    rng = random.Random(9)
    rows = []
    for g in [1, 2, 3, None]:
        for _ in range(rng.randint(1, 60)):
            v = rng.choice([None, 5.0, 5.0 + 1e-12, -3.5, round(rng.uniform(-100, 100), 2), 1e6])
            rows.append((g, v, rng.choice([1, 1, 2, 7, 300])))
    # one value holding most of a group's weight
    rows.append((3, 42.0, 10_000))
    df = spark.createDataFrame(rows, "g int, v double, w long").repartition(4)
    got = {r["g"]: (r["median"], r["n"]) for r in exact_median(df, ["g"], "v", weight="w").collect()}
    expanded = {}
    for g, v, w in rows:
        expanded.setdefault(g, []).extend([v] * w)
    assert set(got) == set(expanded)
    for g, vals in expanded.items():
        med, n = got[g]
        assert n == len(vals)
        want = brute_median(vals)
        assert (med is None and want is None) or med == pytest.approx(want, rel=1e-12, abs=1e-12)


def test_exact_median_of_nothing(spark):
    empty = spark.createDataFrame([], "g int, v double")
    assert exact_median(empty, ["g"], "v").collect() == []


def test_weighted_line_matches_expanded_regression(spark):
    from spendscope.plans.spend import weighted_line

    rows = [(20, 100.0, 1), (30, 250.0, 3), (45, 90.0, 2), (45, None, 5), (None, 10.0, 2), (60, 400.0, 1)]
    df = spark.createDataFrame(rows, "x int, y double, m long")
    got = weighted_line(df, "x", "y", "m").collect()[0]
    expanded = spark.createDataFrame(
        [(x, y) for x, y, m in rows for _ in range(m) if x is not None and y is not None], "x int, y double"
    )
    want = expanded.agg(F.regr_slope("y", "x"), F.regr_intercept("y", "x"), F.regr_r2("y", "x"), F.count("*")).collect()[0]
    assert got["slope"] == pytest.approx(want[0], rel=1e-9)
    assert got["intercept"] == pytest.approx(want[1], rel=1e-9)
    assert got["r2"] == pytest.approx(want[2], rel=1e-9)
    assert got["n_pairs"] == want[3] == 7
    flat = weighted_line(spark.createDataFrame([(3, 1.0, 2), (3, 5.0, 1)], "x int, y double, m long"), "x", "y", "m")
    assert tuple(flat.collect()[0])[:3] == (None, None, None)
    none = weighted_line(spark.createDataFrame([], "x int, y double, m long"), "x", "y", "m")
    assert tuple(none.collect()[0]) == (None, None, None, 0)


@pytest.mark.parametrize("buckets", [1024, 2])
def test_approx_median_rank_bound(spark, monkeypatch, buckets):
    from spendscope.operators import approx_median

    monkeypatch.setattr(quantiles, "BUCKETS", buckets)
    rng = random.Random(4)
    rows = [(g, round(rng.gauss(100, 30), 1), rng.choice([1, 2, 5])) for g in range(3) for _ in range(400)]
    rows += [(3, 7.0, 50), (3, None, 4), (4, None, 1)]
    df = spark.createDataFrame(rows, "g int, v double, w long").repartition(3)
    got = {r["g"]: (r["approx_median"], r["n"]) for r in approx_median(df, ["g"], "v", weight="w").collect()}
    for g in {r[0] for r in rows}:
        vals = sorted(v for gg, v, w in rows if gg == g and v is not None for _ in range(w))
        med, n = got[g]
        assert n == sum(w for gg, v, w in rows if gg == g)
        if not vals:
            assert med is None
            continue
        target = math.ceil(len(vals) / 2)
        positions = [i + 1 for i, v in enumerate(vals) if v == med]
        assert any(abs(p - target) <= 0.01 * len(vals) for p in positions), (g, med)


def test_exact_median_after_the_pass_limit_sorts_the_rest(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "SMALL_SLICE", 1)
    monkeypatch.setattr(quantiles, "BUCKETS", 2)
    monkeypatch.setattr(quantiles, "MAX_PASSES", 1)
    rows = [(1, float(v), 1) for v in [1, 2, 2, 3, 8, 9, 10, 10, 11]] + [(2, 1e-9 * i, i) for i in range(1, 9)]
    df = spark.createDataFrame(rows, "g int, v double, w long")
    got = {r["g"]: r["median"] for r in exact_median(df, ["g"], "v", weight="w").collect()}
    expanded_2 = sorted(v for g, v, w in rows if g == 2 for _ in range(w))
    assert got[1] == 8.0
    assert got[2] == pytest.approx(statistics.median(expanded_2), rel=1e-12)
