"""Approximate and sampling queries checked against exact answers on the small scale."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest

from compare import data_root, duckdb_rows
from spendscope.plans import exports, spend, text

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_cards_within_five_percent(spark, scale):
    d = os.path.join(data_root(), scale)
    got = {r["province"]: r["approx_cards"] for r in spend.run_approx_distinct_cards_by_province(spark, d).collect()}
    _, exact = duckdb_rows(d, "SELECT province, count(DISTINCT card_id) FROM customer_base GROUP BY province")
    exact = dict(exact)
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_words_within_five_percent(spark, scale):
    d = os.path.join(data_root(), scale)
    row = text.run_approx_distinct_words(spark, d).collect()[0]
    _, exact = duckdb_rows(d, f"SELECT count(DISTINCT word), count(*) FROM ({text.ASCII_WORDS_SQL})")
    distinct, total = exact[0]
    assert row["n_words"] == total
    assert abs(row["approx_distinct"] - distinct) <= 0.05 * distinct


@pytest.mark.parametrize("scale", SCALES + ["sf0.01"])
def test_approx_median_position_is_near_the_middle(spark, scale):
    d = os.path.join(data_root(), scale)
    got = {r["age_group"]: (r["approx_median"], r["n_pairs"]) for r in
           spend.run_approx_median_card_total_by_age_group(spark, d).collect()}
    _, pairs = duckdb_rows(d, f"SELECT age_group, total FROM ({spend.CUSTOMER_CARD_TOTALS_SQL})")
    groups = {}
    for g, t in pairs:
        groups.setdefault(g, []).append(t)
    assert set(got) == set(groups)
    for g, totals in groups.items():
        med, n_pairs = got[g]
        assert n_pairs == len(totals)
        values = sorted(t for t in totals if t is not None)
        if not values:
            assert med is None
            continue
        n = len(values)
        target = math.ceil(n / 2)
        positions = [i + 1 for i, v in enumerate(values) if math.isclose(v, med, rel_tol=1e-9, abs_tol=1e-6)]
        assert any(abs(p - target) <= max(0.01 * n, 0) for p in positions), (g, med)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_top_words_error_bounds(spark, scale):
    d = os.path.join(data_root(), scale)
    got = text.run_approx_top_words(spark, d).collect()
    _, exact = duckdb_rows(d, text.WORD_COUNT_SQL)
    counts = dict(exact)
    total = sum(counts.values())
    ranked = sorted(counts.values(), reverse=True)
    kth = ranked[min(19, len(ranked) - 1)]
    assert len(got) == min(20, len(counts))
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    reported = {r["word"] for r in got}
    for r in got:
        assert abs(r["approx_count"] - counts[r["word"]]) <= 0.001 * total
        assert counts[r["word"]] >= kth - 0.002 * total
    for w, c in counts.items():
        if c > kth + 0.002 * total:
            assert w in reported


def test_sample_is_a_bounded_sub_multiset(spark):
    d = os.path.join(data_root(), "sf0.01")
    sample = [tuple(r) for r in spend.run_sample_purchases(spark, d).collect()]
    everything = Counter(tuple(r) for r in spark.read.parquet(f"{d}/purchase_transaction.parquet").collect())
    n = sum(everything.values())
    sd = math.sqrt(n * 0.01 * 0.99)
    assert abs(len(sample) - n * 0.01) <= 4 * sd
    for row, k in Counter(sample).items():
        assert k <= everything[row]


@pytest.mark.parametrize("scale", SCALES)
def test_export_round_trip_keeps_every_row_as_text(spark, scale):
    d = os.path.join(data_root(), scale)
    back = exports.run_export_purchases_csv(spark, d)
    assert back.columns == ["card_id", "product_id", "date", "amount", "received_at"]
    got = Counter(tuple(r)[:4] for r in back.collect())
    _, rows = duckdb_rows(
        d,
        "SELECT card_id, CAST(product_id AS VARCHAR), nullif(trim(date), ''), nullif(trim(amount), '') "
        "FROM purchase_transaction",
    )
    assert got == Counter(rows)
    assert back.where("received_at IS NULL").count() == 0


def test_spend_segments_cover_every_usable_pair(spark):
    d = os.path.join(data_root(), "sf0.001")
    rows = spend.run_spend_segments_kmeans(spark, d).collect()
    _, usable = duckdb_rows(
        d, f"SELECT count(*) FROM ({spend.CUSTOMER_CARD_TOTALS_SQL}) WHERE age IS NOT NULL AND total IS NOT NULL"
    )
    sizes = {r["segment"]: r["segment_size"] for r in rows}
    assert sum(sizes.values()) == usable[0][0]
    assert set(sizes) <= set(range(spend.N_SEGMENTS))
    assert len({(r["card_id"], r["province"], r["age"]) for r in rows}) == len(rows)


def test_spend_segments_tell_clear_groups_apart(spark):
    # made-up customers: the young spend about 10, the old about 900
    people = [(f"Y{i}", "01-01-2000", 10.0 + i % 3) for i in range(20)] + [(f"O{i}", "01-01-1960", 900.0 + i % 3) for i in range(20)]
    customers = spark.createDataFrame(
        [("0", card, "P", "n", born) for card, born, _ in people],
        "msisdn string, card_id string, province string, name string, birth_day string",
    )
    purchases = spark.createDataFrame([(card, str(amount)) for card, _, amount in people], "card_id string, amount string")
    rows = spend.spend_segments(customers, purchases, k=2).collect()
    segments = {kind: {r["segment"] for r in rows if r["card_id"].startswith(kind)} for kind in "YO"}
    assert len(segments["Y"]) == len(segments["O"]) == 1 and segments["Y"] != segments["O"]
    assert {(r["segment_mean_age"], r["segment_size"]) for r in rows} == {(20.0, 20), (60.0, 20)}
