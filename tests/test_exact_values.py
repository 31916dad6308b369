"""Large numbers, ties, line breaks and limits that sums, conversions and readers must keep."""

from __future__ import annotations

from pyspark.sql import functions as F

from spendscope.functions.measures import fahrenheit_from_tenths
from spendscope.plans import exports, members, orders, quality, spend, synth


def test_large_prices_stay_in_the_totals(spark):
    rows = spark.createDataFrame([(1, 1, 1e21), (1, 1, 5.0), (2, 1, 0.1), (2, 1, 0.2)], "customerID int, productID int, price double")
    got = {r["customerID"]: r["total"] for r in orders.total_spent_by_customer(rows).collect()}
    assert got == {1: 1e21 + 5.0, 2: 0.3}
    assert [r["total"] for r in orders.spend_by_product(rows).collect()] == [1e21 + 5.3]
    assert [r["customerID"] for r in orders.top_customers_by_spend(rows).collect()] == [1, 2]


def test_large_readings_are_converted(spark):
    row = spark.range(1).select(fahrenheit_from_tenths(F.lit(1e20)).alias("large"), fahrenheit_from_tenths(F.lit(-148.0)).alias("small")).first()
    assert row["large"] == 1e20 * 0.18 + 32 and row["small"] == 5.36


def test_equal_card_totals_are_equal_however_they_add_up(spark):
    purchases = spark.createDataFrame([("A", "0.1"), ("A", "0.2"), ("A", "0.3"), ("B", "0.6")], "card_id string, amount string")
    assert {r["total"] for r in spend.card_spend_totals(purchases).collect()} == {0.6}


def test_a_final_line_break_is_no_part_of_a_number_or_code(spark):
    feed = spark.createDataFrame([("a", "20\n", "1"), ("b", "20", "2147483647"), ("c", "21", "5")], "name string, age string, total string")
    got = {r["name"]: r["total"] for r in members.load_member_feeds([feed]).collect()}
    assert got == {"b": None, "c": 1005}
    bad = spark.createDataFrame([("A" * 15 + "\n", 1, "01/06/2020", "1.0")], "card_id string, product_id int, date string, amount string")
    assert [r["reason"] for r in quality.quarantine_purchases(bad).collect()] == ["bad_card"]


def test_export_keeps_line_breaks_and_trims_spaces(spark, scratch):
    rows = [("one\ntwo", " x "), ("plain", "y")]
    back = exports.export_csv(spark, spark.createDataFrame(rows, "a string, b string"), f"{scratch}/csv", ["a", "b"])
    assert sorted(tuple(r) for r in back.collect()) == [("one\ntwo", "x"), ("plain", "y")]


def test_empty_and_missing_provinces_stay_apart(spark, scratch):
    customers = spark.createDataFrame(
        [("0a", "A", "", "n", "01-01-1990"), ("0b", "B", None, "n", "01-01-1990")],
        "msisdn string, card_id string, province string, name string, birth_day string",
    )
    customers.write.parquet(f"{scratch}/c.parquet")
    spark.createDataFrame([("A", "1.0"), ("B", "2.0")], "card_id string, amount string").write.parquet(f"{scratch}/p.parquet")
    out = spend.spend_reports(spark, f"{scratch}/c.parquet", f"{scratch}/p.parquet", f"{scratch}/out")
    assert {r["province"]: r["average_total"] for r in out["avg_per_province"].collect()} == {"": 1.0, None: 2.0}


def test_generated_values_keep_their_spaces(spark, scratch):
    places = spark.createDataFrame([(" P1",)], "province string")
    names = spark.createDataFrame([("Ann ",)], "first_forename string")
    rows = synth.write_generated_customers(spark, 7, places, names, f"{scratch}/g", seed=3).collect()
    assert len(rows) == 7 and {(r["province"], r["name"]) for r in rows} == {(" P1", "Ann ")}


def test_clean_customers_use_the_listed_province_and_the_callers_key(spark):
    customers = spark.createDataFrame(
        [("0aaaaaaaaa", "A" * 15, " north ", "  Mú  VI ", "01-02-1990")] * 2 + [("0bbbbbbbbb", "B" * 15, "nowhere", "x", "01-02-1990")],
        "msisdn string, card_id string, province string, name string, birth_day string",
    )
    provinces = spark.createDataFrame([("North", "Upper")], "province string, region string")
    row, = quality.clean_customers(customers, provinces).collect()
    assert (row["province"], row["region"], row["name"], row["name_key"]) == ("North", "Upper", "  Mú  VI ", "mu vi")
    row, = quality.clean_customers(customers, provinces, lambda names: names.str.len().astype(str)).collect()
    assert row["name_key"] == "9"
