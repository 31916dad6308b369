"""Jobs on small tables built here: reports, files, validation, upserts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from spendscope.plans import exports, members, people, quality, spend, synth
from spendscope.plans.calls import write_partitioned_by_day
from spendscope.sources import (
    SchemaMismatch,
    csv_header_scan,
    csv_inferred_scan,
    csv_overwrite_sink,
    csv_schema_scan,
    sql_over_view,
    text_scan,
)
from spendscope.sources.schemas import CALL_RECORD, READING

# Customers and purchases made up for the test: one card per letter.
MADE_UP_CUSTOMERS = [
    ("A", "North Shore", "05-03-2004"), ("B", "North Shore", "19-11-1995"), ("C", "Lakeside", "02-02-1994"),
    ("D", "Lakeside", "28-08-1985"), ("E", "Old Town", "11-06-1975"), ("F", "Old Town", "30-09-1965"),
    ("G", "Harbour", "01-01-1966"),
]
MADE_UP_AMOUNTS = {"A": ["100.0", "50.5"], "B": ["200.0"], "C": ["300.0", "100.0"], "D": ["80.0"], "E": ["500.0"], "F": ["10.0", "20.0"]}


def report_files(spark, folder):
    customers = spark.createDataFrame(
        [("0" + k.lower() * 9, "CARD" + k * 11, place, "n", born) for k, place, born in MADE_UP_CUSTOMERS],
        "msisdn string, card_id string, province string, name string, birth_day string",
    )
    purchases = spark.createDataFrame(
        [("CARD" + k * 11, 1, "01/06/2020", a) for k, amounts in MADE_UP_AMOUNTS.items() for a in amounts],
        "card_id string, product_id int, date string, amount string",
    )
    csv_overwrite_sink(customers.repartition(4), f"{folder}/customers")
    csv_overwrite_sink(purchases.repartition(4), f"{folder}/purchases")
    return f"{folder}/customers", f"{folder}/purchases"


def test_spend_reports_from_csv_folders(spark, scratch):
    customers, purchases = report_files(spark, scratch)
    out = spend.spend_reports(spark, customers, purchases, f"{scratch}/out", as_of_year=2020)
    by_age = sorted(tuple(r) for r in out["avg_per_age_group"].collect())
    # 20 - 29: B has 200 and C has 300 + 100
    expected = [
        (1, "10 - 19", 150.5), (2, "20 - 29", 300.0), (3, "30 - 39", 80.0), (4, "40 - 49", 500.0), (5, "50 - 60", 30.0),
    ]
    assert [r[:2] for r in by_age] == [e[:2] for e in expected]
    for got, want in zip(by_age, expected):
        assert got[2] == pytest.approx(want[2], abs=1e-9)
    by_province = {r["province"]: r["average_total"] for r in out["avg_per_province"].collect()}
    # G has no purchases, so Harbour has no row
    assert by_province == pytest.approx({"North Shore": 175.25, "Lakeside": 240.0, "Old Town": 265.0})
    assert out["age_band_violations"].count() == 0
    # the written reports are CSV folders with a header line
    part = [f for f in os.listdir(f"{scratch}/out/avg_per_age_group") if f.endswith(".csv")][0]
    with open(f"{scratch}/out/avg_per_age_group/{part}") as fh:
        assert fh.readline().strip() == "age_group,age_group_label,average_total"
    # a rerun replaces the output instead of adding to it
    again = spend.spend_reports(spark, customers, purchases, f"{scratch}/out", as_of_year=2020)
    assert again["avg_per_age_group"].count() == 5


def test_band_mean_averages_card_totals_not_purchases(spark):
    # made-up cards: X has purchases 10 and 20, Y has 60, Z has none, all in one band
    customers = spark.createDataFrame(
        [("0x", "X", "P", "n", "01-01-1990"), ("0y", "Y", "P", "n", "01-01-1990"), ("0z", "Z", "P", "n", "01-01-1990")],
        "msisdn string, card_id string, province string, name string, birth_day string",
    )
    purchases = spark.createDataFrame([("X", "10"), ("X", "20"), ("Y", "60")], "card_id string, amount string")
    pairs = spend.customer_card_totals(customers, purchases)
    report = spend.avg_by_age_group(spend.spend_cube(pairs)).collect()
    assert [(r["age_group"], r["average_total"]) for r in report] == [(3, 45.0)]


def test_province_spaces_and_case_are_kept(spark, scratch):
    customers = spark.createDataFrame(
        [("0a", "A", " Paqu", "n", "01-01-1990"), ("0b", "B", "Paqu", "n", "01-01-1990"), ("0c", "C", None, "n", "x")],
        "msisdn string, card_id string, province string, name string, birth_day string",
    )
    purchases = spark.createDataFrame([("A", "1.0"), ("B", "2.0"), ("C", "3.0")], "card_id string, amount string")
    csv_overwrite_sink(customers, f"{scratch}/c", **spend.KEEP_SPACES)
    csv_overwrite_sink(purchases, f"{scratch}/p")
    out = spend.spend_reports(spark, f"{scratch}/c", f"{scratch}/p", f"{scratch}/out")
    got = {r["province"]: r["average_total"] for r in out["avg_per_province"].collect()}
    assert got == {" Paqu": 1.0, "Paqu": 2.0, None: 3.0}


def test_csv_sources_round_trip(spark, scratch):
    df = spark.createDataFrame([(1, "a b", 2.5), (2, None, None)], "id int, name string, x double")
    csv_overwrite_sink(df, f"{scratch}/t")
    assert csv_header_scan(spark, f"{scratch}/t").schema.simpleString() == "struct<id:string,name:string,x:string>"
    inferred = csv_inferred_scan(spark, f"{scratch}/t")
    assert [f.dataType.simpleString() for f in inferred.schema.fields] == ["int", "string", "double"]
    with open(f"{scratch}/readings.csv", "w") as fh:
        fh.write("WX1,20200101,TMIN,-148\nWX1,20200102,PRCP,0\nWX2,20200101,TMAX,bad\n")
    readings = csv_schema_scan(spark, f"{scratch}/readings.csv", READING)
    assert sorted(tuple(r) for r in readings.collect())[2] == ("WX2", 20200101, "TMAX", None)
    with open(f"{scratch}/lines.txt", "w") as fh:
        fh.write("one\n\n  \nlast without newline")
    assert text_scan(spark, f"{scratch}/lines.txt").count() == 4


def test_teenagers_through_sql_view(spark):
    df = spark.createDataFrame([(1, "a", 12, 1), (2, "b", 13, 1), (3, "c", 19, 1), (4, "d", 20, 1), (5, "e", None, 1)],
                               "id long, name string, age int, friends int")
    assert sorted(r["age"] for r in people.teenagers(spark, df).collect()) == [13, 19]
    assert sql_over_view(spark, df, "people_view", "SELECT count(*) AS n FROM people_view").collect()[0]["n"] == 5


def test_young_people_predicate_as_text_or_column(spark):
    df = spark.createDataFrame([(1, "a", 20, 5), (2, "b", 21, 5), (3, "c", None, 5), (4, "d", 3, None)],
                               "id long, name string, age int, friends int")
    as_column = sorted(tuple(r) for r in people.young_people_friends_plus_1000(df).collect())
    as_text = sorted(tuple(r) for r in people.young_people_friends_plus_1000(df, "age < 21").collect())
    assert as_column == as_text == [(1, 20, 1005), (4, 3, None)]


def test_people_schema_check_fails_early(spark):
    wrong = spark.createDataFrame([(1, "a", "20", 5)], "id long, name string, age string, friends int")
    with pytest.raises(SchemaMismatch):
        people.people_schema_check(wrong)


def test_infer_types(spark):
    df = spark.createDataFrame(
        [("1", "x", "1.5", "true", " 4", "", "9999999999"), ("-2", None, "2", "FALSE", "5", None, "1")],
        "a string, b string, c string, d string, e string, f string, g string",
    )
    got = [tuple(r) for r in members.infer_types(df).collect()]
    assert got == [("a", "int"), ("b", "string"), ("c", "double"), ("d", "boolean"), ("e", "string"),
                   ("f", "string"), ("g", "bigint")]


def test_member_overlap(spark):
    a = spark.createDataFrame([("1", "x", "1", "1"), ("2", "y", None, "1"), ("3", "z", "1", "1")], "id string, name string, age string, total string")
    b = spark.createDataFrame([("2", "y", None, "1"), ("3", "z", "2", "1"), ("4", "w", "1", "1")], "id string, name string, age string, total string")
    assert tuple(members.member_feed_overlap(a, b).collect()[0]) == (1, 1, 2, 1)


def test_purchase_validation_reasons_in_order(spark, scratch):
    # made-up purchase rows, one per failing check and two passing copies
    rows = [
        ("SHORT", 1, "01/06/2020", "1.0"),
        ("ABCDEFGHIJ12345", 999, "32/06/2020", "x"),
        ("ABCDEFGHIJ12345", 5, "2020-06-02", "x"),
        ("ABCDEFGHIJ12345", 5, "01/06/2020", "NaN"),
        ("ABCDEFGHIJ12345", 5, "01/06/2020", " 250.0"),
        ("ABCDEFGHIJ12345", 5, "01/06/2020", " 250.0"),
    ]
    ts = dt.datetime(2020, 6, 1, 12, 0)
    df = spark.createDataFrame([r + (ts,) for r in rows], "card_id string, product_id int, date string, amount string, received_at timestamp")
    out = quality.validate_purchases(spark, df, scratch)
    reasons = sorted(r["reason"] for r in out["quarantine"].collect())
    assert reasons == ["bad_amount", "bad_card", "bad_date", "bad_product"]
    clean = out["clean"].collect()
    assert len(clean) == 1 and clean[0]["amount"] == 250.0 and clean[0]["purchase_date"] == dt.date(2020, 6, 1)


def test_incremental_totals_rerun_and_any_order(spark, scratch):
    def day(d):
        return dt.datetime(2020, 6, d, 10, 0)

    rows = [("A", "10", day(1)), ("A", "x", day(2)), ("B", "5", day(2)), ("C", None, day(3)), ("A", "1", day(3))]
    df = spark.createDataFrame(rows, "card_id string, amount string, received_at timestamp")
    store = f"{scratch}/store"
    assert exports.merge_batch(spark, df, dt.date(2020, 6, 3), store)
    assert exports.merge_batch(spark, df, dt.date(2020, 6, 1), store)
    assert not exports.merge_batch(spark, df, dt.date(2020, 6, 1), store)
    assert exports.merge_batch(spark, df, dt.date(2020, 6, 2), store)
    got = {r["card_id"]: (r["total"], r["n_purchases"]) for r in exports.stored_totals(spark, store).collect()}
    assert got == {"A": (11.0, 3), "B": (5.0, 1), "C": (None, 1)}
    again = exports.incremental_card_totals(spark, df, store)
    assert {r["card_id"]: (r["total"], r["n_purchases"]) for r in again.collect()} == got


def test_partitioned_write_replaces_only_written_days(spark, scratch):
    ts = dt.datetime(2020, 6, 1, 9, 0)
    first = spark.createDataFrame([(1, "0a", ts, "20200601", 5), (2, "0a", ts, "20200602", 6)], CALL_RECORD)
    write_partitioned_by_day(spark, first, scratch)
    second = spark.createDataFrame([(3, "0b", ts, "20200602", 7), (4, "0b", None, "20200602", 8)], CALL_RECORD)
    back = write_partitioned_by_day(spark, second, scratch)
    got = sorted((r["par_day"], r["call_id"]) for r in back.collect())
    assert got == [("20200601", 1), ("20200602", 3), ("20200602", 4)]
    assert dict(back.dtypes)["par_day"] == "string"


def test_generated_customers_are_repeatable_and_in_domain(spark):
    # a made-up province list where one value is listed twice
    provinces = spark.createDataFrame([("P1",), ("P2",), ("P2",)], "province string")
    names = spark.createDataFrame([("Ann",), ("Bo",)], "first_forename string")
    a = synth.generate_customers(spark, 5000, provinces, names, seed=3)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = synth.generate_customers(spark, 5000, provinces.repartition(2), names, seed=3)
        rows_b = sorted(tuple(r) for r in b.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    rows_a = sorted(tuple(r) for r in a.collect())
    assert rows_a == rows_b and len(rows_a) == 5000
    other = sorted(tuple(r) for r in synth.generate_customers(spark, 5000, provinces, names, seed=4).collect())
    assert other != rows_a
    checks = a.select(
        F.min(F.col("msisdn").rlike("^0[a-z]{9}$").cast("int")),
        F.min(F.col("card_id").rlike("^[A-Z0-9]{15}$").cast("int")),
        F.min(F.to_date("birth_day", "dd-MM-yyyy").between("1960-01-01", "2009-12-31").cast("int")),
        F.sum((F.col("province") == "P2").cast("int")),
    ).collect()[0]
    assert tuple(checks[:3]) == (1, 1, 1)
    assert 3000 < checks[3] < 3700
    with pytest.raises(ValueError):
        synth.generate_customers(spark, 10, spark.createDataFrame([], "province string"), names)


def test_generated_purchases_use_existing_cards(spark):
    customers = spark.createDataFrame([("C1",), ("C2",), ("C2",)], "card_id string")
    p = synth.generate_purchases(spark, 3000, customers, seed=9)
    stats = p.agg(
        F.count(F.lit(1)), F.min("product_id"), F.max("product_id"), F.min("amount"), F.max("amount"),
        F.sum((F.col("card_id") == "C2").cast("int")),
    ).collect()[0]
    assert stats[0] == 3000 and stats[1] >= 0 and stats[2] <= 998 and stats[3] >= 100.0 and stats[4] <= 1000.0
    assert 1800 < stats[5] < 2200
    assert {r["card_id"] for r in p.select("card_id").distinct().collect()} <= {"C1", "C2"}
    assert {r["date"] for r in p.select("date").distinct().collect()} <= {f"0{d}/06/2020" for d in range(1, 5)}


def test_registered_generators_draw_from_the_given_tables(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    customers = synth.run_generate_customer_base(spark, d, n=700)
    landed = spark.read.parquet(f"{d}/customer_base.parquet")
    assert customers.count() == 700
    provinces = {r[0] for r in spark.read.parquet(f"{d}/province_ref.parquet").collect()}
    names = {r[0] for r in spark.read.parquet(f"{d}/forename_ref.parquet").collect()}
    rows = customers.collect()
    assert {r["province"] for r in rows} <= provinces
    assert {r["name"] for r in rows} <= names
    assert all(r["msisdn"] and r["card_id"] and r["birth_day"] for r in rows)
    purchases = synth.run_generate_purchase_transactions(spark, d, n=2_000, seed=9)
    assert purchases.count() == 2_000
    cards = {r[0] for r in landed.select("card_id").collect()}
    assert {r["card_id"] for r in purchases.select("card_id").distinct().collect()} <= cards


def test_customer_rows_of_a_common_card_are_joined_by_several_tasks(spark):
    # a third of the made-up customers share one card
    customers = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "concat('0', id) AS msisdn", "if(id % 3 = 0, 'HOT', concat('C', id)) AS card_id",
        "'P' AS province", "'n' AS name", "'01-01-1990' AS birth_day",
    )
    purchases = spark.range(30_000).selectExpr("if(id % 3 = 0, 'HOT', concat('C', id)) AS card_id", "'1.0' AS amount")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        pairs = spend.customer_card_totals(customers, purchases)
        assert len(pairs.collect()) == 30_000
        plan = pairs._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert "skew=true" in plan
