"""Edge cases of the column expressions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spendscope.functions import (
    age_from_buddhist_year,
    age_group,
    age_group_label,
    buddhist_year,
    call_time_keys,
    exact_mean_rounded,
    fahrenheit_from_tenths,
    phone_country_code,
    read_date,
    read_decimal,
    read_int,
    round_half_up,
    unicode_words,
    words,
    words_keep_empty,
)


def one_column(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"x {ddl}")


def apply(spark, values, ddl, fn):
    df = one_column(spark, values, ddl)
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_buddhist_year(spark):
    got = apply(spark, ["01-07-1989", "junk", None, "31-02-1990", "1988-04-12", "1-7-1989", ""], "string", buddhist_year)
    assert got == [2532, None, None, None, None, None, None]


def test_phone_country_code_replaces_only_the_first_zero(spark):
    got = apply(spark, ["0810", "8105", "abc", None, "00"], "string", phone_country_code)
    assert got == ["66810", "81665", "abc", None, "660"]


def test_age_from_buddhist_year(spark):
    assert apply(spark, [2532, None], "int", lambda c: age_from_buddhist_year(c, 2020)) == [31, None]


def test_age_group_bands(spark):
    ages = [9, 10, 19, 20, 59, 60, 61, 70, 0, -5, None]
    assert apply(spark, ages, "int", age_group) == [0, 1, 1, 2, 5, 5, 6, 7, 0, -1, None]


def test_age_group_label(spark):
    got = apply(spark, [0, 1, 5, 6, None], "int", age_group_label)
    assert got == ["0 - 9", "10 - 19", "50 - 60", "60 - 69", None]


def test_read_decimal(spark):
    values = [" 250.0", "1.2e3", "-150.0", "n/a", "12,5", "NaN", "", None, "+5", "1.", "Infinity"]
    got = apply(spark, values, "string", read_decimal)
    assert got == [250.0, 1200.0, -150.0, None, None, None, None, None, 5.0, None, None]


def test_read_int(spark):
    values = ["33.5", " 41", "4O", "-1", "2147483648", "", None, "abc", "+7"]
    assert apply(spark, values, "string", read_int) == [None, 41, None, -1, None, None, None, None, 7]


def test_read_date_is_strict(spark):
    values = ["01/06/2020", "32/06/2020", "3/6/2020", "2020-06-02", "06/01/2020 ", "", None]
    got = apply(spark, values, "string", lambda c: read_date(c, "dd/MM/yyyy"))
    assert got == [dt.date(2020, 6, 1), None, None, None, None, None, None]


def test_ascii_words(spark):
    got = apply(spark, ["Hi, there.", "...", "don't", "café", "", None], "string", words)
    assert got == [["hi", "there"], [], ["don", "t"], ["caf"], [], None]


def test_words_keep_empty_follows_java_split(spark):
    got = apply(spark, ["Hi, there.", "...", "", " a", "  ", "a  "], "string", words_keep_empty)
    assert got == [["hi", "there"], [], [""], ["", "a"], [], ["a"]]


def test_unicode_words_keep_accents(spark):
    got = apply(spark, ["Café au LAIT", "don't", "naïve_1 x"], "string", unicode_words)
    assert got == [["café", "au", "lait"], ["don", "t"], ["naïve_1", "x"]]


def test_fahrenheit_from_tenths(spark):
    assert apply(spark, [-148.0, 50.0, 0.0, None], "float", fahrenheit_from_tenths) == [5.36, 41.0, 32.0, None]


def test_exact_mean_rounded_halves_away_from_zero(spark):
    df = spark.createDataFrame(
        [(201, 200), (-201, 200), (1, 3), (2, 3), (5, 0), (None, 0), (1005, 1000)], "s long, n long"
    )
    got = [r[0] for r in df.select(exact_mean_rounded("s", "n")).collect()]
    assert got == [1.01, -1.01, 0.33, 0.67, None, None, 1.01]


def test_round_half_up(spark):
    assert apply(spark, [1.005, -1.005, 2.675, None], "double", round_half_up) == [1.01, -1.01, 2.68, None]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Bangkok", "America/New_York"])
def test_call_time_keys_are_utc_whatever_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame(
        [(dt.datetime(2020, 6, 7, 3, 10, 0), "20200607"), (None, "20200608")],
        "start_datetime timestamp, par_day string",
    )
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        keys = call_time_keys()
        rows = df.select(
            F.unix_micros(keys["start_date_time"]).alias("t"),
            keys["day_of_week"], keys["hour"], keys["par_month"], keys["par_hour"],
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    expected_t = int(dt.datetime(2020, 6, 7, 3, 0, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    assert tuple(rows[0]) == (expected_t, 0, 3, "202006", "03")
    assert tuple(rows[1]) == (None, None, None, "202006", None)
