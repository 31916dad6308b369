"""Call detail records: time keys, hourly and per-customer call counts.

A call may be delivered more than once; copies share a ``call_id`` and are
identical.  Every count here is of distinct calls: the records are reduced
to one row per call first (``dropDuplicates`` aggregates map-side, so many
copies of one call never travel as many rows), and then grouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendscope.functions.customers import age_from_birthday, age_group
from spendscope.functions.parsing import read_day_key
from spendscope.operators.joins import broadcast_if_small
from spendscope.functions.timekeys import call_time_keys, day_of_week, hour_of_day, truncate_to_hour, utc_date
from spendscope.plans.spend import card_spend_totals
from spendscope.sources.files import cut_lineage, job_folder, read_table
from spendscope.sources.schemas import CALL_RECORD

DAY_MICROS = 86_400_000_000
# Starts and ends of calls are added up in order within slices of ten minutes; a day has a whole number of them.
SLICE_MICROS = 600_000_000


def _calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "call_records")


def distinct_calls(calls: DataFrame) -> DataFrame:
    """One row per ``call_id``."""
    return calls.dropDuplicates(["call_id"])


def with_time_keys(calls: DataFrame) -> DataFrame:
    """Call records plus start hour, weekday, hour, month key and hour key (UTC)."""
    return calls.withColumns(call_time_keys())


def run_call_record_time_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every call record with its five time keys."""
    return with_time_keys(_calls(spark, data_dir))


def _started(calls: DataFrame) -> DataFrame:
    """Distinct calls with a start time.

    Copies of a call are identical, so the filter can run before the
    de-duplication, where it reaches the scan and shrinks the shuffle.
    """
    return distinct_calls(calls.where(F.col("start_datetime").isNotNull()))


def calls_per_hour(calls: DataFrame) -> DataFrame:
    """Distinct calls and their total duration per UTC hour."""
    started = _started(calls)
    return started.groupBy(truncate_to_hour("start_datetime").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.sum("duration_sec").cast("long").alias("total_duration_sec"),
    )


def run_calls_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct calls and talk time per clock hour."""
    return calls_per_hour(_calls(spark, data_dir))


def run_calls_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct calls and mean duration per weekday and hour of day."""
    started = _started(_calls(spark, data_dir))
    return started.groupBy(
        day_of_week("start_datetime").alias("day_of_week"),
        hour_of_day("start_datetime").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("n_calls"), F.avg("duration_sec").alias("avg_duration_sec"))


def run_late_call_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls loaded into a day partition other than the day they started."""
    calls = _started(_calls(spark, data_dir))
    keyed = calls.select(
        "call_id",
        utc_date("start_datetime").alias("start_date"),
        "par_day",
        read_day_key("par_day").alias("_par_date"),
    ).where(F.col("start_date").isNotNull() & F.col("_par_date").isNotNull())
    return keyed.where(F.col("start_date") != F.col("_par_date")).select(
        "call_id", "start_date", "par_day", F.datediff("_par_date", "start_date").alias("days_late")
    )


def calls_per_customer(calls: DataFrame) -> DataFrame:
    """Distinct calls and total talk time per phone number."""
    return distinct_calls(calls).groupBy("msisdn").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.sum("duration_sec").cast("long").alias("total_duration_sec"),
    )


def run_calls_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct calls and talk time per phone number."""
    return calls_per_customer(_calls(spark, data_dir))


def customer_activity(customers: DataFrame, purchases: DataFrame, calls: DataFrame) -> DataFrame:
    """Purchases by card and calls by phone number of each distinct customer, inactive ones included."""
    return (
        customers.select("msisdn", "card_id").distinct()
        # With the totals materialised, Spark can split the customers of a card or number that many share.
        .join(cut_lineage(card_spend_totals(purchases)), "card_id", "left")
        .join(cut_lineage(calls_per_customer(calls)), "msisdn", "left")
        .select("msisdn", "card_id", F.coalesce("n_purchases", F.lit(0)).alias("n_purchases"), "total",
                F.coalesce("n_calls", F.lit(0)).alias("n_calls"), "total_duration_sec")
    )


def run_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each customer does across purchases and calls."""
    customers, purchases = (read_table(spark, data_dir, name) for name in ("customer_base", "purchase_transaction"))
    return customer_activity(customers, purchases, _calls(spark, data_dir))


def calls_per_province(calls: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct calls and talk time per customer province.

    Calls are reduced per phone number before the join, so the join meets
    one row per number however many calls a busy number made; each number
    then fans out to its distinct provinces.
    """
    per_phone = calls_per_customer(calls)
    phone_provinces = customers.select("msisdn", "province").distinct()
    return (
        per_phone.join(phone_provinces, "msisdn")
        .groupBy("province")
        .agg(
            F.sum("n_calls").alias("n_calls"),
            F.sum("total_duration_sec").cast("long").alias("total_duration_sec"),
        )
    )


def run_calls_per_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct calls and talk time per province of the calling customer."""
    return calls_per_province(_calls(spark, data_dir), read_table(spark, data_dir, "customer_base"))


def calls_per_age_group(calls: DataFrame, customers: DataFrame, as_of_year: int = 2020) -> DataFrame:
    """Distinct calls and talk time per customer age band.

    A call belongs to every distinct band among the customer rows with its
    phone number (a null band when the birthday is unreadable); calls are
    reduced per number before the join.
    """
    phone_bands = customers.select(
        "msisdn", age_group(age_from_birthday("birth_day", as_of_year)).alias("age_group")
    ).distinct()
    return (
        calls_per_customer(calls)
        .join(phone_bands, "msisdn")
        .groupBy("age_group")
        .agg(
            F.sum("n_calls").alias("n_calls"),
            F.sum("total_duration_sec").cast("long").alias("total_duration_sec"),
        )
    )


def run_calls_per_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct calls and talk time per age band of the calling customer."""
    return calls_per_age_group(_calls(spark, data_dir), read_table(spark, data_dir, "customer_base"))


def calls_per_region(calls: DataFrame, customers: DataFrame, provinces: DataFrame) -> DataFrame:
    """Distinct calls and talk time per region of the calling customers' provinces.

    Provinces are matched to the province list trimmed and case-insensitively
    (unknown or null provinces form a null region); a call belongs to every
    distinct region among the customer rows with its number.  Calls are
    reduced per number first; the province list is broadcast after its size
    is checked.
    """
    regions = provinces.select(F.lower(F.trim("province")).alias("_key"), "region").dropDuplicates(["_key"])
    phone_regions = (
        customers.select("msisdn", F.lower(F.trim("province")).alias("_key"))
        .join(broadcast_if_small(regions), "_key", "left")
        .select("msisdn", "region")
        .distinct()
    )
    return (
        calls_per_customer(calls)
        .join(phone_regions, "msisdn")
        .groupBy("region")
        .agg(
            F.sum("n_calls").alias("n_calls"),
            F.sum("total_duration_sec").cast("long").alias("total_duration_sec"),
        )
    )


def run_calls_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct calls and talk time per customer region."""
    return calls_per_region(
        _calls(spark, data_dir),
        read_table(spark, data_dir, "customer_base"),
        read_table(spark, data_dir, "province_ref"),
    )


def write_partitioned_by_day(spark: SparkSession, calls: DataFrame, out_dir: str) -> DataFrame:
    """Write calls with time keys into one sub-folder per ``par_day``.

    Dynamic partition overwrite replaces only the days being written and
    leaves other days untouched, so a rerun after a stop yields the same
    folder.  Returns the folder read back with ``par_day`` kept as text.
    """
    keyed = with_time_keys(calls)
    # Rebalance by day: rows of a day are gathered so each day gets few files,
    # and adaptive execution splits a busy day into several evenly sized
    # tasks instead of one (a plain repartition by day would not).
    (
        keyed.hint("rebalance", "par_day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("par_day")
        .parquet(out_dir)
    )
    schema = keyed.schema
    return spark.read.schema(schema).parquet(out_dir)


def run_write_call_records_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct calls and null start times per written day partition."""
    out = job_folder(spark, "call_records_by_day", [data_dir])
    back = write_partitioned_by_day(spark, _calls(spark, data_dir), out)
    per_call = back.groupBy("par_day", "call_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("start_datetime").isNull(), 1)).alias("nulls"),
    )
    return per_call.groupBy("par_day").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_calls"),
        F.sum("nulls").alias("n_null_start"),
    )


def run_distinct_call_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per call, written to the shared folder and read back."""
    out = job_folder(spark, "distinct_call_records", [data_dir])
    distinct_calls(_calls(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.schema(CALL_RECORD).parquet(out)


def peak_concurrent_calls(calls: DataFrame) -> DataFrame:
    """For each UTC date, the most calls in progress at once and the first moment with that many.

    A call adds one at its start and takes one away at its end; each midnight
    that it runs over is a moment to look at, too.  The changes are added up per
    moment, then in order within time slices, each of which begins with what the
    slices before it leave in progress.  Only the slices' sums are ever in one
    task, at most 52,560 a year.
    """
    lasting = _started(calls.where("duration_sec > 0"))
    start = F.unix_micros("start_datetime")
    span = lasting.select(start.alias("start"), (start + F.col("duration_sec").cast("long") * 1_000_000).alias("end"))
    midnight = F.col("start") - F.pmod("start", F.lit(DAY_MICROS)) + DAY_MICROS
    midnights = F.when(midnight < F.col("end"), F.sequence(midnight, F.col("end") - 1, F.lit(DAY_MICROS))).otherwise(F.array())
    change = lambda at, n: F.struct(at.alias("at"), F.lit(n).cast("long").alias("n"))
    changes = F.concat(F.array(change(F.col("start"), 1), change(F.col("end"), -1)), F.transform(midnights, lambda at: change(at, 0)))
    moments = span.select(F.explode(changes).alias("c")).groupBy("c.at").agg(F.sum("c.n").alias("n"))
    moments = cut_lineage(moments.withColumn("slice", F.col("at") - F.pmod("at", F.lit(SLICE_MICROS))))

    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = moments.groupBy("slice").agg(F.sum("n").alias("n"))
    carried = slices.select("slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("carried"))
    so_far = Window.partitionBy("slice").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = moments.join(broadcast_if_small(cut_lineage(carried)), "slice").withColumn("calls", F.col("carried") + F.sum("n").over(so_far))
    day = F.date_from_unix_date(F.expr(f"int((at - pmod(at, {DAY_MICROS})) div {DAY_MICROS})"))
    peaks = running.groupBy(day.alias("call_date")).agg(F.max(F.struct("calls", (-F.col("at")).alias("before"))).alias("peak"))
    return peaks.where("peak.calls > 0").select(
        "call_date", F.col("peak.calls").alias("peak_calls"), F.timestamp_micros(-F.col("peak.before")).alias("peak_at")
    )


def run_peak_concurrent_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest moment of each day: most calls in progress at once, and when first."""
    return peak_concurrent_calls(_calls(spark, data_dir))


# Reference SQL (DuckDB over call_records) stating what the jobs return.  Time
# keys use epoch arithmetic so they do not depend on the session time zone.
HOUR_START_SQL = "to_timestamp(floor(epoch(start_datetime) / 3600) * 3600)"
DAY_OF_WEEK_SQL = "CAST((floor(epoch(start_datetime) / 86400) + 4) % 7 AS INTEGER)"
HOUR_SQL = "CAST(floor(epoch(start_datetime) / 3600) % 24 AS INTEGER)"
CALL_RECORD_TIME_KEYS_SQL = f"""
SELECT call_id, msisdn, start_datetime, par_day, duration_sec,
       {HOUR_START_SQL} AS start_date_time, {DAY_OF_WEEK_SQL} AS day_of_week, {HOUR_SQL} AS hour,
       substr(par_day, 1, 6) AS par_month, lpad(CAST({HOUR_SQL} AS VARCHAR), 2, '0') AS par_hour
FROM call_records
"""
DISTINCT_CALL_RECORDS_SQL = "SELECT DISTINCT call_id, msisdn, start_datetime, par_day, duration_sec FROM call_records"
CALLS_PER_HOUR_SQL = f"""
SELECT {HOUR_START_SQL} AS hour_start, count(*) AS n_calls, CAST(sum(duration_sec) AS BIGINT) AS total_duration_sec
FROM ({DISTINCT_CALL_RECORDS_SQL}) WHERE start_datetime IS NOT NULL GROUP BY 1
"""
CALLS_BY_WEEKDAY_HOUR_SQL = f"""
SELECT {DAY_OF_WEEK_SQL} AS day_of_week, {HOUR_SQL} AS hour, count(*) AS n_calls,
       avg(duration_sec) AS avg_duration_sec
FROM ({DISTINCT_CALL_RECORDS_SQL}) WHERE start_datetime IS NOT NULL GROUP BY 1, 2
"""
LATE_CALL_RECORDS_SQL = f"""
WITH c AS (
  SELECT call_id, CAST(timezone('UTC', start_datetime) AS DATE) AS start_date, par_day,
         CAST(CASE WHEN regexp_full_match(par_day, '[0-9]{{8}}') THEN try_strptime(par_day, '%Y%m%d') END AS DATE) AS par_date
  FROM ({DISTINCT_CALL_RECORDS_SQL}))
SELECT call_id, start_date, par_day, CAST(date_diff('day', start_date, par_date) AS INTEGER) AS days_late
FROM c WHERE start_date IS NOT NULL AND par_date IS NOT NULL AND start_date <> par_date
"""
CALLS_PER_CUSTOMER_SQL = f"""
SELECT msisdn, count(*) AS n_calls, CAST(sum(duration_sec) AS BIGINT) AS total_duration_sec
FROM ({DISTINCT_CALL_RECORDS_SQL}) GROUP BY msisdn
"""
CALLS_PER_PROVINCE_SQL = f"""
SELECT m.province, count(*) AS n_calls, CAST(sum(c.duration_sec) AS BIGINT) AS total_duration_sec
FROM ({DISTINCT_CALL_RECORDS_SQL}) c JOIN (SELECT DISTINCT msisdn, province FROM customer_base) m
  ON c.msisdn = m.msisdn
GROUP BY m.province
"""
WRITE_CALL_RECORDS_PARTITIONED_SQL = """
SELECT par_day, count(*) AS n_rows, count(DISTINCT call_id) AS n_calls,
       count(*) FILTER (WHERE start_datetime IS NULL) AS n_null_start
FROM call_records GROUP BY par_day
"""

CALLS_PER_AGE_GROUP_SQL = f"""
SELECT m.age_group, count(*) AS n_calls, CAST(sum(c.duration_sec) AS BIGINT) AS total_duration_sec
FROM ({DISTINCT_CALL_RECORDS_SQL}) c
JOIN (SELECT DISTINCT msisdn,
             CAST(CASE WHEN 2020 - birth_year = 60 THEN 5 ELSE floor((2020 - birth_year) / 10.0) END AS INTEGER) AS age_group
      FROM (SELECT msisdn, year(CASE WHEN regexp_full_match(birth_day, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
                                     THEN try_strptime(birth_day, '%d-%m-%Y') END) AS birth_year
            FROM customer_base)) m
  ON c.msisdn = m.msisdn
GROUP BY m.age_group
"""

CALLS_PER_REGION_SQL = f"""
SELECT m.region, count(*) AS n_calls, CAST(sum(c.duration_sec) AS BIGINT) AS total_duration_sec
FROM ({DISTINCT_CALL_RECORDS_SQL}) c
JOIN (SELECT DISTINCT b.msisdn, r.region FROM customer_base b
      LEFT JOIN (SELECT lower(trim(province)) AS k, min(region) AS region FROM province_ref GROUP BY 1) r
        ON lower(trim(b.province)) = r.k) m
  ON c.msisdn = m.msisdn
GROUP BY m.region
"""
CUSTOMER_ACTIVITY_SQL = """
SELECT c.msisdn, c.card_id, coalesce(p.n, 0) AS n_purchases, p.total, coalesce(k.n, 0) AS n_calls, k.seconds AS total_duration_sec
FROM (SELECT DISTINCT msisdn, card_id FROM customer_base) c
LEFT JOIN (
  SELECT card_id, count(*) AS n, sum(CASE WHEN regexp_full_match(trim(amount), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
    THEN TRY_CAST(trim(amount) AS DOUBLE) END) AS total FROM purchase_transaction GROUP BY card_id
) p ON p.card_id = c.card_id
LEFT JOIN (
  SELECT msisdn, count(*) AS n, CAST(sum(duration_sec) AS BIGINT) AS seconds
  FROM (SELECT call_id, any_value(msisdn) AS msisdn, any_value(duration_sec) AS duration_sec FROM call_records GROUP BY call_id)
  GROUP BY msisdn
) k ON k.msisdn = c.msisdn
"""
PEAK_CONCURRENT_CALLS_SQL = f"""
WITH c AS (SELECT DISTINCT call_id, epoch_us(start_datetime) AS s, epoch_us(start_datetime) + duration_sec::BIGINT * 1000000 AS e
           FROM call_records WHERE start_datetime IS NOT NULL AND duration_sec > 0),
     e AS (SELECT s AS moment, 1 AS n FROM c UNION ALL SELECT e, -1 FROM c
           UNION ALL SELECT unnest(generate_series((s // {DAY_MICROS} + 1) * {DAY_MICROS}, e - 1, {DAY_MICROS})), 0 FROM c),
     m AS (SELECT moment, sum(sum(n)) OVER (ORDER BY moment) AS calls FROM e GROUP BY moment),
     r AS (SELECT *, row_number() OVER (PARTITION BY moment // {DAY_MICROS} ORDER BY calls DESC, moment) AS place FROM m)
SELECT CAST(make_timestamp(moment) AS DATE) AS call_date, CAST(calls AS BIGINT) AS peak_calls, make_timestamp(moment) AS peak_at
FROM r WHERE place = 1 AND calls > 0
"""
