"""What was known when: reports as later purchases revise them, and purchases unlike a card's earlier ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendscope.functions.measures import exact_sum, money
from spendscope.functions.parsing import read_decimal
from spendscope.functions.timekeys import utc_date
from spendscope.operators.busy_keys import is_busy
from spendscope.plans.spend import AS_OF_YEAR, ENRICH_CUSTOMER_BASE_SQL, READABLE_AMOUNT_SQL, enrich_customers
from spendscope.sources.files import cut_lineage, read_table

HOUR_MICROS = 3_600_000_000
MIN_EARLIER, FACTOR = 5, 10
# Sums that differ by rounding alone are equal.
ROUNDING = 1e-12


def spend_report_revisions(customers: DataFrame, purchases: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """The mean card total per age band as known at the end of each day on which purchases arrived.

    What a day adds to a band is the amounts that arrived, and the customers whose
    card had no purchase, or no readable amount, before.  So every purchase is
    read once, and only one row per day and band is added up over time.
    """
    arrived = purchases.select("card_id", utc_date("received_at").alias("day"), read_decimal("amount").alias("amount")).where("day is not null")
    daily = cut_lineage(arrived.groupBy("card_id", "day").agg(exact_sum("amount").alias("total")))
    firsts = daily.groupBy("card_id").agg(F.min("day").alias("seen"), F.min(F.when(F.col("total").isNotNull(), F.col("day"))).alias("read"))
    new = lambda first: F.when(F.col("day") == F.col(first), 1).otherwise(0)
    added = cut_lineage(daily.join(firsts, "card_id").select("card_id", "day", "total", new("seen").alias("pairs"), new("read").alias("totals")))

    bands = enrich_customers(customers, as_of_year).groupBy("card_id", "age_group").agg(F.count(F.lit(1)).alias("m"))
    sums = [F.sum(F.col(c) * F.col("m")).alias(c) for c in ("total", "pairs", "totals")]
    changes = cut_lineage(added.join(cut_lineage(bands), "card_id").groupBy("day", "age_group").agg(*sums))

    # Birth years have four digits, which bounds the number of bands.
    found = [row.age_group for row in changes.select("age_group").distinct().collect()]
    every = F.explode(F.array(*[F.lit(band).cast("int") for band in found]).cast("array<int>"))
    days = daily.select("day").distinct().select("day", every.alias("age_group"))
    so_far = Window.partitionBy("age_group").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    known = days.unionByName(changes, allowMissingColumns=True).groupBy("day", "age_group").agg(*[F.sum(c).alias(c) for c in ("total", "pairs", "totals")])
    known = known.select("day", "age_group", *[F.sum(c).over(so_far).alias(c) for c in ("total", "pairs", "totals")])
    return known.where("pairs > 0").select(
        F.col("day").alias("report_date"), "age_group", F.try_divide("total", "totals").alias("average_total"), F.col("pairs").alias("n_pairs")
    )


def run_spend_report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spend report by age band as known at the end of each arrival day."""
    return spend_report_revisions(*(read_table(spark, data_dir, name) for name in ("customer_base", "purchase_transaction")))


def _bought(purchases: DataFrame, hour: Column) -> DataFrame:
    """Purchases of amounts above zero, repeated rows once, dealt out by card and ``hour``.

    Repeated rows have the same card and hour, and are neighbours when an hour's
    purchases are in order.  So one exchange and one sort serve to drop them and to
    look at what came earlier.
    """
    readable = purchases.where(F.col("card_id").isNotNull() & F.col("received_at").isNotNull() & (read_decimal("amount") > 0))
    dealt = readable.select("card_id", "product_id", "date", "amount", "received_at", hour.alias("hour")).repartition("card_id", "hour")
    repeats = Window.partitionBy("card_id", "hour", "at", "product_id", "date", "amount").orderBy("at")
    ordered = dealt.withColumn("at", F.unix_micros("received_at")).withColumn("repeat", F.row_number().over(repeats))
    return ordered.where("repeat = 1").withColumn("amount", read_decimal("amount")).select(
        "card_id", "product_id", "received_at", "amount", "at", "hour",
        # Amounts that fit a decimal are added exactly.
        F.lit(1).alias("n"), money("amount").alias("exact"), F.when(money("amount").isNull(), F.col("amount")).alias("rest"),
    )


def unusual_purchases(purchases: DataFrame, min_earlier: int = MIN_EARLIER, factor: float = FACTOR) -> DataFrame:
    """Purchases of more than ``factor`` times the mean of what the same card bought before.

    A card's purchases are put in order in one task.  Only those of a busy card are
    cut into hours, to be spread over many tasks; each hour begins with the count
    and sums of the hours before.  Purchases received at the same moment are not
    earlier than each other.  Repeated rows count once, and only amounts above zero
    count.
    """
    at = F.unix_micros("received_at")
    busy = is_busy(purchases.where("card_id is not null"), "card_id")
    hour = F.when(busy, at - F.pmod(at, F.lit(HOUR_MICROS)))
    sums = ("n", "exact", "rest")
    earlier_hours = Window.partitionBy("card_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = _bought(purchases.where(busy), hour).groupBy("card_id", "hour").agg(*[F.sum(c).alias(c) for c in sums])
    carried = cut_lineage(hours.select("card_id", "hour", *[F.sum(c).over(earlier_hours).alias(f"{c}_carried") for c in sums]))
    bought = _bought(purchases, hour)
    earlier = Window.partitionBy("card_id", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    within = bought.select("card_id", "product_id", "received_at", "amount", "hour", *[F.sum(c).over(earlier).alias(c) for c in sums])

    known = lambda c: F.coalesce(c, F.lit(0)) + F.coalesce(f"{c}_carried", F.lit(0))
    total = known("exact").cast("double") + known("rest")
    judged = within.join(carried, ["card_id", "hour"], "left").withColumns({"n_earlier": known("n"), "mean_earlier": F.try_divide(total, known("n"))})
    return judged.where((F.col("n_earlier") >= min_earlier) & (F.col("amount") > F.col("mean_earlier") * factor * (1 + ROUNDING))).select(
        "card_id", "product_id", "received_at", "amount", "n_earlier", "mean_earlier"
    )


def run_unusual_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases far above what the same card spent before."""
    return unusual_purchases(read_table(spark, data_dir, "purchase_transaction"))


# Reference SQL (DuckDB) stating what the jobs return.
SPEND_REPORT_REVISIONS_SQL = f"""
WITH p AS (SELECT card_id, CAST(received_at AS DATE) AS day, {READABLE_AMOUNT_SQL} AS amount FROM purchase_transaction),
     t AS (SELECT report_date, card_id, sum(amount) AS total
           FROM (SELECT DISTINCT day AS report_date FROM p) JOIN p ON day <= report_date GROUP BY report_date, card_id)
SELECT report_date, age_group, avg(total) AS average_total, count(*) AS n_pairs
FROM t JOIN ({ENRICH_CUSTOMER_BASE_SQL}) e ON e.card_id = t.card_id GROUP BY report_date, age_group
"""
UNUSUAL_PURCHASES_SQL = f"""
WITH p AS (SELECT card_id, product_id, received_at, {READABLE_AMOUNT_SQL} AS amount
           FROM (SELECT DISTINCT card_id, product_id, date, amount, received_at FROM purchase_transaction) WHERE card_id IS NOT NULL),
     e AS (SELECT *, count(*) OVER w AS n_earlier, avg(amount) OVER w AS mean_earlier FROM p WHERE amount > 0
           WINDOW w AS (PARTITION BY card_id ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT card_id, product_id, received_at, amount, n_earlier, mean_earlier
FROM e WHERE n_earlier >= {MIN_EARLIER} AND amount > {FACTOR} * mean_earlier * (1 + {ROUNDING})
"""
