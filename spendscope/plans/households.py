"""Customers across cards, phone numbers and calls: who belongs together, and who called before buying."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendscope.functions.parsing import read_day_key
from spendscope.functions.timekeys import utc_date, utc_day_number
from spendscope.operators.busy_keys import is_busy
from spendscope.operators.components import connected_classes
from spendscope.sources.files import cut_lineage, read_table

HOUR_MICROS = 3_600_000_000
# Days after its start within which a call must be loaded to count.
LOAD_DAYS = 3


def customer_households(customers: DataFrame) -> DataFrame:
    """Customers who share a card or a phone number, directly or through others, as one household.

    One row per distinct phone number and card, with the household's smallest
    phone number as its id and its numbers of phones and cards.  Rows without
    a phone number or a card are left out.
    """
    pairs = cut_lineage(customers.select("msisdn", "card_id").dropna().distinct())
    # The prefixes tell phones from cards, and let a phone be the smallest node of every household.
    links = pairs.select(F.concat(F.lit("1"), "msisdn").alias("phone"), F.concat(F.lit("2"), "card_id").alias("card"))
    nodes = cut_lineage(connected_classes(links).withColumn("is_phone", F.col("node").startswith("1")))
    sizes = cut_lineage(nodes.groupBy("class").agg(F.count_if("is_phone").alias("n_phones"), F.count_if(~F.col("is_phone")).alias("n_cards")))
    bare = lambda c: F.expr(f"substring({c}, 2)")
    phones = nodes.where("is_phone").join(sizes, "class").select(
        bare("node").alias("msisdn"), bare("class").alias("household_id"), "n_phones", "n_cards"
    )
    return pairs.join(cut_lineage(phones), "msisdn").select("msisdn", "card_id", "household_id", "n_phones", "n_cards")


def run_customer_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's household, linked by shared cards and phone numbers."""
    return customer_households(read_table(spark, data_dir, "customer_base"))


def last_call_before_purchase(purchases: DataFrame, customers: DataFrame, calls: DataFrame) -> DataFrame:
    """Each purchase with the latest call that started before it from a phone of the card's customers.

    A card's purchases and calls are put in order in one task.  Only those of a
    busy card are cut into hours, to be spread over many tasks; each hour begins
    with the latest call of the hours before.  Of calls that start together the one
    with the larger id counts, so repeated calls change nothing.
    """
    owners = customers.select("msisdn", "card_id").dropna().distinct()
    started = calls.where("start_datetime is not null").select("call_id", "msisdn", F.col("start_datetime").alias("moment"))
    called = cut_lineage(started.join(owners, "msisdn").select("card_id", "moment", "call_id"))
    bought = purchases.select("card_id", "product_id", F.col("received_at").alias("moment"), F.lit(True).alias("bought"))
    events = called.unionByName(bought, allowMissingColumns=True)

    at, call = F.unix_micros("moment"), F.when(F.col("bought").isNull(), F.struct("moment", "call_id"))
    busy = is_busy(events, "card_id")
    hour = F.when(busy, at - F.pmod(at, F.lit(HOUR_MICROS))).alias("hour")
    hours = events.where(busy & F.col("card_id").isNotNull()).groupBy("card_id", hour).agg(F.max(call).alias("call"))
    earlier_hours = Window.partitionBy("card_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = cut_lineage(hours.select("card_id", "hour", F.max("call").over(earlier_hours).alias("carried")).where("carried is not null"))

    # Dealt out before the wider columns that put them in order are added.
    dealt = events.select("*", hour).repartition("card_id", "hour").select("*", at.alias("at"), call.alias("call"))
    # A call that starts at the moment of the purchase isn't earlier.
    earlier = Window.partitionBy("card_id", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    latest = dealt.withColumn("latest", F.max("call").over(earlier)).where("bought").join(carried, ["card_id", "hour"], "left")
    found = F.coalesce("latest", "carried")
    return latest.select(
        "card_id", "product_id", F.col("moment").alias("received_at"), found["call_id"].alias("call_id"), found["moment"].alias("call_start")
    )


def run_last_call_before_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase with the latest earlier call of the same customer."""
    names = ("purchase_transaction", "customer_base", "call_records")
    return last_call_before_purchase(*(read_table(spark, data_dir, name) for name in names))


def _in_time() -> Column:
    """Whether a call was loaded soon enough after its start to count."""
    return F.datediff(read_day_key("par_day"), utc_date("start_datetime")) <= LOAD_DAYS


def _known_at() -> Column:
    """When a call is known: once it has started and its load day has begun."""
    return F.greatest("start_datetime", F.timestamp_seconds(F.unix_date(read_day_key("par_day")).cast("long") * 86_400))


def purchases_after_calls(purchases: DataFrame, customers: DataFrame, calls: DataFrame) -> DataFrame:
    """Purchases received within 24 hours after the start of a call of the same customer, one row per such call.

    ``purchases`` and ``calls`` are both tables or both streams.  As streams, each
    may arrive up to a day out of order: purchases by ``received_at``, calls by
    their load day.  A call is kept until no purchase can follow it, a purchase
    until no call can be loaded that it follows.  Cards are cut into days, so that
    the state of a busy card is spread over many tasks.  Repeated rows give
    repeated results.
    """
    owners = cut_lineage(customers.select("msisdn", "card_id").dropna().distinct())
    bought = purchases.where("card_id is not null and received_at is not null").select(
        "card_id", "product_id", "received_at", utc_day_number("received_at").alias("day")
    )
    day = utc_day_number("start_datetime")
    called = (
        calls.where(_in_time())
        .withColumn("known_at", _known_at())
        .withWatermark("known_at", "1 day")
        .join(owners, "msisdn")
        .select(F.col("card_id").alias("caller"), "call_id", F.col("start_datetime").alias("call_start"), "known_at",
                F.explode(F.array(day, day + 1)).alias("call_day"))
    )
    follows = (
        "card_id = caller and day = call_day and call_start < received_at and received_at <= call_start + interval 24 hours "
        # Both follow from the above; they tell a stream how long to keep its rows.
        f"and received_at <= known_at + interval 24 hours and known_at <= received_at + interval {24 * LOAD_DAYS} hours"
    )
    met = bought.withWatermark("received_at", "1 day").join(called, F.expr(follows))
    return met.select("card_id", "product_id", "received_at", "call_id", "call_start")


def awaiting_matches(arrived: DataFrame) -> DataFrame:
    """The purchases and calls that one arriving later can still match.

    ``arrived`` holds both, each with nulls in the other's columns.  Purchases
    arrive up to a day out of order by ``received_at``, calls by their load day.
    """
    latest = cut_lineage(arrived.agg(F.max("received_at").alias("bought"), F.max(F.when(_in_time(), _known_at())).alias("known")))
    # While nothing of the other kind has arrived, all rows wait for it.
    purchase_waits = F.expr(f"card_id is not null and coalesce(received_at + interval {24 * LOAD_DAYS} hours >= known - interval 1 day, true)")
    call_waits = _in_time() & F.expr("coalesce(start_datetime + interval 24 hours >= bought - interval 1 day, true)")
    waits = F.when(F.col("received_at").isNotNull(), purchase_waits).otherwise(call_waits)
    return arrived.join(F.broadcast(latest), how="cross").where(waits).select(*arrived.columns)


# Reference SQL (DuckDB) stating what the jobs return.
PURCHASES_AFTER_CALLS_SQL = """
SELECT DISTINCT p.card_id, p.product_id, p.received_at, c.call_id, c.start_datetime AS call_start
FROM purchase_transaction p JOIN customer_base b ON b.card_id = p.card_id
JOIN (SELECT *, CAST(CASE WHEN regexp_full_match(par_day, '[0-9]{8}') THEN try_strptime(par_day, '%Y%m%d') END AS DATE) AS loaded
      FROM call_records) c
  ON c.msisdn = b.msisdn AND c.start_datetime < p.received_at AND p.received_at <= c.start_datetime + INTERVAL 24 HOUR
WHERE date_diff('day', CAST(c.start_datetime AS DATE), c.loaded) <= 3
"""
LAST_CALL_BEFORE_PURCHASE_SQL = """
WITH card_calls AS (
    SELECT DISTINCT card_id, start_datetime, call_id FROM call_records JOIN customer_base USING (msisdn)
    WHERE start_datetime IS NOT NULL
), latest AS (
    SELECT m.card_id, m.received_at, max({'s': start_datetime, 'c': call_id}) AS call
    FROM (SELECT DISTINCT card_id, received_at FROM purchase_transaction) m
    JOIN card_calls c ON c.card_id = m.card_id AND c.start_datetime < m.received_at
    GROUP BY m.card_id, m.received_at
)
SELECT p.card_id, p.product_id, p.received_at, call.c AS call_id, call.s AS call_start
FROM purchase_transaction p LEFT JOIN latest l ON l.card_id = p.card_id AND l.received_at = p.received_at
"""
