"""Validation of landed purchase and customer rows.

Each row gets the first failing check as its ``reason`` (null when it
passes).  The purchase validation writes passing and failing rows in one
pass: a single write partitioned by outcome produces both the quarantine
table and the input of the clean table, so the landed file is scanned once.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope.functions.parsing import full_match, is_decimal, read_date, read_decimal
from spendscope.functions.python import python_column
from spendscope.operators.joins import broadcast_if_small
from spendscope.sources.files import job_folder, read_table, spread
from spendscope.sources.schemas import PURCHASE

# Shapes of valid identifiers.
CARD_ID = r"[A-Z0-9]{15}"
MSISDN = r"0[a-z]{9}"
PRODUCT_RANGE = (0, 998)


def _first_failure(checks: list[tuple[str, Column]]) -> Column:
    """The name of the first check whose condition is not true, else null."""
    reason = F.lit(None).cast("string")
    for name, ok in reversed(checks):
        reason = F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)).otherwise(reason)
    return reason


def purchase_reason(df: DataFrame) -> Column:
    """First failing purchase check: card, product, date, then amount."""
    lo, hi = PRODUCT_RANGE
    return _first_failure(
        [
            ("bad_card", full_match("card_id", CARD_ID)),
            ("bad_product", F.col("product_id").between(lo, hi)),
            ("bad_date", read_date("date", "dd/MM/yyyy").isNotNull()),
            ("bad_amount", is_decimal("amount") & F.col("amount").isNotNull()),
        ]
    )


def quarantine_purchases(purchases: DataFrame) -> DataFrame:
    """Purchase rows that fail validation, with the first failing reason."""
    return purchases.withColumn("reason", purchase_reason(purchases)).where(F.col("reason").isNotNull())


def clean_purchases(purchases: DataFrame) -> DataFrame:
    """Passing purchase rows, de-duplicated on all five columns, typed."""
    passing = purchases.where(purchase_reason(purchases).isNull()).dropDuplicates()
    return passing.select(
        "card_id",
        "product_id",
        read_date("date", "dd/MM/yyyy").alias("purchase_date"),
        read_decimal("amount").alias("amount"),
        "received_at",
    )


def validate_purchases(spark: SparkSession, purchases: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Write the quarantine and clean purchase tables under ``out_dir``.

    One scan tags every row and writes it partitioned by outcome; the clean
    table is then de-duplicated from the passing partition.  Both outputs
    replace earlier ones, so a rerun gives the same tables.
    """
    # Every row is checked by several patterns; spread a narrow input first.
    purchases = spread(purchases)
    tagged = purchases.withColumn("reason", purchase_reason(purchases)).withColumn(
        "outcome", F.when(F.col("reason").isNull(), "pass").otherwise("fail")
    )
    tagged.write.mode("overwrite").partitionBy("outcome").parquet(f"{out_dir}/validated")
    schema = T.StructType(
        PURCHASE.fields
        + [T.StructField("reason", T.StringType()), T.StructField("outcome", T.StringType())]
    )
    # Filters on the partition column prune the scan to one outcome folder.
    validated = spark.read.schema(schema).parquet(f"{out_dir}/validated")
    quarantine = validated.where(F.col("outcome") == "fail").drop("outcome")
    passing = validated.where(F.col("outcome") == "pass").drop("outcome", "reason")
    clean = passing.dropDuplicates().select(
        "card_id",
        "product_id",
        read_date("date", "dd/MM/yyyy").alias("purchase_date"),
        read_decimal("amount").alias("amount"),
        "received_at",
    )
    clean.write.mode("overwrite").parquet(f"{out_dir}/clean")
    return {"quarantine": quarantine, "clean": spark.read.parquet(f"{out_dir}/clean")}


def _validated(spark: SparkSession, data_dir: str, job: str) -> dict[str, DataFrame]:
    out = job_folder(spark, job, [data_dir])
    return validate_purchases(spark, read_table(spark, data_dir, "purchase_transaction"), out)


def run_quarantine_purchase_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected purchase rows with their first failing reason."""
    return _validated(spark, data_dir, "purchase_validation")["quarantine"]


def run_clean_purchase_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, de-duplicated purchase rows that pass validation."""
    return _validated(spark, data_dir, "purchase_cleaning")["clean"]


def rejections_by_reason(purchases: DataFrame) -> DataFrame:
    """Rejected purchase rows and distinct cards per first failing reason."""
    tagged = purchases.withColumn("reason", purchase_reason(purchases)).where(F.col("reason").isNotNull())
    per_card = tagged.groupBy("reason", "card_id").agg(F.count(F.lit(1)).alias("n"))
    return per_card.groupBy("reason").agg(F.sum("n").alias("n_rows"), F.count("card_id").alias("n_cards"))


def run_purchase_rejections_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many purchase rows each validation check rejects, with their distinct cards."""
    return rejections_by_reason(read_table(spark, data_dir, "purchase_transaction"))


def quarantine_customers(spark: SparkSession, customers: DataFrame, provinces: DataFrame) -> DataFrame:
    """Customer rows failing phone, card, birthday or province checks.

    Provinces are compared trimmed and case-insensitively with the province
    list, a lookup table broadcast only after its size is checked.
    """
    known = provinces.select(F.lower(F.trim("province")).alias("_p")).distinct().withColumn("_known", F.lit(True))
    keyed = customers.withColumn("_p", F.lower(F.trim("province")))
    joined = keyed.join(broadcast_if_small(known), "_p", "left")
    reason = _first_failure(
        [
            ("bad_msisdn", full_match("msisdn", MSISDN)),
            ("bad_card", full_match("card_id", CARD_ID)),
            ("bad_birth_day", read_date("birth_day", "dd-MM-yyyy").isNotNull()),
            ("bad_province", F.col("_known").isNotNull()),
        ]
    )
    return joined.select(*customers.columns, reason.alias("reason")).where(F.col("reason").isNotNull())


def run_quarantine_customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected customer rows with their first failing reason, written and read back."""
    out = job_folder(spark, "customer_quarantine", [data_dir])
    rejected = quarantine_customers(
        spark, read_table(spark, data_dir, "customer_base"), read_table(spark, data_dir, "province_ref")
    )
    rejected.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def matching_name(names: pd.Series) -> pd.Series:
    """Names without accents, case and surplus spaces, for matching across sources."""

    def plain(name: str) -> str:
        letters = unicodedata.normalize("NFD", name)
        letters = "".join(c for c in letters if unicodedata.category(c) != "Mn").lower()
        return re.sub(" +", " ", letters.strip(" "))

    return names.map(plain, na_action="ignore")


def clean_customers(
    customers: DataFrame, provinces: DataFrame, name_key: Callable[[pd.Series], pd.Series] = matching_name
) -> DataFrame:
    """Valid customer rows, typed and once each, with the listed province and its region.

    ``name_key`` makes the key under which other sources know a name.  Of
    several listed provinces that a spelling matches, the one spelled the
    same wins, then the first.
    """
    listed = provinces.groupBy(F.lower(F.trim("province")).alias("_p")).agg(
        F.array_sort(F.collect_set(F.struct("province", "region"))).alias("_listed")
    )
    valid = customers.where(
        full_match("msisdn", MSISDN) & full_match("card_id", CARD_ID) & read_date("birth_day", "dd-MM-yyyy").isNotNull()
    ).withColumn("_p", F.lower(F.trim("province")))
    same = F.expr("filter(_listed, x -> x.province = trim(customer_province))")
    place = F.coalesce(F.get(same, F.lit(0)), F.get("_listed", F.lit(0)))
    return (
        valid.withColumnRenamed("province", "customer_province")
        .join(broadcast_if_small(listed), "_p")
        .select("msisdn", "card_id", place.alias("_place"), "name", read_date("birth_day", "dd-MM-yyyy").alias("birth_date"))
        .select("msisdn", "card_id", "_place.province", "_place.region", "name", "birth_date")
        .distinct()
        .withColumn("name_key", python_column(name_key, "string", "name"))
    )


def run_clean_customer_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean customer table, written and read back."""
    out = job_folder(spark, "clean_customers", [data_dir])
    clean = clean_customers(read_table(spark, data_dir, "customer_base"), read_table(spark, data_dir, "province_ref"))
    clean.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# Reference SQL (DuckDB) stating what the validation jobs return.
_DECIMAL_TEXT_SQL = "regexp_full_match(trim(amount), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')"
_VALID_DATE_SQL = (
    "(regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(date, '%d/%m/%Y') IS NOT NULL)"
)
PURCHASE_REASON_SQL = f"""CASE
  WHEN card_id IS NULL OR NOT regexp_full_match(card_id, '[A-Z0-9]{{15}}') THEN 'bad_card'
  WHEN product_id IS NULL OR product_id NOT BETWEEN 0 AND 998 THEN 'bad_product'
  WHEN date IS NULL OR NOT coalesce({_VALID_DATE_SQL}, false) THEN 'bad_date'
  WHEN amount IS NULL OR NOT {_DECIMAL_TEXT_SQL} THEN 'bad_amount'
END"""
QUARANTINE_PURCHASE_ROWS_SQL = f"""
SELECT * FROM (SELECT card_id, product_id, date, amount, received_at, {PURCHASE_REASON_SQL} AS reason
               FROM purchase_transaction) WHERE reason IS NOT NULL
"""
CLEAN_PURCHASE_TRANSACTIONS_SQL = f"""
SELECT card_id, product_id, CAST(try_strptime(date, '%d/%m/%Y') AS DATE) AS purchase_date,
       CAST(trim(amount) AS DOUBLE) AS amount, received_at
FROM (SELECT DISTINCT card_id, product_id, date, amount, received_at FROM purchase_transaction
      WHERE {PURCHASE_REASON_SQL} IS NULL)
"""
QUARANTINE_CUSTOMER_ROWS_SQL = """
SELECT * FROM (
  SELECT msisdn, card_id, province, name, birth_day, CASE
    WHEN msisdn IS NULL OR NOT regexp_full_match(msisdn, '0[a-z]{9}') THEN 'bad_msisdn'
    WHEN card_id IS NULL OR NOT regexp_full_match(card_id, '[A-Z0-9]{15}') THEN 'bad_card'
    WHEN birth_day IS NULL OR NOT coalesce(regexp_full_match(birth_day, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
         AND try_strptime(birth_day, '%d-%m-%Y') IS NOT NULL, false) THEN 'bad_birth_day'
    WHEN province IS NULL OR lower(trim(province)) NOT IN (SELECT lower(trim(province)) FROM province_ref)
         THEN 'bad_province'
  END AS reason FROM customer_base
) WHERE reason IS NOT NULL
"""

PURCHASE_REJECTIONS_BY_REASON_SQL = f"""
SELECT reason, count(*) AS n_rows, count(DISTINCT card_id) AS n_cards
FROM (SELECT card_id, {PURCHASE_REASON_SQL} AS reason FROM purchase_transaction)
WHERE reason IS NOT NULL GROUP BY reason
"""
