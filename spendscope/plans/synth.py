"""Repeatable synthetic customer and purchase tables, generated on executors.

Rows come from ``spark.range(n)``; every field is a hash of the seed, a
field tag and the row id, so the same ``n`` and seed give the same rows on
any cluster.  Provinces, forenames and purchase cards are drawn uniformly
over the rows of their source tables (a value listed twice is twice as
likely): each row draws a position over the source's rows, laid out by value,
and the value holding that position is joined in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.operators.generate import (
    LOWER_LETTERS,
    UPPER_ALNUM,
    draw_from,
    random_code,
    random_day,
    random_decimal,
    random_below,
)
from spendscope.plans.spend import AS_OF_YEAR, KEEP_SPACES, spend_reports
from spendscope.sources.files import csv_overwrite_sink, job_folder, read_landed, read_table, table_path

DEFAULT_CUSTOMERS = 1_000_000
DEFAULT_PURCHASES = 5_000_000
DEFAULT_SEED = 42

# Value domains of generated fields.
BIRTHDAY_RANGE = ("1960-01-01", "2009-12-31")
PURCHASE_DAYS = ("2020-06-01", "2020-06-04")
AMOUNT_RANGE = (100.0, 1000.0)
N_PRODUCTS = 999

GENERATED_CUSTOMER = "msisdn string, card_id string, province string, name string, birth_day string"
GENERATED_PURCHASE = "card_id string, product_id int, date string, amount float"


def generate_customers(
    spark: SparkSession, n: int, provinces: DataFrame, forenames: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """``n`` customer rows drawn from the province and forename lists."""
    rows = spark.range(n).withColumnRenamed("id", "_row")
    rows = rows.select(
        "_row",
        random_code(seed, "msisdn", "_row", LOWER_LETTERS, 9, prefix="0").alias("msisdn"),
        random_code(seed, "card", "_row", UPPER_ALNUM, 15).alias("card_id"),
        random_day(seed, "birth", "_row", *BIRTHDAY_RANGE, "dd-MM-yyyy").alias("birth_day"),
    )
    rows = draw_from(spark, rows, "_row", provinces, "province", seed, "province")
    rows = draw_from(
        spark, rows, "_row", forenames.select(F.col("first_forename").alias("name")), "name", seed, "name"
    )
    return rows.select("msisdn", "card_id", "province", "name", "birth_day")


def generate_purchases(spark: SparkSession, n: int, customers: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """``n`` purchase rows for cards drawn over the customer rows."""
    lo, hi = AMOUNT_RANGE
    rows = spark.range(n).withColumnRenamed("id", "_row")
    rows = rows.select(
        "_row",
        random_below(seed, "product", "_row", N_PRODUCTS).cast("int").alias("product_id"),
        random_day(seed, "date", "_row", *PURCHASE_DAYS, "dd/MM/yyyy").alias("date"),
        random_decimal(seed, "amount", "_row", lo, hi, 1).cast("float").alias("amount"),
    )
    rows = draw_from(spark, rows, "_row", customers.select("card_id"), "card_id", seed, "card")
    return rows.select("card_id", "product_id", "date", "amount")


def write_generated_customers(
    spark: SparkSession, n: int, provinces: DataFrame, forenames: DataFrame, out_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate customers, write them as CSV with a header and read them back."""
    csv_overwrite_sink(generate_customers(spark, n, provinces, forenames, seed), out_dir, **KEEP_SPACES)
    return spark.read.options(**KEEP_SPACES).schema(GENERATED_CUSTOMER).csv(out_dir, header=True)


def write_generated_purchases(
    spark: SparkSession, n: int, customers_path: str, out_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate purchases for the customer table at ``customers_path`` (read as text)."""
    customers = read_landed(spark, customers_path)
    csv_overwrite_sink(generate_purchases(spark, n, customers, seed), out_dir, **KEEP_SPACES)
    return spark.read.options(**KEEP_SPACES).schema(GENERATED_PURCHASE).csv(out_dir, header=True)


def run_generate_customer_base(
    spark: SparkSession, data_dir: str, n: int = DEFAULT_CUSTOMERS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """A synthetic customer table of ``n`` rows."""
    out = job_folder(spark, "generated_customers", [data_dir, str(n), str(seed)])
    return write_generated_customers(
        spark,
        n,
        read_table(spark, data_dir, "province_ref"),
        read_table(spark, data_dir, "forename_ref"),
        out,
        seed,
    )


def run_generate_purchase_transactions(
    spark: SparkSession, data_dir: str, n: int = DEFAULT_PURCHASES, seed: int = DEFAULT_SEED
) -> DataFrame:
    """``n`` synthetic purchases for the landed customer cards."""
    out = job_folder(spark, "generated_purchases", [data_dir, str(n), str(seed)])
    return write_generated_purchases(spark, n, table_path(data_dir, "customer_base"), out, seed)


def synthetic_spend_report(
    spark: SparkSession, provinces: DataFrame, forenames: DataFrame, out_dir: str,
    n_customers: int = DEFAULT_CUSTOMERS, n_purchases: int = DEFAULT_PURCHASES, seed: int = DEFAULT_SEED, as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Generate customers and purchases for their cards as CSV, and report the mean spend per age band on them.

    Returns the report with ``n_pairs``, the band's customer rows whose card has a purchase.
    """
    customers, purchases = f"{out_dir}/customers", f"{out_dir}/purchases"
    write_generated_customers(spark, n_customers, provinces, forenames, customers, seed)
    write_generated_purchases(spark, n_purchases, customers, purchases, seed)
    reports = spend_reports(spark, customers, purchases, f"{out_dir}/reports", as_of_year)
    pairs = reports["cube"].groupBy(F.col("age_group").alias("band")).agg(F.sum("n_pairs").alias("n_pairs"))
    return reports["avg_per_age_group"].join(pairs, F.expr("age_group <=> band")).drop("band")


def run_synthetic_spend_report(
    spark: SparkSession, data_dir: str, n: int = DEFAULT_PURCHASES, seed: int = DEFAULT_SEED, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """The spend report by age band on ``n`` generated purchases of a fifth as many generated customers."""
    out = job_folder(spark, "synthetic_spend_report", [data_dir, str(n), str(seed), str(as_of_year)])
    provinces, forenames = (read_table(spark, data_dir, name) for name in ("province_ref", "forename_ref"))
    return synthetic_spend_report(spark, provinces, forenames, out, n // 5, n, seed, as_of_year)
