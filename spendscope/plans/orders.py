"""Order-line totals per customer and per product, and products bought together.

Prices are summed as exact decimals and rounded half away from zero, so the
totals do not depend on the order of addition across partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendscope.functions.measures import exact_sum, round_half_up
from spendscope.operators.tables import top_k
from spendscope.sources.files import cut_lineage, read_table
from spendscope.sources.schemas import ORDER_LINE, bind_schema

TOP_K = 10
# Companions reported for a product, and the products of a customer that are paired in one group.
COMPANIONS = 5
BASKET_BLOCK = 500


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return bind_schema(read_table(spark, data_dir, "customer_orders"), ORDER_LINE)


def total_spent_by_customer(orders: DataFrame) -> DataFrame:
    """Sum of prices per customer, rounded to two places."""
    return orders.groupBy("customerID").agg(round_half_up(exact_sum("price")).alias("total"))


def run_total_spent_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded total per customer in ascending order of total."""
    return total_spent_by_customer(_orders(spark, data_dir)).orderBy("total", "customerID")


def top_customers_by_spend(orders: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` customers with the largest exact totals."""
    totals = (
        orders.groupBy("customerID")
        .agg(exact_sum("price").alias("exact_total"), F.count(F.lit(1)).alias("n_lines"))
        .where(F.col("exact_total").isNotNull())
    )
    ranked = top_k(totals, [F.col("exact_total").desc(), F.col("customerID").asc()], k)
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "customerID",
        round_half_up("exact_total").alias("total"),
        "n_lines",
    )


def run_top_customers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers with the largest order totals."""
    return top_customers_by_spend(_orders(spark, data_dir))


def spend_by_product(orders: DataFrame) -> DataFrame:
    """Total price, lines and distinct customers per product (two-level count)."""
    per_customer = orders.groupBy("productID", "customerID").agg(
        exact_sum("price").alias("s"), F.count(F.lit(1)).alias("n")
    )
    return per_customer.groupBy("productID").agg(
        round_half_up(exact_sum("s")).alias("total"),
        F.sum("n").alias("n_lines"),
        F.count("customerID").alias("n_customers"),
    )


def run_spend_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total price and number of order lines per product."""
    return spend_by_product(_orders(spark, data_dir))


def products_bought_together(orders: DataFrame, k: int = COMPANIONS, block: int = BASKET_BLOCK) -> DataFrame:
    """For each product, the ``k`` others that most of its customers also bought, ties by smaller id.

    Repeated purchases collapse map-side first, so a customer is as large as
    their choice of products.  One with more than ``block`` products is cut into
    blocks, and each two blocks are paired in a group of their own.  Pairs are
    counted map-side before they are shuffled.
    """
    baskets = orders.where("productID is not null and customerID is not null").select("customerID", "productID").distinct()
    baskets = cut_lineage(baskets)
    sizes = baskets.groupBy("customerID").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
    dealt = baskets.join(cut_lineage(sizes), "customerID").withColumn("own", F.pmod(F.xxhash64("productID"), F.col("blocks")))
    left = dealt.select("customerID", F.col("own").alias("i"), F.explode(F.expr("sequence(own, blocks - 1)")).alias("j"),
                        F.col("productID").alias("a"), F.col("own").alias("a_own"))
    right = dealt.select("customerID", F.explode(F.expr("sequence(0L, own)")).alias("i"), F.col("own").alias("j"),
                         F.col("productID").alias("b"), F.col("own").alias("b_own"))
    # Within one block a pair would come up from both sides.
    met = left.join(right, ["customerID", "i", "j"]).where("a_own < b_own or a < b")
    once = met.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.count(F.lit(1)).alias("n_customers"))
    sides = F.explode(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("other_product_id")),
                              F.struct(F.col("b").alias("product_id"), F.col("a").alias("other_product_id"))))
    both = once.select(sides.alias("s"), "n_customers").select("s.*", "n_customers")
    order = Window.partitionBy("product_id").orderBy(F.desc("n_customers"), "other_product_id")
    best = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    buyers = baskets.groupBy(F.col("productID").alias("product_id")).agg(F.count(F.lit(1)).alias("buyers"))
    return best.join(buyers, "product_id").select(
        "product_id", "rank", "other_product_id", "n_customers", (F.col("n_customers") / F.col("buyers")).alias("share")
    )


def run_products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the five others that most of its customers also bought."""
    return products_bought_together(_orders(spark, data_dir))


# Reference SQL (DuckDB over customer_orders) stating what the jobs return.
EXACT_PRICE_SUM_SQL = "sum(CAST(price AS DECIMAL(30,10)))"
TOTAL_SPENT_BY_CUSTOMER_SQL = f"""
SELECT customerID, CAST(round({EXACT_PRICE_SUM_SQL}, 2) AS DOUBLE) AS total
FROM customer_orders GROUP BY customerID
"""
TOP_CUSTOMERS_BY_SPEND_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, customerID, CAST(round(s, 2) AS DOUBLE) AS total, n_lines FROM (
  SELECT customerID, s, n_lines, row_number() OVER (ORDER BY s DESC, customerID) AS rank FROM (
    SELECT customerID, {EXACT_PRICE_SUM_SQL} AS s, count(*) AS n_lines FROM customer_orders GROUP BY customerID
  ) WHERE s IS NOT NULL
) WHERE rank <= 10
"""
SPEND_BY_PRODUCT_SQL = f"""
SELECT productID, CAST(round({EXACT_PRICE_SUM_SQL}, 2) AS DOUBLE) AS total, count(*) AS n_lines,
       count(DISTINCT customerID) AS n_customers
FROM customer_orders GROUP BY productID
"""
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT customerID, productID FROM customer_orders WHERE productID IS NOT NULL AND customerID IS NOT NULL),
     p AS (SELECT x.productID AS product_id, y.productID AS other_product_id, count(*) AS n_customers
           FROM b x JOIN b y ON x.customerID = y.customerID AND x.productID <> y.productID GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY n_customers DESC, other_product_id) AS rank FROM p)
SELECT product_id, CAST(rank AS INTEGER) AS rank, other_product_id, n_customers,
       n_customers / (SELECT count(*) FROM b WHERE productID = product_id) AS share
FROM r WHERE rank <= 5
"""
