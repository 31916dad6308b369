"""Spend reports over customer cards and their purchases.

The flagship report averages per-card purchase totals by customer age band
and by province.  Purchases are summed per card first (map-side partial
aggregation absorbs hot cards before the shuffle), the totals are joined to
the customer rows, and the joined pairs are reduced once to a small
``(age_group, province)`` cube from which both reports are rolled up, so the
large join runs once however many reports are written.

A customer without purchases drops out instead of counting as zero, a card
listed on two customer rows counts twice, and an unreadable amount is
skipped.  Ages are calendar-year ages as of ``as_of_year``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.functions.customers import (
    age_from_buddhist_year,
    age_group,
    age_group_label,
    buddhist_year,
    phone_country_code,
)
from spendscope.functions.measures import exact_sum
from spendscope.functions.parsing import read_decimal, read_purchase_date
from spendscope.functions.timekeys import utc_date
from spendscope.operators.joins import broadcast_if_small
from spendscope.operators.quantiles import approx_median, exact_median
from spendscope.operators.tables import min_max_width, range_violations, top_k
from spendscope.sources.files import (
    csv_overwrite_sink,
    cut_lineage,
    job_folder,
    read_landed,
    read_table,
    table_path,
)

AS_OF_YEAR = 2020
# Bands a valid customer falls into; others are reported as violations.
FIRST_BAND, LAST_BAND = 1, 5
N_BUCKETS = 5

# CSV options that keep leading and trailing spaces of text values.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

AGE_GROUP_REPORT = "age_group int, age_group_label string, average_total double"
ENRICHED = (
    "msisdn string, card_id string, province string, name string, "
    "bd_year int, age int, age_group int"
)


# --------------------------------------------------------------------------
# Building blocks
# --------------------------------------------------------------------------


def enrich_customers(customers: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Customer rows with phone rewritten to code 66, Buddhist year, age and band."""
    bd = buddhist_year("birth_day")
    age = age_from_buddhist_year(bd, as_of_year)
    return customers.select(
        phone_country_code("msisdn").alias("msisdn"),
        "card_id",
        "province",
        "name",
        bd.alias("bd_year"),
        age.alias("age"),
        age_group(age).alias("age_group"),
    )


def card_spend_totals(purchases: DataFrame) -> DataFrame:
    """Per non-null card: sum of readable amounts and number of purchase rows."""
    return (
        purchases.where(F.col("card_id").isNotNull())
        .groupBy("card_id")
        .agg(
            exact_sum(read_decimal("amount")).alias("total"),
            F.count(F.lit(1)).alias("n_purchases"),
        )
    )


def customer_card_totals(
    customers: DataFrame, purchases: DataFrame, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Each enriched customer row paired with its card's purchase total."""
    enriched = enrich_customers(customers, as_of_year)
    # With the totals materialised, Spark can split the customer rows of a card that many share.
    totals = cut_lineage(card_spend_totals(purchases).select("card_id", "total"))
    return enriched.join(totals, "card_id").select(
        "msisdn", "card_id", "province", "name", "age", "age_group", "total"
    )


def weighted_card_totals(
    customers: DataFrame, purchases: DataFrame, keys: list[str], as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Card totals weighted by the customer rows of each ``(card, *keys)``.

    Customer rows are counted per card and ``keys`` (columns of the enriched
    customer table) into ``m``; copies of a card collapse map-side, so the
    join meets one row per card and key instead of one per customer row.
    A statistic over the pairs equals the same statistic over these rows
    with weight ``m``.
    """
    counted = enrich_customers(customers, as_of_year).groupBy("card_id", *keys).agg(
        F.count(F.lit(1)).alias("m")
    )
    return counted.join(card_spend_totals(purchases).select("card_id", "total"), "card_id")


def spend_cube(pairs: DataFrame) -> DataFrame:
    """Pairs reduced to sums and counts per ``(age_group, province)``."""
    return pairs.groupBy("age_group", "province").agg(
        F.sum("total").alias("sum_total"),
        F.count("total").alias("n_totals"),
        F.count(F.lit(1)).alias("n_pairs"),
    )


def spend_cube_weighted(enriched: DataFrame, totals: DataFrame) -> DataFrame:
    """The spend cube built without shuffling every customer row to its card.

    Customer rows are first counted per ``(card, band, province)``; map-side
    partial aggregation collapses the copies of a card, so a card held by a
    third of all customer rows enters the join as one row per band and
    province.  Each card total then counts as many times as its rows.
    """
    counted = enriched.groupBy("card_id", "age_group", "province").agg(F.count(F.lit(1)).alias("_m"))
    joined = counted.join(totals.select("card_id", "total"), "card_id")
    return joined.groupBy("age_group", "province").agg(
        F.sum(F.col("total") * F.col("_m")).alias("sum_total"),
        F.sum(F.when(F.col("total").isNotNull(), F.col("_m")).otherwise(F.lit(0))).alias("n_totals"),
        F.sum("_m").alias("n_pairs"),
    )


def _mean(sum_col: str = "sum_total", n_col: str = "n_totals"):
    return F.try_divide(F.sum(sum_col), F.sum(n_col))


def avg_by_age_group(cube: DataFrame) -> DataFrame:
    """Mean card total per age band, labelled."""
    return cube.groupBy("age_group").agg(_mean().alias("average_total")).select(
        "age_group", age_group_label("age_group").alias("age_group_label"), "average_total"
    )


def avg_by_province(cube: DataFrame) -> DataFrame:
    """Mean card total per province as stored."""
    return cube.groupBy("province").agg(_mean().alias("average_total"))


def avg_by_age_group_and_province(cube: DataFrame) -> DataFrame:
    """Mean card total and number of pairs per age band and province."""
    return cube.select(
        "age_group",
        "province",
        F.try_divide("sum_total", "n_totals").alias("average_total"),
        "n_pairs",
    )


# --------------------------------------------------------------------------
# The flagship job: both reports and the validation output, written as CSV
# --------------------------------------------------------------------------


def spend_reports(
    spark: SparkSession,
    customers_path: str,
    purchases_path: str,
    out_dir: str,
    as_of_year: int = AS_OF_YEAR,
) -> dict[str, DataFrame]:
    """Write the age-band and province reports and the age-band violations.

    Both inputs are read as text with a header (CSV folders, or Parquet cast
    to text).  The pairs are reduced once to the spend cube, written to
    ``out_dir/cube``; the two reports are rolled up from it and each written
    as a CSV folder with a header, replacing earlier output, so a rerun after
    a stop replaces everything.  Returns the written outputs read back.
    """
    customers = read_landed(spark, customers_path)
    purchases = read_landed(spark, purchases_path)
    enriched = enrich_customers(customers, as_of_year)
    totals = card_spend_totals(purchases)
    spend_cube_weighted(enriched, totals).write.mode("overwrite").parquet(f"{out_dir}/cube")
    cube = spark.read.parquet(f"{out_dir}/cube")

    by_age = avg_by_age_group(cube).orderBy("age_group").coalesce(1)
    csv_overwrite_sink(by_age, f"{out_dir}/avg_per_age_group", **KEEP_SPACES)
    csv_overwrite_sink(avg_by_province(cube).coalesce(1), f"{out_dir}/avg_per_province", **KEEP_SPACES)
    violations = range_violations(enriched, "age_group", FIRST_BAND, LAST_BAND)
    csv_overwrite_sink(violations, f"{out_dir}/age_band_violations", **KEEP_SPACES)

    def back(name: str, schema: str) -> DataFrame:
        return spark.read.options(**KEEP_SPACES).schema(schema).csv(f"{out_dir}/{name}", header=True)

    return {
        "avg_per_age_group": back("avg_per_age_group", AGE_GROUP_REPORT),
        # From the cube: a CSV cannot tell an empty province from a missing one.
        "avg_per_province": avg_by_province(cube),
        "age_band_violations": back("age_band_violations", ENRICHED),
        "cube": cube,
    }


def _spend_reports_for(spark: SparkSession, data_dir: str, job: str, as_of_year: int) -> dict[str, DataFrame]:
    customers = table_path(data_dir, "customer_base")
    purchases = table_path(data_dir, "purchase_transaction")
    out = job_folder(spark, job, [customers, purchases, str(as_of_year)])
    return spend_reports(spark, customers, purchases, out, as_of_year)


def run_avg_spend_by_age_group(spark: SparkSession, data_dir: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Flagship: mean per-card total by age band, written and read back as CSV."""
    return _spend_reports_for(spark, data_dir, "spend_reports", as_of_year)["avg_per_age_group"]


def run_avg_spend_by_province(spark: SparkSession, data_dir: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Mean per-card total by province; also written as CSV."""
    return _spend_reports_for(spark, data_dir, "spend_reports_by_province", as_of_year)["avg_per_province"]


# --------------------------------------------------------------------------
# Jobs over the same building blocks
# --------------------------------------------------------------------------


def _customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_base")


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchase_transaction")


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_card_totals(_customers(spark, data_dir), _purchases(spark, data_dir))


def _cube(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = enrich_customers(_customers(spark, data_dir))
    return spend_cube_weighted(enriched, card_spend_totals(_purchases(spark, data_dir)))


def run_enrich_customer_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched customer rows, one per input row."""
    return enrich_customers(_customers(spark, data_dir))


def run_card_spend_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total readable amount and row count per card."""
    return card_spend_totals(_purchases(spark, data_dir))


def run_customer_card_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined customer-card table, written once to the shared folder for reuse."""
    out = job_folder(spark, "customer_card_totals", [data_dir, str(AS_OF_YEAR)])
    _pairs(spark, data_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def run_age_band_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched customer rows whose age band lies outside 1 to 5."""
    enriched = enrich_customers(_customers(spark, data_dir))
    return range_violations(enriched, "age_group", FIRST_BAND, LAST_BAND)


def run_customer_age_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Youngest and oldest age and the width of five equal buckets."""
    enriched = enrich_customers(_customers(spark, data_dir))
    return min_max_width(enriched, "age", N_BUCKETS, ("min_age", "max_age", "bucket_width"))


def customer_age_buckets(customers: DataFrame, as_of_year: int = AS_OF_YEAR, n_buckets: int = N_BUCKETS) -> DataFrame:
    """Customer rows per equal-width age bucket over the observed age range.

    The range is one global aggregate (a single row, taken to the driver);
    the bucket counts are then a grouped count with map-side combining.
    """
    ages = enrich_customers(customers, as_of_year).select("age").where(F.col("age").isNotNull())
    lo, hi = ages.agg(F.min("age"), F.max("age")).first()
    if lo is None:
        return ages.select(
            F.lit(None).cast("int").alias("bucket"),
            F.lit(None).cast("int").alias("lo_age"),
            F.lit(None).cast("long").alias("n_rows"),
        ).limit(0)
    width = max((hi - lo) // n_buckets, 1)
    bucket = F.least(F.floor((F.col("age") - lo) / width), F.lit(n_buckets - 1)).cast("int")
    return (
        ages.groupBy(bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("bucket", (F.lit(lo) + F.col("bucket") * width).cast("int").alias("lo_age"), "n_rows")
    )


def run_customer_age_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer counts in five equal-width age buckets."""
    return customer_age_buckets(_customers(spark, data_dir))


def run_avg_spend_by_age_group_and_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean card total and pair count per age band and province."""
    return avg_by_age_group_and_province(_cube(spark, data_dir))


def run_customer_count_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows and distinct cards per age band, labelled."""
    enriched = enrich_customers(_customers(spark, data_dir))
    per_card = enriched.groupBy("age_group", "card_id").agg(F.count(F.lit(1)).alias("n"))
    return per_card.groupBy("age_group").agg(
        F.sum("n").alias("n_rows"), F.count("card_id").alias("n_cards")
    ).select(
        "age_group", age_group_label("age_group").alias("age_group_label"), "n_rows", "n_cards"
    )


def top_cards_by_spend(customers: DataFrame, purchases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cards with the largest totals and their smallest province.

    The top-k is taken before touching the customers; only those ``k`` card
    ids (a size fixed by ``k``) are broadcast to look up provinces.
    """
    totals = card_spend_totals(purchases).where(F.col("total").isNotNull())
    top = top_k(totals, [F.col("total").desc(), F.col("card_id").asc()], k)
    provinces = (
        customers.join(F.broadcast(top.select("card_id")), "card_id", "left_semi")
        .groupBy("card_id")
        .agg(F.min("province").alias("province"))
    )
    return top.join(provinces, "card_id", "left").select(
        F.col("rank").cast("int").alias("rank"), "card_id", "total", "province"
    )


def run_top_cards_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten cards with the largest purchase totals."""
    return top_cards_by_spend(_customers(spark, data_dir), _purchases(spark, data_dir))


def spend_median_by_age_group(customers: DataFrame, purchases: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Exact median of the pairs' card totals per age band.

    Customer rows are counted per ``(card, band)`` and each card total is
    weighted by that count, so the median never needs one row per pair and
    a card's copies never shuffle as many rows.
    """
    weighted = weighted_card_totals(customers, purchases, ["age_group"], as_of_year)
    return exact_median(weighted, ["age_group"], "total", "median_total", "n_pairs", weight="m")


def run_spend_median_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median card total per age band, without gathering a band in one task."""
    return spend_median_by_age_group(_customers(spark, data_dir), _purchases(spark, data_dir))


def run_approx_median_card_total_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median card total per age band, within 1% of the band in rank.

    Works on card totals weighted by their customer-row counts per band, so
    the pairs never need one row each.
    """
    weighted = weighted_card_totals(_customers(spark, data_dir), _purchases(spark, data_dir), ["age_group"])
    return approx_median(weighted, ["age_group"], "total", "approx_median", "n_pairs", weight="m")


def run_approx_distinct_cards_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct cards per province (1% standard error)."""
    return _customers(spark, data_dir).groupBy("province").agg(
        F.approx_count_distinct("card_id", 0.01).alias("approx_cards")
    )


def weighted_line(rows: DataFrame, x: str, y: str, weight: str) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` over rows standing for ``weight`` rows each.

    Two passes keep it stable: the weighted means first (one row to the
    driver), then the centred sums of squares and products.  The slope,
    intercept and r2 are null when ``x`` does not vary; r2 is 1 when ``y``
    does not vary.
    """
    used = rows.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    w = F.col(weight).cast("double")
    n, mx, my = used.agg(
        F.sum(weight), F.sum(w * F.col(x)) / F.sum(w), F.sum(w * F.col(y)) / F.sum(w)
    ).first()
    if not n:
        return used.sparkSession.createDataFrame(
            [(None, None, None, 0)], "slope double, intercept double, r2 double, n_pairs long"
        )
    dx, dy = F.col(x) - F.lit(mx), F.col(y) - F.lit(my)
    sums = used.agg(
        F.sum(w * dx * dx).alias("sxx"), F.sum(w * dx * dy).alias("sxy"), F.sum(w * dy * dy).alias("syy")
    )
    slope = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx"))
    r2 = F.when(F.col("sxx") > 0, F.when(F.col("syy") > 0, F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy"))).otherwise(1.0))
    return sums.select(
        slope.alias("slope"),
        (F.lit(my) - slope * F.lit(mx)).alias("intercept"),
        r2.alias("r2"),
        F.lit(n).cast("long").alias("n_pairs"),
    )


def spend_age_regression(customers: DataFrame, purchases: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Least-squares line of card total against age over the customer-card pairs.

    Customer rows are counted per ``(card, age)`` and each card total is
    weighted by that count, so the pairs never need one row each.  Both
    passes over them read the joined rows from the checkpoint folder.
    """
    weighted = cut_lineage(weighted_card_totals(customers, purchases, ["age"], as_of_year))
    return weighted_line(weighted, "age", "total", "m")


def run_spend_age_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of card total against age over the pairs."""
    return spend_age_regression(_customers(spark, data_dir), _purchases(spark, data_dir))


def customers_without_purchases(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Customer cards with no purchase row, with row counts and a province.

    Both sides are reduced per card before the anti join, so copies of a
    card never travel as many rows.
    """
    bought = purchases.select("card_id").where(F.col("card_id").isNotNull()).distinct()
    per_card = customers.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("province").alias("province")
    )
    return per_card.join(bought, "card_id", "left_anti")


def run_customers_without_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer cards that the spend reports drop for lack of purchases."""
    return customers_without_purchases(_customers(spark, data_dir), _purchases(spark, data_dir))


def orphan_purchases(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Purchase cards no customer holds, aggregated before the anti join."""
    known = customers.select("card_id").distinct()
    return card_spend_totals(purchases).join(known, "card_id", "left_anti").select(
        "card_id", "n_purchases", "total"
    )


def run_orphan_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase cards unknown to the customer table."""
    return orphan_purchases(_customers(spark, data_dir), _purchases(spark, data_dir))


def daily_spend_by_province(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Amount and purchase count per purchase day and customer province.

    Purchases are first reduced per ``(card, day)`` and customer rows counted
    per ``(card, province)``, so neither a hot card's purchases nor its
    copied customer rows travel as many rows; each card-day sum then counts
    once per customer row of the card.
    """
    per_card_day = (
        purchases.where(F.col("card_id").isNotNull())
        .groupBy("card_id", read_purchase_date("date").alias("purchase_date"))
        .agg(F.sum(read_decimal("amount")).alias("s"), F.count(F.lit(1)).alias("n"))
    )
    per_card_province = customers.groupBy("card_id", "province").agg(F.count(F.lit(1)).alias("m"))
    return (
        per_card_day.join(per_card_province, "card_id")
        .groupBy("purchase_date", "province")
        .agg(
            F.sum(F.col("s") * F.col("m")).alias("total_amount"),
            F.sum(F.col("n") * F.col("m")).alias("n_purchases"),
        )
    )


def run_daily_spend_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase amount and count per day and province."""
    return daily_spend_by_province(_customers(spark, data_dir), _purchases(spark, data_dir))


def run_duplicate_card_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card ids on more than one customer row, with row and phone counts."""
    per_phone = _customers(spark, data_dir).groupBy("card_id", "msisdn").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_phone.groupBy("card_id")
        .agg(F.sum("n").alias("n_rows"), F.count("msisdn").alias("n_msisdn"))
        .where(F.col("n_rows") > 1)
    )


def run_purchase_spend_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase count, amount and distinct cards per product."""
    per_card = _purchases(spark, data_dir).groupBy("product_id", "card_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(read_decimal("amount")).alias("s")
    )
    return per_card.groupBy("product_id").agg(
        F.sum("n").alias("n_purchases"),
        F.sum("s").alias("total_amount"),
        F.count("card_id").alias("n_cards"),
    )


def run_late_purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per purchase day and how many arrived a day or more later."""
    p = _purchases(spark, data_dir).select(
        read_purchase_date("date").alias("purchase_date"), "received_at"
    ).where(F.col("purchase_date").isNotNull())
    lag = F.datediff(utc_date("received_at"), F.col("purchase_date"))
    return p.groupBy("purchase_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(lag >= 1, 1)).alias("n_late"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


SAMPLE_SEED = 20200601


def run_sample_purchases(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = SAMPLE_SEED) -> DataFrame:
    """Each purchase row kept independently with probability ``fraction``."""
    return _purchases(spark, data_dir).sample(withReplacement=False, fraction=fraction, seed=seed)


def province_regions(provinces: DataFrame) -> DataFrame:
    """Province list keyed by its trimmed, lower-cased name."""
    return provinces.select(
        F.lower(F.trim("province")).alias("_province_key"), "region"
    ).dropDuplicates(["_province_key"])


def spend_by_region(cube: DataFrame, provinces: DataFrame) -> DataFrame:
    """Mean card total and pair count per region of the province list.

    Stored provinces are matched to the list trimmed and case-insensitively,
    so ``' Paqu'`` and ``'PAQU'`` count for Paqu's region; provinces the list
    lacks (and null) form a null region.  The join runs on the small spend
    cube, never on the pairs; the province list is broadcast after its size
    is checked.
    """
    keyed = cube.withColumn("_province_key", F.lower(F.trim("province")))
    joined = keyed.join(broadcast_if_small(province_regions(provinces)), "_province_key", "left")
    return joined.groupBy("region").agg(
        F.sum("n_pairs").alias("n_pairs"), _mean().alias("average_total")
    )


def run_spend_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean per-card total per region, dirty province spellings included."""
    return spend_by_region(_cube(spark, data_dir), read_table(spark, data_dir, "province_ref"))


def run_purchase_arrival_lag_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rows per whole day between purchase date and arrival (UTC)."""
    p = _purchases(spark, data_dir).select(
        F.datediff(utc_date("received_at"), read_purchase_date("date")).alias("lag_days")
    ).where(F.col("lag_days").isNotNull())
    return p.groupBy("lag_days").agg(F.count(F.lit(1)).alias("n_rows"))


# Number of spend segments and the seed that makes the clustering repeatable.
N_SEGMENTS = 4
SEGMENT_SEED = 7


def spend_segments(
    customers: DataFrame, purchases: DataFrame, k: int = N_SEGMENTS, seed: int = SEGMENT_SEED,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Cluster customer cards into ``k`` spend segments on age and card total.

    Customer rows are counted per ``(card, province, age)`` and clustered
    with that count as the point's weight, so copies of a card are one
    weighted point.  Features are standardised so age and money weigh alike;
    k-means runs on Spark ML over the distributed points (no collection).
    Returns each card, province and age with its total, segment, and the
    segment's weighted mean age, mean total and size in customer rows.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    points = weighted_card_totals(customers, purchases, ["province", "age"], as_of_year)
    usable = cut_lineage(
        points.where(F.col("age").isNotNull() & F.col("total").isNotNull()).withColumn("m", F.col("m").cast("double"))
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["age", "total"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(featuresCol="_features", predictionCol="segment", weightCol="m", k=k, seed=seed, maxIter=30),
        ]
    )
    model = pipeline.fit(usable)
    assigned = model.transform(usable).select(
        "card_id", "province", "age", "total", "m", F.col("segment").cast("int")
    )
    centres = assigned.groupBy("segment").agg(
        (F.sum(F.col("age") * F.col("m")) / F.sum("m")).alias("segment_mean_age"),
        (F.sum(F.col("total") * F.col("m")) / F.sum("m")).alias("segment_mean_total"),
        F.sum("m").cast("long").alias("segment_size"),
    )
    return assigned.join(F.broadcast(centres), "segment").select(
        "card_id", "province", "age", "total", "segment", "segment_mean_age", "segment_mean_total", "segment_size"
    )


def run_spend_segments_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend segments of customer cards by age and total spend."""
    return spend_segments(_customers(spark, data_dir), _purchases(spark, data_dir))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their own names)
# stating what the spend jobs return; the tests compare the jobs with it.
# --------------------------------------------------------------------------

READABLE_AMOUNT_SQL = (
    "CASE WHEN regexp_full_match(trim(amount), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
    "THEN CAST(trim(amount) AS DOUBLE) END"
)
BIRTH_YEAR_SQL = (
    "year(CASE WHEN regexp_full_match(birth_day, '[0-9]{2}-[0-9]{2}-[0-9]{4}') "
    "THEN try_strptime(birth_day, '%d-%m-%Y') END)"
)
PURCHASE_DATE_SQL = (
    "CAST(CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') "
    "THEN try_strptime(date, '%d/%m/%Y') END AS DATE)"
)
AGE_GROUP_LABEL_SQL = (
    "CAST(age_group * 10 AS VARCHAR) || ' - ' || "
    "CAST(CASE WHEN age_group = 5 THEN 60 ELSE age_group * 10 + 9 END AS VARCHAR)"
)

ENRICH_CUSTOMER_BASE_SQL = f"""
SELECT CASE WHEN strpos(msisdn, '0') > 0
            THEN substr(msisdn, 1, strpos(msisdn, '0') - 1) || '66' || substr(msisdn, strpos(msisdn, '0') + 1)
            ELSE msisdn END AS msisdn,
       card_id, province, name,
       CAST(birth_year + 543 AS INTEGER) AS bd_year,
       CAST(2020 - birth_year AS INTEGER) AS age,
       CAST(CASE WHEN 2020 - birth_year = 60 THEN 5 ELSE floor((2020 - birth_year) / 10.0) END AS INTEGER) AS age_group
FROM (SELECT *, {BIRTH_YEAR_SQL} AS birth_year FROM customer_base)
"""

CARD_SPEND_TOTALS_SQL = f"""
SELECT card_id, sum({READABLE_AMOUNT_SQL}) AS total, count(*) AS n_purchases
FROM purchase_transaction WHERE card_id IS NOT NULL GROUP BY card_id
"""

CUSTOMER_CARD_TOTALS_SQL = f"""
SELECT e.msisdn, e.card_id, e.province, e.name, e.age, e.age_group, t.total
FROM ({ENRICH_CUSTOMER_BASE_SQL}) e JOIN ({CARD_SPEND_TOTALS_SQL}) t ON e.card_id = t.card_id
"""

AVG_SPEND_BY_AGE_GROUP_SQL = f"""
SELECT age_group, {AGE_GROUP_LABEL_SQL} AS age_group_label, avg(total) AS average_total
FROM ({CUSTOMER_CARD_TOTALS_SQL}) GROUP BY age_group
"""

AVG_SPEND_BY_PROVINCE_SQL = f"""
SELECT province, avg(total) AS average_total FROM ({CUSTOMER_CARD_TOTALS_SQL}) GROUP BY province
"""

AGE_BAND_VIOLATIONS_SQL = f"""
SELECT * FROM ({ENRICH_CUSTOMER_BASE_SQL}) WHERE age_group < 1 OR age_group > 5
"""

CUSTOMER_AGE_RANGE_SQL = f"""
SELECT min(age) AS min_age, max(age) AS max_age,
       CAST(floor((max(age) - min(age)) / 5) AS INTEGER) AS bucket_width
FROM ({ENRICH_CUSTOMER_BASE_SQL})
"""

CUSTOMER_AGE_BUCKETS_SQL = f"""
WITH a AS (SELECT age FROM ({ENRICH_CUSTOMER_BASE_SQL}) WHERE age IS NOT NULL),
     s AS (SELECT min(age) AS lo, greatest(CAST(floor((max(age) - min(age)) / 5) AS INTEGER), 1) AS w FROM a),
     b AS (SELECT CAST(least(floor((age - lo) / w), 4) AS INTEGER) AS bucket, lo, w FROM a, s)
SELECT bucket, CAST(lo + bucket * w AS INTEGER) AS lo_age, count(*) AS n_rows FROM b GROUP BY bucket, lo, w
"""

AVG_SPEND_BY_AGE_GROUP_AND_PROVINCE_SQL = f"""
SELECT age_group, province, avg(total) AS average_total, count(*) AS n_pairs
FROM ({CUSTOMER_CARD_TOTALS_SQL}) GROUP BY age_group, province
"""

CUSTOMER_COUNT_BY_AGE_GROUP_SQL = f"""
SELECT age_group, {AGE_GROUP_LABEL_SQL} AS age_group_label, count(*) AS n_rows, count(DISTINCT card_id) AS n_cards
FROM ({ENRICH_CUSTOMER_BASE_SQL}) GROUP BY age_group
"""

TOP_CARDS_BY_SPEND_SQL = f"""
WITH r AS (SELECT card_id, total, row_number() OVER (ORDER BY total DESC, card_id) AS rank
           FROM ({CARD_SPEND_TOTALS_SQL}) WHERE total IS NOT NULL)
SELECT CAST(rank AS INTEGER) AS rank, card_id, total,
       (SELECT min(c.province) FROM customer_base c WHERE c.card_id = r.card_id) AS province
FROM r WHERE rank <= 10
"""

SPEND_MEDIAN_BY_AGE_GROUP_SQL = f"""
SELECT age_group, median(total) AS median_total, count(*) AS n_pairs
FROM ({CUSTOMER_CARD_TOTALS_SQL}) GROUP BY age_group
"""

SPEND_AGE_REGRESSION_SQL = f"""
SELECT regr_slope(total, age) AS slope, regr_intercept(total, age) AS intercept,
       regr_r2(total, age) AS r2, count(*) AS n_pairs
FROM ({CUSTOMER_CARD_TOTALS_SQL}) WHERE age IS NOT NULL AND total IS NOT NULL
"""

CUSTOMERS_WITHOUT_PURCHASES_SQL = """
SELECT card_id, count(*) AS n_rows, min(province) AS province FROM customer_base c
WHERE NOT EXISTS (SELECT 1 FROM purchase_transaction p WHERE p.card_id = c.card_id)
GROUP BY card_id
"""

ORPHAN_PURCHASES_SQL = f"""
SELECT card_id, n_purchases, total FROM ({CARD_SPEND_TOTALS_SQL}) t
WHERE NOT EXISTS (SELECT 1 FROM customer_base c WHERE c.card_id = t.card_id)
"""

DAILY_SPEND_BY_PROVINCE_SQL = f"""
SELECT {PURCHASE_DATE_SQL} AS purchase_date, c.province,
       sum({READABLE_AMOUNT_SQL}) AS total_amount, count(*) AS n_purchases
FROM purchase_transaction p JOIN customer_base c ON p.card_id = c.card_id
GROUP BY ALL
"""

DUPLICATE_CARD_IDS_SQL = """
SELECT card_id, count(*) AS n_rows, count(DISTINCT msisdn) AS n_msisdn
FROM customer_base GROUP BY card_id HAVING count(*) > 1
"""

PURCHASE_SPEND_BY_PRODUCT_SQL = f"""
SELECT product_id, count(*) AS n_purchases, sum({READABLE_AMOUNT_SQL}) AS total_amount,
       count(DISTINCT card_id) AS n_cards
FROM purchase_transaction GROUP BY product_id
"""

LATE_PURCHASE_COUNTS_SQL = f"""
WITH p AS (SELECT {PURCHASE_DATE_SQL} AS purchase_date,
                  date_diff('day', {PURCHASE_DATE_SQL}, CAST(timezone('UTC', received_at) AS DATE)) AS lag
           FROM purchase_transaction)
SELECT purchase_date, count(*) AS n_rows, count(*) FILTER (WHERE lag >= 1) AS n_late,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM p WHERE purchase_date IS NOT NULL GROUP BY purchase_date
"""

SPEND_BY_REGION_SQL = f"""
SELECT r.region, count(*) AS n_pairs, avg(p.total) AS average_total
FROM ({CUSTOMER_CARD_TOTALS_SQL}) p
LEFT JOIN (SELECT lower(trim(province)) AS k, min(region) AS region FROM province_ref GROUP BY 1) r
  ON lower(trim(p.province)) = r.k
GROUP BY r.region
"""

PURCHASE_ARRIVAL_LAG_HISTOGRAM_SQL = f"""
SELECT lag_days, count(*) AS n_rows FROM (
  SELECT CAST(date_diff('day', {PURCHASE_DATE_SQL}, CAST(timezone('UTC', received_at) AS DATE)) AS INTEGER) AS lag_days
  FROM purchase_transaction
) WHERE lag_days IS NOT NULL GROUP BY lag_days
"""
