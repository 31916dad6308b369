"""Member feeds: one loading recipe over many feeds, type inference, overlap.

Feeds arrive as text.  The loader applies the same filter, projection and
ordered derivations to every feed and unions the results, keeping
duplicates.  Integer text is read strictly (sign and digits, 32-bit range).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.functions.parsing import DECIMAL_NUMBER, INTEGER_NUMBER, full_match, read_int
from spendscope.operators.tables import load_tables
from spendscope.sources.files import read_landed, table_path

# Offsets the loader adds to the integer total and age.
TOTAL_OFFSET = 1000
AGE_OFFSET = 200
AGE_LIMIT = 50


def load_member_feeds(feeds: Sequence[DataFrame]) -> DataFrame:
    """Members under 50 from every feed with total + 1000 and new = age + 200."""
    return load_tables(
        feeds,
        read_int("age") < AGE_LIMIT,
        ["name", "age", "total"],
        [
            # A total too near the integer limit has no shifted value.
            ("total", F.try_add(read_int("total"), F.lit(TOTAL_OFFSET))),
            ("new", read_int("age") + AGE_OFFSET),
        ],
    )


def run_load_member_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loading recipe over both member feeds, read as text."""
    feeds = [read_landed(spark, table_path(data_dir, n)) for n in ("member_feed_a", "member_feed_b")]
    return load_member_feeds(feeds)


def infer_types(df: DataFrame) -> DataFrame:
    """Infer a type for every column as a CSV reader with inference would.

    One aggregation pass over the table computes, per column, whether every
    non-empty value is an int, a bigint, a decimal number or a boolean; the
    per-column flags are then turned into rows in table order.
    """
    flags = []
    for i, name in enumerate(df.columns):
        c = F.col(name).cast("string")
        present = c.isNotNull() & (c != "")
        checks = {
            "int": full_match(c, INTEGER_NUMBER) & c.try_cast("int").isNotNull(),
            "bigint": full_match(c, INTEGER_NUMBER) & c.try_cast("long").isNotNull(),
            "double": full_match(c, DECIMAL_NUMBER),
            "boolean": F.lower(c).isin("true", "false"),
        }
        for kind, ok in checks.items():
            flags.append(F.bool_and(F.when(present, ok)).alias(f"{i}_{kind}"))
    row = df.agg(*flags)
    entries = []
    for i, name in enumerate(df.columns):
        kind = F.lit("string")
        for k in ("boolean", "double", "bigint", "int"):
            kind = F.when(F.coalesce(F.col(f"{i}_{k}"), F.lit(False)), F.lit(k)).otherwise(kind)
        entries.append(F.struct(F.lit(i).alias("pos"), F.lit(name).alias("column_name"), kind.alias("inferred_type")))
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.column_name", "e.inferred_type")


def run_infer_member_feed_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred type of each column of the first member feed."""
    return infer_types(read_landed(spark, table_path(data_dir, "member_feed_a")))


def member_feed_overlap(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct ids only in ``a``, only in ``b``, in both, and in both with an equal row."""
    ids_a = a.select("id").distinct().withColumn("in_a", F.lit(1))
    ids_b = b.select("id").distinct().withColumn("in_b", F.lit(1))
    cols = ["id", "name", "age", "total"]
    rows_a = a.select(*cols).distinct()
    rows_b = b.select(*cols).distinct()
    same = (
        rows_a.join(rows_b, [rows_a[c].eqNullSafe(rows_b[c]) for c in cols], "inner")
        .select(rows_a["id"])
        .distinct()
        .withColumn("same", F.lit(1))
    )
    ids = ids_a.join(ids_b, "id", "full_outer").join(same, "id", "left")
    return ids.agg(
        F.count(F.when(F.col("in_a").isNotNull() & F.col("in_b").isNull(), 1)).alias("n_a_only"),
        F.count(F.when(F.col("in_a").isNull() & F.col("in_b").isNotNull(), 1)).alias("n_b_only"),
        F.count(F.when(F.col("in_a").isNotNull() & F.col("in_b").isNotNull(), 1)).alias("n_both"),
        F.count(F.when(F.col("same").isNotNull(), 1)).alias("n_both_same"),
    )


def run_member_feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many member ids appear in one feed, the other, or both."""
    a = read_landed(spark, table_path(data_dir, "member_feed_a"))
    b = read_landed(spark, table_path(data_dir, "member_feed_b"))
    return member_feed_overlap(a, b)


# Reference SQL (DuckDB over the member feeds) stating what the jobs return.
def _int_value_sql(column: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({column}), '[+-]?[0-9]+') "
        f"THEN TRY_CAST(trim({column}) AS INTEGER) END"
    )


def _recipe_sql(feed: str) -> str:
    return (
        f"SELECT name, age, {_int_value_sql('total')} + 1000 AS total, {_int_value_sql('age')} + 200 AS new "
        f"FROM {feed} WHERE {_int_value_sql('age')} < 50"
    )


LOAD_MEMBER_FEEDS_SQL = f"{_recipe_sql('member_feed_a')}\nUNION ALL\n{_recipe_sql('member_feed_b')}"


def _inferred_type_sql(pos: int, column: str) -> str:
    v = f"CAST({column} AS VARCHAR)"
    present = f"{v} IS NOT NULL AND {v} <> ''"
    return f"""
SELECT {pos} AS pos, '{column}' AS column_name, CASE
  WHEN count(*) FILTER (WHERE {present}) = 0 THEN 'string'
  WHEN bool_and(regexp_full_match({v}, '[+-]?[0-9]+') AND TRY_CAST({v} AS INTEGER) IS NOT NULL) FILTER (WHERE {present}) THEN 'int'
  WHEN bool_and(regexp_full_match({v}, '[+-]?[0-9]+') AND TRY_CAST({v} AS BIGINT) IS NOT NULL) FILTER (WHERE {present}) THEN 'bigint'
  WHEN bool_and(regexp_full_match({v}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')) FILTER (WHERE {present}) THEN 'double'
  WHEN bool_and(lower({v}) IN ('true', 'false')) FILTER (WHERE {present}) THEN 'boolean'
  ELSE 'string' END AS inferred_type
FROM member_feed_a"""


INFER_MEMBER_FEED_TYPES_SQL = (
    "SELECT column_name, inferred_type FROM ("
    + "\nUNION ALL\n".join(_inferred_type_sql(i, c) for i, c in enumerate(["id", "name", "age", "total"]))
    + ") ORDER BY pos"
)

MEMBER_FEED_OVERLAP_SQL = """
WITH a AS (SELECT DISTINCT id FROM member_feed_a), b AS (SELECT DISTINCT id FROM member_feed_b),
     same AS (SELECT DISTINCT x.id FROM member_feed_a x JOIN member_feed_b y
              ON x.id IS NOT DISTINCT FROM y.id AND x.name IS NOT DISTINCT FROM y.name
             AND x.age IS NOT DISTINCT FROM y.age AND x.total IS NOT DISTINCT FROM y.total)
SELECT (SELECT count(*) FROM a WHERE id NOT IN (SELECT id FROM b)) AS n_a_only,
       (SELECT count(*) FROM b WHERE id NOT IN (SELECT id FROM a)) AS n_b_only,
       (SELECT count(*) FROM a WHERE id IN (SELECT id FROM b)) AS n_both,
       (SELECT count(*) FROM same) AS n_both_same
"""
