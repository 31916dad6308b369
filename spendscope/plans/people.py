"""Reports over the people table: ages, friend counts and SQL views.

Means of integer friend counts are rounded half away from zero from the
exact integer sum and count, so the rounded value never depends on the order
in which Spark adds partial sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.functions.customers import age_group
from spendscope.functions.measures import exact_mean_rounded
from spendscope.sources.files import read_table, sql_over_view
from spendscope.sources.schemas import PERSON, bind_schema

PEOPLE_VIEW = "people"
TEENAGERS_SQL = "SELECT id, name, age, friends FROM people WHERE age >= 13 AND age <= 19"


def _people(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "people")


def teenagers(spark: SparkSession, people: DataFrame) -> DataFrame:
    """People aged 13 to 19, answered in SQL over a session view of the table."""
    return sql_over_view(spark, people, PEOPLE_VIEW, TEENAGERS_SQL)


def run_teenagers(spark: SparkSession, data_dir: str) -> DataFrame:
    """People aged 13 to 19 inclusive, through SQL."""
    return teenagers(spark, _people(spark, data_dir))


def friends_by_age(people: DataFrame) -> DataFrame:
    """Mean friends per age, rounded to two places half away from zero."""
    return people.groupBy("age").agg(
        exact_mean_rounded(F.sum("friends"), F.count("friends")).alias("friends_avg")
    )


def run_friends_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean number of friends for each age."""
    return friends_by_age(_people(spark, data_dir))


def run_people_count_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per age value."""
    return _people(spark, data_dir).groupBy("age").count()


def run_people_count_under_50(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per value of the predicate ``age < 50`` (true, false or null)."""
    return _people(spark, data_dir).groupBy((F.col("age") < 50).alias("under_50")).count()


def young_people_friends_plus_1000(people: DataFrame, condition: str | None = None) -> DataFrame:
    """People under 21 with friends shifted by 1000.

    ``condition`` may be SQL text such as ``'age < 21'``; by default the same
    predicate is given as a column expression.
    """
    kept = people.where(condition) if condition is not None else people.where(F.col("age") < 21)
    return kept.select("id", "age", (F.col("friends") + 1000).alias("friends_plus_1000"))


def run_young_people_friends_plus_1000(spark: SparkSession, data_dir: str) -> DataFrame:
    """People younger than 21 with friends plus 1000."""
    return young_people_friends_plus_1000(_people(spark, data_dir))


def people_schema_check(people: DataFrame) -> DataFrame:
    """Bind the table to the person record type, then count its rows.

    The binding fails at plan time, before any row is read, on a missing
    field or a type that does not fit.
    """
    bound = bind_schema(people, PERSON)
    return bound.agg(F.count(F.lit(1)).alias("n_rows"))


def run_people_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of the people table after checking its record type."""
    return people_schema_check(_people(spark, data_dir))


def friends_by_age_group(people: DataFrame) -> DataFrame:
    """People and rounded mean friends per ten-year band (60 joins band 5)."""
    return people.groupBy(age_group("age").alias("age_group")).agg(
        F.count(F.lit(1)).alias("n_people"),
        exact_mean_rounded(F.sum("friends"), F.count("friends")).alias("friends_avg"),
    )


def run_friends_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """People and mean friends per age band."""
    return friends_by_age_group(_people(spark, data_dir))


def run_distinct_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct people row once; copies are collapsed map-side first."""
    return _people(spark, data_dir).distinct()


# Reference SQL (DuckDB over the people table) stating what the jobs return.
ROUNDED_MEAN_FRIENDS_SQL = (
    "CASE WHEN count(friends) = 0 THEN NULL ELSE "
    "(CASE WHEN sum(friends) < 0 THEN -1 ELSE 1 END) "
    "* floor((200 * abs(sum(friends)) + count(friends)) / (2 * count(friends))) / 100.0 END"
)
TEENAGERS_CHECK_SQL = "SELECT id, name, age, friends FROM people WHERE age BETWEEN 13 AND 19"
FRIENDS_BY_AGE_SQL = f"SELECT age, {ROUNDED_MEAN_FRIENDS_SQL} AS friends_avg FROM people GROUP BY age"
PEOPLE_COUNT_BY_AGE_SQL = "SELECT age, count(*) AS count FROM people GROUP BY age"
PEOPLE_COUNT_UNDER_50_SQL = "SELECT age < 50 AS under_50, count(*) AS count FROM people GROUP BY 1"
YOUNG_PEOPLE_FRIENDS_PLUS_1000_SQL = (
    "SELECT id, age, friends + 1000 AS friends_plus_1000 FROM people WHERE age < 21"
)
PEOPLE_SCHEMA_CHECK_SQL = "SELECT count(*) AS n_rows FROM people"
FRIENDS_BY_AGE_GROUP_SQL = f"""
SELECT CAST(CASE WHEN age = 60 THEN 5 ELSE floor(age / 10.0) END AS INTEGER) AS age_group,
       count(*) AS n_people, {ROUNDED_MEAN_FRIENDS_SQL} AS friends_avg
FROM people GROUP BY 1
"""
DISTINCT_PEOPLE_SQL = "SELECT DISTINCT id, name, age, friends FROM people"
