"""File-format round trips over the landed tables.

Each job writes a table in one of the layouts the reports exchange (CSV
with a header read back with type inference, headerless CSV read under a
declared schema, plain text read line by line) into the shared folder and
reads it back, so the readers are exercised on real rows, dirty ones
included.  Text values keep their leading and trailing spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.operators.tables import bottom_k
from spendscope.plans.orders import TOTAL_SPENT_BY_CUSTOMER_SQL, total_spent_by_customer
from spendscope.plans.spend import KEEP_SPACES
from spendscope.sources.files import csv_inferred_scan, csv_schema_scan, job_folder, read_table, text_scan
from spendscope.sources.schemas import ORDER_LINE, READING, bind_schema


def run_csv_inferred_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """People written as CSV with a header and read back with inferred types."""
    out = job_folder(spark, "people_csv", [data_dir])
    read_table(spark, data_dir, "people").write.mode("overwrite").options(**KEEP_SPACES).csv(out, header=True)
    return csv_inferred_scan(spark, out)


def run_csv_schema_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station readings written as headerless CSV and read under their declared schema."""
    out = job_folder(spark, "readings_csv", [data_dir])
    readings = bind_schema(read_table(spark, data_dir, "station_readings"), READING)
    readings.write.mode("overwrite").options(**KEEP_SPACES).csv(out, header=False)
    return csv_schema_scan(spark, out, READING)


def run_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book lines written as a text file and read back one row per line."""
    out = job_folder(spark, "book_text", [data_dir])
    read_table(spark, data_dir, "book_lines").select("value").write.mode("overwrite").text(out)
    return text_scan(spark, out)


def run_bottom_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the smallest rounded order totals, ties by id."""
    orders = bind_schema(read_table(spark, data_dir, "customer_orders"), ORDER_LINE)
    totals = total_spent_by_customer(orders)
    return bottom_k(totals, [F.col("total").asc_nulls_first(), F.col("customerID")], k)


# Reference SQL (DuckDB): each round trip returns its table's rows unchanged.
CSV_INFERRED_SCAN_SQL = "SELECT CAST(id AS INTEGER) AS id, name, age, friends FROM people"
CSV_SCHEMA_SCAN_SQL = "SELECT stationID, date, measure_type, temperature FROM station_readings"
TEXT_SCAN_SQL = "SELECT value FROM book_lines"
BOTTOM_K_SQL = f"""
SELECT customerID, total FROM ({TOTAL_SPENT_BY_CUSTOMER_SQL})
ORDER BY total ASC NULLS FIRST, customerID LIMIT 10
"""
